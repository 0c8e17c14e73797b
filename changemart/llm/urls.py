"""Decide by its address whether a page is crawled: listed rules first, then a model.

Rules name a host with all its subdomains and the start of a path; the longest
fitting rule wins.  Addresses without a rule are judged by gradient-boosted trees
over lexical features: length, depth, digits, entropy, parameters, and how often
labelled addresses with the same host suffix were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemart.llm.tasks import settled, small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: At most this many labelled addresses, those with the smallest hashes, fit the trees.
TRAINING_ROWS = 20_000
#: Labelled addresses that a suffix's own share is blended with.
SUFFIX_WEIGHT = 4
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters", "site_share", "domain_share"
)
#: Words in host names that mark an address as unwanted when no labels are given.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "pills", "porn", "poker", "spam", "viagra", "xxx")


def with_address(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` and ``path``; both empty for a null url or one without ``://``.

    The host's A-Z are lower-cased; the path ends before a query or fragment.
    """
    after = F.coalesce(F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) END"), F.lit(""))
    host = F.regexp_extract("after", "^[^/?#]*", 0)
    return (
        pages.select("page_id", F.col("url").cast("string").alias("url"))
        .withColumn("after", after)
        .withColumn("host", host)
        .withColumn("path", F.regexp_extract(F.expr("substring(after, char_length(host) + 1)"), "^[^?#]*", 0))
        .select("page_id", "url", F.translate("host", UPPER, LOWER).alias("host"), "path")
    )


def longest_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The name and verdict of the longest rule (host, path, verdict) that fits ``host`` and ``path``."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def lexical(addresses: DataFrame) -> DataFrame:
    """``addresses`` with their lexical features, all but the suffix shares."""
    entropy = """aggregate(transform(array_distinct(split(host, '')), c -> char_length(host) - char_length(replace(host, c, ''))),
        0D, (total, n) -> total - IF(n > 0, n / char_length(host) * log2(n / char_length(host)), 0D))"""
    return addresses.selectExpr(
        "*",
        "coalesce(char_length(url), 0) AS url_length",
        "char_length(host) AS host_length",
        "char_length(path) AS path_length",
        "char_length(path) - char_length(replace(path, '/', '')) AS depth",
        "char_length(host) - char_length(replace(host, '.', '')) AS labels",
        "char_length(host) - char_length(replace(host, '-', '')) AS hyphens",
        "coalesce(char_length(regexp_replace(url, '[^0-9]', '')) / greatest(char_length(url), 1), 0D) AS digit_ratio",
        f"IF(host = '', 0D, {entropy}) AS entropy",
        "coalesce(char_length(url) - char_length(replace(url, '=', '')), 0) AS parameters",
    ).withColumns({"site": _suffix(3), "domain": _suffix(2)})


def labelled_by_name(addresses: DataFrame) -> DataFrame:
    """``addresses`` with ``blocked``: whether a word of the host name marks it as unwanted."""
    words = F.split(F.regexp_replace("host", "[^a-z]+", " "), " ")
    return addresses.withColumn("blocked", F.arrays_overlap(words, F.array(*map(F.lit, UNWANTED_WORDS))).cast("int"))


def _shares(labelled: DataFrame, suffix: str, usual: float) -> DataFrame:
    """How often labelled addresses of each suffix were blocked, drawn towards ``usual``."""
    share = (F.sum("blocked") + SUFFIX_WEIGHT * usual) / (F.count("*") + SUFFIX_WEIGHT)
    return small(labelled.groupBy(suffix).agg(share.alias(f"{suffix}_share")))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every url.

    ``labelled`` (page_id, url, blocked 0/1) trains the model; by default the pages
    themselves, labelled by words in their host names.  Where all labels agree there
    is nothing to learn, and urls without a rule are allowed.  Null urls have an
    empty host and path, fit no rule and are judged like any other.
    """
    addresses = with_address(pages)
    if labelled is None:
        known = labelled_by_name(addresses)
    else:
        # Each label stays with its own url, also where page ids repeat.
        known = with_address(labelled.select(F.struct("page_id", "blocked").alias("page_id"), "url")).select("page_id.*", "url", "host", "path")
    known = settled(lexical(known.where("host <> ''")))
    usual, fewest, most = known.agg(F.avg("blocked"), F.min("blocked"), F.max("blocked")).first()
    name, verdict = longest_rule(rules)
    if fewest == most:
        return addresses.select("page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, F.lit("allow")).alias("verdict"))

    shares = [(suffix, _shares(known, suffix, usual)) for suffix in ("site", "domain")]
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def features(rows: DataFrame) -> DataFrame:
        for suffix, share in shares:
            rows = rows.join(share, suffix, "left").fillna(usual, [f"{suffix}_share"])
        return assembler.transform(rows)

    sample = settled(known.orderBy(F.xxhash64("page_id", "url"), "page_id").limit(TRAINING_ROWS))
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=3, seed=5).fit(features(sample).select("features", "blocked"))
    judged = trees.transform(features(lexical(addresses)))
    modelled = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, modelled).alias("verdict"))
