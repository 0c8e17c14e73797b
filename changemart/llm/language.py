"""The language of web pages, from their text and what surrounds it.

Four kinds of evidence are combined by Bayes' rule: how likely each language makes
the page's text; the language its markup declares; the ending of its address; and
how common each language is on its host.  How far declarations and addresses can be
trusted, and what hosts usually hold, is counted over the whole collection, weighted
by what the texts alone suggest.  Hosts with few pages lean on their domain, and
domains on the collection.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.functions.images import with_parsed
from changemart.llm.pages import main_text
from changemart.llm.tasks import by_slices, lean_batches, settled, small

BUCKETS = 1 << 13
#: Letters beyond which more text adds no more certainty.
MOST_LETTERS = 100
#: Pages of the next wider group that a group's own counts are blended with.
HOST_WEIGHT = 5.0

_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", re.I)


def _trigrams(text: str) -> np.ndarray:
    """Hashed letter trigrams of a text."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return (points[:-2] * 961 + points[1:-1] * 31 + points[2:]) % BUCKETS if len(points) > 2 else np.zeros(0, np.int64)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log chance of each trigram in them, from all documents of known language.

    Tasks count trigrams; ``BUCKETS`` counts per language reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(_trigrams(text.as_py()), minlength=BUCKETS)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(total)], ["lang", "bucket", "n"])

    known = lean_batches(docs).where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    rows = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"].astype(int)] += rows["n"]
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _read(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Per page its declared language and each language's chance by the text alone."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        declared, chances = [], []
        for page in batch.column(2):
            source = page.as_py() or ""
            mark = _DECLARED.search(source)
            declared.append(mark[1].lower() if mark else "")
            grams = _trigrams(main_text(source))
            scores = shared.value[:, grams].mean(1) * min(len(grams), MOST_LETTERS) if len(grams) else np.zeros(len(languages))
            odds = np.exp(scores - scores.max())
            chances.append((odds / odds.sum()).astype(float))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(declared, pa.string()), pa.array(chances, pa.list_(pa.float64()))],
            ["page_id", "url", "declared", "chances"],
        )

    kind = pages.schema["page_id"].dataType.simpleString()
    return lean_batches(pages).select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        by_slices(work), f"page_id {kind}, url string, declared string, chances array<double>"
    )


def _held(rows: DataFrame, by: list[str], name: str, languages: int) -> DataFrame:
    """Pages per language in each group: the array ``name``, and their sum ``name_all``.

    Tasks add up each language's chances before the shuffle; a group has one number per language.
    """
    parts = rows.select(*by, F.posexplode("chances").alias("_k", "_chance")).where("_chance > 0").groupBy(*by, "_k").agg(F.sum("_chance").alias("_n"))
    groups = parts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_k", "_n"))).alias("_held"), F.sum("_n").alias(f"{name}_all"))
    return groups.select(*by, F.expr(f"transform(sequence(0, {languages - 1}), k -> coalesce(_held[k], 0D)) AS {name}"), f"{name}_all")


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``language`` and its ``probability`` for every page.

    ``docs`` (doc_id, lang, text) are texts of known language.  A page without text
    or url is judged by what it has.  Without any known language the result has null
    languages.  Repeated rows are judged alike.
    """
    languages, model = train(docs)
    if not languages:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    read = _read(pages, languages, model)
    rows = read.withColumns(
        {
            "host": F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1),
            "ending": F.regexp_extract(F.coalesce("url", F.lit("")), r"://[^/?#]*?(\.[A-Za-z]+(?::\d+)?(?:/[a-z]{2}(?=/))?)(?:[/?#]|$)", 1),
        }
    ).withColumn("domain", F.substring_index("host", ".", -2))
    rows = settled(rows)
    held = lambda by, name: _held(rows, by, name, len(languages))
    everywhere = held([], "pages").first()["pages"]
    usual = F.lit([(pages_read + 1) / (sum(everywhere) + len(languages)) for pages_read in everywhere])

    # What hosts hold: host counts lean on the domain's shares, those on the collection's.
    hosts = held(["host", "domain"], "h").join(small(held(["domain"], "d")), "domain").withColumn("usual", usual)
    lean = f"(d[k] + {HOST_WEIGHT}D * usual[k]) / (d_all + {HOST_WEIGHT}D)"
    prior = F.expr(f"transform(h, (n, k) -> ln((n + {HOST_WEIGHT}D * {lean}) / (h_all + {HOST_WEIGHT}D)))")
    judged = rows.join(small(hosts.select("host", prior.alias("prior"))), "host")
    # How often pages of a language carry a declaration or an address ending.
    for mark in ("declared", "ending"):
        seen = held([mark], "m").withColumn("everywhere", F.lit(everywhere))
        judged = judged.join(small(seen.select(mark, F.expr("transform(m, (n, k) -> ln((n + 0.1D) / (everywhere[k] + 1)))").alias(f"by_{mark}"))), mark)
    score = "ln(greatest(chance, 1e-12D)) + prior[k] + by_declared[k] + by_ending[k]"
    scored = with_parsed(
        judged.withColumn("names", F.lit(languages)),
        scores=F.expr(f"transform(chances, (chance, k) -> struct({score} AS score, names[k] AS name))"),
    )
    return with_parsed(scored, best=F.array_max("scores")).select(
        "page_id",
        "url",
        F.col("best.name").alias("language"),
        F.expr("1 / aggregate(scores, 0D, (total, s) -> total + exp(s.score - best.score))").alias("probability"),
    )
