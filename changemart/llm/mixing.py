"""Mix documents of many sources to target shares, by weighted sampling keys.

Each source gets a word target.  Whole repeats of the source are taken first; the
rest is a sample in which a document's chance rises with its quality weight: every
document draws an exponential key scaled by its weight, and the smallest keys are
taken until their words fill the target.  The sample of a source is thus a range
of keys, so all that is needed per source is the key at which to stop.  It is found
from word totals per key range, and only the range it falls in is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from changemart.llm.tasks import settled, small

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Key ranges per factor e between keys.
KEY_RANGES = 1024
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def length_weight(text: Column) -> Column:
    """A quality weight between 0.1 and 1 by which scraps of text count for less."""
    chars = F.coalesce(F.char_length(text), F.lit(0))
    return F.greatest(F.lit(0.1), chars / (chars + 200))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` of words.

    Sources in order of their names, null last, weigh ``weights`` in turn and share
    all words.  A target stops at ``max_repeats`` times the source; what it leaves
    goes to the others by weight.  In order of how soon they reach that bound, the
    sources that stop are the first ones.  The share per weight if only the first k
    stop is largest for the right k, so sums over that order settle it.  One row per source is ordered, not one per document.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    bound = F.col("source_size") * max_repeats
    soonest = W.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = soonest.rowsBetween(W.unboundedPreceding, -1), soonest.rowsBetween(0, W.unboundedFollowing)
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0))) / F.sum("weight").over(onward)
    level = F.max("share").over(everything)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("bound", bound)
        .withColumn("share", share)
        .withColumn("level", level)
        .select(
            "source",
            "source_size",
            F.least(F.col("bound").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def sampling_key(quality_weight: Column) -> Column:
    """A document's exponential key divided by its weight, drawn from its id so that reruns agree."""
    even = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.ln(even) / quality_weight


def keyed(docs: DataFrame, quality_weight: Column) -> DataFrame:
    """``doc_id``, ``source``, ``size``, sampling ``key`` and key range of every document.

    Ranges are cut on the logarithm of the key, which a weight only shifts: whatever the
    weights, none holds more than about one document in 2,800 of a source.
    """
    return docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), sampling_key(quality_weight).alias("key")
    ).withColumn("span", F.floor(F.ln("key") * KEY_RANGES).cast("int"))


def sampling_plan(rows: DataFrame) -> DataFrame:
    """Per source: size, target, whole ``repeats`` and the ``stop`` key of the sample.

    ``rows`` comes from ``keyed``.  The document at the edge is taken when more than
    half of it fits, so a source is off its target by at most half a document.
    """
    spans = settled(rows.groupBy("source", "span").agg(F.sum("size").alias("words"), F.max("key").alias("top")))
    targets = source_targets(spans.groupBy("source").agg(F.sum("words").alias("source_size")))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = small(
        targets.withColumn("repeats", repeats.cast("long")).withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
    )
    earlier = W.partitionBy("source").orderBy("span").rowsBetween(W.unboundedPreceding, -1)
    edges = small(
        spans.withColumns({"before": F.coalesce(F.sum("words").over(earlier), F.lit(0)), "below": F.max("top").over(earlier)})
        .join(plan.select(F.col("source").alias("name"), "rest"), F.col("source").eqNullSafe(F.col("name")))
        .where("before < rest AND before + words >= rest")
        .select("name", F.col("span").alias("edge"), "before", "below", "rest")
    )
    within = W.partitionBy("source").orderBy("key", "doc_id")
    stops = (
        rows.join(edges, F.col("source").eqNullSafe(F.col("name")) & (F.col("span") == F.col("edge")))
        .withColumn("reached", F.col("before") + F.sum("size").over(within.rowsBetween(W.unboundedPreceding, 0)) - F.col("size") / 2)
        .groupBy("source")
        .agg(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("key"))).alias("last"), F.first("below").alias("below"))
        .select(F.col("source").alias("name"), F.coalesce("last", "below").alias("stop"))
    )
    return plan.join(stops, F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("name"), "source_size", "target", "repeats", F.coalesce("stop", F.lit(-1.0)).alias("stop")
    )


def mixture(docs: DataFrame, quality_weight: Column) -> DataFrame:
    """Each document's ``size``, ``source_size``, ``target`` and words ``taken``.

    ``quality_weight`` is a positive expression over the columns of ``docs``.  Null
    texts count no words.  Documents with the same id draw the same key and are
    taken alike.  A null source is a source of its own.
    """
    rows = settled(keyed(docs, quality_weight))
    plan = small(sampling_plan(rows))
    times = F.col("repeats") + (F.col("key") <= F.col("stop")).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken")
    )


def mixed(docs: DataFrame, quality_weight: Column) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, each as often as it is taken.

    The plan is a small table per source; texts are read once more and not shuffled.
    """
    plan = small(sampling_plan(settled(keyed(docs, quality_weight))))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), sampling_key(quality_weight).alias("key"))
    times = F.col("repeats") + (F.col("key") <= F.col("stop")).cast("long")
    copies = F.explode(F.array_repeat(F.lit(True), times.cast("int")))
    return rows.join(plan, F.col("doc.source").eqNullSafe(F.col("name"))).select("doc", copies.alias("copy")).select("doc.*")
