"""Source mixtures against plain Python, on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from changemart.llm import mixing


def plain_targets(sizes):
    """Share all words by weight and stop sources at their bound, one after the other."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: mixing.SOURCE_WEIGHTS[i % 3] for i, name in enumerate(names)}
    targets, left, open_sources = {}, sum(sizes.values()), set(names)
    while open_sources:
        share = left / sum(weights[name] for name in open_sources)
        full = {name for name in open_sources if weights[name] * share > mixing.MAX_REPEATS * sizes[name]}
        if not full:
            return targets | {name: weights[name] * share for name in open_sources}
        targets |= {name: mixing.MAX_REPEATS * sizes[name] for name in full}
        left -= sum(targets[name] for name in full)
        open_sources -= full
    return targets


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_plain_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: int(10 ** rng.uniform(0, 5)) for name in ["b", "a", "é", "z", "m", None][: rng.randrange(2, 7)]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_key_ranges_stay_small_for_every_weight(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("one word").alias("text"))
    for weight in (0.1, 1.0, 40.0):
        largest = mixing.keyed(docs, F.lit(weight)).groupBy("span").count().agg(F.max("count")).first()[0]
        assert largest < 200_000 / 1500


def test_sample_takes_the_smallest_keys_up_to_the_target(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "repeat('w ', int(id % 17)) AS text")
    weight = F.lit(0.1) + F.col("doc_id") % 5
    taken = {r.doc_id: r for r in mixing.mixture(docs, weight).collect()}
    for source in ("a", "b"):
        rows = [r for r in mixing.keyed(docs, weight).where(F.col("source") == source).orderBy("key").collect()]
        plan = taken[rows[0].doc_id]
        whole, rest = divmod(plan.target, plan.source_size)
        before = 0
        for r in rows:
            extra = before + r.size / 2 <= rest
            assert taken[r.doc_id].taken == r.size * (whole + extra)
            before += r.size
