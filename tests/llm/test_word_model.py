"""The word model against a plain version, on texts made up for the test."""

import random
import time
from collections import Counter, defaultdict
from math import log2

import pytest
from pyspark.sql import functions as F

from changemart.llm import quality


def discounts(counts):
    seen = [sum(n == k for n in counts) + 1 for k in (1, 2, 3, 4)]
    base = seen[0] / (seen[0] + 2 * seen[1])
    taken = [max(0.1, k - (k + 1) * base * seen[k] / seen[k - 1]) for k in (1, 2, 3)]
    return lambda n: taken[min(n, 3) - 1]


def test_bits_of_texts_equal_a_plain_model(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("a an and the of to it is was cat dog sat ran far near".split(), range(15, 0, -1), k=rng.randrange(3, 40))) for _ in range(30)]
    trusted = spark.createDataFrame(list(enumerate(texts[:20])), "place long, text string")
    every = spark.createDataFrame(list(enumerate([*texts, "unseen words here"])), "place long, text string")
    found = {row.place: row.bits for row in quality.text_sums(every, trusted).collect()}

    speller = quality.train_speller(trusted.select("text"))
    spelled = {
        row.second: row.spelled for row in quality.word_counts(every, speller).where("first IS NULL").select("second", "spelled").distinct().collect()}
    names = {row.word: row.hash for row in quality.word_counts(
        spark.createDataFrame([(k, word) for k, word in enumerate(sorted({w for t in [*texts, "unseen words here"] for w in t.split()}))], "place long, text string"), speller
    ).where("first IS NULL AND base IS NULL").join(
        spark.createDataFrame([(k, word) for k, word in enumerate(sorted({w for t in [*texts, "unseen words here"] for w in t.split()}))], "place long, word string"), "place"
    ).select("word", F.col("second").alias("hash")).collect()}
    edge = next(h for h in spelled if h not in names.values())
    steps = lambda text: list(zip([edge, *(names[w] for w in text.split())], [*(names[w] for w in text.split()), edge]))

    pairs = Counter(pair for text in texts[:20] for pair in steps(text))
    off = discounts(list(pairs.values()))
    ways, total, free = Counter(second for _, second in pairs), Counter(), defaultdict(float)
    for (first, _), n in pairs.items():
        total[first] += n
        free[first] += off(n)
    less = discounts(list(ways.values()))
    unseen = sum(map(less, ways.values())) / len(pairs)

    def chance(first, second):
        own = unseen * 2 ** -spelled[second] + (ways[second] - less(ways[second])) / len(pairs) * (second in ways)
        if first not in total:
            return own
        n = pairs[first, second]
        return free[first] / total[first] * own + (n - off(n)) / total[first] * (n > 0)

    for place, text in enumerate([*texts, "unseen words here"]):
        assert found[place] == pytest.approx(-sum(log2(chance(*step)) for step in steps(text)), rel=0.01, abs=0.1)


def test_sums_in_slices_are_the_same_and_leave_no_shuffle_files(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a an and the of to it is was cat dog sat".split(), k=rng.randrange(3, 40))) for _ in range(40)]
    every = spark.createDataFrame(list(enumerate(texts)), "place long, text string")
    trusted = every.where("place < 25")
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in map(str, files.getAllFiles().mkString("\n").split("\n")) if "/shuffle_" in name}
    whole = sorted(quality.text_sums(every, trusted).collect())
    before = shuffled()
    monkeypatch.setattr(quality, "SLICED_PAIRS", 1)
    sliced = quality.text_sums(every, trusted)
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert sorted(sliced.collect()) == whole and len(whole) == 40


def test_packed_blocks_give_the_same_sums_and_stay_small(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(1, 6))) for _ in range(900)]
    texts = [" ".join(rng.choices(vocabulary, range(900, 0, -1), k=rng.randrange(1, 400))) for _ in range(300)]
    texts += [texts[0]] * 40 + ["", "  ", None]
    every = spark.createDataFrame(list(enumerate(texts)), "row long, text string").withColumn("place", F.xxhash64("text")).repartition(5)
    trusted = every.where("row % 3 = 0")
    whole = {row.place: row for row in quality.text_sums(every, trusted).collect()}
    for name, value in {"SLICED_PAIRS": 1, "PART_WORDS": 3000}.items():
        monkeypatch.setattr(quality, name, value)
    packed = {row.place: row for row in quality.text_sums(every, trusted).collect()}
    assert packed.keys() == whole.keys() and len(whole) == 300
    for place, row in whole.items():
        assert list(packed[place].asDict().values()) == pytest.approx(list(row.asDict().values()), rel=1e-5)

    # Each pair of words takes less room than its own two hashes would.
    blocks = quality.text_blocks(every.withColumn("trusted", F.lit(True)), quality.train_speller(trusted.select("text"))).collect()
    words = sum(len((text or "").split()) for text in texts)
    assert len(blocks) == 5 and sum(len(row[name]) for row in blocks for name in quality.BLOCK) < 8 * words
