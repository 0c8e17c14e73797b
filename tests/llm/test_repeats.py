"""Runs of repeated words against a search of every period, on small rows made up for the tests."""

import random

import numpy as np
import pytest

from changemart.llm import repeats


def every_run(words, least):
    """All runs by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(least, 3 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i) + 1
    return sorted((*place, period) for place, period in found.items())


def periodic(rng, words):
    """``words`` with a stretch of them repeated to the end."""
    start, period = rng.randrange(len(words)), rng.randrange(1, 30)
    return [word if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, word in enumerate(words)]


@pytest.mark.parametrize("letters", ["a", "ab", "abc"])
def test_runs_match_a_search_of_every_period(letters):
    rng = random.Random(len(letters))
    for _ in range(600):
        words = rng.choices(letters, k=rng.randrange(1, 120))
        words = periodic(rng, words) if rng.random() < 0.7 else words
        least = rng.choice([2, 5, 12, 24])
        assert [tuple(run) for run in repeats.find_runs(np.array([ord(w) for w in words]), least).tolist()] == every_run(words, least)


def test_progressions_stand_for_all_occurrences():
    # One word repeated: every block occurs at every later place.
    assert repeats.find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]


@pytest.mark.parametrize("together", [1, 1 << 18])
def test_texts_keep_one_copy(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "WORDS_AT_ONCE", together)
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "a b " * 40, "x y " * 30, "word " * 50_000]
    texts += [" ".join(periodic(rng, rng.choices("abcdefgh", k=rng.randrange(1, 200)))) for _ in range(60)]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {row.doc_id: row for row in repeats.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts[:6] + texts[7:]):
        k += k >= 6
        words = (text or "").encode().split()
        runs = every_run(words, 24)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in rows[k].runs] == runs
        assert rows[k].text.encode() == b" ".join(word for i, word in enumerate(words) if i not in dropped)
    assert rows[6].text == "word" and repeats.collapse_runs(docs.limit(0)).collect() == []
