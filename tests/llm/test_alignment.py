"""Token alignment against both tokenizers run over whole texts, on small rows made up for the tests."""

import random
from collections import Counter

import pytest
import tokenizers

from changemart.llm import alignment

PIECES = ["'", "'re", "s", " ", "  ", "\n", "　", "\x1c", "a", "the", "é", "12", "!", "\U0001f600", "<|endoftext|>", "</s>", "\x00", " hello", "\t"]


@pytest.fixture(scope="module")
def both():
    vocabularies = alignment.read_vocabularies()
    first = tokenizers.Tokenizer.from_str(vocabularies[0])
    first.encode_special_tokens = True
    return first, alignment.Aligner(*vocabularies)


def plain(both, text):
    """Token counts, spelled groups and links of a text, by comparing the ends of all its tokens."""
    first, known = both
    ids = first.encode(f" {text}", add_special_tokens=False).ids, known.second.encode(text)
    letters = alignment._byte_of_letter()
    spelled = [bytes(letters[c] for c in first.id_to_token(k)) for k in ids[0]], [known.second_bytes[k] for k in ids[1]]
    if not text or any(b"".join(side) != f" {text}".encode() for side in spelled):
        return 0, 0, "", []
    ends = [{sum(map(len, side[: k + 1])): k + 1 for k in range(len(side))} for side in spelled]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append(",".join(map(str, ids[0][i : ends[0][end]])) + "|" + ",".join(map(str, ids[1][j : ends[1][end]])))
        i, j = ends[0][end], ends[1][end]
        links.append((ids[0][i - 1], ids[1][j - 1]))
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def texts(count):
    rng = random.Random(3)
    return ["".join(rng.choices([*PIECES, "▁"], [5] * len(PIECES) + [0.2], k=rng.randrange(1, 30))) for _ in range(count)]


def test_any_cut_and_any_order_of_joins_give_the_same_groups(both):
    rng = random.Random(4)
    for text in texts(1500):
        parts = [both[1].fragment(part) for part in alignment.byte_ranges(text, rng.choice([4, 7, 50]))]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [both[1].join(parts[k], parts[k + 1])]
        found = both[1].finish(parts[0])
        assert ((found.n_first, found.n_second, found.groups) if found.sound else (0, 0, "")) == plain(both, text)[:3]


@pytest.mark.parametrize("size", [16, 1 << 16])
def test_rows_and_corpus_counts_match_plain_counting(spark, both, monkeypatch, size):
    monkeypatch.setattr(alignment, "RANGE_BYTES", size)
    monkeypatch.setattr(alignment, "JOINED_AT_ONCE", 3)
    rows = [None, "", " ", "same text", "same text", "no" * 400, *texts(60)]
    docs = spark.createDataFrame([(k // 2 * 2, text, "x") for k, text in enumerate(rows)], "doc_id long, text string, part string")
    expected = [plain(both, text or "") for text in rows]
    counts = Counter(link for row in expected for link in row[3])
    best = {second: max(n for (_, other), n in counts.items() if other == second) for _, second in counts}
    wanted = sorted(
        (k // 2 * 2, *row[:2], len(row[3]), row[2], len(row[3]), sum(counts[link] == best[link[1]] for link in row[3]), sum(counts[link] for link in row[3]))
        for k, row in enumerate(expected))
    aligned = alignment.align(docs, alignment.read_vocabularies())
    assert sorted(tuple(row) for row in alignment.with_link_counts(aligned).collect()) == wanted
    assert alignment.with_link_counts(alignment.align(docs.limit(0), alignment.read_vocabularies())).collect() == []


def test_rare_links_are_counted_like_frequent_ones(spark):
    from changemart.llm.tasks import frequent_and_rare

    rows = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (3, 7)], "row int, key int")
    values = rows.groupBy("key").count()
    for most in (1, 2, 100):
        found = frequent_and_rare(rows, values, ["key"], "count", most).collect()
        assert sorted((r.row, r.key, r["count"]) for r in found) == [(1, 5, 2), (1, 6, 1), (2, 5, 2), (3, 7, 1)]
