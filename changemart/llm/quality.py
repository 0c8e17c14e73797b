"""Keep well-formed documents: perplexity under a model of trusted text.

The model is an interpolated Kneser-Ney model over words and pairs of words, with
every word and pair of the trusted documents.  Its counts are Spark tables that grow
with the corpus; each document's words and pairs are joined with them and summed.  In a
large corpus they travel packed, for all documents of a task at once.
Words that no trusted document holds are spelled out by a small model of character
n-grams over 40 classes.  What counts as too surprising is a quantile over the
trusted documents of the same language.  Text that repeats a few words can be as
likely as good text, so repetition is limited on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemart.llm.packed import QUESTION, answered, changes, corpus_sums, pack, questions, unpack
from changemart.llm.tasks import brief_shuffles, briefly_in_turn, in_turn, lean_batches, settled, small, stored

CLASSES = 40
ORDER = 4
#: Share of trusted documents per language that the threshold lets pass.
TRUSTED_QUANTILE = 0.998
#: Characters of typical text that a document's mean is blended with, so that a
#: few odd characters do not decide over a short text.
TYPICAL_CHARS = 250
#: Trusted ids up to this number (8 bytes each) are sent to the tasks; beyond it
#: the texts are joined by shuffle.
BROADCAST_IDS = 8_000_000
#: Documents up to this number have their sums sent to the tasks; beyond it they are
#: joined by shuffle.
BROADCAST_SUMS = 2_000_000
#: Documents that may hold this many pairs of words are counted and scored in packed
#: blocks.  Pairs are added up in so many slices, and texts scored in so many, which
#: bounds the disk that their shuffles take at once.
SLICED_PAIRS, PAIR_SLICES, TEXT_SLICES = 1_000_000, 4, 8
#: Words of the texts in one block, and words whose pairs are added up in one task.
BLOCK_WORDS, PART_WORDS = 2_000_000, 2_000_000
#: Blocks tell words apart by these 48 bits of their hashes.  Among ten million words the
#: chance that any two are taken for one another is below 1 in 5.
MARK_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Even where no count is rare, so much is taken from each for what was not seen.
LEAST_DISCOUNT = 0.1
#: Gains are whole numbers of this part of a bit: their sums do not depend on the order
#: of rows, and they take less room in a shuffle.
BIT_PARTS = 1024
#: Highest chance that two pairs of words picked from a document are the same pair, and
#: the words added to each document's own, so that a short text may repeat itself.
MOST_REPEATED, SPARE_WORDS = 0.02, 20

_SPACE, _BREAK, _DIGIT, _STOP, _COMMA, _UPPER, _OTHER_LETTER, _SYMBOL = 26, 27, 28, 29, 30, 31, 32, 36


@lru_cache(maxsize=1)
def _class_table() -> np.ndarray:
    """The class of every code point."""
    points = np.arange(0x110000)
    table = (_OTHER_LETTER + points % 4).astype(np.int32)
    for point in range(0x250):
        char = chr(point)
        if "a" <= char <= "z":
            table[point] = point - ord("a")
        elif char.isupper():
            table[point] = _UPPER
        elif not char.isalpha():
            table[point] = _SYMBOL + point % 4
    table[0x2000:0x2C00] = _SYMBOL + points[0x2000:0x2C00] % 4
    table[[ord(c) for c in "  "]] = _SPACE
    table[[ord(c) for c in "\t\n\v\f\r"]] = _BREAK
    table[ord("0") : ord("9") + 1] = _DIGIT
    table[ord(".")], table[ord(",")] = _STOP, _COMMA
    return table


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and number of every word, and the different words by number.

    An empty word stands before each text for its edge; blank texts have no words.
    """
    trimmed = pc.utf8_trim_whitespace(texts)
    trimmed = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    lists = pc.utf8_split_whitespace(pc.binary_join_element_wise("", trimmed, " "))
    words = pc.list_flatten(lists).dictionary_encode()
    return pc.list_parent_indices(lists).to_numpy(), words.indices.to_numpy().astype(np.int64), words.dictionary


def _spellings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams that end in each character or the end of a word, and each one's word."""
    lead = "\n" * (ORDER - 1)
    points = np.frombuffer((lead + "".join(word + lead for word in words.to_pylist())).encode("utf-32-le"), np.uint32)
    kinds = _class_table()[points]
    size = len(kinds) - ORDER + 1
    codes = np.zeros(size, np.int32)
    for k in range(ORDER):
        codes = codes * CLASSES + kinds[k : k + size]
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    # After a word's end stand n-grams that reach into the next word.
    inside = np.ones(size, bool)
    ends = np.cumsum(lengths + ORDER - 1)
    for k in range(1, ORDER - 1):
        inside[ends - k] = False
    return codes[inside], np.repeat(np.arange(len(words)), lengths + 1)


def spelling_counts(texts: DataFrame) -> DataFrame:
    """``code``, ``n``: character n-grams of the one text column, each word once per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**ORDER, np.int64)
        for batch in batches:
            rows, ids, words = _split(batch.column(0))
            if len(ids):
                holders = np.bincount(np.unique(rows * len(words) + ids) % len(words))
                codes, owner = _spellings(words)
                total += np.bincount(codes, holders[owner], len(total)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    return texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def smoothed_parts(counts: DataFrame) -> DataFrame:
    """The pieces of the smoothed model, from the counts of its longest n-grams.

    One row per ``level`` (n-gram length) and seen ``code``: ``kept`` is its
    discounted share of its context and ``spare`` the share the context leaves to
    shorter n-grams.  Shorter n-grams count the different characters seen before
    them; each level has its own three discounts.
    """
    levels = [settled(counts.select(F.lit(ORDER).alias("level"), "code", "n"))]
    for level in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy((F.col("code") % CLASSES**level).alias("code")).agg(F.count("*").alias("n"))
        levels.append(shorter.select(F.lit(level).alias("level"), "code", "n"))
    rows = levels[0]
    for more in levels[1:]:
        rows = rows.union(more)
    rows = settled(rows)
    # One more than counted, so that small corpora have defined discounts.
    seen = rows.groupBy("level").agg(*((F.count_if(F.col("n") == k) + 1).alias(f"n{k}") for k in range(1, 5)))
    base = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    discounts = seen.select(
        "level",
        *(F.greatest(F.lit(0.0), k - (k + 1) * base * F.col(f"n{k + 1}") / F.col(f"n{k}")).alias(f"d{k}") for k in (1, 2, 3)),
    )
    taken = F.least(F.col("n"), F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")))
    rows = rows.join(F.broadcast(discounts), "level").select(
        "level", "code", "n", taken.alias("taken"), F.expr(f"code div {CLASSES}").alias("context")
    )
    contexts = rows.groupBy("level", "context").agg(F.sum("n").alias("total"), F.sum("taken").alias("free"))
    return rows.join(contexts, ["level", "context"]).select(
        "level", "code", ((F.col("n") - F.col("taken")) / F.col("total")).alias("kept"), (F.col("free") / F.col("total")).alias("spare")
    )


def train_speller(texts: DataFrame) -> np.ndarray:
    """Bits of surprise of every character n-gram (last character given those before it).

    The result has ``CLASSES ** ORDER`` entries for any corpus.  Without any text
    all characters are equally likely.
    """
    parts = smoothed_parts(spelling_counts(texts)).toPandas()
    chance = np.full(1, 1 / CLASSES)
    for level in range(1, ORDER + 1):
        rows = parts[parts["level"] == level]
        codes = rows["code"].to_numpy(np.int64)
        spare = np.ones(CLASSES ** (level - 1))
        spare[codes // CLASSES] = rows["spare"]
        shorter = np.resize(chance, CLASSES**level)
        chance = np.repeat(spare, CLASSES) * shorter
        chance[codes] += rows["kept"]
    return -np.log2(np.maximum(chance, 1e-12)).astype(np.float32)


def _marks(words: pa.Array) -> np.ndarray:
    """The hash of each word."""
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _spelled(words: pa.Array, speller: np.ndarray) -> np.ndarray:
    """The bits that spell each word."""
    codes, owner = _spellings(words)
    return np.bincount(owner, speller[codes], len(words))


def word_counts(docs: DataFrame, speller: np.ndarray, unseen: float = 0.0) -> DataFrame:
    """How often each text holds each word (``second``) and pair (``first``, ``second``).

    ``docs`` has place and text.  Words have no ``first`` but the bits that ``spelled``
    them.  The row of the text's edge also has ``base``, the bits of the whole text if
    each word were spelled at ``unseen`` more, and ``repeated``, the chance
    that two of its pairs are the same.  The edge follows the last word and precedes the first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(speller)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, words = _split(batch.column(1))
            if not len(ids):
                continue
            marks, spelled = _marks(words), _spelled(words, shared.value)
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            sizes = np.diff(starts, append=len(rows))
            before = np.roll(ids, 1)
            before[starts] = ids[starts + sizes - 1]
            single, times = np.unique(rows * len(words) + ids, return_counts=True)
            pair, pair_times = np.unique((rows * len(words) + before) * len(words) + ids, return_counts=True)
            pair_rows = pair // len(words) ** 2
            same = np.add.reduceat(pair_times * (pair_times - 1.0), np.flatnonzero(np.diff(pair_rows, prepend=-1)))
            word, row = single % len(words), single // len(words)
            edge = word == ids[0]
            base, repeated = np.zeros(len(single)), np.zeros(len(single))
            base[edge] = np.add.reduceat(spelled[ids], starts) + sizes * unseen
            repeated[edge] = same / (sizes + SPARE_WORDS) ** 2
            places = batch.column(0)
            yield pa.RecordBatch.from_arrays(
                [places.take(pa.array(row)), pa.nulls(len(row), pa.int64()), pa.array(marks[word].view(np.int64)),
                 pa.array(times.astype(np.int32)), pa.array(spelled[word]), pa.array(base, mask=~edge), pa.array(repeated, mask=~edge)],
                names,
            )
            yield pa.RecordBatch.from_arrays(
                [places.take(pa.array(pair_rows)), pa.array(marks[pair // len(words) % len(words)].view(np.int64)), pa.array(marks[pair % len(words)].view(np.int64)),
                 pa.array(pair_times.astype(np.int32)), *[pa.nulls(len(pair), pa.float64())] * 3],
                names,
            )

    names = ["place", "first", "second", "times", "spelled", "base", "repeated"]
    kinds = "place long, first long, second long, times int, spelled double, base double, repeated double"
    return docs.select("place", "text").mapInArrow(count, kinds)


def _discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """The shares taken from a count of 1, of 2, and of 3 or more."""
    # One more than counted, so that small corpora have defined discounts.
    seen = [n + 1 for n in (ones, twos, threes, fours)]
    base = seen[0] / (seen[0] + 2 * seen[1])
    return [max(LEAST_DISCOUNT, k - (k + 1) * base * seen[k] / seen[k - 1]) for k in (1, 2, 3)]


def _discount(shares: list[float]) -> Callable[[str], str]:
    """The share taken from a count, as SQL."""
    one, two, more = shares
    # A count with one text's part left out need not be whole.
    return lambda n: f"CASE WHEN {n} < 1.5 THEN {one}D WHEN {n} < 2.5 THEN {two}D ELSE {more}D END"


def _unseen(shares: list[float], ones: int, twos: int, words: int, pairs: int) -> float:
    """The bits of a word that no trusted text holds, from how many words follow one, two and any words."""
    return -log2((ones * shares[0] + twos * shares[1] + (words - ones - twos) * shares[2]) / pairs) if pairs else 0.0


def _rarest(count: str) -> list[Column]:
    return [F.count_if(F.col(count) == k) for k in (1, 2, 3, 4)]


def train(docs: DataFrame, speller: np.ndarray) -> tuple[DataFrame, float]:
    """``key``, ``gain`` and ``others`` of every word and pair in ``docs``, and the bits of an unseen word.

    A text's bits are those of spelling all its words as unseen ones, plus the gain of
    each word and pair it holds.  ``others`` is the gain with one text's part of the
    counts left out, and 0 for what stands in a single text.
    """
    counts = word_counts(docs, speller).groupBy("first", "second")
    counts = stored(counts.agg(F.sum("times").alias("n"), F.count("*").alias("texts"), F.max("spelled").alias("spelled")), "word-counts")
    pairs = counts.where("first IS NOT NULL").drop("spelled")
    size, *rarest = pairs.agg(F.count("*"), *_rarest("n")).first()
    off = _discount(_discounts(*rarest))
    ends = pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("ways"))
    starts = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("total"), F.sum(F.expr(off("n"))).alias("free"))
    words = counts.where("first IS NULL").select(F.col("second").alias("word"), "texts", "spelled")
    words = stored(words.join(ends, "word").join(starts, "word"), "words")
    different, *rarest = words.agg(F.count("*"), *_rarest("ways")).first()
    shares = _discounts(*rarest)
    less, unseen = _discount(shares), _unseen(shares, *rarest[:2], different, size)
    # Bits of a word by itself, also with one text's part left out, and of leaving the words seen after it.
    own = lambda ways: f"-log2(greatest({ways} - {less(ways)}, 0D) / {max(size, 1)} + pow(2D, -spelled - {unseen}D))"
    words = words.withColumns(
        {"own": F.expr(own("ways")), "less_own": F.expr(own("(ways - ways / texts)")), "leave": F.expr("-log2(free / total)")}
    )
    gain = lambda n, own: f"-log2(greatest({n} - {off(n)}, 0D) / total + pow(2D, -leave - {own})) - leave - {own}"
    whole = lambda gains: gains.select("key", *(F.round(F.col(gain) * BIT_PARTS).cast("int").alias(gain) for gain in ("gain", "others")))

    known = pairs.join(words.select(F.col("word").alias("first"), "total", "leave"), "first").join(
        words.select(F.col("word").alias("second"), "own", "less_own"), "second"
    )
    pair_gains = whole(known.select(
        F.xxhash64("first", "second").alias("key"), F.expr(gain("n", "own")).alias("gain"),
        F.expr(f"if(texts = 1, 0D, {gain('(n - n / texts)', 'less_own')})").alias("others"),
    ))
    gains = whole(words.select(
        F.xxhash64(F.lit(None).cast("long"), "word").alias("key"),
        F.expr(f"own + leave - spelled - {unseen}D").alias("gain"),
        F.expr(f"if(texts = 1, 0D, less_own + leave - spelled - {unseen}D)").alias("others"),
    ))
    return stored(gains.union(pair_gains), "gains"), unseen


#: What is known of a block of texts: per text its place, whether it is trusted, its words
#: and the bits that spell them; the number of every word in turn; per number the word's
#: hash, as difference to the one before, and the bits that spell it.
BLOCK = {"places": np.int64, "trusted": np.bool_, "sizes": np.int64, "bits": np.float64,
         "ids": np.uint32, "marks": np.uint64, "spelled": np.float32}


def _packed_block(texts: list[tuple], speller: np.ndarray) -> pa.RecordBatch:
    """One row of ``BLOCK`` columns from several batches' places, trust, sizes, word numbers, hashes and words."""
    places, trusted, sizes, ids, marks, words = zip(*texts)
    before = np.cumsum([0, *map(len, marks)])
    marks, at, number = np.unique(np.concatenate(marks), return_index=True, return_inverse=True)
    ids = number[np.concatenate([some + start for some, start in zip(ids, before)])]
    words, sizes = pa.chunked_array(words).take(pa.array(at)).combine_chunks(), np.concatenate(sizes)
    spelled = np.concatenate([_spelled(words.slice(k, 50_000), speller) for k in range(0, len(words), 50_000)])
    bits = np.add.reduceat(spelled[ids], np.cumsum(sizes) - sizes)
    columns = [np.concatenate(places), np.concatenate(trusted), sizes, bits, ids, np.diff(marks, prepend=np.uint64(0)), spelled]
    packed = [pa.array([pack(column.astype(kind))], pa.binary()) for column, kind in zip(columns, BLOCK.values())]
    return pa.RecordBatch.from_arrays(packed, list(BLOCK))


def text_blocks(texts: DataFrame, speller: np.ndarray) -> DataFrame:
    """``texts`` (place, text, trusted) as numbered words, many texts in a row; blank texts are left out."""
    shared = texts.sparkSession.sparkContext.broadcast(speller)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            rows, ids, words = _split(batch.column(1))
            if not len(ids):
                continue
            starts = np.flatnonzero(changes(rows))
            places, trusted = (batch.column(k).to_numpy(zero_copy_only=False)[rows[starts]] for k in (0, 2))
            held.append((places, trusted, np.diff(starts, append=len(rows)), ids, _marks(words) & MARK_BITS, words))
            size += len(ids)
            if size >= BLOCK_WORDS:
                yield _packed_block(held, shared.value)
                held, size = [], 0
        if held:
            yield _packed_block(held, shared.value)

    blocks = texts.select("place", "text", "trusted").mapInArrow(gather, ", ".join(f"{name} binary" for name in BLOCK))
    return blocks.withColumn("block", F.monotonically_increasing_id())


class _Block:
    """A block's texts, with its different pairs of words in the order of their keys.

    With ``part``, only the pairs of that one of ``PAIR_SLICES`` equal parts of all keys.
    """

    def __init__(self, row: dict, part: int | None = None) -> None:
        self.places, self.trusted, self.sizes, self.bits, self.ids, self.marks, self.spelled = (
            unpack(row[name], kind) for name, kind in BLOCK.items()
        )
        self.marks = np.cumsum(self.marks, dtype=np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.rows = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        before = np.roll(self.ids, 1)
        before[self.starts] = self.ids[self.starts + self.sizes - 1]
        keys = self.marks[before] * np.uint64(0x9E3779B97F4A7C15) + self.marks[self.ids]
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(factor)
        if part is None:
            order = np.argsort(keys, kind="stable")
        else:
            chosen = np.flatnonzero((keys >> np.uint64(32)) * np.uint64(PAIR_SLICES) >> np.uint64(32) == part)
            order = chosen[np.argsort(keys[chosen], kind="stable")]
        keys, rows = keys[order], self.rows[order]
        new = changes(keys)
        group = np.cumsum(new, dtype=np.int32) - np.int32(1)
        self.keys, self.first, self.second = keys[new], before[order[new]], self.ids[order[new]]
        self.pair = np.zeros(len(self.ids), np.int32)
        self.pair[order] = group
        # Each text's different pairs: the pair, the text, and how often it holds the pair.
        at = np.flatnonzero(new | changes(rows))
        self.held, self.holder, self.times = group[at], rows[at], np.diff(at, append=len(rows))

    def pair_counts(self) -> np.ndarray:
        """How often trusted texts hold each pair, and how many of them."""
        good = self.trusted[self.holder]
        return np.stack([np.bincount(self.held, weights, len(self.keys)) for weights in (self.times * good, good)]).astype(np.int64)

    def word_counts(self, n: np.ndarray) -> np.ndarray:
        """Per word: different words before it, trusted texts, times, and words seen once, twice and more after it.

        ``n`` is how often the corpus holds the pairs that are to be counted here, else 0.
        """
        count = lambda words, weights=None: np.bincount(words, weights, len(self.marks))
        good = self.trusted[self.rows]
        texts = np.unique(self.rows[good].astype(np.int64) * len(self.marks) + self.ids[good]) % len(self.marks)
        after = [count(self.first[chosen]) for chosen in (n == 1, n == 2, n > 2)]
        return np.stack([count(self.second[n > 0]), count(texts), count(self.ids[good]), *after])


def _taken(n: np.ndarray, shares: list[float]) -> np.ndarray:
    return np.array(shares)[np.digitize(n, [1.5, 2.5])]


def _block_sums(block: _Block, pairs: np.ndarray, words: np.ndarray, off: list[float], less: list[float], size: int, unseen: float) -> pa.Table:
    """``place``, ``bits``, ``others`` and ``repeated`` of a block's texts, by the formulas of ``train``."""
    n, texts, _ = pairs
    ways, holders, total, ones, twos, more, _ = words
    spelled = block.spelled.astype(np.float64)
    own = lambda ways: -np.log2(np.maximum(ways - _taken(ways, less), 0) / size + 2.0 ** (-spelled - unseen))
    known, seen = np.flatnonzero(holders), np.flatnonzero(n)
    leave = np.zeros(len(spelled))
    leave[known] = -np.log2((ones * off[0] + twos * off[1] + more * off[2])[known] / total[known])
    first, second = block.first[seen], block.second[seen]

    def gained(own: np.ndarray, n: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        word, pair = np.zeros(len(spelled), np.int64), np.zeros(len(block.keys), np.int64)
        word[known] = np.round((own + leave - spelled - unseen)[known] * BIT_PARTS)
        rest = leave[first] + own[second]
        pair[seen] = np.round((-np.log2(np.maximum(n - _taken(n, off), 0) / total[first] + 2.0**-rest) - rest) * BIT_PARTS)
        sums = np.add.reduceat(word[block.ids] * words[block.ids] + pair[block.pair] * pairs[block.pair], block.starts)
        return block.bits + block.sizes * unseen + sums / BIT_PARTS

    less_ways, less_n = ways - ways / np.maximum(holders, 1), n[seen] - n[seen] / texts[seen]
    repeated = np.bincount(block.holder, block.times * (block.times - 1.0), len(block.sizes)) / (block.sizes + SPARE_WORDS) ** 2
    return pa.table({
        "place": block.places, "bits": gained(own(ways), n[seen], holders > 0, n > 0),
        "others": gained(own(less_ways), less_n, holders > 1, texts > 1), "repeated": repeated,
    })


def packed_sums(docs: DataFrame, trusted: DataFrame, speller: np.ndarray) -> DataFrame:
    """``text_sums`` for a large corpus: each block of texts asks for the counts of its pairs, then of its words."""
    places = small(trusted.select("place").distinct(), BROADCAST_IDS)
    texts = docs.join(places, "place", "left_anti").select("place", "text", F.lit(False).alias("trusted"))
    blocks = stored(text_blocks(texts.union(trusted.select("place", "text", F.lit(True))), speller), "text-blocks")
    size = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    # Each slice of pairs has the same number of whole parts; a word has about six characters.
    parts = PAIR_SLICES * (1 + size // (6 * PART_WORDS * PAIR_SLICES))
    totals = lambda answers: answers.agg(*(F.sum(F.col("seen")[k]) for k in range(5))).first()

    def ask_pairs(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = _Block(row, part)
                    yield questions(row["block"], block.keys, block.pair_counts(), parts)

        return ask

    def with_answers(answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], kinds: str) -> Iterator[DataFrame]:
        for part in range(TEXT_SLICES):
            # A block's number is its task's, shifted by 33 bits, plus its place in the task.
            here = f"(shiftright(block, 33) + block) % {TEXT_SLICES} = {part}"
            some, theirs = (df.where(here).groupBy("block") for df in (blocks, answers))
            yield some.cogroup(theirs).applyInArrow(work, kinds)

    def ask_words(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(texts.to_pylist()[0])
        n, _, here = answered(answers, 3)
        return pa.Table.from_batches([questions(texts["block"][0].as_py(), block.marks, block.word_counts(n * here), parts)])

    asked = (blocks.mapInArrow(ask_pairs(part), QUESTION) for part in range(PAIR_SLICES))
    pairs = in_turn(map(corpus_sums, asked), "pair-sums")
    *rarest, size = totals(pairs)
    off = _discounts(*rarest)
    with briefly_in_turn(with_answers(pairs, ask_words, QUESTION), "word-counts") as asked:
        words = in_turn((corpus_sums(asked.where(F.col("part") % PAIR_SLICES == part)) for part in range(PAIR_SLICES)), "word-sums")
    *rarest, different = totals(words)
    less = _discounts(*rarest)
    unseen = _unseen(less, *rarest[:2], different, size)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(texts.to_pylist()[0])
        of_words = answers["of_words"].combine_chunks()
        of_pairs = answers.filter(pc.invert(of_words))
        return _block_sums(block, answered(of_pairs, 3), answered(answers.filter(of_words), 7), off, less, max(size, 1), unseen)

    answers = pairs.withColumn("of_words", F.lit(False)).union(words.withColumn("of_words", F.lit(True)))
    sums = "place long, bits double, others double, repeated double"
    found = in_turn(with_answers(answers, score, sums), "text-sums")
    return found.groupBy("place").agg(*(F.max(name).alias(name) for name in ("bits", "others", "repeated")))


def text_sums(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per ``place`` of ``docs`` its ``bits``, its bits by ``others``, and ``repeated``.

    The bits by others are for trusted texts: they leave out what the model knows from
    the text itself.  Equal texts share a place.
    """
    bits = lambda gain: F.max("base") + F.coalesce(F.sum(F.col("times").cast("long") * F.col(gain)), F.lit(0)) / BIT_PARTS / F.count("base")
    with brief_shuffles(docs.sparkSession):
        speller = train_speller(trusted.select("text"))
        # Every second character at most ends a word.
        if (docs.agg(F.sum(F.char_length("text"))).first()[0] or 0) >= 2 * SLICED_PAIRS:
            return packed_sums(docs, trusted, speller)
        model, unseen = train(trusted, speller)
        held = word_counts(docs, speller, unseen).select("place", F.xxhash64("first", "second").alias("key"), "times", "base", "repeated")
        return stored(
            held.join(model, "key", "left")
            .where("gain IS NOT NULL OR base IS NOT NULL")
            .groupBy("place")
            .agg(bits("gain").alias("bits"), bits("others").alias("others"), F.max("repeated").alias("repeated")),
            "text-sums",
        )


def language_limits(trusted: DataFrame, quantile: float) -> tuple[DataFrame, float | None]:
    """Per language the ``typical`` surprise and the ``most`` allowed beyond it.

    ``trusted`` has lang, chars and surprise.  The number returned beside the table
    is the plain quantile over all languages, None without trusted text.
    """
    typical = small(trusted.where("lang IS NOT NULL").groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 1000).alias("typical")))
    beyond = F.expr(f"(surprise - typical) * chars / (chars + {TYPICAL_CHARS})")
    limits = trusted.join(typical, "lang").groupBy("lang").agg(
        F.first("typical").alias("typical"), F.percentile_approx(beyond, quantile, 10_000).alias("most")
    )
    return limits, trusted.agg(F.percentile_approx("surprise", quantile, 10_000)).first()[0]


def _judged(docs: DataFrame, labels: DataFrame, quantile: float) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with surprise, most and kept."""
    docs = lean_batches(docs)
    wanted = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    wanted = small(wanted, BROADCAST_IDS)
    texts = docs.select("doc_id", "lang", F.col("text").cast("string").alias("text")).withColumn("place", F.xxhash64("text"))
    trusted = texts.join(wanted, "doc_id", "left_semi")
    sums = small(text_sums(texts, trusted), BROADCAST_SUMS)
    scored = settled(
        trusted.select("place", "lang", F.char_length("text").alias("chars"))
        .join(sums, "place")
        .select("place", "lang", "chars", (F.col("others") / F.col("chars")).alias("surprise"))
    )
    limits, anywhere = language_limits(scored, quantile)
    known = small(scored.select("place", F.lit(True).alias("known")).distinct(), BROADCAST_IDS)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc")).withColumn("place", F.xxhash64(F.col("doc.text").cast("string")))
    rows = rows.join(sums, "place", "left").join(known, "place", "left")
    rows = rows.withColumn("surprise", F.expr("if(known, others, bits) / char_length(doc.text)"))
    allowed = F.expr(f"typical + most * (char_length(doc.text) + {TYPICAL_CHARS}) / greatest(char_length(doc.text), 1)")
    return (
        rows.join(small(limits), F.col("doc.lang") == F.col("lang"), "left")
        .select("doc", "surprise", "repeated", F.coalesce(allowed, F.lit(anywhere).cast("double"), F.lit(float("inf"))).alias("most"))
        .withColumn("kept", F.expr(f"surprise IS NOT NULL AND surprise <= most AND (repeated <= {MOST_REPEATED} OR most = double('inf'))"))
    )


def judge(docs: DataFrame, labels: DataFrame, quantile: float = TRUSTED_QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``limit`` and ``kept`` of every document.

    ``labels`` (doc_id, quality) names the trusted documents: quality 1.  A
    document is kept when its perplexity per character is at most ``limit``, which
    ``quantile`` of the trusted documents of its language stay under, and it does not
    mostly repeat a few words; both limits are wider for short texts.  Languages without trusted documents share one limit, and without
    any trusted document every text is kept.  Null and blank texts have no
    perplexity and are not kept.  Repeated rows are judged alike.
    """
    return _judged(docs, labels, quantile).select(
        "doc.doc_id", "doc.lang", F.expr("pow(2D, surprise)").alias("perplexity"), F.expr("pow(2D, most)").alias("limit"), "kept"
    )


def keep_well_formed(docs: DataFrame, labels: DataFrame, quantile: float = TRUSTED_QUANTILE) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    return _judged(docs, labels, quantile).where("kept").select("doc.*")
