"""Find stretches of a text that repeat with a period, and cut them to one copy.

Texts are compared as words.  Doubling numbers the blocks of 1, 2, 4 ... words by
their content, which also sorts all suffixes.  Every aligned block then asks where it
occurs again in the windows next to it: these are the entries of its range of the
suffix array that lie in the window, and a wavelet tree over the array gives the next
one in order.  Occurrences within one window form an arithmetic progression, so two of
them and their number stand for all.  Their distances from the block are candidate
periods, and equal blocks extend each candidate as far as it holds.

A run of period q with three or more copies holds an aligned block of L words, for the
power of two L with L <= q < 2 L, together with its copy q words on.  So no run is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.tasks import by_slices, lean_batches

LEAST_WORDS = 24
LEAST_COPIES = 3
#: Words indexed together; a longer text is indexed on its own.
WORDS_AT_ONCE = 1 << 18


class WaveletTree:
    """Order statistics over any range of ``values``, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            ones = (values >> bit) & 1 == 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of ``values[low:high]`` are less than ``value``."""
        found = np.zeros(len(low), np.int64)
        for bit, before, zeros in self.levels:
            low_ones, high_ones = before[low], before[high]
            upper = (value >> bit) & 1 == 1
            found += np.where(upper, (high - high_ones) - (low - low_ones), 0)
            low = np.where(upper, zeros + low_ones, low - low_ones)
            high = np.where(upper, zeros + high_ones, high - high_ones)
        return found

    def pick(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value at ``place`` (from 0) of the sorted ``values[low:high]``."""
        found = np.zeros(len(low), np.int64)
        for bit, before, zeros in self.levels:
            low_ones, high_ones = before[low], before[high]
            smaller = (high - high_ones) - (low - low_ones)
            upper = place >= smaller
            found |= upper.astype(np.int64) << bit
            place = np.where(upper, place - smaller, place)
            low = np.where(upper, zeros + low_ones, low - low_ones)
            high = np.where(upper, zeros + high_ones, high - high_ones)
        return found


def _block_numbers(codes: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the number of the block that starts at each word.

    Equal blocks have equal numbers, and numbers rise with the content.  The last entry
    numbers blocks that are all different.  One 0 follows the last word.
    """
    size, levels = len(codes), []
    numbers = np.unique(codes, return_inverse=True)[1]
    while True:
        levels.append(np.append(numbers + 1, 0).astype(np.int32))
        step = 1 << (len(levels) - 1)
        if numbers.max() + 1 == size:
            return levels
        ahead = np.zeros(size, np.int64)
        ahead[:-step] = numbers[step:] + 1
        numbers = np.unique(numbers * (size + 1) + ahead, return_inverse=True)[1]


def _common_after(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words from ``i`` on equal those from ``j`` on (i < j)."""
    start = i
    for k in reversed(range(len(levels))):
        same = levels[k][i] == levels[k][j]
        i, j = i + (same << k), j + (same << k)
    return i - start


def _common_before(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words just before ``i`` equal those just before ``j`` (i < j)."""
    start = i
    for k in reversed(range(len(levels))):
        same = (i >= 1 << k) & (levels[k][np.maximum(i - (1 << k), 0)] == levels[k][np.maximum(j - (1 << k), 0)])
        i, j = i - (same << k), j - (same << k)
    return start - i


def _candidates(levels: list[np.ndarray], tree: WaveletTree, k: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Aligned blocks of ``2**k`` words and their distances, from ``first`` up to ``last``, to equal blocks."""
    numbers, block = levels[k][:-1], 1 << k
    at = np.arange(0, len(numbers) - block + 1, block)
    edges = np.cumsum(np.bincount(numbers))
    low, high = edges[numbers[at] - 1], edges[numbers[at]]
    again = high - low > 1
    at, low, high = at[again], low[again], high[again]
    earlier = tree.below(low, high, np.minimum(at + first, len(numbers)))
    count = tree.below(low, high, np.minimum(at + last, len(numbers))) - earlier
    found = count > 0
    at, low, high, earlier, count = at[found], low[found], high[found], earlier[found], count[found]
    nearest = tree.pick(low, high, earlier)
    step = np.where(count > 1, tree.pick(low, high, np.minimum(earlier + 1, high - low - 1)) - nearest, 0)
    # If the progression's own step holds throughout, the distances are its multiples and say no more.
    many = np.flatnonzero(count > 2)
    reach = (nearest + (count - 2) * step + block - at)[many]
    multiples = many[_common_after(levels, at[many], (at + step)[many]) >= reach]
    count[multiples] = (nearest - at == step)[multiples]
    owner = np.repeat(np.arange(len(at)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return at[owner], (nearest - at)[owner] + nth * step[owner]


def find_runs(codes: np.ndarray, least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES) -> np.ndarray:
    """Rows of start, length and period of every run in the sequence, in order.

    A run has at least ``least_words`` words and ``least_copies`` (3 or more) times its
    smallest period, and cannot be extended.
    """
    if len(codes) < least_words:
        return np.zeros((0, 3), np.int64)
    levels = _block_numbers(codes)
    order = np.zeros(len(codes), np.int64)
    order[levels[-1][:-1] - 1] = np.arange(len(codes))
    tree = WaveletTree(order)
    lowest, found = _first_level(least_words), []
    for k in range(lowest, len(levels)):
        windows = [(1, 1 << k)] if k == lowest else []
        for first, last in [*windows, (1 << k, 2 << k)]:
            at, period = _candidates(levels, tree, k, first, last)
            start = at - _common_before(levels, at, at + period)
            length = at + period + _common_after(levels, at, at + period) - start
            long = length >= np.maximum(least_words, least_copies * period)
            found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period cover the same words; the smallest comes first.
    different = np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)
    return runs[different]


def _first_level(least_words: int) -> int:
    """The largest k for which even the shortest runs hold an aligned block of ``2**k`` words and its copy."""
    k = 0
    while 3 * (4 << k) - 3 <= 2 * least_words:
        k += 1
    return k


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, split at ASCII white space, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pc.list_flatten(lists), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _with_repeats(ids: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """The texts in which some ``width`` words in a row may come twice; no other text can hold a run."""
    if len(ids) <= width:
        return np.zeros(0, np.int64)
    marks = np.random.default_rng(0).integers(0, 2**63, int(ids.max()) + 1, np.uint64)[ids]
    hashes = np.zeros(len(ids) - width + 1, np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + marks[k : k + len(hashes)]
    keys = np.sort((owner[: len(hashes)].astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)).astype(np.int64)


def _groups(chosen: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """``chosen`` texts in groups of about ``WORDS_AT_ONCE`` words."""
    turn = np.cumsum(counts[chosen]) // WORDS_AT_ONCE
    return np.split(chosen, np.flatnonzero(np.diff(turn)) + 1) if len(chosen) else []


def collapse_runs(
    docs: DataFrame, least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's ``runs`` (start, length and period in words) and its ``text`` without them.

    Of a run only the first period stays in the text; the kept words are joined by one
    space.  Null, empty and blank texts have no runs and an empty text, repeated rows
    are treated alike, and other columns are not read.
    """
    width = 1 << _first_level(least_words)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = _words(batch.column(1))
        ends = np.cumsum(counts)
        ids, owner = words.dictionary_encode().indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(counts)), counts)
        rows, cover = [np.zeros((0, 4), np.int64)], np.zeros(len(ids) + 1, np.int64)
        for group in _groups(_with_repeats(ids, owner, width), counts):
            places = np.concatenate([np.arange(ends[k] - counts[k], ends[k]) for k in group])
            # Words of different texts differ, so that no run spans two of them.
            runs = find_runs(owner[places] * (len(words) + 1) + ids[places], least_words, least_copies)
            start = places[runs[:, 0]]
            np.add.at(cover, start + runs[:, 2], 1)
            np.add.at(cover, start + runs[:, 1], -1)
            text = owner[start]
            rows.append(np.column_stack([text, start - (ends - counts)[text], runs[:, 1:]]))
        found = np.concatenate(rows)
        kept = np.cumsum(cover[:-1]) == 0
        fields = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        texts = pc.binary_join(_lists(words.filter(pa.array(kept)), np.bincount(owner[kept], minlength=len(counts))), " ")
        return pa.RecordBatch.from_arrays(
            [batch.column(0), _lists(fields, np.bincount(found[:, 0], minlength=len(counts))), texts], [id_column, "runs", "text"]
        )

    kind = docs.schema[id_column].dataType.simpleString()
    return lean_batches(docs).select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(
        by_slices(work), f"`{id_column}` {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    )


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)
