"""Align the tokens of two vocabularies over whole texts.

The first vocabulary is a byte-level BPE, the second a piece BPE with byte fallback.
Both are applied to the text with a space before it.  Where a token of each ends at the
same byte, the tokens so far form a group, and the two tokens are linked.

At a space that follows other text both vocabularies begin anew, whatever stands around
it.  A byte range of a text therefore gives a fragment: the text up to its first such
place, closed groups, and the text from its last one on.  Joining two fragments aligns
the text at their seam.  That is associative, so the ranges of a long text are aligned
in different tasks and their fragments joined up a tree.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changemart.llm.tasks import by_slices, frequent_and_rare, lean_batches, settled, stored
from changemart.llm.tokens import SPLIT_PATTERN

#: Longer texts are cut into ranges of so many bytes.
RANGE_BYTES = 1 << 16
#: Fragments joined by one task.
JOINED_AT_ONCE = 16

_FRESH_START = re.compile(r"(?<=\S) ")
_RESULT = "n_first bigint, n_second bigint, n_groups bigint, groups string, pairs array<struct<first: int, second: int, times: int>>"
_FRAGMENT = "head string, closed boolean, sound boolean, n_first bigint, n_second bigint, groups string, links array<bigint>, tail string"


@dataclass
class Groups:
    """Closed groups: their ids as text, token counts, and a number for each linked pair of ids."""

    groups: str = ""
    n_first: int = 0
    n_second: int = 0
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sound: bool = True

    def __add__(self, other: Groups) -> Groups:
        text = f"{self.groups};{other.groups}" if self.groups and other.groups else self.groups or other.groups
        return Groups(text, self.n_first + other.n_first, self.n_second + other.n_second, np.concatenate([self.links, other.links]), self.sound and other.sound)


@dataclass
class Fragment:
    """A range of a text; ``middle`` is None and ``head`` the whole range if no place in it starts anew."""

    head: str
    middle: Groups | None = None
    tail: str = ""


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


def _join(values: pa.Array, sizes: np.ndarray, mark: str) -> pa.Array:
    """Neighbouring ``values`` in groups of the given sizes, each joined by ``mark``."""
    edges = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(edges, values), mark)


class Aligner:
    """Applies both vocabularies and finds where their tokens end together."""

    def __init__(self, first: str, second: bytes):
        letters, model = _byte_of_letter(), json.loads(first)["model"]
        merges = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
        if [model["vocab"][merge] for merge in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("the ids of the byte-level vocabulary must follow its merges")
        ranks = {bytes(letters[c] for c in token): model["vocab"][token] for token in [*letters, *merges]}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_sizes = np.array([len(token) for token in sorted(ranks, key=ranks.get)])
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.second_sizes = np.array([len(piece) for piece in self.second_bytes])
        self.space = self.second.piece_to_id("▁")

    def close(self, texts: list[str]) -> list[Groups]:
        """The groups of each text with a space before it, for texts between two fresh starts."""
        if not texts:
            return []
        spelled = [ids if text else [self.space] for text, ids in zip(texts, self.second.encode(texts, num_threads=1))]
        sound = [b"".join([self.second_bytes[k] for k in ids]) == f" {text}".encode() for text, ids in zip(texts, spelled)]
        none = np.zeros(0, np.uint32)
        firsts = [self.first.encode_to_numpy(f" {text}", disallowed_special=()) if fits else none for text, fits in zip(texts, sound)]
        seconds = [np.array(ids, np.uint32) if fits else none for ids, fits in zip(spelled, sound)]
        first, second = np.concatenate(firsts).astype(np.int64), np.concatenate(seconds).astype(np.int64)
        # Both vocabularies spell the same bytes, so ends can be counted through all texts.
        ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        size = int(ends[0][-1]) + 1 if len(first) else 1
        marks = np.zeros((2, size), bool)
        marks[0, ends[0]], marks[1, ends[1]] = True, True
        here, there = np.flatnonzero(marks[1, ends[0]]), np.flatnonzero(marks[0, ends[1]])
        links = first[here] << 32 | second[there]
        sides = [_join(pa.array(ids).cast(pa.string()), np.diff(last, prepend=-1), ",") for ids, last in ((first, here), (second, there))]
        until = np.searchsorted(here, np.cumsum([len(ids) for ids in firsts]))
        groups = _join(pc.binary_join_element_wise(*sides, "|"), np.diff(until, prepend=0), ";").to_pylist()
        return [Groups(*row) for row in zip(groups, map(len, firsts), map(len, seconds), np.split(links, until[:-1]), sound)]

    def _between(self, words: list[str]) -> Groups:
        return self.close([" ".join(words)])[0] if words else Groups()

    def fragment(self, text: str) -> Fragment:
        head, *words = _FRESH_START.split(text)
        return Fragment(head, self._between(words[:-1]), words[-1]) if words else Fragment(head)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two ranges that follow each other."""
        if left.middle is None and right.middle is None:
            return self.fragment(left.head + right.head)
        words = _FRESH_START.split((left.head if left.middle is None else left.tail) + right.head)
        if left.middle is None:
            return Fragment(words[0], self._between(words[1:]) + right.middle, right.tail)
        if right.middle is None:
            return Fragment(left.head, left.middle + self._between(words[:-1]), words[-1])
        return Fragment(left.head, left.middle + self._between(words) + right.middle, right.tail)

    def finish(self, whole: Fragment) -> Groups:
        """The groups of a whole text."""
        groups, *last = self.close([whole.head] if whole.middle is None else [whole.head, whole.tail])
        return groups + whole.middle + last[0] if last else groups


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level and the piece vocabulary in ``folder``, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return first.read(), second.read()


def byte_ranges(text: str, size: int) -> list[str]:
    """``text`` in ranges of at most ``size`` UTF-8 bytes (4 or more), cut between characters."""
    data, cuts = text.encode(), [0]
    while cuts[-1] < len(data):
        end = min(cuts[-1] + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        cuts.append(end)
    return [data[start:end].decode() for start, end in zip(cuts, cuts[1:])]


def _columns(found: list[Groups]) -> list[pa.Array]:
    """The result columns of whole texts; without a sound alignment a text has no tokens."""
    found = [groups if groups.sound else Groups() for groups in found]
    sizes = [len(groups.links) for groups in found]
    owner, links = np.repeat(np.arange(len(found)), sizes), np.concatenate([Groups().links, *(groups.links for groups in found)])
    order = np.lexsort([links, owner])
    owner, links = owner[order], links[order]
    start = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(links, prepend=-1) != 0))
    times = np.diff(start, append=len(links))
    ids = [(links[start] >> 32), links[start] & 0xFFFFFFFF, times]
    pairs = pa.StructArray.from_arrays([pa.array(column.astype(np.int32)) for column in ids], ["first", "second", "times"])
    edges = np.concatenate([[0], np.cumsum(np.bincount(owner[start], minlength=len(found)))])
    return [
        pa.array([g.n_first for g in found], pa.int64()), pa.array([g.n_second for g in found], pa.int64()), pa.array(sizes, pa.int64()),
        pa.array([g.groups for g in found], pa.string()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pairs),
    ]


_NAMES = ["n_first", "n_second", "n_groups", "groups", "pairs"]


def align(docs: DataFrame, vocabularies: tuple[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token counts, ``groups`` and linked ``pairs``.

    ``groups`` spells the ids of each group, those of the first vocabulary before a
    ``|``, with ``;`` between groups.  ``pairs`` has each linked pair of ids once with
    its ``times``.  Null and empty texts have no tokens; neither has a text that a
    vocabulary cannot spell (the sign U+2581 stands for a space).  Repeated rows are
    aligned alike, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)
    kind = docs.schema[id_column].dataType.simpleString()

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = _aligner(*shared.value)
        texts = batch.column(1).to_pylist()
        aligned = iter(known.close([text for text in texts if text]))
        found = [next(aligned) if text else Groups() for text in texts]
        return pa.RecordBatch.from_arrays([batch.column(0), *_columns(found)], [id_column, *_NAMES])

    rows = lean_batches(docs).select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > RANGE_BYTES
    short = rows.where(~long).mapInArrow(by_slices(whole), f"`{id_column}` {kind}, {_RESULT}")
    return short.union(_align_long(rows.where(long), shared, id_column, kind))


def _align_long(rows: DataFrame, shared, id_column: str, kind: str) -> DataFrame:
    """As ``align``, with the ranges of each text dealt over the tasks."""
    key = f"`{id_column}` {kind}, place bigint, part bigint"
    fragment_type = pa.struct([
        ("head", pa.string()), ("closed", pa.bool_()), ("sound", pa.bool_()), ("n_first", pa.int64()), ("n_second", pa.int64()),
        ("groups", pa.string()), ("links", pa.list_(pa.int64())), ("tail", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                parts = byte_ranges(batch.column(2)[k].as_py(), RANGE_BYTES)
                same = pa.array(np.zeros(len(parts), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(k, 1).take(same), batch.column(1).slice(k, 1).take(same), pa.array(np.arange(len(parts))), pa.array(parts)],
                    [id_column, "place", "part", "text"])

    def packed(fragments: list[Fragment]) -> pa.Array:
        middles = [fragment.middle or Groups() for fragment in fragments]
        return pa.array([
            {"head": f.head, "closed": f.middle is not None, "sound": m.sound, "n_first": m.n_first, "n_second": m.n_second,
             "groups": m.groups, "links": m.links, "tail": f.tail} for f, m in zip(fragments, middles)], fragment_type)

    def unpacked(row: dict) -> Fragment:
        return Fragment(row["head"], Groups(row["groups"], row["n_first"], row["n_second"], np.array(row["links"], np.int64), row["sound"]) if row["closed"] else None, row["tail"])

    def start(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = _aligner(*shared.value)
        made = packed([known.fragment(text) for text in batch.column(3).to_pylist()])
        return pa.RecordBatch.from_arrays([*batch.columns[:3], made], [id_column, "place", "part", "fragment"])

    def joined(lists: pa.Array) -> list[Fragment]:
        known = _aligner(*shared.value)
        return [
            reduce(known.join, (unpacked(row["fragment"]) for row in sorted(parts, key=lambda row: row["part"])))
            for parts in lists.to_pylist()]

    def climb(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns[:3], packed(joined(batch.column(3)))], [id_column, "place", "part", "fragment"])

    def end(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = _aligner(*shared.value)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *_columns([known.finish(whole) for whole in joined(batch.column(3))])], [id_column, *_NAMES])

    # The rows are kept, so that a recomputed task names them alike.
    kept = settled(rows.select(id_column, F.monotonically_increasing_id().alias("place"), "text"))
    longest = kept.agg(F.max(F.octet_length("text"))).first()[0] or 0
    parts = kept.mapInArrow(cut, f"{key}, text string").repartition("place", "part")
    fragments = parts.mapInArrow(by_slices(start, 16), f"{key}, fragment struct<{_FRAGMENT}>")
    # A range may be cut up to three bytes short.
    most = longest // (RANGE_BYTES - 3) + 1
    while True:
        most = -(-most // JOINED_AT_ONCE)
        above = fragments.groupBy(id_column, "place", F.expr(f"part div {JOINED_AT_ONCE}").alias("part")).agg(
            F.collect_list(F.struct("part", "fragment")).alias("parts"))
        if most <= 1:
            return above.mapInArrow(by_slices(end, 1), f"`{id_column}` {kind}, {_RESULT}")
        fragments = above.mapInArrow(by_slices(climb, 1), f"{key}, fragment struct<{_FRAGMENT}>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``pairs``.

    A pair's count is how often all rows together link it.  ``count_sum`` adds up the
    counts of a row's links, and ``n_best`` is how many of them have the highest count
    of all pairs with their second id.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "links")
    links = rows.select("_row", F.inline("pairs"))
    counts = links.groupBy("first", "second").agg(F.sum("times").alias("n"))
    highest = F.max("n").over(Window.partitionBy("second"))
    counts = settled(counts.withColumn("best", (F.col("n") == highest).cast("int")))
    sums = frequent_and_rare(links, counts, ["first", "second"], "n").groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.join(sums, "_row", "left").drop("_row", "pairs").fillna(0, ["n_links", "n_best", "count_sum"])
