"""Counts of a whole corpus for keys that stand packed in blocks.

A block is what one task holds: some thousand texts, say.  It sends its keys and counts in
sorted order to where all blocks' counts of a key are added up, and gets the sums back in
the same order.  So a key crosses the network in a few bytes, once per block and not once
per text, and no key is hot, as a block sends it only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ANSWER = "block long, part int, sums binary, seen array<long>"
QUESTION = "block long, part int, keys binary, counts binary"


def pack(numbers: np.ndarray) -> bytes:
    """The numbers compressed; their highest bytes stand together, as those are mostly alike.

    Counts, which are ``int64``, take only as many bytes each as the highest of them needs.
    """
    if numbers.dtype == np.int64 and len(numbers) and numbers.min() >= 0:
        numbers = numbers.astype(np.min_scalar_type(numbers.max()))
    raw = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return bytes([numbers.itemsize]) + len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, raw = data[0], pa.decompress(data[9:], int.from_bytes(data[1:9], "little"), "zstd", asbytes=True)
    stored = kind if size == np.dtype(kind).itemsize else f"u{size}"
    return np.frombuffer(raw, np.uint8).reshape(size, -1).T.copy().view(stored).ravel().astype(kind, copy=False)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])


def questions(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each of the ``parts`` of all keys in which the block has some.

    ``keys`` are different, sorted and evenly spread 64-bit numbers, and ``counts`` has a
    row per kind of count and a column per key.
    """
    part = (((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(changes(part))
    spans = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(spans), pa.int64()), pa.array(part[starts]),
         pa.array([pack(np.diff(keys[span], prepend=np.uint64(0))) for span in spans], pa.binary()),
         pa.array([pack(counts[:, span].ravel()) for span in spans], pa.binary())],
        ["block", "part", "keys", "counts"],
    )


def corpus_sums(asked: DataFrame) -> DataFrame:
    """Answers to ``questions``: per block and part the sums over all blocks, in the order of its keys.

    A last kind of count is 1 in one of the blocks that hold a key, and 0 in the others.
    ``seen`` adds up to the number of keys whose first sum is 1, 2, 3, 4, and more than 0.
    """

    def add(rows: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpack(keys, np.uint64), dtype=np.uint64) for keys in rows["keys"].to_pylist()]
        counts = [unpack(c, np.int64).reshape(-1, len(keys)) for c, keys in zip(rows["counts"].to_pylist(), lists)]
        keys, counts = np.concatenate(lists), np.concatenate(counts, axis=1)
        order = np.argsort(keys, kind="stable")
        new = changes(keys[order])
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        sums = np.empty((len(counts) + 1, len(keys)), np.int64)
        for kind, count in enumerate(counts):
            total = np.add.reduceat(count[order], starts)
            sums[kind, order] = total[group]
            if kind == 0:
                seen = [*(int(np.sum(total == k)) for k in (1, 2, 3, 4)), int(np.sum(total > 0))]
        sums[-1, order] = new
        ends = np.cumsum([len(keys) for keys in lists])
        packed = [pack(sums[:, end - len(keys) : end].ravel()) for end, keys in zip(ends, lists)]
        return pa.table({
            "block": rows["block"], "part": rows["part"], "sums": pa.array(packed, pa.binary()),
            "seen": pa.array([seen] + [[0] * 5] * (len(lists) - 1), pa.list_(pa.int64())),
        })

    return asked.groupBy("part").applyInArrow(add, ANSWER)


def answered(rows: pa.Table, kinds: int) -> np.ndarray:
    """The sums for all keys of one block, a row per kind, from its answers."""
    parts = sorted(zip(rows["part"].to_pylist(), rows["sums"].to_pylist()))
    return np.concatenate([unpack(sums, np.int64).reshape(kinds, -1) for _, sums in parts], axis=1)
