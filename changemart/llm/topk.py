"""Exact top-k search by inner product, through histograms of all scores.

Vectors are scaled and floored to integers, so scores are exact.  Every query is
scored against every row, block by block.  A first pass counts scores per query in
wide bins and finds the bin that holds the k-th best; further passes divide that
bin until the k-th value itself is known; the last pass returns the rows that reach
it.  What is shuffled are counts, and in the end k rows per query, never all scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from changemart.llm.tasks import settled
from changemart.llm.vectors import ROWS_PER_BLOCK, by_size, block_rows, matrix_of, scored, spread, usable

SCALE = 64
#: Each pass tells this many bits more of the k-th value.
BITS_PER_PASS = 8
_ANY = -(1 << 62)

_BLOCK = pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("data", pa.binary()), ("low", pa.binary()), ("most", pa.float64())])


def _packed(vectors: DataFrame, scale: int) -> DataFrame:
    """Blocks of integer vectors; ``low`` is each row's least score of interest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix, rows in by_size(batches):
            whole, low = np.floor(matrix * scale), rows.column("low").to_numpy()
            for at in range(0, len(ids), ROWS_PER_BLOCK):
                part = slice(at, at + ROWS_PER_BLOCK)
                most = float((whole[part] ** 2).sum(1).max())
                block = {"size": whole.shape[1], "ids": ids[part].tobytes(), "data": whole[part].tobytes(), "low": low[part].tobytes(), "most": most}
                yield block_rows([block], _BLOCK)

    return vectors.mapInArrow(pack, "size int, ids binary, data binary, low binary, most double")


def _scores(pair: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids, least scores and the score matrix of a pair of blocks.

    A query's score with itself is set below every other.
    """
    queries, rows = matrix_of(pair["data"], pair["size"]), matrix_of(pair["row_data"], pair["size"])
    query_ids, row_ids = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["row_ids"], np.int64)
    if pair["most"] * pair["row_most"] < 2.0**104:
        scores = (queries @ rows.T).astype(np.int64)
    else:  # beyond exact doubles
        scores = queries.astype(np.int64) @ rows.astype(np.int64).T
    order = np.argsort(row_ids, kind="stable")
    first, last = (np.searchsorted(row_ids[order], query_ids, side) for side in ("left", "right"))
    for query in np.flatnonzero(last > first):
        scores[query, order[first[query] : last[query]]] = 2 * _ANY
    return query_ids, row_ids, np.frombuffer(pair["low"], np.int64), scores


def _counts(pair: dict, k: int, shift: int) -> tuple[np.ndarray, ...]:
    """Scores per query and bin; those below the block's own k-th best cannot matter."""
    query_ids, row_ids, low, scores = _scores(pair)
    if scores.shape[1] > k:
        low = np.maximum(low, np.partition(scores, -k, axis=1)[:, -k] >> shift << shift)
    query, row = np.nonzero(scores >= low[:, None])
    bins, counts = np.unique(np.stack([query, scores[query, row] >> shift]), axis=1, return_counts=True)
    return query_ids[bins[0]], bins[1], counts


def _reaching(pair: dict, k: int) -> tuple[np.ndarray, ...]:
    """Rows above each query's k-th score, and of those that equal it the k smallest ids."""
    query_ids, row_ids, low, scores = _scores(pair)
    query, row = np.nonzero(scores >= low[:, None])
    values, ids = scores[query, row], row_ids[row]
    order = np.lexsort((ids, -values, query))
    query, values, ids = query[order], values[order], ids[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = rank < k
    return query_ids[query[best]], ids[best], values[best]


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int = 20, scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` best rows by integer inner product of ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id.  A query is not matched with rows of its own id.  Incomplete vectors
    take no part, vectors of different lengths never meet, and a query with fewer
    than ``k`` partners has all of them.  Repeated rows are all returned.
    """
    columns = (id_column, vector_column)
    whole = settled(usable(rows, *columns).withColumn("low", F.lit(_ANY)))
    asked = settled(usable(queries, *columns))
    count, asked_count = whole.count(), asked.count()
    groups = count // (4 * ROWS_PER_BLOCK) + 1
    packed = settled(_packed(spread(whole, count, ROWS_PER_BLOCK), scale)).select(
        F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("group"), "size", *(F.col(c).alias(f"row_{c}") for c in ("ids", "data", "most"))
    )
    longest = packed.agg(F.max("row_most")).first()[0] or 1.0

    def pairs(low: DataFrame | None) -> DataFrame:
        known = asked.withColumn("low", F.lit(_ANY)) if low is None else asked.join(low, "id")
        blocks = settled(_packed(spread(known.select("id", "vector", "low"), asked_count, ROWS_PER_BLOCK), scale))
        return blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(packed, ["group", "size"])

    low, shift = None, max(0, int(longest).bit_length() + 1 - BITS_PER_PASS)
    while True:
        counts = scored(pairs(low), lambda pair, s=shift: _counts(pair, k, s), ("id", "bin", "n"), ("long", "long", "long"))
        bins = counts.where(f"bin > {_ANY >> shift}").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        above = F.coalesce(F.sum("n").over(W.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        low = settled(
            bins.withColumn("above", above).where(F.col("above") < k).groupBy("id").agg((F.min("bin") * (1 << shift)).alias("low"))
        )
        if not shift:
            break
        shift = max(0, shift - BITS_PER_PASS)
    best = scored(pairs(low), lambda pair: _reaching(pair, k), ("query_id", "vec_id", "score"), ("long", "long", "long"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
