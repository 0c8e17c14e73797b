"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash table projects vectors on a few random directions and cuts each projection
into ranges; the ranges a vector falls in name its bucket.  Projections are p-stable:
how far a neighbour at distance r lands from the query on a direction follows a
normal law whose width grows with r.  That gives every bucket a chance to hold the
neighbour.  Each query visits buckets from the likeliest on until their chances add up
to enough.  How much that is comes from some queries that are compared with every row:
the visits must find the wanted share of their true neighbours.  Candidates are ranked
by their exact distance.

Buckets are shuffled in parts of many buckets, so that a query is sent once to a part
instead of once to each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from changemart.llm.tasks import settled
from changemart.llm.vectors import block_rows, by_size, matrix_of, scored, usable

#: The index learns its centre and ranges from about this many rows, chosen by the
#: hash of their ids.  Every row is indexed.
SAMPLE_ROWS = 8192
#: About so many queries are compared with every row, to set how many buckets are visited.
TRIALS = 256
ROWS_PER_BUCKET = 800
#: Parts that the buckets are shuffled in: at least so many, and more for larger tables.
PARTS, ROWS_PER_PART = 64, 1 << 18
#: Rows that a task packs together, and the most rows and queries of a block.
HELD_VECTORS, ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 1 << 18, 1 << 14, 1 << 13
PAIRS_AT_ONCE = 1 << 17

_ROWS = pa.schema([("part", pa.int64()), ("row_ids", pa.binary()), ("row_buckets", pa.binary()), ("row_data", pa.binary())])
_ROWS_SQL = "part long, row_ids binary, row_buckets binary, row_data binary"
_QUERIES = pa.schema([("part", pa.int64()), ("ids", pa.binary()), ("limits", pa.binary()), ("visits", pa.binary()), ("data", pa.binary())])
_QUERIES_SQL = "part long, ids binary, limits binary, visits binary, data binary"

_normal = np.vectorize(lambda z: 0.5 * (1 + erf(z / sqrt(2))), otypes=[float])


@dataclass(frozen=True)
class Index:
    """Directions per table, the inner edges of the ranges, and the fitted scale."""

    centre: np.ndarray
    directions: np.ndarray
    edges: np.ndarray
    total: float
    parts: int
    pull: float = 0.0
    enough: float = np.inf

    @property
    def buckets(self) -> int:
        return (self.edges.shape[2] + 1) ** self.edges.shape[1]

    @property
    def buckets_per_part(self) -> int:
        return -(-self.buckets // self.parts)

    def places(self, matrix: np.ndarray) -> np.ndarray:
        """Projections, table by row by direction."""
        return np.einsum("rd,tfd->trf", matrix - self.centre, self.directions, optimize=True)

    def bucket(self, matrix: np.ndarray) -> np.ndarray:
        """The bucket of each row, table by row."""
        ranges = (self.places(matrix)[..., None] >= self.edges[:, None]).sum(-1)
        return ranges @ (self.edges.shape[2] + 1) ** np.arange(ranges.shape[2])[::-1]

    def chances(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Table by table, the chance of each bucket (row by bucket) to hold a row's neighbour."""
        width = max(sqrt(self.total * (1 - self.pull**2)), 1e-9 * sqrt(self.total))
        for places, edges in zip(self.places(matrix), self.edges):
            below = _normal((edges - self.pull * places[..., None]) / width)
            below = np.concatenate([np.zeros((*below.shape[:2], 1)), below, np.ones((*below.shape[:2], 1))], -1)
            shares, joint = np.diff(below), np.ones((len(matrix), 1))
            for function in range(shares.shape[1]):
                joint = (joint[:, :, None] * shares[:, function][:, None, :]).reshape(len(matrix), -1)
            yield joint

    def likelier(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Table by table, the summed chance of the buckets that a row visits before each bucket."""
        for joint in self.chances(matrix):
            order = np.argsort(-joint, 1, kind="stable")
            ranked, before = np.take_along_axis(joint, order, 1), np.empty_like(joint)
            np.put_along_axis(before, order, np.cumsum(ranked, 1) - ranked, 1)
            yield before


def fit(sample: np.ndarray, tables: int, functions: int, ranges: int, parts: int, seed: int = 11) -> Index:
    """Directions, and ranges that hold equal shares of ``sample``."""
    rng = np.random.default_rng(seed)
    centre, size = sample.mean(0), sample.shape[1]
    moved = sample - centre
    total = float((moved**2).sum(1).mean()) or 1.0
    directions = rng.normal(size=(tables, functions, size))
    if functions <= size:  # directions at right angles tell more than others
        directions = np.linalg.qr(directions.transpose(0, 2, 1))[0].transpose(0, 2, 1) * sqrt(size)
    places = np.einsum("rd,tfd->tfr", moved, directions, optimize=True)
    edges = np.quantile(places, np.arange(1, ranges) / ranges, axis=2).transpose(1, 2, 0)
    return Index(centre, directions, edges, total, min(parts, ranges**functions))


def _best(query: np.ndarray, row: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Where the k nearest different rows of each query stand."""
    order = np.lexsort((row, distance, query))
    query, row = query[order], row[order]
    again = np.zeros(len(order), bool)
    again[1:] = (query[1:] == query[:-1]) & (row[1:] == row[:-1])
    order, query = order[~again], query[~again]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def _limits(ids: np.ndarray, matrix: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int, seen: np.ndarray | bool = True) -> np.ndarray:
    """The squared distance of each query's k-th nearest row of the sample, among those that it has ``seen``.

    The k nearest of all rows that it sees lie no farther.
    """
    if len(sample) < k:
        return np.full(len(ids), np.inf)
    some = matrix.astype(float)
    squares = (some**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * some @ sample.T
    squares[(ids[:, None] == sample_ids) | ~np.broadcast_to(seen, squares.shape)] = np.inf
    return np.partition(squares, k - 1, 1)[:, k - 1]


class _Search:
    """Finds rows within the queries' limits by a product in single precision, then measures them exactly."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, limits: np.ndarray, row_ids: np.ndarray, rows: np.ndarray):
        self.ids, self.queries, self.row_ids, self.rows = ids, queries, row_ids, rows
        scale = max(float(np.abs(queries).max()), float(np.abs(rows).max())) or 1.0
        left, right = queries / scale, rows / scale
        own, lengths = (left.astype(float) ** 2).sum(1), (right.astype(float) ** 2).sum(1)
        # left @ right is half of what the squared distance lacks to the query's squared length.
        self.left = np.column_stack([left, np.ones(len(left))]).astype(np.float32)
        self.right = np.column_stack([right, -lengths / 2]).astype(np.float32)
        slack = 2 * (rows.shape[1] + 8) * np.finfo(np.float32).eps * (own + lengths.max())
        self.least = ((own - limits / scale**2) / 2 - slack).astype(np.float32)[:, None]

    def pairs(self, some: np.ndarray, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, row and distance for ``some`` queries and the rows from ``start`` to ``end``."""
        step = max(1, PAIRS_AT_ONCE // (end - start))
        for at in range(0, len(some), step):
            part = some[at : at + step]
            close = np.flatnonzero(self.left[part] @ self.right[start:end].T >= self.least[part])
            query, row = part[close // (end - start)], start + close % (end - start)
            other = self.ids[query] != self.row_ids[row]
            query, row = query[other], row[other]
            exact = np.sqrt(((self.queries[query].astype(float) - self.rows[row]) ** 2).sum(1))
            yield query, row, exact


def _together(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    none = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return tuple(map(np.concatenate, zip(none, *found)))


def _calibrated(index: Index, rows: DataFrame, ids: np.ndarray, trials: np.ndarray, limits: np.ndarray, k: int, recall: float) -> Index:
    """``index`` with the summed chance up to which buckets are visited.

    The trials are compared with every row.  The visits must find ``recall`` of their
    true neighbours, and one standard error more.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty((0, len(index.edges)), np.int64)]
        for row_ids, matrix, _ in by_size(batches):
            search = _Search(ids, trials, limits, row_ids, matrix)
            query, row, exact = _together(list(search.pairs(np.arange(len(ids)), 0, len(row_ids))))
            best = _best(query, row_ids[row], exact, k)
            query, row, exact = query[best], row[best], exact[best]
            bucket = index.bucket(matrix[row]).T
            held = [np.concatenate(both) for both in zip(held, (query, row_ids[row], exact, bucket))]
            best = _best(*held[:3], k)
            held = [column[best] for column in held]
        yield pa.RecordBatch.from_arrays([*map(pa.array, held[:3]), pa.array(held[3].tolist(), pa.list_(pa.int64()))], ["trial", "id", "score", "buckets"])

    found = rows.mapInArrow(compare, "trial long, id long, score double, buckets array<long>")
    place = F.row_number().over(W.partitionBy("trial").orderBy("score", "id"))
    true = found.withColumn("place", place).where(F.col("place") <= k).select("trial", "score", "buckets").collect()
    if not true or recall >= 1:
        return index
    trial, buckets = np.array([row.trial for row in true]), np.array([row.buckets for row in true])
    pull = 1 - np.mean([row.score**2 for row in true]) / (2 * index.total)
    index = replace(index, pull=float(np.clip(pull, 0, 1)))
    before = np.min([before[trial, buckets[:, table]] for table, before in enumerate(index.likelier(trials))], 0)
    wanted = min(1.0, recall + sqrt(recall * (1 - recall) / len(ids)))
    return replace(index, enough=float(np.quantile(before, wanted, method="higher")))


def _needed(ids: np.ndarray, matrix: np.ndarray, k: int) -> np.ndarray:
    """Where rows stand that can be among the k nearest: of equal vectors the k + 1 smallest ids, as one may be the query's."""
    whole_rows = np.ascontiguousarray(matrix).view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    group = np.unique(whole_rows, return_inverse=True)[1]
    order = np.lexsort((ids, group))
    again = np.zeros(len(order), bool)
    again[1:] = (np.diff(group[order]) == 0) & (np.diff(ids[order]) == 0)
    order = order[~again]
    return order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) <= k]


def _stored(vectors: DataFrame, index: Index, k: int) -> DataFrame:
    """Every vector in its bucket of each table, in blocks of one part."""

    def blocks(ids: np.ndarray, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        needed = _needed(ids, matrix, k)
        ids, matrix = ids[needed], matrix[needed]
        for table, bucket in enumerate(index.bucket(matrix)):
            order = np.argsort(bucket, kind="stable")
            part, inner = np.divmod(bucket[order], index.buckets_per_part)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for first, last in zip(cuts[:-1], cuts[1:]):
                for start in range(first, last, ROWS_PER_BLOCK):
                    end = min(start + ROWS_PER_BLOCK, last)
                    rows = order[start:end]
                    yield block_rows([{
                        "part": table * index.parts + int(part[start]), "row_ids": ids[rows].tobytes(),
                        "row_buckets": inner[start:end].astype(np.int32).tobytes(), "row_data": matrix[rows].tobytes()}], _ROWS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for ids, matrix, _ in by_size(batches):
            held.append((ids, matrix))
            if sum(len(ids) for ids, _ in held) >= HELD_VECTORS:
                together, held = tuple(map(np.concatenate, zip(*held))), []
                yield from blocks(*together)
        if held:
            yield from blocks(*map(np.concatenate, zip(*held)))

    return vectors.mapInArrow(pack, _ROWS_SQL)


def _probes(vectors: DataFrame, index: Index, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> DataFrame:
    """Every query in the parts it visits, with a bit for each bucket there."""

    def visits(ids: np.ndarray, matrix: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """The queries' limits, and table by table their visited buckets as bits by row and part."""
        visited = [before <= index.enough for before in index.likelier(matrix)]
        seen = np.any([table[:, place] for table, place in zip(visited, places)], 0)
        room = index.parts * index.buckets_per_part - index.buckets
        bits = [np.pad(table, ((0, 0), (0, room))).reshape(len(ids), index.parts, -1) for table in visited]
        return _limits(ids, matrix, sample_ids, sample, k, seen), *(np.packbits(table, axis=2) for table in bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = index.bucket(sample)
        for all_ids, all_rows, _ in by_size(batches):
            for at in range(0, len(all_ids), QUERIES_PER_BLOCK):
                ids, matrix = all_ids[at : at + QUERIES_PER_BLOCK], all_rows[at : at + QUERIES_PER_BLOCK]
                slices = [visits(ids[start : start + 256], matrix[start : start + 256], places) for start in range(0, len(ids), 256)]
                limits, *tables = map(np.concatenate, zip(*slices))
                for table, bits in enumerate(tables):
                    for part in range(index.parts):
                        rows = np.flatnonzero(bits[:, part].any(1))
                        if len(rows):
                            yield block_rows([{
                                "part": table * index.parts + part, "ids": ids[rows].tobytes(), "limits": limits[rows].tobytes(),
                                "visits": bits[rows, part].tobytes(), "data": matrix[rows].tobytes()}], _QUERIES)

    return vectors.mapInArrow(pack, _QUERIES_SQL)


def _closest(pair: dict, k: int, size: int, kind: type) -> tuple[np.ndarray, ...]:
    """The k nearest rows of a block to each query, among the buckets that it visits."""
    ids, row_ids = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["row_ids"], np.int64)
    search = _Search(ids, matrix_of(pair["data"], size, kind), np.frombuffer(pair["limits"]), row_ids, matrix_of(pair["row_data"], size, kind))
    visits = np.unpackbits(np.frombuffer(pair["visits"], np.uint8).reshape(len(ids), -1), axis=1).T
    buckets, found = np.frombuffer(pair["row_buckets"], np.int32), []
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    for start, end in zip(cuts[:-1], cuts[1:]):
        found.extend(search.pairs(np.flatnonzero(visits[buckets[start]]), start, end))
    query, row, distance = _together(found)
    best = _best(query, row_ids[row], distance, k)
    return ids[query[best]], row_ids[row[best]], distance[best]


def _merged(query: np.ndarray, row: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest different rows of each query among what several blocks gave."""
    best = _best(query, row, distance, k)
    return query[best], row[best], distance[best]


def _some(vectors: DataFrame, count: int, rows: int) -> list:
    """About ``rows`` of the vectors, chosen by the hash of their ids; all, if there are no more."""
    share = min(1.0, rows / max(count, 1))
    return vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * rows).collect()


def nearest(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    recall: float = 0.93,
    tables: int = 1,
    functions: int | None = None,
    ranges: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` nearest found rows by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance;
    ties go to the smaller id.  A query is not matched with rows of its own id.
    Null, zero and incomplete vectors take no part, nor do vectors of another length
    than most of the fitted sample.  A repeated row counts once.  ``functions`` and
    ``ranges`` set how fine the buckets are; by default their number grows with the
    table, up to 4,096.  Further ``tables`` pay where near rows are much nearer than others.
    """
    present = "exists(vector, x -> x <> 0)"
    single = all(table.schema[vector_column].dataType.simpleString() == "array<float>" for table in (queries, rows))
    vector, kind = F.col("vector").cast("array<float>" if single else "array<double>"), np.float32 if single else np.float64
    whole, asked = (usable(table, id_column, vector_column).where(present).select("id", vector.alias("vector")) for table in (rows, queries))
    whole, asked = settled(whole), settled(asked)
    count, questions = whole.count(), asked.count()
    sample = _some(whole, count, SAMPLE_ROWS)
    sizes = [len(row.vector) for row in sample] or [1]
    size = max(set(sizes), key=lambda s: (sizes.count(s), s))
    known = {row.id: row.vector for row in sample if len(row.vector) == size} or {0: [0.0] * size}
    sample_ids, sample_rows = np.array(list(known), np.int64), np.array(list(known.values()), float)
    functions = functions or int(np.clip(np.log2(max(count, 1) / ROWS_PER_BUCKET), 2, 12))
    index = fit(sample_rows, tables, functions, ranges, max(PARTS, count // ROWS_PER_PART))
    whole, asked = (table.where(F.size("vector") == size) for table in (whole, asked))
    trials = _some(asked, questions, TRIALS)
    if trials:
        trial_ids, trial_rows = np.array([row.id for row in trials]), np.array([row.vector for row in trials], kind)
        limits = _limits(trial_ids, trial_rows, sample_ids, sample_rows, k)
        index = _calibrated(index, whole, trial_ids, trial_rows, limits, k, recall)
    stored = _stored(whole.coalesce(max(16, count // HELD_VECTORS + 1)), index, k)
    probes = _probes(asked.coalesce(questions // QUERIES_PER_BLOCK + 1), index, sample_ids, sample_rows, k)
    found = scored(stored.join(probes, "part"), lambda pair: _closest(pair, k, size, kind), ("query_id", "vec_id", "score"), ("long", "long", "double"), lambda *found: _merged(*found, k))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
