"""Vectors packed into blocks, so that tasks score many pairs with one matrix product."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 2048
#: Results that a task holds back to combine them.
HELD_ROWS = 1 << 20


def usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``vector`` (doubles) of the rows whose vector is complete and finite.

    Rows without an id, null and empty vectors, and vectors with a null, infinite
    or undefined component are left out.  Equal rows stay as they are.
    """
    return table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    )


def spread(vectors: DataFrame, count: int, rows: int) -> DataFrame:
    """``vectors`` dealt into partitions of about ``rows`` rows."""
    return vectors.repartition(count // rows + 1)


def by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Ids, matrix and rows of each batch, for every vector length in it."""
    for batch in batches:
        lists = batch.column("vector")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size)) if (sizes != size).any() else batch
            matrix = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            yield rows.column("id").to_numpy(), matrix, rows


def block_rows(blocks: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(blocks, schema)


def matrix_of(data: bytes, size: int, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, size)


def scored(
    pairs: DataFrame,
    score: Callable[[dict], tuple[np.ndarray, ...]],
    names: tuple[str, ...],
    kinds: tuple[str, ...],
    combine: Callable[..., tuple[np.ndarray, ...]] | None = None,
) -> DataFrame:
    """Apply ``score`` to each pair of blocks; it returns one array per named column.

    ``combine`` reduces a task's results before they are shuffled.  It is applied
    whenever ``HELD_ROWS`` rows wait, and what it can't reduce is passed on.
    """
    types = {"long": pa.int64(), "double": pa.float64()}

    def rows(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], list(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for row in range(batch.num_rows):
                columns = score({name: batch.column(name)[row].as_py() for name in batch.schema.names})
                if combine is None:
                    yield rows(columns)
                    continue
                held.append(columns)
                if sum(len(columns[0]) for columns in held) > HELD_ROWS:
                    held = [combine(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > HELD_ROWS // 2:
                        yield rows(held.pop())
        if held:
            yield rows(combine(*map(np.concatenate, zip(*held))))

    return pairs.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
