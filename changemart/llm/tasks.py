"""Shared steps: tables kept between stages, and Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.session import fresh_work_dir, shared_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the kept rows, so a lost executor costs no recomputation and
    an expensive scan runs once however often its result is used.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """As ``settled``, but kept as Parquet, which takes far less room for lists of numbers."""
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark drops the shuffle files of each query as soon as it has run.

    Without this they stay until the driver happens to collect its garbage, so a job of
    many kept steps would hold the files of all of them at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_turn(slices: Iterable[DataFrame], label: str) -> DataFrame:
    """All rows of ``slices``, computed one after the other and kept as Parquet.

    Within ``brief_shuffles`` only one slice's shuffle files exist at a time.
    """
    path = None
    for done in slices:
        path = path or fresh_work_dir(done.sparkSession, label)
        done.write.mode("append").parquet(path)
    return done.sparkSession.read.schema(done.schema).parquet(path)


@contextmanager
def briefly_in_turn(slices: Iterable[DataFrame], label: str) -> Iterator[DataFrame]:
    """As ``in_turn``, but the rows are removed at the end of the block."""
    spark = SparkSession.active()
    path = fresh_work_dir(spark, label)
    for done in slices:
        done.write.mode("append").parquet(path)
    yield spark.read.schema(done.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def lean_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand texts to Python in small batches.

    Texts differ in length by orders of magnitude; bounded batches keep what a
    worker holds at once small beside the executor's heap.
    """
    for name, most in (("maxRecordsPerBatch", "1000"), ("maxBytesPerBatch", "8m")):
        df.sparkSession.conf.set(f"spark.sql.execution.arrow.{name}", most)
    return df


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column, null as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


def by_slices(
    work: Callable[[pa.RecordBatch], pa.RecordBatch], rows: int = 1000
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that hands ``work`` at most ``rows`` rows at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield work(batch.slice(start, rows))

    return run


def small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """A per-group table marked for broadcast once its row count is known to be small.

    Beyond ``max_rows`` it is returned as it is, and Spark chooses the join.
    """
    kept = settled(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def frequent_and_rare(rows: DataFrame, values: DataFrame, keys: list[str], count: str, most: int = 1 << 20) -> DataFrame:
    """``rows`` joined with the ``values`` of their ``keys``, hot keys without a shuffle.

    ``values`` has each key once, with its ``count`` among all rows.  Keys that hold more
    than one in ``most`` of the total are fewer than ``most`` at any size of the corpus;
    they are sent to all tasks.  Rows with other keys are joined by shuffle.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(values.where(F.col(count) > total / most))
    rare = rows.join(frequent.select(*keys), keys, "left_anti").join(values.where(F.col(count) <= total / most), keys)
    return rows.join(frequent, keys).unionByName(rare)
