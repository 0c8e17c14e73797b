"""Reading a snapshot of a source database table over JDBC.

A full refresh reads each seed table with a query.  Large tables are split into
``num_partitions`` ranges of a numeric column so executors read in parallel;
small ones are read in one partition.  The fetch size bounds rows per round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 1000


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """The rows of ``query`` as a DataFrame, split by ``partition_column`` when given."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("fetchsize", str(fetch_size))
    )
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("dbtable", f"({query}) snapshot")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    else:
        reader = reader.option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
