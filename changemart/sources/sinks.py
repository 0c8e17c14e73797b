"""Sinks: month-partitioned fact folders and JSON-lines exports.

Both write from the executors.  Month layout gathers each month's rows before
writing; adaptive execution splits a month holding a large share of the rows over
many tasks and merges small months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.functions.calendar import month_number_key

# Timestamps in exports: milliseconds and an explicit UTC offset.
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'+00:00'"


def counting(df: DataFrame, figures: dict[str, Column] | None = None) -> tuple[DataFrame, Observation]:
    """``df`` and what its next action will see: ``rows`` and any other aggregates asked for."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in (figures or {}).items()]), seen


def write_monthly(df: DataFrame, path: str, figures: dict[str, Column] | None = None) -> dict:
    """Write order facts in folders by ``order_month``, rows sorted by order and product key.

    Returns the number of ``rows`` written and the aggregates asked for in ``figures``.
    """
    laid_out = (df.withColumn("order_month", month_number_key(F.col("order_date")))
                .hint("rebalance", F.col("order_month"))
                .sortWithinPartitions("order_month", "order_id", "product_key"))
    laid_out, counted = counting(laid_out, figures)
    laid_out.write.mode("errorifexists").partitionBy("order_month").parquet(path)
    return counted.get


def export_value(field: T.StructField) -> Column:
    """A column as it appears in an export: exact decimal text, UTC millisecond times."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return c.cast("string").alias(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, EXPORT_TIME_FORMAT).alias(field.name)
    return c.alias(field.name)


def json_line(df: DataFrame) -> Column:
    """One JSON object per row with every column, NULLs written as null."""
    return F.to_json(F.struct(*[export_value(f) for f in df.schema.fields]), {"ignoreNullFields": "false"})


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row as text lines."""
    df.select(json_line(df).alias("value")).write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as ``order_id, product_key, line``."""
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", "$.order_id").cast("bigint").alias("order_id"),
        F.get_json_object("value", "$.product_key").cast("bigint").alias("product_key"),
        F.col("value").alias("line"),
    )
