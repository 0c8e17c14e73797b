"""Reading the named Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changemart.session import prepare
from changemart.specs import TABLE_SCHEMAS


class Tables:
    """The tables of one folder, each stored as ``<folder>/<name>.parquet``.

    Each table is opened once per instance, so a plan that reads a table in
    several branches shares one relation (and one schema lookup).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, f"{self.folder}/{name}.parquet", name)
        return self._opened[name]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Open a stored table, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(path)
