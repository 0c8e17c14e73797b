"""A versioned table store over plain Parquet.

A store has a read-only *seed* folder holding one ``<name>.parquet`` per table
(the change log, the watermarks and the warehouse as delivered) and a *work*
folder where runs add data.  Nothing is ever rewritten in place:

* a run writes each table's new rows to a fresh folder
  ``tables/<name>/version=<batch>-<tag>`` and the processed marks of the change
  log to ``log_marks/version=<batch>-<tag>``;
* order facts are laid out in folders by order month inside their version;
* it then commits by writing one ledger row to ``ledger/batch=<batch>``.  The row
  lists the versions it added, tables it replaced outright and, for a loader,
  its new watermark.

Readers take the seed (or a table's latest replacement) plus the versions named
by committed ledger rows, so a failed run is invisible and a retry simply writes
new folders.  The ledger folder of a batch is created once; a second commit of
the same batch fails, which keeps one writer per batch.

A replacement is made from the commits up to some batch, which its ledger row names.
Versions that others append while it is being written have later batches and stay
readable beside it, so a compaction never loses a load or an ingest.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.sources.sinks import counting, write_monthly
from changemart.sources.tables import read_table
from changemart.specs import DELIVERED_TABLES, TABLE_SCHEMAS

#: Rows that one folder of a table laid out by key holds on average, and the most folders.
ROWS_PER_BUCKET, MOST_BUCKETS = 100_000, 1 << 16

#: Tables laid out by order month.
MONTHLY_TABLES = ("fact_orders", "live_facts")

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("pipeline_name", T.StringType(), True),
    T.StructField("previous_event_id", T.LongType(), True),
    T.StructField("last_event_id", T.LongType(), True),
    T.StructField("appended", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("replaced", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("marks", T.StringType(), True),
    T.StructField("log_append", T.StringType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("covers", T.LongType(), True),
])


@dataclass
class Commit:
    """One ledger row."""

    batch_id: int
    pipeline_name: str | None = None
    previous_event_id: int | None = None
    last_event_id: int | None = None
    appended: dict[str, str] = field(default_factory=dict)
    replaced: dict[str, str] = field(default_factory=dict)
    marks: str | None = None
    log_append: str | None = None
    committed_at: datetime | None = None
    #: The last batch that the replaced tables include; by default the one before ``batch_id`` as first given.
    covers: int | None = None


class ReplacedMeanwhile(RuntimeError):
    """Another run has replaced a table since this one read it; run the job again."""


class Store:
    """Seed tables plus committed appended and replaced versions."""

    def __init__(self, spark: SparkSession, seed_dir: str, work_dir: str):
        self.spark = spark
        self.seed_dir = seed_dir.rstrip("/")
        self.work_dir = work_dir.rstrip("/")
        self._commits: list[Commit] | None = None
        self._seeds: dict[str, DataFrame] = {}
        #: Row counts and other figures of each version that this object has written.
        self.written: dict[str, dict] = {}

    # ------------------------------------------------------------------ paths
    def _seed_path(self, name: str) -> str:
        return f"{self.seed_dir}/{name}.parquet"

    def _version_path(self, name: str, version: str) -> str:
        return f"{self.work_dir}/tables/{name}/version={version}"

    def _marks_path(self, version: str) -> str:
        return f"{self.work_dir}/log_marks/version={version}"

    def _ledger_path(self, batch_id: int) -> str:
        return f"{self.work_dir}/ledger/batch={batch_id:012d}"

    # ----------------------------------------------------------------- ledger
    def commits(self) -> list[Commit]:
        """Committed ledger rows in batch order (a small table, one row per run)."""
        if self._commits is None:
            try:
                rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.work_dir}/ledger").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._commits = sorted(
                (Commit(
                    batch_id=r.batch_id, pipeline_name=r.pipeline_name,
                    previous_event_id=r.previous_event_id, last_event_id=r.last_event_id,
                    appended=dict(r.appended or {}), replaced=dict(r.replaced or {}),
                    marks=r.marks, log_append=r.log_append, committed_at=r.committed_at,
                    covers=r.covers,
                ) for r in rows),
                key=lambda c: c.batch_id,
            )
        return self._commits

    def next_batch_id(self) -> int:
        commits = self.commits()
        return (commits[-1].batch_id + 1) if commits else 1

    def new_version(self, batch_id: int) -> str:
        return f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    # ---------------------------------------------------------------- readers
    def seed(self, name: str) -> DataFrame:
        if name not in self._seeds:
            self._seeds[name] = read_table(self.spark, self._seed_path(name), name)
        return self._seeds[name]

    def reader(self, staged: dict[str, str] | None = None):
        """A ``name -> DataFrame`` reader of the committed tables plus ``staged`` versions.

        Used to check a batch's staged writes before committing them.
        """
        def read(name: str) -> DataFrame:
            df = self.table(name)
            if staged and name in staged:
                df = df.unionByName(self._files(name).schema(df.schema).parquet(self._version_path(name, staged[name])))
            return df
        return read

    def _files(self, name: str) -> DataFrameReader:
        """A reader of a table's version folders, which may be empty or hold folders by month."""
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return reader.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else reader

    def version(self, name: str, version: str) -> DataFrame:
        """One written version of a table."""
        return self._files(name).parquet(self._version_path(name, version))

    def table(self, name: str) -> DataFrame:
        """A table as committed: its base plus every version appended since."""
        base = self._base(name)
        if base:
            rows = self._files(name).parquet(self._version_path(name, base.replaced[name]))
        else:
            rows = self._seed_or_none(name)
        later = [c for c in self.commits() if c.batch_id > (base.covers if base else 0)]
        parts = [self._version_path(name, c.appended[name]) for c in later if name in c.appended]
        if name == "change_log":
            parts += [self._version_path(name, c.log_append) for c in later if c.log_append]
        if rows is None:
            if not parts:
                raise KeyError(f"table {name!r} has no seed and no committed version")
            return self._files(name).parquet(*parts)
        return rows.unionByName(self._files(name).schema(rows.schema).parquet(*parts)) if parts else rows

    def _seed_or_none(self, name: str) -> DataFrame | None:
        if name not in DELIVERED_TABLES:
            return None
        try:
            return self.seed(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _base(self, name: str) -> Commit | None:
        """The commit that last replaced a table."""
        return max((c for c in self.commits() if name in c.replaced), key=lambda c: c.batch_id, default=None)

    def has_table(self, name: str) -> bool:
        try:
            self.table(name)
            return True
        except KeyError:
            return False

    def commits_since(self, name: str) -> list[Commit] | None:
        """The commits that a table's last replacement does not include; None if it was never replaced."""
        base = self._base(name)
        return base and [c for c in self.commits() if c.batch_id > base.covers and c is not base]

    def is_replaced(self, name: str) -> bool:
        """Whether some commit has replaced a table."""
        return self._base(name) is not None

    def change_log(self) -> DataFrame:
        """The change log with the processed flags of committed batches applied.

        Marks that the log's last replacement includes are not joined again.
        """
        log = self.table("change_log")
        base = self._base("change_log")
        marks = [self._marks_path(c.marks) for c in self.commits() if c.marks and c.batch_id > (base.covers if base else 0)]
        if not marks:
            return log
        marked = (
            self.spark.read.parquet(*marks)
            .groupBy("event_id").agg(F.min("processed_at").alias("_marked_at"))
        )
        cols = log.columns
        joined = log.join(marked, "event_id", "left")
        return joined.select(*[
            (F.col("processed") | F.col("_marked_at").isNotNull()).alias("processed")
            if c == "processed" else
            F.coalesce(F.col("processed_at"), F.col("_marked_at")).alias("processed_at")
            if c == "processed_at" else F.col(c)
            for c in cols
        ])

    def watermarks(self) -> DataFrame:
        """One row per pipeline: the seed watermark moved by committed batches."""
        seed = self.seed("load_watermarks")
        rows = [
            (c.pipeline_name, c.last_event_id, c.committed_at, c.batch_id)
            for c in self.commits() if c.pipeline_name is not None and c.last_event_id is not None
        ]
        if not rows:
            return seed
        moves = self.spark.createDataFrame(
            rows, "pipeline_name string, last_event_id bigint, updated_at timestamp, batch_id bigint",
        )
        first = moves.groupBy("pipeline_name").agg(F.min("updated_at").alias("first_at"))
        latest = (
            moves.groupBy("pipeline_name")
            .agg(F.max_by(F.struct("last_event_id", "updated_at"), "batch_id").alias("m"))
            .select("pipeline_name", "m.last_event_id", "m.updated_at")
            .join(first, "pipeline_name")
        )
        merged = (
            seed.alias("s").join(latest.alias("l"), "pipeline_name", "full")
            .select(
                "pipeline_name",
                F.coalesce("l.last_event_id", "s.last_event_id").alias("last_event_id"),
                F.coalesce("s.initialized_at", "l.first_at").alias("initialized_at"),
                F.coalesce("l.updated_at", "s.updated_at").alias("updated_at"),
            )
        )
        return merged

    # ---------------------------------------------------------------- writers
    def stage(self, name: str, df: DataFrame, batch_id: int, like: DataFrame | None = None,
              figures: dict[str, Column] | None = None) -> str:
        """Write ``df`` as a new, not yet committed version of table ``name``.

        Columns are cast to the schema of ``like`` (default: the table itself); a
        table without any stored version takes ``df``'s schema.  The write itself counts
        its rows: ``written[version]`` has ``rows`` and the aggregates asked for in ``figures``.
        """
        version = self.new_version(batch_id)
        if like is None and self.has_table(name):
            like = self.table(name)
        out = df if like is None else df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])
        path = self._version_path(name, version)
        if name in MONTHLY_TABLES:
            self.written[version] = write_monthly(out, path, figures)
        else:
            out, counted = counting(out, figures)
            out.write.mode("errorifexists").parquet(path)
            self.written[version] = counted.get
        return version

    def stage_by_key(self, name: str, df: DataFrame, key: str, batch_id: int, rows: int) -> str:
        """As ``stage``, in folders by a hash of the text column ``key``, which is not stored.

        ``rows``, about how many there are, decides the number of folders; the version's name states it.
        """
        buckets = min(1 << (rows // ROWS_PER_BUCKET).bit_length(), MOST_BUCKETS)
        version = f"{self.new_version(batch_id)}-by{buckets}"
        laid_out, counted = counting(
            df.withColumn("_bucket", _bucket(key, buckets)).drop(key).hint("rebalance", F.col("_bucket")).sortWithinPartitions("_bucket"))
        laid_out.write.mode("errorifexists").partitionBy("_bucket").parquet(self._version_path(name, version))
        self.written[version] = counted.get
        return version

    def rows_of_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Those rows of a table laid out by key that share a folder with one of ``keys`` (one text column).

        At most one number per folder reaches the driver.
        """
        version = self._base(name).replaced[name]
        buckets, path = int(version.rpartition("-by")[2]), self._version_path(name, version)
        stored = self.version(name, version)
        if buckets == 1:
            return stored
        wanted = [row[0] for row in keys.select(_bucket(keys.columns[0], buckets)).distinct().collect()]
        rows = self.spark.read.schema(T.StructType([*stored.schema.fields, T.StructField("_bucket", T.IntegerType())])).parquet(path)
        return rows.where(F.col("_bucket").isin(wanted)).drop("_bucket")

    def stage_marks(self, event_ids: DataFrame, processed_at: datetime, batch_id: int) -> str:
        """Write the event ids a commit marks processed, with one shared time; counted like ``stage``."""
        version = self.new_version(batch_id)
        marks, counted = counting(
            event_ids.select(F.col("event_id").cast("bigint")).withColumn("processed_at", F.lit(processed_at).cast("timestamp")))
        marks.write.mode("errorifexists").parquet(self._marks_path(version))
        self.written[version] = counted.get
        return version

    def commit(self, commit: Commit) -> Commit:
        """Publish a batch: one ledger row makes all its staged versions visible.

        If another run has taken the batch id meanwhile, the next free one is used.  What
        that run appended stays visible.  A commit of the same pipeline in between, or one
        that replaced the same table, makes this one fail, as it was built on an older state.
        """
        if commit.committed_at is None:
            commit.committed_at = datetime.now(timezone.utc)
        if commit.covers is None:
            commit.covers = commit.batch_id - 1
        while True:
            try:
                self._write_ledger(commit)
                return commit
            except AnalysisException as error:
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                self._commits = None
                since = [c for c in self.commits() if c.batch_id > commit.covers]
                if commit.pipeline_name and any(c.pipeline_name == commit.pipeline_name for c in since):
                    raise
                replaced = sorted({name for c in since for name in c.replaced} & commit.replaced.keys())
                if replaced:
                    raise ReplacedMeanwhile(", ".join(replaced)) from error
                commit.batch_id = max(self.next_batch_id(), commit.batch_id + 1)

    def _write_ledger(self, commit: Commit) -> None:
        row = (
            commit.batch_id, commit.pipeline_name, commit.previous_event_id,
            commit.last_event_id, commit.appended, commit.replaced, commit.marks,
            commit.log_append, commit.committed_at, commit.covers,
        )
        (self.spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(self._ledger_path(commit.batch_id)))
        self._commits = None


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int").alias("_bucket")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
