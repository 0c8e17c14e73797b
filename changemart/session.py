"""Session settings and the shared work area.

Every job reads times as UTC calendar days, so the session time zone is pinned to
UTC.  Jobs that write take their output folder as an argument; when none is given
they use a fresh folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and turn adaptive execution on."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.adaptive.enabled", "true") != "true":
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    It is the only place a job writes without being told where, so it must be set
    for the cluster.  A session on one machine that has none gets a scratch folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local["):
        root = tempfile.mkdtemp(prefix="changemart-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; give the job an output folder or set it"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/changemart/{label}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder.

    Later plans start from the kept rows: they stay small, and a lost executor costs no
    recomputation.  Spark drops the files when nothing refers to them any more, if it is
    set to clean checkpoints.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
