"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
``run`` keeps as Parquet in the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.llm import mixing, personal, quality, simhash, tokens
from changemart.session import fresh_work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that trusted text makes too surprising."""
    return quality.keep_well_formed(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents until every source has its share of words."""
    return mixing.mixed(docs, mixing.length_weight(F.col("text")))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return tokens.encode_texts(docs, tokens.read_ranks())


STAGES = [
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("mixture", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the last one's rows."""
    folder, docs = fresh_work_dir(spark, "corpus"), spark.read.parquet(f"{tables_dir}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
