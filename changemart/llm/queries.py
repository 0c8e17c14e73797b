"""The operators applied to a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.llm import (
    alignment, language, mixing, neighbours, pages, personal, quality, repeats, simhash, tokens, topk, urls, warc,
)
from changemart.session import fresh_work_dir

#: Crawl rules as (host, path, verdict); a host stands for its subdomains as well.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest found vectors of every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 100 = 0"), vectors)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.page_texts(_table(spark, tables_dir, "pages"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    return language.identify(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and their decoded bytes."""
    return tokens.token_digests(_table(spark, tables_dir, "documents"), tokens.read_ranks())


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return topk.exact_top_k(vectors.where("vec_id % 20 = 0"), vectors)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mixture(docs, mixing.length_weight(F.col("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under trusted text, and whether it is kept."""
    return quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal.personal_data(_table(spark, tables_dir, "documents"))


def crawl_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return urls.judge(_table(spark, tables_dir, "pages"), CRAWL_RULES)


#: The run that repeats most, by exact comparison; of equal ones the first.
_STRONGEST = """reduce(runs, CAST(NULL AS struct<start: bigint, length: bigint, period: bigint>), (most, run) ->
    if(most IS NULL OR run.length * most.period > most.length * run.period, run, most))"""


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of the text without them."""
    found = repeats.collapse_runs(docs).selectExpr("doc_id", "runs", "text", f"{_STRONGEST} AS strongest")
    return found.selectExpr(
        "doc_id", "CAST(size(runs) AS bigint) AS n_runs", "strongest.start", "strongest.length", "strongest.period",
        "1000 * strongest.length div strongest.period AS exponent_milli",
        "sha2(array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, with corpus-wide link counts."""
    aligned = alignment.align(_table(spark, tables_dir, "documents"), alignment.read_vocabularies())
    digests = aligned.selectExpr(
        "doc_id", "n_first AS n_a", "n_second AS n_b", "n_groups", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256", "pairs")
    return alignment.with_link_counts(digests).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, equal ones once, and list what the archives hold."""
    folder = fresh_work_dir(spark, "archives")
    warc.archive_pages(_table(spark, tables_dir, "pages"), folder)
    return warc.archived_pages(spark, folder)
