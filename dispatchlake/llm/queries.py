"""The corpus operators applied to the tables of one folder, with production settings.

Each function takes (spark, data_dir), where data_dir holds ``documents``, ``pages``,
``labels``, ``benchmark``, ``embeddings`` and ``conversations`` as Parquet, works on whole tables and returns every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.llm.decontamination import benchmark_passages
from dispatchlake.llm.embeddings import near_duplicate_vectors
from dispatchlake.llm.html_text import extract_main_text
from dispatchlake.llm.language import identify_languages
from dispatchlake.llm.licenses import scan_licences
from dispatchlake.llm.mixing import mix_counts
from dispatchlake.llm.quality_model import score_quality
from dispatchlake.llm.quality_rules import apply_quality_rules
from dispatchlake.llm.secrets import secret_report
from dispatchlake.llm.simhash import near_duplicate_groups
from dispatchlake.llm.staging import in_fold
from dispatchlake.llm.toxicity import score_toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, judged by how their values are spread over the sources."""
    return secret_report(table(spark, data_dir, "documents"))


def _with_held_out(scored: DataFrame, folds: int, fold: int, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", in_fold(F.col("doc_id"), folds, fold).alias("held_out"), "score", predicted.alias("predicted"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out for evaluation."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return _with_held_out(score_toxicity(docs, labels, ~in_fold(F.col("doc_id"), 5, 0)), 5, 0, 0.5)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for evaluation."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return _with_held_out(score_quality(docs, labels, ~in_fold(F.col("doc_id"), 4, 2)), 4, 2, 0.7)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document; a third of the rows is held out for evaluation."""
    found = identify_languages(table(spark, data_dir, "documents"), ~in_fold(F.col("doc_id"), 3, 1))
    return found.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", "score", "mixture")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, up to a fifth of their words edited."""
    return benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(table(spark, data_dir, "documents"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_counts(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of links and near-duplicate group of every embedding vector."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
