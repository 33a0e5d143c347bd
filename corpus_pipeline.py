"""From raw documents to mixed training text, in five stages.

Each stage is a function of (spark, docs, data_dir) that works on all that the one before it
kept. ``run`` writes each result to the shared scratch folder and reads it for the next
stage, so a lost executor or a failed stage never repeats the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.llm.decontamination import drop_contaminated
from dispatchlake.llm.mixing import mixed_blocks
from dispatchlake.llm.queries import table
from dispatchlake.llm.secrets import mask_secrets
from dispatchlake.llm.simhash import drop_near_duplicates
from dispatchlake.llm.staging import in_fold, staged
from dispatchlake.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity grammar does not reject. A fifth of the labels stays unseen."""
    return drop_toxic(docs, table(spark, data_dir, "labels"), ~in_fold(F.col("doc_id"), 5, 0))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without benchmark passages."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blocks of training text, mixed from the sources by weight and dealt to shards."""
    return mixed_blocks(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
