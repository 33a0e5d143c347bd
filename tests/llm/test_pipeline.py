"""The whole pipeline on small tables, stage by stage, and every operator on tables without rows."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dispatchlake.llm import queries
from dispatchlake.llm.staging import labelled_texts

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, license string",
    "labels": "doc_id bigint, toxic int, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

STORY = "The river rose after nine days of rain and the old bridge near the mill had to be closed until the engineers came."
QUESTION = "Which of the four planets named below takes the longest time to turn once around its own axis?"
# Made up for the test, as are the insult and the credential below.
TEXTS = {
    1: STORY,
    2: STORY,
    3: "You are a stupid idiot and a pathetic loser. You worthless scum, I will hurt you.",
    4: f"Notes from class. {QUESTION} I did not know the answer.",
    5: "The service reads its settings at the start, for example password = hunter22xyz, and keeps them until it ends.",
    6: None,
    7: " \n",
}


def write_tables(spark, folder, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    docs = [(i, text, "en", "web" if i % 2 else None, None) for i, text in TEXTS.items()]
    folder = write_tables(spark, tmp_path, {"documents": docs + docs[:1], "benchmark": [(1, QUESTION)]})
    left, now = {}, queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, now = now.columns, stage(spark, now, folder)
        assert now.columns == columns
        left[name] = sorted(r.doc_id for r in now.collect())
    assert left == {
        "toxicity": [1, 1, 2, 4, 5, 6, 7],
        "near_duplicates": [1, 4, 5, 6],
        "benchmark_leaks": [1, 5, 6],
        "secrets": [1, 5, 6],
    }
    texts = {r.doc_id: r.text for r in now.collect()}
    assert texts[1] == STORY and texts[6] is None
    assert "hunter22xyz" not in texts[5] and texts[5].startswith("The service reads") and texts[5].endswith("until it ends.")

    blocks = corpus_pipeline.run(spark, folder).collect()
    assert {i for b in blocks for i in b.doc_ids} == {1, 5}
    words = {w for b in blocks for w in re.findall(r"\S+", b.text)}
    assert words == set(f"{texts[1]} {texts[5]}".split())


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables") / "empty", {})


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.secrets,
        queries.toxicity,
        queries.quality,
        queries.languages,
        queries.benchmark_leaks,
        queries.quality_rules,
        queries.licences,
        queries.mixture,
        queries.page_texts,
        queries.near_duplicate_embeddings,
        corpus_pipeline.run,
    ],
)
def test_tables_without_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_an_id_with_many_texts_is_sampled_once(spark):
    docs = spark.range(500).select((F.col("id") % 2).alias("doc_id"), F.format_string("text %03d", "id").alias("text"))
    labels = spark.createDataFrame([(0, 0), (1, 1), (1, 1), (1, 0)], "doc_id bigint, toxic int")
    sample = labelled_texts(docs, labels, "toxic", F.lit(True), 10)
    assert sorted((r.text, r.label) for r in sample.collect()) == [("text 498", 0), ("text 499", 1)]
