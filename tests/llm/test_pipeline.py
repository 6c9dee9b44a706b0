"""End-to-end tests for the five pipeline stages, using a synthetic corpus with one case per stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordersift.operators.scratch import materialize
from ordersift.session import create_local_df
from tests.llm.corpora import make_df, make_random_text

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture
def planted(spark, tmp_path) -> tuple[list[tuple], str]:
    rng = random.Random(10)
    clean_texts = [make_random_text(rng, 400, "abcde") for _ in range(8)]
    benchmark_text = make_random_text(rng, 15, "abcde")
    footer = make_random_text(rng, 6, "abcde")
    texts = {
        doc_id: f"{text}\n{footer} {doc_id}"
        for doc_id, text in enumerate(clean_texts[:6])
    }
    texts |= {10: None, 11: "", 12: "12345 !!!", 13: "совсем другой язык"}
    texts |= {20: clean_texts[1].upper(), 30: f"{clean_texts[6]} {benchmark_text}"}
    rows = [
        (doc_id, text, "xx" if doc_id < 10 else None, ["a", None][doc_id % 2])
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[2],
        (None, clean_texts[7], "xx", "a"),
        (7, make_random_text(rng, 30_000, "abcde"), None, "a"),
    ]
    create_local_df(spark, ITEMS_SCHEMA, [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return rows, str(tmp_path)


def test_each_stage_transforms_rows_and_preserves_input_columns(spark, planted):
    rows, data_dir = planted
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text")
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir)).rows
        assert docs.dtypes[: len(input_dtypes)] == input_dtypes
        stage_outputs.append(docs.select("doc_id", "text", "n_chars").collect())
    clean_ids = {0, 1, 2, 3, 4, 5, 7}
    ids_by_stage = [{row.doc_id for row in stage_rows} for stage_rows in stage_outputs]
    assert ids_by_stage[:4] == [
        clean_ids | {20, 30, None},
        clean_ids | {20, 30, None},
        clean_ids | {30},
        clean_ids,
    ]
    assert [row.doc_id for row in stage_outputs[1] if "\n" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert sorted(
        row.doc_id for row in stage_outputs[4] if row.doc_id in (1, 3, 5)
    ) == [1, 1, 1, 3, 3, 3, 5, 5, 5]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_local_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_df(spark, ITEMS_SCHEMA, []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (
        ["doc_id", "text", "lang", "source", "copy"],
        [],
    )
