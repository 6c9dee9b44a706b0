"""Tests for source mixing against hand-calculated results."""

import random
from collections import Counter

import pytest

from ordersift.llm.mixing import replicate_documents, plan_mix
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, make_edge_case_rows, words

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(word_counts: dict[str | None, int]) -> list[tuple]:
    sources = [
        source
        for source, word_count in word_counts.items()
        for _ in range(word_count // 2)
    ]
    return [(doc_id, "two words", source) for doc_id, source in enumerate(sources)]


def test_redistributes_excess_until_no_source_exceeds_cap(spark, at_any_scale):
    # The weights are 1, 2, 3, 1 and the budget is 12,000 words. "é" is capped at 300, then "a" at 5,400 instead of 5,850.
    docs = make_df(
        spark,
        make_corpus({"Z": 8_100, "a": 1_800, "é": 100, None: 2_000}),
        DOCUMENTS_SCHEMA,
    )
    plan = (
        plan_mix(docs).select("document.source", "size", "target", "copies").collect()
    )
    targets = {"Z": 3_150, "a": 5_400, "é": 300, None: 3_150}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source] += row.size * row.copies
    assert dict(sampled_words) == pytest.approx(targets, rel=0.05)
    assert {(row.source, row.copies) for row in plan} == {
        ("Z", 0),
        ("Z", 1),
        ("a", 3),
        ("é", 3),
        (None, 1),
        (None, 2),
    }


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, "word " * round(rng.lognormvariate(4, 1)), f"s{doc_id % 12}")
        for doc_id in range(480)
    ]
    sampled_words, targets = Counter(), {}
    for row in plan_mix(make_df(spark, rows, DOCUMENTS_SCHEMA)).collect():
        assert row.copies - row.target // row.source_size in (0, 1)
        sampled_words[row.document.source] += row.size * row.copies
        targets[row.document.source] = row.target
    assert dict(sampled_words) == pytest.approx(targets, rel=0.05)


def test_replication_matches_plan_regardless_of_partitioning(spark):
    docs = make_df(
        spark, make_corpus({"a": 100, "b": 100, "left out": 50}), DOCUMENTS_SCHEMA
    )
    weights = {"a": 3, "b": 1}
    plan = plan_mix(docs, weights).collect()
    mixed_df = replicate_documents(plan_mix(docs.repartition(5), weights))
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert_same_rows(
        mixed_df.collect(),
        [(*row.document, copy) for row in plan for copy in range(row.copies)],
    )
    assert {row.document.source: row.target for row in plan} == {
        "a": 187.5,
        "b": 62.5,
        "left out": 0,
    }


def test_edge_case_rows_from_single_nonempty_source_are_sampled_once(spark):
    rows = [(*row, "") for row in make_edge_case_rows(0)]
    plan = plan_mix(
        make_df(spark, [*rows, (99, None, "wordless")], DOCUMENTS_SCHEMA)
    ).select("document.doc_id", "size", "copies")
    assert_same_rows(
        plan.collect(),
        [*((doc_id, len(words(text)), 1) for doc_id, text, _ in rows), (99, 0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        replicate_documents(plan_mix(make_df(spark, [], DOCUMENTS_SCHEMA))).collect()
        == []
    )
