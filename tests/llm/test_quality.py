"""Tests for quality metrics against a Python reference, and for the likelihood ratio model on held-out labels."""

import math
from collections import Counter

from pyspark.sql import functions as F

from ordersift.llm import queries
from ordersift.llm.corpus import load_table
from ordersift.llm.quality import LikelihoodRatio, evaluate_quality
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    make_overlapping_documents,
    read_sample_rows,
    words,
)


def compute_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_token_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 100 * repeated_token_count > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_token_count,
        base_failed,
    )


def test_falls_back_to_base_rules_without_trusted_text(spark):
    rows = [
        *make_overlapping_documents(8, 60),
        *make_edge_case_rows(1_000),
        (2_000, "a a a a"),
        (2_001, "x <b> | #\n \n \nx <b> | #\nx <b> | # "),
    ]
    docs = make_df(spark, rows)
    scored_df = evaluate_quality(
        docs, LikelihoodRatio.fit(docs, make_df(spark, [(None, None)]))
    )
    expected = [
        (
            doc_id,
            *compute_quality_metrics(text),
            not compute_quality_metrics(text)[-1],
            0.0,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(scored_df.collect(), expected)


def test_score_is_mean_log_likelihood_ratio(spark):
    docs = make_df(
        spark,
        [(doc_id, ["good ", "junk "][doc_id % 2] * 30_000) for doc_id in range(20)],
    )
    model = LikelihoodRatio.fit(docs, docs.filter("doc_id % 2 = 0"))
    short_doc, long_doc, low_quality_doc = evaluate_quality(
        make_df(spark, [(1, "good"), (2, "good " * 9), (3, "junk")]), model
    ).collect()
    assert math.isclose(short_doc.score, math.log(2), rel_tol=0.05) and math.isclose(
        long_doc.score, short_doc.score, rel_tol=0.001
    )
    assert low_quality_doc.score < -2 and 0 < model.min_score < short_doc.score


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, sample_dir):
    docs = load_table(spark, sample_dir, "documents")
    labels = load_table(spark, sample_dir, "labels")
    is_held_out = F.col("doc_id") % 2 == 0
    model = LikelihoodRatio.fit(
        docs, labels.filter(~is_held_out & (F.col("quality") == 1))
    )
    scored_df = (
        evaluate_quality(docs, model)
        .join(labels.filter(is_held_out), "doc_id")
        .filter(~F.col("base_failed"))
    )
    retention_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.98 and retention_by_label[0] <= 0.2


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [])
    assert evaluate_quality(docs, LikelihoodRatio.fit(docs, docs)).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = [
        (doc_id, *compute_quality_metrics(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.quality_rules(spark, sample_dir).drop("kept", "score").collect(),
        expected,
    )
