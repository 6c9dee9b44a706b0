"""Test benchmark contamination detection against a brute-force search."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordersift.llm import queries
from ordersift.llm.decontamination import DEFAULT_SLICE_BYTES, find_contamination
from ordersift.llm.wu_manber import WuManber
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
    sha256,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def normalize_and_tokenize(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = normalize_and_tokenize(text)
        for start in range(max(len(item_tokens) - 9, bool(item_tokens))):
            item_ids_by_ngram[item_tokens[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in set(rows):
        doc_tokens = normalize_and_tokenize(text)
        hits = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(doc_tokens) - length + 1):
                if (ngram := doc_tokens[start : start + length]) in item_ids_by_ngram:
                    hits |= set(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(doc_tokens),
                sorted(hits),
                sorted(map(str, item_ids - {None})),
                bool(hits),
            )
        )
    return results


SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=8).map(tuple)


@given(
    st.lists(SEQUENCES, max_size=12),
    st.lists(SEQUENCES, max_size=8),
    st.integers(0, 300),
)
def test_matcher_finds_all_occurrences(patterns, fillers, prefix_length):
    text = sum((*fillers, *patterns, *fillers), (3,) * prefix_length)
    starts = np.cumsum([0, *map(len, patterns)])[:-1]
    expected = [
        (position, start)
        for position in range(len(text))
        for start, pattern in zip(starts, patterns, strict=True)
        if text[position : position + len(pattern)] == pattern
    ]
    pattern_tokens = np.array(sum(patterns, ()), np.uint32)
    actual = []
    for length in set(map(len, patterns)):
        matcher = WuManber.of(
            pattern_tokens,
            starts[[len(pattern) == length for pattern in patterns]],
            length,
        )
        for position, pattern in zip(
            *matcher.find(np.array(text, np.uint32)), strict=True
        ):
            actual += [
                (position, start) for start in matcher.origins(np.array([pattern]))
            ]
    assert sorted(actual) == expected


def test_matcher_deduplicates_patterns():
    matcher = WuManber.of(
        np.tile(np.arange(10, dtype=np.uint32), 1_000), np.arange(0, 10_000, 10), 10
    )
    positions, patterns = matcher.find(np.arange(12, dtype=np.uint32))
    assert (positions.tolist(), len(matcher.origins(patterns))) == ([0], 1_000)


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    rows = [(1, "it ends in red"), (2, "green begins it"), (3, "green blue")]
    items = [(1, "red green"), (2, "blue sky")]
    result = find_contamination(
        make_df(spark, rows).coalesce(1), make_df(spark, items, ITEMS_SCHEMA), window=2
    )
    assert [row.contaminated for row in result.collect()] == [False] * 3


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'7820FF61206220FE') AS text")
    items = spark.sql("SELECT 7 AS item_id, string(X'FF412042') AS text")
    assert find_contamination(docs, items).collect() == [(1, 4, [1, 2], ["7"], True)]


@pytest.mark.parametrize("slice_bytes", [DEFAULT_SLICE_BYTES, 300])
def test_hits_match_brute_force(spark, slice_bytes):
    rng = random.Random(7)
    passage = make_random_text(rng, 25, "abcdefgh")
    other = make_random_text(rng, 12)
    items = [
        (2, passage),
        (10, f"{passage} more"),
        (10, "Short, one!"),
        (3, "ONE"),
        (None, other),
        (4, None),
        (5, " ?! "),
    ]
    rows = [
        (1, f"{make_random_text(rng, 9)} {passage.upper().replace(' ', ', ')}."),
        (2, " ".join(passage.split()[3:12])),
        (3, " ".join(passage.split()[3:13])),
        (4, f"{other} short_one"),
        *make_edge_case_rows(10),
    ]
    result = find_contamination(
        make_df(spark, rows),
        make_df(spark, items + items[:1], ITEMS_SCHEMA),
        slice_bytes=slice_bytes,
    )
    assert_same_rows(result.collect(), brute_force_contamination(rows, items))


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "text")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(
        make_df(spark, [(1, "text")]), make_df(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, 1, [], [], False)]


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    reference = brute_force_contamination(
        rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (doc_id, n, len(hits), len(ids), sha256(",".join(ids)), flag)
        for doc_id, n, hits, ids, flag in reference
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).collect(), expected
    )
