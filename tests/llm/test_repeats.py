"""Tests for word- and byte-level exact substring deduplication against brute-force references."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersift.llm import queries
from ordersift.llm.multikey import multikey_quicksort
from ordersift.llm.shards import Shards
from ordersift.llm.sparse_suffixes import Suffixes, select_anchors, find_repeats
from ordersift.llm.substring_dedup import remove_repeated_passages
from ordersift.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    make_overlapping_documents,
    make_random_text,
    read_sample_rows,
    sha256,
    words,
)

CORPUS = make_overlapping_documents(seed=1, count=150) + make_edge_case_rows(5_000)
PIECES = [b"\0", b"a", b"\0" * 13, b"ab" * 9, b"the quick brown fox"]


def find_removed_spans(removal_mask: list[bool]) -> list[tuple[int, int]]:
    spans, position = [], 0
    for is_removed, run in groupby(removal_mask):
        end = position + len(list(run))
        spans += [(position, end)] * is_removed
        position = end
    return spans


def brute_force_repeated_words(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [tuple(words(text)) for _, text in rows]
    counts = Counter(
        tokens[i : i + window]
        for tokens in tokenized_docs
        for i in range(len(tokens) - window + 1)
    )
    results = []
    for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True):
        removal_mask = [False] * len(tokens)
        for i in range(len(tokens) - window + 1):
            if counts[tokens[i : i + window]] > 1:
                removal_mask[i : i + window] = [True] * window
        deduped_text = " ".join(
            word
            for word, is_removed in zip(tokens, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(tokens),
                sum(removal_mask),
                find_removed_spans(removal_mask),
                deduped_text,
            )
        )
    return results


def brute_force_repeated_bytes(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(
        encoded, key=lambda row: (row[0] is not None, row[0] or 0, sha256(row[1]))
    ):
        removal_mask = [False] * len(data)
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                removal_mask[i : i + window] = [True] * window
            seen.add(data[i : i + window])
        deduped_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                find_removed_spans(removal_mask),
                deduped_bytes,
            )
        )
    return results


def collect_as_tuples(df) -> list[tuple]:
    return [
        (*row[:3], [tuple(span) for span in row.spans], row[4]) for row in df.collect()
    ]


@pytest.mark.parametrize("window", [35, 8, 1])
def test_repeated_passages_match_brute_force(spark, window):
    result = remove_repeated_passages(
        make_df(spark, CORPUS), window, shard_bytes=10_000
    )
    assert_same_rows(
        collect_as_tuples(result), brute_force_repeated_words(CORPUS, window)
    )


def test_removes_window_length_passages_at_any_offset_and_keeps_shorter_ones(spark):
    rng, rows = random.Random(2), []
    for length in (34, 35):
        for prefix_length in range(1, 20):
            passage = make_random_text(rng, length)
            rows += [
                (length, f"{make_random_text(rng, prefix_length)} x {passage} y"),
                (length, f"{make_random_text(rng, 3)} {passage}"),
            ]
    result = remove_repeated_passages(
        make_df(
            spark, [(10 * n + size % 10, text) for n, (size, text) in enumerate(rows)]
        )
    )
    assert {(row.doc_id % 10, row.n_removed) for row in result.collect()} == {
        (4, 0),
        (5, 35),
    }


@pytest.mark.parametrize(("window", "bucket_suffixes"), [(100, 60), (24, 2_000)])
def test_repeated_bytes_match_brute_force(spark, window, bucket_suffixes):
    result = remove_repeated_bytes(
        make_df(spark, CORPUS),
        window,
        shard_bytes=10_000,
        bucket_suffixes=bucket_suffixes,
    )
    assert_same_rows(
        collect_as_tuples(result), brute_force_repeated_bytes(CORPUS, window)
    )


def test_detects_duplicates_across_bucket_boundaries(spark):
    rng = random.Random(3)
    passage = make_random_text(rng, 30, "abcdefgh")[:98]
    rows = [
        (
            doc_id,
            f"{make_random_text(rng, 1, 'xy')}{passage}{make_random_text(rng, 1, 'xy')}",
        )
        for doc_id in range(400)
    ]
    assert_same_rows(
        collect_as_tuples(
            remove_repeated_bytes(make_df(spark, rows), shard_bytes=2_000)
        ),
        brute_force_repeated_bytes(rows, 100),
    )


def test_duplicate_and_null_ids_do_not_skew_shards(spark):
    rows = make_overlapping_documents(seed=4, count=200)
    rows = [
        *rows[:100],
        *((None, text) for _, text in rows[100:]),
        *[(7, make_random_text(random.Random(4), 40))] * 100,
    ]
    docs = make_df(spark, rows)
    shard_counts = (
        Shards.of(docs, shard_bytes=10_000).rows.groupBy("shard").count().collect()
    )
    assert max(count for _, count in shard_counts) < 50
    assert_same_rows(
        collect_as_tuples(remove_repeated_bytes(docs, shard_bytes=10_000)),
        brute_force_repeated_bytes(rows, 100),
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=2, max_size=2), max_size=60
    )
)
def test_multikey_quicksort_is_a_stable_sort(rows):
    strings = np.repeat(np.array(rows, np.uint8).reshape(-1, 2), 8, axis=1)
    assert multikey_quicksort(strings).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(PIECES), min_size=30, max_size=80))
def test_sparse_suffixes_find_exactly_the_repeated_windows(fragments):
    text, window = b"".join(fragments), 30
    data = np.frombuffer(text, np.uint8)
    anchors = select_anchors(data, np.array([0, len(data)]), window)
    offsets, suffix_indices = np.nonzero(
        find_repeats(Suffixes.cut(data, anchors, window), window)[0]
    )
    expected = [
        i for i in range(len(text) - window + 1) if text.find(text[i : i + window]) < i
    ]
    assert sorted(anchors.position[suffix_indices] - offsets) == expected


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_df(spark, [])).collect() == []


def test_queries_match_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected_word_dedup = [
        (*counts, sha256(deduped_text))
        for *counts, _, deduped_text in brute_force_repeated_words(rows, 35)
    ]
    assert_same_rows(
        queries.substring_dedup(spark, sample_dir).collect(), expected_word_dedup
    )
    expected_byte_dedup = [
        (*counts, len(spans), sha256(deduped_bytes))
        for *counts, spans, deduped_bytes in brute_force_repeated_bytes(rows, 100)
    ]
    assert_same_rows(
        queries.suffix_array_dedup(spark, sample_dir).collect(), expected_byte_dedup
    )
