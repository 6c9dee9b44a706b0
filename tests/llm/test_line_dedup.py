"""Test template-based line deduplication against hand-computed results."""

import random

from ordersift.llm import line_dedup
from ordersift.llm.line_dedup import dedup_lines, drop_boilerplate
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, make_edge_case_rows, make_random_text

NAMES = ["ada", "bo", "cy", "di", "eve", "flo"]


def test_drops_templated_lines_and_keeps_prose(spark, at_any_scale):
    rng = random.Random(6)
    rows, expected = [], []
    for doc_id, name in enumerate(NAMES):
        # All three line types have eight tokens and the same three-token prefix, so they share a leaf node.
        prose = (
            f"This page was {make_random_text(rng, 5)}\n\n{make_random_text(rng, 20)}"
        )
        edited_line = f"This page was last edited by {name} today"
        served_line = f"This page was served from cache near {name}ville"
        text = f"Visitor {doc_id * 37} at 12:0{doc_id}\n{prose}\n{edited_line}\n  {served_line}\t"
        rows.append((doc_id, text))
        expected.append((doc_id, prose, 6, 3) if doc_id else (doc_id, text, 6, 0))
    assert_same_rows(
        dedup_lines(make_df(spark, rows)).drop("document").collect(), expected
    )


def test_detects_template_despite_more_frequent_line_with_shared_tokens(spark):
    rows = [
        (n, f"This page was last edited by {name} today")
        for n, name in enumerate(NAMES)
    ]
    rows += [(n, "This page was last seen by nobody else") for n in (6, 7)]
    result = dedup_lines(make_df(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        result.collect(), [(n, "" if 1 <= n <= 5 else text) for n, text in rows]
    )


def test_handles_leaf_with_more_templates_than_batch_size(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BATCH_SHAPES", 1)
    suffixes = [
        "last edited by {} today",
        "last seen by {}son abroad",
        "last moved by {}bot here",
        "in a {}box up top",
    ]
    lines = [
        f"This page was {suffix.format(name)}" for suffix in suffixes for name in NAMES
    ]
    result = dedup_lines(make_df(spark, enumerate(lines))).select("doc_id", "text")
    assert_same_rows(
        result.collect(),
        [(n, "" if n % len(NAMES) else line) for n, line in enumerate(lines)],
    )


def test_shared_prefix_alone_can_meet_similarity_threshold(spark):
    # Three matching tokens out of four meet the threshold; three out of five do not.
    dissimilar_lines = [f"Page maintained by {name} {name}son" for name in NAMES]
    rows = [
        (n, f"Page maintained by {name}\n{dissimilar_lines[n]}")
        for n, name in enumerate(NAMES)
    ]
    result = dedup_lines(make_df(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        result.collect(), [(n, dissimilar_lines[n] if n else text) for n, text in rows]
    )


def test_frequency_threshold_counts_distinct_documents(spark):
    rows = [
        (n, f"in four documents only\nin all five of them\n{name}")
        for n, name in enumerate(NAMES[:4])
    ]
    rows += [rows[0], (4, "in all five of them" + "\nagain and again" * 9)]
    result = dedup_lines(make_df(spark, rows), keep_first=False).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result.collect(),
        [(n, text.replace("in all five of them\n", "")) for n, text in rows],
    )


def test_duplicate_rows_do_not_inflate_line_similarity(spark):
    rows = [
        (n, f"the same start and then {' '.join(name + char for char in 'abcde')}")
        for n, name in enumerate(NAMES)
    ]
    assert {
        row.n_dropped
        for row in dedup_lines(make_df(spark, rows * 3), similarity=0.9).collect()
    } == {0}


def test_edge_case_rows_are_unchanged(spark):
    docs = make_df(spark, make_edge_case_rows(0))
    assert_same_rows(drop_boilerplate(docs).collect(), docs.collect())


def test_keeps_first_copy_of_duplicate_document_intact(spark):
    rows = [(n, "a poem\nin two lines", 19) for n in range(3, 9)] + [
        (9, "a poem\nof its own", 17)
    ]
    result = drop_boilerplate(
        make_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_chars").collect(),
        [rows[0], (9, "of its own", 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_df(spark, [])).collect() == []
