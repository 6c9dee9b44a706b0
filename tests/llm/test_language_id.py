"""Test cross-parsing against a naive substring search, and language identification on held-out documents."""

import base64
import random
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersift.llm import queries
from ordersift.llm.corpus import load_table
from ordersift.llm.cross_parsing import LANE_BYTES, CrossParser, Lanes
from ordersift.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_known_languages,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, make_random_text, read_sample_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def count_phrases(text: bytes, sample: bytes) -> int:
    count = 0
    for lane in (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ):
        while lane:
            match_length = max(
                length for length in range(len(lane) + 1) if lane[:length] in sample
            )
            lane, count = lane[match_length + 1 :], count + 1
    return count


@settings(deadline=None, max_examples=50)
@given(
    st.text("ab ", min_size=1, max_size=60),
    st.lists(st.text("abc ", max_size=40), min_size=1, max_size=4),
)
def test_phrases_are_longest_matches(sample, fragments):
    texts = [fragment.encode() * 9 for fragment in fragments]
    counts = CrossParser.of(sample.encode()).count_phrases(Lanes.of(texts))
    assert counts.tolist() == [count_phrases(text, sample.encode()) for text in texts]


def test_handles_edge_case_rows_and_imbalanced_training_data(spark):
    rng = random.Random(9)
    labelled = [
        (1, make_random_text(rng, 3_000, "abc"), "big"),
        (2, make_random_text(rng, 200, "xyé"), "small"),
        (3, "ab", "tiny"),
    ]
    labelled += [
        (4, "ignored", None),
        (5, None, "textless"),
        (6, "123", "letterless"),
        labelled[0],
    ]
    model = LanguageModel.fit(
        make_df(spark, labelled, LABELLED_SCHEMA), sample_bytes=4_096
    )
    assert (
        sorted(model.samples) == ["big", "small", "tiny"]
        and max(map(len, model.samples.values())) <= 4_096
    )

    long_text = (
        f"{make_random_text(rng, 2_000, 'abc')} {make_random_text(rng, 400_000, 'xyé')}"
    )
    cases = [
        (None, make_random_text(rng, 30, "ABC"), "big"),
        (1, long_text, "small"),
        (2, None, "und"),
        (2, None, "und"),
    ]
    cases += [
        (3, "", "und"),
        (4, "12 ?! ½ €", "und"),
        (5, "другая письменность", "tiny"),
    ]
    docs = make_df(spark, [case[:2] for case in cases])
    predictions = identify_languages(docs, model).collect()
    assert_same_rows(
        [row[:2] for row in predictions], [(doc_id, lang) for doc_id, _, lang in cases]
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert_same_rows(filter_known_languages(docs, model).collect(), docs.collect()[:2])


def test_ties_are_broken_alphabetically(spark):
    model = LanguageModel({"b": b" same ", "a": b" same "})
    assert (
        identify_languages(make_df(spark, [(1, "same")]), model).first().lang_pred
        == "a"
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(make_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(make_df(spark, []), model).collect() == []
    assert identify_languages(make_df(spark, [(1, "text")]), model).collect() == [
        (1, "und", 0.0)
    ]


def test_fit_rejects_too_many_languages_for_sample_budget(spark):
    with pytest.raises(ValueError, match="3 languages"):
        LanguageModel.fit(
            make_df(spark, [(1, "text", lang) for lang in "abc"], LABELLED_SCHEMA),
            total_sample_bytes=600,
        )


def test_filter_drops_gibberish_and_unknown_languages_and_keeps_prose_of_any_length(
    spark, sample_dir
):
    rng = random.Random(11)
    # Synthetic inputs: random letters, base64-encoded random bytes and two Finnish sentences.
    unknown = [
        make_random_text(rng, 200, string.ascii_lowercase),
        make_random_text(rng, 12, string.ascii_lowercase),
        base64.b64encode(rng.randbytes(600)).decode(),
        "Aamulla kävelin järven rantaan ja katselin kuinka aurinko nousi hitaasti metsän takaa. "
        "Linnut lauloivat puissa ja kalastaja souti veneellään kohti saarta.",
    ]
    known = [
        row
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
        if any(map(str.isalpha, row[1]))
    ]
    model = LanguageModel.fit(
        load_table(spark, sample_dir, "documents").filter(~queries.is_held_out())
    )
    filtered_df = filter_known_languages(
        make_df(spark, [*known, *enumerate(unknown, -len(unknown))]), model
    )
    assert {row.doc_id for row in filtered_df.select("doc_id").collect()} == {
        doc_id for doc_id, _ in known
    }


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
