"""Identify document languages by cross-parsing each text against a sample of each language.

Encoding a phrase costs the bits for an offset into the sample plus one byte, which makes samples of different sizes
comparable. The predicted language is the one that encodes the text in the fewest bits.
"""

import math
import random
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.llm.arrays import chunk_by_bytes
from ordersift.llm.corpus import hash_fraction, text_or_empty
from ordersift.llm.cross_parsing import CrossParser, Lanes
from ordersift.operators.joins import lookup_join
from ordersift.operators.ordering import top_per_group
from ordersift.operators.scratch import materialize

UNDETERMINED = "und"

DEFAULT_SAMPLE_BYTES = 48 * 2**10
DEFAULT_TOTAL_SAMPLE_BYTES = 2**20
DEFAULT_MIN_SCORE = 0.5

# Build each sample from chunks of many documents so that no single document dominates it.
_CHUNK_CHARS = 256
_SPARE_TEXTS = 32

# Hold out one in every _FOLDS chunks to estimate the score of unseen text in the same language.
_FOLDS = 5

# The threshold lies this fraction of the way from the held-out score to the chance baseline, to allow for texts that
# mix two known languages. Even when the two scores are close, a text may need 20% more phrases than held-out text.
_CHANCE_INTERPOLATION_WEIGHT = 0.75
_MIN_MARGIN = 0.2

_PARSE_CHUNK_BYTES = 2 * 2**20

# Treat every non-letter ASCII character as a word separator.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_SEPARATORS = r"[\x00-\x7F&&[^A-Za-z]]+"


def _normalise(text: str) -> bytes:
    """Return the lowercased words, separated and padded by spaces, or empty bytes if the text has no letters."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model holding one normalised text sample per language."""

    samples: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_bytes: int = DEFAULT_SAMPLE_BYTES,
        total_sample_bytes: int = DEFAULT_TOTAL_SAMPLE_BYTES,
    ) -> "LanguageModel":
        """Fit the model by hash-sampling rows that have a ``lang`` label and at least one letter in ``text``.

        Samples are capped at ``sample_bytes`` per language and ``total_sample_bytes`` overall. This bounds the
        size of the suffix automata, which use a few hundred times as much memory as the samples.
        """
        valid_docs = labelled_docs.select("lang", "text").filter(
            (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
        )
        languages = materialize(
            valid_docs.groupBy("lang").agg(
                F.approx_count_distinct("text").alias("texts")
            )
        )
        if languages.count * _CHUNK_CHARS > total_sample_bytes:
            raise ValueError(
                f"{total_sample_bytes} bytes are too few for samples of {languages.count} languages"
            )
        bytes_per_lang = min(
            sample_bytes, total_sample_bytes // max(languages.count, 1)
        )
        chunks_per_lang = math.ceil(bytes_per_lang / _CHUNK_CHARS)

        # Sample about the same number of texts per language, regardless of its share of the corpus.
        is_sampled = (
            hash_fraction("text") * F.col("texts") < chunks_per_lang + _SPARE_TEXTS
        )
        chunk_array = F.regexp_extract_all(
            "text", F.lit(rf"(?s)\p{{L}}.{{0,{_CHUNK_CHARS - 1}}}"), F.lit(0)
        )
        chunks = (
            lookup_join(valid_docs, languages, "lang")
            .filter(is_sampled)
            .select("lang", F.explode(chunk_array).alias("piece"))
        )
        sampled_chunks = top_per_group(
            chunks.distinct(), ["lang"], [F.xxhash64("piece"), "piece"], chunks_per_lang
        )
        chunks_by_lang = defaultdict(list)
        for row in sorted(sampled_chunks.collect()):
            chunks_by_lang[row.lang].append(row.piece)
        samples = {
            lang: _normalise(" ".join(parts))[:bytes_per_lang]
            for lang, parts in chunks_by_lang.items()
        }
        return cls({lang: sample for lang, sample in samples.items() if sample})

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for a non-null text column; see ``identify_languages``."""
        languages = sorted(self.samples)
        bits_per_phrase = np.array(
            [math.log2(len(self.samples[lang])) + 8 for lang in languages]
        )
        tables = spark.sparkContext.broadcast(
            [tuple(CrossParser.of(self.samples[lang])) for lang in languages]
        )

        def classify(texts: pa.Array) -> pa.Array:
            parsers = [CrossParser(*arrays) for arrays in tables.value]
            batches = (
                texts[chunk].to_pylist()
                for chunk in chunk_by_bytes(texts, _PARSE_CHUNK_BYTES)
            )
            return pa.concat_arrays(
                [
                    _classify(batch, languages, parsers, bits_per_phrase)
                    for batch in batches
                ]
            )

        return F.arrow_udf(classify, "struct<lang_pred: string, score: double>")(
            F.make_valid_utf8(text)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, based only on its full ``text``.

    The score (0 to 1) is the fraction of the text's bytes that continue a phrase in the predicted language: about 0.85
    for typical prose and near 0 for a different script. Null texts and texts without letters get ``und`` with a score
    of 0, as do all texts if the model has no languages. Ties go to the first language in code point order. Null and
    duplicate ids are passed through, other columns are ignored, and empty input yields no rows.
    """
    predictions = docs.select(
        "doc_id", model.predict(docs.sparkSession, text_or_empty()).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``identify_languages`` score meets the predicted language's threshold, preserving all columns.

    Each language's threshold is calibrated on held-out labelled text. Short texts have noisy scores, so a text may
    fall below the threshold by one standard error of the phrase rate at its length; a word or two of nonsense can
    therefore pass. Texts scoring below ``min_score`` are always dropped.
    """
    prediction = model.predict(docs.sparkSession, text_or_empty())
    language = prediction["lang_pred"]
    score = prediction["score"]
    thresholds = F.map_from_arrays(
        F.lit(list(model.samples)).cast("array<string>"),
        F.lit(list(map(_calibrate_threshold, model.samples.values()))).cast(
            "array<double>"
        ),
    )
    threshold = F.try_element_at(thresholds, language)
    padded = F.concat(F.lit(" "), text_or_empty(), F.lit(" "))
    std_error = F.sqrt(
        threshold
        * (1 - threshold)
        / F.octet_length(F.regexp_replace(padded, _SEPARATORS, " "))
    )
    # The first comparison short-circuits, skipping the length computation for most texts.
    meets_threshold = (score >= threshold) | (score >= threshold - std_error)
    return docs.filter(
        (language != UNDETERMINED) & (score >= min_score) & meets_threshold
    )


def _calibrate_threshold(sample: bytes) -> float:
    """Return the score threshold for long texts in the sample's language, or 0 if the sample is too short.

    Held-out chunks are parsed against the rest of the sample, both unchanged and with their characters shuffled. The
    threshold lies between the two median scores, making it robust to some noise in the labelled documents.
    """
    text = sample.decode(errors="ignore")
    chunk_size = max(min(_CHUNK_CHARS, len(text) // _FOLDS**2), 1)
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]
    if len(chunks) < _FOLDS**2:
        return 0.0
    parser = CrossParser.of(
        "".join(chunk for index, chunk in enumerate(chunks) if index % _FOLDS).encode()
    )

    def median_phrases_per_byte(texts: list[str]) -> float:
        encoded = [chunk.encode() for chunk in texts]
        return float(
            np.median(parser.count_phrases(Lanes.of(encoded)) / list(map(len, encoded)))
        )

    held_out, rng = chunks[::_FOLDS], random.Random(0)
    held_out_rate = median_phrases_per_byte(held_out)
    chance_rate = median_phrases_per_byte(
        ["".join(rng.sample(chunk, len(chunk))) for chunk in held_out]
    )
    return max(
        1
        - held_out_rate
        - max(
            _CHANCE_INTERPOLATION_WEIGHT * (chance_rate - held_out_rate),
            _MIN_MARGIN * held_out_rate,
        ),
        0.0,
    )


def _classify(
    texts: list[str],
    languages: list[str],
    parsers: list[CrossParser],
    bits_per_phrase: np.ndarray,
) -> pa.Array:
    normalised = list(map(_normalise, texts))
    lengths = np.array(list(map(len, normalised)), np.int64)
    lang_indices = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages and (non_empty := np.flatnonzero(lengths)).size:
        lanes = Lanes.of(normalised)
        phrase_counts = np.column_stack(
            [parser.count_phrases(lanes) for parser in parsers]
        )
        lang_indices[non_empty] = (phrase_counts[non_empty] * bits_per_phrase).argmin(
            axis=1
        )
        scores[non_empty] = (
            1 - phrase_counts[non_empty, lang_indices[non_empty]] / lengths[non_empty]
        )
    labels = pa.array([*languages, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])
