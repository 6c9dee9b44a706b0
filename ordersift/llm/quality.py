"""Evaluate document quality with heuristic rules and similarity to trusted text, using only built-in Spark functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted to the trusted
documents and another to the full corpus. A document's score is its log-likelihood ratio between the two, per n-gram. See
Xie et al., "Data selection for language models via importance resampling" (2023). A threshold replaces their sampling
step so that selection is deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.corpus import WORD_PATTERN, bind_once, text_or_empty, tokenize_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

DEFAULT_MAX_TRUSTED = 200_000

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3

# Use separate buckets for unigrams and bigrams so that collisions with the many rare bigrams do not mask unusual words.
_UNIGRAM_BUCKETS = 2**14
_BIGRAM_BUCKETS = 2**12
_TOTAL_BUCKETS = _UNIGRAM_BUCKETS + _BIGRAM_BUCKETS

# One in N trusted documents is held out of the trusted counts and scored for calibration. The threshold is the mean
# held-out score minus a multiple of the standard deviation or the minimum margin, whichever is larger.
_CALIBRATION_SAMPLE_MODULUS = 5
_THRESHOLD_DEVIATIONS = 3
_MIN_MARGIN = 0.06


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log probability ratios of trusted text to the full corpus, and the minimum passing score."""

    log_ratios: tuple[float, ...]
    min_score: float = -_MIN_MARGIN

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted: DataFrame, max_trusted: int = DEFAULT_MAX_TRUSTED
    ) -> "LikelihoodRatio":
        """Count n-grams in all documents and in those whose ``doc_id`` is in ``trusted``, then calibrate the threshold.

        At most ``max_trusted`` trusted ids are used, sampled by hash. This limit allows them to be broadcast, which
        avoids shuffling the text.
        """
        trusted_ids = (
            trusted.select("doc_id")
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_trusted)
        )
        splits = trusted_ids.withColumn(
            "is_counted",
            F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_SAMPLE_MODULUS)) > 0,
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(splits), "doc_id", "left"
        )
        model = cls(_compute_log_ratios(texts))
        scores = bind_once(
            tokenize_words(text_or_empty()),
            lambda words: F.when(F.array_size(words) >= MIN_WORDS, model.score(words)),
        )
        held_out = texts.filter(~F.col("is_counted")).select(scores.alias("score"))
        mean, stddev = held_out.agg(
            F.zeroifnull(F.avg("score")), F.zeroifnull(F.stddev_pop("score"))
        ).first()
        return cls(
            model.log_ratios,
            round(mean - max(_THRESHOLD_DEVIATIONS * stddev, _MIN_MARGIN), 4),
        )

    def score(self, words: Column) -> Column:
        """Return the mean n-gram log ratio: positive if ``words`` is closer to trusted text, and zero if it is empty."""
        # Spark constant-folds this into a single array literal.
        lookup_table = F.split(F.lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        total = F.aggregate(
            _ngram_buckets(words),
            F.lit(0.0),
            lambda acc, bucket: acc + lookup_table[bucket],
        )
        return total / F.greatest(2 * F.array_size(words) - 1, F.lit(1))


def _compute_log_ratios(texts: DataFrame) -> tuple[float, ...]:
    """Compute log ratios, smoothing the trusted counts with a corpus prior averaging one pseudocount per bucket."""
    counts = (
        texts.select(
            "is_counted",
            F.explode(_ngram_buckets(tokenize_words(text_or_empty()))).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count_if("is_counted").alias("trusted"))
        .collect()
    )
    corpus_total = sum(row.raw for row in counts)
    trusted_total = sum(row.trusted for row in counts)
    log_ratios = [0.0] * _TOTAL_BUCKETS
    for row in counts:
        corpus_prob = row.raw / corpus_total
        trusted_prob = (row.trusted + _TOTAL_BUCKETS * corpus_prob) / (
            trusted_total + _TOTAL_BUCKETS
        )
        log_ratios[row.bucket] = round(math.log(trusted_prob / corpus_prob), 4)
    return tuple(log_ratios)


def evaluate_quality(docs: DataFrame, model: LikelihoodRatio) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row independently, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line), ``n_repeat_words`` (words covered by a repeated trigram), ``base_failed`` (too few words
    or too much repetition), ``kept`` and ``score``. A document is kept if it passes the base rules and its score is at
    least the model's ``min_score``.

    Null and empty texts get zero for every metric and fail. Null and duplicate ids are passed through, text is never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.array_size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_cols = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return F.array(F.struct(*count_cols, model.score(words).alias("score")))

    metrics = docs.select(
        "doc_id", F.inline(bind_once(tokenize_words(text), compute_metrics))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    fails_rules = (F.col("n_words") < MIN_WORDS) | too_repetitive
    passes_filter = ~fails_rules & (F.col("score") >= model.min_score)
    return metrics.select(
        *metrics.columns[:-1],
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "score",
    )


def _ngram_buckets(words: Column) -> Column:
    def to_buckets(hashes: Column) -> Column:
        def to_bigram_bucket(next_hash: Column, index: Column) -> Column:
            return _UNIGRAM_BUCKETS + F.pmod(
                F.hash(hashes[index], next_hash), F.lit(_BIGRAM_BUCKETS)
            )

        unigram_buckets = F.transform(
            hashes, lambda word_hash: F.pmod(word_hash, F.lit(_UNIGRAM_BUCKETS))
        )
        return F.concat(
            unigram_buckets,
            F.transform(F.slice(hashes, 2, F.array_size(hashes)), to_bigram_bucket),
        )

    return bind_once(F.transform(words, lambda word: F.hash(word)), to_buckets)


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        lines_with_words,
        lambda lines: F.array_size(lines) - F.array_size(F.array_distinct(lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, avoiding quadratic time on long texts."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        )
        return F.struct(ngram.alias("run"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["run"].isin(
                F.get(sorted_ngrams, index - 1)["run"],
                F.get(sorted_ngrams, index + 1)["run"],
            )

        def get_word_positions(ngram: Column) -> Column:
            return F.array(
                *(ngram["start"] + offset for offset in range(_REPEAT_NGRAM_SIZE))
            )

        return F.array_size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        F.filter(sorted_ngrams, is_duplicate), get_word_positions
                    )
                )
            )
        )

    last_start = F.array_size(words) - _REPEAT_NGRAM_SIZE
    ngrams = F.transform(F.sequence(F.lit(0), last_start), build_ngram)
    return F.when(
        last_start > 0, bind_once(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
