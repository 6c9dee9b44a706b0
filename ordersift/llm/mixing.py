"""Mix corpus sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.corpus import WORD_PATTERN, hash_fraction, text_or_empty
from ordersift.operators.joins import lookup_join
from ordersift.operators.ordering import OrderedGroups
from ordersift.operators.scratch import Stored, materialize

# Weights keyed by source name, or a sequence assigned round-robin to sources in code point order, nulls last.
type Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (1, 2, 3)
DEFAULT_MAX_RATE = 3
DEFAULT_DRAWS = 32

# Non-null join keys for the source. Sorting by them puts a null source last.
_SOURCE_KEY_COLUMNS = ["is_unnamed", "source_name"]


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = 1.0,
    max_rate: int = DEFAULT_MAX_RATE,
    seed: int = 0,
    draws: int = DEFAULT_DRAWS,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each source is capped at
    ``max_rate`` times its own word count, and any excess is redistributed to the others. A source's sampling rate is
    its target divided by its size. Each document gets ``floor(rate)`` copies, plus one if a hash of its id and the seed
    falls below the fractional part of the rate, so sampling is deterministic.

    Sampling variance can leave a source with a few long documents far from its target. To reduce this, each source is
    split into two hash buckets, each bucket is sampled with ``draws`` seeds, and the pair of draws closest to the target
    is used (rejective sampling; Hájek 1964). With a single draw, a document's copy count depends only on its id and its
    source's rate.

    Returns one row per input row: the original row as the struct ``document``, ``size``, ``source_size``, ``target``
    and ``copies``. Null and empty texts have size zero. A null source is treated as a separate source. Sources with no
    words, or missing from a weight mapping, get no copies. Duplicate rows are all counted; rows in a source with equal
    or null ids get the same draw. Text is never truncated, and empty input gives empty output.
    """
    if draws < 1:
        raise ValueError("A mix needs at least one draw")
    docs_with_size = docs.select(
        F.struct("*").alias("document"),
        F.isnull("source").alias("is_unnamed"),
        text_or_empty("source").alias("source_name"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
    )
    sizes = materialize(
        docs_with_size.select(*_SOURCE_KEY_COLUMNS, "document.doc_id", "size")
    ).rows
    sources = materialize(
        _assign_weights(
            sizes.groupBy(_SOURCE_KEY_COLUMNS).agg(F.sum("size").alias("source_size")),
            weights,
        )
    )
    max_words = (F.col("source_size") * max_rate).cast("double")
    target = F.least(
        max_words,
        F.col("weight") * _solve_words_per_weight(sources.rows, max_words, budget),
    )
    targets = sources.select(
        *_SOURCE_KEY_COLUMNS, "source_size", target.alias("target")
    )
    plan = lookup_join(
        docs_with_size,
        _select_best_draws(sizes, targets, seed, draws),
        _SOURCE_KEY_COLUMNS,
    )
    plan = plan.withColumn("draw", F.col("draws")[_hash_bucket("document.doc_id")])
    return plan.select(
        "document",
        "size",
        "source_size",
        "target",
        _copies("document.doc_id", seed).alias("copies"),
    )


def replicate_documents(plan: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mix`` into one row per document copy, with the original columns.

    The ``copy`` column holds the zero-based copy index and overwrites any input column of that name.
    """
    copies = plan.filter(F.col("copies") > 0).select(
        "document", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    return copies.select(
        F.col("document").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _copies(doc_id_col: str, seed: int) -> Column:
    """Compute a document's copy count for the current ``draw`` from its source's ``target`` and ``source_size``."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return F.floor(rate) + (
        hash_fraction(F.lit(seed), "draw", doc_id_col) < rate - F.floor(rate)
    ).cast("bigint")


def _hash_bucket(doc_id_col: str) -> Column:
    return F.pmod(F.hash(doc_id_col), F.lit(2))


def _select_best_draws(
    sizes: DataFrame, targets: Stored, seed: int, draws: int
) -> DataFrame:
    """Return each target with the pair of ``draws``, one per bucket, that minimizes its error. Does not read any text."""
    sampled_words = F.col("size") * _copies("doc_id", seed)
    bucket_totals = F.array(
        *(
            F.sum(F.when(_hash_bucket("doc_id") == bucket, sampled_words).otherwise(0))
            for bucket in (0, 1)
        )
    )

    def find_best_pair(first_draw: Column) -> Column:
        def score_pair(second_draw: Column) -> Column:
            abs_error = F.abs(
                first_draw["taken"][0] + second_draw["taken"][1] - F.col("target")
            )
            return F.struct(
                abs_error.alias("miss"),
                F.array(first_draw["draw"], second_draw["draw"]).alias("draws"),
            )

        return F.array_min(F.transform("tried", score_pair))

    return (
        lookup_join(sizes, targets, _SOURCE_KEY_COLUMNS)
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
        .groupBy(*targets.rows.columns, "draw")
        .agg(bucket_totals.alias("taken"))
        .groupBy(targets.rows.columns)
        .agg(F.collect_list(F.struct("draw", "taken")).alias("tried"))
        .select(
            *targets.rows.columns,
            F.array_min(F.transform("tried", find_best_pair))["draws"].alias("draws"),
        )
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = F.when(F.col("is_unnamed"), float(weights.get(None, 0)))
        for name in weights.keys() - {None}:
            weight = weight.when(F.col("source_name") == name, float(weights[name]))
        return sources.withColumn("weight", weight.otherwise(0.0))
    ranked_sources = (
        OrderedGroups.of(sources, [], _SOURCE_KEY_COLUMNS)
        .with_running_total("place", F.lit(1))
        .rows
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked_sources.withColumn(
        "weight", weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Solve for the words per unit weight that meet the budget by water-filling: the value rises as sources are capped."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
