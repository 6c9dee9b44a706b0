"""Measure the impact of each cleansing stage and rule. Each report makes a single pass over the input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import (
    DUPLICATE_COUNT_COLUMN,
    deduplicate_with_counts,
    validate_orders,
    filter_valid_orders,
    with_raw_values,
)
from ordersift.cleansing.rules import (
    DUPLICATES,
    ORDER_RULES,
    STAGES,
    VALIDATION_STAGES,
    passes_stage,
)
from ordersift.cleansing.steps import dedup_exact
from ordersift.functions.numbers import is_finite, money_sum, rounded_sum
from ordersift.functions.text import is_null_marker
from ordersift.operators.totals import labelled_totals
from ordersift.schema import ORDER_COLUMNS


def stage_drop_counts() -> dict[str, Column]:
    """Return aggregates counting the raw rows dropped per stage, over validated ``deduplicate_with_counts`` output."""
    failure_counts = {
        stage: F.count_if(F.col("failed_stage") == stage) for stage in VALIDATION_STAGES
    }
    return {DUPLICATES: raw_row_count() - F.count("*"), **failure_counts}


def raw_row_count() -> Column:
    """Return an aggregate that computes the original row count from ``deduplicate_with_counts`` output."""
    return F.zeroifnull(F.sum(DUPLICATE_COUNT_COLUMN))


def quality_funnel(raw_df: DataFrame) -> DataFrame:
    """Count input, dropped and output rows per stage. Each dropped row is attributed to the first stage it fails."""
    drop_counts = stage_drop_counts()
    rows_in = raw_row_count()
    metrics = {}
    for stage_no, stage in enumerate(STAGES, start=1):
        metrics[stage] = {
            "stage_no": F.lit(stage_no),
            "rows_in": rows_in,
            "rows_dropped": drop_counts[stage],
        }
        rows_in = rows_in - drop_counts[stage]
    funnel_df = labelled_totals(
        validate_orders(deduplicate_with_counts(raw_df)), "stage", metrics
    )
    rows_out = F.col("rows_in") - F.col("rows_dropped")
    return funnel_df.select(
        "stage_no", "stage", "rows_in", "rows_dropped", rows_out.alias("rows_out")
    )


def run_summary(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the raw, clean and removed row counts."""
    counts_df = validate_orders(deduplicate_with_counts(raw_df)).agg(
        raw_row_count().alias("raw_rows"),
        F.count_if(F.isnull("failed_stage")).alias("clean_rows"),
    )
    return counts_df.withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))


def rule_violation_counts(raw_df: DataFrame) -> DataFrame:
    """Count the distinct rows that violate each rule, and those that violate only that rule.

    Only invalid rows are shuffled.
    """
    violations = {rule.column: rule.broken.alias(rule.column) for rule in ORDER_RULES}
    invalid_df = validate_orders(with_raw_values(raw_df)).filter(
        F.isnotnull("failed_stage")
    )
    flags_df = (
        invalid_df.select("raw.*", F.struct(*violations.values()).alias("broken"))
        .distinct()
        .select("broken.*")
    )
    has_single_violation = sum(F.col(name).cast("int") for name in violations) == 1
    metrics = {
        name: {
            "failing_rows": F.count_if(name),
            "only_failure_rows": F.count_if(F.col(name) & F.col("breaks_one")),
        }
        for name in violations
    }
    return labelled_totals(
        flags_df.withColumn("breaks_one", has_single_violation), "column_name", metrics
    )


def repair_counts(raw_df: DataFrame) -> DataFrame:
    """Count the trimmed, nulled and rewritten values in each text column of the valid, deduplicated rows."""
    text_columns = [
        name for name in ORDER_COLUMNS if name not in ("quantity", "unit_price")
    ]
    valid_df = filter_valid_orders(
        validate_orders(with_raw_values(dedup_exact(raw_df)))
    )
    metrics = {}
    for name in text_columns:
        raw_value = F.col("raw")[name]
        trimmed = F.trim(raw_value)
        metrics[name] = {
            "trimmed": F.count_if(trimmed != raw_value),
            "nulled": F.count_if(is_null_marker(trimmed)),
            "rewritten": F.count_if(F.col(name) != trimmed),
        }
    return labelled_totals(valid_df, "column_name", metrics)


def rejected_revenue(raw_df: DataFrame) -> DataFrame:
    """Return the count and value of dropped rows whose order has no valid version, per validation stage.

    Aggregating to one row per order id, with a flag for whether it has a valid version, avoids a join. For valid
    rows, only the order id is shuffled.
    """
    order_total = F.col("order_total")
    is_dropped = F.isnotnull("failed_stage")
    is_priced = is_dropped & passes_stage("numerics") & is_finite(order_total)
    validated_df = (
        validate_orders(with_raw_values(raw_df))
        .select(
            "order_id",
            "failed_stage",
            F.when(is_dropped, F.col("raw")),
            F.when(is_priced, order_total).alias("value"),
        )
        .distinct()
    )

    def aggregate_dropped_rows(stage: str) -> Column:
        failed_at_stage = F.col("failed_stage") == stage
        value = F.when(failed_at_stage, F.col("value"))
        return F.struct(
            F.count_if(failed_at_stage).alias("rows"),
            F.count(value).alias("priced"),
            money_sum(value).alias("value"),
        )

    def null_if_order_valid(column: str) -> Column:
        return F.when(~F.col("survived"), F.col(column))

    orders_df = validated_df.groupBy("order_id").agg(
        F.bool_or(F.isnull("failed_stage")).alias("survived"),
        *(aggregate_dropped_rows(stage).alias(stage) for stage in VALIDATION_STAGES),
    )
    metrics = {
        stage: {
            "dropped_rows": F.zeroifnull(F.sum(f"{stage}.rows")),
            "lost_rows": F.zeroifnull(F.sum(null_if_order_valid(f"{stage}.rows"))),
            "priced_rows": F.zeroifnull(F.sum(null_if_order_valid(f"{stage}.priced"))),
            "lost_value": F.zeroifnull(
                rounded_sum(null_if_order_valid(f"{stage}.value"))
            ),
        }
        for stage in VALIDATION_STAGES
    }
    return labelled_totals(orders_df, "stage", metrics)
