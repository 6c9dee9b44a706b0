"""Ranks, running totals and medians within groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ordersift.operators.hot_keys import KEY_HASH, SPLITS, hot_keys, mark_hot_keys
from ordersift.operators.scratch import materialize
from ordersift.session import get_shuffle_partitions

_SLICE = "_slice"
_CARRY = "_carry"
_GLOBAL_GROUP_KEY = "_one_group"

# Broadcast size limit for slice summaries. There are few of them, but each may contain a large value.
_MAX_SUMMARY_BYTES = 32 * 1024**2

# Sampling affects only how balanced the slices are, never the results.
_SAMPLES_PER_SLICE = 100


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task shuffles at most ``k`` rows
    per group.
    """
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank) <= k)


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Aggregate function: return the non-null value with the greatest weight, breaking ties by smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(weight_col), value_col))
    )[value_col]


def _with_range_number(
    df: DataFrame, columns: Sequence[str], num_ranges: int
) -> DataFrame:
    """Assign each row to a numbered range of roughly equal size, ordered by ``columns``, without shuffling ``df``."""
    sort_key = F.struct(*columns)
    fraction = min(1.0, _SAMPLES_PER_SLICE * num_ranges / df.count())
    sample = (
        df.select(sort_key.alias("place"))
        .sample(fraction, seed=0)
        .repartitionByRange(num_ranges, "place")
    )
    bounds_df = (
        sample.withColumn(_SLICE, F.spark_partition_id())
        .groupBy(_SLICE)
        .agg(F.min("place").alias("place"))
    )
    # The bounds come from a sample, so materialize them to keep them consistent across downstream steps.
    lower_bounds = materialize(
        bounds_df.agg(F.sort_array(F.collect_list("place")).alias("starts"))
    ).rows.scalar()

    # Binary search for the last range whose lower bound is at most the row's sort key.
    numbered_df = df.withColumn(_SLICE, F.lit(0))
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate = F.col(_SLICE) + 2**bit
        numbered_df = numbered_df.withColumn(
            _SLICE,
            F.when(F.get(lower_bounds, candidate) <= sort_key, candidate).otherwise(
                F.col(_SLICE)
            ),
        )
    return numbered_df


def _partition_by_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Repartition by slice number, using range partitioning for hot keys and hash partitioning for all others.

    The key hash is null except on the rows of hot keys.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    marked_df = mark_hot_keys(df, keys, hot_keys_df)
    skewed_df = _with_range_number(
        marked_df.filter(F.isnotnull(SPLITS)), [*keys, *order_by], num_partitions
    )
    regular_df = marked_df.filter(F.isnull(SPLITS)).withColumn(
        _SLICE, F.pmod(KEY_HASH, F.lit(num_partitions)).cast("int")
    )
    combined_df = skewed_df.unionByName(
        regular_df.drop(KEY_HASH), allowMissingColumns=True
    )
    return combined_df.drop(SPLITS).repartitionById(num_partitions, _SLICE)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window functions that distribute hot groups across tasks.

    Regular groups use a standard window. Hot groups are split into contiguous slices, each with its own window,
    and values that cross slice boundaries are computed from one summary row per slice.
    """

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _has_slices: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group by ``keys``, if any. The ascending ``order_by`` columns must uniquely identify rows within a group."""
        if not keys:
            return cls.of(
                df.withColumn(_GLOBAL_GROUP_KEY, F.lit(True)),
                [_GLOBAL_GROUP_KEY],
                order_by,
            )
        stored_df = materialize(df).rows
        hot_key_table = materialize(hot_keys(stored_df, keys))
        return cls(
            (
                _partition_by_slice(stored_df, keys, order_by, hot_key_table.rows)
                if hot_key_table.count
                else stored_df
            ),
            tuple(keys),
            tuple(order_by),
            hot_key_table.count > 0,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, with all columns added so far."""
        return self._sliced.drop(KEY_HASH, _SLICE, _GLOBAL_GROUP_KEY)

    def filter(self, condition: Column) -> "OrderedGroups":
        """Filter the rows by ``condition``. Subsequent windows see only the matching rows."""
        return replace(self, _sliced=self._sliced.filter(condition))

    def with_previous(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the previous row's value (lag), or null in a group's first row. ``value`` must not be null."""
        last_value = F.max_by(value, F.struct(*self._order))
        return self._with(
            output_col, value, last_value, lambda x, w: F.lag(x).over(w), F.coalesce
        )

    def with_next(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the next row's value (lead), or null in a group's last row. ``value`` must not be null."""
        first_value = F.min_by(value, F.struct(*self._order))
        return self._with(
            output_col, value, first_value, lambda x, w: F.lead(x).over(w), F.coalesce
        )

    def with_running_total(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of an integer column within the group, including the current row."""
        return self._with_sum(output_col, value, Window.currentRow)

    def with_total(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the sum of an integer column over the entire group."""
        return self._with_sum(output_col, value, Window.unboundedFollowing)

    def _with_sum(
        self, output_col: str, value: Column, frame_end: int
    ) -> "OrderedGroups":
        def sum_over_frame(x: Column, window: WindowSpec) -> Column:
            return F.sum(x).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        return self._with(
            output_col,
            value,
            F.sum(value),
            sum_over_frame,
            combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
            over_slices=lambda x, window: sum_over_frame(x, window) - x,
        )

    def _with(
        self,
        output_col: str,
        value: Column,
        summary: Column,
        over_rows: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
        over_slices: Callable[[Column, WindowSpec], Column] | None = None,
    ) -> "OrderedGroups":
        """Combine a window function over a slice's rows with one over the summaries of the group's slices."""
        if not self._has_slices:
            group_result = over_rows(
                value, Window.partitionBy(*self._keys).orderBy(*self._order)
            )
            return replace(
                self, _sliced=self._sliced.withColumn(output_col, group_result)
            )
        # Partitioning by the key hash lets later summaries push their hot key filter down below this window.
        local = over_rows(
            value,
            Window.partitionBy(*self._keys, KEY_HASH, _SLICE).orderBy(*self._order),
        )
        carry = (over_slices or over_rows)(
            F.col(_CARRY), Window.partitionBy(*self._keys).orderBy(_SLICE)
        )
        # Slices are contiguous ranges, so there are fewer summaries than hot keys plus shuffle partitions.
        carry_table = materialize(
            self._sliced.filter(F.isnotnull(KEY_HASH))
            .groupBy(*self._keys, KEY_HASH, _SLICE)
            .agg(summary.alias(_CARRY))
            .select(KEY_HASH, _SLICE, carry.alias(_CARRY))
        )
        join_strategy = (
            "broadcast" if carry_table.size_bytes <= _MAX_SUMMARY_BYTES else "merge"
        )
        joined_df = self._sliced.join(
            carry_table.rows.hint(join_strategy), [KEY_HASH, _SLICE], "left"
        )
        return replace(
            self,
            _sliced=joined_df.withColumn(
                output_col, combine(local, F.col(_CARRY))
            ).drop(_CARRY),
        )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Compute each group's median of a non-null numeric column, averaging the two middle values for an even count.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This uses a distributed
    cumulative histogram instead.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("weight"))
    weight = F.col("weight")
    running_total = F.col("through")
    total = F.col("total")
    ordered_groups = OrderedGroups.of(histogram, keys, [value_col])
    cumulative_histogram = ordered_groups.with_running_total(
        "through", weight
    ).with_total("total", weight)
    median_bins = cumulative_histogram.rows.filter(
        (2 * running_total >= total) & (2 * (running_total - weight) <= total)
    )
    return median_bins.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
