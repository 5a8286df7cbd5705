"""Skew-resistant ordered window functions that avoid processing a whole group in one task.

Rows are split into contiguous slices and the window is evaluated per slice. State from preceding
slices is computed from one summary row per slice and joined back.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.plans.joins import lookup_join
from lexmill.plans.scratch import materialize

_SLICE_COL = "_slice"


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `rank_col`.

    Spark also applies this form of filter before the shuffle, so each task shuffles at most `k`
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    inclusive: bool = True,
    sliced_by: str | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` per group, or over the whole table if `keys` is empty.

    The window frame includes the current row if `inclusive`. Results are null until the frame
    contains a non-null value.

    `sliced_by` names a column that is non-decreasing in the sort order and splits every group into
    small slices, such as the hour of a time series. By default, evenly sized slices come from
    sample-based range partitioning.
    """
    sums, maxima = sums or {}, maxima or {}
    inputs = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in inputs}
    slice_col = sliced_by or _SLICE_COL
    sliced_df = df if sliced_by else _partition_by_range(df, keys, order_by)

    # This window is unpartitioned when there are no keys, but only processes one row per slice.
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sliced_df.groupBy(*keys, slice_col)
        .agg(*(agg_funcs[name](expr).alias(name) for name, expr in inputs.items()))
        .withColumn(
            "_carry",
            F.struct(
                *(agg_funcs[n](n).over(preceding_slices).alias(n) for n in inputs)
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, slice_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    partial_df = sliced_df.withColumns(
        {n: agg_funcs[n](expr).over(slice_window) for n, expr in inputs.items()}
    )

    def merge_carryover(name: str) -> Column:
        partial = F.col(name)
        carry = F.col("_carry")[name]
        return (
            F.coalesce(partial + carry, partial, carry)
            if name in sums
            else F.greatest(partial, carry)
        )

    joined_df = _join_carryover(partial_df, carryover_df, keys, slice_col)
    return joined_df.withColumns({name: merge_carryover(name) for name in inputs}).drop(
        "_carry", _SLICE_COL
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group. Keys must be non-null.

    Rows are numbered within each slice directly after sorting, so they are shuffled only once.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_columns = {
        _SLICE_COL: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sliced_df = materialize(sorted_df.withColumns(id_columns))
    cumulative_window = Window.partitionBy(*keys).orderBy(_SLICE_COL)
    offsets_df = (
        sliced_df.groupBy(*keys, _SLICE_COL)
        .agg(F.count("*").alias("size"), F.max(output_col).alias("last"))
        .select(
            *keys,
            _SLICE_COL,
            (F.sum("size").over(cumulative_window) - F.col("last")).alias("_shift"),
        )
    )
    row_number = (F.col(output_col) + F.col("_shift")).alias(output_col)
    return lookup_join(sliced_df, offsets_df, [*keys, _SLICE_COL]).select(
        *df.columns, row_number
    )


def with_lagged_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    n_lags: int,
    output_col: str,
) -> DataFrame:
    """Add an array of up to `n_lags` preceding values from each row's group, oldest first.

    The `order_by` columns are sorted ascending and must uniquely identify a row within its group.
    `value_col` must be non-null.
    """
    sliced_df = _partition_by_range(df, keys, order_by)
    tail_df = top_k(
        sliced_df,
        [*keys, _SLICE_COL],
        [F.desc(column) for column in order_by],
        n_lags,
        "_age",
    )
    tail_values = F.sort_array(F.collect_list(F.struct("_age", value_col)), asc=False)[
        value_col
    ]
    preceding_slices = (
        Window.partitionBy(*keys).orderBy(_SLICE_COL).rowsBetween(-n_lags, -1)
    )
    carryover_df = (
        tail_df.groupBy(*keys, _SLICE_COL)
        .agg(tail_values.alias("_tail"))
        .withColumn("_carry", F.flatten(F.collect_list("_tail").over(preceding_slices)))
    )
    slice_window = (
        Window.partitionBy(*keys, _SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(-n_lags, -1)
    )
    partial_df = sliced_df.withColumn(
        output_col, F.collect_list(value_col).over(slice_window)
    )
    merged_values = F.coalesce(F.concat("_carry", output_col), output_col)
    lagged_values = F.slice(
        merged_values, F.greatest(F.size(merged_values) - n_lags + 1, F.lit(1)), n_lags
    )
    return (
        _join_carryover(partial_df, carryover_df, keys, _SLICE_COL)
        .withColumn(output_col, lagged_values)
        .drop("_carry", _SLICE_COL)
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are resampled on every execution, so materialize to keep the slices stable.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id()))


def _join_carryover(
    df: DataFrame, carryover_df: DataFrame, keys: Sequence[str], slice_col: str
) -> DataFrame:
    """Left-join `_carry` by group and slice, leaving it null in each group's first slice."""
    join_keys = [*keys, slice_col]
    lookup_df = (
        carryover_df.withColumn(
            "_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(slice_col))
        )
        .filter(F.col("_nth") > 1)
        .select(
            "_carry", *(F.col(column).alias(f"_of_{column}") for column in join_keys)
        )
    )
    if slice_col == _SLICE_COL:
        # Safe to broadcast: only the first group in a range partition can continue from an
        # earlier one, so there is at most one row per partition.
        lookup_df = F.broadcast(lookup_df)
    join_condition = [
        F.col(column).eqNullSafe(F.col(f"_of_{column}")) for column in join_keys
    ]
    return df.join(lookup_df, join_condition, "left").select(*df.columns, "_carry")
