"""Ranking and neighbour lookups for groups too large for one task.

A window sends a whole group to one task. These operators instead range-partition the rows evenly
and run windows within each partition. Values needed across partition boundaries are computed from
one summary row per partition and group.

Every `order_by` must define a total order, that is, end in a unique column. Nulls sort first.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from skyledger.operators.skew import join_null_safe
from skyledger.sources.scratch import checkpoint_rows

_PARTITION_COLUMN = "_slice"

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from `start`, independent of the input partitioning."""
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    partitioned = checkpoint_rows(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({_PARTITION_COLUMN: spark_partition_id(), output_col: position})
    )
    # Collects only one row per shuffle partition, regardless of input size.
    sizes = dict(partitioned.groupBy(_PARTITION_COLUMN).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(ordered_sizes, initial=start)
    )
    partition_offset = expr(f"array({offsets})")[col(_PARTITION_COLUMN)]
    return partitioned.withColumn(output_col, partition_offset + col(output_col)).drop(
        _PARTITION_COLUMN
    )


def rank_in_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, and the `group_size`."""
    partitioned = _range_partition(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    local_count = col("count")
    # Only a partition's first and last groups can span partitions, which bounds the broadcast size.
    boundary_groups = (
        partitioned.groupBy(_PARTITION_COLUMN, *keys)
        .count()
        .select(
            _PARTITION_COLUMN,
            *keys,
            (
                F.sum(local_count).over(group_window.orderBy(_PARTITION_COLUMN))
                - local_count
            ).alias("_earlier"),
            (F.sum(local_count).over(group_window) - local_count).alias("_elsewhere"),
        )
        .filter(col("_elsewhere") > 0)
    )
    local_window = Window.partitionBy(_PARTITION_COLUMN, *keys).orderBy(*order_by)
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        join_null_safe(
            partitioned, broadcast(boundary_groups), [_PARTITION_COLUMN, *keys], "left"
        )
        .fillna(0, ["_earlier", "_elsewhere"])
        .withColumns(
            {
                "rank": row_number().over(local_window) + col("_earlier"),
                "group_size": count("*").over(unbounded_window) + col("_elsewhere"),
            }
        )
        .drop(_PARTITION_COLUMN, "_earlier", "_elsewhere")
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    before: str,
    after: str | None = None,
) -> DataFrame:
    """Add the group's previous non-null `value` as `before`, and optionally the next as `after`."""
    partitioned = _range_partition(df.withColumn("_value", value), keys, order_by)
    sort_key = when(col("_value").isNotNull(), struct(*order_by))
    boundary_values = partitioned.groupBy(_PARTITION_COLUMN, *keys).agg(
        max_by("_value", sort_key).alias("_last"),
        min_by("_value", sort_key).alias("_first"),
    )

    def previous_non_null(
        column: str, partition_by: Sequence[str], sort_cols: Sequence[Column]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    carryover_cols, neighbour_cols = {}, {}
    for name, direction, boundary_col in [
        (before, asc, "_last"),
        (after, desc, "_first"),
    ]:
        if name:
            carryover_cols[f"_{name}"] = previous_non_null(
                boundary_col, keys, [direction(_PARTITION_COLUMN)]
            )
            local_value = previous_non_null(
                "_value",
                [_PARTITION_COLUMN, *keys],
                [direction(key) for key in order_by],
            )
            neighbour_cols[name] = coalesce(local_value, f"_{name}")
    # Only a partition's first and last groups can inherit a value, which bounds the broadcast size.
    boundary_groups = (
        boundary_values.withColumns(carryover_cols)
        .drop("_first", "_last")
        .filter(coalesce(*carryover_cols).isNotNull())
    )
    return (
        join_null_safe(
            partitioned, broadcast(boundary_groups), [_PARTITION_COLUMN, *keys], "left"
        )
        .withColumns(neighbour_cols)
        .drop(_PARTITION_COLUMN, "_value", *carryover_cols)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's size `n` and exact `median`. Requires non-null values and unique `id`s."""
    ranked = rank_in_groups(df.select(*keys, value_col, "id"), keys, [value_col, "id"])
    is_median_row = F.abs(2 * col("rank") - col("group_size") - 1) <= 1
    return (
        ranked.filter(is_median_row)
        .groupBy(*keys)
        .agg(F.max("group_size").alias("n"), avg(value_col).alias("median"))
    )


def consecutive_runs(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Find each group's runs of consecutive integers (gaps and islands).

    Values must be distinct within a group. Returns `first_<value_col>` and `last_<value_col>`.
    """
    ranked = rank_in_groups(df.select(*keys, value_col), keys, [value_col])
    return (
        ranked.groupBy(*keys, (col(value_col) - col("rank")).alias("_run"))
        .agg(
            F.min(value_col).alias(f"first_{value_col}"),
            F.max(value_col).alias(f"last_{value_col}"),
        )
        .drop("_run")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows, checkpointing so that the sampled range bounds stay fixed."""
    return checkpoint_rows(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _PARTITION_COLUMN, spark_partition_id()
        )
    )
