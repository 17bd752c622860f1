"""Balance partitions by estimated workload rather than by row count."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod

from skyledger.session import shuffle_partitions

_LANES_PER_TASK = 4
_TASK_COLUMN = "_task"


def packed(
    df: DataFrame,
    weight: Column,
    keys: Sequence[str],
    get_task_count: Callable[[int, int], int],
) -> DataFrame:
    """Repartition so that each task's total `weight` is within one key's weight of the mean.

    The cumulative weight is split into `get_task_count(n_rows, total_weight)` equal ranges. Rows
    with the same `keys` stay together. The running total is computed per hash bucket and added to
    a precomputed bucket offset, which avoids a global window. Weights must be positive.
    """
    n_buckets = _LANES_PER_TASK * shuffle_partitions(df.sparkSession)
    bucket = pmod(F.hash(*keys), lit(n_buckets))
    bucket_stats = df.groupBy(bucket).agg(count("*"), F.sum(weight)).collect()
    bucket_weights = {bucket_id: total for bucket_id, _, total in bucket_stats}
    offsets = list(
        itertools.accumulate(
            (bucket_weights.get(i, 0) for i in range(n_buckets)), initial=0
        )
    )
    n_tasks = get_task_count(sum(n_rows for _, n_rows, _ in bucket_stats), offsets[-1])

    window = Window.partitionBy(bucket).orderBy(*keys)
    bucket_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        bucket
    ]
    key_weight = F.sum(weight).over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    midpoint = bucket_offset + F.sum(weight).over(window) - key_weight / 2
    task_id = (midpoint / max(offsets[-1], 1) * n_tasks).cast("int")
    return (
        df.withColumn(_TASK_COLUMN, task_id)
        .repartitionById(n_tasks, _TASK_COLUMN)
        .drop(_TASK_COLUMN)
    )
