"""Sigma clipping: drop outliers and recompute the standard deviation until convergence."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, stddev_pop

from skyledger.operators.skew import broadcast_if_small, join_null_safe
from skyledger.sources.scratch import checkpoint_rows, materialize_to_parquet

# Prevents floating-point error from clipping a group whose values are nearly identical.
_TOLERANCE = 1e-9


def sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float
) -> DataFrame:
    """Return each group's size `n`, and its count `n_kept` and `mean` after clipping.

    A group's retained values always form a range, so only its two bounds are carried between
    iterations. The rows are rescanned but never rewritten.
    """
    values = checkpoint_rows(df.select(*keys, col(value_col).alias("value")))
    value = col("value")
    low = col("low")
    high = col("high")
    mean = avg(value)
    threshold = sigmas * stddev_pop(value) + _TOLERANCE
    remaining = values
    group_size = count("*")
    converged = []
    while True:
        stats = materialize_to_parquet(
            remaining.groupBy(*keys).agg(
                group_size.alias("n"),
                count("*").alias("n_kept"),
                mean.alias("mean"),
                greatest(F.min(value), mean - threshold).alias("low"),
                least(F.max(value), mean + threshold).alias("high"),
                (
                    (F.min(value) < mean - threshold)
                    | (F.max(value) > mean + threshold)
                ).alias("clips"),
            )
        )
        converged.append(
            stats.filter(~col("clips")).select(*keys, "n", "n_kept", "mean")
        )
        bounds = stats.filter("clips").select(*keys, "n", "low", "high")
        if bounds.isEmpty():
            return reduce(DataFrame.unionByName, converged)
        remaining = join_null_safe(values, broadcast_if_small(bounds), keys)
        remaining = remaining.filter(value.between(low, high))
        group_size = F.max("n")
