"""Salted joins that distribute hot keys across tasks.

Spark only splits a skewed join automatically when both sides come directly from a shuffle, which
is not the case if one side was just grouped by the join key. It never splits a window. These
operators first detect hot keys, using existing counts if available or else one pass with a
fixed-size frequent-items sketch. Rows with hot keys are salted, and only the matching rows on the
other side are replicated. Salting only affects load balancing; results are always exact.

Identical rows get the same salt. However, both sides of a salted join do come directly from a
shuffle, so Spark can handle the remaining skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import checkpoint_rows

MAX_BROADCAST_ROWS = 100_000

# Each salt covers a quarter of the average rows per task, subject to a minimum row count.
_SALTS_PER_TASK = 4
_MIN_ROWS_PER_SALT = 32

# A key outside the top 1,000 has under 0.1% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 1000

_SALT, _N_ROWS = "_salt", "_n_rows"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("id",),
    counted_by: str | None = None,
) -> DataFrame:
    """Equi-join `rows`, which may have hot keys, to `lookup`, which has few rows per key.

    `how` is `left`, `inner`, `semi` or `anti`. `spread_by` names the columns hashed for the salt,
    which should vary within a key. `rows` is read twice, so checkpoint it first if it is expensive
    to compute. If `lookup` already has a row count per key, pass that column as `counted_by`;
    `lookup` is then read twice instead.
    """
    rows, lookup, keys = _salt_hot_keys(rows, lookup, keys, spread_by, counted_by)
    return rows.join(lookup, keys, how).drop(_SALT)


def mark_large_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    spread_by: Sequence[str],
    counted_by: str,
) -> DataFrame:
    """Left-join a narrow table of large groups, broadcasting it if small to avoid a shuffle."""
    if _is_small(groups):
        return rows.join(broadcast(groups), key, "left")
    return lookup_join(rows, groups, [key], "left", spread_by, counted_by)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = ("id",),
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys`. Null is a valid group key.

    `rows` is read twice, so checkpoint it first if it is expensive to compute.
    """
    agg_exprs = (
        expr.alias(name) for name, expr in {**aggregates, _N_ROWS: F.count("*")}.items()
    )
    groups = checkpoint_rows(rows.groupBy(*keys).agg(*agg_exprs))
    join_args = _salt_hot_keys(rows, groups, keys, spread_by, _N_ROWS)
    return join_null_safe(*join_args).drop(_SALT, _N_ROWS)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match, as they do in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest `order_by` for each key, using map-side aggregation."""
    value_cols = [name for name in rows.columns if name not in keys]
    first_rows = rows.groupBy(*keys).agg(
        min_by(struct(*value_cols), order_by).alias("first")
    )
    return first_rows.select(*keys, "first.*")


def broadcast_if_small(
    lookup: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most `MAX_BROADCAST_ROWS` rows.

    `size_proxy` is an optional table that is cheaper to count and has at least as many rows.
    """
    df_to_count = lookup if size_proxy is None else size_proxy
    return broadcast(lookup) if _is_small(df_to_count) else lookup


def _is_small(rows: DataFrame) -> bool:
    return rows.select().offset(MAX_BROADCAST_ROWS).isEmpty()


def _salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    counted_by: str | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, with a salt column added if any key is hot."""
    # Equal keys must have equal hashes on both sides, but int and bigint hash differently.
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
    if counted_by:
        top_keys = lookup.select(key_hash, counted_by).orderBy(desc(counted_by))
        counts = top_keys.take(_MAX_HOT_KEYS)
        n_rows = sum(count for _, count in counts)
    else:
        top_keys = call_function("approx_top_k", key_hash, lit(_MAX_HOT_KEYS))
        n_rows, counts = rows.agg(F.count("*"), top_keys).first()
    rows_per_task = n_rows / shuffle_partitions(rows.sparkSession)
    rows_per_salt = max(math.ceil(rows_per_task / _SALTS_PER_TASK), _MIN_ROWS_PER_SALT)
    hot_keys = {
        key: math.ceil(count / rows_per_salt)
        for key, count in counts
        if count > rows_per_salt
    }
    if not hot_keys:
        return rows, lookup, list(keys)
    salt_counts = F.expr(
        f"map({', '.join(f'{key}L, {n}' for key, n in hot_keys.items())})"
    )
    n_salts = when(key_hash.isin(*hot_keys), salt_counts[key_hash]).otherwise(1)
    # A hash-based salt is deterministic across task retries.
    salted = rows.withColumn(_SALT, pmod(F.hash(*spread_by), n_salts))
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return salted, replicated, [*keys, _SALT]
