"""Order a plan's moves by dependency so that none overwrites a file that has yet to be moved."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    sha2,
    when,
)

from skyledger.operators.list_ranking import rank_lists
from skyledger.operators.ordering import number_rows
from skyledger.operators.skew import lookup_join
from skyledger.plans.copying import planned_copies
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows

_PATH_COLUMNS = ["src_path", "dst_path"]

# Sentinel values that terminate a dependency chain.
_FREE_PATH, _CLASH = -1, -2


def order_moves(moves: DataFrame, plans: Sequence[str] = ()) -> DataFrame:
    """Assign a `status` and a `step` to each distinct move from `src_path` to `dst_path`.

    A move depends on the move that vacates its destination. Its status is the first that applies:
    `clash` (shares its source or destination with another move), `blocked` (depends transitively
    on a clash), `cycle` (depends transitively on itself) or `chain`. The smallest source path in a
    cycle is marked `parked`: it is moved to a temporary path first to break the cycle.

    Steps start at 1, and each move is one step after its dependency. Moves in the same step can
    run in parallel. The step is null for `clash` and `blocked` moves.

    Rows with equal or null paths are ignored. `plans` optionally names non-null columns that
    identify separate plans, each of which is ordered independently.
    """
    keys = [*plans, *_PATH_COLUMNS]
    distinct_moves = checkpoint_rows(
        moves.select(*keys).filter("src_path != dst_path").distinct()
    )
    numbered = number_rows(distinct_moves, keys, "node", start=0)
    dependencies = checkpoint_rows(_with_move_dependency(numbered, plans))
    terminal_node = col("goal")
    status = (
        when(col("next") == _CLASH, "clash")
        .when(terminal_node == _CLASH, "blocked")
        .when(terminal_node == _FREE_PATH, "chain")
        .otherwise("cycle")
    )
    return dependencies.join(rank_lists(dependencies), "node").select(
        *keys,
        status.alias("status"),
        (terminal_node == col("node")).alias("parked"),
        when(terminal_node != _CLASH, col("distance")).alias("step"),
    )


def with_temp_moves(ordered: DataFrame) -> DataFrame:
    """Split each `parked` move in two: to a temporary path in step 0, then to its destination."""
    temp_path = _temp_path(ordered)
    temp_moves = ordered.filter("parked").withColumns(
        {"dst_path": temp_path, "step": lit(0)}
    )
    src_path = when(col("parked"), temp_path).otherwise(col("src_path"))
    return temp_moves.unionByName(ordered.withColumn("src_path", src_path))


def save_ordered_moves(
    archive: Archive, moves: DataFrame, plans: Sequence[str] = ()
) -> DataFrame:
    """Write `ordered_moves` by step, temporary moves first, and return the `order_moves` result."""
    ordered = checkpoint_rows(order_moves(moves, plans))
    steps = with_temp_moves(ordered).orderBy(
        *plans, asc_nulls_last("step"), *_PATH_COLUMNS
    )
    archive.save("ordered_moves", steps)
    return ordered


def order_planned_moves(
    spark: SparkSession, data_dir: str, work_dir: str, plan_table: str
) -> DataFrame:
    """Order the moves of a plan so that none overwrites a file that is still to be moved.

    The plan is any table with `src_path` and `dst_path`, or one accepted by `copy_planned_files`.
    Cycles, such as two files that swap names, are broken with a temporary name. The steps are
    written to `ordered_moves`; no files are moved.
    """
    archive = Archive(spark, data_dir, work_dir)
    plan = archive.read(plan_table)
    has_paths = set(_PATH_COLUMNS) <= set(plan.columns)
    return save_ordered_moves(
        archive, plan if has_paths else planned_copies(archive, plan_table)
    )


def _with_move_dependency(moves: DataFrame, plans: Sequence[str]) -> DataFrame:
    """Add each move's dependency as the `next` pointer of its `node`, as `rank_lists` expects."""
    sources = moves.select(*plans, col("src_path").alias("path"), "node")
    destinations = moves.select(*plans, col("dst_path").alias("path"))
    path_stats = checkpoint_rows(
        sources.unionByName(destinations, allowMissingColumns=True)
        .groupBy(*plans, "path")
        .agg(
            count("*").alias("n_moves"),
            count("node").alias("n_leaving"),
            count_if(col("node").isNull()).alias("n_arriving"),
            F.min("node").alias("leaver"),
        )
    )
    for path_col, stat_cols in [
        ("src_path", ["n_leaving"]),
        ("dst_path", ["n_arriving", "leaver"]),
    ]:
        lookup = path_stats.select(
            *plans, col("path").alias(path_col), "n_moves", *stat_cols
        )
        moves = lookup_join(
            moves, lookup, [*plans, path_col], "inner", ["node"], "n_moves"
        )
        moves = moves.drop("n_moves")
    has_conflict = (col("n_leaving") > 1) | (col("n_arriving") > 1)
    next_node = when(has_conflict, _CLASH).otherwise(
        coalesce("leaver", lit(_FREE_PATH))
    )
    return moves.select(*plans, *_PATH_COLUMNS, "node", next_node.alias("next"))


def _temp_path(moves: DataFrame) -> Column:
    """Build a hidden temporary path that does not collide with any path in `moves`.

    It is in the source folder, so the temporary move is only a rename.
    """
    for attempt in itertools.count(1):
        prefix = f".parked-{attempt}-"
        if moves.filter(concat(*_PATH_COLUMNS).contains(prefix)).isEmpty():
            folder = regexp_extract("src_path", "(?s)^.*/", 0)
            return concat(folder, lit(prefix), sha2("src_path", 256))
