"""List ranking: compute distances along linked lists by pointer jumping (Wyllie 1979).

In each iteration a node merges its successor's state and adopts its successor's pointer. The jump
length doubles each time, so a list of a billion nodes takes thirty joins on unique keys.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, least, lit, struct, when

from skyledger.sources.scratch import materialize_to_parquet


def rank_lists(links: DataFrame) -> DataFrame:
    """Return each `node` with the `goal` its links lead to and the `distance` in hops.

    `links` has a `node`, numbered from 0, and its successor `next`. Successors are unique, so nodes
    form chains and cycles. A chain ends in a negative `next`, a sentinel that is its goal and may
    encode anything about the chain. A cycle's goal is its smallest node, whose distance to itself
    is the cycle length.
    """
    # Until a node is settled, its goal is the minimum of the next `jump_length` nodes.
    initial_cols = {
        "goal": col("next"),
        "distance": lit(1).cast("long"),
        "is_new": lit(True),
    }
    state = links.select("node", "next").withColumns(
        initial_cols | {"is_settled": col("next") < 0}
    )
    results, jump_length = [], 1
    while True:
        state = materialize_to_parquet(state)
        results.append(
            state.filter("is_settled AND is_new").select("node", "goal", "distance")
        )
        if state.filter(~col("is_settled")).isEmpty():
            return reduce(DataFrame.union, results)
        state = _jump_pointers(state, jump_length)
        jump_length = 2 * jump_length


def _jump_pointers(state: DataFrame, jump_length: int) -> DataFrame:
    """Run one iteration. Settled nodes are kept only while referenced, so short lists drop out."""
    successor = col("ahead")
    current_goal = col("goal")
    previous = state.withColumn("is_new", lit(False))
    targets = previous.select(
        col("node").alias("next"), struct(*state.columns).alias("ahead")
    )
    is_lower = successor["goal"] < current_goal
    updates = {
        "node": col("node"),
        "next": successor["next"],
        "goal": least(current_goal, successor["goal"]),
        "distance": when(is_lower, jump_length + successor["distance"]).otherwise(
            col("distance")
        ),
        "is_new": lit(True),
        # The same goal in both segments was visited twice, so the whole cycle has been traversed.
        "is_settled": successor["is_settled"] | (successor["goal"] == current_goal),
    }
    updated = struct(*(updates[name].alias(name) for name in state.columns))
    pairs = state.filter(~col("is_settled")).join(targets, "next")
    return pairs.select(inline(array(updated, successor))).filter(
        "is_new OR is_settled"
    )
