"""Ordered move plans never overwrite a file that is still needed."""

import random

import pytest

from skyledger.operators.list_ranking import rank_lists
from skyledger.plain_sql import load_plain_sql
from skyledger.plans.sequencing import order_moves, order_planned_moves
from skyledger.sources.archive import Archive
from tests.support.brute_force import ordered_moves
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.samples import path

MOVES_SCHEMA = "src_path string, dst_path string"


def simulate_move_steps(moves):
    """Simulate each step's moves concurrently and map each final path to its original path."""
    moves = [row for row in moves if row.step is not None]
    temp_paths = {row.dst_path for row in moves if row.step == 0}
    origin_by_path = {
        row.src_path: row.src_path for row in moves if row.src_path not in temp_paths
    }
    for step in sorted({row.step for row in moves}):
        step_moves = [row for row in moves if row.step == step]
        assert not any(row.dst_path in origin_by_path for row in step_moves)
        origin_by_path |= {
            row.dst_path: origin_by_path.pop(row.src_path) for row in step_moves
        }
    return origin_by_path


def test_small_plan_matches_expected_order(spark):
    moves = [
        "ab",
        "bc",
        "bc",
        "de",
        "ed",
        "fg",
        "hg",
        "if",
        "ji",
        "kl",
        "km",
        "nk",
        "oo",
    ]
    plan_df = spark.createDataFrame([*map(tuple, moves), ("p", None)], MOVES_SCHEMA)
    assert collect_sorted_rows(order_moves(plan_df)) == [
        ("a", "b", "chain", False, 2),
        ("b", "c", "chain", False, 1),
        ("d", "e", "cycle", True, 2),
        ("e", "d", "cycle", False, 1),
        ("f", "g", "clash", False, None),
        ("h", "g", "clash", False, None),
        ("i", "f", "blocked", False, None),
        ("j", "i", "blocked", False, None),
        ("k", "l", "clash", False, None),
        ("k", "m", "clash", False, None),
        ("n", "k", "blocked", False, None),
    ]
    assert order_moves(plan_df.limit(0)).isEmpty()


def test_long_chains_and_cycles_match_brute_force(spread_out, archive_of, work_dir):
    paths = (
        f"/library/{number}" for number in random.Random(0).sample(range(10**6), 5000)
    )
    moves = [(next(paths), "/hot") for _ in range(1200)]
    for length in (2, 3, 4, 5, 8, 9, 64, 777):
        cycle = [next(paths) for _ in range(length)]
        moves += zip(cycle, cycle[1:] + cycle[:1])
    for length, end_path in [
        (1000, "/.parked-1-free"),
        (32, "/free"),
        (33, moves[0][0]),
    ]:
        chain = [next(paths) for _ in range(length)]
        moves += zip(chain, [*chain[1:], end_path])
    data_dir = archive_of()
    Archive(spread_out, data_dir, work_dir).save(
        "plan", spread_out.createDataFrame(moves, MOVES_SCHEMA)
    )
    expected = list(ordered_moves(moves))
    assert_same_rows(
        order_planned_moves(spread_out, data_dir, work_dir, "plan"), expected
    )

    saved_moves = (
        Archive(spread_out, data_dir, work_dir).read("ordered_moves").collect()
    )
    assert all(
        row.dst_path.startswith("/library/.parked-2-")
        for row in saved_moves
        if row.step == 0
    )
    expected_origins = {
        row["dst_path"]: row["src_path"] for row in expected if row["step"]
    }
    assert simulate_move_steps(saved_moves) == expected_origins


def test_multiple_plans_are_ordered_independently_and_match_sql(spark, tmp_path):
    rng, moves = random.Random(0), []
    for plan_name in "abcdef":
        targets = rng.sample(range(42), 40) + rng.choices(range(42), k=rng.randrange(3))
        moves += [
            (plan_name, f"/{n % 40}", f"/{target}") for n, target in enumerate(targets)
        ]
    plans_df = spark.createDataFrame(moves, f"plan_name string, {MOVES_SCHEMA}")
    plans_df.write.parquet(str(tmp_path / "moves.parquet"))
    expected = run_sql(tmp_path, load_plain_sql(order_moves)).to_pylist()
    assert len({row["status"] for row in expected}) == 4
    assert_same_rows(order_moves(plans_df, ["plan_name"]), expected)


@pytest.mark.parametrize(("last_link", "goal"), [(-7, -7), (0, 0)])
def test_ranks_long_linked_list_in_few_iterations(spark, last_link, goal):
    n = 20_000
    next_expr = f"if(id + 1 < {n}, id + 1, {last_link}) AS next"
    links_df = spark.range(n).selectExpr("id AS node", next_expr)
    assert collect_sorted_rows(rank_lists(links_df)) == [
        (node, goal, n - node) for node in range(n)
    ]
