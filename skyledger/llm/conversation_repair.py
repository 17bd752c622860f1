"""Repair conversations so that user and assistant turns alternate after any system turn.

Turns are shuffled once, into one row per conversation, and `role_edits` plans the repair from their
roles and faults alone. A conversation that is too large for one row is split into chunks. The
chunks are summarized in parallel, the summaries determine the state at each chunk boundary, and
each chunk is then repaired independently. The result does not depend on the chunk boundaries.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from skyledger.functions.evaluation import let
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    fingerprint,
    input_row,
    read_table,
)
from skyledger.llm.role_edits import (
    START,
    EditCosts,
    TransitionCost,
    RepairPlanner,
    TurnSymbol,
)
from skyledger.llm.text import WHITE_SPACE, text_or_empty
from skyledger.operators.ordering import rank_in_groups
from skyledger.operators.skew import join_null_safe, lookup_join, with_group_aggregates
from skyledger.sources.scratch import checkpoint_rows, materialize_to_parquet

FAULTS = ("blank", "duplicate", "truncated")

_SENTENCE_ENDS = [".", "!", "?"]
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"

_STEPS_SCHEMA = (
    "array<struct<edit: string, row: int, new_role: string, fault: string, cost: long>>"
)
_TRANSITIONS_SCHEMA = "array<struct<entry: int, exit: int, cost: long>>"


@dataclass(frozen=True)
class ChunkSize:
    """Approximate chunk size. Conversations that exceed either limit are split into chunks."""

    turns: int = 1 << 14
    text_bytes: int = 8 << 20


def plan_repairs(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    chunk_size: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Plan each conversation's minimum-cost repair from rows of `conv_id`, `turn`, `role` and `text`.

    Each output row has `conv_id`, `part` (the zero-based chunk index), `is_whole` (it is the only
    chunk) and `steps`. A step has its `edit`, the turn's `fault`, the `cost`, any `new_role` and,
    except for insertions, the `old` turn. A turn's fault is the first match among `blank`,
    `duplicate` (same role and text as an earlier turn) and `truncated` (no sentence-ending
    punctuation). Blank and duplicate turns must be deleted.

    Turns are ordered by `turn`, then role and text, with nulls first. Null text is blank, a null or
    unknown role is always invalid, and null ids form one conversation. A repeated row is a
    duplicate. Texts may have any length, empty input gives empty output, and other columns are
    preserved with their turn.
    """
    last_char = right(rtrim(text_or_empty(), lit(WHITE_SPACE)), lit(1))
    fault = when(last_char == "", "blank").when(
        ~last_char.isin(_SENTENCE_ENDS), "truncated"
    )
    annotated = turns.select(
        struct("conv_id").alias("conversation"),
        *("turn", "role", "text"),
        fault.alias("fault"),
        fingerprint("role", "text").alias("saying"),
        input_row(turns, without=["turn", "role", "text"]),
    )
    size_ratio = greatest(
        F.count("*") / chunk_size.turns,
        F.sum(octet_length("text")) / chunk_size.text_bytes,
    )
    sizes = annotated.groupBy("conversation").agg(
        F.count("*").alias("n_turns"), size_ratio.alias("load")
    )
    oversized = materialize_to_parquet(sizes.where(col("load") > 1))
    if oversized.isEmpty():
        return _with_repair_steps(_build_single_chunks(annotated), costs)

    def join_oversized(how: str) -> DataFrame:
        return lookup_join(
            annotated, oversized, ["conversation"], how, ["turn", "saying"], "n_turns"
        )

    chunks = _build_single_chunks(join_oversized("anti")).unionByName(
        _build_split_chunks(join_oversized("inner"), costs)
    )
    return _with_repair_steps(chunks, costs)


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Apply the output of `plan_repairs` and return the turns, with `part` and `step` as sort keys.

    `edit` records the operation that produced each turn. Inserted turns have empty text, and nulls
    in `turn` and all other input columns. Output columns overwrite input columns of the same name.
    """
    old_turn = col("own.old")
    steps = repairs.select("conv_id", "part", posexplode("steps").alias("step", "own"))
    output_columns = {
        "edit": col("own.edit"),
        "turn": old_turn["turn"],
        "role": _repaired_role(col("own")),
        "text": _repaired_text(col("own")),
    }
    repaired = steps.where(col("own.edit") != "D").withColumns(
        output_columns | {INPUT_ROW_COLUMN: old_turn[INPUT_ROW_COLUMN]}
    )
    return unpack_input_row(repaired, "conv_id", "part", "step", *output_columns)


def build_repair_report(
    repairs: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Summarize each conversation's faults and the edits chosen by `plan_repairs`.

    The columns are `conv_id`, `gaps` (turn numbers missing between the first and the last), the
    count of each fault, `illegal` (invalid role transitions between adjacent turns), `cost`,
    `audit` (one letter per edit) and `repaired_sha256` (digest of the `role:text` lines). Ids found
    only in `conversations` are reported as empty, with zero counts and the empty string's digest.

    A digest must be computed sequentially, so a split conversation's chunks stream through one task.
    """
    summaries = materialize_to_parquet(_summarize_chunks(repairs))
    ordered_chunks = col("ordered")

    def concat_field(field: str) -> Column:
        return array_join(ordered_chunks[field], "")

    def overlaps_previous(chunk: Column, i: Column) -> Column:
        return chunk["first_turn"] == get(ordered_chunks, i - 1)["last_turn"]

    chunk_summary = struct("part", "first_turn", "last_turn", "initials", "audit")
    totals = summaries.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in (*FAULTS, "cost", "n_numbers")),
        (F.max("last_turn") - F.min("first_turn") + 1).alias("n_expected"),
        sort_array(collect_list(chunk_summary)).alias("ordered"),
        F.max("whole_sha256").alias("whole_sha256"),
    )
    report = join_null_safe(
        totals, _compute_digests(summaries.dropna(subset="lines")), ["conv_id"], "left"
    )
    if conversations is not None:
        conv_ids = (
            conversations.select("conv_id")
            .union(summaries.select("conv_id"))
            .distinct()
        )
        report = join_null_safe(conv_ids, report, ["conv_id"], "left")
    n_distinct_turns = col("n_numbers") - array_size(
        F.filter(ordered_chunks, overlaps_previous)
    )
    n_valid_transitions = regexp_count(
        concat_field("initials"), lit(_VALID_TRANSITION_PATTERN)
    )
    counts = {
        "gaps": col("n_expected") - n_distinct_turns,
        **{name: col(name) for name in FAULTS},
        "illegal": length(concat_field("initials")) - 1 - n_valid_transitions,
        "cost": col("cost"),
    }
    return report.select(
        "conv_id",
        *(
            coalesce(count, lit(0)).cast("long").alias(name)
            for name, count in counts.items()
        ),
        coalesce(concat_field("audit"), lit("")).alias("audit"),
        coalesce("whole_sha256", "cut_sha256", sha2(lit(""), 256)).alias(
            "repaired_sha256"
        ),
    )


def _build_single_chunks(turns: DataFrame) -> DataFrame:
    chunk_columns = {"part": lit(0), "entry": lit(START), "exit": lit(None).cast("int")}
    return _collect_turns(turns, "conversation").withColumns(chunk_columns)


def _build_split_chunks(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Split each conversation into chunks with entry and exit states. The last chunk's exit is null."""
    # Identical rows are interchangeable, so ties between them can be broken arbitrarily.
    with_tiebreakers = turns.withColumns(
        {"others": _tiebreaker(col(INPUT_ROW_COLUMN)), "task": spark_partition_id()}
    )
    sort_keys = ["turn", "role", "text", "others", "task"]
    ranked = rank_in_groups(with_tiebreakers, ["conversation"], sort_keys)
    chunk_index = floor((col("rank") - 1) / ceil(col("n_turns") / col("load"))).cast(
        "int"
    )
    chunked = checkpoint_rows(ranked.withColumn("part", chunk_index))
    chunked = with_group_aggregates(
        chunked, ["conversation", "saying"], ["rank"], first=F.min("part")
    )
    is_duplicate = (col("first") < col("part")) & ~col("fault").eqNullSafe("blank")
    chunked = chunked.withColumn(
        "fault", when(is_duplicate, "duplicate").otherwise(col("fault"))
    )
    chunks = checkpoint_rows(_collect_turns(chunked, "conversation", "part"))

    def resolve_boundary_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        transition_costs = [
            [TransitionCost(**fields) for fields in chunk]
            for chunk in summaries["crossings"].to_pylist()
        ]
        entry_states = RepairPlanner(costs).route(transition_costs)
        states = [
            pa.array(values, pa.int32())
            for values in (entry_states, [*entry_states[1:], None])
        ]
        return pa.table([*summaries.columns[:2], *states], state_schema.names)

    key_schema = chunks.select("conversation", "part").schema
    state_schema = StructType([*key_schema, *StructType.fromDDL("entry int, exit int")])
    transitions = _run_planner(RepairPlanner.crossings, _TRANSITIONS_SCHEMA, costs)
    summaries = chunks.select("conversation", "part", transitions.alias("crossings"))
    states = summaries.groupBy("conversation").applyInArrow(
        resolve_boundary_states, state_schema
    )
    return chunks.join(materialize_to_parquet(states), ["conversation", "part"])


def _collect_turns(df: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's rows into a sorted `turns` array."""

    def sort_turns(turns: Column) -> Column:
        def build_sort_key(turn: Column, i: Column) -> Column:
            sort_fields = (turn[name] for name in ("turn", "role", "text"))
            return struct(
                *sort_fields, _tiebreaker(turn[INPUT_ROW_COLUMN]), i.alias("index")
            )

        return transform(
            sort_array(transform(turns, build_sort_key)),
            lambda key: turns[key["index"]],
        )

    turns = collect_list(
        struct("turn", "role", "text", "fault", "saying", INPUT_ROW_COLUMN)
    )
    return df.groupBy(*keys).agg(let(turns, sort_turns).alias("turns"))


def _with_repair_steps(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    def plan_steps(
        planner: RepairPlanner,
        symbols: list[TurnSymbol],
        entry_state: int,
        exit_state: int | None,
    ) -> list:
        return list(
            planner.steps(
                symbols, planner.audit(symbols, entry_state, exit_state), entry_state
            )
        )

    def attach_turn(step: Column) -> Column:
        return step.withField("old", get("turns", step["row"])).dropFields("row")

    return chunks.withColumn(
        "steps", _run_planner(plan_steps, _STEPS_SCHEMA, costs, "entry", "exit")
    ).select(
        "conversation.conv_id",
        "part",
        ((col("part") == 0) & col("exit").isNull()).alias("is_whole"),
        transform("steps", attach_turn).alias("steps"),
    )


def _run_planner(
    plan_fn: Callable[..., list], schema: str, costs: EditCosts, *arg_columns: str
) -> Column:
    """Run `plan_fn(planner, symbols, *arg_columns)` on each row's `turns`. Texts stay in the JVM."""
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def plan_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        planner = RepairPlanner(costs)
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch))
            plans = [
                plan_fn(planner, _build_symbols(*row[:3]), *row[3:]) for row in rows
            ]
            yield pa.array(plans, arrow_type)

    initials = transform("turns.role", _initial)
    return arrow_udf(plan_batches, result_type)(
        initials, "turns.fault", "turns.saying", *arg_columns
    )


def _build_symbols(
    initials: list[str], faults: list[str | None], turn_hashes: list[bytes]
) -> list[TurnSymbol]:
    symbols, seen = [], set()
    for initial, fault, turn_hash in zip(initials, faults, turn_hashes):
        is_duplicate = turn_hash in seen and fault != "blank"
        symbols.append(TurnSymbol(initial, "duplicate" if is_duplicate else fault))
        seen.add(turn_hash)
    return symbols


def _summarize_chunks(repairs: DataFrame) -> DataFrame:
    """Compute per-chunk report statistics. Only chunks of split conversations retain their `lines`."""
    steps = col("steps")
    old_turns = F.filter(steps, lambda step: step["edit"] != "I")["old"]
    turn_numbers = array_compact(old_turns["turn"])
    retained = F.filter(steps, lambda step: step["edit"] != "D")
    lines = transform(
        retained,
        lambda step: concat_ws(":", _repaired_role(step), _repaired_text(step)),
    )
    lines = array_join(lines, "\n")

    def count_fault(fault: str) -> Column:
        return size(
            F.filter(steps["fault"], lambda step_fault: step_fault == fault)
        ).alias(fault)

    return repairs.select(
        "conv_id",
        "part",
        *map(count_fault, FAULTS),
        aggregate(
            steps["cost"], lit(0).cast("long"), lambda acc, cost: acc + cost
        ).alias("cost"),
        array_min(turn_numbers).alias("first_turn"),
        array_max(turn_numbers).alias("last_turn"),
        size(array_distinct(turn_numbers)).alias("n_numbers"),
        array_join(transform(old_turns["role"], _initial), "").alias("initials"),
        array_join(steps["edit"], "").alias("audit"),
        when(col("is_whole"), sha2(lines, 256)).alias("whole_sha256"),
        when(~col("is_whole"), lines).alias("lines"),
    )


def _compute_digests(chunks: DataFrame) -> DataFrame:
    """Compute `cut_sha256` over each conversation's lines, streaming one batch at a time per task."""

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["conv_id"], batch["lines"])
        )
        for conv_id, conv_rows in itertools.groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for i, (_, lines) in enumerate(conv_rows):
                hasher.update(b"\n" if i else b"")
                hasher.update(lines.as_buffer())
            columns = [
                pa.array([conv_id.as_py()], conv_id.type),
                pa.array([hasher.hexdigest()]),
            ]
            yield pa.record_batch(columns, schema.names)

    schema = StructType([chunks.schema["conv_id"]]).add("cut_sha256", "string")
    return (
        chunks.where(col("lines") != "")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", "lines")
        .mapInArrow(hash_conversations, schema)
    )


def _tiebreaker(input_row: Column) -> Column:
    """Hash the pass-through columns to order turns that are otherwise identical."""
    return xxhash64(input_row.cast("string"))


def _initial(role: Column) -> Column:
    initial = left(role, lit(1))
    return when(initial.isin("s", "u", "a"), initial).otherwise("?")


def _repaired_role(step: Column) -> Column:
    return coalesce(step["new_role"], step["old"]["role"])


def _repaired_text(step: Column) -> Column:
    return coalesce(step["old"]["text"], lit(""))


def repair_conversations(
    spark: SparkSession, data_dir: str, report: bool = False
) -> DataFrame:
    """Return all conversation turns after minimum-cost repair, or the audit report if `report` is set."""
    repairs = plan_repairs(read_table(spark, data_dir, "conversations"))
    return build_repair_report(repairs) if report else apply_repairs(repairs)
