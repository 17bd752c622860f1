"""Remove repeated passages from a corpus using a prefix-partitioned suffix tree.

1. Count anchor hashes and drop suffixes with a unique anchor, which cannot be part of a repeat.
   Only texts with a repeated anchor are shuffled.
2. Partition the tree into subtrees by variable-length prefix, and pack them into groups that fit
   in a task's memory. A prefix with too many suffixes is split into longer prefixes.
3. Within each group, `suffix_trees` finds the maximal repeats by comparing the actual words.
4. Join the repeated spans back to their texts and remove them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.llm.batches import configure_arrow_batch_size, chunks
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    input_row,
    read_table,
)
from skyledger.llm.suffix_trees import (
    Suffixes,
    WindowConfig,
    remove_spans,
    find_maximal_repeats,
)
from skyledger.llm.text import text_or_empty
from skyledger.operators.membership import (
    MAX_BROADCAST_WORDS,
    BloomFilter,
    bloom_prefilter,
)
from skyledger.operators.skew import lookup_join
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize_to_parquet

# Identical texts have the same spans removed, so this key need not be unique. The id distinguishes
# copies of a text.
_ROW_KEY = ["row_id", "text_hash"]

_OCCURRENCES_SCHEMA = (
    "places array<struct<row_id: long, text_hash: long, position: long>>"
)
_OCCURRENCE_BYTES = 32
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"

_GROUPS_PER_TASK = 4
_SUBTREES_PER_GROUP = 2
_MAX_BROADCAST_PREFIXES = MAX_BROADCAST_WORDS


@dataclass(frozen=True)
class MemoryBudget:
    """Approximate per-task byte limits for text blocks and suffix groups. Does not affect results.

    Groups shrink as needed to give every task work, but never below `min_group_bytes`.
    """

    block_bytes: int = 2 << 20
    group_bytes: int = 16 << 20
    min_group_bytes: int = 128 << 10


def remove_repeated_substrings(
    docs: DataFrame,
    config: WindowConfig = WindowConfig(),
    budget: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Remove from `text` every word covered by a window that occurs more than once in the corpus.

    Occurrences may be in the same text and may overlap. All are detected on the original input and
    all are removed. The remaining text keeps its whitespace. Adds `n_words`, `n_removed` and
    `removed_spans`: the `start` and exclusive `end` of each maximal span, as 0-based word offsets.

    Null text stays null and, like empty text, has no words. Text shorter than a window is
    unchanged. Each text is read in full by a single task, whatever its length. Every row is
    returned, and duplicate rows count as repeats regardless of their ids, which may be null. Empty
    input gives empty output. Other columns pass through unless they collide with an output column.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("row_id"),
        xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
        col("text").isNotNull().alias("has_text"),
        input_row(docs, without=["text"]),
    )
    leaves = _leaves(texts.select(*_ROW_KEY, "text"), config, budget)
    spans = materialize_to_parquet(
        _find_repeated_spans(partition_by_prefix(leaves, config, budget), config)
    )

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, "text", budget.block_bytes):
            passthrough = {name: block[name] for name in (INPUT_ROW_COLUMN, "has_text")}
            yield pa.record_batch(
                passthrough | remove_spans(block["text"], block["spans"])
            )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType(
        [*texts.select(INPUT_ROW_COLUMN, "has_text").schema, *result_schema]
    )
    deduplicated = (
        _join_spans(texts, spans).drop(*_ROW_KEY).mapInArrow(remove_repeats, schema)
    )
    deduplicated = deduplicated.withColumn("text", when(col("has_text"), col("text")))
    return unpack_input_row(deduplicated, *result_schema.names)


def partition_by_prefix(
    leaves: DataFrame, config: WindowConfig, budget: MemoryBudget
) -> DataFrame:
    """Assign each leaf a `group` based on its shortest prefix whose subtree fits the budget.

    A leaf's windows are only guaranteed to share its anchor, so if that prefix is still oversized,
    the leaf is exploded into one leaf per window. A window that is still oversized must be a
    repeat, so its key can be salted.
    """
    n_bytes = _sum_bytes(leaves)
    target_bytes = n_bytes / (
        _GROUPS_PER_TASK * shuffle_partitions(leaves.sparkSession)
    )
    group_bytes = min(max(target_bytes, budget.min_group_bytes), budget.group_bytes)
    is_oversized = (col("n_bytes") > group_bytes / _SUBTREES_PER_GROUP) & (
        col("n_leaves") > 1
    )

    prefixes = [col(f"first_{n_words}") for n_words in _prefix_lengths(config)]
    tree_top = _PrefixTreeTop(_subtree_sizes(leaves, prefixes).filter(is_oversized))
    at_root = leaves.withColumns({"prefix": lit(0), "is_crowded": lit(True)})
    assigned = reduce(tree_top.descend, prefixes, at_root)

    window_hash = xxhash64("suffix", "before")
    skewed_windows = _explode_crowded_leaves(
        tree_top.descend(at_root, prefixes[-1]).filter("is_crowded"), config
    )
    window_sizes = materialize_to_parquet(_subtree_sizes(skewed_windows, [window_hash]))
    if exploded_bytes := _sum_bytes(window_sizes):
        exploded = _explode_crowded_leaves(assigned, config)
        assigned = _PrefixTreeTop(window_sizes.filter(is_oversized)).descend(
            exploded, window_hash
        )
        salted_prefix = when(col("is_crowded"), xxhash64("prefix", "places"))
        copies = col("copies") + col("is_crowded").cast("int")
        assigned = assigned.withColumns(
            {"prefix": coalesce(salted_prefix, "prefix"), "copies": copies}
        )
    n_groups = max(math.ceil((n_bytes + exploded_bytes) / group_bytes), 1)
    return assigned.withColumn("group", pmod("prefix", lit(n_groups)))


class _PrefixTreeTop:
    """The top levels of the tree: prefixes whose subtrees are too large for one group."""

    def __init__(self, oversized: DataFrame):
        self._prefixes = materialize_to_parquet(
            oversized.select("prefix", lit(True).alias("is_crowded"))
        )
        self._is_small = self._prefixes.count() <= _MAX_BROADCAST_PREFIXES

    def descend(self, leaves: DataFrame, longer_prefix: Column) -> DataFrame:
        """Replace `prefix` with `longer_prefix` where `is_crowded`, then recompute that flag."""
        prefix = when(col("is_crowded"), longer_prefix).otherwise(col("prefix"))
        leaves = leaves.withColumn("prefix", prefix).drop("is_crowded")
        if self._is_small:
            flagged = leaves.join(broadcast(self._prefixes), "prefix", "left")
        else:
            flagged = materialize_to_parquet(
                lookup_join(leaves, self._prefixes, ["prefix"], spread_by=["places"])
            )
        return flagged.fillna(False, "is_crowded")


def _prefix_lengths(config: WindowConfig) -> list[int]:
    max_length = config.anchor_words
    return sorted(
        {min(1 << power, max_length) for power in range(max_length.bit_length() + 1)}
    )


def _subtree_sizes(leaves: DataFrame, prefixes: list[Column]) -> DataFrame:
    exploded = leaves.select(explode(array(*prefixes)).alias("prefix"), "n_bytes")
    size_aggs = F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_leaves")
    return exploded.groupBy("prefix").agg(*size_aggs)


def _sum_bytes(df: DataFrame) -> int:
    return df.agg(F.sum("n_bytes")).first()[0] or 0


def _explode_crowded_leaves(leaves: DataFrame, config: WindowConfig) -> DataFrame:
    """Explode each leaf flagged `is_crowded` into one leaf per window."""

    def count_words(name: str) -> Column:
        return regexp_count(name, lit("[^ ]+"))

    def take_words(name: str, count: Column) -> Column:
        return coalesce(call_function("substring_index", name, lit(" "), count), name)

    depths = sequence(config.words - count_words("before"), count_words("suffix"))
    depth = col("depth")
    window_columns = {
        "before": take_words("before", depth - config.words),
        "suffix": take_words("suffix", depth),
    }
    exploded = leaves.withColumn(
        "depth", explode_outer(when(col("is_crowded"), depths))
    )
    return exploded.withColumns(window_columns).drop("depth")


def _leaves(texts: DataFrame, config: WindowConfig, budget: MemoryBudget) -> DataFrame:
    """Build leaves from the suffixes that have a repeated anchor.

    Identical suffixes within a block become one leaf, with all occurrences listed in `places`.
    """

    def extract_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, "text", budget.block_bytes):
            suffixes = Suffixes(block["text"], config)
            is_candidate = np.isin(
                suffixes.anchors, block["anchors"].flatten().to_numpy()
            )
            left_context, suffix, groups = suffixes.leaves(np.flatnonzero(is_candidate))
            members = groups.flatten().to_numpy()
            keys = (block[name].take(suffixes.texts[members]) for name in _ROW_KEY)
            fields = [*keys, suffixes.positions[members]]
            occurrences = pa.StructArray.from_arrays(fields, [*_ROW_KEY, "position"])
            occurrences = pa.ListArray.from_arrays(groups.offsets, occurrences)
            yield pa.record_batch(
                {"before": left_context, "suffix": suffix, "places": occurrences}
            )

    repeated_anchors = _find_repeated_anchors(texts, config, budget)
    candidates = bloom_prefilter(texts, repeated_anchors, _ROW_KEY).join(
        repeated_anchors, _ROW_KEY
    )
    n_text_bytes = octet_length("before") + octet_length("suffix")
    sizes = {
        "copies": size("places"),
        "n_bytes": n_text_bytes + _OCCURRENCE_BYTES * size("places"),
    }
    prefixes = {
        f"first_{n_words}": xxhash64(substring_index("suffix", " ", n_words))
        for n_words in _prefix_lengths(config)
    }
    leaves = candidates.mapInArrow(
        extract_leaves, f"before string, suffix string, {_OCCURRENCES_SCHEMA}"
    )
    return materialize_to_parquet(leaves.withColumns(sizes | prefixes))


def _find_repeated_anchors(
    texts: DataFrame, config: WindowConfig, budget: MemoryBudget
) -> DataFrame:
    """Collect each text's anchor hashes that repeat in the corpus, omitting texts with none."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, "text", budget.block_bytes):
            suffixes = Suffixes(block["text"], config)
            keys = {name: block[name].take(suffixes.texts) for name in _ROW_KEY}
            occurrences = pa.table(keys | {"anchor": suffixes.anchors})
            grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    schema = "row_id long, text_hash long, anchor long, count_all long"
    anchors = materialize_to_parquet(texts.mapInArrow(count_anchors, schema))
    totals = anchors.groupBy("anchor").agg(F.sum("count_all").alias("total"))
    repeated = materialize_to_parquet(totals.filter(col("total") > 1).select("anchor"))
    prefiltered = bloom_prefilter(anchors, repeated, ["anchor"])
    matched = lookup_join(prefiltered, repeated, ["anchor"], "semi", _ROW_KEY)
    return materialize_to_parquet(
        matched.groupBy(*_ROW_KEY).agg(collect_set("anchor").alias("anchors"))
    )


def _find_repeated_spans(leaves: DataFrame, config: WindowConfig) -> DataFrame:
    """Collect each text's repeated `spans`, which may overlap, omitting texts with none."""

    def find_group_repeats(group: pa.Table) -> pa.Table:
        left_contexts, suffixes = (
            group[name].combine_chunks() for name in ("before", "suffix")
        )
        left_extent, right_extent = find_maximal_repeats(
            left_contexts, suffixes, group["copies"].to_numpy(), config
        )
        repeats = pa.table(
            {
                "places": group["places"],
                "to_left": left_extent,
                "to_right": right_extent,
            }
        )
        return repeats.filter(right_extent > 0)

    start = col("position") - col("to_left")
    end = col("position") + col("to_right")
    return (
        leaves.select("group", "before", "suffix", "copies", "places")
        .groupBy("group")
        .applyInArrow(
            find_group_repeats, f"{_OCCURRENCES_SCHEMA}, to_left int, to_right int"
        )
        .select(inline("places"), "to_left", "to_right")
        .groupBy(*_ROW_KEY)
        .agg(collect_set(struct(start.alias("start"), end.alias("end"))).alias("spans"))
    )


def _join_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join spans onto texts. A Bloom filter lets nearly all unmatched texts skip the shuffle."""
    n_words = min(BloomFilter.words_for(spans.count()), MAX_BROADCAST_WORDS)
    probed = BloomFilter.build(spans, _ROW_KEY, n_words).ask(
        texts, _ROW_KEY, "may_repeat"
    )
    joined = probed.filter("may_repeat").join(spans, _ROW_KEY, "left")
    combined = joined.unionByName(
        probed.filter(~col("may_repeat")), allowMissingColumns=True
    )
    return combined.withColumn("spans", coalesce("spans", array())).drop("may_repeat")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35+ words and return each document's word counts and remaining-text hash."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s\s+|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
