"""Mix sources to target weights by apportioning fixed-size blocks.

Weights are converted to target word counts. The Sainte-Laguë method turns these into an integer
block count per source and shard, so every shard, and every prefix of the shard sequence, has the
target proportions. A seed determines which words fill the blocks: each source's documents are
concatenated in seeded order, and blocks are sliced from that word stream, which repeats for each
epoch. Uses only built-in Spark functions, on rows without the text column.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from skyledger.llm.corpus import (
    unpack_input_row,
    fingerprint,
    input_row,
    read_table,
    lookup_rows_by_key,
)
from skyledger.llm.text import text_or_empty, words
from skyledger.operators.ordering import number_rows
from skyledger.operators.skew import join_null_safe
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize_to_parquet

WeightFunction = Callable[[DataFrame], DataFrame]

_RANGE_BUCKETS_PER_TASK = 16
_BLOCKS_AT_ONCE = 1024
_DOCUMENT_KEY_BYTES = 16


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix `share` times the corpus size, using each word at most `max_epochs` times.

    Blocks have `block_words` words, except each source's last, which is truncated at its target.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_words: int = 1 << 22
    seed: int = 0


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFunction:
    """Assign weights by source name, using `others` for unlisted sources."""
    names = lit(list(weights))
    values = lit([float(value) for value in weights.values()])
    weight = coalesce(map_from_arrays(names, values)[col("source")], lit(others))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float] = (5, 2, 1)) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        numbered = number_rows(flagged, ["unnamed", "source"], "place", start=0)
        weight = lit([float(value) for value in weights])[col("place") % len(weights)]
        return numbered.withColumn("weight", weight).drop("unnamed", "place")

    return assign_weights


def with_targets(sources: DataFrame, size_ratio: float, max_epochs: int) -> DataFrame:
    """Add a `target` word count to each source, based on its `source_size` and `weight`.

    Targets are proportional to the weights and capped at `max_epochs` times the source size. The
    excess is redistributed by weight among uncapped sources until no target exceeds its cap.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = (size_ratio * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def apportion_blocks(
    sources: DataFrame,
    n_blocks: int,
    blocks_per_shard: int,
    max_source_blocks: Column | None = None,
) -> DataFrame:
    """Allocate blocks by `target`, returning `source`, `shard`, `first_block` and `quota` (> 0).

    A source's block `b` has priority `target / (2 * b + 1)`, with at most `max_source_blocks`
    blocks per source if given. The top `blocks_per_shard` candidates fill shard 0, the next fill
    shard 1, and so on; ties are broken by source name. The total rounding error is at most half the
    number of sources, so no candidates are generated beyond that margin, giving about one row per
    block.
    """
    active_sources = sources.filter(col("target") > 0)
    if max_source_blocks is None:
        n_sources, total_target = active_sources.agg(
            count("*"), F.sum("target")
        ).first()
        max_source_blocks = floor(
            col("target") / total_target * (n_blocks + n_sources / 2 + 1) + 0.5
        )
    candidates = _explode_blocks(
        active_sources.select("source", "target", max_source_blocks.alias("n_bids"))
    )
    candidates = candidates.selectExpr(
        "source", "block", "-target / (2 * block + 1) AS rank_by"
    )
    return (
        number_rows(candidates, ["rank_by", "source", "block"], "seat", start=0)
        .filter(col("seat") < n_blocks)
        .groupBy("source", expr(f"int(seat div {blocks_per_shard})").alias("shard"))
        .agg(F.min("block").alias("first_block"), count("*").alias("quota"))
    )


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per document with its sampled word ranges and their shard assignments.

    The columns are `doc_id`, `size` (in words), `source_size`, `target` (for the source), `taken`
    (sampled words, including repeats), `source`, `row_key` and `pieces`: the `epoch`, `shard`,
    `first_word` and `n_words` of each sampled range. At most one document per source is truncated
    by the end of the mix. `weight_fn` adds a `weight` column to a DataFrame of sources.

    Null or empty text has size 0 and is not sampled. A null source is treated like any other.
    Duplicate rows are separate documents, and a long document can span any number of blocks and
    shards. Empty input produces empty output. Other columns are only used to distinguish rows. The
    plan is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    word_count = size(words(text_or_empty())).cast("long")
    doc_sizes = materialize_to_parquet(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _row_key(docs).alias("row_key"),
        )
    )
    weighted = materialize_to_parquet(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    sources = with_targets(weighted, config.share, config.max_epochs)
    sources = sources.withColumn("n_words", F.round("target").cast("long"))
    block_words = config.block_words
    blocks_per_shard = max(config.shard_words // config.block_words, 1)
    source_blocks = ceil(col("n_words") / block_words)
    total_words, n_blocks = (
        value or 0
        for value in sources.agg(F.sum("n_words"), F.sum(source_blocks)).first()
    )
    quotas = apportion_blocks(sources, n_blocks, blocks_per_shard, source_blocks)

    # Size range-join bins to about a source's words per shard, so each bin overlaps few quotas.
    n_shards = max(total_words / (blocks_per_shard * block_words), 1)
    sources = sources.withColumn(
        "bin_words", floor(col("target") / n_shards) + block_words
    )
    shard_ranges = materialize_to_parquet(
        join_null_safe(quotas, sources, ["source"])
        .withColumn("from_word", col("first_block") * block_words)
        .withColumn("to_word", col("from_word") + col("quota") * block_words)
        .withColumn("to_word", least("to_word", "n_words"))
        .select(
            "source",
            "shard",
            "from_word",
            "to_word",
            _explode_bins("from_word", "to_word"),
        )
    )
    doc_offsets = join_null_safe(
        _with_word_offsets(doc_sizes, config.seed), sources, ["source"]
    )
    return _split_across_shards(doc_offsets, shard_ranges, config.max_epochs)


def mix_documents(
    docs: DataFrame, weight_fn: WeightFunction, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of `docs`, with all columns, as many times as `plan_mix` samples it.

    Texts are never truncated: a source's final document is included if at least half is sampled.
    """
    copies = floor(col("taken") / col("size") + 0.5)
    copy_counts = (
        plan_mix(docs, weight_fn, config)
        .filter(col("taken") > 0)
        .groupBy("row_key")
        .agg(F.sum(copies).alias("copies"))
        .filter(col("copies") > 0)
    )
    sampled_docs = lookup_rows_by_key(docs, _row_key(docs), copy_counts)
    return unpack_input_row(
        sampled_docs.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def _explode_blocks(sources: DataFrame) -> DataFrame:
    """Explode each source into `n_bids` rows, in two stages to spread large sources across tasks."""
    last_block = col("n_bids") - 1
    batch_starts = sequence(lit(0), last_block, lit(_BLOCKS_AT_ONCE))
    blocks = sequence("block", least(col("block") + _BLOCKS_AT_ONCE - 1, last_block))
    return (
        sources.filter(last_block >= 0)
        .withColumn("block", explode(batch_starts))
        .repartition(shuffle_partitions(sources.sparkSession), "source", "block")
        .withColumn("block", explode(blocks))
    )


def _row_key(docs: DataFrame) -> Column:
    """Build a hash key for the full row, whose first half identifies the document alone."""
    metadata_json = to_json(input_row(docs, without=["text"]))
    return concat(fingerprint("doc_id", "source", "text"), fingerprint(metadata_json))


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `offset`, the number of words before each document in its source's seeded order.

    Rows are bucketed by the leading bits of the sort key, so no window partition holds a whole
    source. Duplicate rows are distinguished by `lane` (bucket) and `place` (row number within it).
    """
    bucket_bits = math.ceil(
        math.log2(shuffle_partitions(doc_sizes.sparkSession) * _RANGE_BUCKETS_PER_TASK)
    )
    sort_key = xxhash64(lit(seed), substring("row_key", 1, _DOCUMENT_KEY_BYTES))
    bucketed = doc_sizes.withColumn("lane", shiftright(sort_key, 64 - bucket_bits))

    def count_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_offsets = (
        bucketed.groupBy("source", "lane")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "lane_offset",
            count_preceding_words(Window.partitionBy("source").orderBy("lane")),
        )
        .drop("size")
    )
    bucket_window = Window.partitionBy("source", "lane").orderBy(sort_key, "row_key")
    return join_null_safe(bucketed, bucket_offsets, ["source", "lane"]).withColumns(
        {
            "offset": col("lane_offset") + count_preceding_words(bucket_window),
            "place": row_number().over(bucket_window),
        }
    )


def _split_across_shards(
    doc_offsets: DataFrame, shard_ranges: DataFrame, max_epochs: int
) -> DataFrame:
    """Intersect each document's word range in each epoch with its source's shard ranges."""
    doc_ranges = (
        doc_offsets.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("start", col("offset") + col("epoch") * col("source_size"))
        .withColumn("end", col("start") + col("size"))
        .select("*", _explode_bins("start", "end"))
    )
    start = greatest("start", "from_word")
    end = least("end", "to_word")
    # To avoid double counting, keep each overlap only in the bin where it starts.
    is_valid_overlap = (
        col("shard").isNotNull() & (start < end) & (_bin_index(start) == col("bin"))
    )
    piece = struct(
        "epoch",
        "shard",
        (start - col("start")).alias("first_word"),
        (end - start).alias("n_words"),
    )
    doc_cols = ["doc_id", "size", "source_size", "target"]
    return (
        join_null_safe(doc_ranges, shard_ranges, ["source", "bin"], "left")
        .groupBy("source", "lane", "place", "row_key", *doc_cols)
        .agg(
            F.sum(when(is_valid_overlap, end - start).otherwise(0)).alias("taken"),
            sort_array(collect_list(when(is_valid_overlap, piece))).alias("pieces"),
        )
        .select(*doc_cols, "taken", "source", "row_key", "pieces")
    )


def _bin_index(word: Column) -> Column:
    return call_function("div", word, col("bin_words"))


def _explode_bins(start: str, end: str) -> Column:
    return explode(sequence(_bin_index(col(start)), _bin_index(col(end)))).alias("bin")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document plan for a corpus-sized mix with round-robin weights 5, 2 and 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), round_robin_weights())
    shards = array_join(array_distinct("pieces.shard").cast("array<string>"), ",")
    return plan.withColumn("shards", shards).drop("row_key", "pieces")
