"""Align two tokenizations of the same texts and count token id co-occurrences.

Texts are encoded and aligned once, map-side, and the aligned groups are materialized. Each task
then computes partial document counts per id pair, which Spark merges. Finally, the counts are
broadcast in size-bounded passes to score the materialized groups. Neither texts nor tokens are
shuffled, and a pair that occurs in every document costs one row per task.
"""

import hashlib
import math
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    try_validate_utf8,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.llm.batches import (
    configure_arrow_batch_size,
    chunks,
    lengths_to_offsets,
    text_bytes,
)
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    input_row,
    read_table,
)
from skyledger.llm.token_groups import ID_BITS, Groups
from skyledger.llm.tokenizer_files import (
    ByteLevelBpe,
    SentencePiece,
    Tokenizer,
    encode_texts,
)
from skyledger.sources.scratch import materialize_to_parquet

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_SCORE_COLUMNS = ["n_best", "count_sum"]
_PACKED_BATCH_BYTES = 1 << 19


class GroupView(NamedTuple):
    """An output column derived from each text's aligned token groups."""

    name: str
    spark_type: str
    of: Callable[[Groups], pa.Array]


GROUPS_VIEW = GroupView(
    "groups", "array<struct<a: array<int>, b: array<int>>>", Groups.nested
)


class Alignment(NamedTuple):
    documents: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class MemoryBudget:
    """Approximate per-task limits on text bytes and pair counts. They do not affect results."""

    block_bytes: int = 12 << 20
    counted_pairs: int = 1 << 20
    broadcast_pairs: int = 1 << 23


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    views: Sequence[GroupView] = (GROUPS_VIEW,),
    budget: MemoryBudget = MemoryBudget(),
) -> Alignment:
    """Encode each space-prefixed text with both tokenizers and group tokens at shared boundaries.

    A link is a token from `a` and a token from `b` in the same group. `pairs` has one row per
    linked id pair: `id_a`, `id_b`, its document frequency (`n_docs`), and whether that is the
    maximum for `id_a` (`is_best`). `documents` replaces `text` with the `views`, the counts `n_a`,
    `n_b`, `n_groups` and `n_links`, `n_best` (links whose pair has `is_best`) and `count_sum`
    (the sum of `n_docs` over the document's links).

    A text gets no tokens and zero counts if it is null, empty or invalid UTF-8, or if either
    encoding does not round-trip exactly. Each text is encoded by one task, regardless of length.
    Every row is returned and counted as a document, regardless of its id or of duplicates. Empty
    input yields empty output. Other columns pass through unless they clash with an output column.
    """
    configure_arrow_batch_size(docs.sparkSession)
    row_id_column = {"row_id": monotonically_increasing_id()}
    aligned = materialize_to_parquet(
        _align_documents(docs, a, b, views, budget).withColumns(row_id_column)
    )
    pairs = _count_token_pairs(aligned, budget)
    n_buckets = max(math.ceil(pairs.count() / budget.broadcast_pairs), 1)
    bucket = pmod(xxhash64("pair"), lit(n_buckets))
    partial_scores = [
        _score_documents(aligned, pairs.filter(bucket == i)) for i in range(n_buckets)
    ]
    totals = (F.sum(name).alias(name) for name in _SCORE_COLUMNS)
    scores = reduce(DataFrame.union, partial_scores).groupBy("row_id").agg(*totals)
    output_columns = [*_COUNT_COLUMNS, *_SCORE_COLUMNS, *(view.name for view in views)]
    return Alignment(
        unpack_input_row(aligned.join(scores, "row_id"), *output_columns),
        pairs.select("id_a", "id_b", "n_docs", "is_best"),
    )


def group_digest_view(a: Tokenizer, b: Tokenizer) -> GroupView:
    """Build the `groups_sha256` view, which hashes groups serialized like `1,2|7;3|8,9`.

    A text with no groups gets an empty string.
    """
    n_a, n_b = len(a.pieces), len(b.pieces)
    id_strings = pa.array(
        [f"{token_id}{sep}" for token_id in reversed(range(n_b)) for sep in ",;"]
        + [f"{token_id}{sep}" for token_id in range(n_a) for sep in ",|"]
    )

    def compute_digests(groups: Groups) -> pa.Array:
        codes_by_text = groups.codes()
        codes = codes_by_text.values.to_numpy()
        is_last_in_side = np.diff(codes >= 0, append=True)
        data, starts = text_bytes(id_strings.take(2 * (codes + n_b) + is_last_in_side))
        offsets = starts[codes_by_text.offsets.to_numpy()].tolist()
        serialized = (data[start:end][:-1] for start, end in zip(offsets, offsets[1:]))
        return pa.array(
            [hashlib.sha256(buf).hexdigest() if buf.size else "" for buf in serialized]
        )

    return GroupView("groups_sha256", "string", compute_digests)


def _align_documents(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    views: Sequence[GroupView],
    budget: MemoryBudget,
) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_lengths = [pc.binary_length(tokenizer.pieces) for tokenizer in (a, b)]
        for block in chunks(batches, "text", budget.block_bytes):
            remaining = block[INPUT_ROW_COLUMN]
            for ids_a, ids_b in encode_texts(block["text"], a, b):
                groups = Groups.align(ids_a, ids_b, *token_lengths)
                rows = remaining[: len(ids_a)]
                remaining = remaining[len(ids_a) :]
                view_columns = {view.name: view.of(groups) for view in all_views}
                yield pa.record_batch(
                    {INPUT_ROW_COLUMN: rows} | groups.counts() | view_columns
                )

    all_views = [*views, GroupView("packed_groups", "binary", Groups.packed)]
    text = coalesce(try_validate_utf8("text"), lit(""))
    texts = docs.select(input_row(docs, without=["text"]), text.alias("text"))
    fields = [f"{name} long" for name in _COUNT_COLUMNS] + [
        f"{v.name} {v.spark_type}" for v in all_views
    ]
    schema = StructType(
        [texts.schema[INPUT_ROW_COLUMN], *StructType.fromDDL(", ".join(fields))]
    )
    return texts.mapInArrow(align_batches, schema)


def _count_token_pairs(aligned: DataFrame, budget: MemoryBudget) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_pair = pa.concat_tables(tables).group_by("pair", use_threads=False)
        return by_pair.aggregate([("count_all", "sum")]).rename_columns(
            ["pair", "count_all"]
        )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for chunk in chunks(batches, "packed_groups", _PACKED_BATCH_BYTES):
            links = Groups.unpack(chunk["packed_groups"]).links()
            distinct = links.group_by(["text", "pair"], use_threads=False).aggregate([])
            partials.append(
                distinct.group_by("pair", use_threads=False).aggregate(
                    [([], "count_all")]
                )
            )
            if sum(map(len, partials)) > 2 * budget.counted_pairs:
                partials = [merge_counts(partials)]
                if len(partials[0]) > budget.counted_pairs:
                    yield from partials.pop().to_batches()
        if partials:
            yield from merge_counts(partials).to_batches()

    counts = materialize_to_parquet(
        aligned.select("packed_groups")
        .mapInArrow(count_pairs, "pair long, count_all long")
        .groupBy("pair")
        .agg(F.sum("count_all").alias("n_docs"))
        .withColumn("id_a", shiftright("pair", ID_BITS).cast("int"))
        .withColumn("id_b", (col("pair") % (1 << ID_BITS)).cast("int"))
    )
    # Safe to broadcast: one row per id in the first vocabulary, regardless of corpus size.
    max_counts = broadcast(counts.groupBy("id_a").agg(F.max("n_docs").alias("highest")))
    return counts.join(max_counts, "id_a").withColumn(
        "is_best", col("n_docs") == col("highest")
    )


def _score_documents(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute partial document scores from `pairs`, which must be small enough to broadcast."""
    sorted_pairs = pairs.select("pair", "n_docs", "is_best").toArrow().sort_by("pair")
    # Append a zero-count sentinel so that searchsorted always returns a valid index.
    sentinel = {"pair": np.iinfo(np.int64).max, "n_docs": 0, "is_best": False}
    columns = [
        np.append(sorted_pairs[name].to_numpy(), value)
        for name, value in sentinel.items()
    ]
    pairs_broadcast = aligned.sparkSession.sparkContext.broadcast(columns)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_keys, n_docs, is_best = pairs_broadcast.value
        for chunk in chunks(batches, "packed_groups", _PACKED_BATCH_BYTES):
            links = Groups.unpack(chunk["packed_groups"]).links()
            distinct = links["pair"].combine_chunks().dictionary_encode()
            lookup_keys = distinct.dictionary.to_numpy()
            key_indices = distinct.indices.to_numpy()
            positions = np.searchsorted(pair_keys, lookup_keys)
            is_match = pair_keys[positions] == lookup_keys
            offsets = np.searchsorted(
                links["text"].to_numpy(), np.arange(chunk.num_rows + 1)
            )
            sums = {"row_id": chunk["row_id"]}
            for name, values in zip(_SCORE_COLUMNS, (is_best, n_docs)):
                terms = (values[positions] * is_match)[key_indices] * links[
                    "n_links"
                ].to_numpy()
                sums[name] = np.diff(lengths_to_offsets(terms)[offsets])
            yield pa.record_batch(sums)

    groups = aligned.select("row_id", "packed_groups")
    scores = materialize_to_parquet(
        groups.mapInArrow(score_batches, "row_id long, n_best long, count_sum long")
    )
    pairs_broadcast.destroy()
    return scores


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute per-document alignment counts between byte-level BPE and SentencePiece encodings.

    Tokenizers load from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    a = ByteLevelBpe(os.path.join(model_dir, BYTE_LEVEL_FILE))
    b = SentencePiece(os.path.join(model_dir, SENTENCE_PIECE_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return align_tokens(docs, a, b, [group_digest_view(a, b)]).documents
