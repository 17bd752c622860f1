"""Byte-level BPE built on Spark's higher-order functions, producing the same ids as tiktoken.

A fold merges the bytes of each distinct word using a literal rank map. Joining the results back
would shuffle every word of every text, so two other strategies are used instead. A fixed number of
the most frequent words are encoded once into a small cache that each worker reads. All other words
are encoded within their partition, once per block of texts. This avoids both shuffling the texts
and hot keys on frequent words.
"""

import base64
import json
import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    desc,
    flatten,
    floor,
    forall,
    from_json,
    get,
    inline,
    least,
    lit,
    log,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions.evaluation import let
from skyledger.llm.batches import chunks, lengths_to_offsets
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    input_row,
    read_table,
)
from skyledger.llm.text import prefix_scan, text_or_empty
from skyledger.llm.word_blocks import (
    runs_to_bytes,
    to_single_row,
    encode_known_words,
    read_known_words,
    count_words,
)
from skyledger.sources.scratch import materialize_to_parquet

RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern for the rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A link packs a token id in its low bits and a rank in its high bits, with a position field between.
_ID_BITS = 18
_RANK_SHIFT = 63 - _ID_BITS
_POSITION_MASK = (1 << _RANK_SHIFT - _ID_BITS) - 1

# Sentinels: the id that pads both ends of a word and never merges, and the link value for no merge.
_BOUNDARY_ID = (1 << _ID_BITS) - 1
_NO_MERGE = _BOUNDARY_ID << _RANK_SHIFT

_STEPS_PER_SWEEP = 1024
_BULK_MERGE_THRESHOLD = 24

# Long words are encoded in sliding windows that overlap by a quarter of the stride.
_INITIAL_STRIDE = 96
_STRIDE_GROWTH = 8


@dataclass(frozen=True)
class Vocabulary:
    """Byte tokens and their ranks, which serve as both token ids and merge order.

    As in any trained vocabulary, every byte is a token, and a merged token ranks after its two
    parts. As in the usual split patterns, the matches cover the whole text, and a space after a
    non-whitespace character starts a new match.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, folder: str | None = None, filename: str = RANK_FILE) -> "Vocabulary":
        """Read a tiktoken rank file from `folder`, which defaults to $TOKENIZER_DIR."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def pieces(self) -> list[bytes]:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)]

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (left id, right id, merged rank) for each pair of lower-ranked tokens forming a token."""
        for token, rank in self.ranks.items():
            for split in range(1, len(token)):
                left = self.ranks.get(token[:split], rank)
                right = self.ranks.get(token[split:], rank)
                if max(left, right) < rank:
                    yield left, right, rank

    def joinable(self) -> np.ndarray:
        """Return a 256x256 mask of the ordered byte pairs that are adjacent in any token."""
        mask = np.zeros((256, 256), bool)
        left_bytes = b"".join(token[:-1] for token in self.ranks)
        right_bytes = b"".join(token[1:] for token in self.ranks)
        mask[
            np.frombuffer(left_bytes, np.uint8), np.frombuffer(right_bytes, np.uint8)
        ] = True
        return mask

    def rank_maps(self) -> pa.MapArray:
        """Build the lookup from each mergeable pair to its link (see `Merger`).

        Spark map lookups are linear scans, so the rank map is bucketed into many tiny maps. The XOR
        of a pair's ids selects the bucket, within which the right id is a unique key.
        """
        max_rank = max(self.ranks.values())
        if max_rank >= _BOUNDARY_ID:
            raise ValueError(f"ranks must lie below {_BOUNDARY_ID}")
        merges = np.fromiter(self.merges(), np.dtype((np.int64, 3)))
        left, right, rank = merges[
            np.argsort(merges[:, 0] ^ merges[:, 1], kind="stable")
        ].T
        bucket_sizes = np.bincount(
            left ^ right, minlength=1 << (max_rank + 1).bit_length()
        )
        offsets = pa.array(lengths_to_offsets(bucket_sizes), pa.int32())
        return pa.MapArray.from_arrays(offsets, right, (rank << _RANK_SHIFT) + left)


@dataclass(frozen=True)
class Merger:
    """Builds expressions that apply BPE merges to a word, using the literals from `add_column`.

    The fold's accumulator is an array of links. A link packs a token's id in the low bits and the
    rank of merging it with the next token in the high bits, so the smallest link is the next merge.
    """

    byte_ids: Column
    piece_sizes: Column
    rank_maps: Column

    @classmethod
    def add_column(
        cls,
        df: DataFrame,
        name: str,
        vocabulary: Vocabulary,
        build_expr: Callable[["Merger"], Column],
    ) -> DataFrame:
        """Add `build_expr(merger)` as the column `name`, embedding the rank map in the plan only once.

        `df` should be a materialized table, over which Spark inlines the map, or large blocks of
        words. After computed columns, Spark may copy the map for each row instead.
        """
        byte_ids = _folded_literal(
            [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<long>"
        )
        piece_sizes = _folded_literal(
            [len(piece) for piece in vocabulary.pieces()], "array<long>"
        )
        rank_maps = _large_literal(df.sparkSession, vocabulary.rank_maps())
        result = let(
            col(name), lambda maps: build_expr(cls(byte_ids, piece_sizes, maps))
        )
        return df.withColumn(name, rank_maps).withColumn(name, result)

    def ids(self, word: Column) -> Column:
        """Return the token ids of a non-empty word.

        The fold is quadratic in word length, so long words are encoded in windows. The windows grow
        until they can be stitched together; in the worst case, one window covers the whole word.
        """
        data = word.cast("binary")
        n_bytes = octet_length(word)

        def try_stride(acc: Column, exponent: Column) -> Column:
            stride = least(
                _INITIAL_STRIDE * F.pow(_STRIDE_GROWTH, exponent), n_bytes
            ).cast("int")
            return coalesce(
                acc,
                let(stride, lambda bound_stride: self._stitched(data, bound_stride)),
            )

        exponents = sequence(lit(0), floor(log(float(_STRIDE_GROWTH), n_bytes)))
        windowed_ids = aggregate(exponents, lit(None).cast("array<int>"), try_stride)
        return when(n_bytes > 2 * _INITIAL_STRIDE, windowed_ids).otherwise(
            self._folded(data)
        )

    def _stitched(self, data: Column, stride: Column) -> Column:
        """Encode `data` in overlapping windows, or return null if two adjacent ones share no token.

        A token sequence is a word's encoding if and only if each adjacent pair is the encoding of
        its own bytes (Berglund and van der Merwe 2023, "Formalizing BPE Tokenization"). Switching
        windows at a token both have at the same offset ensures every pair comes from one window.
        """

        def encode_window(start: Column) -> Column:
            """Return the window's token ids, each with its end offset packed into the higher bits."""

            def add_end_offsets(ids: Column) -> Column:
                sizes = transform(ids, lambda token_id: self.piece_sizes[token_id])
                end_offsets = prefix_scan(sizes, lambda a, b: a + b)
                return zip_with(
                    end_offsets, ids, lambda a, b: shiftleft(start + a, _ID_BITS) + b
                )

            window = substring(data, start + 1, stride + shiftright(stride, 2))
            return let(self._folded(window), add_end_offsets)

        def stitch_windows(windows: Column) -> Column:
            def find_boundary(window: Column, i: Column) -> Column:
                shared_tokens = array_intersect(
                    window, coalesce(get(windows, i + 1), window)
                )
                return array_max(shared_tokens)

            def concat_windows(boundaries: Column) -> Column:
                def trim_window(window: Column, i: Column) -> Column:
                    start = coalesce(get(boundaries, i - 1), lit(0))
                    return F.filter(
                        window, lambda token: (token > start) & (token <= boundaries[i])
                    )

                ids = _link_token_ids(flatten(transform(windows, trim_window))).cast(
                    "array<int>"
                )
                return when(
                    forall(boundaries, lambda boundary: boundary.isNotNull()), ids
                )

            return let(transform(windows, find_boundary), concat_windows)

        last_start = octet_length(data) - shiftright(stride, 2) - 1
        return let(
            transform(sequence(lit(0), last_start, stride), encode_window),
            stitch_windows,
        )

    def _folded(self, data: Column) -> Column:
        """Return the token ids of `data`, merging it without windowing.

        A fold cannot exit early and copies its accumulator even on no-op steps. Steps are therefore
        grouped into sweeps, so a long word can skip the sweeps it does not need.
        """

        def run_sweep(links: Column, _: Column) -> Column:
            steps = array_repeat(lit(0), least(size(links) - 3, lit(_STEPS_PER_SWEEP)))
            merged = aggregate(
                steps, links, lambda acc, _: _merge_if_pending(acc, self._step(acc))
            )
            return _merge_if_pending(links, merged)

        def extract_token_ids(links: Column) -> Column:
            return _link_token_ids(F.slice(links, 2, size(links) - 2)).cast(
                "array<int>"
            )

        padding = array(lit(_BOUNDARY_ID))
        byte_chars = F.split(decode(data, "ISO-8859-1"), "")
        ids = _joined(
            padding,
            transform(byte_chars, lambda byte: self.byte_ids[F.ascii(byte)]),
            padding,
        )
        sweeps = sequence(lit(0), octet_length(data), lit(_STEPS_PER_SWEEP))
        return aggregate(sweeps, let(ids, self._links), run_sweep, extract_token_ids)

    def _step(self, links: Column) -> Column:
        """Merge the first occurrence of the lowest-ranked pair. Bulk merging is only an optimization."""

        def apply_merge(min_link: Column) -> Column:
            n_matches = size(links) - size(
                array_remove(links, links[_link_position(min_link)])
            )
            use_bulk_merge = (size(links) > _BULK_MERGE_THRESHOLD) & (
                n_matches > _BULK_MERGE_THRESHOLD
            )
            bulk_merged = when(use_bulk_merge, self._merged_everywhere(links, min_link))
            return bulk_merged.otherwise(self._merged_once(links, min_link))

        # Pack the position into each link; finding the minimum with array_position would dominate runtime.
        indexed_links = transform(
            links, lambda link, i: link + shiftleft(i.cast("long"), _ID_BITS)
        )
        return let(array_min(indexed_links), apply_merge)

    def _merged_once(self, links: Column, min_link: Column) -> Column:
        def merge_at(position: Column) -> Column:
            left = _link_token_id(links[position - 1])
            right = _link_token_id(links[position + 2])
            new_links = array(
                self._link(left, _link_rank(min_link)),
                self._link(_link_rank(min_link), right),
            )
            suffix = F.slice(links, position + 3, size(links))
            return _joined(F.slice(links, 1, position - 1), new_links, suffix)

        return let(_link_position(min_link), merge_at)

    def _merged_everywhere(self, links: Column, min_link: Column) -> Column:
        """Merge all matches by string replacement: like BPE on `aaa`, left to right without overlap."""

        def format_ids(*ids: Column) -> Column:
            return concat(lit(" "), concat_ws("  ", *ids), lit(" "))

        ids_str = format_ids(_link_token_ids(links).cast("array<string>"))
        pair_str = format_ids(
            _link_token_id(min_link),
            _link_token_id(links[_link_position(min_link) + 1]),
        )
        merged_str = replace(ids_str, pair_str, format_ids(_link_rank(min_link)))
        return let(F.split(trim(merged_str), "  ").cast("array<long>"), self._links)

    def _links(self, ids: Column) -> Column:
        return zip_with(ids, F.slice(ids, 2, size(ids)), lambda a, b: self._link(a, b))

    def _link(self, left: Column, right: Column) -> Column:
        return coalesce(
            get(self.rank_maps, left.bitwiseXOR(right))[right], left + _NO_MERGE
        )


@dataclass(frozen=True)
class EncoderConfig:
    """Settings that trade memory for less repeated encoding. None of them affects the token ids.

    The `shared_words` most frequent words in a sample of about `counted_docs` documents are cached.
    Each task holds about `block_bytes` of whole texts at a time.
    """

    shared_words: int = 1 << 19
    max_shared_word_bytes: int = 32
    counted_docs: int = 1 << 16
    block_bytes: int = 4 << 20


def write_frequent_word_cache(
    texts: DataFrame, vocabulary: Vocabulary, config: EncoderConfig
) -> list[str]:
    """Write a bounded number of frequent words and their `ids` to Parquet and return the file paths.

    The files are stored in the session's shared directory, where tasks read them with Arrow.
    """
    pattern = vocabulary.pattern
    joinable = vocabulary.joinable()
    block_bytes = config.block_bytes

    def count_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, "text", block_bytes):
            yield count_words(block["text"], pattern, joinable)

    top_words = materialize_to_parquet(
        texts.select("text")
        .sample(min(config.counted_docs / max(texts.count(), 1), 1.0), seed=0)
        .mapInArrow(count_block_words, "word string, n long")
        .filter(octet_length("word") <= config.max_shared_word_bytes)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"))
        .limit(config.shared_words)
        .select("word")
        .repartition(texts.sparkSession.sparkContext.defaultParallelism, "word")
    )
    encoded = Merger.add_column(
        top_words, "ids", vocabulary, lambda merger: merger.ids(col("word"))
    )
    return materialize_to_parquet(encoded).inputFiles()


def encode(
    docs: DataFrame, vocabulary: Vocabulary, config: EncoderConfig = EncoderConfig()
) -> DataFrame:
    """Replace each row's `text` with `token_ids` and their binary form, `packed_ids` (see `packed`).

    Special tokens are treated as ordinary text, and null or empty text produces no ids. All rows
    are preserved, including duplicates, and empty input gives empty output. Other columns pass
    through unless they share a name with an output column. Texts are never truncated. Long words
    are split at boundaries that no token can span, or encoded in overlapping windows where there
    is no such boundary, as in a run of digits.
    """
    texts = docs.select(
        input_row(docs, without=["text"]), text_or_empty().alias("text")
    )
    cache_files = write_frequent_word_cache(texts, vocabulary, config)
    pattern = vocabulary.pattern
    joinable = vocabulary.joinable()
    block_bytes = config.block_bytes
    run_fields = StructType.fromDDL(
        "runs array<array<int>>, packed_runs array<binary>, gaps array<int>"
    )
    text_schema = StructType([texts.schema[INPUT_ROW_COLUMN], *run_fields])

    # A Python worker reuses its copy of a broadcast value across tasks, so it loads the cache only once.
    worker_cache = docs.sparkSession.sparkContext.broadcast([])

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker_cache.value:
            worker_cache.value.append(read_known_words(cache_files))
        (known_words,) = worker_cache.value
        for block in chunks(batches, "text", block_bytes):
            uncached_words, runs, gaps = encode_known_words(
                block["text"], pattern, joinable, known_words
            )
            columns = [block[INPUT_ROW_COLUMN], runs, runs_to_bytes(runs), gaps]
            rows = pa.StructArray.from_arrays(columns, text_schema.names)
            yield pa.record_batch(
                [to_single_row(uncached_words), to_single_row(rows)], ["words", "texts"]
            )

    def assemble_texts(ids_by_word: Column) -> Column:
        def get_gap_ids(gap: Column) -> Column:
            return coalesce(ids_by_word[gap], array())

        def assemble_text(text: Column) -> Column:
            def fill_gaps(field: str, convert: Callable[[Column], Column]) -> Column:
                pairs = zip_with(
                    text[field],
                    text["gaps"],
                    lambda run, gap: array(run, convert(get_gap_ids(gap))),
                )
                return flatten(pairs).alias(field)

            return struct(
                text[INPUT_ROW_COLUMN].alias(INPUT_ROW_COLUMN),
                fill_gaps("runs", lambda ids: ids),
                fill_gaps("packed_runs", packed),
            )

        return transform("texts", assemble_text)

    block_schema = StructType.fromDDL("words array<string>").add(
        "texts", ArrayType(text_schema)
    )
    blocks = Merger.add_column(
        texts.mapInArrow(build_blocks, block_schema),
        "ids_by_word",
        vocabulary,
        lambda merger: transform("words", merger.ids),
    )
    encoded = blocks.select(inline(let(col("ids_by_word"), assemble_texts)))
    output_columns = {
        "token_ids": flatten("runs"),
        "packed_ids": _concat_bytes(col("packed_runs")),
    }
    return unpack_input_row(encoded.withColumns(output_columns), *output_columns)


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null arrays, null ids and unknown ids decode to no bytes."""
    base64_tokens = [base64.b64encode(token).decode() for token in vocabulary.pieces()]
    tokens_by_id = _folded_literal(base64_tokens, "array<binary>")
    return _concat_bytes(
        transform(token_ids, lambda token_id: get(tokens_by_id, token_id))
    )


def packed(token_ids: Column) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers, the format training loaders read."""
    hex_ids = array_join(
        transform(token_ids, lambda token_id: lpad(F.hex(token_id), 8, "0")), ""
    )
    return unhex(regexp_replace(hex_ids, "(..)(..)(..)(..)", "$4$3$2$1"))


def _merge_if_pending(links: Column, merged: Column) -> Column:
    return when(array_min(links) < _NO_MERGE, merged).otherwise(links)


def _concat_bytes(values: Column) -> Column:
    """Concatenate binaries via a lossless string cast, since only strings can be joined in one pass."""
    return concat_ws("", values.cast("array<string>")).cast("binary")


def _joined(*arrays: Column) -> Column:
    """Concatenate arrays. Several times faster than `concat` inside a higher-order function."""
    return flatten(array(*arrays))


def _link_token_id(link: Column) -> Column:
    return link.bitwiseAND(_BOUNDARY_ID)


def _link_position(link: Column) -> Column:
    return shiftright(link, _ID_BITS).bitwiseAND(_POSITION_MASK).cast("int")


def _link_rank(link: Column) -> Column:
    return shiftright(link, _RANK_SHIFT)


def _link_token_ids(links: Column) -> Column:
    return transform(links, _link_token_id)


def _folded_literal(values: list, schema: str) -> Column:
    """Build a constant-folded array literal; one expression per element would take minutes to plan."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), schema)


def _large_literal(spark: SparkSession, values: pa.Array) -> Column:
    """Wrap a multi-megabyte constant array in a scalar subquery over a single-row table.

    Spark prints a plain literal in full in every plan description, whereas this stays one binary
    block. Higher-order functions can only reference it by name, so it must be added as a column.
    """
    return spark.createDataFrame(pa.table([to_single_row(values)], ["items"])).scalar()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and bytes."""
    vocabulary = Vocabulary.load(tokenizer_dir)
    ids = col("token_ids")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(decode_tokens(ids, vocabulary), 256).alias("decoded_sha256"),
    )
