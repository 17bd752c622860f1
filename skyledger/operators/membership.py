"""Test keys for membership in a large set without shuffling the full rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from skyledger.operators.skew import lookup_join
from skyledger.sources.scratch import checkpoint_rows

# Maximum number of 64-bit hashes or filter words to broadcast.
MAX_BROADCAST_WORDS = 4_000_000

# Five keys per 64-bit word, at five bits per key, give a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5
_MIN_WORDS = 2048


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze et al. 2007) as a table of `word` indices and their `bits`.

    All bits of a key fall in one word, so building the filter takes one aggregation and probing it
    takes one equi-join.
    """

    words: DataFrame
    n_words: int

    @staticmethod
    def words_for(n_keys: int) -> int:
        return _MIN_WORDS + n_keys // _KEYS_PER_WORD

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str], n_words: int) -> "BloomFilter":
        words = df.groupBy(_bloom_word_index(keys, n_words).alias("word"))
        return cls(words.agg(bit_or(_bloom_mask(keys)).alias("bits")), n_words)

    def ask(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        """Probe the filter and add `output_col`, false only if the key is definitely absent."""
        probe_df = df.withColumn("word", _bloom_word_index(keys, self.n_words))
        if self.n_words <= MAX_BROADCAST_WORDS:
            joined = probe_df.join(broadcast(self.words), "word", "left")
        else:
            joined = lookup_join(probe_df, self.words, ["word"], spread_by=df.columns)
        unset_bits = _bloom_mask(keys).bitwiseAND(bitwise_not("bits"))
        return joined.withColumn(output_col, unset_bits.eqNullSafe(0)).drop(
            "word", "bits"
        )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in `keys_df`, to reduce the input to a later exact join.

    Rows are not shuffled and there are no false negatives. The filter size is capped, so beyond
    about twenty million keys, more false positives are left for the join to remove.
    """
    n_words = min(BloomFilter.words_for(keys_df.count()), MAX_BROADCAST_WORDS)
    probed = BloomFilter.build(keys_df, keys, n_words).ask(df, keys, "_wanted")
    return probed.filter("_wanted").drop("_wanted")


def apply_to_matching_rows(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a costly `transform` only to rows of a wide Parquet table whose key is in `keys_df`.

    The wide rows are not shuffled. Up to `MAX_BROADCAST_WORDS` keys, the key hashes are broadcast.
    Above that, a key-only join builds a bitmap of row positions, and the table's files are read in
    enough batches to keep each bitmap broadcast within the same limit.
    """
    if keys_df.count() <= MAX_BROADCAST_WORDS:
        hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_wanted")))
        return transform(df.join(hashes, xxhash64(*keys) == col("_wanted"), "semi"))
    metadata = df.metadataColumn("_metadata")
    positions = {
        "_file": xxhash64(metadata["file_path"]),
        "_word": shiftright(metadata["row_index"], 6),
        "_bit": _single_bit_mask(metadata["row_index"]),
    }
    indexed = df.withColumns(positions)
    bitmap = checkpoint_rows(
        indexed.join(keys_df.select(*keys).distinct(), list(keys), "semi")
        .groupBy("_file", "_word")
        .agg(bit_or("_bit").alias("_bits"))
    )
    # Files are assigned to batches by hash, so target half the limit to allow for uneven sizes.
    batch_expr = pmod("_file", lit(2 * bitmap.count() // MAX_BROADCAST_WORDS + 1))

    def process_batch(batch_id: int) -> DataFrame:
        batch_bitmap = broadcast(bitmap.filter(batch_expr == batch_id))
        joined = indexed.filter(batch_expr == batch_id).join(
            batch_bitmap, ["_file", "_word"]
        )
        matched = joined.filter(col("_bits").bitwiseAND(col("_bit")) != 0)
        return checkpoint_rows(transform(matched.select(*df.columns)))

    batch_ids = [
        batch_id for (batch_id,) in bitmap.select(batch_expr).distinct().collect()
    ]
    return reduce(DataFrame.unionByName, map(process_batch, batch_ids or [0]))


def _bloom_word_index(keys: Sequence[str], n_words: int) -> Column:
    return pmod(xxhash64(*keys), lit(n_words))


def _bloom_mask(keys: Sequence[str]) -> Column:
    """Build the key's bit mask, using each six-bit slice of a second hash as a bit position."""
    mask_hash = xxhash64(lit("mask"), *keys)
    bits = [
        _single_bit_mask(shiftright(mask_hash, 6 * i)) for i in range(_BITS_PER_KEY)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the lowest six bits of `position`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
