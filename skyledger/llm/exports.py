"""Export jobs that return full tables for downstream use, unlike the operators' digest jobs."""

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length, when

from skyledger.llm.corpus import read_table
from skyledger.llm.substring_dedup import remove_repeated_substrings
from skyledger.llm.suffix_trees import WindowConfig
from skyledger.llm.token_alignment import (
    BYTE_LEVEL_FILE,
    SENTENCE_PIECE_FILE,
    align_tokens,
)
from skyledger.llm.tokenizer_files import ByteLevelBpe, SentencePiece, Tokenizer


def with_token_bytes(
    pairs: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> DataFrame:
    """Add the token bytes for `id_a` and `id_b` to each pair. These may be partial characters.

    A null or unknown ID gets a null piece. Only the two vocabularies are broadcast.
    """
    passthrough_cols = [
        name for name in pairs.columns if name not in ("piece_a", "piece_b")
    ]
    for side, tokenizer in {"a": tokenizer_a, "b": tokenizer_b}.items():
        ids = pa.array(range(len(tokenizer.pieces)), pa.int32())
        pieces = pa.table({f"id_{side}": ids, f"piece_{side}": tokenizer.pieces})
        vocabulary = broadcast(pairs.sparkSession.createDataFrame(pieces))
        pairs = pairs.drop(f"piece_{side}").join(vocabulary, f"id_{side}", "left")
    return pairs.select(*passthrough_cols, "piece_a", "piece_b")


def export_token_pairs(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    only_best: bool = False,
) -> DataFrame:
    """Return the byte-level and SentencePiece token pairs aligned in the corpus, with their bytes.

    With `only_best`, the result is a vocabulary mapping: each byte-level token keeps the match with
    the highest document frequency, including ties. Texts without tokens produce no pairs.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_level = ByteLevelBpe(os.path.join(resolved_dir, BYTE_LEVEL_FILE))
    sentence_piece = SentencePiece(os.path.join(resolved_dir, SENTENCE_PIECE_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pairs = align_tokens(docs, byte_level, sentence_piece, views=()).pairs
    return with_token_bytes(
        pairs.filter("is_best") if only_best else pairs, byte_level, sentence_piece
    )


def export_without_repeats(
    spark: SparkSession, data_dir: str, window_words: int = WindowConfig.words
) -> DataFrame:
    """Return the documents with every repeated passage of `window_words` words removed.

    All rows from `remove_repeated_substrings` are returned, even those with no words left. If an
    `n_chars` column exists, it is recomputed for rows that had words removed.
    """
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), WindowConfig(window_words)
    )
    if "n_chars" not in deduped.columns:
        return deduped
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduped.withColumn("n_chars", n_chars)
