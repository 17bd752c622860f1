"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. `run_pipeline` materializes each result as Parquet in the
session's shared directory, so losing an executor recomputes at most the current stage.

Every stage reads texts without truncation and returns no rows for empty input. Extra columns pass
through unchanged, unless their names collide with the last stage's output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, size, when

from skyledger.llm import bpe, credentials, mixing, near_duplicates, quality
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    input_row,
    read_table,
)
from skyledger.llm.text import text_or_empty
from skyledger.sources.scratch import materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule (including null or empty text) or have a rejected host."""
    return _restore_input_columns(
        quality.evaluate_documents(_pack_passthrough_columns(docs)).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Texts without words are not grouped."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, mask_examples: bool = True
) -> DataFrame:
    """Redact detected secrets and update `n_chars`. Rows without secrets are unchanged.

    Widely copied values are also redacted unless `mask_examples` is False, since a widely leaked
    secret may still be sensitive. Null texts, empty texts and duplicate rows are preserved.
    """
    scanned = credentials.find_secrets(_pack_passthrough_columns(docs))
    if not mask_examples:
        non_examples = F.filter(
            "findings", lambda finding: finding["verdict"] != credentials.EXAMPLE
        )
        scanned = scanned.withColumn("findings", non_examples)
    redacted = scanned.withColumn(
        "text", credentials.redact_findings(col("text"), col("findings"))
    )
    if "n_chars" in docs.columns:
        original_n_chars = col(INPUT_ROW_COLUMN)["n_chars"]
        n_chars = when(size("findings") > 0, length("text")).otherwise(original_n_chars)
        redacted = redacted.withColumn(
            INPUT_ROW_COLUMN, col(INPUT_ROW_COLUMN).withField("n_chars", n_chars)
        )
    return _restore_input_columns(redacted, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match round-robin source weights of 5, 2 and 1.

    Texts without words are dropped. Null counts as a source, and duplicate rows count separately.
    """
    return mixing.mix_documents(docs, mixing.round_robin_weights())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, and flag whether the encoding round-trips.

    Null and empty texts both produce no token ids. Duplicate rows are preserved.
    """
    vocabulary = bpe.Vocabulary.load()
    token_ids = col("token_ids")
    hashed = _pack_passthrough_columns(docs).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    encoded = (
        bpe.encode(hashed, vocabulary)
        .withColumn("n_tokens", size(token_ids).cast("long"))
        .withColumn(
            "decoded_sha256", sha2(bpe.decode_tokens(token_ids, vocabulary), 256)
        )
        .withColumn("round_trips", col("decoded_sha256") == col("text_sha256"))
    )
    return unpack_input_row(
        encoded, "token_ids", "n_tokens", "decoded_sha256", "round_trips"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select operator inputs and pack passthrough columns into a struct to avoid name collisions."""
    return docs.select("doc_id", "text", "source", input_row(docs, without=["text"]))


def _restore_input_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    columns = {name: col(INPUT_ROW_COLUMN)[name] for name in docs.columns} | {
        "text": col("text")
    }
    return packed.select(*(column.alias(name) for name, column in columns.items()))
