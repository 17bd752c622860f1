"""Write web pages to WARC archives with deduplicated payloads, and read them back."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    when,
)

from skyledger.llm.corpus import fingerprint, read_table
from skyledger.llm.warc_source import read_records, register
from skyledger.operators.skew import lookup_join
from skyledger.sources.scratch import create_scratch_folder, materialize_to_parquet

RESPONSE, REVISIT = "response", "revisit"

_EXTRA_FIELDS = "page_id=Page-ID,profile=WARC-Profile"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_pages(
    pages: DataFrame,
    folder: str,
    min_dedup_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Append one record per row of `page_id`, `url` and `html` to the archives in `folder`.

    Payloads of at least `min_dedup_bytes` are deduplicated: the page with the smallest id (nulls
    last) is written as the response and the others as revisits. Null html becomes an empty payload
    and a null URL becomes `about:blank`. Duplicate rows produce duplicate records, and pages are
    never split. Empty input creates a folder with no archives. Other columns are ignored.
    """
    register(pages.sparkSession)
    payload = coalesce("html", lit("")).cast("binary")
    records = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("payload_digest", concat(lit("sha256:"), sha2("payload", 256)))
        .withColumn(
            "record_id", _record_id(fingerprint("page_id", "url", "payload_digest"))
        )
    )
    precedence = struct(col("page_id").isNull(), "page_id", "record_id")
    # Keep only duplicated digests. As long as this table is small, no payloads are shuffled.
    duplicates = materialize_to_parquet(
        records.groupBy("payload_digest")
        .agg(
            F.min(precedence)["record_id"].alias("first_id"), count("*").alias("copies")
        )
        .filter(col("copies") > 1)
    )
    is_revisit = (length("payload") >= min_dedup_bytes) & (
        col("first_id") != col("record_id")
    )
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_df = lookup_join(
        records, duplicates, ["payload_digest"], "left", ["record_id"], "copies"
    ).select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "record_id",
        lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        "payload_digest",
        when(is_revisit, col("first_id")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        lit(_HTTP_HEADER).alias("http_head"),
        when(is_revisit, b"").otherwise(col("payload")).alias("payload"),
    )
    warc_df.write.save(folder, "warc", "append", fields=_EXTRA_FIELDS)


def read_pages(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """Read one row per response or revisit, resolving each revisit to its response's payload.

    The columns are `page_id`, `payload_bytes`, `payload_digest` (SHA-256 of the bytes read),
    `record_type`, `refers_to` (the response's page id), `url` and optionally `html`. If a revisit's
    response is not in the folder, all columns derived from the response are null.
    """

    def read_by_type(record_type: str, payloads: bool) -> DataFrame:
        type_filter = col("record_type") == record_type
        records = read_records(
            spark, folder, type_filter, fields=_EXTRA_FIELDS, payloads=payloads
        )
        return records.withColumns(
            {"page_id": col("page_id").try_cast("long"), "url": col("target_uri")}
        )

    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    } | ({"html": make_valid_utf8(col("payload").cast("string"))} if with_html else {})
    page_cols = ("page_id", "record_type", "url")
    responses = materialize_to_parquet(
        read_by_type(RESPONSE, payloads=True)
        .withColumns(payload_cols)
        .select(*page_cols, "record_id", *payload_cols)
    )
    revisit_refs = materialize_to_parquet(
        read_by_type(REVISIT, payloads=False).select(
            *page_cols, col("refers_to").alias("record_id")
        )
    )
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = lookup_join(
        revisit_refs,
        originals.dropDuplicates(["record_id"]),
        ["record_id"],
        spread_by=page_cols,
    )
    output_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select(*output_cols, *["html"] * with_html)


def _record_id(digest: Column) -> Column:
    """Derive a version 8 UUID from the digest, so ids are deterministic across task retries."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(
        lower(F.hex(digest)), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back their metadata.

    Each run writes to a new subfolder of `folder`, or to scratch space by default.
    """
    run_folder = folder and f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"
    folder = run_folder or create_scratch_folder(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), folder)
    return read_pages(spark, folder, with_html=False)
