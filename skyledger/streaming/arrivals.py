"""Streaming metrics for the landing folder. All are independent of arrival order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from skyledger.catalog.checksums import load_catalog_checksums
from skyledger.catalog.selections import light_frames
from skyledger.functions.numbers import sum_or_zero
from skyledger.functions.times import hour_start, night_of
from skyledger.ingest.metadata import (
    read_hashed_frames,
    filter_unflagged_images,
    with_frame_metadata,
)
from skyledger.ingest.triage import (
    TRIAGE_COUNT_COLUMNS,
    count_triage_results,
    screen_files,
    with_known_flag,
)
from skyledger.operators.membership import bloom_prefilter
from skyledger.operators.spells import group_by_time_bucket, group_by_session_window
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import is_readable, open_files, without_content
from skyledger.sources.scratch import checkpoint_rows
from skyledger.sources.tables import Table
from skyledger.streaming.deliveries import (
    MicroBatch,
    RunningTotals,
    process_micro_batches,
)
from skyledger.streaming.reading import process_file_stream, has_storage_error

# Session gap: a transfer burst ends when its folder receives no file for longer than this.
QUIET_SECONDS = 600

# The salt is part of the checkpointed state, so this must not depend on the session config.
_COPY_SALTS = 1024

_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, new_files bigint, duplicates bigint, bad_files bigint, "
    "unreadable_files bigint, total_bytes bigint"
)
_TARGET_TOTALS_SCHEMA = "object_name string, filter_name string, night date, n bigint, total_exposure double"
_COUNTED_CHECKSUMS_SCHEMA = "md5sum string, delivery_no bigint"
_TRANSFER_SLOTS_SCHEMA = (
    "folder string, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "n_files bigint, total_bytes bigint"
)


def deduplicate_stream(frames_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by checksum over its entire history.

    A salted pass runs first to mitigate skew: frequently resent content is partially deduplicated
    across many tasks before the remainder is shuffled to a single task.
    """
    salted_df = frames_df.withColumn(
        "salt", pmod(xxhash64(*LOCATION_COLUMNS), lit(_COPY_SALTS))
    ).drop(*LOCATION_COLUMNS)
    return (
        salted_df.dropDuplicates(["md5sum", "salt"])
        .dropDuplicates(["md5sum"])
        .drop("salt")
    )


def deduplicate_across_batches(
    frames_df: DataFrame, batch: MicroBatch, seen_checksums: Table
) -> DataFrame:
    """Like `deduplicate_stream`, for rows read inside a micro-batch without streaming state.

    Rows with the same checksum must be identical. `seen_checksums` records the batch that introduced
    each checksum, so a replay returns the same rows whether or not the failed attempt recorded them.
    """
    new_df = frames_df.distinct()
    if seen_checksums.version:
        seen_df = seen_checksums.read().filter(col("delivery_no") < batch.number)
        new_df = new_df.join(
            bloom_prefilter(seen_df, frames_df, ["md5sum"]), "md5sum", "anti"
        )
    new_df = checkpoint_rows(new_df)
    if not new_df.isEmpty():
        batch.add(
            seen_checksums,
            new_df.select("md5sum", lit(batch.number).alias("delivery_no")),
        )
    return new_df


def stream_arrival_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Maintain `arrival_counts`: new, duplicate, bad and unreadable images per hour of arrival.

    A file that cannot be opened is counted once a retry succeeds.
    """
    archive = Archive(spark, data_dir, work_dir)
    table = archive.table("arrival_counts", StructType.fromDDL(_HOURLY_COUNTS_SCHEMA))
    counts = RunningTotals(
        table, dict.fromkeys([*TRIAGE_COUNT_COLUMNS, "total_bytes"], F.sum)
    )
    hour = hour_start(col("modified_at")).alias("hour_start")

    def scan_files(files_df: DataFrame) -> DataFrame:
        return screen_files(files_df).drop("header")

    def update_counts(batch: MicroBatch) -> None:
        triaged_df = with_known_flag(
            batch.rows.filter(~has_storage_error()), load_catalog_checksums(archive)
        )
        counts.add(count_triage_results(triaged_df, hour), batch)

    process_file_stream(
        archive,
        "arrival_counts",
        "landing_files",
        scan_files,
        update_counts,
        files_per_delivery,
    )
    return counts.read()


def stream_target_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Maintain `target_totals`: deduplicated light frame totals per target, filter and night.

    A file that cannot be opened is counted once a retry succeeds, unless a duplicate was counted first.
    """
    archive = Archive(spark, data_dir, work_dir)
    table = archive.table("target_totals", StructType.fromDDL(_TARGET_TOTALS_SCHEMA))
    totals = RunningTotals(table, {"n": F.sum, "total_exposure": F.sum})
    seen_checksums = archive.table(
        "counted_lights", StructType.fromDDL(_COUNTED_CHECKSUMS_SCHEMA)
    )
    metadata_columns = (
        "frame_type",
        "object_name",
        "filter_name",
        "obs_ts",
        "exposure",
    )

    def update_totals(batch: MicroBatch) -> None:
        night = night_of(col("obs_ts")).alias("night")
        batch_totals_df = batch.rows.groupBy("object_name", "filter_name", night).agg(
            count("*").alias("n"), sum_or_zero("exposure").alias("total_exposure")
        )
        totals.add(batch_totals_df, batch)

    def read_frames(files_df: DataFrame) -> DataFrame:
        return with_frame_metadata(
            open_files(filter_unflagged_images(files_df)), *metadata_columns
        )

    def deduplicate_and_update_totals(batch: MicroBatch) -> None:
        lights_df = light_frames(batch.rows.filter(is_readable())).select(
            "md5sum", *metadata_columns
        )
        update_totals(
            replace(
                batch, rows=deduplicate_across_batches(lights_df, batch, seen_checksums)
            )
        )

    if archive.root_of("landing_files"):
        process_file_stream(
            archive,
            "target_totals",
            "landing_files",
            read_frames,
            deduplicate_and_update_totals,
        )
    else:
        files_df = archive.stream("landing_files", "target_totals", files_per_delivery)
        lights_df = light_frames(
            read_hashed_frames(filter_unflagged_images(files_df), *metadata_columns)
        )
        process_micro_batches(
            archive, "target_totals", deduplicate_stream(lights_df), update_totals
        )
    return totals.read()


def stream_transfer_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Sessionize file arrivals into bursts for each landing folder.

    A late file can merge two bursts, so no burst is ever final. The stream therefore maintains
    `transfer_slots`, totals per folder and ten-minute bucket, and derives the bursts from those.
    """
    archive = Archive(spark, data_dir, work_dir)
    table = archive.table("transfer_slots", StructType.fromDDL(_TRANSFER_SLOTS_SCHEMA))
    aggregations = {
        "first_at": F.min,
        "last_at": F.max,
        "n_files": F.sum,
        "total_bytes": F.sum,
    }
    bucket_totals = RunningTotals(table, aggregations, max_parts=16)

    def update_totals(batch: MicroBatch) -> None:
        batch_totals_df = group_by_time_bucket(
            batch.rows, ["folder"], "modified_at", QUIET_SECONDS
        ).agg(
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        bucket_totals.add(batch_totals_df, batch)

    files_df = without_content(
        archive.stream("landing_files", "transfer_slots", files_per_delivery)
    )
    process_micro_batches(archive, "transfer_slots", files_df, update_totals)
    bursts_df = group_by_session_window(
        bucket_totals.read(), ["folder"], QUIET_SECONDS
    ).agg(
        F.min("first_at").alias("burst_start"),
        F.max("last_at").alias("burst_end"),
        F.sum("n_files").alias("n_files"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    return bursts_df.drop("spell")
