"""Monitor files as they are written to the library.

These streams are stateless. Each micro-batch is joined to a table that is prefiltered to the batch's
file locations during the scan, so the shuffle size scales with the batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, when

from skyledger.catalog.places import join_files
from skyledger.catalog.selections import light_frames
from skyledger.functions.paths import is_frame_file, sidecar_name
from skyledger.functions.times import seconds_between
from skyledger.ingest.metadata import with_frame_metadata
from skyledger.operators.membership import bloom_prefilter
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import is_readable, open_files, open_headers
from skyledger.sources.scratch import checkpoint_rows
from skyledger.streaming.deliveries import MicroBatch, process_micro_batches
from skyledger.streaming.reading import process_file_stream

# A light frame in the library is overdue unless the solver writes its sidecar within this time.
SOLVE_WITHIN_SECONDS = 24 * 3600

_SIDECAR_JOIN_KEYS = ["folder", "sidecar"]


def written_files(files: DataFrame) -> DataFrame:
    """Add each file's `actual_md5` and the `damage` category to report on a checksum mismatch."""
    damage = (
        when(col("md5sum") == md5(lit(b"")), "empty")
        .when(~is_readable(), "unreadable")
        .otherwise("changed")
    )
    classified_df = open_files(files).withColumn("damage", damage)
    return classified_df.drop("header").withColumnRenamed("md5sum", "actual_md5")


def build_integrity_alerts(written_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one alert per catalog row whose checksum differs from the `written_files` output."""
    candidates_df = checkpoint_rows(
        bloom_prefilter(
            catalog_df.select("id", *LOCATION_COLUMNS, "md5sum"),
            written_df,
            LOCATION_COLUMNS,
        )
    )
    alerts_df = join_files(candidates_df, written_df).filter(
        col("actual_md5") != col("md5sum")
    )
    return alerts_df.select("id", "modified_at", "actual_md5", "damage")


def filter_frames_solved_in_time(
    frames_df: DataFrame, sidecars_df: DataFrame
) -> DataFrame:
    """Return the frames whose sidecar was written within `SOLVE_WITHIN_SECONDS` after `filed_at`."""
    delay_seconds = seconds_between(col("filed_at"), col("sidecar_at"))
    matched_df = frames_df.join(sidecars_df, _SIDECAR_JOIN_KEYS).filter(
        delay_seconds.between(0, SOLVE_WITHIN_SECONDS)
    )
    return matched_df.select(*LOCATION_COLUMNS, "filed_at", "sidecar_at")


def stream_integrity_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Append to `integrity_alerts` whenever a library file differs from its catalogued checksum."""
    archive = Archive(spark, data_dir, work_dir)
    alerts_table = archive.table("integrity_alerts")

    def verify_checksums(batch: MicroBatch) -> None:
        written_df = checkpoint_rows(
            batch.rows.select(*LOCATION_COLUMNS, "modified_at", "actual_md5", "damage")
        )
        batch.add(alerts_table, build_integrity_alerts(written_df, archive.catalog()))

    process_file_stream(
        archive,
        "integrity_alerts",
        "library_files",
        written_files,
        verify_checksums,
        files_per_delivery,
    )
    return alerts_table.read()


def stream_solve_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Join light frames to their sidecars as both arrive, and flag overdue frames.

    The two streams are persisted to `filed_lights` and `written_sidecars`. Each micro-batch is joined
    to the other stream's table, and matches are appended to `timely_sidecars`. A stream-stream outer
    join would have to drop late sidecars; here a frame is overdue only until its match arrives.
    """
    archive = Archive(spark, data_dir, work_dir)
    lights_table, sidecars_table, matches_table = map(
        archive.table, ["filed_lights", "written_sidecars", "timely_sidecars"]
    )

    def process_sidecars(batch: MicroBatch) -> None:
        new_df = checkpoint_rows(batch.rows)
        if lights_table.version:
            batch.add(
                matches_table,
                filter_frames_solved_in_time(
                    bloom_prefilter(lights_table.read(), new_df, _SIDECAR_JOIN_KEYS),
                    new_df,
                ),
            )
        batch.add(sidecars_table, new_df)

    def read_frame_types(files_df: DataFrame) -> DataFrame:
        return with_frame_metadata(
            open_headers(files_df.filter(is_frame_file())), "frame_type"
        )

    def process_lights(batch: MicroBatch) -> None:
        lights_df = light_frames(batch.rows.filter(is_readable())).select(
            *LOCATION_COLUMNS,
            sidecar_name(col("file_name")).alias("sidecar"),
            col("modified_at").alias("filed_at"),
        )
        new_df = checkpoint_rows(lights_df)
        # Write the frames first, so sidecars that arrive before this batch is replayed can match them.
        batch.add(lights_table, new_df)
        batch.add(
            matches_table,
            filter_frames_solved_in_time(
                new_df,
                bloom_prefilter(sidecars_table.read(), new_df, _SIDECAR_JOIN_KEYS),
            ),
        )

    sidecars_df = archive.stream("solver_sidecars", "sidecars", files_per_delivery)
    sidecars_df = sidecars_df.select(*LOCATION_COLUMNS, "modified_at")
    process_micro_batches(
        archive,
        "sidecars",
        sidecars_df.toDF(*_SIDECAR_JOIN_KEYS, "sidecar_at"),
        process_sidecars,
    )
    process_file_stream(
        archive,
        "lights",
        "library_files",
        read_frame_types,
        process_lights,
        files_per_delivery,
    )

    frames_df = lights_table.read().drop("sidecar")
    backlog_df = frames_df.join(
        matches_table.read().distinct(), frames_df.columns, "left"
    )
    return backlog_df.withColumn("overdue", col("sidecar_at").isNull())
