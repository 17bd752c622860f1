"""Classify incoming images as marked bad, unreadable, already catalogued or new, in that order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from skyledger.catalog.checksums import (
    ChecksumIndex,
    Checksums,
    load_catalog_checksums,
    get_candidate_checksums,
)
from skyledger.functions.numbers import sum_or_zero
from skyledger.functions.paths import is_frame_file, is_marked_bad
from skyledger.operators.skew import lookup_join
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import is_readable, open_files, without_content
from skyledger.sources.scratch import checkpoint_rows

TRIAGE_COUNT_COLUMNS = ["new_files", "duplicates", "bad_files", "unreadable_files"]


def flag_bad_files(files: DataFrame) -> DataFrame:
    """Return the image files, with `is_bad` set where the name contains the bad-file marker."""
    return files.filter(is_frame_file()).withColumn("is_bad", is_marked_bad())


def screen_files(files: DataFrame) -> DataFrame:
    """Return all image files with an `is_bad` flag, reading only those not marked bad."""
    images = flag_bad_files(files)
    opened_files = open_files(images.filter(~col("is_bad")))
    return opened_files.unionByName(
        without_content(images.filter("is_bad")), allowMissingColumns=True
    )


def is_acceptable() -> Column:
    """Check if a screened file is eligible for ingest, ignoring whether it is already catalogued."""
    return ~col("is_bad") & is_readable()


def with_known_flag(files: DataFrame, catalog: Checksums) -> DataFrame:
    """Add a `known` flag for files whose checksum matches any catalog row, including purged rows.

    The input is checkpointed so that files are read only once.
    """
    files = checkpoint_rows(files)
    known_checksums = get_candidate_checksums(files, catalog).withColumn(
        "known", lit(True)
    )
    return lookup_join(
        files, known_checksums, ["md5sum"], spread_by=LOCATION_COLUMNS
    ).fillna(False, "known")


def filter_new_frames(
    triaged_files: DataFrame, include_duplicates: bool = False
) -> DataFrame:
    """Return the triaged files that an ingest accepts, without deduplicating within the batch."""
    eligible_files = triaged_files.filter(is_acceptable())
    return (
        eligible_files if include_duplicates else eligible_files.filter(~col("known"))
    )


def count_triage_results(triaged_files: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate triaged files into `TRIAGE_COUNT_COLUMNS` and `total_bytes`."""
    return triaged_files.groupBy(*group_cols).agg(
        count_if(is_acceptable() & ~col("known")).alias("new_files"),
        count_if(is_acceptable() & col("known")).alias("duplicates"),
        count_if("is_bad").alias("bad_files"),
        count_if(~is_readable()).alias("unreadable_files"),
        sum_or_zero("size_bytes").alias("total_bytes"),
    )


def triage_files(files: DataFrame, catalog: Checksums) -> DataFrame:
    """Return all image files with the triage columns `is_bad`, `problem` and `known`."""
    return with_known_flag(screen_files(files).drop("header"), catalog)


def expand_by_duplicate_option(
    counts: DataFrame, *include_duplicates: bool
) -> DataFrame:
    """Return the counts for each `include_duplicates` value; when true, duplicates count as new."""
    options = explode(array(*map(lit, include_duplicates)))
    included_count = when(col("include_duplicates"), col("duplicates")).otherwise(0)
    return (
        counts.select(options.alias("include_duplicates"), *TRIAGE_COUNT_COLUMNS)
        .withColumn("new_files", col("new_files") + included_count)
        .withColumn("duplicates", col("duplicates") - included_count)
    )


def ingest_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the files an ingest would accept, skip and purge, with and without duplicates."""
    archive = Archive(spark, data_dir, work_dir)
    counts = count_triage_results(
        triage_files(archive.read("landing_files"), load_catalog_checksums(archive))
    )
    return expand_by_duplicate_option(counts, False, True)


def list_landing_images(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the landing images and flag those marked bad, without reading file contents."""
    landing = Archive(spark, data_dir, work_dir).read("landing_files")
    return flag_bad_files(landing).select(*LOCATION_COLUMNS, "size_bytes", "is_bad")


def list_new_frames(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the landing images that an ingest would accept, with their checksums."""
    archive = Archive(spark, data_dir, work_dir)
    triaged_files = triage_files(
        archive.read("landing_files"), load_catalog_checksums(archive)
    )
    return filter_new_frames(triaged_files).select(*LOCATION_COLUMNS, "md5sum")


def list_new_frames_by_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Like `list_new_frames`, but use the checksum index, building it first if it does not exist."""
    archive = Archive(spark, data_dir, work_dir)
    triaged_files = triage_files(archive.read("landing_files"), ChecksumIndex(archive))
    return filter_new_frames(triaged_files).select(*LOCATION_COLUMNS, "md5sum")
