"""Verify that each catalog row's file exists and matches its recorded checksum and metadata."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when, xxhash64

from skyledger.catalog.places import (
    is_intact,
    join_files,
    with_actual_md5,
    find_uncatalogued_files,
)
from skyledger.functions.frames import join_matching_names
from skyledger.functions.paths import is_frame_file
from skyledger.functions.times import iso_seconds, parse_obs_timestamp
from skyledger.ingest.metadata import read_frames
from skyledger.operators.ordering import rank_in_groups
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import content_checksum
from skyledger.sources.scratch import checkpoint_rows

_HEADER_DERIVED_COLUMNS = (
    "exposure",
    "filter_name",
    "focal_length",
    "frame_type",
    "object_name",
)


def audit(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return a `status` for every catalog row, plus an `orphan` row for every uncatalogued image."""
    hashed_files = content_checksum(files, "actual_md5")
    hashed_files = checkpoint_rows(
        hashed_files.select(*LOCATION_COLUMNS, "size_bytes", "actual_md5")
    )
    status = (
        when(col("size_bytes").isNull(), "missing")
        .when(col("actual_md5").isNull(), "unreadable")
        .when(col("md5sum").isNull(), "unhashed")
        .when(is_intact(), "ok")
        .otherwise("corrupt")
    )
    catalog_rows = join_files(catalog, hashed_files, "left").withColumn(
        "status", status
    )
    orphans = find_uncatalogued_files(hashed_files.filter(is_frame_file()), catalog)
    results = catalog_rows.unionByName(
        orphans.withColumn("status", lit("orphan")), allowMissingColumns=True
    )
    return results.select("id", *LOCATION_COLUMNS, "status", "actual_md5")


def draw_stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly `ceil(group_size / one_in)` rows per stratum and add `group_size`.

    Rows are ranked by a hash of id and seed, so the sample is independent of partitioning and retries.
    """
    with_sort_key = df.withColumn("ticket", xxhash64("id", lit(seed)))
    ranked = rank_in_groups(with_sort_key, [stratum_col], ["ticket", "id"])
    return ranked.filter((col("rank") - 1) * one_in < col("group_size")).drop(
        "ticket", "rank"
    )


def audit_library(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Audit the catalog against the library, reporting ok, corrupt, missing, unhashed or orphan.

    Files on disk that cannot be read because of a storage error are reported as `unreadable`.
    """
    archive = Archive(spark, data_dir, work_dir)
    return audit(archive.catalog(), archive.read("library_files"))


def integrity_spot_check(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of damaged or missing files per camera by hashing a random sample.

    The sampled rows and their results are saved to `spot_check`. Change `seed` to vary the sample.
    """
    archive = Archive(spark, data_dir, work_dir)
    hashed_rows = (
        archive.catalog()
        .select("id", *LOCATION_COLUMNS, "camera", "md5sum")
        .dropna(subset="md5sum")
    )
    sample = checkpoint_rows(
        draw_stratified_sample(hashed_rows, "camera", one_in, seed)
    )
    rehashed_sample = with_actual_md5(sample, archive.read("library_files"))
    results = archive.save(
        "spot_check", rehashed_sample.withColumn("damaged", ~is_intact())
    )
    return results.groupBy("camera").agg(
        F.max("group_size").alias("n_frames"),
        count("*").alias("n_sampled"),
        avg(col("damaged").cast("int")).alias("damaged_share"),
    )


def header_catalog_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find catalog rows whose metadata no longer matches their file's header.

    Timestamps are compared in whole seconds because filing drops fractional seconds.
    """
    archive = Archive(spark, data_dir, work_dir)

    def build_metadata_struct(obs_ts: Column) -> Column:
        return struct(iso_seconds(obs_ts).alias("date_obs"), *_HEADER_DERIVED_COLUMNS)

    catalog_time = parse_obs_timestamp(col("date_obs"))
    catalog_rows = archive.catalog().select(
        "id", *LOCATION_COLUMNS, build_metadata_struct(catalog_time).alias("stored")
    )
    headers = read_frames(
        archive.read("library_files"), "obs_ts", *_HEADER_DERIVED_COLUMNS
    )
    catalog_values = col("stored")
    header_values = col("found")
    drifted_columns = join_matching_names(
        {
            name: ~catalog_values[name].eqNullSafe(header_values[name])
            for name in ("date_obs", *_HEADER_DERIVED_COLUMNS)
        }
    )
    return (
        join_files(
            catalog_rows,
            headers.select(
                *LOCATION_COLUMNS, build_metadata_struct(col("obs_ts")).alias("found")
            ),
        )
        .filter(drifted_columns != "")
        .select(
            "id",
            drifted_columns.alias("drifted_columns"),
            catalog_values["object_name"].alias("catalog_object"),
            header_values["object_name"].alias("header_object"),
        )
    )
