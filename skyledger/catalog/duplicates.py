"""Detect duplicate catalog rows by checksum. Rows with a null checksum never match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from skyledger.catalog.selections import light_frames, timed_frames, with_time
from skyledger.catalog.staging import update_catalog
from skyledger.functions.numbers import sum_or_zero
from skyledger.functions.times import format_year_month, time_slot
from skyledger.operators.skew import first_per_key, lookup_join, with_group_aggregates
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows

# 2^14 registers keep a sketch near 16 kB and its standard error near 0.8%.
_SKETCH_LOG_SIZE = 14

_DUPLICATE_FLAG_COLUMNS = ("instances", "duplicate", "keep_id", "delete_me")
_DUPLICATES_MARKED_KEY = "duplicates_marked"


def with_duplicate_flags(catalog: DataFrame) -> DataFrame:
    """Recompute `instances` and `duplicate`, and flag all but the lowest id per checksum.

    Adds `keep_id` and `delete_me`. All four are null on rows without a checksum.
    """
    unflagged = catalog.drop("instances", "duplicate", "keep_id", "delete_me")
    has_checksum = col("md5sum").isNotNull()
    grouped = with_group_aggregates(
        unflagged.filter(has_checksum),
        ["md5sum"],
        instances=count("*"),
        keep_id=F.min("id"),
    )
    flagged = grouped.withColumns(
        {"duplicate": col("instances") > 1, "delete_me": col("id") != col("keep_id")}
    )
    return flagged.unionByName(
        unflagged.filter(~has_checksum), allowMissingColumns=True
    )


def all_duplicates(catalog: DataFrame) -> DataFrame:
    """Return every row that shares a checksum with another row, with its duplicate flags."""
    return with_duplicate_flags(catalog).filter("duplicate")


def deduplicate_by_checksum(frames: DataFrame) -> DataFrame:
    """Keep the row with the lowest id per checksum, and every row without a checksum."""
    keyed = frames.withColumn("_unhashed", when(col("md5sum").isNull(), col("id")))
    return first_per_key(keyed, ["md5sum", "_unhashed"], "id").drop("_unhashed")


def find_checksum_matches(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Return, once each, the rows that share a checksum with any id in the single-column `ids`.

    Adds `asked` (whether the row was requested) and `first_asked_id` (the lowest requested id with
    the same checksum).
    """
    requested = ids.toDF("id").distinct().withColumn("asked", lit(True))
    requested = checkpoint_rows(catalog.select("id", "md5sum").join(requested, "id"))
    checksums = requested.groupBy("md5sum").agg(F.min("id").alias("first_asked_id"))
    matches = lookup_join(catalog, checksums, ["md5sum"], "inner")
    flagged = matches.join(requested.drop("md5sum"), "id", "left").fillna(
        False, "asked"
    )
    return flagged.select(*catalog.columns, "asked", "first_asked_id")


def content_sketches(catalog: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of checksums per camera and session month."""
    return (
        with_time(catalog)
        .filter(col("md5sum").isNotNull())
        .groupBy("camera", format_year_month(col("night")).alias("session_month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("md5sum", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_distinct_checksums(sketches: DataFrame, *group_keys: str) -> DataFrame:
    """Merge stored sketches to estimate distinct checksums, counting shared checksums once."""
    return sketches.groupBy(*group_keys).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_contents"),
    )


def find_stale_duplicate_flags(catalog: DataFrame) -> DataFrame:
    """Return `id` and recomputed flags, cast to the catalog's types, for rows with stale flags."""
    stored = catalog.select(
        "id", "md5sum", struct(*_DUPLICATE_FLAG_COLUMNS).alias("stored")
    )
    new_flags = [
        col(name).cast(catalog.schema[name].dataType).alias(name)
        for name in _DUPLICATE_FLAG_COLUMNS
    ]
    is_stale = col("stored") != struct(*new_flags)
    return with_duplicate_flags(stored).filter(is_stale).select("id", *new_flags)


def mark_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag catalog rows that duplicate an earlier row for deletion, without deleting them.

    The new catalog version recomputes `duplicate` and `instances`, and adds `keep_id` and
    `delete_me`. The first run writes every row; later runs rewrite only the changed id ranges.
    """
    archive = Archive(spark, data_dir, work_dir)
    catalog = archive.table("frame_catalog")
    if _DUPLICATES_MARKED_KEY in catalog.notes:
        update_catalog(
            archive, checkpoint_rows(find_stale_duplicate_flags(catalog.read()))
        )
    else:
        flagged = with_duplicate_flags(archive.catalog())
        duplicate_as_double = col("duplicate").cast("double")
        catalog.replace(
            flagged.withColumn("duplicate", duplicate_as_double),
            {_DUPLICATES_MARKED_KEY: 1},
        )
    return catalog.read().select(
        "id",
        "md5sum",
        col("instances").cast("long"),
        col("duplicate").cast("boolean"),
        "keep_id",
        "delete_me",
    )


def list_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List every frame whose checksum occurs more than once, regardless of its stored flag."""
    duplicates = all_duplicates(Archive(spark, data_dir, work_dir).catalog())
    return duplicates.select("id", *LOCATION_COLUMNS, "md5sum", "instances")


def flagged_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the rows flagged as duplicates, and whether each stored flag is still accurate."""
    catalog = Archive(spark, data_dir, work_dir).catalog()
    counts = catalog.groupBy("md5sum").agg(count("*").alias("instances_now"))
    return lookup_join(
        catalog.filter(col("duplicate") == 1), counts, ["md5sum"]
    ).select(
        "id",
        *LOCATION_COLUMNS,
        "md5sum",
        col("instances").alias("stored_instances"),
        "instances_now",
        (col("instances_now") > 1).alias("still_duplicate"),
    )


def find_duplicates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    ids_path: str | None = None,
) -> DataFrame:
    """Find every catalog row with the same checksum as one of the requested frames.

    `ids_path` is a Parquet table with the frame ids in its first column. Defaults to the images
    used by processing sessions.
    """
    archive = Archive(spark, data_dir, work_dir)
    if ids_path:
        table = spark.read.parquet(ids_path)
        ids = table.select(table[0].cast("long"))
    else:
        ids = archive.read("process_log_files").select("image_id")
    return find_checksum_matches(
        archive.catalog().select("id", *LOCATION_COLUMNS, "md5sum"), ids
    )


def resaved_exposures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find light frames catalogued under multiple checksums, e.g. after a header edit.

    An exposure is identified by camera, dimensions, duration, pointing and start time to the second.
    """
    catalog = Archive(spark, data_dir, work_dir).catalog()
    frames = (
        timed_frames(light_frames(catalog))
        .filter(col("md5sum").isNotNull())
        .withColumn("second", time_slot(col("obs_ts"), 1))
    )
    exposure_keys = ["camera", "x", "y", "exposure", "ra_text", "dec_text", "second"]
    versions = with_group_aggregates(
        frames, exposure_keys, first_id=F.min("id"), n_versions=count_distinct("md5sum")
    )
    return versions.filter(col("n_versions") > 1).select(
        "id", "md5sum", "first_id", "n_versions"
    )


def approx_distinct_content(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct images per camera and overall from monthly `content_sketches`."""
    archive = Archive(spark, data_dir, work_dir)
    sketches = archive.save("content_sketches", content_sketches(archive.catalog()))
    per_camera = estimate_distinct_checksums(sketches, "camera").select(
        lit(False).alias("is_total"), "*"
    )
    overall = estimate_distinct_checksums(sketches).withColumn("is_total", lit(True))
    return per_camera.unionByName(overall, allowMissingColumns=True)
