"""Compare the catalog with its backup snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from skyledger.functions.frames import join_matching_names
from skyledger.sources.archive import Archive

COMPARED_COLUMNS = (
    "camera",
    "exposure",
    "file_name",
    "filter_name",
    "focal_length",
    "folder",
    "frame_type",
    "md5sum",
    "object_name",
    "telescope",
)


def diff_snapshots(catalog: DataFrame, backup: DataFrame) -> DataFrame:
    """Return one row per `added`, `removed` or `changed` id, listing the columns that differ.

    The backup may contain duplicate ids, so it is first aggregated to each column's min and max per
    id. Both equal the catalog value if and only if every backup row does. Values are wrapped in a
    struct to make the aggregation and comparison null-safe.
    """
    wrapped = {name: struct(name) for name in COMPARED_COLUMNS}
    current_rows = catalog.select(
        "id",
        struct(*(value.alias(name) for name, value in wrapped.items())).alias("now"),
    )
    backup_bounds = backup.groupBy("id").agg(
        struct(*(F.min(value).alias(name) for name, value in wrapped.items())).alias(
            "lowest"
        ),
        struct(*(F.max(value).alias(name) for name, value in wrapped.items())).alias(
            "highest"
        ),
    )
    current = col("now")
    mins = col("lowest")
    maxes = col("highest")
    changed_columns = join_matching_names(
        {
            name: (current[name] != mins[name]) | (current[name] != maxes[name])
            for name in wrapped
        }
    )
    change = (
        when(mins.isNull(), "added")
        .when(current.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        current_rows.join(backup_bounds, "id", "full")
        .select(
            "id",
            change.alias("change_type"),
            when(change == "changed", changed_columns).alias("changed_columns"),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )


def catalog_snapshot_diff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the frames that were added, removed or changed since the catalog's backup."""
    archive = Archive(spark, data_dir, work_dir)
    return diff_snapshots(archive.catalog(), archive.read("catalog_backup"))


def file_location_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List each staged frame's new and backup locations, and register the result as a SQL view.

    Rows are not deduplicated, and unchanged locations are included. Both join inputs come directly
    from a scan, so Spark's own skew join handling can split heavily repeated ids.
    """
    archive = Archive(spark, data_dir, work_dir)

    def locations(table: str, prefix: str) -> DataFrame:
        rows = archive.read(table).select("id", "file_name", "folder")
        return rows.toDF("temp_id", f"{prefix}_file", f"{prefix}_folder")

    updates = locations("staged_frames", "new").join(
        locations("catalog_backup", "old"), "temp_id"
    )
    return archive.offer_view("file_location_updates", updates)
