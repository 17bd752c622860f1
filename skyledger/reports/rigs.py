"""Field-of-view and usage reports for cameras and telescopes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from skyledger.catalog.selections import light_frames
from skyledger.functions.frames import LIGHT, UNKNOWN, is_flagged
from skyledger.functions.sky import field_of_view
from skyledger.operators.skew import broadcast_if_small, first_per_key
from skyledger.sources.archive import Archive


def with_sensor(df: DataFrame, cameras: DataFrame, how: str) -> DataFrame:
    """Join `x_res`, `y_res` and `pixel_size` on `camera`, using the lowest `camera_id` per name."""
    camera_lookup = cameras.withColumnRenamed("camera_name", "camera")
    sensors = first_per_key(camera_lookup, ["camera"], "camera_id").drop("camera_id")
    return df.join(broadcast_if_small(sensors, cameras), "camera", how)


def image_scales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the field of view in arcminutes per target and known camera, and register a temp view.

    The light frame type is matched case-insensitively (ASCII only). Each group takes its focal
    length from the lowest-id frame that has a non-zero value.
    """
    archive = Archive(spark, data_dir, work_dir)
    lights = archive.catalog().filter(col("frame_type").rlike(rf"(?i)^{LIGHT}\z"))
    valid_id = when(col("focal_length") != 0, col("id"))
    focal_length = coalesce(
        min_by("focal_length", valid_id), min_by("focal_length", "id")
    )
    setups = lights.groupBy("object_name", "camera").agg(
        focal_length.alias("focal_length")
    )
    scales = with_sensor(setups, archive.read("cameras"), "inner").select(
        "object_name",
        "camera",
        "x_res",
        "y_res",
        "pixel_size",
        "focal_length",
        *_scale_columns(),
    )
    return archive.offer_view("image_scales", scales)


def rig_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report usage, bad-frame rate and field of view per equipment combination."""
    archive = Archive(spark, data_dir, work_dir)
    rigs = (
        light_frames(archive.catalog())
        .groupBy("camera", "telescope", "focal_length")
        .agg(
            count("*").alias("n"),
            count_distinct("object_name").alias("n_objects"),
            avg(is_flagged("bad").cast("int")).alias("bad_share"),
        )
    )
    return with_sensor(rigs, archive.read("cameras"), "left").select(
        *rigs.columns, *_scale_columns()
    )


def unknown_equipment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report image widths and focal lengths unmatched at ingest, with the nearest known equipment.

    The equipment lookup tables do not grow with the archive, so each is collected into one array.
    """
    archive = Archive(spark, data_dir, work_dir)
    catalog = archive.catalog()

    def find_nearest_matches(kind: str, catalog_col: str, lookup_col: str) -> DataFrame:
        unmatched = (
            catalog.filter((col(kind) == UNKNOWN) & col(catalog_col).isNotNull())
            .groupBy(
                lit(kind).alias("kind"),
                col(catalog_col).cast("double").alias("measure"),
            )
            .agg(count("*").alias("n"))
        )
        lookup = archive.read(f"{kind}s").select(
            lookup_col, f"{kind}_id", f"{kind}_name"
        )
        entries = (
            lookup.toDF("size", "id", "name").dropna().agg(collect_list(struct("*")))
        )

        def score_candidate(entry: Column) -> Column:
            distance = F.abs(entry["size"] - col("measure")).alias("distance")
            return struct(
                distance, entry["id"].alias("id"), entry["name"].alias("nearest_name")
            )

        nearest = array_min(transform("entries", score_candidate))
        return (
            unmatched.withColumn("entries", entries.scalar())
            .withColumn("nearest", nearest)
            .select(*unmatched.columns, "nearest.nearest_name", "nearest.distance")
        )

    cameras = find_nearest_matches("camera", "x", "x_res")
    return cameras.union(
        find_nearest_matches("telescope", "focal_length", "focal_length")
    )


def _scale_columns() -> list[Column]:
    return [
        field_of_view("x_res").alias("x_scale"),
        field_of_view("y_res").alias("y_scale"),
    ]
