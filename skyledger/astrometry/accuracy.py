"""Mount and optics accuracy metrics derived from plate solutions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide

from skyledger.astrometry.solutions import load_solved_frames
from skyledger.catalog.selections import pointed_frames, timed_frames
from skyledger.functions.sky import (
    ARCSEC_PER_MICRON_MM,
    angular_separation,
    position_angle_difference,
)
from skyledger.operators.clipping import sigma_clipped_means
from skyledger.operators.ordering import exact_medians, with_neighbours
from skyledger.reports.rigs import with_sensor
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows

OFF_TARGET_ARCMIN = 60

# A meridian flip rotates the field by 180 degrees; the threshold allows for mount error.
FLIP_DEGREES = 170


def pointing_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the separation between each frame's solved and mount-reported positions."""
    frames = pointed_frames(load_solved_frames(Archive(spark, data_dir, work_dir)))
    error = (
        angular_separation(*map(col, ["ra_deg", "dec_deg", "ra_solved", "dec_solved"]))
        * 60
    )
    errors = frames.select("id", "telescope", error.alias("error_arcmin"))
    return errors.withColumn("off_target", col("error_arcmin") > OFF_TARGET_ARCMIN)


def plate_scale_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each recorded focal length with the median implied by the solved pixel scales."""
    archive = Archive(spark, data_dir, work_dir)
    frames = with_sensor(load_solved_frames(archive), archive.read("cameras"), "inner")
    pixel_size, x_res, x, scale = map(col, ["pixel_size", "x_res", "x", "pixscale"])
    implied_focal_length = try_divide(
        ARCSEC_PER_MICRON_MM * pixel_size * x_res, x * scale
    )
    valid_frames = frames.filter((pixel_size > 0) & (x_res > 0) & (x > 0) & (scale > 0))
    setup_keys = ["camera", "focal_length"]
    focal_lengths = checkpoint_rows(
        valid_frames.select("id", *setup_keys, implied_focal_length.alias("implied"))
    )
    return exact_medians(focal_lengths, setup_keys, "implied").select(
        *setup_keys,
        "n",
        col("median").alias("implied_focal_length"),
        try_divide("median", "focal_length").alias("ratio"),
    )


def clipped_pixel_scales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, sigmas: float = 3.0
) -> DataFrame:
    """Compute each setup's mean pixel scale, iteratively sigma-clipping false solutions."""
    frames = load_solved_frames(Archive(spark, data_dir, work_dir))
    scales = sigma_clipped_means(
        frames, ["camera", "x", "focal_length"], "pixscale", sigmas
    )
    return scales.withColumnRenamed("mean", "mean_pixscale")


def frame_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute shift and rotation between a night's consecutive solved frames; flag meridian flips."""
    frames = timed_frames(load_solved_frames(Archive(spark, data_dir, work_dir)))
    partition_keys = ["object_name", "camera", "telescope", "night"]
    pose = struct("id", "ra_solved", "dec_solved", "angle_solved").alias("pose")
    poses = checkpoint_rows(frames.select(*partition_keys, "obs_ts", "id", pose))
    curr, prev = col("pose"), col("previous")
    pairs = with_neighbours(
        poses, partition_keys, ["obs_ts", "id"], curr, before="previous"
    )
    shift = angular_separation(
        prev["ra_solved"], prev["dec_solved"], curr["ra_solved"], curr["dec_solved"]
    )
    rotation = F.round(
        position_angle_difference(prev["angle_solved"], curr["angle_solved"]), 3
    )
    return pairs.filter(prev.isNotNull()).select(
        "id",
        prev["id"].alias("prev_id"),
        (shift * 3600).alias("shift_arcsec"),
        rotation.alias("rotation_deg"),
        (rotation > FLIP_DEGREES).alias("flipped"),
    )
