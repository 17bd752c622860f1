"""Report the available calibration frames and match them to light frames."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from skyledger.catalog.duplicates import deduplicate_by_checksum
from skyledger.catalog.selections import (
    calibration_frames,
    light_frames,
    timed_frames,
    with_time,
)
from skyledger.functions.frames import (
    BIAS,
    DARK,
    DARK_FLAT,
    FLAT,
    LIGHT,
    UNKNOWN,
    is_rejected,
    is_type,
)
from skyledger.functions.times import seconds_between
from skyledger.operators.ordering import with_neighbours
from skyledger.operators.skew import lookup_join
from skyledger.operators.spells import group_by_time_bucket, group_by_session_window
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows


def matchable_frames(catalog: DataFrame, *frame_types: str) -> DataFrame:
    """Return non-rejected frames of the given types that have a timestamp and a known camera."""
    is_eligible = col("frame_type").isin(*frame_types) & (col("camera") != UNKNOWN)
    return timed_frames(catalog.filter(is_eligible & ~is_rejected()))


def calibration_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize calibration frames by camera, type, filter, folder and date.

    The result is also available as a SQL view.
    """
    archive = Archive(spark, data_dir, work_dir)
    obs_date = col("obs_ts").cast("date").alias("obs_date")
    summary = (
        with_time(calibration_frames(archive.catalog()))
        .groupBy("camera", "frame_type", "filter_name", "folder", obs_date)
        .agg(count("*").alias("n"), F.sum("exposure").alias("total_exposure"))
    )
    return archive.offer_view("calibration_summary", summary)


def calibration_sets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pause_hours: int = 6,
    min_frames: int = 10,
) -> DataFrame:
    """Find the sets of calibration frames that can each be combined into one master frame.

    Frames in a set share a type, camera and size. Darks must also match on exposure, and flats on
    telescope and filter. Duplicates are counted once, since they do not reduce noise.
    """
    catalog = Archive(spark, data_dir, work_dir).catalog()
    key_conditions = {
        "exposure": is_type(DARK) | is_type(DARK_FLAT),
        "telescope": is_type(FLAT),
        "filter_name": is_type(FLAT),
    }
    keys = ["frame_type", "camera", "x", "y", *key_conditions]
    max_gap_seconds = pause_hours * 3600
    frames = (
        matchable_frames(catalog, DARK, BIAS, FLAT, DARK_FLAT)
        .withColumns(
            {
                name: when(condition, col(name))
                for name, condition in key_conditions.items()
            }
        )
        .select("id", "md5sum", "obs_ts", *keys)
    )
    buckets = group_by_time_bucket(
        deduplicate_by_checksum(frames), keys, "obs_ts", max_gap_seconds
    ).agg(
        F.min("obs_ts").alias("first_at"),
        F.max("obs_ts").alias("last_at"),
        count("*").alias("n"),
    )
    sessions = group_by_session_window(buckets, keys, max_gap_seconds).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n").alias("n"),
    )
    return sessions.drop("spell").withColumn("enough", col("n") >= min_frames)


def match_darks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each light frame to the dark nearest in time with the same camera, size and exposure.

    Lights and darks are sorted into one timeline, so only the previous and next darks need to be
    compared. Ties are broken by the earlier timestamp, then the lower id.
    """
    frames = matchable_frames(Archive(spark, data_dir, work_dir).catalog(), LIGHT, DARK)
    keys = ["camera", "x", "y", "exposure"]
    darks = (
        frames.filter(is_type(DARK))
        .dropna(subset=keys)
        .groupBy(*keys, "obs_ts", "frame_type")
        .agg(F.min("id").alias("id"))
    )
    timeline = darks.unionByName(light_frames(frames).select(*darks.columns))
    dark = when(is_type(DARK), struct("obs_ts", "id"))
    with_adjacent_darks = with_neighbours(
        timeline, keys, ["obs_ts", "id"], dark, "earlier", "later"
    )

    def seconds_to(neighbour: Column) -> Column:
        return seconds_between(col("obs_ts"), neighbour["obs_ts"])

    earlier, later = col("earlier"), col("later")
    nearest = when(seconds_to(later) < -seconds_to(earlier), later).otherwise(
        coalesce(earlier, later)
    )
    return light_frames(with_adjacent_darks).select(
        "id",
        nearest["id"].alias("dark_id"),
        seconds_to(nearest).cast("double").alias("gap_seconds"),
    )


def match_flats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match light frames to the latest flats, as of each night, with the same equipment and filter."""
    frames = matchable_frames(Archive(spark, data_dir, work_dir).catalog(), LIGHT, FLAT)
    keys = ["camera", "telescope", "filter_name"]
    nightly_counts = frames.groupBy(*keys, "night").agg(
        count_if(is_type(LIGHT)).alias("n_lights"),
        count_if(is_type(FLAT)).alias("n_flats"),
    )
    # There is one row per night, so the window size is bounded by the date range.
    window = Window.partitionBy(*keys).orderBy("night")
    latest_flats = F.max(when(col("n_flats") > 0, struct("night", "n_flats"))).over(
        window
    )
    return (
        nightly_counts.withColumn("flats", latest_flats)
        .filter(col("n_lights") > 0)
        .select(
            *keys,
            "night",
            "n_lights",
            col("flats.night").alias("flat_night"),
            coalesce("flats.n_flats", lit(0)).alias("n_flats"),
            datediff("night", "flats.night").alias("age_days"),
        )
    )


def calibration_gaps(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    within_days: int = 30,
) -> DataFrame:
    """Report which nights' light frames lack darks or bias frames within `within_days` days."""
    frames = matchable_frames(
        Archive(spark, data_dir, work_dir).catalog(), LIGHT, DARK, BIAS
    )
    has_width = col("x").isNotNull()
    has_exposure = col("exposure").isNotNull()
    nightly_counts = checkpoint_rows(
        frames.groupBy("camera", "x", "exposure", "night").agg(
            count_if(is_type(LIGHT)).alias("n_lights"),
            count_if(is_type(DARK) & has_width & has_exposure).alias("n_darks"),
            count_if(is_type(BIAS) & has_width).alias("n_bias"),
        )
    )

    def rolling_sum(count_col: str, *keys: str) -> Column:
        """Sum over nearby nights. With one row per night, the date range bounds the window size."""
        window = Window.partitionBy(*keys).orderBy(unix_date("night"))
        return F.sum(count_col).over(window.rangeBetween(-within_days, within_days))

    bias_counts = (
        nightly_counts.groupBy("camera", "x", "night")
        .agg(F.sum("n_bias").alias("n_bias"))
        .withColumn("n_bias", rolling_sum("n_bias", "camera", "x"))
    )
    light_counts = (
        nightly_counts.drop("n_bias")
        .withColumn("n_darks", rolling_sum("n_darks", "camera", "x", "exposure"))
        .filter(col("n_lights") > 0)
    )
    return (
        lookup_join(
            light_counts, bias_counts, ["camera", "x", "night"], spread_by=["exposure"]
        )
        .fillna(0, "n_bias")
        .select(
            *nightly_counts.columns, (least("n_darks", "n_bias") > 0).alias("covered")
        )
    )
