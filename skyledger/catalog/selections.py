"""Catalog filters shared by reports and plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions import sky
from skyledger.functions.evaluation import evaluation_barrier
from skyledger.functions.frames import LIGHT, is_calibration_name, is_rejected, is_type
from skyledger.functions.times import night_of, parse_obs_timestamp
from skyledger.sources.archive import Archive


def light_frames(catalog: DataFrame) -> DataFrame:
    """Return frames whose type is exactly LIGHT, regardless of review flags."""
    return catalog.filter(is_type(LIGHT))


def usable_light_frames(catalog: DataFrame) -> DataFrame:
    """Return light frames that are neither purged nor marked bad."""
    return light_frames(catalog).filter(~is_rejected())


def calibration_frames(catalog: DataFrame) -> DataFrame:
    """Return frames with a calibration object name, regardless of type and review flags."""
    return catalog.filter(is_calibration_name(col("object_name")))


def usable_target_frames(catalog: DataFrame) -> DataFrame:
    """Return frames of a named target that are not purged or marked bad, regardless of type."""
    return catalog.filter(~is_calibration_name(col("object_name")) & ~is_rejected())


def with_time(catalog: DataFrame) -> DataFrame:
    """Add `obs_ts` and `night`; both are null if `date_obs` is not a valid timestamp."""
    parsed = catalog.withColumn(
        "obs_ts", evaluation_barrier(parse_obs_timestamp(col("date_obs")))
    )
    return parsed.withColumn("night", night_of(col("obs_ts")))


def timed_frames(catalog: DataFrame) -> DataFrame:
    """Return frames with a valid timestamp, adding `obs_ts` and `night`."""
    return with_time(catalog).filter(col("obs_ts").isNotNull())


def pointed_frames(catalog: DataFrame) -> DataFrame:
    """Return frames with well-formed mount coordinates, adding `ra_deg` and `dec_deg`."""
    return (
        catalog.filter(sky.has_pointing())
        .withColumn("ra_deg", evaluation_barrier(sky.ra_degrees(col("ra_text"))))
        .withColumn("dec_deg", evaluation_barrier(sky.dec_degrees(col("dec_text"))))
    )


def list_light_frames(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the catalog's light frames."""
    return light_frames(Archive(spark, data_dir, work_dir).catalog())


def list_calibration_frames(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the frames included in the calibration summary."""
    return calibration_frames(Archive(spark, data_dir, work_dir).catalog())


def list_usable_target_frames(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the frames included in the target summary."""
    return usable_target_frames(Archive(spark, data_dir, work_dir).catalog())
