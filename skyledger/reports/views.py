"""Spark SQL views over the catalog tables and standard reports."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog.history import file_location_updates
from skyledger.reports.calibration import calibration_summary
from skyledger.reports.rigs import image_scales
from skyledger.reports.targets import target_summary
from skyledger.sources.archive import Archive

_TABLES = ("frame_catalog", "catalog_backup", "staged_frames", "cameras", "telescopes")
_REPORTS = (target_summary, calibration_summary, image_scales, file_location_updates)


def register_views(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> None:
    """Register each catalog table and standard report as a temp view of the same name."""
    archive = Archive(spark, data_dir, work_dir)
    for name in _TABLES:
        archive.offer_view(name, archive.read(name))
    for report in _REPORTS:
        report(spark, data_dir, work_dir)


def query_views(
    spark: SparkSession, data_dir: str, sql: str, work_dir: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement against the catalog tables and standard reports."""
    register_views(spark, data_dir, work_dir)
    return spark.sql(sql)
