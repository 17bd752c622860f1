"""Export the catalog as CSV files for loading into another database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.functions.paths import MISSING_VALUE_PLACEHOLDER
from skyledger.functions.times import iso_seconds, parse_obs_timestamp, session_month
from skyledger.schemas import CATALOG, LOCATION_COLUMNS
from skyledger.session import shuffle_partitions
from skyledger.sources.archive import Archive
from skyledger.sources.csv_text import LINE_END, csv_reader, csv_writer

EXPORT_SCHEMA = StructType([*CATALOG, StructField("session_month", StringType())])


def write_export(catalog: DataFrame, folder: str) -> None:
    """Write the catalog as CSV partitioned by session month, with second-precision timestamps."""
    obs_ts = parse_obs_timestamp(col("date_obs"))
    month = coalesce(session_month(obs_ts), lit(MISSING_VALUE_PLACEHOLDER))
    export_df = catalog.withColumns(
        {"date_obs": iso_seconds(obs_ts), "session_month": month}
    )
    export_df = export_df.select(*EXPORT_SCHEMA.names)
    # Range-partition by month and id so large months write in parallel and small ones get one file.
    repartitioned = export_df.repartitionByRange(
        shuffle_partitions(export_df.sparkSession), "session_month", "id"
    )
    csv_writer(repartitioned).partitionBy("session_month").csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    return csv_reader(spark).schema(EXPORT_SCHEMA).csv(folder, lineSep=LINE_END)


def export_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite `catalog_export` with CSV files partitioned by session month, and read them back."""
    archive = Archive(spark, data_dir, work_dir)
    export = archive.table("catalog_export")
    folder = export.replace_with(
        lambda new_folder: write_export(archive.catalog(), new_folder)
    )
    metadata_columns = [
        "object_name",
        "dec_text",
        "filter_name",
        "telescope",
        "exposure",
        "md5sum",
    ]
    return read_export(spark, folder).select(
        "id",
        "session_month",
        "date_obs",
        *LOCATION_COLUMNS,
        *metadata_columns,
        "file_not_found"
    )
