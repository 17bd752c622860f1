"""Initialize an archive from CSV files, such as catalog dumps from a single-node database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from skyledger.schemas import FILES, SOURCE_TABLES
from skyledger.sources.archive import Archive
from skyledger.sources.csv_text import csv_reader
from skyledger.sources.storage import Storage

# Maps the column names used by legacy catalog tools to the current names.
LEGACY_COLUMN_NAMES = {
    "file": "file_name",
    "object": "object_name",
    "obs-date": "date_obs",
    "ra": "ra_text",
    "dec": "dec_text",
    "filter": "filter_name",
    "status": "status_code",
}


def from_legacy_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform a table with legacy column names or all-string columns to `schema`.

    Missing columns and values that cannot be cast become null.
    """
    renamed = rows.withColumnsRenamed(LEGACY_COLUMN_NAMES)
    missing = {name: lit(None) for name in schema.names if name not in renamed.columns}
    casts = (
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    )
    return renamed.withColumns(missing).select(*casts)


def create_archive(spark: SparkSession, data_dir: str, csv_dir: str) -> DataFrame:
    """Create an archive's tables from `<csv_dir>/<table>.csv` and return their row counts.

    A table without a CSV file starts empty, so a new archive needs only its equipment lists.
    Existing tables are never overwritten.
    """
    archive = Archive(spark, data_dir)
    storage = Storage(spark, csv_dir)
    if not storage.exists(csv_dir):
        raise FileNotFoundError(csv_dir)
    counts = []
    for name, schema in SOURCE_TABLES.items():
        if schema == FILES:
            continue
        path = f"{csv_dir}/{name}.csv"
        rows = (
            csv_reader(spark).csv(path)
            if storage.exists(path)
            else spark.range(0).select()
        )
        from_legacy_columns(rows, schema).write.parquet(archive.source_path(name))
        counts.append(
            archive.source(name).agg(lit(name).alias("table"), count("*").alias("n"))
        )
    return reduce(DataFrame.union, counts)
