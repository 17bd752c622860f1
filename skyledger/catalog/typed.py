"""Convert the strings and floats left by manual catalog edits to their proper types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.catalog.ids import require_unique_ids
from skyledger.functions.numbers import to_exact_integer
from skyledger.functions.times import parse_obs_timestamp
from skyledger.schemas import ORIGIN_COLUMNS, TYPED_FRAME_COLUMNS
from skyledger.sources.archive import Archive


def parse_catalog_types(catalog: DataFrame) -> DataFrame:
    """Parse the timestamp and flags. Text columns are unchanged, and unreviewed flags stay null."""
    return catalog.withColumn("obs_ts", parse_obs_timestamp(col("date_obs"))).select(
        *TYPED_FRAME_COLUMNS,
        (col("duplicate") == 1).alias("duplicate"),
        to_exact_integer(col("instances")).alias("instances"),
        (col("purged") == "TRUE").alias("purged"),
        (col("bad") == "TRUE").alias("bad"),
        "file_not_found",
        *ORIGIN_COLUMNS,
    )


def load_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the catalog to the `typed_catalog` table, failing on null or duplicate ids."""
    archive = Archive(spark, data_dir, work_dir)
    catalog = archive.catalog()
    require_unique_ids(catalog)
    return archive.save("typed_catalog", parse_catalog_types(catalog))
