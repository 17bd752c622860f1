"""Manifests that list the input files for a stacking program."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from skyledger.catalog.duplicates import deduplicate_by_checksum
from skyledger.catalog.places import filter_intact_frames
from skyledger.catalog.selections import usable_light_frames, with_time
from skyledger.functions.paths import join_path
from skyledger.operators.ordering import rank_in_groups
from skyledger.session import shuffle_partitions
from skyledger.sources.archive import Archive
from skyledger.sources.tables import Table

MANIFEST_KEY = ["object_name", "camera", "telescope", "filter_name"]

# Partition by hash bucket because target names may be empty or too long for a folder name.
_TARGET_BUCKETS = 32
_MANIFEST_SCHEMA = (
    "id bigint, object_name string, camera string, telescope string, filter_name string, "
    "seq bigint, path string, bucket int"
)


def plan_manifests(catalog: DataFrame, library: DataFrame) -> DataFrame:
    """Deduplicate usable, verified light frames and rank them per manifest by time, nulls last."""
    named_frames = usable_light_frames(catalog).dropna(subset="object_name")
    frames = with_time(filter_intact_frames(named_frames, library)).select(
        "id", *MANIFEST_KEY, "md5sum", "obs_ts", join_path().alias("path")
    )
    deduplicated = deduplicate_by_checksum(frames).withColumn(
        "untimed", col("obs_ts").isNull()
    )
    ranked = rank_in_groups(
        deduplicated.drop("md5sum"), MANIFEST_KEY, ["untimed", "obs_ts", "id"]
    )
    return ranked.select("id", *MANIFEST_KEY, col("rank").alias("seq"), "path")


def write_manifests(manifests: DataFrame, table: Table) -> None:
    """Write sorted manifests partitioned by bucket, splitting large targets across files."""
    sort_cols = ["bucket", *MANIFEST_KEY, "seq"]
    sorted_manifests = (
        manifests.withColumn("bucket", _bucket(col("object_name")))
        .repartitionByRange(shuffle_partitions(table.spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    table.replace_with(sorted_manifests.write.partitionBy("bucket").parquet)


def read_manifests(table: Table, object_name: str | None = None) -> DataFrame:
    """Read all manifests, or only one target's using partition pruning on its bucket."""
    df = table.spark.read.schema(_MANIFEST_SCHEMA).parquet(*table.folders)
    if object_name is not None:
        in_bucket = col("bucket") == _bucket(lit(object_name))
        df = df.filter(in_bucket & (col("object_name") == object_name))
    return df.drop("bucket")


def stacking_manifests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an ordered list of stackable frames for each target, equipment setup and filter."""
    archive = Archive(spark, data_dir, work_dir)
    table = archive.table("stacking_manifests")
    write_manifests(
        plan_manifests(archive.catalog(), archive.read("library_files")), table
    )
    return read_manifests(table)


def _bucket(object_name: Column) -> Column:
    return pmod(F.hash(object_name), lit(_TARGET_BUCKETS))
