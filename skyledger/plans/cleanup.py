"""Plan file and folder deletions. These jobs only write the plan; they delete nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, min_by

from skyledger.catalog.duplicates import all_duplicates
from skyledger.catalog.places import filter_intact_frames
from skyledger.functions.paths import (
    LANDING_ROOT,
    folder_and_ancestors,
    is_frame_file,
    path_depth,
    join_path,
)
from skyledger.ingest.triage import triage_files, flag_bad_files
from skyledger.operators.skew import with_group_aggregates
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import is_readable
from skyledger.sources.scratch import checkpoint_rows


def landing_cleanup(
    landing: DataFrame, catalog: DataFrame, landing_root: str = LANDING_ROOT
) -> DataFrame:
    """Return the bad files to delete and the folders left empty once new images are ingested.

    Duplicates, unreadable images and other files are retained, along with their ancestor folders.
    """
    is_retained = ~is_readable() | col("known")
    frame_files = triage_files(landing, catalog).select(
        "folder", is_retained.alias("stays")
    )
    other_files = landing.filter(~is_frame_file()).select("folder", lit(True))
    empty_folders = (
        frame_files.union(other_files)
        .distinct()
        .select(explode(folder_and_ancestors(col("folder"))).alias("path"), "stays")
        .filter(col("path").startswith(landing_root.rstrip("/") + "/"))
        .groupBy("path")
        .agg(bool_or("stays").alias("stays"))
        .filter(~col("stays"))
    )
    bad_files = (
        flag_bad_files(landing).filter("is_bad").select(lit("delete_file"), join_path())
    )
    actions = bad_files.union(empty_folders.select(lit("remove_folder"), "path")).toDF(
        "action", "path"
    )
    return actions.withColumn("depth", path_depth(col("path")))


def duplicate_purge(catalog: DataFrame, library: DataFrame) -> DataFrame:
    """Return the verified files that duplicate a verified file with a lower id.

    Only files with a duplicate in the catalog are hashed. Rows that point to the retained file's
    path are excluded, so the plan can never delete the last copy.
    """
    duplicates = checkpoint_rows(
        all_duplicates(catalog).select("id", *LOCATION_COLUMNS, "md5sum")
    )
    verified = checkpoint_rows(filter_intact_frames(duplicates, library))
    with_canonical = with_group_aggregates(
        verified.drop("keep_id"),
        ["md5sum"],
        keep_id=F.min("id"),
        keep_path=min_by(join_path(), "id"),
    )
    redundant = with_canonical.filter(join_path() != col("keep_path"))
    return redundant.select("id", *LOCATION_COLUMNS, "keep_id", "size_bytes")


def plan_landing_cleanup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    landing_root: str = LANDING_ROOT,
) -> DataFrame:
    """Write a `cleanup_plan` of bad files and the folders that the next ingest will leave empty.

    Execute the plan deepest path first.
    """
    archive = Archive(spark, data_dir, work_dir)
    plan = landing_cleanup(
        archive.read("landing_files"), archive.catalog(), landing_root
    )
    return archive.save("cleanup_plan", plan)


def plan_duplicate_purge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a `purge_plan` of duplicates that are safe to delete as a verified copy remains."""
    archive = Archive(spark, data_dir, work_dir)
    plan = duplicate_purge(archive.catalog(), archive.read("library_files"))
    return archive.save("purge_plan", plan)
