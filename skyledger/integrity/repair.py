"""Repair the catalog by reconciling it with the files in the library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, struct, when

from skyledger.catalog.ids import next_id
from skyledger.catalog.places import (
    join_files,
    with_actual_md5,
    find_uncatalogued_files,
)
from skyledger.catalog.staging import (
    to_staging_schema,
    from_staging_schema,
    write_staging_table,
    update_catalog,
)
from skyledger.functions.paths import is_frame_file
from skyledger.ingest.equipment import with_equipment
from skyledger.ingest.metadata import HEADER_FIELDS, read_hashed_frames
from skyledger.ingest.triage import with_known_flag
from skyledger.operators.skew import lookup_join
from skyledger.schemas import LOCATION_COLUMNS, TYPED_FRAME_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import content_checksum, open_matching_files
from skyledger.sources.scratch import checkpoint_rows

# Matches the id prefix of a library file name; 18 digits always fit in a bigint.
_ID_PREFIX_PATTERN = r"^(\d{6,18})_"


def fill_checksums(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Compute missing checksums and add `hashed` and `changed` flags to every row.

    Rows without a checksum are flagged `file_not_found` if their file is missing. That flag is
    never cleared.
    """
    lacks_checksum = col("md5sum").isNull()
    file_found = col("actual_md5").isNotNull()
    backfilled = with_actual_md5(catalog.filter(lacks_checksum), files).withColumns(
        {
            "md5sum": col("actual_md5"),
            "file_not_found": when(file_found, col("file_not_found")).otherwise(True),
            "hashed": file_found,
            "changed": file_found | ~col("file_not_found").eqNullSafe(True),
        }
    )
    default_flags = dict.fromkeys(["hashed", "changed"], lit(False))
    unchanged_rows = catalog.filter(~lacks_checksum).withColumns(default_flags)
    return unchanged_rows.unionByName(
        checkpoint_rows(backfilled.select(*unchanged_rows.columns))
    )


def find_orphan_paths(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return the paths of images that no catalog row references, without reading file contents."""
    return checkpoint_rows(
        find_uncatalogued_files(
            files.filter(is_frame_file()).select(*LOCATION_COLUMNS), catalog
        )
    )


def find_moved_files(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Match rows with missing files to orphans by checksum; return the match count and first path."""
    orphan_paths = find_orphan_paths(catalog, files)
    first_path = F.min(struct(*LOCATION_COLUMNS))
    candidates = (
        open_matching_files(files, orphan_paths, LOCATION_COLUMNS, content_checksum)
        .join(orphan_paths, LOCATION_COLUMNS)
        .groupBy("md5sum")
        .agg(
            count("*").alias("n_candidates"),
            first_path["folder"].alias("new_folder"),
            first_path["file_name"].alias("new_file"),
        )
    )
    missing_files = join_files(
        catalog.dropna(subset="md5sum"), files.select(*LOCATION_COLUMNS), "anti"
    )
    matches = lookup_join(
        checkpoint_rows(missing_files.select("id", "md5sum")), candidates, ["md5sum"]
    )
    return matches.drop("md5sum").fillna(0, "n_candidates")


def find_uncatalogued_frames(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return metadata for readable images whose path and checksum are both absent from the catalog.

    `id` is the file name's id prefix, or null if it is absent or conflicts with a catalog row or
    another recovered frame.
    """
    orphan_paths = find_orphan_paths(catalog, files)
    opened_files = open_matching_files(
        files, orphan_paths, LOCATION_COLUMNS, read_hashed_frames
    )
    orphans = with_known_flag(
        opened_files.join(orphan_paths, LOCATION_COLUMNS), catalog
    )
    candidate_id = regexp_extract("file_name", _ID_PREFIX_PATTERN, 1).try_cast("long")
    frames = checkpoint_rows(
        orphans.filter(~col("known")).withColumn("claim", candidate_id)
    )
    unique_ids = (
        frames.select("claim")
        .union(catalog.select("id"))
        .groupBy("claim")
        .count()
        .filter(col("count") == 1)
        .select("claim", col("claim").alias("id"))
    )
    return lookup_join(frames, unique_ids, ["claim"], spread_by=LOCATION_COLUMNS).drop(
        "claim"
    )


def backfill_checksums(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill null catalog checksums, flagging any of those rows whose file is missing.

    Only the id ranges that contain a changed row are rewritten.
    """
    archive = Archive(spark, data_dir, work_dir)
    backfilled = fill_checksums(archive.catalog(), archive.read("library_files"))
    update_catalog(
        archive, backfilled.filter("changed").select("id", "md5sum", "file_not_found")
    )
    return backfilled.select("id", "md5sum", "file_not_found", "hashed")


def relink_moved_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update catalog paths for manually moved or renamed files, matching them by checksum.

    Returns the match result for every row whose file was missing, also saved to `relinked_files`.
    """
    archive = Archive(spark, data_dir, work_dir)
    matches = find_moved_files(archive.catalog(), archive.read("library_files"))
    matches = archive.save("relinked_files", matches)
    new_paths = matches.filter(col("n_candidates") > 0).select(
        "id", "new_folder", "new_file"
    )
    update_catalog(archive, new_paths.toDF("id", *LOCATION_COLUMNS))
    return matches


def recover_orphan_frames(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    staging_table: str = "recovered_batch",
) -> DataFrame:
    """Stage new rows for library images that are missing from the catalog, e.g. after a crash.

    Rows without a `recovered_id` need a manually assigned id before the batch can be appended.
    """
    archive = Archive(spark, data_dir, work_dir)
    catalog = archive.catalog()
    frames = find_uncatalogued_frames(catalog, archive.read("library_files"))
    recovered_rows = with_equipment(frames, archive).select(*TYPED_FRAME_COLUMNS)
    staged = write_staging_table(
        archive, staging_table, to_staging_schema(recovered_rows, next_id(catalog))
    )
    header_columns = [name for name in HEADER_FIELDS if name in TYPED_FRAME_COLUMNS]
    return from_staging_schema(staged).select(
        *LOCATION_COLUMNS, col("id").alias("recovered_id"), *header_columns, "md5sum"
    )
