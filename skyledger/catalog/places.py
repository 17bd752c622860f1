"""Match catalog rows to their files by exact folder and file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skyledger.operators.skew import lookup_join
from skyledger.sources.contents import content_checksum, open_matching_files

# The file name comes first because folders share long prefixes, which makes them slow to sort by.
_FILE_JOIN_KEYS = ["file_name", "folder"]


def join_files(rows: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join catalog rows to their file metadata; many rows may share one location."""
    return lookup_join(rows, files, _FILE_JOIN_KEYS, how)


def find_uncatalogued_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the files that no catalog row references."""
    return files.join(
        catalog.select(*_FILE_JOIN_KEYS).distinct(), _FILE_JOIN_KEYS, "anti"
    )


def with_actual_md5(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add the `actual_md5` and `size_bytes` of each row's file, or nulls if the file is missing.

    Only referenced files are hashed, and hashing runs in the scan stage, so only paths and
    checksums are shuffled. `rows` is evaluated several times.
    """
    hashed = open_matching_files(files, rows, _FILE_JOIN_KEYS, content_checksum)
    actual_md5 = col("md5sum").alias("actual_md5")
    return join_files(
        rows, hashed.select(*_FILE_JOIN_KEYS, actual_md5, "size_bytes"), "left"
    )


def is_intact() -> Column:
    """Return whether a row has a checksum and its file matches it; never null."""
    return coalesce(col("actual_md5") == col("md5sum"), lit(False))


def filter_intact_frames(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose file passes checksum verification, adding `size_bytes`."""
    hashed = with_actual_md5(catalog.filter(col("md5sum").isNotNull()), files)
    return hashed.filter(is_intact()).drop("actual_md5")
