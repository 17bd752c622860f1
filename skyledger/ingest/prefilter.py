"""A compact Bloom filter of catalog checksums that remote sites can use to detect new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.ingest.metadata import filter_unflagged_images
from skyledger.operators.membership import BloomFilter
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import content_checksum
from skyledger.sources.scratch import checkpoint_rows
from skyledger.sources.tables import Table


def write_checksum_bloom_filter(catalog: DataFrame, bloom_table: Table) -> None:
    """Write a Bloom filter of catalog checksums, using at most 3.2 bytes per row plus 32 kB."""
    checksums = catalog.select("md5sum").filter(col("md5sum").isNotNull())
    bloom = BloomFilter.build(
        checksums, ["md5sum"], BloomFilter.words_for(checksums.count())
    )
    bloom_table.replace(
        bloom.words.sortWithinPartitions("word"), {"n_words": bloom.n_words}
    )


def screen_with_bloom_filter(files: DataFrame, bloom_table: Table) -> DataFrame:
    """Return each file's `md5sum` and a `maybe_known` flag based only on the stored Bloom filter.

    False means definitely new. True means probably catalogued (about 1% false positive rate).
    """
    checksums = checkpoint_rows(
        content_checksum(files).select(*LOCATION_COLUMNS, "md5sum")
    )
    bloom = BloomFilter(bloom_table.read(), bloom_table.notes["n_words"])
    return bloom.ask(checksums, ["md5sum"], "maybe_known")


def checksum_prefilter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the catalog's Bloom filter to `checksum_summary` and check landing images against it."""
    archive = Archive(spark, data_dir, work_dir)
    bloom_table = archive.table("checksum_summary")
    write_checksum_bloom_filter(archive.catalog(), bloom_table)
    return screen_with_bloom_filter(
        filter_unflagged_images(archive.read("landing_files")), bloom_table
    )
