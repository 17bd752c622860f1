"""Look up which file checksums already exist in the catalog."""

import hashlib
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators.membership import bloom_prefilter
from skyledger.session import shuffle_partitions
from skyledger.sources.archive import Archive
from skyledger.sources.storage import Storage

_CHECKSUMS_PER_BUCKET = 1 << 20
_MAX_UNINDEXED_APPENDS = 64

_CATALOG_VERSION = "catalog_version"
_INDEX_VERSION = "index_version"
_N_BUCKETS = "n_buckets"


class ChecksumIndex:
    """The catalog's distinct checksums, stored as a table bucketed and sorted by `md5sum`.

    Joins shuffle only the incoming files, regardless of their number, and small lookups use bucket
    pruning. Rows appended to the catalog since the last build are also searched. The index is
    rebuilt on next use after too many appends, or after any other catalog change made outside the
    `kept` context manager.
    """

    def __init__(self, archive: Archive):
        self._spark = archive.spark
        self._catalog = archive.table("frame_catalog")
        self._table = archive.table("checksum_index")
        self._carried = archive.table("unindexed_checksums")

    @property
    def exists(self) -> bool:
        return self._table.version > 0

    def build(self) -> None:
        checksums = self._catalog.read().select("md5sum").dropna()
        min_buckets = math.ceil(checksums.count() / _CHECKSUMS_PER_BUCKET)
        n_buckets = max(min_buckets, shuffle_partitions(self._spark))

        def write_buckets(folder: str) -> None:
            # Bucketing and shuffles use the same hash, so each task writes one bucket as one file.
            writer = checksums.repartition(n_buckets, "md5sum").distinct().write
            writer = writer.bucketBy(n_buckets, "md5sum").sortBy("md5sum")
            writer.saveAsTable(
                _index_table_name(folder), "parquet", path=self._uri_of(folder)
            )

        metadata = {_CATALOG_VERSION: self._catalog.version, _N_BUCKETS: n_buckets}
        self._table.replace_with(write_buckets, metadata)

    def read(self) -> DataFrame:
        """Read the index, registering it in a new session because bucketing needs a named table."""
        (folder,) = self._table.folders
        name = _index_table_name(folder)
        if not self._spark.catalog.tableExists(name):
            escaped_uri = self._uri_of(folder).replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} (md5sum string) USING parquet"
                f" CLUSTERED BY (md5sum) SORTED BY (md5sum)"
                f" INTO {self._table.notes[_N_BUCKETS]} BUCKETS LOCATION '{escaped_uri}'"
            )
        return self._spark.table(name)

    def known_among(self, files: DataFrame) -> DataFrame:
        """Return the distinct `md5sum` values in `files` that exist in the catalog."""
        unindexed = self._unindexed()
        indexed = self.read()
        lookup_keys = files.select("md5sum").dropna().distinct()
        collected_keys = [
            md5sum for (md5sum,) in lookup_keys.take(self._table.notes[_N_BUCKETS])
        ]
        if len(collected_keys) < self._table.notes[_N_BUCKETS]:
            matches = indexed.filter(col("md5sum").isin(collected_keys))
        else:
            matches = indexed.join(lookup_keys, "md5sum", "semi")
        return matches.union(
            unindexed.distinct().join(lookup_keys, "md5sum")
        ).distinct()

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Wrap a catalog update that leaves checksums unchanged, to avoid an index rebuild.

        The update may merge appended rows with older ones, so unindexed checksums are saved
        separately. If the job stops before they are saved, the index is rebuilt.
        """
        unindexed = self._added_since_build()
        version = self._catalog.version
        yield
        if unindexed is not None and self._catalog.version > version:
            metadata = {
                _INDEX_VERSION: self._table.version,
                _CATALOG_VERSION: self._catalog.version,
            }
            self._carried.replace(unindexed, metadata)

    def _uri_of(self, folder: str) -> str:
        """Return an absolute URI, since Spark resolves relative table paths against its warehouse."""
        return Storage(self._spark, folder).absolute(folder)

    def _unindexed(self) -> DataFrame:
        if (checksums := self._added_since_build()) is not None:
            return checksums
        self.build()
        return self._added_since_build()

    def _added_since_build(self) -> DataFrame | None:
        """Return checksums that may be missing from the index, or None if a build is required."""
        version = self._table.notes.get(_CATALOG_VERSION, 0)
        if not self.exists or self._catalog.version - version > _MAX_UNINDEXED_APPENDS:
            return None
        has_carryover = self._carried.notes.get(_INDEX_VERSION) == self._table.version
        if has_carryover:
            version = self._carried.notes[_CATALOG_VERSION]
        if (new_rows := self._catalog.appended_since(version)) is None:
            return None
        appended = new_rows.select("md5sum")
        return appended.union(self._carried.read()) if has_carryover else appended


Checksums = DataFrame | ChecksumIndex


def load_catalog_checksums(archive: Archive) -> Checksums:
    """Return the archive's index if `index_checksums` has built one, otherwise its catalog."""
    index = ChecksumIndex(archive)
    return index if index.exists else archive.catalog()


def get_candidate_checksums(files: DataFrame, catalog: Checksums) -> DataFrame:
    """Return distinct catalog checksums that form a superset of those shared with `files`.

    An unindexed catalog is usually much larger than `files`, so a Bloom filter is applied during
    the scan. This limits the shuffle to roughly as many checksums as there are files.
    """
    if isinstance(catalog, ChecksumIndex):
        return catalog.known_among(files)
    return bloom_prefilter(catalog.select("md5sum"), files, ["md5sum"]).distinct()


def index_checksums(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Index the catalog's checksums, and return them.

    Subsequent ingests in this work directory use the index and keep it up to date.
    """
    index = ChecksumIndex(Archive(spark, data_dir, work_dir))
    index.build()
    return index.read()


def _index_table_name(folder: str) -> str:
    return f"skyledger_checksums_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
