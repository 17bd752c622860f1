"""Read and write access to a job's source and working tables."""

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.paths import (
    LANDING_ROOT,
    LIBRARY_ROOT,
    RESTORE_ROOT,
    SIDECAR_EXTENSION,
)
from skyledger.schemas import SOURCE_TABLES, WORKING_TABLES
from skyledger.sources.folder_stream import read_folder_stream
from skyledger.sources.folder_tree import ANY_NAME, list_files
from skyledger.sources.scratch import new_folder
from skyledger.sources.storage import Storage
from skyledger.sources.tables import Table, IdPartitionedTable

# Fallback directory and file name pattern for each file table.
_FILE_TABLE_ROOTS = {
    "landing_files": (LANDING_ROOT, ANY_NAME),
    "library_files": (LIBRARY_ROOT, ANY_NAME),
    "restore_files": (RESTORE_ROOT, ANY_NAME),
    "solver_sidecars": (LIBRARY_ROOT, ANY_NAME + re.escape(SIDECAR_EXTENSION)),
}


class Archive:
    """Read-only source tables at `<data_dir>/<name>.parquet`, plus a work directory for all writes.

    A missing file table falls back to the `landing`, `library` or `restore` directory in
    `data_dir`. `path_overrides` maps table names to alternative Parquet paths.

    Changes to a source table are written to its working copy in `work_dir`, and later jobs with
    the same `work_dir` read that copy. Without `work_dir`, output goes to a new directory under
    `spark.checkpoint.dir`, which makes any job a dry run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        **path_overrides: str | None,
    ):
        self.spark = spark
        self._elsewhere = path_overrides
        self._data_dir = str(data_dir).rstrip("/")
        self._given_work_dir = work_dir
        self._open_tables: dict[str, Table] = {}

    @cached_property
    def work_dir(self) -> str:
        return str(self._given_work_dir or new_folder(self.spark, "work")).rstrip("/")

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a working table. The handle is cached, so a job sees a consistent version."""
        if name not in self._open_tables:
            base_path = self.source_path(name) if name in SOURCE_TABLES else None
            table_cls = IdPartitionedTable if name == "frame_catalog" else Table
            self._open_tables[name] = table_cls(
                self.spark,
                f"{self.work_dir}/{name}",
                schema or WORKING_TABLES.get(name),
                base_path,
            )
        return self._open_tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table's working copy if a job has modified it, otherwise its source."""
        may_have_changed = self._given_work_dir or name in self._open_tables
        if name not in SOURCE_TABLES or (may_have_changed and self.table(name).version):
            return self.table(name).read()
        return self.source(name)

    def source(self, name: str) -> DataFrame:
        """Read the original source table, ignoring any changes in its working copy."""
        if not self._is_a_tree(name):
            return self.spark.read.schema(SOURCE_TABLES[name]).parquet(
                self.source_path(name)
            )
        return list_files(self.spark, self._data_dir, *_FILE_TABLE_ROOTS[name])

    def catalog(self) -> DataFrame:
        return self.read("frame_catalog")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a working table and return the written rows."""
        return self.table(name).replace(df)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, so small writes do not leave the cluster idle."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.table(name).replace), df
                )
                for name, df in tables.items()
            ]
        return {name: future.result() for name, future in zip(tables, futures)}

    def offer_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register a DataFrame as a temp view and return it."""
        df.createOrReplaceTempView(name)
        return df

    def stream(
        self, name: str, query_name: str, files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a source table as a stream for the query `query_name`.

        Each micro-batch reads up to `files_per_trigger` new Parquet files. For a directory-backed
        table, the stream emits every new or modified file.
        """
        if self._is_a_tree(name):
            folder, name_regex = _FILE_TABLE_ROOTS[name]
            return read_folder_stream(
                self.spark,
                self._data_dir,
                folder,
                self.journal_of(query_name),
                name_regex,
            )
        # Spark can stream a single-file table only if the path is a glob pattern.
        folder, separator, basename = self.source_path(name).rpartition("/")
        glob_pattern = f"{folder}{separator}{{{basename}}}"
        # With the default maxFileAge, Spark would skip files much older than the newest one.
        reader = self.spark.readStream.schema(SOURCE_TABLES[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(glob_pattern)

    def root_of(self, name: str) -> str | None:
        """Return the root path of a directory-backed file table, or None for other tables."""
        return self._data_dir if self._is_a_tree(name) else None

    def journal_of(self, query_name: str) -> str:
        """Return the journal path where a streaming query tracks the files seen in a directory."""
        return f"{self.work_dir}/journals/{query_name}"

    def source_path(self, name: str) -> str:
        return self._elsewhere.get(name) or f"{self._data_dir}/{name}.parquet"

    def _is_a_tree(self, name: str) -> bool:
        table_path = self.source_path(name)
        can_fall_back = name in _FILE_TABLE_ROOTS and not self._elsewhere.get(name)
        return can_fall_back and not Storage(self.spark, table_path).exists(table_path)
