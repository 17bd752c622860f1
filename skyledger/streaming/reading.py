"""Read file streams with retries, so that storage errors cause no data loss.

A folder scan emits each file only once, so a file that fails to open would otherwise be lost.
Each micro-batch's files are therefore read into a narrow staging table before further processing.
The next batch retries the failures recorded there, and a replayed batch sees exactly the same rows,
regardless of which files can be opened by then.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from skyledger.schemas import FILE_LISTING, LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.file_errors import STORAGE_PROBLEMS, VANISHED
from skyledger.sources.folder_tree import with_root
from skyledger.sources.scratch import checkpoint_rows
from skyledger.sources.tables import Table
from skyledger.streaming.deliveries import MicroBatch, process_micro_batches

_PREVIOUS_PROBLEM_COL = "earlier_problem"


def has_storage_error() -> Column:
    """Return whether a storage error prevented reading a file, leaving its content unknown."""
    return col("problem").isin(*STORAGE_PROBLEMS).eqNullSafe(True)


def process_file_stream(
    archive: Archive,
    stream_name: str,
    table_name: str,
    read_files: Callable[[DataFrame], DataFrame],
    process_batch: Callable[[MicroBatch], None],
    files_per_batch: int | None = None,
) -> None:
    """Apply `read_files` to the files arriving in `table_name` and pass the result to `process_batch`.

    `read_files` returns one row per selected file, with its listing columns and any `problem`. With
    a folder source, `process_batch` sees a file matching `has_storage_error` once when it first
    fails and again when a retry succeeds. Until then it stays in `last_read_by_<stream_name>`,
    unless it is missing in two consecutive batches.
    """
    files_df = archive.stream(table_name, stream_name, files_per_batch)
    root = archive.root_of(table_name)
    if root is None:
        process_micro_batches(archive, stream_name, read_files(files_df), process_batch)
        return
    staging_table = archive.table(f"last_read_by_{stream_name}")
    is_still_missing = (col("problem") == VANISHED) & (
        col(_PREVIOUS_PROBLEM_COL) == VANISHED
    )

    def stage_and_process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(staging_table):
            pending_df = _add_failed_reads(
                checkpoint_rows(batch.rows), staging_table, root
            )
            staging_table.replace(
                read_files(pending_df).filter(~is_still_missing.eqNullSafe(True)),
                batch.receipt,
            )
        updates_df = staging_table.read().filter(
            col(_PREVIOUS_PROBLEM_COL).isNull() | ~has_storage_error()
        )
        process_batch(replace(batch, rows=updates_df.drop(_PREVIOUS_PROBLEM_COL)))

    process_micro_batches(
        archive,
        stream_name,
        files_df.withColumn(_PREVIOUS_PROBLEM_COL, lit(None).cast("string")),
        stage_and_process_batch,
    )


def _add_failed_reads(
    arrivals_df: DataFrame, staging_table: Table, root: str
) -> DataFrame:
    """Add failed reads for retry. A file modified since it failed is already in `arrivals_df`."""
    if not staging_table.version:
        return arrivals_df
    failed_df = staging_table.read().filter(has_storage_error())
    if failed_df.isEmpty():
        return arrivals_df
    retry_df = with_root(
        failed_df.select(
            *FILE_LISTING.names, col("problem").alias(_PREVIOUS_PROBLEM_COL)
        ),
        root,
    )
    return arrivals_df.unionByName(
        checkpoint_rows(retry_df.join(arrivals_df, LOCATION_COLUMNS, "anti"))
    )
