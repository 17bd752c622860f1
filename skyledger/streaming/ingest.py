"""Streaming ingestion of landing files into the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.catalog.checksums import load_catalog_checksums
from skyledger.catalog.ids import next_free_id, build_next_id_metadata
from skyledger.catalog.staging import append_catalog
from skyledger.catalog.typed import parse_catalog_types
from skyledger.functions.paths import LIBRARY_ROOT
from skyledger.ingest.landing import number_batch, rejected_files
from skyledger.ingest.metadata import with_frame_metadata
from skyledger.ingest.triage import filter_new_frames, screen_files, with_known_flag
from skyledger.operators.skew import first_per_key
from skyledger.plans.layout import plan_layout
from skyledger.schemas import LOCATION_COLUMNS, TYPED_FRAME_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows
from skyledger.streaming.deliveries import MicroBatch
from skyledger.streaming.reading import process_file_stream

_INGEST_SOURCE = "stream"


def ingest_micro_batch(
    archive: Archive,
    batch: MicroBatch,
    library_root: str = LIBRARY_ROOT,
    include_duplicates: bool = False,
) -> None:
    """Catalog one micro-batch of scanned images. The write to each table is idempotent."""
    if batch.is_in(archive.table("frame_catalog")):
        return
    scanned_df = checkpoint_rows(
        with_known_flag(batch.rows, load_catalog_checksums(archive))
    )
    for name, rejected_df in rejected_files(scanned_df).items():
        batch.add(archive.table(f"stream_{name}"), rejected_df)
    if n_new := filter_new_frames(scanned_df, include_duplicates).count():
        first_id = next_free_id(archive)
        numbered_df = number_batch(archive, scanned_df, first_id, include_duplicates)
        commit_metadata = batch.receipt | build_next_id_metadata(
            archive, first_id + n_new
        )
        append_catalog(
            archive,
            plan_layout(numbered_df, library_root),
            commit_metadata,
            lit(_INGEST_SOURCE),
            first_id,
        )


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_delivery: int | None = None,
    library_root: str = LIBRARY_ROOT,
    include_duplicates: bool = False,
) -> DataFrame:
    """Catalog the files that have arrived in the landing table or folder since the last run.

    The catalog serves as the deduplication state, so checksums are compared against all history.
    Rejected files are appended to `stream_quarantine` and `stream_purge_list`. Returns the first
    row for each checksum that the stream has ingested so far.

    A file that could not be opened is retried in each micro-batch until it succeeds. No files are
    copied; use `watch_landing_folder` to copy them as well.
    """
    archive = Archive(spark, data_dir, work_dir)

    def scan_files(files_df: DataFrame) -> DataFrame:
        return with_frame_metadata(screen_files(files_df))

    def process_batch(batch: MicroBatch) -> None:
        ingest_micro_batch(archive, batch, library_root, include_duplicates)

    process_file_stream(
        archive,
        "ingest",
        "landing_files",
        scan_files,
        process_batch,
        files_per_delivery,
    )
    ingested_df = (
        archive.table("frame_catalog").read().filter(col("added_by") == _INGEST_SOURCE)
    )
    frames_df = (
        parse_catalog_types(ingested_df)
        .select(*TYPED_FRAME_COLUMNS)
        .drop(*LOCATION_COLUMNS)
    )
    return first_per_key(frames_df, ["md5sum"], "id")
