"""Watch a landing folder on the filesystem and ingest its images as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.catalog.staging import from_staging_schema
from skyledger.functions.paths import LANDING_ROOT, LIBRARY_ROOT, frame_file_pattern
from skyledger.ingest.filing import Intake, landing_entries
from skyledger.ingest.ledger import Ledger, is_unfinished
from skyledger.ingest.triage import with_known_flag
from skyledger.schemas import ORIGIN_COLUMNS, LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.folder_stream import read_folder_stream
from skyledger.sources.folder_tree import look_up_files
from skyledger.sources.scratch import checkpoint_rows
from skyledger.streaming.deliveries import MicroBatch, process_micro_batches

_STREAM_NAME = "landing_watch"
_FRAME_METADATA_COLUMNS = [
    "object_name",
    "obs_ts",
    "frame_type",
    "filter_name",
    "camera",
    "telescope",
]


def add_retry_files(arrivals_df: DataFrame, ledger: Ledger, root: str) -> DataFrame:
    """Add the files that need a retry even though the folder scan detects no change in them."""
    if not ledger.may_have_unfinished:
        return arrivals_df
    unfinished_df = (
        ledger.open_entries()
        .filter(is_unfinished())
        .select(*ORIGIN_COLUMNS)
        .toDF(*LOCATION_COLUMNS)
    )
    retry_locations_df = checkpoint_rows(
        unfinished_df.join(arrivals_df, LOCATION_COLUMNS, "anti")
    )
    return arrivals_df.unionByName(
        checkpoint_rows(look_up_files(retry_locations_df, root))
    )


def watch_landing_folder(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    root: str | None = None,
    landing_root: str = LANDING_ROOT,
    library_root: str = LIBRARY_ROOT,
    include_duplicates: bool = False,
    every_seconds: float | None = None,
    settle_seconds: float = 0.0,
) -> DataFrame:
    """Stream a landing folder into the library and the catalog, ingesting each image exactly once.

    Without `every_seconds`, the job processes the files that arrived since its last run and exits;
    with it, the job polls at that interval until stopped. Files modified less than `settle_seconds`
    ago are deferred.

    Each micro-batch runs the nightly ingest on its own files, using the same ledger. The two jobs
    can therefore alternate, replays are idempotent, and a batch can be rolled back by its run
    number. Every batch also retries files that are pending or could not be opened.

    Returns one row per accepted file. `known` indicates whether its checksum is in the source
    catalog, and `library_md5` is null while the file is pending.
    """
    root = root or data_dir

    def process_batch(batch: MicroBatch) -> None:
        # Reopen the archive, as other jobs may have changed the tables since the last batch.
        archive = Archive(spark, data_dir, work_dir)
        images_df = add_retry_files(checkpoint_rows(batch.rows), Ledger(archive), root)
        Intake(archive, root, library_root, include_duplicates).take(images_df)

    archive = Archive(spark, data_dir, work_dir)
    journal = archive.journal_of(_STREAM_NAME)
    arrivals_df = read_folder_stream(
        spark, root, landing_root, journal, frame_file_pattern(), settle_seconds
    )
    process_micro_batches(
        archive, _STREAM_NAME, arrivals_df, process_batch, every_seconds
    )
    accepted_df = landing_entries(archive).filter(
        col("status").isin("filed", "pending")
    )
    return with_known_flag(
        from_staging_schema(accepted_df), archive.source("frame_catalog")
    ).select(
        *ORIGIN_COLUMNS,
        "id",
        *LOCATION_COLUMNS,
        *_FRAME_METADATA_COLUMNS,
        "md5sum",
        "known",
        "library_md5"
    )
