"""Report storage failures during folder ingests and which ones still need manual attention.

An ingest continues after list, open and copy failures, logging each kind to a separate table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, equal_null, lit

from skyledger.functions.paths import join_path
from skyledger.ingest.ledger import ACCEPTED, has_status, latest
from skyledger.operators.membership import bloom_prefilter
from skyledger.schemas import ORIGIN_COLUMNS, LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.file_errors import STORAGE_PROBLEMS
from skyledger.sources.folder_tree import has_arrived
from skyledger.sources.scratch import checkpoint_rows


def summarize_file_incidents(ledger: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Return one row per landing file, failed `step` and `reason`.

    An incident is `resolved` once the file's latest ledger entry has no storage error and no
    pending copy. Both logs are prefiltered to the affected files with a Bloom filter during the scan.
    """
    has_storage_error = col("reason").isin(*STORAGE_PROBLEMS)
    entries = ledger.select(
        join_path(*ORIGIN_COLUMNS).alias("path"), "entry_no", "id", "status", "reason"
    )
    copies = copy_log.withColumnRenamed("src_path", "path")
    open_failures = entries.filter(has_storage_error).select(
        lit("open").alias("step"), "path", "reason"
    )
    failure_reason = coalesce("problem", "outcome")
    copy_failures = copies.filter(~has_arrived()).select(
        lit("copy"), "path", failure_reason
    )
    failures = checkpoint_rows(open_failures.union(copy_failures).distinct())

    latest_entries = latest(bloom_prefilter(entries, failures, ["path"]), "path")
    latest_entries = latest_entries.withColumn(
        "is_unopened", has_storage_error.eqNullSafe(True)
    ).drop("reason")
    successful_copies = bloom_prefilter(
        copies.filter(has_arrived()).select("path", "id"), failures, ["path"]
    )
    # A re-ingested file gets a higher id.
    latest_copies = successful_copies.groupBy("path").agg(F.max("id").alias("filed_id"))
    is_pending = has_status(ACCEPTED) & ~equal_null("id", "filed_id")
    resolved = (~col("is_unopened") & ~is_pending).alias("resolved")
    incidents = failures.join(latest_entries, "path").join(
        latest_copies, "path", "left"
    )
    return incidents.select("step", "path", "reason", "id", resolved)


def storage_incidents(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Report `list`, `open` and `copy` failures from folder ingests, with their resolution status.

    Rows that are not `resolved` are retried on every run. Listing failures cover only the latest
    nightly run, so they drop out of the report once the listing succeeds.
    """
    archive = Archive(spark, data_dir, work_dir)
    incidents = summarize_file_incidents(
        archive.read("landing_ledger"), archive.read("copy_log")
    )
    if not archive.table("unlisted_paths").version:
        return incidents
    listing_failures = archive.read("unlisted_paths").select(
        lit("list"), concat_ws("/", *LOCATION_COLUMNS), "problem", lit(None), lit(False)
    )
    return incidents.union(listing_failures)
