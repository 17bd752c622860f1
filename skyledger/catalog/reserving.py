"""Id reservations for batches staged externally, either manually or by a legacy system.

The ids in these batches were not allocated by a skyledger job. Unless they are reserved, the next
ingest assigns the same ids to its own files, and the batch can never be appended.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.catalog.ids import (
    find_reservation_conflicts,
    read_reservations,
    reserve_ranges,
)
from skyledger.catalog.staging import batch_holder_column
from skyledger.operators.membership import bloom_prefilter
from skyledger.operators.ordering import consecutive_runs
from skyledger.operators.skew import lookup_join
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows


def find_unreserved_ranges(
    staged: DataFrame, catalog: DataFrame, reservations: DataFrame | None = None
) -> DataFrame:
    """Return the staged ids that are neither catalogued nor reserved, as ranges per `batch_id`.

    An id that appears in several batches is assigned to the latest, matching merge precedence.
    """
    by_id = staged.dropna(subset=["id", "batch_id"]).groupBy("id")
    ids = checkpoint_rows(by_id.agg(F.max("batch_id").alias("batch_id")))
    used_ids = bloom_prefilter(catalog.select("id"), ids, ["id"])
    if reservations is not None:
        without_holder = ids.withColumn("added_by", lit(None).cast("string"))
        used_ids = used_ids.union(
            find_reservation_conflicts(without_holder, reservations)
        )
    return consecutive_runs(
        checkpoint_rows(ids.join(used_ids, "id", "anti")), ["batch_id"], "id"
    )


def reserve_staged_ids(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    staging_table: str = "staged_frames",
) -> DataFrame:
    """Reserve the ids of pending staged batches, so that no ingest allocates them.

    Ids that are already catalogued or reserved are skipped, so the job is idempotent. Returns all
    id ranges now reserved for batches in the staging table.
    """
    archive = Archive(spark, data_dir, work_dir)
    staged = archive.read(staging_table)
    ranges = find_unreserved_ranges(
        staged, archive.catalog(), read_reservations(archive)
    )
    reserve_ranges(archive, ranges.withColumn("holder", batch_holder_column()))
    holders = staged.select(
        "batch_id", batch_holder_column().alias("holder")
    ).distinct()
    reservations = lookup_join(
        archive.read("id_reservations"), holders, ["holder"], "inner", ["first_id"]
    )
    n_ids = col("last_id") - col("first_id") + 1
    return reservations.select("batch_id", "first_id", "last_id", n_ids.alias("n_ids"))
