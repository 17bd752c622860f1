"""Stage batches for review, then append or merge them into the catalog."""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)

from skyledger.catalog.checksums import ChecksumIndex
from skyledger.catalog.ids import (
    find_id_conflicts,
    find_reservation_conflicts,
    require_unique_ids,
    read_reservations,
)
from skyledger.functions.numbers import parse_number
from skyledger.functions.times import format_iso_timestamp, parse_obs_timestamp
from skyledger.operators.membership import bloom_prefilter
from skyledger.operators.skew import lookup_join
from skyledger.schemas import FRAME_COLUMNS, ORIGIN_COLUMNS, LOCATION_COLUMNS, STAGING
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows
from skyledger.sources.tables import CommitMetadata, conform_to_schema

# Columns that distribute staged rows in skewed joins; neither id nor batch alone is distinct enough.
STAGED_ROW_KEYS = ["batch_id", "id", *LOCATION_COLUMNS]

_BATCH = "batch"


def to_staging_schema(frames: DataFrame, batch_id: int) -> DataFrame:
    """Convert typed frames to the editable staging schema.

    `from_staging_schema` reverses the conversion losslessly.
    """
    staging_columns = {
        "date_obs": format_iso_timestamp(col("obs_ts")),
        "focal_length": col("focal_length").cast("string"),
        "batch_id": lit(batch_id).cast("long"),
    }
    return frames.withColumns(staging_columns).drop("obs_ts")


def from_staging_schema(staged: DataFrame) -> DataFrame:
    """Add `obs_ts` to staged rows and parse the focal length as a number."""
    return staged.withColumns(
        {
            "obs_ts": parse_obs_timestamp(col("date_obs")),
            "focal_length": parse_number(col("focal_length")),
        }
    )


def write_staging_table(archive: Archive, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a staging table and return a DataFrame that reads the saved rows."""
    return archive.save(name, conform_to_schema(rows, STAGING))


def batch_holder_name(batch_id: int) -> str:
    """Return the name used as a batch's reservation holder and as its rows' `added_by`."""
    return f"{_BATCH} {batch_id}"


def batch_holder_column() -> Column:
    """Return the `batch_holder_name` of each row's batch as a column expression."""
    return concat_ws(" ", lit(_BATCH), "batch_id")


def append_catalog(
    archive: Archive,
    staged: DataFrame,
    metadata: CommitMetadata | None = None,
    added_by: Column | None = None,
    min_id: int | None = None,
) -> None:
    """Atomically append staged rows to the catalog, or raise `InvalidIdError` and append none.

    `added_by` is stored with each row and defaults to its batch. Passing the rows' `min_id` avoids
    scanning lower catalog ids.
    """
    tagged = staged.withColumn(
        "added_by", batch_holder_column() if added_by is None else added_by
    )
    require_unique_ids(tagged, archive.catalog(), read_reservations(archive), min_id)
    _validate_and_append(archive, tagged, metadata)


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite values from `changes` (one row per `id`), and mark updated rows in `action`."""
    columns = [name for name in changes.columns if name != "id"]
    updates = changes.select("id", struct(*columns).alias("new"))
    new = col("new")
    values = {
        name: when(new.isNull(), col(name)).otherwise(new[name]) for name in columns
    }
    action = when(new.isNull(), "kept").otherwise("updated")
    return (
        catalog.join(updates, "id", "left")
        .withColumns(values | {"action": action})
        .drop("new")
    )


def update_catalog(archive: Archive, changes: DataFrame) -> None:
    """Commit the result of `apply_changes`, rewriting only the affected id ranges."""
    with (
        nullcontext() if "md5sum" in changes.columns else ChecksumIndex(archive).kept()
    ):
        archive.table("frame_catalog").rewrite(
            changes, lambda rows: apply_changes(rows, changes)
        )


def with_id_conflicts(
    staged: DataFrame, catalog: DataFrame, reservations: DataFrame | None = None
) -> DataFrame:
    """Add the `already_in` and `reason` columns to staged rows.

    `already_in` flags rows previously appended from the same batch. For all other rows, `reason`
    describes the id conflict, if any.
    """
    rows = staged.withColumn("already_in", lit(False))
    if "added_by" in catalog.columns:
        existing = catalog.select(
            "id", "added_by", lit(True).alias("already_in")
        ).dropna()
        tagged = staged.withColumn("added_by", batch_holder_column())
        rows = lookup_join(
            tagged, existing, ["id", "added_by"], spread_by=STAGED_ROW_KEYS
        )
        rows = checkpoint_rows(rows.drop("added_by").fillna(False, "already_in"))
    pending = rows.filter(~col("already_in")).withColumn(
        "added_by", batch_holder_column()
    )
    conflicts = find_id_conflicts(pending, catalog, reservations)
    checked = lookup_join(rows, conflicts, ["id"], spread_by=STAGED_ROW_KEYS)
    return checkpoint_rows(
        checked.withColumn("reason", when(~col("already_in"), col("reason")))
    )


def get_latest_edits(staged: DataFrame) -> DataFrame:
    """Return one row per id from its latest batch, with `in_conflict` set if its rows there differ.

    The rows are identical if and only if their min equals their max, so one aggregation is enough.
    """
    values = struct(*(name for name in STAGING.names if name not in ("id", "batch_id")))
    max_row = F.max(struct("batch_id", values.alias("values")))
    min_row = F.min(struct(bitwise_not("batch_id"), values.alias("values")))
    return (
        staged.groupBy("id")
        .agg(
            max_row.alias("latest"),
            (max_row["values"] != min_row["values"]).alias("in_conflict"),
        )
        .select("id", "latest.values.*", "latest.batch_id", "in_conflict")
    )


def merge_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert one staged row per id, and record the `action` taken for every row.

    An edit overwrites the frame's attributes, even with nulls. Review flags and the origin columns
    of existing frames are preserved.
    """
    rows = from_staging_schema(edits).select(*FRAME_COLUMNS, *ORIGIN_COLUMNS)
    inserts = rows.join(
        bloom_prefilter(catalog.select("id"), edits, ["id"]), "id", "anti"
    )
    return apply_changes(catalog, rows.drop(*ORIGIN_COLUMNS)).unionByName(
        inserts.withColumn("action", lit("inserted")), allowMissingColumns=True
    )


def upsert_catalog(archive: Archive, edits: DataFrame) -> DataFrame:
    """Atomically commit the result of `merge_edits`, and return each edit's `id` and `action`.

    A relayout stages every frame but moves only a few, so a no-op edit is reported as `updated`
    without triggering a rewrite of its id range.
    """
    values = struct(*FRAME_COLUMNS)
    old = bloom_prefilter(archive.catalog(), edits, ["id"]).select(
        "id", values.alias("old")
    )
    joined = (
        from_staging_schema(edits)
        .select("id", values.alias("new"))
        .join(old, "id", "left")
    )
    diff_columns = {
        "action": when(isnull("old"), "inserted").otherwise("updated"),
        "alters_row": ~equal_null("old", "new"),
        "alters_checksum": ~equal_null("old.md5sum", "new.md5sum"),
    }
    diff = checkpoint_rows(joined.withColumns(diff_columns).drop("old", "new"))
    changed_ids = diff.filter("alters_row")
    index = ChecksumIndex(archive)
    changes = edits.join(changed_ids, "id", "semi")
    preserve_index = index.exists and diff.filter("alters_checksum").isEmpty()
    with index.kept() if preserve_index else nullcontext():
        archive.table("frame_catalog").rewrite(
            changed_ids, lambda rows: merge_edits(rows, changes)
        )
    return diff.select("id", "action")


def append_staged_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    staging_table: str = "staged_frames",
) -> DataFrame:
    """Append each staged batch to the catalog, unless one of its ids is in use or duplicated.

    An id reserved for a pending file or another batch counts as in use. All accepted batches are
    committed atomically. Rows of rejected batches are written to `refused_rows` with a reason.
    Returns one row per batch. A rerun skips batches already appended and returns the same report.
    """
    archive = Archive(spark, data_dir, work_dir)
    rows = with_id_conflicts(
        archive.read(staging_table), archive.catalog(), read_reservations(archive)
    )
    batches = checkpoint_rows(
        rows.groupBy("batch_id", batch_holder_column().alias("added_by")).agg(
            count("*").alias("n_rows"),
            count("reason").alias("n_clashes"),
            (count("reason") == 0).alias("appended"),
            count_if("already_in").alias("n_appended"),
        )
    )
    statuses = batches.select("added_by", "n_rows", "appended")
    pending = rows.filter(~col("already_in")).withColumn(
        "added_by", batch_holder_column()
    )
    checked = lookup_join(
        pending, statuses, ["added_by"], "inner", STAGED_ROW_KEYS, counted_by="n_rows"
    )
    rejected = checked.filter(~col("appended")).fillna("clash_in_batch", "reason")
    archive.save("refused_rows", rejected.drop(*statuses.columns, "already_in"))
    if not batches.filter(
        col("appended") & (col("n_appended") < col("n_rows"))
    ).isEmpty():
        counts = (
            _validate_and_append(archive, checked.filter("appended"))
            .groupBy("added_by")
            .count()
        )
        n_appended = col("n_appended") + coalesce("count", lit(0))
        batches = batches.join(counts, "added_by", "left").withColumn(
            "n_appended", n_appended
        )
    return batches.select("batch_id", "n_rows", "n_clashes", "appended", "n_appended")


def merge_staged_edits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    staging_table: str = "staged_frames",
) -> DataFrame:
    """Upsert staged rows into the catalog to apply manual edits and new file locations.

    The latest batch for each id takes precedence. If it has conflicting rows for that id, the id is
    skipped and those rows are written to `merge_conflicts`, as are rows with a null id and new rows
    whose id is reserved by another holder. Only id ranges with changed rows are rewritten, so a
    rerun leaves the catalog unchanged. Returns the catalog with the `action` taken for each row.
    """
    archive = Archive(spark, data_dir, work_dir)
    staged = archive.read(staging_table)
    edits = checkpoint_rows(get_latest_edits(staged.dropna(subset="id")))
    if (reservations := read_reservations(archive)) is not None:
        edits = checkpoint_rows(
            _flag_reservation_conflicts(edits, archive.catalog(), reservations)
        )
    join_keys = ["id", "batch_id"]
    conflict_keys = edits.filter("in_conflict").select(*join_keys)
    conflicts = lookup_join(staged, conflict_keys, join_keys, "semi", staged.columns)
    archive.save("merge_conflicts", conflicts.unionByName(staged.filter(isnull("id"))))
    actions = upsert_catalog(archive, edits.filter(~col("in_conflict")))
    merged = archive.catalog().join(actions, "id", "left").fillna("kept", "action")
    columns = [
        "object_name",
        "filter_name",
        "focal_length",
        "exposure",
        "md5sum",
        "purged",
        "bad",
    ]
    return merged.select("id", "file_name", "folder", *columns, "action")


def _flag_reservation_conflicts(
    edits: DataFrame, catalog: DataFrame, reservations: DataFrame
) -> DataFrame:
    conflicts = find_reservation_conflicts(
        edits.withColumn("added_by", batch_holder_column()), reservations
    )
    new_ids = conflicts.join(
        bloom_prefilter(catalog.select("id"), edits, ["id"]), "id", "anti"
    )
    flagged = edits.join(new_ids.withColumn("is_held", lit(True)), "id", "left")
    return flagged.withColumn("in_conflict", coalesce("is_held", "in_conflict")).drop(
        "is_held"
    )


def _validate_and_append(
    archive: Archive, staged: DataFrame, metadata: CommitMetadata | None = None
) -> DataFrame:
    rows = from_staging_schema(staged).select(
        *FRAME_COLUMNS, *ORIGIN_COLUMNS, "added_by"
    )
    return archive.table("frame_catalog").append(rows, metadata)
