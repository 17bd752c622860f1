"""Frame id allocation and uniqueness checks.

Some ids are allocated long before their rows reach the catalog, either to a batch under review or
to a file waiting to be copied. These are first recorded in `id_reservations` as a range and its
holder. Every job allocates ids above all reservations, and the catalog accepts a reserved id only
if the row's `added_by` matches the holder. Reservations never expire, so ids are not reused after
a rollback.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    explode,
    lit,
    sequence,
    shiftright,
    when,
)

from skyledger.operators.membership import bloom_prefilter
from skyledger.operators.ordering import number_rows
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.tables import CommitMetadata

_MAX_ERROR_EXAMPLES = 5

# Ids are binned by dropping this many low bits, which turns the range join into an equi-join.
_BIN_BITS = 10

# Commit metadata keys for the catalog and for the latest reservation in `id_reservations`.
_NEXT_ID = "next_id"
_NOTED_FOR_VERSION = "next_id_as_of"
_REQUEST, _FIRST_ID = "request", "first_id"


class InvalidIdError(ValueError):
    """Raised when a catalog id would be null, duplicated or reserved by another job."""


def next_id(catalog: DataFrame) -> int:
    """Return the maximum id plus one, or 1 for an empty catalog."""
    return (catalog.agg(F.max("id")).first()[0] or 0) + 1


def next_free_id(archive: Archive) -> int:
    """Return the first id above all catalogued and reserved ids."""
    return max(
        _next_catalog_id(archive),
        archive.table("id_reservations").notes.get(_NEXT_ID, 1),
    )


def build_next_id_metadata(archive: Archive, free_id: int) -> CommitMetadata:
    """Build metadata for the next catalog commit, so that the next ingest can skip the id scan."""
    return {
        _NEXT_ID: free_id,
        _NOTED_FOR_VERSION: archive.table("frame_catalog").version + 1,
    }


def reserve_ids(
    archive: Archive, n_ids: int, request: str, holder_fn: Callable[[int], str]
) -> int:
    """Reserve the next free ids and return the first. `holder_fn` maps that id to a holder name.

    `request` is an idempotency key. A rerun replaces the latest reservation if it has the same key
    and is still unused, so an interrupted job leaves no gap and ids are deterministic.
    """
    table = archive.table("id_reservations")
    first_id = _next_catalog_id(archive)
    metadata = table.notes
    is_retry = metadata.get(_REQUEST) == request and first_id <= metadata[_FIRST_ID]
    first_id = max(first_id, metadata.get(_FIRST_ID if is_retry else _NEXT_ID, 1))
    if n_ids or is_retry:
        values = map(lit, (first_id, first_id + n_ids - 1, holder_fn(first_id)))
        reservation = archive.spark.range(min(n_ids, 1), numPartitions=1).select(
            *values
        )
        rows = (
            table.read()
            .filter(col("first_id") < first_id)
            .union(reservation)
            .hint("rebalance")
        )
        table.replace(
            rows, {_REQUEST: request, _FIRST_ID: first_id, _NEXT_ID: first_id + n_ids}
        )
    return first_id


def reserve_ranges(archive: Archive, ranges: DataFrame) -> None:
    """Reserve externally assigned ids, given as rows of `first_id`, `last_id` and `holder`.

    The ids must be free. Once they are reserved, a rerun can no longer reuse an earlier reservation.
    """
    table = archive.table("id_reservations")
    (max_id,) = ranges.agg(F.max("last_id")).first()
    if max_id is not None:
        metadata = {
            _REQUEST: "",
            _NEXT_ID: max(max_id + 1, table.notes.get(_NEXT_ID, 1)),
        }
        table.append(ranges.select("first_id", "last_id", "holder"), metadata)


def read_reservations(archive: Archive) -> DataFrame | None:
    table = archive.table("id_reservations")
    return table.read() if table.version else None


def assign_ids(files: DataFrame, first_id: int) -> DataFrame:
    """Assign consecutive ids, ordered by folder and file name so the result is deterministic."""
    return number_rows(files, LOCATION_COLUMNS, "id", first_id)


def find_reservation_conflicts(rows: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return the ids in `rows` whose reservation holder differs from their `added_by`."""
    bins = sequence(shiftright("first_id", _BIN_BITS), shiftright("last_id", _BIN_BITS))
    binned = rows.select(
        "id", "added_by", shiftright("id", _BIN_BITS).alias("bin")
    ).distinct()
    return (
        binned.join(reservations.withColumn("bin", explode(bins)), "bin")
        .filter(col("id").between(col("first_id"), col("last_id")))
        .filter(~equal_null("holder", "added_by"))
        .select("id")
    )


def find_id_conflicts(
    rows: DataFrame,
    catalog: DataFrame | None = None,
    reservations: DataFrame | None = None,
    min_id: int | None = None,
) -> DataFrame:
    """Return each invalid id in `rows` with a `reason`.

    An id is invalid if it is null, already catalogued, reserved by another holder or duplicated.
    If the rows' `min_id` is given, the catalog scan skips all lower ids.
    """
    ids = rows.select("id", lit(None).cast("string").alias("rival"))
    if catalog is not None:
        if min_id is None:
            catalog = bloom_prefilter(catalog, rows, ["id"])
        else:
            catalog = catalog.filter(col("id") >= min_id)
        ids = ids.union(catalog.select("id", lit("id_in_catalog")))
    if reservations is not None:
        ids = ids.union(
            find_reservation_conflicts(rows, reservations).select(
                "id", lit("id_reserved")
            )
        )
    conflict, n_new = col("rival"), col("n_new")
    reason = coalesce(
        when(col("id").isNull(), "no_id"), conflict, when(n_new > 1, "id_repeated")
    )
    return (
        ids.groupBy("id")
        .agg(count_if(conflict.isNull()).alias("n_new"), F.min(conflict).alias("rival"))
        .filter((n_new > 0) & reason.isNotNull())
        .select("id", reason.alias("reason"))
    )


def require_unique_ids(
    rows: DataFrame,
    catalog: DataFrame | None = None,
    reservations: DataFrame | None = None,
    min_id: int | None = None,
) -> None:
    examples = find_id_conflicts(rows, catalog, reservations, min_id).take(
        _MAX_ERROR_EXAMPLES
    )
    if examples:
        details = ", ".join(f"{row.id} ({row.reason})" for row in examples)
        raise InvalidIdError(f"ids must be present and unique; for example: {details}")


def _next_catalog_id(archive: Archive) -> int:
    catalog = archive.table("frame_catalog")
    is_metadata_current = catalog.notes.get(_NOTED_FOR_VERSION) == catalog.version
    return (
        catalog.notes[_NEXT_ID] if is_metadata_current else next_id(archive.catalog())
    )
