"""Explicit schemas for the archive's tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Frame columns shared by the catalog, its backup and all staging tables.
_FRAME_FIELDS = {
    "id": _LONG,
    "file_name": _TEXT,
    "folder": _TEXT,
    "object_name": _TEXT,
    "date_obs": _TEXT,
    "ra_text": _TEXT,
    "dec_text": _TEXT,
    "x": _LONG,
    "y": _LONG,
    "frame_type": _TEXT,
    "filter_name": _TEXT,
    "focal_length": _DOUBLE,
    "exposure": _DOUBLE,
    "camera": _TEXT,
    "telescope": _TEXT,
    "md5sum": _TEXT,
}

FRAME_COLUMNS = list(_FRAME_FIELDS)
TYPED_FRAME_COLUMNS = [
    "obs_ts" if name == "date_obs" else name for name in _FRAME_FIELDS
]
LOCATION_COLUMNS = ["folder", "file_name"]
ORIGIN_COLUMNS = ["orig_folder", "orig_file"]

FILE_LISTING = _schema(
    folder=_TEXT, file_name=_TEXT, modified_at=_TIMESTAMP, size_bytes=_LONG
)
FILES = StructType([*FILE_LISTING, StructField("file_bytes", BinaryType())])

CATALOG = _schema(
    **_FRAME_FIELDS,
    duplicate=_DOUBLE,
    instances=_DOUBLE,
    purged=_TEXT,
    bad=_TEXT,
    file_not_found=_FLAG,
    orig_folder=_TEXT,
    orig_file=_TEXT,
)

# The working copy also stores deduplication markers and the batch or stream that inserted each row.
WORKING_CATALOG = StructType(
    [*CATALOG, *_schema(keep_id=_LONG, delete_me=_FLAG, added_by=_TEXT)]
)

# Staged rows are edited by hand, so their focal length is free text.
STAGING = _schema(
    **(_FRAME_FIELDS | {"focal_length": _TEXT}),
    orig_folder=_TEXT,
    orig_file=_TEXT,
    batch_id=_LONG,
)

COPY_LOG = _schema(
    id=_LONG,
    src_path=_TEXT,
    dst_path=_TEXT,
    outcome=_TEXT,
    dst_md5=_TEXT,
    problem=_TEXT,
)

# One entry per ingestion of a landing file. Only accepted files have an id and a library location.
_ARRIVAL_SCHEMA = _schema(
    size_bytes=_LONG,
    modified_at=_TIMESTAMP,
    run_no=IntegerType(),
    status=_TEXT,
    reason=_TEXT,
    entry_no=IntegerType(),
)
LEDGER = StructType([*STAGING, *_ARRIVAL_SCHEMA])

SOURCE_TABLES = {
    "landing_files": FILES,
    "library_files": FILES,
    "restore_files": FILES,
    "solver_sidecars": FILES,
    "frame_catalog": CATALOG,
    "catalog_backup": _schema(
        **_FRAME_FIELDS, duplicate=_LONG, instances=_LONG, purged=_FLAG
    ),
    "staged_frames": STAGING,
    "process_log": _schema(
        id=_LONG,
        session_name=_TEXT,
        object_name=_TEXT,
        image_type=_TEXT,
        create_date=_LONG,
        status_code=_LONG,
        publish_path=_TEXT,
    ),
    "process_log_files": _schema(
        id=_LONG, session_id=_LONG, image_id=_LONG, notes=_TEXT
    ),
    "cameras": _schema(
        camera_id=_LONG, camera_name=_TEXT, x_res=_LONG, y_res=_LONG, pixel_size=_DOUBLE
    ),
    "telescopes": _schema(
        telescope_id=_LONG, telescope_name=_TEXT, focal_length=_DOUBLE
    ),
}

# Tables in the work directory that jobs append to.
WORKING_TABLES = SOURCE_TABLES | {
    "frame_catalog": WORKING_CATALOG,
    "copy_log": COPY_LOG,
    "landing_ledger": LEDGER,
    "open_entries": LEDGER,
    "id_reservations": _schema(first_id=_LONG, last_id=_LONG, holder=_TEXT),
    "integrity_alerts": _schema(
        id=_LONG, modified_at=_TIMESTAMP, actual_md5=_TEXT, damage=_TEXT
    ),
    "filed_lights": _schema(
        folder=_TEXT, file_name=_TEXT, sidecar=_TEXT, filed_at=_TIMESTAMP
    ),
    "written_sidecars": _schema(folder=_TEXT, sidecar=_TEXT, sidecar_at=_TIMESTAMP),
    "timely_sidecars": _schema(
        folder=_TEXT, file_name=_TEXT, filed_at=_TIMESTAMP, sidecar_at=_TIMESTAMP
    ),
}
