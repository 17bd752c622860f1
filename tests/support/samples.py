"""Builders for small test archives. All images and rows are synthetic."""

import hashlib
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import SOURCE_TABLES

CAMERAS = [
    dict(camera_id=2, camera_name="Shadowed", x_res=4656, y_res=3000, pixel_size=1.0),
    dict(camera_id=1, camera_name="Mono16", x_res=4656, y_res=3520, pixel_size=3.8),
    dict(camera_id=3, camera_name=None, x_res=3000, y_res=3000, pixel_size=4.0),
    dict(camera_id=4, camera_name="Square", x_res=3000, y_res=None, pixel_size=5.0),
    dict(camera_id=5, camera_name="Mono16", x_res=2000, y_res=1000, pixel_size=9.0),
    dict(camera_id=6, camera_name="Sizeless", x_res=None, y_res=None, pixel_size=None),
]
TELESCOPES = [
    dict(telescope_id=2, telescope_name="Shadowed", focal_length=952.0),
    dict(telescope_id=1, telescope_name="Refractor", focal_length=952.0),
    dict(telescope_id=4, telescope_name="Lens 135/2", focal_length=135.0),
    dict(telescope_id=3, telescope_name="Refractor", focal_length=665.0),
]

DEFAULT_CARDS = {
    "NAXIS1": 4656,
    "NAXIS2": 3520,
    "OBJECT": "M31",
    "IMAGETYP": "LIGHT",
    "FILTER": "Red",
    "DATE-OBS": "2020-12-29T21:00:00",
    "OBJCTRA": "00 42 44",
    "OBJCTDEC": "+41 16 09",
    "FOCALLEN": 952.0,
    "EXPOSURE": 60.0,
}


def card(keyword, value):
    text = (
        "'" + value.replace("'", "''") + "'"
        if isinstance(value, str)
        else f"{value:>20}"
    )
    return f"{keyword:<8}= {text}"


def make_fits_bytes(*cards, pixels=b""):
    """Build a FITS file with `cards` between SIMPLE and END, padding the header to whole blocks."""
    header = "".join(
        text.ljust(80) for text in ["SIMPLE  =                    T", *cards, "END"]
    )
    return header.ljust(-(-len(header) // 2880) * 2880).encode("latin-1") + pixels


def make_image_bytes(pixels, *leading_cards, **overrides):
    """Build a light frame file. `pixels` makes the content unique; a None override omits the card."""
    values = DEFAULT_CARDS | {
        name.replace("_", "-"): value for name, value in overrides.items()
    }
    base_cards = [
        card(keyword, value) for keyword, value in values.items() if value is not None
    ]
    return make_fits_bytes(
        *leading_cards, *base_cards, pixels=b"\xff\x00" + str(pixels).encode()
    )


def make_sidecar_bytes(ra=10.68, dec=41.27, angle=5.0, scale=0.82):
    values = {"RA": ra, "DEC": dec, "ANGLE": angle, "SCALE": scale}
    return make_fits_bytes(
        *(
            card(keyword, value)
            for keyword, value in values.items()
            if value is not None
        )
    )


def md5(data):
    return hashlib.md5(data).hexdigest()


def file(path, data, modified_at="2021-01-01T12:00:00"):
    folder, _, name = path.rpartition("/")
    return dict(
        folder=folder,
        file_name=name,
        modified_at=datetime.fromisoformat(modified_at),
        size_bytes=len(data),
        file_bytes=data,
    )


def make_catalog_row(frame_id, **overrides):
    """Build the catalog row for `make_image_bytes(frame_id)`."""
    defaults = dict(
        id=frame_id,
        file_name=f"{frame_id or 0:06d}_a.fit",
        folder="/library/M31/Mono16/Refractor/R/2020-12",
        object_name="M31",
        date_obs="2020-12-29T21:00:00",
        ra_text="00 42 44",
        dec_text="+41 16 09",
        x=4656,
        y=3520,
        frame_type="LIGHT",
        filter_name="R",
        focal_length=952.0,
        exposure=60.0,
        camera="Mono16",
        telescope="Refractor",
        md5sum=md5(make_image_bytes(frame_id)),
    )
    return defaults | overrides


def make_staged_row(batch_id, frame_id, **overrides):
    return make_catalog_row(frame_id, focal_length="952", batch_id=batch_id) | overrides


def path(row):
    return f"{row['folder']}/{row['file_name']}"


def sidecar_of(row, data, modified_at="2021-01-01T13:00:00"):
    stem = row["file_name"].rsplit(".", 1)[0]
    return file(f"{row['folder']}/{stem}.wcs", data, modified_at)


def append_to_table(data_dir, table_name, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[table_name]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_archive(data_dir, **tables):
    """Write the source tables. Tables default to empty, except for cameras and telescopes.

    A table passed as None is not written.
    """
    tables = {"cameras": CAMERAS, "telescopes": TELESCOPES} | tables
    for name in SOURCE_TABLES:
        if (rows := tables.get(name, [])) is not None:
            append_to_table(data_dir, name, rows)
    return str(data_dir)


def write_tree(root, files):
    for row in files:
        target = Path(f"{root}{path(row)}")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(row["file_bytes"])
    return str(root)


def read_tree(root):
    """Return each file's bytes, keyed by its path under `root`."""
    files = (entry for entry in Path(root).rglob("*") if entry.is_file())
    return {f"/{entry.relative_to(root)}": entry.read_bytes() for entry in files}
