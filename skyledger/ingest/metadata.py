"""Extract frame metadata from image headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit

from skyledger.functions.cards import header_cards
from skyledger.functions.frames import normalize_filter
from skyledger.functions.numbers import parse_number, parse_whole_number
from skyledger.functions.paths import is_frame_file, is_marked_bad
from skyledger.functions.times import parse_obs_timestamp
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import (
    card,
    content_checksum,
    is_readable,
    open_files,
    open_headers,
    unreadable_files,
    with_header_values,
)
from skyledger.sources.scratch import checkpoint_rows


def _identity(text: Column) -> Column:
    return text


def _parse_binning(per_axis: Column, overall: Column) -> Column:
    return coalesce(parse_whole_number(per_axis), parse_whole_number(overall), lit(1))


# Maps each metadata column to its parser and source header keywords.
HEADER_FIELDS = {
    "object_name": (_identity, "OBJECT"),
    "obs_ts": (parse_obs_timestamp, "DATE-OBS"),
    "ra_text": (_identity, "OBJCTRA"),
    "dec_text": (_identity, "OBJCTDEC"),
    "x": (parse_whole_number, "NAXIS1"),
    "y": (parse_whole_number, "NAXIS2"),
    "frame_type": (_identity, "IMAGETYP"),
    "filter_name": (normalize_filter, "FILTER"),
    "focal_length": (parse_number, "FOCALLEN"),
    "exposure": (parse_number, "EXPOSURE"),
    "binning": (_parse_binning, "XBINNING", "BINNING"),
}


def with_frame_metadata(opened_files: DataFrame, *columns: str) -> DataFrame:
    """Replace `header` with the given `HEADER_FIELDS` columns (all of them by default)."""
    fields = {name: HEADER_FIELDS[name] for name in columns or HEADER_FIELDS}
    source_keywords = [
        keyword for _, *keywords in fields.values() for keyword in keywords
    ]
    parsed_columns = {
        name: parser(*map(card, keywords))
        for name, (parser, *keywords) in fields.items()
    }
    return (
        with_header_values(opened_files, source_keywords)
        .withColumns(parsed_columns)
        .drop("cards")
    )


def filter_unflagged_images(files: DataFrame) -> DataFrame:
    """Return the image files that are not marked bad."""
    return files.filter(is_frame_file() & ~is_marked_bad())


def read_frames(files: DataFrame, *columns: str) -> DataFrame:
    """Return the readable files with the given metadata columns, reading only their headers."""
    return with_frame_metadata(
        open_headers(files).filter(is_readable()).drop("problem"), *columns
    )


def read_hashed_frames(files: DataFrame, *columns: str) -> DataFrame:
    """Like `read_frames`, but also compute checksums, which requires reading each file in full."""
    return with_frame_metadata(
        open_files(files).filter(is_readable()).drop("problem"), *columns
    )


def list_cards(files: DataFrame) -> DataFrame:
    """Return one row per header card of each readable file, merging CONTINUE into the prior card."""
    cards = inline(header_cards(col("header")))
    card_rows = (
        open_headers(files).filter(is_readable()).select(*LOCATION_COLUMNS, cards)
    )
    return card_rows.filter(col("keyword") != "CONTINUE")


def read_header_cards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the header keywords and values of every landing image, with their positions."""
    landing = Archive(spark, data_dir, work_dir).read("landing_files")
    return list_cards(filter_unflagged_images(landing)).drop("is_first")


def extract_frame_metadata(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse each landing image's header into a typed row; log unreadable files to `quarantine`."""
    archive = Archive(spark, data_dir, work_dir)
    images = filter_unflagged_images(archive.read("landing_files"))
    parsed_files = checkpoint_rows(with_frame_metadata(open_files(images)))
    archive.save("quarantine", unreadable_files(parsed_files))
    return parsed_files.filter(is_readable()).select(
        *LOCATION_COLUMNS, *HEADER_FIELDS, "md5sum"
    )


def checksum_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = "landing_files",
) -> DataFrame:
    """Compute the MD5 of every file in a tree, to compare with the sending site's checksums."""
    files = Archive(spark, data_dir, work_dir).read(table)
    return content_checksum(files).select(*LOCATION_COLUMNS, "size_bytes", "md5sum")
