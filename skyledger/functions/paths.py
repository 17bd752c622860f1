"""Column expressions for file names, folder hierarchies and the library layout."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from skyledger.functions.frames import BIAS, DARK, DARK_FLAT, FLAT, NONE, is_type
from skyledger.functions.times import session_month

LANDING_ROOT = "/landing"
LIBRARY_ROOT = "/library"
RESTORE_ROOT = "/restore"
SIDECAR_EXTENSION = ".wcs"

# Observers put this anywhere in a file's name to reject the frame.
BAD_FILE_MARKER = "BAD_"

# Path segment used when a value is missing or is not a valid folder name.
MISSING_VALUE_PLACEHOLDER = "_none_"

_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})


def is_frame_file(prefix: str = "", file_type: str = "fit*") -> Column:
    """Check if `file_name` matches `<prefix>*.<file_type>`. As in a shell, `*` skips dotfiles."""
    name = col("file_name")
    matches = name.like(f"{prefix}*.{file_type}".translate(_GLOB_TO_LIKE))
    return matches if prefix.startswith(".") else matches & ~name.startswith(".")


def frame_file_pattern(prefix: str = "", file_type: str = "fit*") -> str:
    """Return a full-match regex equivalent to `is_frame_file`, for use in directory walks."""
    pattern = (
        re.escape(f"{prefix}*.{file_type}").replace(r"\*", ".*").replace(r"\?", ".")
    )
    return pattern if prefix.startswith(".") else rf"(?!\.){pattern}"


def is_marked_bad() -> Column:
    return col("file_name").contains(BAD_FILE_MARKER)


def join_path(folder: str = "folder", file_name: str = "file_name") -> Column:
    """Build the full path from the folder and file name columns; null if either is null."""
    return concat(folder, lit("/"), file_name)


def path_depth(path: Column) -> Column:
    return size(split(path, "/")) - 1


def folder_and_ancestors(folder: Column) -> Column:
    """Return the folder and its ancestors, excluding the root: `/a/b` gives `[/a, /a/b]`."""
    depth = path_depth(folder)
    path_prefixes = transform(
        sequence(lit(1), depth),
        lambda level: array_join(F.slice(split(folder, "/"), 1, level + 1), "/"),
    )
    return when(depth > 0, path_prefixes)


def sidecar_name(file_name: Column) -> Column:
    """Return the name of the `.wcs` sidecar file that a plate solver writes for an image."""
    return concat(regexp_replace(file_name, r"\.[^.]*+\z", ""), lit(SIDECAR_EXTENSION))


def id_prefix() -> Column:
    """Build the library file name prefix: `id` zero-padded to at least six digits, then `_`."""
    digits = col("id").cast("string")
    return concat(lpad(digits, greatest(length(digits), lit(6)), "0"), lit("_"))


def library_folder(obs_ts: Column, root: str = LIBRARY_ROOT) -> Column:
    """Build a frame's library folder path: `root/object/camera/optics/filter/month`.

    Dark and bias frames do not depend on the telescope, so their optics segment is the frame type.
    Flats use the frame type followed by the telescope.
    """
    telescope = _sanitize_path_segment(col("telescope"), NONE)
    optics = (
        when(col("frame_type").isin(DARK, BIAS, DARK_FLAT), col("frame_type"))
        .when(is_type(FLAT), concat(lit(f"{FLAT}/"), telescope))
        .otherwise(telescope)
    )
    return concat_ws(
        "/",
        lit(root.rstrip("/")),
        _sanitize_path_segment(col("object_name")),
        _sanitize_path_segment(col("camera")),
        optics,
        _sanitize_path_segment(col("filter_name"), NONE),
        coalesce(session_month(obs_ts), lit(MISSING_VALUE_PLACEHOLDER)),
    )


def _sanitize_path_segment(value: Column, *extra_missing_values: str) -> Column:
    """Convert a value to a single path segment, preventing path traversal via header values."""
    is_missing = value.isNull() | value.isin("", ".", "..", *extra_missing_values)
    return when(is_missing, MISSING_VALUE_PLACEHOLDER).otherwise(
        replace(value, lit("/"), lit("_"))
    )
