"""Constants and expressions for frame types, filter names, placeholders and review flags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    try_element_at,
    when,
)

LIGHT, DARK, BIAS, FLAT, DARK_FLAT = FRAME_TYPES = (
    "LIGHT",
    "DARK",
    "BIAS",
    "FLAT",
    "DARK_FLAT",
)

# Placeholders for a frame without a filter, and for equipment missing from the equipment lists.
NONE = "<none>"
UNKNOWN = "<unknown>"

# Maps filter names written by capture software to the catalog's short forms.
FILTER_ALIASES = {
    "Red": "R",
    "Green": "G",
    "Blue": "B",
    "Lum": "L",
    "Sii": "SII",
    "Oiii": "OIII",
}

# Matches _CALIBRATION_ or _MASTERS_, ignoring ASCII case; each underscore may be any character.
_CALIBRATION_NAME_PATTERN = r"(?is)^.(?:CALIBRATION|MASTERS).\z"


def normalize_filter(name: Column) -> Column:
    """Map a filter alias to its short form. Other names are unchanged; null becomes `<none>`."""
    aliases = create_map(
        *(lit(text) for pair in FILTER_ALIASES.items() for text in pair)
    )
    return coalesce(try_element_at(aliases, name), name, lit(NONE))


def is_calibration_name(object_name: Column) -> Column:
    return object_name.rlike(_CALIBRATION_NAME_PATTERN)


def is_type(frame_type: str) -> Column:
    return col("frame_type") == frame_type


def is_flagged(flag: str) -> Column:
    """Return whether a manual review flag is exactly `TRUE`; false for unreviewed frames."""
    return col(flag).eqNullSafe("TRUE")


def is_rejected() -> Column:
    return is_flagged("purged") | is_flagged("bad")


def join_matching_names(predicates: dict[str, Column]) -> Column:
    """Return the names whose predicate is true, comma-separated in the given order."""
    return concat_ws(
        ",", *(when(predicate, name) for name, predicate in predicates.items())
    )
