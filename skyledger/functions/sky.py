"""Sky coordinates and spherical geometry. Angles are in degrees unless a name says otherwise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    floor,
    hypot,
    least,
    length,
    lit,
    pmod,
    radians,
    sin,
    substr,
    substring,
    try_divide,
    when,
)

Vector = tuple[Column, Column, Column]

# Angle subtended by one micron at a focal length of one millimetre. Reports use the approximate
# arcminute value; comparisons with plate-solved images use the exact arcsecond value.
ARCMIN_PER_MICRON_MM = 3.46
ARCSEC_PER_MICRON_MM = 206.265

_MINUTES_SECONDS_PATTERN = r"[ :][0-5]\d[ :][0-5]\d(?:\.\d++)?"
_RA_PATTERN = rf"^(?:[01]\d|2[0-3]){_MINUTES_SECONDS_PATTERN}\z"
_DEC_PATTERN = (
    rf"^[+-]?(?:[0-8]\d{_MINUTES_SECONDS_PATTERN}|90[ :]00[ :]00(?:\.0++)?)\z"
)


def has_pointing() -> Column:
    """Check that `ra_text` is `hh mm ss` and `dec_text` is `[+-]dd mm ss`; never null."""
    well_formed = col("ra_text").rlike(_RA_PATTERN) & col("dec_text").rlike(
        _DEC_PATTERN
    )
    return coalesce(well_formed, lit(False))


def ra_degrees(text: Column) -> Column:
    """Convert a well-formed right ascension string to degrees in [0, 360)."""
    return least(_sexagesimal_seconds(text) / 240, lit(math.nextafter(360, 0)))


def dec_degrees(text: Column) -> Column:
    """Convert a well-formed declination to degrees. The sign applies to all fields (`-00 18 00`)."""
    sign = when(text.startswith("-"), -1).otherwise(1)
    return sign * _sexagesimal_seconds(_strip_sign(text)) / 3600


def ra_floor(text: Column) -> Column:
    """Floor a right ascension to whole degrees, using its digits to avoid rounding errors."""
    minutes = _parse_numeric_field(text, 1, 2) * 60 + _parse_numeric_field(text, 4, 2)
    return floor(minutes / 4).cast("int")


def dec_floor(text: Column) -> Column:
    """Floor a declination to whole degrees, using its digits directly."""
    degrees = _parse_numeric_field(_strip_sign(text), 1, 2).cast("int")
    has_remainder = text.rlike("^-...*[1-9]").cast("int")
    return when(text.startswith("-"), -degrees - has_remainder).otherwise(degrees)


def angular_separation(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Compute great-circle distance with Vincenty's formula, which is accurate at any distance."""
    lat1 = radians(dec1)
    lat2 = radians(dec2)
    delta_lon = radians(ra2) - radians(ra1)
    east = cos(lat2) * sin(delta_lon)
    north = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(delta_lon)
    radial = sin(lat1) * sin(lat2) + cos(lat1) * cos(lat2) * cos(delta_lon)
    return F.degrees(atan2(hypot(east, north), radial))


def position_angle_difference(angle1: Column, angle2: Column) -> Column:
    """Return the smallest rotation between two position angles, in [0, 180]."""
    return 180 - F.abs(180 - pmod(angle2 % 360 - angle1 % 360, lit(360)))


def unit_vector(ra: Column, dec: Column) -> Vector:
    """Convert a position to a unit vector, avoiding RA wraparound and polar singularities."""
    lon, lat = radians(ra), radians(dec)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def vector_to_ra_dec(vector: Vector) -> tuple[Column, Column]:
    """Convert a vector of any length to right ascension and declination."""
    x, y, z = vector
    return pmod(F.degrees(atan2(y, x)), lit(360)), F.degrees(atan2(z, hypot(x, y)))


def mean_position(ra: Column, dec: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the spherical mean of a group of positions."""
    return vector_to_ra_dec(tuple(map(avg, unit_vector(ra, dec))))


def local_axes(ra: Column, dec: Column) -> tuple[Vector, Vector, Vector]:
    """Return the radial, east and north unit vectors at a position."""
    return (
        unit_vector(ra, dec),
        unit_vector(ra + 90, lit(0.0)),
        unit_vector(ra, dec + 90),
    )


def chord_length(angle: Column) -> Column:
    """Return the Euclidean distance between two unit vectors separated by `angle`."""
    return 2 * sin(radians(angle) / 2)


def field_of_view(pixel_count_col: str) -> Column:
    """Compute field of view in whole arcminutes from pixel count, `pixel_size` and `focal_length`."""
    scaled_sensor_size = col("pixel_size") * col(pixel_count_col) * ARCMIN_PER_MICRON_MM
    return F.round(try_divide(scaled_sensor_size, col("focal_length")), 0)


def _strip_sign(text: Column) -> Column:
    has_sign = substring(text, 1, 1).isin("+", "-")
    return when(has_sign, substr(text, lit(2))).otherwise(text)


def _parse_numeric_field(text: Column, start: int, width: int | Column) -> Column:
    return substring(text, start, width).try_cast("double")


def _sexagesimal_seconds(text: Column) -> Column:
    return (
        _parse_numeric_field(text, 1, 2) * 3600
        + _parse_numeric_field(text, 4, 2) * 60
        + _parse_numeric_field(text, 7, length(text))
    )
