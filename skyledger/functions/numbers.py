"""Parse numbers from header values and manual edits. Malformed input yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, upper, when

# Matches a decimal number, allowing the Fortran-style D exponent used for doubles.
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[EeDd][+-]?\d++)? *+\z"


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double."""
    value = replace(upper(text), lit("D"), lit("E")).try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer that fits in 32 bits, accepting forms such as `4640.0` and `1.2D+02`."""
    return to_exact_integer(parse_number(text), "int").cast("long")


def to_exact_integer(value: Column, integer_type: str = "long") -> Column:
    """Cast a double to `integer_type`; null if it has a fractional part or overflows."""
    return when(value % 1 == 0, value.try_cast(integer_type))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
