"""Column expressions for processing whole texts. All are subquadratic in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from skyledger.functions.evaluation import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return find_all(text, WORD_PATTERN)


def locate_all(text: Column, pattern: str) -> Column:
    """Return each match's `start`, exclusive `end` and `value`, with 0-based code point offsets."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(find_all(text, pattern), locate_matches)


def replace_all(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` with the n-th element of `replacements`."""
    gaps = split(text, pattern)
    return array_join(
        zip_with(gaps, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array.

    The stride doubles on each pass (Hillis-Steele). Appending to an array in a fold would copy it
    once per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items)).cast("int"))
        return aggregate(exponents, items, scan_step)

    return let(values, scan)
