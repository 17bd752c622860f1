"""Prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it."""
    # Aggregating an empty array passes the initial value directly to the finish function.
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))


def evaluation_barrier(value: Column) -> Column:
    """Wrap `value` so that downstream filters and projections reuse it without recomputing it."""
    return explode(array(value))
