"""Sessionize timestamped rows, starting a new session after each long gap.

Rows are first aggregated into time buckets as wide as the maximum allowed gap. A bucket cannot span
two sessions, so the window that detects gaps needs only one row per bucket. Its size is bounded by
the time range, regardless of how many rows a group has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import col, count_if, lag

from skyledger.functions.times import seconds_between, time_slot


def group_by_time_bucket(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket_seconds: int
) -> GroupedData:
    """Group rows by `keys` and a time bucket (`slot`) that is `bucket_seconds` wide."""
    return df.groupBy(*keys, time_slot(col(time_col), bucket_seconds).alias("slot"))


def group_by_session_window(
    buckets: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> GroupedData:
    """Group time buckets into sessions, splitting at gaps longer than `max_gap_seconds`.

    `buckets` must have `first_at` and `last_at` columns.
    """
    window = Window.partitionBy(*keys).orderBy("slot")
    gap_seconds = seconds_between(lag("last_at").over(window), col("first_at"))
    return (
        buckets.withColumn("after_pause", gap_seconds > max_gap_seconds)
        .withColumn("spell", count_if("after_pause").over(window))
        .groupBy(*keys, "spell")
    )
