"""Reports on exposure totals per target and over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping_id,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from skyledger.catalog.duplicates import deduplicate_by_checksum
from skyledger.catalog.selections import (
    light_frames,
    timed_frames,
    usable_light_frames,
    usable_target_frames,
    with_time,
)
from skyledger.functions.frames import is_flagged, normalize_filter
from skyledger.functions.numbers import sum_or_zero
from skyledger.functions.times import format_year_month
from skyledger.operators.spells import group_by_time_bucket, group_by_session_window
from skyledger.sources.archive import Archive

# Filters that are pivoted into their own columns in `filter_balance`.
STANDARD_FILTERS = ("L", "R", "G", "B", "Ha", "OIII", "SII")


def summarize_targets(catalog: DataFrame) -> DataFrame:
    """Aggregate usable frames by target, filter and calendar date, sorted by those keys.

    `camera` and `exposure` come from the group's lowest-id frame. `total_exposure` assumes every
    frame has that exposure; `sum_exposure` is the actual sum, which can differ if exposures vary.
    """
    keys = ["object_name", "filter_name", "obs_date"]
    # `min_by` on a string column forces a sort aggregation. Pre-aggregating by camera keeps a hash
    # aggregation for the pass over all frames, so only the per-camera totals are sorted.
    per_camera = (
        with_time(usable_target_frames(catalog))
        .withColumn("obs_date", col("obs_ts").cast("date"))
        .groupBy(*keys, "camera")
        .agg(
            F.min("id").alias("first_id"),
            min_by("exposure", "id").alias("first_exposure"),
            count("*").alias("n"),
            F.sum("exposure").alias("sum_exposure"),
        )
    )
    exposure = min_by("first_exposure", "first_id")
    frame_count = F.sum("n")
    summary = per_camera.groupBy(*keys).agg(
        min_by("camera", "first_id").alias("camera"),
        exposure.alias("exposure"),
        frame_count.alias("n"),
        (exposure * frame_count).alias("total_exposure"),
        F.sum("sum_exposure").alias("sum_exposure"),
    )
    metrics = ["exposure", "n", "total_exposure", "sum_exposure"]
    return summary.select(
        "object_name", "camera", "filter_name", "obs_date", *metrics
    ).orderBy(keys)


def nightly_totals(catalog: DataFrame) -> DataFrame:
    """Return the usable light frame count `n` and total `exposure` per target, filter and night."""
    return (
        with_time(usable_light_frames(catalog))
        .groupBy("object_name", "filter_name", "night")
        .agg(count("*").alias("n"), sum_or_zero("exposure").alias("exposure"))
    )


def target_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report frame count and exposure per target, filter and date, and register a temp view."""
    archive = Archive(spark, data_dir, work_dir)
    return archive.offer_view("target_summary", summarize_targets(archive.catalog()))


def integration_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll up usable exposure by target, filter and session month, with subtotals.

    `depth` is the number of grouping columns, which distinguishes a subtotal from a null key.
    """
    nightly = nightly_totals(Archive(spark, data_dir, work_dir).catalog())
    nightly = nightly.withColumn("session_month", format_year_month(col("night")))
    keys = ["object_name", "filter_name", "session_month"]
    metrics = [
        sum_or_zero("n").alias("n"),
        count_distinct("night").alias("n_nights"),
        sum_or_zero("exposure").alias("total_exposure"),
    ]
    depth = len(keys) - bit_count(grouping_id())
    grouped = nightly.groupingSets([keys[:3], keys[:2], keys[:1]], *keys)
    subtotals = grouped.agg(depth.alias("depth"), *metrics)
    # A rollup emits no grand total for empty input, but a global aggregation always returns a row.
    grand_total = nightly.agg(lit(0).alias("depth"), *metrics)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth", *keys, "n", "n_nights", "total_exposure"
    )


def filter_balance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Pivot each target's usable exposure hours by filter, deduplicating frames by checksum."""
    catalog = Archive(spark, data_dir, work_dir).catalog()
    lights = usable_light_frames(catalog).dropna(subset="object_name")
    frames = deduplicate_by_checksum(
        lights.select("id", "md5sum", "object_name", "filter_name", "exposure")
    )
    filter_col = col("filter_name")

    def sum_hours(label: str, condition: Column) -> Column:
        return (sum_or_zero(when(condition, col("exposure"))) / 3600).alias(
            f"hours_{label}"
        )

    return (
        frames.withColumn("filter_name", normalize_filter(filter_col))
        .groupBy("object_name")
        .agg(
            *(sum_hours(name.lower(), filter_col == name) for name in STANDARD_FILTERS),
            sum_hours("other", ~filter_col.isin(*STANDARD_FILTERS)),
        )
    )


def nightly_progress(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report nightly and cumulative exposure per target and filter."""
    catalog = Archive(spark, data_dir, work_dir).catalog()
    nightly = nightly_totals(catalog).dropna(subset=["object_name", "night"])
    # Window partitions have one row per night, so they stay small even for heavily imaged targets.
    window = Window.partitionBy("object_name", "filter_name").orderBy("night")
    return nightly.withColumnRenamed("exposure", "night_exposure").withColumns(
        {
            "running_exposure": F.sum("night_exposure").over(window),
            "days_since_last": datediff("night", lag("night").over(window)),
        }
    )


def top_targets_by_month(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, places: int = 5
) -> DataFrame:
    """Return the top `places` targets by usable exposure for each session month."""
    catalog = Archive(spark, data_dir, work_dir).catalog()
    totals = (
        timed_frames(usable_light_frames(catalog))
        .dropna(subset="object_name")
        .groupBy(format_year_month(col("night")).alias("session_month"), "object_name")
        .agg(
            count("*").alias("n"),
            F.round(sum_or_zero("exposure"), 3).alias("total_exposure"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so each task emits only its top N rows.
    window = Window.partitionBy("session_month").orderBy(
        desc("total_exposure"), "object_name"
    )
    return (
        totals.withColumn("place", row_number().over(window))
        .filter(col("place") <= places)
        .select("session_month", "place", "object_name", "n", "total_exposure")
    )


def imaging_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize light frames per target and equipment, splitting on gaps over `pause_minutes`."""
    frames = timed_frames(light_frames(Archive(spark, data_dir, work_dir).catalog()))
    keys = ["object_name", "camera", "telescope"]
    gap_seconds = pause_minutes * 60
    buckets = group_by_time_bucket(frames, keys, "obs_ts", gap_seconds).agg(
        min_by("id", struct("obs_ts", "id")).alias("first_id"),
        F.min("obs_ts").alias("first_at"),
        F.max("obs_ts").alias("last_at"),
        count("*").alias("n"),
        count_if(is_flagged("bad")).alias("n_bad"),
        sum_or_zero("exposure").alias("total_exposure"),
    )
    sum_cols = ["n", "n_bad", "total_exposure"]
    runs = group_by_session_window(buckets, keys, gap_seconds).agg(
        min_by("first_id", "slot").alias("first_id"),
        F.min("first_at").alias("run_start"),
        F.max("last_at").alias("run_end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    return runs.select("first_id", *keys, "run_start", "run_end", *sum_cols)
