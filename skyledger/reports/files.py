"""File-level reports: storage usage, header statistics and arrival delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    percentile_approx,
    transform,
    when,
)

from skyledger.functions.cards import header_cards
from skyledger.functions.numbers import parse_number, sum_or_zero
from skyledger.functions.paths import folder_and_ancestors, is_frame_file, path_depth
from skyledger.functions.times import seconds_between
from skyledger.ingest.metadata import list_cards, read_frames, filter_unflagged_images
from skyledger.operators.frequent import frequent_items
from skyledger.sources.archive import Archive
from skyledger.sources.contents import is_readable, open_headers

_DELAY_PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def folder_storage_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the file count and total bytes of each library folder, including its subfolders."""
    files = Archive(spark, data_dir, work_dir).read("library_files")
    direct_totals = files.groupBy(col("folder").alias("holder")).agg(
        count("*").alias("n"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    folder = col("folder")
    containing_folder = col("holder")
    return (
        direct_totals.withColumn(
            "folder", explode(folder_and_ancestors(containing_folder))
        )
        .groupBy("folder")
        .agg(
            path_depth(folder).alias("depth"),
            sum_or_zero(when(folder == containing_folder, col("n"))).alias("n_direct"),
            F.sum("n").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def header_keyword_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile the header keywords of library images: counts, cardinality and numeric range."""
    images = (
        Archive(spark, data_dir, work_dir).read("library_files").filter(is_frame_file())
    )
    # `is_first` is true once per file and keyword, so it counts files without shuffling file names.
    value_counts = (
        list_cards(images)
        .filter(col("keyword") != "")
        .groupBy("keyword", "value")
        .agg(count_if("is_first").alias("n_files"), count("*").alias("n_cards"))
        .withColumn("number", parse_number(col("value")))
    )
    return value_counts.groupBy("keyword").agg(
        F.sum("n_files").alias("n_files"),
        F.sum("n_cards").alias("n_cards"),
        sum_or_zero(when(col("value").isNotNull(), col("n_cards"))).alias("n_values"),
        count("value").alias("n_distinct"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def frequent_header_values(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, share: float = 0.01
) -> DataFrame:
    """Find the header keyword-value pairs that occur in at least `share` of library images.

    Counts may be underestimated by up to `0.4 * share` of the total image count, and pairs within
    that margin below the threshold may also be returned.
    """
    images = (
        Archive(spark, data_dir, work_dir).read("library_files").filter(is_frame_file())
    )
    first_cards = F.filter(
        header_cards(col("header")),
        lambda card: card["is_first"] & card["value"].isNotNull(),
    )
    pairs = transform(first_cards, lambda card: card.dropFields("pos", "is_first"))
    frequent = frequent_items(
        open_headers(images).filter(is_readable()), pairs, share, 0.4 * share
    )
    return frequent.withColumnRenamed("estimate", "approx_files")


def approx_arrival_delays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of the exposure-to-landing delay, in hours, per arrival date."""
    images = filter_unflagged_images(
        Archive(spark, data_dir, work_dir).read("landing_files")
    )
    delay_hours = (
        seconds_between(col("obs_ts"), col("modified_at")).cast("double") / 3600
    )
    quantiles = percentile_approx(
        delay_hours,
        [percent / 100 for percent in _DELAY_PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    return (
        read_frames(images, "obs_ts")
        .dropna(subset="obs_ts")
        .groupBy(col("modified_at").cast("date").alias("arrival_date"))
        .agg(
            count("*").alias("n"),
            *(
                quantiles[i].alias(f"p{p}_hours")
                for i, p in enumerate(_DELAY_PERCENTILES)
            ),
        )
    )
