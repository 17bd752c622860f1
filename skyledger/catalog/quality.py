"""Catalog data quality rules that file organization, reports and duplicate checks depend on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from skyledger.functions.frames import (
    FRAME_TYPES,
    LIGHT,
    UNKNOWN,
    is_type,
    normalize_filter,
)
from skyledger.functions.sky import has_pointing
from skyledger.functions.times import (
    iso_seconds,
    night_of,
    parse_obs_timestamp,
    session_month,
)
from skyledger.sources.archive import Archive


def quality_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true for rows that fail the rule."""
    name, frame_type, exposure, camera = map(
        col, ["object_name", "frame_type", "exposure", "camera"]
    )
    return {
        "no_path": col("folder").isNull() | col("file_name").isNull(),
        "no_object": name.isNull() | (name == ""),
        "no_time": parse_obs_timestamp(col("date_obs")).isNull(),
        "odd_frame_type": frame_type.isNull() | ~frame_type.isin(*FRAME_TYPES),
        "no_exposure": exposure.isNull() | (exposure < 0),
        "unknown_camera": camera.isNull() | (camera == UNKNOWN),
        "no_checksum": col("md5sum").isNull(),
        "no_pointing": is_type(LIGHT) & ~has_pointing(),
    }


def find_rule_failures(catalog: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return one row of `id` and `rule_name` per rule failure."""
    failed = array(*(when(predicate, rule) for rule, predicate in rules.items()))
    return catalog.select("id", explode(failed).alias("rule_name")).dropna(
        subset="rule_name"
    )


def catalog_quality_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the catalog rows that fail each quality rule, and list them in `quality_failures`."""
    archive = Archive(spark, data_dir, work_dir)
    rules = quality_rules()
    failures = archive.save(
        "quality_failures", find_rule_failures(archive.catalog(), rules)
    )

    def summarize(rule: str) -> Column:
        failing_id = when(col("rule_name") == rule, col("id"))
        return struct(
            lit(rule).alias("rule_name"),
            count(failing_id).alias("n_failed"),
            F.min(failing_id).alias("first_id"),
        )

    # Grouping by rule would omit rules with no failures.
    return failures.agg(array(*map(summarize, rules)).alias("rules")).select(
        inline("rules")
    )


def frame_times(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List each frame's parsed `date_obs`, observing night and session month."""
    obs_ts = parse_obs_timestamp(col("date_obs"))
    catalog = Archive(spark, data_dir, work_dir).catalog()
    return catalog.select(
        "id",
        "date_obs",
        obs_ts.alias("obs_ts"),
        iso_seconds(obs_ts).alias("whole_seconds"),
        night_of(obs_ts).alias("night"),
        session_month(obs_ts).alias("session_month"),
    )


def filter_spellings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count frames per stored filter name, and show the normalized name an ingest would store."""
    catalog = Archive(spark, data_dir, work_dir).catalog()
    counts = catalog.groupBy("filter_name").agg(count("*").alias("n"))
    normalized = normalize_filter(col("filter_name")).alias("normalized_name")
    return counts.select("filter_name", normalized, "n")
