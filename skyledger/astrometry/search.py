"""Search and cluster light frames by mount pointing, regardless of target name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from skyledger.catalog.selections import (
    light_frames,
    pointed_frames,
    usable_light_frames,
)
from skyledger.functions.numbers import sum_or_zero
from skyledger.functions.sky import dec_floor, ra_floor, angular_separation
from skyledger.operators.proximity import to_points, nearest_candidates, with_clusters
from skyledger.operators.skew import lookup_join, with_group_aggregates
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows

# Distances are rounded to milliarcseconds for comparison, so values within this tolerance can tie.
_TIE_TOLERANCE_ARCSEC = 0.002


def cone_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    ra: float = 0.1,
    dec: float = 27.4,
    radius: float = 1.0,
) -> DataFrame:
    """Find the light frames pointed within `radius` of (`ra`, `dec`), all in degrees."""
    frames = pointed_frames(light_frames(Archive(spark, data_dir, work_dir).catalog()))
    distance = angular_separation(lit(ra), lit(dec), col("ra_deg"), col("dec_deg"))
    # Prefilter on a wide declination band to skip the trigonometry for most rows.
    in_band = F.abs(col("dec_deg") - dec) <= 2 * radius
    return frames.filter(in_band & (distance <= radius)).select(
        "id", "object_name", "ra_deg", "dec_deg", distance.alias("separation_deg")
    )


def sky_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate usable exposure by one-degree sky cell."""
    frames = pointed_frames(
        usable_light_frames(Archive(spark, data_dir, work_dir).catalog())
    )
    cells = frames.groupBy(
        ra_floor(col("ra_text")).alias("ra_cell"),
        dec_floor(col("dec_text")).alias("dec_cell"),
    )
    return cells.agg(
        count("*").alias("n"),
        count_distinct("object_name").alias("n_objects"),
        sum_or_zero("exposure").alias("total_exposure"),
    )


def suggest_object_names(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    radius_arcsec: float = 3600.0,
) -> DataFrame:
    """Suggest a target for each unnamed light frame from the nearest named frame on the sky."""
    frames = pointed_frames(light_frames(Archive(spark, data_dir, work_dir).catalog()))
    frames = frames.select("id", "object_name", "ra_deg", "dec_deg")
    points = to_points(frames, "ra_deg", "dec_deg", lit(radius_arcsec / 3600))
    has_name = coalesce(col("object_name") != "", lit(False))
    unnamed = points.filter(~has_name)
    named = points.filter(has_name)
    pairs = nearest_candidates(
        unnamed, named, slack=_TIE_TOLERANCE_ARCSEC / radius_arcsec
    )
    neighbours = named.select(*frames.columns).toDF(
        "neighbour_id", "suggested_name", "ra", "dec"
    )
    distance = F.round(
        angular_separation(*map(col, ["ra_deg", "dec_deg", "ra", "dec"])) * 3600, 3
    )
    sort_key = struct(
        distance.alias("separation_arcsec"), "neighbour_id", "suggested_name"
    )
    return (
        unnamed.join(
            lookup_join(pairs, neighbours, ["neighbour_id"], "inner"), "id", "left"
        )
        .groupBy("id")
        .agg(F.min(when(distance <= radius_arcsec, sort_key)).alias("closest"))
        .select("id", "closest.suggested_name", "closest.separation_arcsec")
    )


def sky_field_clusters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    link_degrees: float = 0.1001,
) -> DataFrame:
    """Group light frames into sky fields by single-linkage clustering of their pointings."""
    frames = pointed_frames(light_frames(Archive(spark, data_dir, work_dir).catalog()))
    positions = frames.select("id", "ra_deg", "dec_deg")
    points = to_points(positions, "ra_deg", "dec_deg", lit(link_degrees))
    fields = checkpoint_rows(with_clusters(points, "field_id").select("id", "field_id"))
    return with_group_aggregates(fields, ["field_id"], field_size=count("*"))
