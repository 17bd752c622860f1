"""Group each target's frames into mosaic panels and measure overlaps and coverage holes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    floor,
    hypot,
    lit,
    log,
    median,
    pmod,
    struct,
    try_divide,
    when,
)

from skyledger.astrometry.solutions import load_solved_frames
from skyledger.functions.numbers import sum_or_zero
from skyledger.functions.sky import mean_position, vector_to_ra_dec, unit_vector
from skyledger.operators.footprints import (
    find_holes,
    rectangle_spans,
    square_degrees,
    sweep_coverage,
)
from skyledger.operators.proximity import to_points, with_clusters
from skyledger.operators.skew import lookup_join, with_group_aggregates
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows

# Clustering radii for dithered frames into panels and for panels into mosaics, as multiples of the
# target's median frame diagonal. A distant false solution forms its own mosaic.
_PANEL_RADIUS_FACTOR = 0.06
_MOSAIC_RADIUS_FACTOR = 1.5

# Footprints of a panel that fall in the same size and angle bin are merged.
_SIZE_STEP = 1.05
_ANGLE_STEP = 5

_STRIPS_PER_DIAGONAL = 100

_PANEL_KEYS = ["panel_id", "object_name", "target", "usual"]
_VECTOR_SUM_COLUMNS = ["sum_x", "sum_y", "sum_z"]

# Pixel scale is fixed per setup. A solution beyond this ratio above or below the median is false.
_SETUP_KEYS = ["object_name", "camera", "telescope", "focal_length", "x", "y"]
_MAX_SCALE_RATIO = 1.25


def compute_frame_footprints(solved: DataFrame) -> DataFrame:
    """Compute each named frame's sky footprint, with a rejection `reason` for false solutions."""
    width, height = (col(axis) * col("pixscale") / 3600 for axis in "xy")
    has_extent = (col("x") > 0) & (col("y") > 0) & (col("pixscale") > 0)
    footprints = solved.filter(has_extent & (col("object_name") != "")).select(
        "id",
        *_SETUP_KEYS,
        "pixscale",
        col("ra_solved").alias("ra"),
        col("dec_solved").alias("dec"),
        pmod("angle_solved", lit(180)).alias("angle"),
        width.alias("width"),
        height.alias("height"),
    )
    with_median = with_group_aggregates(
        checkpoint_rows(footprints), _SETUP_KEYS, usual_scale=_approx_median("pixscale")
    )
    is_scale_outlier = F.abs(log(col("pixscale") / col("usual_scale"))) > math.log(
        _MAX_SCALE_RATIO
    )
    is_too_wide = hypot("width", "height") * _MOSAIC_RADIUS_FACTOR > 180
    reason = when(is_scale_outlier, "scale_off").when(is_too_wide, "field_too_wide")
    return checkpoint_rows(with_median.withColumn("reason", reason))


def measure_mosaics(footprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the panels, each with its mosaic's totals, and the coverage holes between them."""
    median_diagonal = _approx_median(hypot("width", "height"))
    frames = with_group_aggregates(
        footprints, ["object_name"], target=F.min("id"), usual=median_diagonal
    )
    frames = frames.select(
        "id", *_PANEL_KEYS[1:], "ra", "dec", "width", "height", "angle"
    )
    panel_footprints = checkpoint_rows(
        _distinct_panel_footprints(
            _cluster_by_position(frames, _PANEL_RADIUS_FACTOR, "panel_id")
        )
    )
    totals = (F.sum(name).alias(name) for name in [*_VECTOR_SUM_COLUMNS, "n_frames"])
    centers = _with_center_position(
        panel_footprints.groupBy(*_PANEL_KEYS).agg(*totals)
    ).withColumnRenamed("panel_id", "id")
    panels = checkpoint_rows(
        _cluster_by_position(centers, _MOSAIC_RADIUS_FACTOR, "mosaic_id")
    )
    panels = panels.withColumnRenamed("id", "panel_id")
    segments = checkpoint_rows(
        sweep_coverage(rectangle_spans(_with_mosaic_grid(panel_footprints, panels)))
    )
    holes = checkpoint_rows(find_holes(segments))
    holes = holes.toDF("mosaic_id", "ra_deg", "dec_deg", "area_sq_deg")
    return _build_panel_report(panels, segments, holes), holes


def mosaic_panel_overlaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Derive each target's mosaic panels, overlaps and coverage holes from solved frames.

    Returns one row per panel; `overlap_share` is the fraction also covered by another panel.
    `mosaic_holes` lists the pointing needed to fill each hole. Areas are accurate to about 2% for
    frames of the target's median size, and null for panels too small to measure at that scale.
    Frames with an implausible pixel scale are excluded and saved to `false_solutions`.
    """
    archive = Archive(spark, data_dir, work_dir)
    footprints = compute_frame_footprints(load_solved_frames(archive))
    is_rejected = col("reason").isNotNull()
    panels, holes = measure_mosaics(footprints.filter(~is_rejected))
    false_solutions = footprints.filter(is_rejected).select(
        "id", "pixscale", "usual_scale", "reason"
    )
    archive.save_all({"mosaic_holes": holes, "false_solutions": false_solutions})
    return panels


def _cluster_by_position(
    df: DataFrame, radius_factor: float, output_column: str
) -> DataFrame:
    points = to_points(
        df, "ra", "dec", col("usual") * radius_factor, scope=col("target")
    )
    return with_clusters(points, output_column)


def _approx_median(size: Column | str) -> Column:
    """Approximate the median with 1% bins, to keep cardinality low even in very large groups."""
    return exp(median(F.round(log(size), 2)))


def _center_columns() -> list[Column]:
    ra, dec = mean_position(col("ra"), col("dec"))
    return [ra.alias("ra"), dec.alias("dec")]


def _distinct_panel_footprints(frames: DataFrame) -> DataFrame:
    """Reduce each panel's frames to one representative footprint per size and angle bin."""
    bin_keys = [
        *(floor(log(_SIZE_STEP, side)) for side in ("width", "height")),
        floor(col("angle") / _ANGLE_STEP),
    ]
    components = zip(_VECTOR_SUM_COLUMNS, unit_vector(col("ra"), col("dec")))
    footprints = frames.groupBy(*_PANEL_KEYS, array(*bin_keys).alias("likeness")).agg(
        count("*").alias("n_frames"),
        *(F.sum(component).alias(name) for name, component in components),
        *(avg(name).alias(name) for name in ("width", "height", "angle")),
    )
    return footprints.drop("likeness")


def _with_center_position(totals: DataFrame) -> DataFrame:
    """Replace the summed unit vectors with the `ra` and `dec` of their centroid."""
    ra, dec = vector_to_ra_dec(tuple(map(col, _VECTOR_SUM_COLUMNS)))
    return totals.withColumns({"ra": ra, "dec": dec}).drop(*_VECTOR_SUM_COLUMNS)


def _with_mosaic_grid(footprints: DataFrame, panels: DataFrame) -> DataFrame:
    """Join each footprint to its mosaic's grid."""
    strip_width = F.max("usual") / _STRIPS_PER_DIAGONAL
    grid = struct(*_center_columns(), strip_width.alias("width"))
    grids = with_group_aggregates(panels, ["mosaic_id"], ["panel_id"], grid=grid)
    grids = checkpoint_rows(grids.select("panel_id", "mosaic_id", "grid"))
    return _with_center_position(footprints).join(grids, "panel_id")


def _build_panel_report(
    panels: DataFrame, segments: DataFrame, holes: DataFrame
) -> DataFrame:
    # The signed sum of a cumulative length at both edges of a panel is the length between them.
    area, overlap_area = (
        F.sum(square_degrees(-col("step") * col(name)))
        for name in ("low", "shared_so_far")
    )
    per_panel = segments.groupBy("panel_id").agg(
        area.alias("area_sq_deg"),
        F.round(try_divide(overlap_area, area), 6).alias("overlap_share"),
    )
    segment_area = square_degrees(col("high") - col("low"))
    coverage = segments.groupBy("mosaic_id").agg(
        sum_or_zero(when(col("depth") > 0, segment_area)).alias("covered_sq_deg"),
        sum_or_zero(when(col("depth") > 1, segment_area)).alias("overlap_sq_deg"),
    )
    hole_stats = holes.groupBy("mosaic_id").agg(
        count("*").alias("n_holes"), F.sum("area_sq_deg").alias("hole_sq_deg")
    )
    panel_counts = panels.groupBy("mosaic_id").agg(count("*").alias("n_panels"))
    mosaics = panel_counts.join(coverage, "mosaic_id", "left").join(
        hole_stats, "mosaic_id", "left"
    )
    panel_columns = [
        "object_name",
        "mosaic_id",
        "panel_id",
        "n_frames",
        "ra_deg",
        "dec_deg",
    ]
    return (
        lookup_join(panels, mosaics, ["mosaic_id"], spread_by=["panel_id"])
        .join(per_panel, "panel_id", "left")
        .withColumnsRenamed({"ra": "ra_deg", "dec": "dec_deg"})
        .select(*panel_columns, *per_panel.columns[1:], *mosaics.columns[1:])
        .fillna(0, hole_stats.columns[1:])
    )
