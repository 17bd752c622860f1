"""Compute areas, overlaps and holes of rectangular sky footprints without pairwise comparisons.

Each mosaic is divided into thin strips along the meridians of a frame whose equator passes through
the mosaic's centre. A rectangle covers one span of each strip it crosses. Spans are measured in
sin(latitude), so a span's length times the strip's width is a true area on the sphere.

Each window partition holds one strip's spans. Callers merge similar rectangles first, which bounds
the partition size.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    atan,
    atan2,
    bool_and,
    coalesce,
    col,
    cos,
    count,
    degrees,
    desc,
    explode,
    floor,
    greatest,
    hypot,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    radians,
    sequence,
    sin,
    stack,
    tan,
    transform,
    when,
)

from skyledger.functions.sky import local_axes, vector_to_ra_dec
from skyledger.operators.components import with_connected_components
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import checkpoint_rows

# Rows also carry their mosaic's `grid`: the `ra` and `dec` of its centre, and the strip `width`.
_STRIP = ["mosaic_id", "strip"]

# Height, in strip widths, of the latitude bands used to bucket the join between adjacent gaps.
_STRIPS_PER_BAND = 100


def rectangle_spans(rectangles: DataFrame) -> DataFrame:
    """Return the span, `low` to `high`, that each rectangle of a `panel_id` covers in each strip.

    A rectangle has a `mosaic_id` and `grid`, a centre at `ra` and `dec`, a `width` and `height` in
    the tangent plane, and the position `angle` of its vertical axis, measured east of north.
    """
    # After rotating the grid's centre to RA 0, only the tilt in declination remains to be applied.
    tilt = radians("grid.dec")
    axes = local_axes(col("ra") - col("grid.ra"), col("dec"))
    rotated_axes = {
        name: array(x * cos(tilt) + z * sin(tilt), y, z * cos(tilt) - x * sin(tilt))
        for name, (x, y, z) in zip(["centre", "east", "north"], axes)
    }
    centre, east, north = map(col, rotated_axes)

    def edge_normal(side: Column) -> Column:
        """Return the inward-pointing normal of the plane through one edge of the rectangle."""
        bearing = radians(col("angle") + side * 90)
        half_size = (
            radians(when(side % 2 == 0, col("height")).otherwise(col("width"))) / 2
        )
        return transform(
            centre,
            lambda c, i: half_size * c
            - sin(bearing) * east[i]
            - cos(bearing) * north[i],
        )

    centre_lon = degrees(atan2(centre[1], centre[0]))
    sin_radius = sin(atan(radians(hypot("width", "height")) / 2))
    cos_lat = hypot(centre[0], centre[1])
    delta_lon = when(
        sin_radius < cos_lat, degrees(asin(sin_radius / cos_lat))
    ).otherwise(180)
    first, last = (
        floor((centre_lon + sign * delta_lon) / col("grid.width")) for sign in (-1, 1)
    )
    crossings = (
        rectangles.repartition(
            shuffle_partitions(rectangles.sparkSession), "panel_id", "angle"
        )
        .withColumns(rotated_axes)
        .withColumn("edges", transform(sequence(lit(0), lit(3)), edge_normal))
        .withColumn("strip", explode(sequence(first, last)))
    )
    lows, highs = [lit(-1.0)], [lit(1.0)]
    for side in range(4):
        normal = col("edges")[side]
        projection = normal[0] * cos(_strip_longitude()) + normal[1] * sin(
            _strip_longitude()
        )
        crossing = sin(atan2(projection, F.abs(normal[2])))
        lows.append(when(normal[2] >= 0, -crossing))
        highs.append(when(normal[2] < 0, crossing))
    return crossings.select(
        *_STRIP,
        "grid",
        "panel_id",
        greatest(*lows).alias("low"),
        least(*highs).alias("high")
    ).filter(col("low") < col("high"))


def sweep_coverage(spans: DataFrame) -> DataFrame:
    """Split each strip into segments of constant `depth`, the number of panels covering them.

    Returns one row per sweep-line event, where a panel's coverage starts (`step` 1) or ends
    (`step` -1), with the segment from that event, `low`, to the next, `high`. `shared_so_far` is
    the cumulative length below `low` covered by two or more panels.
    """
    endpoints = stack(lit(2), "low", lit(1), "high", lit(-1)).alias("low", "step")
    events = spans.select(*_STRIP, "grid", "panel_id", endpoints)
    sweep_order = ["low", desc("step"), "panel_id"]
    strip_window = Window.partitionBy(*_STRIP).orderBy(*sweep_order)
    panel_window = Window.partitionBy(*_STRIP, "panel_id").orderBy(*sweep_order)
    panel_depth = F.sum("step").over(
        panel_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    overlap = when(col("depth") > 1, col("high") - col("low")).otherwise(0.0)
    return (
        events.repartition(*_STRIP)
        .withColumn("is_rim", panel_depth == greatest("step", lit(0)))
        .filter("is_rim")
        .withColumns(
            {
                "depth": F.sum("step").over(strip_window),
                "high": lead("low").over(strip_window),
            }
        )
        .withColumn("shared_so_far", F.sum(overlap).over(strip_window) - overlap)
        .drop("is_rim")
    )


def square_degrees(length: Column) -> Column:
    """Convert a segment length in the row's strip to an area in square degrees."""
    return length * col("grid.width") * math.degrees(1)


def find_holes(segments: DataFrame) -> DataFrame:
    """Return the `mosaic_id`, `ra`, `dec` and `area` of each uncovered patch enclosed by panels.

    Patches are connected components of uncovered segments in adjacent strips. A patch is excluded
    if it is open to the mosaic's exterior, or if it spans only one strip, as the tip of a notch in
    the boundary can.
    """
    low, high = col("low"), col("high")
    gaps = checkpoint_rows(
        segments.filter((col("depth") == 0) & (low < high)).select(
            *_STRIP, "grid", "low", "high", monotonically_increasing_id().alias("gap")
        )
    )
    band_height = radians(col("grid.width") * _STRIPS_PER_BAND)
    bands = sequence(floor(low / band_height), floor(high / band_height))
    banded = gaps.select(*_STRIP, explode(bands).alias("band"), "low", "high", "gap")
    next_strip_gaps = banded.withColumn("strip", col("strip") - 1).toDF(
        *_STRIP, "band", "other_low", "other_high", "other"
    )
    adjacent_pairs = banded.join(next_strip_gaps, [*_STRIP, "band"]).filter(
        (low < col("other_high")) & (col("other_low") < high)
    )
    neighbour_strips = explode(array(col("strip") - 1, col("strip") + 1))
    neighbour_bounds = (
        segments.groupBy(*_STRIP)
        .agg(F.min("low").alias("bottom"), F.max("low").alias("top"))
        .withColumn("strip", neighbour_strips)
        .groupBy(*_STRIP)
        .agg(
            F.max("bottom").alias("bottom"),
            F.min("top").alias("top"),
            count("*").alias("n"),
        )
        .filter(col("n") == 2)
    )
    is_enclosed = coalesce((col("bottom") <= low) & (high <= col("top")), lit(False))

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * (high - low)) / F.sum(high - low)

    patches = (
        with_connected_components(
            gaps, "gap", adjacent_pairs.select("gap", "other"), "patch"
        )
        .join(neighbour_bounds, _STRIP, "left")
        .groupBy("mosaic_id", "patch")
        .agg(
            F.first("grid").alias("grid"),
            (bool_and(is_enclosed) & (count("*") > 1)).alias("is_hole"),
            F.sum(square_degrees(high - low)).alias("area"),
            weighted_mean(_strip_longitude()).alias("lon"),
            asin(weighted_mean((low + high) / 2)).alias("lat"),
        )
    )
    ra, dec = vector_to_ra_dec(
        tuple(
            cos("lon") * radial + sin("lon") * east + tan("lat") * north
            for radial, east, north in zip(*local_axes(col("grid.ra"), col("grid.dec")))
        )
    )
    return patches.filter("is_hole").select(
        "mosaic_id", ra.alias("ra"), dec.alias("dec"), "area"
    )


def _strip_longitude() -> Column:
    """Return the central longitude of the row's strip, in radians."""
    return radians((col("strip") + 0.5) * col("grid.width"))
