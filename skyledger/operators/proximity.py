"""Exact neighbour searches on the sky that avoid all-pairs comparisons in dense fields.

Positions are converted to 3D points, scaled so that the search radius is 1, and aggregated into
grid cells. Each cell is one row with a bounding box and its lowest-id point as a representative.
The bounding box can rule out a match, and the representative can confirm one. Only cells that
neither check resolves are subdivided, each into a bounded number of child cells.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    transform,
)

from skyledger.functions.sky import chord_length, unit_vector
from skyledger.operators.components import with_connected_components
from skyledger.operators.membership import bloom_prefilter
from skyledger.operators.skew import lookup_join
from skyledger.sources.scratch import checkpoint_rows

_AXES = ("x", "y", "z")

# Cell sizes are powers of two, so that parent and child cell boundaries align exactly.
# A linking cell's diagonal is below 1, so its points are all within the radius of each other.
_LINKING_CELL_SIZE = 0.5
_BLOCK_SIZE = 4.0
_MIN_CELL_SIZE = 2.0**-40

# Subdivisions per axis in each step. Linking uses fewer because it splits both cells of a pair.
_SEARCH_SUBDIVISIONS = 8
_LINKING_SUBDIVISIONS = 4


def to_points(
    df: DataFrame, ra: str, dec: str, radius: Column, scope: Column | None = None
) -> DataFrame:
    """Convert rows with a unique `id` to scaled 3D points for a search within `radius` degrees.

    Points only match others with the same numeric `scope`; `radius` must be constant per scope.
    """
    scaled = [
        (value / chord_length(radius)).alias(axis)
        for axis, value in zip(_AXES, unit_vector(col(ra), col(dec)))
    ]
    scope = lit(0) if scope is None else scope
    return checkpoint_rows(df.withColumns({"scope": scope, "point": struct(*scaled)}))


def with_clusters(points: DataFrame, output_col: str) -> DataFrame:
    """Link points within the search radius and add the lowest id of each connected component."""
    cells = checkpoint_rows(
        _aggregate_cells(points, _LINKING_CELL_SIZE, _BLOCK_SIZE, n_points=count("*"))
    )
    vertices = cells.select("box.cell", col("box.id").alias("anchor"), "n_points")
    edges = _verify_cell_links(points, _find_nearby_cell_pairs(cells.drop("n_points")))
    clusters = with_connected_components(vertices, "anchor", edges, output_col).drop(
        "anchor"
    )
    indexed_points = points.withColumn("cell", _cell_of_point(_LINKING_CELL_SIZE))
    joined = lookup_join(
        indexed_points, clusters, ["cell"], "inner", counted_by="n_points"
    )
    return joined.drop("cell", "scope", "point", "n_points")


def nearest_candidates(
    query_points: DataFrame, points: DataFrame, slack: float
) -> DataFrame:
    """Pair each query point's `id` with the `neighbour_id` of the nearest point within the radius.

    Also returns points up to `slack` (a fraction of the radius) farther away, so that the caller
    can break near ties. Of points with identical coordinates, only the lowest id is returned.
    """
    query_box = _bounding_box(col("point"))
    frontier = query_points.select(
        "id",
        "point",
        lit(1.0).alias("best"),
        explode(_blocks_within_radius(col("scope"), query_box)).alias("parent"),
    )
    box = col("box")
    # Each window holds only the cells that touch the surface of the sphere centred on the query
    # point and passing through its nearest representative.
    query_window = Window.partitionBy("id")
    nearest_distance = F.min(_distance(col("point"), box["point"])).over(query_window)
    results, cell_size = [], _BLOCK_SIZE
    while True:
        child_cells = _aggregate_cells(
            points, cell_size / _SEARCH_SUBDIVISIONS, cell_size
        )
        cell_size /= _SEARCH_SUBDIVISIONS
        candidates = checkpoint_rows(
            lookup_join(frontier, child_cells, ["parent"], "inner")
            .withColumn("gap", _box_distance(query_box, box) - slack)
            .filter(col("gap") <= col("best"))
            .withColumn("best", least("best", nearest_distance))
            .filter(col("gap") <= col("best"))
            .withColumn(
                "settled",
                (box["low"] == box["high"]) | lit(cell_size <= _MIN_CELL_SIZE),
            )
        )
        results.append(candidates.filter("settled"))
        frontier = candidates.filter(~col("settled")).select(
            "id", "point", "best", box["cell"].alias("parent")
        )
        if frontier.isEmpty():
            break
        points = _filter_points_by_cell(points, frontier, cell_size)
    return (
        reduce(DataFrame.unionByName, results)
        .withColumn("best", F.min("best").over(query_window))
        .filter(col("gap") <= col("best"))
        .select("id", box["id"].alias("neighbour_id"))
    )


def _find_nearby_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return cell pairs (`a`, `b`) whose boxes are within the radius, with their representative ids.

    A block holds at most a fixed number of cells, which bounds the join fan-out.
    """
    a, b = col("a"), col("b")
    cell_blocks = cells.select(
        col("box").alias("a"),
        explode(_blocks_within_radius(col("parent.scope"), col("box"))).alias("parent"),
    )
    return (
        cell_blocks.join(cells.withColumnRenamed("box", "b"), "parent")
        .filter((a["id"] < b["id"]) & (_box_distance(a, b) <= 1))
        .select(a["id"].alias("from_id"), b["id"].alias("to_id"), a, b)
    )


def _verify_cell_links(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the cell pairs linked by at least one pair of points within the search radius."""
    a, b = col("a"), col("b")
    edges, cell_size = [], _LINKING_CELL_SIZE
    while True:
        candidates = checkpoint_rows(pairs.filter(_box_distance(a, b) <= 1))
        confirmed = candidates.filter(_distance(a["point"], b["point"]) <= 1)
        edges.append(confirmed.select("from_id", "to_id").distinct())
        unresolved = checkpoint_rows(
            candidates.join(edges[-1], ["from_id", "to_id"], "anti")
        )
        if cell_size <= _MIN_CELL_SIZE or unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        unresolved_cells = unresolved.select(
            explode(array(a["cell"], b["cell"])).alias("parent")
        )
        points = _filter_points_by_cell(points, unresolved_cells, cell_size)
        child_cells = _aggregate_cells(
            points, cell_size / _LINKING_SUBDIVISIONS, cell_size
        )
        cell_size /= _LINKING_SUBDIVISIONS
        pairs = _subdivide_pairs(
            _subdivide_pairs(unresolved, "a", child_cells).filter(
                _box_distance(a, b) <= 1
            ),
            "b",
            child_cells,
        )


def _subdivide_pairs(
    pairs: DataFrame, box_col: str, child_cells: DataFrame
) -> DataFrame:
    """Replace the `box_col` side of every pair with each of its child cells."""
    parents = pairs.withColumn("parent", col(box_col)["cell"]).drop(box_col)
    return parents.join(child_cells.withColumnRenamed("box", box_col), "parent").drop(
        "parent"
    )


def _filter_points_by_cell(
    points: DataFrame, cells: DataFrame, cell_size: float
) -> DataFrame:
    """Prune points outside the unresolved `parent` cells using a Bloom filter."""
    indexed_points = points.select(
        "id", "scope", "point", _cell_of_point(cell_size).alias("parent")
    )
    return checkpoint_rows(
        bloom_prefilter(indexed_points, cells, ["parent"]).drop("parent")
    )


def _aggregate_cells(
    points: DataFrame, cell_size: float, parent_size: float, **aggregates: Column
) -> DataFrame:
    """Return one row per non-empty cell, with its `parent` cell and bounding `box`."""
    point = col("point")
    return (
        points.groupBy(
            _cell_of_point(parent_size).alias("parent"),
            _cell_of_point(cell_size).alias("cell"),
        )
        .agg(
            F.min("id").alias("id"),
            _vector(lambda axis: min_by(point[axis], "id")).alias("point"),
            _vector(lambda axis: F.min(point[axis])).alias("low"),
            _vector(lambda axis: F.max(point[axis])).alias("high"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(
            "parent",
            struct("cell", "id", "point", "low", "high").alias("box"),
            *aggregates,
        )
    )


def _cell_of_point(cell_size: float) -> Column:
    return _cell_key(
        col("scope"), *(floor(col("point")[axis] / cell_size) for axis in _AXES)
    )


def _cell_key(scope: Column, *indexes: Column) -> Column:
    return struct(
        scope.alias("scope"), *(i.alias(axis) for axis, i in zip(_AXES, indexes))
    )


def _blocks_within_radius(scope: Column, box: Column) -> Column:
    """Return the blocks (at most 8) within the radius of a box no larger than a linking cell."""

    def flat_map_axis(axis: str, func: Callable[[Column], Column]) -> Column:
        first = floor((box["low"][axis] - 1) / _BLOCK_SIZE)
        last = floor((box["high"][axis] + 1) / _BLOCK_SIZE)
        return flatten(transform(sequence(first, last), func))

    return flat_map_axis(
        "x",
        lambda i: flat_map_axis(
            "y",
            lambda j: flat_map_axis("z", lambda k: array(_cell_key(scope, i, j, k))),
        ),
    )


def _vector(component: Callable[[str], Column]) -> Column:
    return struct(*(component(axis).alias(axis) for axis in _AXES))


def _norm(component: Callable[[str], Column]) -> Column:
    return sqrt(reduce(add, (value * value for value in map(component, _AXES))))


def _distance(p: Column, q: Column) -> Column:
    return _norm(lambda axis: p[axis] - q[axis])


def _bounding_box(point: Column) -> Column:
    return struct(point.alias("low"), point.alias("high"))


def _box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return _norm(
        lambda axis: greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
    )
