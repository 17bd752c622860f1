"""Read plate solutions from the sidecar files that a solver writes next to images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, when

from skyledger.catalog.selections import light_frames
from skyledger.functions.numbers import parse_number
from skyledger.functions.paths import sidecar_name
from skyledger.operators.skew import lookup_join
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import (
    card,
    is_readable,
    open_headers,
    with_header_values,
)
from skyledger.sources.scratch import checkpoint_rows

# Maps solution columns to sidecar keywords. Angles are in degrees, scale in arcseconds per pixel.
SOLUTION_KEYWORDS = {
    "ra_solved": "RA",
    "dec_solved": "DEC",
    "angle_solved": "ANGLE",
    "pixscale": "SCALE",
}


def match_sidecars(catalog: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Join each light frame to its plate solution, setting `error` if none is usable."""
    frames = light_frames(catalog).withColumn("sidecar", sidecar_name(col("file_name")))
    matched = lookup_join(frames, _parse_sidecars(sidecars), ["sidecar", "folder"])
    error = (
        when(col("readable").isNull(), "no_sidecar")
        .when(~col("readable"), "unreadable")
        .when(greatest(*map(isnull, SOLUTION_KEYWORDS)), "incomplete")
    )
    return matched.withColumn("error", error).drop("sidecar", "readable")


def read_plate_solutions(catalog: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Return the solved light frames with the solver's raw values, including outliers."""
    return match_sidecars(catalog, sidecars).filter(col("error").isNull()).drop("error")


def load_solved_frames(archive: Archive) -> DataFrame:
    return read_plate_solutions(archive.catalog(), archive.read("solver_sidecars"))


def collect_plate_solutions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save solver results to `plate_solutions` and the other light frames to `unsolved_frames`."""
    archive = Archive(spark, data_dir, work_dir)
    matched = match_sidecars(archive.catalog(), archive.read("solver_sidecars"))
    frames = checkpoint_rows(
        matched.select("id", *LOCATION_COLUMNS, *SOLUTION_KEYWORDS, "error")
    )
    solutions = frames.filter(col("error").isNull()).select("id", *SOLUTION_KEYWORDS)
    tables = {"plate_solutions": solutions, "unsolved_frames": _select_errors(frames)}
    return archive.save_all(tables)["plate_solutions"]


def plate_solution_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the light frames that have no usable plate solution, with the reason."""
    archive = Archive(spark, data_dir, work_dir)
    return _select_errors(
        match_sidecars(archive.catalog(), archive.read("solver_sidecars"))
    )


def _select_errors(matched: DataFrame) -> DataFrame:
    return matched.filter(col("error").isNotNull()).select(
        "id", *LOCATION_COLUMNS, "error"
    )


def _parse_sidecars(sidecars: DataFrame) -> DataFrame:
    parsed = with_header_values(
        open_headers(sidecars), list(SOLUTION_KEYWORDS.values())
    )
    return parsed.select(
        "folder",
        col("file_name").alias("sidecar"),
        is_readable().alias("readable"),
        *(
            parse_number(card(keyword)).alias(name)
            for name, keyword in SOLUTION_KEYWORDS.items()
        ),
    )
