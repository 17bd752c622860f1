"""Keep sidecar files with their images.

Plate solutions are looked up by file name, so moving an image without its sidecar loses the solution.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.catalog.places import find_uncatalogued_files
from skyledger.functions.paths import LIBRARY_ROOT, join_path, sidecar_name
from skyledger.operators.skew import lookup_join
from skyledger.plans.layout import plan_relayout
from skyledger.schemas import ORIGIN_COLUMNS, LOCATION_COLUMNS
from skyledger.sources.archive import Archive


def sidecar_moves(frame_moves: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Derive sidecar moves from the original and new locations of their frames."""
    sidecar_locations = frame_moves.withColumns(
        {name: sidecar_name(col(name)) for name in ("file_name", "orig_file")}
    )
    matched = lookup_join(
        sidecar_locations,
        sidecars.select(*LOCATION_COLUMNS).toDF(*ORIGIN_COLUMNS),
        ORIGIN_COLUMNS,
        "semi",
    )
    moves = matched.select(
        "id", join_path(*ORIGIN_COLUMNS), join_path(*LOCATION_COLUMNS)
    )
    return moves.toDF("id", "src_path", "dst_path").filter(
        col("src_path") != col("dst_path")
    )


def plan_sidecar_moves(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    library_root: str = LIBRARY_ROOT,
    after_rename: bool = False,
) -> DataFrame:
    """Write the `sidecar_plan` for a relayout, so that no frame needs to be plate-solved again.

    With `after_rename`, the plan is based on the saved `rename_plan` instead. Frames that share a
    sidecar each get a row, because their destinations differ.
    """
    archive = Archive(spark, data_dir, work_dir)
    if after_rename:
        path_cols = ["folder", "old_file", "folder", "new_file"]
        frame_moves = (
            archive.read("rename_plan")
            .select("id", *path_cols)
            .toDF("id", *ORIGIN_COLUMNS, *LOCATION_COLUMNS)
        )
    else:
        frame_moves = plan_relayout(archive.catalog(), library_root)
    return archive.save(
        "sidecar_plan", sidecar_moves(frame_moves, archive.read("solver_sidecars"))
    )


def orphan_sidecars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List sidecars with no matching catalog row, such as those of moved or deleted images."""
    archive = Archive(spark, data_dir, work_dir)
    expected = archive.catalog().withColumn("file_name", sidecar_name(col("file_name")))
    orphans = find_uncatalogued_files(archive.read("solver_sidecars"), expected)
    return orphans.select(*LOCATION_COLUMNS, "modified_at", "size_bytes")
