"""Run an external plate solver on an on-disk library, distributed across the cluster."""

import shlex
import subprocess
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.catalog.selections import light_frames
from skyledger.functions.paths import join_path, sidecar_name
from skyledger.operators.skew import lookup_join
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.file_access import Volume
from skyledger.sources.folder_tree import with_root, flat_map_rows, extend_schema
from skyledger.sources.scratch import checkpoint_rows

# Takes an image path, writes a sidecar next to it, and returns an error string or None on success.
Solver = Callable[[str], str | None]


@dataclass(frozen=True)
class CommandSolver:
    """Runs a solver command without a shell, replacing `{image}` with the image path."""

    command: str
    timeout_seconds: float

    def __call__(self, image: str) -> str | None:
        arguments = [
            token.replace("{image}", image) for token in shlex.split(self.command)
        ]
        devnull_streams = dict.fromkeys(
            ["stdin", "stdout", "stderr"], subprocess.DEVNULL
        )
        try:
            status = subprocess.run(
                arguments, timeout=self.timeout_seconds, **devnull_streams
            ).returncode
        except subprocess.TimeoutExpired:
            return "timed_out"
        return f"exit_status_{status}" if status else None


def solve_frames(frames: DataFrame, root: str, solver: Solver) -> DataFrame:
    """Plate-solve the frames' files under `root`, and add each frame's `sidecar` name and `outcome`.

    Files referenced by multiple rows are solved once, and files with a non-empty sidecar are
    skipped. Sidecars therefore act as progress markers for both task retries and later runs.
    """

    def has_content(volume: Volume, sidecar: str) -> bool:
        return bool(volume.size_at(sidecar))

    def solve_image(volume: Volume, image: str, sidecar: str) -> str:
        if not volume.holds(image):
            return "no_file"
        if has_content(volume, sidecar):
            return "already_solved"
        error = solver(volume.locate(image))
        return error or ("solved" if has_content(volume, sidecar) else "no_sidecar")

    def solve_row(volume: Volume, row: dict) -> Iterator[dict]:
        yield row | {"outcome": solve_image(volume, row["image"], row["sidecar_path"])}

    with_paths = frames.withColumns(
        {"image": join_path(), "sidecar": sidecar_name(col("file_name"))}
    )
    files = with_paths.select(
        "image", join_path("folder", "sidecar").alias("sidecar_path")
    ).dropna()
    schema = extend_schema(files.schema, "outcome string")
    # Partition by sidecar path so that two solvers never write the same file.
    results = flat_map_rows(
        with_root(files.distinct(), root), solve_row, schema, ["sidecar_path"]
    )
    solved = lookup_join(
        with_paths, checkpoint_rows(results.drop("sidecar_path")), ["image"]
    )
    return solved.fillna("no_file", "outcome").drop("image")


def solve_library(archive: Archive, root: str, solver: Solver) -> DataFrame:
    """Plate-solve the catalog's light frames and save each frame's outcome to `solver_log`."""
    frames = light_frames(archive.catalog()).select("id", *LOCATION_COLUMNS)
    return archive.save("solver_log", solve_frames(frames, root, solver))


def solve_light_frames(
    spark: SparkSession,
    data_dir: str,
    command: str,
    work_dir: str | None = None,
    root: str | None = None,
    timeout_seconds: float = 300.0,
) -> DataFrame:
    """Run a plate solver on every light frame in an on-disk library that has no sidecar yet.

    `command` is the solver's command line, such as `astap -wcs -f {image}`. The program must be
    installed on the executors, with the library mounted under `root` (defaults to `data_dir`).
    """
    solver = CommandSolver(command, timeout_seconds)
    return solve_library(Archive(spark, data_dir, work_dir), root or data_dir, solver)
