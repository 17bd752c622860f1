"""Distributed listing, reading and writing of directory trees.

Spark's `binaryFile` source is unsuitable: it skips empty files and everything under a name
that starts with `_` or `.`, such as `_CALIBRATION_`, and it fails on names that contain a colon.
"""

import itertools
import math
import os
import re
import warnings
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.paths import frame_file_pattern, is_marked_bad
from skyledger.operators.packing import packed
from skyledger.schemas import FILE_LISTING, LOCATION_COLUMNS
from skyledger.session import shuffle_partitions
from skyledger.sources.file_access import DirectoryEntry, Volume, is_uri
from skyledger.sources.file_errors import StorageError
from skyledger.sources.scratch import checkpoint_rows

FileOperation = Callable[[Volume, dict], Iterable[dict]]

ANY_NAME = ".*"

_FOLDERS_PER_WALK = 64
_FILES_PER_WALK = 10_000
_ROWS_PER_BATCH = 2048
_BYTES_PER_TASK = 1 << 30

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1 << 16


class WalkResult(NamedTuple):
    """The result of a tree walk. `unlisted` holds the paths that failed, each with its `problem`.

    Folder rows in `unlisted` have a null `file_name`.
    """

    files: DataFrame
    folders: DataFrame
    unlisted: DataFrame
    n_unlisted: int


def walk_tree(
    spark: SparkSession, root: str, start: str = "", names: str = ANY_NAME
) -> WalkResult:
    """Recursively list the folder `start` under `root`. The result's `files` has a `root` column.

    Only files whose name fully matches the regular expression `names` are looked up or returned.
    Each walk visits a bounded number of folders and files. The remaining paths are repartitioned
    across the cluster for the next pass, so a large subtree or a folder with many files does not
    cause task skew.
    """
    require_folder(root, start)
    schema = extend_schema(FILE_LISTING, "problem string, is_waiting boolean")
    walk = partial(_walk, re.compile(names, re.DOTALL).fullmatch)
    # All results inherit the seed row's size estimate. An RDD has none, so Spark measures the
    # listing's actual size before deciding to broadcast it.
    seed_rdd = spark.sparkContext.parallelize([(start.rstrip("/"), None)], 1)
    pending_df = spark.createDataFrame(seed_rdd, "folder string, file_name string")
    pass_dfs, n_pending, n_unlisted = [], 1, 0
    while n_pending:
        entries_df = checkpoint_rows(
            _run_file_operation(
                with_root(pending_df.select(*LOCATION_COLUMNS), root), walk, schema
            )
        )
        pass_dfs.append(entries_df.where(F.col("is_waiting").isNull()))
        n_pending, n_errors = entries_df.agg(
            count("is_waiting"), count("problem")
        ).first()
        n_unlisted += n_errors
        pending_df = entries_df.where("is_waiting").repartition(
            _estimate_task_count(spark, n_pending), *LOCATION_COLUMNS
        )
    entries_df = reduce(DataFrame.unionByName, pass_dfs)
    return WalkResult(
        with_root(
            entries_df.dropna(subset="size_bytes").select(*FILE_LISTING.names), root
        ),
        entries_df.where(
            F.col("file_name").isNull() & F.col("problem").isNull()
        ).select("folder"),
        entries_df.dropna(subset="problem").select(*LOCATION_COLUMNS, "problem"),
        n_unlisted,
    )


def list_files(
    spark: SparkSession, root: str, start: str = "", names: str = ANY_NAME
) -> DataFrame:
    """Return the `files` from `walk_tree`, warning if any paths could not be listed."""
    tree = walk_tree(spark, root, start, names)
    if tree.n_unlisted:
        path, reason = tree.unlisted.select(
            concat_ws("/", *LOCATION_COLUMNS), "problem"
        ).first()
        message = (
            f"{tree.n_unlisted} paths could not be listed, such as {path} ({reason})"
        )
        warnings.warn(message, stacklevel=2)
    return tree.files


def look_up_files(places: DataFrame, root: str) -> DataFrame:
    """Return a listing of the files found at the given locations, without walking the tree."""

    def stat_location(volume: Volume, location: dict) -> Iterator[dict]:
        return stat_file(
            volume, location["folder"], DirectoryEntry(location["file_name"], False)
        )

    files_df = flat_map_rows(
        with_root(places.select(*LOCATION_COLUMNS), root),
        stat_location,
        FILE_LISTING,
        LOCATION_COLUMNS,
    )
    return with_root(files_df.dropna(subset="size_bytes"), root)


def scan_frame_files(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    file_type: str = "fit*",
    start: str = "",
) -> DataFrame:
    """List the files matching `<prefix>*.<file_type>` in a directory tree, without opening them."""
    images_df = list_files(spark, root, start, frame_file_pattern(prefix, file_type))
    return images_df.select(
        *LOCATION_COLUMNS, "size_bytes", is_marked_bad().alias("is_bad")
    )


def require_folder(root: str, start: str) -> None:
    """Raise if the folder is missing, so an unmounted volume is never mistaken for an empty one."""
    if Volume(root).info(start).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{root}{start} is no folder")


def copy_files(moves_df: DataFrame, root: str) -> DataFrame:
    """Eagerly copy each `src_path` to `dst_path` with `Volume.copy`, verifying `md5sum` if set."""
    return apply_file_operation(moves_df, root, _copy_file, ["dst_path"])


def apply_file_operation(
    moves_df: DataFrame, root: str, operation: FileOperation, spread_by: list[str]
) -> DataFrame:
    """Eagerly run `operation` once per row, adding `outcome`, `dst_md5` and `problem` columns."""
    schema = extend_schema(
        moves_df.schema, "outcome string, dst_md5 string, problem string"
    )
    return checkpoint_rows(
        flat_map_rows(with_root(moves_df, root), operation, schema, spread_by)
    )


def with_checksums(rows: DataFrame, root: str, **path_cols: str) -> DataFrame:
    """Eagerly add file checksums. Each keyword maps an output column to a column of file paths.

    The checksum is null if the file is missing or unreadable.
    """

    def add_checksums(volume: Volume, row: dict) -> Iterator[dict]:
        yield row | {
            name: volume.content_at(row[col]).md5sum for name, col in path_cols.items()
        }

    schema = extend_schema(
        rows.schema, ", ".join(f"{name} string" for name in path_cols)
    )
    return checkpoint_rows(
        flat_map_rows(
            with_root(rows, root), add_checksums, schema, list(path_cols.values())
        )
    )


def has_arrived() -> Column:
    """Return a predicate for copy outcomes where the target has the expected content."""
    return F.col("outcome").isin("copied", "present")


def absolute_root(root: str) -> str:
    """Return the root as a URI or absolute path that is valid on any executor."""
    return root if is_uri(root) else os.path.abspath(root)


def with_root(rows: DataFrame, root: str) -> DataFrame:
    """Add a `root` column with the base location that the rows' paths are relative to."""
    return rows.withColumn("root", lit(absolute_root(root)))


def flat_map_rows(
    rows: DataFrame, operation: FileOperation, schema: StructType, spread_by: list[str]
) -> DataFrame:
    """Repartition the rows evenly and flat-map `operation` over them. Requires a `root` column.

    Spark would size partitions by these small metadata rows rather than the files they reference.
    Batch inputs are therefore balanced by `size_bytes` if present, and by row count otherwise.
    Rows with the same `spread_by` values go to the same partition.
    """
    spark = rows.sparkSession
    if rows.isStreaming:
        partitioned_df = rows.repartition(shuffle_partitions(spark), *spread_by)
    elif "size_bytes" in rows.columns:
        weight = coalesce("size_bytes", lit(0)) + _FILE_OPEN_COST_BYTES
        partitioned_df = packed(
            rows, weight, spread_by, partial(_estimate_task_count, spark)
        )
    else:
        partitioned_df = rows.repartition(
            _estimate_task_count(spark, rows.count()), *spread_by
        )
    return _run_file_operation(partitioned_df, operation, schema)


def extend_schema(schema: StructType, fields: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(fields)])


def stat_file(volume: Volume, folder: str, file: DirectoryEntry) -> Iterator[dict]:
    """Yield the file's listing row, a `problem` row on error, or nothing if it no longer exists."""
    location = {"folder": folder, "file_name": file.name}
    try:
        if info := file.info or volume.look_up(f"{folder}/{file.name}"):
            yield location | {
                "modified_at": (info.mtime_ns or 0) // 1000,
                "size_bytes": info.size,
            }
    except StorageError as error:
        yield location | {"problem": error.reason}


def _estimate_task_count(spark: SparkSession, n_rows: int, n_bytes: int = 0) -> int:
    """Return the task count for the fewest full waves that keep tasks within `_BYTES_PER_TASK`.

    Downstream stages inherit this count, and the number of shuffle blocks is quadratic in it.
    """
    n_cores = spark.sparkContext.defaultParallelism
    cost_bytes = max(n_bytes, n_rows * _FILE_OPEN_COST_BYTES)
    n_waves = math.ceil(cost_bytes / (n_cores * _BYTES_PER_TASK))
    return max(min(n_waves * n_cores, n_rows), 1)


def _run_file_operation(
    rows: DataFrame, operation: FileOperation, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_volume = cache(Volume)
        records = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for row in records
            for result in operation(get_volume(row["root"]), row)
        )
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _walk(
    is_wanted: Callable[[str], object], volume: Volume, start: dict
) -> Iterator[dict]:
    if start["file_name"] is not None:
        yield from stat_file(
            volume, start["folder"], DirectoryEntry(start["file_name"], False)
        )
        return
    queue = deque([start["folder"]])
    folders_left = _FOLDERS_PER_WALK - 1
    files_left = _FILES_PER_WALK
    while queue:
        folder = queue.popleft()
        yield {"folder": folder}
        try:
            for entry in volume.entries(folder):
                if entry.is_folder and folders_left > 0:
                    queue.append(f"{folder}/{entry.name}")
                    folders_left -= 1
                elif entry.is_folder:
                    yield {"folder": f"{folder}/{entry.name}", "is_waiting": True}
                elif not is_wanted(entry.name):
                    continue
                elif entry.info or files_left > 0:
                    yield from stat_file(volume, folder, entry)
                    files_left -= 1
                else:
                    yield {
                        "folder": folder,
                        "file_name": entry.name,
                        "is_waiting": True,
                    }
        except StorageError as error:
            yield {"folder": folder, "problem": error.reason}


def _copy_file(volume: Volume, move: dict) -> Iterator[dict]:
    yield move | volume.copy(
        move["src_path"], move["dst_path"], move.get("md5sum")
    )._asdict()
