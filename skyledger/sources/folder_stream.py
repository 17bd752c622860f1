"""Structured Streaming source for new and modified files in a directory tree.

Modification time cannot be the offset, because images can arrive years late with their original
timestamps. The offset is instead the sequence number of a sweep (a full scan of the tree). In a
sweep, each task lists one path range and compares it with the range's previous snapshot. Ranges
that have grown are split for the next sweep, so even a single large folder is distributed across
many tasks. The initial ranges come from a walk of the tree. Files are only listed on executors.

Each task commits its results to the stream's journal before emitting any rows, and the first
commit for a sweep and range wins. Replaying a sweep therefore returns the same rows, even if the
tree has changed. Like a checkpoint, the journal requires storage with atomic directory renames.
"""

import itertools
import json
import logging
import re
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.paths import join_path
from skyledger.operators.ordering import number_rows
from skyledger.schemas import FILE_LISTING
from skyledger.sources.file_access import Volume, file_system_of
from skyledger.sources.file_errors import StorageError
from skyledger.sources.folder_tree import (
    ANY_NAME,
    absolute_root,
    with_root,
    stat_file,
    require_folder,
    walk_tree,
)
from skyledger.sources.python_sources import ensure_source_registered
from skyledger.sources.storage import qualify_path

FILES_PER_RANGE = 10_000

_LISTING_ARROW_SCHEMA = to_arrow_schema(FILE_LISTING)

# A file listing row: folder, file name, modification time in microseconds, size in bytes.
File = tuple[str, str, int, int]


def read_folder_stream(
    spark: SparkSession,
    root: str,
    start: str,
    journal_dir: str,
    name_pattern: str = ANY_NAME,
    settle_seconds: float = 0.0,
    files_per_range: int = FILES_PER_RANGE,
) -> DataFrame:
    """Return a streaming version of `list_files` that re-emits a file only when it changes.

    Each trigger scans the tree once. `journal_dir` must not be shared between streaming queries.
    A file is deferred to a later sweep if its metadata cannot be read, or if it was modified less
    than `settle_seconds` ago and may still be in transfer.
    """
    ensure_source_registered(spark, FolderSource)
    options = {
        "root": absolute_root(root),
        "start": start.rstrip("/"),
        "journal": qualify_path(spark, journal_dir),
        "names": name_pattern,
        "settle_seconds": settle_seconds,
        "files_per_range": files_per_range,
    }
    if not _Journal(options["journal"]).last_sweep():
        files_df = walk_tree(spark, root, start, name_pattern).files
        options["first_cuts"] = json.dumps(_range_boundaries(files_df, files_per_range))
    return with_root(spark.readStream.load(format=FolderSource.name(), **options), root)


class FolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> StructType:
        return FILE_LISTING

    def streamReader(self, schema: StructType) -> "SweepReader":
        return SweepReader(self.options)


@dataclass
class PathRange(InputPartition):
    """A partition covering the paths whose `_path_sort_key` is in [`low`, `high`).

    `high` is None if unbounded. `seen` is the journal path of the previous snapshot, if any.
    """

    entry: str
    low: str
    high: str | None
    seen: str | None

    def meets(self, low: str, high: str) -> bool:
        return self.low <= high and (self.high is None or low < self.high)


class SweepReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._root = options["root"]
        self._start = options.get("start", "")
        self._journal = _Journal(
            options["journal"], json.loads(options.get("first_cuts", "[]"))
        )
        self._names = re.compile(options.get("names", ANY_NAME), re.DOTALL)
        self._settle_seconds = float(options.get("settle_seconds", 0))
        self._files_per_range = int(options.get("files_per_range", FILES_PER_RANGE))

    def initialOffset(self) -> dict:
        return {"sweep": 0}

    def latestOffset(self) -> dict:
        require_folder(self._root, self._start)
        return {"sweep": self._journal.last_sweep() + 1}

    def partitions(self, start: dict, end: dict) -> Sequence[PathRange]:
        """Return the committed ranges of earlier sweeps and all ranges of the final sweep.

        Ranges that an earlier sweep did not commit are covered by later sweeps.
        """
        earlier_plans = map(
            self._journal.ranges, range(start["sweep"] + 1, end["sweep"])
        )
        committed = filter(
            self._journal.outcome, itertools.chain.from_iterable(earlier_plans)
        )
        return [*committed, *self._journal.ranges(end["sweep"])]

    def read(self, partition: PathRange) -> Iterator[pa.RecordBatch]:
        if not self._journal.outcome(partition):
            self._sweep(partition)
        for path in self._journal.outcome(partition)["arrivals"]:
            yield from self._journal.read_files(path).to_batches()

    def _sweep(self, partition: PathRange) -> None:
        seen = (
            set(_iter_files(self._journal.read_files(partition.seen)))
            if partition.seen
            else set()
        )
        staging_dir = self._journal.new_draft()
        outcome = {"arrivals": [], "ranges": []}

        def stage_listing(files: list[File], name: str) -> str:
            self._journal.write_files(files, f"{staging_dir}/{name}.parquet")
            return f"{partition.entry}/{name}.parquet"

        for index, files in enumerate(self._in_ranges(self._files_in(partition, seen))):
            if changed_files := [file for file in files if file not in seen]:
                outcome["arrivals"].append(
                    stage_listing(changed_files, f"arrivals-{index}")
                )
            is_unchanged = not changed_files and len(files) == len(seen)
            low = _path_sort_key(*files[0][:2]) if index else partition.low
            snapshot = (
                partition.seen
                if is_unchanged
                else stage_listing(files, f"seen-{index}")
            )
            outcome["ranges"].append([low, snapshot])
        self._journal.publish(staging_dir, partition.entry, outcome)

    def _in_ranges(self, files: Iterator[File]) -> Iterator[list[File]]:
        """Split a range only once it exceeds twice the target size, to avoid many tiny ranges."""
        size = 2 * self._files_per_range
        head = list(itertools.islice(files, size + 1))
        size = size if len(head) <= size else size // 2
        files = itertools.chain(head, files)
        while chunk := list(itertools.islice(files, size)):
            yield chunk

    def _files_in(self, partition: PathRange, seen: set[File]) -> Iterator[File]:
        """Yield the range's files in sort key order.

        Inaccessible or recently modified files keep their state from the previous snapshot.
        """
        volume = Volume(self._root)
        seen_by_key = {_path_sort_key(*file[:2]): file for file in seen}

        def scan_folder(folder: str) -> Iterator[File]:
            try:
                entries = (
                    (_path_sort_key(folder, entry.name), entry)
                    for entry in volume.entries(folder)
                )
                in_range = sorted(
                    item for item in entries if partition.meets(item[0], item[0] + "\1")
                )
            except StorageError as error:
                logging.getLogger(__name__).warning(
                    "cannot list %s (%s)", folder, error.reason
                )
                subtree_keys = (
                    key
                    for key in seen_by_key
                    if key.startswith(_path_sort_key(folder, ""))
                )
                yield from map(seen_by_key.get, sorted(subtree_keys))
                return
            for key, entry in in_range:
                if entry.is_folder:
                    yield from scan_folder(f"{folder}/{entry.name}")
                elif partition.meets(key, key) and self._names.fullmatch(entry.name):
                    for row in stat_file(volume, folder, entry):
                        if self._has_settled(row):
                            yield tuple(
                                row[name] for name in _LISTING_ARROW_SCHEMA.names
                            )
                        elif key in seen_by_key:
                            yield seen_by_key[key]

        return scan_folder(self._start)

    def _has_settled(self, row: dict) -> bool:
        if "problem" in row:
            return False
        return abs(time.time() - row["modified_at"] / 1e6) >= self._settle_seconds


class _Journal:
    """Write-ahead log. Each sweep has a folder for its plan and one for each range's outcome."""

    def __init__(self, location: str, initial_boundaries: Sequence[str] = ()):
        self._first_cuts = initial_boundaries
        filesystem, folder = file_system_of(location)
        filesystem.create_dir(folder)
        self._files = fs.SubTreeFileSystem(folder, filesystem)

    def last_sweep(self) -> int:
        """Find the last planned sweep by exponential search. Sweeps are consecutive from 1."""
        last, step = 0, 1
        while step:
            if self._files.get_file_info(f"{last + step:08d}/plan/entry.json").is_file:
                last, step = last + step, step * 2
            else:
                step //= 2
        return last

    def ranges(self, sweep: int) -> list[PathRange]:
        """Return the sweep's ranges, planned lazily. Empty ranges merge into the preceding one."""
        entry = f"{sweep:08d}/plan"
        if not self._content(entry):
            planned = (
                [] if sweep > 1 else [[low, None] for low in ["", *self._first_cuts]]
            )
            for partition in self.ranges(sweep - 1) if sweep > 1 else []:
                outcome = self.outcome(partition)
                planned += (
                    outcome["ranges"] if outcome else [[partition.low, partition.seen]]
                )
            self._files.create_dir(f"{sweep:08d}")
            self.publish(self.new_draft(), entry, {"ranges": planned or [["", None]]})
        lower_bounds, snapshots = zip(*self._content(entry)["ranges"])
        specs = zip(["", *lower_bounds[1:]], [*lower_bounds[1:], None], snapshots)
        return [
            PathRange(f"{sweep:08d}/{index:06d}", *spec)
            for index, spec in enumerate(specs)
        ]

    def outcome(self, partition: PathRange) -> dict | None:
        return self._content(partition.entry)

    def read_files(self, path: str) -> pa.Table:
        with self._files.open_input_file(path) as stream:
            return pq.ParquetFile(stream).read(use_threads=False)

    def write_files(self, files: list[File], path: str) -> None:
        table = pa.table(list(zip(*files)), schema=_LISTING_ARROW_SCHEMA)
        pq.write_table(table, path, filesystem=self._files)

    def new_draft(self) -> str:
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        self._files.create_dir(staging_dir)
        return staging_dir

    def publish(self, staging_dir: str, entry: str, content: dict) -> None:
        """Commit `staging_dir` as `entry`, unless another attempt of the task committed first."""
        with self._files.open_output_stream(f"{staging_dir}/entry.json") as stream:
            stream.write(json.dumps(content).encode())
        try:
            self._files.move(staging_dir, entry)
        except OSError:
            if not self._content(entry):
                raise

    def _content(self, entry: str) -> dict | None:
        if not self._files.get_file_info(f"{entry}/entry.json").is_file:
            return None
        with self._files.open_input_stream(f"{entry}/entry.json") as stream:
            return json.loads(stream.read())


def _range_boundaries(files_df: DataFrame, files_per_range: int) -> list[str]:
    """Return the lower-bound sort key of each range in the listing, except the first."""
    if files_df.count() <= files_per_range:
        return []
    keys_df = files_df.select(replace(join_path(), lit("/"), lit("\0")).alias("key"))
    numbered_df = number_rows(keys_df, ["key"], "position", 0)
    position = col("position")
    boundaries_df = numbered_df.where(
        (position > 0) & (position % files_per_range == 0)
    )
    return sorted(key for (key,) in boundaries_df.select("key").collect())


def _path_sort_key(folder: str, name: str) -> str:
    """Return a key that sorts paths depth-first, keeping each folder's subtree contiguous."""
    return f"{folder}/{name}".replace("/", "\0")


def _iter_files(listing: pa.Table) -> Iterator[File]:
    folders, names, mtimes, sizes = listing.columns
    return zip(
        *(
            column.to_pylist()
            for column in (folders, names, mtimes.cast(pa.int64()), sizes)
        )
    )
