"""Test that streams over real folders process each file exactly once across restarts and replays."""

import errno
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from skyledger.catalog.checksums import index_checksums
from skyledger.functions.paths import frame_file_pattern
from skyledger.sources.archive import Archive
from skyledger.sources.folder_stream import SweepReader, read_folder_stream
from skyledger.streaming import arrivals, library
from skyledger.streaming.ingest import ingest_stream
from skyledger.streaming.watching import watch_landing_folder
from tests.support import awkward, brute_force
from tests.support.comparing import assert_same_rows, load_tables, collect_sorted_rows
from tests.support.samples import (
    file,
    make_catalog_row,
    make_image_bytes,
    md5,
    path,
    read_tree,
    write_tree,
)
from tests.support.stops import remove_last_commit, stopping_at

FILE_BATCHES = [
    ["_CALIBRATION_/_dark.fit", "night 1/21:00:05.fit"],
    [".hidden/a.fits", "night 1/100%.fit"],
    ["a.fit", "_/.x/ü:#.fit"],
]


class StreamSourceDriver:
    """Drive the streaming source as Spark does, creating a new reader for every call."""

    def __init__(self, folder, **options):
        self.root = folder / "volume"
        self.root.mkdir()
        self._options = dict(
            root=str(self.root), journal=str(folder / "journal"), **options
        )
        self.offsets = [self.reader.initialOffset()]

    @property
    def reader(self):
        return SweepReader(self._options)

    def put(self, *paths, content=b"x"):
        write_tree(self.root, [file(file_path, content) for file_path in paths])

    def plan(self):
        self.offsets.append(self.reader.latestOffset())
        return self.reader.partitions(*self.offsets[-2:])

    def read(self, partitions):
        batches = (
            batch for partition in partitions for batch in self.reader.read(partition)
        )
        return sorted(path(row) for batch in batches for row in batch.to_pylist())

    def next(self):
        return self.read(self.plan())


def test_scan_emits_new_and_modified_files_and_supports_replay(tmp_path):
    source = StreamSourceDriver(tmp_path, names=frame_file_pattern())
    assert source.next() == []
    source.put("/_a/1:0.fit", "/.b/2.fit", "/.b/.skipped.fit", "/notes.txt")
    assert source.next() == ["/.b/2.fit", "/_a/1:0.fit"]
    source.put("/.b/2.fit", "/old.fit", content=b"longer")
    os.utime(source.root / "old.fit", (0, 0))
    (source.root / "_a").rename(tmp_path / "away")
    replay_partitions = source.reader.partitions(*source.offsets[1:])
    assert source.read(replay_partitions) == ["/.b/2.fit", "/_a/1:0.fit"]
    assert source.next() == ["/.b/2.fit", "/old.fit"]
    assert source.next() == []
    assert (
        len(
            source.read(source.reader.partitions(source.offsets[0], source.offsets[-1]))
        )
        == 4
    )


def test_range_partitions_rebalance_without_losing_files(tmp_path, storage):
    source = StreamSourceDriver(tmp_path, files_per_range="5")
    folders = ["", "/a", "/a b", "/a/b", "/a.b", "/inbox", "/inbox", "/inbox", "/é"]
    paths = [f"{folders[n % 9]}/{n * 7919 % 1000}.fit" for n in range(240)]
    for batch in (paths[0::3], paths[1::3], paths[2::3]):
        source.put(*batch)
        assert source.next() == sorted(batch)
    for partition in source.plan():
        storage.mend()
        assert source.read([partition]) == []
        assert 0 < len(storage.paths("look up")) <= 10

    n_partitions = len(source.plan())
    (source.root / "inbox").rename(tmp_path / "away")
    assert source.next() == []
    assert len(source.plan()) < n_partitions
    source.put("/ first.fit", "/inbox/new.fit", "/ü last.fit")
    assert source.next() == ["/ first.fit", "/inbox/new.fit", "/ü last.fit"]


def test_initial_scan_is_partitioned(spark, tmp_path):
    folders = ["", "/a", "/a b", "/a/b", "/inbox", "/inbox", "/é"]
    paths = [f"/landing{folders[n % 7]}/{n}.fit" for n in range(30)]
    root = write_tree(
        tmp_path / "volume", [file(file_path, b"x") for file_path in paths]
    )
    stream_df = read_folder_stream(
        spark, root, "/landing", str(tmp_path / "journal"), files_per_range=5
    )
    partitions = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: partitions.extend(batch_df.rdd.glom().collect())
    )
    checkpoint_dir = str(tmp_path / "position")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert list(map(len, partitions)) == [5] * 6
    assert sorted(path(row) for rows in partitions for row in rows) == sorted(paths)


def test_task_retry_preserves_result_of_first_attempt(tmp_path):
    source = StreamSourceDriver(tmp_path)
    source.put("/a")
    partitions = source.plan()
    assert source.read(partitions) == ["/a"]
    source.put("/b")
    source.reader._sweep(partitions[0])
    assert (source.read(partitions), source.next()) == (["/a"], ["/b"])


def test_files_are_deferred_while_in_transfer_or_inaccessible(tmp_path, storage):
    source = StreamSourceDriver(tmp_path, settle_seconds="3600")
    source.put("/disk/a", "/disk/b", "/c")
    for name in ("disk/a", "c"):
        os.utime(source.root / name, (0, 0))
    assert source.next() == ["/c", "/disk/a"]
    os.utime(source.root / "disk/b", (0, 0))
    storage.fail("list", "/disk", errno.EACCES)
    storage.fail("look up", "/c", errno.EACCES)
    assert source.next() == []
    storage.mend()
    assert source.next() == ["/disk/b"]


def test_unmounted_volume_raises_file_not_found(tmp_path):
    with pytest.raises(FileNotFoundError):
        StreamSourceDriver(tmp_path, start="/landing").plan()


@pytest.mark.parametrize("job", [ingest_stream, watch_landing_folder])
def test_batches_are_ingested_exactly_once_across_restarts(
    spark, archive_of, work_dir, job
):
    data_dir = archive_of(
        frame_catalog=[make_catalog_row(9, md5sum=md5(make_image_bytes("a.fit")))],
        landing_files=None,
    )

    def write_and_ingest(names):
        write_tree(
            data_dir,
            [file(f"/landing/{name}", make_image_bytes(name)) for name in names],
        )
        job(spark, data_dir, work_dir, include_duplicates=True)

    index_checksums(spark, data_dir, work_dir)
    write_and_ingest(FILE_BATCHES[0])
    remove_last_commit(work_dir)
    with stopping_at("frame_catalog"):
        write_and_ingest(FILE_BATCHES[1])
    write_and_ingest(FILE_BATCHES[2])
    ingested_rows = (
        Archive(spark, data_dir, work_dir)
        .catalog()
        .filter("id > 9")
        .orderBy("id")
        .collect()
    )
    source_paths = [
        (row.id, f"{row.orig_folder}/{row.orig_file}") for row in ingested_rows
    ]
    assert source_paths == list(
        enumerate((f"/landing/{name}" for batch in FILE_BATCHES for name in batch), 10)
    )


def test_monitoring_streams_read_folders_like_tables(spark, archive_of):
    tables = awkward.generate_tables()
    streamed_tables = ("landing_files", "library_files", "solver_sidecars")
    data_dir = archive_of(**tables | dict.fromkeys(streamed_tables))
    for row in (row for name in streamed_tables for row in tables[name]):
        since_epoch = row["modified_at"].replace(tzinfo=UTC) - datetime.fromtimestamp(
            0, UTC
        )
        mtime_ns = since_epoch // timedelta(microseconds=1) * 1000
        os.utime(write_tree(data_dir, [row]) + path(row), ns=(mtime_ns, mtime_ns))
    jobs = [arrivals.stream_arrival_counts, arrivals.stream_target_totals]
    jobs += [library.stream_solve_backlog, library.stream_integrity_alerts]
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job, result_df in zip(
            jobs, pool.map(lambda job: job(spark, data_dir), jobs)
        ):
            assert_same_rows(result_df, getattr(brute_force, job.__name__)(tables))


def test_watcher_matches_brute_force_on_edge_case_files(
    spark, awkward_dir, tmp_path, work_dir
):
    tables = load_tables(awkward_dir)
    root = tmp_path / "volume"
    (root / "landing").mkdir(parents=True)
    landing_files = tables["landing_files"]
    for batch_number in (1, 2, 3):
        write_tree(
            root,
            [
                row
                for row in landing_files
                if brute_force.get_batch_number(row) == batch_number
            ],
        )
        files_df = watch_landing_folder(
            spark, awkward_dir, work_dir, str(root), include_duplicates=True
        )
    expected = list(brute_force.watch_landing_folder(tables))
    assert_same_rows(files_df, expected)
    assert read_tree(root) == {
        path(row): row["file_bytes"] for row in landing_files + expected
    }


def test_watcher_ingests_files_until_stopped(spark, archive_of, work_dir):
    data_dir = archive_of()
    Path(data_dir, "landing").mkdir()
    with ThreadPoolExecutor(1) as pool:
        options = {"every_seconds": 0.2, "settle_seconds": 0.2}
        future = pool.submit(watch_landing_folder, spark, data_dir, work_dir, **options)
        try:
            for version, name in enumerate("ab", 1):
                write_tree(
                    data_dir, [file(f"/landing/{name}.fit", make_image_bytes(name))]
                )
                deadline = time.monotonic() + 120
                while (
                    Archive(spark, data_dir, work_dir).table("open_entries").version
                    < version
                ):
                    assert time.monotonic() < deadline and not (
                        future.done() and future.result()
                    )
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "id", "orig_file") == [
        (1, "a.fit"),
        (2, "b.fit"),
    ]
