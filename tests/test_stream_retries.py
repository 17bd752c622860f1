"""Streams on a real directory retry failed opens and process each file once, when readable."""

import errno

import pytest
from pyspark.sql import functions as F

from skyledger.sources.archive import Archive
from skyledger.streaming import arrivals, library
from skyledger.streaming.ingest import ingest_stream
from tests.support.comparing import collect_sorted_rows
from tests.support.samples import (
    file,
    make_catalog_row,
    make_image_bytes,
    path,
    write_tree,
)
from tests.support.stops import remove_last_commit, stopping_at


def make_landing_files(*names):
    return [file(f"/landing/{name}.fit", make_image_bytes(name)) for name in names]


def test_retried_file_is_ingested_exactly_once_across_restarts(
    spark, archive_of, work_dir, storage
):
    data_dir = write_tree(
        archive_of(landing_files=None), make_landing_files("fine", "locked")
    )

    def run_stream():
        ingest_stream(spark, data_dir, work_dir, include_duplicates=True)
        return collect_sorted_rows(
            Archive(spark, data_dir, work_dir).catalog(), "id", "orig_file"
        )

    storage.fail("open", "/locked.fit", errno.EACCES)
    with stopping_at("frame_catalog", after_commit=True):
        run_stream()
    # The replayed micro-batch must not treat the already catalogued file as pending.
    storage.fail("open", "/fine.fit", errno.EIO)
    assert run_stream() == [(1, "fine.fit")]
    storage.mend()
    assert run_stream() == [(1, "fine.fit"), (2, "locked.fit")]
    remove_last_commit(work_dir)
    assert run_stream() == [(1, "fine.fit"), (2, "locked.fit")]
    assert storage.paths("open") == ["/landing/locked.fit"]
    quarantine_df = Archive(spark, data_dir, work_dir).read("stream_quarantine")
    assert collect_sorted_rows(quarantine_df, "file_name", "reason") == [
        ("locked.fit", "forbidden")
    ]


def test_counts_modified_file_once_and_stops_retrying_missing_file(
    spark, archive_of, work_dir, storage
):
    data_dir = write_tree(
        archive_of(landing_files=None),
        make_landing_files("changed", "lost", "returning"),
    )

    def run_stream():
        counts_df = arrivals.stream_arrival_counts(spark, data_dir, work_dir)
        last_read_df = Archive(spark, data_dir, work_dir).read(
            "last_read_by_arrival_counts"
        )
        totals = counts_df.agg(F.sum("new_files"), F.sum("unreadable_files")).first()
        return *totals, last_read_df.dropna(subset="problem").count()

    storage.fail("open", ".fit", errno.ENOENT)
    assert run_stream() == (None, None, 3)
    storage.mend()
    storage.fail("open", "/lost.fit", errno.ENOENT)
    write_tree(data_dir, [file("/landing/changed.fit", make_image_bytes("sent again"))])
    assert run_stream() == (2, 0, 0)


def test_target_totals_deduplicate_content_across_retries(
    spark, archive_of, work_dir, storage
):
    files = make_landing_files("fine", "locked") + [
        file("/landing/twin.fit", make_image_bytes("fine")),
        file("/landing/locked twin.fit", make_image_bytes("fine")),
        file("/landing/dark.fit", make_image_bytes("dark", IMAGETYP="DARK")),
        file("/landing/BAD_marked.fit", make_image_bytes("marked")),
        file("/landing/empty.fit", b""),
    ]
    data_dir = write_tree(archive_of(landing_files=None), files)

    def run_stream():
        totals_df = arrivals.stream_target_totals(spark, data_dir, work_dir)
        return collect_sorted_rows(totals_df, "object_name", "n", "total_exposure")

    storage.fail("open", "/locked.fit", errno.EACCES)
    storage.fail("open", "/locked twin.fit", errno.EACCES)
    with stopping_at("counted_lights", after_commit=True):
        run_stream()
    assert run_stream() == [("M31", 1, 60)]
    storage.mend()
    assert run_stream() == [("M31", 2, 120)]
    remove_last_commit(work_dir)
    assert run_stream() == [("M31", 2, 120)]


@pytest.mark.parametrize(
    "job", [library.stream_integrity_alerts, library.stream_solve_backlog]
)
def test_library_streams_retry_after_open_failure(
    spark, archive_of, work_dir, storage, job
):
    data_dir = archive_of(frame_catalog=[make_catalog_row(1)], library_files=None)
    write_tree(
        data_dir, [file(path(make_catalog_row(1)), make_image_bytes("other pixels"))]
    )
    storage.fail("open", "_a.fit", errno.EIO)
    assert job(spark, data_dir, work_dir).count() == 0
    storage.mend()
    assert job(spark, data_dir, work_dir).count() == 1
