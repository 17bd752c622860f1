"""Streaming results are independent of arrival order, batching, restarts and replays."""

import random

import pytest

from skyledger.plain_sql import has_plain_sql, load_plain_sql
from skyledger.sources.archive import Archive
from skyledger.streaming import arrivals, library
from skyledger.streaming.ingest import ingest_stream
from tests.support import awkward, brute_force
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.samples import append_to_table, file, make_image_bytes
from tests.support.stops import remove_last_commit, stopping_at

STREAMING_TABLES = ("landing_files", "library_files", "solver_sidecars")


def run_in_micro_batches(spark, job, archive_of, work_dir):
    """Stream the edge-case archive's files in three random batches, over two runs with a replay."""
    tables = awkward.generate_tables()
    shuffled = {
        name: random.Random(name).sample(tables[name], len(tables[name]))
        for name in STREAMING_TABLES
    }
    data_dir = archive_of(
        **tables | {name: rows[0::3] for name, rows in shuffled.items()}
    )
    job(spark, data_dir, work_dir)
    remove_last_commit(work_dir)
    for name, rows in shuffled.items():
        append_to_table(data_dir, name, rows[1::3])
        append_to_table(data_dir, name, rows[2::3])
    return data_dir, job(spark, data_dir, work_dir, files_per_delivery=1)


@pytest.mark.parametrize(
    "job",
    [
        arrivals.stream_arrival_counts,
        arrivals.stream_target_totals,
        arrivals.stream_transfer_bursts,
        library.stream_solve_backlog,
        library.stream_integrity_alerts,
    ],
)
def test_micro_batching_and_replays_do_not_change_result(
    spark, archive_of, work_dir, job
):
    data_dir, result_df = run_in_micro_batches(spark, job, archive_of, work_dir)
    if has_plain_sql(job):
        expected = run_sql(data_dir, load_plain_sql(job)).to_pylist()
    else:
        expected = list(getattr(brute_force, job.__name__)(awkward.generate_tables()))
    assert_same_rows(result_df, expected)
    assert_same_rows(job(spark, data_dir, work_dir), expected)


def test_streaming_ingest_adds_distinct_content_with_contiguous_ids(
    spark, archive_of, work_dir
):
    data_dir, result_df = run_in_micro_batches(
        spark, ingest_stream, archive_of, work_dir
    )
    tables = awkward.generate_tables()
    assert_same_rows(result_df.drop("id"), brute_force.ingest_stream(tables))
    archive = Archive(spark, data_dir, work_dir)
    existing_ids = sorted(row["id"] for row in tables["frame_catalog"])
    ids = [frame_id for (frame_id,) in collect_sorted_rows(archive.catalog(), "id")]
    assert ids == existing_ids + list(range(existing_ids[-1] + 1, ids[-1] + 1))
    triage_counts = brute_force.count_verdicts(
        brute_force.classify_landing_images(tables)
    )
    assert (
        archive.read("stream_quarantine").count() == triage_counts["unreadable_files"]
    )
    assert archive.read("stream_purge_list").count() == triage_counts["bad_files"]


def test_crash_between_table_writes_does_not_duplicate_rows(
    spark, archive_of, work_dir
):
    landing_files = [
        file("/landing/a.fit", make_image_bytes(1)),
        file("/landing/b.fit", b""),
    ]
    data_dir = archive_of(landing_files=landing_files)
    with stopping_at("frame_catalog"):
        ingest_stream(spark, data_dir, work_dir)
    append_to_table(
        data_dir,
        "landing_files",
        [file("/landing/again.fit", make_image_bytes(1), "1999-01-01")],
    )
    ingest_stream(spark, data_dir, work_dir)
    archive = Archive(spark, data_dir, work_dir)
    assert collect_sorted_rows(archive.catalog(), "id", "orig_file") == [(1, "a.fit")]
    assert collect_sorted_rows(archive.read("stream_quarantine"), "file_name") == [
        ("b.fit",)
    ]


def test_late_arriving_file_merges_two_bursts(spark, archive_of, work_dir):
    first_file, late_file, last_file = (
        file(f"/landing/{minute}", b"x", f"2021-01-01T12:{minute}:00")
        for minute in (10, 20, 30)
    )
    data_dir = archive_of(landing_files=[first_file, last_file])
    assert arrivals.stream_transfer_bursts(spark, data_dir, work_dir).count() == 2
    append_to_table(data_dir, "landing_files", [late_file])
    assert collect_sorted_rows(
        arrivals.stream_transfer_bursts(spark, data_dir, work_dir)
    ) == [("/landing", first_file["modified_at"], last_file["modified_at"], 3, 3)]
