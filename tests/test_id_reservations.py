"""Reserved IDs stay assigned to their file or batch, even when other jobs run in between."""

import errno
import os

import pytest

from skyledger.catalog import ids
from skyledger.catalog.reserving import reserve_staged_ids, find_unreserved_ranges
from skyledger.catalog.staging import (
    append_catalog,
    append_staged_batches,
    merge_staged_edits,
)
from skyledger.sources.archive import Archive
from skyledger.streaming import ingest
from tests.support.comparing import collect_sorted_rows
from tests.support.samples import (
    file,
    make_catalog_row,
    make_image_bytes,
    make_staged_row,
)

LANDING_FILES = [file("/landing/a.fit", make_image_bytes("a"))]


def test_rerun_does_not_reuse_ids_below_staged_range(spark, archive_of, work_dir):
    data_dir = archive_of(
        staged_frames=[make_staged_row(1, frame_id) for frame_id in (2, 3, 4)]
    )
    assert ids.reserve_ids(Archive(spark, data_dir, work_dir), 2, "run", str) == 1
    assert collect_sorted_rows(reserve_staged_ids(spark, data_dir, work_dir)) == [
        (1, 3, 4, 2)
    ]
    archive = Archive(spark, data_dir, work_dir)
    assert ids.reserve_ids(archive, 3, "run", str) == 5
    assert collect_sorted_rows(ids.read_reservations(archive)) == [
        (1, 2, "1"),
        (3, 4, "batch 1"),
        (5, 7, "5"),
    ]


def test_large_batch_ranges_span_partitions(spread_out):
    first_batch_df = spread_out.range(1, 30_001).selectExpr("id", "1L AS batch_id")
    second_batch_df = spread_out.range(20_001, 20_011).selectExpr(
        "id", "2L AS batch_id"
    )
    ranges_df = find_unreserved_ranges(
        first_batch_df.union(second_batch_df).union(second_batch_df),
        spread_out.range(100, 200),
    )
    expected = [(1, 1, 99), (1, 200, 20_000), (1, 20_011, 30_000), (2, 20_001, 20_010)]
    assert collect_sorted_rows(ranges_df) == expected


def test_reservation_bounds_are_inclusive(spark, archive_of, work_dir):
    archive = Archive(
        spark, archive_of(frame_catalog=[make_catalog_row(999)]), work_dir
    )
    assert ids.reserve_ids(archive, 3000, "first", str) == 1000
    assert ids.reserve_ids(archive, 10, "second", str) == 4000
    assert (
        ids.reserve_ids(archive, 0, "second", str) == ids.next_free_id(archive) == 4000
    )
    candidates_df = spark.range(5000).selectExpr(
        "id", "if(id % 2 = 0, '1000', NULL) AS added_by"
    )
    conflicts_df = ids.find_reservation_conflicts(
        candidates_df, ids.read_reservations(archive)
    )
    assert collect_sorted_rows(conflicts_df) == [
        (frame_id,) for frame_id in range(1001, 4000, 2)
    ]


@pytest.mark.parametrize(("module", "job"), [(ingest, ingest.ingest_stream)])
def test_ingest_rejects_duplicate_id(
    spark, archive_of, work_dir, monkeypatch, module, job
):
    data_dir = archive_of(
        frame_catalog=[make_catalog_row(7)], landing_files=LANDING_FILES
    )
    monkeypatch.setattr(module, "next_free_id", lambda _: 7)
    with pytest.raises(Exception, match=r"7 \(id_in_catalog\)"):
        job(spark, data_dir, work_dir)
    assert Archive(spark, data_dir, work_dir).table("frame_catalog").version == 0
