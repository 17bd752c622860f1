"""Jobs run sequentially in a shared work directory preserve each other's writes."""

from skyledger.catalog.duplicates import mark_duplicates
from skyledger.catalog.export import export_catalog
from skyledger.catalog.staging import append_staged_batches
from skyledger.ingest.metadata import extract_frame_metadata
from skyledger.integrity.repair import backfill_checksums
from skyledger.plans.cleanup import plan_duplicate_purge
from skyledger.sources.archive import Archive
from skyledger.streaming.ingest import ingest_stream
from tests.support.comparing import collect_sorted_rows
from tests.support.samples import (
    file,
    make_catalog_row,
    make_image_bytes,
    md5,
    path,
    make_staged_row,
)
from tests.support.stops import stopping_at


def test_sequential_jobs_preserve_earlier_writes(spark, archive_of, work_dir):
    data_dir = archive_of(
        frame_catalog=[
            make_catalog_row(1),
            make_catalog_row(2, md5sum=md5(make_image_bytes(1))),
            make_catalog_row(3, md5sum=None),
        ],
        staged_frames=[make_staged_row(7, 4), make_staged_row(8, 1)],
        library_files=[
            file(path(make_catalog_row(n)), make_image_bytes(seed))
            for n, seed in [(1, 1), (2, 1), (3, 3)]
        ],
        landing_files=[
            file("/landing/new.fit", make_image_bytes("new")),
            file("/landing/empty.fit", b""),
        ],
    )

    def open_archive():
        return Archive(spark, data_dir, work_dir)

    with stopping_at("frame_catalog", after_commit=True):
        append_staged_batches(spark, data_dir, work_dir)
    report_df = append_staged_batches(spark, data_dir, work_dir)
    assert collect_sorted_rows(report_df) == [(7, 1, 0, True, 1), (8, 1, 1, False, 0)]
    assert collect_sorted_rows(open_archive().read("refused_rows"), "batch_id") == [
        (8,)
    ]
    assert open_archive().table("frame_catalog").version == 1

    mark_duplicates(spark, data_dir, work_dir)
    for _ in range(2):
        backfill_checksums(spark, data_dir, work_dir)
        assert open_archive().table("frame_catalog").version == 3
    extract_frame_metadata(spark, data_dir, work_dir)
    assert collect_sorted_rows(ingest_stream(spark, data_dir, work_dir), "id") == [(5,)]

    assert collect_sorted_rows(
        open_archive().catalog(), "id", "keep_id", "delete_me", "added_by"
    ) == [
        (1, 1, False, None),
        (2, 1, True, None),
        (3, None, None, None),
        (4, 4, False, "batch 7"),
        (5, None, None, "stream"),
    ]
    for table in ("quarantine", "stream_quarantine"):
        assert collect_sorted_rows(open_archive().read(table), "file_name") == [
            ("empty.fit",)
        ]
    assert collect_sorted_rows(
        plan_duplicate_purge(spark, data_dir, work_dir), "id", "keep_id"
    ) == [(2, 1)]
    assert (
        export_catalog(spark, data_dir, work_dir).dropna(subset="md5sum").count() == 5
    )
