"""Test the output and idempotency of jobs that modify the catalog or a staging table."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from skyledger.catalog import duplicates, export, importing, quality, staging, typed
from skyledger.catalog.ids import InvalidIdError
from skyledger.integrity import repair
from skyledger.reports.targets import target_summary
from skyledger.schemas import CATALOG, STAGING, WORKING_CATALOG
from skyledger.sources.archive import Archive
from tests.support.comparing import collect_sorted_rows
from tests.support.samples import (
    file,
    make_catalog_row,
    make_image_bytes,
    path,
    make_staged_row,
)
from tests.support.stops import stopping_at


def test_batches_are_appended_atomically_once_or_rejected_with_reasons(
    spark, archive_of, work_dir
):
    rows = [
        make_staged_row(1, 1),
        make_staged_row(1, 2),
        make_staged_row(2, 3),
        make_staged_row(3, 3),
        make_staged_row(4, 4),
        make_staged_row(4, 5),
    ]
    data_dir = archive_of(
        frame_catalog=[make_catalog_row(1, bad="TRUE")], staged_frames=rows
    )
    with stopping_at("frame_catalog"):
        staging.append_staged_batches(spark, data_dir, work_dir)
    archive = Archive(spark, data_dir, work_dir)
    assert archive.catalog().count() == 1
    assert collect_sorted_rows(archive.read("refused_rows"), "id", "reason") == [
        (1, "id_in_catalog"),
        (2, "clash_in_batch"),
        (3, "id_repeated"),
        (3, "id_repeated"),
    ]
    appended_rows = [
        make_catalog_row(frame_id, added_by="batch 4") for frame_id in (4, 5)
    ]
    for _ in range(2):
        staging.append_staged_batches(spark, data_dir, work_dir)
        expected_df = spark.createDataFrame(
            [make_catalog_row(1, bad="TRUE"), *appended_rows], WORKING_CATALOG
        )
        assert collect_sorted_rows(
            Archive(spark, data_dir, work_dir).catalog()
        ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("ids", [[1], [2, 2], [None]])
def test_append_rejects_invalid_ids(spark, archive_of, work_dir, ids):
    archive = Archive(spark, archive_of(frame_catalog=[make_catalog_row(1)]), work_dir)
    with pytest.raises(InvalidIdError):
        staging.append_catalog(
            archive,
            spark.createDataFrame([make_staged_row(1, n) for n in ids], STAGING),
        )
    assert archive.catalog().count() == 1


@pytest.mark.parametrize("ids", [[2, 2], [None]])
def test_load_catalog_rejects_invalid_ids(spark, archive_of, ids):
    with pytest.raises(InvalidIdError):
        typed.load_catalog(
            spark, archive_of(frame_catalog=[make_catalog_row(n) for n in ids])
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_create_archive_maps_legacy_column_names_and_does_not_overwrite(
    spark, tmp_path, line_end
):
    (tmp_path / "frame_catalog.csv").write_text(
        "index,id,file,object,obs-date,filter,exposure,camera,file_not_found\n"
        '0,7,"a,b.fit",M31,2021-01-01,"",n/a,,1\n',
        newline=line_end,
    )
    data_dir = str(tmp_path / "data")
    counts = dict(
        collect_sorted_rows(importing.create_archive(spark, data_dir, str(tmp_path)))
    )
    assert (counts["frame_catalog"], counts["cameras"]) == (1, 0)
    imported_values = dict(
        id=7, file_name="a,b.fit", object_name="M31", date_obs="2021-01-01"
    )
    expected = (
        dict.fromkeys(CATALOG.names)
        | imported_values
        | dict(filter_name="", file_not_found=True)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        importing.create_archive(spark, data_dir, str(tmp_path))
    assert Archive(spark, data_dir).catalog().first().asDict() == expected


def test_merge_preserves_flags_and_quarantines_conflicts(spark, archive_of, work_dir):
    existing_rows = [
        make_catalog_row(1, bad="TRUE", orig_file="first.fit"),
        make_catalog_row(2),
    ]
    edits = [
        make_staged_row(1, 1, x=1),
        make_staged_row(2, 1, x=None),
        make_staged_row(2, 1, x=None),
        make_staged_row(1, 2, x=1),
    ]
    edits += [
        make_staged_row(2, 2),
        make_staged_row(2, 2, focal_length="952.0"),
        make_staged_row(2, 3, orig_file="c.fit"),
    ]
    data_dir = archive_of(frame_catalog=existing_rows, staged_frames=edits)
    expected = [
        existing_rows[0] | dict(x=None),
        existing_rows[1],
        make_catalog_row(3, orig_file="c.fit"),
    ]
    for _ in range(2):
        staging.merge_staged_edits(spark, data_dir, work_dir)
        archive = Archive(spark, data_dir, work_dir)
        assert collect_sorted_rows(archive.catalog()) == collect_sorted_rows(
            spark.createDataFrame(expected, WORKING_CATALOG)
        )
    conflicts_df = archive.read("merge_conflicts")
    assert collect_sorted_rows(conflicts_df, "id", "focal_length") == [
        (2, "952"),
        (2, "952.0"),
    ]


@pytest.mark.parametrize(
    ("job", "flaw"),
    [
        (repair.backfill_checksums, dict(md5sum=None)),
        (repair.relink_moved_files, dict(folder="/library/old")),
        (duplicates.mark_duplicates, dict(duplicate=1.0, instances=9.0)),
    ],
)
def test_repair_is_persisted_and_idempotent(spark, archive_of, work_dir, job, flaw):
    valid_rows = [
        make_catalog_row(frame_id, duplicate=0.0, instances=1.0) for frame_id in (1, 2)
    ]
    data_dir = archive_of(
        frame_catalog=[valid_rows[0] | flaw, valid_rows[1]],
        library_files=[
            file(path(row), make_image_bytes(row["id"])) for row in valid_rows
        ],
    )
    if job is duplicates.mark_duplicates:
        valid_rows = [
            row | dict(keep_id=row["id"], delete_me=False) for row in valid_rows
        ]
    for _ in range(2):
        job(spark, data_dir, work_dir)
        catalog_df = Archive(spark, data_dir, work_dir).catalog()
        assert collect_sorted_rows(catalog_df) == collect_sorted_rows(
            spark.createDataFrame(valid_rows, WORKING_CATALOG)
        )


def test_recovered_frames_can_be_appended(spark, archive_of, work_dir):
    data_dir = archive_of(
        library_files=[file(path(make_catalog_row(9)), make_image_bytes(9))]
    )
    repair.recover_orphan_frames(spark, data_dir, work_dir)
    staging.append_staged_batches(spark, data_dir, work_dir, "recovered_batch")
    recovered = Archive(spark, data_dir, work_dir).catalog().first().asDict()
    assert recovered == dict.fromkeys(WORKING_CATALOG.names) | make_catalog_row(
        9, added_by="batch 1"
    )


def test_quality_failures_are_listed_by_id(spark, archive_of, work_dir):
    data_dir = archive_of(
        frame_catalog=[
            make_catalog_row(1),
            make_catalog_row(2, exposure=-1.0, object_name=""),
        ]
    )
    assert quality.catalog_quality_report(spark, data_dir, work_dir).count() == 8
    failures_df = Archive(spark, data_dir, work_dir).read("quality_failures")
    assert collect_sorted_rows(failures_df) == [(2, "no_exposure"), (2, "no_object")]


def test_export_overwrites_previous_output_and_writes_standard_csv(
    spark, awkward_dir, work_dir
):
    for _ in range(2):
        export.export_catalog(spark, awkward_dir, work_dir)
    archive = Archive(spark, awkward_dir, work_dir)
    (folder,) = archive.table("catalog_export").folders
    lossless_columns = [name for name in CATALOG.names if name != "date_obs"]
    assert collect_sorted_rows(
        export.read_export(spark, folder), *lossless_columns
    ) == collect_sorted_rows(archive.catalog(), *lossless_columns)
    names_by_id = {}
    for part_file in Path(folder).glob("session_month=*/*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            names_by_id |= {
                int(row["id"]): row["object_name"] for row in csv.DictReader(csv_file)
            }
    assert names_by_id == dict(
        collect_sorted_rows(archive.catalog().fillna(""), "id", "object_name")
    )
