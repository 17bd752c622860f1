"""Tests for hand-calculated report values, SQL views, and plan and report output tables."""

from skyledger.astrometry.search import cone_search
from skyledger.astrometry.solutions import collect_plate_solutions
from skyledger.plans import cleanup, manifests
from skyledger.reports.rigs import image_scales
from skyledger.reports.targets import target_summary
from skyledger.reports.views import register_views
from skyledger.sources.archive import Archive
from tests.support.comparing import collect_sorted_rows
from tests.support.samples import (
    file,
    make_catalog_row,
    make_image_bytes,
    md5,
    path,
    make_sidecar_bytes,
    sidecar_of,
    make_staged_row,
)


def test_target_summary_reports_estimated_and_actual_exposure(spark, archive_of):
    data_dir = archive_of(
        frame_catalog=[
            make_catalog_row(2, exposure=120.0),
            make_catalog_row(1),
            make_catalog_row(3, bad="TRUE"),
        ]
    )
    columns = ["exposure", "n", "total_exposure", "sum_exposure"]
    assert collect_sorted_rows(target_summary(spark, data_dir), *columns) == [
        (60.0, 2, 120.0, 180.0)
    ]


def test_target_summary_is_sorted(spread_out, sample_dir):
    rows = target_summary(spread_out, sample_dir).collect()
    sort_keys = [
        (row.object_name, row.filter_name is not None, row.filter_name) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_field_of_view_uses_specified_focal_length(spark, archive_of):
    data_dir = archive_of(
        frame_catalog=[
            make_catalog_row(1, focal_length=0.0),
            make_catalog_row(2, frame_type="Light"),
        ]
    )
    assert collect_sorted_rows(image_scales(spark, data_dir), "x_scale", "y_scale") == [
        (64.0, 49.0)
    ]


def test_standard_reports_are_registered_as_sql_views(spark, archive_of):
    data_dir = archive_of(
        frame_catalog=[
            make_catalog_row(1),
            make_catalog_row(2, object_name="_MASTERS_", frame_type="DARK"),
        ],
        staged_frames=[make_staged_row(1, 1)],
        catalog_backup=[make_catalog_row(1)],
    )
    register_views(spark, data_dir)
    for view in (
        "target_summary",
        "calibration_summary",
        "image_scales",
        "file_location_updates",
    ):
        assert spark.sql(f"SELECT count(*) FROM {view}").first()[0] == 1


def test_cone_search_matches_across_pole(spark, archive_of):
    rows = [
        make_catalog_row(1, ra_text="12 00 00", dec_text="+89 00 00"),
        make_catalog_row(2, dec_text="+86 00 00"),
    ]
    matches_df = cone_search(
        spark, archive_of(frame_catalog=rows), ra=0.0, dec=89.0, radius=2.5
    )
    assert [(row.id, round(row.separation_deg, 9)) for row in matches_df.collect()] == [
        (1, 2.0)
    ]


def test_every_light_frame_is_either_solved_or_logged(spark, archive_of, work_dir):
    rows = [make_catalog_row(frame_id) for frame_id in (1, 2, 3, 4)]
    sidecars = map(
        sidecar_of, rows, [make_sidecar_bytes(), make_sidecar_bytes(scale=None), b""]
    )
    data_dir = archive_of(frame_catalog=rows, solver_sidecars=list(sidecars))
    collect_plate_solutions(spark, data_dir, work_dir)
    archive = Archive(spark, data_dir, work_dir)
    assert collect_sorted_rows(archive.read("plate_solutions")) == [
        (1, 10.68, 41.27, 5.0, 0.82)
    ]
    errors = collect_sorted_rows(archive.read("unsolved_frames"), "id", "error")
    assert errors == [(2, "incomplete"), (3, "unreadable"), (4, "no_sidecar")]


def test_purge_never_deletes_last_intact_copy(spark, archive_of):
    rows = [
        make_catalog_row(frame_id, md5sum=md5(make_image_bytes(0)))
        for frame_id in (1, 2, 3)
    ]
    rows.append(rows[1] | dict(id=4))
    # The first copy is intentionally corrupted.
    files = map(
        file, map(path, rows), [b"damaged", make_image_bytes(0), make_image_bytes(0)]
    )
    data_dir = archive_of(frame_catalog=rows, library_files=list(files))
    assert collect_sorted_rows(
        cleanup.plan_duplicate_purge(spark, data_dir), "id", "keep_id"
    ) == [(3, 2)]


def test_single_target_manifest_read_prunes_partitions(
    spark, awkward_dir, work_dir, capsys
):
    all_rows = collect_sorted_rows(
        manifests.stacking_manifests(spark, awkward_dir, work_dir)
    )
    table = Archive(spark, awkward_dir, work_dir).table("stacking_manifests")
    target_df = manifests.read_manifests(table, "M31")
    assert (
        collect_sorted_rows(target_df)
        == [row for row in all_rows if row[1] == "M31"]
        != []
    )
    target_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(bucket" in capsys.readouterr().out
