"""Test tie-breaking and boundary conditions in the reports against hand-computed rows."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.astrometry.search import suggest_object_names
from skyledger.catalog.aliases import object_alias_groups
from skyledger.catalog.duplicates import find_duplicates
from skyledger.catalog.history import catalog_snapshot_diff
from skyledger.reports import calibration
from skyledger.reports.processing import process_session_families
from skyledger.reports.targets import imaging_runs
from tests.support.comparing import collect_sorted_rows
from tests.support.samples import make_catalog_row


def make_timed_frame(frame_id, frame_type, time, **overrides):
    return make_catalog_row(
        frame_id, frame_type=frame_type, date_obs=f"2021-{time}", **overrides
    )


def test_dark_matching_breaks_ties_by_earlier_time_then_lower_id(spark, archive_of):
    rows = [
        make_timed_frame(1, "LIGHT", "01-10T22:00:00"),
        make_timed_frame(2, "LIGHT", "01-10T22:00:01"),
        make_timed_frame(3, "LIGHT", "01-10T22:00:00", exposure=None),
        make_timed_frame(4, "DARK", "01-10T23:00:00"),
        make_timed_frame(5, "DARK", "01-10T23:00:00"),
        make_timed_frame(6, "DARK", "01-10T21:00:00"),
        make_timed_frame(7, "DARK", "01-10T21:00:00"),
        make_timed_frame(8, "DARK", "01-10T22:00:00", bad="TRUE"),
        make_timed_frame(9, "DARK", "01-10T22:00:00", exposure=None),
    ]
    matches_df = calibration.match_darks(spark, archive_of(frame_catalog=rows))
    assert collect_sorted_rows(matches_df) == [
        (1, 6, -3600),
        (2, 4, 3599),
        (3, None, None),
    ]


def test_flats_match_same_or_later_nights_with_noon_cutoff(spark, archive_of):
    rows = [
        make_timed_frame(day, "LIGHT", f"01-{day}T22:00:00") for day in (10, 11, 14)
    ]
    flats = enumerate(["11:59:59", "12:00:00", "12:00:00"], 1)
    rows += [
        make_timed_frame(frame_id, "FLAT", f"01-12T{time}") for frame_id, time in flats
    ]
    matches_df = calibration.match_flats(spark, archive_of(frame_catalog=rows))
    assert collect_sorted_rows(
        matches_df, "night", "flat_night", "n_flats", "age_days"
    ) == [
        (date(2021, 1, 10), None, 0, None),
        (date(2021, 1, 11), date(2021, 1, 11), 1, 0),
        (date(2021, 1, 14), date(2021, 1, 12), 2, 2),
    ]


def test_calibration_window_includes_day_30_and_excludes_day_31(spark, archive_of):
    nights = ["02-28", "03-01", "04-30", "05-01"]
    rows = [
        make_timed_frame(frame_id, "LIGHT", f"{night}T22:00:00")
        for frame_id, night in enumerate(nights, 1)
    ]
    rows += [
        make_timed_frame(5, "DARK", "03-31T22:00:00"),
        make_timed_frame(6, "BIAS", "04-01T05:00:00", exposure=0.0),
    ]
    gaps_df = calibration.calibration_gaps(spark, archive_of(frame_catalog=rows))
    assert collect_sorted_rows(gaps_df, "night", "n_darks", "n_bias", "covered") == [
        (date(2021, 2, 28), 0, 0, False),
        (date(2021, 3, 1), 1, 1, True),
        (date(2021, 4, 30), 1, 1, True),
        (date(2021, 5, 1), 0, 0, False),
    ]


def test_calibration_set_allows_six_hour_gap_and_deduplicates_frames(spark, archive_of):
    rows = [
        make_timed_frame(n, "BIAS", "01-10T12:00:00", exposure=float(n))
        for n in range(1, 10)
    ]
    rows += [
        make_timed_frame(10, "BIAS", "01-10T18:00:00"),
        make_timed_frame(11, "BIAS", "01-11T00:00:01"),
    ]
    rows.append(rows[-1] | {"id": 12})
    sets_df = calibration.calibration_sets(spark, archive_of(frame_catalog=rows))
    assert collect_sorted_rows(sets_df, "n", "enough") == [(1, False), (10, True)]


def test_gap_of_exactly_30_minutes_does_not_split_imaging_run(spark, archive_of):
    times = ["21:00:00", "21:00:00", "21:30:00", "22:00:00.000001"]
    rows = [
        make_timed_frame(frame_id, "LIGHT", f"01-10T{time}")
        for frame_id, time in zip([3, 2, 1, 4], times)
    ]
    runs_df = imaging_runs(spark, archive_of(frame_catalog=rows))
    assert collect_sorted_rows(runs_df, "first_id", "n", "total_exposure") == [
        (2, 3, 180),
        (4, 1, 60),
    ]


def test_suggests_names_within_one_degree_and_breaks_ties_by_lower_id(
    spark, archive_of
):
    pointings = [
        ("south", "00 00 00", "-00 10 00"),
        ("north", "00 00 00", "+00 10 00"),
        (None, "00 00 00", "+00 00 00"),
        ("", "00 00 00", "+01 10 00"),
        ("", "00 00 00", "+01 10 01"),
        ("pole", "00 00 00", "+89 59 00"),
        (None, "12 00 00", "+89 59 00"),
    ]
    rows = [
        make_catalog_row(frame_id, object_name=name, ra_text=ra, dec_text=dec)
        for frame_id, (name, ra, dec) in enumerate(pointings, 1)
    ]
    actual = collect_sorted_rows(
        suggest_object_names(spark, archive_of(frame_catalog=rows))
    )
    assert actual == [
        (3, "south", 600),
        (4, "north", 3600),
        (5, None, None),
        (7, "pole", 120),
    ]


def test_aliases_are_grouped_transitively_by_normalized_name_and_checksum(
    spark, archive_of
):
    names = ["m_31", "M 31", "andromeda", "M.31", "É1", "é1"]
    rows = [
        make_catalog_row(frame_id, object_name=name)
        for frame_id, name in enumerate(names, 1)
    ]
    rows[2]["md5sum"] = rows[0]["md5sum"]
    assert collect_sorted_rows(
        object_alias_groups(spark, archive_of(frame_catalog=rows))
    ) == [
        ("M 31", 1, "M 31", 3),
        ("M.31", 1, "M.31", 1),
        ("andromeda", 1, "M 31", 3),
        ("m_31", 1, "M 31", 3),
        ("É1", 1, "É1", 1),
        ("é1", 1, "é1", 1),
    ]


def test_session_families_connect_through_shared_images_and_ignore_unknown_sessions(
    spark, archive_of
):
    edges = [(1, 10), (1, 10), (2, 10), (2, 11), (3, 11), (99, 11), (99, 12), (4, 12)]
    data_dir = archive_of(
        process_log=[
            dict(id=session_id, session_name="s") for session_id in range(1, 6)
        ],
        process_log_files=[
            dict(id=n, session_id=a, image_id=b) for n, (a, b) in enumerate(edges)
        ],
    )
    families = collect_sorted_rows(process_session_families(spark, data_dir))
    assert families == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 0),
    ]


def test_snapshot_diff_reports_columns_that_differ_in_any_backup_row(spark, archive_of):
    catalog = [
        make_catalog_row(1, camera=None),
        make_catalog_row(2),
        make_catalog_row(3),
    ]
    backup = [
        make_catalog_row(1, camera=None, x=1),
        make_catalog_row(2, telescope=None),
        make_catalog_row(2, camera="mono16"),
    ]
    data_dir = archive_of(
        frame_catalog=catalog,
        catalog_backup=[*backup, make_catalog_row(4), make_catalog_row(4)],
    )
    expected = [
        (2, "changed", "camera,telescope"),
        (3, "added", None),
        (4, "removed", None),
    ]
    assert collect_sorted_rows(catalog_snapshot_diff(spark, data_dir)) == expected


def test_duplicates_of_requested_ids_are_returned_once(spark, archive_of, tmp_path):
    checksums = enumerate(["a", "a", "a", "b", None, None, "c"], 1)
    data_dir = archive_of(
        frame_catalog=[
            make_catalog_row(n, md5sum=checksum) for n, checksum in checksums
        ]
    )
    pq.write_table(
        pa.table({"chosen": [3, 2, 2, 4, 5, 99, None]}), tmp_path / "ids.parquet"
    )
    duplicates_df = find_duplicates(
        spark, data_dir, ids_path=str(tmp_path / "ids.parquet")
    )
    expected = [(1, False, 2), (2, True, 2), (3, True, 2), (4, True, 4)]
    assert (
        collect_sorted_rows(duplicates_df, "id", "asked", "first_asked_id") == expected
    )
