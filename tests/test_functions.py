"""Test column expressions against hand-computed values and the scalar reference parsers."""

import gzip
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.functions import cards, frames, numbers, paths, sky, times
from skyledger.schemas import CATALOG
from skyledger.sources.contents import open_files
from tests.support import parsing
from tests.support.samples import make_fits_bytes, make_catalog_row, make_image_bytes

few_large_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"file_name {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(col("file_name"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, column_fn, expected, data_type),
            )
        )
        == expected
    )


def joined_fragments(fragments, max_size):
    return st.lists(st.sampled_from(fragments), max_size=max_size).map("".join)


card_strategy = st.builds(
    lambda prefix, suffix: (prefix + suffix)[:80],
    st.sampled_from(
        ["OBJECT  = ", "OBJECT  = '", "CONTINUE  '", "CONTINUE", "END     ", ""]
    ),
    joined_fragments(
        ["'", "''", "&", "&'", " ", "/", "a", "\xe9", "\n", "=", "x" * 33], 6
    ),
)


@few_large_examples
@given(st.lists(st.lists(card_strategy, max_size=5), min_size=30, max_size=30))
def test_card_parsing_matches_reference_parser(spark, headers):
    files = [make_fits_bytes(*header) for header in headers]
    actual = evaluate_column_function(
        spark,
        lambda data: cards.header_cards(cards.extract_header(data)),
        files,
        "binary",
    )
    for data, rows in zip(files, actual):
        header = parsing.parse_cards(data)
        expected = [
            (parsing.keyword(c), parsing.value(header, i)) for i, c in enumerate(header)
        ]
        assert [(row.keyword, row.value) for row in rows] == expected


@few_large_examples
@given(
    st.lists(
        joined_fragments([*"019.+-eD f\n", "21474836", "47"], 5),
        min_size=99,
        max_size=99,
    )
)
def test_number_parsing_matches_reference_parser(spark, texts):
    assert_maps(spark, numbers.parse_number, {t: parsing.number(t) for t in texts})
    assert_maps(
        spark, numbers.parse_whole_number, {t: parsing.parse_integer(t) for t in texts}
    )


def test_integer_parsing_accepts_only_int32_values(spark):
    expected = {
        "4640.0": 4640,
        "1.2D+02": 120,
        "-2147483648": -(2**31),
        "2147483648": None,
    }
    assert_maps(
        spark, numbers.parse_whole_number, expected | {"1.5": None, "1e999": None}
    )


def test_unreadable_files_report_failure_reason(spark):
    # The corrupt file contents are synthetic.
    expected = {
        make_image_bytes(1): None,
        gzip.compress(make_image_bytes(1)): None,
        b"": "empty",
        b"a text file": "not_fits",
        make_image_bytes(1)[:400]: "no_end_card",
        gzip.compress(make_image_bytes(1)[:400]): "no_end_card",
        gzip.compress(make_image_bytes(1))[:-3]: "broken_gzip",
    }
    files_df = spark.createDataFrame(
        [(data,) for data in expected], "file_bytes binary"
    )
    assert [row.problem for row in open_files(files_df).collect()] == list(
        expected.values()
    )


def test_timestamp_parsing_is_strict_and_truncates_to_microseconds(spark):
    expected = {
        "2021-01-02": datetime(2021, 1, 2),
        "2021-01-02 03:04:05.9999999": datetime(2021, 1, 2, 3, 4, 5, 999999),
        "2021-02-29": None,
        "2021-01-02T03:04": None,
        "2021-01-02T03:04:05+01:00": None,
    }
    assert_maps(spark, times.parse_obs_timestamp, expected)


def test_nights_and_session_months_roll_over_at_noon(spark):
    before_noon = datetime(2021, 1, 1, 11, 59, 59)
    noon = datetime(2021, 1, 1, 12)
    months = {before_noon: "2020-12", noon: "2021-01", None: None}
    assert_maps(spark, times.session_month, months, "timestamp_ntz")
    nights = {before_noon: date(2020, 12, 31), noon: date(2021, 1, 1)}
    assert_maps(spark, times.night_of, nights, "timestamp_ntz")


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    dst_gap_ts = datetime(2021, 3, 14, 2, 30, 0, 500)
    assert_maps(
        spark, times.iso_seconds, {dst_gap_ts: "2021-03-14T02:30:00"}, "timestamp_ntz"
    )
    assert_maps(
        spark, times.hour_start, {dst_gap_ts: datetime(2021, 3, 14, 2)}, "timestamp_ntz"
    )


def test_filter_names_are_abbreviated_only_on_exact_match(spark):
    expected = {
        "Red": "R",
        "Oiii": "OIII",
        "red": "red",
        "Ha": "Ha",
        "": "",
        None: "<none>",
    }
    assert_maps(spark, frames.normalize_filter, expected)


def test_calibration_names_match_with_any_leading_and_trailing_character(spark):
    expected = {
        "_MASTERS_": True,
        "xcalibrationx": True,
        "CALIBRATION": False,
        None: None,
    }
    assert_maps(spark, frames.is_calibration_name, expected)


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        ({}, ["a.fit", "a_b.fits.gz", "axb.fit", "_%.fit"]),
        ({"file_type": "fit"}, ["a.fit", "axb.fit", "_%.fit"]),
        ({"prefix": "a_"}, ["a_b.fits.gz"]),
        ({"prefix": "?%"}, ["_%.fit"]),
        ({"prefix": "."}, [".a.fit"]),
    ],
)
def test_file_name_patterns_follow_shell_glob_rules(spark, pattern, matching):
    names = ["a.fit", "a_b.fits.gz", "axb.fit", "_%.fit", ".a.fit", "a.FIT", "afit"]
    expected = {name: name in matching for name in names}
    assert_maps(spark, lambda _: paths.is_frame_file(**pattern), expected)


def test_sidecar_name_replaces_last_extension(spark):
    expected = {
        "a.fit": "a.wcs",
        "a.fits.gz": "a.fits.wcs",
        "a": "a.wcs",
        "a.": "a.wcs",
    }
    assert_maps(spark, paths.sidecar_name, expected)


@pytest.mark.parametrize(
    ("changes", "folder"),
    [
        ({}, "M31/Mono16/Refractor/R/2020-12"),
        (
            {"frame_type": "DARK", "filter_name": "<none>"},
            "M31/Mono16/DARK/_none_/2020-12",
        ),
        ({"frame_type": "FLAT", "telescope": None}, "M31/Mono16/FLAT/_none_/R/2020-12"),
        (
            {"object_name": "..", "camera": "/a", "date_obs": ""},
            "_none_/_a/Refractor/R/_none_",
        ),
    ],
)
def test_library_folders(spark, changes, folder):
    df = spark.createDataFrame([make_catalog_row(7, **changes)], CATALOG)
    obs_ts = times.parse_obs_timestamp(col("date_obs"))
    assert (
        df.select(paths.library_folder(obs_ts, "/shelf/")).first()[0]
        == f"/shelf/{folder}"
    )


def test_angular_separation_handles_ra_wraparound_pole_and_antipodes(spark):
    pairs = [
        [359.9, 0.0, 0.1, 0.0],
        [0.0, 89.0, 180.0, 89.0],
        [10.0, 20.0, 190.0, -20.0],
    ]
    actual = evaluate_column_function(
        spark,
        lambda p: sky.angular_separation(p[0], p[1], p[2], p[3]),
        pairs,
        "array<double>",
    )
    assert actual == pytest.approx([0.2, 2, 180])
