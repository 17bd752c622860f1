"""Test that estimates from sketches and samples stay within their stated error bounds."""

import math
from collections import Counter
from pathlib import Path

from skyledger.catalog.duplicates import approx_distinct_content
from skyledger.ingest.prefilter import checksum_prefilter, screen_with_bloom_filter
from skyledger.integrity.audit import integrity_spot_check
from skyledger.reports.files import approx_arrival_delays, frequent_header_values
from skyledger.schemas import FILES
from skyledger.sources.archive import Archive
from skyledger.sources.tables import Table
from tests.support import brute_force, parsing
from tests.support.brute_force import group_rows, place
from tests.support.comparing import assert_same_rows, load_tables, collect_sorted_rows
from tests.support.samples import md5


def test_distinct_checksum_counts_are_estimated_from_monthly_sketches(
    spark, data_dir, work_dir
):
    rows = [
        row
        for row in load_tables(data_dir)["frame_catalog"]
        if row["md5sum"] is not None
    ]
    groups = {
        (False, group[0]["camera"]): group for group in group_rows(rows, "camera")
    }
    groups[True, None] = rows
    estimates = approx_distinct_content(spark, data_dir, work_dir).collect()
    assert Counter((row.is_total, row.camera) for row in estimates) == Counter(
        groups.keys()
    )
    for row in estimates:
        checksums = [frame["md5sum"] for frame in groups[row.is_total, row.camera]]
        assert row.n_rows == len(checksums)
        assert abs(row.approx_contents - len(set(checksums))) <= max(
            2, len(set(checksums)) / 20
        )
    sketches_df = Archive(spark, data_dir, work_dir).read("content_sketches")
    assert not sketches_df.filter("session_month IS NULL").isEmpty()


def test_delay_quantiles_have_at_most_one_percent_rank_error(spark, data_dir):
    frames = brute_force.extract_frame_metadata(load_tables(data_dir))
    timestamped_rows = [
        row | dict(day=row["modified_at"].date()) for row in frames if row["obs_ts"]
    ]
    estimates_by_date = {
        row.arrival_date: row
        for row in approx_arrival_delays(spark, data_dir).collect()
    }
    assert estimates_by_date.keys() == {row["day"] for row in timestamped_rows}
    for group in group_rows(timestamped_rows, "day"):
        delays = sorted(
            (row["modified_at"] - row["obs_ts"]).total_seconds() / 3600 for row in group
        )
        estimates = estimates_by_date[group[0]["day"]]
        n = len(group)
        assert estimates.n == n
        for percentile in (50, 90, 99):
            min_rank = max((percentile - 1) * n // 100, 1)
            max_rank = math.ceil((percentile + 1) * n / 100)
            assert (
                delays[min_rank - 1]
                <= estimates[f"p{percentile}_hours"]
                <= delays[max_rank - 1]
            )


def test_frequent_header_values_include_all_common_values_and_exclude_rare_ones(
    spark, data_dir
):
    files = brute_force.filter_images(load_tables(data_dir)["library_files"])
    headers = [
        header for file in files if (header := parsing.values(file["file_bytes"]))
    ]
    counts = Counter(
        pair for header in headers for pair in header.items() if pair[1] is not None
    )
    estimates = {
        (k, v): n
        for k, v, n in collect_sorted_rows(frequent_header_values(spark, data_dir))
    }
    assert estimates.keys() >= {
        pair for pair, n in counts.items() if n >= len(headers) / 100
    }
    for pair, estimate in estimates.items():
        assert counts[pair] >= len(headers) / 200 >= abs(estimate - counts[pair])


def test_checksum_bloom_filter_is_compact_and_works_without_catalog(
    spark, data_dir, work_dir
):
    tables = load_tables(data_dir)
    known_checksums = brute_force.get_catalog_checksums(tables)
    files = brute_force.filter_ingest_candidates(tables["landing_files"])
    screened_df = checksum_prefilter(spark, data_dir, work_dir)
    expected = [file | dict(md5sum=md5(file["file_bytes"])) for file in files]
    assert_same_rows(screened_df.drop("maybe_known"), expected)
    results = set(collect_sorted_rows(screened_df, "md5sum", "maybe_known"))
    assert all(
        maybe_known for checksum, maybe_known in results if checksum in known_checksums
    )
    false_positive_flags = [
        maybe_known
        for checksum, maybe_known in results
        if checksum not in known_checksums
    ]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 50

    bloom_table = Table(spark, f"{work_dir}/checksum_summary")
    stored_bytes = sum(
        part_file.stat().st_size for part_file in Path(bloom_table.folders[0]).iterdir()
    )
    assert stored_bytes <= 4 * len(tables["frame_catalog"]) + 64_000
    standalone_df = screen_with_bloom_filter(
        spark.createDataFrame(files, FILES), bloom_table
    )
    assert collect_sorted_rows(standalone_df) == collect_sorted_rows(screened_df)


def test_spot_check_verifies_reproducible_ten_percent_sample_per_camera(
    spark, data_dir, work_dir
):
    tables = load_tables(data_dir)
    file_checksums = {
        place(file): md5(file["file_bytes"]) for file in tables["library_files"]
    }
    rows = [row for row in tables["frame_catalog"] if row["md5sum"] is not None]
    damaged_by_id = {
        row["id"]: file_checksums.get(place(row)) != row["md5sum"] for row in rows
    }

    def run_spot_check(seed):
        report = integrity_spot_check(spark, data_dir, work_dir, seed=seed).collect()
        results_df = Archive(spark, data_dir, work_dir).read("spot_check")
        return {row.camera: row for row in report}, dict(
            collect_sorted_rows(results_df, "id", "damaged")
        )

    report, sample_results = run_spot_check(seed=0)
    assert sample_results.items() <= damaged_by_id.items()
    assert run_spot_check(seed=0)[1] == sample_results != run_spot_check(seed=1)[1]
    for group in group_rows(rows, "camera"):
        actual, ids = report[group[0]["camera"]], [row["id"] for row in group]
        sample = [
            sample_results[frame_id] for frame_id in ids if frame_id in sample_results
        ]
        n = len(sample)
        true_rate = sum(damaged_by_id[frame_id] for frame_id in ids) / len(ids)
        assert (actual.n_frames, actual.n_sampled) == (
            len(ids),
            math.ceil(len(ids) / 10),
        )
        assert (actual.n_sampled, actual.damaged_share) == (n, sum(sample) / n)
        assert (
            abs(actual.damaged_share - true_rate)
            <= 4 * math.sqrt(true_rate * (1 - true_rate) / n) + 2 / n
        )
