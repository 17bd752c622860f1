"""Tests for the physical plan properties needed to scale to large archives."""

import re

import pytest

from skyledger.catalog.places import filter_intact_frames
from skyledger.ingest.metadata import read_header_cards
from skyledger.ingest.triage import list_landing_images
from skyledger.integrity.audit import header_catalog_drift
from skyledger.plans.sidecars import orphan_sidecars
from skyledger.reports.files import folder_storage_rollup
from skyledger.reports.targets import nightly_progress, target_summary
from skyledger.sources.archive import Archive


@pytest.fixture
def steps_of(capsys):
    """Return a helper that extracts the details of matching operators from a physical plan."""

    def find_operators(df, operator_pattern):
        df.explain("formatted")
        return re.findall(
            rf"(?ms)^\(\d+\) {operator_pattern}\b(.*?)\n\n", capsys.readouterr().out
        )

    return find_operators


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (target_summary, "EqualNullSafe(bad,TRUE)"),
        (nightly_progress, "EqualTo(frame_type,LIGHT)"),
    ],
)
def test_reports_push_filters_down_and_prune_columns(
    spark, sample_dir, steps_of, job, pushed
):
    (scan,) = steps_of(job(spark, sample_dir), "Scan")
    assert pushed in scan
    assert "file_name" not in scan


@pytest.mark.parametrize(
    "job", [list_landing_images, folder_storage_rollup, orphan_sidecars]
)
def test_listings_do_not_read_file_bytes(spark, sample_dir, steps_of, job):
    scans = steps_of(job(spark, sample_dir), "Scan")
    assert scans and not any("file_bytes" in scan for scan in scans)


def test_headers_are_read_in_one_scan_and_plain_files_stay_in_jvm(
    spark, sample_dir, steps_of
):
    cards_df = read_header_cards(spark, sample_dir)
    assert len(steps_of(cards_df, "Scan")) == 1
    assert not steps_of(cards_df, "Exchange")
    (python_operator,) = steps_of(cards_df, "ArrowEvalPython")
    assert "file_bytes" not in python_operator


def test_file_bytes_are_never_shuffled(spread_out, sample_dir, steps_of):
    archive = Archive(spread_out, sample_dir)
    intact_df = filter_intact_frames(archive.catalog(), archive.read("library_files"))
    for result_df in (intact_df, header_catalog_drift(spread_out, sample_dir)):
        exchanges = steps_of(result_df, r"\w*Exchange")
        assert exchanges and not any("file_bytes" in exchange for exchange in exchanges)
