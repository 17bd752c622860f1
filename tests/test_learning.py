"""Models are evaluated on holdout rows, which must not leak into training."""

import pytest

from skyledger.learning.bad_frames import predict_bad_frames
from skyledger.learning.frame_types import predict_frame_type
from skyledger.sources.archive import Archive
from tests.support import brute_force
from tests.support.comparing import load_tables, collect_sorted_rows
from tests.support.samples import file, make_catalog_row, make_image_bytes, path

FRAME_TYPES = ("LIGHT", "DARK", "BIAS", "FLAT", "DARK_FLAT")


def get_expected_roles(rows, label_column, valid_labels):
    def get_role(row):
        if row[label_column] not in valid_labels:
            return "unlabelled"
        return "train" if row["id"] % 5 else "holdout"

    return {row["id"]: get_role(row) for row in rows}


def test_predicts_type_for_every_frame(spark, data_dir):
    predictions = predict_frame_type(spark, data_dir).collect()
    expected = get_expected_roles(
        load_tables(data_dir)["frame_catalog"], "frame_type", FRAME_TYPES
    )
    assert sorted((row.id, row.role) for row in predictions) == sorted(expected.items())
    assert all(
        row.predicted_type in FRAME_TYPES and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_frame_type_holdout_accuracy_meets_threshold_and_is_reported(
    spark, sample_dir, work_dir
):
    labels = {
        row["id"]: row["frame_type"] for row in load_tables(sample_dir)["frame_catalog"]
    }
    holdout_rows = (
        predict_frame_type(spark, sample_dir, work_dir)
        .filter("role = 'holdout'")
        .collect()
    )
    accuracy = sum(row.predicted_type == labels[row.id] for row in holdout_rows) / len(
        holdout_rows
    )
    assert accuracy >= 0.95
    report_df = Archive(spark, sample_dir, work_dir).read("frame_type_accuracy")
    assert collect_sorted_rows(report_df) == [
        (len(holdout_rows), pytest.approx(accuracy))
    ]


def test_scores_every_readable_light_frame(spark, data_dir):
    predictions = predict_bad_frames(spark, data_dir).collect()
    readable_lights = brute_force.lights(
        row for row, _ in brute_force.join_catalog_to_headers(load_tables(data_dir))
    )
    expected = get_expected_roles(readable_lights, "bad", ("TRUE", "FALSE"))
    assert sorted((row.id, row.role) for row in predictions) == sorted(expected.items())
    assert all(0 <= row.bad_score <= 1 for row in predictions)


def test_bad_frame_holdout_auc_meets_threshold_and_is_reported(
    spark, sample_dir, work_dir
):
    labels = {row["id"]: row["bad"] for row in load_tables(sample_dir)["frame_catalog"]}
    holdout_rows = (
        predict_bad_frames(spark, sample_dir, work_dir)
        .filter("role = 'holdout'")
        .collect()
    )
    bad_scores, good_scores = (
        [r.bad_score for r in holdout_rows if labels[r.id] == label]
        for label in ("TRUE", "FALSE")
    )
    auc = (
        sum((b > g) + (b == g) / 2 for b in bad_scores for g in good_scores)
        / len(bad_scores)
        / len(good_scores)
    )
    assert auc >= 0.8
    report_df = Archive(spark, sample_dir, work_dir).read("bad_frame_ranking")
    assert collect_sorted_rows(report_df) == [
        (len(bad_scores), len(good_scores), pytest.approx(auc, abs=1e-3))
    ]


@pytest.mark.parametrize(
    ("job", "relabelled"),
    [
        (predict_frame_type, dict(frame_type="BIAS")),
        (predict_bad_frames, dict(bad="TRUE")),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, sample_dir, archive_of, job, relabelled
):
    tables = load_tables(sample_dir)
    catalog = [
        row if row["id"] % 5 else row | relabelled for row in tables["frame_catalog"]
    ]
    modified_dir = archive_of(
        frame_catalog=catalog[::-1], library_files=tables["library_files"][::-1]
    )
    assert collect_sorted_rows(
        job(spark, modified_dir).drop("role")
    ) == collect_sorted_rows(job(spark, sample_dir).drop("role"))


@pytest.mark.parametrize("ids", [(5,), (1, 2)])
def test_returns_predictions_with_insufficient_labels(spark, archive_of, ids):
    rows = [make_catalog_row(frame_id, bad="FALSE") for frame_id in ids]
    files = [file(path(row), make_image_bytes(row["id"])) for row in rows]
    data_dir = archive_of(frame_catalog=rows, library_files=files)
    assert collect_sorted_rows(
        predict_frame_type(spark, data_dir), "predicted_type"
    ) == [("LIGHT",)] * len(ids)
    ((score,),) = set(
        collect_sorted_rows(predict_bad_frames(spark, data_dir), "bad_score")
    )
    assert 0 <= score <= 1
