"""CLI tests for the export jobs. All texts are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.llm.__main__ import JOBS
from skyledger.llm.bpe import Vocabulary
from tests.llm.test_token_alignment import (
    compute_reference_groups,
    compute_reference_results,
)


@pytest.fixture
def exported(spark, tmp_path):
    def run_export(texts, *command):
        lengths = [text and len(text) or None for text in texts]
        docs = pa.table(
            {"doc_id": range(len(texts)), "text": texts, "n_chars": lengths}
        )
        pq.write_table(docs, tmp_path / "documents.parquet")
        path_args = ["--data-dir", str(tmp_path), "--output", str(tmp_path / "result")]
        main([*command, *path_args], spark, JOBS)
        return pq.read_table(tmp_path / "result").to_pylist()

    return run_export


def test_export_removes_repeated_spans_and_updates_lengths(exported):
    texts = ["één red green blue", "red green blue", "red green\tonly", None, ""]
    rows = exported(texts, "export_without_repeats", "--window-words", "3")
    rows.sort(key=lambda row: row["doc_id"])
    assert [row["n_removed"] for row in rows] == [3, 3, 0, 0, 0]
    assert [row["text"].split() for row in rows[:2]] == [["één"], []]
    assert all(row["n_chars"] == len(row["text"]) for row in rows[:3])
    assert [row["text"] for row in rows[2:]] == texts[2:]


@pytest.mark.parametrize("only_best", [False, True])
def test_token_pair_export_includes_counts_and_bytes(exported, only_best):
    # The two ideographs share a byte prefix, so one byte-level token aligns with two different tokens.
    texts = [
        "the unbelievable 字",
        "the unbelief 字",
        "the 存",
        "believable 😀 1234",
        None,
        "",
    ]
    rows = exported(texts, "export_token_pairs", *["--only-best"] * only_best)
    _, pairs = compute_reference_results(list(compute_reference_groups(texts)))
    assert not all(is_best for *_, is_best in pairs)
    actual = [(row["id_a"], row["id_b"], row["n_docs"], row["is_best"]) for row in rows]
    assert sorted(actual) == sorted(pair for pair in pairs if pair[-1] or not only_best)
    pieces = Vocabulary.load().pieces()
    assert all(row["piece_a"] == pieces[row["id_a"]] for row in rows)
    assert [row["piece_b"] for row in rows if row["piece_a"] == b" the"] == [b" the"]
