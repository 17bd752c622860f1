from collections import Counter

from pyspark.sql.functions import length, lit

import corpus_pipeline
from skyledger.sources.scratch import materialize_to_parquet
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_transforms_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (10, generate_text(1) + " again", "b"),
        (11, "the same words " * 30, "a"),
        # This credential is synthetic test data.
        (12, generate_text(12) + " password=n0t-real-at-all", "a"),
    ]
    docs = documents(spark, rows, clashing=True).withColumns(
        {
            "n_chars": length("text").cast("long"),
            "kept": lit("own"),
            "findings": lit("own"),
        }
    )
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_parquet(stage(spark, docs, "unused"))
        results.append(docs.collect())
        assert_extra_columns_preserved(results[-1])
        assert {(row.kept, row.findings) for row in results[-1]} == {("own", "own")}
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in output) for output in results
    )

    assert filtered == Counter([1, 1, 2, 2, None, 7, 10, 12])
    assert deduplicated == redacted == Counter([1, 2, 2, None, 7, 12])
    (redacted_row,) = (row for row in results[2] if row.doc_id == 12)
    assert (redacted_row.text, redacted_row.n_chars) == (
        generate_text(12) + " password=[SECRET]",
        len(redacted_row.text),
    )
    assert (mixed[1], mixed[None], mixed[7]) == (3, 3, 1)
    assert encoded == mixed
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in results[-1]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_widely_copied_examples_can_be_left_unmasked(spark):
    # Both credentials are synthetic test data.
    rows = [(n, "0123456789abcdef" * 2, f"owner {n}") for n in range(20)]
    docs = documents(
        spark, [*rows, (20, "token=n0t-real-at-all", "a"), (21, None, None)]
    )
    redacted_rows = corpus_pipeline.redact_secrets(
        spark, docs, "unused", mask_examples=False
    ).collect()
    assert Counter(row.text for row in redacted_rows) == {
        rows[0][1]: 20,
        "token=[SECRET]": 1,
        None: 1,
    }
