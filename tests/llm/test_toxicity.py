"""All insults in this module are synthetic test data."""

import random
import shutil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import convnet, toxicity
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.comparing import collect_sorted_rows


def make_random_texts(rng, n_texts, n_words=30):
    return [rng.integers(10, 500, (n_words, 1), np.int32) for _ in range(n_texts)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    result = toxicity.toxicity_scores(spark, sample_dir)
    predictions = {
        row.doc_id: row.predicted for row in result.filter("held_out").collect()
    }
    for label, min_rate, max_rate in [(1, 0.7, 1), (0, 0, 0.03)]:
        doc_ids = [row["doc_id"] for row in labels if row["toxic"] == label]
        assert (
            min_rate
            <= np.mean(
                [predictions[doc_id] for doc_id in doc_ids if doc_id in predictions]
            )
            <= max_rate
        )
    assert all(crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions)

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in predictions)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert collect_sorted_rows(
        toxicity.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(result)


def test_detects_toxic_word_at_end_of_long_text_among_edge_cases(spark):
    def make_insult_suffix(doc_id):
        return (
            " blarg" + random.Random(doc_id).choice(["ish", "oid", "ful"])
            if doc_id % 4 == 0
            else ""
        )

    train_df = documents(
        spark,
        [(n, generate_text(n) + make_insult_suffix(n)) for n in range(100, 500)]
        + make_edge_case_rows(),
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(100, 500)]
    label_rows += [(3, 0), (100, 0), (None, 1), (2, None)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = toxicity.train(
        train_df,
        toxicity.aggregate_labels(labels_df),
        toxicity.SampleConfig(300, 20_000),
    )
    rows = [*make_edge_case_rows(), (8, generate_text(5, 60_000) + " BLARGISH!", "a")]
    scored_rows = toxicity.score_documents(
        documents(spark, rows, clashing=True), model
    ).collect()
    assert len(scored_rows) == len(rows)
    assert_extra_columns_preserved(scored_rows)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.7) == (row.doc_id == 8)
        for row in scored_rows
    )


def test_handles_empty_training_set_and_empty_input(spark):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, []), toxicity.aggregate_labels(labels_df))
    assert collect_sorted_rows(
        toxicity.score_documents(documents(spark, [(1, "a")]), model), "score"
    ) == [(0.5,)]
    assert toxicity.score_documents(documents(spark, []), model).collect() == []


def test_wide_filters_learn_bigram_of_individually_neutral_words():
    texts = make_random_texts(np.random.default_rng(0), 1200, 8)
    labels = np.arange(1200) % 2 == 0
    for text, label in zip(texts, labels):
        text[3:5, 0] = [1, 2] if label else [2, 1]
    model = convnet.ConvNet.fit(texts[:1000], labels[:1000])
    assert np.mean((model.scores(texts[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = make_random_texts(rng, 6)
    labels = np.arange(6) < 3
    shapes = [(512, 4), (5, 12), (5,), (5,), (1,)]
    model = convnet.ConvNet(
        np.arange(512), *(rng.normal(0, 0.3, shape) for shape in shapes)
    )
    dense_grads, row_indices, row_grads = model.gradients(texts, labels)
    np.add.at(
        embedding_grads := np.zeros_like(model.embeddings), row_indices, row_grads
    )

    def compute_loss():
        return -np.log(
            np.where(labels, model.scores(texts), 1 - model.scores(texts))
        ).mean()

    parameters = [
        model.filters,
        model.biases,
        model.weights,
        model.intercept,
        model.embeddings,
    ]
    for parameter, grad in zip(parameters, [*dense_grads, embedding_grads]):
        step, loss_before = 1e-3 * grad, compute_loss()
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (step * grad).sum(), rel=0.02
        )
        parameter -= step


def test_calibrates_thresholds_by_per_language_false_positive_rate(spark):
    scores_by_lang = {
        "noisy": np.linspace(0, 0.9, 200),
        "quiet": [0.01] * 200,
        "rare": [0.99],
        None: [0.8],
    }
    rows = [
        (1, lang, float(score))
        for lang, scores in scores_by_lang.items()
        for score in scores
    ]
    non_toxic_df = spark.createDataFrame(rows, "doc_id long, lang string, score double")
    flagged_df = toxicity.flag_by_language(
        non_toxic_df, toxicity.calibrate_language_thresholds(non_toxic_df)
    )
    thresholds = dict(collect_sorted_rows(flagged_df, "lang", "threshold"))
    assert thresholds == pytest.approx(
        {"noisy": 0.891, "quiet": 0.5, "rare": 0.7, None: 0.7}
    )
    assert collect_sorted_rows(flagged_df.filter("flagged"), "lang") == [
        (None,),
        ("noisy",),
        ("noisy",),
        ("rare",),
    ]


def test_scores_match_reference_forward_pass(monkeypatch):
    monkeypatch.setattr(convnet, "_WINDOWS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    config = convnet.TrainingConfig(table_bits=8, n_steps=20)
    model = convnet.ConvNet.fit(
        make_random_texts(rng, 40), np.arange(40) % 2 == 0, config
    )
    zero_vector = np.zeros(config.dimensions)
    width = max(config.widths)

    def embed(word_hash):
        row_index = word_hash % len(model.owners)
        return (
            model.embeddings[row_index]
            if model.owners[row_index] == word_hash
            else zero_vector
        )

    def forward(text):
        vectors = (
            [zero_vector] * (width - 1)
            + [embed(word_hash) for (word_hash,) in text]
            + [zero_vector] * (width - 1)
        )
        windows = [
            np.concatenate(vectors[i : i + width])
            for i in range(len(vectors) - width + 1)
        ]
        logit = model.intercept[0]
        for kernel, bias, weight in zip(model.filters, model.biases, model.weights):
            logit += weight * max(max(kernel @ window for window in windows) + bias, 0)
        return 1 / (1 + np.exp(-logit))

    texts = [make_random_texts(rng, 1, n_words)[0] for n_words in (0, 1, 2, 3, 30, 500)]
    assert model.scores(texts) == pytest.approx(list(map(forward, texts)), abs=1e-5)
