import math
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import lit

from skyledger.llm import language
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
)

TRAINING_ROWS = [
    ("the cat sat", "en"),
    ("The hat!", "en"),
    ("die Katze saß", "de"),
    (None, "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(
        [*TRAINING_ROWS, ("zzz", None)], "text string, lang string"
    )
    return language.train(docs, language.NgramConfig(bits=20))


def extract_ngrams(text):
    normalized = (
        "  "
        + "".join(char.lower() if char.isalpha() else " " for char in text or "")
        + " "
    )
    ngrams = (
        normalized[end - n : end]
        for end in range(3, len(normalized) + 1)
        for n in (1, 2, 3)
    )
    return [ngram for ngram in ngrams if ngram.strip()]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = language.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark, model, monkeypatch):
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 4)
    counts_by_lang = {"de": Counter(), "en": Counter()}
    for text, lang in TRAINING_ROWS:
        counts_by_lang[lang].update(extract_ngrams(text))
    vocab = counts_by_lang["de"] + counts_by_lang["en"]
    texts = ["sat", "a", "Die cat, 12 hats", "kat the"]
    for row in language.identify_language(
        documents(spark, enumerate(texts)), model
    ).collect():
        known_ngrams = [ngram for ngram in extract_ngrams(row.text) if ngram in vocab]
        likelihoods = {
            lang: math.prod(
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocab))
                for ngram in known_ngrams
            )
            for lang, counts in counts_by_lang.items()
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            likelihoods[row.lang_pred] / sum(likelihoods.values()), rel=1e-4
        )


def test_handles_edge_cases_and_long_mixed_language_text(spark, model):
    mixed_text = "the cat " * 30_000 + "die Katze " * 60_000
    rows = [*make_edge_case_rows(), (8, "12 + 3!"), (9, mixed_text), (10, "字")]
    docs = documents(spark, rows, clashing=True).withColumn("Score", lit("old"))
    result_rows = language.identify_language(docs, model).collect()
    assert len(result_rows) == len(rows)
    assert_extra_columns_preserved(result_rows)
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result_rows}
    assert {
        doc_id for doc_id, prediction in predictions.items() if prediction == ("und", 0)
    } == {3, 4, 5, 8}
    assert (predictions[9], predictions[10]) == (("de", 1), ("de", 0.5))


def test_handles_empty_training_set_and_empty_input(spark):
    model = language.train(spark.createDataFrame([], "text string, lang string"))
    assert (
        language.identify_language(documents(spark, [(1, "a")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_language(documents(spark, []), model).collect() == []
