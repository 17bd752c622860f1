"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text: tasks count into a fixed number of buckets and
Spark adds their counts up. The matrix of log-probabilities has that fixed size and is broadcast.
Scoring multiplies it with a batch's sparse counts, as a gather and a sum per text.
"""

import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger.llm.batches import chunks, lengths_to_offsets
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    in_fold,
    input_row,
    read_table,
)
from skyledger.llm.text import text_or_empty

UNDETERMINED = "und"

# Languages times buckets: bounds what the model collects and broadcasts.
MAX_MODEL_CELLS = 1 << 25

_CHARS_AT_ONCE = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# No n-gram is scored in this bucket, so training counts the documents in it.
_UNUSED_BUCKET = 0


@dataclass(frozen=True)
class NgramConfig:
    """All n-grams of 1 to `max_order` lower-case letters or word gaps, in `2 ** bits` buckets."""

    max_order: int = 3
    bits: int = 16


@dataclass(frozen=True)
class LanguageModel:
    features: NgramConfig
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


class SparseRows(NamedTuple):
    """Stretch `i` is `buckets[starts[i]:starts[i + 1]]`, and belongs to text number `texts[i]`."""

    texts: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


def train(
    docs: DataFrame, features: NgramConfig = NgramConfig(), smoothing: float = 0.1
) -> LanguageModel:
    """Learn from all rows with a `lang`. A null text is empty, and repeated rows each count."""
    letters = docs.sparkSession.sparkContext.broadcast(_build_letter_table())
    n_buckets = 1 << features.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        n_docs = Counter()
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pc.field("lang") == lang)
                total = totals[lang]
                n_docs[lang] += own.num_rows
                for chunk in chunks([own], "text", _CHARS_AT_ONCE):
                    for rows in hash_ngrams(
                        chunk["text"].to_pylist(), features, letters.value
                    ):
                        total += np.bincount(rows.buckets, minlength=n_buckets)
                _validate_model_size(len(totals), n_buckets)
        for lang, total in totals.items():
            total[_UNUSED_BUCKET] = n_docs[lang]
            seen = np.flatnonzero(total)
            yield pa.record_batch(
                [[lang] * len(seen), seen, total[seen]], ["lang", "bucket", "n"]
            )

    counts = (
        docs.filter(col("lang").isNotNull())
        .select("lang", text_or_empty().alias("text"))
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .limit(MAX_MODEL_CELLS + 1)
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    _validate_model_size(len(languages), n_buckets)
    matrix = np.zeros((len(languages), n_buckets))
    matrix[pc.index_in(counts["lang"], languages), counts["bucket"]] = counts["n"]
    return _model_from_counts(features, languages.to_pylist(), matrix, smoothing)


def identify_language(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score`, from the whole text and nothing else.

    A text that is null or has no letter gets `und` and 0, as does every text if the model knows no
    language. Ties go to the first language by name. Every row comes back, repeated ones too, no
    rows give no rows, and other columns pass through unless they are named like a result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (_build_letter_table(), model.log_probabilities)
    )
    features = model.features
    log_priors = model.log_priors
    names = pa.array([*model.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, log_probabilities = shared.value
        for chunk in chunks(batches, "text", _CHARS_AT_ONCE):
            texts = chunk["text"].to_pylist()
            evidence = np.repeat(log_priors[:, None], len(texts), axis=1)
            for rows in hash_ngrams(texts, features, letters):
                for own, weights in zip(evidence, log_probabilities):
                    sums = np.add.reduceat(weights.take(rows.buckets), rows.starts)
                    np.add.at(own, rows.texts, sums)
            best = np.full(len(texts), len(names) - 1)
            scores = np.zeros(len(texts))
            if len(log_priors):
                known = np.array([any(map(str.isalpha, text)) for text in texts])
                evidence = evidence[:, known]
                best[known] = evidence.argmax(axis=0)
                scores[known] = 1 / np.exp(evidence - evidence.max(axis=0)).sum(axis=0)
            columns = [chunk[INPUT_ROW_COLUMN], names.take(best), scores]
            yield pa.record_batch(columns, [INPUT_ROW_COLUMN, "lang_pred", "score"])

    carried = input_row(docs, without=() if keep_text else ["text"])
    texts = docs.select(carried, text_or_empty().alias("text"))
    schema = (
        StructType([texts.schema[INPUT_ROW_COLUMN]])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return unpack_input_row(texts.mapInArrow(predict, schema), "lang_pred", "score")


def hash_ngrams(
    texts: Sequence[str], features: NgramConfig, letters: np.ndarray
) -> Iterator[SparseRows]:
    """The buckets of all n-grams of the texts, a bounded number at a time.

    A long text is cut into stretches, each of which is led in by the characters before it.
    """
    lead_in = features.max_order - 1
    padded = (f"{' ' * lead_in}{text} " for text in texts)
    stretches = (
        (number, text[start : start + _CHARS_AT_ONCE + lead_in])
        for number, text in enumerate(padded)
        for start in range(0, len(text) - lead_in, _CHARS_AT_ONCE)
    )
    while group := _next_chunk_batch(stretches):
        numbers, parts = zip(*group)
        starts = lengths_to_offsets([len(part) for part in parts])[:-1]
        codes = letters.take(
            np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        )
        hashes = np.zeros(len(codes), np.uint32)
        for order in range(1, features.max_order + 1):
            hashes = (np.roll(hashes, 1) + codes) * _HASH_MULTIPLIER
            # A gap has the code 0, so it takes the odd factor to tell " a" from "a".
            buckets = (hashes * np.uint32(2 * order - 1) >> 32 - features.bits).astype(
                np.intp
            )
            buckets[starts[:, None] + np.arange(lead_in)] = _UNUSED_BUCKET
            yield SparseRows(np.array(numbers), starts, buckets)


def _next_chunk_batch(stretches: Iterator[tuple[int, str]]) -> list[tuple[int, str]]:
    group, n_chars = [], 0
    for stretch in stretches:
        group.append(stretch)
        n_chars += len(stretch[1])
        if n_chars >= 2 * _CHARS_AT_ONCE:
            break
    return group


@cache
def _build_letter_table() -> np.ndarray:
    """For each code point, its lower case if it is a letter or a mark, and else 0 for a gap."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    for char in map(chr, range(len(codes))):
        if unicodedata.category(char)[0] in "LM":
            codes[ord(char)] = ord(char.lower()[0])
    return codes


def _validate_model_size(n_languages: int, n_buckets: int) -> None:
    if n_languages * n_buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"{n_languages} languages are too many for {n_buckets} buckets"
        )


def _model_from_counts(
    features: NgramConfig, languages: list[str], counts: np.ndarray, smoothing: float
) -> LanguageModel:
    """Buckets that no language has filled say nothing, or they would favour the smallest one."""
    n_docs = counts[:, _UNUSED_BUCKET].copy()
    counts[:, _UNUSED_BUCKET] = 0
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        features, languages, np.log(n_docs / n_docs.sum()), log_probabilities
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by a model that has not seen the quarter marked `held_out`."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(2, n_folds=4).alias("held_out")
    )
    return identify_language(
        docs.drop("lang"), train(docs.filter(~col("held_out"))), keep_text=False
    )
