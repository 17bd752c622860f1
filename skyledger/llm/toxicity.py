"""Score documents for toxicity with a convolutional network, and set a threshold per language.

Spark splits and hashes the words. The network is fitted on a bounded sample of labelled documents
and broadcast, and tasks apply it to every word of every text. A score depends on the text alone;
the language only decides from which score on a document is flagged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    desc,
    floor,
    greatest,
    lit,
    lower,
    pmod,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.functions.evaluation import let
from skyledger.llm.batches import chunks, unpack_lists
from skyledger.llm.convnet import ConvNet, TrainingConfig
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    in_fold,
    input_row,
    read_table,
)
from skyledger.llm.text import find_all, text_or_empty
from skyledger.operators.skew import lookup_join
from skyledger.sources.scratch import materialize_to_parquet

DEFAULT_THRESHOLD = 0.7

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A word is also known by its first letters, so that its unseen inflections are recognised.
_STEM_LENGTHS = (4, 6)
_HASH_BATCH_SIZE = 1 << 20
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class SampleConfig:
    """Bounds on what is fitted, of which toxic documents may take `toxic_share`."""

    max_docs: int = 12_000
    max_words: int = 4_000_000
    toxic_share: float = 0.25
    seed: int = 0

    def share_of(self, is_toxic: bool) -> float:
        return self.toxic_share if is_toxic else 1 - self.toxic_share


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """One `is_toxic` per `doc_id`: true if any of its `toxic` marks is 1. Nulls are left out."""
    marked = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    return marked.groupBy("doc_id").agg(bool_or(col("toxic") == 1).alias("is_toxic"))


def train(
    docs: DataFrame,
    known: DataFrame,
    sample: SampleConfig = SampleConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ConvNet:
    """Fit the network on a seeded sample of whole documents that have one of the verdicts `known`.

    Equal texts count once. A text with more words than a tenth of its label's share is not drawn.
    """
    draw = xxhash64(lit(sample.seed), "doc_id")

    def drawn(is_toxic: bool) -> DataFrame:
        share = sample.share_of(is_toxic)
        own = known.filter(col("is_toxic") == is_toxic).orderBy(draw, "doc_id")
        return own.limit(int(sample.max_docs * share)).select(
            "doc_id", "is_toxic", lit(sample.max_words * share).alias("budget")
        )

    candidates = materialize_to_parquet(
        docs.select("doc_id", "text")
        .join(broadcast(drawn(True).union(drawn(False))), "doc_id")
        .select("is_toxic", "budget", text_or_empty().alias("text"))
        .distinct()
        .withColumn("draw", xxhash64(lit(sample.seed), "is_toxic", "text"))
        .withColumn("hashes", _feature_hashes())
        .withColumn("n_words", size("hashes") / (1 + len(_STEM_LENGTHS)))
        .drop("text")
    )
    # The limit holds even where one id stands for many texts, so the window below is bounded.
    eligible = candidates.drop("hashes").filter(col("n_words") <= col("budget") / 10)
    words_so_far = F.sum("n_words").over(Window.partitionBy("is_toxic").orderBy("draw"))
    affordable = (
        eligible.orderBy("draw")
        .limit(sample.max_docs)
        .withColumn("spent", words_so_far)
        .filter(col("spent") <= col("budget"))
    )
    rows = candidates.join(broadcast(affordable), "draw", "semi").toArrow()
    texts = [
        text for part in rows["hashes"].chunks for text in _to_feature_matrices(part)
    ]
    order = np.argsort(rows["draw"].to_numpy())
    labels = rows["is_toxic"].to_numpy()[order]
    return ConvNet.fit([texts[i] for i in order], labels, training)


def score_documents(docs: DataFrame, net: ConvNet, keep_text: bool = True) -> DataFrame:
    """Add `score`, from 0 to 1, for the whole text. A null text scores like an empty one.

    Every row comes back, repeated ones too, no rows give no rows, and other columns pass through
    unless named `score`.
    """
    arrays = docs.sparkSession.sparkContext.broadcast(vars(net))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ConvNet(**arrays.value)
        for chunk in chunks(batches, "hashes", _HASH_BATCH_SIZE):
            # Rounded, since the last digits of a matrix product vary with the batch's shape.
            scores = model.scores(_to_feature_matrices(chunk["hashes"])).round(5)
            yield pa.record_batch(
                [chunk[INPUT_ROW_COLUMN], scores], [INPUT_ROW_COLUMN, "score"]
            )

    carried = input_row(docs, without=() if keep_text else ["text"])
    hashed = docs.select(carried, _feature_hashes().alias("hashes"))
    schema = StructType([hashed.schema[INPUT_ROW_COLUMN]]).add("score", "double")
    return unpack_input_row(hashed.mapInArrow(predict, schema), "score")


def calibrate_language_thresholds(
    clean: DataFrame,
    false_alarms: float = 0.01,
    lowest: float = 0.5,
    min_docs: int = 100,
) -> DataFrame:
    """Per `lang`, the lowest `threshold` that at most `false_alarms` of its clean scores reach.

    `clean` has scored documents that are known not to be toxic and that the network has not seen.
    Languages with fewer than `min_docs` of them get no threshold, and none lies below `lowest`.
    """
    step = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    of_language = Window.partitionBy("lang")
    highest_too_low = F.max("step") / _THRESHOLD_STEPS
    return (
        clean.filter(col("lang").isNotNull())
        .groupBy("lang", step)
        .count()
        .withColumn("n_docs", F.sum("count").over(of_language))
        .withColumn(
            "n_reaching", F.sum("count").over(of_language.orderBy(desc("step")))
        )
        .filter(col("n_docs") >= min_docs)
        .filter(col("n_reaching") > false_alarms * col("n_docs"))
        .groupBy("lang")
        .agg(
            greatest(highest_too_low + 1 / _THRESHOLD_STEPS, lit(lowest)).alias(
                "threshold"
            )
        )
    )


def flag_by_language(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the `threshold` of each row's language, or the default, and whether it is `flagged`."""
    rows = scored.select(input_row(scored), "doc_id", "lang", "score")
    flagged = (
        lookup_join(rows, thresholds, ["lang"], spread_by=["doc_id"])
        .fillna(DEFAULT_THRESHOLD, ["threshold"])
        .withColumn("flagged", col("score") >= col("threshold"))
    )
    return unpack_input_row(flagged, "threshold", "flagged")


def _feature_hashes() -> Column:
    """The hashes of all lower-case words, then those of their stems of each length."""

    def hashed(found: Column) -> Column:
        def stems(length: int) -> Column:
            return transform(
                found, lambda word: F.hash(lit(length), word.substr(1, length))
            )

        return concat(
            transform(found, lambda word: F.hash(word)), *map(stems, _STEM_LENGTHS)
        )

    return let(find_all(lower(text_or_empty()), _WORD_PATTERN), hashed)


def _to_feature_matrices(hashes: pa.Array) -> list[np.ndarray]:
    return [own.reshape(1 + len(_STEM_LENGTHS), -1).T for own in unpack_lists(hashes)]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the labels of the third marked `held_out`.

    `predicted` applies the default threshold to all, and `flagged` that of the language. A fifth of
    the clean training documents is kept from the network, to set those thresholds.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(1, n_folds=3)
    known = materialize_to_parquet(
        aggregate_labels(read_table(spark, data_dir, "labels").filter(~held_out))
    )
    calibrates = ~col("is_toxic") & (pmod(F.hash("doc_id"), lit(5)) == 0)
    scored = materialize_to_parquet(
        score_documents(docs, train(docs, known.filter(~calibrates)), keep_text=False)
    )
    thresholds = calibrate_language_thresholds(
        scored.join(known.filter(calibrates), "doc_id", "semi")
    )
    return flag_by_language(scored, materialize_to_parquet(thresholds)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )
