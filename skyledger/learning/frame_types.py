"""Predict the frame type where it is missing or has a nonstandard spelling."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    least,
    lit,
    log2,
    nullif,
    when,
)

from skyledger.functions.frames import FRAME_TYPES, LIGHT, NONE
from skyledger.functions.times import parse_obs_timestamp
from skyledger.learning.splits import HOLDOUT, TRAIN, is_in_split, assign_split
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows

_TREE_DEPTH = 5


def frame_features() -> Column:
    """Build a frame's bucketed feature array, which has only 1,296 possible values.

    Exposure is bucketed by powers of two and time of day by three-hour intervals; -1 means missing.
    """
    exposure = col("exposure")
    exposure_bucket = least(floor(log2(greatest(exposure * 64, lit(1)))), lit(16))
    hours_since_noon = (hour(parse_obs_timestamp(col("date_obs"))) + 12) % 24
    buckets = [when(exposure.isNotNull(), exposure_bucket), floor(hours_since_noon / 3)]
    flags = [
        (col("ra_text") != "") | (col("dec_text") != ""),
        col("focal_length") > 0,
        ~col("filter_name").isin(NONE, ""),
    ]
    return array(
        *(coalesce(bucket, lit(-1)) for bucket in buckets),
        *(when(flag, 1).otherwise(0) for flag in flags),
    )


def predict_frame_types(catalog: DataFrame) -> DataFrame:
    """Add each row's split (`role`), `predicted_type` and `confidence`.

    The catalog is pre-aggregated by features and label, and the decision tree uses the counts as
    sample weights. This keeps the training set small and deterministic regardless of catalog size.
    """
    types = array(*map(lit, FRAME_TYPES))
    label = nullif(array_position(types, col("frame_type")), lit(0)) - 1
    frames = catalog.withColumns(
        {"traits": frame_features(), "role": assign_split(label)}
    )
    training_label = when(is_in_split(TRAIN), label).alias("label")
    counts = checkpoint_rows(
        frames.groupBy("traits", training_label)
        .count()
        .withColumn("features", array_to_vector("traits"))
    )
    training_data = counts.dropna(subset="label")
    if training_data.isEmpty():
        default_prediction = {
            "predicted_type": lit(LIGHT),
            "confidence": lit(1 / len(FRAME_TYPES)),
        }
        return frames.withColumns(default_prediction).drop("traits")
    model = DecisionTreeClassifier(weightCol="count", maxDepth=_TREE_DEPTH, seed=0).fit(
        training_data
    )
    predictions = model.transform(counts.dropDuplicates(["traits"])).select(
        "traits",
        types[col("prediction").cast("int")].alias("predicted_type"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
    # Safe to broadcast: there is only one row per feature combination.
    return frames.join(broadcast(predictions), "traits").drop("traits")


def predict_frame_type(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a classifier on catalog metadata and predict the type of every frame.

    The holdout accuracy is saved to `frame_type_accuracy`.
    """
    archive = Archive(spark, data_dir, work_dir)
    output_columns = ["id", "role", "predicted_type", "confidence"]
    predictions = predict_frame_types(archive.catalog()).select(
        *output_columns, "frame_type"
    )
    predictions = archive.save("frame_type_proposals", predictions)
    is_correct = (col("predicted_type") == col("frame_type")).cast("int")
    accuracy = predictions.filter(is_in_split(HOLDOUT)).agg(
        count("*").alias("n_holdout"), avg(is_correct).alias("accuracy")
    )
    archive.save("frame_type_accuracy", accuracy)
    return predictions.select(*output_columns)
