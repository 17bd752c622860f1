"""Predict which unreviewed light frames are bad from the quality metrics in their headers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    lit,
    log,
    try_divide,
    when,
)

from skyledger.catalog.places import join_files
from skyledger.catalog.selections import light_frames
from skyledger.functions.numbers import parse_number
from skyledger.learning.splits import HOLDOUT, TRAIN, is_in_split, assign_split
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.contents import (
    card,
    is_readable,
    open_headers,
    with_header_values,
)
from skyledger.sources.scratch import checkpoint_rows

# Star size, guiding error, star count and air mass, as recorded by capture software.
QUALITY_KEYWORDS = ("HFR", "GUIDERMS", "STARS", "AIRMASS")

_L2_PENALTY = 0.01

# Summation order across tasks is nondeterministic. Round fitted values to keep scores reproducible.
_DECIMALS = 4

_SCORE_BINS = 10_000


def extract_quality_features(catalog: DataFrame, library: DataFrame) -> DataFrame:
    """Return `label`, split (`role`) and log-transformed metrics for each readable light frame."""
    headers = with_header_values(
        open_headers(library).filter(is_readable()), QUALITY_KEYWORDS
    )
    log_metrics = [
        log(parse_number(card(keyword))).alias(keyword) for keyword in QUALITY_KEYWORDS
    ]
    label = when(col("bad") == "TRUE", 1.0).when(col("bad") == "FALSE", 0.0)
    lights = join_files(
        light_frames(catalog), headers.select(*LOCATION_COLUMNS, *log_metrics)
    )
    split = assign_split(label).alias("role")
    return lights.select("id", label.alias("label"), split, *QUALITY_KEYWORDS)


def fit_bad_frame_model(training_data: DataFrame) -> Column:
    """Fit a logistic regression on labelled metrics and return its score as a column expression.

    Missing metrics are imputed with the mean. The score is constant unless both classes are present.
    """
    bad_rate, *feature_means = training_data.agg(
        *map(avg, ["label", *QUALITY_KEYWORDS])
    ).first()
    if bad_rate in (None, 0, 1):
        return lit(0.5 if bad_rate is None else bad_rate)
    features = [
        coalesce(col(keyword) - round(mean or 0, _DECIMALS), lit(0.0))
        for keyword, mean in zip(QUALITY_KEYWORDS, feature_means)
    ]
    vectors = training_data.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=_L2_PENALTY).fit(vectors)
    log_odds = lit(round(model.intercept, _DECIMALS))
    for weight, feature in zip(model.coefficients, features):
        log_odds += round(float(weight), _DECIMALS) * feature
    return 1 / (1 + exp(-log_odds))


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts `n_bad` and `n_good` and the ROC `auc`.

    Scores are grouped into a fixed number of bins. Pairs in the same bin are ties and count as 0.5.
    """
    bins = scored.groupBy(floor(col("bad_score") * _SCORE_BINS)).agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    )
    n_bad = n_good = concordant_pairs = 0
    for _, bad_in_bin, good_in_bin in sorted(bins.collect()):
        concordant_pairs += bad_in_bin * (n_good + good_in_bin / 2)
        n_bad = n_bad + bad_in_bin
        n_good = n_good + good_in_bin
    return scored.sparkSession.range(1, numPartitions=1).select(
        lit(n_bad).cast("long").alias("n_bad"),
        lit(n_good).cast("long").alias("n_good"),
        try_divide(lit(float(concordant_pairs)), lit(float(n_bad * n_good))).alias(
            "auc"
        ),
    )


def predict_bad_frames(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a bad-frame classifier on reviewed light frames and score all readable light frames.

    The holdout AUC is saved to `bad_frame_ranking`.
    """
    archive = Archive(spark, data_dir, work_dir)
    frames = checkpoint_rows(
        extract_quality_features(archive.catalog(), archive.read("library_files"))
    )
    scored = frames.withColumn(
        "bad_score", fit_bad_frame_model(frames.filter(is_in_split(TRAIN)))
    )
    archive.save("bad_frame_ranking", compute_auc(scored.filter(is_in_split(HOLDOUT))))
    return scored.select("id", "role", "bad_score")
