"""Train/holdout split assignment for model training and evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"

_HOLDOUT_MODULUS = 5


def assign_split(label: Column) -> Column:
    """Assign each row to a split. Holding out every fifth id keeps splits stable as the catalog grows."""
    is_holdout = col("id") % _HOLDOUT_MODULUS == 0
    return when(label.isNull(), UNLABELLED).when(is_holdout, HOLDOUT).otherwise(TRAIN)


def is_in_split(split: str) -> Column:
    return col("role") == split
