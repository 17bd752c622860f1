"""Read corpus tables and pass a caller's columns through an operator.

An operator packs its input columns into one struct, adds intermediate columns and unpacks at the
end. This prevents name collisions between input and intermediate columns. Result columns overwrite
input columns of the same name.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

INPUT_ROW_COLUMN = "input_row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_row(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack all columns except those in `without` into the `INPUT_ROW_COLUMN` struct."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name not in without
    )
    return struct(*(f"`{name}`" for name in escaped_names)).alias(INPUT_ROW_COLUMN)


def unpack_input_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack `INPUT_ROW_COLUMN` and append `result_cols`, replacing same-named input columns."""
    input_cols = [
        name
        for name in df.schema[INPUT_ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col(INPUT_ROW_COLUMN)[name].alias(name) for name in input_cols), *result_cols
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns that distinguishes null from an empty string."""
    values = (col(column) if isinstance(column, str) else column for column in columns)
    digests = (coalesce(sha2(value.cast("string"), 256), lit("-")) for value in values)
    return unhex(substring(sha2(concat(*digests), 256), 1, 32))


def lookup_rows_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join each row of `keys_df` to one row of `df` whose `key` equals its `row_key`.

    The matched row is added as `INPUT_ROW_COLUMN`. Rows are deduplicated before the shuffle, which
    the join reuses, so each text is shuffled only once.
    """
    keyed_df = df.select(key.alias("row_key"), input_row(df))
    return keyed_df.dropDuplicates(["row_key"]).join(keys_df, "row_key")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `crc32(string(doc_id)) % n_folds` equals `fold`. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
