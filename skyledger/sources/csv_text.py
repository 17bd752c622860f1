"""Lossless CSV I/O: RFC 4180 quoting, an empty field for null and "" for an empty string."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

LINE_END = "\n"

# Cap the file size: values may contain line breaks, and multiline CSV is not splittable.
_ROWS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(
        **_CSV_OPTIONS, lineSep=LINE_END, maxRecordsPerFile=_ROWS_PER_FILE
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader. Set `lineSep` if known, as multiline values can break auto-detection."""
    # Spark reads any value equal to `nullValue` as null, even if quoted. With a sentinel that
    # never occurs in the data, only empty unquoted fields are read as null.
    sentinel = uuid.uuid4().hex
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=sentinel, mode="FAILFAST"
    )
