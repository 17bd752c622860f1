"""Compute checksums and extract headers from file contents.

The input is either a table with a `file_bytes` column or a directory listing with a `root` column.
Only this module reads their contents, and it returns just metadata, so image data never enters a
shuffle, a cache or a checkpoint.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, md5, when
from pyspark.sql.types import BinaryType

from skyledger.functions import cards
from skyledger.functions.evaluation import let, evaluation_barrier
from skyledger.operators.membership import apply_to_matching_rows
from skyledger.schemas import LOCATION_COLUMNS
from skyledger.sources.file_access import Volume, checksum, is_valid_name, read_header
from skyledger.sources.file_errors import StorageError
from skyledger.sources.folder_tree import flat_map_rows, extend_schema
from skyledger.sources.scratch import checkpoint_rows


def content_checksum(files: DataFrame, name: str = "md5sum") -> DataFrame:
    """Replace file content with the lowercase hex MD5 of its raw bytes, without decompressing."""
    if _is_listing(files):
        hashed = _open_listed(files, md5sum=checksum).drop("header", "problem")
        return hashed.withColumnRenamed("md5sum", name)
    return without_content(files.withColumn(name, md5("file_bytes")))


def open_files(files: DataFrame) -> DataFrame:
    """Replace file content with `md5sum`, `header` and `problem` (the read error, if any)."""
    return _open(files, md5sum=checksum)


def open_headers(files: DataFrame) -> DataFrame:
    """Like `open_files`, but skip the checksum so uncompressed disk files are read only to END."""
    return _open(files).drop("md5sum")


def open_matching_files(
    files: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    read: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `read` to exactly the files that match `lookup` on `keys`, for any size of `lookup`."""
    if _is_listing(files):
        # Force a sort-merge join: Spark broadcasts by Parquet size, but paths use far more memory.
        distinct_keys = lookup.select(*keys).distinct().hint("merge")
        return read(checkpoint_rows(files.join(distinct_keys, list(keys), "semi")))
    return apply_to_matching_rows(files, lookup, keys, read)


def without_content(files: DataFrame) -> DataFrame:
    return files.drop("file_bytes", "root")


def is_readable() -> Column:
    return col("problem").isNull()


def with_header_values(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Replace `header` with a `cards` column of the values of `keywords`, accessed via `card`."""
    values = _values_column(df.sparkSession, tuple(keywords))
    return df.withColumn("cards", evaluation_barrier(values)).drop("header")


def card(keyword: str) -> Column:
    """Return the string value of a keyword extracted by `with_header_values`."""
    return col("cards")[keyword]


def unreadable_files(df: DataFrame) -> DataFrame:
    """Return a quarantine record with the failure reason for each unreadable file."""
    return df.filter(~is_readable()).select(
        *LOCATION_COLUMNS, "size_bytes", "md5sum", col("problem").alias("reason")
    )


def _is_listing(files: DataFrame) -> bool:
    return "file_bytes" not in files.columns


def _open(files: DataFrame, **readers: Callable) -> DataFrame:
    header_error = cards.header_error(col("header"))
    if _is_listing(files):
        headers = _open_listed(files, header=read_header, **readers)
        return headers.withColumn("problem", coalesce("problem", header_error))
    return _open_stored(files).withColumn("problem", header_error)


def _open_listed(listing: DataFrame, **readers: Callable) -> DataFrame:
    """Populate one column per entry in `readers`, setting `problem` if a file cannot be opened."""

    def apply_readers(stream: BinaryIO) -> dict:
        return {name: reader(stream) for name, reader in readers.items()}

    def read_file(volume: Volume, row: dict) -> Iterator[dict]:
        path = f"{row['folder']}/{row['file_name']}"
        result = {"problem": "invalid_name"}
        if is_valid_name(path):
            try:
                result = volume.read(path, apply_readers)
            except StorageError as error:
                result = {"problem": error.reason}
        yield row | result

    extra_fields = "md5sum string, header binary, problem string"
    return flat_map_rows(
        listing,
        read_file,
        extend_schema(without_content(listing).schema, extra_fields),
        LOCATION_COLUMNS,
    )


def _open_stored(files: DataFrame) -> DataFrame:
    """Extract checksums and headers. Only gzip data goes to a UDF, as Spark cannot gunzip it."""
    data = col("file_bytes")
    decompressed_header = arrow_udf(_decompress_headers, BinaryType())("packed")
    return (
        files.withColumns(
            {"md5sum": md5(data), "header": _uncompressed_header(files.sparkSession)}
        )
        .withColumn("packed", evaluation_barrier(when(cards.is_gzip(data), data)))
        .transform(without_content)
        .withColumn(
            "header", evaluation_barrier(coalesce("header", decompressed_header))
        )
        .drop("packed")
    )


# These two expressions take hundreds of JVM calls to build, so they are cached per session.
@lru_cache
def _uncompressed_header(_session: SparkSession) -> Column:
    def extract_if_uncompressed(data: Column) -> Column:
        return when(~cards.is_gzip(data), cards.extract_header(data))

    return let(col("file_bytes"), extract_if_uncompressed)


@lru_cache
def _values_column(_session: SparkSession, keywords: tuple[str, ...]) -> Column:
    return cards.header_values(col("header"), keywords)


def _decompress_headers(packed: pa.Array) -> pa.Array:
    headers = [data and read_header(io.BytesIO(data)) for data in packed.to_pylist()]
    return pa.array(headers, pa.binary())
