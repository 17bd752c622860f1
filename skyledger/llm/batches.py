"""Utilities for working with Arrow batches inside a Spark task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. The JVM holds two off-heap copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")


def chunks(
    batches: Iterator[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole rows so that the non-null `column` holds about `target_size` bytes or elements.

    Spark sizes batches by row count, which is a poor estimate of memory usage for text.
    """
    pending, capacity = [], target_size
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        offsets = lengths_to_offsets(lengths.to_numpy() + 1)
        start = 0
        while start < batch.num_rows:
            stop = min(
                np.searchsorted(offsets, offsets[start] + capacity), batch.num_rows
            )
            pending.append(batch.slice(start, stop - start))
            capacity = capacity - (offsets[stop] - offsets[start])
            start = stop
            if capacity <= 0:
                yield _joined(pending)
                pending, capacity = [], target_size
    if pending:
        yield _joined(pending)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return a NumPy view of each list's values."""
    values = pc.list_flatten(lists).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy()).tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def pack_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Pack one or more arrays into an Arrow list array. Inverse of `unpack_lists`."""
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view of non-null strings or binaries and their offsets (see `lengths_to_offsets`)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
