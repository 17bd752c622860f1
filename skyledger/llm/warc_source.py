"""The `warc` data source, available to `spark.read` and `DataFrame.write` once registered.

Each row is one WARC record: the header fields in `COLUMNS`, all other fields in the `headers` map,
and the content block as `http_head` and `payload`. `read_records` pushes down predicates on header
columns, so the payloads of non-matching records are skipped.

Options:
    fields: additional header columns, as `column=Field-Name,...`.
    payloads: `false` reads headers only. Spark does not push column pruning down to the source.
    pushdown: `true` enables predicate pushdown. Spark 4.1 applies the last pushed filters to every
        use of a loaded DataFrame, so reload it for each query, or use `read_records`.
    partition_bytes: target number of input bytes per partition. Files are never split.
    compression: `gzip` (one member per record) or `none`.
    file_bytes: the size at which the writer rolls over to a new file.

The path is a file or folder mounted on every executor, or a URI that Arrow can open.
"""

import io
import itertools
import json
import operator
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, MapType, StringType, StructField, StructType

from skyledger.llm.warc_records import Fields, serialize_record, scan_records
from skyledger.sources.file_access import file_system_of
from skyledger.sources.python_sources import ensure_source_registered

# Default header columns, mapped to their field names in the WARC standard.
COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

# Files with this prefix are read only if a manifest lists them, which excludes failed attempts.
_OUTPUT_FILE_PREFIX = "skyledger-"
_MANIFEST_PREFIX = "_manifest-"

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024
_BUFFER_BYTES = 1 << 18
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
}
_NULL_TESTS = {
    datasource.IsNull: lambda value, _: value is None,
    datasource.IsNotNull: lambda value, _: value is not None,
    datasource.EqualNullSafe: operator.eq,
}


def register(spark: SparkSession) -> None:
    """Register the format for this thread and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    ensure_source_registered(spark, WarcDataSource)


def read_records(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    **options: str | int | bool,
) -> DataFrame:
    """Read the records matching `where` into a DataFrame that is safe to filter and reuse."""
    register(spark)
    records = spark.read.load(path, "warc", pushdown=True, **options).where(where)
    # Pushdown barrier: Spark does not push later predicates past a non-deterministic one.
    return records.where(spark_partition_id() >= 0)


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        header = [
            StructField(column, StringType())
            for column in _resolve_columns(self.options)
        ]
        schema = StructType(header).add("headers", MapType(StringType(), StringType()))
        if self.options.get("payloads", "true").lower() == "true":
            schema.add("http_head", BinaryType()).add("payload", BinaryType())
        return schema

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or use a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._path = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 16 << 20))
        self._fields = {
            column: field.lower() for column, field in _resolve_columns(options).items()
        }
        self._schema = to_arrow_schema(schema)
        self._takes_filters = options.get("pushdown", "false").lower() == "true"
        self._filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Accept supported filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            f for f in filters if self._takes_filters and self._can_decide(f)
        ]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack the files, largest first, into partitions of about `partition_bytes`."""
        groups = [[]]
        remaining_bytes = self._partition_bytes
        for file in sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        ):
            if groups[-1] and file.size > remaining_bytes:
                groups.append([])
                remaining_bytes = self._partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [datasource.InputPartition(paths) for paths in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in itertools.chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            n_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = file_system_of(self._path)
        with io.BufferedReader(
            filesystem.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            try:
                for fields, read_block in scan_records(stream):
                    if all(
                        self._decide(predicate, fields) for predicate in self._filters
                    ):
                        yield self._row(fields, read_block)
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _row(self, fields: Fields, read_block: Callable[[], bytes]) -> dict:
        extra_headers = dict(fields)
        row = {
            column: extra_headers.pop(field, None)
            for column, field in self._fields.items()
        }
        row["headers"] = extra_headers
        if "payload" in self._schema.names:
            block, header_bytes = read_block(), 0
            if fields.get("content-type", "").lower().startswith("application/http"):
                separator = _HTTP_HEADER_END.search(block)
                header_bytes = separator.end() if separator else len(block)
            row |= {"http_head": block[:header_bytes], "payload": block[header_bytes:]}
        return row

    def _can_decide(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._can_decide(predicate.child)
        return (
            type(predicate) in _COMPARISONS | _NULL_TESTS
            and predicate.attribute[0] in self._fields
        )

    def _decide(self, predicate: datasource.Filter, fields: Fields) -> bool | None:
        """Evaluate a filter with SQL three-valued logic, treating a missing field as null."""
        if isinstance(predicate, datasource.Not):
            child_result = self._decide(predicate.child, fields)
            return None if child_result is None else not child_result
        value = fields.get(self._fields[predicate.attribute[0]])
        literal = getattr(predicate, "value", None)
        if type(predicate) in _NULL_TESTS:
            return _NULL_TESTS[type(predicate)](value, literal)
        return (
            None
            if value is None or literal is None
            else _COMPARISONS[type(predicate)](value, literal)
        )


@dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes rows in the reader's schema. Null, missing and unknown columns are skipped."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._fields = _resolve_columns(options)
        self._file_bytes = int(options.get("file_bytes", 128 << 20))
        self._pack = {"gzip": True, "none": False}[options.get("compression", "gzip")]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        records = (self._record(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for first_record in records:
            names.append(
                f"{_OUTPUT_FILE_PREFIX}{uuid.uuid4().hex}.warc{'.gz' if self._pack else ''}"
            )
            with self._create(names[-1]) as file:
                for record in itertools.chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        """Publish the manifest atomically with a rename. Spark reports one attempt per task."""
        manifest_name = f"{_MANIFEST_PREFIX}{uuid.uuid4().hex}.json"
        with self._create(f".{manifest_name}") as temp_file:
            temp_file.write(
                json.dumps([name for msg in messages for name in msg.names]).encode()
            )
        filesystem, folder = file_system_of(self._path)
        filesystem.move(f"{folder}/.{manifest_name}", f"{folder}/{manifest_name}")

    def _create(self, name: str) -> pa.NativeFile:
        filesystem, folder = file_system_of(self._path)
        filesystem.create_dir(folder)
        return filesystem.open_output_stream(f"{folder}/{name}", None, _BUFFER_BYTES)

    def _record(self, row: dict) -> bytes:
        column_fields = [
            (field, row.get(column)) for column, field in self._fields.items()
        ]
        fields = {
            name: value
            for name, value in column_fields + (row.get("headers") or [])
            if value is not None and name.lower() != "content-length"
        }
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return serialize_record(fields, block, self._pack)


def _resolve_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_columns = (
        entry.split("=") for entry in options.get("fields", "").split(",") if entry
    )
    return COLUMNS | {column.strip(): field.strip() for column, field in extra_columns}


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = file_system_of(path)
    if (info := filesystem.get_file_info(root)).is_file:
        return [info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    committed = set()
    for manifest in (
        file for file in entries if file.base_name.startswith(_MANIFEST_PREFIX)
    ):
        with filesystem.open_input_file(manifest.path) as stream:
            folder = posixpath.dirname(manifest.path)
            committed.update(f"{folder}/{name}" for name in json.load(stream))
    return [
        file
        for file in entries
        if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
        if file.path in committed or not file.base_name.startswith(_OUTPUT_FILE_PREFIX)
    ]
