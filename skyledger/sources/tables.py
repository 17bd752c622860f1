"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes a table before it writes, and its append mode can fail partway. Each
write therefore goes to a new folder, and a small numbered manifest then lists the folders that make
up the table. A failure at any point leaves the previous version intact, and a job can overwrite the
table it reads. Earlier versions are never deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.types import StructType

from skyledger.sources.storage import Storage

CommitMetadata = Mapping[str, int | str]

# Ids that differ only in this many low bits share an id range. Existing tables depend on this value.
ID_RANGE_BITS = 18
_ID_RANGE_COLUMN = "id_range"


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after this one opened it."""


@dataclass(frozen=True)
class _Version:
    base: str | None = None
    parts: list[str] = field(default_factory=list)
    schema: dict | None = None
    notes: CommitMetadata = field(default_factory=dict)
    rewritten_ranges: list[int] = field(default_factory=list)


class Table:
    """A snapshot of the table at `path`, taken when it is opened.

    With `base` it is a shallow clone: it starts with the rows of that Parquet table, which is
    neither copied nor modified. `notes` is metadata committed atomically with the rows, so a
    restarted job can use it to determine which of its writes were committed.

    Written rows may have columns outside the declared `schema`, such as audit columns. These are
    stored with that version and can be read by opening the table without a schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        base: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._storage = Storage(spark, path)
        self.version = self._latest_number()
        self._base = base and Storage(spark, base).absolute(base)
        self._state = self._state_of(self.version)

    @property
    def notes(self) -> CommitMetadata:
        return self._state.notes

    @property
    def folders(self) -> list[str]:
        """The table's data folders; empty if the table does not exist yet."""
        base = [self._state.base] if self._state.base else []
        return base + [f"{self.path}/{part}" for part in self._state.parts]

    def read(self) -> DataFrame:
        """Read the table with the declared schema, falling back to that of the latest write."""
        if not self.folders and not self._schema:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._rows_in(self.folders)

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after `version`, or None if the changes were not append-only."""
        previous = self._state_of(version)
        current = self._state
        existing_parts = current.parts[: len(previous.parts)]
        new_parts = current.parts[len(previous.parts) :]
        if (previous.base, previous.parts, previous.rewritten_ranges) != (
            current.base,
            existing_parts,
            current.rewritten_ranges,
        ):
            return None
        return self._read(
            [f"{self.path}/{part}" for part in new_parts], self.read().schema
        )

    def replace(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as written."""
        return self._write(rows, _Version(), notes)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Append `rows` to the table and return them as written."""
        return self._write(rows, self._state, notes)

    def replace_with(
        self, write: Callable[[str], None], notes: CommitMetadata | None = None
    ) -> str:
        """Overwrite the table with a new folder that `write` fills in any format; return its path."""
        part = self._new_part()
        write(f"{self.path}/{part}")
        self._commit(_Version(parts=[part], notes={**self.notes, **(notes or {})}))
        return self.folders[0]

    def _rows_in(self, folders: list[str]) -> DataFrame:
        """Read `folders`, excluding stale rows in ranges that `IdPartitionedTable` has rewritten."""
        schema = self._schema or StructType.fromJson(self._state.schema)
        if not self._state.rewritten_ranges:
            return self._read(folders, schema)
        unpartitioned_df = self._read(
            [folder for folder in folders if _parse_id_range(folder) is None], schema
        )
        partitioned_df = self._read(
            [folder for folder in folders if _parse_id_range(folder) is not None],
            schema,
        )
        return unpartitioned_df.filter(
            ~_in_id_ranges(self._state.rewritten_ranges)
        ).union(partitioned_df)

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).select(), schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(
        self, rows: DataFrame, kept: _Version, notes: CommitMetadata | None
    ) -> DataFrame:
        if self._schema:
            rows = conform_to_schema(rows, self._schema)
        parts = self._store(rows, is_whole=kept == _Version())
        metadata = {
            "schema": rows.schema.jsonValue(),
            "notes": {**self.notes, **(notes or {})},
        }
        self._commit(replace(kept, parts=[*kept.parts, *parts], **metadata))
        return self._read([f"{self.path}/{part}" for part in parts], rows.schema)

    def _store(self, rows: DataFrame, is_whole: bool) -> list[str]:
        part = self._new_part()
        rows.write.parquet(f"{self.path}/{part}")
        return [part]

    def _state_of(self, version: int) -> _Version:
        if not version:
            return _Version(self._base)
        return _Version(**json.loads(self._storage.read_text(self._file(version))))

    def _new_part(self) -> str:
        return f"data/{self.version + 1:08d}-{uuid.uuid4().hex}"

    def _commit(self, state: _Version) -> None:
        try:
            self._storage.publish_text(
                self._file(self.version + 1), json.dumps(asdict(state))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job ran"
            ) from error
        self.version += 1
        self._state = state

    def _file(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, as versions are contiguous from 1."""
        latest, step = 0, 1
        while step:
            if self._storage.exists(self._file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


class IdPartitionedTable(Table):
    """A table with a declared schema, where an update rewrites only the affected id ranges.

    Inserted and updated rows are written with `partitionBy`, one partition per range. Rows from a
    full-table write stay in place and are filtered out once their range has been rewritten.
    This suits sequential ids; sparse ids would each create their own partition.
    """

    def rewrite(
        self,
        ids: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Apply `transform` to the rows in the ranges containing `ids`; a no-op if `ids` is empty.

        No other range is read. `transform` may update, delete and insert rows within those ranges.
        """
        ranges = {
            id_range for (id_range,) in ids.select(_id_range()).distinct().collect()
        }
        if not ranges:
            return
        folders = [
            folder
            for folder in self.folders
            if _parse_id_range(folder) in {None, *ranges}
        ]
        # Predicate pushdown on these bounds lets Parquet skip files and row groups.
        bounds = min(ranges) << ID_RANGE_BITS, (max(ranges) + 1 << ID_RANGE_BITS) - 1
        affected_df = self._rows_in(folders).filter(
            col("id").between(*bounds) & _in_id_ranges(ranges)
        )
        retained_state = replace(
            self._state,
            parts=[
                part
                for part in self._state.parts
                if _parse_id_range(part) not in ranges
            ],
            rewritten_ranges=sorted({*self._state.rewritten_ranges, *ranges}),
        )
        self._write(
            transform(affected_df).repartition(_id_range()), retained_state, notes
        )

    def _store(self, rows: DataFrame, is_whole: bool) -> list[str]:
        if is_whole:
            return super()._store(rows, is_whole)
        part = self._new_part()
        folder = f"{self.path}/{part}"
        rows.withColumn(_ID_RANGE_COLUMN, _id_range()).write.parquet(
            folder, partitionBy=_ID_RANGE_COLUMN
        )
        names = self._storage.names_in(folder)
        return [f"{part}/{name}" for name in names if name.startswith(_ID_RANGE_COLUMN)]


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to `schema`, filling missing ones with null and keeping extras last."""
    extra_fields = [column for column in rows.schema if column.name not in schema.names]
    return rows.to(StructType([*schema, *extra_fields]).toNullable())


def _id_range() -> Column:
    return shiftright("id", ID_RANGE_BITS)


def _in_id_ranges(ranges: Collection[int]) -> Column:
    return expr(f"shiftright(id, {ID_RANGE_BITS}) IN ({', '.join(map(str, ranges))})")


def _parse_id_range(folder: str) -> int | None:
    column, _, value = folder.rpartition("/")[2].partition("=")
    return int(value) if column == _ID_RANGE_COLUMN else None
