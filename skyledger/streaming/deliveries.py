"""Process micro-batches with exactly-once semantics.

Each run processes the data that arrived since the last run and then stops; its checkpoint is stored
in the work folder. No stream sets a watermark, because images can arrive years late and still count.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from skyledger.sources.archive import Archive
from skyledger.sources.storage import Storage
from skyledger.sources.tables import CommitMetadata, Table, conform_to_schema


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. Spark replays it if a run stopped before it was committed."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def receipt(self) -> CommitMetadata:
        """Commit metadata to store with every write, recording which batches a table contains."""
        return {f"last_delivery_of_{self.stream}": self.number}

    def is_in(self, table: Table) -> bool:
        return all(
            table.notes.get(key, -1) >= batch_id
            for key, batch_id in self.receipt.items()
        )

    def add(self, table: Table, df: DataFrame) -> None:
        """Append `df` idempotently, skipping the write if `table` already contains this batch."""
        if not self.is_in(table):
            table.append(df, self.receipt)


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table that each micro-batch updates incrementally.

    `merge` maps each measure to its aggregate function; all other columns are grouping keys.
    With `max_parts` above 1, batches are appended and only compacted periodically, which
    suits a table that is much larger than a batch.
    """

    table: Table
    merge: Mapping[str, Callable[[str], Column]]
    max_parts: int = 1

    def add(self, totals_df: DataFrame, batch: MicroBatch) -> None:
        if batch.is_in(self.table):
            # The streaming state store advances only if the batch is fully consumed.
            batch.rows.write.format("noop").mode("append").save()
        elif len(self.table.folders) < self.max_parts:
            self.table.append(totals_df, batch.receipt)
        else:
            combined_df = self.table.read().unionByName(totals_df)
            self.table.replace(self._merged(combined_df), batch.receipt)

    def read(self) -> DataFrame:
        df = self.table.read()
        return self._merged(df) if len(self.table.folders) > 1 else df

    def _merged(self, df: DataFrame) -> DataFrame:
        group_keys = [name for name in df.columns if name not in self.merge]
        measures = [agg_func(name).alias(name) for name, agg_func in self.merge.items()]
        return conform_to_schema(df.groupBy(*group_keys).agg(*measures), df.schema)


def process_micro_batches(
    archive: Archive,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    interval_seconds: float | None = None,
) -> None:
    """Call `process_batch` on each micro-batch that the named stream has not yet committed.

    With `interval_seconds`, keep triggering at that interval until the query is stopped.
    """
    checkpoint_dir = f"{archive.work_dir}/streams/{stream_name}"
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(MicroBatch(stream_name, batch_id, df))
    )
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if interval_seconds is not None:
        writer.trigger(
            processingTime=f"{interval_seconds} seconds"
        ).start().awaitTermination()
        return
    # With a folder source, Spark stops right after replaying an uncommitted batch, so run again.
    for _ in range(1 + _has_uncommitted_batch(archive, checkpoint_dir)):
        writer.trigger(availableNow=True).start().awaitTermination()


def _has_uncommitted_batch(archive: Archive, checkpoint_dir: str) -> bool:
    storage = Storage(archive.spark, checkpoint_dir)
    offset_files, commit_files = (
        storage.names_in(f"{checkpoint_dir}/{log}") for log in ("offsets", "commits")
    )
    return any(name.isdigit() for name in set(offset_files) - set(commit_files))
