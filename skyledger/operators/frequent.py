"""Find frequent items without shuffling the long tail of rare ones."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.sources.scratch import checkpoint_rows


def frequent_items(
    df: DataFrame, items: Column, min_support: float, max_error: float
) -> DataFrame:
    """Return each item in at least a `min_support` fraction of rows, with its count `estimate`.

    `items` is an array of distinct structs. As in lossy counting (Manku and Motwani 2002), each
    batch prunes items that occur in at most a `max_error` fraction of its rows. Estimates therefore
    never overcount, and undercount by at most `max_error` times the number of rows. No item with
    support below `min_support - max_error` is reported.
    """
    baskets = df.select(items.alias("items"))
    item_type = baskets.schema["items"].dataType.elementType.toNullable()
    fields = item_type.names
    count_fields = [
        StructField("estimate", LongType()),
        StructField("n_rows", LongType()),
    ]

    def count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_items = pa.Table.from_struct_array(batch["items"].flatten())
            counts = batch_items.group_by(fields, use_threads=False).aggregate(
                [([], "count_all")]
            )
            frequent = counts.filter(pc.field("count_all") > max_error * batch.num_rows)
            frequent = frequent.select([*fields, "count_all"]).rename_columns(
                [*fields, "estimate"]
            )
            row_count = pa.table({"n_rows": [batch.num_rows]})
            yield from pa.concat_tables(
                [frequent, row_count], promote_options="default"
            ).to_batches()

    summary = checkpoint_rows(
        baskets.mapInArrow(count_items, StructType([*item_type, *count_fields]))
        .groupBy(*fields)
        .agg(F.sum("estimate").alias("estimate"), F.sum("n_rows").alias("n_rows"))
    )
    n_rows = summary.agg(F.sum("n_rows")).first()[0] or 0
    return summary.filter(col("estimate") >= (min_support - max_error) * n_rows).drop(
        "n_rows"
    )
