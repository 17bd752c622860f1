"""Resolve target name aliases to canonical names."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, struct, translate

from skyledger.catalog.selections import light_frames
from skyledger.operators.components import with_connected_components, with_first_holder
from skyledger.operators.skew import with_group_aggregates
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import checkpoint_rows


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters and remove spaces, underscores and hyphens."""
    return translate(name, string.ascii_uppercase + " _-", string.ascii_lowercase)


def group_aliases(frames: DataFrame) -> DataFrame:
    """Group names transitively by normalized spelling or checksum; the most frequent is canonical."""
    name = col("object_name")
    named = frames.filter(name != "")
    name_counts = named.groupBy("object_name").agg(count("*").alias("n"))

    def build_match_keys(df: DataFrame, kind: str, value: Column) -> DataFrame:
        match_key = struct(lit(kind).alias("kind"), value.alias("value"))
        return df.filter(value.isNotNull()).select(name, match_key.alias("clue"))

    checksum_keys = build_match_keys(named, "content", col("md5sum")).distinct()
    match_keys = checkpoint_rows(
        checksum_keys.union(
            build_match_keys(name_counts, "spelling", normalize_name(name))
        )
    )
    edges = with_first_holder(match_keys, "object_name", "clue").drop("clue")
    grouped = checkpoint_rows(
        with_connected_components(name_counts, "object_name", edges, "group")
    )
    return with_group_aggregates(
        grouped,
        ["group"],
        ["object_name"],
        canonical_name=min_by(name, struct(-col("n"), name)),
        group_size=count("*"),
    ).drop("group")


def object_alias_groups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group light frame target names that refer to the same object, and pick a canonical name."""
    return group_aliases(light_frames(Archive(spark, data_dir, work_dir).catalog()))
