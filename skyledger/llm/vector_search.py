"""Exact top-k inner-product search over vectors grouped into bands by norm.

The largest-norm vectors give each query a lower bound on its top-k scores. The query is then routed
only to the bands that can reach that bound. Bands and queries are partitioned into bounded blocks,
and `norm_buckets` searches each pair of blocks; neither side is ever broadcast in full.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from skyledger.llm.corpus import read_table
from skyledger.llm.norm_buckets import (
    HIGHEST_SCORE,
    NO_THRESHOLD,
    TOLERANCE,
    Vectors,
    search,
)
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize_to_parquet

# At this ratio, fewer than 8,000 bands cover every norm that a double can represent.
_BAND_RATIO = 1.1
_SEED_VECTORS = 1024


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component to `floor(scale * x)`; return null if any is null or non-finite.

    Results are doubles, which represent the values exactly even beyond the range of integer types.
    """

    def safe_floor(x: Column) -> Column:
        return when(F.abs(x) < 2.0**53, floor(x).cast("double")).otherwise(x)

    components = embedding.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: safe_floor(scale * x)))


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_components: int = 1 << 21
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer-valued `vector`; other columns are ignored. Vectors
    with the query's id are excluded, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded. Queries are deduplicated, but duplicate
    vectors can each be returned. Empty input yields empty output. Each task holds about
    `block_components` components from each side.

    Inner products are exact regardless of vector magnitude. The search fails only if a returned
    score overflows a long or a squared norm overflows a double.
    """
    vectors = materialize_to_parquet(
        _prepare_vectors(vectors).withColumn("row_id", monotonically_increasing_id())
    )
    band_stats = {
        "size": count("*"),
        "longest": F.max("norm"),
        "axes": F.max(size("vector")),
    }
    agg_exprs = (expr.alias(name) for name, expr in band_stats.items())
    bands = vectors.groupBy("band").agg(*agg_exprs).collect()
    n_dims = max((band.axes for band in bands), default=0)
    # Query components beyond the largest vector dimension do not contribute to any score.
    truncated = _prepare_vectors(queries).withColumn(
        "vector", F.slice("vector", 1, n_dims)
    )
    queries = materialize_to_parquet(
        _with_thresholds(_prepare_vectors(truncated).distinct(), vectors, n_dims, k)
    )

    required_norm = col("threshold") / greatest("norm", lit(1)) * (1 - TOLERANCE)
    n_queries, min_required_norm = queries.agg(count("*"), F.min(required_norm)).first()
    block_rows = max(block_components // max(n_dims, 1), 1)
    n_blocks = n_queries // block_rows + 1
    candidate_bands = [
        band for band in bands if n_queries and band.longest >= min_required_norm
    ]
    plan = broadcast(
        _plan_band_partitions(vectors.sparkSession, candidate_bands, block_rows)
    )

    def explode_bands(min_norm: Column) -> Column:
        return explode(
            sequence(_norm_band(min_norm), lit(max([0, *(b.band for b in bands)])))
        )

    query_blocks = (
        queries.withColumn("band", explode_bands(required_norm))
        .join(plan, "band")
        .filter(col("longest") >= required_norm)
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumn("block", pmod(F.hash("vec_id", "vector"), lit(n_blocks)))
    )
    vector_blocks = (
        vectors.join(plan, "band")
        .withColumn("part", pmod(F.hash("row_id"), col("n_parts")))
        .withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    )

    def search_block_pair(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        query_vectors = Vectors.of(query_table, n_dims)
        hits, _ = search(
            query_vectors,
            query_table["threshold"].to_numpy(),
            Vectors.of(vector_table, n_dims),
            k,
        )
        columns = [query_vectors.ids[hits.query_rows], hits.ids, hits.scores]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    group_keys = ("band", "part", "block")
    vector_columns = ("vec_id", "vector", "norm")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    overflows = col("score").isin(NO_THRESHOLD, HIGHEST_SCORE)
    overflow_message = format_string(
        "the score of %d and %d fits no long", "query_id", "vec_id"
    )
    return (
        query_blocks.select(*group_keys, *vector_columns, "threshold")
        .groupBy(*group_keys)
        .cogroup(
            vector_blocks.select(*group_keys, *vector_columns).groupBy(*group_keys)
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
        .withColumn(
            "score",
            when(overflows, raise_error(overflow_message)).otherwise(col("score")),
        )
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    vector = col("vector").cast("array<long>" if is_integral else "array<double>")
    non_finite_error = raise_error(
        format_string("vector %d has no finite length", "vec_id")
    )
    band = when(col("norm") < math.inf, _norm_band(col("norm"))).otherwise(
        non_finite_error
    )
    return (
        df.select(col("vec_id").cast("long"), vector)
        .withColumn("norm", norm)
        .filter(col("vec_id").isNotNull() & col("norm").isNotNull())
        .withColumn("band", band)
    )


def _norm_band(norm: Column) -> Column:
    return floor(log(_BAND_RATIO, greatest(norm, lit(1)))).cast("int")


def _plan_band_partitions(
    spark: SparkSession, bands: list[Row], block_rows: int
) -> DataFrame:
    """Choose a partition count per band that bounds partition size and gives every task work."""
    rows_per_task = sum(band.size for band in bands) // shuffle_partitions(spark) + 1
    partition_rows = min(block_rows, rows_per_task)
    plan = {
        "band": pa.array([band.band for band in bands], pa.int32()),
        "longest": pa.array([band.longest for band in bands], pa.float64()),
        "n_parts": pa.array(
            [math.ceil(band.size / partition_rows) for band in bands], pa.int32()
        ),
    }
    return spark.createDataFrame(pa.table(plan))


def _with_thresholds(
    queries: DataFrame, vectors: DataFrame, n_dims: int, k: int
) -> DataFrame:
    """Add `threshold`: each query's k-th best score among a fixed number of largest-norm vectors."""
    seeds = vectors.orderBy(desc("norm"), "vec_id").limit(_SEED_VECTORS + k)
    seeds_broadcast = queries.sparkSession.sparkContext.broadcast(seeds.toArrow())

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_vectors = Vectors.of(seeds_broadcast.value, n_dims)
        for batch in batches:
            initial_thresholds = np.full(batch.num_rows, NO_THRESHOLD)
            _, thresholds = search(
                Vectors.of(batch, n_dims), initial_thresholds, seed_vectors, k
            )
            yield batch.append_column("threshold", pa.array(thresholds))

    queries = queries.drop("band")
    return queries.mapInArrow(
        add_thresholds, StructType([*queries.schema]).add("threshold", "long")
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 10 matches of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors)
