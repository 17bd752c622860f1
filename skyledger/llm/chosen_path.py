"""The chosen-path recursion of CPSJoin (Christiani, Pagh and Sivertsen 2018).

A bucket of texts is split on a few tokens sampled from their MinHash signatures: texts that share
a sampled token form a child bucket. With `1 / threshold` samples per bucket, a pair at the
threshold is expected to collide along one path, while less similar pairs are quickly separated.
Small buckets are not split further. A single run may miss a pair, so runs are repeated until the
false negative rate is low enough. All runs are processed together in the same Spark jobs.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    bit_xor,
    col,
    count,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from skyledger.llm.shingles import SIGNATURE_TOKENS
from skyledger.operators.skew import mark_large_groups
from skyledger.sources.scratch import checkpoint_rows

# Share of the false negative budget spent on filtering by signature before exact set comparison.
_SKETCH_FALSE_NEGATIVE_SHARE = 0.001
_DRAW_RANGE = 1 << 20


@dataclass(frozen=True)
class ChosenPath:
    """CPSJoin parameters. `recall` applies to the worst case: a pair at `threshold`, at `max_depth`.

    Buckets of up to `bucket_limit` texts are compared by brute force. So are larger buckets that
    remain at `max_depth`, in blocks of about `block_texts` texts and `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_limit: int = 250
    max_depth: int = 7
    block_texts: int = 1024
    block_shingles: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "the threshold must lie from 0.2 to 1, and the recall below 1"
            )

    @cached_property
    def min_shared_tokens(self) -> int:
        """Minimum number of signature tokens a pair must share to remain a candidate."""
        false_negative_budget = (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_SHARE
        return int(
            np.searchsorted(np.cumsum(self._chance_of_sharing()), false_negative_budget)
        )

    @cached_property
    def n_runs(self) -> int:
        n_runs = 1
        while self.recall_after(n_runs) < self.recall:
            n_runs += 1
        return n_runs

    def recall_after(self, n_runs: int) -> float:
        """Compute recall, treating a pair's paths as a branching process that must survive every split."""
        similarity = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        p_extra_sample, n_samples = math.modf(1 / self.threshold)
        p_survival = np.ones_like(similarity)
        for _ in range(self.max_depth):
            p_failure = 1 - similarity * p_survival
            p_survival = 1 - p_failure**n_samples * (
                1 - p_extra_sample * (1 - p_failure)
            )
        p_found = self._chance_of_sharing() * (1 - (1 - p_survival) ** n_runs)
        return float(p_found[self.min_shared_tokens :].sum())

    def _chance_of_sharing(self) -> np.ndarray:
        """Return the binomial PMF of the number of tokens shared by a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def compute_leaf_buckets(texts: DataFrame, config: ChosenPath) -> DataFrame:
    """Assign rows of `text_key`, `n_shingles` and `signature` to leaf buckets of two or more texts.

    Each output row has the text's key and size, plus `bucket_size`, `membership` (a hash that is
    equal for buckets with the same texts) and `anchor` (the minimum member hash).
    """
    root_buckets = transform(
        sequence(lit(1), lit(config.n_runs)),
        lambda run: xxhash64(lit(config.seed), run),
    )
    return _split_buckets(texts.withColumn("buckets", root_buckets), config, depth=0)


def _split_buckets(texts: DataFrame, config: ChosenPath, depth: int) -> DataFrame:
    """Split buckets recursively. Sizing them needs a shuffle, so it runs only at depths 1, 3, 7, etc."""
    next_depth = min(2 * depth + 1, config.max_depth)
    buckets = col("buckets")
    for _ in range(depth, next_depth):
        buckets = flatten(
            transform(buckets, lambda bucket: _child_buckets(bucket, config.threshold))
        )
    members = texts.select("text_key", "n_shingles", explode(buckets).alias("bucket"))
    bucket_stats = checkpoint_rows(
        members.groupBy("bucket")
        .agg(
            count("*").alias("bucket_size"),
            bit_xor(xxhash64("text_key")).alias("membership"),
            F.min(xxhash64("text_key")).alias("anchor"),
        )
        .filter(col("bucket_size") > 1)
    )
    is_large = col("bucket_size") > config.bucket_limit
    if (large_buckets := bucket_stats.filter(is_large)).isEmpty():
        return members.join(bucket_stats, "bucket")
    # Only small buckets go through the shuffle join, which avoids hot keys.
    marked = mark_large_groups(
        members, large_buckets, "bucket", ["text_key"], "bucket_size"
    )
    unmarked = marked.filter(col("bucket_size").isNull()).select(*members.columns)
    small_bucket_rows = unmarked.join(bucket_stats, "bucket")
    large_bucket_rows = marked.filter(is_large)
    if next_depth == config.max_depth:
        return small_bucket_rows.unionByName(large_bucket_rows)
    buckets_to_split = large_bucket_rows.groupBy("text_key").agg(
        array_agg("bucket").alias("buckets")
    )
    remaining_texts = checkpoint_rows(
        texts.drop("buckets").join(buckets_to_split, "text_key")
    )
    return small_bucket_rows.unionByName(
        _split_buckets(remaining_texts, config, next_depth)
    )


def _child_buckets(bucket: Column, threshold: float) -> Column:
    """Return a text's child bucket ids. Sampling hashes the bucket id, so all members split alike."""

    def hash_child_bucket(sample: Column) -> Column:
        position = pmod(xxhash64(bucket, sample), lit(SIGNATURE_TOKENS))
        return xxhash64(bucket, sample, col("signature")[position])

    n_samples = floor(1 / threshold + pmod(bucket, lit(_DRAW_RANGE)) / _DRAW_RANGE)
    return transform(sequence(lit(1), n_samples), hash_child_bucket)
