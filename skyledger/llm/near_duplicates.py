"""Cluster documents whose word shingles have a Jaccard similarity at or above a threshold.

1. Deduplicate identical texts, keeping the number of copies of each.
2. Hash similar texts into shared buckets with `chosen_path`.
3. Assign each text a home block: a bounded-size block that its near-duplicates tend to share.
4. Compare each large group (one spanning several home blocks) with its centre. Jaccard distance is
   a metric, so all texts within half the maximum distance form a clique. Pairs within a clique are
   never compared, which keeps the work linear in its size. If link counts are not needed, the
   centre is the most representative text, and all texts linked to it are treated as its clique.
5. Compare signatures pairwise within each bucket to find each text's candidate home blocks.
6. Verify each candidate block pair once, using full shingle sets to count links exactly.

Tasks emit a link count and one edge per text rather than all matching pairs. Texts in a large group
but outside its clique are still compared with the whole group, spread over many block pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm import shingles
from skyledger.llm.batches import pack_lists, unpack_lists
from skyledger.llm.chosen_path import ChosenPath, compute_leaf_buckets
from skyledger.llm.corpus import (
    unpack_input_row,
    fingerprint,
    read_table,
    lookup_rows_by_key,
)
from skyledger.llm.text import text_or_empty, words
from skyledger.operators.components import (
    local_connected_components,
    with_connected_components,
)
from skyledger.operators.membership import bloom_prefilter
from skyledger.operators.skew import (
    lookup_join,
    mark_large_groups,
    with_group_aggregates,
)
from skyledger.sources.scratch import checkpoint_rows, materialize_to_parquet

# Sketches are small, so their blocks are this many times as large as those of shingle sets.
_SKETCH_BLOCK_FACTOR = 4
_FLOAT_TOLERANCE = 1e-9


def cluster_by_jaccard(
    docs: DataFrame, method: ChosenPath = ChosenPath(), count_links: bool = True
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links`, `is_first` and `text_key` for each input row.

    `n_links` counts the other rows verified to meet the similarity threshold. A cluster is a
    connected component of these links, and `class_id` is its lowest id. `is_first` marks the row
    with that id; null ids sort last, and ties go to the lower `text_key` (the text's fingerprint).
    Disabling `count_links` gives the same clusters, omits `n_links`, and is much cheaper for large
    groups.

    A text shorter than the shingle width is a single shingle. A null, empty or blank text has no
    shingles, so it has no links and forms its own cluster. Duplicate rows link to each other like
    any identical texts. Texts are never truncated, empty input gives empty output, and other
    columns are ignored.
    """
    signatures = materialize_to_parquet(
        docs.select("doc_id", _text_key(), _word_hashes()).mapInArrow(
            partial(_compute_signatures, method.shingle_words),
            "doc_id long, text_key binary, n_shingles long, signature array<int>",
        )
    )
    has_words = col("n_shingles") > 0
    texts = materialize_to_parquet(
        signatures.filter(has_words)
        .groupBy("text_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            any_value("n_shingles").alias("n_shingles"),
            any_value("signature").alias("signature"),
        )
    )
    bucketed = _with_anchors(compute_leaf_buckets(texts, method), texts)
    clusters = _build_clusters(texts, _links(docs, bucketed, method, count_links))
    rows = signatures.select("doc_id", "text_key")
    clustered = lookup_join(
        rows.filter(has_words),
        clusters,
        ["text_key"],
        spread_by=["doc_id"],
        counted_by="copies",
    )
    representative = coalesce("first", _dedup_sort_key())
    return clustered.unionByName(
        rows.filter(~has_words), allowMissingColumns=True
    ).select(
        "doc_id",
        representative["doc_id"].alias("class_id"),
        *[coalesce("n_links", lit(0)).alias("n_links")] * count_links,
        (representative == _dedup_sort_key()).alias("is_first"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, method: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep only the first row of each `cluster_by_jaccard` cluster, with all its columns."""
    first_rows = cluster_by_jaccard(docs, method, count_links=False).filter("is_first")
    row_keys = first_rows.select(
        fingerprint("doc_id", F.hex("text_key")).alias("row_key")
    ).distinct()
    return unpack_input_row(
        lookup_rows_by_key(docs, fingerprint("doc_id", F.hex(_text_key())), row_keys)
    )


def _text_key() -> Column:
    return fingerprint("text").alias("text_key")


def _word_hashes() -> Column:
    return transform(words(text_or_empty()), lambda word: xxhash64(word)).alias(
        "word_hashes"
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")


def _assign_block(n_blocks: Column) -> Column:
    """Range-partition on a shared hash, so each sketch block of a group spans few home blocks."""
    return floor(shiftrightunsigned(xxhash64("text_key"), 32) / (1 << 32) * n_blocks)


def _compute_signatures(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, signatures = [], []
        for word_hashes in unpack_lists(batch["word_hashes"]):
            shingle_hashes = shingles.hash_shingles(word_hashes, width)
            sizes.append(len(shingle_hashes) if len(word_hashes) else 0)
            signatures.append(shingles.minhash_signature(shingle_hashes))
        yield pa.record_batch(
            [
                batch["doc_id"].cast(pa.int64()),
                batch["text_key"],
                sizes,
                pack_lists(signatures),
            ],
            ["doc_id", "text_key", "n_shingles", "signature"],
        )


def _with_anchors(leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each bucketed text's distinct `buckets`, their lowest `anchor`, and its `sketch`."""
    # One byte of each token is enough to compare signatures.
    sketch = transform("signature", lambda token: shiftright(token, 24).cast("byte"))
    bucketed = leaves.groupBy("text_key", "n_shingles").agg(
        F.min("anchor").alias("anchor"),
        collect_set(struct("membership", "bucket_size")).alias("buckets"),
    )
    sketches = texts.select("text_key", "doc_id", "copies", sketch.alias("sketch"))
    return checkpoint_rows(bucketed.join(sketches, "text_key"))


def _propagate_anchors(bucketed: DataFrame) -> DataFrame:
    """Propagate anchors one hop, to texts that share no bucket with their group's lowest anchor."""
    by_text_hash = bucketed.groupBy(xxhash64("text_key").alias("near"))
    parent_anchors = by_text_hash.agg(F.min("anchor").alias("anchor"))
    rows = bucketed.withColumnRenamed("anchor", "near")
    return lookup_join(rows, parent_anchors, ["near"], "inner", ["text_key"]).drop(
        "near"
    )


def _with_home_blocks(
    bucketed: DataFrame, method: ChosenPath, min_homes: int = 1
) -> DataFrame:
    """Split each anchor group into `n_homes` blocks, adding the `block` index and `home` id."""
    n_texts = count("*")
    load = greatest(
        n_texts / method.block_texts, F.sum("n_shingles") / method.block_shingles
    )
    anchors = bucketed.groupBy("anchor").agg(
        n_texts.alias("n_texts"), ceil(load).alias("n_homes")
    )
    anchors = anchors.filter(col("n_homes") >= min_homes)
    return (
        lookup_join(bucketed, anchors, ["anchor"], "inner", ["text_key"], "n_texts")
        .withColumn("block", _assign_block(col("n_homes")))
        .withColumn("home", xxhash64("anchor", "block"))
    )


def _find_cliques(
    docs: DataFrame, large_groups: DataFrame, method: ChosenPath, count_links: bool
) -> DataFrame:
    """Return the texts close to their group's centre, with their `clique` and links within it."""
    width = method.shingle_words
    min_similarity = (
        (1 + method.threshold) / 2 + _FLOAT_TOLERANCE
        if count_links
        else method.threshold
    )

    def compute_similarities(centre: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        return shingles.jaccard_similarity(
            [centre, *sets], np.arange(1), np.arange(1, len(sets) + 1)
        )[0]

    def find_centre(block: pa.Table) -> pa.Table:
        sets = _shingle_sets(block.sort_by("text_key"), width)
        centre = shingles.majority_shingles(sets)
        if not count_links:
            centre = sets[compute_similarities(centre, sets).argmax()]
        group = block.select(["anchor", "n_homes"])[:1]
        return group.append_column("centre", pack_lists([centre.view(np.int64)]))

    def filter_near_centre(block: pa.Table, centres: pa.Table) -> pa.Table:
        texts = block.select(["text_key", "copies", "anchor"])
        if not (block.num_rows and centres.num_rows):
            return texts[:0]
        centre = unpack_lists(centres["centre"])[0].view(np.uint64)
        return texts.filter(
            compute_similarities(centre, _shingle_sets(block, width)) >= min_similarity
        )

    members = checkpoint_rows(_with_word_hashes(large_groups, docs))
    centres = (
        members.filter(col("block") == 0)
        .groupBy("anchor")
        .applyInArrow(find_centre, "anchor long, n_homes long, centre array<long>")
        .withColumn("block", explode(sequence(lit(0), col("n_homes") - 1)))
    )
    clique_members = checkpoint_rows(
        members.groupBy("anchor", "block")
        .cogroup(centres.groupBy("anchor", "block"))
        .applyInArrow(filter_near_centre, "text_key binary, copies long, anchor long")
    )
    aggregates = {"n_rows": F.sum("copies"), "linked_to": F.min("text_key")}
    return with_group_aggregates(
        clique_members, ["anchor"], ["text_key"], **aggregates
    ).selectExpr(
        "text_key",
        "linked_to",
        "n_rows - copies AS n_linked",
        "xxhash64(anchor) | 1 AS clique",
    )


def _links(
    docs: DataFrame, bucketed: DataFrame, method: ChosenPath, count_links: bool
) -> DataFrame:
    """Return (`text_key`, `linked_to`) edges whose `n_linked` sum to each text's link count."""
    if _with_home_blocks(bucketed, method, min_homes=2).isEmpty():
        probes = _find_candidate_probes(
            bucketed.withColumn("clique", lit(None).cast("long")), method
        )
        return _verified_links(docs, probes, method)
    bucketed = checkpoint_rows(_propagate_anchors(bucketed))
    large_groups = checkpoint_rows(
        _with_home_blocks(bucketed, method, min_homes=2).drop("buckets", "sketch")
    )
    cliques = checkpoint_rows(_find_cliques(docs, large_groups, method, count_links))
    bucketed = bucketed.join(cliques.select("text_key", "clique"), "text_key", "left")
    bucketed = checkpoint_rows(
        bucketed.withColumn("anchor", coalesce("clique", "anchor"))
    )
    verified = _verified_links(docs, _find_candidate_probes(bucketed, method), method)
    return verified.unionByName(cliques.drop("clique"))


def _find_candidate_probes(bucketed: DataFrame, method: ChosenPath) -> DataFrame:
    """Return texts with a signature match in any bucket; `hosts` lists the home blocks to probe."""
    min_shared = method.min_shared_tokens
    text_columns = ["text_key", "doc_id", "copies", "home"]

    def compare_sketches(block_pair: pa.Table) -> pa.Table:
        sketches = (
            pc.list_flatten(block_pair["sketch"])
            .to_numpy()
            .reshape(block_pair.num_rows, -1)
        )
        home_blocks = block_pair["home"].to_numpy()
        cliques = block_pair["clique"].fill_null(0).to_numpy()
        candidate_blocks = shingles.find_matching_buckets(
            sketches, home_blocks, cliques, min_shared
        )
        candidate_blocks = pa.array(candidate_blocks, pa.list_(pa.int64()))
        probes = block_pair.select(text_columns).append_column(
            "hosts", candidate_blocks
        )
        return probes.filter(candidate_blocks.value_lengths().to_numpy() > 0)

    with_blocks = _with_home_blocks(bucketed, method)
    with_blocks = with_blocks.select(
        *text_columns, "clique", "sketch", inline("buckets")
    )
    members = mark_large_groups(
        with_blocks,
        _find_largest_cliques(bucketed),
        "membership",
        ["text_key"],
        "n_main",
    )
    return checkpoint_rows(
        _replicate_to_block_pairs(
            members.fillna(0, "n_main"), method.block_texts * _SKETCH_BLOCK_FACTOR
        )
        .groupBy("membership", "low", "high")
        .applyInArrow(
            compare_sketches,
            "text_key binary, doc_id long, copies long, home long, hosts array<long>",
        )
        .groupBy(*text_columns)
        .agg(array_distinct(flatten(collect_set("hosts"))).alias("hosts"))
    )


def _find_largest_cliques(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's largest clique (`main`), if any, and its size within the bucket."""
    members = bucketed.dropna(subset="clique").select("clique", inline("buckets"))
    sizes = (
        members.groupBy("membership", "clique")
        .count()
        .toDF("membership", "main", "n_main")
    )
    largest = sizes.groupBy("membership").agg(
        F.max(struct("n_main", "main")).alias("largest")
    )
    return checkpoint_rows(largest.select("membership", "largest.*"))


def _replicate_to_block_pairs(members: DataFrame, block_texts: int) -> DataFrame:
    """Replicate each text to every block pair (`low`, `high`) of its bucket it is compared in.

    The largest clique gets separate blocks, numbered last, which are never paired with each other.
    """
    n_main_blocks = ceil(col("n_main") / block_texts)
    n_other_blocks = ceil((col("bucket_size") - col("n_main")) / block_texts)
    is_main = col("clique") == col("main")
    block = when(is_main, n_other_blocks + _assign_block(n_main_blocks)).otherwise(
        _assign_block(n_other_blocks)
    )
    n_pairs = when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks)
    return (
        members.filter(n_pairs > 0)
        .withColumn("met", explode(sequence(lit(0), n_pairs - 1)))
        .withColumns({"low": least(block, "met"), "high": greatest(block, "met")})
    )


def _with_word_hashes(texts: DataFrame, docs: DataFrame) -> DataFrame:
    return (
        bloom_prefilter(
            docs.select(col("doc_id").cast("long"), "text"), texts, ["doc_id"]
        )
        .select(_text_key(), "text")
        .dropDuplicates(["text_key"])
        .join(texts, "text_key")
        .select(*texts.columns, _word_hashes())
    )


def _shingle_sets(texts: pa.Table, width: int) -> list[np.ndarray]:
    return [
        shingles.hash_shingles(hashes, width)
        for hashes in unpack_lists(texts["word_hashes"])
    ]


def _verified_links(
    docs: DataFrame, visits: DataFrame, method: ChosenPath
) -> DataFrame:
    """Return the exact link count and one `linked_to` edge per text and pair of home blocks."""
    width = method.shingle_words
    threshold = method.threshold

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("text_key")
        home_blocks = block_pair["home"].to_numpy()
        copies = block_pair["copies"].to_numpy()
        left, right = (
            np.flatnonzero(home_blocks == block_pair[side][0].as_py())
            for side in ("low", "high")
        )
        sets = _shingle_sets(block_pair, width)
        rows, columns = np.nonzero(
            shingles.jaccard_similarity(sets, left, right) >= threshold
        )
        src, dst = left[rows], right[columns]
        is_unique_pair = (src < dst) | (home_blocks[src] != home_blocks[dst])
        src = src[is_unique_pair]
        dst = dst[is_unique_pair]
        n_linked = np.zeros(len(sets), np.int64)
        np.add.at(n_linked, src, copies[dst])
        np.add.at(n_linked, dst, copies[src])
        keys = block_pair["text_key"]
        columns = [
            keys,
            keys.take(local_connected_components(len(sets), src, dst)),
            n_linked,
        ]
        return pa.table(columns, ["text_key", "linked_to", "n_linked"]).filter(
            n_linked > 0
        )

    return checkpoint_rows(
        _with_word_hashes(visits, docs)
        .withColumn("host", explode("hosts"))
        .withColumns({"low": least("home", "host"), "high": greatest("home", "host")})
        .drop("doc_id", "host", "hosts")
        .groupBy("low", "high")
        .applyInArrow(
            verify_block_pair, "text_key binary, linked_to binary, n_linked long"
        )
    )


def _build_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return `copies`, `n_links` and the cluster's `first` row per linked or duplicated text."""
    link_counts = links.groupBy("text_key").agg(F.sum("n_linked").alias("n_linked"))
    linked = (
        texts.select("text_key", "doc_id", "copies")
        .join(link_counts, "text_key", "left")
        .withColumn("n_links", coalesce("n_linked", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
    )
    edges = links.select("text_key", "linked_to")
    linked = checkpoint_rows(
        with_connected_components(linked, "text_key", edges, "component")
    )
    representatives = linked.groupBy("component").agg(
        F.min(_dedup_sort_key()).alias("first"), count("*").alias("n_texts")
    )
    clusters = lookup_join(
        linked, representatives, ["component"], "inner", ["text_key"], "n_texts"
    )
    return checkpoint_rows(clusters.select("text_key", "copies", "n_links", "first"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 similarity on five-word shingles."""
    clusters = cluster_by_jaccard(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")
