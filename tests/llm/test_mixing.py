import math
import random
from collections import Counter

import pytest

from skyledger.llm import mixing
from tests.llm.support import (
    WORD_PATTERN,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.comparing import collect_sorted_rows


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining_words = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_words * weight / uncapped_weight
            for source, weight in weights.items()
        } | capped
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_plan_meets_targets(plan, texts_and_sources):
    sizes, sampled_words = Counter(), Counter()
    for text, source in texts_and_sources:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    targets = compute_expected_targets(sizes)
    assert len(plan) == len(texts_and_sources)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.01, abs=1)


def test_source_mix_meets_targets(spark, sample_dir):
    docs = [
        (doc["text"], doc["source"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_plan_meets_targets(mixing.source_mix(spark, sample_dir).collect(), docs)


def test_plan_meets_capped_targets_on_edge_cases(spark):
    rows = [*make_edge_case_rows(), (8, None, "Empty")]
    plan = mixing.plan_mix(
        documents(spark, rows, clashing=True), mixing.round_robin_weights()
    )
    assert_plan_meets_targets(plan.collect(), [row[1:] for row in rows])


def test_quotas_match_sequential_block_allocation(spread_out, monkeypatch):
    monkeypatch.setattr(mixing, "_BLOCKS_AT_ONCE", 8)
    targets = {"a": 53.0, "b": 24.0, "c": 24.0, "d": 8.0, "e": 0.3, "f": 0.0}
    allocated, expected = Counter(), Counter()
    for block_index in range(205):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        expected[next_source, block_index // 7] += 1
    sources_df = spread_out.createDataFrame(
        list(targets.items()), "source string, target double"
    )
    quotas = collect_sorted_rows(
        mixing.apportion_blocks(sources_df, 205, 7), "source", "shard", "quota"
    )
    assert quotas == sorted((*key, quota) for key, quota in expected.items())


def test_shards_are_balanced_and_plan_is_deterministic_per_seed(spread_out):
    rng = random.Random(0)
    rows = [
        (n, generate_text(n, rng.randint(0, 90)), rng.choice("aabc"))
        for n in range(600)
    ]
    weight_fn = mixing.named_weights({"a": 1, "b": 2, "c": 1})

    def collect_plan(input_rows, seed):
        config = mixing.MixConfig(block_words=10, shard_words=2000, seed=seed)
        return sorted(
            mixing.plan_mix(
                documents(spread_out, input_rows), weight_fn, config
            ).collect()
        )

    plan = collect_plan(rows, 0)
    assert plan == collect_plan(rows[::-1], 0) != collect_plan(rows, 1)
    word_counts = Counter()
    for row in plan:
        assert row.taken == sum(piece.n_words for piece in row.pieces)
        for piece in row.pieces:
            assert 0 <= piece.first_word < piece.first_word + piece.n_words <= row.size
            word_counts[piece.shard, row.source] += piece.n_words
    n_full_shards = sum(word_counts.values()) // 2000
    shares = {
        tuple(word_counts[shard, source] for source in "abc")
        for shard in range(n_full_shards)
    }
    assert shares == {(500, 1000, 500)}


def test_blocks_match_sequential_allocation_and_tiny_source_does_not_reduce_block_size(
    spark,
):
    rows = [(n, generate_text(n, 700), "ab"[n % 2]) for n in range(40)] + [
        (99, "word", "c")
    ]
    config = mixing.MixConfig(shard_words=3 * 1024)
    plan = mixing.plan_mix(
        documents(spark, rows), mixing.round_robin_weights(), config
    ).collect()
    targets = compute_expected_targets({"a": 14_000, "b": 14_000, "c": 1})
    ranked_blocks = sorted(
        (-target / (2 * block + 1), source, min(1024, round(target) - 1024 * block))
        for source, target in targets.items()
        for block in range(math.ceil(target / 1024))
    )
    expected, actual = Counter(), Counter()
    for block_index, (_, source, n_words) in enumerate(ranked_blocks):
        expected[block_index // 3, source] += n_words
    for row in plan:
        for piece in row.pieces:
            actual[piece.shard, row.source] += piece.n_words
    assert actual == expected


def test_preserves_rows_that_differ_only_in_an_extra_column(spark):
    rows = [(1, generate_text(1), "a", licence) for licence in ("x", "y", None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, licence string"
    )
    assert collect_sorted_rows(
        mixing.mix_documents(docs, mixing.round_robin_weights())
    ) == collect_sorted_rows(docs)


def test_upsamples_and_downsamples_whole_documents(spark):
    rows = [(n // 2, generate_text(n // 2), "ab"[n >= 20]) for n in range(60)]
    docs = documents(spark, rows, clashing=True)
    mixed_df = mixing.mix_documents(docs, mixing.named_weights({"a": 2, "b": 1}))
    assert mixed_df.columns == docs.columns
    assert_extra_columns_preserved(result_rows := mixed_df.collect())
    assert {row[:3] for row in result_rows} <= set(rows)
    assert Counter(row.source for row in result_rows) == {"a": 40, "b": 20}


@pytest.mark.parametrize("rows", [[], [(1, "", "a")]])
def test_empty_corpus_samples_no_words(spark, rows):
    plan = mixing.plan_mix(documents(spark, rows), mixing.round_robin_weights())
    assert collect_sorted_rows(plan, "target", "taken") == [(0, 0)] * len(rows)
