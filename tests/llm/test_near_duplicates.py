import itertools
import random
from collections import Counter, defaultdict

import pytest

from skyledger.llm import near_duplicates
from skyledger.llm.chosen_path import ChosenPath
from tests.llm.support import (
    WORD_PATTERN,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.comparing import collect_sorted_rows


def cluster_by_brute_force(texts):
    """Return (doc_id, class_id, n_links) for each text, using its index as the doc_id."""
    inverted_index, sizes = defaultdict(list), []
    for doc_id, words in enumerate(map(WORD_PATTERN.findall, texts)):
        shingles = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        sizes.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for doc_ids in inverted_index.values()
        for pair in itertools.combinations(doc_ids, 2)
    )
    links = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * (sizes[a] + sizes[b] - n)
    ]
    classes = list(range(len(texts)))
    degrees = Counter(itertools.chain(*links))
    while any(classes[a] != classes[b] for a, b in links):
        for a, b in links:
            classes[a] = classes[b] = min(classes[a], classes[b])
    return [
        (doc_id, class_id, degrees[doc_id]) for doc_id, class_id in enumerate(classes)
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def collect_duplicate_classes(spark, texts, **options):
    docs = documents(spark, enumerate(texts))
    clustered_df = near_duplicates.cluster_by_jaccard(docs, ChosenPath(**options))
    return collect_sorted_rows(clustered_df, "doc_id", "class_id", "n_links")


def make_threshold_pairs(n_pairs):
    """Return 50-shingle texts, each followed by its 40-shingle prefix (Jaccard similarity 0.8)."""
    return [
        generate_text(seed, n_words)
        for seed in range(100, 100 + n_pairs)
        for n_words in (54, 44)
    ]


def test_near_duplicate_classes_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = cluster_by_brute_force([doc["text"] for doc in docs])
    assert (
        collect_sorted_rows(near_duplicates.near_duplicate_classes(spark, sample_dir))
        == expected
    )


def test_small_blocks_preserve_all_links_for_clusters_chains_and_shared_passages(
    spread_out,
):
    chain = generate_text("chain", 500).split()
    texts = [
        apply_random_edits(generate_text("tight", 200), 1, seed) for seed in range(100)
    ]
    texts += [
        apply_random_edits(generate_text("loose", 150), seed % 5, seed)
        for seed in range(100)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, 25)}"
        for seed in range(80)
    ]
    texts += (
        [generate_text("copied")] * 200
        + make_threshold_pairs(20)
        + [generate_text(100, 43)]
    )
    random.Random(0).shuffle(texts)
    assert collect_duplicate_classes(
        spread_out, texts, bucket_limit=8, block_texts=12
    ) == cluster_by_brute_force(texts)


@pytest.fixture
def n_trips(monkeypatch):
    """Record the number of text copies sent for comparison in each join."""
    copy_counts = []
    original_verified_links = near_duplicates._verified_links

    def verified_links_spy(docs, visits, method):
        copy_counts.append(visits.selectExpr("explode(hosts)").count())
        return original_verified_links(docs, visits, method)

    monkeypatch.setattr(near_duplicates, "_verified_links", verified_links_spy)
    return copy_counts


def test_class_assignment_skips_pairwise_comparisons_within_loose_cluster(
    spark, n_trips
):
    template = generate_text("template", 150)
    texts = [template, *(apply_random_edits(template, 3, seed) for seed in range(24))]
    texts += [apply_random_edits(texts[1], 3, "far"), generate_text("other")]
    method = ChosenPath(bucket_limit=8, block_texts=20)
    clustered_df = near_duplicates.cluster_by_jaccard(
        documents(spark, enumerate(texts)), method, False
    )
    assert collect_sorted_rows(clustered_df, "doc_id", "class_id") == [
        row[:2] for row in cluster_by_brute_force(texts)
    ]

    for size in (300, 1200):
        texts = [
            f"{template} {generate_text(seed, 5 + seed % 26)}" for seed in range(size)
        ]
        method = ChosenPath(bucket_limit=8, block_texts=100)
        deduplicated_df = near_duplicates.drop_near_duplicates(
            documents(spark, enumerate(texts)), method
        )
        assert (
            collect_sorted_rows(deduplicated_df, "doc_id") == [(0,)]
            and n_trips[-1] < size
        )


def test_only_outliers_are_compared_with_entire_cluster(spark, n_trips):
    outliers = [
        apply_random_edits(generate_text("crowd", 150), 3, -seed)
        for seed in range(1, 6)
    ]
    for size in (60, 240):
        texts = [
            apply_random_edits(generate_text("crowd", 150), 1, seed)
            for seed in range(size)
        ] + outliers
        assert collect_duplicate_classes(
            spark, texts, bucket_limit=8, block_texts=12
        ) == cluster_by_brute_force(texts)
        assert n_trips[-1] < 2 * size


def test_reaches_target_recall_with_few_runs(spark):
    options = dict(recall=0.9, max_depth=1)
    assert ChosenPath(**options).n_runs == 2 < ChosenPath().n_runs
    result_rows = collect_duplicate_classes(spark, make_threshold_pairs(500), **options)
    assert 900 <= sum(n_links for *_, n_links in result_rows) < 1000


def test_keeps_one_row_per_class_on_edge_cases(spark):
    duplicates = [
        (None, generate_text(2), "c"),
        (8, apply_random_edits(generate_text(5, 60_000), 9, 0), "c"),
        (4, "", "b"),
    ]
    short_rows = [
        (10, "two words", "a"),
        (11, "two  words", "a"),
        (12, "other words", "a"),
    ]
    docs = documents(
        spark, make_edge_case_rows() + duplicates + short_rows, clashing=True
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_extra_columns_preserved(rows := deduplicated_df.collect())
    expected = {*make_edge_case_rows(), short_rows[0], short_rows[2]}
    assert sorted((row[:3] for row in rows), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_classes(spark, []) == []


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        ChosenPath(recall=1)
