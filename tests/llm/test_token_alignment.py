import hashlib
import itertools
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import array, lit, posexplode, unhex

from skyledger.llm.bpe import Vocabulary
from skyledger.llm.token_alignment import (
    BYTE_LEVEL_FILE,
    GROUPS_VIEW,
    SENTENCE_PIECE_FILE,
    MemoryBudget,
    align_tokens,
    group_digest_view,
    token_alignment,
)
from skyledger.llm.token_groups import Groups
from skyledger.llm.tokenizer_files import ByteLevelBpe, SentencePiece
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
)

RESULT_COLUMNS = [
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def models():
    paths = get_tokenizer_path(BYTE_LEVEL_FILE), get_tokenizer_path(SENTENCE_PIECE_FILE)
    return ByteLevelBpe(paths[0]), SentencePiece(paths[1])


def compute_reference_groups(texts):
    """Encode each full text with both tokenizers and yield its token groups, split at shared byte offsets."""
    tokenizer_a = tokenizers.Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_FILE))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCE_PIECE_FILE)
    )
    bytes_a = Vocabulary.load().pieces()
    bytes_b = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(tokenizer_b.id_to_piece, range(len(tokenizer_b)))
        )
    ]
    for text in texts:
        prefixed_text = f" {text or ''}"
        ids = tokenizer_a.encode(
            prefixed_text, add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        pieces = [
            [vocab[token_id] for token_id in side_ids]
            for side_ids, vocab in zip(ids, (bytes_a, bytes_b))
        ]
        if not text or any(
            b"".join(side_pieces) != prefixed_text.encode() for side_pieces in pieces
        ):
            yield []
            continue
        end_offsets = [
            list(itertools.accumulate(map(len, side_pieces))) for side_pieces in pieces
        ]
        shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
        groups_by_side = ([[]], [[]])
        for side_groups, side_ids, side_ends in zip(groups_by_side, ids, end_offsets):
            for token_id, end in zip(side_ids, side_ends):
                side_groups[-1].append(token_id)
                side_groups.extend([[]] if end in shared_offsets else [])
        yield list(zip(*groups_by_side))[:-1]


def compute_reference_results(all_groups):
    """Return the expected RESULT_COLUMNS values for each text and the rows of the token pair table."""
    links = [
        Counter(pair for group in groups for pair in itertools.product(*group))
        for groups in all_groups
    ]
    n_docs = Counter(itertools.chain.from_iterable(links))
    max_n_docs = Counter()
    for (id_a, _), count in n_docs.items():
        max_n_docs[id_a] = max(max_n_docs[id_a], count)
    rows = []
    for groups, doc_links in zip(all_groups, links):
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        rows.append(
            (
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                doc_links.total(),
                sum(
                    n
                    for pair, n in doc_links.items()
                    if n_docs[pair] == max_n_docs[pair[0]]
                ),
                sum(n * n_docs[pair] for pair, n in doc_links.items()),
                (
                    hashlib.sha256(serialized_groups.encode()).hexdigest()
                    if groups
                    else ""
                ),
            )
        )
    return rows, {
        (*pair, count, count == max_n_docs[pair[0]]) for pair, count in n_docs.items()
    }


def test_token_alignment_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected, _ = compute_reference_results(
        list(compute_reference_groups(doc["text"] for doc in docs))
    )
    aligned_df = token_alignment(spark, sample_dir)
    assert aligned_df.columns == ["doc_id", *RESULT_COLUMNS]
    assert sorted(aligned_df.collect()) == sorted(
        (doc["doc_id"], *values) for doc, values in zip(docs, expected)
    )


def test_aligns_edge_cases_with_small_blocks_and_multiple_passes(spark, models):
    rng = random.Random(0)
    whitespace = "     \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff"
    fragments = [*whitespace, *"\0aé字я😀7.'=€", "'s", "the"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(3000)
    ]
    texts += ["<|endoftext|> <s> </s> <unk> <0x41>", "a ▁ b", "▁", " ", " " * 999]
    texts += ["x" + "=" * 3000]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    all_groups = list(compute_reference_groups(row[1] for row in rows))
    expected, pairs = compute_reference_results(all_groups)
    memory_budget = MemoryBudget(
        block_bytes=5000, counted_pairs=50, broadcast_pairs=len(pairs) // 3 + 1
    )
    views = [GROUPS_VIEW, group_digest_view(*models)]
    aligned = align_tokens(
        documents(spark, rows, clashing=True), *models, views, memory_budget
    )
    result_rows = aligned.documents.toArrow().to_pylist()
    assert_extra_columns_preserved(result_rows)
    assert Counter(
        (
            row["doc_id"],
            *map(row.get, RESULT_COLUMNS),
            str([(group["a"], group["b"]) for group in row["groups"]]),
        )
        for row in result_rows
    ) == Counter(
        (row[0], *values, str(groups))
        for row, values, groups in zip(rows, expected, all_groups)
    )
    assert sorted(aligned.pairs.collect()) == sorted(pairs)


def test_counts_links_in_large_group_without_materializing_them():
    n, sizes = 100_000, pa.array([1, 2], pa.int32())
    ids = (
        pa.array([side_ids], pa.list_(pa.int32()))
        for side_ids in ([1] * n + [0], [0] + [1] * n)
    )
    groups = Groups.unpack(Groups.align(*ids, sizes, sizes).packed())
    assert groups.counts()["n_links"].tolist() == [(n + 1) ** 2]
    assert sorted(groups.links()["n_links"].to_pylist()) == [1, n, n, n * n]


def test_texts_without_tokens_have_zero_counts_and_empty_input_returns_no_rows(
    spark, models
):
    # The last text is intentionally invalid UTF-8.
    texts = array(lit(None), lit(""), lit("▁"), unhex(lit("61ff")).cast("string"))
    docs = spark.range(1).select(posexplode(texts).alias("doc_id", "text"))
    aligned = align_tokens(docs, *models)
    assert aligned.documents.drop("doc_id").collect() == [(0, 0, 0, 0, 0, 0, [])] * 4
    assert aligned.pairs.isEmpty()
    assert align_tokens(documents(spark, []), *models).documents.isEmpty()
