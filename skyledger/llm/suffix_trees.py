"""Executor-side substring deduplication routines for text blocks and suffix groups.

The suffix tree is sparse, as in sparseMEM (Khan, Bloom, Kruglyak and Singh 2009): it holds only the
suffixes that start at an anchor, each with a short left context. A window's anchor is its
minimizer, the n-gram with the lowest hash (Schleimer, Wilkerson and Aiken 2003), so identical
windows have it at the same offset. Every repeat therefore appears as a deep internal node, whose
leaves are then extended to the left.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.batches import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    text_bytes,
)
from skyledger.llm.text import WHITE_SPACE

# An odd base for polynomial hashes modulo 2 ** 64, and its modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))


@dataclass(frozen=True)
class WindowConfig:
    """Sets the minimum repeat length, `words`. Any anchor length up to that finds every repeat."""

    words: int = 35

    def __post_init__(self):
        if self.words < 1:
            raise ValueError("a window needs at least one word")

    @property
    def anchor_words(self) -> int:
        """Anchor length. Longer anchors give fewer chance matches; shorter ones are sparser."""
        return (self.words + 2) // 3


class Suffixes:
    """The anchored suffixes of a text block. Each represents the windows that share its anchor.

    `starts` and `ends` are each suffix's word offsets within the block, and `leads` is the offset
    of its first window.
    """

    def __init__(self, texts: pa.Array, config: WindowConfig):
        self._words, word_to_text = _words(texts)
        self._hashes = _RollingHash(self._words)
        anchor_words = config.anchor_words
        n_windows = max(len(self._words) - config.words + 1, 0)
        window_starts = np.flatnonzero(
            word_to_text[:n_windows] == word_to_text[config.words - 1 :]
        )
        anchor_starts = _sliding_argmin(
            self._hashes.of_all(anchor_words), config.words - anchor_words + 1
        )[window_starts]
        run_bounds = np.flatnonzero(np.diff(anchor_starts, prepend=-1, append=-1))
        self.starts = anchor_starts[run_bounds[:-1]]
        self.leads = window_starts[run_bounds[:-1]]
        self.ends = window_starts[run_bounds[1:] - 1] + config.words
        self.anchors = self._hashes.of(self.starts, self.starts + anchor_words).view(
            np.int64
        )
        self.texts = word_to_text[self.starts]
        self.positions = self.starts - np.searchsorted(word_to_text, self.texts)

    def leaves(self, indices: np.ndarray) -> tuple[pa.Array, pa.Array, pa.ListArray]:
        """Deduplicate the suffixes at `indices`.

        Returns the left context, text and occurrence indices of each distinct suffix.
        """
        content_hashes = self._hashes.of(self.leads[indices], self.ends[indices])
        table = pa.table(
            {"anchor": self.anchors[indices], "content": content_hashes, "own": indices}
        )
        grouped = table.group_by(["anchor", "content"], use_threads=False)
        grouped = grouped.aggregate([("own", "min"), ("own", "list")])
        first_indices = grouped["own_min"].to_numpy()
        left_context = self._joined(
            self.leads[first_indices], self.starts[first_indices]
        )
        suffix = self._joined(self.starts[first_indices], self.ends[first_indices])
        return left_context, suffix, grouped["own_list"].combine_chunks()

    def _joined(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(ends - starts)
        word_indices = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], ends - starts
        )
        return pc.binary_join(
            to_list_array(self._words.take(word_indices), offsets), " "
        )


class Subtree:
    """A compacted trie of word sequences, in the array form of ERa (Mansour et al. 2011).

    Stores the sorted leaves and the longest common prefix (LCP) length of each adjacent pair. A
    node's leaves form a contiguous range in which every LCP is at least the node's depth.
    """

    def __init__(self, sequences: pa.Array, backwards: bool = False):
        words, word_to_leaf = _words(sequences)
        self.leaf_depths = np.bincount(word_to_leaf, minlength=len(sequences))
        columns = (
            np.arange(len(words)) - lengths_to_offsets(self.leaf_depths)[word_to_leaf]
        )
        if backwards:
            columns = self.leaf_depths[word_to_leaf] - 1 - columns
        # Word ids start at 1, and every path is terminated by at least one 0.
        paths = np.zeros((len(sequences), self.leaf_depths.max() + 1), np.int32)
        paths[word_to_leaf, columns] = words.dictionary_encode().indices.to_numpy() + 1
        self._leaves = np.argsort(paths.view(f"S{paths.strides[0]}").ravel())
        left = paths[self._leaves[:-1]]
        right = paths[self._leaves[1:]]
        self._branch_depths = ((left != right) | (left == 0)).argmax(axis=1)

    def ancestors(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least `depth` words deep."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = lengths_to_offsets(self._branch_depths < depth)
        return node_ids


def find_maximal_repeats(
    left_contexts: pa.Array,
    suffixes: pa.Array,
    counts: np.ndarray,
    config: WindowConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many words each suffix's repeated windows extend left and right of its start.

    Leaves under a node `depth` words deep share a window if their left contexts also match for the
    rest of the window's length. This is checked with a trie of the reversed contexts.
    """
    suffix_tree = Subtree(suffixes)
    context_tree = Subtree(left_contexts, backwards=True)
    left_extent, right_extent = np.zeros((2, len(suffixes)), np.int32)
    for depth in range(config.anchor_words, config.words + 1):
        context_depth = config.words - depth
        leaves = np.flatnonzero(
            (suffix_tree.leaf_depths >= depth)
            & (context_tree.leaf_depths >= context_depth)
        )
        window_keys = suffix_tree.ancestors(depth) * len(
            suffixes
        ) + context_tree.ancestors(context_depth)
        _, group_ids = np.unique(window_keys[leaves], return_inverse=True)
        repeated = leaves[np.bincount(group_ids, counts[leaves])[group_ids] > 1]
        left_extent[repeated], right_extent[repeated] = (
            np.maximum(left_extent[repeated], context_depth),
            depth,
        )
    return left_extent, right_extent


def remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict[str, pa.Array]:
    """Remove the words in each text's spans, along with their trailing whitespace."""
    data, byte_offsets = text_bytes(texts)
    in_word = np.append(_IS_WORD_BYTE[data], False)
    follows_word = np.roll(in_word, 1)
    follows_word[byte_offsets] = False
    word_starts = np.flatnonzero(in_word & ~follows_word)
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    # Add a sentinel word at the end of each text so spans from different texts never merge.
    word_bounds = np.insert(word_starts, word_offsets[1:], byte_offsets[1:])
    word_offsets += np.arange(len(word_offsets))

    span_to_text, (starts, ends) = (
        pc.list_parent_indices(spans).to_numpy(),
        spans.flatten().flatten(),
    )
    starts, ends = (
        np.sort(word_offsets[span_to_text] + pos.to_numpy()) for pos in (starts, ends)
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = np.append(starts[:1], starts[gaps + 1]), np.append(
        ends[gaps], ends[-1:]
    )
    span_offsets = np.searchsorted(starts, word_offsets)
    text_starts = np.repeat(word_offsets[:-1], np.diff(span_offsets))

    run_lengths = np.diff(
        word_bounds[np.column_stack([starts, ends]).ravel()],
        prepend=0,
        append=len(data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    merged_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return {
        "text": to_string_array(
            data[keep_mask],
            byte_offsets - lengths_to_offsets(run_lengths[1::2])[span_offsets],
        ),
        "n_words": pa.array(np.diff(word_offsets) - 1),
        "n_removed": pa.array(np.diff(lengths_to_offsets(ends - starts)[span_offsets])),
        "removed_spans": to_list_array(merged_spans, span_offsets),
    }


class _RollingHash:
    """Computes a 64-bit polynomial hash of any word range in constant time."""

    def __init__(self, words: pa.Array):
        encoded = words.cast(pa.binary()).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        terms = np.fromiter(hashes, np.uint64)[encoded.indices.to_numpy()]
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            terms * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(words), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def of_all(self, n_words: int) -> np.ndarray:
        return self.of(slice(max(len(self._sums) - n_words, 0)), slice(n_words, None))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words with the index of each word's text."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    return (
        tokens.filter(is_word),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes.

    Only the upper 32 bits are compared, and ties go to the lowest index.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)
