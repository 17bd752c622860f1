"""Executor-side Arrow operations on batches of token ids for cross-tokenizer alignment."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    text_bytes,
)

# An id pair is packed into one integer, with the first id shifted left by this many bits.
ID_BITS = 32

_MAX_UNFOLDED_TOKENS = 8


@dataclass(frozen=True)
class Groups:
    """Text spans between shared token boundaries, with each tokenizer's ids in `a` and `b`.

    `bounds` holds the index of each text's first group, followed by the total group count.
    """

    a: pa.ListArray
    b: pa.ListArray
    bounds: np.ndarray

    @classmethod
    def align(
        cls,
        ids_a: pa.ListArray,
        ids_b: pa.ListArray,
        lengths_a: pa.Array,
        lengths_b: pa.Array,
    ) -> "Groups":
        """Split two encodings of the same texts at shared boundaries, given byte lengths by id."""
        ends_a = _token_end_offsets(ids_a, lengths_a, "a")
        ends_b = _token_end_offsets(ids_b, lengths_b, "b")
        shared_ends = ends_a.join(
            ends_b, ["text", "end"], join_type="inner", use_threads=False
        )
        last_indices = (
            np.sort(shared_ends[side].to_numpy(), kind="stable") for side in "ab"
        )
        offsets_a, offsets_b = (np.append(0, indices + 1) for indices in last_indices)
        text_offsets = lengths_to_offsets(pc.list_value_length(ids_a).to_numpy())
        a = to_list_array(ids_a.flatten(), offsets_a)
        b = to_list_array(ids_b.flatten(), offsets_b)
        return cls(a, b, np.searchsorted(offsets_a, text_offsets))

    @classmethod
    def unpack(cls, packed: pa.BinaryArray) -> "Groups":
        data, byte_offsets = text_bytes(packed)
        codes = data.view("<i4")
        is_a = codes >= 0
        run_offsets = np.flatnonzero(np.diff(is_a, prepend=False, append=True))
        a = to_list_array(codes[is_a], lengths_to_offsets(np.diff(run_offsets)[0::2]))
        b = to_list_array(~codes[~is_a], lengths_to_offsets(np.diff(run_offsets)[1::2]))
        return cls(
            a, b, np.searchsorted(run_offsets[0::2], byte_offsets // codes.itemsize)
        )

    def codes(self) -> pa.ListArray:
        """Return one list per text: each group's `a` ids, then its bitwise-inverted `b` ids."""
        offsets_a = self.a.offsets.to_numpy()
        offsets_b = self.b.offsets.to_numpy()
        run_lengths = np.column_stack([np.diff(offsets_a), np.diff(offsets_b)]).ravel()
        is_a = np.repeat(np.tile([True, False], len(self.a)), run_lengths)
        codes = np.empty(len(is_a), np.int32)
        codes[is_a], codes[~is_a] = self.a.values.to_numpy(), ~self.b.values.to_numpy()
        return to_list_array(codes, (offsets_a + offsets_b)[self.bounds])

    def packed(self) -> pa.BinaryArray:
        """Serialize each text's `codes` to binary, which Spark moves far faster than nested lists."""
        codes = self.codes()
        values = codes.values.to_numpy().astype("<i4", copy=False)
        return to_string_array(
            values, codes.offsets.to_numpy() * values.itemsize, pa.binary()
        )

    def nested(self) -> pa.ListArray:
        return to_list_array(
            pa.StructArray.from_arrays([self.a, self.b], ["a", "b"]), self.bounds
        )

    def counts(self) -> dict[str, np.ndarray]:
        """Return `n_a`, `n_b`, `n_groups` and `n_links` for each text."""
        n_a, n_b = (
            np.diff(side.offsets.to_numpy()).astype(np.int64)
            for side in (self.a, self.b)
        )
        by_group = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.ones_like(n_a),
            "n_links": n_a * n_b,
        }
        return {
            name: np.diff(lengths_to_offsets(values)[self.bounds])
            for name, values in by_group.items()
        }

    def links(self) -> pa.Table:
        """Return each `pair` of ids that share a group and its link count, ordered by text.

        The tokenizers can stay misaligned throughout a long repeated sequence. Duplicate ids in
        such a group are collapsed first, so its links are counted without being enumerated.
        """
        groups_a, ids_a, counts_a = _folded(self.a)
        groups_b, ids_b, counts_b = _folded(self.b)
        offsets_b = lengths_to_offsets(np.bincount(groups_b, minlength=len(self.b)))
        matches = to_list_array(np.arange(len(ids_b)), offsets_b).take(groups_a)
        indices_a = pc.list_parent_indices(matches).to_numpy()
        indices_b = matches.values.to_numpy()
        text_indices = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        return pa.table(
            {
                "text": text_indices[groups_a][indices_a],
                "pair": ids_a[indices_a] << ID_BITS | ids_b[indices_b],
                "n_links": counts_a[indices_a] * counts_b[indices_b],
            }
        )


def _token_end_offsets(
    ids: pa.ListArray, token_lengths: pa.Array, index_column: str
) -> pa.Table:
    """Return each token's index, its `text` index, and its exclusive `end` byte in that text."""
    text_indices = pc.list_parent_indices(ids)
    batch_ends = pc.cumulative_sum_checked(token_lengths.take(pc.list_flatten(ids)))
    text_offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
    start_bytes = pa.concat_arrays([pa.array([0], batch_ends.type), batch_ends]).take(
        text_offsets
    )
    ends = pc.subtract(batch_ends, start_bytes.take(text_indices))
    token_indices = np.arange(len(text_indices), dtype=np.int32)
    return pa.table(
        {
            "text": text_indices.cast(pa.int32()),
            "end": ends,
            index_column: token_indices,
        }
    )


def _folded(side: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's group index, id and count, deduplicating ids within large groups."""
    groups = pc.list_parent_indices(side).to_numpy()
    ids = side.values.to_numpy().astype(np.int64)
    is_large = pc.list_value_length(side).to_numpy() > _MAX_UNFOLDED_TOKENS
    large_group_positions = np.flatnonzero(is_large[groups])
    keys = groups[large_group_positions] << ID_BITS | ids[large_group_positions]
    _, first_indices, key_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    counts = np.ones_like(ids)
    counts[large_group_positions] = 0
    counts[large_group_positions[first_indices]] = key_counts
    keep_mask = counts > 0
    return groups[keep_mask], ids[keep_mask], counts[keep_mask]
