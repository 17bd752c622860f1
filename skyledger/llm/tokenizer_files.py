"""Batch text encoding with pretrained tokenizers.

Neither tokenizer type lets a token span the single space before a word. Texts are therefore split
into phrases at those spaces, each distinct phrase in a block is encoded once, and Arrow copies its
ids to every occurrence. The resulting ids are identical to those from encoding the whole text.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from skyledger.llm.batches import (
    to_list_array,
    to_string_array,
    chunks,
    lengths_to_offsets,
    text_bytes,
)

_SPACE = ord(" ")
_METASPACE = "▁"

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_WORD_START_BYTE = (np.arange(256) > _SPACE) & ~np.isin(
    np.arange(256), _WHITE_SPACE_LEAD_BYTES
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onward, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PHRASES_PER_CALL = 256
_PHRASE_BATCH_SIZE = 1 << 15


class Tokenizer(Protocol):
    """Tokenizer interface, where `pieces` maps each token id to its bytes."""

    pieces: pa.BinaryArray

    def encode(self, phrases: list[str]) -> pa.ListArray:
        """Return the token ids of each phrase (a space followed by at least one character)."""


class ByteLevelBpe:
    """Byte-level BPE from a `tokenizers` JSON file. Special tokens are encoded as plain text."""

    def __init__(self, path: str):
        self._model = model = tokenizers.Tokenizer.from_file(path)
        pre_tokenizer = model.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        if (
            model.normalizer is not None
            or not is_byte_level
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable, 0x100))
        vocab = map(
            model.id_to_token, range(model.get_vocab_size(with_added_tokens=False))
        )
        self.pieces = pa.array(
            [token.translate(byte_decoder).encode("latin-1") for token in vocab]
        )

    def encode(self, phrases: list[str]) -> pa.ListArray:
        # Set on each call because the flag is lost when the tokenizer is serialized to an executor.
        self._model.encode_special_tokens = True
        options = {"is_pretokenized": True, "add_special_tokens": False}
        batches = _batch_phrases(phrases)
        ids = _flatten(
            self._model.encode_batch_fast([batch], **options)[0].ids
            for batch in batches
        )
        token_starts = lengths_to_offsets(pc.binary_length(self.pieces).to_numpy()[ids])
        return to_list_array(
            ids, np.searchsorted(token_starts, text_bytes(pa.array(phrases))[1])
        )


class SentencePiece:
    """Tokenizer from a `sentencepiece` model file. The library adds the leading space itself."""

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        vocab = model.id_to_piece(list(range(len(model))))
        if any(_METASPACE in piece.lstrip(_METASPACE) for piece in vocab):
            raise ValueError(f"{path} has pieces that reach across words")

        def piece_to_bytes(token_id: int, piece: str) -> bytes:
            if model.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_METASPACE, " ").encode()

        self.pieces = pa.array(
            itertools.starmap(piece_to_bytes, enumerate(vocab)), pa.binary()
        )

    def encode(self, phrases: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for batch in _batch_phrases(phrases):
            encoded = self._model.encode(
                [phrase[1:] for phrase in batch], num_threads=1
            )
            ids.append(_flatten(encoded))
            lengths.extend(map(len, encoded))
        return to_list_array(np.concatenate(ids), lengths_to_offsets(lengths))


def encode_texts(texts: pa.Array, *models: Tokenizer) -> Iterator[list[pa.ListArray]]:
    """Yield each model's token ids for the space-prefixed texts, one batch at a time.

    A text gets no ids from any model if it is empty or if any encoding does not round-trip exactly.
    """
    phrases = _split_phrases(texts)
    distinct = phrases.flatten().dictionary_encode()
    unique_phrases = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
    empty_ids = pa.array([], pa.list_(pa.int32()))
    encoded = [
        model.encode(unique_phrases) if unique_phrases else empty_ids
        for model in models
    ]
    is_lossy = np.zeros(len(unique_phrases), bool)
    for model, ids in zip(models, encoded):
        decoded = pc.binary_join(
            to_list_array(model.pieces.take(ids.values), _offsets(ids)), b""
        )
        is_lossy |= np.asarray(
            pc.not_equal(decoded, distinct.dictionary.cast(pa.binary()))
        )

    phrase_indices = distinct.indices.to_numpy()
    offsets = _offsets(phrases)
    is_valid = np.diff(lengths_to_offsets(is_lossy[phrase_indices])[offsets]) == 0
    valid_indices = phrase_indices[np.repeat(is_valid, np.diff(offsets))]
    batch = pa.record_batch(
        {
            "phrases": to_list_array(
                valid_indices, lengths_to_offsets(np.diff(offsets) * is_valid)
            )
        }
    )
    for chunk in chunks(iter([batch]), "phrases", _PHRASE_BATCH_SIZE):
        text_offsets = lengths_to_offsets(
            pc.list_value_length(chunk["phrases"]).to_numpy()
        )
        ids_by_phrase = (ids.take(chunk["phrases"].flatten()) for ids in encoded)
        yield [
            to_list_array(tokens.values, _offsets(tokens)[text_offsets])
            for tokens in ids_by_phrase
        ]


def _split_phrases(texts: pa.Array) -> pa.ListArray:
    """Prefix non-empty texts with a space and split before each single space preceding a word."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    data = np.insert(data, offsets[:-1][lengths > 0], _SPACE)
    offsets = lengths_to_offsets(lengths + (lengths > 0))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & _IS_WORD_START_BYTE[data[2:]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _batch_phrases(phrases: list[str]) -> Iterator[list[str]]:
    starts = range(0, len(phrases), _PHRASES_PER_CALL)
    return (phrases[start : start + _PHRASES_PER_CALL] for start in starts)


def _flatten(lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(itertools.chain.from_iterable(lists), np.int32)


def _offsets(lists: pa.ListArray) -> np.ndarray:
    return lists.offsets.to_numpy()
