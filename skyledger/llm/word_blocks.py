"""Task-local pre-tokenization for the BPE encoder: split a batch of texts into distinct words."""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex

from skyledger.llm.batches import lengths_to_offsets
from skyledger.sources.file_access import file_system_of

_SPACE = ord(" ")
_MAX_UNSPLIT_BYTES = 64
_KNOWN_WORDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})

# Letters and digits added after Unicode 16.0, the version tiktoken uses for pre-tokenization.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

# For each UTF-8 length, a character that is not a letter, digit or space in any Unicode version.
_PLACEHOLDER_BY_UTF8_LENGTH = {2: "\u00a6", 3: "\ue000", 4: "\U000f0000"}


def split_words(
    texts: pa.StringArray, pattern: str, mergeable: np.ndarray
) -> tuple[pa.StringArray, pa.ListArray]:
    """Return the distinct pattern matches, and each text as a list of indices into them.

    A match never extends from a printable character into a following space. Texts are split at
    those boundaries first, so the pattern only runs on the resulting distinct phrases. Long matches
    are split further wherever two adjacent bytes are not `mergeable`.
    """
    data, text_offsets, is_boundary = _concat_strings(texts)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    phrases = _build_string_array(data, offsets).dictionary_encode()
    matches = _find_matches(phrases.dictionary, pattern, mergeable)
    words = matches.values.dictionary_encode()
    word_indices = _build_list_array(matches.offsets, words.indices).take(
        phrases.indices
    )
    text_starts = word_indices.offsets.take(np.searchsorted(offsets, text_offsets))
    return words.dictionary, _build_list_array(text_starts, word_indices.values)


def count_words(
    texts: pa.StringArray, pattern: str, mergeable: np.ndarray
) -> pa.RecordBatch:
    words, word_indices = split_words(texts, pattern, mergeable)
    return pa.record_batch(
        [words, np.bincount(word_indices.values.to_numpy())], ["word", "n"]
    )


def read_known_words(files: Sequence[str]) -> pa.Table:
    tables = [_KNOWN_WORDS_SCHEMA.empty_table()]
    for filesystem, path in map(file_system_of, files):
        with filesystem.open_input_file(path) as file:
            tables.append(
                pq.ParquetFile(file).read(use_threads=False).cast(_KNOWN_WORDS_SCHEMA)
            )
    return pa.concat_tables(tables)


def encode_known_words(
    texts: pa.StringArray, pattern: str, mergeable: np.ndarray, known_words: pa.Table
) -> tuple[pa.StringArray, pa.ListArray, pa.ListArray]:
    """Replace each `word` found in `known_words` with its token `ids`.

    Returns the distinct unknown words; each text's runs of known token ids; and, for each gap
    between consecutive runs, the index of the unknown word that fills it.
    """
    words, word_indices = split_words(texts, pattern, mergeable)
    # This argument order builds the hash table from the batch's words, not from all known words.
    index_in_batch = pc.index_in(known_words["word"], words)
    matched_ids = known_words["ids"].filter(index_in_batch.is_valid()).combine_chunks()
    word_to_row = np.full(len(words), -1)
    word_to_row[index_in_batch.drop_null().to_numpy()] = np.arange(len(matched_ids))
    is_unknown = word_to_row < 0
    ids_by_word = matched_ids.take(pa.array(word_to_row, mask=is_unknown))
    sequence = word_indices.values.to_numpy()
    text_starts = word_indices.offsets.to_numpy()
    gaps = np.flatnonzero(is_unknown[sequence])
    gap_offsets = np.searchsorted(gaps, text_starts)
    ids = ids_by_word.take(sequence)
    runs = _build_list_array(
        ids.offsets.take(np.sort(np.concatenate([text_starts, gaps]))), ids.values
    )
    unknown_indices = np.cumsum(is_unknown, dtype=np.int32) - 1
    return (
        words.filter(is_unknown),
        _build_list_array(gap_offsets + np.arange(len(text_starts)), runs),
        _build_list_array(gap_offsets, pa.array(unknown_indices[sequence[gaps]])),
    )


def runs_to_bytes(runs: pa.ListArray) -> pa.ListArray:
    """Serialize each text's runs, encoding every token id as four little-endian bytes."""
    ids = runs.values
    data = pa.py_buffer(ids.values.to_numpy().astype("<i4", copy=False))
    return _build_list_array(
        runs.offsets,
        _build_string_array(data, 4 * ids.offsets.to_numpy()).view(pa.binary()),
    )


def to_single_row(items: pa.Array) -> pa.ListArray:
    return _build_list_array([0, len(items)], items)


def _find_matches(
    phrases: pa.StringArray, pattern: str, mergeable: np.ndarray
) -> pa.ListArray:
    """Split each phrase into pattern matches.

    Regex call overhead dominates, so phrases are concatenated wherever no match can span them.
    """
    data, offsets, is_boundary = _concat_strings(phrases)
    chunks = _mask_newer_letters(
        _build_string_array(data, offsets[~is_boundary[offsets]])
    ).to_pylist()
    matches = itertools.chain.from_iterable(map(regex.compile(pattern).findall, chunks))
    word_offsets = _split_long_words(
        data, _string_offsets(pa.array(matches, pa.string())), mergeable
    )
    return _build_list_array(
        np.searchsorted(word_offsets, offsets), _build_string_array(data, word_offsets)
    )


def _mask_newer_letters(texts: pa.StringArray) -> pa.StringArray:
    """Replace newer Unicode characters with same-length placeholders, preserving byte offsets."""
    for length, spans in itertools.groupby(_NEWER_UNICODE_RANGES, _utf8_length):
        escaped_ranges = regex.sub(
            r"\w+", lambda digits: rf"\x{{{digits[0]}}}", " ".join(spans)
        )
        char_class = f"[{escaped_ranges.replace(' ', '')}]"
        texts = pc.replace_substring_regex(
            texts, char_class, _PLACEHOLDER_BY_UTF8_LENGTH[length]
        )
    return texts


def _utf8_length(span: str) -> int:
    return len(chr(int(span.partition("-")[0], 16)).encode())


def _split_long_words(
    data: pa.Buffer, offsets: np.ndarray, mergeable: np.ndarray
) -> np.ndarray:
    """Split long words where no BPE merge can cross, since merging is quadratic in word length."""
    sizes = np.diff(offsets)
    values = np.frombuffer(data, np.uint8)
    candidates = np.flatnonzero(np.repeat(sizes > _MAX_UNSPLIT_BYTES, sizes))
    is_char_start = values[candidates] >> 6 != 0b10
    split_offsets = candidates[
        is_char_start & ~mergeable[values[candidates - 1], values[candidates]]
    ]
    return np.union1d(offsets, split_offsets) if len(split_offsets) else offsets


def _concat_strings(
    strings: pa.StringArray,
) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """Return the joined bytes, string offsets, and a mask of spaces after printable characters."""
    data = pc.binary_join(to_single_row(strings), "")[0].as_buffer()
    signed_bytes = np.frombuffer(data, np.int8)
    is_boundary = np.zeros(len(signed_bytes) + 1, bool)
    is_boundary[1:-1] = (signed_bytes[1:] == _SPACE) & (signed_bytes[:-1] > _SPACE)
    return data, _string_offsets(strings), is_boundary


def _string_offsets(strings: pa.StringArray) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(strings).to_numpy())


def _build_string_array(data: pa.Buffer, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), data
    )


def _build_list_array(offsets: Sequence[int], items: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), items)
