"""Column expressions for parsing FITS header cards.

A header is a sequence of 80-byte cards: the keyword in bytes 1-8, "= " in bytes 9-10 and then the
value (Pence et al. 2010, A&A 524, A42). Cards are accessed by byte offset, so only the requested
values are decoded.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    find_in_set,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from skyledger.functions.evaluation import let

CARD_BYTES = 80
KEYWORD_BYTES = 8
BLOCK_BYTES = 36 * CARD_BYTES
GZIP_MAGIC = b"\x1f\x8b"

# Matches an opening quote and the text up to the closing quote; a doubled quote is an escape.
_QUOTED_VALUE_PATTERN = r"^'(?:[^']++|'')*+(?=')"


def encode_keyword(keyword: str) -> bytes:
    """Encode a keyword as the space-padded field at the start of a card."""
    return keyword.ljust(KEYWORD_BYTES).encode("latin-1")


def is_gzip(data: Column) -> Column:
    return substring(data, 1, len(GZIP_MAGIC)) == lit(GZIP_MAGIC)


def extract_header(data: Column) -> Column:
    """Return the cards before END, or only the first keyword field if there is no complete header.

    The search expands from one block to the whole file, so pixel data is rarely scanned.
    """

    def truncate_at_end(prefix: Column) -> Column:
        return let(
            _first_card_offset(_keyword_index(prefix), lit(encode_keyword("END"))),
            lambda end: when(end > 0, substring(prefix, 1, end - 1)),
        )

    prefixes = [
        substring(data, 1, BLOCK_BYTES),
        substring(data, 1, 16 * BLOCK_BYTES),
        data,
    ]
    header = coalesce(*(let(prefix, truncate_at_end) for prefix in prefixes))
    first_field = substring(data, 1, KEYWORD_BYTES)
    return coalesce(
        when(first_field == lit(encode_keyword("SIMPLE")), header), first_field
    )


def header_error(header: Column) -> Column:
    """Return the error code for an `extract_header` result, or null if it is readable."""
    return (
        when(header.isNull(), "broken_gzip")
        .when(length(header) == 0, "empty")
        .when(header == lit(encode_keyword("SIMPLE")), "no_end_card")
        .when(length(header) < CARD_BYTES, "not_fits")
    )


def header_values(header: Column, keywords: Sequence[str]) -> Column:
    """Return a struct with the value of each keyword's first card; missing keywords are null."""
    fields = array(*(lit(encode_keyword(keyword)) for keyword in keywords))

    def extract_values(cards: Column) -> Column:
        offsets = let(
            _keyword_index(cards),
            lambda index: transform(
                fields, lambda field: _first_card_offset(index, field)
            ),
        )
        return transform(
            offsets, lambda offset: when(offset > 0, _parse_card_value(cards, offset))
        )

    return let(
        let(header, extract_values),
        lambda values: struct(
            *(values[i].alias(name) for i, name in enumerate(keywords))
        ),
    )


def header_cards(header: Column) -> Column:
    """Parse all cards, in order, into structs of `pos`, `keyword`, `value` and `is_first`.

    `is_first` marks the first occurrence of each keyword.
    """

    def parse_cards(cards: Column, index: Column) -> Column:
        def parse_card(offset: Column, pos: Column) -> Column:
            field = substring(cards, offset, KEYWORD_BYTES)
            return struct(
                pos.alias("pos"),
                rtrim(decode(field, "ISO-8859-1")).alias("keyword"),
                _parse_card_value(cards, offset).alias("value"),
                (_first_card_offset(index, field) == offset).alias("is_first"),
            )

        return transform(_card_offsets(cards), parse_card)

    return let(
        header, lambda cards: let(_keyword_index(cards), partial(parse_cards, cards))
    )


def _card_offsets(data: Column) -> Column:
    """Return the 1-based byte offset of every complete card."""
    offsets = sequence(lit(1), length(data) - (CARD_BYTES - 1), lit(CARD_BYTES))
    return when(length(data) >= CARD_BYTES, offsets)


def _keyword_index(data: Column) -> Column:
    """Return all keyword fields as comma-separated hex, much faster to search than an array."""
    fields = transform(
        _card_offsets(data),
        lambda offset: F.hex(substring(data, offset, KEYWORD_BYTES)),
    )
    return array_join(fields, ",")


def _first_card_offset(index: Column, field: Column) -> Column:
    """Return the byte offset of the first card with this keyword field; negative if not found."""
    return find_in_set(F.hex(field), index) * CARD_BYTES - (CARD_BYTES - 1)


def _card_remainder(cards: Column, offset: Column, skip: int) -> Column:
    return ltrim(
        decode(substring(cards, offset + skip, CARD_BYTES - skip), "ISO-8859-1")
    )


def _parse_card_value(cards: Column, offset: Column) -> Column:
    def resolve_continuation(text: Column) -> Column:
        return when(
            text.endswith("&"), _join_continue_cards(cards, offset, text)
        ).otherwise(text)

    def parse(raw: Column) -> Column:
        return when(raw.startswith("'"), let(_unquote(raw), resolve_continuation)).when(
            (raw != "") & ~raw.startswith("/"), rtrim(substring_index(raw, "/", 1))
        )

    has_value = substring(cards, offset + KEYWORD_BYTES, 2) == lit(b"= ")
    return when(
        has_value, let(_card_remainder(cards, offset, KEYWORD_BYTES + 2), parse)
    )


def _unquote(raw: Column) -> Column:
    """Return the contents of the leading quoted string, or null if it is absent or unterminated."""

    def unescape(match: Column) -> Column:
        content = substring(match, 2, CARD_BYTES)
        return when(match != "", rtrim(replace(content, lit("''"), lit("'"))))

    return let(regexp_extract(raw, _QUOTED_VALUE_PATTERN, 0), unescape)


def _join_continue_cards(cards: Column, offset: Column, text: Column) -> Column:
    """Concatenate a string ending in "&" with the CONTINUE cards that immediately follow it."""

    def make_state(value: Column, is_open: Column) -> Column:
        return struct(value.alias("text"), is_open.alias("is_open"))

    def append_card(acc: Column, card_offset: Column) -> Column:
        prefix = acc["text"]
        is_continue = substring(cards, card_offset, KEYWORD_BYTES) == lit(
            encode_keyword("CONTINUE")
        )
        fragment = _unquote(_card_remainder(cards, card_offset, KEYWORD_BYTES))
        extended = concat(left(prefix, length(prefix) - 1), fragment)
        return let(
            when(acc["is_open"] & is_continue & prefix.endswith("&"), extended),
            lambda joined: make_state(coalesce(joined, prefix), joined.isNotNull()),
        )

    next_offsets = sequence(offset + CARD_BYTES, length(cards) + 1, lit(CARD_BYTES))
    return aggregate(next_offsets, make_state(text, lit(True)), append_card)["text"]
