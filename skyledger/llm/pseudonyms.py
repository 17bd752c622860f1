"""Replace PII with format-preserving pseudonyms.

Each value that passes validation for its kind goes through a keyed permutation of the valid values
with the same format. A pseudonym therefore keeps the original's length and punctuation and is
itself valid. The mapping is deterministic across documents, collision-free, and reversible with the
key. It runs in a single pass of built-in Spark functions, without a shuffle or a lookup table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    decode,
    element_at,
    exists,
    flatten,
    floor,
    forall,
    instr,
    least,
    length,
    lit,
    lpad,
    month,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    unhex,
    when,
    year,
    zip_with,
)

from skyledger.functions.evaluation import let, evaluation_barrier
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    input_row,
    read_table,
)
from skyledger.llm.feistel import FeistelCipher, cycle_walk
from skyledger.llm.text import find_all, locate_all, replace_all, text_or_empty

# The years 1800 to 2199 are one full Gregorian cycle, whose day count factors into two radices.
_MIN_DATE = date(1800, 1, 1)
_DAY_RADICES = (189, 773)

# A match cannot start inside a word or decimal number, and a numeric match cannot end inside one.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|\.[0-9])"

# Digits, and the letters and accents of the Latin, Greek and Cyrillic scripts.
_ALPHANUMERIC_CHARS = "0-9A-Za-zÀ-ÖØ-öø-ԯ"

# Inclusive bounds of each range of characters that are interchangeable in an email address.
_ALPHABET_RANGES = [
    "09",
    "AZ",
    "az",
    "ÀÖ",
    "ØÞ",
    "àö",
    "øþ",
    "Āſ",
    "ΑΡ",
    "ΣΩ",
    "αρ",
    "σω",
    "АЯ",
    "ая",
]

_EMAIL_PATTERN = rf"[{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS}._%+-]{{0,63}}+@(?:[{_ALPHANUMERIC_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
_CARD_PATTERN = r"[2-9]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}"

# Four or more four-digit groups, stopping before one that starts a date or another card format.
_CARD_GROUPS_PATTERN = (
    r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?![-/]\d\d[-/]\d\d)(?![ -]\d{6}[ -]\d{4}))*"
)
_DATE_PATTERN = rf"\d{{4}}[-/]\d\d[-/]\d\d(?:(?=T\d)|{_RIGHT_BOUNDARY})|(?:\d\d\.\d\d\.|\d\d/\d\d/)\d{{4}}{_RIGHT_BOUNDARY}"
_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_US_PHONE_PATTERN = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_INTERNATIONAL_PHONE_PATTERN = r"\+[1-9](?:(?:[ -]| ?\(|\) ?)?\d){7,14}"
_COUNTRY_CODE_PATTERN = r"^\+(?:[17]|\d\d)"

Pseudonymizer = Callable[[Column, FeistelCipher], Column]


@dataclass(frozen=True)
class Kind:
    """A PII type. `swaps` takes a match of `pattern` and a cipher, and returns its replacements.

    Each replacement has an `offset` within the match and a `pseudonym`, null if validation fails.
    """

    name: str
    pattern: str
    swaps: Pseudonymizer

    @classmethod
    def of_whole_matches(
        cls, name: str, pattern: str, pseudonymizer: Pseudonymizer
    ) -> "Kind":
        return cls(
            name,
            pattern,
            lambda *args: array(_replacement_struct(lit(0), pseudonymizer(*args))),
        )


def _replacement_struct(offset: Column, pseudonym: Column) -> Column:
    return struct(offset.alias("offset"), pseudonym.alias("pseudonym"))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    def permute(digits: Column, _widths: Column) -> Column:
        return when(_is_valid_card(digits), _permute_card_digits(digits, cipher))

    return _replace_numbers(value, r"\d", permute)


def _pseudonymize_card_groups(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize any four consecutive groups that form a valid card, taking the first on overlap.

    A pseudonym must not form a valid card with preceding groups, or `restore` would match that one.
    """

    def build_replacements(groups: Column) -> Column:
        def join_groups(first: Column, n_groups: Column) -> Column:
            selected = F.transform(
                array_repeat(first, n_groups), lambda start, i: groups[start + i]
            )
            return array_join(selected, "")

        def extract_digits(first: Column, n_groups: Column) -> Column:
            return find_all(join_groups(first, n_groups), r"\d").cast("array<long>")

        def append_if_disjoint(cards: Column, first: Column) -> Column:
            prev_end = coalesce(try_element_at(cards, lit(-1))["first"] + 4, lit(0))
            card = struct(
                first.alias("first"), least(first - prev_end, lit(3)).alias("n_before")
            )
            return when(first >= prev_end, array_append(cards, card)).otherwise(cards)

        def build_replacement(card: Column) -> Column:
            first, n_before = card["first"], card["n_before"]

            def has_no_earlier_match(digits: Column) -> Column:
                joined = concat(extract_digits(first - n_before, n_before), digits)
                overlap_starts = F.slice(lit([1, 5, 9]), 1, n_before)
                return ~exists(
                    overlap_starts,
                    lambda start: let(F.slice(joined, start, 16), _is_valid_card),
                )

            def permute(digits: Column, _widths: Column) -> Column:
                return cycle_walk(
                    digits,
                    lambda current: _permute_card_digits(current, cipher),
                    has_no_earlier_match,
                )

            card_text = rtrim(join_groups(first, lit(4)), lit(" -"))
            return _replacement_struct(
                5 * first,
                let(card_text, lambda text: _replace_numbers(text, r"\d", permute)),
            )

        starts = sequence(lit(0), size(groups) - 4)
        valid_starts = F.filter(
            starts, lambda first: let(extract_digits(first, lit(4)), _is_valid_card)
        )
        empty_cards = array().cast("array<struct<first: int, n_before: int>>")
        return F.transform(
            aggregate(valid_starts, empty_cards, append_if_disjoint), build_replacement
        )

    return let(find_all(value, r"\d{4}\D?"), build_replacements)


def _is_valid_card(digits: Column) -> Column:
    check_digit = _luhn_check_digit(F.slice(digits, 1, size(digits) - 1))
    return (digits[0] >= 2) & (check_digit == element_at(digits, -1))


def _permute_card_digits(digits: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, keeping the leading network digit and recomputing the Luhn digit."""
    account = F.slice(digits, 2, size(digits) - 2)
    radices = array_repeat(lit(10), size(account))
    payload = concat(F.slice(digits, 1, 1), cipher.permute(account, radices, "card"))
    return let(
        payload, lambda permuted: array_append(permuted, _luhn_check_digit(permuted))
    )


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    terms = F.transform(reverse(payload), weight_digit)
    return pmod(-aggregate(terms, lit(0).cast("long"), lambda acc, x: acc + x), 10)


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def permute(octets: Column, widths: Column) -> Column:
        lows = F.transform(widths, lambda width: lit([0, 10, 100])[width - 1])
        highs = F.transform(widths, lambda width: lit([9, 99, 255])[width - 1])
        return _permute_within_bounds(octets, lows, highs, cipher, "ip")

    return _replace_numbers(value, r"\d+", permute)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. No part may be zero, and the area must be below 900 and not 666.

    Areas 666 and 899 are swapped before and after permuting to make the valid range contiguous.
    """

    def remap_area(parts: Column) -> Column:
        def remap_part(part: Column, i: Column) -> Column:
            return when((i == 0) & part.isin(666, 899), 666 + 899 - part).otherwise(
                part
            )

        return F.transform(parts, remap_part)

    lows = lit([1, 1, 1])
    highs = lit([898, 99, 9999])
    return _replace_numbers(
        value,
        r"\d+",
        lambda parts, _: remap_area(
            _permute_within_bounds(remap_area(parts), lows, highs, cipher, "ssn")
        ),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving its country code.

    The area code and exchange start with 2 to 9 if they did in the original.
    """

    def permute(groups: Column, widths: Column) -> Column:
        def get_bounds(group: Column, i: Column) -> Column:
            place_value = F.pow(10, widths[i] - 1).cast("long")
            low = when((i < 2) & (group >= 2 * place_value), 2 * place_value).otherwise(
                0
            )
            end = when((i < 2) & (group < 2 * place_value), 2 * place_value).otherwise(
                10 * place_value
            )
            return struct(low.alias("low"), (end - 1).alias("high"))

        ranges = F.transform(groups, get_bounds)
        return let(
            ranges,
            lambda bounds: _permute_within_bounds(
                groups, bounds["low"], bounds["high"], cipher, "phone"
            ),
        )

    def pseudonymize_normalized(normalized: Column) -> Column:
        national = regexp_replace(normalized, _COUNTRY_CODE_PATTERN, "")
        permuted = _replace_numbers(national, r"\d{4}$|\d{1,3}", permute)
        digits = find_all(
            concat(regexp_extract(normalized, _COUNTRY_CODE_PATTERN, 0), permuted),
            r"\d",
        )
        return replace_all(value, r"\d", digits)

    # Strip separators so a number maps to the same digits regardless of formatting.
    return let(regexp_replace(value, r"[^+\d]", ""), pseudonymize_normalized)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a valid calendar date, mapping it to the same date regardless of field order.

    Slash-separated dates are month-first unless that number can only be a day. Days after the 12th
    map to each other, so a pseudonym parses with the same field order as its original.
    """
    min_date = lit(_MIN_DATE)
    radix = _DAY_RADICES[1]
    field_order = (
        when(value.rlike(r"^\d{4}"), "ymd")
        .when(value.rlike(r"\.|^1[3-9]|^[23]"), "dmy")
        .otherwise("mdy")
    )

    def decode_date(halves: Column) -> Column:
        return date_add(min_date, (halves[0] * radix + halves[1]).cast("int"))

    def extract_fields(day: Column) -> Column:
        parts = array(year(day), month(day), F.day(day))
        letters = split(field_order, "")
        return F.transform(letters, lambda letter: parts[instr(lit("ymd"), letter) - 1])

    def permute_date(day: Column) -> Column:
        day_offset = datediff(day, min_date)
        halves = cycle_walk(
            array(floor(day_offset / radix), day_offset % radix),
            lambda current: cipher.permute(current, lit(list(_DAY_RADICES)), "date"),
            lambda candidate: (F.day(decode_date(candidate)) > 12) == (F.day(day) > 12),
        )
        return when(
            day_offset.between(0, math.prod(_DAY_RADICES) - 1),
            let(decode_date(halves), extract_fields),
        )

    def permute(parts: Column, _widths: Column) -> Column:
        ymd_parts = (parts[instr(field_order, letter) - 1] for letter in "ymd")
        return let(concat_ws("-", *ymd_parts).try_cast("date"), permute_date)

    return _replace_numbers(value, r"\d+", permute)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the TLD and each character's alphabet and case."""
    char_pattern = rf"[{''.join(map('-'.join, _ALPHABET_RANGES))}](?=.*\.)"
    range_starts, range_ends = (
        lit([ord(alphabet[end]) for alphabet in _ALPHABET_RANGES]) for end in (0, 1)
    )

    def decode_code_point(code: Column) -> Column:
        return decode(unhex(lpad(F.hex(code), 4, "0")), "UTF-16BE")

    def permute(code_points: Column) -> Column:
        lows = F.transform(
            code_points,
            lambda code: array_max(F.filter(range_starts, lambda n: n <= code)),
        )
        highs = F.transform(
            code_points,
            lambda code: array_min(F.filter(range_ends, lambda n: n >= code)),
        )
        return F.transform(
            _permute_within_bounds(code_points, lows, highs, cipher, "email"),
            decode_code_point,
        )

    code_points = F.transform(find_all(value, char_pattern), lambda char: F.ascii(char))
    return replace_all(value, char_pattern, let(code_points, permute))


def _replace_numbers(
    value: Column, pattern: str, transform: Callable[[Column, Column], Column]
) -> Column:
    """Replace the numbers matching `pattern` with `transform(numbers, widths)`, if not null."""

    def replace_fields(fields: Column) -> Column:
        def pad_and_replace(numbers: Column) -> Column:
            padded = zip_with(
                numbers, fields, lambda new, old: lpad(new, length(old), "0")
            )
            return replace_all(value, pattern, padded)

        widths = F.transform(fields, lambda field: length(field))
        return pad_and_replace(transform(fields.cast("array<long>"), widths))

    return let(find_all(value, pattern), replace_fields)


def _permute_within_bounds(
    numbers: Column, lows: Column, highs: Column, cipher: FeistelCipher, tweak: str
) -> Column:
    """Permute numbers within their bounds, or return null if any is out of range."""

    def permute(symbols: Column, radices: Column) -> Column:
        in_range = zip_with(
            symbols, radices, lambda symbol, radix: (symbol >= 0) & (symbol < radix)
        )
        permuted = zip_with(
            cipher.permute(symbols, radices, tweak), lows, lambda a, b: a + b
        )
        return when(forall(in_range, lambda is_valid: is_valid), permuted)

    offsets = zip_with(numbers, lows, lambda number, low: number - low)
    sizes = zip_with(highs, lows, lambda high, low: high - low + 1)
    return let(
        offsets, lambda symbols: let(sizes, lambda radices: permute(symbols, radices))
    )


KINDS = (
    Kind.of_whole_matches("email", _EMAIL_PATTERN, _pseudonymize_email),
    Kind.of_whole_matches(
        "card", rf"(?:{_CARD_PATTERN}){_RIGHT_BOUNDARY}", _pseudonymize_card
    ),
    Kind("card", _CARD_GROUPS_PATTERN + _RIGHT_BOUNDARY, _pseudonymize_card_groups),
    Kind.of_whole_matches(
        "ip",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}{_RIGHT_BOUNDARY}",
        _pseudonymize_ip_address,
    ),
    Kind.of_whole_matches(
        "ssn", rf"\d{{3}}-\d\d-\d{{4}}{_RIGHT_BOUNDARY}", _pseudonymize_ssn
    ),
    Kind.of_whole_matches(
        "phone",
        rf"(?:{_US_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}){_RIGHT_BOUNDARY}",
        _pseudonymize_phone,
    ),
    Kind.of_whole_matches("date", f"(?:{_DATE_PATTERN})", _pseudonymize_date),
)


def pseudonymize(
    docs: DataFrame, key: str, kinds: tuple[Kind, ...] = KINDS
) -> DataFrame:
    """Pseudonymize the PII in `text`, and add `n_pseudonyms` and the `pseudonyms` array.

    Each entry has the `kind`, `start`, `end` (zero-based code points, end exclusive) and
    `pseudonym`, never the original value. Matches that fail validation are left unchanged. Null and
    empty texts are returned as is, with no entries. Texts are scanned in full regardless of length.
    All rows are preserved, including duplicates, and empty input gives empty output. Other columns
    pass through unless their names collide with an output column.

    Values derived from `key` appear in the query plan, so protect event logs like the key itself.
    """
    return _apply_cipher(docs, FeistelCipher(key), kinds)


def restore(docs: DataFrame, key: str, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Reverse `pseudonymize` to recover the original texts, given the same key and kinds."""
    return _apply_cipher(docs, FeistelCipher(key, inverse=True), kinds).drop(
        "n_pseudonyms", "pseudonyms"
    )


def _apply_cipher(
    docs: DataFrame, cipher: FeistelCipher, kinds: tuple[Kind, ...]
) -> DataFrame:
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(kind.pattern for kind in kinds)})"

    def find_replacements(match: Column) -> Column:
        def try_kind(kind: Kind) -> Column:
            replacements = kind.swaps(match["value"], cipher)
            valid = F.filter(
                replacements, lambda replacement: replacement["pseudonym"].isNotNull()
            )
            fields = struct(lit(kind.name).alias("kind"), valid.alias("swaps"))
            return when(match["value"].rlike(f"^{kind.pattern}$"), fields)

        return coalesce(*map(try_kind, kinds))

    def apply_replacements(match: Column, change: Column) -> Column:
        def overlay_pseudonym(value: Column, replacement: Column) -> Column:
            return overlay(value, replacement["pseudonym"], replacement["offset"] + 1)

        return aggregate(change["swaps"], match["value"], overlay_pseudonym)

    def build_entries(match: Column, change: Column) -> Column:
        def build_entry(replacement: Column) -> Column:
            start = match["start"] + replacement["offset"]
            pseudonym = replacement["pseudonym"]
            span = start.alias("start"), (start + length(pseudonym)).alias("end")
            return struct(
                change["kind"].alias("kind"), *span, pseudonym.alias("pseudonym")
            )

        return F.transform(change["swaps"], build_entry)

    def build_result(matches: Column, changes: Column) -> Column:
        values = zip_with(matches, changes, apply_replacements)
        text = when(size(matches) > 0, replace_all(col("text"), pattern, values))
        return struct(
            text.otherwise(col("text")).alias("text"),
            flatten(zip_with(matches, changes, build_entries)).alias("pseudonyms"),
        )

    result = let(
        locate_all(text_or_empty(), pattern),
        lambda matches: let(
            F.transform(matches, find_replacements),
            lambda changes: build_result(matches, changes),
        ),
    )
    rows = (
        docs.select(
            input_row(docs, without=["text"]),
            evaluation_barrier(result).alias("outcome"),
        )
        .select(INPUT_ROW_COLUMN, "outcome.*")
        .withColumn("n_pseudonyms", size("pseudonyms").cast("long"))
    )
    return unpack_input_row(rows, "text", "n_pseudonyms", "pseudonyms")


def pii_pseudonyms(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Return every document with its PII pseudonymized using the secret `key`."""
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def trial_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what `pii_pseudonyms` would replace. The key is public, so this is not secure."""
    return pii_pseudonyms(spark, data_dir, "public trial key")
