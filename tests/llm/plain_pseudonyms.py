"""Pure-Python reference for detecting, validating and pseudonymizing PII in comma-separated values."""

import hashlib
import re
from datetime import date, datetime, timedelta

import xxhash

MIN_DATE = date(1800, 1, 1)
ALPHABET_RANGES = ["09", "AZ", "az", "àö", "ая"]


def is_card(digits):
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        digits[0] >= "2" and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


def replace_digits(value, digits):
    digit_iter = iter(digits)
    return re.sub(r"\d", lambda _: next(digit_iter), value)


class ReferencePseudonymizer:
    def __init__(self, key):
        self.key = key

    def rewrite(self, text):
        handlers = {
            r".*@.*": self.email,
            r"\d{4}( \d{4}){3,}": self.groups,
            r"\d{16}|\d{4}-\d{6}-\d{5}": self.lone_card,
            r"(\d+\.){3}\d+": self.ip,
            r"\d{3}-\d\d-\d{4}": self.ssn,
            r"[+(].*": self.phone,
            r"[\d./-]{10}": self.date,
        }
        return ", ".join(
            next(
                (
                    handler
                    for pattern, handler in handlers.items()
                    if re.fullmatch(pattern, value)
                ),
                str,
            )(value)
            for value in text.split(", ")
        )

    def permute(self, numbers, ranges, tweak):
        """Permute the numbers within their ranges, or return them unchanged if any is out of range."""
        if any(number not in allowed for number, allowed in zip(numbers, ranges)):
            return numbers
        secret = hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest()
        state = [allowed.index(number) for number, allowed in zip(numbers, ranges)]
        for round_index in range(10):
            message = [
                secret,
                round_index,
                *map(len, ranges),
                *state[1 - round_index % 2 :: 2],
            ]
            digest = hashlib.sha256(",".join(map(str, message)).encode()).hexdigest()
            seed = xxhash.xxh64_intdigest(digest.encode(), 42)
            for i in range(round_index % 2, len(state), 2):
                shift = xxhash.xxh64_digest(i.to_bytes(4, "little"), seed)
                state[i] = (state[i] + int.from_bytes(shift, signed=True)) % len(
                    ranges[i]
                )
        return [allowed[symbol] for symbol, allowed in zip(state, ranges)]

    def fields(self, fields, ranges, tweak):
        numbers = self.permute(list(map(int, fields)), ranges, tweak)
        return [str(number).zfill(len(field)) for number, field in zip(numbers, fields)]

    def card(self, digits):
        account = self.fields(digits[1:-1], [range(10)] * (len(digits) - 2), "card")
        return next(
            filter(
                is_card,
                (
                    f"{digits[0]}{''.join(account)}{check_digit}"
                    for check_digit in range(10)
                ),
            )
        )

    def lone_card(self, value):
        digits = value.replace("-", "")
        return replace_digits(value, self.card(digits)) if is_card(digits) else value

    def groups(self, value):
        def find_card_start(digits):
            starts = range(0, len(digits) - 15, 4)
            return next(
                (start for start in starts if is_card(digits[start : start + 16])), None
            )

        processed, remaining = "", value.replace(" ", "")
        while (start := find_card_start(remaining)) is not None:
            pseudonym = self.card(remaining[start : start + 16])
            while find_card_start(remaining[:start] + pseudonym) != start:
                pseudonym = self.card(pseudonym)
            processed = processed + remaining[:start] + pseudonym
            remaining = remaining[start + 16 :]
        return replace_digits(value, processed + remaining)

    def ip(self, value):
        octets = value.split(".")
        ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
        return ".".join(
            self.fields(octets, [ranges_by_width[len(octet)] for octet in octets], "ip")
        )

    def ssn(self, value):
        areas = [899 if area == 666 else area for area in range(1, 899)]
        ranges = [areas, range(1, 100), range(1, 10_000)]
        return "-".join(self.fields(value.split("-"), ranges, "ssn"))

    def phone(self, value):
        country_code, national_number = re.match(
            r"(\+[17]|\+\d\d|)(.*)", re.sub(r"[^+\d]", "", value)
        ).groups()
        groups = re.findall(r"\d{4}$|\d{1,3}", national_number)
        ranges = [range(10 ** len(group)) for group in groups]
        ranges[:2] = [
            range(200, 1000) if group >= "2" else range(200) for group in groups[:2]
        ]
        return replace_digits(
            value, country_code[1:] + "".join(self.fields(groups, ranges, "phone"))
        )

    def date(self, value):
        for date_format in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"):
            try:
                original = pseudonym = datetime.strptime(value, date_format).date()
            except ValueError:
                continue
            while True:
                halves = divmod((pseudonym - MIN_DATE).days, 773)
                high, low = self.permute(halves, [range(189), range(773)], "date")
                pseudonym = MIN_DATE + timedelta(773 * high + low)
                if (pseudonym.day > 12) == (original.day > 12):
                    return pseudonym.strftime(date_format)
        return value

    def email(self, value):
        ranges_by_index = {
            index: range(ord(first), ord(last) + 1)
            for index, char in enumerate(value[: value.rindex(".")])
            for first, last in ALPHABET_RANGES
            if first <= char <= last
        }
        code_points = self.permute(
            [ord(value[index]) for index in ranges_by_index],
            [*ranges_by_index.values()],
            "email",
        )
        replacements = dict(zip(ranges_by_index, map(chr, code_points)))
        return "".join(
            replacements.get(index, char) for index, char in enumerate(value)
        )
