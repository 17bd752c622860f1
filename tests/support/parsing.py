"""Scalar reference parsers for the file and text formats, sharing no code with the library."""

import gzip
import math
import re
import zlib
from datetime import datetime, timedelta


def parse_cards(data):
    """Return the FITS header cards, or None if the file is not readable."""
    if data[:2] == b"\x1f\x8b":
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None
    cards = [
        data[offset : offset + 80].decode("latin-1")
        for offset in range(0, len(data) - 79, 80)
    ]
    keywords = [keyword(text) for text in cards]
    if keywords[:1] != ["SIMPLE"] or "END" not in keywords:
        return None
    return cards[: keywords.index("END")]


def keyword(card):
    return card[:8].rstrip(" ")


def parse_quoted_string(text):
    text = text.lstrip(" ")
    if not text.startswith("'"):
        return None
    parsed, pos = "", 1
    while pos < len(text):
        if text[pos] == "'" and text[pos + 1 : pos + 2] != "'":
            return parsed.rstrip(" ")
        parsed += text[pos]
        pos += 2 if text[pos] == "'" else 1
    return None


def value(header, pos):
    card = header[pos]
    if card[8:10] != "= ":
        return None
    if not card[10:].lstrip(" ").startswith("'"):
        return card[10:].split("/")[0].strip(" ") or None
    text = parse_quoted_string(card[10:])
    for next_card in header[pos + 1 :]:
        continuation = (
            parse_quoted_string(next_card[8:])
            if keyword(next_card) == "CONTINUE"
            else None
        )
        if text is None or continuation is None or not text.endswith("&"):
            break
        text = text[:-1] + continuation
    return text


def values(data):
    """Map each header keyword to its first value, or return None if the file is not readable."""
    header = parse_cards(data)
    if header is None:
        return None
    return {
        keyword(header[pos]): value(header, pos) for pos in reversed(range(len(header)))
    }


def number(text):
    text = (text or "").strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([EeDd][+-]?[0-9]+)?", text):
        return None
    parsed = float(text.upper().replace("D", "E"))
    return parsed if math.isfinite(parsed) else None


def parse_integer(text):
    parsed = number(text)
    is_int32 = parsed is not None and parsed.is_integer() and -(2**31) <= parsed < 2**31
    return int(parsed) if is_int32 else None


def parse_timestamp(text):
    pattern = r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d+))?)?"
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match:
        return None
    *fields, fraction = match.groups("0")
    try:
        return datetime(*map(int, fields), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None


def get_observing_night(timestamp):
    return timestamp and (timestamp - timedelta(hours=12)).date()


def parse_pointing(row):
    """Return right ascension and declination in degrees, or None if either is missing or invalid."""
    pattern = r"(\d\d)[ :]([0-5]\d)[ :]([0-5]\d(?:\.\d+)?)"
    ra = re.fullmatch(pattern, row["ra_text"] or "", re.ASCII)
    dec = re.fullmatch("[+-]?" + pattern, row["dec_text"] or "", re.ASCII)
    if not (ra and dec):
        return None
    hours, degrees = (
        int(m[1]) + int(m[2]) / 60 + float(m[3]) / 3600 for m in (ra, dec)
    )
    if hours >= 24 or degrees > 90:
        return None
    return hours * 15, -degrees if row["dec_text"].startswith("-") else degrees


def to_unit_vector(ra, dec):
    lon, lat = math.radians(ra), math.radians(dec)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def angular_distance(position_a, position_b):
    """Return the angular distance in degrees between two (RA, Dec) positions."""
    a = to_unit_vector(*position_a)
    b = to_unit_vector(*position_b)
    return math.degrees(
        2 * math.atan2(math.dist(a, b), math.dist(a, [-coord for coord in b]))
    )
