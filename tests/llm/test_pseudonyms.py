"""All numbers and addresses in this module are synthetic test data."""

import itertools
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from skyledger.llm import pseudonyms
from skyledger.llm.feistel import FeistelCipher
from tests.llm.plain_pseudonyms import ReferencePseudonymizer
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support.comparing import collect_sorted_rows

SECRET_KEY = "a key made up for the tests"

VALID_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ip": ["192.168.0.17", "8.8.4.4"],
    "ssn": ["899-12-3456", "001-01-0001"],
    "phone": ["+1 (274) 555-9629", "274-555-9629", "+44 20 7946 0958", "+4930123456"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1800/01/01", "2199-12-31"],
    "email": ["Ann.Lee42@mail.example.com", "ann.lee42@mail.example.com"],
}
INVALID_VALUES = [
    "4111111111111112",
    "300.1.1.1",
    "1.2.3.4.5",
    "666-12-3456",
    "123-00-4567",
    "2023-02-29",
    "1799-12-31",
    "3.4111111111111111",
    "ab4111111111111111",
    "version 2.0.",
]


@pytest.fixture(scope="module")
def swapped(spark):
    """Map each value to its pseudonym entries and output text, verifying that the key restores it."""
    values = [*itertools.chain(*VALID_VALUES.values()), *INVALID_VALUES]
    docs = documents(spark, [(n, f"😀 {value}.") for n, value in enumerate(values)])
    result = pseudonyms.pseudonymize(docs, SECRET_KEY).checkpoint()
    assert collect_sorted_rows(
        pseudonyms.restore(result, SECRET_KEY), *docs.columns
    ) == collect_sorted_rows(docs)
    return {
        values[row.doc_id]: (row.pseudonyms, row.text[2:-1]) for row in result.collect()
    }


def passes_luhn(digits):
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", value)))


@pytest.mark.parametrize("kind", VALID_VALUES)
def test_replaces_valid_values_and_preserves_format(swapped, kind):
    for value in VALID_VALUES[kind]:
        entries, pseudonym = swapped[value]
        assert [tuple(entry) for entry in entries] == [
            (kind, 2, 2 + len(value), pseudonym)
        ]
        assert pseudonym != value and shape(pseudonym) == shape(value)


def test_invalid_values_are_unchanged(swapped):
    assert [swapped[value] for value in INVALID_VALUES] == [
        ([], value) for value in INVALID_VALUES
    ]


def test_pseudonyms_are_consistent_and_valid_across_formats(swapped):
    cards, phones, dates, emails = (
        [swapped[value][1] for value in VALID_VALUES[kind]]
        for kind in ("card", "phone", "date", "email")
    )
    assert cards[0] == cards[1].replace(" ", "")
    assert passes_luhn(cards[0])
    assert re.sub(r"\D", "", phones[0]) == "1" + re.sub(r"\D", "", phones[1])
    assert re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", phones[1])
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    assert (
        len(
            {
                datetime.strptime(*date_and_format)
                for date_and_format in zip(dates, date_formats)
            }
        )
        == 1
    )
    assert emails[0].lower() == emails[1]


def test_unusual_formats_do_not_leak_pii(spark):
    values = ["2024 4111 1111 1111 1111", "+44 20 7946 0958", "+442079460958"]
    values += ["25/12/1990", "25.12.1990", "jörg.müller@example.com"]
    docs = documents(spark, enumerate(values))
    result = pseudonyms.pseudonymize(docs, SECRET_KEY).checkpoint()
    card, spaced_phone, compact_phone, slash_date, dot_date, email = dict(
        collect_sorted_rows(result, "doc_id", "text")
    ).values()
    assert card.startswith("2024 4") and "1111 1111" not in card
    assert spaced_phone.replace(" ", "") == compact_phone != values[2]
    assert slash_date.replace("/", ".") == dot_date != values[4]
    assert "rg.m" not in email and "ller" not in email and len(email) == len(values[5])
    assert collect_sorted_rows(
        pseudonyms.restore(result, SECRET_KEY), *docs.columns
    ) == collect_sorted_rows(docs)


def test_generated_texts_match_python_reference_and_round_trip(spark):
    rng = random.Random(0)
    templates = ["4###############", "3###-######-#####", "1##.##.#.2##", "###-##-####"]
    templates += ["(###) ###-####", "+7##########"]
    templates += [
        "+4# ## #### ####",
        "+1 ###-###-####",
        "19##-0#-2#",
        "2#.1#.20##",
        "1#/0#/19##",
    ]
    templates += [
        "Zoë.x#@ex-#.example.org",
        "иван#@пример.example.ru",
        "#### #### #### ####",
        "word",
    ]

    def fill_template(template):
        return re.sub("#", lambda _: rng.choice("0123456789"), template)

    texts = [
        ", ".join(map(fill_template, rng.choices(templates, k=8))) for _ in range(150)
    ]
    texts += [fill_template(" ".join(["####"] * n)) for n in [*range(5, 40), 5000]]
    docs = documents(spark, enumerate(texts))
    result = pseudonyms.pseudonymize(docs, SECRET_KEY).checkpoint()
    expected = list(enumerate(map(ReferencePseudonymizer(SECRET_KEY).rewrite, texts)))
    assert collect_sorted_rows(result, "doc_id", "text") == expected
    for row in result.collect():
        assert all(
            row.text[entry.start : entry.end] == entry.pseudonym
            for entry in row.pseudonyms
        )
    assert collect_sorted_rows(
        pseudonyms.restore(result, SECRET_KEY), *docs.columns
    ) == collect_sorted_rows(docs)


def test_feistel_cipher_is_a_key_dependent_permutation(spark):
    symbols = array(col("id") % 7, floor(col("id") / 7) % 10, floor(col("id") / 70))
    radices = lit([7, 10, 3])
    encrypted_a, encrypted_b = (
        FeistelCipher(key).permute(symbols, radices, "test")
        for key in (SECRET_KEY, "another key")
    )
    decrypted = FeistelCipher(SECRET_KEY, inverse=True).permute(
        encrypted_a, radices, "test"
    )
    rows = (
        spark.range(210).select(symbols, encrypted_a, encrypted_b, decrypted).collect()
    )
    plaintexts, ciphertexts_a, ciphertexts_b, restored = zip(*rows)
    assert (
        sorted(ciphertexts_a) == sorted(ciphertexts_b) == sorted(plaintexts)
        and restored == plaintexts
    )
    assert sum(a == b for a, b in zip(ciphertexts_a, ciphertexts_b)) < 10


def test_edge_cases_are_unchanged_and_long_list_is_fully_pseudonymized(spark):
    rows = [*make_edge_case_rows(), (9, "10.0.0.1, " * 5000, "a")]
    result = pseudonyms.pseudonymize(
        documents(spark, rows, clashing=True), SECRET_KEY
    ).collect()
    assert_extra_columns_preserved(result)
    unchanged_rows = [
        (row.doc_id, row.text, row.source) for row in result if row.n_pseudonyms == 0
    ]
    assert sorted(unchanged_rows, key=str) == sorted(make_edge_case_rows(), key=str)
    (ip_list_row,) = (row for row in result if row.doc_id == 9)
    assert ip_list_row.text == f"{ip_list_row.pseudonyms[0].pseudonym}, " * 5000
    assert [entry.start for entry in ip_list_row.pseudonyms] == list(
        range(0, 50_000, 10)
    )
    assert pseudonyms.pseudonymize(documents(spark, []), SECRET_KEY).collect() == []


def test_job_replaces_all_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    output_by_id = dict(
        collect_sorted_rows(
            pseudonyms.pii_pseudonyms(spark, sample_dir, SECRET_KEY), "doc_id", "text"
        )
    )
    for doc in read_table_rows(sample_dir, "documents"):
        for value in pii_pattern.findall(doc["text"]):
            is_invalid_card = value.isdigit() and not passes_luhn(value)
            assert (value in output_by_id[doc["doc_id"]]) == is_invalid_card
        assert pii_pattern.sub("", output_by_id[doc["doc_id"]]) == pii_pattern.sub(
            "", doc["text"]
        )
