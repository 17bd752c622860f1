"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, and names that need quoting.
COLLIDING_COLUMNS = [
    "input_row",
    "row_id",
    "row_key",
    "text_key",
    "_salt",
    "size",
    "bucket",
    "a.b`c",
]


def generate_text(seed, n_words=80):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvw", k=5)) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return (id, text, source) rows with nulls, duplicate rows, duplicate ids and a very long text."""
    return [
        (1, generate_text(1), "a"),
        (1, generate_text(1), "a"),
        (2, generate_text(2), "a"),
        (2, generate_text(3), "b"),
        (None, generate_text(4), None),
        (3, None, "b"),
        (4, "", "b"),
        (5, " \t\r\n", None),
        (6, "naïve 😀 字 no-break space", "é"),
        (7, generate_text(5, 60_000), "b"),
    ]


def documents(spark, rows, clashing=False):
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    rows = [dict(zip(column_types, (*row, "web"))) for row in rows]
    columns = {
        name: pa.array([row[name] for row in rows], dtype)
        for name, dtype in column_types.items()
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in COLLIDING_COLUMNS * clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def assert_extra_columns_preserved(rows):
    assert rows
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
