"""Load archive tables without Spark and compare actual and expected results."""

import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from skyledger.schemas import SOURCE_TABLES


@cache
def load_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SOURCE_TABLES
    }


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", query):
                conn.from_arrow(pq.read_table(table_path)).create(table_path.stem)
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def assert_same_rows(actual_df, expected):
    """Assert that the rows match, ignoring order and allowing a small tolerance for doubles.

    Each dict in `expected` must contain at least the columns of `actual_df`.
    """
    columns = actual_df.columns
    expected_rows = sorted(
        (tuple(row[name] for name in columns) for row in expected), key=_row_sort_key
    )
    actual_rows = collect_sorted_rows(actual_df)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row)), columns
    assert len(actual_rows) == len(expected_rows)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _row_sort_key(row):
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]
