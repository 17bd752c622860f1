"""Reference implementations of the jobs in plain SQL for DuckDB.

Each package stores these queries in its `sql` folder, named after the job. They are written for
clarity rather than scale, and the tests compare the Spark results against them. Jobs that read
image headers have no reference query, because SQL cannot decompress a gzip file.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_plain_sql(job: Callable) -> bool:
    return _statement_file(job).is_file()


def load_plain_sql(job: Callable) -> str:
    """Load the job's query, prepending the shared CTEs from `sources/sql` that it references."""
    statement = _statement_file(job).read_text()
    shared_files = sorted((files("skyledger.sources") / "sql").iterdir(), key=str)
    definitions = {
        file.name.removesuffix(".sql"): file.read_text() for file in shared_files
    }
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in definitions.items()
        if re.search(rf"\b{name}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _statement_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
