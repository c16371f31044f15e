"""DuckDB statements that state independently what some jobs return.

Each file is one query over views named after the input tables; the tests
run them with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
