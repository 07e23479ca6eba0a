"""End-to-end jobs over the commit tables, each a function of ``(spark, folder)``.

``sql/<name>.sql`` beside these modules states what job ``<name>`` returns as
plain SQL for DuckDB over the raw tables (registered under their table
names); the test suite compares each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
