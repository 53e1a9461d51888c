"""Reference SQL of the reports, in the DuckDB dialect.

Each file states what one report returns as plain set-based SQL over the
stored tables, with no regard for distribution.  The tests run it on DuckDB
and compare its rows with those of the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str, **params: str) -> str:
    """Text of ``<name>.sql`` with ``{param}`` placeholders filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for key, value in params.items():
        text = text.replace("{" + key + "}", value)
    return text
