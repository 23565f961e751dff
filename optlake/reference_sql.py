"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``<query>.sql`` file sits beside the code that implements the query.
The tests run it against the same Parquet tables, registered as views under
their names, and compare the rows with the Spark job. Timestamps are UTC.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "sources", "plans", "streaming")


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query that has reference SQL."""
    out = {}
    root = resources.files("optlake")
    for folder in _FOLDERS:
        for item in root.joinpath(folder).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
