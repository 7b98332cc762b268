"""The named jobs. Each takes (spark, data_dir) plus optional parameters and returns a DataFrame.

``sql/`` holds, for the jobs whose result SQL can state, a DuckDB statement over the
same tables (registered as views under their names) that computes the expected rows;
the tests compare each job with its statement. A statement that builds on another job's rows names
that job in braces, such as ``FROM {payment_ledger}``.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The DuckDB statement giving the rows of job ``name``."""
    statement = resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"({reference_sql(other[1])})", statement)
