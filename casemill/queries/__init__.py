"""Entry points for all jobs and analyses: ``query(spark, data_dir) -> DataFrame``.

The data directory is never modified. Jobs that write use copies of the required tables in
scratch space and return the results read back from there.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__) / "sql"
_INCLUDE = re.compile(r"\{\{([\w/]+)\}\}")


def load_equivalent_sql(name: str) -> str:
    """Load a query's independent DuckDB SQL equivalent, which reads views named after the tables.

    Includes such as ``{{shared/clean}}`` expand to the contents of that file under ``sql``.
    """
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: load_equivalent_sql(match[1]), sql)


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent. Estimates and models do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()
