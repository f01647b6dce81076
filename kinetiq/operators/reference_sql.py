"""Reference SQL of the queries whose result plain SQL can state, for cross-checking.

Each `sql/<query>.sql` is written independently of the DataFrame operators, in
portable SQL over the warehouse tables and raw feeds registered as views
under their own names. A file may embed another query's SQL as a subquery
with `{{name}}`; files whose name starts with `_` are such shared parts only.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The SQL of `name` with every embedded query expanded."""
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    body = "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip().rstrip(";")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body)
