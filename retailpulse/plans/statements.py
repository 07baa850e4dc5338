"""DuckDB statements of what queries return, kept beside the queries as ``sql/NAME.sql``.

They are independent restatements used to test the Spark plans.  A statement may include
another as ``{name}``, which is replaced by that statement in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)) + ")", text)


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
