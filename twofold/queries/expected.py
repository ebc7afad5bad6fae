"""Independent DuckDB reference SQL for the queries with exact expected results."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_FRAGMENT_PATTERN = re.compile(r"\$\{(\w+)\}")


def expected_sql() -> dict[str, str]:
    """Return the reference SQL by query name. Each query reads views named after the tables.

    ``${name}`` placeholders expand to the common table expressions in ``sql/shared/name.sql``.
    """

    def read_fragment(match: re.Match) -> str:
        return (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text().rstrip()

    files = sorted(_SQL_DIR.glob("*.sql"))
    return {
        file.stem: _FRAGMENT_PATTERN.sub(read_fragment, file.read_text())
        for file in files
    }
