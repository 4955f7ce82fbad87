"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file reads the stored tables as views named after
them.  Files may use the shared CTEs of ``sql/_<group>_views.sql``; the
loader prefixes those CTEs so each statement runs on its own.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _shared_ctes() -> dict[str, str]:
    return {
        p.stem: _strip_comments(p.read_text()).strip()
        for p in sorted(_SQL_DIR.glob("_*_views.sql"))
    }


def statement(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_ctes(text: str) -> str:
    """Prefix a statement with the shared CTEs it refers to."""
    body = _strip_comments(text).strip()
    prefixes = [cte for cte in _shared_ctes().values()
                if any(re.search(rf"\b{m.group(1)}\b", body)
                       for m in re.finditer(r"(?m)^(\w+) AS \(", cte))]
    if not prefixes:
        return body
    ctes = ",\n".join(prefixes)
    if re.match(r"(?i)^with\s", body):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    """Every job that has a DuckDB statement, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(_SQL_DIR.glob("[!_]*.sql"))}
