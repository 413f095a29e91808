"""DuckDB statements that state what some queries return, used to test them.

Each statement lives in ``sql/<query>.sql`` beside this module and reads the
service's tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
