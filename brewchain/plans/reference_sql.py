"""DuckDB SQL that states what some queries return, over the log tables registered as views.

Each statement lives in ``brewchain/operators/sql/<query>.sql`` beside the operators and is
written independently of the Spark code (plain joins, recursive CTEs for the ledgers), so the
two can be compared.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
