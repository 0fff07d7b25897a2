"""Plain SQL statements of what some jobs compute, over views named after the
source tables. They state each result independently of the Spark code and are
used to check it."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def exact_statement(name: str) -> str:
    """The exact result an approximate job estimates."""
    return (_SQL_DIR / "exact" / f"{name}.sql").read_text()
