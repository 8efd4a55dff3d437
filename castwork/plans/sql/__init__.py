"""SQL statements (DuckDB dialect) of the results of jobs whose output
plain SQL can express, over the tables registered as views by name. The
tests compare each job with its statement."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
