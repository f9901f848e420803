"""DuckDB SQL stating the exact result of a job, one ``<job>.sql`` file per job.

The statements read the input tables as views named like the tables; tests
run them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
