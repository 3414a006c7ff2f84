"""Jobs over a folder of raw tables, plus reference SQL that states their results.

Each ``<name>.sql`` file beside these modules is a DuckDB query over the raw
tables (registered as views under their own names) that computes what the
job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
