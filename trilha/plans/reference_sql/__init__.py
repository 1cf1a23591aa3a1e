"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``<query>.sql`` file holds the final SELECT of one query; ``common.sql``
holds the shared CTEs that rebuild the silver, integrated and gold tables
from the raw tables, which must be registered as views named after them.
Queries under ``open/`` return columns whose values are open by design (the
audit columns of a load, the free-text detail of a check), so their SQL
states every other column only.
"""

from __future__ import annotations

from importlib import resources


def _folder():
    return resources.files(__package__)


def _collect(folder, common: str) -> dict[str, str]:
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.is_file() and entry.name.endswith(".sql") and entry.name != "common.sql":
            out[entry.name[:-4]] = common + "\n" + entry.read_text(encoding="utf-8")
    return out


def reference_sql(include_open: bool = False) -> dict[str, str]:
    """Query name to full SQL text (shared CTEs followed by the query's SELECT)."""
    common = _folder().joinpath("common.sql").read_text(encoding="utf-8")
    out = _collect(_folder(), common)
    if include_open:
        out.update(_collect(_folder().joinpath("open"), common))
    return out
