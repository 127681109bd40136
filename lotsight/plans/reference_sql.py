"""Reference SQL that states what a query returns, for checking the Spark plans.

Each ``<name>.sql`` beside the plan modules is a stand-alone DuckDB query over the source
tables registered as views under their own names (``supply_lots``, ``load_batches``,
``supply_catalog``, ``shelf_life_rules``). Tests run it and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    files = resources.files("lotsight.plans")
    return sorted(p.name[: -len(".sql")] for p in files.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("lotsight.plans").joinpath(f"{name}.sql").read_text()
