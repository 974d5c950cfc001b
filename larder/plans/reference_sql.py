"""Access to the reference SQL stored beside the jobs.

Each ``<query>.sql`` file in this package states, in DuckDB SQL over the raw
tables registered as views under their names, what the query of that name
returns. The test suite runs them and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("larder.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("larder.plans").iterdir()
                  if p.name.endswith(".sql"))
