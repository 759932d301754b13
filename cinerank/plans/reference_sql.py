"""Reference SQL for the jobs whose results are fully determined.

Each `sql/<job>.sql` file states, in plain SQL over the input tables (as views
named after them), what the job of the same name returns; ranked lists break
score ties by the smaller movie id, as the jobs do.  The statements are written
for DuckDB and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("cinerank.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
