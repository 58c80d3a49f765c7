"""Named jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

Next to some job modules lie ``<job>.sql`` files: the same result written as
plain SQL over the input tables (DuckDB dialect), used to test the job.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """Text of the SQL of the expected result stored beside the jobs as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
