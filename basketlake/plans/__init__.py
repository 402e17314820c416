"""Jobs over a data folder, each taking ``(spark, data_dir)`` and returning a DataFrame.

Some jobs come with a DuckDB SQL statement, stored beside the job as ``<name>.sql``,
that states the same result over the extract tables registered as views; the test
suite compares both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``basketlake/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all stored SQL statements."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
