"""Reports and the jobs that run them over a folder of tables.

``reference_sql(name)`` returns the DuckDB SQL kept beside the jobs as an
independent statement of what a job returns; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL file ``<name>.sql`` kept beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
