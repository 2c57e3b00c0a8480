"""SQL statements of query results, kept beside the operators and used by the tests as an independent statement of
what a query returns. Each ``<name>.sql`` file is DuckDB SQL over the stored tables registered
as views under their own names, with the job's default parameters written in."""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("lampkit.operators", "lampkit.models", "lampkit.sources", "lampkit.streaming")


def reference_sql(name: str) -> str | None:
    """The SQL of query ``name``, or None when it has none."""
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
