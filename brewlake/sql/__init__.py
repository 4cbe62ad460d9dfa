"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables
registered as views under their names.  Used by the test suite as an independent check."""

from __future__ import annotations

from importlib import resources

_PREFIXES = {"silver": "_silver.sql", "last": "_last_records.sql", "snapshot": "_latest_snapshot.sql", "raw": "_raw.sql"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(query: str) -> str:
    """The SQL for ``query`` with its shared prefixes filled in."""
    text = _strip_comments(_read(f"{query}.sql"))
    for key, file in _PREFIXES.items():
        text = text.replace("{" + key + "}", _strip_comments(_read(file)).strip())
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
