"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each `<job>.sql` file holds one SELECT over the views `crime_reports`, `crime_reports_late` and
`age_bands`. Shared common table expressions live in prefix files: `star_schema.sql` (the WITH
clause that rebuilds the star in SQL) and `late_load.sql` (its growth by the late delivery). A
file whose first line reads `-- uses: star_schema, late_load` gets those prefixes in that order.
Tests compare every job with its SQL.
"""

from __future__ import annotations

from importlib import resources

PREFIX_MARK = "-- uses:"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        text = entry.read_text()
        first = text.lstrip().splitlines()[0]
        if first.startswith(PREFIX_MARK):
            used = [u.strip() for u in first[len(PREFIX_MARK):].split(",")]
            text = "\n".join(_read(f"{u}.sql").rstrip() for u in used) + "\n" + text
        out[name[:-4]] = text
    return out
