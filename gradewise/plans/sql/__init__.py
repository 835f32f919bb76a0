"""Reference SQL (DuckDB dialect) stating what several queries return.

Each `<query>.sql` file is a SELECT over the raw tables registered as views
under their own names. A first line `-- uses: a, b` prepends the shared
common table expressions `_a.cte`, `_b.cte` (in that order) as a WITH clause.
The test suite runs them in DuckDB and compares with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    lines = text.splitlines()
    uses: list[str] = []
    if lines and lines[0].startswith("-- uses:"):
        uses = [u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip()]
        text = "\n".join(lines[1:])
    if not uses:
        return text
    ctes = ",\n".join((HERE / f"_{u}.cte").read_text().strip() for u in uses)
    body = text.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
