"""DuckDB SQL stating the results of the packaged jobs, used to check them.

Each ``sql/<job>.sql`` file holds one query over the landed tables (registered
as views under their table names). A first line ``-- with: a, b`` prepends the
shared CTE chains ``sql/chain_a.sql``, ``sql/chain_b.sql``. The SQL is an
independent statement of each result, not the engine the jobs run on.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _chain(name: str) -> str:
    text = (SQL_DIR / f"chain_{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def reference_sql(job: str) -> str:
    text = (SQL_DIR / f"{job}.sql").read_text(encoding="utf-8")
    lines = text.splitlines()
    if lines and lines[0].startswith("-- with:"):
        chains = [c.strip() for c in lines[0][len("-- with:"):].split(",") if c.strip()]
        body = "\n".join(lines[1:]).strip()
        ctes = ",\n".join(_chain(c) for c in chains)
        joiner = "\n" if body.startswith(",") else "\n"
        return f"WITH {ctes}{joiner}{body}"
    return text.strip()


def reference_queries() -> dict[str, str]:
    """Job name -> complete DuckDB SQL for every job that has one."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("chain_")}
