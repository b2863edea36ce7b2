"""Reference SQL for the jobs, written for DuckDB over the raw input tables.

Each ``<job>.sql`` file states in plain SQL what one job returns; the tests
run it with DuckDB on the same Parquet tables and compare it with the Spark
job.  The SQL finds common friends by joining edges rather than intersecting
arrays, so it does not share the jobs' logic.

A job file starts with ``-- uses: a, b`` naming the shared input files
(``inputs_<name>.sql``) it builds on; those hold common table expressions for
the parsed inputs.  :func:`reference_sql` assembles one runnable statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Shared inputs in dependency order.
_INPUT_ORDER = ("edges", "profiles", "requested", "events", "current", "periods")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("inputs_"))


def reference_sql(job: str) -> str:
    """A complete DuckDB statement for ``job`` over tables registered under their names."""
    body = _read(job)
    first = body.splitlines()[0] if body else ""
    uses: list[str] = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    needed = [n for n in _INPUT_ORDER if n in uses]
    if not needed:
        return body
    ctes = ",\n".join(_read(f"inputs_{n}").strip().rstrip(",") for n in needed)
    rest = "\n".join(body.splitlines()[1:]).strip()
    # The body either continues the WITH list (", name AS (...) ...") or is the final SELECT.
    return f"WITH {ctes}\n{rest}"
