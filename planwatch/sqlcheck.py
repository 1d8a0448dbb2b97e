"""SQL statements of what the jobs return, kept beside the code that computes them.

Each ``<query>.sql`` file in the package states one job's result at its
standard parameters as plain SQL over tables named ``runs``, ``sessions``,
``step_logs``, ``instances`` and ``steps``.  The tests run them in DuckDB and
compare with the DataFrame jobs, so each job is checked against a second,
independent formulation (for instance the plain self-join of a job's history,
which the DataFrame code replaces with an aggregate-first join).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Every statement in the package, keyed by the query it states."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}


def statement(name: str) -> str:
    """The statement for one query."""
    found = statements()
    if name not in found:
        raise KeyError(f"no SQL statement for {name}")
    return found[name]
