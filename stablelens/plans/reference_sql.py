"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB's dialect, what the job of that
name returns, over the raw tables registered as views under their own names
(``blocks``, ``transactions``, ``receipts``, ``token_transfers``, ``accounts``,
``monitored_assets``). The statements are written for clarity, not speed: they
are an independent statement of each job's rules that the tests compare the
Spark jobs with. Parameters are the jobs' defaults: as_of 2024-04-14 (the
newest block's day in the sample data), a 30-day lookback.
Statements about staged tables and marts build on the common table expressions of ``marts.sql``.
"""

from __future__ import annotations

from importlib import resources

OVER_MARTS = "-- Reads the tables that marts.sql defines."


def reference_sql(job: str) -> str:
    """The SQL text stated for ``job``."""
    folder = resources.files("stablelens.plans")
    own = folder.joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")
    return folder.joinpath("marts.sql").read_text(encoding="utf-8") + own if own.startswith(OVER_MARTS) else own


def stated_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("stablelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
