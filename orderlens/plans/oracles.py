"""DuckDB statements of what the jobs return, used to test them.

Each file in ``sql/`` reads views named after the input tables and runs on
DuckDB.  A file named after a job states that job's exact result.  Jobs
whose result is an estimate (approximate counts and quantiles) cannot be
stated exactly; for them an ``exact_*`` file holds the exact values the
estimate approaches, and tests compare within the job's stated error.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Estimating job -> file with the exact values it estimates.
ESTIMATE_STATEMENTS = {
    "recent_orders_approx_client_counts": "exact_window_distinct_orders.sql",
    "frequent_client_references": "exact_reference_rows.sql",
    "status_delay_quantiles": "exact_status_delay_quantiles.sql",
}


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text of its exact result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("exact_")}


def estimate_queries() -> dict[str, str]:
    """Estimating job name to DuckDB SQL text of the exact values."""
    return {job: (SQL_DIR / name).read_text() for job, name in ESTIMATE_STATEMENTS.items()}
