"""Structured Streaming forms of the report and the company lookup.

Both read their input as a stream of Parquet files with an explicit schema,
keep their progress in a checkpoint folder, and can be stopped and started
again without losing or repeating output.
"""

from orderlens.streaming.lookup import run_company_lookup_stream, start_company_lookup_stream
from orderlens.streaming.report import (
    read_stream_report,
    run_recent_orders_stream,
    start_recent_orders_stream,
)

__all__ = [
    "read_stream_report",
    "run_company_lookup_stream",
    "run_recent_orders_stream",
    "start_company_lookup_stream",
    "start_recent_orders_stream",
]
