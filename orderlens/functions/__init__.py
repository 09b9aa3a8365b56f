"""Column expressions used by the jobs; all are built-in Spark functions."""

from orderlens.functions.collation import code_contains, code_like, code_sort_key
from orderlens.functions.labels import REPORT_COLUMNS, order_label, report_columns
from orderlens.functions.time_text import (
    TIME_KINDS,
    parse_time_text,
    time_text_kind,
)
from orderlens.functions.window import StatusWindow, status_window

__all__ = [
    "REPORT_COLUMNS",
    "TIME_KINDS",
    "StatusWindow",
    "code_contains",
    "code_like",
    "code_sort_key",
    "order_label",
    "parse_time_text",
    "report_columns",
    "status_window",
    "time_text_kind",
]
