"""Schemas and readers of the order and company tables."""

from orderlens.sources.schemas import (
    COMPANIES_SCHEMA,
    ORDER_COLUMNS,
    ORDER_DUMP_SCHEMA,
    ORDER_FACTS_SCHEMA,
    ORDER_STATUS_HISTORY_SCHEMA,
)
from orderlens.sources.tables import (
    read_companies,
    read_order_dump,
    read_order_facts,
    read_order_status_history,
    stream_companies,
    stream_order_facts,
    table_path,
)

__all__ = [
    "COMPANIES_SCHEMA",
    "ORDER_COLUMNS",
    "ORDER_DUMP_SCHEMA",
    "ORDER_FACTS_SCHEMA",
    "ORDER_STATUS_HISTORY_SCHEMA",
    "read_companies",
    "read_order_dump",
    "read_order_facts",
    "read_order_status_history",
    "stream_companies",
    "stream_order_facts",
    "table_path",
]
