"""Constants shared by the jobs."""

from __future__ import annotations

from datetime import date

# Collation used wherever company codes are compared or sorted: the Unicode
# root collation at primary strength (case and accents ignored, white space
# and punctuation significant).
CODE_COLLATION = "UNICODE_CI_AI"

# Client companies the report lists by default: the four original clients
# and client 212.
DEFAULT_CLIENT_IDS = (45, 46, 47, 48, 212)

# Operation type the report keeps by default.
DEFAULT_OPERATION_TYPE = 1

# Look-back of the report, in weeks.  Two weeks cover 15 calendar dates:
# today and the 14 days before.
DEFAULT_WEEKS = 2

# Run date of the job entry points when no date is passed.  Real runs pass
# ``as_of`` or use the current date (see ``recent_orders_default_clock``).
EXAMPLE_AS_OF = date(2026, 9, 15)

# A dimension side is broadcast only when a bounded count proves it holds at
# most this many rows; larger sides use a shuffle join.
BROADCAST_MAX_ROWS = 200_000
