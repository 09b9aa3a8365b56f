"""Reusable plan pieces shared by the jobs."""

from orderlens.operators.filters import (
    of_companies,
    of_type,
    with_status_day,
)
from orderlens.operators.joins import fits_broadcast, join_dimension
from orderlens.operators.latest import latest_per_key
from orderlens.operators.numbering import with_positions

__all__ = [
    "fits_broadcast",
    "join_dimension",
    "latest_per_key",
    "of_companies",
    "of_type",
    "with_positions",
    "with_status_day",
]
