"""Column-level building blocks shared by the operators."""

from carelens.functions.columns import (
    draw,
    event_kind,
    iso_instant,
    parse_us_number,
    sigmoid,
    trimmed_lower,
)
from carelens.functions.ordering import global_index
