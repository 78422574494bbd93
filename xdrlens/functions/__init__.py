"""Column expressions shared by the jobs."""

from xdrlens.functions.cells import (
    null_if_marker,
    parse_number,
    parse_session_time,
    nan_to_null,
    marker_to_zero_number,
)
from xdrlens.functions.arith import safe_div, sum_or_zero, zero_if_null, replace_zero_divisor
