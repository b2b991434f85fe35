"""Column expressions shared by the operators and analyses.

Everything here builds on built-in Spark functions, so it runs inside whole-stage
code generation and is safe under ANSI mode (bad text gives NULL, never an error).
"""

from ordersight.functions.clock import (
    anchored_period_start,
    clock_minutes_between,
    elapsed_minutes_between,
    week_friday,
)
from ordersight.functions.text import (
    PLACEHOLDERS,
    ascii_id,
    distance_km,
    duration_minutes,
    holds_value,
    id_list,
    null_placeholder,
    pickup_timestamp,
)

__all__ = [
    "PLACEHOLDERS",
    "anchored_period_start",
    "ascii_id",
    "clock_minutes_between",
    "distance_km",
    "duration_minutes",
    "elapsed_minutes_between",
    "holds_value",
    "id_list",
    "null_placeholder",
    "pickup_timestamp",
    "week_friday",
]
