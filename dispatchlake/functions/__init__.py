"""Column expressions shared by the operators.

Every helper returns a Spark Column built from built-in functions, so the work stays
in the JVM and inside whole-stage code generation.
"""

from dispatchlake.functions.fields import (
    DELETED_LABEL_CHARS,
    ESCAPED_APOSTROPHE,
    FIRE_PATTERN,
    call_json,
    cleanse_label,
    day_key,
    field_at,
    is_fire,
    split_line,
)
from dispatchlake.functions.timefmt import calendar_day, is_call_time_shape, parse_call_time
from dispatchlake.functions.coords import coordinate_problem, grid_cell

__all__ = [
    "DELETED_LABEL_CHARS",
    "ESCAPED_APOSTROPHE",
    "FIRE_PATTERN",
    "calendar_day",
    "call_json",
    "cleanse_label",
    "coordinate_problem",
    "day_key",
    "field_at",
    "grid_cell",
    "is_call_time_shape",
    "is_fire",
    "parse_call_time",
    "split_line",
]
