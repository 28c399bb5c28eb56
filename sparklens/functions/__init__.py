"""Column-level helpers: text, time, rounding and tail probabilities."""

from .dist import normal_p_value, t_p_value
from .numeric import case_label, round_half_even, round_half_up, safe_ratio
from .text import is_blank, strip_text, title_case
from .time import (
    DATE_FORMATS,
    TIMESTAMP_FORMATS,
    calendar_parts,
    decade_label,
    elapsed_days,
    floor_time,
    format_date,
    parse_date,
    parse_timestamp,
)

__all__ = [
    "DATE_FORMATS", "TIMESTAMP_FORMATS", "calendar_parts", "case_label", "decade_label",
    "elapsed_days", "floor_time", "format_date", "is_blank", "normal_p_value",
    "parse_date", "parse_timestamp", "round_half_even", "round_half_up", "safe_ratio",
    "strip_text", "t_p_value", "title_case",
]
