"""Column expressions shared by the operators: parsing, statuses, rounding."""

from millrace.functions.parsing import (
    ascii_digits,
    parse_amount,
    parse_signed,
    parse_unsigned,
    parse_ymd_date,
    trim_white_space,
)
from millrace.functions.values import (
    is_active_status,
    is_completed_status,
    is_open_status,
    normalize_status,
    status_key,
)

__all__ = [
    "ascii_digits",
    "is_active_status",
    "is_completed_status",
    "is_open_status",
    "normalize_status",
    "parse_amount",
    "parse_signed",
    "parse_unsigned",
    "parse_ymd_date",
    "status_key",
    "trim_white_space",
]
