"""Column-level helpers shared by the operators."""

from .numeric import falling_ramp, money_round, rising_ramp, round_half_even, safe_divide
from .parsing import (
    parse_decimal_text,
    parse_exact_date,
    parse_exact_timestamp_ntz,
    parse_whole_number,
    trim_blanks,
)

__all__ = [
    "falling_ramp",
    "money_round",
    "parse_decimal_text",
    "parse_exact_date",
    "parse_exact_timestamp_ntz",
    "parse_whole_number",
    "rising_ramp",
    "round_half_even",
    "safe_divide",
    "trim_blanks",
]
