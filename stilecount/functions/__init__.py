"""Column expressions: parsing, exact rounding and text formatting."""

from stilecount.functions.columns import (
    comma_line,
    is_decimal_text,
    local_date,
    parse_us_date,
    percent,
    round_ratio,
    scaled_to_double,
    strip,
    to_decimal_number,
    to_long,
    year_month,
)

__all__ = [
    "comma_line",
    "is_decimal_text",
    "local_date",
    "parse_us_date",
    "percent",
    "round_ratio",
    "scaled_to_double",
    "strip",
    "to_decimal_number",
    "to_long",
    "year_month",
]
