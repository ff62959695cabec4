"""Column expressions shared by the jobs; all built from Spark built-ins."""

from cardlake.functions.cleansing import (
    fill_zip,
    format_customer_phone,
    format_phone,
    guard_zip,
    lower_name,
    pad_zip,
    parse_instant,
    street_address,
    strip_spaces,
    title_case,
)
from cardlake.functions.dates import (
    day_key,
    day_key_of_date,
    parse_typed_date,
    real_date,
    year_month_of,
)
from cardlake.functions.text import (
    canonical_type,
    digits_of_width,
    equals_ignore_case,
    strip_white_space,
)

__all__ = [
    "canonical_type", "day_key", "day_key_of_date", "digits_of_width",
    "equals_ignore_case", "fill_zip", "format_customer_phone", "format_phone",
    "guard_zip", "lower_name", "pad_zip", "parse_instant", "parse_typed_date",
    "real_date", "street_address", "strip_spaces", "strip_white_space",
    "title_case", "year_month_of",
]
