"""Column builders shared by every model: cleaning rules, calendar parts, ratios."""

from tillroll.functions.calendar import iso_weekday, moment, month_start, year_month
from tillroll.functions.cleaning import (
    blank_to_null,
    description_class,
    is_c_prefixed,
    line_amount,
    normalize_description,
    trim_spaces,
)
from tillroll.functions.ratios import money_ratio, safe_ratio

__all__ = [
    "blank_to_null",
    "description_class",
    "is_c_prefixed",
    "iso_weekday",
    "line_amount",
    "moment",
    "money_ratio",
    "month_start",
    "normalize_description",
    "safe_ratio",
    "trim_spaces",
    "year_month",
]
