"""Column-level building blocks: dates, money, text and JSON payloads."""

from tradelake.functions.dates import as_date, is_silver_date_text, parse_date, utc_day
from tradelake.functions.money import exact_money, money_out, ratio_half_up, round_money
from tradelake.functions.text import lower_text, trim_spaces


__all__ = [
    "as_date",
    "exact_money",
    "is_silver_date_text",
    "lower_text",
    "money_out",
    "parse_date",
    "ratio_half_up",
    "round_money",
    "trim_spaces",
    "utc_day",
]
