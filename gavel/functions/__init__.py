"""Column rules applied inside Spark jobs (all native expressions, no UDFs)."""

from gavel.functions.dates import (
    format_day, format_payment_date, format_timestamp, lookback_cutoff, parse_uk_date,
    timestamp_literal,
)
from gavel.functions.money import format_money, parse_money, plain_money, round_money
from gavel.functions.text import display_name, name_key, sale_type, single_line

__all__ = [
    "display_name", "format_day", "format_money", "format_payment_date", "format_timestamp",
    "lookback_cutoff", "name_key", "parse_money", "parse_uk_date", "plain_money",
    "round_money", "sale_type", "single_line", "timestamp_literal",
]
