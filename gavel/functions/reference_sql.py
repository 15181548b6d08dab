"""The column rules again, as DuckDB SQL expressions.

These restate each rule independently of Spark, so that tests can run a
query's reference SQL in DuckDB over the same Parquet tables and compare
results with the Spark job.
"""

from __future__ import annotations

_TIME_SUFFIX = " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
_SLASH = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_NAMED = "^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})$"
_ISO = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"

_SHORT_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_LONG_MONTHS = ("['january','february','march','april','may','june','july','august',"
                "'september','october','november','december']")


def uk_date(col: str) -> str:
    """parse_uk_date: day-first text to DATE, NULL when unreadable."""
    b = f"regexp_replace(trim({col}, ' '), '{_TIME_SUFFIX}', '')"

    def part(pattern: str, group: int) -> str:
        return f"CAST(regexp_extract({b}, '{pattern}', {group}) AS INTEGER)"

    name = f"lower(regexp_extract({b}, '{_NAMED}', 2))"
    month = (f"coalesce(nullif(list_position({_SHORT_MONTHS}, {name}), 0), "
             f"nullif(list_position({_LONG_MONTHS}, {name}), 0))")

    def make(y: str, m: str, d: str) -> str:
        return f"try_cast(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"

    return (f"(CASE WHEN regexp_matches({b}, '{_SLASH}') THEN "
            f"{make(part(_SLASH, 3), part(_SLASH, 2), part(_SLASH, 1))} "
            f"WHEN regexp_matches({b}, '{_NAMED}') AND {month} IS NOT NULL THEN "
            f"{make(part(_NAMED, 3), month, part(_NAMED, 1))} "
            f"WHEN regexp_matches({b}, '{_ISO}') THEN "
            f"{make(part(_ISO, 1), part(_ISO, 2), part(_ISO, 3))} END)")


def display_name(company: str, title: str, first: str, last: str) -> str:
    """account_display_name."""
    return (f"(CASE WHEN trim({company}, ' ') <> '' THEN trim({company}, ' ') "
            f"ELSE trim({title} || ' ' || {first} || ' ' || {last}, ' ') END)")


def single_line(col: str) -> str:
    """clean_notes."""
    return f"replace(replace({col}, chr(10), ''), chr(13), ' ')"


def money_text(col: str) -> str:
    """format_money: 1,234.50, halves away from zero, never -0.00."""
    r = f"round(CAST({col} AS DECIMAL(38,4)), 2)"
    return (f"(CASE WHEN {col} IS NULL THEN NULL ELSE "
            f"(CASE WHEN {r} < 0 THEN '-' ELSE '' END) || "
            f"format('{{:,d}}', CAST(trunc(abs({r})) AS HUGEINT)) || '.' || "
            f"lpad(CAST(CAST(round((abs({r}) - trunc(abs({r}))) * 100) AS INTEGER) AS VARCHAR), 2, '0') "
            f"END)")


def plain_money(col: str) -> str:
    """Money with two decimals and no separators: 1068.00."""
    return f"CAST(CAST(round(CAST({col} AS DECIMAL(38,4)), 2) AS DECIMAL(38,2)) AS VARCHAR)"


def day_text(col: str) -> str:
    """format_statement_date: 03 Jun 2025."""
    return f"strftime({col}, '%d %b %Y')"


def payment_date_text(col: str) -> str:
    """format_payment_date: 'Jun  5 2025 12:00AM'."""
    return (f"(strftime({col}, '%b') || ' ' || lpad(CAST(day({col}) AS VARCHAR), 2, ' ') || ' ' "
            f"|| strftime({col}, '%Y') || ' ' "
            f"|| lpad(CAST(((hour({col}) + 11) % 12) + 1 AS VARCHAR), 2, ' ') || ':' "
            f"|| strftime({col}, '%M') || CASE WHEN hour({col}) < 12 THEN 'AM' ELSE 'PM' END)")


def timestamp_text(col: str) -> str:
    """yyyy-MM-dd HH:mm:ss."""
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"


def method_key(col: str) -> str:
    return f"lower(rtrim({col}, ' '))"


def method_bucket(col: str) -> str:
    k = method_key(col)
    return (f"(CASE WHEN {col} IS NULL THEN 'none' WHEN {k} = 'cheque' THEN 'cheque' "
            f"WHEN {k} IN ('contra', 'xko') THEN 'contra' ELSE 'other' END)")


def sale_type(col: str) -> str:
    return f"substr({col}, 1, 2)"
