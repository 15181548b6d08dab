"""The paid-statements report: one row per statement and payment date.

Which statements from the last 180 days, with a positive total and a sale
already held (or one of the two exempt sale numbers), were paid by bank
transfer, how much on each payment date, and what is due to the vendor by
the statement's lots.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.dates import (
    as_datetime, format_day, format_payment_date, format_timestamp, lookback_cutoff,
    parse_uk_date, timestamp_literal,
)
from gavel.functions.money import format_money
from gavel.functions.text import display_name, single_line
from gavel.operators.lots import lot_sums, net_total
from gavel.operators.payments import bank_paid_only, bucket_sums, payment_totals
from gavel.sources.schemas import MONEY_SUM
from gavel.sources.tables import Sources

# Sale numbers reported whatever their sale date: a legacy sale with no date
# and one dated far in the future.
EXEMPT_SALES = ("TO010100", "PM281299")
# Statements dated this many days or more before the report date drop out.
LOOKBACK_DAYS = 180


def positive_statements(statements: DataFrame) -> DataFrame:
    """Statements whose stored total is above zero (NULL, zero and negative drop)."""
    return statements.where(F.col("total") > F.lit(0))


def held_or_exempt(sales: DataFrame, as_of, exempt: Sequence[str] = EXEMPT_SALES) -> DataFrame:
    """Sales held by ``as_of``, plus the exempt sale numbers whatever their date.

    Exempt numbers are matched ignoring case and trailing spaces.
    """
    exempt_keys = [s.upper().rstrip(" ") for s in exempt]
    return sales.where((F.col("sale_date") <= timestamp_literal(as_of))
                       | F.upper(F.rtrim(F.col("sale_no"))).isin(*exempt_keys))


def trailing_window(statements: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                    date_col: str = "statement_date") -> DataFrame:
    """Statements dated strictly after ``as_of``'s date minus ``days``, with the date parsed.

    A date on the cutoff, a NULL or unreadable date drops the row. The
    statement_date column is replaced by the parsed date.
    """
    parsed = parse_uk_date(F.col(date_col))
    cutoff = lookback_cutoff(timestamp_literal(as_of), days)
    return statements.withColumn(date_col, parsed).where(F.col(date_col) > cutoff)


def qualifying_statements(src: Sources, as_of, days: int = LOOKBACK_DAYS,
                          exempt: Sequence[str] = EXEMPT_SALES) -> DataFrame:
    """Statements in the window, with a positive total and a held or exempt sale, with that sale."""
    as_of = as_datetime(as_of)
    statements = trailing_window(positive_statements(src.statements), as_of, days)
    sales = held_or_exempt(src.sales, as_of, exempt).select("sale_id", "sale_no", "sale_date")
    return statements.join(sales, "sale_id")


def statement_details(src: Sources, qualifying: DataFrame) -> DataFrame:
    """Qualifying statements with their lot sums and their vendor's names."""
    # One inner join keeps only the qualifying statements' lines and gives
    # each its sale; only lots of those sales can match, so the rest are
    # dropped before the (sale_id, lot_no) shuffle. The sales are taken from
    # their own small table, so that the lots needn't be shuffled by sale for it.
    lines = src.lines.join(qualifying.select("statement_no", "sale_id"), "statement_no")
    sales = src.sales.select("sale_id").join(qualifying, "sale_id", "left_semi")
    sale_lots = src.lots.join(sales, "sale_id", "left_semi")
    lots = lot_sums(lines, sale_lots, src.vat_rates)
    clients = src.clients.select(
        F.col("client_ref").alias("vendor_ref"),
        display_name(F.col("company_name"), F.col("title"), F.col("first_name"),
                     F.col("surname")).alias("account_name"),
        F.col("account_name").alias("payee"))
    return qualifying.join(lots, "statement_no", "left").join(clients, "vendor_ref", "left")


def report_rows(details: DataFrame, bank: DataFrame) -> DataFrame:
    """Statement details joined to their bank-paid payment groups, as report columns."""
    rows = details.join(bank, "statement_no")
    return rows.select(
        "sale_no", "sale_date", "vendor_ref", "account_name", "payee", "statement_no",
        "statement_date",
        F.col("total").alias("amount"),
        "left_to_pay",
        single_line(F.col("notes")).alias("notes"),
        net_total().alias("net_total"),
        F.col("pay_date").alias("payment_date"),
        F.col("bank_transfer").cast(MONEY_SUM).alias("bank_transfer"),
    )


def paid_statements(src: Sources, as_of, days: int = LOOKBACK_DAYS,
                    exempt: Sequence[str] = EXEMPT_SALES,
                    entered_before: dt.datetime | None = None) -> DataFrame:
    """The typed payment report at ``as_of``; never reads the wall clock.

    ``entered_before`` limits payments to those recorded before a moment, to
    rebuild the report as an earlier run saw it.

    Plan shape: the statements are filtered first (window, positive total,
    held sale), and payments and lines are semi-joined to that smaller set
    before they are aggregated, so history outside the window is never
    summed. Payments and lots are summed separately and then joined, so they
    do not multiply each other. Every join is an equi-join that the
    optimizer may broadcast or sort-merge by size, with skew handled by
    adaptive execution.
    """
    return report_of(src, qualifying_statements(src, as_of, days, exempt), entered_before)


def report_of(src: Sources, qualifying: DataFrame, entered_before: dt.datetime | None = None) -> DataFrame:
    """The typed payment report of given qualifying statements, which its plan reads several times."""
    payments = src.payments
    if entered_before is not None:
        payments = payments.where(F.col("entered_at") < timestamp_literal(entered_before))
    payments = payments.select("statement_no", "pay_date", "method", "amount")
    keys = qualifying.select("statement_no")
    bank = bank_paid_only(payment_totals(payments.join(keys, "statement_no", "left_semi")))
    return report_rows(statement_details(src, qualifying), bank)


def render_report(report: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 13 report columns as the text the baseline and attachments show.

    NULL stays NULL. Columns named in ``keep`` are carried along typed,
    under a ``t_`` prefix, for the steps that still need them.
    """
    text = [
        F.col("sale_no"),
        format_timestamp(F.col("sale_date")).alias("sale_date"),
        F.col("vendor_ref").cast("string").alias("vendor_ref"),
        F.col("account_name"),
        F.col("payee"),
        F.col("statement_no").cast("string").alias("statement_no"),
        format_day(F.col("statement_date")).alias("statement_date"),
        format_money(F.col("amount")).alias("amount"),
        format_money(F.col("left_to_pay")).alias("left_to_pay"),
        F.col("notes"),
        format_money(F.col("net_total")).alias("net_total"),
        format_payment_date(F.col("payment_date")).alias("payment_date"),
        format_money(F.col("bank_transfer")).alias("bank_transfer"),
    ]
    carried = [F.col(c).alias(f"t_{c}") for c in keep]
    return report.select(*carried, *text)


def paid_statements_sql(as_of: str = "2026-07-01 00:00:00", days: int = LOOKBACK_DAYS,
                        entered_before: str | None = None) -> str:
    """Reference SQL (DuckDB) for the typed report, used by tests."""
    from gavel.functions import reference_sql as R
    from gavel.operators.lots import LOT_TOTALS_SQL

    exempt = ", ".join(f"'{s}'" for s in EXEMPT_SALES)
    entered = (f"WHERE entered_at < TIMESTAMP '{entered_before}'" if entered_before else "")
    return f"""
WITH pay AS (
  SELECT statement_no, pay_date,
         CAST(sum(CASE WHEN lower(rtrim(method, ' ')) NOT IN ('cheque', 'contra', 'xko')
                       THEN amount ELSE 0 END) AS DECIMAL(38,4)) AS other_total
  FROM statement_payments {entered}
  GROUP BY statement_no, pay_date),
lots AS ({LOT_TOTALS_SQL})
SELECT sd.sale_no, sd.sale_date, s.vendor_ref,
       {R.display_name('c.company_name', 'c.title', 'c.first_name', 'c.surname')} AS account_name,
       c.account_name AS payee, s.statement_no,
       {R.uk_date('s.statement_date')} AS statement_date,
       s.total AS amount, s.left_to_pay, {R.single_line('s.notes')} AS notes,
       CAST((l.goods + l.goods_vat) - (l.commission_sep + l.commission_vat_sep
             + s.vendor_charges + s.vendor_charges_vat) AS DECIMAL(38,4)) AS net_total,
       p.pay_date AS payment_date, p.other_total AS bank_transfer
FROM statements s
JOIN sale_details sd ON sd.sale_id = s.sale_id
LEFT JOIN client_accounts c ON c.client_ref = s.vendor_ref
JOIN pay p ON p.statement_no = s.statement_no
LEFT JOIN lots l ON l.statement_no = s.statement_no
WHERE s.total > 0
  AND (sd.sale_date <= TIMESTAMP '{as_of}' OR upper(rtrim(sd.sale_no, ' ')) IN ({exempt}))
  AND {R.uk_date('s.statement_date')} > CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL {days} DAY
  AND p.other_total <> 0
"""


def report_projection_sql(as_of: str = "2026-07-01 00:00:00", days: int = LOOKBACK_DAYS,
                          entered_before: str | None = None) -> str:
    """Reference SQL (DuckDB) for the rendered report, used by tests."""
    from gavel.functions import reference_sql as R

    return f"""
SELECT sale_no, {R.timestamp_text('sale_date')} AS sale_date,
       CAST(vendor_ref AS VARCHAR) AS vendor_ref, account_name, payee,
       CAST(statement_no AS VARCHAR) AS statement_no,
       {R.day_text('statement_date')} AS statement_date,
       {R.money_text('amount')} AS amount, {R.money_text('left_to_pay')} AS left_to_pay,
       notes, {R.money_text('net_total')} AS net_total,
       {R.payment_date_text('payment_date')} AS payment_date,
       {R.money_text('bank_transfer')} AS bank_transfer
FROM ({paid_statements_sql(as_of, days, entered_before)})
"""


PAID_STATEMENTS_SQL = paid_statements_sql()
REPORT_PROJECTION_SQL = report_projection_sql()


def paid_statements_by_span(src: Sources, first_day: dt.date, last_day: dt.date,
                            days: int = LOOKBACK_DAYS,
                            exempt: Sequence[str] = EXEMPT_SALES) -> DataFrame:
    """The reports of all run days in [first_day, last_day], each row once with the days it stands in.

    Run day D is the report at D 00:00:00 with the payments recorded before
    it: the rows with D from first_run to last_run equal
    ``paid_statements(src, D, entered_before=D)``. Most rows stay the same for
    many days, so there are about as many rows as in one report, not in one
    per day. Statement details (window, lots, names) are built once for the
    widest window. A statement qualifies on a contiguous range of days (from
    its sale's date until 179 days after its statement date), and a sum of
    payments holds from the day after a payment was recorded until the next
    such day; a report row stands where both do.
    """
    first_ts, last_ts = as_datetime(first_day), as_datetime(last_day)
    first, last = F.lit(first_ts.date()), F.lit(last_ts.date())
    statements = trailing_window(positive_statements(src.statements), first_ts, days)
    sales = held_or_exempt(src.sales, last_ts, exempt).select("sale_id", "sale_no", "sale_date")
    widest = statements.join(sales, "sale_id")
    exempt_keys = [s.upper().rstrip(" ") for s in exempt]
    is_exempt = F.upper(F.rtrim(F.col("sale_no"))).isin(*exempt_keys)
    # held by D 00:00 means sale_date <= D, i.e. D is on or after the sale's day, rounded up
    held_from = F.when(F.col("sale_date") == F.to_date("sale_date").cast("timestamp_ntz"),
                       F.to_date("sale_date")).otherwise(F.date_add(F.to_date("sale_date"), 1))
    start = F.when(is_exempt, first).otherwise(F.greatest(first, held_from))
    end = F.least(last, F.date_add(F.col("statement_date"), days - 1))
    details = statement_details(src, widest)

    keys = widest.select("statement_no")
    payments = src.payments.join(keys, "statement_no", "left_semi")
    counted_from = F.greatest(first, F.date_add(F.to_date("entered_at"), 1))
    # One row per first day that counts some payments, so a group has at most one per run day.
    first_days = payments.withColumn("counted_from", counted_from).where(F.col("counted_from") <= last) \
        .groupBy("statement_no", "pay_date", "counted_from").agg(*bucket_sums(F.col("method"), F.col("amount")))
    group = Window.partitionBy("statement_no", "pay_date").orderBy("counted_from")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bank = first_days.select(
        "statement_no", "pay_date", "counted_from",
        F.coalesce(F.date_sub(F.lead("counted_from").over(group), 1), last).alias("counted_to"),
        F.sum("other_total").over(so_far).alias("bank_transfer")).where(F.col("bank_transfer") != F.lit(0))
    rows = details.join(bank, "statement_no") \
        .withColumn("first_run", F.greatest(start, "counted_from")) \
        .withColumn("last_run", F.least(end, "counted_to")) \
        .where((start <= end) & (F.col("first_run") <= F.col("last_run")))
    return rows.select(
        "first_run", "last_run", "sale_no", "sale_date", "vendor_ref", "account_name", "payee", "statement_no",
        "statement_date", F.col("total").alias("amount"), "left_to_pay",
        single_line(F.col("notes")).alias("notes"), net_total().alias("net_total"),
        F.col("pay_date").alias("payment_date"),
        F.col("bank_transfer").cast(MONEY_SUM).alias("bank_transfer"))
