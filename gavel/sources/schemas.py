"""Declared schemas of the accounts tables and of the rendered report."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
# Sums of money keep four places and room for any number of rows.
MONEY_SUM = T.DecimalType(38, 4)
# Rounded two-place amounts, as printed in reports and read back from CSV.
MONEY_2DP = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALE_DETAILS = _schema(
    ("sale_id", T.LongType()),
    ("sale_no", T.StringType()),
    ("sale_date", T.TimestampNTZType()),
)

CLIENT_ACCOUNTS = _schema(
    ("client_ref", T.LongType()),
    ("company_name", T.StringType()),
    ("title", T.StringType()),
    ("first_name", T.StringType()),
    ("surname", T.StringType()),
    ("account_name", T.StringType()),
)

STATEMENTS = _schema(
    ("statement_no", T.LongType()),
    ("sale_id", T.LongType()),
    ("vendor_ref", T.LongType()),
    ("statement_date", T.StringType()),
    ("total", MONEY),
    ("left_to_pay", MONEY),
    ("notes", T.StringType()),
    ("vendor_charges", MONEY),
    ("vendor_charges_vat", MONEY),
)

LOT_DETAILS = _schema(
    ("sale_id", T.LongType()),
    ("lot_no", T.LongType()),
    ("description", T.StringType()),
    ("hammer_ex_vat", MONEY),
    ("hammer_vat", MONEY),
    ("vat_id", T.IntegerType()),
    ("commission_ex_vat", MONEY),
    ("commission_vat", MONEY),
)

STATEMENT_LINES = _schema(
    ("statement_no", T.LongType()),
    ("lot_no", T.LongType()),
    ("hammer", MONEY),
)

STATEMENT_PAYMENTS = _schema(
    ("statement_no", T.LongType()),
    ("pay_date", T.TimestampNTZType()),
    ("method", T.StringType()),
    ("amount", MONEY),
    ("entered_at", T.TimestampNTZType()),
)

STATEMENT_CHANGES = _schema(
    ("change_id", T.LongType()),
    ("statement_no", T.LongType()),
    ("op", T.StringType()),
    ("changed_at", T.TimestampNTZType()),
    ("sale_id", T.LongType()),
    ("vendor_ref", T.LongType()),
    ("statement_date", T.StringType()),
    ("total", MONEY),
    ("left_to_pay", MONEY),
    ("notes", T.StringType()),
    ("vendor_charges", MONEY),
    ("vendor_charges_vat", MONEY),
)

VAT_RATES = _schema(
    ("vat_id", T.IntegerType()),
    ("shown_separately", T.IntegerType()),
    ("rate_pct", T.DecimalType(5, 2)),
    ("label", T.StringType()),
)

REPORT_ROUTES = _schema(
    ("route", T.StringType()),
    ("recipients", T.ArrayType(T.StringType(), True)),
)

# Table name -> declared schema, for every source the report reads.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "sale_details": SALE_DETAILS,
    "client_accounts": CLIENT_ACCOUNTS,
    "statements": STATEMENTS,
    "lot_details": LOT_DETAILS,
    "statement_lines": STATEMENT_LINES,
    "statement_payments": STATEMENT_PAYMENTS,
    "statement_changes": STATEMENT_CHANGES,
    "vat_rates": VAT_RATES,
    "report_routes": REPORT_ROUTES,
}

# The typed report row, one per (statement, payment date).
REPORT_COLUMNS = [
    "sale_no", "sale_date", "vendor_ref", "account_name", "payee", "statement_no",
    "statement_date", "amount", "left_to_pay", "notes", "net_total", "payment_date",
    "bank_transfer",
]

# Column headers of the CSV reports, in report column order.
DISPLAY_HEADERS = [
    "Sale Number", "Sale Date", "Vendor Ref", "Account Name", "Payee", "Statement No.",
    "Statement Date", "Amount", "Left to Pay", "Statement Notes", "Total", "Payment Date",
    "Bank Transfer",
]

# The four report columns holding money, which subtotals add up.
MONEY_COLUMNS = ["amount", "left_to_pay", "net_total", "bank_transfer"]

RENDERED_REPORT = _schema(*((name, T.StringType()) for name in REPORT_COLUMNS))
