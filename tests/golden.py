"""A small hand-built accounts database with its expected report.

Every name, address and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from gavel.sources.schemas import SOURCE_SCHEMAS

T0 = dt.datetime


def _midnight(y, m, d):
    return T0(y, m, d)


SALES = [
    (1, "CV010625", _midnight(2025, 6, 1)),
    (2, "CV150625", _midnight(2025, 6, 15)),
    (3, "PM281299", _midnight(2099, 12, 28)),
    (4, "VT010925", _midnight(2025, 9, 1)),
]

CLIENTS = [
    (10, " Acme Ltd ", None, None, None, "ACME"),
    (11, "  ", "Dr", "Ana", "Roe", "A ROE"),
    (12, None, None, "Bo", "Poe", "B POE"),
]

VAT_RATES = [(1, 1, D("20.00"), "Standard"), (2, 0, D("0.00"), "Margin")]


def _st(no, sale, vendor, date, total, left, notes, charges, charges_vat):
    return (no, sale, vendor, date, D(total), D(left), notes, D(charges), D(charges_vat))


STATEMENTS = [
    _st(100, 1, 10, "03/06/2025", "1068", "0", "a\r\nb", "10", "2"),
    _st(101, 1, 11, "4/6/2025", "500", "100.125", None, "0", "0"),
    _st(102, 2, 12, "16/06/2025", "200", "0", 'x,"y', "0", "0"),
    _st(103, 3, 99, "03/01/2025", "50", "0", None, "0", "0"),
    _st(104, 3, 10, "02/01/2025", "50", "0", None, "0", "0"),
    _st(105, 4, 10, "20/06/2025", "50", "0", None, "0", "0"),
    _st(106, 1, 10, "20/06/2025", "0", "0", None, "0", "0"),
    _st(107, 1, 10, "20/06/2025", "50", "0", None, "0", "0"),
    _st(108, 1, 10, None, "50", "0", None, "0", "0"),
    _st(109, 1, 10, "20/06/2025", "50", "0", None, "0", "0"),
]

LINES = [(100, 1, D("1000")), (100, 2, D("0")), (101, 3, D("500")), (102, 1, D("200")),
         (103, 1, D("50"))]


def _lot(sale, lot, hammer, vat, vat_id, comm, comm_vat):
    return (sale, lot, None, D(hammer), D(vat), vat_id, D(comm), D(comm_vat))


LOTS = [
    _lot(1, 1, "1000", "200", 1, "100", "20"),
    _lot(1, 2, "999", "0", 1, "99", "9"),
    _lot(1, 3, "500", "0", 2, "50", "10"),
    _lot(2, 1, "200", "0", 9, "20", "4"),
    _lot(3, 1, "50", "0", 1, "0", "0"),
]


def _pay(no, day, method, amount):
    d = _midnight(2025, 6, day)
    return (no, d, method, D(amount), d)


PAYMENTS = [
    _pay(100, 5, "bacs", "1000"), _pay(100, 5, "card", "68"),
    _pay(101, 6, "bacs", "150"), _pay(101, 6, "Cheque ", "25"),
    _pay(101, 20, "bacs", "250"),
    _pay(102, 18, "bacs", "200"), _pay(102, 18, None, "7"),
    _pay(103, 19, "bacs", "50"),
    *[_pay(no, 21, "bacs", "50") for no in (104, 105, 106, 108, 109)],
    _pay(109, 21, "bacs", "-50"),
    _pay(107, 21, "cheque", "30"), _pay(107, 21, "contra", "10"), _pay(107, 21, "xko", "10"),
]

ROUTES = [(code, [f"{code.lower()}@example.com"]) for code in
          ["CV", "VT", "CC", "PM", "MC", "NP", "WS", "TO", "SU", "PL"]] + \
         [("master", ["all@example.com"])]

AS_OF = T0(2025, 7, 1)

HEADER = ("Sale Number,Sale Date,Vendor Ref,Account Name,Payee,Statement No.,Statement Date,"
          "Amount,Left to Pay,Statement Notes,Total,Payment Date,Bank Transfer")

CV_BLOCK = [
    "CV010625,2025-06-01 00:00:00,10,Acme Ltd,ACME,100,03 Jun 2025,1068.00,0.00,a b,1068.00,Jun  5 2025 12:00AM,1068.00",
    "CV010625,2025-06-01 00:00:00,11,Dr Ana Roe,A ROE,101,04 Jun 2025,500.00,100.13,,500.00,Jun  6 2025 12:00AM,150.00",
    "CV010625,2025-06-01 00:00:00,11,Dr Ana Roe,A ROE,101,04 Jun 2025,500.00,100.13,,500.00,Jun 20 2025 12:00AM,250.00",
    "Subtotal:,,,,,,,2068.00,200.26,,2068.00,,1468.00",
    "-,-,-,-,-,-,-,-,-,-,-,-,-",
    'CV150625,2025-06-15 00:00:00,12,,B POE,102,16 Jun 2025,200.00,0.00,"x,""y",200.00,Jun 18 2025 12:00AM,200.00',
    "Subtotal:,,,,,,,200.00,0.00,,200.00,,200.00",
]
PM_BLOCK = [
    "PM281299,2099-12-28 00:00:00,99,,,103,03 Jan 2025,50.00,0.00,,50.00,Jun 19 2025 12:00AM,50.00",
    "Subtotal:,,,,,,,50.00,0.00,,50.00,,50.00",
]
SEPARATOR = ",".join(["~~~~~~"] * 13)
MASTER = [HEADER, *CV_BLOCK, SEPARATOR, *PM_BLOCK, SEPARATOR]


def write_tables(spark, folder: str) -> str:
    """Write the golden tables as Parquet files named like the accounts tables."""
    data = {
        "sale_details": SALES, "client_accounts": CLIENTS, "statements": STATEMENTS,
        "statement_lines": LINES, "lot_details": LOTS, "statement_payments": PAYMENTS,
        "vat_rates": VAT_RATES, "report_routes": ROUTES, "statement_changes": [],
    }
    for name, rows in data.items():
        df = spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
