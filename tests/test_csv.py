"""The plain CSV dialect: quoting, CRLF, empties, reading snapshots back."""

import csv
import io
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel.sources.csv_reports import (
    SnapshotHeaderError, as_lines, header_text, read_lines, read_snapshot, write_lines,
)
from gavel.sources.schemas import DISPLAY_HEADERS, REPORT_COLUMNS

# Made-up field values covering every quoting case.
ODD_FIELDS = ["a,b", 'x"y', " lead", "trail ", "", None, "cr\rx", "lf\nx", "plain", "Zoë",
              '"', ",", "tab\tx"]


def python_csv_line(values):
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n").writerow(["" if v is None else v for v in values])
    return out.getvalue()[:-2]


def rows_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REPORT_COLUMNS) +
                                 ", line_no long")


def test_lines_follow_python_csv(spark):
    rows = [tuple(ODD_FIELDS[(i + j) % len(ODD_FIELDS)] for j in range(13)) + (i + 1,)
            for i in range(len(ODD_FIELDS))]
    lines = as_lines(rows_df(spark, rows)).orderBy("line_no").collect()
    assert lines[0].text == header_text() == python_csv_line(DISPLAY_HEADERS)
    assert [r.text for r in lines[1:]] == [python_csv_line(r[:13]) for r in rows]


def test_written_file_is_crlf_and_reads_back(spark):
    rows = [("S1", "2025-06-01 00:00:00", "10", "Acme, Ltd", "ACME", "100", "03 Jun 2025",
             "1,068.00", "0.00", 'said "hi"', "1,068.00", "Jun  5 2025 12:00AM", "1,068.00", 1),
            ("S1", None, "11", "", None, "101", None, "5.00", "0.00", " x ", None,
             "Jun  6 2025 12:00AM", "5.00", 2)]
    folder = os.path.join(tempfile.mkdtemp(prefix="gavel-csv-"), "snap")
    write_lines(as_lines(rows_df(spark, rows)), folder)
    part = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(part) == 1
    data = open(os.path.join(folder, part[0]), "rb").read().decode("utf-8")
    assert data.endswith("\r\n") and "\n" not in data.replace("\r\n", "")
    parsed = list(csv.reader(io.StringIO(data, newline="")))
    assert parsed[0] == DISPLAY_HEADERS
    assert parsed[1:] == [["" if v is None else v for v in r[:13]] for r in rows]
    back = read_snapshot(spark, folder).collect()
    assert sorted(tuple(r) for r in back) == sorted(
        tuple("" if v is None else v for v in r[:13]) for r in rows)
    lines = read_lines(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3]


def test_a_large_snapshot_file_is_read_by_several_tasks(spark):
    # Made-up fields with every kind of line end, quote and space, some over several lines.
    odd = [*ODD_FIELDS, "two\r\nlines", '"\r\n\r\n","', "\r\n"]
    rows = [tuple(odd[(i * 5 + j) % len(odd)] for j in range(12)) + (f"row {i}", i + 1) for i in range(3000)]
    plain = [tuple(v if v is None else v.replace("\r\n", " ") for v in r[:13]) + r[13:] for r in rows]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for given in (rows, plain):
            folder = os.path.join(tempfile.mkdtemp(prefix="gavel-csv-large-"), "snap")
            write_lines(as_lines(rows_df(spark, given)), folder)
            assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
            back = read_snapshot(spark, folder)
            assert given is rows or back.rdd.getNumPartitions() > 3
            assert sorted(map(tuple, back.collect())) == sorted(tuple(v or "" for v in r[:13]) for r in given)
            assert back.where(F.col("payment_date") == "row 7").count() == 0
            assert back.where(F.col("bank_transfer") == "row 7").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_snapshot_with_changed_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="gavel-csv-bad-")
    with open(os.path.join(folder, "part-00000.csv"), "w", newline="") as f:
        f.write(header_text().replace("Payee", "Payer") + "\r\n")
        f.write(",".join(["x"] * 13) + "\r\n")
    with pytest.raises(SnapshotHeaderError):
        read_snapshot(spark, folder)


def test_snapshot_without_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="gavel-csv-nohead-")
    with open(os.path.join(folder, "part-00000.csv"), "w", newline="") as f:
        f.write(",".join(["x"] * 13) + "\r\n")
    with pytest.raises(SnapshotHeaderError):
        read_snapshot(spark, folder)


def test_grouped_files_get_their_own_header(spark):
    rows = spark.createDataFrame([("CV", 1, "a"), ("CV", 2, "b"), ("PM", 1, "c")],
                                 "sale_type string, line_no long, sale_no string")
    for c in REPORT_COLUMNS[1:]:
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    folder = os.path.join(tempfile.mkdtemp(prefix="gavel-csv-grp-"), "types")
    write_lines(as_lines(rows, group="sale_type"), folder, group="sale_type")
    assert sorted(f for f in os.listdir(folder) if not f.startswith(("_", "."))) == \
        ["sale_type=CV", "sale_type=PM"]
    for t in ("CV", "PM"):
        parts = [f for f in os.listdir(os.path.join(folder, f"sale_type={t}"))
                 if f.startswith("part-")]
        assert len(parts) == 1
    got = read_lines(spark, folder, group="sale_type").orderBy("sale_type", "line_no").collect()
    assert [(r.sale_type, r.line_no, r.text.split(",")[0]) for r in got] == [
        ("CV", 1, "Sale Number"), ("CV", 2, "a"), ("CV", 3, "b"),
        ("PM", 1, "Sale Number"), ("PM", 2, "c")]


def test_grouped_parts_keep_line_order(spark):
    rows = spark.range(0, 600).select(
        F.when(F.col("id") % 5 == 0, "PM").otherwise("WS").alias("sale_type"),
        (F.col("id") + 1).alias("line_no"),
        F.format_string("L%04d", F.col("id")).alias("sale_no"))
    for c in REPORT_COLUMNS[1:]:
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    numbered = rows.withColumn(
        "line_no", F.row_number().over(Window.partitionBy("sale_type").orderBy("line_no")))
    folder = os.path.join(tempfile.mkdtemp(prefix="gavel-csv-parts-"), "types")
    write_lines(as_lines(numbered, group="sale_type"), folder, group="sale_type", single_file=False)
    parts = [f for f in os.listdir(os.path.join(folder, "sale_type=WS")) if f.startswith("part-")]
    assert len(parts) > 1
    got = read_lines(spark, folder, group="sale_type").orderBy("sale_type", "line_no").collect()
    for t in ("PM", "WS"):
        texts = [r.text.split(",")[0] for r in got if r.sale_type == t]
        assert texts[0] == "Sale Number"
        assert texts[1:] == sorted(texts[1:]) and len(texts) == (121 if t == "PM" else 481)
