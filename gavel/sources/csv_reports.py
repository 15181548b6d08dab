"""CSV report files in the plain dialect the old baseline files use.

Fields are separated by commas and quoted only when they hold a comma, a
double quote, CR or LF, with inner quotes doubled; NULL and empty are both
an empty field; spaces are kept; lines end with CRLF. Lines are built with
native string expressions and written with the text writer, so every byte is
under control (Spark's CSV writer rewrites a bare LF inside a quoted field).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.ordering import number_rows
from gavel.sources.schemas import DISPLAY_HEADERS, REPORT_COLUMNS

CRLF = "\r\n"


def csv_field(value: Column) -> Column:
    """One CSV field: quoted (inner quotes doubled) only when it must be; NULL is empty."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(value, F.lit("")))


def csv_line(columns: Sequence[str]) -> Column:
    """The CSV text of one row (without its line end)."""
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])


def header_text(headers: Sequence[str] = DISPLAY_HEADERS) -> str:
    def field(h: str) -> str:
        return f'"{h.replace(chr(34), chr(34) * 2)}"' if any(ch in h for ch in ',"\r\n') else h
    return ",".join(field(h) for h in headers)


def as_lines(rows: DataFrame, line_no: str = "line_no", group: str | None = None,
             columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Rows with a line number turned into (group, line_no, text), header as line 0.

    With ``group`` every group gets its own header line.
    """
    body = rows.select(*([group] if group else []), F.col(line_no).alias("line_no"),
                       csv_line(columns).alias("text"))
    header = F.lit(header_text())
    if group:
        heads = rows.select(group).distinct().select(group, F.lit(0).cast("bigint").alias("line_no"),
                                                      header.alias("text"))
    else:
        heads = rows.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("line_no"),
                                                  header.alias("text"))
    return heads.unionByName(body)


def write_lines(lines: DataFrame, path: str, group: str | None = None,
                single_file: bool = True) -> None:
    """Write (group, line_no, text) lines as CRLF text files, overwriting ``path`` whole.

    With ``group``, one file per group under ``<path>/<group>=<value>/``;
    all of a group's lines go to one task, as one file must. Without it the
    lines go to one file. With ``single_file=False`` lines are range
    partitioned instead, so a large report (or group) is written by many
    tasks as ordered part files whose names follow line order.
    """
    if group:
        if single_file:
            out = lines.repartition(F.col(group))
        else:
            n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            out = lines.repartitionByRange(n, group, "line_no")
        out = out.sortWithinPartitions(group, "line_no")
        out.select("text", group).write.mode("overwrite").option("lineSep", CRLF) \
            .partitionBy(group).text(path)
        return
    if single_file:
        out = lines.repartition(1).sortWithinPartitions("line_no")
    else:
        n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = lines.repartitionByRange(n, "line_no").sortWithinPartitions("line_no")
    out.select("text").write.mode("overwrite").option("lineSep", CRLF).text(path)


def read_lines(spark: SparkSession, path: str, group: str | None = None) -> DataFrame:
    """Read CRLF text files back as (group, line_no, text), line_no from 1 per file group."""
    reader = spark.read.option("lineSep", CRLF)
    if group:
        reader = reader.schema(T.StructType([T.StructField("value", T.StringType()),
                                             T.StructField(group, T.StringType())]))
    raw = reader.text(path)
    placed = raw.select(*([group] if group else []), F.col("value").alias("text"),
                        F.input_file_name().alias("_file"),
                        F.input_file_block_start().alias("_block"),
                        F.monotonically_increasing_id().alias("_pos"))
    order = ([F.col(group)] if group else []) + [F.col("_file"), F.col("_block"), F.col("_pos")]
    numbered = number_rows(placed, order, name="_n")
    if not group:
        return numbered.select(F.col("_n").alias("line_no"), "text")
    firsts = numbered.groupBy(group).agg(F.min("_n").alias("_first"))
    return numbered.join(F.broadcast(firsts), group).select(
        group, (F.col("_n") - F.col("_first") + 1).alias("line_no"), "text")


# Parser options for the old baseline dialect.
SNAPSHOT_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class SnapshotHeaderError(ValueError):
    """A CSV snapshot's header is missing or differs from the 13 report headers."""


def _breaks_quotes() -> Column:
    """Whether a line has an odd number of quotes, so that a quoted field begins or ends on another line."""
    return F.length(F.regexp_replace("text", '[^"]+', "")) % 2 == 1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CRLF text files as ``text``, each whole, read by many tasks even from one file.

    Most files have one record per line. Only where a quoted field holds a
    CRLF are the lines numbered: of the lines with an odd number of quotes,
    every first one begins a record that the next one ends.
    """
    lines = spark.read.option("lineSep", CRLF).text(path).withColumnRenamed("value", "text")
    if lines.where(_breaks_quotes()).isEmpty():
        return lines
    numbered = read_lines(spark, path)
    ends = number_rows(numbered.where(_breaks_quotes()).select("line_no"), [F.col("line_no")], name="nth")
    broken = ends.groupBy(F.ceil(F.col("nth") / 2)).agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")) \
        .select("first", F.explode(F.sequence("first", "last")).alias("line_no"))
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return numbered.join(broken, "line_no", "left").groupBy(F.coalesce("first", "line_no")) \
        .agg(F.array_join(pieces.getField("text"), CRLF).alias("text")).select("text")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV snapshot into the 13 report text columns; empty fields become ''.

    The snapshot is one file or several ordered parts. Its first file must
    start with exactly the 13 display names in order, and no file may be
    empty, else the read fails. Quoted fields lose their quotes and doubled
    quotes become one.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("f"), "length") \
        .agg(F.min("f").alias("first"), F.min("length").alias("least")).first()
    if not files["least"]:
        raise SnapshotHeaderError(f"snapshot has no header: {path} has no file or an empty one")
    first = spark.read.option("lineSep", CRLF).text(files["first"]).first()["value"]
    if first != header_text():
        raise SnapshotHeaderError(f"snapshot header differs from the report headers: {first!r}")
    schema = ", ".join(f"{c} string" for c in REPORT_COLUMNS)
    # Later parts have no header, so it is told from the rows by its content.
    records = read_records(spark, path).where(~F.col("text").isin("", header_text()))
    return records.select(F.from_csv("text", schema, SNAPSHOT_READ_OPTIONS).alias("row")).select("row.*").fillna("")
