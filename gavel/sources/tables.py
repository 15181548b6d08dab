"""Reading the accounts tables from Parquet with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gavel.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source's stored columns do not match the declared schema."""


def read_table(spark: SparkSession, source_dir: str, name: str, strict: bool = True,
               whole: bool = False) -> DataFrame:
    """Read one table ``<source_dir>/<name>.parquet`` with its declared schema.

    With ``strict`` the stored column names and types are checked against the
    declaration on every read, so a changed source fails loudly instead of
    producing NULL columns. With ``whole`` a column that isn't declared is a
    mismatch too.
    """
    schema = SOURCE_SCHEMAS[name]
    path = os.path.join(source_dir, f"{name}.parquet")
    if strict:
        stored_types = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        problems = [
            f"{f.name}: declared {f.dataType.simpleString()}, stored "
            f"{stored_types[f.name].simpleString() if f.name in stored_types else 'missing'}"
            for f in schema.fields
            if stored_types.get(f.name) != f.dataType
        ]
        if whole:
            problems += [f"{c}: not declared" for c in stored_types if c not in schema.names]
        if problems:
            raise SchemaMismatch(f"{name} does not match its schema: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def stream_path(source_dir: str, name: str) -> str:
    """The path from which a stream reads one table, be it a single file or a folder of part files.

    Streams take a single file only by a pattern, so the last letter of the
    name stands in brackets.
    """
    return os.path.join(source_dir, f"{name}.parque[t]")


@dataclass(frozen=True)
class Sources:
    """The accounts tables one report run reads."""

    statements: DataFrame
    sales: DataFrame
    clients: DataFrame
    payments: DataFrame
    lines: DataFrame
    lots: DataFrame
    vat_rates: DataFrame

    def replace(self, **changes: DataFrame) -> "Sources":
        values = {**self.__dict__, **changes}
        return Sources(**values)


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The seven report sources from a folder of Parquet tables."""
    return Sources(
        statements=read_table(spark, source_dir, "statements"),
        sales=read_table(spark, source_dir, "sale_details"),
        clients=read_table(spark, source_dir, "client_accounts"),
        payments=read_table(spark, source_dir, "statement_payments"),
        lines=read_table(spark, source_dir, "statement_lines"),
        lots=read_table(spark, source_dir, "lot_details"),
        vat_rates=read_table(spark, source_dir, "vat_rates"),
    )
