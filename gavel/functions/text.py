"""Text column rules: vendor display names, single-line notes, sale types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(company: Column, title: Column, first: Column, last: Column) -> Column:
    """A client's display name.

    The company name with spaces trimmed (only U+0020; tabs and no-break
    spaces are kept) when it is not blank; otherwise title, first name and
    surname joined by single spaces and trimmed. The personal form is NULL
    when any of its three parts is NULL, as string concatenation is in SQL.
    """
    company_trimmed = F.trim(company)
    personal = F.trim(F.concat(title, F.lit(" "), first, F.lit(" "), last))
    return F.when(company_trimmed.isNotNull() & (company_trimmed != F.lit("")),
                  company_trimmed).otherwise(personal)


def single_line(notes: Column) -> Column:
    """Remove line feeds and turn carriage returns into spaces (CR LF -> one space)."""
    return F.translate(notes, "\r\n", " ")


def sale_type(sale_no: Column) -> Column:
    """The first two characters of a sale number, exactly as stored."""
    return F.substring(sale_no, 1, 2)


def name_key(name: Column) -> Column:
    """A display name folded for matching: lower case, white-space runs made one space, trimmed."""
    folded = F.regexp_replace(F.lower(name), "[\\s\\u00A0]+", " ")
    return F.trim(folded)
