"""Source jobs: landing the accounts tables with checks and copying them without personal data, as (spark, source_dir) jobs."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from gavel.plans.report_jobs import paid_statements
from gavel.session import scratch_dir
from gavel.sources.landing import land_sources
from gavel.sources.masked import write_masked_copies


def source_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the seven sources in a fresh folder and return the failing-row counts per check."""
    return land_sources(spark, source_dir, scratch_dir(spark, "landing"))


def masked_extract(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Write copies of the tables without personal data and return the payment report of the copies.

    Pass the same secret ``key`` to give vendors the same replacements as in
    an earlier extract; without one, a new key is made up and forgotten.
    """
    copies = scratch_dir(spark, "masked")
    write_masked_copies(spark, source_dir, copies, key or secrets.token_hex(32))
    return paid_statements(spark, copies)


def _reference_sql() -> dict[str, str]:
    from gavel.functions import reference_sql as Q

    ds = Q.uk_date("statement_date")
    return {
        "source_landing": f"""
SELECT 'statements' AS table_name, 'bad_date' AS check_name,
       count(*) FILTER (WHERE statement_date IS NOT NULL AND trim(statement_date, ' ') <> ''
                        AND {ds} IS NULL) AS rows FROM statements
UNION ALL SELECT 'statements', 'unknown_vendor', count(*) FROM statements s
  WHERE NOT EXISTS (SELECT 1 FROM client_accounts c WHERE c.client_ref = s.vendor_ref)
UNION ALL SELECT 'statements', 'unknown_sale', count(*) FROM statements s
  WHERE NOT EXISTS (SELECT 1 FROM sale_details d WHERE d.sale_id = s.sale_id)
UNION ALL SELECT 'statement_payments', 'unknown_statement', count(*) FROM statement_payments p
  WHERE NOT EXISTS (SELECT 1 FROM statements s WHERE s.statement_no = p.statement_no)
UNION ALL SELECT 'statement_payments', 'null_amount', count(*) FILTER (WHERE amount IS NULL)
  FROM statement_payments
UNION ALL SELECT 'statement_payments', 'null_method', count(*) FILTER (WHERE method IS NULL)
  FROM statement_payments
UNION ALL SELECT 'statement_payments', 'repeated',
  coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM statement_payments
  GROUP BY statement_no, pay_date, method, amount, entered_at)
UNION ALL SELECT 'statement_lines', 'repeated',
  coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM statement_lines
  GROUP BY statement_no, lot_no, hammer)
UNION ALL SELECT 'statement_lines', 'unknown_lot', count(*) FROM statement_lines l
  LEFT JOIN statements s ON s.statement_no = l.statement_no
  WHERE NOT EXISTS (SELECT 1 FROM lot_details t WHERE t.sale_id = s.sale_id AND t.lot_no = l.lot_no)
UNION ALL SELECT 'lot_details', 'unknown_vat', count(*) FROM lot_details t
  WHERE t.vat_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vat_rates v WHERE v.vat_id = t.vat_id)
""",
    }


REFERENCE_SQL = _reference_sql()
