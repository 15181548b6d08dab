"""Payment-method buckets and per-(statement, payment date) sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.sources.schemas import MONEY_SUM

# Method spellings (compared lower-cased, trailing spaces ignored) that are
# not bank transfers: cheques, and contra or cross-account (xko) settlements.
CHEQUE_METHODS = ("cheque",)
CONTRA_METHODS = ("contra", "xko")


def method_key(method: Column) -> Column:
    """The method as compared: lower case, trailing spaces dropped, leading kept."""
    return F.lower(F.rtrim(method))


def method_bucket(method: Column) -> Column:
    """'cheque', 'contra', 'other' (bank transfer and anything else) or 'none' for NULL."""
    key = method_key(method)
    return (F.when(key.isNull(), F.lit("none"))
            .when(key.isin(*CHEQUE_METHODS), F.lit("cheque"))
            .when(key.isin(*CONTRA_METHODS), F.lit("contra"))
            .otherwise(F.lit("other")))


def _bucket_sum(condition: Column, amount: Column, name: str) -> Column:
    # A row outside the bucket adds 0; a NULL amount inside it adds nothing,
    # so a bucket is NULL only when every row of the group added nothing.
    return F.sum(F.when(condition, amount).otherwise(F.lit(0))).cast(MONEY_SUM).alias(name)


def bucket_sums(method: Column, amount: Column) -> list[Column]:
    """The cheque, contra and other (bank-transfer) sums as aggregate columns."""
    key = method_key(method)
    not_listed = ~key.isin(*CHEQUE_METHODS, *CONTRA_METHODS)
    return [
        _bucket_sum(key.isin(*CHEQUE_METHODS), amount, "cheque_total"),
        _bucket_sum(key.isin(*CONTRA_METHODS), amount, "contra_total"),
        _bucket_sum(not_listed, amount, "other_total"),
    ]


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per (statement_no, pay_date as stored): cheque, contra and other sums.

    Repeated rows count each time. The aggregate runs partially before the
    shuffle, so a statement with many payments does not make a hot task.
    """
    return (payments.groupBy("statement_no", "pay_date")
            .agg(*bucket_sums(F.col("method"), F.col("amount"))))


def bank_paid_only(totals: DataFrame) -> DataFrame:
    """Payment groups whose bank-transfer sum is non-NULL and not zero (negatives stay)."""
    return (totals.where(F.col("other_total") != F.lit(0))
            .select("statement_no", "pay_date", F.col("other_total").alias("bank_transfer")))


# Reference SQL (DuckDB) for the payment sums, used by tests.
PAYMENTS_BY_METHOD_SQL = """
SELECT statement_no, pay_date,
       CAST(sum(CASE WHEN k = 'cheque' THEN amount ELSE 0 END) AS DECIMAL(38,4)) AS cheque_total,
       CAST(sum(CASE WHEN k IN ('contra', 'xko') THEN amount ELSE 0 END) AS DECIMAL(38,4)) AS contra_total,
       CAST(sum(CASE WHEN k NOT IN ('cheque', 'contra', 'xko') THEN amount ELSE 0 END) AS DECIMAL(38,4)) AS other_total
FROM (SELECT *, lower(rtrim(method, ' ')) AS k FROM statement_payments)
GROUP BY statement_no, pay_date
"""

BANK_PAID_ONLY_SQL = f"""
SELECT statement_no, pay_date, other_total AS bank_transfer
FROM ({PAYMENTS_BY_METHOD_SQL})
WHERE other_total <> 0
"""
