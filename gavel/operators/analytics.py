"""Accounts analytics over the auction tables: settlement, ledgers, checks and summaries.

All are grouped aggregations or joins that combine partially before their
shuffles, so a large sale or a trade vendor holding a large share of the
rows does not make one hot task. Top-k reports use a ranking window with a
rank filter, which Spark plans as a group limit applied before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.dates import parse_uk_date
from gavel.functions.text import display_name, name_key, sale_type
from gavel.operators.payments import bucket_sums, method_bucket
from gavel.sources.schemas import MONEY_SUM


def _money_sum(col: str | Column, name: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM).alias(name)


def _count(name: str) -> Column:
    return F.count(F.lit(1)).cast("bigint").alias(name)


def sold_lots_with_type(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """Sold lots (a hammer price recorded) joined to their sale, with its sale type."""
    sold = lots.where(F.col("hammer_ex_vat").isNotNull())
    return sold.join(sales.select("sale_id", "sale_no", "sale_date"), "sale_id") \
        .withColumn("sale_type", sale_type(F.col("sale_no")))


def sale_settlement_summary(sales: DataFrame, lots: DataFrame, statements: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """Per sale: lots offered and sold, hammer, statements raised, amount due and paid."""
    lot_sums = lots.groupBy("sale_id").agg(
        _count("lots_offered"), F.count("hammer_ex_vat").cast("bigint").alias("lots_sold"),
        _money_sum("hammer_ex_vat", "hammer"))
    st_sums = statements.groupBy("sale_id").agg(_count("statements"),
                                                _money_sum("total", "total_due"))
    paid = (payments.groupBy("statement_no").agg(F.sum("amount").alias("_paid"))
            .join(statements.select("statement_no", "sale_id"), "statement_no")
            .groupBy("sale_id").agg(_money_sum("_paid", "paid")))
    out = (sales.select("sale_id", "sale_no").join(lot_sums, "sale_id", "left")
           .join(st_sums, "sale_id", "left").join(paid, "sale_id", "left"))
    return out.select(
        "sale_id", "sale_no", F.coalesce("lots_offered", F.lit(0)).cast("bigint").alias("lots_offered"),
        F.coalesce("lots_sold", F.lit(0)).cast("bigint").alias("lots_sold"), "hammer",
        F.coalesce("statements", F.lit(0)).cast("bigint").alias("statements"), "total_due", "paid")


def sell_through_by_type(sales: DataFrame, lots: DataFrame) -> DataFrame:
    """Per sale type: lots offered, sold and the sold share."""
    typed = lots.join(sales.select("sale_id", "sale_no"), "sale_id") \
        .withColumn("sale_type", sale_type(F.col("sale_no")))
    counts = typed.groupBy("sale_type").agg(
        _count("offered"), F.count("hammer_ex_vat").cast("bigint").alias("sold"))
    return counts.withColumn("rate", F.col("sold").cast("double") / F.col("offered"))


PAYMENT_COLUMNS = ["statement_no", "pay_date", "method", "amount", "entered_at"]


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payment rows keyed in more than once: equal in all five columns (NULL equal to NULL)."""
    groups = payments.groupBy(*PAYMENT_COLUMNS).agg(_count("copies"))
    return groups.where(F.col("copies") > 1)


def unknown_vendor_statements(statements: DataFrame, clients: DataFrame) -> DataFrame:
    """Vendors referenced by statements but missing from the client records."""
    # Summed first: a vendor with many statements then is one row in the join.
    sums = statements.groupBy("vendor_ref").agg(
        _count("statements"), _money_sum("total", "total"),
        _money_sum("left_to_pay", "left_to_pay"))
    return sums.join(clients.select(F.col("client_ref").alias("vendor_ref")), "vendor_ref", "left_anti")


def statement_date_form(text: Column) -> Column:
    """How a statement date was keyed: the first of nine forms that fits."""
    stripped = F.trim(text)
    return (F.when(text.isNull(), F.lit("null"))
            .when(stripped == F.lit(""), F.lit("empty"))
            .when(parse_uk_date(text).isNull(), F.lit("invalid"))
            .when(stripped != text, F.lit("padded"))
            .when(text.contains(":"), F.lit("with_time"))
            .when(text.rlike("^[0-9]{4}"), F.lit("iso"))
            .when(text.rlike("[A-Za-z]"), F.lit("month_name"))
            .when(text.rlike("^[0-9]{2}/[0-9]{2}/"), F.lit("dd/MM/yyyy"))
            .otherwise(F.lit("d/M/yyyy")))


def statement_date_quality(statements: DataFrame) -> DataFrame:
    return statements.groupBy(statement_date_form(F.col("statement_date")).alias("form")) \
        .agg(_count("statements"))


def payment_method_spellings(payments: DataFrame) -> DataFrame:
    """Every stored method spelling with its bucket, row count and amount."""
    return payments.groupBy("method").agg(_count("payments"), _money_sum("amount", "amount")) \
        .select("method", method_bucket(F.col("method")).alias("bucket"), "payments", "amount")


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition by ``order``, numbered 1..k in ``name``.

    The rank filter lets Spark cut each group to k rows in every map task
    before the shuffle, so even a group holding most rows ships only k rows
    per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def top_vendors_bank_transfer(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest bank-transfer sums in a report."""
    per_vendor = report.groupBy("vendor_ref").agg(
        F.max("account_name").alias("display_name"), _money_sum("bank_transfer", "bank_transfer"))
    best = per_vendor.orderBy(F.col("bank_transfer").desc_nulls_last(),
                              F.col("vendor_ref").asc()).limit(k)
    return top_k(best, [], [F.col("bank_transfer").desc_nulls_last(), F.col("vendor_ref")], k) \
        .select("rank", "vendor_ref", "display_name", "bank_transfer")


def top_lots_by_hammer(sales: DataFrame, lots: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest hammer prices in each sale type."""
    sold = sold_lots_with_type(lots, sales)
    order = [F.col("hammer_ex_vat").desc(), F.col("sale_id"), F.col("lot_no")]
    return top_k(sold, ["sale_type"], order, k).select(
        "sale_type", "rank", "sale_id", "lot_no", "hammer_ex_vat", "description")


def payment_lag_by_sale_type(payments: DataFrame, statements: DataFrame,
                             sales: DataFrame) -> DataFrame:
    """Days from sale to payment, per sale type: payments, mean and max lag."""
    dated = sales.where(F.col("sale_date").isNotNull()).select("sale_id", "sale_no", "sale_date")
    rows = (payments.select("statement_no", "pay_date")
            .join(statements.select("statement_no", "sale_id"), "statement_no")
            .join(dated, "sale_id"))
    lag = F.datediff(F.to_date("pay_date"), F.to_date("sale_date"))
    return rows.groupBy(sale_type(F.col("sale_no")).alias("sale_type")).agg(
        _count("payments"), F.avg(lag).cast("double").alias("mean_lag"),
        F.max(lag).cast("int").alias("max_lag"))


def monthly_method_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.date_format("pay_date", "yyyy-MM").alias("month"),
                            method_bucket(F.col("method")).alias("bucket")) \
        .agg(_count("payments"), _money_sum("amount", "amount"))


def sale_number_collisions(sales: DataFrame) -> DataFrame:
    """Sale numbers (compared exactly) shared by more than one sale, with their sale ids."""
    groups = sales.groupBy("sale_no").agg(_count("sales"),
                                          F.array_sort(F.collect_list("sale_id")).alias("sale_ids"))
    return groups.where(F.col("sales") >= 2)


def unknown_vat_rate_lots(lots: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """Lots whose VAT rate is NULL or unknown, per vat_id: count and hammer."""
    unknown = lots.join(F.broadcast(vat_rates.select("vat_id")), "vat_id", "left_anti")
    return unknown.groupBy("vat_id").agg(_count("lots"), _money_sum("hammer_ex_vat", "hammer"))


def vendor_name_variants(clients: DataFrame) -> DataFrame:
    """Client records whose display names match after case and white-space folding."""
    keyed = clients.select("client_ref", name_key(display_name(
        F.col("company_name"), F.col("title"), F.col("first_name"), F.col("surname"))).alias("name_key"))
    keyed = keyed.where(F.col("name_key").isNotNull() & (F.col("name_key") != F.lit("")))
    groups = keyed.groupBy("name_key").agg(
        _count("clients"), F.array_sort(F.collect_list("client_ref")).alias("client_refs"))
    return groups.where(F.col("clients") >= 2)


def approx_vendors_per_type(statements: DataFrame, sales: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vendors per sale type (HyperLogLog++, relative error ``rsd``)."""
    typed = statements.join(sales.select("sale_id", "sale_no"), "sale_id")
    return typed.groupBy(sale_type(F.col("sale_no")).alias("sale_type")).agg(
        F.approx_count_distinct("vendor_ref", rsd).cast("double").alias("vendors"))


# The sketch returns the value at rank ceil(q * n); asking for q minus half
# the rank tolerance centres the answer's rank on q instead of just above it.
RANK_CENTRING = 0.005


def approx_hammer_quantiles(sales: DataFrame, lots: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 hammer price of sold lots per sale type.

    One pass with a mergeable quantile sketch per type (partial aggregation
    before the shuffle); each answer is one of the type's prices.
    """
    sold = sold_lots_with_type(lots, sales)
    q = F.percentile_approx("hammer_ex_vat", [p - RANK_CENTRING for p in (0.5, 0.9, 0.99)],
                            accuracy)
    agg = sold.groupBy("sale_type").agg(_count("lots"), q.alias("_q"))
    return agg.select("sale_type", "lots", *[F.col("_q")[i].cast("double").alias(n)
                                              for i, n in enumerate(["p50", "p90", "p99"])])


def approx_payment_median(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median payment amount per method bucket, with exact counts."""
    rows = payments.where(F.col("amount").isNotNull())
    return rows.groupBy(method_bucket(F.col("method")).alias("bucket")).agg(
        _count("payments"),
        F.percentile_approx("amount", 0.5 - RANK_CENTRING, accuracy).cast("double")
        .alias("median_amount"))


def audit_sample(report: DataFrame, fraction: float = 0.05, seed: int = 20260701) -> DataFrame:
    """Keep each report row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key, so the same seed gives
    the same sample however the data is partitioned or retried.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("statement_no"), F.col("payment_date")),
                  F.lit(scale)) / F.lit(float(scale))
    return report.where(draw < F.lit(fraction)).select(
        "statement_no", "payment_date", "sale_no", "vendor_ref", "bank_transfer")


def vendor_payment_ledger(statements: DataFrame, clients: DataFrame,
                          payments: DataFrame) -> DataFrame:
    """Per vendor: statements, amounts due and outstanding, and payments by bucket."""
    st = statements.groupBy("vendor_ref").agg(
        _count("statements"), _money_sum("total", "total"),
        _money_sum("left_to_pay", "left_to_pay"))
    paid = (payments.groupBy("statement_no").agg(*bucket_sums(F.col("method"), F.col("amount")))
            .join(statements.select("statement_no", "vendor_ref"), "statement_no")
            .groupBy("vendor_ref").agg(
                F.sum("cheque_total").alias("cheque_paid"), F.sum("contra_total").alias("contra_paid"),
                F.sum("other_total").alias("other_paid")))
    names = clients.select(F.col("client_ref").alias("vendor_ref"), display_name(
        F.col("company_name"), F.col("title"), F.col("first_name"),
        F.col("surname")).alias("display_name"))
    out = st.join(paid, "vendor_ref", "left").join(names, "vendor_ref", "left")
    zero = F.lit(0)
    return out.select(
        "vendor_ref", "display_name", "statements", "total", "left_to_pay",
        *[F.coalesce(F.col(c), zero).cast(MONEY_SUM).alias(c)
          for c in ("cheque_paid", "contra_paid", "other_paid")])


AGE_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")]


def outstanding_ageing(statements: DataFrame, as_of: dt.date) -> DataFrame:
    """Outstanding balances aged by statement date at ``as_of``."""
    owed = statements.where(F.col("left_to_pay") > F.lit(0))
    age = F.datediff(F.lit(as_of), parse_uk_date(F.col("statement_date")))
    bucket = F.when(age.isNull(), F.lit("undated"))
    for upper, label in AGE_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit("181+"))
    return owed.groupBy(bucket.alias("bucket")).agg(
        _count("statements"), _money_sum("left_to_pay", "left_to_pay"))


def unpaid_statements(statements: DataFrame, payments: DataFrame) -> DataFrame:
    due = statements.where(F.col("total") > F.lit(0))
    return due.join(payments.select("statement_no"), "statement_no", "left_anti").select(
        "statement_no", "vendor_ref", "total", "left_to_pay")


def paid_per_statement(payments: DataFrame) -> DataFrame:
    """Sum of non-NULL payment amounts per statement: every row, method and reversal."""
    return payments.groupBy("statement_no").agg(_money_sum("amount", "paid"))


def overpaid_statements(statements: DataFrame, payments: DataFrame) -> DataFrame:
    paid = paid_per_statement(payments)
    rows = statements.where(F.col("total").isNotNull()).join(paid, "statement_no")
    over = rows.where(F.col("paid") > F.col("total"))
    return over.select("statement_no", "total", "paid",
                       (F.col("paid") - F.col("total")).cast(MONEY_SUM).alias("excess"))


def payment_reconciliation(statements: DataFrame, payments: DataFrame) -> DataFrame:
    paid = paid_per_statement(payments)
    rows = statements.where(F.col("total").isNotNull()).join(paid, "statement_no", "left")
    paid_col = F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY_SUM)
    expected = (F.col("total") - paid_col).cast(MONEY_SUM)
    return rows.select(
        "statement_no", "total", paid_col.alias("paid"), expected.alias("expected_left"),
        "left_to_pay",
        F.coalesce(F.col("left_to_pay") == expected, F.lit(False)).alias("in_step"))


def stored_vs_net_total(statements: DataFrame, net_totals: DataFrame) -> DataFrame:
    rows = statements.select("statement_no", "total").join(net_totals, "statement_no")
    differ = rows.where(F.col("total").isNotNull() & F.col("net_total").isNotNull()
                        & (F.col("total") != F.col("net_total")))
    return differ.select("statement_no", "total", "net_total",
                         (F.col("total") - F.col("net_total")).cast(MONEY_SUM).alias("difference"))


def vat_by_month(lots: DataFrame, sales: DataFrame) -> DataFrame:
    sold = sold_lots_with_type(lots, sales)
    return sold.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        _count("lots"), _money_sum("hammer_ex_vat", "hammer_ex_vat"),
        _money_sum("hammer_vat", "hammer_vat"), _money_sum("commission_ex_vat", "commission_ex_vat"),
        _money_sum("commission_vat", "commission_vat"))


def commission_by_sale_type(lots: DataFrame, sales: DataFrame) -> DataFrame:
    sold = sold_lots_with_type(lots, sales)
    agg = sold.groupBy("sale_type").agg(
        _count("lots"), _money_sum("hammer_ex_vat", "hammer"),
        _money_sum("commission_ex_vat", "commission"), _money_sum("commission_vat", "commission_vat"))
    rate = F.when(F.col("hammer") != F.lit(0),
                  F.col("commission").cast("double") / F.col("hammer").cast("double"))
    return agg.withColumn("rate", rate)


def sale_payment_progress(sales: DataFrame, statements: DataFrame,
                          payments: DataFrame) -> DataFrame:
    """Per sale: amount due to its vendors and what has been paid, by method, with the paid share.

    The share is everything paid, by whatever method or none, over the amount
    due (NULL when nothing is due).
    """
    due = statements.groupBy("sale_id").agg(_money_sum("total", "total_due"))
    per_statement = payments.groupBy("statement_no").agg(
        *bucket_sums(F.col("method"), F.col("amount")), F.sum("amount").alias("amount"))
    paid = (per_statement.join(statements.select("statement_no", "sale_id"), "statement_no")
            .groupBy("sale_id").agg(F.sum("other_total").alias("bank_paid"),
                                    F.sum("cheque_total").alias("cheque_paid"),
                                    F.sum("contra_total").alias("contra_paid"),
                                    F.sum("amount").alias("all_paid")))
    out = sales.select("sale_id", "sale_no").join(due, "sale_id", "left") \
        .join(paid, "sale_id", "left")
    sums = [F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c)
            for c in ("bank_paid", "cheque_paid", "contra_paid")]
    share = F.when(F.col("total_due") > F.lit(0),
                   F.coalesce("all_paid", F.lit(0)).cast("double") / F.col("total_due").cast("double"))
    return out.select("sale_id", "sale_no", "total_due", *sums, share.alias("paid_share"))


def vendor_statement_history(statements: DataFrame, payments: DataFrame) -> DataFrame:
    """Per vendor, its statements in date order with the running amount outstanding.

    Statements are ordered by their read statement date (undated last), then
    number. ``outstanding`` is the running sum of left_to_pay (NULLs
    skipped), ``seq`` the statement's place in the vendor's history and
    ``first_paid`` the day of its first recorded payment. The running values
    come from a range-partitioned pass, so a trade vendor with a large share
    of the statements is spread over many tasks.
    """
    from gavel.operators.ordering import running_in_order

    first_paid = payments.groupBy("statement_no").agg(
        F.to_date(F.min("pay_date")).alias("first_paid"))
    rows = statements.select(
        "vendor_ref", "statement_no", parse_uk_date(F.col("statement_date")).alias("statement_date"),
        "total", "left_to_pay").join(first_paid, "statement_no", "left")
    order = [F.col("statement_date").asc_nulls_last(), F.col("statement_no")]
    history = running_in_order(rows, "vendor_ref", order, "left_to_pay", name="outstanding")
    return history.select(
        "vendor_ref", F.col("outstanding_position").cast("bigint").alias("seq"), "statement_no",
        "statement_date", "total", "left_to_pay", "first_paid",
        F.col("outstanding").cast(MONEY_SUM).alias("outstanding"))
