"""How much longer vendors of open statements will wait to be paid, given how long they have waited.

Past statements give the chance of a first payment on each day after the
statement date, among those still open by then. Statements that are open today
count up to their present age, so slow payments aren't left out and those that
never come lower the chances. Each sale type has its own table, pulled toward
that of all types where it has few statements.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.dates import as_datetime, parse_uk_date
from gavel.functions.text import sale_type
from gavel.sources.tables import Sources

#: Ages over this many days share one estimate.
LONGEST_DAYS = 180
#: A sale type's own figures weigh as much as those of all types once this many statements are open.
PRIOR_STATEMENTS = 200.0
#: The period that the chance of payment refers to.
SOON_DAYS = 30


def waits(src: Sources, as_of: dt.datetime | dt.date | str) -> DataFrame:
    """One row per statement with a readable date: its days to the first payment, or its age if it has none yet."""
    today = F.lit(as_datetime(as_of).date())
    statements = src.statements.select("statement_no", "sale_id", "vendor_ref",
                                       parse_uk_date(F.col("statement_date")).alias("statement_day"))
    first = src.payments.groupBy("statement_no").agg(F.min(F.to_date("pay_date")).alias("first_paid")) \
        .where(F.col("first_paid") <= today)
    end = F.coalesce("first_paid", today)
    return statements.where(F.col("statement_day") <= today).join(src.sales.select("sale_id", "sale_no"), "sale_id") \
        .join(first, "statement_no", "left").select(
            "statement_no", "vendor_ref", F.coalesce(sale_type(F.col("sale_no")), F.lit("")).alias("sale_type"), "statement_day",
            F.greatest(F.datediff(end, "statement_day"), F.lit(0)).alias("days"), F.col("first_paid").isNotNull().alias("paid"))


def fit_waits(observed: DataFrame, soon: int = SOON_DAYS) -> DataFrame:
    """(sale_type, age, chance_soon, further_days) for statements still open at each age.

    ``chance_soon`` is the chance of a first payment within ``soon`` days,
    ``further_days`` the mean wait from now of those that are paid within
    LONGEST_DAYS of their date, NULL if none is. The table has one row per
    sale type and age, however many statements there are.
    """
    last = LONGEST_DAYS + soon
    ended = observed.groupBy("sale_type", F.least("days", F.lit(last)).alias("age")) \
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if((F.col("days") <= last) & F.col("paid")).alias("paid"))
    grid = observed.select("sale_type").distinct().withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(last))))
    by_age = Window.partitionBy("sale_type").orderBy("age")
    onward = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    table = grid.join(ended, ["sale_type", "age"], "left").fillna(0, ["ended", "paid"]).withColumn("open", F.sum("ended").over(onward))
    all_types = Window.partitionBy("age")
    usual = F.sum("paid").over(all_types) / F.greatest(F.sum("open").over(all_types), F.lit(1))
    rate = (F.col("paid") + PRIOR_STATEMENTS * usual) / (F.col("open") + PRIOR_STATEMENTS)
    left = F.exp(F.sum(F.log(1 - F.least("rate", F.lit(0.999999)))).over(by_age))
    later = by_age.rowsBetween(1, Window.unboundedFollowing)
    return table.withColumn("rate", rate).withColumn("left", left) \
        .withColumn("paid_now", F.coalesce(F.lag("left").over(by_age), F.lit(1.0)) - F.col("left")) \
        .withColumn("chance_soon", 1 - F.lead("left", soon).over(by_age) / F.col("left")) \
        .withColumn("further_days", F.try_divide(F.sum(F.col("paid_now") * F.col("age")).over(later), F.sum("paid_now").over(later)) - F.col("age")) \
        .where(F.col("age") <= LONGEST_DAYS).select("sale_type", "age", "chance_soon", "further_days")


def score_open(observed: DataFrame, table: DataFrame) -> DataFrame:
    """Open statements with how long they have waited, and what to expect from now on."""
    waiting = observed.where(~F.col("paid")).withColumn("age", F.least("days", F.lit(LONGEST_DAYS)))
    return waiting.join(F.broadcast(table), ["sale_type", "age"]).select(
        "statement_no", "vendor_ref", "sale_type", "statement_day", F.col("days").alias("days_open"),
        F.col("further_days").alias("expected_further_days"), F.col("chance_soon").alias("chance_of_payment"))


@dataclass(frozen=True)
class HeldOutError:
    """Mean squared errors on statements that the model did not see, and those of a constant."""

    chance: float
    constant_chance: float
    days: float
    constant_days: float


def held_out_error(observed: DataFrame, ages: tuple[int, ...] = (0, 5, 10, 20, 40, 60), soon: int = SOON_DAYS) -> HeldOutError:
    """Fit on four fifths of the statements and look at the others at several ages, while they were open.

    The constants are the share of all statements paid within ``soon`` days
    and the mean wait, both of the statements that the model was fitted to.
    """
    draw = F.pmod(F.xxhash64(F.lit(7), F.col("statement_no")), F.lit(5))
    seen, unseen = observed.where(draw > 0), observed.where(draw == 0)
    known = F.col("paid") | (F.col("days") >= soon)
    constant = seen.agg(F.avg(F.when(known, (F.col("paid") & (F.col("days") <= soon)).cast("double"))).alias("share"),
                        F.avg(F.when(F.col("paid"), F.col("days"))).alias("wait")).first()
    looks = unseen.withColumn("age", F.explode(F.array(*[F.lit(a) for a in ages]))).where(F.col("days") > F.col("age")) \
        .join(F.broadcast(fit_waits(seen, soon)), ["sale_type", "age"])
    further = F.col("days") - F.col("age")
    soon_paid = (F.col("paid") & (further <= soon)).cast("double")
    decided = F.col("paid") | (further >= soon)
    errors = [F.avg(F.when(decided, F.pow(F.col("chance_soon") - soon_paid, 2))),
              F.avg(F.when(decided, F.pow(F.lit(constant.share) - soon_paid, 2))),
              F.avg(F.when(F.col("paid"), F.pow(F.col("further_days") - further, 2))),
              F.avg(F.when(F.col("paid"), F.pow(F.lit(constant.wait) - further, 2)))]
    return HeldOutError(*looks.agg(*errors).first())
