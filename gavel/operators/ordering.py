"""Report order and consecutive line numbers without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import checkpoint_root, stored


def report_order_columns() -> list[Column]:
    """Report order: sale date (NULL first), sale number by code point, statement, payment date."""
    return [
        F.col("sale_date").asc_nulls_first(),
        F.col("sale_no").asc_nulls_first(),
        F.col("statement_no").asc_nulls_first(),
        F.col("payment_date").asc_nulls_first(),
    ]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "line_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following a total ``order``, computed in parallel.

    A ``row_number()`` over an unpartitioned window would pull every row into
    one task. Instead the rows are range-partitioned on the order (the
    sampled bounds split even a hot sale across tasks), sorted within each
    partition and written once with their place, so it cannot change if a
    task reruns and later steps read only the columns they need. The only
    single-task step is a running sum over one count per partition, a table
    whose size is the partition count, which is broadcast back.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = stored(ranged.select("*", F.spark_partition_id().alias("_nr_part"),
                                  F.monotonically_increasing_id().alias("_nr_pos")), "numbered")
    counts = placed.groupBy("_nr_part").agg(F.count(F.lit(1)).alias("_nr_rows"),
                                         F.min("_nr_pos").alias("_nr_first"))
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_nr_part", "_nr_first",
                            F.coalesce(F.sum("_nr_rows").over(before), F.lit(0)).alias("_nr_offset"))
    numbered = placed.join(F.broadcast(offsets), "_nr_part")
    return numbered.select(
        *[c for c in df.columns],
        (F.col("_nr_offset") + (F.col("_nr_pos") - F.col("_nr_first")) + F.lit(1)).alias(name))


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], value: str,
                      name: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row with the same ``key`` in ``order``.

    Also adds ``<name>_exists``: whether there is such a row. Equivalent to
    ``lag(value)`` over a window partitioned by key, but a key holding a large
    share of the rows is split across tasks: rows are range-partitioned on
    (key, order) and pinned, the lag is taken inside each partition, and the
    first row of a key in a partition takes the last value of that key in
    the nearest earlier partition, found over one row per (partition, key).
    ``order`` must be a total order within a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key)] + [F.col(c) for c in order]
    checkpoint_root(spark)
    placed = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_pv_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_pv_part", key).orderBy(*[F.col(c) for c in order])
    with_local = placed.select(
        "*", F.lag(value).over(local).alias("_pv_lag"),
        (F.row_number().over(local) == 1).alias("_pv_first"))
    ordering = F.struct(*[F.col(c) for c in order])
    segments = placed.groupBy("_pv_part", key).agg(
        F.max_by(F.col(value), ordering).alias("_pv_last"))
    across = Window.partitionBy(key).orderBy("_pv_part")
    segments = segments.select(
        "_pv_part", key, F.lag("_pv_last").over(across).alias("_pv_carry"),
        (F.lag("_pv_part").over(across).isNotNull()).alias("_pv_has_carry"))
    joined = with_local.join(segments, ["_pv_part", key])
    previous = F.when(F.col("_pv_first"), F.col("_pv_carry")).otherwise(F.col("_pv_lag"))
    exists = F.when(F.col("_pv_first"), F.col("_pv_has_carry")).otherwise(F.lit(True))
    return joined.select(*df.columns, previous.alias(name), exists.alias(f"{name}_exists"))


def running_in_order(df: DataFrame, key: str, order: Sequence[Column], value: str,
                     name: str = "running", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = running sum of ``value`` and ``<name>_position`` = 1, 2, ... within each key.

    Equivalent to a sum and row_number over a window partitioned by key and
    ordered by ``order`` (a total order within the key), with NULL values
    skipped and the sum NULL until a non-NULL value appears. A key holding a
    large share of the rows is split across tasks: rows are range-partitioned
    on (key, order) and pinned, the running values are taken inside each
    partition, and each key's totals from earlier partitions are carried in
    from a table of one row per (partition, key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key), *order]
    checkpoint_root(spark)
    placed = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_rn_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_rn_part", key).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = placed.select("*", F.sum(value).over(local).alias("_rn_sum"),
                               F.count(F.lit(1)).over(local).alias("_rn_pos"))
    segments = placed.groupBy("_rn_part", key).agg(F.sum(value).alias("_rn_seg_sum"),
                                                    F.count(F.lit(1)).alias("_rn_seg_rows"))
    earlier = Window.partitionBy(key).orderBy("_rn_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.select(
        "_rn_part", key, F.sum("_rn_seg_sum").over(earlier).alias("_rn_carry_sum"),
        F.coalesce(F.sum("_rn_seg_rows").over(earlier), F.lit(0)).alias("_rn_carry_rows"))
    joined = with_local.join(carried, ["_rn_part", key])
    total = F.when(F.col("_rn_sum").isNull() & F.col("_rn_carry_sum").isNull(), F.lit(None)) \
        .otherwise(F.coalesce(F.col("_rn_sum"), F.lit(0)) + F.coalesce(F.col("_rn_carry_sum"), F.lit(0)))
    return joined.select(*df.columns, total.alias(name),
                         (F.col("_rn_pos") + F.col("_rn_carry_rows")).alias(f"{name}_position"))
