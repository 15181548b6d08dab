"""Parallel numbering, previous-in-order and copy expansion against brute force.

Rows are built here with one key holding about a third of them, to check the
helpers split a hot key and still agree with the single-task answer.
"""

import collections
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel.operators.ordering import number_rows, previous_in_order
from gavel.sources.landing import extra_copies


def skewed_rows(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if i % 3 == 0 else rnd.randrange(50)
        value = None if i % 17 == 0 else rnd.randrange(-100, 100)
        rows.append((key, i, value))
    return spark.createDataFrame(rows, "k long, pos long, v int")


def test_number_rows_matches_row_number(spark):
    df = skewed_rows(spark)
    order = [F.col("k"), F.col("pos")]
    got = {(r.k, r.pos): r.line_no for r in number_rows(df, order, partitions=5).collect()}
    want = {(r.k, r.pos): r.n for r in df.select(
        "k", "pos", F.row_number().over(Window.orderBy("k", "pos")).alias("n")).collect()}
    assert got == want


def test_number_rows_does_not_depend_on_partition_count(spark):
    df = skewed_rows(spark, n=500)
    order = [F.col("v").asc_nulls_first(), F.col("pos")]
    results = [sorted(map(tuple, number_rows(df, order, partitions=p).collect()))
               for p in (1, 3, 16)]
    assert results[0] == results[1] == results[2]


def test_previous_in_order_matches_lag(spark):
    df = skewed_rows(spark)
    got = previous_in_order(df, "k", ["pos"], "v", name="prev", partitions=6).collect()
    w = Window.partitionBy("k").orderBy("pos")
    want = df.select("k", "pos", F.lag("v").over(w).alias("prev"),
                     F.lag("pos").over(w).isNotNull().alias("prev_exists")).collect()
    assert {(r.k, r.pos): (r.prev, r.prev_exists) for r in got} == \
        {(r.k, r.pos): (r.prev, r.prev_exists) for r in want}


def test_extra_copies_keeps_all_but_one_of_each(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b")] + [(9, "hot")] * 9001
    df = spark.createDataFrame(rows, "x long, y string")
    got = collections.Counter(map(tuple, extra_copies(df, chunk=1000).collect()))
    assert got == collections.Counter({(1, "a"): 2, (2, None): 1, (9, "hot"): 9000})


def test_running_in_order_matches_window(spark):
    from gavel.operators.ordering import running_in_order
    df = skewed_rows(spark)
    got = running_in_order(df, "k", [F.col("pos")], "v", name="run", partitions=6).collect()
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "pos", F.sum("v").over(w).alias("run"),
                     F.row_number().over(Window.partitionBy("k").orderBy("pos")).alias("pos_in_key"))
    assert {(r.k, r.pos): (r.run, r.run_position) for r in got} == \
        {(r.k, r.pos): (r.run, r.pos_in_key) for r in want.collect()}
