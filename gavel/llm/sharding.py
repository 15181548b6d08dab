"""Rendezvous hashing of record keys over weighted shards, with gapless slots inside each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BITS = 12


def rendezvous_shard(key: Column, weights: Sequence[float], first: int = 0) -> Column:
    """The shard whose score for ``key`` is best: -ln(u) / weight is least, u drawn from hash(key, shard).

    Only the key and the weights decide. A new shard at the end takes rows
    only into itself, and a heavier shard gets rows in proportion. A NULL key
    is hashed like any other value, so all NULL keys share a shard. Shards of
    weight 0 get nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights, first):
        if weight < 0:
            raise ValueError("shard weights must not be negative")
        if weight > 0:
            draw = F.xxhash64(key, F.lit(shard))
            # 53 bits give a uniform double in (0, 1).
            uniform = (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / float(1 << 53)
            scores.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"),
                                   F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_in_shards(df: DataFrame, shard: str, order_key: Column, name: str = "slot",
                     ties: Sequence[Column] = ()) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... within each shard, in order of a hash of ``order_key``.

    A shard's rows are split by the first bits of the hash into 4,096 cells
    that are numbered apart; the rows before each cell come from a table of at
    most 4,096 counts a shard. No task needs a whole shard. ``ties`` orders
    rows that share a key, and spreads them over cells when it is given.
    """
    placed = df.withColumn("_order", F.xxhash64(order_key, *ties)) \
        .withColumn("_cell", F.shiftrightunsigned("_order", 64 - SLOT_BITS).cast("int"))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy(shard, "_cell").agg(F.count(F.lit(1)).alias("_rows")) \
        .select(F.col(shard).alias("_shard"), F.col("_cell").alias("_of"),
                F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(shard, "_cell").orderBy("_order", order_key, *ties)
    return placed.withColumn("_within", F.row_number().over(within) - 1) \
        .join(cells, (F.col(shard) == F.col("_shard")) & (F.col("_cell") == F.col("_of"))) \
        .select(*df.columns, (F.col("_before") + F.col("_within")).cast("long").alias(name))


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Shard every document by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; a NULL text has
    none), text_crc32, law ('key'), shard, slot (gapless from 0 in the shard)
    and grown_shard, the shard if one more of weight 1 is added. Other columns
    of ``docs`` are ignored; an empty table gives no rows. Rows that repeat a
    doc_id share its shard.
    """
    key = F.col("doc_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(key, weights).cast("int").alias("shard"),
        rendezvous_shard(key, [*weights, 1.0]).cast("int").alias("grown_shard"))
    return number_in_shards(placed, "shard", key) \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
