"""Rendezvous sharding: laws of placement, weights and slots."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from gavel.llm.sharding import rendezvous_shard, shard_documents


def test_every_row_has_its_size_checksum_and_a_gapless_slot(documents):
    texts = ["a b", None, "", "é" * 50, "a b", *(f"t{i}" for i in range(500))]
    rows = shard_documents(documents(texts), [1.0] * 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 8, zlib.crc32(raw), "key")
        assert r.grown_shard in (r.shard, 5)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert 40 < sum(r.grown_shard == 5 for r in rows) < 130


def test_weights_share_out_rows_in_proportion(spark):
    placed = spark.range(20000).select(rendezvous_shard(F.col("id"), [1.0, 3.0, 0.0]).alias("s"))
    counts = {r.s: r["count"] for r in placed.groupBy("s").count().collect()}
    assert set(counts) == {0, 1} and 2.7 < counts[1] / counts[0] < 3.3


def test_placement_ignores_other_rows_and_columns(documents):
    docs = documents(["x", "y", "z"])
    first = {r.doc_id: r.shard for r in shard_documents(docs, [1.0] * 4).collect()}
    odd = docs.filter("doc_id > 0").withColumn("shard", F.lit("clash")).withColumn("slot", F.lit(9))
    assert {r.doc_id: r.shard for r in shard_documents(odd, [1.0] * 4).collect()} == {k: first[k] for k in (1, 2)}
    assert shard_documents(docs.limit(0), [1.0] * 4).count() == 0
