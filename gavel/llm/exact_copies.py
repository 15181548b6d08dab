"""Exact duplicate texts through an extendible-hash index kept on shared files.

Every text gets a 64-bit key. A directory over the keys' first bits doubles
until no bucket holds more text than one task should read. Each bucket, a
range of keys, has one owner task, which chains the different texts that share
a key after comparing their bytes. The index of groups is written to the
shared folder and looked up for every document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import stored

LEAST_BUCKET_BYTES = 1 << 20
KEY_BITS = 64
_NO_ID = -(1 << 63)


def normalised(texts: pa.Array) -> list[bytes]:
    """UTF-8 texts with A-Z as a-z and nothing else changed; NULL is empty."""
    return [(t or b"").lower() for t in texts.cast(pa.binary()).to_pylist()]


def text_key(digest: bytes, bits: int) -> int:
    """The first ``bits`` bits of a digest, at the top of an unsigned 64-bit key."""
    return int.from_bytes(digest[:8], "big") >> (64 - bits) << (64 - bits)


def _signed(key: int) -> int:
    """Keys are stored as longs in unsigned order: the least key is the least long."""
    return key - (1 << 63)


def text_entries(docs: DataFrame, bits: int = KEY_BITS) -> DataFrame:
    """(doc_id, key, n_bytes, text_sha256) of every document."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = normalised(batch.column(1))
            digests = [hashlib.sha256(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_signed(text_key(d.digest(), bits)) for d in digests], pa.int64()),
                 pa.array(map(len, texts), pa.int64()), pa.array([d.hexdigest() for d in digests], pa.string())],
                ["doc_id", "key", "n_bytes", "text_sha256"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(digest, "doc_id long, key long, n_bytes long, text_sha256 string")


def build_directory(entries: DataFrame, capacity: int | None = None) -> list[int]:
    """The first key of every bucket, in order, after splitting all overfull buckets.

    The directory starts with one bucket and doubles, a few bits at a time.
    Loads count each key once, as copies are merged before they reach a
    bucket. A bucket with a single key can't be split; its owner chains the
    texts. Only buckets that are still overfull are counted again, so the
    driver sees a number of counts in proportion to the buckets, not the rows.
    """
    keys = entries.groupBy("key").agg(F.max("n_bytes").alias("load"))
    total = keys.agg(F.sum("load")).first()[0] or 0
    if capacity is None:
        tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # A bucket is sorted and read in a stream, so it needn't fit in memory; there are a few for each task.
        capacity = max(LEAST_BUCKET_BYTES, total // tasks)
    done, open_, depth = [], [0] if total > capacity else [], 0
    if not open_:
        return [_signed(0)]
    while open_:
        step = min(64 - depth, max(2, (total // capacity).bit_length() + 1) if depth == 0 else 4)
        parent = F.shiftright("key", 64 - depth) if depth else F.lit(0).cast("long")
        deeper = depth + step
        rows = (keys if depth == 0 else keys.filter(parent.isin(open_))) \
            .groupBy(F.shiftright("key", 64 - deeper).alias("cell")) \
            .agg(F.sum("load").alias("load"), (F.min("key") == F.max("key")).alias("single")).collect()
        load = {(r.cell + (1 << (deeper - 1))): (r["load"], r.single) for r in rows}
        roots = sorted({cell >> step for cell in load})
        open_ = []
        for root in roots:
            # Split a bucket in two until it fits or the counted depth is reached.
            stack = [(root, depth)]
            while stack:
                prefix, at = stack.pop()
                first, past = prefix << (deeper - at), (prefix + 1) << (deeper - at)
                inside = [load[c] for c in range(first, past) if c in load]
                if sum(x[0] for x in inside) <= capacity or (at == deeper and (inside[0][1] or deeper == 64)):
                    done.append(_signed(prefix << (64 - at) if at else 0))
                elif at == deeper:
                    open_.append(prefix - (1 << (deeper - 1)))
                else:
                    stack += [(2 * prefix, at + 1), (2 * prefix + 1, at + 1)]
        depth = deeper
    return sorted(done)


def index_groups(docs: DataFrame, directory: list[int], bits: int = KEY_BITS) -> DataFrame:
    """One row per different text: key, chain_place, text_sha256, keep_id (largest doc_id), group_size.

    Equal texts of one Arrow batch are merged before the shuffle, so a text
    that fills a third of the table reaches its owner once per batch.
    """
    schema = "bucket int, key long, text binary, text_sha256 string, keep_id long, group_size long"
    found = "key long, chain_place int, text_sha256 string, keep_id long, group_size long"
    starts = np.array(directory, np.int64)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[bytes, list[int]] = {}  # a dictionary compares the bytes of equal hashes
            for doc, text in zip(batch.column(0).to_pylist(), normalised(batch.column(1)), strict=True):
                group = groups.setdefault(text, [_NO_ID, 0])
                group[0] = max(group[0], _NO_ID if doc is None else doc)
                group[1] += 1
            digests = [hashlib.sha256(t) for t in groups]
            keys = np.array([_signed(text_key(d.digest(), bits)) for d in digests], np.int64)
            buckets = np.searchsorted(starts, keys, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.astype(np.int32)), pa.array(keys), pa.array(list(groups), pa.binary()),
                 pa.array([d.hexdigest() for d in digests], pa.string()),
                 pa.array([g[0] for g in groups.values()], pa.int64()),
                 pa.array([g[1] for g in groups.values()], pa.int64())],
                ["bucket", "key", "text", "text_sha256", "keep_id", "group_size"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, chain = None, {}

        def rows() -> pa.RecordBatch:
            links = list(out)
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], t) for i, t in
                 enumerate((pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["key", "chain_place", "text_sha256", "keep_id", "group_size"])

        def close() -> None:
            out.extend((at, place, sha, None if keep == _NO_ID else keep, size)
                       for place, (sha, keep, size) in enumerate(chain.values()))
        for batch in batches:
            out: list[tuple] = []
            for key, text, sha, keep, size in zip(*(batch.column(i).to_pylist() for i in range(1, 6)), strict=True):
                if key != at:
                    close()
                    at, chain = key, {}
                link = chain.get(text)
                chain[text] = (sha, keep, size) if link is None else (sha, max(link[1], keep), link[2] + size)
            yield rows()
        out = []
        close()
        yield rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(merge, schema) \
        .repartitionById(len(directory), F.col("bucket")).sortWithinPartitions("key").mapInArrow(own, found)


def exact_copies(docs: DataFrame, capacity: int | None = None, bits: int = KEY_BITS) -> DataFrame:
    """Group documents whose texts are equal once A-Z are read as a-z.

    Returns one row per document: doc_id, keep_id (the group's largest
    doc_id), group_size, kept and text_sha256 of the normalised UTF-8 text. A
    NULL text counts as empty, and empty texts are equal. Rows that repeat a
    doc_id and text are all kept or all dropped; a row with a NULL doc_id is
    kept only if its whole group has none. Other columns are ignored.
    """
    entries = stored(text_entries(docs, bits), "text-entries")
    groups = stored(index_groups(docs, build_directory(entries, capacity), bits), "text-index")
    copies = groups.filter("group_size > 1").select("text_sha256", "keep_id", "group_size")
    alone = F.col("group_size").isNull()
    joined = entries.select("doc_id", "text_sha256").join(copies, "text_sha256", "left")
    return joined.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


#: The same groups in SQL, for tests.
EXACT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
    FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(norm) AS text_sha256
FROM t WINDOW g AS (PARTITION BY norm)
"""
