"""Draw the documents that read most like a target, by importance weights over hashed words.

Words (and, if asked for, pairs of adjacent words) fall into buckets by CRC-32.
A bucket that is more common in the target than in the documents raises a
document's weight. Frequent words and pairs have their checksums in a
broadcast table; the many rare ones are checksummed as they come.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.storage import Shared, stored

BUCKETS = 10_000
#: A word or pair is frequent if it makes up this share of all, so there are 50,000 at most.
HEAD_FEATURES = 50_000
#: The longest one that the broadcast table takes, in bytes.
HEAD_BYTES = 64
#: Features that a task counts before it passes its counts on.
_COUNTED_AT_ONCE = 200_000

#: Maps A-Z to a-z and every other ASCII character but letters and digits to a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case as far as A-Z go."""
    return (text or b"").translate(_WORD_BYTES).split()


class WordStates(dict):
    """CRC-32 of words: frequent ones are looked up, others computed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of pairs of words: frequent ones are looked up, others go on from their first word's state."""

    def __init__(self, pairs: dict, states: WordStates, buckets: int) -> None:
        super().__init__(pairs)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets

    def __reduce__(self) -> tuple:
        return PairBuckets, (dict(self), self.states, self.buckets)


class Vocabulary:
    """Buckets of all features of a text, with a table of the frequent ones."""

    def __init__(self, head: list[bytes], longest: int, buckets: int) -> None:
        self.longest, self.buckets = longest, buckets
        self.states = WordStates((w, crc32(w)) for w in head if b" " not in w)
        pairs = {tuple(w.split(b" ")): crc32(w) % buckets for w in head if b" " in w}
        self.pairs = PairBuckets(pairs, self.states, buckets)

    def features(self, text: bytes | None) -> tuple[np.ndarray, int]:
        """The bucket of every word, then of every pair, and the number of words."""
        found = words(text)
        states = np.fromiter(map(self.states.__getitem__, found), np.int64, len(found)) % self.buckets
        if self.longest == 1:
            return states, len(found)
        pairs = map(self.pairs.__getitem__, zip(found, found[1:], strict=False))
        return np.concatenate([states, np.fromiter(pairs, np.int64, max(0, len(found) - 1))]), len(found)


def frequent_features(docs: DataFrame, longest: int) -> list[bytes]:
    """Words and pairs that make up at least one in HEAD_FEATURES of all that documents repeat."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              ["feature", "n"])
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found = words(text.as_py())
                counts.update(found)
                if longest == 2:
                    counts.update(map(b" ".join, zip(found, found[1:], strict=False)))
                if len(counts) > _COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)
    totals = docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(count, "feature binary, n long") \
        .filter(F.octet_length("feature") <= HEAD_BYTES).groupBy("feature").agg(F.sum("n").alias("n"))
    totals = stored(totals.filter("n > 1"), "feature-counts")
    repeated = totals.agg(F.sum("n")).first()[0] or 0
    return [bytes(r.feature) for r in totals.filter(F.col("n") * HEAD_FEATURES >= repeated).collect()]


def bucket_totals(docs: DataFrame, vocabulary: Shared) -> np.ndarray:
    """How many features of all rows fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        totals = np.zeros(known.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(known.features(text.as_py())[0], minlength=known.buckets)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["bucket", "n"])
    totals = np.zeros(vocabulary.value.buckets, np.int64)
    for row in docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(count, "bucket long, n long") \
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, each bucket counted once more."""
    s, t = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def rank_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Rank the highest ``percent`` of eligible rows by score from 1, ties in order of doc_id; rank is NULL elsewhere.

    Scores are whole thousandths, so a small table of counts per score tells
    how many rows come before each. Only rows of one score are sorted together.
    """
    counts = scored.filter(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("rows"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.select("score", "rows", F.coalesce(F.sum("rows").over(higher), F.lit(0)).alias("before")), "score-counts")
    drawn = (counts.agg(F.sum("rows")).first()[0] or 0) * percent // 100
    last = counts.filter(F.col("before") < drawn).agg(F.min("score")).first()[0]
    high = eligible & (F.col("score") >= F.lit(last)) if last is not None else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))) + F.col("before")
    top = scored.filter(high).join(counts.select("score", "before"), "score") \
        .withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return top.select(*scored.columns, "rank") \
        .unionAll(scored.filter(~high).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
             seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, by how much they read like ``target``.

    Features are words, and with ``longest`` = 2 also pairs of adjacent words,
    repeats counted. Returns one row per document: doc_id, n_features, weight
    (floored mean gain of its features in thousandths, 0 without features),
    score (weight plus Gumbel noise that depends on the seed and doc_id) and
    rank. The highest scores among documents of ``least_words`` words or more
    are drawn; rank counts them from 1, ties in order of doc_id, and is NULL
    for all others. NULL and empty texts have no features. Rows with a NULL
    doc_id share their noise and come last in a tie; repeated rows are ranked
    apart. Other columns are ignored; an empty table gives no rows, and an
    empty target evens the weights out.
    """
    if longest not in (1, 2):
        raise ValueError("longest must be 1 or 2")
    vocabulary = Shared(docs.sparkSession, Vocabulary(frequent_features(docs, longest), longest, buckets))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_totals(docs, vocabulary), bucket_totals(target, vocabulary)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for i, text in enumerate(batch.column(1)):
                found, n = vocabulary.value.features(text.as_py())
                rows[i] = len(found), n, int(gains.value[found].sum()) // max(1, len(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", "n_features", "n_words", "weight"])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(draw)))
    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
                    .mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")
                    .withColumn("score", F.col("weight") + noise), "importance")
    return rank_highest(scored, F.col("n_words") >= least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")
