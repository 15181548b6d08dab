"""Importance resampling against a plain version."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from gavel.llm import resampling as module
from gavel.llm.resampling import resample


def plain_version(texts, target, percent, longest, least_words, buckets):
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return found, [crc32(" ".join(found[i:i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(found) - k + 1)]
    source, wanted = (Counter(b for t in ts for b in features(t)[1]) for ts in (texts, target))
    s, t = source.total() + buckets, wanted.total() + buckets
    rows = []
    for i, text in enumerate(texts):
        found, cells = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in cells]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(cells), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(found)])
    able = sorted((-r[3], r[0]) for r in rows if r[4] >= least_words)
    ranks = {doc: k + 1 for k, (_, doc) in enumerate(able[:percent * len(able) // 100])}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


@pytest.mark.parametrize(("longest", "head"), [(1, 50), (1, 0), (2, 200)])
def test_draws_match_plain_version(spark, documents, monkeypatch, longest, head):
    monkeypatch.setattr(module, "HEAD_FEATURES", head)
    monkeypatch.setattr(module, "_COUNTED_AT_ONCE", 300)
    rng = random.Random(longest)
    some = ["river", "Stone", "été", "42", "x-ray", "straße", "ÄB"] + [f"w{i}" for i in range(200)]
    texts = [None, "", " .,", "one", "long " * 50_000] + [" ".join(rng.choices(some, k=rng.choice([3, 19, 20, 60]))) for _ in range(300)]
    target = [None, " ".join(some[:9] * 5), "river stone"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(documents(texts).withColumn("weight", F.lit("clash")), benchmark, 13, longest, 20, buckets=997)
    assert sorted(map(tuple, got.collect())) == plain_version(texts, target, 13, longest, 20, 997)


def test_ties_missing_ids_and_empty_tables(documents):
    docs = documents(["a b c", "a b c"] * 10).selectExpr("nullif(doc_id % 5, 4) doc_id", "text")
    rows = resample(docs, docs.limit(0), 50, least_words=3).collect()
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 11))
    assert resample(docs.limit(0), docs).count() == 0
    with pytest.raises(ValueError):
        resample(docs, docs, longest=3)
