"""Benchmark leaks against a brute-force search over every window, and the index's guarantee."""

import random
from collections import Counter

import numpy as np

from gavel.llm import contamination
from gavel.llm.contamination import RADIUS, BenchmarkIndex, find_leaks


def grams(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(texts, items):
    found = {}
    for d, text in enumerate(texts):
        words = (text or "").lower().split()
        for i, item in enumerate(items):
            target = (item or "").lower().split()
            if not words or not target:
                continue
            for s in range(max(1, len(words) - len(target) + 1)):
                have, want = grams(words[s:s + len(target)]), grams(target)
                if (len(target) < 5 or len(words) < 5) and len(words) != len(target):
                    continue
                shared = (have & want).total()
                score = shared / (have.total() + want.total() - shared)
                if score >= 0.8:
                    found[d, i] = max(found.get((d, i), 0), round(score, 9))
    return found


def test_leaks_match_brute_force(spark, documents, monkeypatch):
    rng = random.Random(4)
    def some(n):
        return [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [" ".join(some(rng.choice([12, 36, 60]))) for _ in range(30)] + ["just three words", None, "", "a b c d e"]
    texts = [None, "", "Just  three\nwords", "here are just three words", "a b c d e", items[3]]
    for k in range(200):
        words = items[k % 30].split()
        for _ in range(k % 3):
            words[rng.choice([0, 1, len(words) - 1, rng.randrange(len(words))])] = "CHANGED"
        texts.append(" ".join(some(rng.randrange(80)) + words + some(rng.randrange(80))).title())
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for items_per_pass in (50_000, 10):
        monkeypatch.setattr(contamination, "ITEMS_PER_PASS", items_per_pass)
        rows = find_leaks(documents(texts), benchmark).collect()
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows} == brute_force(texts, items)
        assert len(rows) == len({(r.doc_id, r.item_id) for r in rows}) > 100
    assert find_leaks(documents(texts).limit(0), benchmark).count() == 0
    assert find_leaks(documents(texts), benchmark.limit(0)).count() == 0


def test_items_inside_longer_items(spark, documents):
    context, question = ([f"{name}{i}" for i in range(40)] for name in ("context", "question"))
    phrase = [f"phrase{i}" for i in range(6)]
    repeats = [*phrase, *context[:20], *phrase, *question[:20]]
    items = [" ".join(words) for words in (context + question, question, repeats)]
    texts = [" ".join(words) for words in (context[20:] + question, context + question, question, context, context[:20] + repeats)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = find_leaks(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in rows} == {(0, 1, 1), (1, 0, 1), (1, 1, 1), (2, 1, 1), (4, 2, 1)}


def test_every_fingerprint_within_the_radius_is_found():
    index = BenchmarkIndex(list(range(50)), [f"item {i} has its own words {i * 7} and {i * 13}" for i in range(50)])
    rng = np.random.default_rng(6)
    for _ in range(300):
        item = int(rng.integers(50))
        flips = rng.choice(64, RADIUS, replace=False)
        mark = index.prints[item] ^ np.uint64(sum(1 << int(b) for b in flips))
        assert item in index.within_radius(mark)


def test_items_just_above_the_threshold_are_found(spark, documents):
    # Made-up items; each document has one with as many words changed as the similarity allows.
    rng = random.Random(4)
    items, texts = [], []
    for i in range(300):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(60, 200))]
        items.append((i, " ".join(words)))
        changes = (len(words) - 4) // 9 // 5
        for k in range(changes):
            words[5 + k * (len(words) - 10) // changes] = f"new{k}"
        texts.append(" ".join([f"x{rng.randrange(10**6)}" for _ in range(30)] + words + [f"y{i}"] * 3))
    found = find_leaks(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(300)}
    assert min(r.similarity for r in found) < 0.83
