"""Near copies against a brute-force comparison of all pairs."""

import random
import re

import pytest

from gavel.llm import near_copies as module
from gavel.llm.components import connected_components
from gavel.llm.near_copies import near_copies


def brute_force(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return [(i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def made_up_texts(seed, groups, copies):
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "One", "one two", "x y", "x y", "word " * 20000]
    for _ in range(groups):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 30, 150]))]
        for _ in range(rng.choice([1, 2, copies])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["new", "WORD", f"w{rng.randrange(3000)}"])
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("size", "percent", "node_rows", "copies"), [(3, 85, 1024, 25), (5, 80, 64, 100)])
def test_components_match_brute_force(documents, monkeypatch, size, percent, node_rows, copies):
    monkeypatch.setattr(module, "NODE_ROWS", node_rows)
    texts = made_up_texts(size, 40, copies)
    got = sorted(map(tuple, near_copies(documents(texts), size, percent).collect()))
    assert got == brute_force(texts, size, percent)


def test_empty_table_and_null_ids(documents):
    docs = documents(["a b c d e f", "a b c d e f", "q"])
    assert near_copies(docs.limit(0)).count() == 0
    rows = near_copies(docs.selectExpr("nullif(doc_id, 1) doc_id", "text", "1 component_id")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(0, 0, True), (None, 0, False), (2, 2, True)}


def test_components_of_long_paths_and_hubs(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 400)
    edges = [*zip(names[:200], names[1:200], strict=False), *((names[200], n) for n in names[201:])]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {n: min(names[:200]) for n in names[:200]} | {n: min(names[200:]) for n in names[200:]}
    assert sorted(map(tuple, rows)) == sorted(expected.items())


def test_pairs_in_a_crowd_of_alike_documents(documents, monkeypatch):
    # Texts made up on one template, about 0.7 alike, with pairs among them that are more alike.
    monkeypatch.setattr(module, "NODE_ROWS", 8)
    rng = random.Random(9)
    common = [f"c{i}" for i in range(170)]
    texts = [" ".join(common + [f"o{rng.randrange(10**9)}" for _ in range(33)]) for _ in range(1200)]
    pairs = [(i, len(texts) + i) for i in range(100)]
    texts += [" ".join(text.split()[:-13] + [f"p{rng.randrange(10**9)}" for _ in range(13)]) for text in texts[:100]]
    groups = {r.doc_id: r.component_id for r in near_copies(documents(texts), 3, 85).collect()}
    found = sum(groups[a] == groups[b] for a, b in pairs)
    print(f"{found} of {len(pairs)} pairs found in the crowd")
    assert found >= 98 and len(set(groups.values())) >= 1200


def test_many_edited_copies_of_one_text(documents, monkeypatch):
    # Made up: 1,500 copies with seven words changed, each 0.87 like the original and 0.75 like one another.
    monkeypatch.setattr(module, "NODE_ROWS", 8)
    rng = random.Random(5)
    original = [f"b{i}" for i in range(300)]
    texts = [" ".join(original)]
    for _ in range(1500):
        words = list(original)
        for i in rng.sample(range(0, 300, 3), 7):
            words[i] = f"o{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    random.Random(6).shuffle(texts)
    rows = near_copies(documents(texts), 3, 85).collect()
    assert {r.component_id for r in rows} == {0}
