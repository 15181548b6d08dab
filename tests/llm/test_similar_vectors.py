"""Similar vectors against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm import similar_vectors as module
from gavel.llm.similar_vectors import lattice_steps, nearest_lattice_points, similar_vectors


def all_pairs(vectors, cosine):
    """(vec_id, n_links, component_id, kept) from every pair of vectors."""
    parent, links = list(range(len(vectors))), [0] * len(vectors)

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    usable = {i: np.array(v, float) / np.linalg.norm(v) for i, v in enumerate(vectors)
              if v and None not in v and np.isfinite(v).all() and any(v)}
    for i in usable:
        for j in usable:
            if i < j and len(usable[i]) == len(usable[j]) and usable[i] @ usable[j] >= cosine:
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [(i, links[i], find(i), find(i) == i) for i in range(len(vectors))]


def test_nearest_lattice_points():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 8)) * 2
    found, steps = nearest_lattice_points(points), lattice_steps()
    assert steps.shape == (240, 8) and np.allclose((steps ** 2).sum(1), 2)
    # A lattice point is nearest if no shortest step from it leads closer.
    assert (((points - found) ** 2).sum(1)[:, None] <= ((points[:, None] - found[:, None] - steps) ** 2).sum(2) + 1e-9).all()
    assert np.allclose((2 * found) % 1, 0) and np.allclose(found.sum(1) % 2, 0)


@pytest.mark.parametrize("block_rows", [2048, 40])
def test_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(7)
    vectors = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1e30] * 32, [2e30] * 32, [1.0], [3.0], [-1.0]]
    for size in [1] * 100 + [2, 3, 5] * 20 + [150]:
        centre = rng.normal(size=32)
        for _ in range(size):
            vectors.append((centre + rng.normal(size=32) * rng.choice([0.0, 0.1, 0.2])).astype(np.float32).tolist())
    order = rng.permutation(len(vectors)).tolist()
    vectors = [vectors[i] for i in order]
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, copies string")
    got, wanted = sorted(map(tuple, similar_vectors(table).collect())), all_pairs(vectors, 0.95)
    assert got == wanted


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(5)
    left = rng.normal(size=(2000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    side = rng.normal(size=(2000, 64))
    side -= (side * left).sum(1, keepdims=True) * left
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    right = 0.951 * left + np.sqrt(1 - 0.951 ** 2) * side
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([left, right]))], "vec_id long, embedding array<double>")
    found = similar_vectors(table).filter("n_links = 1").count() / 4000
    print(f"found {found:.4f} of the pairs just above the threshold")
    assert found > 0.99


def test_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0, -1.0])], "vec_id long, embedding array<float>")
    rows = {r.vec_id: tuple(r)[1:] for r in similar_vectors(table).collect()}
    assert rows == {None: (0, None, True), 1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True)}
    assert similar_vectors(table.filter(F.lit(False))).count() == 0
