"""Near-duplicate embeddings by lattice hashing.

In each of several tables, two random projections of a unit vector are decoded
to points of the E8 lattice, which together name a cell. A vector is stored in
its own cell and looks into the neighbouring cells that it lies closest to.
Vectors that meet are compared by cosine, and the groups they form are then
compared in full, so that every link inside a group is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import connected_components
from gavel.llm.hashing import mix
from gavel.llm.storage import stored

#: Width of a lattice step, as a share of a unit vector's length.
STEP = 0.25
TABLES = 14
#: Cells besides its own that a vector looks into, in each table.
NEIGHBOURS = 2
#: Groups with more vectors are compared in blocks of this size, each pair of blocks by itself.
BLOCK_ROWS = 2048
_SMALL = 24


def lattice_steps() -> np.ndarray:
    """The 240 shortest steps between points of the E8 lattice."""
    whole = [[s if i == a else t if i == b else 0 for i in range(8)]
             for a, b in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + halves)


def nearest_even(points: np.ndarray) -> np.ndarray:
    """For each point, the nearest one with whole coordinates of an even sum."""
    found = np.rint(points)
    off = points - found
    odd = np.flatnonzero(found.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    found[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return found


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each point in eight dimensions."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def _cell_keys(start: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of lattice points."""
    key = np.full(len(left), start, np.uint64)
    for column in (*left.T, *right.T):
        key = mix(key * np.uint64(31) + np.rint(2 * column).astype(np.int64).astype(np.uint64))
    return key.astype(np.int64)


def lattice_cells(units: np.ndarray) -> Iterator[np.ndarray]:
    """Per table, the cell keys of all vectors: their own first, then those of the nearest neighbours."""
    size, steps = units.shape[1], lattice_steps()
    rng = np.random.default_rng(size)
    rows = np.arange(len(units))
    for table in range(TABLES):
        start = size * TABLES + table + 1
        axes = np.linalg.qr(rng.normal(size=(max(size, 16), 16)))[0][:size]
        places = units @ axes / STEP
        homes, moves, costs = [], [], []
        for place in (places[:, :8], places[:, 8:]):
            home = nearest_lattice_points(place)
            # What each step adds to the squared distance; the cheapest few steps are worth a look.
            added = 2 - 2 * (place - home) @ steps.T
            best = np.argpartition(added, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
            homes.append(home)
            moves.append(steps[best])
            costs.append(np.take_along_axis(added, best, axis=1))
        keys = [_cell_keys(start, *homes)]
        order = np.argsort(np.concatenate(costs, axis=1), axis=1)[:, :NEIGHBOURS]
        for pick in order.T:
            moved = [home + np.where((pick // NEIGHBOURS == side)[:, None], move[rows, pick % NEIGHBOURS], 0)
                     for side, (home, move) in enumerate(zip(homes, moves, strict=True))]
            keys.append(_cell_keys(start, *moved))
        yield np.stack(keys)


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of length 1, in double precision; those with fewer components end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    x = np.zeros((len(vectors), max(sizes, default=0)))
    x[np.arange(x.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    if not len(x):
        return x
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per different vector that can be compared: its two hashes, least id (node), rows and components."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    return vectors.filter(usable).groupBy("mark_a", "mark_b") \
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))


def shared_cells(classes: DataFrame) -> DataFrame:
    """(cell, node) of every cell where a vector lives and another one lives or looks in."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["n"].to_numpy()
            for length in np.unique(lengths):
                some = batch.filter(pa.array(lengths == length))
                for keys in lattice_cells(unit_vectors(some["vector"])):
                    home = np.zeros(keys.shape, bool)
                    home[0] = True
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel()), pa.array(np.tile(some["node"].to_numpy(), len(keys))), pa.array(home.ravel())],
                        ["cell", "node", "home"])
    cells = stored(classes.select("node", "vector", F.size("vector").alias("n"))
                   .mapInArrow(place, "cell long, node long, home boolean"), "lattice-cells")
    met = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("home").alias("lived")) \
        .filter("rows > 1 and lived")
    return cells.select("cell", "node").join(stored(met.select("cell", "rows"), "met-cells"), "cell")


def block_pairs(groups: DataFrame, key: str) -> DataFrame:
    """Deal groups out to tasks: every two members of a group share exactly one ``part``, or one per own block.

    A group of up to BLOCK_ROWS ``rows`` is one part. A larger one is cut into
    blocks, and each pair of blocks is a part, so no task gets a whole group.
    ``side`` is the block of a row.
    """
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    return groups.withColumn("side", F.pmod(F.xxhash64("node", F.lit(3)), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumn("part", F.xxhash64(key, F.least("side", "other"), F.greatest("side", "other"))) \
        .withColumn("mixed", F.col("side") != F.col("other")).drop("other", key, "rows")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no part is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = rest["part"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield rest.slice(0, cut)
            rest = rest.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def linked_rows(table: pa.Table, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (left, right) of one part whose cosine is at least ``cosine``, a bounded number at a time."""
    keys = table["part"].to_numpy()
    units, sides, mixed = unit_vectors(table["vector"]), table["side"].to_numpy(), table["mixed"].to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff([*starts, len(keys)])
    # Small parts are compared all at once: each row with the next one, the one after that, and so on.
    past = np.repeat(np.where(sizes <= _SMALL, starts + sizes, 0), sizes)
    rows, apart = np.arange(len(keys)), 1
    while len(rows := rows[rows + apart < past[rows]]):
        for some in np.array_split(rows, len(rows) // 20_000 + 1):
            close = np.einsum("ij,ij->i", units[some], units[some + apart]) >= cosine
            close &= ~mixed[some] | (sides[some] != sides[some + apart])
            yield some[close], some[close] + apart
        apart += 1
    for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL], strict=True):
        for first in range(start, start + size, 256):
            last = min(first + 256, start + size)
            close = units[first:last] @ units[first:start + size].T >= cosine
            left, right = np.nonzero(np.triu(close, 1))
            left, right = left + first, right + first
            across = ~mixed[left] | (sides[left] != sides[right])
            yield left[across], right[across]


def linked_nodes(parts: DataFrame, cosine: float) -> DataFrame:
    """Edges (a, b) that join what is linked in each part: a few for each vector, not one for each pair."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _parts(batches):
            nodes = table["node"].to_numpy()
            for left, right in linked_rows(table, cosine):
                # The least row reachable over these links: one edge per row keeps together what they join.
                least = np.arange(len(nodes))
                while True:
                    low = np.minimum(least[left], least[right])
                    before = least.copy()
                    np.minimum.at(least, left, low)
                    np.minimum.at(least, right, low)
                    if (least == before).all():
                        break
                moved = np.flatnonzero((least != np.arange(len(nodes))) & (nodes[least] != nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[least[moved]])], ["a", "b"])
    return _dealt(parts).mapInArrow(link, "a long, b long").distinct()


def link_counts(parts: DataFrame, cosine: float) -> DataFrame:
    """(node, links): how many rows have a vector linked to that of ``node``, its own copies not among them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _parts(batches):
            copies, links = table["copies"].to_numpy(), np.zeros(table.num_rows, np.int64)
            for left, right in linked_rows(table, cosine):
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(links)], ["node", "links"])
    return _dealt(parts).mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _dealt(parts: DataFrame) -> DataFrame:
    return parts.repartition("part").sortWithinPartitions("part")


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what is linked.

    Returns one row per row of ``vectors``: vec_id, n_links (other rows linked
    directly), component_id (least vec_id reachable over links, itself
    included) and kept (whether that is the row's own). Vectors that are NULL,
    empty or zero, or hold NULL or non-finite components, link with nothing.
    Nor do rows with a NULL vec_id, which are kept and have no component. Vectors of different lengths are
    not compared. Equal vectors are compared once and counted as often as they
    occur; rows that repeat a vec_id are expected to repeat its vector. Other
    columns are ignored, and an empty table gives no rows.

    A pair is missed only if no table brings it together and nothing else
    links the two: at the threshold itself a chance of about 1 in 2,000, and
    far less above it.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector")) \
        .withColumns({"mark_a": F.xxhash64("vector"), "mark_b": F.xxhash64(F.lit(1), "vector")})
    classes = stored(distinct_vectors(rows), "distinct-vectors")
    known = classes.select("node", "copies", "vector")
    met = block_pairs(shared_cells(classes), "cell").join(known.select("node", "vector"), "node")
    groups = stored(connected_components(linked_nodes(met, cosine)), "vector-groups")
    sizes = stored(groups.groupBy("component").agg(F.count(F.lit(1)).alias("rows")), "group-sizes")
    members = block_pairs(groups.join(sizes, "component"), "component").join(known, "node")
    links = link_counts(members, cosine)
    found = classes.select("mark_a", "mark_b", "node", "copies").join(groups, "node", "left").join(links, "node", "left") \
        .filter("copies > 1 or component is not null") \
        .select("mark_a", "mark_b", F.coalesce("component", "node").alias("component"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    own = F.coalesce("component", "vec_id")
    named = F.when(F.col("vec_id").isNotNull(), F.col("mark_a")).alias("mark_a")
    return rows.select("vec_id", named, "mark_b").join(found, ["mark_a", "mark_b"], "left") \
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
                F.col("vec_id").eqNullSafe(own).alias("kept"))
