"""Near-duplicate documents by a chosen-path similarity join.

Each of several independent trees sends a document down one path: at every
level the document's least shingle under that level's hash function decides
the branch. Similar documents mostly choose alike. Nodes branch until they are
small; then all their documents are compared, first by sketches and, where
those agree, by their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import connected_components
from gavel.llm.hashing import WordHasher, mix, shingles, text_blocks
from gavel.llm.storage import stored

HASHES = 96
TREES = 12
LEVELS = 24
NODE_ROWS = 1024
_MAP_BITS = 26


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    hasher = WordHasher()
    for _, data, offsets in text_blocks(texts):
        words, word_offsets, _, _ = hasher.words(data, offsets)
        values, bounds = shingles(words, word_offsets, size)
        for i in range(len(bounds) - 1):
            yield np.unique(values[bounds[i]:bounds[i + 1]])


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, two sums that identify the set, and its least values under HASHES hash functions.

    ``sketch`` has 32 bits of each least value, to choose paths by; ``marks``
    has their last 8 bits, enough to estimate similarity.
    """
    factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for values in shingle_sets(batch.column(1), size):
                least = b""
                if len(values):
                    least = np.concatenate([
                        (values[None, :] * factors[i:i + 16, None]).min(1) for i in range(0, HASHES, 16)])
                    least = (least >> np.uint64(32)).astype("<u4").tobytes()
                sums = [int(f(values).sum(dtype=np.uint64).astype(np.int64)) for f in (mix, lambda v: mix(v ^ factors[0]))]
                rows.append((len(values), *sums, least, least[::4]))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.binary()) for c in columns[3:])],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "marks"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, marks binary")


def _paths(levels: range) -> Callable:
    """Emit each document's nodes at the given levels of every tree."""
    order = [np.random.default_rng(tree).permutation(HASHES)[:LEVELS] for tree in range(TREES)]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            ids = batch["doc_id"].to_numpy()
            values = np.frombuffer(b"".join(batch["sketch"].to_pylist()), "<u4").reshape(n, HASHES).astype(np.uint64)
            wanted = batch["tree"].to_numpy() if "tree" in batch.schema.names else None
            for tree in range(TREES):
                rows = np.arange(n) if wanted is None else np.flatnonzero(wanted == tree)
                node = np.full(len(rows), tree + 1, np.uint64)
                for level in range(levels.stop):
                    node = mix(node * np.uint64(31) + values[rows, order[tree][level]])
                    if level in levels and len(rows):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), tree, np.int32)), pa.array(np.full(len(rows), level, np.int32)),
                             pa.array(node.astype(np.int64)), pa.array(ids[rows])],
                            ["tree", "level", "node", "doc_id"])
    return walk


def around_centres(crowds: DataFrame) -> DataFrame:
    """(node, doc_id): the documents of crowded nodes in parts of about NODE_ROWS, each part with their central document.

    Edited copies of one text can each be near that text alone. They leave
    its path one by one, so most would never share a small node with it. But
    the text itself follows the crowd longest in all trees, which tells it from
    its copies. Every document is placed beside the one that does so in each
    crowded node that it passes. ``crowds`` has node and doc_id.
    """
    depth = crowds.groupBy("doc_id").agg(F.count(F.lit(1)).alias("levels"))
    centres = stored(crowds.join(depth, "doc_id").groupBy("node").agg(F.max(F.struct("levels", "doc_id")).alias("centre"))
                     .select("node", F.col("centre.doc_id").alias("centre")), "centres")
    near = stored(crowds.join(centres, "node").select("centre", "doc_id").distinct(), "near-centres")
    parts = near.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / NODE_ROWS).alias("parts"))
    placed = near.join(parts, "centre").select(
        F.xxhash64(F.lit("centre"), "centre", F.pmod(F.xxhash64("doc_id"), "parts")).alias("node"), "centre", "doc_id")
    return placed.select("node", "doc_id").unionAll(placed.select("node", "centre"))


def small_nodes(sketches: DataFrame) -> DataFrame:
    """(node, doc_id): for each tree, every document's first node with at most NODE_ROWS documents.

    Nodes with one document are left out. A node that is still larger at the
    last level holds documents that agree on LEVELS hash functions. It is cut
    into random parts, and its least document joins every part to link them.
    Documents of crowded nodes are placed beside central ones as well.
    """
    schema = "tree int, level int, node long, doc_id long"
    top = stored(sketches.select("doc_id", "sketch").mapInArrow(_paths(range(1)), schema), "top-nodes")
    sizes = top.groupBy("node").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    sized = stored(top.join(sizes, "node"), "sized-nodes")
    crowded = sized.filter(F.col("rows") > NODE_ROWS).select("tree", "doc_id")
    deeper = stored(crowded.join(sketches.select("doc_id", "sketch"), "doc_id")
                    .mapInArrow(_paths(range(1, LEVELS)), schema), "deeper-nodes")
    sizes = deeper.groupBy("node").agg(F.count(F.lit(1)).alias("rows"), F.min("doc_id").alias("least"))
    placed = deeper.join(sizes, "node")
    crowds = stored(sized.unionByName(placed.drop("least")).filter(F.col("rows") > NODE_ROWS).select("node", "doc_id"), "crowds")
    fits = (F.col("rows") <= NODE_ROWS) | (F.col("level") == LEVELS - 1)
    first = placed.filter(fits).groupBy("tree", "doc_id") \
        .agg(F.min(F.struct("level", "node", "rows", "least")).alias("n")).select("doc_id", "n.*").filter("rows > 1")
    parts = F.ceil(F.col("rows") / NODE_ROWS)
    cut = first.withColumn("node", F.when(parts > 1, F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "node"), parts)))
                           .otherwise(F.col("node")))
    anchors = cut.filter(F.col("rows") > NODE_ROWS).select("node", F.col("least").alias("doc_id"))
    return sized.filter(F.col("rows") <= NODE_ROWS).select("node", "doc_id") \
        .unionAll(cut.select("node", "doc_id")).unionAll(anchors).unionAll(around_centres(crowds)).distinct()


def _by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal ``key`` is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least row linked to each of ``n`` rows."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            return label


def candidate_groups(nodes: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """(part, doc_id): documents of one node whose sketches agree nearly as often as ``similarity``.

    The margin is four standard errors of the estimate. Equal groups found by
    several trees are listed once.
    """
    least = HASHES * (similarity - 4 * math.sqrt(similarity * (1 - similarity) / HASHES))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches, "node"):
            nodes_, ids = table["node"].to_numpy(), table["doc_id"].to_numpy()
            values = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, HASHES)
            past = np.searchsorted(nodes_, nodes_, side="right")
            left, right = [], []
            rows, apart = np.arange(len(ids)), 1
            while len(rows := rows[rows + apart < past[rows]]):
                for some in np.array_split(rows, len(rows) // 50_000 + 1):
                    close = some[(values[some] == values[some + apart]).sum(1) >= least]
                    left.append(close)
                    right.append(close + apart)
                apart += 1
            if not left:
                continue
            left, right = np.concatenate(left), np.concatenate(right)
            label = _labels(len(ids), left, right)
            inside = np.unique(np.concatenate([left, right]))
            part = np.zeros(len(ids), np.uint64)
            np.add.at(part, label[inside], mix(ids[inside].astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[label[inside]].astype(np.int64)), pa.array(ids[inside])], ["part", "doc_id"])
    return nodes.join(sketches.select("doc_id", "marks"), "doc_id").repartition("node") \
        .sortWithinPartitions("node").select("node", "doc_id", "marks") \
        .mapInArrow(compare, "part long, doc_id long").distinct()


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of a few sets, by products of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[a:b], column[a:b] - first] = 1
        shared += block @ block.T
    return shared


def only_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Leave out most documents whose doc_id is not in ``ids``, before their texts are shuffled.

    A bit map of fixed size (8 MB) marks the hashes of the listed ids. With
    very many ids it lets more rows through, but never loses a listed one.
    """
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _MAP_BITS)
    words = ids.groupBy(F.shiftright(cell, 6).alias("word")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 64).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(1 << (_MAP_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    marks = docs.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            listed = (marks.value[cells >> 6] >> (cells & 63)) & 1 == 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(listed))
    return docs.select("doc_id", "text", cell.alias("cell")).mapInArrow(pick, "doc_id long, text string")


def confirmed_links(parts: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect what full sets of at least ``percent`` similarity link within each part."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches, "part"):
            keys, ids = table["part"].to_numpy(), table["doc_id"].to_numpy()
            sets = list(shingle_sets(table["text"], size))
            edges = []
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
                shared = _shared(sets[a:b])
                sizes = np.array([len(s) for s in sets[a:b]])
                union = sizes[:, None] + sizes[None, :] - shared
                left, right = np.nonzero(np.triu(100 * shared >= percent * union, 1))
                label = _labels(b - a, left, right)
                edges.append(np.stack([ids[a:b], ids[a:b][label]])[:, label != np.arange(b - a)])
            pairs = np.concatenate(edges, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return parts.join(only_listed(texts, parts), "doc_id") \
        .repartition("part").sortWithinPartitions("part").select("part", "doc_id", "text") \
        .mapInArrow(confirm, "a long, b long")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by Jaccard similarity of their distinct word shingles.

    Words are runs without ASCII white space, A-Z read as a-z; a shingle is
    ``size`` words, or the whole text if it has fewer. Returns one row per
    document: doc_id, n_shingles, component_id (the least doc_id reachable
    over links) and kept (whether that is the document itself). NULL and empty
    texts have no shingles and link with nothing. Rows with a NULL doc_id take
    the group of an equal text, else NULL. Rows that repeat a doc_id are
    expected to repeat its text. Other columns are ignored.

    Every link is confirmed on full sets. A pair is missed only if all trees
    part it: a chance below 1 in 10,000,000 for pairs in small nodes. In crowds
    of alike documents each is also compared with the crowd's central one.
    """
    sketches = stored(sketch_documents(docs, size), "sketches")
    texts = stored(sketches.filter("n_shingles > 0").groupBy("set_a", "set_b")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("marks").alias("marks"))
                   .filter("doc_id is not null"), "distinct-sets")
    parts = stored(candidate_groups(stored(small_nodes(texts), "small-nodes"), texts, percent / 100), "candidates")
    groups = connected_components(confirmed_links(parts, docs, size, percent))
    found = texts.select("set_a", "set_b", "doc_id").withColumnRenamed("doc_id", "node").join(groups, "node", "left") \
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left") \
        .select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))
