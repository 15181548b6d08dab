"""Benchmark passages inside training documents.

Windows as long as a benchmark item get a SimHash fingerprint. An index over
blocks of the fingerprint finds every item within a Hamming radius, and the
exact weighted similarity of word shingles decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.hashing import WordHasher, mix, shingles, text_blocks
from gavel.llm.storage import Shared

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Items sent to the executors at once; a larger benchmark is searched in several passes.
ITEMS_PER_PASS = 50_000
BLOCKS = 6
#: Fingerprints this many bits apart agree in some block but for FLIPS bits.
FLIPS = 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
_FILTER_BITS = 22


def _fingerprints(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of the words from each start to each end: every bit is the majority of the words' bits."""
    bits = np.unpackbits(mix(words).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0)])
    return np.packbits(sums[ends] - sums[starts] > 0, axis=1).view(np.uint64).ravel()


class BenchmarkIndex:
    """Fingerprint blocks and shingles of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        self.ids, self.lengths, self.shingles = [], [], []
        prints, hasher = [], WordHasher()
        for first, data, offsets in text_blocks(pa.array(texts, pa.string())):
            words, word_offsets, _, _ = hasher.words(data, offsets)
            values, bounds = shingles(words, word_offsets, SHINGLE_WORDS)
            for i in range(len(offsets) - 1):
                a, b = word_offsets[i], word_offsets[i + 1]
                if b > a:
                    self.ids.append(ids[first + i])
                    self.lengths.append(int(b - a))
                    self.shingles.append(Counter(values[bounds[i]:bounds[i + 1]].tolist()))
                    prints.append(_fingerprints(words[a:b], np.array([0]), np.array([b - a]))[0])
        self.prints = np.array(prints, np.uint64)
        # A match may lack a fifth of an item's shingles at most, so it holds one of any set that weighs more.
        # The rarest are taken, so that phrases common to many items call up few of them.
        owners = Counter(value for counts in self.shingles for value in counts)
        self.anchors: dict[int, list[int]] = {}
        for item, counts in enumerate(self.shingles):
            spare = (1 - SIMILARITY) * counts.total() + 1e-9
            for value in sorted(counts, key=lambda v: (owners[v], v)):
                self.anchors.setdefault(value, []).append(item)
                spare -= counts[value]
                if spare < 0:
                    break
        self.known = np.sort(np.fromiter(self.anchors, np.uint64, len(self.anchors)))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        # Each block lists its items under all values up to FLIPS bits away.
        width = 64 // BLOCKS
        flips = np.array([sum(1 << b for b in c) for n in range(FLIPS + 1) for c in combinations(range(width), n)])
        self.blocks = []
        for k in range(BLOCKS):
            values = (self.prints >> np.uint64(k * width)).astype(np.int64) & ((1 << width) - 1)
            near = (values[:, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            self.blocks.append((near[order], (order // len(flips)).astype(np.int32)))

    def within_radius(self, fingerprint: np.uint64) -> np.ndarray:
        """All items whose fingerprint is at most RADIUS bits from the given one."""
        width, found = 64 // BLOCKS, []
        for k, (values, items) in enumerate(self.blocks):
            value = (int(fingerprint) >> (k * width)) & ((1 << width) - 1)
            found.append(items[np.searchsorted(values, value):np.searchsorted(values, value, side="right")])
        items = np.unique(np.concatenate(found))
        return items[np.bitwise_count(self.prints[items] ^ fingerprint) <= RADIUS]

    def _starts(self, item: int, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        """First words of the windows round ``places`` that hold enough of an item's shingles to match it."""
        total = self.shingles[item].total()
        first = max(0, int(places[0]) - total + 1)
        near = values[first:int(places[-1]) + total]
        own = np.fromiter(self.shingles[item], np.uint64, len(self.shingles[item]))
        sums = np.concatenate([[0], np.cumsum(np.isin(near, own))])
        starts = np.arange(int(places[-1]) - first + 1)
        ends = np.minimum(starts + total, len(near))
        enough = (1 + SIMILARITY) * (sums[ends] - sums[starts]) >= SIMILARITY * (ends - starts + total) - 1e-9
        return first + starts[enough]

    def matches(self, words: np.ndarray, values: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The best window of a document for each item it leaks: similarity, first word, number of words.

        Each item that has an anchor in the document is looked for by itself,
        so items that overlap or contain one another are all found.
        """
        hits = np.flatnonzero(self.filter[values >> np.uint64(64 - _FILTER_BITS)])
        if not len(hits) or not len(self.known):
            return {}
        place = np.minimum(np.searchsorted(self.known, values[hits]), len(self.known) - 1)
        hits = hits[self.known[place] == values[hits]]
        if not len(hits):
            return {}
        places: dict[int, list[int]] = {}
        for at in hits.tolist():
            for item in self.anchors[int(values[at])]:
                places.setdefault(item, []).append(at)
        windows = set()
        for item, found in places.items():
            apart = np.flatnonzero(np.diff(found) > self.shingles[item].total()) + 1
            for some in np.split(np.array(found), apart):
                windows |= {(start, min(len(words), start + self.lengths[item]))
                            for start in self._starts(item, some, values).tolist()}
        if not windows:
            return {}
        best: dict[int, tuple[float, int, int]] = {}
        tried = sorted(windows)
        for some in (tried[i:i + 4096] for i in range(0, len(tried), 4096)):
            starts, ends = np.array(some).T
            base = starts.min()
            for start, end, mark in zip(starts.tolist(), ends.tolist(),
                                        _fingerprints(words[base:ends.max()], starts - base, ends - base), strict=True):
                items = self.within_radius(mark)
                if len(items):
                    inside = Counter(values[start:max(start + 1, end - SHINGLE_WORDS + 1)].tolist())
                for item in items.tolist():
                    shared = (inside & self.shingles[item]).total()
                    similarity = shared / (inside.total() + self.shingles[item].total() - shared)
                    if similarity >= SIMILARITY and (similarity, -start) > (best.get(item, (0, 0))[0], -best.get(item, (0, 0))[1]):
                        best[item] = (similarity, start, end - start)
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, first_word and n_words of the best window.

    Similarity is the weighted Jaccard similarity of five-word shingles, each
    weighted by its number of occurrences; 0.8 or more is a leak. Words are
    compared without regard to the case of A-Z or to the kind of white space.
    A text of fewer than five words is a single shingle, so a short item is
    found only where it is the whole document. NULL and empty texts match
    nothing; repeated rows give repeated results, equal items one each.
    """
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"

    def search(part: int) -> DataFrame:
        items = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part) \
            .select(F.col("item_id").cast("long"), F.col("text").cast("string")).collect()
        shared = Shared(docs.sparkSession, BenchmarkIndex([r.item_id for r in items], [r.text for r in items]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, hasher = shared.value, WordHasher()
            for batch in batches:
                ids, rows = batch.column(0).to_pylist(), []
                for first, data, offsets in text_blocks(batch.column(1)):
                    words, word_offsets, _, _ = hasher.words(data, offsets)
                    values, bounds = shingles(words, word_offsets, SHINGLE_WORDS)
                    known = index.filter[values >> np.uint64(64 - _FILTER_BITS)]
                    near = np.unique(np.searchsorted(bounds, np.flatnonzero(known), side="right") - 1)
                    for i in near.tolist():
                        found = index.matches(words[word_offsets[i]:word_offsets[i + 1]], values[bounds[i]:bounds[i + 1]])
                        rows += [(ids[first + i], index.ids[item], *where) for item, where in found.items()]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["doc_id", "item_id", "similarity", "first_word", "n_words"])
        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, schema)
    return reduce(DataFrame.unionAll, map(search, range(passes)))
