"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised once and cut into pieces of at most one sequence.
The pieces are dealt into random groups of bounded size; each group is packed
by first-fit decreasing, with a tournament tree over the bins' free space.
"""

from __future__ import annotations

import json
import re
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import stored

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 20_000
CACHED_WORDS = 600_000
#: The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the end of one space-split part and the start of the next would share in one token.
_SHARED_SPACE = re.compile(r"\s (?!\S)")


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary, whose tokens are written in printable stand-ins.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    stand_in = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(stand_in[c] for c in token): i for token, i in vocabulary.items()
            if all(c in stand_in for c in token)}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, with recent words' ids kept."""

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken

        spec = json.loads(tokenizer_json)
        added = spec.get("added_tokens", [])
        if any(t.get(rule) for t in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})")
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.added}
        ranks = byte_ranks(vocabulary)
        self.encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = {}
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def _plain(self, text: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words together, which is faster; those with white space at an end must be encoded alone."""
        plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        self.words |= {w: self._plain(" " + w) for w in words.difference(plain)}
        if plain:
            ids = self._plain(" " + " ".join(plain))
            token_ends = np.cumsum(self.token_bytes[np.frombuffer(ids, "<u4")])
            word_ends = np.cumsum([len(w.encode()) + 1 for w in plain])
            at = 0
            for word, end in zip(plain, (4 * np.searchsorted(token_ends, word_ends) + 4).tolist(), strict=True):
                self.words[word] = ids[at:end]
                at = end

    def encode(self, text: str) -> bytes:
        """All ids of a text. The vocabulary's added tokens, such as an end mark, have ids of their own wherever they stand."""
        parts = self.added_pattern.split(text)
        return b"".join(self.added[part] if i % 2 else self._between(part) for i, part in enumerate(parts))

    def _between(self, text: str) -> bytes:
        """The ids of text without added tokens. A token never spans the place before a single space, so parts are encoded apart."""
        if _SHARED_SPACE.search(text):
            return self._plain(text)
        first, *rest = text.split(" ")
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self._learn(set(rest).difference(self.words))
        return self._plain(first) + b"".join(map(self.words.__getitem__, rest))


def document_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts, end each with id 0 and cut it into pieces of at most ``length`` tokens.

    Returns doc_id, start, length, ids_crc32 and doc_tokens. NULL and empty
    texts are the single id 0.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + bytes(4)
                total = len(ids) // 4
                rows += [(doc, at, min(length, total - at), zlib.crc32(ids[4 * at:4 * (at + length)]), total)
                         for at in range(0, total, length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5,
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place inside it of every piece, longest pieces first, each in the first bin with room.

    A tournament tree holds the most free space below each node, so the first
    bin with room is found from the root in logarithmic time.
    """
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in order.tolist():
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces: no sequence exceeds ``length``, offsets are gapless from 0.

    The pieces of a document are dealt by a hash of (doc_id, start), so even a
    very long document spreads over groups. Groups hold about ``group_pieces``
    pieces whatever the size of the table, and each is packed by one task.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    names = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), length)
        group = table["_group"][0].as_py()
        return table.select(names).append_column("sequence_id", pa.array(bins * groups + group)) \
            .append_column("offset", pa.array(offsets))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Tokenise and pack whole documents.

    Returns one row per piece: doc_id, start, length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset.
    Each id, and the id 0 that ends each document, is in exactly one piece. A
    row that repeats another is packed as well. Other columns are ignored.
    """
    return pack_pieces(stored(document_pieces(docs, tokenizer_file, length), "token-pieces"), length, group_pieces)
