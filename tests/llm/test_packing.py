"""Packing: an exact round trip of token ids, the packing rule and its padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from gavel.llm.packing import first_fit_decreasing, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(5)
    marks = ["a", "Word", "don't", "é", "12", " ", "\n", " ", "  ", "\t", "\x1c", "\x85", "<|endoftext|>", ".,!", "日本", "🙂"]
    return [None, "", " ", "   ", " a", "a  b   c", "x \n y", "word " * 3000,
            *("".join(rng.choices(marks, k=rng.randint(1, 60))) for _ in range(400))]


def test_ids_round_trip(documents):
    texts = odd_texts()
    rows = pack_documents(documents(texts), VOCABULARY, 64, 100).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    for doc, parts in pieces.items():
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sum(r.length for r in rows) > 0.9 * 64 * len(sequences)


def test_first_fit_decreasing_matches_a_plain_search():
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 50, 200):
        lengths = rng.integers(1, 101, n)
        bins, _ = first_fit_decreasing(lengths, 100)
        free, plain = [], np.zeros(n, int)
        for i in np.argsort(-lengths, kind="stable"):
            spot = next((b for b, f in enumerate(free) if f >= lengths[i]), len(free))
            free += [100] * (spot == len(free))
            free[spot] -= lengths[i]
            plain[i] = spot
        assert (bins == plain).all()


def test_empty_table(documents):
    assert pack_documents(documents(["x"]).limit(0), VOCABULARY).count() == 0
