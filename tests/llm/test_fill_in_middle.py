"""Fill-in-the-middle texts against a plain version, and the exact round trip."""

import hashlib
import re

from pyspark.sql import functions as F

from gavel.llm import fill_in_middle as module
from gavel.llm.fill_in_middle import fill_in_middle, restored_text


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", text, None, None
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return doc_id, n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return doc_id, n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_outputs_and_round_trip(documents, monkeypatch):
    monkeypatch.setattr(module, "SEGMENT_BYTES", 64)
    odd = [None, "", "a", " ", "\n\n", "é", "💥 boom 💥", "has <S> inside", "ends in <", "<", "S>", "<P", "a\0b", "word" * 100, "x y " * 500, "é" * 300]
    texts = odd + [f"Text {i}: some words, {'long ' * (i % 40)}<{i}\t<P and é accents" for i in range(200)]
    made = fill_in_middle(documents(texts).withColumn("form", F.lit("clash"))).withColumn("back", restored_text(F.col("output"), F.col("form")))
    rows = sorted(made.collect())
    assert [tuple(r)[:6] for r in rows] == [plain_version(i, t) for i, t in enumerate(texts)]
    assert [r.back for r in rows] == [t or "" for t in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_missing_ids_and_empty_tables(documents):
    docs = documents(["one two three four", "one two three four"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [tuple(r) for r in fill_in_middle(docs).collect()] == [plain_version(None, "one two three four")] * 2
    assert fill_in_middle(docs.limit(0)).count() == 0
