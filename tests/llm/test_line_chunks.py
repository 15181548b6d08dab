"""Repeated passages of lines: removals against a plain search, whatever their length."""

import random

import pytest
from pyspark.sql import functions as F

from gavel.llm.line_chunks import remove_repeated_passages


def made_up_texts():
    rng = random.Random(8)
    passage = [f"shared line {i}" for i in range(30)]
    texts = [None, "", "\n", "\n\n\n", "bone\ncone\n", "one line", "one line", "tail\n", "a\na\na\na\na",
             "\n \nshared line 1\n\nshared line 2\n\n", "shared line 1\n\nshared line 2", "q\n\nshared line 1\n\nshared line 2\n\t\n\nr"]
    for i in range(40):
        own = [f"line {rng.randrange(10**6)}" for _ in range(rng.randrange(12))]
        at = rng.randrange(len(own) + 1)
        start = rng.randrange(20)
        texts.append("\n".join(own[:at] + passage[start:start + rng.randrange(11)] + own[at:]))
    return [*texts, "\n".join(passage), texts[-1]]


def plain_search(texts):
    first, expected = {}, {}
    for doc, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        filled = [i for i, line in enumerate(lines) if line.strip()]
        for k, (i, j) in enumerate(zip(filled, filled[1:], strict=False)):
            at = first.setdefault("\n".join(lines[i:j + 1]), (doc, k))
            if at[0] != doc or k > at[1] + 1:
                gone |= set(range(i, j + 1))
        kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        expected[doc] = (None if text is None else kept, sum(i - 1 not in gone for i in gone), len(gone))
    return expected


def test_repeated_passages_stay_once(documents):
    texts = made_up_texts()
    rows = remove_repeated_passages(documents(texts).withColumn("places", F.lit("clash"))).collect()
    got = {r.doc_id: (r.text, r.removed_chunks, r.removed_lines) for r in rows}
    assert got == plain_search(texts)
    assert {line for t in texts for line in (t or "").split("\n")} == {line for t, *_ in got.values() for line in (t or "").split("\n")}


@pytest.mark.parametrize("length", [2, 3, 5, 8])
def test_short_passages_go_whole(documents, length):
    texts = []
    for i in range(30):
        passage = [f"passage {i} line {k}" for k in range(length)]
        texts += ["\n".join([f"head {i} {side}", *passage, f"tail {i} {side}"]) for side in "ab"]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(texts)).collect()}
    for i in range(30):
        assert rows[2 * i].text == texts[2 * i]
        assert (rows[2 * i + 1].text, rows[2 * i + 1].removed_lines) == (f"head {i} b\ntail {i} b", length)


def test_rows_without_or_with_the_same_doc_id(documents):
    docs = documents(["a\nb\nc", "x\na\nb", "x\na\nb", "a\nb"]).selectExpr("nullif(least(doc_id, 2), 2) doc_id", "text")
    docs = docs.unionAll(docs.filter("doc_id = 1"))
    rows = sorted((str(r.doc_id), r.text, r.removed_lines) for r in remove_repeated_passages(docs).collect())
    assert rows == [("0", "a\nb\nc", 0), ("1", "x", 2), ("1", "x", 2), ("None", "a\nb", 0), ("None", "x\na\nb", 0)]


def test_empty_table(documents):
    assert remove_repeated_passages(documents(["a\nb"]).limit(0)).count() == 0


def test_blank_lines_and_single_lines_stay(documents):
    texts = ["a\n\n\nb", "c\n\n\nd", "e\n\none line\n\nf", "g\n\none line\n\nh", "long " * 300_000 + "\nx"]
    rows = {r.doc_id: r.text for r in remove_repeated_passages(documents(texts)).collect()}
    assert rows == dict(enumerate(texts))
