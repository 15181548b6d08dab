"""Fill-in-the-middle training texts, built with Arrow's compute functions on whole batches.

A text is a row of units: runs of letters A-Z and a-z, and single other
characters. Two random places cut it into prefix, middle and suffix. The
pieces are put in another order behind marks, so that a model learns to write
the middle from both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Of 100 texts, how many stay plain, and how many of the others start with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

#: Bytes of text that are cut into units at once.
SEGMENT_BYTES = 1 << 20
_UNIT = "[A-Za-z]+|[^A-Za-z]"
_LETTERS = re.compile("[A-Za-z]*")
#: A byte that no UTF-8 text holds; it follows every unit before a text is split.
_END = b"\xff"
_NOTHING = pa.scalar("", pa.large_string())


def segments(text: str) -> list[str]:
    """Cut a very long text into parts without cutting a unit."""
    found, at, size = [], 0, SEGMENT_BYTES // 4
    while len(text) - at > size:
        past = at + size
        if _LETTERS.match(text[past - 1]).end():
            past = _LETTERS.match(text, past).end()
        found.append(text[at:past])
        at = past
    return [*found, text[at:]]


def segmented(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts with very long ones in parts, and the number of the text that each row belongs to."""
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= SEGMENT_BYTES:
        return texts, np.arange(len(texts))
    parts = [segments(text) for text in texts.to_pylist()]
    return pa.array([p for found in parts for p in found], pa.large_string()), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def blocks(rows: pa.Array) -> Iterator[slice]:
    """Runs of rows with about SEGMENT_BYTES of text each."""
    ends = np.cumsum(pc.binary_length(rows).to_numpy()) // SEGMENT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(rows)]
    return (slice(int(a), int(b)) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def remainder(values: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisor), divisor))


def cut_units(texts: pa.Array, first: pa.Array, ends: Sequence[pa.Array]) -> list[pa.Array]:
    """Join the units of each text that lie before ``ends[0]``, from there to ``ends[1]``, and behind.

    ``first`` is how many units of the same document come before each text.
    """
    marked = pc.replace_substring_regex(texts, f"({_UNIT})", b"\\1" + _END).cast(pa.large_binary())
    units = pc.split_pattern(marked, _END)
    parents, flat = pc.list_parent_indices(units), pc.list_flatten(units)
    starts = pc.take(units.offsets, parents)
    ordinals = pc.add(pc.subtract(pa.array(np.arange(len(flat))), starts), pc.take(first, parents))
    after = [pc.greater_equal(ordinals, pc.take(end, parents)) for end in ends]
    pieces = []
    for role in (pc.invert(after[0]), pc.and_not(after[0], after[1]), after[1]):
        counts = np.bincount(pc.filter(parents, role).to_numpy(), minlength=len(texts))
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pc.filter(flat, role).cast(pa.large_string()))
        pieces.append(pc.binary_join(lists, _NOTHING))
    return pieces


def transform_batch(texts: pa.Array, draws: Sequence[pa.Array]) -> pa.RecordBatch:
    """The number of units, form, output and lengths of prefix and middle of each text.

    ``draws`` are four random integers a text: two for the cuts, one to leave
    it plain and one to put the suffix first.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    rows, owners = segmented(texts)
    counts = np.concatenate([np.zeros(0, np.int64), *(pc.count_substring_regex(rows[b], _UNIT).to_numpy() for b in blocks(rows))])
    before = np.concatenate([[0], np.cumsum(counts)])
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    units = pa.array(np.diff(before[bounds]))
    places = [remainder(draw, pc.add(units, 1)) for draw in draws[:2]]
    ends = [pc.min_element_wise(*places), pc.max_element_wise(*places)]

    first = pa.array(before[:-1] - before[bounds[owners]])
    pieces = [cut_units(rows[b], first[b], [pc.take(end, pa.array(owners[b])) for end in ends]) for b in blocks(rows)]
    whole = pa.array(bounds, pa.int32())
    prefix, middle, suffix = (pc.binary_join(pa.ListArray.from_arrays(whole, pa.concat_arrays(piece)), _NOTHING)
                              for piece in zip(*pieces, strict=True))

    holds_mark = pc.match_substring_regex(texts, "|".join(map(re.escape, MARKS)))
    plain = pc.or_(pc.or_(pc.equal(units, 0), holds_mark), pc.greater_equal(remainder(draws[2], 100), 100 - PLAIN_PERCENT))
    suffix_first = pc.less(remainder(draws[3], 100), SUFFIX_FIRST_PERCENT)
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    before_prefix, before_suffix, before_middle = (pa.scalar(mark, pa.large_string()) for mark in MARKS)
    usual = pc.binary_join_element_wise(before_prefix, prefix, before_suffix, suffix, before_middle, middle, _NOTHING)
    turned = pc.binary_join_element_wise(before_suffix, suffix, before_prefix, prefix, before_middle, middle, _NOTHING)
    missing = pa.scalar(None, pa.int64())
    lengths = [pc.if_else(plain, missing, pc.utf8_length(piece).cast(pa.int64())) for piece in (prefix, middle)]
    return pa.RecordBatch.from_arrays(
        [units, form, pc.if_else(plain, texts, pc.if_else(suffix_first, turned, usual)), *lengths],
        ["n", "form", "output", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Turn every text into a fill-in-the-middle training text.

    Returns doc_id, n (units of the text), form, output, and prefix_chars and
    middle_chars in code points. Form ``psm`` puts the middle last, ``spm``
    the suffix first; ``plain`` texts stay as they are and have no lengths.
    Empty and NULL texts, and those that hold a mark, are always plain. The
    cuts depend on the seed and doc_id alone, so repeated rows give repeated
    results; rows with a NULL doc_id share their draws. Very long texts are
    cut into units a part at a time. Bytes that aren't UTF-8 are replaced as
    Spark does. Other columns are ignored; an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Long texts are kept apart, so that the pieces of a few are in memory at once.
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            for cut in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes // (1 << 23))) + 1):
                if len(cut):
                    some = batch.slice(int(cut[0]), len(cut))
                    made = transform_batch(some["text"], [some[f"h{i + 1}"] for i in range(4)])
                    yield pa.RecordBatch.from_arrays(
                        [some["doc_id"], made["n"], made["form"], made["output"].cast(pa.string()), *made.columns[3:]],
                        ["doc_id", *made.schema.names])
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *draws) \
        .mapInArrow(transform, "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    first = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    at_first, at_middle = F.instr(output, first), F.instr(output, F.lit(MIDDLE))
    head = F.substring(output, F.lit(len(PREFIX) + 1), at_first - len(PREFIX) - 1)
    tail = F.substring(output, at_first + len(PREFIX), at_middle - at_first - len(PREFIX))
    middle = F.substring(output, at_middle + len(MIDDLE), F.length(output))
    return F.when(form == "plain", output).when(form == "psm", F.concat(head, middle, tail)).otherwise(F.concat(tail, middle, head))
