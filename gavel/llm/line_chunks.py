"""Removal of line sequences that repeat across documents, with Spark SQL functions only.

Every line with text and the next one with text are a pair, together with the
blank lines between them. A passage with two or more lines of text that stands
elsewhere too is made of pairs that stand elsewhere too, so it is found whole,
whatever surrounds it and however short it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import stored


def _flags(size: Column, places: Column) -> Column:
    """For each place from 0 to ``size`` - 1, in order: the place, and whether ``places`` has it."""
    others = F.array_except(F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>")), places)
    return F.sort_array(F.concat(
        F.transform(others, lambda i: F.struct(i.alias("place"), F.lit(False).alias("listed"))),
        F.transform(places, lambda i: F.struct(i.alias("place"), F.lit(True).alias("listed")))))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take out every passage with two or more lines of text that an earlier document, or place, already has.

    Of equal pairs of lines the one with the least (doc_id, place) stays; the
    lines of all others go, unless they overlap it. The first occurrence of a
    line is thus never removed, and blank lines go only from inside a passage.
    Pairs are first counted by hash; those that occur again are grouped by
    their whole text, so only equal bytes are removed. Returns doc_id, text,
    removed_chunks (unbroken runs of removed lines) and removed_lines for
    every row. A NULL text stays NULL, a text that loses all its lines becomes
    empty, and rows with a NULL doc_id are left as they are. Rows that repeat
    a doc_id share its removals. Other columns are ignored; an empty table
    gives no rows. Very long texts are compared whole.
    """
    rows = docs.select("doc_id", "text")
    # A unit is a line with text and the blank lines after it; only the first may have no text.
    units = F.split("text", r"\n(?=[^\S\n]*\S)")
    pairs = F.size(units) - 1
    upper = F.slice(units, F.lit(1), pairs)
    lower = F.transform(F.slice(units, F.lit(2), pairs), lambda u: F.substring_index(u, "\n", 1))
    named = rows.filter("doc_id is not null and text is not null")
    marks = named.select("doc_id", F.posexplode(F.zip_with(upper, lower, lambda a, b: F.when(a.rlike(r"\S"), F.xxhash64(a, b))))
                         .alias("place", "mark")).filter("mark is not null")
    again = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("mark")
    # Merge joins at every size: texts are shuffled by document twice, and only repeated pairs by their text.
    places = marks.join(again.hint("merge"), "mark").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    listed = F.filter(F.arrays_zip(upper.alias("a"), lower.alias("b"), _flags(pairs, F.col("places")).alias("f")),
                      lambda p: p["f"]["listed"] & p["a"].isNotNull())
    found = stored(named.join(places.hint("merge"), "doc_id").select("doc_id", F.explode(listed).alias("p"))
                   .select("doc_id", "p.f.place", F.concat("p.a", F.lit("\n"), "p.b").alias("pair")), "repeated-pairs")
    # Stored before it is joined, so that Spark can split a pair that repeats very often.
    first = stored(found.groupBy("pair").agg(F.min(F.struct("doc_id", "place")).alias("first")), "first-pairs")
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") > F.col("first.place") + 1)
    dropped = found.join(first.hint("merge"), "pair").filter(later).groupBy("doc_id").agg(F.collect_set("place").alias("starts"))

    # A unit that starts a dropped pair goes with its blank lines, one that ends it without them.
    flags = F.arrays_zip(units.alias("unit"), _flags(F.size(units), F.col("starts")).alias("f"),
                         _flags(F.size(units), F.col("ends")).alias("g"))
    pieces = F.transform(flags, lambda p: F.when(~p["f"]["listed"] & ~p["g"]["listed"], p["unit"])
                         .when(~p["f"]["listed"] & p["unit"].contains("\n"), F.regexp_replace(p["unit"], r"^[^\n]*\n", "")))
    kept = F.array_join(pieces, "\n")
    gone = F.array_union("starts", "ends")
    inner = F.size(F.array_intersect(gone, F.transform(gone, lambda i: i + 1)))
    lines_of = F.size(F.split("text", "\n"))
    cut = rows.join(dropped.withColumn("ends", F.transform("starts", lambda i: i + 1)).hint("merge"), "doc_id", "left")
    some = F.col("starts").isNotNull()
    left = F.when(F.size(F.filter(pieces, lambda p: p.isNotNull())) > 0, F.size(F.split(kept, "\n"))).otherwise(0)
    return cut.select(
        "doc_id", F.when(some, kept).otherwise(F.col("text")).alias("text"),
        F.when(some, F.size(gone) - inner).otherwise(0).cast("long").alias("removed_chunks"),
        F.when(some, lines_of - left).otherwise(0).cast("long").alias("removed_lines"))
