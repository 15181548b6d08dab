"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns the rows it keeps with
all columns of ``docs``; the last returns packed token pieces. A stage's rows
are written as Parquet before the next one reads them, so a lost executor
costs one stage's tasks at most. Rows with a NULL doc_id can't be named in a
list of copies or leaks; only the quality stage can drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.llm.contamination import find_leaks
from gavel.llm.exact_copies import exact_copies
from gavel.llm.jobs import tokenizer_file
from gavel.llm.near_copies import near_copies
from gavel.llm.packing import pack_documents
from gavel.llm.quality import drop_low_quality, train_quality
from gavel.llm.storage import read_documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, train_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    return docs.join(exact_copies(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group linked by near copies."""
    return docs.join(near_copies(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("benchmark leaks", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a source folder."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
