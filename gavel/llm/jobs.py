"""The package's operators applied to whole tables of a source folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.chat_roles import repair_conversations
from gavel.llm.contamination import find_leaks
from gavel.llm.exact_copies import exact_copies
from gavel.llm.fill_in_middle import fill_in_middle, restored_text
from gavel.llm.line_chunks import remove_repeated_passages
from gavel.llm.near_copies import near_copies
from gavel.llm.packing import pack_documents
from gavel.llm.page_text import extract_pages
from gavel.llm.quality import score_quality, train_quality
from gavel.llm.resampling import resample
from gavel.llm.sharding import shard_documents
from gavel.llm.similar_vectors import similar_vectors
from gavel.llm.storage import read_documents
from gavel.llm.toxicity import held_out, score_toxicity, train_toxicity

SHARDS = 24


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread all documents over 24 equal shards by their doc_id."""
    return shard_documents(read_documents(spark, source_dir), [1.0] * SHARDS)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the documents whose texts are equal but for the case of A-Z."""
    return exact_copies(read_documents(spark, source_dir))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most 1,024 tokens."""
    return pack_documents(read_documents(spark, source_dir), tokenizer_file())


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model that never saw a fifth of the labels."""
    docs = read_documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out())
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of all documents from their texts and their metadata."""
    docs = read_documents(spark, source_dir)
    return score_quality(docs, train_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_copies(read_documents(spark, source_dir), size=3, percent=85)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the benchmark items that occur in documents."""
    return find_leaks(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove line sequences from all documents that occur elsewhere in the table."""
    return remove_repeated_passages(read_documents(spark, source_dir))


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the roles of all conversations at the least cost and render them as chat text."""
    return repair_conversations(spark.read.parquet(f"{source_dir}/conversations.parquet"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return extract_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))


def middle_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn all documents into fill-in-the-middle texts; give checksums of each output and of the text restored from it."""
    made = fill_in_middle(read_documents(spark, source_dir))
    restored = restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw the tenth of all documents that reads most like the benchmark texts."""
    return resample(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def embedding_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings whose cosine is at least 0.95."""
    return similar_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
