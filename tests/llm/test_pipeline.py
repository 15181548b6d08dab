"""The corpus pipeline on source tables: each stage's effect, and odd rows."""

import os

import pytest

from corpus_pipeline import STAGES
from gavel.llm.contamination import find_leaks
from gavel.llm.near_copies import near_copies
from gavel.llm.storage import read_documents, stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, kept = read_documents(spark, source), {}
    columns = docs.columns
    for name, stage in STAGES:
        kept[name] = docs = stored(stage(spark, docs, source), "test-stage")
        if name != "packing":
            assert docs.columns == columns
    labels = spark.read.parquet(f"{source}/labels.parquet")
    good = labels.filter("quality = 1").join(read_documents(spark, source), "doc_id", "left_semi")
    assert kept["quality"].join(good, "doc_id", "left_semi").count() >= 0.99 * good.count()
    texts = [(r.text or "").lower() for r in kept["exact copies"].collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {(r.text or "").lower() for r in kept["quality"].collect()}
    assert near_copies(kept["near copies"]).filter("not kept").count() == 0
    clean = kept["benchmark leaks"]
    assert find_leaks(clean, spark.read.parquet(f"{source}/benchmark.parquet")).count() == 0
    assert 0.8 * kept["near copies"].count() < clean.count() < kept["near copies"].count()
    assert {r.doc_id for r in kept["packing"].select("doc_id").distinct().collect()} == {r.doc_id for r in clean.collect()}


def test_empty_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_documents(spark, source).limit(0)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source), "test-empty")
        assert docs.count() == 0
