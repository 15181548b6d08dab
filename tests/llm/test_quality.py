"""Quality: accuracy on labelled documents that the model did not learn from, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from gavel.llm.quality import score_quality, train_quality
from gavel.llm.storage import read_documents
from gavel.llm.toxicity import held_out


def test_held_out_documents_are_classified_right(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = train_quality(docs, labels.filter(~held_out()))
    rows = score_quality(docs, model).join(labels.filter(held_out()), "doc_id").collect()
    right = np.mean([r.good == r.quality for r in rows])
    lost = np.mean([not r.good for r in rows if r.quality])
    print(f"accuracy {right:.4f}, good documents rejected {lost:.4f}, rows {len(rows)}")
    assert right > 0.97 and lost < 0.01


def test_odd_rows_are_scored(spark, documents):
    docs = documents(["some words here", None, "", " ", "x" * 100_000, "!!! ### $$$"] * 3) \
        .withColumn("lang", F.expr("nullif(lang, 'en')")).withColumn("good", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(6)] + [(7, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = train_quality(docs, labels)
    assert score_quality(docs, model).filter("quality_score between 0 and 1").count() == 18
    assert score_quality(docs.limit(0), model).count() == 0
    untrained = train_quality(docs, labels.limit(0))
    assert score_quality(docs, untrained).count() == 18
