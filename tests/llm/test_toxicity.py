"""Toxicity: held-out accuracy on the labelled documents, and odd rows."""

import os

import numpy as np
import pytest

from gavel.llm.jobs import document_toxicity
from gavel.llm.toxicity import ToxicityModel, score_toxicity


@pytest.mark.parametrize(("scale", "least"), [("sf0.1", 0.9)])
def test_held_out_documents_are_ranked_right(spark, scale, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    toxic = np.array([r.score for r in rows if r.toxic])
    ordinary = np.array([r.score for r in rows if not r.toxic])
    ahead = (toxic[:, None] > ordinary).mean() + (toxic[:, None] == ordinary).mean() / 2
    right = np.mean([r.predicted == r.toxic for r in rows])
    print(f"area under the curve {ahead:.4f}, accuracy {right:.4f} on {len(rows)} rows, "
          f"found {np.mean(toxic >= 0.5):.3f}, false {np.mean(ordinary >= 0.5):.4f}")
    assert ahead > least and right > 0.94


def test_odd_rows_and_training_without_one_class(spark, documents):
    # Insults and sentences made up for the test.
    toxic = [f"green {i} blighter sits {i * 7} here {i * 3} nincompoop" for i in range(40)]
    ordinary = [f"green {i} river runs {i * 7} there {i * 3} slowly" for i in range(120)]
    texts = [None, "", " ", "a", "such a nincompoop, a blighter " * 3, "the river runs " * 2000]
    scores = {r.doc_id: r.score for r in score_toxicity(documents(texts), ToxicityModel(toxic, ordinary, 0.25)).collect()}
    assert scores[4] > 0.5 > max(scores[i] for i in (0, 1, 2, 3, 5))
    assert score_toxicity(documents(texts), ToxicityModel([], ordinary, 0.0)).filter("score < 0.5").count() == 6
    assert score_toxicity(documents(texts), ToxicityModel([], [], 0.0)).count() == 6
    assert score_toxicity(documents(texts).limit(0), ToxicityModel([], [], 0.0)).count() == 0
