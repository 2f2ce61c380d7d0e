import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tributo.llm.toxicity import NEIGHBOURS, document_toxicity, fit_index, learn_toxicity, score_toxicity


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    caught = sum(r["predicted"] for r in rows if r["toxic"] == 1) / sum(r["toxic"] for r in rows)
    wrong = sum(r["predicted"] for r in rows if r["toxic"] == 0) / sum(1 - r["toxic"] for r in rows)
    print("caught", caught, "wrong", wrong)
    assert caught >= 0.9 and wrong <= 0.03


def test_neighbours_equal_a_comparison_with_every_example():
    rng = np.random.default_rng(2)
    bad, good = [f"bad{k}" for k in range(12)], [f"good{k}" for k in range(200)]
    rows = []
    for k in range(900):
        words = list(rng.choice(good, 20)) + (list(rng.choice(bad, 4)) if k % 3 == 0 else [])
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    index = fit_index(rows)
    assert len(index.terms) >= 12
    for _ in range(50):
        terms = np.sort(rng.choice(len(index.terms), 4, replace=False))
        weights = index.weigh(terms, rng.integers(1, 5, 4))
        found, near = index.nearest(terms, weights)
        every = index.vectors[:, terms] @ weights
        np.testing.assert_allclose(near, -np.sort(-every[every > 0])[:NEIGHBOURS], atol=1e-6)
        np.testing.assert_allclose(every[found], near, atol=1e-6)


def test_odd_rows(spark):
    schema = "doc_id long, text string, toxic int"
    nothing = learn_toxicity(spark.createDataFrame([(1, None, 1), (2, "a", None)], schema))
    docs = spark.createDataFrame([(1, None, 1), (2, "", 0), (3, "word " * 100_000, None)], schema)
    assert all(0 <= r["score"] <= 1 for r in score_toxicity(docs, nothing).collect())
    assert score_toxicity(docs.where(F.lit(False)), nothing).count() == 0
