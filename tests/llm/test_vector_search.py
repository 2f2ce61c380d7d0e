import numpy as np

from tests.conftest import data_dir
from tributo.llm.vector_search import embedding_neighbours, inner_products, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


def best(ids, x, q, own, k):
    score = inner_products(q[None], x)[0]
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != own][:k]
    return [(int(ids[i]), float(score[i])) for i in order]


def test_recall_against_all_vectors(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").collect()
    ids, x = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found = {}
    for r in embedding_neighbours(spark, data_dir("sf0.1")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = {int(i): best(ids, x, v, i, 20) for i, v in zip(ids, x) if i % 20 == 0}
    assert set(found) == set(want) and all(len(v) == 20 for v in found.values())
    recall = np.mean([len(set(want[i]) & set(found[i])) / 20 for i in want])
    print("recall", recall)
    assert recall >= 0.93


def test_ties_crowded_buckets_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(k, [3.0, 4.0, 0.0], None) for k in range(300)] + [(k, rng.normal(size=3).tolist(), "x") for k in range(300, 340)]
    odd = [(900, None, None), (901, [0.0, 0.0, 0.0], None), (902, [1.0, None, 1.0], None), (903, [1.0, float("nan"), 1.0], None), (904, [9.0], None), (None, [9.0, 9.0, 9.0], None)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = nearest_vectors(df, df.where("vec_id in (7, 902)"), k=5, block=50).orderBy("rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in got] == [(7, k, 25.0) for k in range(5)]
    assert nearest_vectors(df.limit(0), df, k=5).count() == 0


def test_few_vectors_are_all_found_and_queries_may_be_split(spark, monkeypatch):
    monkeypatch.setattr("tributo.llm.vector_search.QUERIES", 2)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(15, 8))
    df = spark.createDataFrame([(k, v.tolist(), "") for k, v in enumerate(x)], SCHEMA)
    found = {}
    for r in nearest_vectors(df, df).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == {k: best(np.arange(15), x, v, k, 20) for k, v in enumerate(x)}
