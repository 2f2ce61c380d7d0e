import numpy as np

from tests.conftest import data_dir
from tributo.llm.quality import FEATURES, document_quality, fit_quality, learn_quality, score_quality, text_features
from tributo.llm.words import BY_SPACE, slices
import pyarrow as pa


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "quality")
    scored = document_quality(spark, data_dir("sf0.1"))
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    kept = np.mean([r["predicted"] for r in rows if r["quality"] == 1])
    junk = np.mean([1 - r["predicted"] for r in rows if r["quality"] == 0])
    print("good kept", kept, "junk found", junk)
    assert kept >= 0.97 and junk >= 0.85


def test_features_of_a_text():
    text = "Ab ab 12 ##\nlonger ab 12 ##"
    (s,) = slices(pa.array([None, text, ""]), BY_SPACE)
    x = text_features(s)
    got = dict(zip(FEATURES, x[1]))
    assert not x[[0, 2]].any()
    assert np.isclose(got["bytes"], np.log1p(27)) and np.isclose(got["words"], np.log1p(8))
    assert np.isclose(got["capitals"], 1 / 27) and np.isclose(got["digits"], 4 / 27) and np.isclose(got["symbols"], 4 / 27)
    assert got["longest word"] == 6 and got["words a line"] == 4 and got["words without a letter"] == 0.5
    assert got["distinct words"] == 4 / 8 and got["most frequent word"] == 3 / 8 and got["distinct phrases"] == 5 / 6


def test_tables_learn_a_single_feature_and_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.uniform(size=(6000, 4))
    alone = (x[:, 1] > 0.6).astype(int)
    crossed = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)).astype(int)
    for good in (alone, crossed):
        model = fit_quality(x[:5000], good[:5000])
        assert np.mean((model.score(x[5000:]) > 0.5) == good[5000:]) > 0.93
    assert (0, 2) in model.pairs and not fit_quality(x, np.ones(6000, int)).tables


def test_odd_rows(spark):
    schema = "doc_id long, text string, quality int, score string"
    docs = spark.createDataFrame([(1, None, 1, "a"), (2, "", 0, "b"), (2, "", 0, "b"), (None, "word " * 100_000, None, None), (5, "x" * 300_000, 7, "")], schema)
    for model in (learn_quality(docs), learn_quality(docs.limit(0))):
        rows = score_quality(docs, model).collect()
        assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(docs.limit(0), model).count() == 0
