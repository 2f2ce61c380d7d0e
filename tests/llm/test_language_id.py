from pyspark.sql import functions as F

from tests.conftest import data_dir
from tributo.llm.language_id import document_languages, identify_language, keep_identified, learn_profiles

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, data_dir("sf0.01")).where("held_out").join(docs, "doc_id")
    right, n = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.95 * n


def test_texts_without_letters_and_odd_rows(spark):
    learn = spark.createDataFrame([(1, "the cat and the hat", "en", None), (2, "der Hund und die Katze", "de", "x"), (3, "ignored", None, "x"), (4, None, "en", None)], SCHEMA)
    profiles = learn_profiles(learn)
    assert set(profiles) == {"en", "de"}
    texts = ["The hat and the cat", "und die Katze", None, "", "12 !?", "q", "the " * 300_000]
    docs = spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in identify_language(docs, profiles).collect()}
    assert [got[k]["lang_pred"] for k in (0, 1, 2, 3, 4, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert got[5]["lang_pred"] != "und" and all(0 <= r["score"] <= 1 for r in got.values())
    assert sorted(r["doc_id"] for r in keep_identified(docs, profiles).collect()) == [0, 1, 5, 6]
    nameless = spark.createDataFrame([(None, t, "x", None) for t in texts], SCHEMA)
    assert sorted(r["text"][:5] for r in keep_identified(nameless, profiles).collect()) == ["The h", "q", "the t", "und d"]
    assert {r["lang_pred"] for r in identify_language(docs, {}).collect()} == {"und"}
