import os

import pytest
from sentencepiece import SentencePieceProcessor

from tests.conftest import data_dir
from tributo.llm.sentencepiece_codec import Pieces, build_codebook, decode, encode, encode_and_decode

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the tokenizer files of TOKENIZER_DIR")


def test_ids_equal_the_library_and_texts_come_back(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    odd = [
        None, "", " ", "a  b   c", " lead", "tail ", "x\n\n\ty", "日本語 😀 Ωmega", "a" * 3_000, "def f(x):\n        return x", "\x00\x01", "don't stop-it 3.14",
        "<s> </s> <0x0A> <unk>", "=" * 77, "antidisestablishmentarianism", " nbsp thin", "é",
    ]
    docs = docs.union(spark.createDataFrame([(-k - 1, t) for k, t in enumerate(odd)], "doc_id long, text string"))
    model = SentencePieceProcessor(model_file=MODEL)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = encode_and_decode(docs, MODEL).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["ids"] == model.encode(texts[r["doc_id"]]), texts[r["doc_id"]][:50]
        assert r["text"] == texts[r["doc_id"]]
    assert encode_and_decode(docs.limit(0), MODEL).count() == 0


def test_decoding_alone_ignores_control_pieces_and_null(spark):
    pieces = Pieces.load(MODEL)
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
    ids = {r["doc_id"]: r["ids"] for r in encode(docs, build_codebook(docs, pieces)).collect()}
    begin = SentencePieceProcessor(model_file=MODEL).bos_id()
    given = spark.createDataFrame([("a", [begin, *ids[1]]), ("b", ids[2]), ("c", None)], "name string, ids array<int>")
    assert {r["name"]: r["text"] for r in decode(given, pieces).collect()} == {"a": "two words", "b": "", "c": ""}
