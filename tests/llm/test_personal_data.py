import re

from tests.conftest import data_dir
from tributo.llm.personal_data import PATTERNS, find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, spans string"


def holds(kind, value):
    d = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(d) <= 19 and sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    return kind == "email" or 10 <= len(d) <= 15


def plain(text):
    found = [(m.start(), i, m.end(), k) for i, k in enumerate(PLAIN) for m in re.finditer(PLAIN[k], text or "", re.ASCII) if holds(k, m[0])]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def spans(df):
    return {r["doc_id"]: [tuple(s) for s in r["spans"] if s["kind"] in PATTERNS] for r in df.collect()}


def test_spans_equal_the_plain_patterns(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    # Made-up addresses and numbers for the test.
    odd = [
        "a@b.c_d@e.f é x@y.z", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111 1111 1111 1111 4111-1111-1111-1111", "😀 4111111111111111,5", "9" * 40_000,
        "+1 (555) 010-9999 +12 3 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "x" * 4_000 + "@", "a@b..c a@@b.c .@-.-", None, "", "+1.2.3.4 10.0.0.1",
        "a@b" + ".c" * 20_000,
    ]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(-k - 1, t) for k, t in enumerate(odd)], "doc_id long, text string"))
    assert spans(find_personal_data(docs)) == {r["doc_id"]: plain(r["text"]) for r in docs.collect()}


def test_words_that_reveal_a_value_are_masked_everywhere(spark):
    # Made-up names and addresses for the test.
    near = [f"{a} Zorbina k1@mail.example wrote {b}" for a, b in (("then", "again"), ("today", "back"), ("so", "twice"), ("here", "it"))]
    other = [f"nothing here wrote then again {'abcdefghij'[k % 10]}" for k in range(60)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*near, "I met ZORBINA.", *other, None])], SCHEMA)
    rows = {r["doc_id"]: r for r in mask_personal_data(docs).collect()}
    assert rows[0]["text"] == "then <TERM> <EMAIL> wrote again"
    assert rows[4]["text"] == "I met <TERM>." and rows[5]["text"] == other[0] and rows[65]["text"] is None
    assert mask_personal_data(docs).columns == docs.columns and mask_personal_data(docs.limit(0)).count() == 0
