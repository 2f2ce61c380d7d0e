import re
from collections import Counter
from itertools import permutations

from tests.conftest import data_dir
from tributo.llm.filter_audit import document_filter_audit, document_term_matrix, learn_dictionary, matrix_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, labels):
    first = {}
    for d, _, text in docs:
        first[text or ""] = min(d, first.get(text or "", d))
    rows = []
    for d, source, text in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < d}
        rows.append((source or "", fails, *labels.get(d, (None, None))))
    out, total = {}, Counter()
    for order in permutations("ABCDE"):
        left = rows
        for step, f in enumerate(order, 1):
            for part in {r[0] for r in rows}:
                here = [r for r in left if r[0] == part]
                gone = [r for r in here if r[1][f]]
                failing = [r for r in rows if r[0] == part and r[1][f]]
                total[part, f] += len(gone)
                out[part, "".join(order), step] = [len(here) - len(gone), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                                                   sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
            left = [r for r in left if not r[1][f]]
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_filters_run_one_by_one(spark, tmp_path):
    table = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in ("documents", "labels")}
    odd = spark.createDataFrame([(-3, None, None), (-2, "", None), (-1, "Word Word ß" * 90, "src1"), (10**9, "", "x"), (10**9 + 1, "a\x0bb\x85c\xa0d " * 150, "src1")], "doc_id long, text string, source string")
    docs = table["documents"].select("doc_id", "text", "source").union(odd)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table["labels"].write.parquet(f"{tmp_path}/labels.parquet")
    want = brute_force([(r.doc_id, r.source, r.text) for r in docs.collect()], {r.doc_id: (r.quality, r.toxic) for r in table["labels"].collect()})
    got = document_filter_audit(spark, str(tmp_path)).collect()
    assert len(got) == len(want) and {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want


def test_matrix_holds_every_count_under_one_dictionary(spark):
    texts = ["b a a", None, "", "B\ta", "a " * 5000 + "b", "x" * 300_000, " \n"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "words long, text string, starts int").repartition(3)
    dictionary = learn_dictionary(docs)
    assert len(dictionary) == 4
    rows = {}
    for shard in document_term_matrix(docs, dictionary).collect():
        for k, d in enumerate(shard["documents"]):
            cut = slice(*shard["starts"][k : k + 2])
            rows[d["words"]] = dict(zip(shard["terms"][cut], shard["counts"][cut]))
    a, = [t for t, n in rows[4].items() if n == 5000]
    b, = set(rows[4]) - {a}
    assert set().union(*rows.values()) == set(range(4))
    assert rows[0] == {a: 2, b: 1} and rows[3].keys() - {a} and b not in rows[3] and rows[1] == rows[2] == rows[6] == {} and list(rows[5].values()) == [1]
    docs = docs.selectExpr("words AS id", "text", "starts AS words")
    sums = {r["id"]: (r["words"], r["distinct_words"]) for r in matrix_rows(document_term_matrix(docs, dictionary)).collect()}
    assert sums == {0: (3, 2), 1: (0, 0), 2: (0, 0), 3: (2, 2), 4: (5001, 2), 5: (1, 1), 6: (0, 0)}


def test_empty_table(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert document_filter_audit(spark, str(tmp_path)).count() == 0
