import random
import re

from tributo.llm.decontamination import contamination, remove_contamination

DOC, ITEM = "doc_id long, text string, item_id string", "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, n=4):
    w, hit, ids = words(text), set(), set()
    for i, t in items:
        v = words(t)
        m = min(n, len(v))
        runs = {tuple(v[k : k + m]) for k in range(len(v) - m + 1)} if m else set()
        for k in range(len(w) - m + 1):
            if tuple(w[k : k + m]) in runs:
                hit |= set(range(k, k + m))
                ids |= {i} - {None}
    return len(w), len(hit), sorted(ids)


def cases():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["A", "b", "cé", "d-e", "7", "F!"]) for _ in range(n))
    items = [(k, text(rng.randrange(3, 9))) for k in range(12)] + [(3, text(5)), (None, text(6)), (90, None), (91, "?!"), (92, "zz")]
    docs = [(k, text(rng.randrange(60)), "x") for k in range(60)] + [(100, None, None), (101, "", "x"), (102, "... zz", None)]
    return docs, items


def test_hits_equal_a_comparison_of_every_window(spark):
    docs, items = cases()
    d, i = spark.createDataFrame(docs, DOC), spark.createDataFrame(items, ITEM)
    want = {k: brute(t, items) for k, t, _ in docs}
    for block in (5_000_000, 10):
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in contamination(d, i, window=4, max_block_words=block).collect()}
        assert got == want


def test_cleaned_documents_keep_the_rest_of_their_text(spark):
    d = spark.createDataFrame([(1, "Keep this. One two, THREE four! And this.", "x"), (2, "one two three four", "x"), (3, None, None)], DOC)
    i = spark.createDataFrame([(1, "one two three four")], ITEM)
    rows = remove_contamination(d, i, window=4).collect()
    assert [tuple(r) for r in rows] == [(1, "Keep this. ! And this.", "x"), (3, None, None)]


def test_cleaned_documents_do_not_depend_on_the_blocks(spark):
    docs, items = cases()
    half = " ".join(f"{x}{k}" for x in "pqr" for k in range(10))
    docs += [(200, half + " s t u", "x"), (201, half + " s t u", None), (None, half + " and so on" * 20, "x")]
    items += [(300 + k, " ".join(half.split()[3 * k : 3 * k + 5])) for k in range(6)]
    d, i = spark.createDataFrame(docs, DOC), spark.createDataFrame(items, ITEM)
    whole, dealt = (sorted(map(repr, remove_contamination(d, i, window=4, max_block_words=n).collect())) for n in (5_000_000, 10))
    assert dealt == whole


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOC), spark.createDataFrame([], ITEM)
    assert contamination(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b", None)], DOC)
    assert [r["n_hit"] for r in contamination(one, items).collect()] == [0]
    assert remove_contamination(one, items).collect() == one.collect()
