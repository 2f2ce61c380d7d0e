import random
import re

from tributo.llm.components import components
from tributo.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def brute(rows, words, similarity):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= similarity * len(sets[x] | sets[y]):
                a, b = sorted((top(x), top(y)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in ids}


def corpus():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    rows, i = [], 1000
    for size in (1, 1, 2, 3, 8, 60):
        base = [word() for _ in range(rng.randrange(30, 150))]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randrange(0, 5)):
                text[rng.randrange(len(text))] = word()
            i -= 1
            rows.append((i, " ".join(text)))
    return rows + [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, rows[0][1].upper().replace("É", "é"))]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    want = brute(rows, 3, 85)
    got = near_duplicates(docs, words=3, similarity=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    kept = drop_near_duplicates(docs, words=3, similarity=85)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, c) in want.items() if i == c}


def test_partners_far_apart_in_a_crowd_are_linked(spark, monkeypatch):
    # Most texts of this crowd are just too different. With one neighbour and small blocks, the first comparisons miss those that are not.
    monkeypatch.setattr("tributo.llm.near_duplicates.NEIGHBOURS", 1)
    monkeypatch.setattr("tributo.llm.near_duplicates.BLOCK_SHINGLES", 3000)
    rng = random.Random(8)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(150):
        text = list(base)
        for _ in range(5):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        rows.append((k, " ".join(text)))
    got = near_duplicates(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), words=3, similarity=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute(rows, 3, 80)


def test_missing_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (4, "A b c  d"), (5, None), (5, None)]
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = near_duplicates(docs, words=3, similarity=85).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == \
        [(0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False), (5, 5, True), (5, 5, True)]
    kept = drop_near_duplicates(docs, words=3, similarity=85)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 3, 5]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(1, 60)]
    star = [(100, k) for k in range(101, 140)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 61)} | {k: 100 for k in range(100, 140)}
