import math
import random
import re
from collections import Counter

import pytest

from tributo.llm.language_model import _discounts, score, train

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["\n"]


def plain_model(texts, order):
    runs = [[None] * (order - 1) + tokens(t) for t in texts]
    counts = {order: Counter(tuple(r[k : k + order]) for r in runs for k in range(len(r) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    words = Counter(w for t in texts for w in tokens(t))
    d = {n: _discounts(*[sum(c == k for c in x.values()) for k in (1, 2, 3, 4)]) for n, x in counts.items()}
    rest = sum(d[1][min(c, 3)] for c in counts[1].values()) / len(counts[2])

    def p(before, w):
        n = len(before) + 1
        c = counts[n][*before, w]
        if n == 1:
            return max(c - d[1][min(c, 3)], 0) / len(counts[2]) + rest / (len(words) + 1)
        after = [c for g, c in counts[n].items() if g[:-1] == before]
        if not after:
            return p(before[1:], w)
        return (max(c - d[n][min(c, 3)], 0) + sum(d[n][min(x, 3)] for x in after) * p(before[1:], w)) / sum(after)

    return p, words


def test_counts_beyond_a_byte_and_beginnings_with_many_followers(spark):
    # 300 repeats need more than a byte, and "a" is followed by more words than are summed when asked for.
    texts = ["a b"] * 300 + [f"a w{k} c" for k in range(60)]
    model = train(spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA), order=3)
    p, _ = plain_model(texts, 3)
    for r in score(spark.createDataFrame([(0, "a b", None), (1, "a w7 c", None), (2, "c a b", None)], SCHEMA), model).collect():
        w = [None, None, *tokens(["a b", "a w7 c", "c a b"][r["doc_id"]])]
        assert r["score"] == pytest.approx(sum(math.log10(p(tuple(w[i : i + 2]), w[i + 2])) for i in range(len(w) - 2)))


@pytest.mark.parametrize("order", [3, 2, 4])
def test_scores_equal_a_plain_count_and_probabilities_sum_to_one(spark, order):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("a b c d e F g É".split()) for _ in range(rng.randrange(12))) for _ in range(40)] + [None, ""]
    train_docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA)
    model = train(train_docs, order=order, bucket_bytes=100)
    p, words = plain_model(texts, order)
    assert (model.n_words, model.n_tokens) == (len(words), sum(words.values()))
    for a in (None, "a", "unseen"):
        assert sum(p((None,) * (order - 2) + (a,), w) for w in [*words, "unseen"]) == pytest.approx(1)
    asked = ["a b zz c", None, "F f", "zz zz", *texts[:9]]
    got = {r["doc_id"]: r for r in score(spark.createDataFrame([(k, t, "x") for k, t in enumerate(asked)], SCHEMA), model).collect()}
    for k, t in enumerate(asked):
        w = tokens(t)
        r = [None] * (order - 1) + w
        assert got[k]["score"] == pytest.approx(sum(math.log10(p(tuple(r[i : i + order - 1]), b)) for i, b in enumerate(w)))
        assert got[k]["base_score"] == pytest.approx(sum(math.log10((words[x] + 0.1) / (model.n_tokens + 0.1 * (len(words) + 1))) for x in w))
        assert (got[k]["n_tokens"], got[k]["n_known"]) == (len(w), sum(x in words for x in w))


def test_nothing_to_learn_from(spark):
    model = train(spark.createDataFrame([], SCHEMA))
    assert [r["score"] for r in score(spark.createDataFrame([(1, "a", None)], SCHEMA), model).collect()] == [0.0]
