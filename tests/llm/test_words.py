import re

import numpy as np
import pyarrow as pa

from tributo.llm.words import BY_PUNCTUATION, BY_SPACE, slices, windows

TEXTS = ["The cat  sat", None, "", " \t\n", "É the THE\x0bcat,", "x" * 5000, "a-b 12é|z", "end", "\x00 \x7f ~"]


def found(rule):
    out = [[] for _ in TEXTS]
    for s in slices(pa.array(TEXTS), rule):
        for k in range(len(s.bounds) - 1):
            for i in range(s.cut[k], s.cut[k + 1]):
                out[s.first + k].append((bytes(rule.lower[s.data[s.start[i] : s.end[i]]]).decode(), int(s.hash[i])))
    return out


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_match_their_patterns_and_equal_words_share_a_hash():
    for rule, pattern in ((BY_SPACE, r"[^\x20\x09-\x0D]+"), (BY_PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        rows = found(rule)
        assert [[w for w, _ in r] for r in rows] == [re.findall(pattern, lowered(t)) for t in TEXTS]
        pairs = {x for r in rows for x in r}
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_windows_depend_on_order():
    h = np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint64)
    w = windows(h, 3)
    assert w[0] == w[3] and len(set(w.tolist())) == 5
    assert len(windows(h, 9)) == 0
