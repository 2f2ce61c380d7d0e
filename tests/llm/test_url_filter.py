from tributo.llm import url_filter
from tributo.llm.url_filter import RULES, DigestIndex, Rule, host_and_path, judge_urls

URLS = [
    "https://a.Example.ORG/es/x?q=://", "http://example.org/en/17#t", "http://example.org/en/2", "http://badexample.org/es/", "x://org",
    "https://m.x.com/fr/1", "https://m.x.com/de/1", "https://m.x.com/DE/1", "https://x.net/", None, "", "no scheme/", "://org?/es/", "a://b://c/d",
]


def plain(url):
    host, path = host_and_path(url)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_verdicts_equal_a_check_of_every_rule(spark):
    rows = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(rows, RULES).collect()}
    assert got == {k: plain(u) for k, u in enumerate(URLS)}
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert {r["verdict"] for r in judge_urls(rows, [], otherwise="block").collect()} == {"block"}


def test_equal_digests_are_told_apart_by_their_texts(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: len(text))
    DigestIndex.save([Rule("ab.c", "/x", "block"), Rule("zz.c", "/y", "allow")], str(tmp_path))
    index = DigestIndex(str(tmp_path))
    assert [r[2] for r in index.judge(["s://zz.c/y", "s://ab.c/y", "s://ab.c/x"])] == ["zz.c/y", None, "ab.c/x"]
