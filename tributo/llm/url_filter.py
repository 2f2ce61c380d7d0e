"""Judges URLs by lists of host and path prefixes held as a sorted array of digests.

A rule's text is its host and path. The 64-bit digests of all rules are saved as one sorted array
in the shared folder, and tasks map it into memory. A URL is looked up once for each
of its host's suffixes and each length that paths of rules have. A digest found is confirmed on the
rule's full text, so that two texts with one digest are never confused.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.llm.arrays import open_array, save_array
from tributo.session import fresh_dir


class Rule(NamedTuple):
    host: str    # and all its subdomains
    path: str    # what the URL's path begins with
    verdict: str


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]
_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_upper = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """What follows the first ``://``; both are empty without it."""
    m = _URL.search(url or "")
    return (m[1].translate(_upper), m[2]) if m else ("", "")


class DigestIndex:
    """Rules as sorted digests beside the places of their texts in one run of bytes."""

    def __init__(self, folder: str):
        self.lengths = open_array(folder, "path-lengths", np.int64).tolist()
        self.digests = open_array(folder, "digests", np.uint64)
        self.places = open_array(folder, "places", np.int64)
        self.texts = open_array(folder, "texts", np.uint8)

    @staticmethod
    def save(rules: list[Rule], folder: str) -> None:
        """Writes the rules. Where a host and path occur twice, the last verdict holds."""
        unique = {(r.host.translate(_upper), r.path): r.verdict for r in rules}
        rows = sorted((xxhash.xxh64_intdigest(f"{h}{p}"), f"{h}\n{p}\n{v}".encode()) for (h, p), v in unique.items())
        save_array(folder, "path-lengths", np.array(sorted({len(p) for _, p in unique}), np.int64))
        save_array(folder, "digests", np.array([d for d, _ in rows], np.uint64))
        save_array(folder, "places", np.cumsum([0, *(len(t) for _, t in rows)], dtype=np.int64))
        save_array(folder, "texts", np.frombuffer(b"".join(t for _, t in rows), np.uint8))

    def judge(self, urls: list[str | None]) -> list[tuple[str, str, str | None, str | None]]:
        """Host, path, the longest rule that fits and its verdict; of equally long rules, that of the longer host."""
        parts = [host_and_path(u) for u in urls]
        owner, asked = [], []
        for k, (host, path) in enumerate(parts):
            names = host.split(".")
            for i in range(len(names)):
                suffix = ".".join(names[i:])
                for n in self.lengths:
                    if n <= len(path) and suffix:
                        owner.append(k)
                        asked.append((suffix, path[:n]))
        digests = np.array([xxhash.xxh64_intdigest(h + p) for h, p in asked], np.uint64)
        best: dict[int, tuple] = {}
        if len(self.digests) and len(digests):
            left = np.searchsorted(self.digests, digests)
            hit = np.flatnonzero(self.digests[np.minimum(left, len(self.digests) - 1)] == digests)
            for q in hit.tolist():
                at = int(left[q])
                while at < len(self.digests) and self.digests[at] == digests[q]:
                    host, path, verdict = bytes(self.texts[self.places[at] : self.places[at + 1]]).decode().split("\n")
                    if (host, path) == asked[q]:
                        best[owner[q]] = max(best.get(owner[q], (0,)), (len(host + path), len(host), host + path, verdict))
                    at += 1
        return [(h, p, *(best[k][2:] if k in best else (None, None))) for k, (h, p) in enumerate(parts)]


def judge_urls(pages: DataFrame, rules: list[Rule], *, otherwise: str = "allow", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: host, path, the rule that decides and its verdict, or ``otherwise`` without one.

    A null URL, or one without ``://``, has an empty host and path and fits no rule.
    """
    folder = fresh_dir(pages.sparkSession, "url-rules")
    DigestIndex.save(rules, folder)

    def of_batches(batches):
        index = DigestIndex(folder)
        for b in batches:
            host, path, rule, verdict = zip(*index.judge(b.column(1).to_pylist())) if len(b) else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(x, pa.string()) for x in (host, path, rule, [v or otherwise for v in verdict]))],
                ["page_id", "host", "path", "rule", "verdict"])

    source = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"))
    return source.mapInArrow(of_batches, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every URL of ``pages``."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), RULES)
