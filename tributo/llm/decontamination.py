"""Finds passages of benchmark items in training documents and removes them.

Both sides are reduced to lower-case words. Every run of ``window`` consecutive words of an item is
a window; an item with fewer words is one window as a whole. The windows' hashes are broadcast and
each document is scanned once, word by word; a matching hash counts only if the words themselves
are equal. A benchmark larger than ``max_block_words`` is dealt into blocks of at most that size and
the documents are scanned once per block, so no broadcast outgrows the bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tributo.llm.words import BY_PUNCTUATION, Slice, slices, windows

WINDOW = 10
MAX_BLOCK_WORDS = 5_000_000
_FILTER_BITS = 22
_HITS = "_hit_words"  # column that carries the hits of earlier blocks


class Windows(NamedTuple):
    """Windows of benchmark items: for each length in words, sorted hashes, their words and items."""

    hashes: dict[int, np.ndarray]
    words: dict[int, list[bytes]]
    items: dict[int, list[list[int]]]
    seen: dict[int, np.ndarray]  # by the low bits of a hash: whether any window has them


def _joined(s: Slice, i: int, n: int) -> bytes:
    return b" ".join(bytes(BY_PUNCTUATION.lower[s.data[s.start[k] : s.end[k]]]) for k in range(i, i + n))


def item_windows(rows: list[tuple[int | None, str | None]], window: int = WINDOW) -> Windows:
    """The windows of (item id, text) rows. Items without words have none."""
    found: dict[int, dict[bytes, tuple[int, set]]] = {}
    for s in slices(pa.array([t for _, t in rows], pa.string()), BY_PUNCTUATION):
        for k in range(len(s.bounds) - 1):
            at, to = int(s.cut[k]), int(s.cut[k + 1])
            n = min(window, to - at)
            if n:
                for i, h in enumerate(windows(s.hash[at:to], n).tolist(), at):
                    found.setdefault(n, {}).setdefault(_joined(s, i, n), (h, set()))[1].add(rows[s.first + k][0])
    out = Windows({}, {}, {}, {})
    for n, by_words in found.items():
        rows_n = sorted((h, w, sorted(i for i in items if i is not None)) for w, (h, items) in by_words.items())
        out.hashes[n] = np.array([r[0] for r in rows_n], np.uint64)
        out.words[n], out.items[n] = [r[1] for r in rows_n], [r[2] for r in rows_n]
        out.seen[n] = np.zeros(1 << _FILTER_BITS, bool)
        out.seen[n][out.hashes[n] & np.uint64((1 << _FILTER_BITS) - 1)] = True
    return out


def find_hits(s: Slice, known: Windows) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Which words of a slice lie in an occurrence of a window, and the items found by text."""
    change = np.zeros(len(s.hash) + 1, np.int64)
    text_of = np.repeat(np.arange(len(s.bounds) - 1), np.diff(s.cut))
    items: dict[int, set[int]] = {}
    for n, sorted_hashes in known.hashes.items():
        runs = windows(s.hash, n)
        at = np.flatnonzero(known.seen[n][runs & np.uint64((1 << _FILTER_BITS) - 1)])
        at = at[text_of[at] == text_of[at + n - 1]]
        left = np.searchsorted(sorted_hashes, runs[at])
        same = sorted_hashes[np.minimum(left, len(sorted_hashes) - 1)] == runs[at]
        for i, k in zip(at[same].tolist(), left[same].tolist()):
            words = _joined(s, i, n)
            while k < len(sorted_hashes) and sorted_hashes[k] == runs[i]:
                if known.words[n][k] == words:
                    change[i] += 1
                    change[i + n] -= 1
                    items.setdefault(int(text_of[i]), set()).update(known.items[n][k])
                k += 1
    return np.cumsum(change[:-1]) > 0, items


def _runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of True."""
    edges = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _blocks(benchmark: DataFrame, item_id: str, text: str, max_words: int) -> Iterator[list[tuple]]:
    """The benchmark's rows in blocks whose texts hold at most about ``max_words`` words each."""
    rows = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(text).alias("words")).where("words is not null")
    n_bytes = rows.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    n = max(1, math.ceil(n_bytes / (2 * max_words)))  # a word and its separator take two bytes at least
    for k in range(n):
        part = rows if n == 1 else rows.where(F.pmod(F.xxhash64("item", "words"), F.lit(n)) == k)
        yield [tuple(r) for r in part.collect()]


def contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, max_block_words: int = MAX_BLOCK_WORDS,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document: its words, the hit ones (as ranges and counted) and the items found.

    A null text has no words. An item without an id still marks words as hit but is not listed; an
    item id that repeats counts once. Without benchmark rows nothing is hit.
    """
    spark = docs.sparkSession
    schema = "doc_id long, n_words long, hits array<struct<first:long,after:long>>, items array<long>"

    def scan(known):
        def of_batches(batches):
            for b in batches:
                for s in slices(b.column(1), BY_PUNCTUATION):
                    hit, items = find_hits(s, known.value)
                    begins, ends = [], []
                    for k in range(len(s.bounds) - 1):
                        x, y = _runs(hit[s.cut[k] : s.cut[k + 1]]) if k in items else ((), ())
                        begins.append(x)
                        ends.append(y)
                    yield pa.RecordBatch.from_arrays([
                        b.column(0).slice(s.first, len(begins)),
                        pa.array(np.diff(s.cut), pa.int64()),
                        pa.array([[{"first": int(i), "after": int(j)} for i, j in zip(x, y)] for x, y in zip(begins, ends)],
                                 pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))),
                        pa.array([sorted(items.get(k, ())) for k in range(len(begins))], pa.list_(pa.int64())),
                    ], ["doc_id", "n_words", "hits", "items"])
        return of_batches

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    parts = [
        source.mapInArrow(scan(spark.sparkContext.broadcast(item_windows(rows, window))), schema)
        for rows in _blocks(benchmark, item_id, item_text, max_block_words)
    ]
    found = parts[0]
    if len(parts) > 1:
        for p in parts[1:]:
            found = found.union(p.where(F.size("hits") > 0))
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(F.lit(0), h["after"] - F.greatest(a["upto"], h["first"]))).alias("n"),
            F.greatest(a["upto"], h["after"]).alias("upto"),
        ),
    )["n"]
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "hits", "items")


def _cut(s: Slice, hit: np.ndarray, part: pa.RecordBatch, at: int, max_share: float) -> pa.RecordBatch:
    """The rows of a slice without the hit words of the text in column ``at``; rows with a larger share of them are left out."""
    upto = np.concatenate([[0], np.cumsum(hit)])
    found = np.flatnonzero(np.diff(upto[s.cut]))
    if not len(found):
        return part
    texts, keep = part.column(at).to_pylist(), np.ones(len(part), bool)
    for k in found.tolist():
        of_text = hit[s.cut[k] : s.cut[k + 1]]
        keep[k] = of_text.mean() <= max_share
        left, pieces = int(s.bounds[k]), []
        for i, j in zip(*_runs(of_text)):
            pieces.append(bytes(s.data[left : s.start[s.cut[k] + i]]))
            left = int(s.end[s.cut[k] + j - 1])
        texts[k] = b"".join([*pieces, bytes(s.data[left : s.bounds[k + 1]])]).decode()
    return part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type)).filter(pa.array(keep))


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, max_block_words: int = MAX_BLOCK_WORDS,
    max_share: float = 0.5, text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The documents without benchmark passages, with the columns they came with.

    A passage is cut from its first hit word to its last. A document of which more than
    ``max_share`` of the words are hit is dropped. Other documents stay as they are, also those
    without text.
    """
    def clean(known, last):
        def of_batches(batches):
            for b in batches:
                at = b.schema.get_field_index(text)
                for s in slices(b.column(at), BY_PUNCTUATION):
                    hit, _ = find_hits(s, known.value)
                    part = b.slice(s.first, len(s.bounds) - 1)
                    if (before := part.schema.get_field_index(_HITS)) >= 0:
                        for k, edges in enumerate(part.column(before).to_pylist()):
                            for i, j in zip(edges[::2], edges[1::2]):
                                hit[s.cut[k] + i : s.cut[k] + j] = True
                        part = part.select([c for c in part.schema.names if c != _HITS])
                    if last:
                        yield _cut(s, hit, part, at, max_share)
                    else:
                        edges = [np.column_stack(_runs(hit[i:j])).ravel() for i, j in zip(s.cut[:-1], s.cut[1:])]
                        yield part.append_column(_HITS, pa.array(edges, pa.list_(pa.int64())))
        return of_batches

    # Each block adds its hits in the original text to the row; the last one cuts them all.
    known = [docs.sparkSession.sparkContext.broadcast(item_windows(rows, window)) for rows in _blocks(benchmark, item_id, item_text, max_block_words)]
    schema = docs.schema
    marked = StructType([*schema.fields, StructField(_HITS, ArrayType(LongType()))])
    for k, windows_of_block in enumerate(known, 1):
        docs = docs.mapInArrow(clean(windows_of_block, k == len(known)), schema if k == len(known) else marked)
    return docs


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of ``documents`` repeats items of ``benchmark``."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
