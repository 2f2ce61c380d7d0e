"""Identifies the language of texts by how they rank their most frequent letter groups.

A profile lists a language's most frequent groups of three bytes, most frequent first, with all that
is no letter read as a space. A text's own list is compared with each profile: every group adds how
far its rank is out of place, and one that the profile lacks adds the longest distance. The nearest
profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributo.llm.arrays import tally
from tributo.llm.words import SLICE_BYTES, text_bytes

PROFILE = 400   # groups of a language's profile, and the distance of a missing one
UNKNOWN = "und"

_letter = np.full(256, 32, np.uint8)
for _c in range(256):
    if _c >= 128 or chr(_c).isalpha():
        _letter[_c] = _c | 32 if _c < 128 else _c


def letter_groups(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For some whole texts at a time: first text, how many, and each group's text and code."""
    data, bounds = text_bytes(texts)
    k, n = 0, len(bounds) - 1
    while k < n:
        to = max(k + 1, int(np.searchsorted(bounds, bounds[k] + SLICE_BYTES, side="right")) - 1)
        cut = bounds[k : to + 1] - bounds[k] + np.arange(to - k + 1)
        letters = np.insert(_letter[data[bounds[k] : bounds[to]]], bounds[k : to + 1] - bounds[k], 32).astype(np.uint64)
        codes = letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:]
        text = np.repeat(np.arange(to - k), np.diff(cut))[: len(codes)]
        ok = (letters[1:-1] != 32) | (letters[:-2] != 32) & (letters[2:] != 32)
        yield k, to - k, text[ok], codes[ok]
        k = to


def learn_profiles(docs: DataFrame, *, text: str = "text", lang: str = "lang", size: int = PROFILE) -> dict[str, list[int]]:
    """Each language's most frequent letter groups over all texts that carry it; null labels teach nothing."""
    def count(batches):
        held: dict[str, list] = {}
        for b in batches:
            names = b.column(0).dictionary_encode()
            which, known = names.indices.to_numpy(), names.dictionary.to_pylist()
            for first, n, at, codes in letter_groups(b.column(1)):
                keys, counts = tally(which[first + at].astype(np.uint64) << np.uint64(24) | codes)
                for k in np.unique(keys >> np.uint64(24)):
                    i, j = np.searchsorted(keys, [k << np.uint64(24), k + np.uint64(1) << np.uint64(24)])
                    parts = held.setdefault(known[int(k)], [])
                    parts.append((keys[i:j] & np.uint64(0xFFFFFF), counts[i:j]))
                    if len(parts) > 50:
                        parts[:] = [tally(*map(np.concatenate, zip(*parts)))]
        for name, parts in held.items():
            codes, counts = tally(*map(np.concatenate, zip(*parts)))
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(counts)], ["lang", "code", "n"])

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    found = labelled.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = found.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r["lang"], []).append(r["code"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], *, size: int = PROFILE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the nearest profile's language and how clearly it won.

    The score is the runner-up's share of the two smallest distances: 0.5 for a tie, 1 for a perfect
    match. A text that is null or has no letter is ``und`` with score 0. Ties go to the first name.
    """
    names = sorted(profiles)
    tables = [(np.sort(np.array(profiles[x], np.uint64)), np.argsort(np.array(profiles[x], np.uint64))) for x in names]

    def of_batches(batches):
        for b in batches:
            for first, n, at, codes in letter_groups(b.column(1)):
                keys, counts = tally(at.astype(np.uint64) << np.uint64(24) | codes)
                # One number orders a text's groups by count, then by code. Counts are numbered, since few different ones occur.
                rare = np.unique(-counts, return_inverse=True)[1].astype(np.uint64)
                order = np.sort((keys >> np.uint64(24)) << np.uint64(42) | rare << np.uint64(24) | keys & np.uint64(0xFFFFFF))
                text_of = (order >> np.uint64(42)).astype(np.int64)
                rank = np.arange(len(order)) - np.searchsorted(text_of, np.arange(n))[text_of]
                top = rank < size
                text_of, rank, code = text_of[top], rank[top], (order & np.uint64(0xFFFFFF))[top]
                far = np.zeros((max(2, len(names)), n))
                for k, (there, places) in enumerate(tables):
                    at = np.minimum(np.searchsorted(there, code), len(there) - 1)
                    away = np.where(there[at] == code, np.abs(places[at] - rank), size)
                    far[k] = np.bincount(text_of, away, n)
                far[len(names):] = np.inf
                best = far.argmin(axis=0)
                two = np.partition(far, 1, axis=0)
                with np.errstate(invalid="ignore"):
                    sure = np.where(np.isinf(two[1]), 1.0, np.where(two[1] > 0, two[1] / (two[0] + two[1]), 0.5))
                known = b.column(2).slice(first, n).to_numpy(zero_copy_only=False).astype(bool) & bool(names)
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(first, n), pa.array([names[i] if ok else UNKNOWN for i, ok in zip(best, known)], pa.string()),
                    pa.array(np.where(known, sure, 0.0)),
                ], ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), has_letter.alias("letters"))
    return source.mapInArrow(of_batches, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]], *, languages: list[str] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose text is in one of the languages; by default in any that has a profile.

    Documents without an id are told apart by a hash of their text.
    """
    def kept(rows: DataFrame, key) -> DataFrame:
        found = identify_language(rows.select(key.alias("doc_id"), F.col(text).alias("text")), profiles)
        wanted = found.where(F.col("lang_pred").isin(languages if languages is not None else list(profiles))).select(F.col("doc_id").alias("wanted_id"))
        return rows.join(wanted, key == wanted["wanted_id"], "left_semi")

    with_id = kept(docs.where(F.col(doc_id).isNotNull()), F.col(doc_id))
    return with_id.unionByName(kept(docs.where(F.col(doc_id).isNull()), F.xxhash64(text)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all ``documents``, learnt from three quarters of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
