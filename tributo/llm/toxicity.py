"""Scores texts for toxicity by the labelled examples that are nearest in TF-IDF cosine.

Terms are words and word beginnings, since many languages mark a word's stem. Those that mark toxic
examples are chosen by a likelihood-ratio test on a bounded sample of labelled rows, and the sample
becomes an inverted index in blocks that know the largest weight of each term. A text is compared
with blocks in the order of the best cosine they can hold, until no block left can improve on the
nearest examples found; so the neighbours are exact. Their labels vote by nearness.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.llm.arrays import tally
from tributo.llm.words import BY_PUNCTUATION, Slice, mix, slices

TOXIC_SAMPLE, CLEAN_SAMPLE = 3000, 5000   # labelled rows at most that the index is fitted on
MAX_SAMPLE_BYTES = 20_000                 # longer labelled texts are left out of the fit
STARTS = (5, 6, 7, 8, 9, 10)              # bytes of the word beginnings that count as terms
MAX_TERMS = 1024
MIN_RATIO = 25.0                          # likelihood ratio (G) that a term needs
NEIGHBOURS = 25
_BLOCK = 32


def text_terms(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Text and 64-bit hash of every term of a slice: each word, and its beginnings if it is longer."""
    text = np.repeat(np.arange(len(s.bounds) - 1), np.diff(s.cut))
    size = s.end - s.start
    lower = BY_PUNCTUATION.lower[s.data]
    texts, terms = [text], [s.hash]
    for n in STARTS:
        long = np.flatnonzero(size > n)
        h = np.full(len(long), n, np.uint64)
        for k in range(n):
            h = h * np.uint64(0x100000001B3) + lower[s.start[long] + k]
        texts.append(text[long])
        terms.append(mix(h))
    return np.concatenate(texts), np.concatenate(terms)


def _distinct_terms(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: the text's place in its column, the term and how often it occurs."""
    text, term = text_terms(s)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(term, prepend=np.uint64(0)) != 0))
    return text[first] + s.first, term[first], np.diff(first, append=len(term))


@dataclass
class ToxicityIndex:
    """Chosen terms with their inverse document frequency, and examples as unit vectors over them."""

    terms: np.ndarray        # sorted hashes
    idf: np.ndarray
    vectors: np.ndarray      # example x term
    toxic: np.ndarray        # example: 0 or 1
    ids: np.ndarray
    bounds: np.ndarray       # block x term: largest weight within the block
    prior: float             # share of toxic examples among those without any chosen term

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        v = (1 + np.log(counts)) * self.idf[terms]
        return v / np.sqrt((v * v).sum())

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact nearest examples that share a term, and their cosines."""
        most = self.bounds[:, terms] @ weights
        found, near, floor = np.zeros(0, np.int64), np.zeros(0), 0.0
        order = np.argsort(-most, kind="stable")
        order = order[most[order] > 0]
        for k in range(0, len(order), 8):
            blocks = order[k : k + 8]
            blocks = blocks[most[blocks] >= floor]
            if not len(blocks):
                break
            at = (blocks[:, None] * _BLOCK + np.arange(_BLOCK)).ravel()
            at = at[at < len(self.ids)]
            cosine = self.vectors[at[:, None], terms] @ weights
            found, near = np.concatenate([found, at[cosine > 0]]), np.concatenate([near, cosine[cosine > 0]])
            best = np.lexsort((found, -near))[:NEIGHBOURS]
            found, near = found[best], near[best]
            floor = near[-1] if len(near) == NEIGHBOURS else 0.0
        return found, near


def _log_ratio(a, b, n_a, n_b):
    """Likelihood ratio of two shares being equal."""
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda x, n, p: np.where(x > 0, x * np.log(x / (n * p)), 0) + np.where(n - x > 0, (n - x) * np.log((n - x) / (n * (1 - p))), 0)
        p = (a + b) / (n_a + n_b)
        return 2 * (part(a, n_a, p) + part(b, n_b, p))


def fit_index(rows: list[tuple[int, str, int]]) -> ToxicityIndex:
    """An index of (id, text, toxic) rows."""
    toxic = np.array([r[2] for r in rows], np.int64)
    texts = pa.array([r[1] for r in rows], pa.string())
    # In how many clean and toxic examples each term occurs, without holding all their terms at once.
    held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2
    for s in slices(texts, BY_PUNCTUATION):
        text, term = _distinct_terms(s)[:2]
        for k in (0, 1):
            new = tally(term[toxic[text] == k])
            held[k] = tally(*(np.concatenate(x) for x in zip(held[k], new)))
    n_toxic, n_clean = int(toxic.sum()), int(len(toxic) - toxic.sum())
    terms = np.union1d(held[0][0], held[1][0])
    b, a = np.zeros(len(terms)), np.zeros(len(terms))
    for counts, (found, n) in zip((b, a), held):
        counts[np.searchsorted(terms, found)] = n
    every = a + b
    ratio = np.where(a * max(n_clean, 1) > b * max(n_toxic, 1), _log_ratio(a, b, max(n_toxic, 1), max(n_clean, 1)), 0)
    chosen = np.sort(np.lexsort((terms, -ratio))[:MAX_TERMS])
    chosen = chosen[ratio[chosen] >= MIN_RATIO]
    terms, idf = terms[chosen], np.log((1 + len(rows)) / (1 + every[chosen])) + 1
    vectors = np.zeros((len(rows), len(terms)), np.float32)
    for s in slices(texts, BY_PUNCTUATION) if len(terms) else ():
        text, term, counts = _distinct_terms(s)
        at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        ok = terms[at] == term
        vectors[text[ok], at[ok]] = (1 + np.log(counts[ok])) * idf[at[ok]]
    norm = np.sqrt((vectors * vectors).sum(axis=1))
    bare = norm == 0
    prior = float((toxic[bare].sum() + 0.5) / (bare.sum() + 10)) if len(rows) else 0.0
    # Examples with the same heaviest term share blocks, which keeps the blocks' bounds tight.
    keep = np.flatnonzero(~bare)
    keep = keep[np.lexsort((keep, vectors[keep].argmax(axis=1)))] if len(keep) else keep
    vectors = vectors[keep] / norm[keep, None]
    bounds = np.array([vectors[k : k + _BLOCK].max(axis=0) for k in range(0, len(keep), _BLOCK)] or np.zeros((0, len(terms))))
    return ToxicityIndex(terms, idf, vectors, toxic[keep], np.array([r[0] for r in rows], np.int64)[keep], bounds, prior)


def learn_toxicity(labelled: DataFrame, *, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityIndex:
    """Fits an index on at most TOXIC_SAMPLE toxic and CLEAN_SAMPLE clean rows, taken by a hash of their id.

    Rows without a label or text, and texts beyond MAX_SAMPLE_BYTES, are no examples.
    """
    rows = labelled.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.col(toxic).cast("int").alias("toxic"))
    rows = rows.where(F.octet_length("text") <= MAX_SAMPLE_BYTES)
    sample = []
    for value, n in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)):
        ids = rows.where(F.col("toxic") == value).select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id").limit(n)
        sample += [tuple(r) for r in rows.where(F.col("toxic") == value).join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi").collect()]
    return fit_index(sorted(sample))


def score_toxicity(docs: DataFrame, index: ToxicityIndex, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: a score from 0 to 1 and the ids of the three nearest examples.

    A text without any chosen term, and an empty or null one, gets the share of toxic examples among
    the examples without such terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def of_batches(batches):
        ix, known = shared.value, {}
        seen = np.zeros(1 << 20, bool)
        seen[ix.terms & np.uint64((1 << 20) - 1)] = True

        def vote(terms, counts):
            found, near = ix.nearest(terms, ix.weigh(terms, counts))
            # Two nearly neutral votes keep a lone distant neighbour from deciding.
            return float((near * near * ix.toxic[found]).sum() + 0.1 * ix.prior) / float((near * near).sum() + 0.1), ix.ids[found[:3]].tolist()

        for b in batches:
            for s in slices(b.column(1), BY_PUNCTUATION):
                n = len(s.bounds) - 1
                score, evidence = np.full(n, ix.prior), [[] for _ in range(n)]
                text_of, term = text_terms(s)
                hit = np.flatnonzero(seen[term & np.uint64((1 << 20) - 1)]) if len(ix.terms) else np.zeros(0, int)
                at = np.minimum(np.searchsorted(ix.terms, term[hit]), len(ix.terms) - 1)
                ok = ix.terms[at] == term[hit] if len(hit) else hit.astype(bool)
                keys, counts = tally(text_of[hit[ok]].astype(np.uint64) << np.uint64(32) | at[ok].astype(np.uint64))
                owner = (keys >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                for i, j in zip(first, np.append(first[1:], len(keys))):
                    terms = (keys[i:j] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                    key = terms.tobytes() + counts[i:j].tobytes()
                    if key not in known:
                        if len(known) > 50_000:
                            known.clear()
                        known[key] = vote(terms, counts[i:j])
                    score[owner[i]], evidence[owner[i]] = known[key]
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(s.first, n), pa.array(np.clip(score, 0, 1)), pa.array(evidence, pa.list_(pa.int64())),
                ], ["doc_id", "score", "nearest_examples"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(of_batches, "doc_id long, score double, nearest_examples array<long>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores all ``documents``, learning from ``labels`` of three quarters of them, chosen by a checksum of the id."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    examples = docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id")
    return score_toxicity(docs, learn_toxicity(examples)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "nearest_examples",
    )
