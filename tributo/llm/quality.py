"""Scores texts for quality with a generalised additive model with pairwise interactions.

A text is described by shares and lengths that hold in any language: capitals, digits, symbols, word
and line lengths, repeated words and phrases. Each feature is cut into bins, and boosting visits the
features in turn, each time adding a small tree over the bins of one feature to that feature's lookup
table. The pairs of features that explain most of what is left get tables of their own in the same way.
A score is a sum of table entries, so the tables show what each feature contributes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.llm.words import BY_SPACE, Slice, slices, windows

SAMPLE = 20_000      # labelled rows at most that the model is fitted on
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIRS = 150, 10
RATE = 0.1           # share of each tree's step that is taken
PENALTY = 5.0        # shrinks the step of bins with few rows

_BYTES = np.arange(256)
CHARACTERS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "spaces": np.isin(_BYTES, [32, *range(9, 14)]),
    "sentence marks": np.isin(_BYTES, list(b".,;:'\"")),
    "exclamations": np.isin(_BYTES, list(b"!?")),
    "symbols": np.isin(_BYTES, list(b"#$%&*|<>{}[]()=+_/\\@^~`-")),
    "beyond ASCII": _BYTES >= 128,
}
FEATURES = (
    "bytes", "words", *CHARACTERS, "bytes a word", "longest word", "words a line", "distinct words", "distinct phrases",
    "words without a letter", "most frequent word",
)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)


def _distinct(text: np.ndarray, item: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` texts: how many different items it has, and how often the most frequent occurs."""
    order = np.lexsort((item, text))
    text, item = text[order], item[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=np.uint64(0)) != 0))
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text[first], np.diff(first, append=len(text)))
    return np.bincount(text[first], minlength=n), most


def text_features(s: Slice) -> np.ndarray:
    """Text x feature, for the texts of a slice; all zeros for a text without words."""
    n = len(s.bounds) - 1
    size, words = np.diff(s.bounds), np.diff(s.cut)
    text = np.repeat(np.arange(n), words)

    def count(of_byte: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(of_byte[s.data]))
        return total[s.bounds[1:]] - total[s.bounds[:-1]]

    letters = np.append(0, np.cumsum(_LETTER[s.data]))
    bare = np.bincount(text[letters[s.end] == letters[s.start]], minlength=n)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, text, s.end - s.start)
    kinds, most = _distinct(text, s.hash, n)
    phrases, inside = windows(s.hash, 3), text[2:] == text[: max(len(text) - 2, 0)]
    own = text[: len(phrases)][inside]
    phrase_kinds = _distinct(own, phrases[inside], n)[0]
    lines = 1 + count(_BYTES == 10)
    some, many = np.maximum(size, 1), np.maximum(words, 1)
    out = np.column_stack([
        np.log1p(size), np.log1p(words), *(count(c) / some for c in CHARACTERS.values()), size / many, longest, words / lines,
        kinds / many, phrase_kinds / np.maximum(np.bincount(own, minlength=n), 1), bare / many, most / many,
    ])
    out[words == 0] = 0
    return out


def _step(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gain of a leaf and the value it takes, from sums of gradients and curvatures."""
    return g * g / (h + PENALTY), g / (h + PENALTY)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value of each bin under the tree that cuts a row of bins ``depth`` times, each time where it gains most."""
    whole, value = _step(g.sum(), h.sum())
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _step(left_g, left_h)[0] + _step(g.sum() - left_g, h.sum() - left_h)[0]
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > whole + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), value)


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The tree that cuts a table of two features once along each: its gain and the value of each cell."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    parts = []
    for c in (cg, ch):
        a, row, column, total = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        parts.append(np.stack([a, row - a, column - a, total - row - column + a]))
    gains, values = _step(*parts)
    gain = gains.sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values[:, i, j]
    return float(gain[i, j]), out


@dataclass
class QualityModel:
    """Log odds of good quality: ``base`` plus one entry of each table."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)         # inner bin edges of each feature
    tables: list[np.ndarray] = field(default_factory=list)        # one value for each bin
    pair_edges: list[np.ndarray] = field(default_factory=list)    # the coarser bins of the pairs
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        odds = np.full(len(x), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            odds += table[np.searchsorted(edges, x[:, k], side="right")]
        coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            odds += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-odds))


def fit_quality(x: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fits the tables to rows of features and their labels, 0 or 1."""
    n = len(good)
    share = (good.sum() + 1) / (n + 2)
    model = QualityModel(float(np.log(share / (1 - share))))
    if not n or good.min() == good.max():
        return model

    def cut(bins):
        edges = [np.unique(np.quantile(c, np.arange(1, bins) / bins, method="nearest")) for c in x.T]
        return edges, [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]

    model.edges, fine = cut(BINS)
    model.pair_edges, coarse = cut(PAIR_BINS)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    odds = np.full(n, model.base)

    def slopes(at, bins):
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(at, good - p, bins), np.bincount(at, p * (1 - p), bins)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            step = RATE * _tree(*slopes(fine[k], len(table)))
            table += step
            odds += step[fine[k]]
    shape = {(a, b): (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1) for a, b in combinations(range(x.shape[1]), 2)}
    shape = {pair: s for pair, s in shape.items() if min(s) > 1}
    cell = {(a, b): coarse[a] * s[1] + coarse[b] for (a, b), s in shape.items()}

    def quarters(pair):
        return _quarters(*(v.reshape(shape[pair]) for v in slopes(cell[pair], np.prod(shape[pair]))))

    chosen = sorted(shape, key=lambda pair: -quarters(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros(shape[pair]) for pair in chosen}
    for _ in range(ROUNDS):
        for pair, table in model.pairs.items():
            step = RATE * quarters(pair)[1]
            table += step
            odds += step.ravel()[cell[pair]]
    return model


def _example_features(batches):
    """Turns (doc_id, good, text) into (doc_id, good, features)."""
    for b in batches:
        for s in slices(b.column(2), BY_SPACE):
            x = text_features(s)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(FEATURES), pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([*b.slice(s.first, len(x)).columns[:2], lists], ["doc_id", "good", "features"])


def learn_quality(labelled: DataFrame, *, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> QualityModel:
    """Fits a model on at most ``sample`` labelled rows, taken by a hash of their id; rows without a label don't count."""
    rows = labelled.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(quality).cast("int").alias("good"), F.col(text).cast("string").alias("text"))
    rows = rows.where(F.col("good").isin(0, 1) & F.col("doc_id").isNotNull())
    ids = rows.select("doc_id", F.xxhash64("doc_id").alias("h")).distinct().orderBy("h", "doc_id").limit(sample).select("doc_id")
    chosen = rows.join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", "good", "text")
    found = chosen.mapInArrow(_example_features, "doc_id long, good int, features array<double>").orderBy("doc_id", "good", "features").toArrow()
    x = found.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return fit_quality(x, found.column("good").to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score): the chance, from 0 to 1, that each whole text is of good quality.

    Null and empty texts are scored like any text without words. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches):
        for b in batches:
            for s in slices(b.column(1), BY_SPACE):
                score = shared.value.score(text_features(s))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(s.first, len(score)), pa.array(score)], ["doc_id", "score"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(of_batches, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores all ``documents``, learning from ``labels`` of four fifths of them, chosen by a checksum of the id."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "quality"), "doc_id")
    return score_quality(docs, learn_quality(examples)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
