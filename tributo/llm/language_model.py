"""An interpolated modified Kneser-Ney model of word n-grams, and the scores it gives to texts.

Training counts the corpus in Spark. Words are counted by hash; a word's place among the sorted
hashes is its number. Longer n-grams are counted length by length: the key of one is the number of
all its words but the last, and the last word's number; its place among the sorted keys is its own
number. Each task sends one packed, sorted run of keys per bucket, not one row per key, and each
bucket's merged arrays are written to the shared folder, where later tasks memory-map them. Buckets
grow in number with the corpus, so the size of what one task merges stays the same.

N-grams that begin alike lie next to each other, so what follows a beginning is summed from their counts
when it is asked for. Only the sums of beginnings with many followers are stored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.llm.arrays import delete_folder, expand, open_array, pack, save_array, squeeze, tally, unpack
from tributo.llm.words import BY_SPACE, Slice, slices
from tributo.session import fresh_dir

ORDER = 3                 # words of the longest n-grams
BUCKET_BYTES = 16 << 20   # training text per bucket
FEW = 32                  # followers of a beginning that are summed when asked for
_FLUSH = 6_000_000        # keys that a task gathers before it sends them
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among the word hashes
_RUN = "bucket int, keys binary, counts binary"


def _send(keys: np.ndarray, counts: np.ndarray, bucket_of: np.ndarray):
    """Sorted keys as one packed row per bucket."""
    first = np.flatnonzero(np.diff(bucket_of, prepend=-1))
    last = np.append(first[1:], len(keys))
    yield pa.RecordBatch.from_arrays([
        pa.array(bucket_of[first], pa.int32()),
        pa.array([squeeze(pack(keys[i:j])) for i, j in zip(first, last)], pa.binary()),
        pa.array([squeeze(counts[i:j].astype(np.uint32).tobytes()) for i, j in zip(first, last)], pa.binary()),
    ], ["bucket", "keys", "counts"])


def _gathered(parts, bucket_of):
    """Counts the keys that come in parts and sends them, some millions at a time."""
    held, size = [], 0
    for keys in parts:
        held.append(keys)
        size += len(keys)
        if size >= _FLUSH:
            keys, counts = tally(np.concatenate(held))
            held, size = [], 0
            yield from _send(keys, counts, bucket_of(keys))
    if size:
        keys, counts = tally(np.concatenate(held))
        yield from _send(keys, counts, bucket_of(keys))


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([unpack(expand(x)) for x in table.column("keys").to_pylist()])
    counts = np.concatenate([np.frombuffer(expand(x), np.uint32) for x in table.column("counts").to_pylist()])
    return table.column("bucket")[0].as_py(), *tally(keys, counts.astype(np.int64))


def _classes(counts: np.ndarray) -> list[int]:
    return [int(np.count_nonzero(counts == k)) for k in (1, 2, 3, 4)]


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and 3 or more; half, where a corpus is too small to tell."""
    y = n1 / (n1 + 2 * n2) if n1 else 0
    raw = [0.0] + [k - (k + 1) * y * b / a if a and b else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0] + [min(max(d, 0.1), k - 0.05) for k, d in enumerate(raw[1:], 1)])


@dataclass
class LanguageModel:
    """Where a trained model's arrays lie, and the few numbers that hold for all of it."""

    folder: str
    order: int
    buckets: int
    n_tokens: int
    offsets: dict[int, np.ndarray]     # by length: number of the first n-gram of each bucket; then of all
    discounts: dict[int, np.ndarray]   # by length
    rest: float = 1.0                  # probability that the word level leaves to the uniform one

    def size(self, n: int) -> int:
        """How many distinct n-grams there are; as a number, it stands for the begin of a text."""
        return int(self.offsets[n][-1])

    @property
    def n_words(self) -> int:
        return self.size(1)

    def per_bucket(self, n: int) -> int:
        """How many beginnings, by number, a bucket of n-grams covers; for words, how many words."""
        return self.size(max(1, n - 1)) // self.buckets + 1

    def keys(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return before.astype(np.uint64) << np.uint64(self.n_words.bit_length()) | word.astype(np.uint64)

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers that keys are made of."""
        bits = self.n_words.bit_length()
        return (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64)

    def bucket(self, n: int, keys: np.ndarray) -> np.ndarray:
        return ((self.split(keys)[0] if n > 1 else keys.astype(np.int64)) // self.per_bucket(n)).astype(np.int32)


def _hash_bucket(buckets: int):
    width = np.uint64(min((1 << 64) // buckets + 1, (1 << 64) - 1))
    return lambda hashes: np.minimum(hashes // width, np.uint64(buckets - 1)).astype(np.int32)


class _Lookup:
    """The memory-mapped arrays of a model."""

    def __init__(self, model: LanguageModel):
        self.model, self.open = model, {}

    def array(self, name: str, bucket: int, dtype) -> np.ndarray:
        if (name, bucket) not in self.open:
            self.open[name, bucket] = open_array(self.model.folder, f"{name}-{bucket}", dtype)
        return self.open[name, bucket]

    def search(self, name: str, keys: np.ndarray, bucket_of: np.ndarray) -> np.ndarray:
        """Places of sorted keys within their buckets' sorted arrays; -1 where missing."""
        at = np.full(len(keys), -1, np.int64)
        first = np.flatnonzero(np.diff(bucket_of, prepend=-1))
        for i, j in zip(first, np.append(first[1:], len(keys))):
            there = self.array(name, int(bucket_of[i]), np.uint64)
            if len(there):
                k = np.searchsorted(there, keys[i:j])
                at[i:j] = np.where(there[np.minimum(k, len(there) - 1)] == keys[i:j], k, -1)
        return at

    def take(self, name: str, bucket_of: np.ndarray, at: np.ndarray, dtype) -> np.ndarray:
        """Values at places within buckets; 0 where the place is -1. Buckets must rise."""
        out = np.zeros(len(at), np.uint64 if dtype is np.uint64 else np.int64)
        first = np.flatnonzero(np.diff(bucket_of, prepend=-1))
        for i, j in zip(first, np.append(first[1:], len(at))):
            ok = at[i:j] >= 0
            if ok.any():
                out[i:j][ok] = self.array(name, int(bucket_of[i]), dtype)[at[i:j][ok]]
        return out

    def word_numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, or -1, and its count in the training text."""
        keys, back = np.unique(hashes, return_inverse=True)
        buckets = _hash_bucket(self.model.buckets)(keys)
        at = self.search("words", keys, buckets)
        counts = self.take("word-counts", buckets, at, np.int64)
        return np.where(at >= 0, at + self.model.offsets[1][buckets], -1)[back], counts[back]

    def counts(self, n: int, bucket: int, at: np.ndarray) -> np.ndarray:
        """Counts of the n-grams at some places of a bucket: a byte each, and those from 255 in a list of their own."""
        found = self.array(f"counts-{n}", bucket, np.uint8)[at].astype(np.int64)
        large = np.flatnonzero(found == 255)
        if len(large):
            places, values = self.array(f"large-counts-{n}", bucket, np.int64).reshape(2, -1)
            found[large] = values[np.searchsorted(places, at[large])]
        return found

    def followers(self, n: int, heads: np.ndarray) -> np.ndarray:
        """For beginnings of n-grams: the sum of their followers' counts, and how many of these are 1, 2 and more."""
        m = self.model
        heads, back = np.unique(heads, return_inverse=True)
        sums = np.zeros((4, len(heads)), np.int64)
        bucket_of = np.where(heads >= 0, heads // m.per_bucket(n), -1)
        first = np.flatnonzero(np.diff(bucket_of, prepend=-2))
        for i, j in zip(first, np.append(first[1:], len(heads))):
            bucket = int(bucket_of[i])
            grams = self.array(f"grams-{n}", bucket, np.uint64) if bucket >= 0 else ()
            if not len(grams):
                continue
            low = m.keys(heads[i:j], np.zeros(j - i, np.int64))
            begin = np.searchsorted(grams, low)
            size = np.searchsorted(grams, low | np.uint64((1 << m.n_words.bit_length()) - 1), "right") - begin
            few = np.flatnonzero((size > 0) & (size <= FEW))
            if len(few):
                start = np.cumsum(size[few]) - size[few]
                counts = self.counts(n, bucket, np.repeat(begin[few] - start, size[few]) + np.arange(size[few].sum()))
                sums[:, i + few] = _sums(counts, start)
            many = np.flatnonzero(size > FEW)
            if len(many):
                stored = self.array(f"followers-{n}", bucket, np.int64).reshape(5, -1)
                sums[:, i + many] = stored[1:, np.searchsorted(stored[0], heads[i:j][many])]
        return sums[:, back]

    def find(self, n: int, before: np.ndarray, word: np.ndarray, counted: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The number of each n-gram, or -1, and its count if that is asked for."""
        known = (before >= 0) & (word >= 0)
        keys, back = np.unique(self.model.keys(before[known], word[known]), return_inverse=True)
        buckets = self.model.bucket(n, keys)
        at = self.search(f"grams-{n}", keys, buckets)
        number, count = np.full(len(word), -1, np.int64), np.zeros(len(word), np.int64)
        number[known] = np.where(at >= 0, at + self.model.offsets[n][buckets], -1)[back]
        if counted:
            found = np.zeros(len(keys), np.int64)
            first = np.flatnonzero(np.diff(buckets, prepend=-1))
            for i, j in zip(first, np.append(first[1:], len(keys))):
                there = i + np.flatnonzero(at[i:j] >= 0)
                if len(there):
                    found[there] = self.counts(n, int(buckets[i]), at[there])
            count[known] = found[back]
        return number, count

    def without_first(self, n: int, numbers: np.ndarray) -> np.ndarray:
        """The numbers of n-grams' last n - 1 words."""
        m = self.model
        numbers, back = np.unique(numbers, return_inverse=True)
        inner = numbers < m.size(n)
        bucket = np.searchsorted(m.offsets[n], numbers[inner], "right") - 1
        keys = self.take(f"grams-{n}", bucket, numbers[inner] - m.offsets[n][bucket], np.uint64)
        before, word = m.split(keys)
        out = np.full(len(numbers), m.size(n - 1), np.int64)
        out[inner] = word if n == 2 else self.find(n - 1, self.without_first(n - 1, before), word)[0]
        return out[back]


def _with_ends(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with one end after each text; the texts' bounds among them; where texts begin."""
    hashes = np.insert(s.hash, s.cut[1:], _END)
    cut = s.cut + np.arange(len(s.cut))
    return hashes, cut, cut[:-1]


def _before(numbers: np.ndarray, begins: np.ndarray, mark: int) -> np.ndarray:
    """The number that stands before each token; texts begin after a mark of their own."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[begins] = mark
    return before


def _sums(counts: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The sum of each run of counts, and how many of them are 1, 2 and more."""
    return np.stack([np.add.reduceat(x, start, dtype=np.int64) for x in (counts, counts == 1, counts == 2, counts > 2)])


def _save_counts(model: LanguageModel, n: int, bucket: int, keys: np.ndarray, counts: np.ndarray) -> list[int]:
    """Saves the counts of a bucket's n-grams, and the sums of long runs that begin alike; returns the counts' classes."""
    save_array(model.folder, f"counts-{n}-{bucket}", np.minimum(counts, 255).astype(np.uint8))
    large = np.flatnonzero(counts >= 255)
    save_array(model.folder, f"large-counts-{n}-{bucket}", np.stack([large, counts[large]]).astype(np.int64))
    head = model.split(keys)[0]
    start = np.flatnonzero(np.diff(head, prepend=-1))
    many = np.diff(start, append=len(head)) > FEW
    save_array(model.folder, f"followers-{n}-{bucket}", np.concatenate([head[start][None, many], _sums(counts, start)[:, many]]))
    return _classes(counts)


def _count_ngrams(texts: DataFrame, model: LanguageModel, n: int) -> DataFrame:
    """Saves all n-grams; returns, in runs, how many different words stand before each one's last n - 1 words."""
    def count(batches):
        look = _Lookup(model)

        def parts():
            for b in batches:
                for s in slices(b.column(0), BY_SPACE):
                    hashes, _, begins = _with_ends(s)
                    words = numbers = look.word_numbers(hashes)[0]
                    for k in range(2, n):
                        numbers = look.find(k, _before(numbers, begins, model.size(k - 1)), words)[0]
                    yield model.keys(_before(numbers, begins, model.size(n - 1)), words)

        yield from _gathered(parts(), lambda keys: model.bucket(n, keys))

    def save(table: pa.Table) -> pa.Table:
        bucket, keys, counts = _merged(table)
        save_array(model.folder, f"grams-{n}-{bucket}", keys)
        # Only the longest n-grams count as often as they occur; others, by the words before them.
        classes = _save_counts(model, n, bucket, keys, counts) if n == model.order else [0] * 4
        before, word = model.split(keys)
        ends, counts = tally(word.astype(np.uint64) if n == 2 else model.keys(_Lookup(model).without_first(n - 1, before), word))
        rows = pa.Table.from_batches(_send(ends, counts, model.bucket(n - 1, ends)))
        more = len(rows) - 1
        return rows.append_column("own", pa.array([bucket] * len(rows), pa.int32())) \
            .append_column("grams", pa.array([len(keys)] + [0] * more, pa.int64())) \
            .append_column("classes", pa.array([classes] + [[0] * 4] * more, pa.list_(pa.int64())))

    texts.mapInArrow(count, _RUN).groupBy("bucket") \
        .applyInArrow(save, f"{_RUN}, own int, grams long, classes array<long>").write.parquet(f"{model.folder}/ends-{n}")
    ends = texts.sparkSession.read.parquet(f"{model.folder}/ends-{n}")
    sizes, classes = np.zeros(model.buckets, np.int64), np.zeros(4, np.int64)
    for r in ends.where("grams > 0").select("own", "grams", "classes").collect():
        sizes[r["own"]] = r["grams"]
        classes += r["classes"]
    model.offsets[n] = np.concatenate([[0], np.cumsum(sizes)])
    if n == model.order:
        model.discounts[n] = _discounts(*classes.tolist())
    return ends.select("bucket", "keys", "counts")


def train(docs: DataFrame, *, order: int = ORDER, text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> LanguageModel:
    """Counts all texts of ``docs`` (null: empty) into a model of up to ``order`` words, two at least, in the shared folder."""
    if order < 2:
        raise ValueError("a model needs n-grams of two words at least")
    spark = docs.sparkSession
    folder = fresh_dir(spark, "language-model")
    texts = docs.select(F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil((size + 1) / bucket_bytes)

    def count_words(batches):
        parts = (_with_ends(s)[0] for b in batches for s in slices(b.column(0), BY_SPACE))
        yield from _gathered(parts, _hash_bucket(buckets))

    def save_words(table: pa.Table) -> pa.Table:
        bucket, keys, counts = _merged(table)
        save_array(folder, f"words-{bucket}", keys)
        save_array(folder, f"word-counts-{bucket}", counts)
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())]})

    found = texts.mapInArrow(count_words, _RUN).groupBy("bucket") \
        .applyInArrow(save_words, "bucket int, words long, tokens long").collect()
    sizes = np.zeros(buckets, np.int64)
    for r in found:
        sizes[r["bucket"]] = r["words"]
    model = LanguageModel(folder, order, buckets, sum(r["tokens"] for r in found), {1: np.concatenate([[0], np.cumsum(sizes)])}, {})
    if not model.n_words:
        return model

    def save_inner(n: int):
        def save(table: pa.Table) -> pa.Table:
            return pa.table({"classes": pa.array([_save_counts(model, n, *_merged(table))], pa.list_(pa.int64()))})
        return save

    def save_ends(table: pa.Table) -> pa.Table:
        bucket, keys, counts = _merged(table)
        width = model.per_bucket(1)
        dense = np.zeros(width, np.uint32)
        dense[keys.astype(np.int64) - bucket * width] = counts
        save_array(folder, f"preceded-{bucket}", dense)
        more = int(np.count_nonzero(counts >= 3))
        return pa.table({"classes": pa.array([_classes(counts)], pa.list_(pa.int64())), "more": [more]})

    for n in range(2, order + 1):
        if model.size(n - 1).bit_length() + model.n_words.bit_length() > 64:
            raise ValueError(f"keys of {n} words hold 64 bits; this corpus has too many different ones")
        ends = _count_ngrams(texts, model, n)
        if n > 2:
            found = ends.groupBy("bucket").applyInArrow(save_inner(n - 1), "classes array<long>").collect()
            delete_folder(f"{folder}/ends-{n}")
            model.discounts[n - 1] = _discounts(*np.sum([r["classes"] for r in found], axis=0).tolist())
            continue
        found = ends.groupBy("bucket").applyInArrow(save_ends, "classes array<long>, more long").collect()
        delete_folder(f"{folder}/ends-{n}")
        classes = np.sum([r["classes"] for r in found], axis=0)
        model.discounts[1] = d = _discounts(*classes.tolist())
        model.rest = float(d[1] * classes[0] + d[2] * classes[1] + d[3] * sum(r["more"] for r in found)) / model.size(2)
    return model


def _probabilities(look: _Lookup, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The model's probability of each token after those before it."""
    m = look.model
    uniform = 1 / (m.n_words + 1)
    if not m.n_words:
        return np.full(len(words), uniform)
    keys, back = np.unique(words, return_inverse=True)
    width = m.per_bucket(1)
    preceded = look.take("preceded", keys // width, np.where(keys >= 0, keys % width, -1), np.uint32)
    p = (np.maximum(preceded - m.discounts[1][np.minimum(preceded, 3)], 0) / m.size(2) + m.rest * uniform)[back]

    numbers = words
    for n in range(2, m.order + 1):
        before, d = _before(numbers, begins, m.size(n - 1)), m.discounts[n]
        numbers, count = look.find(n, before, words, counted=True)
        total, *classes = look.followers(n, before)
        left = sum(d[k] * c for k, c in enumerate(classes, 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            p = np.where(total > 0, (np.maximum(count - d[np.minimum(count, 3)], 0) + left * p) / total, p)
    return p


def score(docs: DataFrame, model: LanguageModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probability of each whole text, and its perplexity per token.

    ``base_score`` is the same under single words with 0.1 added to every count. A null text is
    empty: it has the end as its only token. Words that training has not seen share one count.
    """
    def of_batches(batches):
        look = _Lookup(model)
        for b in batches:
            for s in slices(b.column(1), BY_SPACE):
                hashes, cut, begins = _with_ends(s)
                numbers, counts = look.word_numbers(hashes)
                base = np.log10((counts + 0.1) / (model.n_tokens + 0.1 * (model.n_words + 1)))
                own = np.log10(_probabilities(look, numbers, begins))
                n = np.diff(cut)
                total = np.add.reduceat(own, begins)
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(s.first, len(n)), pa.array(n), pa.array(np.add.reduceat((counts > 0).astype(np.int64), begins)),
                    pa.array(np.add.reduceat(base, begins)), pa.array(total), pa.array(10 ** np.minimum(-total / n, 300)),
                ], ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(of_batches, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores all ``documents`` under a model of nine tenths of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )
