"""Shows how document filters overlap: what each removes in every order in which they can run.

Word counts come from a sparse document-term matrix. One dictionary numbers all words; it is the sorted
array of their hashes, in files that tasks memory-map. Texts are counted in shards of about two
megabytes, as compressed sparse rows. A row's sum is a document's number of words, its entries that are
not zero are the different ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributo.llm.arrays import open_array, pack, save_array, unpack
from tributo.llm.words import BY_SPACE_EXACT, slices
from tributo.session import fresh_dir

_PART = 1 << 20      # words of one file of the dictionary, about


@dataclass
class Dictionary:
    """All words of a corpus, told apart by 64-bit hashes; a word's number is its place among them."""

    folder: str
    bits: int              # the first bits of a hash say which file holds it
    offsets: np.ndarray    # words before each file

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def numbers(self, hashes: np.ndarray, opened: dict[int, np.ndarray]) -> np.ndarray:
        """The words' numbers, -1 for an unknown word. ``hashes`` rise; ``opened`` keeps the files for the next call."""
        out = np.full(len(hashes), -1, np.int64)
        part = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        cut = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        for i, j in zip(cut[:-1], cut[1:]):
            k = int(part[i])
            if k not in opened:
                opened[k] = open_array(self.folder, str(k), np.uint64)
            if len(opened[k]):
                at = np.minimum(np.searchsorted(opened[k], hashes[i:j]), len(opened[k]) - 1)
                out[i:j] = np.where(opened[k][at] == hashes[i:j], self.offsets[k] + at, -1)
        return out


def learn_dictionary(docs: DataFrame, *, text: str = "text") -> Dictionary:
    """Numbers all words of all texts: runs of anything but a space or the control characters 9 to 13.

    Capitals and small letters are apart. A null text has no words.
    """
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "dictionary")
    texts = docs.select(F.col(text).cast("string").alias("text"))
    # A word and the space after it take two bytes at least.
    bits = max(1, ((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (16 * _PART)).bit_length())

    def different(batches):
        """The words of a task, each once among a few million, packed by the file that they belong to."""
        held = []
        for b in batches:
            for s in slices(b.column(0), BY_SPACE_EXACT):
                held.append(np.unique(s.hash))
                if sum(map(len, held)) > 4 * _PART:
                    yield found(held)
                    held = []
        if held:
            yield found(held)

    def found(held):
        words = np.unique(np.concatenate(held))
        part = (words >> np.uint64(64 - bits)).astype(np.int32)
        cut = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        return pa.RecordBatch.from_arrays([pa.array(part[cut[:-1]]), pa.array([pack(words[i:j]) for i, j in zip(cut, cut[1:])], pa.binary())], ["part", "words"])

    def save(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        words = np.unique(np.concatenate([unpack(w.as_py()) for w in group.column("words")]))
        save_array(work, str(part), words)
        return pa.table({"part": pa.array([part], pa.int32()), "size": [len(words)]})

    sizes = np.zeros(1 << bits, np.int64)
    for r in texts.mapInArrow(different, "part int, words binary").groupBy("part").applyInArrow(save, "part int, size long").collect():
        sizes[r["part"]] = r["size"]
    return Dictionary(work, bits, np.append(0, np.cumsum(sizes)))


def document_term_matrix(docs: DataFrame, dictionary: Dictionary, *, text: str = "text", characters: Mapping[str, bytes] = {}) -> DataFrame:
    """The documents' words as compressed sparse rows, in shards (documents, starts, terms, counts).

    A shard holds its documents with all columns but the text, where each one's entries start, and the
    entries' words, by their numbers in the dictionary, with their counts. Documents also get a column
    for each set of ``characters``: how many of these bytes the text has.
    """
    sets = [np.isin(np.arange(256), list(c)) for c in characters.values()]

    def of_batches(batches):
        opened = {}
        for b in batches:
            for s in slices(b.column(b.num_columns - 1), BY_SPACE_EXACT):
                n = len(s.bounds) - 1
                vocabulary, word = np.unique(s.hash, return_inverse=True)
                # Text and word in one number: they order and tell apart the entries.
                entry, counts = np.unique(np.repeat(np.arange(n), np.diff(s.cut)) * len(vocabulary) + word, return_counts=True)
                row, word = np.divmod(entry, max(len(vocabulary), 1))
                held = [np.append(0, np.cumsum(c[s.data]))[s.bounds] for c in sets]
                documents = pa.StructArray.from_arrays([*b.slice(s.first, n).columns[:-1], *(pa.array(np.diff(h)) for h in held)], [*others, *characters])
                starts = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
                lists = [documents, pa.array(starts), pa.array(dictionary.numbers(vocabulary, opened)[word]), pa.array(counts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists], ["documents", "starts", "terms", "counts"])

    others = [c for c in docs.columns if c != text]
    fields = docs.select(F.array(F.struct(*others, *[F.lit(0).cast("long").alias(c) for c in characters])).alias("documents")).schema["documents"].dataType.simpleString()
    return docs.select(*others, F.col(text).cast("string").alias(text)).mapInArrow(
        of_batches, f"documents {fields}, starts array<int>, terms array<long>, counts array<int>")


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """Each document's columns with ``words``, the sum of its row, and ``distinct_words``, its entries that are not zero.

    These two replace columns of the same names.
    """
    counted = ["words", "distinct_words"]
    documents = matrix.schema["documents"].dataType.elementType
    kept = [k for k, name in enumerate(documents.names) if name.lower() not in counted]

    def of_batches(batches):
        for b in batches:
            for k in range(len(b)):
                starts, counts = (b.column(c)[k].values.to_numpy() for c in (1, 2))
                total = np.append(0, np.cumsum(counts, dtype=np.int64))[starts]
                columns = b.column(0)[k].values.flatten()
                yield pa.RecordBatch.from_arrays(
                    [*(columns[c] for c in kept), pa.array(np.diff(total)), pa.array(np.diff(starts).astype(np.int64))], [*(documents.names[c] for c in kept), *counted])

    types = "".join(f"`{documents[c].name}` {documents[c].dataType.simpleString()}, " for c in kept)
    return matrix.select("documents", "starts", "counts").mapInArrow(of_batches, f"{types}words long, distinct_words long")


def filter_interactions(counts: DataFrame, filters: Sequence[str], *, part: str = "part") -> DataFrame:
    """What each filter removes, for every part and order of filters, whose names are single letters.

    ``counts`` holds a boolean column for each filter, true where rows fail it, and says how many such
    rows there are (``n``), how many of them are good and how many toxic. Rows of a part come together only after
    they are counted by what they fail, so a part of any size is a few rows.
    """
    failed = sum((F.when(F.col(f), 1 << k).otherwise(0) for k, f in enumerate(filters)), F.lit(0))
    cells = counts.groupBy(F.col(part).alias("part"), failed.cast("int").alias("failed")).agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "good", "toxic")])
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

    def orders(cells: pa.Table) -> pa.Table:
        fails, n, good, toxic = (cells.column(c).to_numpy() for c in ("failed", "n", "good", "toxic"))

        def outcome(before: int, own: int) -> tuple[int, ...]:
            gone, here = fails & before > 0, fails & own > 0
            removed = here & ~gone
            return tuple(int(x) for x in (n[~gone & ~here].sum(), n[removed].sum(), n[here & gone].sum(), n[fails == own].sum(), good[removed].sum(), toxic[removed].sum()))

        known, rows, total = {}, [], dict.fromkeys(filters, 0)
        for order in permutations(range(len(filters))):
            before = 0
            for step, k in enumerate(order, 1):
                if (before, k) not in known:
                    known[before, k] = outcome(before, 1 << k)
                rows.append(("".join(filters[i] for i in order), step, *known[before, k]))
                total[filters[k]] += known[before, k][1]
                before |= 1 << k
        out = [pa.array(c) for c in zip(*rows)]
        share = [total[order[step - 1]] for order, step, *_ in rows]
        return pa.table([pa.array([cells.column("part")[0].as_py()] * len(rows)), out[0], out[1].cast(pa.int32()), *out[2:], pa.array(share)],
                        ["part", "filter_order", "step", *names, "shapley"])

    return cells.groupBy("part").applyInArrow(orders, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in [*names, "shapley"]))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Five filters over all ``documents``, in every order and for every source.

    A: under 200 words. B: under half of the words differ. C: over 2 % capitals. D: holds one of
    ``#$%&*|``. E: the text of a document with a smaller id. Of documents with one text and id, all but one fail E.
    """
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    marked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), "text")
    # In UTF-8 the bytes 128 to 191 go on with a character, all others begin one.
    characters = {"length": bytes([*range(128), *range(192, 256)]), "capitals": bytes(range(65, 91)), "symbols": b"#$%&*|"}
    rows = matrix_rows(document_term_matrix(marked, learn_dictionary(docs), characters=characters)).select(
        "doc_id", "part", "digest", (F.col("words") < 200).alias("A"), (100 * F.col("distinct_words") < 50 * F.col("words")).alias("B"),
        (100 * F.col("capitals") > 2 * F.col("length")).alias("C"), (F.col("symbols") > 0).alias("D"),
    )
    rows = rows.join(labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")), "doc_id", "left")
    # Copies of a text are counted before they meet; of all groups with that text, the one with the smallest id holds the original.
    alike = rows.groupBy("digest", "part", "A", "B", "C", "D", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    original = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")) == 1
    halves = F.array(F.struct(F.lit(True).alias("E"), (F.col("n") - original.cast("long")).alias("n")), F.struct(F.lit(False).alias("E"), original.cast("long").alias("n")))
    split = alike.select("part", "A", "B", "C", "D", "good", "toxic", halves.alias("halves")).select("*", F.inline("halves"))
    counts = split.select("part", "A", "B", "C", "D", "E", "n", *[F.when(F.col(c), F.col("n")).otherwise(0).alias(c) for c in ("good", "toxic")])
    return filter_interactions(counts, "ABCDE")
