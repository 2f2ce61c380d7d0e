"""Encodes texts into the piece ids of a SentencePiece BPE model, and decodes them, as Spark joins.

Texts are cut where no piece can reach across, which leaves far fewer distinct chunks than words.
Each distinct chunk is encoded once. Its substrings of up to the longest piece's length are joined
with the table of pieces; the matches of a chunk are the edges of its lattice. A fold over the edges,
best piece first, merges two neighbouring parts wherever an edge spans exactly the two. This is the
order in which a BPE model merges; a Viterbi fold, which suits unigram models, would give other
ids. The encoded chunks are saved as sorted arrays, and texts are encoded by looking them up.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tributo.llm.arrays import open_array, save_array
from tributo.llm.words import SLICE_BYTES, find_runs, text_bytes
from tributo.session import fresh_dir

BUCKET_BYTES = 16 << 20   # text per bucket of encoded chunks


@dataclass
class Pieces:
    """The pieces of a model, with blanks as spaces."""

    names: list[str]
    ranks: list[int]        # equal for equal scores; the best is 0
    ids: list[int]
    byte_ids: list[int]
    size: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        with open(model_file, "rb") as f:
            model = SentencePieceProcessor(model_proto=f.read())
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        order = {s: k for k, s in enumerate(sorted({model.get_score(i) for i in ids}, reverse=True))}
        return cls(
            [model.id_to_piece(i).replace("▁", " ") for i in ids], [order[model.get_score(i)] for i in ids], ids,
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], len(model),
        )

    @cached_property
    def by_name(self) -> dict[str, int]:
        return dict(zip(self.names, self.ids))

    @cached_property
    def joined(self) -> np.ndarray:
        """Which two neighbouring bytes lie within some piece, or within one character."""
        out = np.zeros((256, 256), bool)
        out[:, 128:192] = True
        for name in self.names:
            b = np.frombuffer(name.encode(), np.uint8)
            out[b[:-1], b[1:]] = True
        return out

    def ids_of(self, part: str) -> list[int]:
        known = self.by_name.get(part)
        return [known] if known is not None else [self.byte_ids[b] for b in part.encode()]


def _chunks(texts: pa.Array, joined: np.ndarray):
    """Some whole texts at a time, each with a space in front unless empty: first text, bytes, bounds, chunk starts and hashes."""
    data, bounds = text_bytes(texts)
    k, n = 0, len(bounds) - 1
    while k < n:
        to = max(k + 1, int(np.searchsorted(bounds, bounds[k] + SLICE_BYTES, side="right")) - 1)
        cut = bounds[k : to + 1] - bounds[k]
        filled = np.diff(cut) > 0
        part = np.insert(data[bounds[k] : bounds[to]], cut[:-1][filled], 32)
        cut = cut + np.concatenate([[0], np.cumsum(filled)])
        yield k, part, cut, *find_runs(part, cut, joined)
        k = to


def _spaced(text: str):
    text = F.col(text).cast("string")
    return F.when(F.contains(text, F.lit("▁")), F.replace(text, F.lit("▁"), F.lit(" "))).otherwise(text).alias("text")


def _lattice(chunks: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds to (hash, chunk) the marks at which the chunk falls into pieces: a 1 before each part and at the end."""
    spark = chunks.sparkSession
    longest = max(map(len, pieces.names), default=1)
    table = spark.createDataFrame(pa.table({"piece": pieces.names, "rank": pa.array(pieces.ranks, pa.int64())})).where(F.char_length("piece") > 1)
    n = F.char_length("chunk")
    # Two plain explodes stay within generated code, which a nested transform does not.
    starts = chunks.where(n > 1).select("hash", "chunk", F.explode(F.sequence(F.lit(1), n - 1)).alias("at"))
    sizes = F.sequence(F.lit(2), F.least(F.lit(longest), n - F.col("at") + 1))
    each = starts.select("hash", "chunk", "at", F.explode(sizes).alias("n")).withColumn("piece", F.substr("chunk", "at", "n"))
    # The vocabulary's size is fixed by its file.
    edges = each.join(F.broadcast(table), "piece").select("hash", "chunk", F.expr("(rank << 40) | (CAST(at AS BIGINT) << 8) | n").alias("edge"))
    grouped = edges.groupBy("hash", "chunk").agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    def merge(marks, edge):
        at, size = F.shiftright(edge, 8).bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"), edge.bitwiseAND(F.lit(0xFF)).cast("int")
        inside = F.replace(F.substr(marks, at, size + 1).cast("string"), F.lit("0"), F.lit(""))
        ends = (F.substr(marks, at, F.lit(1)) == F.lit(b"1")) & (F.substr(marks, at + size, F.lit(1)) == F.lit(b"1"))
        blank = F.concat(F.lit("1"), F.repeat(F.lit("0"), size - 1), F.lit("1")).cast("binary")
        return F.when(ends & (inside == "111"), F.overlay(marks, blank, at)).otherwise(marks)

    every = F.repeat(F.lit("1"), n + 1).cast("binary")
    return grouped.select("hash", "chunk", F.aggregate("edges", every, merge).alias("marks"))


@dataclass
class Codebook:
    """Encoded chunks in the shared folder, in buckets by hash."""

    folder: str
    buckets: int
    pieces: Pieces


def build_codebook(docs: DataFrame, pieces: Pieces, *, text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> Codebook:
    """Encodes every distinct chunk of the texts once."""
    folder = fresh_dir(docs.sparkSession, "codebook")
    texts = docs.select(_spaced(text))
    buckets = math.ceil(((docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) + 1) / bucket_bytes)
    joined = pieces.joined

    def distinct(batches):
        known = np.zeros(0, np.uint64)
        for b in batches:
            for _, data, _, start, hashes in _chunks(b.column(0), joined):
                new, at = np.unique(hashes, return_index=True)
                if len(known):
                    fresh = known[np.minimum(np.searchsorted(known, new), len(known) - 1)] != new
                    new, at = new[fresh], at[fresh]
                known = np.sort(np.concatenate([known, new]))
                end, raw = np.append(start[1:], len(data)), data.tobytes()
                names = [raw[i:j].decode() for i, j in zip(start[at].tolist(), end[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), pa.array(names, pa.string())], ["hash", "chunk"])

    chunks = texts.mapInArrow(distinct, "hash long, chunk string").distinct()
    marked = _lattice(chunks, pieces)
    bucket = F.pmod("hash", F.lit(buckets)).cast("int").alias("bucket")

    def save(table: pa.Table) -> pa.Table:
        hashes = table.column("hash").to_numpy().view(np.uint64)
        order, ids, cut = np.argsort(hashes), [], [0]
        names, marks = table.column("chunk").to_pylist(), table.column("marks").to_pylist()
        for k in order.tolist():
            name, mark, at = names[k], marks[k], 0
            while at < len(name):
                to = mark.index(b"1", at + 1)
                ids += pieces.ids_of(name[at:to])
                at = to
            cut.append(len(ids))
        b = table.column("bucket")[0].as_py()
        save_array(folder, f"chunks-{b}", hashes[order])
        save_array(folder, f"bounds-{b}", np.array(cut, np.int64))
        save_array(folder, f"ids-{b}", np.array(ids, np.int32))
        return pa.table({"chunks": [len(order)]})

    marked.select(bucket, "hash", "chunk", "marks").groupBy("bucket").applyInArrow(save, "chunks long").agg(F.sum("chunks")).collect()
    return Codebook(folder, buckets, pieces)


def _encoder(book: Codebook):
    """Turns batches of (doc_id, text) into batches of (doc_id, ids)."""
    pieces, joined = book.pieces, book.pieces.joined

    def of_batches(batches):
        files = {}
        for b in batches:
            for first, data, cut, start, hashes in _chunks(b.column(1), joined):
                keys, at, back = np.unique(hashes, return_index=True, return_inverse=True)
                bucket = (keys.view(np.int64) % book.buckets).astype(np.int64)
                # Where each distinct chunk's ids lie in ``flat``, which gathers them bucket by bucket.
                begins, sizes = np.zeros(len(keys), np.int64), np.full(len(keys), -1, np.int64)
                flat, filled = [], 0
                for k in np.unique(bucket).tolist():
                    if k not in files:
                        files[k] = [open_array(book.folder, f"{x}-{k}", t) for x, t in (("chunks", np.uint64), ("bounds", np.int64), ("ids", np.int32))]
                    there, bounds, ids = files[k]
                    own = np.flatnonzero(bucket == k)
                    if len(there):
                        place = np.minimum(np.searchsorted(there, keys[own]), len(there) - 1)
                        ok = there[place] == keys[own]
                        own, place = own[ok], place[ok]
                        sizes[own] = bounds[place + 1] - bounds[place]
                        upto = np.cumsum(sizes[own])
                        begins[own] = filled + upto - sizes[own]
                        flat.append(ids[np.repeat(bounds[place] - upto + sizes[own], sizes[own]) + np.arange(sizes[own].sum())])
                        filled += len(flat[-1])
                end = np.append(start[1:], len(data))
                for i in np.flatnonzero(sizes < 0).tolist():
                    chunk = bytes(data[start[at[i]] : end[at[i]]]).decode()
                    flat.append(np.array([x for c in chunk for x in pieces.ids_of(c)], np.int32))
                    begins[i], sizes[i] = filled, len(flat[-1])
                    filled += len(flat[-1])
                flat = np.concatenate(flat) if flat else np.zeros(0, np.int32)
                n = sizes[back]
                total = np.concatenate([[0], np.cumsum(n)])
                ids = flat[np.repeat(begins[back] - total[:-1], n) + np.arange(total[-1])]
                of_text = total[np.searchsorted(start, cut)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(first, len(cut) - 1), pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), pa.array(ids))], ["doc_id", "ids"])
    return of_batches


def _decoder(pieces: Pieces, ids: str):
    """Appends to batches the ``text`` that their ids stand for."""
    raw = [b""] * pieces.size
    for i, name in zip(pieces.ids, pieces.names):
        raw[i] = name.encode()
    for b, i in enumerate(pieces.byte_ids):
        raw[i] = bytes([b])
    size = np.array([len(x) for x in raw], np.int64)
    begin, run = np.cumsum(size) - size, np.frombuffer(b"".join(raw), np.uint8)

    def of_batches(batches):
        for b in batches:
            texts = []
            for x in b.column(b.schema.get_field_index(ids)):
                at = x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32)
                n = size[at]
                data = run[np.repeat(begin[at] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes()
                texts.append(data.decode("utf-8", "replace")[1:] if data[:1] == b" " else data.decode("utf-8", "replace"))
            yield b.append_column("text", pa.array(texts, pa.string()))
    return of_batches


def _source(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), _spaced(text))


def encode(docs: DataFrame, book: Codebook, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids): the piece ids of each whole text; none for an empty or null one.

    The codebook must have been built from these texts. Chunks without any piece of two characters,
    or not in the book, are encoded character by character.
    """
    return _source(docs, doc_id, text).mapInArrow(_encoder(book), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces, *, ids: str = "ids") -> DataFrame:
    """Adds the ``text`` that the ids stand for. Ids of control pieces stand for nothing."""
    kept = encoded.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(_decoder(pieces, ids), f"{schema}, text string")


def encode_and_decode(docs: DataFrame, model_file: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, n_pieces, text): each text's piece ids and what they decode to.

    One Python worker does both for a task, so ids pass to Spark once and a task needs half the memory.
    """
    pieces = Pieces.load(model_file)
    encoder, decoder = _encoder(build_codebook(docs, pieces, text=text)), _decoder(pieces, "ids")
    both = _source(docs, doc_id, text).mapInArrow(lambda batches: decoder(encoder(batches)), "doc_id long, ids array<int>, text string")
    return both.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "text")


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """The pieces of all ``documents``, by the 32k BPE model of the folder TOKENIZER_DIR unless another is given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), model_file)
