"""Groups documents whose sets of word shingles are nearly the same, with an LSH forest.

Every distinct shingle set gets a MinHash signature. The signatures are sorted in several orders,
each of which begins with other components; sets that are alike share a long prefix in some order
and stand close together there. Sets that share the shortest prefix form a region, and only they are
compared. The depth adapts to how crowded a region is: a small one is compared as a whole, a crowded one
at first only between neighbours, which the sort places by their longest common prefix.

A task confirms its candidates on the full sets, which lie as arrays in the shared folder. It keeps
track of the groups that form and sends on only links that join two of them, so its output never grows
beyond its input. Crowded regions in which several groups are left are then compared whole, in blocks:
all sets outside the region's largest group against every set.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.llm.arrays import ArrayFile, SlicedArrays, open_array, save_array
from tributo.llm.components import components
from tributo.llm.words import BY_SPACE, mix, random_odd, slices, windows
from tributo.session import fresh_dir

WORDS = 5
SIMILARITY = 80        # in hundredths
ORDERS = 16
PREFIX = 3             # components that neighbours share at least
HASHES = ORDERS * PREFIX
NEIGHBOURS = 24        # sets before a set of a crowded region that it is compared with at first
SLACK = 4.5            # standard deviations an estimate may fall short of the similarity
BLOCK_SHINGLES = 500_000  # shingles of the sets in one block; regions beyond it are crowded
IDS_PER_BUCKET = 4_000_000
_BLOCK = 4096


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    for s in slices(texts, BY_SPACE):
        runs = windows(s.hash, words)
        for at, to in zip(s.cut[:-1].tolist(), s.cut[1:].tolist()):
            yield np.unique(runs[at : to - words + 1] if to - at >= words else windows(s.hash[at:to], max(1, to - at)))


def signature(shingles: np.ndarray) -> bytes:
    """The smallest value of each hash function over a set, two bytes of each."""
    factors, least = random_odd(HASHES, 77)[:, None], None
    for k in range(0, len(shingles), _BLOCK):
        m = (shingles[None, k : k + _BLOCK] * factors).min(axis=1)
        least = m if least is None else np.minimum(least, m)
    return (mix(least) >> np.uint64(48)).astype(">u2").tobytes()


def _sketches(words: int):
    def of_batches(batches):
        for b in batches:
            n, one, two, sig = [], [], [], []
            for u in shingle_sets(b.column(1), words):
                n.append(len(u))
                one.append(int(np.add.reduce(u).astype(np.int64)))
                two.append(int(np.add.reduce(mix(u)).astype(np.int64)))
                sig.append(signature(u) if len(u) else None)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(sig, pa.binary())],
                ["doc_id", "n_shingles", "sum_1", "sum_2", "signature"])
    return of_batches


def _least_agreement(similarity: int) -> float:
    """Components of two signatures that agree at least, if their sets are similar enough."""
    s = similarity / 100
    return HASHES * s - SLACK * (HASHES * s * (1 - s)) ** 0.5


def _regions(firsts: DataFrame) -> DataFrame:
    """(doc_id, sorting, region, crowded) for each order in which a set shares its prefix with another set."""
    prefix = F.expr(f"substring(signature, 1 + sorting * {2 * PREFIX}, {2 * PREFIX})")
    orders = firsts.withColumn("sorting", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))) \
        .select("doc_id", "n_shingles", "sorting", F.xxhash64("sorting", prefix).alias("region"))
    shared = orders.groupBy("region").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")).where("sets > 1") \
        .select("region", (F.col("shingles") > BLOCK_SHINGLES).alias("crowded"))
    return orders.join(shared, "region").select("doc_id", "sorting", "region", "crowded")


ALL, ASKS, ASKED, ASKED_BY_ALL = range(4)  # how a set takes part in the comparisons of its cell
_MEMBER = ["cell", "sorting", "part", "crowded", "doc_id", "group_id", "n_shingles", "file", "start", "signature"]


def _joining_links(folder: str, similarity: int):
    """Links (a, b) that join two groups of a cell. Rows are _MEMBER, and those of a cell follow each other."""
    reach, least = NEIGHBOURS, _least_agreement(similarity)

    def of_batches(batches):
        sets = SlicedArrays(folder, np.uint64)

        def links(cell, order, part, crowded, doc, group, n, file, start, sig):
            names, own = np.unique(group, return_inverse=True)
            up = np.arange(len(names))

            def top(g):
                while up[g] != g:
                    up[g] = g = up[up[g]]
                return g

            found = []
            for lag in range(1, len(doc)):
                x = np.flatnonzero(cell[lag:] == cell[:-lag]) + lag
                x = x[~crowded[x] | (lag <= reach)]
                if not len(x):
                    break
                x = x[(own[x] != own[x - lag]) & (np.minimum(n[x], n[x - lag]) * 100 >= np.maximum(n[x], n[x - lag]) * similarity)]
                p, q, later = part[x], part[x - lag], doc[x] > doc[x - lag]
                meet = (p == ALL) | ((p == ASKS) & ((q == ASKED_BY_ALL) | ((q == ASKED) & later))) \
                    | ((q == ASKS) & ((p == ASKED_BY_ALL) | ((p == ASKED) & ~later)))
                x = x[meet]
                same = sig[x] == sig[x - lag]
                ok = same.sum(axis=1) >= least
                x, same = x[ok], same[ok]
                # A pair that shares several prefixes is compared in the first of those orders; neighbours, in each.
                shared = same.reshape(len(x), ORDERS, PREFIX).all(axis=2)
                first = np.where(shared, (order[x][:, None] + np.arange(ORDERS)) % ORDERS, ORDERS).min(axis=1)
                before = len(found)
                for i in x[crowded[x] | (first == order[x])].tolist():
                    g, h = top(own[i]), top(own[i - lag])
                    if g != h:
                        both = np.concatenate([sets.read(int(file[k]), int(start[k]), int(n[k])) for k in (i, i - lag)])
                        both.sort()
                        common = int(np.count_nonzero(both[1:] == both[:-1]))
                        if common * 100 >= (len(both) - common) * similarity:
                            up[max(g, h)] = min(g, h)
                            found.append((doc[i], doc[i - lag]))
                if len(found) > before:
                    while (up[up] != up).any():
                        up[:] = up[up]
                    own = up[own]
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        held = None
        for b in batches:
            if not len(b):
                continue
            sig = np.frombuffer(b"".join(b.column(9).to_pylist()), ">u2").reshape(len(b), HASHES).astype(np.uint16)
            new = [*(b.column(k).to_numpy(zero_copy_only=False) for k in range(9)), sig]
            held = new if held is None else [np.concatenate(v) for v in zip(held, new)]
            # The last cell may go on in the next batch. Of a crowded one, the last neighbours are enough.
            end = len(held[0])
            last = end - int(np.argmax(np.append(held[0][::-1] != held[0][-1], True)))
            whole, rest = (end, max(last, end - reach)) if held[3][-1] else (last, last)
            yield from links(*(v[:whole] for v in held))
            held = [v[rest:] for v in held]
        if held is not None:
            yield from links(*held)
    return of_batches


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deals the sets of crowded regions that hold several groups into cells.

    Sets outside a region's largest group, in blocks, each meet all blocks of the region.
    """
    groups = members.groupBy("region", "group_id").agg(F.sum("n_shingles").alias("shingles"))
    blocks = lambda shingles: F.ceil(shingles / BLOCK_SHINGLES)
    regions = groups.groupBy("region").agg(
        F.sum("shingles").alias("every"), F.max(F.struct("shingles", "group_id")).alias("largest"), F.count("*").alias("groups"),
    ).where("groups > 1").select(
        "region", F.col("largest")["group_id"].alias("largest"),
        blocks(F.col("every")).alias("of_all"), blocks(F.col("every") - F.col("largest")["shingles"]).alias("of_others"))
    found = members.join(regions, "region").withColumn("other", F.col("group_id") != F.col("largest"))
    number = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    own = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    asking = found.where("other").withColumn("block", F.explode(number(F.col("of_all")))) \
        .withColumn("cell", F.xxhash64("region", own(F.col("of_others")), "block")).withColumn("part", F.lit(ASKS))
    asked = found.withColumn("block", F.explode(number(F.col("of_others")))) \
        .withColumn("cell", F.xxhash64("region", "block", own(F.col("of_all")))).withColumn("part", F.when(F.col("other"), ASKED).otherwise(ASKED_BY_ALL))
    return asking.unionByName(asked).withColumn("crowded", F.lit(False)).select(_MEMBER).repartition("cell").sortWithinPartitions("cell")


def _save_ids(ids: DataFrame, folder: str, buckets: int) -> None:
    """Saves document ids as sorted arrays, one for each remainder."""
    def save(table: pa.Table) -> pa.Table:
        values = np.sort(table.column("doc_id").to_numpy())
        save_array(folder, f"ids-{values[0] % buckets}", values)
        return pa.table({"n": [len(values)]})

    ids.groupBy(F.pmod("doc_id", F.lit(buckets))).applyInArrow(save, "n long").agg(F.sum("n")).collect()


def _store_sets(words: int, folder: str, buckets: int):
    """Writes the shingle sets of the documents whose ids were saved, one file for each task; returns where each lies.

    Texts are read where they lie, not shuffled. A repeated task writes a file of its own.
    """
    def of_batches(batches):
        wanted, file, at = {}, uuid.uuid4().int >> 65, 0
        with ArrayFile(folder, str(file)) as out:
            for b in batches:
                b = b.filter(pc.is_valid(b.column(0)))
                ids = b.column(0).to_numpy()
                keep = np.zeros(len(ids), bool)
                for k in np.unique(ids % buckets).tolist():
                    if k not in wanted:
                        wanted[k] = open_array(folder, f"ids-{k}", np.int64)
                    own = np.flatnonzero(ids % buckets == k)
                    if len(wanted[k]):
                        keep[own] = wanted[k][np.minimum(np.searchsorted(wanted[k], ids[own]), len(wanted[k]) - 1)] == ids[own]
                b = b.filter(pa.array(keep))
                sizes = []
                for u in shingle_sets(b.column(1), words):
                    out.write(u)
                    sizes.append(len(u))
                start = at + np.cumsum([0, *sizes])
                at = int(start[-1])
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array(sizes, pa.int64()), pa.array([file] * len(b), pa.int64()), pa.array(start[:-1], pa.int64())],
                    ["doc_id", "n_shingles", "file", "start"])
    return of_batches


def near_duplicates(
    docs: DataFrame, *, words: int = WORDS, similarity: int = SIMILARITY, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document: the size of its shingle set and the smallest id linked with it.

    Two documents are linked if their sets' Jaccard similarity is at least ``similarity``
    hundredths; components follow links through other documents. Documents without words, or without
    text, have an empty set and are linked with nothing; nor are documents without an id, which are kept
    and have no ``component_id``. Repeated rows are in one group. Different texts need different ids.

    Links are confirmed on full sets. One can be missed only if its signatures underrate it by more than
    SLACK standard deviations, or if they share no prefix: for links right at 85 %, about 3 in 100,000.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "near-duplicates")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    source.mapInArrow(
        _sketches(words), "doc_id long, n_shingles long, sum_1 long, sum_2 long, signature binary",
    ).write.parquet(f"{work}/sketches")
    sketches = spark.read.parquet(f"{work}/sketches")

    # Equal sets need no comparison: the smallest id stands for them.
    equal = ["n_shingles", "sum_1", "sum_2"]
    sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*equal).agg(F.min("doc_id").alias("first_id")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    firsts = sketches.join(distinct.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi") \
        .select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"])
    _regions(firsts).write.parquet(f"{work}/regions")
    regions = spark.read.parquet(f"{work}/regions")

    buckets = 1 + distinct.count() // IDS_PER_BUCKET
    _save_ids(regions.select("doc_id").distinct(), f"{work}/sets", buckets)
    source.mapInArrow(_store_sets(words, f"{work}/sets", buckets), "doc_id long, n_shingles long, file long, start long").write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places").dropDuplicates(["doc_id"])
    turned = F.expr(f"concat(substring(signature, 1 + sorting * {2 * PREFIX}), substring(signature, 1, sorting * {2 * PREFIX}))")
    members = regions.join(firsts.select("doc_id", "signature").join(places, "doc_id"), "doc_id").withColumn("signature", turned)

    # Equal keys stay in one partition, so only crowded regions are cut, along their sorted signatures.
    depth = F.when(F.col("crowded"), F.col("signature")).otherwise(F.substring("signature", 1, 2 * PREFIX))
    near = members.withColumns({"cell": F.col("region"), "part": F.lit(ALL), "group_id": F.col("doc_id")}) \
        .repartitionByRange("sorting", depth).sortWithinPartitions("sorting", "signature", "doc_id").select(_MEMBER)
    near.mapInArrow(_joining_links(f"{work}/sets", similarity), "a long, b long").distinct().write.parquet(f"{work}/links-1")
    links = spark.read.parquet(f"{work}/links-1")
    group = components(links)

    # Whatever is left between the groups of crowded regions, however far apart it was sorted.
    if not regions.where("crowded").isEmpty():
        grouped = members.where("crowded").join(group.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left") \
            .withColumn("group_id", F.coalesce("component", "doc_id"))
        _in_blocks(grouped).mapInArrow(_joining_links(f"{work}/sets", similarity), "a long, b long").distinct().write.parquet(f"{work}/links-2")
        rest = spark.read.parquet(f"{work}/links-2")
        if not rest.isEmpty():
            group = components(links.union(rest))

    named = distinct.join(group.withColumnRenamed("node", "first_id"), "first_id", "left") \
        .select(*equal, F.coalesce("component", "first_id").alias("component_id"))
    return sketches.join(named, equal, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, *, words: int = WORDS, similarity: int = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id and its text, one stays. Documents without an id all stay.
    """
    gone = near_duplicates(docs, words=words, similarity=similarity, doc_id=doc_id, text=text).where("not kept")
    kept = docs.join(gone.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_anti")
    again = docs.where(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.count("*").alias("rows")).where("rows > 1").select(doc_id)
    if not again.isEmpty():
        once = kept.join(again, doc_id, "left_semi").dropDuplicates([doc_id, text])
        kept = kept.join(again, doc_id, "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, similarity=85)
