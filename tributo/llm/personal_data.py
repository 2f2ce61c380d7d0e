"""Finds personal data in texts, and the words that give it away.

Addresses, numbers and the like are found by pattern and check digits. Masking them is not enough where
other words point to them: a name that is only ever seen beside one address reveals it. So the corpus
is asked how strongly each nearby word reveals a value. With N documents, the value carries
log(N / its documents) bits of surprise, and a word takes away all of it but
log(the word's documents / those beside the value). Words that take away a large share, in several
different surroundings, are masked wherever they occur. All of this is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.session import fresh_dir

#: Patterns by kind, in the order in which equal starts are listed. Repeats are possessive and begin
#: only where a run does, so that long runs take time in proportion to their length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
DISCLOSURE = 0.8      # share of a value's surprise that a word may take away
SURROUNDINGS = 3      # different places beside a value that a word needs
_NEAR_CHARS, _NEAR_WORDS = 80, 4
_SPAN = "array<struct<start:int,end:int,value:string,near:string>>"


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    each = F.transform(F.sequence(F.lit(1), F.char_length(digits)), lambda i: F.substr(digits, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda p: ~p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.char_length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)
    return F.lit(True)


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _holds(kind, s["value"]))


def _numbered(spans: str, kind: int) -> Column:
    spans = F.coalesce(F.col(spans), F.array().cast(_SPAN))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _spans(matches: str, gaps: str) -> Column:
    """Where each match lies, from the lengths of the matches and of the texts between them."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out"))

    def step(a, i):
        value = F.element_at(matches, i + 1)
        start = a["at"] + F.char_length(F.element_at(gaps, i + 1))
        near = F.concat_ws(" ", F.right(F.element_at(gaps, i + 1), F.lit(_NEAR_CHARS)), F.left(F.element_at(gaps, i + 2), F.lit(_NEAR_CHARS)))
        span = F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"), near.alias("near"))
        return F.struct((start + F.char_length(value)).alias("at"), F.array_append(a["out"], span).alias("out"))

    places = F.sequence(F.lit(0), F.size(matches) - 1)
    return F.when(F.size(matches) > 0, F.aggregate(places, begin, step)["out"]).otherwise(F.array().cast(_SPAN))


def find_patterns(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with an array of spans for each kind; a null text is empty."""
    keep = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    sign = {"email": "@", "ip": ".", "phone": "+"}
    none = F.array().cast("array<string>")
    hit = {k: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in PATTERNS.items()}
    hit = {k: F.when(F.contains(text, F.lit(sign[k])), m).otherwise(none) if k in sign else m for k, m in hit.items()}
    found = docs.select(*keep, text.alias("text"), *[m.alias(f"{k}_hits") for k, m in hit.items()])
    gaps = [F.when(F.size(f"{k}_hits") > 0, F.split("text", p, -1)).alias(f"{k}_gaps") for k, p in PATTERNS.items()]
    found = found.select(*keep, *[f"{k}_hits" for k in PATTERNS], *gaps)
    return found.select(*keep, *[_valid(_spans(f"{k}_hits", f"{k}_gaps"), k).alias(k) for k in PATTERNS])


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def revealing_terms(docs: DataFrame, found: DataFrame, disclosure: float, surroundings: int) -> DataFrame:
    """(doc_id, term): the documents with words that reveal a value found anywhere in the corpus."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "revealing-terms")
    values = found.select("doc_id", F.explode(F.concat(*PATTERNS)).alias("s")).select(
        "doc_id", F.col("s")["value"].alias("value"), F.xxhash64(F.col("s")["near"]).alias("place"), F.explode(F.array_distinct(_words(F.col("s")["near"]))).alias("term"))
    beside = values.where(F.char_length("term") > 2).groupBy("value", "term").agg(
        F.approx_count_distinct("place").alias("places"), F.count_distinct("doc_id").alias("both"))
    beside.where(F.col("places") >= surroundings).write.parquet(f"{folder}/beside")
    beside = spark.read.parquet(f"{folder}/beside")
    values = found.select("doc_id", F.explode(F.concat(*PATTERNS)).alias("s")).groupBy(F.col("s")["value"].alias("value")).agg(F.count_distinct("doc_id").alias("of_value"))
    beside.select("term").distinct().write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    docs.select("doc_id", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term").distinct().write.parquet(f"{folder}/where")
    where = spark.read.parquet(f"{folder}/where")
    of_term = where.groupBy("term").agg(F.count("*").alias("of_term"))
    n = max(2, docs.count())
    share = 1 - F.log(F.greatest(F.lit(1.0), F.col("of_term") / F.col("both"))) / F.log(F.greatest(F.lit(1.01), F.lit(float(n)) / F.col("of_value")))
    telling = beside.join(values, "value").join(of_term, "term").where(share >= disclosure).select("term").distinct()
    return where.join(telling, "term")


def find_personal_data(
    docs: DataFrame, *, disclosure: float = DISCLOSURE, surroundings: int = SURROUNDINGS, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document: its spans (kind, start, end) in order, counted in code points.

    Kinds are those of PATTERNS, and ``term`` for words that reveal a value. Spans of different kinds
    may overlap. Ids are taken to be unique.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "personal-data")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    find_patterns(source).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    terms = revealing_terms(source, found, disclosure, surroundings)
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})"), F.col("term"), F.lit(r"(?!\p{L})"))
    there = terms.join(source, "doc_id").select("doc_id", F.regexp_extract_all("text", pattern, F.lit(0)).alias("hits"), F.split("text", pattern, -1).alias("gaps"))
    extra = there.select("doc_id", F.explode(_spans("hits", "gaps")).alias("s")).groupBy("doc_id").agg(F.collect_list("s").alias("term"))
    spans = F.concat(*[_numbered(k, i) for i, k in enumerate(KINDS)])
    names = F.array(*map(F.lit, KINDS))
    return found.join(extra, "doc_id", "left").select("doc_id", F.transform(F.array_sort(spans), lambda s: F.struct(
        F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def mask_personal_data(docs: DataFrame, *, disclosure: float = DISCLOSURE, surroundings: int = SURROUNDINGS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind, as in ``<EMAIL>``; of overlapping spans the first names it."""
    found = find_personal_data(docs, disclosure=disclosure, surroundings=surroundings, doc_id=doc_id, text=text)
    spans = found.where(F.size("spans") > 0).select(F.col("doc_id").alias(doc_id), F.col("spans").alias("_spans"))
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(a, s):
        fresh = F.concat(a["out"], F.substr(F.col(text), a["at"] + 1, s["start"] - a["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.when(s["start"] >= a["at"], fresh).otherwise(a["out"]).alias("out"), F.greatest(a["at"], s["end"]).alias("at"))

    masked = F.aggregate("_spans", begin, step, lambda a: F.concat(a["out"], F.substr(F.col(text), a["at"] + 1)))
    joined = docs.join(spans, doc_id, "left").withColumn(text, F.when(F.col("_spans").isNotNull(), masked).otherwise(F.col(text)))
    return joined.select(*docs.columns)


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``: counts per kind and where it lies."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
