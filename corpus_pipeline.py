"""Prepares a text corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept and returns those it keeps, with the same
columns; the last returns token ids. Between stages the documents are written as Parquet and read
again, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.llm.decontamination import remove_contamination
from tributo.llm.language_id import keep_identified, learn_profiles
from tributo.llm.near_duplicates import drop_near_duplicates
from tributo.llm.personal_data import mask_personal_data
from tributo.llm.sentencepiece_codec import encode_and_decode
from tributo.session import fresh_dir


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones teach; those without a letter go."""
    return keep_identified(docs, learn_profiles(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of the ``benchmark`` table; documents that consist mostly of them go."""
    return _recounted(remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and words that reveal it, by what kind it is."""
    return _recounted(mask_personal_data(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text, and the text they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data removal", remove_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    work = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
