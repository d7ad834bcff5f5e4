"""Turns a table of documents into packed training sequences, in five stages.

Every stage is a function of (spark, docs, sf_dir) and calls one operator of
``chainlens.llm`` on all rows that the stage before it kept. All but the last return the
columns of ``documents``; each result is written as Parquet and read again by the next.

Every stage gives an empty table for an empty one. Null and empty texts are in no language, so
the first stage drops them; null ids and sources are kept. Extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import language, line_runs, mixing, packing, simhash
from chainlens.llm.queries import tokenizer_path
from chainlens.session import fresh_dir
from chainlens.sources.tables import table_path


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as make it differ from all columns of ``docs``."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the corpus's languages, empty ones included."""
    name, confidence = _unused(docs, "language"), _unused(docs, "confidence")
    found = language.identify(
        docs, declared=F.col("lang"), host=F.col("source"), language_col=name, confidence_col=confidence
    )
    return found.where(language.accepted(F.col(name), F.col(confidence))).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts later copies of repeated line runs; a document of which nothing is left goes."""
    removed = _unused(docs, "removed")
    cleaned = line_runs.drop_repeated_lines(docs, removed_col=removed)
    kept = cleaned.where((F.col(removed) == 0) | (F.col("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source up to its target; a document taken twice is there twice."""
    return mixing.mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of at most 4096."""
    return packing.pack(docs, tokenizer_path(), length=4096)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``; their results are kept in the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
