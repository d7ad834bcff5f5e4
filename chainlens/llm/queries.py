"""The text operators applied to the stored tables ``documents`` and ``pages``.

Each function takes (spark, base), base being a folder with <table>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import backoff, language, licenses, line_runs, middles, mixing, packing, quality, simhash, warc, winnow
from chainlens.llm import token_files as ids
from chainlens.llm import vector_codes as codes
from chainlens.session import fresh_dir
from chainlens.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measures, whether it fails the base rule and whether it is kept."""
    found = quality.apply_rules(_documents(spark, base))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules"
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    plan = mixing.plan_mix(_documents(spark, base))
    rows = F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int")))
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), rows.alias("_row")
    ).drop("_row")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_documents(spark, base), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the later copies of line runs of 50 words and more."""
    return line_runs.drop_repeated_lines(_documents(spark, base)).select("doc_id", "n_removed_lines", "text")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log-probability under a model learned from nine tenths of them."""
    return backoff.score_texts(_documents(spark, base))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """The licences that documents, or single lines of them, consist of."""
    return licenses.scan_licenses(_documents(spark, base))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, from its text, its declared language and its source."""
    found = language.identify(_documents(spark, base), declared=F.col("lang"), host=F.col("source"))
    return found.select(
        "doc_id", F.col("lang").alias("declared"), "language", "confidence",
        language.accepted(F.col("language"), F.col("confidence")).alias("kept"),
    )


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every web page's language, from its text, markup language, address suffix and host."""
    pages = spark.read.parquet(table_path(base, "pages"))
    host = F.regexp_extract("url", "^[a-z]+://([^/:?#]+)", 1)
    text = F.regexp_replace(F.regexp_replace("html", "(?is)<(script|style)\\b.*?</\\1>|<!--.*?-->", " "), "<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", "(?i)<html[^>]*\\blang=[\"']?([a-z]{2,3})", 1))
    named = pages.select("page_id", text.alias("text"), F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"))
    found = language.identify(
        named, declared=F.col("declared"), host=F.col("host"),
        suffix=F.substring_index("host", ".", -1), domain=F.substring_index("host", ".", -2),
    )
    return found.select(
        "page_id", "host", "declared", "language", "confidence",
        language.accepted(F.col("language"), F.col("confidence")).alias("kept"),
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens."""
    return packing.pack(_documents(spark, base), tokenizer_path(), length=4096)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return winnow.fingerprint_edits(_documents(spark, base))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Writes all pages as WARC archives and returns what reading them back gives."""
    folder = fresh_dir(spark, "warc")
    pages = spark.read.parquet(table_path(base, "pages"))
    uri = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    files = warc.write_archives(pages, uri)
    return warc.read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "path", "record_offset"
    )


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents' token ids to compressed files and returns what reading them back gives."""
    folder = fresh_dir(spark, "tokens")
    uri = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    found = ids.read_token_ids(ids.write_token_ids(_documents(spark, base), uri, path))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's code of 16 parts, its error, and a digest of the codebooks."""
    vectors = codes.usable_vectors(spark.read.parquet(table_path(base, "embeddings")), "embedding", n_parts=16)
    codebooks = codes.learn_codebooks(vectors)
    return codes.encode_vectors(vectors, codebooks).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codes.codebooks_digest(codebooks)).alias("codebooks_sha256"), "label",
    )


def filled_middles(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged to learn filling in its middle, and the text restored from that."""
    found = middles.fill_in_middle(_documents(spark, base))
    restored = middles.restore(F.col("form"), F.col("output"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
