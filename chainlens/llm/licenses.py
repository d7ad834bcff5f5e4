"""Finds known licences by the digest of their canonical text, with column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.known_licenses import SAME_SPELLINGS, WORDINGS

_MARK = "(?:©|\\(c\\))"
_YEAR = "[\\[<{(]?(?:[0-9]{4}|y{2,4}|year)\\b"
#: What "copyright" at the start of a paragraph may be followed by in a licence's own sentences.
_NO_OWNER = "licen[sc]e|holder|notice|law|owner|interest|permission|protect|statement|and|or|in|is"
#: Openings of the sentences that follow a copyright statement.
_NEXT = (
    "everyone is permitted", "permission is", "permission to", "released under", "(?:this work is )?licen[sc]ed under",
    "redistribution and use", "this program", "this library", "this software", "\\w+ comes with absolutely",
)
#: A copyright statement: a mark, a year, a placeholder or an owner, and what follows up to the next
#: sentence or empty line. Line ends don't matter, so it is the same however the text is wrapped.
_STATEMENT = (
    f"(?s)(?:\\bcopyright\\s+(?:{_MARK}|by\\b|(?={_YEAR}))|{_MARK}\\s*(?={_YEAR})"
    f"|(?:\\A|\\n\\s*\\n)[^\\p{{L}}\\p{{N}}\\n]*copyright\\s+(?!{_NO_OWNER}|\\W))"
    "(?:(?:(?!\\n\\s*\\n).){0,200}?(?:all rights reserved"
    f"|(?=\\b(?:{'|'.join(_NEXT).replace(' ', chr(92) + 's+')})\\b)|(?=\\n\\s*\\n|\\s*\\z))|[^\\n]*)"
)


def canonical(text: Column) -> Column:
    """Lower case, without copyright statements and punctuation, one spelling for each word and one
    space between words. Line ends count as spaces."""
    bare = F.regexp_replace(F.lower(text), _STATEMENT, " ")
    plain = F.btrim(F.regexp_replace(bare, "[^\\p{L}\\p{N}]+", " "))
    spelling = F.create_map(*[F.lit(x) for pair in SAME_SPELLINGS for x in pair])
    return F.array_join(F.transform(F.split(plain, " "), lambda w: F.coalesce(F.element_at(spelling, w), w)), " ")


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text."""
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, wordings=WORDINGS) -> DataFrame:
    """(digest, license) for a table of (license, text), one row per different canonical text."""
    texts = spark.createDataFrame(list(wordings), "license string, text string")
    return texts.select(digest(F.col("text")).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", wordings=WORDINGS) -> DataFrame:
    """The licence that each document's whole text is, and those that single lines of it are.

    Returns doc_id, digest (of the whole canonical text), license (null if it is none) and
    notices, the licences named by lines that are a known wording as a whole, sorted. Null
    texts count as empty and match nothing; repeated rows give repeated results; an empty
    table gives none and other columns are not read.

    The known digests are a short constant table, so both lookups are broadcast hash joins.
    """
    known = F.broadcast(known_digests(docs.sparkSession, wordings))
    text = F.coalesce(text_col, F.lit(""))
    named = docs.select(
        F.col(id_col).alias("doc_id"), digest(text).alias("digest"), F.xxhash64(text).alias("_text"), text.alias("text")
    )
    # A line can only be a known wording if it speaks of a licence.
    lines = named.select("doc_id", "_text", F.explode(F.split("text", "\n")).alias("line")).where(
        F.col("line").rlike("(?i)licen[sc]e|permission|redistribution")
    )
    notices = (
        lines.select("doc_id", "_text", digest(F.col("line")).alias("digest")).join(known, "digest")
        .groupBy("doc_id", "_text").agg(F.sort_array(F.collect_set("license")).alias("notices"))
        .select(F.col("doc_id").alias("_id"), F.col("_text").alias("_same"), "notices")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_same"))
    return named.drop("text").join(known, "digest", "left").join(notices, same, "left").select(
        "doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
