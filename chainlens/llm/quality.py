"""Quality rules: a table of thresholds compiled into Spark column expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import neighbours, words

WINDOW = 8

#: Function words by language code; running prose has many of them.
STOP_WORDS = {
    "en": "the of and to in is that for it with as was on be this by",
    "de": "der die das und den von zu mit ist für auf ein eine nicht",
    "fr": "le la les de des et un une est que qui dans pour du",
    "es": "el los las y en por con para del se una",
}


class Rule(NamedTuple):
    """A measure must lie between ``low`` and ``high``, both included; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", 20, None),
    Rule("mean_word_chars", 2, 14),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.04, None),
    Rule("letter_word_ratio", 0.6, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of all rules that a row of measures breaks, as one array column."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        bounds = [value < rule.low] if rule.low is not None else []
        bounds += [value > rule.high] if rule.high is not None else []
        for bound in bounds:
            broken.append(F.when(bound, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.when(whole > 0, whole), F.lit(0.0))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Length, symbol, stop-word, repetition and line measures of every whole text.

    ``stop_word_ratio`` is null, and so breaks no rule, unless ``lang_col`` names a language that
    has a list of stop words; texts without any words have the ratio 0.

    ``n_repeat_words`` counts the words that lie in an 8-word window found at least twice in
    the text. The windows' hashes are compared inside the row: only a text in which some
    hash repeats is sorted, and nothing is shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    language = F.lower(F.substring(lang_col, 1, 2)) if lang_col in docs.columns else F.lit(None).cast("string")
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        language.isin(*STOP_WORDS).alias("listed"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "").alias("lines"),
        (F.size(F.split(text, "[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("(?:^|[ \\t-\\r])[^\\p{L} \\t-\\r]++(?=[ \\t-\\r]|$)")).alias("n_unlettered"),
    )
    n, n_lines = F.size("words"), F.size("lines")
    stop_words = sorted({w for words in STOP_WORDS.values() for word in words.split() for w in (word, word.capitalize())})
    line_share = lambda pattern: _ratio(F.size(F.filter("lines", lambda x: x.rlike(pattern))), n_lines)
    counted = split.select(
        "doc_id",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("listed"), _ratio(F.size(F.filter("words", lambda w: w.isin(stop_words))), n)).alias("stop_word_ratio"),
        (1 - _ratio(F.col("n_unlettered"), n)).alias("letter_word_ratio"),
        n_lines.alias("n_lines"),
        line_share("^\\s*[-*•‣]").alias("bullet_line_ratio"),
        line_share("(\\.\\.\\.|…)\\s*$").alias("ellipsis_line_ratio"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    return _repeat_words(counted).withColumns({
        "duplicate_line_ratio": _ratio(F.col("n_dup_lines"), F.col("n_lines")),
        "mean_word_chars": _ratio(F.col("word_chars"), F.col("n_words")),
        "symbol_ratio": _ratio(F.col("n_symbols"), F.col("n_words")),
    })


def _repeat_words(counted: DataFrame) -> DataFrame:
    """Replaces ``hashes``, those of the words, by ``n_repeat_words``."""
    counted = counted.withColumn("hashes", F.transform(neighbours(F.col("hashes"), WINDOW), lambda x: F.xxhash64(x)))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    entries = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    placed = counted.withColumn("hashes", F.when(repeats, F.sort_array(entries)))
    twins = F.filter(
        "hashes",
        lambda x, k: (x["h"] == F.get("hashes", k - 1)["h"]) | (x["h"] == F.get("hashes", k + 1)["h"]),
    )
    found = placed.withColumn("hashes", F.sort_array(F.transform(twins, lambda x: x["i"])))
    covered = F.aggregate(
        "hashes",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes")


def apply_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The measures of every document with ``broken_rules``, the names of the rules it breaks.

    Null and empty texts count as texts without words. Repeated rows give repeated results,
    an empty table gives none, and other columns of ``docs`` are neither read nor returned.
    """
    return measure(docs, id_col, text_col, lang_col).withColumn("broken_rules", compile_rules(rules))
