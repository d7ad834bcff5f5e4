"""Identifies languages by Bayesian fusion of the text with what is known about its origin.

The log-odds of each language add up from the text (letter trigrams), the declared markup
language, the address suffix and the host. How far a declaration or a suffix can be trusted,
and which languages a host uses, is counted over the whole corpus: grouped aggregation of
the languages that the texts alone suggest. Host shares are smoothed towards those of the
domain, and these towards the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.common import checked_broadcast
from chainlens.session import cut_lineage, ensure_importable

#: Labelled texts per language from which the letter model is learned.
SAMPLE_PER_LANGUAGE = 400
#: Labelled texts that a language needs to be learned, however large the corpus is.
LEAST_LABELLED = 5
UNKNOWN = "und"
#: Labels that count: the two-letter codes of ISO 639-1, and widely written languages without one.
LANGUAGES = """
aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et eu
fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk kl km kn
ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os
pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw
ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
arz ast ceb ckb fil haw hmn war
""".split()
_CODES = 1 << 16
#: Trigrams overlap, so each counts as a third of an independent observation.
_OVERLAP = 3.0
#: Table entries that are looked up at once, so that long texts and many languages fit in memory.
_LOOKED_UP = 1 << 22
#: Observations by which a host leans on its domain, and a domain on the corpus.
SMOOTHING = 5.0


def trigram_codes(text: str | None) -> np.ndarray:
    """A 16-bit code of every three neighbouring bytes of the text, with A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def primary_code(label: Column) -> Column:
    """The label in lower case, without region or script: ``pt`` for ``pt-BR``."""
    return F.regexp_replace(F.lower(label), "^([a-z]{2,3})[-_].*$", "$1")


def learn_letters(docs: DataFrame, text_col: str, language_col: str, per_language: int = SAMPLE_PER_LANGUAGE):
    """(languages, table) with the log-probability of each trigram code in each language.

    Learned from at most ``per_language`` different labelled texts of each language, chosen by
    hash; fewer where copies make up much of a language. Every language with ``LEAST_LABELLED``
    labelled texts is learned, whatever its share of the corpus; labels that are no known
    language, of which web pages have thousands, are ignored.
    The last language, ``und``, gives every code the same probability: text that no language
    explains better than that is in none of them.
    """
    labelled = docs.select(F.col(text_col).alias("text"), primary_code(F.col(language_col)).alias("language")).where(
        F.col("language").isin(LANGUAGES) & (F.length("text") >= 50)
    )
    # One row per known language.
    counts = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(k for k, n in counts.items() if n >= LEAST_LABELLED)
    shares = docs.sparkSession.createDataFrame(
        [(k, 2.0 * per_language / counts[k]) for k in languages], "language string, share double"
    )
    # All languages in one pass: twice the texts needed by hash, without copies, then the exact number.
    chosen = (
        labelled.join(F.broadcast(shares), "language")
        .where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * (1 << 40))
        .select("language", "text").distinct()
        .withColumn("_n", F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("text"))))
        .where(F.col("_n") <= per_language)
    )

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        seen = sum((np.bincount(trigram_codes(x), minlength=_CODES) for x in rows["text"]), np.zeros(_CODES, np.int64))
        return pd.DataFrame({"language": rows["language"].iloc[:1], "counts": [seen.astype(np.int32).tobytes()]})

    table = np.full((_CODES, len(languages) + 1), -np.log(_CODES), np.float32)
    for row in chosen.groupBy("language").applyInPandas(count, "language string, counts binary").collect():
        seen = np.frombuffer(row["counts"], np.int32)
        table[:, languages.index(row["language"])] = np.log((seen + 0.05) / (seen.sum() + 0.05 * _CODES))
    return [*languages, UNKNOWN], table


def _text_evidence(table: np.ndarray):
    shared, step = table, max(1, _LOOKED_UP // table.shape[1])

    def add_up(text: str | None) -> np.ndarray:
        codes = trigram_codes(text)
        parts = (shared[codes[k : k + step]].sum(axis=0, dtype=np.float64) for k in range(0, len(codes), step))
        return sum(parts, np.zeros(shared.shape[1])) / _OVERLAP

    @F.pandas_udf("array<double>")
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([add_up(x) for x in batch])

    return evidence


def _smoothed(n: Column, towards: Column) -> Column:
    total = F.aggregate(n, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.zip_with(n, towards, lambda x, p: (x + SMOOTHING * p) / (total + SMOOTHING))


def identify(
    docs: DataFrame,
    text_col: str = "text",
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    domain: Column | None = None,
    model: tuple[list[str], np.ndarray] | None = None,
    language_col: str = "language",
    confidence_col: str = "confidence",
) -> DataFrame:
    """All rows and columns of ``docs`` with the most probable language and its probability.

    Evidence that is not given, or null in a row, leaves the odds as they are. Texts without
    any trigram, null ones included, are ``und`` with probability 1. Columns of ``docs`` named
    like the two results are replaced; an empty table gives no rows; repeated rows each get
    the same result. ``model`` comes from :func:`learn_letters`, by default with ``declared``
    as the label.
    """
    ensure_importable(docs.sparkSession)
    none = F.lit(None).cast("string")
    given = {"declared": declared, "suffix": suffix, "host": host, "domain": domain}
    known = {k: F.lower(v) if v is not None else none for k, v in given.items()}
    if declared is not None:
        known["declared"] = primary_code(declared)
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"), *[v.alias(k) for k, v in known.items()])
    languages, table = model or learn_letters(rows, "_text", "declared")
    size = len(languages)
    top = lambda x: F.array_position(x, F.array_max(x)) - 1
    read = rows.withColumn("_own", _text_evidence(table)("_text"))
    seen = read.where(F.length("_text") >= 3).select(top(F.col("_own")).alias("_best"), *given)
    # Counts per (host, domain, suffix, declared), merged map-side; all shares come from them.
    cells = cut_lineage(seen.groupBy(*given, "_best").agg(F.count(F.lit(1)).alias("_n")))

    def shares(*keys):
        sums = [F.sum(F.when(F.col("_best") == k, F.col("_n")).otherwise(0)).cast("long") for k in range(size)]
        return cells.groupBy(*keys).agg(F.array(*sums).alias("n"))

    overall = shares().select(F.transform("n", lambda x: F.coalesce(x, F.lit(0)) + 1).alias("n")).first()["n"]
    corpus = F.array(*[F.lit(float(x) / sum(overall)) for x in overall])
    domains = shares("domain").select(F.col("domain").alias("_domain"), _smoothed(F.col("n"), corpus).alias("_towards"))
    hosts = shares("host", "domain").join(domains, F.col("domain").eqNullSafe(F.col("_domain"))).select(
        F.col("host").alias("_host"), F.col("domain").alias("_domain"), _smoothed(F.col("n"), F.col("_towards")).alias("_prior")
    )
    found = read.join(
        checked_broadcast(cut_lineage(hosts)),
        F.col("host").eqNullSafe(F.col("_host")) & F.col("domain").eqNullSafe(F.col("_domain")), "left",
    )
    factors = [F.coalesce("_prior", corpus)]
    for name in ("declared", "suffix"):
        if given[name] is None:
            continue
        # P(value | language), from the languages seen with the value and overall.
        trust = shares(name).where(F.col(name).isNotNull()).select(
            F.col(name).alias(f"_{name}"),
            F.transform("n", lambda x, k: (x + 0.5) / (F.get(F.array(*map(F.lit, overall)), k) + 1.0)).alias(f"_{name}_trust"),
        )
        found = found.join(checked_broadcast(cut_lineage(trust)), F.col(name) == F.col(f"_{name}"), "left")
        factors.append(F.coalesce(f"_{name}_trust", F.array_repeat(F.lit(1.0), size)))
    odds = F.col("_own")
    for factor in factors:
        odds = F.zip_with(odds, factor, lambda a, p: a + F.log(p))
    empty = F.coalesce(F.octet_length("_text"), F.lit(0)) < 3
    best = F.array_max("_odds")
    judged = found.withColumn("_odds", odds)
    total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    language = F.get(F.array(*map(F.lit, languages)), top(F.col("_odds")).cast("int"))
    kept = [c for c in docs.columns if c not in (language_col, confidence_col)]
    return judged.select(
        *[F.col("_row")[c].alias(c) for c in kept],
        F.when(empty, UNKNOWN).otherwise(language).alias(language_col),
        F.when(empty, 1.0).otherwise(1 / total).alias(confidence_col),
    )


def accepted(language: Column, confidence: Column, least: float = 0.5) -> Column:
    """Whether a text is in a known language with at least this probability."""
    return (language != UNKNOWN) & (confidence >= least)
