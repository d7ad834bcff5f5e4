"""Removes repeated runs of lines, found by ranking the suffixes of all documents as lines.

Prefix doubling ranks the suffixes: a round turns the ranks of two neighbouring runs of 2^k
lines into the rank of one run of twice the length. Equal ranks stand for equal runs, so the
places that share a rank are those of one repeated run; no full order of the suffixes is built.
A run counts once it holds ``min_words`` words, and every line considered has a word, so
log2(min_words) rounds are enough, however long the repeated passages are: a longer
passage is the union of repeated runs that overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.words import BLANKS, word_count
from chainlens.operators.common import with_global_position
from chainlens.session import cut_lineage

DOC = ["doc_id", "digest"]


def _worded_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, pos, line_no, line, words): lines with a word, numbered without gaps."""
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda x, i: F.struct(i.alias("line_no"), F.btrim(x, F.lit(BLANKS)).alias("line")),
    )
    worded = F.posexplode(F.filter("lines", lambda x: x["line"] != "")).alias("pos", "at")
    # Hashed before the lines are dealt out, once per text and not once per line.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("digest"), lines.alias("lines"))
    return hashed.select("doc_id", "digest", worded).select(
        *DOC, "pos", "at.line_no", F.xxhash64("at.line").alias("line"), word_count(F.col("at.line")).alias("words")
    )


def _look_up(rows: DataFrame, table: DataFrame, keys: list[str], value: str, spread: list[str]) -> DataFrame:
    """Adds ``value`` from ``table``, or null; the table has one row per key, with ``_n``, the
    number of rows that have that key.

    Keys that make up over a thousandth of these rows, fewer than a thousand keys, are
    broadcast. Their rows, and those without a key, are dealt by the hash of the columns in
    ``spread``, so a very common line or passage does not end up in one task.
    """
    total = table.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    frequent = F.col("_n") * 1000 > total
    often = table.where(frequent).select(*keys, F.col(value).alias("_often"))
    rest = table.where(~frequent).select(*keys, F.lit(0).cast("long").alias("_turn"), F.col(value).alias("_rest"))
    done = F.col("_often").isNotNull()
    for key in keys:
        done = done | F.col(key).isNull()
    dealt = rows.join(F.broadcast(often), keys, "left").withColumn("_turn", F.when(done, F.xxhash64(*spread)).otherwise(0))
    found = dealt.join(rest, [*keys, "_turn"], "left")
    return found.withColumn(value, F.coalesce("_often", "_rest")).drop("_often", "_rest", "_turn")


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Unbroken stretches of lines that each occur more than once, if they have the words."""
    common = cut_lineage(lines.groupBy("line").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    in_doc = Window.partitionBy(*DOC).orderBy("pos")
    repeated = _look_up(lines, common.withColumn("_common", F.lit(True)), ["line"], "_common", [*DOC, "pos"])
    found = repeated.where("_common").drop("_common").dropDuplicates([*DOC, "pos"]).withColumn(
        "stretch", F.col("pos") - F.row_number().over(in_doc)
    )
    total = F.sum("words").over(Window.partitionBy(*DOC, "stretch"))
    return found.withColumn("_total", total).where(F.col("_total") >= min_words).drop("_total")


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, digest, start, length): from each line on, and up to each line, the shortest run
    with ``min_words`` words. Together they cover every longer run up to both of its ends."""
    order = Window.partitionBy(*DOC, "stretch").orderBy("pos")
    reached = lambda sizes: F.aggregate(
        sizes, F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("n")),
        lambda acc, w: F.when(acc["sum"] >= min_words, acc).otherwise(
            F.struct((acc["sum"] + w).alias("sum"), (acc["n"] + 1).alias("n"))
        ),
    )
    after = F.collect_list("words").over(order.rowsBetween(0, min_words - 1))
    before = F.reverse(F.collect_list("words").over(order.rowsBetween(1 - min_words, 0)))
    both = lines.select(*DOC, "pos", after.alias("after"), before.alias("before")).select(
        *DOC, "pos", reached(F.col("after")).alias("f"), reached(F.col("before")).alias("b")
    )
    forward = both.where(F.col("f.sum") >= min_words).select(*DOC, F.col("pos").alias("start"), F.col("f.n").alias("length"))
    backward = both.where(F.col("b.sum") >= min_words).select(
        *DOC, (F.col("pos") - F.col("b.n") + 1).alias("start"), F.col("b.n").alias("length")
    )
    return forward.unionByName(backward).distinct()


def _double(lines: DataFrame, level: int) -> DataFrame:
    """Adds rank ``r<level>``: the place of the run of 2^level lines among all such runs."""
    half = 1 << (level - 1)
    order = Window.partitionBy(*DOC, "stretch").orderBy("pos")
    below = f"r{level - 1}"
    paired = lines.withColumn("_next", F.lead(below, half).over(order))
    # Equal pairs are merged map-side, so a run with very many copies is one row to be sorted.
    pair = [below, "_next"]
    pairs = paired.where("_next is not null").groupBy(*pair).agg(F.count(F.lit(1)).alias("_n"))
    ranks = with_global_position(pairs, pair, f"r{level}")
    return cut_lineage(_look_up(paired, ranks, pair, f"r{level}", [*DOC, "pos"]).drop("_next"))


def repeated_line_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """(doc_id, digest, line_no) of all lines in later copies of a repeated run.

    A run is a sequence of lines with at least ``min_words`` words; lines without words are
    passed over, and white space around a line does not count. The first copy, by document
    id and place, stays. A run that overlaps its own repetition is cut down to one period.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = cut_lineage(_stretches(_worded_lines(named), min_words).withColumn("r0", F.col("line")))
    runs = cut_lineage(_shortest_runs(lines, min_words))
    longest = runs.agg(F.coalesce(F.max("length"), F.lit(1))).first()[0]
    levels = longest.bit_length()
    for level in range(1, levels):
        lines = _double(lines, level)
    # A run of any length is two overlapping runs of a power of two, so two ranks name it.
    ranks = lines.select(*DOC, "pos", F.array(*[f"r{k}" for k in range(levels)]).alias("ranks"))
    level = F.floor(F.log2("length")).cast("int")
    for column, place in (("head", F.col("start")), ("tail", F.col("start") + F.col("length") - F.pow(F.lit(2), level).cast("int"))):
        here = ranks.select(*[F.col(c).alias(f"_{c}") for c in ranks.columns])
        same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("digest") == F.col("_digest")) & (F.col("_at") == F.col("_pos"))
        runs = runs.withColumn("_at", place).join(here, same).select(
            *runs.columns, F.get("_ranks", level).alias(column)
        )
    interval = ["length", "head", "tail"]
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "start")
    first = cut_lineage(runs.groupBy(*interval).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    copies = _look_up(runs, first, interval, "first", [*DOC, "start"]).where("first is not null")
    later = copies.where(~place.eqNullSafe(F.col("first")))
    covered = later.select(*DOC, F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("pos")).distinct()
    same = lines["doc_id"].eqNullSafe(covered["doc_id"]) & (lines["digest"] == covered["digest"]) & (lines["pos"] == covered["pos"])
    return lines.join(covered, same, "left_semi").select(*DOC, "line_no")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, removed_col: str = "n_removed_lines"
) -> DataFrame:
    """All rows and columns of ``docs``, with later copies of repeated line runs cut from the
    text, and ``removed_col``, the number of lines cut.

    Null texts stay null and empty texts empty. Rows equal in id and text are one document
    and get the same text. A document whose every line was a copy is left with an empty text.
    An existing column named like ``removed_col`` is replaced.
    """
    cuts = repeated_line_runs(docs, id_col, text_col, min_words).groupBy(*DOC).agg(
        F.collect_list("line_no").alias("_cuts")
    ).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "_cuts")
    whole = docs.select(F.struct("*").alias("_row"))
    text = F.col("_row")[text_col]
    same = F.col("_row")[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_digest"))
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_cuts"))
    joined = whole.join(cuts, same, "left").withColumn("_lines", F.when(F.col("_cuts").isNotNull(), lines))
    cleaned = F.when(F.col("_cuts").isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    )
    cleaned = F.when(F.col("_cuts").isNotNull() & (F.btrim(cleaned, F.lit(BLANKS)) == ""), "").otherwise(cleaned)
    columns = [c for c in docs.columns if c != removed_col]
    return joined.select(
        *[cleaned.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in columns],
        F.coalesce(F.size("_cuts"), F.lit(0)).alias(removed_col),
    )
