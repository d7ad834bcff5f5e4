"""Document fingerprints by winnowing, computed with column functions only.

Every run of ``GRAM`` words is hashed. Of each ``WINDOW`` neighbouring hashes the least is
selected, the rightmost of equal ones, with its position. Two texts that share a passage of
GRAM + WINDOW - 1 words therefore share a selected hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.words import neighbours, words

GRAM = 5
WINDOW = 16
#: Low bits of a packed value hold the place, enough for any array; the other 33 hold the hash.
PLACE_BITS = 31
#: Bytes of text that a task orders by id to find each document's next one.
SLICE_BYTES = 128 << 20


def winnow(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Adds array ``out`` of the selected hashes, packed with their places, in text order.

    A text with fewer words than a run is hashed as one run, a text with fewer runs than a
    window is one window, and a text without words has an empty array.
    """
    place = (1 << PLACE_BITS) - 1
    # The least packed value of a window is its least hash, with the largest place among ties.
    pack = lambda h, i: h.bitwiseAND(F.lit(~place)).bitwiseOR(F.lit(place) - i)
    hashed = df.withColumn("_runs", F.transform(words(text), lambda w: F.xxhash64(w)))
    runs = F.transform(neighbours(F.col("_runs"), GRAM), lambda x, i: pack(F.xxhash64(x), i))
    short = F.when(F.size("_runs") > 0, F.array(pack(F.xxhash64("_runs"), F.lit(0)))).otherwise(F.col("_runs"))
    packed = hashed.withColumn("_runs", F.when(F.size("_runs") >= GRAM, runs).otherwise(short))
    # The least of 16 neighbours is the least of four leasts of four.
    least = lambda items, step: F.transform(neighbours(items, 4, step), lambda x: F.least(*[x[str(k)] for k in range(4)]))
    fours = packed.withColumn("_fours", F.when(F.size("_runs") >= WINDOW, least(F.col("_runs"), 1)))
    one = F.when(F.size("_runs") > 0, F.array(F.array_min("_runs"))).otherwise(F.col("_runs"))
    chosen = F.when(F.col("_fours").isNotNull(), F.array_distinct(least(F.col("_fours"), 4))).otherwise(one)
    return fours.withColumn(out, chosen).drop("_runs", "_fours")


def fingerprint_text(selected: Column) -> Column:
    """The fingerprint as text: place and 9 hex digits of the hash for each selected run."""
    place = (1 << PLACE_BITS) - 1
    one = lambda x: F.concat_ws(
        ":", (F.lit(place) - x.bitwiseAND(F.lit(place))).cast("string"), F.lpad(F.hex(F.shiftrightunsigned(x, PLACE_BITS)), 9, "0")
    )
    return F.array_join(F.transform(selected, one), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the different hashes of two fingerprints that both have; 1 if both are empty."""
    hashes = lambda x: F.array_distinct(F.transform(x, lambda v: F.shiftright(v, PLACE_BITS)))
    return F.aggregate(  # binds both sets once
        F.array(F.struct(hashes(a).alias("a"), hashes(b).alias("b"))),
        F.lit(0.0),
        lambda _, x: F.when(F.size(x["a"]) + F.size(x["b"]) == 0, 1.0).otherwise(
            F.size(F.array_intersect(x["a"], x["b"])) / F.size(F.array_union(x["a"], x["b"]))
        ),
    )


def with_next_document(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """Adds ``next``: text and own of the next document by doc_id, after the last those of the first.

    Documents are dealt into slices of the id range at approximate quantiles, and the first
    document of each slice is copied into the slice before, so that every task finds its
    neighbours without one sort of the whole table in a single task. Null ids come last;
    equal ids are ordered by their text.
    """
    usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if slices is None:
        size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
        slices = max(usual, size // SLICE_BYTES)
    shares = [k / slices for k in range(1, slices)]
    cuts = sorted(set(docs.approxQuantile("doc_id", shares, 1 / (4 * slices)))) if shares else []
    bounds = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>")
    number = F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    dealt = docs.withColumn("_slice", F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(number))
    key = F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", F.xxhash64("text").alias("t"))
    # One row per slice.
    heads = dealt.groupBy("_slice").agg(F.min(key).alias("head"), F.count(F.lit(1)).alias("n")).orderBy("_slice").collect()
    if not heads:
        return docs.withColumn("next", F.struct("text", "own"))
    targets = {r["_slice"]: heads[k - 1]["_slice"] for k, r in enumerate(heads)}
    before = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
    head = F.create_map(*[x for r in heads for x in (F.lit(r["_slice"]), F.struct(
        F.lit(r["head"]["n"]).alias("n"), F.lit(r["head"]["doc_id"]).cast("bigint").alias("doc_id"), F.lit(r["head"]["t"]).cast("bigint").alias("t")))])
    is_head = key.eqNullSafe(F.element_at(head, F.col("_slice")))
    places = F.when(is_head, F.array(
        F.struct(F.col("_slice").alias("s"), F.lit(0).alias("guest")),
        F.struct(F.element_at(before, F.col("_slice")).alias("s"), F.lit(1).alias("guest")),
    )).otherwise(F.array(F.struct(F.col("_slice").alias("s"), F.lit(0).alias("guest"))))
    spread = dealt.select("doc_id", "text", "own", F.explode(places).alias("_at")).select("doc_id", "text", "own", "_at.*")
    if slices > usual:
        spread = spread.repartition(slices, "s")
    order = Window.partitionBy("s").orderBy("guest", F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return spread.withColumn("next", F.lead(F.struct("text", "own")).over(order)).where("guest = 0").drop("s", "guest")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are.

    In the edited text the last half of the characters gives way to as many from the start of
    the next document, as far as that has them. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint and the likeness of the fingerprint to that of the edited
    text (near_edited) and of the next document (near_next). Null texts count as empty; other
    columns are not read; an empty table gives no rows.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    paired = with_next_document(winnow(named, F.col("text"), "own"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    texts = paired.select(
        "doc_id", "own", F.col("next.own").alias("following"), n.cast("long").alias("n_chars"), edited.alias("edited")
    )
    marked = winnow(texts.withColumn("edited_sha256", F.sha2("edited", 256)), F.col("edited"), "other").drop("edited")
    return marked.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
