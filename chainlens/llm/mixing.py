"""Mixes sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.ordering import running_total
from chainlens.llm.words import word_count

MAX_REPEATS = 3


def cyclic_weights(source_order: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, ... by a source's place, from 1, in the order of names."""
    return F.pmod(source_order - 1, F.lit(3)) + 1


def source_targets(sizes: DataFrame, weight=cyclic_weights, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What each source should contribute of a mix as large as all sources together.

    ``sizes`` has one row per source: source, source_size. Shares follow the weights, but no
    target exceeds ``max_repeats`` times its source; what is left over is shared out again
    by weight. That is the level at which min(cap, level * weight) sums to the budget, found
    with running sums over the sources ordered by cap per weight.
    """
    named = sizes.withColumn("weight", weight(F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))))
    filling = Window.orderBy((F.col("source_size") / F.col("weight")), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = named.select(
        "*",
        (F.col("source_size") * max_repeats).alias("_cap"),
        (
            (F.sum("source_size").over(everything) - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        ).alias("_level"),
    )
    # The first source whose cap holds the level ends the filling; all later ones share that level.
    fits = F.when(F.col("_cap") >= F.col("_level") * F.col("weight"), F.col("_level"))
    level = F.first(fits, ignorenulls=True).over(everything)
    return levels.select(
        "source", "source_size", "weight",
        F.least(F.col("_cap").cast("double"), level * F.col("weight")).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight=cyclic_weights,
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    Documents are shuffled by hash within their source. The virtual time of a document is
    the number of source words up to its middle divided by the source's target, so that
    every source reaches its target at time 1; measuring at the middle keeps each total
    within half a document of it. A source that must be repeated queues up again after its
    own end. All entries are range-sorted by virtual time and taken until the budget, the
    words of all documents, is spent.

    Returns one row per different (id, text): doc_id, digest, source, n_rows (equal rows,
    taken together), size, source_size, target, repeats. Null texts have size 0 and are
    taken as often as their time allows; null sources form a source of their own. The order
    depends on the rows alone, so reruns agree.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("digest"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
    ).groupBy("doc_id", "digest", "source", "size").agg(F.count(F.lit(1)).alias("n_rows"))
    rows = rows.withColumn("weighed", F.col("size") * F.col("n_rows")).withColumn(
        "turn", F.xxhash64("doc_id", "digest", F.lit(seed))
    )
    queue = [F.asc_nulls_last("source"), F.asc("turn"), F.asc("doc_id"), F.asc("digest")]
    queued = running_total(rows, queue, "weighed", "upto")
    # One row per source, made from rows that are already aggregated map-side.
    sizes = rows.groupBy("source").agg(F.sum("weighed").alias("source_size"))
    ahead = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sizes, weight, max_repeats).withColumn(
        "ahead", F.coalesce(F.sum("source_size").over(ahead), F.lit(0))
    ).withColumnRenamed("source", "_source")
    placed = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    turns = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    middle = F.col("epoch") * F.col("source_size") + F.col("upto") - F.col("ahead") - F.col("weighed") / 2
    entries = (
        placed.select("*", turns.alias("epoch"))
        .withColumn("time", F.when(F.col("target") > 0, middle / F.col("target")).otherwise(F.col("epoch").cast("double")))
        # No source has more than its target to give before time 1, so time 2 is never reached.
        .where(F.col("time") < 2)
        .select("doc_id", "digest", "source", "epoch", "time", "weighed")
    )
    order = [F.asc("time"), F.asc_nulls_last("source"), F.asc("epoch"), F.asc("doc_id"), F.asc("digest")]
    budget = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("budget"))
    taken = (
        running_total(entries, order, "weighed", "spent")
        .join(F.broadcast(budget))  # a single row
        .where(F.col("spent") - F.col("weighed") / 2 <= F.col("budget"))
        .groupBy("doc_id", "digest", "source").agg(F.count(F.lit(1)).alias("_repeats"))
    )
    same = [placed[c].eqNullSafe(taken[c]) for c in ("doc_id", "digest", "source")]
    return placed.join(taken, same[0] & same[1] & same[2], "left").select(
        placed["doc_id"], placed["digest"], placed["source"], "n_rows", "size", "source_size", "target",
        F.coalesce("_repeats", F.lit(0)).alias("repeats"),
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as the plan takes it."""
    plan = plan_mix(docs, id_col, text_col, source_col, **options).where("repeats > 0").select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("source").alias("_source"), "repeats"
    )
    whole = docs.select(F.struct("*").alias("_row"))
    same = (
        F.col("_row")[id_col].eqNullSafe(F.col("_id"))
        & (F.xxhash64(F.col("_row")[text_col]) == F.col("_digest"))
        & F.col("_row")[source_col].eqNullSafe(F.col("_source"))
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))
    return whole.join(plan, same).select("_row", copies.alias("_copy")).select("_row.*")
