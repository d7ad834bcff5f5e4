"""Distributed building blocks shared by several operators."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import cut_lineage

# A side is broadcast only when it is proven to hold at most this many rows.
DEFAULT_BROADCAST_ROWS = 200_000
# Keys of two numbers take some 100 bytes each when broadcast.
MOST_REPEATED_KEYS = 2_000_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the side holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned unhinted,
    and Spark picks a shuffle join (or AQE converts it at run time if it turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_global_position(
    df: DataFrame,
    order_cols: list,
    position_col: str = "position",
    total_col: str | None = None,
) -> DataFrame:
    """Adds a 0-based position in the global order of ``order_cols``, without one task.

    The rows are range-partitioned and sorted, each row takes its index within its
    partition, and a table of per-partition counts (one row per partition) gives each
    partition its offset. The sorted, tagged rows are checkpointed first so the counts
    and the rows come from the same materialised order. Rows equal in all order columns
    are interchangeable: their positions are consecutive.
    """
    # The scan-order id breaks ties, so range partitioning can split a long run of rows
    # with equal order keys (such as many copies of one row) over several partitions.
    tie = F.monotonically_increasing_id().alias("_tie")
    tagged = cut_lineage(
        df.select("*", tie).orderBy(*order_cols, "_tie").drop("_tie")
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    tagged = tagged.withColumn("_part", F.shiftright("_rid", _ROW_BITS)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_total"),
    )
    # One row per partition: bounded by the partition count, not by the data.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        position_col, F.col("_offset") + F.col("_idx")
    )
    if total_col:
        out = out.withColumn(total_col, F.col("_total"))
    return out.drop("_rid", "_part", "_idx", "_offset", "_total")


def collapse_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """Exact copies of a row become one row carrying their number.

    The aggregation is combined map-side before the shuffle, so even a run of copies
    holding a large share of a table reaches the next stage as a single row.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def expand_copies(df: DataFrame, count_col: str = "_copies", later_values: dict | None = None) -> DataFrame:
    """Repeats each row ``count_col`` times; columns in ``later_values`` take the given
    value on every copy after the first. The count column is dropped."""
    idx = "_copy"
    out = df.withColumn(idx, F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))))
    for name, value in (later_values or {}).items():
        out = out.withColumn(name, F.when(F.col(idx) == 1, F.col(name)).otherwise(value))
    return out.drop(idx, count_col)


def drop_repeats(df: DataFrame, keys: list, max_keys: int = MOST_REPEATED_KEYS) -> DataFrame:
    """Like ``df.dropDuplicates(keys)``, but only rows whose key repeats are shuffled.

    Usually few do: these keys are found from the key columns alone and broadcast. With more than
    ``max_keys`` of them all rows are shuffled. ``df`` is read several times, so it should be a stored table.
    """
    found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    found = found.select(*[F.col(k).alias(f"_{k}") for k in keys])
    n = found.limit(max_keys + 1).count()
    if n == 0:
        return df
    if n > max_keys:
        return df.dropDuplicates(keys)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    repeated = df.join(F.broadcast(found), same, "left_semi").dropDuplicates(keys)
    return df.join(F.broadcast(found), same, "left_anti").unionByName(repeated)


def multiset_digest(df: DataFrame) -> tuple[int, int, int]:
    """The number of rows and the sums of two 64-bit hashes over them, to compare tables of any size.

    Tables with the same rows, each as often, have equal digests in whatever order they are stored,
    and k copies of a table have k times its digest. Others differ but for a chance of about 1 in 2^128.
    No row is shuffled.
    """
    # Hashes skip nulls, so the places of the nulls are hashed first.
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "0").otherwise("1") for c in df.columns])
    values = [F.col(f"`{c}`") for c in df.columns]
    total = lambda seed: F.coalesce(F.sum(F.xxhash64(F.lit(seed), nulls, *values).cast("decimal(20,0)")), F.lit(0))
    n, a, b = df.agg(F.count(F.lit(1)), total(1), total(2)).first()
    return n, int(a), int(b)
