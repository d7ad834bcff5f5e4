"""The symbol list (universe): its newest version, collection shards and membership.

The stored symbol history holds one full list per stored day. Collection workers each
took a contiguous shard of the newest list, cut at equal widths over list positions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.time import BUCKET_COUNT, bucket_index, bucket_label_of
from chainlens.operators.activity import SYMBOL_DAY, eod_volume
from chainlens.operators.common import checked_broadcast, with_global_position

DEFAULT_SHARD_SIZE = 15
EXTRA_SYMBOLS = ("SPY", "QQQ")  # appended to every day's list, in this order


def _at_latest_date(history: DataFrame) -> DataFrame:
    latest = history.agg(F.max("as_of").alias("as_of"))  # exactly one row
    return history.join(F.broadcast(latest), "as_of")


def _ranked_latest(history: DataFrame) -> DataFrame:
    firsts = _at_latest_date(history).groupBy("symbol", "as_of").agg(F.min("ord").alias("first_ord"))
    return with_global_position(firsts, ["first_ord", "symbol"], "position", "_n")


def latest_universe(history: DataFrame) -> DataFrame:
    """Symbols of the newest stored list, each once, with first ord and 0-based position.

    Order is smallest ord, then symbol. Positions are numbered with a distributed
    global index, so even a very long list never funnels through one task.
    """
    return _ranked_latest(history).select("symbol", "as_of", "first_ord", "position")


def shard_of(position, n, size: int = DEFAULT_SHARD_SIZE):
    """Equal-width cut over positions into ceil(n / size) shards numbered from 0.

    Position 0 gets shard 0; position i > 0 gets floor((i*k - 1) / (n - 1)) with
    k = ceil(n / size). This is not ``ntile``: shards have equal spans, not equal counts.
    """
    position, n = F.col(position) if isinstance(position, str) else position, (
        F.col(n) if isinstance(n, str) else n
    )
    k = F.floor((n + size - 1) / F.lit(size))
    return F.when(position == 0, F.lit(0)).otherwise(
        F.floor((position * k - 1) / (n - 1))
    ).cast("int")


def assign_shards(history: DataFrame, size: int = DEFAULT_SHARD_SIZE) -> DataFrame:
    """Each symbol of the newest list with its position and collection shard."""
    u = _ranked_latest(history)
    return u.select("symbol", "position", shard_of("position", "_n", size).alias("shard"))


def select_shard(history: DataFrame, shard: int, size: int = DEFAULT_SHARD_SIZE) -> DataFrame:
    """The symbols (with positions) one collection worker handles; empty past the last shard."""
    return assign_shards(history, size).where(F.col("shard") == shard).select("symbol", "position")


def restrict_to_symbols(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows whose symbol is in ``symbols``; a symbol listed twice never duplicates rows."""
    keys = checked_broadcast(symbols.select("symbol").distinct())
    return quotes.join(keys, "symbol", "left_semi")


def order_by_shard(df: DataFrame, *then: str) -> DataFrame:
    """Sorts by shard with missing shards last, then the given columns: a dead worker's
    symbols then sit together as one band."""
    return df.orderBy(F.asc_nulls_last("shard"), *then)


def attach_shards(history: DataFrame, symbol_history: DataFrame, size: int = DEFAULT_SHARD_SIZE) -> DataFrame:
    """Each symbol-day's total volume with the symbol's shard in the newest list.

    Symbols outside the list keep a null shard; rows are sorted by shard (nulls last),
    then symbol and day, so that a dead worker shows as a band.
    """
    shards = checked_broadcast(assign_shards(symbol_history, size).select("symbol", "shard"))
    joined = eod_volume(history).join(shards, "symbol", "left").select(*SYMBOL_DAY, "volume", "shard")
    return order_by_shard(joined, "symbol", "download_date")


def shard_outages(history: DataFrame, symbol_history: DataFrame, size: int = DEFAULT_SHARD_SIZE) -> DataFrame:
    """(date, shard, bucket) with no row of any symbol of that shard: dead-worker bands.

    The grid is every date present times every shard times every bucket; it is built
    by exploding sequences per date, and the pulled cells are removed by an anti-join.
    """
    shards = assign_shards(symbol_history, size).select("symbol", "shard")
    n_shards = shards.agg(F.max("shard")).first()[0]
    if n_shards is None:
        return history.sparkSession.createDataFrame([], "download_date date, shard int, bucket string")
    pulled = (
        history.select("symbol", "download_date", bucket_index("download_ts").alias("b"))
        .where(F.col("b").isNotNull())
        .distinct()
        .join(checked_broadcast(shards), "symbol")
        .select("download_date", "shard", "b")
        .distinct()
    )
    grid = (
        history.select("download_date").distinct()
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(int(n_shards)))))
        .withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(BUCKET_COUNT - 1))))
    )
    return grid.join(pulled, ["download_date", "shard", "b"], "left_anti").select(
        "download_date", "shard", bucket_label_of("b").alias("bucket")
    )


def universe_freshness(history: DataFrame, today: dt.date) -> DataFrame:
    """One row: the newest stored date and whether it equals ``today`` (empty is stale)."""
    return history.agg(F.max("as_of").alias("last_as_of")).select(
        "last_as_of",
        F.coalesce(F.col("last_as_of") == F.lit(today), F.lit(False)).alias("is_fresh"),
    )


def universe_changes(history: DataFrame) -> DataFrame:
    """Symbols added or removed between each stored day and the stored day before it."""
    members = history.select("as_of", "symbol").distinct()
    days = history.select("as_of").distinct()
    # One row per stored day: bounded by the calendar, so a single ordered window is fine.
    prev = days.select(
        "as_of", F.lag("as_of").over(Window.orderBy("as_of")).alias("prev_as_of")
    ).where(F.col("prev_as_of").isNotNull())
    prev = F.broadcast(prev)
    current = members.join(prev, "as_of")
    earlier = members.withColumnRenamed("as_of", "prev_as_of").join(prev, "prev_as_of")
    added = current.join(
        members.withColumnRenamed("as_of", "prev_as_of"), ["prev_as_of", "symbol"], "left_anti"
    ).select("as_of", "symbol", F.lit("added").alias("change"))
    removed = earlier.join(members, ["as_of", "symbol"], "left_anti").select(
        "as_of", "symbol", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def select_quotes(history: DataFrame, symbol_history: DataFrame, day: dt.date) -> DataFrame:
    """Stored rows of one day for the symbols listed that day, with known volume only."""
    listed = symbol_history.where(F.col("as_of") == F.lit(day)).select("symbol")
    rows = history.where((F.col("download_date") == F.lit(day)) & F.col("volume").isNotNull())
    return restrict_to_symbols(rows, listed)
