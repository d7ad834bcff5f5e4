"""What late pulls do to the stored data: volume as it was known at a moment, and how late they come.

A pull has two times: ``download_ts``, when the collector stamped it, and ``arrived_ts``, when
its rows reached the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.time import seconds_between
from chainlens.operators.common import checked_broadcast
from chainlens.operators.volume import CONTRACT_DAY

SYMBOL_DAY = ["symbol", "download_date"]
#: Size of a day's delay summary; the rank error of a quantile is then below a thousandth.
SUMMARY_SIZE = 8192


def volume_as_known(quotes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each symbol-day's volume by the time from which it was known.

    A day's volume is the sum of its contracts' largest cumulative values. An arriving pull adds
    what it lifts these maxima by, so the known volume is a running sum of such gains. There is a
    row for the first arrival and for every later one that changes the volume; it holds from
    ``known_from`` until before ``known_until``, which is null in the latest row. Pulls without
    an arrival never count; arrivals at the same moment count together.
    """
    value = F.greatest(F.coalesce("cum_volume", F.lit(0)), F.lit(0)).cast("long")
    # Copies of a row and the listings of a pull are collapsed before anything is joined.
    seen = quotes.groupBy(*CONTRACT_DAY, "pull_id").agg(F.max(value).alias("_v"))
    arrived = seen.join(checked_broadcast(arrivals.select("pull_id", "arrived_ts")), "pull_id")
    moments = arrived.groupBy(*CONTRACT_DAY, "arrived_ts").agg(F.max("_v").alias("_v"))
    earlier = Window.partitionBy(*CONTRACT_DAY).orderBy("arrived_ts").rowsBetween(Window.unboundedPreceding, -1)
    gain = F.greatest(F.col("_v") - F.coalesce(F.max("_v").over(earlier), F.lit(0)), F.lit(0))
    gains = moments.withColumn("_gain", gain).groupBy(*SYMBOL_DAY, "arrived_ts").agg(F.sum("_gain").alias("_gain"))
    # From here on there is one row per arrival, as many as a day has pulls of a symbol.
    day = Window.partitionBy(*SYMBOL_DAY).orderBy("arrived_ts")
    known = gains.select(
        *SYMBOL_DAY, F.col("arrived_ts").alias("known_from"), "_gain",
        F.sum("_gain").over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("volume"),
        F.row_number().over(day).alias("_n"),
    ).where((F.col("_gain") > 0) | (F.col("_n") == 1))
    following = F.lead("known_from").over(Window.partitionBy(*SYMBOL_DAY).orderBy("known_from"))
    return known.select(*SYMBOL_DAY, "known_from", following.alias("known_until"), "volume")


def known_at(known: DataFrame, moment: dt.datetime) -> DataFrame:
    """The rows of :func:`volume_as_known` that held at ``moment``, a zone-less clock time."""
    at = F.lit(moment).cast("timestamp_ntz")
    return known.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (at < F.col("known_until"))))


def delay_summaries(arrivals: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """One row per day of pulls: their number and a mergeable summary (KLL sketch) of their delays."""
    delay = seconds_between("arrived_ts", "download_ts")
    return arrivals.groupBy(F.to_date("download_ts").alias("download_date")).agg(
        F.count(F.lit(1)).alias("pulls"), F.kll_sketch_agg_double(delay, size).alias("delays")
    )


def delays_from_summaries(summaries: DataFrame, share: float = 0.99) -> DataFrame:
    """The delay that covers ``share`` of the pulls, of each day and of all days up to it.

    Only the daily summaries are read, one row per day.
    """
    so_far = Window.orderBy("download_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select(
        "*", F.sum("pulls").over(so_far).alias("total_pulls"), F.kll_merge_agg_double("delays").over(so_far).alias("_all")
    )
    at = lambda sketch: F.kll_sketch_get_quantile_double(sketch, F.lit(share))
    return merged.select("download_date", "pulls", at("delays").alias("p99_s"), "total_pulls", at("_all").alias("total_p99_s"))
