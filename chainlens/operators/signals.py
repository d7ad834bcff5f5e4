"""Trading signals: unusual volume, and what the put share of volume says about the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.text import parse_double, suffix_option_type
from chainlens.functions.time import bucket_index, bucket_label_of
from chainlens.operators.volume import CONTRACT_DAY, record_volume_increments

#: Earlier days of the same bucket that a bucket's volume is compared with.
USUAL_DAYS = 5


def unusual_volume(history: DataFrame, quotes: DataFrame, usual_days: int = USUAL_DAYS) -> DataFrame:
    """Each symbol's volume per 15-minute bucket beside its mean on the latest earlier days.

    Stored increments and those of the snapshot rows, measured against the stored ones, are
    added up. ``ratio`` is volume over ``usual``; it is null without earlier days and where
    nothing is usually traded.
    """
    columns = ["symbol", "download_date", "download_ts", "volume"]
    rows = history.select(*columns).unionByName(record_volume_increments(quotes, history).select(*columns))
    buckets = (
        rows.select("symbol", "download_date", "volume", bucket_index("download_ts").alias("_b"))
        .where(F.col("_b").isNotNull()).groupBy("symbol", "download_date", "_b")
        .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"))
    )
    # At most one row per day and bucket, so these windows grow with the calendar only.
    earlier = Window.partitionBy("symbol", "_b").orderBy("download_date").rowsBetween(-usual_days, -1)
    return buckets.select(
        "symbol", "download_date", bucket_label_of("_b").alias("bucket"), "volume",
        F.count("volume").over(earlier).cast("int").alias("days"), F.avg("volume").over(earlier).alias("usual"),
    ).withColumn("ratio", F.col("volume") / F.nullif("usual", F.lit(0.0)))


def put_share_by_day(quotes: DataFrame) -> DataFrame:
    """Per symbol-day: the puts' share of option volume, and the underlying's move to the next day.

    A contract's volume is its largest cumulative value; names without a call or put suffix
    do not count. The close is the last readable positive price. The next day is the symbol's
    next day with any row; without a close on both days the move is null.
    """
    price = parse_double(F.regexp_replace("underlying_price", r"[,\s ]", ""), "")
    close = F.when(price > 0, F.struct("download_ts", "pull_id", (-F.col("row_pos")).alias("_pos"), price.alias("price")))
    contracts = quotes.groupBy(*CONTRACT_DAY).agg(F.max("cum_volume").alias("volume"), F.max(close).alias("_close"))
    side = suffix_option_type("contract_name")
    puts, both = F.sum(F.when(side == "Put", F.col("volume"))), F.sum(F.when(side.isNotNull(), F.col("volume")))
    days = contracts.groupBy("symbol", "download_date").agg(
        (F.coalesce(puts, F.lit(0)) / F.nullif(both, F.lit(0))).alias("put_share"),
        F.max("_close").alias("_close"),
    )
    following = F.lead("_close.price").over(Window.partitionBy("symbol").orderBy("download_date"))
    return days.select("symbol", "download_date", "put_share", (following / F.col("_close.price") - 1).alias("move"))


def put_share_next_move(quotes: DataFrame) -> DataFrame:
    """Per symbol: how the put share of a day's volume correlates with the move to the next day.

    Only days with both count. The correlation is null with fewer than three such days or
    where one of the two never changes.
    """
    counts = F.col("put_share").isNotNull() & F.col("move").isNotNull()
    share, move = F.when(counts, F.col("put_share")), F.when(counts, F.col("move"))
    found = put_share_by_day(quotes).groupBy("symbol").agg(
        F.count(share).alias("days"), F.corr(share, move).alias("_corr"), F.avg(move).alias("mean_move"),
        ((F.min(share) < F.max(share)) & (F.min(move) < F.max(move))).alias("_vary"),
    )
    return found.select(
        "symbol", "days", F.when((F.col("days") >= 3) & F.col("_vary"), F.col("_corr")).alias("correlation"), "mean_move"
    )
