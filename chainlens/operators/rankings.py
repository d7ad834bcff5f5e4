"""Per-day volume rankings and breakdowns built on each contract's day volume.

A contract's day volume is the highest cumulative value seen that day, so dips in the
source never lower it. Top-k selections use ``row_number() <= k`` over a window, which
Spark plans with a partial per-partition limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.text import parse_expiry_date, suffix_option_type
from chainlens.operators.volume import CONTRACT_DAY
from chainlens.operators.quality import pull_times


def contract_day_max(quotes: DataFrame) -> DataFrame:
    """(symbol, day, contract, day_volume): the largest non-null cumulative value, or null."""
    return quotes.groupBy(*CONTRACT_DAY).agg(F.max("cum_volume").alias("day_volume"))


def top_contracts_by_volume(quotes: DataFrame, k: int = 5) -> DataFrame:
    """The k contracts with the highest day volume per symbol-day; ties by name."""
    w = Window.partitionBy("symbol", "download_date").orderBy(
        F.desc("day_volume"), F.asc("contract_name")
    )
    return (
        contract_day_max(quotes)
        .where(F.col("day_volume").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("symbol", "download_date", "rank", "contract_name", "day_volume")
    )


def top_symbols_by_volume(quotes: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the most option volume per day; ties by symbol."""
    per_symbol = (
        contract_day_max(quotes)
        .where(F.col("day_volume").isNotNull())
        .groupBy("symbol", "download_date")
        .agg(F.sum("day_volume").alias("volume"))
    )
    w = Window.partitionBy("download_date").orderBy(F.desc("volume"), F.asc("symbol"))
    return (
        per_symbol.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("download_date", "rank", "symbol", "volume")
    )


def expiry_volume_profile(quotes: DataFrame) -> DataFrame:
    """Per symbol-day and expiry label: summed contract day volumes and distinct contracts."""
    per_label = quotes.groupBy(*CONTRACT_DAY, "expiration_label").agg(
        F.max("cum_volume").alias("_m")
    )
    day_volume = F.max("_m").over(Window.partitionBy(*CONTRACT_DAY))
    return (
        per_label.withColumn("_dv", day_volume)
        .groupBy("symbol", "download_date", "expiration_label")
        .agg(
            F.coalesce(F.sum("_dv"), F.lit(0)).cast("long").alias("volume"),
            F.count_distinct("contract_name").alias("contracts"),
        )
        .select(
            "symbol", "download_date", "expiration_label",
            parse_expiry_date("expiration_label").alias("expiration_date"), "volume", "contracts",
        )
    )


def put_call_volume(quotes: DataFrame) -> DataFrame:
    """Daily call and put volume per symbol (side from the contract-name suffix) and their ratio."""
    side = suffix_option_type("contract_name")
    per_day = (
        contract_day_max(quotes)
        .withColumn("_side", side)
        .groupBy("symbol", "download_date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_side") == "Call", F.col("day_volume"))), F.lit(0)).cast("long").alias("call_volume"),
            F.coalesce(F.sum(F.when(F.col("_side") == "Put", F.col("day_volume"))), F.lit(0)).cast("long").alias("put_volume"),
        )
    )
    return per_day.withColumn(
        "put_call_ratio",
        F.when(F.col("call_volume") != 0, F.col("put_volume") / F.col("call_volume")),
    )


def approx_distinct_contracts(quotes: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct contract names per day (HyperLogLog++, relative error ``rsd``)."""
    return quotes.groupBy("download_date").agg(
        F.approx_count_distinct("contract_name", rsd).alias("contracts")
    )


def approx_pull_gap_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the gaps between pulls, per symbol."""
    q = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy)
    return (
        pull_times(quotes)
        .where(F.col("gap_s").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
        .select(
            "symbol", "gaps",
            F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s"),
        )
    )
