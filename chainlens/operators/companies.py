"""Follows companies through changes of their ticker.

When the page of ticker A leads to ticker B, the company of A goes on as B. If A later has pages
of its own again, it is in use by another company. So a ticker is split into periods, each
ended by such a lead to another ticker, and the periods are linked to chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.common import checked_broadcast
from chainlens.session import cut_lineage

#: Expiry, side and strike at the end of a contract's name, which a new ticker leaves as they are.
CONTRACT_TERMS = r"[0-9]{6}[CP][0-9]{8}$"


def ticker_periods(quotes: DataFrame) -> DataFrame:
    """The pulls of tickers that were given up at some time: ticker, download_ts, period, moved_to.

    ``moved_to`` is null where the ticker had pages of its own, and else names where it led.
    """
    pulls = quotes.select("symbol", "resolved_symbol", "download_ts").distinct()
    moved = pulls.where(F.col("symbol") != F.col("resolved_symbol"))
    signs = pulls.select(F.col("resolved_symbol").alias("ticker"), "download_ts", F.lit(None).cast("string").alias("moved_to")).unionByName(
        moved.select(F.col("symbol").alias("ticker"), "download_ts", F.col("resolved_symbol").alias("moved_to"))
    ).distinct()
    given_up = checked_broadcast(moved.select(F.col("symbol").alias("ticker")).distinct())
    order = Window.partitionBy("ticker").orderBy("download_ts", F.asc_nulls_last("moved_to"))
    back = F.col("moved_to").isNull() & F.lag("moved_to").over(order).isNotNull()
    return (
        signs.join(given_up, "ticker", "left_semi").withColumn("_back", back.cast("long"))
        .withColumn("period", F.sum("_back").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_back")
    )


def company_tickers(periods: DataFrame) -> DataFrame:
    """The company, named by its latest ticker, of each (ticker, period) that was given up.

    Each step joins the links with themselves and so doubles how far they reach; a chain of n
    tickers takes log n steps. A period ends before the one it leads to does, so no chain is a loop.
    """
    ends = periods.where(F.col("moved_to").isNotNull()).groupBy("ticker", "period").agg(
        F.min(F.struct("download_ts", "moved_to")).alias("_to")
    ).select("ticker", "period", F.col("_to.moved_to").alias("to"), F.col("_to.download_ts").alias("download_ts"))
    # The new ticker had a page at that very moment; one that was never given up has a single period.
    own = periods.where(F.col("moved_to").isNull()).select(F.col("ticker").alias("to"), "download_ts", F.col("period").alias("to_period"))
    links = cut_lineage(ends.join(own, ["to", "download_ts"], "left").select(
        "ticker", "period", "to", F.coalesce("to_period", F.lit(0)).cast("long").alias("to_period")
    ))
    while True:
        onward = links.select(F.col("ticker").alias("to"), F.col("period").alias("to_period"), F.col("to").alias("_to"), F.col("to_period").alias("_period"))
        longer = cut_lineage(links.join(onward, ["to", "to_period"], "left"))
        if longer.where(F.col("_to").isNotNull()).isEmpty():
            return links.select("ticker", "period", F.col("to").alias("company"))
        links = longer.select("ticker", "period", F.coalesce("_to", "to").alias("to"), F.coalesce("_period", "to_period").alias("to_period"))


def company_volume_series(quotes: DataFrame) -> DataFrame:
    """Daily option volume of each company under all its tickers, as one series.

    Returns company (its latest ticker), download_date, tickers (those with pages on that day) and
    volume. A contract that is listed under the old and the new ticker on one day counts once.
    """
    periods = cut_lineage(ticker_periods(quotes))
    owners = periods.where(F.col("moved_to").isNull()).join(company_tickers(periods), ["ticker", "period"]).select(
        F.col("ticker").alias("resolved_symbol"), "download_ts", "company"
    )
    terms = F.regexp_extract("contract_name", CONTRACT_TERMS, 0)
    # The time of a pull only tells the company of tickers that were given up; others need one row a day.
    given_up = checked_broadcast(owners.select("resolved_symbol", F.lit(True).alias("_given_up")).distinct())
    time = F.when(F.col("_given_up"), F.col("download_ts")).alias("download_ts")
    rows = quotes.join(given_up, "resolved_symbol", "left").groupBy("resolved_symbol", time, "download_date", F.coalesce(F.nullif(terms, F.lit("")), "contract_name").alias("_terms")).agg(
        F.max("cum_volume").alias("_v")
    ).join(checked_broadcast(owners), ["resolved_symbol", "download_ts"], "left")
    company = F.coalesce("company", "resolved_symbol").alias("company")
    contracts = rows.groupBy(company, "download_date", "_terms").agg(
        F.max(F.greatest("_v", F.lit(0))).alias("_v"), F.collect_set("resolved_symbol").alias("_tickers")
    )
    return contracts.groupBy("company", "download_date").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_tickers")))).alias("tickers"), F.sum("_v").alias("volume")
    )
