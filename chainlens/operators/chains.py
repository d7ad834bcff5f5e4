"""Option chains read from the snapshot rows: closing chains and implied volatility by expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.text import parse_decimal, parse_double, parse_expiry_date, suffix_option_type
from chainlens.operators.common import checked_broadcast
from chainlens.operators.volume import CONTRACT_DAY


def end_of_day_chain(quotes: DataFrame) -> DataFrame:
    """Each contract's last quote of the day with its volume for the whole day.

    Values come from the contract's last row as they are, nulls included; only day_volume,
    the largest cumulative value, looks at the whole day. One aggregation, combined map-side,
    so repeated rows change nothing and never pile up in one task.
    """
    values = [
        "expiration_label", "strike", "last_price", "bid", "ask", "open_interest", "implied_volatility", "underlying_price",
    ]
    # Of a contract listed twice in the last pull the first row counts.
    order = ["download_ts", "pull_id", (-F.col("row_pos")).alias("_pos")]
    last = F.max(F.struct(*order, *values)).alias("_last")
    chain = quotes.groupBy(*CONTRACT_DAY).agg(last, F.max("cum_volume").alias("day_volume"))
    return chain.select(
        *CONTRACT_DAY,
        suffix_option_type("contract_name").alias("side"),
        parse_expiry_date("_last.expiration_label").alias("expiration_date"),
        "_last.strike", F.col("_last.download_ts").alias("quoted_ts"), "_last.last_price", "_last.bid", "_last.ask",
        "day_volume", "_last.open_interest",
        parse_double("_last.implied_volatility", "%").alias("implied_volatility"),
        parse_decimal("_last.underlying_price").alias("underlying_price"),
    )


def volatility_term_structure(quotes: DataFrame) -> DataFrame:
    """Per symbol, day and expiry: implied volatility at the strike nearest to the underlying.

    It is read from the latest pull of the day that lists the expiry and shows a price. The
    volatility is the mean over the contracts at that strike; of two strikes equally near, the
    lower one counts. An expiry without such a pull or without readable volatilities keeps
    its row, with nulls.
    """
    expiry = ["symbol", "download_date", "expiration_label"]
    price = parse_decimal("underlying_price")
    prices = (
        quotes.where(price.isNotNull()).groupBy("pull_id")
        .agg(F.min(F.struct("row_pos", price.alias("price"))).alias("_first"))
        .select("pull_id", F.col("_first.price").alias("price"))
    )
    listed = quotes.select(*expiry, "download_ts", "pull_id").distinct().join(prices, "pull_id", "left")
    latest = listed.groupBy(*expiry).agg(
        F.max(F.when(F.col("price").isNotNull(), F.struct("download_ts", "pull_id", "price"))).alias("_latest")
    ).select(*expiry, F.col("_latest.pull_id").alias("pull_id"), F.col("_latest.price").alias("underlying_price"))
    volatility = parse_double("implied_volatility", "%")
    # One pull of the day counts for an expiry, so the rows of all others are dropped before any is dealt out.
    contracts = (
        quotes.where(volatility.isNotNull() & F.col("strike").isNotNull())
        .select(*expiry, "pull_id", "contract_name", "row_pos", "strike", volatility.alias("volatility"))
        .join(checked_broadcast(latest), [*expiry, "pull_id"])
        .groupBy(*expiry, "underlying_price", "contract_name")
        .agg(F.min(F.struct("row_pos", "strike", "volatility")).alias("_first"))
        .select(*expiry, "underlying_price", "_first.strike", "_first.volatility")
    )
    strikes = contracts.groupBy(*expiry, "underlying_price", "strike").agg(
        F.avg("volatility").alias("volatility")
    )
    # Decimals, so that two strikes equally far from the price do tie.
    distance = F.abs(F.col("strike").cast("decimal(18,4)") - F.col("underlying_price"))
    nearest = strikes.groupBy(*expiry).agg(F.min(F.struct(distance.alias("d"), "strike", "volatility")).alias("_atm"))
    return latest.join(nearest, expiry, "left").select(
        *expiry, F.datediff(parse_expiry_date("expiration_label"), "download_date").alias("days_to_expiry"),
        "underlying_price", F.col("_atm.strike").alias("atm_strike"), F.col("_atm.volatility").alias("atm_volatility"),
    )


def opened_positions(quotes: DataFrame) -> DataFrame:
    """Each contract-day's volume beside the change of its open interest by its next collected day.

    ``opened_share`` is that change over the volume: near 1 when trades opened positions, negative
    when they closed them, and null without a volume or without open interest on both days.
    """
    place = F.struct("download_ts", "pull_id", (-F.col("row_pos")).alias("_pos"), "open_interest")
    days = quotes.groupBy("symbol", "download_date", "contract_name").agg(
        F.max("cum_volume").alias("volume"), F.max(F.when(F.col("open_interest").isNotNull(), place))["open_interest"].alias("open_interest")
    )
    following = Window.partitionBy("symbol", "contract_name").orderBy("download_date")
    return days.withColumns({
        "next_date": F.lead("download_date").over(following),
        "interest_change": F.lead("open_interest").over(following) - F.col("open_interest"),
    }).withColumn("opened_share", F.when(F.col("volume") > 0, F.col("interest_change") / F.col("volume")))
