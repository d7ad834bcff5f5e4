"""Named queries over a folder of stored tables: each is a function of (spark, base).

These are the library's entry points for scheduled runs: each reads the stored tables it
needs from ``base`` with fixed schemas and returns the query's DataFrame. Jobs that write
take their target folders from :func:`chainlens.session.fresh_dir`, below the shared
checkpoint folder of the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import (
    activity,
    arrivals,
    chains,
    companies,
    layouts,
    planning,
    rankings,
    signals,
    turnover,
    universe,
    volume,
)
from chainlens.plans import heatmap
from chainlens.plans.heatmap import daily_activity_heatmap as _heatmap
from chainlens.session import fresh_dir
from chainlens.sources.tables import read_table, read_table_or_empty

BASE_URL = "https://quotes.example.test"
FRESHNESS_DAY = dt.date(2025, 3, 3)
SELECTED_DAY = dt.date(2025, 2, 27)


def _t(spark, base, name):
    return read_table(spark, base, name)


def _hist(spark, base):
    return read_table(spark, base, "quote_history")


def _quotes(spark, base):
    return read_table(spark, base, "option_quotes")


def _symbols(spark, base):
    return read_table(spark, base, "symbol_history")


# Activity statistics over the stored history.
def assign_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct pull with the start of its right-closed 15-minute trading bucket."""
    return activity.assign_bucket(_hist(spark, base))


def volume_by_bucket(spark, base):
    """Stored volume and pull count per symbol, day and 15-minute bucket."""
    return activity.volume_by_bucket(_hist(spark, base))


def heatmap_wide(spark, base):
    """Bucket volumes with one column per bucket, b0945 to b1600."""
    return activity.heatmap_wide(_hist(spark, base))


def eod_volume(spark, base):
    """Total stored volume per symbol and day, every pull counted."""
    return activity.eod_volume(_hist(spark, base))


def pull_counts(spark, base):
    """Distinct pull times per symbol and day."""
    return activity.pull_counts(_hist(spark, base))


def activity_scores(spark, base):
    """26 bucket scores per symbol-day against its busiest bucket; -1 for no data."""
    return activity.activity_scores(_hist(spark, base))


def activity_tags(spark, base):
    """Running count of pulls with new volume per symbol-day."""
    return activity.activity_tags(_hist(spark, base))


def activity_gaps(spark, base):
    """Shortest and longest time between pulls with new volume."""
    return activity.activity_gaps(_hist(spark, base))


def intraday_volume_profile(spark, base):
    """Each day's volume over all symbols per bucket, with its share."""
    return activity.intraday_volume_profile(_hist(spark, base))


def daily_symbol_statistics(spark, base):
    """Per symbol-day: volume, pulls, active pulls and gaps between them."""
    return activity.daily_symbol_statistics(_hist(spark, base))


def bucket_coverage(spark, base):
    """Buckets covered, pulls in buckets, first and last pull per symbol-day."""
    return activity.bucket_coverage(_hist(spark, base))


def volume_by_pull(spark, base):
    """Stored volume of each symbol at each pull time."""
    return activity.volume_by_pull(_hist(spark, base))


def daily_activity_heatmap(spark, base):
    """The heat map: bucket scores with the symbol's collection shard, by shard."""
    return _heatmap(_hist(spark, base), _symbols(spark, base))


# Volume conversion.
def incremental_volume(spark, base):
    """New volume of each snapshot row against its contract-day's running maximum."""
    return volume.incremental_volume(_quotes(spark, base))


def apply_snapshot(spark, base):
    """Each pull diffed alone against the stored per-contract sums."""
    return volume.apply_snapshot(_quotes(spark, base), _hist(spark, base))


def recorded_volume(spark, base):
    """Stored increments summed per contract and day."""
    return volume.recorded_volume(_hist(spark, base))


def contract_day_volume(spark, base):
    """Per contract-day: highest cumulative value, pulls, first and last pull."""
    return volume.contract_day_volume(_quotes(spark, base))


def history_overcount_check(spark, base):
    """Contract-days whose stored increments exceed the highest value seen."""
    return volume.history_overcount_check(_hist(spark, base), _quotes(spark, base))


def combined_history(spark, base):
    """Stored and new snapshot rows in one table by column name."""
    cols = [
        "pull_id", "row_pos", "symbol", "resolved_symbol", "contract_name", "option_type",
        "expiration_label", "download_ts", "download_date", "source", "underlying_price",
        "market_notice", "strike", "last_price", "bid", "ask", "change", "pct_change", "volume",
        "cum_volume", "open_interest", "implied_volatility",
    ]
    return volume.combined_history(_hist(spark, base), _quotes(spark, base)).select(*cols)


def legacy_replay_increments(spark, base):
    """The old collector's increments, double counting included."""
    return volume.legacy_replay_increments(_quotes(spark, base), _hist(spark, base))


def volatility_term_structure(spark, base):
    """At-the-money implied volatility per symbol, day and expiry."""
    return chains.volatility_term_structure(_quotes(spark, base))


def unusual_volume(spark, base):
    """Bucket volumes beside what the symbol usually trades at that time of day."""
    return signals.unusual_volume(_hist(spark, base), _quotes(spark, base))


def put_share_next_move(spark, base):
    """Correlation of the put share of volume with the next day's move, per symbol."""
    return signals.put_share_next_move(_quotes(spark, base))


# Rankings.
def top_contracts_by_volume(spark, base):
    """The five most traded contracts per symbol and day."""
    return rankings.top_contracts_by_volume(_quotes(spark, base))


def top_symbols_by_volume(spark, base):
    """The ten symbols with the most option volume per day."""
    return rankings.top_symbols_by_volume(_quotes(spark, base))


def expiry_volume_profile(spark, base):
    """Per symbol-day, volume and contracts per expiration label."""
    return rankings.expiry_volume_profile(_quotes(spark, base))


def put_call_volume(spark, base):
    """Daily call and put volume per symbol and their ratio."""
    return rankings.put_call_volume(_quotes(spark, base))


def approx_distinct_contracts(spark, base):
    """Approximate distinct contracts quoted per day."""
    return rankings.approx_distinct_contracts(_quotes(spark, base))


def approx_pull_gap_quantiles(spark, base):
    """Approximate quantiles of the time between pulls per symbol."""
    return rankings.approx_pull_gap_quantiles(_quotes(spark, base))


# Symbol lists.
def universe_freshness(spark, base):
    """Whether the stored symbol list is up to date for the given day."""
    return universe.universe_freshness(read_table_or_empty(spark, base, "symbol_history"), FRESHNESS_DAY)


def latest_universe(spark, base):
    """The newest stored symbol list, each symbol once, in list order."""
    return universe.latest_universe(_symbols(spark, base))


def assign_shards(spark, base):
    """Collection shard of each symbol of the newest list."""
    return universe.assign_shards(_symbols(spark, base))


def select_shard(spark, base):
    """The symbols of shard 0 of the newest list."""
    return universe.select_shard(_symbols(spark, base), 0)


def restrict_to_symbols(spark, base):
    """Stored rows of symbols on the newest list."""
    rows = universe.restrict_to_symbols(_hist(spark, base), universe.latest_universe(_symbols(spark, base)))
    return rows.select("pull_id", "row_pos", "symbol", "contract_name", "download_ts", "volume")


def attach_shards(spark, base):
    """Per symbol-day volume with the symbol's shard, sorted by shard."""
    return universe.attach_shards(_hist(spark, base), _symbols(spark, base))


def shard_outages(spark, base):
    """Buckets in which no symbol of a shard was pulled on a day."""
    return universe.shard_outages(_hist(spark, base), _symbols(spark, base))


def universe_changes(spark, base):
    """Symbols added to or removed from the list between stored days."""
    return universe.universe_changes(_symbols(spark, base))


def select_quotes(spark, base):
    """One day's stored rows with known volume for that day's listed symbols."""
    rows = universe.select_quotes(_hist(spark, base), _symbols(spark, base), SELECTED_DAY)
    return rows.select("pull_id", "row_pos", "symbol", "contract_name", "download_ts", "volume")


# Added analyses.
def half_volume_time(spark, base):
    """The first bucket by which half of a symbol-day's bucketed volume traded."""
    return activity.half_volume_time(_hist(spark, base))


# Late pulls, repairs and changes over time.
def volume_as_known(spark, base):
    """Each symbol-day's volume by the moment from which it was known."""
    return arrivals.volume_as_known(_quotes(spark, base), _t(spark, base, "pull_arrivals"))


def repair_heatmap(spark, base):
    """Stores the heat map of the history as it stands, then corrects it from the repaired history."""
    target = fresh_dir(spark, "heatmap")
    heatmap.write_heatmap(_hist(spark, base), target)
    return heatmap.repair_heatmap(_hist(spark, base), target)


def company_volume_series(spark, base):
    """Daily option volume of each company under all its tickers."""
    return companies.company_volume_series(_quotes(spark, base))


def trading_day_phases(spark, base):
    """Three phases of each symbol's trading day, cut where its volume changes most."""
    return activity.trading_day_phases(_hist(spark, base))


def page_layouts(spark, base):
    """All archived pages grouped by layout, with the time each layout was in use."""
    return layouts.page_layouts(_t(spark, base, "chain_pages").unionByName(_t(spark, base, "quote_pages")))


def opened_positions(spark, base):
    """Each contract-day's volume beside the change of its open interest by the next day."""
    return chains.opened_positions(_quotes(spark, base))


def pull_frequency_tradeoff(spark, base):
    """How much bucket volume each symbol would misplace with fewer pulls."""
    return planning.pull_frequency_tradeoff(_quotes(spark, base))


def plan_worker_load(spark, base):
    """The newest list's symbols spread over workers by how long each takes."""
    loads = planning.symbol_loads(_symbols(spark, base), _t(spark, base, "stage_timings"), _t(spark, base, "fetch_log"))
    return planning.plan_worker_load(loads)
