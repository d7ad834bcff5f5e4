"""Plans the collection: how often to pull, and which worker pulls which symbols."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.time import bucket_index
from chainlens.functions.volume import clamped_delta
from chainlens.operators.common import checked_broadcast
from chainlens.operators.universe import DEFAULT_SHARD_SIZE, latest_universe
from chainlens.operators.volume import CONTRACT_DAY
from chainlens.session import ensure_importable

KEEP_EVERY = (2, 3, 4)


def pull_frequency_tradeoff(quotes: DataFrame, keep_every: tuple[int, ...] = KEEP_EVERY) -> DataFrame:
    """What each symbol's bucket volumes would lose if only every n-th pull were made.

    A contract's new volume at a pull is what lies above its earlier maximum, once over all pulls
    and once over those that each frequency keeps; one window computes them all. Volume that a lower
    frequency shows in a later bucket, or never, is misplaced.
    """
    pull = ["symbol", "download_date", "download_ts"]
    # One row per pull of a symbol; the rows of the contracts only look their number up.
    times = quotes.select(*pull).distinct().withColumn(
        "_n", F.row_number().over(Window.partitionBy("symbol", "download_date").orderBy("download_ts"))
    )
    values = quotes.groupBy(*CONTRACT_DAY, "download_ts").agg(F.max("cum_volume").alias("_v")).join(checked_broadcast(times), pull)
    earlier = Window.partitionBy(*CONTRACT_DAY).orderBy("download_ts").rowsBetween(Window.unboundedPreceding, -1)
    kept = lambda n: F.col("_n") % n == 0
    new = {n: F.when(kept(n), clamped_delta("_v", F.max(F.when(kept(n), F.col("_v"))).over(earlier))) for n in (1, *keep_every)}
    added = values.select(*CONTRACT_DAY[:2], bucket_index("download_ts").alias("_b"), *[x.alias(f"_v{n}") for n, x in new.items()])
    buckets = added.where(F.col("_b").isNotNull()).groupBy("symbol", "download_date", "_b").agg(
        *[F.coalesce(F.sum(f"_v{n}"), F.lit(0)).alias(f"_v{n}") for n in new]
    )
    lost = buckets.groupBy("symbol").agg(
        F.sum("_v1").alias("volume"), *[F.sum(F.greatest(F.lit(0), F.col("_v1") - F.col(f"_v{n}"))).alias(f"_lost{n}") for n in keep_every]
    )
    counts = times.groupBy("symbol").agg(F.count(F.lit(1)).alias("pulls"), *[F.count_if(kept(n)).alias(f"_kept{n}") for n in keep_every])
    zero = F.lit(0).cast("long")
    rows = F.array(*[
        F.struct(F.lit(n).alias("keep_every"), F.col(f"_kept{n}").alias("kept_pulls"), F.coalesce(f"_lost{n}", zero).alias("misplaced_volume"))
        for n in keep_every
    ])
    return counts.join(lost, "symbol", "left").select("symbol", "pulls", F.coalesce("volume", zero).alias("volume"), F.inline(rows)).select(
        "symbol", "keep_every", "pulls", "kept_pulls", "volume", "misplaced_volume",
        (F.col("misplaced_volume") / F.nullif("volume", zero)).alias("misplaced_share"),
    )


def symbol_loads(symbol_history: DataFrame, stage_timings: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """How many seconds a pull of each symbol on the newest list takes, on average.

    Symbols that were never timed get the mean of the others, or 0 if none was.
    """
    listed = latest_universe(symbol_history).select("symbol")
    seconds = stage_timings.where("stage = 'symbol_total'").select("pull_id", "seconds").distinct()  # some are logged twice
    timed = seconds.join(fetch_log.select("pull_id", "symbol").distinct(), "pull_id").groupBy("symbol").agg(F.avg("seconds").alias("_s"))
    everyone = Window.partitionBy(F.lit(0))  # the symbols of one day's list
    return listed.join(timed, "symbol", "left").select("symbol", F.coalesce("_s", F.avg("_s").over(everyone), F.lit(0.0)).alias("load_s"))


def plan_worker_load(loads: DataFrame, size: int = DEFAULT_SHARD_SIZE) -> DataFrame:
    """Spreads symbols over ceil(n / size) workers so that none waits for a much busier one.

    The symbols that take longest come first, each to the worker with the least to do. Afterwards
    no single move from the busiest worker to another would help. One task holds the list of
    symbols, which is a day's list however large the tables are.
    """
    ensure_importable(loads.sparkSession)

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["load_s", "symbol"], ascending=[False, True], ignore_index=True)
        workers = [(0.0, k) for k in range(-(-len(rows) // size))]
        chosen = []
        for load in rows["load_s"]:
            busy, worker = workers[0]
            heapq.heapreplace(workers, (busy + load, worker))
            chosen.append(worker)
        rows["worker"] = chosen
        rows["worker_load_s"] = rows.groupby("worker")["load_s"].transform("sum")
        return rows

    return loads.groupBy().applyInPandas(deal, "symbol string, load_s double, worker int, worker_load_s double")
