"""Activity statistics over stored per-pull volume increments.

Every statistic here starts from the stored history (one row per contract per pull,
``volume`` holding the increment) and is keyed by symbol and day. Wherever a result can
be computed from row-level sums it is, so Spark aggregates partially on the map side
before the shuffle and a heavy symbol never lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.time import (
    BUCKET_COUNT,
    BUCKET_WIDTH_S,
    FIRST_BUCKET_START_S,
    bucket_index,
    bucket_label_of,
    bucket_labels,
    seconds_between,
)
from chainlens.functions.volume import peak_score

SYMBOL_DAY = ["symbol", "download_date"]
PULL = ["symbol", "download_date", "download_ts"]


def volume_by_pull(history: DataFrame) -> DataFrame:
    """Total stored volume of each symbol at each pull time (null when all are null)."""
    return history.groupBy(*PULL).agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_rows")
    )


def assign_bucket(history: DataFrame, **bucket_args) -> DataFrame:
    """Each distinct pull with its right-closed 15-minute bucket start, or null."""
    idx = bucket_index("download_ts", **bucket_args)
    first = bucket_args.get("first_start_s", FIRST_BUCKET_START_S)
    width = bucket_args.get("width_s", BUCKET_WIDTH_S)
    return (
        history.select(*PULL)
        .distinct()
        .withColumn("bucket", F.when(idx.isNotNull(), bucket_label_of(idx, first, width)))
    )


def volume_by_bucket(history: DataFrame) -> DataFrame:
    """Volume and number of pulls per symbol, day and bucket; pulls outside buckets ignored."""
    pulls = (
        history.select(*PULL, "volume", bucket_index("download_ts").alias("b"))
        .where(F.col("b").isNotNull())
        .groupBy(*PULL, "b")
        .agg(F.sum("volume").alias("volume"))
    )
    return (
        pulls.groupBy(*SYMBOL_DAY, "b")
        .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("pulls"))
        .select(*SYMBOL_DAY, bucket_label_of("b").alias("bucket"), "volume", "pulls")
    )


def _bucket_columns(count: int = BUCKET_COUNT) -> list[str]:
    return [f"v{i}" for i in range(count)]


def bucket_matrix(history: DataFrame) -> DataFrame:
    """One row per symbol-day with a pull in any bucket, one volume column per bucket.

    The bucket volume is the sum of the rows' non-null volume in that bucket, which
    equals the sum of the pull volumes, so this is a single aggregation straight over
    the rows with 26 conditional sums, partially aggregated before the shuffle.
    """
    rows = history.select(*SYMBOL_DAY, "volume", bucket_index("download_ts").alias("b"))
    sums = [F.sum(F.when(F.col("b") == i, F.col("volume"))).alias(c) for i, c in enumerate(_bucket_columns())]
    return (
        rows.where(F.col("b").isNotNull())
        .groupBy(*SYMBOL_DAY)
        .agg(*sums)
    )


def heatmap_wide(history: DataFrame) -> DataFrame:
    """Bucket volumes pivoted to one column per bucket, b0945 to b1600, all always present."""
    names = ["b" + label[:2] + label[3:5] for label in bucket_labels()]
    m = bucket_matrix(history)
    return m.select(*SYMBOL_DAY, *[F.col(c).alias(n) for c, n in zip(_bucket_columns(), names)])


def scores_from_matrix(matrix: DataFrame) -> DataFrame:
    """Explodes a bucket matrix into 26 scored rows per symbol-day.

    score = sqrt(V) / sqrt(P) with P the symbol-day's largest bucket volume; -1 marks an
    empty bucket or a day without volume.
    """
    cols = _bucket_columns()
    m = matrix.withColumn("_peak", F.greatest(*[F.col(c) for c in cols]))
    cells = F.array(
        *[
            F.struct(
                F.lit(label).alias("bucket"),
                F.col(c).alias("volume"),
                peak_score(F.col(c), F.col("_peak")).alias("score"),
            )
            for c, label in zip(cols, bucket_labels())
        ]
    )
    return m.select(*SYMBOL_DAY, F.inline(cells))


def activity_scores(history: DataFrame) -> DataFrame:
    """26 rows per symbol-day: bucket volume and its score against the day's peak bucket.

    The 26 rows come from exploding the bucket columns of :func:`bucket_matrix`, so no
    grid join is needed and the whole statistic costs one partially aggregated shuffle.
    """
    return scores_from_matrix(bucket_matrix(history))


def eod_volume(history: DataFrame) -> DataFrame:
    """Total stored volume per symbol and day, every pull counted (null if all null)."""
    return history.groupBy(*SYMBOL_DAY).agg(F.sum("volume").alias("volume"))


def pull_counts(history: DataFrame) -> DataFrame:
    """Distinct pull times per symbol and day, idle and out-of-session pulls included."""
    return history.groupBy(*SYMBOL_DAY).agg(F.count_distinct("download_ts").alias("pulls"))


def activity_tags(history: DataFrame) -> DataFrame:
    """Running count of pulls with non-zero volume, per symbol-day in time order.

    The window runs over pull-level rows (one per pull time), so its partitions are
    bounded by the number of pulls in a day, not by the number of contracts.
    """
    w = Window.partitionBy(*SYMBOL_DAY).orderBy("download_ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    active = F.when(F.coalesce(F.col("volume") != 0, F.lit(False)), 1).otherwise(0)
    return volume_by_pull(history).select(
        *PULL, "volume", F.sum(active).over(w).cast("long").alias("tag")
    )


def _active_pull_gaps(history: DataFrame) -> DataFrame:
    """Pull-level rows with the gap to the previous active pull of the same symbol-day."""
    w = Window.partitionBy(*SYMBOL_DAY).orderBy("download_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pulls = volume_by_pull(history)
    active = F.col("volume") > 0
    prev = F.max(F.when(active, F.col("download_ts"))).over(w)
    return pulls.withColumn(
        "gap_s", F.when(active, seconds_between(F.col("download_ts"), prev))
    )


def activity_gaps(history: DataFrame) -> DataFrame:
    """Shortest and longest gap, in seconds, between consecutive pulls with volume > 0."""
    return _active_pull_gaps(history).groupBy(*SYMBOL_DAY).agg(
        F.min("gap_s").alias("min_gap_s"), F.max("gap_s").alias("max_gap_s")
    )


def daily_symbol_statistics(history: DataFrame) -> DataFrame:
    """Per symbol-day: total volume, pulls, active pulls, and min/max gap between active pulls."""
    return _active_pull_gaps(history).groupBy(*SYMBOL_DAY).agg(
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("pulls"),
        F.count(F.when(F.col("volume") > 0, 1)).alias("active_pulls"),
        F.min("gap_s").alias("min_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
    )


def bucket_coverage(history: DataFrame) -> DataFrame:
    """Per symbol-day: buckets holding a row, distinct pull times in buckets, first and last pull."""
    b = bucket_index("download_ts")
    return history.groupBy(*SYMBOL_DAY).agg(
        F.count_distinct(b).cast("int").alias("covered_buckets"),
        F.count_distinct(F.when(b.isNotNull(), F.col("download_ts"))).alias("bucket_pulls"),
        F.min("download_ts").alias("first_ts"),
        F.max("download_ts").alias("last_ts"),
    )


def intraday_volume_profile(history: DataFrame) -> DataFrame:
    """Per day, the volume of each of the 26 buckets over all symbols and its share of the day."""
    cols = _bucket_columns()
    rows = history.select("download_date", "volume", bucket_index("download_ts").alias("b"))
    sums = [
        F.coalesce(F.sum(F.when(F.col("b") == i, F.col("volume"))), F.lit(0)).cast("long").alias(c)
        for i, c in enumerate(cols)
    ]
    m = rows.where(F.col("b").isNotNull()).groupBy("download_date").agg(*sums)
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    m = m.withColumn("_total", total)
    cells = F.array(
        *[
            F.struct(
                F.lit(label).alias("bucket"),
                F.col(c).alias("volume"),
                F.when(F.col("_total") != 0, F.col(c) / F.col("_total")).alias("share"),
            )
            for c, label in zip(cols, bucket_labels())
        ]
    )
    return m.select("download_date", F.inline(cells))


def half_volume_time(history: DataFrame) -> DataFrame:
    """Per symbol-day with bucketed volume: the first bucket by which half of it had traded.

    Built on :func:`bucket_matrix`, so it costs the same single aggregation; the running
    sum over the 26 buckets is an array expression per row.
    """
    cols = _bucket_columns()
    vols = F.array(*[F.coalesce(F.col(c), F.lit(0).cast("long")) for c in cols])
    m = bucket_matrix(history).select(*SYMBOL_DAY, vols.alias("_v"))
    running = F.transform(
        "_v", lambda _, i: F.aggregate(F.slice("_v", 1, i + 1), F.lit(0).cast("long"), lambda a, x: a + x)
    )
    total = F.aggregate("_v", F.lit(0).cast("long"), lambda a, x: a + x)
    m = m.select(*SYMBOL_DAY, total.alias("bucket_volume"), running.alias("_run"))
    first = F.array_position(F.transform("_run", lambda r: r * 2 >= F.col("bucket_volume")), True).cast("int")
    labels = F.array(*[F.lit(label) for label in bucket_labels()])
    return m.where(F.col("bucket_volume") > 0).select(
        *SYMBOL_DAY, "bucket_volume", F.element_at(labels, first).alias("half_volume_bucket")
    )


def trading_day_phases(history: DataFrame) -> DataFrame:
    """Each symbol-day's 26 bucket volumes cut into three phases that differ most.

    The cuts make the squared distances of the buckets from the mean of their phase smallest,
    which is where the phases' totals squared over their lengths add up to most. That sum is
    compared exactly: every term is multiplied by a common multiple of all lengths. Of equal
    cuts the earliest wins. Days without a positive bucket volume are left out.
    """
    n = BUCKET_COUNT
    volumes = F.array(*[F.coalesce(F.col(c), F.lit(0)) for c in _bucket_columns()])
    days = bucket_matrix(history).select(*SYMBOL_DAY, volumes.alias("_v")).where(F.array_max("_v") > 0)
    running = F.aggregate("_v", F.array(F.lit(0).cast("long")), lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))
    days = days.withColumn("_sums", running)  # what was traded before each bucket, and in all
    total = lambda start, end: F.get("_sums", end) - F.get("_sums", start)
    multiple = math.lcm(*range(1, n - 1))

    def spread(start, end):
        whole = total(start, end).cast("decimal(15,0)")
        return (whole * whole * (F.lit(multiple).cast("decimal(11,0)") / (end - start)).cast("decimal(11,0)")).cast("decimal(38,0)")

    cuts = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(n - 2)), lambda second: F.transform(
        F.sequence(second + 1, F.lit(n - 1)),
        lambda third: F.struct(
            (spread(F.lit(0), second) + spread(second, third) + spread(third, F.lit(n))).alias("spread"),
            (-second).alias("second"), (-third).alias("third"),
        ),
    )))
    best = days.withColumn("_best", F.array_max(cuts))
    starts = [F.lit(0), -F.col("_best.second"), -F.col("_best.third"), F.lit(n)]
    phases = F.array(*[
        F.struct(F.lit(k + 1).alias("phase"), a.alias("_from"), b.alias("_to"), total(a, b).alias("volume"))
        for k, (a, b) in enumerate(zip(starts, starts[1:]))
    ])
    return best.select(*SYMBOL_DAY, F.inline(phases)).select(
        *SYMBOL_DAY, "phase", bucket_label_of("_from").alias("first_bucket"), bucket_label_of(F.col("_to") - 1).alias("last_bucket"),
        "volume", (F.col("volume") / (F.col("_to") - F.col("_from"))).alias("mean_volume"),
    )
