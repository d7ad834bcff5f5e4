"""Cumulative-to-incremental volume conversion and the per-contract volume views.

The source reports each contract's volume cumulatively for the day. The stored history
keeps, per pull, only the new volume: the cumulative value minus what was already
recorded, floored at 0. Because recorded + new = max(recorded, cumulative), the amount
already recorded is the **running maximum** of earlier cumulative values, so the whole
conversion is one window per contract and day rather than a cycle-by-cycle loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.volume import clamped_delta
from chainlens.operators.common import checked_broadcast, collapse_copies, drop_repeats, expand_copies

CONTRACT_DAY = ["symbol", "download_date", "contract_name"]
ROW_ORDER = ["download_ts", "pull_id", "row_pos"]
ROW_KEY = ["pull_id", "row_pos"]
#: Rows of one contract and day that a task can sort at ease, with all their columns.
CONTRACT_DAY_ROWS = 500_000


def _earlier_max(value: str = "cum_volume"):
    w = Window.partitionBy(*CONTRACT_DAY).orderBy(*ROW_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.max(value).over(w)


def incremental_volume(quotes: DataFrame) -> DataFrame:
    """New volume of each snapshot row against the running maximum of its contract-day.

    volume = max(0, cum_volume - M), M the largest earlier non-null cumulative value of
    the same (symbol, day, contract) in (download_ts, pull_id, row_pos) order, or 0. A null
    cumulative value gives 0. The window is partitioned by contract, so even a heavy
    symbol spreads over as many partitions as it has contracts.
    """
    rows = collapse_copies(quotes.select(
        "pull_id", "row_pos", "symbol", "contract_name", "download_ts", "download_date", "cum_volume"
    ))
    # A copy follows its original at once, so it adds nothing: only the first gets volume.
    with_volume = rows.withColumn("volume", clamped_delta("cum_volume", _earlier_max()))
    return expand_copies(with_volume, later_values={"volume": F.lit(0).cast("long")})


def recorded_volume(history: DataFrame) -> DataFrame:
    """Stored non-null increments summed per contract and day, with the number of rows."""
    return (
        history.where(F.col("volume").isNotNull())
        .groupBy(*CONTRACT_DAY)
        .agg(F.sum("volume").alias("recorded"), F.count(F.lit(1)).alias("n_rows"))
    )


def increments_against_history(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Snapshot rows, all columns kept, with ``volume`` measured against history and earlier rows.

    volume = max(0, cum_volume - max(S, M)): S the stored sum of the contract-day, M the
    running maximum of earlier snapshot rows.

    A copy follows its original at once, so it adds nothing. Copies are only collapsed, which
    shuffles all columns once more, where a contract-day has too many rows for one task.
    """
    largest = quotes.groupBy(*CONTRACT_DAY).count().agg(F.max("count")).first()[0]
    if (largest or 0) <= CONTRACT_DAY_ROWS:
        return _against_stored(quotes, history)
    return expand_copies(_against_stored(collapse_copies(quotes), history), later_values={"volume": F.lit(0).cast("long")})


def _against_stored(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Adds ``volume``. The stored sums are aggregated first (one row per contract-day) and joined on
    the window's own keys, so the join and the window share one hash partitioning."""
    sums = recorded_volume(history).select(*CONTRACT_DAY, F.col("recorded").alias("_stored"))
    joined = quotes.join(sums, CONTRACT_DAY, "left")
    base = F.greatest(F.coalesce(F.col("_stored"), F.lit(0).cast("long")), _earlier_max())
    return joined.withColumn("volume", clamped_delta("cum_volume", base)).drop("_stored")


def record_volume_increments(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """The increment columns of :func:`increments_against_history`; other columns are not read."""
    columns = ["pull_id", "row_pos", "symbol", "contract_name", "download_ts", "download_date"]
    return increments_against_history(quotes.select(*columns, "cum_volume"), history).select(*columns, "volume")


def apply_snapshot(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Each pull diffed on its own against the stored sums: the collector's one-step update.

    Repeated rows count once. baseline is the stored sum S of the contract-day; a contract
    listed twice in one pull is diffed against the larger of S and its earlier listing,
    so it counts once. Other pulls are not consulted.
    """
    rows = quotes.dropDuplicates(ROW_KEY)
    sums = recorded_volume(history).select(*CONTRACT_DAY, F.col("recorded").alias("baseline"))
    w = Window.partitionBy("pull_id", "contract_name").orderBy("row_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = F.max("cum_volume").over(w)
    joined = rows.join(sums, CONTRACT_DAY, "left").withColumn(
        "baseline", F.coalesce(F.col("baseline"), F.lit(0).cast("long"))
    )
    return joined.select(
        "pull_id", "row_pos", "symbol", "contract_name", "download_date", "baseline",
        clamped_delta("cum_volume", F.greatest(F.col("baseline"), earlier)).alias("volume"),
    )


def contract_day_volume(quotes: DataFrame) -> DataFrame:
    """Per contract-day: highest cumulative value, pulls, pulls with null volume, first and last pull.

    Each pull is summed up first. Counting distinct pulls of two kinds in one step would have Spark
    deal out every row three times.
    """
    pulls = quotes.groupBy(*CONTRACT_DAY, "pull_id").agg(
        F.max("cum_volume").alias("_v"), F.max(F.col("cum_volume").isNull()).alias("_null"),
        F.min("download_ts").alias("_first"), F.max("download_ts").alias("_last"),
    )
    return pulls.groupBy(*CONTRACT_DAY).agg(
        F.max("_v").alias("day_volume"),
        F.count("pull_id").alias("pulls"),
        F.count(F.when(F.col("_null"), F.col("pull_id"))).alias("null_pulls"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def history_overcount_check(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Contract-days whose stored increments exceed the highest cumulative value seen."""
    stored = recorded_volume(history).select(*CONTRACT_DAY, F.col("recorded").alias("stored"))
    seen = (
        quotes.where(F.col("cum_volume").isNotNull())
        .groupBy(*CONTRACT_DAY)
        .agg(F.max("cum_volume").alias("snapshot_max"))
    )
    over = F.greatest(F.col("stored") - F.col("snapshot_max"), F.lit(0).cast("long"))
    return stored.join(seen, CONTRACT_DAY).select(
        *CONTRACT_DAY, "stored", "snapshot_max", over.alias("overcount"), (over > 0).alias("flagged")
    )


def combined_history(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored and new rows in one table by column name; each side's missing column is null."""
    return history.unionByName(quotes, allowMissingColumns=True)


def merged_history(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """The history after upserting new increments keyed by (pull_id, row_pos).

    New rows (repeats dropped) get their increments against the stored history, counted
    once per stored row; stored rows are kept once each unless a new row has the same
    key, which replaces them. Running the merge again over its own output with the same
    batch changes nothing.
    """
    batch = drop_repeats(quotes, ROW_KEY)
    # The baseline is the stored table as the merge leaves it: each stored row once, and
    # not the rows the batch replaces. A rerun over its own output then sees the same
    # baseline and computes the same increments again.
    kept = drop_repeats(history, ROW_KEY).join(batch.select(*ROW_KEY), ROW_KEY, "left_anti")
    new_rows = _against_stored(batch, kept)
    return kept.unionByName(new_rows.select(*[c for c in history.columns if c in new_rows.columns]),
                            allowMissingColumns=True)


def restate_history(history: DataFrame) -> DataFrame:
    """The stored rows, each once, with repaired increments, the stored value and a reason.

    A pull with a null volume is raw: its collector could not read the history and stored
    cumulative values, so its rows are measured against the total T that the repaired rows
    before them add up to. Of the other rows, a contract listed twice in a pull counts once.

    T needs no row-by-row loop: a raw row lifts it to its own value, any other row adds to it.
    With D the sum of what the other rows add so far, T is D plus the running maximum, from 0,
    of raw value minus D. Columns added or replaced: volume, stored_volume, reason.
    """
    rows = drop_repeats(history, ROW_KEY).withColumnRenamed("volume", "stored_volume")
    raw_pulls = history.where(F.col("volume").isNull()).select("pull_id").distinct().withColumn("_raw", F.lit(True))
    # Dealt out by contract and day, the rows are in place for both windows below.
    rows = rows.join(checked_broadcast(raw_pulls), "pull_id", "left").repartition(*CONTRACT_DAY)
    raw = F.coalesce("_raw", F.lit(False))
    listed = Window.partitionBy(*CONTRACT_DAY, "pull_id").orderBy("row_pos").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*", F.max("stored_volume").over(listed).alias("_listed"), (F.count(F.lit(1)).over(listed) > 0).alias("_again")
    ).withColumn("_added", F.when(raw, 0).otherwise(clamped_delta("stored_volume", "_listed")))
    ordered = Window.partitionBy(*CONTRACT_DAY).orderBy(*ROW_ORDER)
    rows = rows.withColumn("_sum", F.sum("_added").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    lifted = F.max(F.when(raw, F.col("stored_volume") - F.col("_sum"))).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    total = F.col("_sum") + F.greatest(F.lit(0), lifted)  # before this row if it is raw, which adds nothing to the sum
    reason = F.when(raw, "raw_pull").when(F.col("_again"), "listed_twice")
    return rows.select(
        "*", F.when(raw, clamped_delta("stored_volume", total)).otherwise(F.col("_added")).alias("volume"), reason.alias("reason")
    ).drop("_raw", "_listed", "_again", "_added", "_sum")


def legacy_replay_increments(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """The old collector's stored increments, double counting included, for reconciliation.

    The old cycle kept one sum per (contract, day), ignoring the symbol, and diffed every
    row of a pull against the sum as it was before that pull, then added all the pull's
    values. With several listings per pull this is not a running maximum, so the pulls of a
    contract-day are put in order in one array and folded; their number is bounded by the
    collection cadence. Exact copies are collapsed before and expanded after.
    """
    day = ["contract_name", "download_date"]
    stored = history.where(F.col("volume").isNotNull()).groupBy(*day).agg(F.sum("volume").alias("_stored"))
    rows = collapse_copies(quotes.select("pull_id", "row_pos", *day, "download_ts", "cum_volume"))
    pulls = rows.groupBy(*day, "download_ts", "pull_id").agg(
        F.collect_list(F.struct("row_pos", "cum_volume", "_copies")).alias("rows")
    )
    days = pulls.groupBy(*day).agg(
        F.sort_array(F.collect_list(F.struct("download_ts", "pull_id", "rows"))).alias("_pulls")
    ).join(stored, day, "left")
    zero = F.lit(0).cast("long")

    def after(sums, pull):
        """The sums before each pull so far, with the one after ``pull`` in front."""
        last = F.get(sums, F.lit(0))
        new = F.aggregate(  # every copy stores the same value
            pull["rows"], zero, lambda acc, r: acc + clamped_delta(r["cum_volume"], last) * r["_copies"]
        )
        return F.concat(F.array(last + new), sums)

    sums = F.reverse(F.aggregate("_pulls", F.array(F.coalesce("_stored", zero)), after))
    replayed = (
        days.withColumn("_sums", sums).select(*day, "_sums", F.posexplode("_pulls").alias("_at", "_pull"))
        .select(*day, "_pull.pull_id", F.get("_sums", F.col("_at")).alias("_before"), F.inline("_pull.rows"))
    )
    return expand_copies(replayed.select(
        "pull_id", "row_pos", *day, clamped_delta("cum_volume", "_before").alias("volume"), "_copies"
    ))
