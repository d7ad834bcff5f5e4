"""Compares the option contracts quoted on different days, from one stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the hashes a day's summary keeps: up to 65,536 contracts a day are exact.
SUMMARY_BITS = 16


def contract_summaries(*rows: DataFrame, bits: int = SUMMARY_BITS) -> DataFrame:
    """One row per day: a summary (theta sketch) of the different contract names in all ``rows``."""
    names = [r.select("download_date", "contract_name") for r in rows]
    together = names[0]
    for more in names[1:]:
        together = together.unionByName(more)
    return together.groupBy("download_date").agg(F.theta_sketch_agg("contract_name", bits).alias("contracts"))


def turnover_from_summaries(summaries: DataFrame) -> DataFrame:
    """For each two days, how many contracts stayed, went and came: kept, gone and added.

    Reads one row per day. Beyond what a summary holds exactly, the numbers are estimates with a
    standard error of less than half a percent of all contracts of both days.
    """
    first = summaries.select(F.col("download_date").alias("from_date"), F.col("contracts").alias("_from"))
    second = summaries.select(F.col("download_date").alias("to_date"), F.col("contracts").alias("_to"))
    size = F.theta_sketch_estimate
    return first.join(second, F.col("from_date") < F.col("to_date")).select(
        "from_date", "to_date",
        size(F.theta_intersection("_from", "_to")).alias("kept"),
        size(F.theta_difference("_from", "_to")).alias("gone"),
        size(F.theta_difference("_to", "_from")).alias("added"),
    )
