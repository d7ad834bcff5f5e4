"""Batch and streaming scans of the stored tables, always with a fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chainlens.schemas import TABLES
from chainlens.session import bound_tasks


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a stored table with its fixed schema.

    The scan stays lazy, so Catalyst prunes columns and pushes filters into the
    Parquet reader for whatever query is built on top.
    """
    bound_tasks(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_table_or_empty(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a missing table reads as an empty one."""
    try:
        df = read_table(spark, base, name)
        df.schema  # resolves the path now, so a missing table is caught here
        return df
    except AnalysisException:
        return spark.createDataFrame([], TABLES[name])


def stream_table(
    spark: SparkSession,
    base: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table as a file stream with its fixed schema.

    A table stored as a folder of Parquet files streams file by file. A table stored
    as one local file is read through a glob of its own name, since a file stream
    source needs a folder or a pattern.
    """
    bound_tasks(spark)
    path = table_path(base, name)
    if os.path.isfile(path):
        path = path + "*"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_loose_pages(spark: SparkSession, path: str, pattern: str = "*.html") -> DataFrame:
    """Loose saved HTML files as pages: (page_id, path, html), page_id a hash of the path.

    Uses the ``binaryFile`` source, so files are listed and read by executors in parallel;
    the page text is decoded as UTF-8 by a JVM-side expression.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.col("path"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
    )
