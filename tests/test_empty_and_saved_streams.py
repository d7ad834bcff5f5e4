"""Streams over tables without rows, and pages saved as loose files."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from chainlens.schemas import TABLES
from chainlens.streaming import jobs, pages, saved_pages

STREAMS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if n.startswith("stream_") and f.__module__ == jobs.__name__)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_without_rows_gives_a_typed_empty_table(spark, sf001, empty, tmp_path, name):
    more = (f"{tmp_path}/history",) if name == "stream_collect_increments" else ()
    found = getattr(jobs, name)(spark, empty, *more)
    assert found.count() == 0
    if name in ("stream_in_universe", "stream_volume_by_bucket", "stream_validate_pages"):
        assert found.schema == getattr(jobs, name)(spark, sf001).schema


def test_collector_reads_only_the_days_of_a_batch(spark, sf001, tmp_path):
    history = f"{tmp_path}/history"
    jobs.stream_collect_increments(spark, sf001, history, work=f"{tmp_path}/work")
    earlier = pages.appended_rows(spark, f"{tmp_path}/work/appended")
    day = earlier.agg(F.min("download_date")).first()[0]
    assert earlier.where(F.col("download_date") == day).inputFiles()
    plan = earlier.where(F.col("download_date").isin([day]))._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "download_date" in filters


def test_saved_pages_are_read_once_in_any_order(spark, tmp_path):
    folder, work = f"{tmp_path}/saved", f"{tmp_path}/work"
    os.makedirs(folder)
    texts = {5: "a\r\n b\n\n", 2: "", 9: "ü 中  ", 7: "a\r\n b\n\n", 1: "x" * 100_000}

    def save(*names, age=0):
        for k in names:
            with open(f"{folder}/{k}.html", "w", encoding="utf-8", newline="") as file:
                file.write(texts[k])
            os.utime(f"{folder}/{k}.html", (1_700_000_000 - age,) * 2)

    save(5, 2)
    assert saved_pages.collect_saved_pages(spark, folder, work).count() == 2
    save(9, 7, age=90 * 86_400)  # these come later, but are months older
    with open(f"{folder}/notes.txt", "w") as file:
        file.write("no page")
    saved_pages.collect_saved_pages(spark, folder, work)
    save(1, age=10)
    for _ in range(2):
        found = saved_pages.collect_saved_pages(spark, folder, work).collect()
        assert sorted((r["page_id"], r["html"]) for r in found) == sorted(texts.items())
