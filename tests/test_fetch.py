import pytest
from chainlens.sources.tables import read_table

BASE_URL = "https://quotes.example.test"


def _f(spark, base):
    return read_table(spark, base, "fetch_log")


def test_query_param_parsing(spark):
    from chainlens.functions.text import url_query_param
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("http://h/quote/NEW?p=NEW&x=1",), ("http://h/quote/NEW",)], "u string")
    got = [r[0] for r in df.select(url_query_param(F.col("u"), "p")).collect()]
    assert got == ["NEW", None]
