import tempfile
from chainlens.sources.tables import read_table


def _copy(spark, base, name, target, partition_by=None):
    w = read_table(spark, base, name).write
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(target)


def test_digest_tells_tables_apart_by_rows_and_their_number(spark):
    from chainlens.operators.common import multiset_digest

    def digest(*rows):
        return multiset_digest(spark.createDataFrame(rows, "a string, b string, c double"))

    one, two = ("x", None, 1.5), (None, "x", 1.5)
    assert digest(one, two, two) == digest(two, one, two)
    assert digest(one, one) == tuple(2 * x for x in digest(one))
    assert len({digest(), digest(one), digest(two), digest(one, two), digest(one, one, two), digest(one, two, two)}) == 6


def test_scans_are_dealt_out_in_small_tasks_unless_the_session_says_otherwise(spark, sf001):
    from chainlens.session import SCAN_BYTES

    session = spark.newSession()
    read_table(session, sf001, "option_quotes")
    assert session.conf.get(SCAN_BYTES) == "16m"
    session.conf.set(SCAN_BYTES, "32m")
    read_table(session, sf001, "option_quotes")
    assert session.conf.get(SCAN_BYTES) == "32m"


def test_shuffled_rows_are_dealt_out_in_small_tasks_unless_the_session_says_otherwise(spark, sf001):
    from chainlens.session import SHUFFLE_BYTES

    session = spark.newSession()
    read_table(session, sf001, "option_quotes")
    assert session.conf.get(SHUFFLE_BYTES) == "16m"
    session.conf.set(SHUFFLE_BYTES, "32m")
    read_table(session, sf001, "option_quotes")
    assert session.conf.get(SHUFFLE_BYTES) == "32m"
