import pytest

from chainlens.operators import activity, activity_sql
from chainlens.sources.tables import read_table
from oracle import assert_same

CASES = [
    (activity.volume_by_pull, activity_sql.PULL_VOLUME_SQL),
    (activity.assign_bucket, activity_sql.ASSIGN_BUCKET_SQL),
    (activity.volume_by_bucket, activity_sql.VOLUME_BY_BUCKET_SQL),
    (activity.heatmap_wide, activity_sql.HEATMAP_WIDE_SQL),
    (activity.activity_scores, activity_sql.ACTIVITY_SCORES_SQL),
    (activity.eod_volume, activity_sql.EOD_VOLUME_SQL),
    (activity.pull_counts, activity_sql.PULL_COUNTS_SQL),
    (activity.activity_tags, activity_sql.ACTIVITY_TAGS_SQL),
    (activity.activity_gaps, activity_sql.ACTIVITY_GAPS_SQL),
    (activity.daily_symbol_statistics, activity_sql.DAILY_SYMBOL_STATISTICS_SQL),
    (activity.bucket_coverage, activity_sql.BUCKET_COVERAGE_SQL),
    (activity.intraday_volume_profile, activity_sql.INTRADAY_VOLUME_PROFILE_SQL),
    (activity.half_volume_time, activity_sql.HALF_VOLUME_TIME_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_independent_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(read_table(spark, base, "quote_history")), base, sql)
