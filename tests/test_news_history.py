"""Article versions: equal to plain SQL, and the same for any order of landing."""

import datetime as dt

import pytest

from helpers import assert_same_rows, data_dir, duck_frame
from pricewake.plans import silver
from pricewake.plans.news_history import HISTORY_COLUMNS, NEWS_HISTORY_SQL, add_to_history, read_history, run_news_history
from pricewake.session import run_dir
from pricewake.sources.landed import NEWS_ARTICLES


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_sql(spark, scale):
    actual = run_news_history(spark, data_dir(scale)).toPandas()
    assert_same_rows(actual, duck_frame(data_dir(scale), "WITH " + silver.CLEANED_ROWS_SQL + NEWS_HISTORY_SQL), HISTORY_COLUMNS)


def test_late_batches_split_versions(spark):
    """Made-up headlines: the text of hour 2 lands last, between two sightings of another one."""
    def landed(hour, title):
        at = dt.datetime(2025, 2, 3, hour, tzinfo=dt.timezone.utc)
        return ("an author", title, "text", "u", "2025-02-03T00:00:00Z", "outlet", "ar", "feed", f"b{hour}", at)

    path = run_dir(spark, "test-history")
    expected = [
        [(1, 1, None, "old")],
        [(1, 1, None, "old")],
        [(1, 1, 2, "old"), (2, 2, 3, "new"), (3, 3, None, "old")],
        [(1, 1, 2, "old"), (2, 2, 3, "new"), (3, 3, None, "old")],
    ]
    for rows, versions in zip([[landed(1, "old")], [landed(3, "old"), landed(3, "older")], [landed(2, "new")], [landed(2, "new")] * 2], expected):
        add_to_history(spark, spark.createDataFrame(rows, NEWS_ARTICLES), path)
        got = read_history(spark, path).selectExpr("version", "hour(valid_from) f", "hour(valid_to) t", "title").orderBy("version").collect()
        assert [tuple(r) for r in got] == versions
