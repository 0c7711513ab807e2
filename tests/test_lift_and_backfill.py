"""News lift and backfilled bars against independent DuckDB statements and built rows."""

from datetime import datetime

import pytest
from pricewake.plans import backfill, bars, impact, news, news_lift, silver

LATEST = "WITH " + silver.CLEANED_ROWS_SQL + bars.LATEST_BARS_CTE_SQL
LIFT = LATEST + silver.SILVER_TABLES_CTE_SQL + impact.EVENT_IMPACT_FACTS_CTE_SQL + news.TOPICS_CTE_SQL + news_lift.NEWS_LIFT_SQL


def at(hour, minute, second=0):
    return datetime(2024, 5, 1, hour, minute, second)


def test_trades_fill_only_missing_minutes(spark):
    latest = spark.createDataFrame(
        [("BTC", at(9, 0), "crypto", 1.0, 2.0, 0.5, 1.5, 7.0), ("GOLD", at(9, 0), "commodity", 1.0, 1.0, 1.0, 1.0, 1.0)],
        "symbol string, bar_time timestamp, asset_type string, open double, high double, low double, close double, volume double")
    sent = spark.createDataFrame(
        [("BTC", 1, at(9, 0, 5), 9.0, 1.0), ("BTC", 3, at(9, 2, 5), 4.0, 1.0), ("BTC", 2, at(9, 2, 5), 3.0, 2.0), ("BTC", 4, at(9, 2, 1), 5.0, 1.0),
         ("GOLD", 5, at(9, 1), 1.0, 1.0), ("ETH", 6, at(9, 1), 1.0, 1.0)],
        "symbol string, trade_id long, trade_time timestamp, price double, quantity double")
    got = sorted(map(tuple, backfill.backfilled_bars(latest, sent).collect()))
    assert got == [("BTC", at(9, 0), "exchange", 1.0, 2.0, 0.5, 1.5, 7.0), ("BTC", at(9, 2), "trades", 5.0, 5.0, 3.0, 4.0, 4.0)]


def test_usual_spikes_need_a_positive_close_and_a_bar_one_hour_later(spark):
    rows = [("A", at(9, 0), 100.0), ("A", at(10, 0), 101.0), ("A", at(11, 0), 101.1), ("A", at(11, 1), 5.0), ("B", at(9, 0), 0.0), ("B", at(10, 0), 3.0)]
    got = news_lift.usual_spikes(spark.createDataFrame(rows, "symbol string, bar_time timestamp, close double")).collect()
    assert sorted(map(tuple, got)) == [("A", 2, 0.5), ("B", 0, None)]
