"""Bar series without the holes that outages of the bar feed leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.plans.bars import landed_bar_candidates, latest_bars
from pricewake.plans.silver import silver_trades
from pricewake.sources.landed import read_landed

BAR_VALUES = ["open", "high", "low", "close", "volume"]


def backfilled_bars(latest: DataFrame, trades: DataFrame) -> DataFrame:
    """Crypto bars per symbol and minute, with missing ones built from live trades.

    A bar of the exchange always stands as it is (origin 'exchange'). Minutes
    without one take their prices and volume from all trades of the minute, late
    ones included (origin 'trades'); minutes without either stay absent. Symbols
    that the exchange never sent a bar for are left out.

    Bars and trade minutes are already spread by symbol and minute, so the join
    moves neither again.
    """
    exchange = latest.filter(F.col("asset_type") == "crypto")
    bars = exchange.select("symbol", "bar_time", F.struct(F.lit("exchange").alias("origin"), *BAR_VALUES).alias("bar"))
    order = F.struct("trade_time", "trade_id")
    minutes = trades.groupBy("symbol", F.date_trunc("minute", "trade_time").alias("bar_time")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("quantity").alias("volume"),
    )
    traded = minutes.select("symbol", "bar_time", F.struct(F.lit("trades").alias("origin"), *BAR_VALUES).alias("traded"))
    merged = bars.join(traded, ["symbol", "bar_time"], "full").select("symbol", "bar_time", F.coalesce("bar", "traded").alias("bar"))
    return merged.join(exchange.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "bar_time", "bar.*")


def run_backfilled_bars(spark: SparkSession, root: str) -> DataFrame:
    """Backfilled crypto bars of the landed tables under ``root``."""
    return backfilled_bars(latest_bars(landed_bar_candidates(spark, root)), silver_trades(read_landed(spark, root, "trade_messages")))


# DuckDB statement over the tables ``latest`` and ``silver_trades``.
BACKFILLED_BARS_SQL = r"""
SELECT symbol, bar_time, 'exchange' AS origin, open, high, low, close, volume FROM latest WHERE asset_type = 'crypto'
UNION ALL
SELECT symbol, date_trunc('minute', trade_time) AS bar_time, 'trades', (list(price ORDER BY trade_time, trade_id))[1], max(price), min(price),
  (list(price ORDER BY trade_time DESC, trade_id DESC))[1], sum(quantity)
FROM silver_trades t
WHERE symbol IN (SELECT symbol FROM latest WHERE asset_type = 'crypto')
  AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.asset_type = 'crypto' AND l.symbol = t.symbol AND l.bar_time = date_trunc('minute', t.trade_time))
GROUP BY ALL
"""
