"""Event impact: how each asset's price moved after each news article.

For every article and every asset with bars, the bar nearest to the
publication time and to each horizon after it is found in one pass
(``pricewake.operators.paths``); the matched closes give returns and a spike
flag. Articles of the same second share one match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.operators.paths import match_offsets
from pricewake.plans.silver import article_keys, commodity_candidates, crypto_candidates
from pricewake.session import use_utc
from pricewake.sources.landed import read_landed

# Horizons after publication, in hours, and the one-hour spike threshold
# (a move strictly above half a percent) used by the market reports.
HORIZON_HOURS = (1, 4, 24)
SPIKE_THRESHOLD = 0.005

# Articles and bars are matched in blocks of two days.
BLOCK_SECONDS = 2 * 86_400

IMPACT_COLUMNS = [
    "url", "event_time", "symbol", "asset_time_at_event", "price_at_event",
    "price_1h", "price_4h", "price_24h", "return_1h", "return_4h", "return_24h", "spike_flag",
]


def impact_bars(crypto_rows: DataFrame, commodity_rows: DataFrame) -> DataFrame:
    """(symbol, bar_time, close) of every cleaned crypto and futures bar row."""
    crypto = crypto_rows.select("symbol", F.col("event_time").alias("bar_time"), "close")
    commodity = commodity_rows.select("symbol", F.col("event_time").alias("bar_time"), F.col("Close").alias("close"))
    return crypto.unionByName(commodity)


def horizon_returns(prices: DataFrame, horizons: Sequence[int] = HORIZON_HOURS, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Add ``return_{h}h`` fractions and the strict one-hour ``spike_flag``.

    A zero base price gives null returns and a null flag; a negative base
    never spikes because only the numerator is taken absolute.
    """
    p0 = F.col("price_at_event")
    cols = {f"return_{h}h": F.try_divide(F.col(f"price_{h}h") - p0, p0) for h in horizons}
    cols["spike_flag"] = F.try_divide(F.abs(F.col("price_1h") - p0), p0) > F.lit(threshold)
    return prices.withColumns(cols)


def event_impact(
    articles: DataFrame,
    bars: DataFrame,
    horizons: Sequence[int] = HORIZON_HOURS,
    threshold: float = SPIKE_THRESHOLD,
    block_seconds: int = BLOCK_SECONDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per article (url, event_time) and symbol having any bar.

    The matched bar minimizes the distance in whole seconds on either side,
    at any distance; a tie takes the earlier bar, then the smaller close
    (bars sharing a second collapse to the earliest time, then smallest
    close). Probes past the data take the last bar. ``keep`` names further
    columns of ``articles`` to pass on.
    """
    placed = bars.select("symbol", F.unix_seconds("bar_time").alias("pos"), F.unix_micros("bar_time").alias("stamp"), F.col("close").alias("value"))
    keyed = articles.select("url", "event_time", *keep, F.unix_seconds("event_time").alias("at"))
    offsets = [(h * 3600, "nearest") for h in (0, *horizons)]
    matches = match_offsets(keyed, placed, "symbol", offsets, max(block_seconds, max(horizons) * 3600))
    wide = keyed.join(matches, "at").select(
        "url", "event_time", *keep, "symbol",
        F.timestamp_micros(F.col("stamps")[0]).alias("asset_time_at_event"),
        F.col("values")[0].alias("price_at_event"),
        *[F.col("values")[i].alias(f"price_{h}h") for i, h in enumerate(horizons, 1)],
    )
    return horizon_returns(wide, horizons, threshold)


def event_impact_from_landing(spark: SparkSession, crypto_klines: DataFrame, commodity_bars: DataFrame, news_articles: DataFrame) -> DataFrame:
    """Event impact straight from the landed tables, using the silver rules."""
    bars = impact_bars(crypto_candidates(crypto_klines), commodity_candidates(commodity_bars))
    return event_impact(article_keys(news_articles), bars).select(*IMPACT_COLUMNS)


def run_event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Event impact facts of the landed tables under ``root``."""
    use_utc(spark)
    return event_impact_from_landing(
        spark,
        read_landed(spark, root, "crypto_klines"),
        read_landed(spark, root, "commodity_bars"),
        read_landed(spark, root, "news_articles"),
    )


# Brute-force DuckDB statement of event impact: every probe is ranked against
# every bar of its symbol. Quadratic, so only for small test tables.
EVENT_IMPACT_FACTS_CTE_SQL = r"""
, bars AS (
  SELECT symbol, event_time AS bar_time, close FROM crypto_rows
  UNION ALL SELECT symbol, event_time, Close FROM commodity_rows
),
articles AS (SELECT DISTINCT url, event_time FROM news_rows),
syms AS (SELECT DISTINCT symbol FROM bars),
probes AS (
  SELECT a.url, a.event_time, s.symbol, h.off
  FROM articles a CROSS JOIN syms s CROSS JOIN (VALUES (0), (3600), (14400), (86400)) h(off)
),
ranked AS (
  SELECT p.url, p.event_time, p.symbol, p.off, b.bar_time, b.close,
    row_number() OVER (PARTITION BY p.url, p.event_time, p.symbol, p.off
      ORDER BY abs(epoch_us(b.bar_time) // 1000000 - (epoch_us(p.event_time) // 1000000 + p.off)), b.bar_time, b.close) AS rn
  FROM probes p JOIN bars b USING (symbol)
),
wide AS (
  SELECT url, event_time, symbol,
    max(bar_time) FILTER (WHERE off = 0) AS asset_time_at_event,
    max(close) FILTER (WHERE off = 0) AS price_at_event,
    max(close) FILTER (WHERE off = 3600) AS price_1h,
    max(close) FILTER (WHERE off = 14400) AS price_4h,
    max(close) FILTER (WHERE off = 86400) AS price_24h
  FROM ranked WHERE rn = 1 GROUP BY url, event_time, symbol
),
facts AS (
  SELECT url, event_time, symbol, asset_time_at_event, price_at_event, price_1h, price_4h, price_24h,
    (price_1h - price_at_event) / NULLIF(price_at_event, 0) AS return_1h,
    (price_4h - price_at_event) / NULLIF(price_at_event, 0) AS return_4h,
    (price_24h - price_at_event) / NULLIF(price_at_event, 0) AS return_24h,
    abs(price_1h - price_at_event) / NULLIF(price_at_event, 0) > 0.005 AS spike_flag
  FROM wide
)
"""

EVENT_IMPACT_BRUTE_FORCE_SQL = EVENT_IMPACT_FACTS_CTE_SQL + "SELECT * FROM facts"
