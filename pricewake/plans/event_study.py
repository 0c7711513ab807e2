"""Event study: the average price path of every asset around news.

Articles and assets are matched in blocks (``pricewake.operators.paths``). Each
block answers every offset of its articles and sends on only counts and sums per
offset, so the paths of single articles are never written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewake.operators.paths import match, over_blocks
from pricewake.plans.bars import landed_bar_candidates, latest_bars
from pricewake.plans.silver import article_keys
from pricewake.session import use_utc
from pricewake.sources.landed import read_landed

MICROS_PER_MINUTE = 60_000_000
#: Minutes from publication: every five from an hour before to four hours after.
OFFSET_MINUTES = range(-60, 241, 5)
BLOCK_MICROS = 2 * 86_400_000_000
#: Times of a block that are worked on at once.
CHUNK = 8192


def event_study(articles: DataFrame, latest: DataFrame, offset_minutes: range = OFFSET_MINUTES) -> DataFrame:
    """Moves of every symbol around its articles, one row per symbol and offset.

    A bar's close is known from a minute after its start. An article's move at an offset is
    the latest price known then over the latest known at publication, less one; it is missing if
    either price is, or if the latter is zero. Returns the number of moves, their mean, the
    mean of their size, and their sample standard deviation: null for one move,
    exactly zero for equal ones. ``articles`` holds each (url, event_time) once.
    """
    offsets = [m * MICROS_PER_MINUTE for m in offset_minutes]
    minutes = pa.array(list(offset_minutes), pa.int32())
    times = articles.groupBy(F.unix_micros("event_time").alias("at")).agg(F.count("*").alias("articles"))
    known = F.unix_micros("bar_time") + F.lit(MICROS_PER_MINUTE)
    bars = latest.select("symbol", known.alias("pos"), known.alias("stamp"), F.col("close").alias("value"))

    def moments(bar: dict[str, np.ndarray], at: np.ndarray, weight: np.ndarray) -> dict[str, pa.Array]:
        parts = []
        for first in range(0, len(at), CHUNK):
            base = match(bar["pos"], at[first:first + CHUNK], "before")
            then = np.stack([match(bar["pos"], at[first:first + CHUNK] + offset, "before") for offset in offsets])
            price = bar["value"][base]
            there = (then >= 0) & (base >= 0) & (price != 0)
            move = np.where(there, bar["value"][then] / np.where(price == 0, 1, price) - 1, 0)
            count = there * weight[first:first + CHUNK]
            n = count.sum(axis=1)
            mean = (move * count).sum(axis=1) / np.maximum(n, 1)
            parts.append({
                "offset_minutes": minutes, "articles": n, "mean": mean, "size": (np.abs(move) * count).sum(axis=1),
                "squares": ((move - mean[:, None]) ** 2 * count).sum(axis=1),
                "low": np.where(there, move, np.inf).min(axis=1), "high": np.where(there, move, -np.inf).max(axis=1)})
        return {name: pa.concat_arrays([pa.array(part[name]) for part in parts]) for name in parts[0]}

    schema = "offset_minutes int, articles long, mean double, size double, squares double, low double, high double"
    parts = over_blocks(times, bars, "symbol", offsets, BLOCK_MICROS, moments, schema, weight="articles").filter("articles > 0")
    # A symbol has few blocks, so its rows per offset are few.
    same = Window.partitionBy("symbol", "offset_minutes")
    mean = F.sum(F.col("mean") * F.col("articles")).over(same) / F.sum("articles").over(same)
    about = F.col("squares") + F.col("articles") * (F.col("mean") - F.col("_mean")) ** 2
    total = parts.withColumn("_mean", mean).groupBy("symbol", "offset_minutes").agg(
        F.sum("articles").alias("articles"), F.max("_mean").alias("mean_move"), (F.sum("size") / F.sum("articles")).alias("mean_abs_move"),
        F.sum(about).alias("_squares"), (F.min("low") == F.max("high")).alias("_equal"))
    deviation = F.when(F.col("articles") > 1, F.when(F.col("_equal"), F.lit(0.0)).otherwise(F.sqrt(F.col("_squares") / (F.col("articles") - 1))))
    return total.select("symbol", "offset_minutes", "articles", "mean_move", "mean_abs_move", deviation.alias("sd_move"))


def run_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Average price paths around all articles of the landed tables."""
    use_utc(spark)
    return event_study(article_keys(read_landed(spark, root, "news_articles")), latest_bars(landed_bar_candidates(spark, root)))


# Each offset of each article looked up on its own, after the statements for
# cleaned rows and latest bars.
EVENT_STUDY_SQL = r"""
, known AS (SELECT symbol, bar_time + INTERVAL 1 MINUTE AS known_at, close FROM latest),
articles AS (SELECT DISTINCT url, event_time FROM news_rows),
probes AS (
  SELECT a.url, a.event_time, s.symbol, o.minutes, a.event_time + to_minutes(o.minutes) AS at
  FROM articles a CROSS JOIN (SELECT DISTINCT symbol FROM known) s CROSS JOIN (SELECT unnest(range(-60, 241, 5)) AS minutes) o
),
prices AS (SELECT p.*, k.close FROM probes p ASOF JOIN known k ON p.symbol = k.symbol AND p.at >= k.known_at),
moves AS (
  SELECT p.symbol, p.minutes, p.close / b.close - 1 AS move
  FROM prices p JOIN prices b ON b.minutes = 0 AND b.close <> 0 AND (p.url, p.event_time, p.symbol) = (b.url, b.event_time, b.symbol)
)
SELECT symbol, minutes::INT AS offset_minutes, count(*) AS articles, avg(move) AS mean_move, avg(abs(move)) AS mean_abs_move,
  CASE WHEN count(*) > 1 THEN CASE WHEN min(move) = max(move) THEN 0.0 ELSE stddev_samp(move) END END AS sd_move
FROM moves GROUP BY symbol, minutes
"""
