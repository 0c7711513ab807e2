"""Star-schema dimensions with stable ids derived from natural keys.

Ids are SHA-256 hashes of a JSON encoding of the natural key, so the same
article or symbol gets the same id in every run and on every executor, and
loads can be repeated without creating duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.operators.dedup import keep_smallest
from pricewake.plans.silver import silver_commodity_bars, silver_crypto_bars, silver_news
from pricewake.session import use_utc
from pricewake.sources.landed import read_landed

DIM_NEWS_COLUMNS = ["news_id", "url", "published_time", "title", "source", "description"]


def news_id(url: Column | str = "url", when: Column | str = "event_time") -> Column:
    """Stable article id from (url, UTC publication instant)."""
    u = F.col(url) if isinstance(url, str) else url
    t = F.col(when) if isinstance(when, str) else when
    return F.sha2(F.to_json(F.struct(u.alias("u"), F.unix_micros(t).alias("t"))), 256)


def asset_id(symbol: Column | str = "symbol") -> Column:
    """Stable asset id from the symbol text."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.sha2(F.to_json(F.struct(s.alias("s"))), 256)


def fact_id(url: Column | str = "url", when: Column | str = "event_time", symbol: Column | str = "symbol") -> Column:
    """Stable fact id from (url, publication instant, symbol)."""
    u = F.col(url) if isinstance(url, str) else url
    t = F.col(when) if isinstance(when, str) else when
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.sha2(F.to_json(F.struct(u.alias("u"), F.unix_micros(t).alias("t"), s.alias("s"))), 256)


def article_survivors(silver: DataFrame) -> DataFrame:
    """One silver row per article (url, event_time): the smallest publishedAt text.

    Texts naming the same instant (Z versus +03:00) collapse into one article.
    """
    return keep_smallest(
        silver,
        ["url", "event_time"],
        ["publishedAt"],
        ["publishedAt", "title", "source", "description", "author", "language"],
    )


def dim_news(silver: DataFrame) -> DataFrame:
    """The article dimension over a silver news table."""
    s = article_survivors(silver)
    return s.select(news_id().alias("news_id"), "url", F.col("event_time").alias("published_time"), "title", "source", "description")


def dim_asset(crypto_silver: DataFrame, commodity_silver: DataFrame) -> DataFrame:
    """One row per symbol with cleaned bars."""
    symbols = crypto_silver.select("symbol").unionByName(commodity_silver.select("symbol")).distinct()
    return symbols.select(asset_id().alias("asset_id"), "symbol")


def run_dim_news(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return dim_news(silver_news(read_landed(spark, root, "news_articles")))


def run_dim_asset(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return dim_asset(
        silver_crypto_bars(read_landed(spark, root, "crypto_klines")),
        silver_commodity_bars(read_landed(spark, root, "commodity_bars")),
    )
