"""Bronze to silver: typed, validated and de-duplicated feed tables.

Each feed has a *candidates* step (row checks and parsing, narrow and
codegen-friendly, keeping lineage columns) and a *silver* step (projection
and de-duplication). Other jobs that need "rows passing the silver checks"
reuse the candidates step so the rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.functions.numeric import (
    is_decimal_text,
    parse_decimal_text,
    round_decimal_text,
    round_double_shortest,
)
from pricewake.functions.timeparse import parse_iso_zoned, timestamp_from_millis
from pricewake.operators.dedup import keep_smallest
from pricewake.session import run_dir, use_utc
from pricewake.sources.landed import read_landed

# Rounding scales of prices: two places for crypto quotes, three for futures.
CRYPTO_PRICE_SCALE = 2
COMMODITY_PRICE_SCALE = 3

KLINE_FIELDS = [
    "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades",
]
KLINE_TEXT_FIELDS = ["open", "high", "low", "close", "volume", "quote_asset_volume"]
KLINE_PRICE_FIELDS = ["open", "high", "low", "close"]
COMMODITY_PROVIDER_FIELDS = ["index", "Datetime", "Open", "High", "Low", "Close", "Volume", "Dividends", "stock_splits"]
COMMODITY_DOUBLE_FIELDS = ["Open", "High", "Low", "Close", "Dividends", "stock_splits"]
COMMODITY_PRICE_FIELDS = ["Open", "High", "Low", "Close"]
ARTICLE_FIELDS = ["author", "title", "description", "url", "publishedAt", "source"]
LINEAGE = ["source_name", "batch_stamp", "fetched_at"]

SILVER_CRYPTO_COLUMNS = [
    "symbol", "open_time", "event_time", "open", "high", "low", "close", "volume",
    "close_time", "quote_asset_volume", "number_of_trades",
]
SILVER_COMMODITY_COLUMNS = [
    "symbol", "index", "Datetime", "event_time", "Open", "High", "Low", "Close", "Volume", "Dividends", "stock_splits",
]
SILVER_NEWS_COLUMNS = ["url", "publishedAt", "event_time", "author", "title", "description", "source", "language"]
SILVER_TRADE_COLUMNS = ["symbol", "trade_id", "event_time", "trade_time", "price", "quantity", "buyer_is_maker"]


def _all_true(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# ---------------------------------------------------------------- crypto bars
def crypto_row_ok(klines: DataFrame):
    """Row check of the crypto cleaner: no null kline field or symbol, valid numbers."""
    not_null = [F.col(c).isNotNull() for c in KLINE_FIELDS + ["symbol"]]
    valid = [is_decimal_text(c) for c in KLINE_TEXT_FIELDS]
    return _all_true(not_null + valid)


def crypto_candidates(klines: DataFrame, scale: int = CRYPTO_PRICE_SCALE) -> DataFrame:
    """Landed kline rows that pass the checks, parsed; lineage columns kept."""
    ok = klines.filter(crypto_row_ok(klines))
    parsed = {c: round_decimal_text(c, scale) for c in KLINE_PRICE_FIELDS}
    parsed.update({c: parse_decimal_text(c) for c in ("volume", "quote_asset_volume")})
    parsed["event_time"] = timestamp_from_millis("open_time")
    return ok.withColumns(parsed).select(*SILVER_CRYPTO_COLUMNS, *LINEAGE)


def silver_crypto_bars(klines: DataFrame, scale: int = CRYPTO_PRICE_SCALE) -> DataFrame:
    """Typed crypto bars: one row per distinct parsed bar; revisions stay."""
    return crypto_candidates(klines, scale).select(*SILVER_CRYPTO_COLUMNS).distinct()


# ------------------------------------------------------------- commodity bars
def commodity_row_ok(bars: DataFrame):
    """Row check of the commodity cleaner: no null or NaN, zoned Datetime."""
    not_null = [F.col(c).isNotNull() for c in COMMODITY_PROVIDER_FIELDS + ["symbol"]]
    not_nan = [~F.isnan(c) for c in COMMODITY_DOUBLE_FIELDS]
    return _all_true(not_null + not_nan + [parse_iso_zoned("Datetime").isNotNull()])


def commodity_candidates(bars: DataFrame, scale: int = COMMODITY_PRICE_SCALE) -> DataFrame:
    """Landed futures rows that pass the checks, with UTC event time."""
    ok = bars.filter(commodity_row_ok(bars))
    parsed = {c: round_double_shortest(c, scale) for c in COMMODITY_PRICE_FIELDS}
    parsed["event_time"] = parse_iso_zoned("Datetime")
    return ok.withColumns(parsed).select(*SILVER_COMMODITY_COLUMNS, *LINEAGE)


def silver_commodity_bars(bars: DataFrame, scale: int = COMMODITY_PRICE_SCALE) -> DataFrame:
    """Typed futures bars: one row per distinct output row (index kept)."""
    return commodity_candidates(bars, scale).select(*SILVER_COMMODITY_COLUMNS).distinct()


# ----------------------------------------------------------------------- news
def news_row_ok(articles: DataFrame):
    """Row check of the news cleaner: all six article fields and a zoned time."""
    not_null = [F.col(c).isNotNull() for c in ARTICLE_FIELDS]
    return _all_true(not_null + [parse_iso_zoned("publishedAt").isNotNull()])


def news_candidates(articles: DataFrame) -> DataFrame:
    """Landed articles that pass the checks, with UTC ``event_time``."""
    ok = articles.filter(news_row_ok(articles))
    return ok.withColumn("event_time", parse_iso_zoned("publishedAt"))


def silver_news(articles: DataFrame) -> DataFrame:
    """One article per (url, publishedAt text): the smallest text tuple wins.

    Text is compared by code point exactly as landed; nothing is trimmed or
    normalized.
    """
    cands = news_candidates(articles)
    best = keep_smallest(
        cands,
        ["url", "publishedAt"],
        ["title", "description", "author", "source", "language"],
        ["event_time", "author", "title", "description", "source", "language"],
    )
    return best.select(*SILVER_NEWS_COLUMNS)


def article_keys(articles: DataFrame) -> DataFrame:
    """Distinct (url, event_time) articles of the silver news table.

    Survivor choice does not change the key set, so this skips it and needs
    only the row checks and one distinct.
    """
    return news_candidates(articles).select("url", "event_time").distinct()


# --------------------------------------------------------------------- trades
TRADE_KEYS = ["e", "E", "s", "t", "p", "q", "T", "m"]


def trade_messages_parsed(messages: DataFrame) -> DataFrame:
    """Trade socket messages of the raw topic, fields extracted as text.

    ``json_tuple`` matches keys case-sensitively (``e``/``E`` and ``t``/``T``
    are different fields) and yields nulls for invalid JSON and non-objects.
    It stops reading after the first object, so the text is checked as a whole:
    put in brackets, it must be a JSON array of one element. Only messages whose
    ``e`` is ``trade`` are kept; repeats are kept.
    """
    text = messages.withColumn("raw", F.col("value").cast("string"))
    text = text.filter(F.col("raw").rlike(r"\}\s*\z") & (F.json_array_length(F.concat(F.lit("["), "raw", F.lit("]"))) == 1))
    fields = text.select(
        "*", F.json_tuple("raw", *TRADE_KEYS).alias(*[f"j_{k}{'u' if k.isupper() else ''}" for k in TRADE_KEYS])
    )
    return fields.filter(F.col("j_e") == "trade")


def trade_candidates(messages: DataFrame, scale: int = CRYPTO_PRICE_SCALE) -> DataFrame:
    """Typed trades with their broker coordinates, before de-duplication.

    ``price`` is rounded half-up on the decimal text; ``price_raw`` is the
    unrounded value used by volume-weighted statistics.
    """
    t = trade_messages_parsed(messages)
    typed = t.select(
        F.col("j_s").alias("symbol"),
        F.col("j_t").try_cast("bigint").alias("trade_id"),
        F.col("j_Eu").try_cast("bigint").alias("event_ms"),
        F.col("j_Tu").try_cast("bigint").alias("trade_ms"),
        F.col("j_p").alias("p"),
        F.col("j_q").alias("q"),
        F.col("j_m").try_cast("boolean").alias("buyer_is_maker"),
        F.col("timestamp").alias("broker_time"),
        "partition",
        "offset",
    )
    required = ["symbol", "trade_id", "event_ms", "trade_ms", "p", "q", "buyer_is_maker"]
    ok = typed.filter(_all_true([F.col(c).isNotNull() for c in required] + [is_decimal_text("p"), is_decimal_text("q")]))
    return ok.select(
        "symbol",
        "trade_id",
        timestamp_from_millis("event_ms").alias("event_time"),
        timestamp_from_millis("trade_ms").alias("trade_time"),
        round_decimal_text("p", scale).alias("price"),
        parse_decimal_text("p").alias("price_raw"),
        parse_decimal_text("q").alias("quantity"),
        "buyer_is_maker",
        "broker_time",
        "partition",
        "offset",
    )


def surviving_trades(messages: DataFrame, scale: int = CRYPTO_PRICE_SCALE) -> DataFrame:
    """One trade per (symbol, trade_id): the copy the broker stored first.

    Copies are ordered by broker time, then partition and offset. The result
    keeps the unrounded price and broker time for downstream statistics.
    """
    values = ["event_time", "trade_time", "price", "price_raw", "quantity", "buyer_is_maker", "broker_time"]
    return keep_smallest(
        trade_candidates(messages, scale),
        ["symbol", "trade_id"],
        ["broker_time", "partition", "offset"],
        values,
    )


def silver_trades(messages: DataFrame, scale: int = CRYPTO_PRICE_SCALE) -> DataFrame:
    """The silver trade table: one row per symbol and trade id; late trades kept."""
    return surviving_trades(messages, scale).select(*SILVER_TRADE_COLUMNS)


# ------------------------------------------------------------------- writers
def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet in parallel (no single-file funnel)."""
    df.write.mode(mode).parquet(path)


def clean_feeds(spark: SparkSession, landed_root: str, silver_root: str) -> None:
    """Rebuild all four silver tables from the landed tables, replacing them."""
    write_table(silver_crypto_bars(read_landed(spark, landed_root, "crypto_klines")), f"{silver_root}/crypto_bars")
    write_table(silver_commodity_bars(read_landed(spark, landed_root, "commodity_bars")), f"{silver_root}/commodity_bars")
    write_table(silver_news(read_landed(spark, landed_root, "news_articles")), f"{silver_root}/news")
    write_table(silver_trades(read_landed(spark, landed_root, "trade_messages")), f"{silver_root}/trades")



# ------------------------------------------------------------------ jobs
def _clean_and_store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a silver table into a fresh folder of the shared area and read it back."""
    path = f"{run_dir(spark, 'silver')}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def run_silver_crypto_bars(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return _clean_and_store(spark, silver_crypto_bars(read_landed(spark, root, "crypto_klines")), "crypto_bars")


def run_silver_commodity_bars(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return _clean_and_store(spark, silver_commodity_bars(read_landed(spark, root, "commodity_bars")), "commodity_bars")


def run_silver_news(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return _clean_and_store(spark, silver_news(read_landed(spark, root, "news_articles")), "news")


def run_silver_trades(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return _clean_and_store(spark, silver_trades(read_landed(spark, root, "trade_messages")), "trades")

# DuckDB statement of the cleaning rules, as common table expressions over
# views named like the landed tables. The per-query check SQL builds on it; the
# session time zone must be UTC.
CLEANED_ROWS_SQL = r"""
crypto_rows AS (
  SELECT symbol, open_time, make_timestamp(open_time * 1000) AS event_time,
    round(CAST(regexp_extract(trim(open), '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2)::DOUBLE AS open,
    round(CAST(regexp_extract(trim(high), '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2)::DOUBLE AS high,
    round(CAST(regexp_extract(trim(low), '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2)::DOUBLE AS low,
    round(CAST(regexp_extract(trim(close), '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2)::DOUBLE AS close,
    CAST(trim(volume) AS DOUBLE) AS volume, close_time,
    CAST(trim(quote_asset_volume) AS DOUBLE) AS quote_asset_volume, number_of_trades,
    source_name, batch_stamp, fetched_at::TIMESTAMP AS fetched_at
  FROM crypto_klines
  WHERE open_time IS NOT NULL AND close_time IS NOT NULL AND number_of_trades IS NOT NULL AND symbol IS NOT NULL
    AND regexp_full_match(trim(open), '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(high), '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(low), '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(close), '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(volume), '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(quote_asset_volume), '-?[0-9]+(\.[0-9]+)?')
),
commodity_rows AS (
  SELECT symbol, "index", Datetime, TRY_CAST(Datetime AS TIMESTAMPTZ)::TIMESTAMP AS event_time,
    round(CAST(CAST(Open AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS Open,
    round(CAST(CAST(High AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS High,
    round(CAST(CAST(Low AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS Low,
    round(CAST(CAST(Close AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS Close,
    Volume, Dividends, stock_splits, source_name, batch_stamp, fetched_at::TIMESTAMP AS fetched_at
  FROM commodity_bars
  WHERE "index" IS NOT NULL AND Volume IS NOT NULL AND symbol IS NOT NULL
    AND NOT isnan(Open) AND NOT isnan(High) AND NOT isnan(Low) AND NOT isnan(Close)
    AND NOT isnan(Dividends) AND NOT isnan(stock_splits)
    AND regexp_full_match(Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
    AND TRY_CAST(Datetime AS TIMESTAMPTZ) IS NOT NULL
),
news_rows AS (
  SELECT author, title, description, url, publishedAt, source, language, source_name, batch_stamp,
    fetched_at::TIMESTAMP AS fetched_at, TRY_CAST(publishedAt AS TIMESTAMPTZ)::TIMESTAMP AS event_time
  FROM news_articles
  WHERE author IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL AND url IS NOT NULL
    AND publishedAt IS NOT NULL AND source IS NOT NULL
    AND regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
    AND TRY_CAST(publishedAt AS TIMESTAMPTZ) IS NOT NULL
)
"""

# Silver tables on top of ``CLEANED_ROWS_SQL`` (continue the WITH clause).
SILVER_TABLES_CTE_SQL = r"""
, silver_crypto AS (
  SELECT DISTINCT symbol, open_time, event_time, open, high, low, close, volume, close_time, quote_asset_volume,
    number_of_trades FROM crypto_rows
),
silver_commodity AS (
  SELECT DISTINCT symbol, "index", Datetime, event_time, Open, High, Low, Close, Volume, Dividends, stock_splits
  FROM commodity_rows
),
silver_news AS (
  SELECT url, publishedAt, event_time, author, title, description, source, language FROM (
    SELECT *, row_number() OVER (PARTITION BY url, publishedAt
      ORDER BY title, description, author, source, language) AS rn FROM news_rows) WHERE rn = 1
),
articles_dim AS (
  SELECT url, event_time, publishedAt, title, source, description, author, language FROM (
    SELECT *, row_number() OVER (PARTITION BY url, event_time ORDER BY publishedAt) AS rn FROM silver_news)
  WHERE rn = 1
)
"""
