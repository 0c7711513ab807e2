"""Bar-series jobs: one clean bar per asset and minute, and what is built on it.

``latest_bars`` merges crypto and futures feeds into one long table keyed by
(symbol, bar_time), keeping the latest fetched revision of each bar. Candles,
gaps, returns and volatility are computed from it with the blocked per-key
operators of ``pricewake.operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.operators.dedup import keep_smallest
from pricewake.operators.ranking import global_rank
from pricewake.operators.sequence import MICROS_PER_DAY, trailing_aggregate, with_previous
from pricewake.plans.silver import commodity_candidates, crypto_candidates
from pricewake.session import use_utc
from pricewake.sources.landed import read_landed

MICROS_PER_MINUTE = 60_000_000
LATEST_BAR_COLUMNS = ["symbol", "bar_time", "asset_type", "open", "high", "low", "close", "volume"]


def bar_candidates(crypto_klines: DataFrame, commodity_bars: DataFrame) -> DataFrame:
    """Every landed bar row passing its silver checks, in one long layout.

    Columns: symbol, bar_time, asset_type, open, high, low, close, volume,
    fetched_at, batch_stamp. Prices are parsed and rounded as in silver.
    """
    crypto = crypto_candidates(crypto_klines).select(
        "symbol", F.col("event_time").alias("bar_time"), F.lit("crypto").alias("asset_type"),
        "open", "high", "low", "close", "volume", "fetched_at", "batch_stamp",
    )
    commodity = commodity_candidates(commodity_bars).select(
        "symbol", F.col("event_time").alias("bar_time"), F.lit("commodity").alias("asset_type"),
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").cast("double").alias("volume"), "fetched_at", "batch_stamp",
    )
    return crypto.unionByName(commodity)


def latest_bars(candidates: DataFrame) -> DataFrame:
    """One bar per (symbol, bar_time): the latest fetch; ties by smallest close, volume."""
    return keep_smallest(
        candidates,
        ["symbol", "bar_time"],
        [-F.unix_micros("fetched_at"), F.col("close"), F.col("volume"), F.col("open"), F.col("high"), F.col("low"), F.col("asset_type")],
        ["asset_type", "open", "high", "low", "close", "volume"],
    ).select(*LATEST_BAR_COLUMNS)


def bar_revisions(candidates: DataFrame) -> DataFrame:
    """Bars delivered with different values by different fetches."""
    versions = candidates.groupBy("symbol", "bar_time").agg(
        F.count_distinct(F.struct("open", "high", "low", "close", "volume")).alias("versions"),
        F.count_distinct("batch_stamp").alias("batches"),
        F.min(F.struct(F.unix_micros("fetched_at"), F.col("close"))).alias("_first"),
        F.min(F.struct(-F.unix_micros("fetched_at"), F.col("close"))).alias("_last"),
    )
    return versions.filter(F.col("versions") > 1).select(
        "symbol", "bar_time", "versions", "batches",
        F.col("_first.close").alias("first_close"), F.col("_last.close").alias("last_close"),
    )


def bar_gaps(latest: DataFrame) -> DataFrame:
    """Runs of missing minutes between consecutive crypto bars of a symbol."""
    crypto = latest.filter(F.col("asset_type") == "crypto").select("symbol", "bar_time", F.unix_micros("bar_time").alias("_t"))
    linked = with_previous(crypto, ["symbol"], "_t", ["bar_time"])
    gaps = linked.filter(F.col("_t") - F.col("prev__t") > MICROS_PER_MINUTE)
    start = F.col("prev_bar_time") + F.expr("INTERVAL 1 MINUTE")
    end = F.col("bar_time") - F.expr("INTERVAL 1 MINUTE")
    return gaps.select(
        "symbol",
        start.alias("gap_start"),
        end.alias("gap_end"),
        (F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_MINUTE)) + 1).cast("bigint").alias("missing_minutes"),
    )


def ohlc_hourly(latest: DataFrame) -> DataFrame:
    """Hourly candles: first open, last close, extremes, summed volume, bar count."""
    hourly = latest.groupBy("symbol", F.date_trunc("hour", "bar_time").alias("hour")).agg(
        F.min(F.struct("bar_time", "open")).alias("_first"),
        F.max(F.struct("bar_time", "close")).alias("_last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    )
    return hourly.select(
        "symbol", "hour", F.col("_first.open").alias("open"), "high", "low",
        F.col("_last.close").alias("close"), "volume", "bars",
    )


def bar_returns(latest: DataFrame) -> DataFrame:
    """(symbol, bar_time, close, ret): close over the previous bar's close, minus 1."""
    base = latest.select("symbol", "bar_time", "close", F.unix_micros("bar_time").alias("_t"))
    linked = with_previous(base, ["symbol"], "_t", ["close"])
    return linked.withColumn("ret", F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0)).drop("prev__t", "prev_close")


def rolling_volatility(latest: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Sample deviation of returns over the trailing ``span_minutes``, per bar."""
    rets = bar_returns(latest)
    span = span_minutes * MICROS_PER_MINUTE
    stats = trailing_aggregate(
        rets,
        ["symbol"],
        "_t",
        span,
        {
            "n_returns": lambda w: F.count("ret").over(w),
            "_sd": lambda w: F.stddev_samp("ret").over(w),
        },
        block_width=max(MICROS_PER_DAY, span),
    )
    return stats.select(
        "symbol", "bar_time", "ret", F.col("n_returns").cast("bigint").alias("n_returns"),
        F.when(F.col("n_returns") >= 2, F.col("_sd")).alias("vol"),
    )


def commodity_records(latest: DataFrame, symbol: str = "GC=F", start: str = "2025-02-10T00:00:00Z", end: str = "2025-02-11T00:00:00Z") -> DataFrame:
    """A futures symbol's bars in [start, end) as provider-style records.

    ``Datetime`` is written in the exchange zone UTC-05:00 and ``index`` is
    the 0-based position by time, numbered with a distributed global rank
    so a long range never lands in one task.
    """
    t0, t1 = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    sel = latest.filter(
        (F.col("asset_type") == "commodity") & (F.col("symbol") == symbol) & (F.col("bar_time") >= t0) & (F.col("bar_time") < t1)
    )
    local = F.from_utc_timestamp("bar_time", "-05:00")
    ranked = global_rank(sel, [F.col("bar_time")], "_pos")
    return ranked.select(
        (F.col("_pos") - 1).cast("bigint").alias("index"),
        F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), F.lit("-05:00")).alias("Datetime"),
        F.col("open").alias("Open"), F.col("high").alias("High"), F.col("low").alias("Low"),
        F.col("close").alias("Close"), F.col("volume").cast("bigint").alias("Volume"),
    )


# ------------------------------------------------------------------ jobs
def landed_bar_candidates(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return bar_candidates(read_landed(spark, root, "crypto_klines"), read_landed(spark, root, "commodity_bars"))


def run_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    return latest_bars(landed_bar_candidates(spark, root))


def run_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    return bar_revisions(landed_bar_candidates(spark, root))


def run_bar_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return bar_gaps(run_latest_bars(spark, root))


def run_ohlc_hourly(spark: SparkSession, root: str) -> DataFrame:
    return ohlc_hourly(run_latest_bars(spark, root))


def run_rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return rolling_volatility(run_latest_bars(spark, root))


def run_commodity_records(spark: SparkSession, root: str) -> DataFrame:
    return commodity_records(run_latest_bars(spark, root))


# Independent DuckDB statements of these queries over the cleaned-row CTEs of
# ``pricewake.plans.silver.CLEANED_ROWS_SQL``.
LATEST_BARS_CTE_SQL = r"""
, bar_cands AS (
  SELECT symbol, event_time AS bar_time, 'crypto' AS asset_type, open, high, low, close, volume, fetched_at, batch_stamp
  FROM crypto_rows
  UNION ALL
  SELECT symbol, event_time, 'commodity', Open, High, Low, Close, CAST(Volume AS DOUBLE), fetched_at, batch_stamp
  FROM commodity_rows
),
latest AS (
  SELECT symbol, bar_time, asset_type, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_time
      ORDER BY fetched_at DESC, close, volume, open, high, low, asset_type) AS rn
    FROM bar_cands) WHERE rn = 1
)
"""

LATEST_BARS_SQL = "SELECT * FROM latest"

BAR_REVISIONS_SQL = r"""
SELECT symbol, bar_time, count(DISTINCT (open, high, low, close, volume)) AS versions,
  count(DISTINCT batch_stamp) AS batches,
  (list(close ORDER BY fetched_at, close))[1] AS first_close,
  (list(close ORDER BY fetched_at DESC, close))[1] AS last_close
FROM bar_cands GROUP BY symbol, bar_time
HAVING count(DISTINCT (open, high, low, close, volume)) > 1
"""

BAR_GAPS_SQL = r"""
SELECT symbol, prev + INTERVAL 1 MINUTE AS gap_start, bar_time - INTERVAL 1 MINUTE AS gap_end,
  (epoch_us(bar_time - INTERVAL 1 MINUTE) - epoch_us(prev + INTERVAL 1 MINUTE)) // 60000000 + 1 AS missing_minutes
FROM (SELECT symbol, bar_time, lag(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) AS prev
      FROM latest WHERE asset_type = 'crypto')
WHERE epoch_us(bar_time) - epoch_us(prev) > 60000000
"""

OHLC_HOURLY_SQL = r"""
SELECT symbol, date_trunc('hour', bar_time) AS hour,
  (list(open ORDER BY bar_time))[1] AS open, max(high) AS high, min(low) AS low,
  (list(close ORDER BY bar_time DESC))[1] AS close, sum(volume) AS volume, count(*) AS bars
FROM latest GROUP BY symbol, date_trunc('hour', bar_time)
"""

ROLLING_VOLATILITY_SQL = r"""
SELECT symbol, bar_time, ret, count(ret) OVER w AS n_returns,
  CASE WHEN count(ret) OVER w >= 2 THEN stddev_samp(ret) OVER w END AS vol
FROM (SELECT symbol, bar_time,
        close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY bar_time), 0) - 1 AS ret
      FROM latest)
WINDOW w AS (PARTITION BY symbol ORDER BY bar_time
             RANGE BETWEEN INTERVAL '59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW)
"""

COMMODITY_RECORDS_SQL = r"""
SELECT row_number() OVER (ORDER BY bar_time) - 1 AS "index",
  strftime(bar_time - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') || '-05:00' AS Datetime,
  open AS Open, high AS High, low AS Low, close AS Close, CAST(volume AS BIGINT) AS Volume
FROM latest WHERE asset_type = 'commodity' AND symbol = 'GC=F'
  AND bar_time >= TIMESTAMP '2025-02-10 00:00:00' AND bar_time < TIMESTAMP '2025-02-11 00:00:00'
"""
