"""Explicit schemas and readers for the landed (bronze) tables.

Every reader passes an explicit schema, so no job pays for schema inference
and a drifted file fails loudly instead of changing column types. Parquet
scans push column selections and filters down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BATCH_FIELDS = (("symbol", _S), ("granularity", _S), ("source_name", _S), ("batch_stamp", _S), ("fetched_at", _TS))

CRYPTO_KLINES = _schema(
    ("open_time", _L), ("open", _S), ("high", _S), ("low", _S), ("close", _S), ("volume", _S),
    ("close_time", _L), ("quote_asset_volume", _S), ("number_of_trades", _L), *BATCH_FIELDS,
)

COMMODITY_BARS = _schema(
    ("index", _L), ("Datetime", _S), ("Open", _D), ("High", _D), ("Low", _D), ("Close", _D),
    ("Volume", _L), ("Dividends", _D), ("stock_splits", _D), *BATCH_FIELDS,
)

NEWS_ARTICLES = _schema(
    ("author", _S), ("title", _S), ("description", _S), ("url", _S), ("publishedAt", _S), ("source", _S),
    ("language", _S), ("source_name", _S), ("batch_stamp", _S), ("fetched_at", _TS),
)

TRADE_MESSAGES = _schema(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S), ("partition", T.IntegerType()),
    ("offset", _L), ("timestamp", _TS), ("timestampType", T.IntegerType()),
)

RUN_EVENTS = _schema(("run_id", _S), ("source_name", _S), ("status", _S), ("trigger_type", _S), ("changed_at", _TS))

TASK_LOG = _schema(
    ("task_id", _S), ("run_id", _S), ("task_name", _S), ("status", _S), ("start_time", _TS), ("end_time", _TS),
    ("records_count", T.IntegerType()), ("error_message", _S),
)

FEED_CURSORS = _schema(("source_name", _S), ("cursor", _S), ("saved_at", _TS))

FEATURED_ARTICLES = _schema(("position", T.IntegerType()), ("url", _S), ("added_at", _TS))

SENTIMENT_TERMS = _schema(("term", _S), ("weight", T.IntegerType()))

SCHEMAS = {
    "crypto_klines": CRYPTO_KLINES,
    "commodity_bars": COMMODITY_BARS,
    "news_articles": NEWS_ARTICLES,
    "trade_messages": TRADE_MESSAGES,
    "run_events": RUN_EVENTS,
    "task_log": TASK_LOG,
    "feed_cursors": FEED_CURSORS,
    "featured_articles": FEATURED_ARTICLES,
    "sentiment_terms": SENTIMENT_TERMS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table stored as ``{root}/{name}.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
