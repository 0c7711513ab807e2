"""Decoders of provider payload documents into rows.

Payloads arrive one document per fetched batch. Decoding is a ``from_json``
with an explicit schema and an ``explode``: every document is parsed in
parallel and no document is ever gathered to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewake.plans.silver import KLINE_FIELDS

_INT_FIELDS = {"open_time", "close_time", "number_of_trades"}

ARTICLE_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("source", T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])),
])
NEWS_RESPONSE_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("totalResults", T.LongType()),
    T.StructField("articles", T.ArrayType(ARTICLE_SCHEMA)),
])


def decode_klines(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Positional kline arrays to named crypto bar fields, one row per array.

    Positions 0-8 are the kline fields; later positions are ignored. Values
    are kept as given (integers become BIGINT, texts stay text). A batch whose
    payload is an empty array raises an error.
    """
    arr = F.from_json(F.col(payload_col), "array<array<string>>")
    checked = payloads.withColumn(
        "_k", F.when(F.size(arr) == 0, F.raise_error(F.concat(F.lit("empty kline payload in batch "), F.col("batch_stamp")))).otherwise(arr)
    )
    rows = checked.select("source_name", "batch_stamp", F.explode("_k").alias("_a"))
    fields = [
        (F.get(F.col("_a"), i).try_cast("bigint") if name in _INT_FIELDS else F.get(F.col("_a"), i)).alias(name)
        for i, name in enumerate(KLINE_FIELDS)
    ]
    return rows.select("source_name", "batch_stamp", *fields)


def flatten_articles(responses: DataFrame, payload_col: str = "payload") -> DataFrame:
    """News provider responses to one six-field row per article.

    The nested ``source.name`` becomes ``source``; missing keys give null.
    """
    doc = F.from_json(F.col(payload_col), NEWS_RESPONSE_SCHEMA)
    rows = responses.select("source_name", "batch_stamp", F.explode(doc["articles"]).alias("_a"))
    return rows.select(
        "source_name", "batch_stamp",
        *[F.col(f"_a.{c}").alias(c) for c in ("author", "title", "description", "url", "publishedAt")],
        F.col("_a.source.name").alias("source"),
    )
