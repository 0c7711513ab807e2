"""Faults that only show on replays, identical values and odd texts (rows are made up for the tests)."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from pricewake.functions.numeric import parse_decimal_text
from pricewake.functions.timeparse import parse_iso_zoned
from pricewake.plans.silver import trade_messages_parsed


def trade(offset, trade_id, late_minutes=0, hour=10):
    traded = dt.datetime(2025, 2, 3, hour, offset)
    millis = int(traded.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    text = json.dumps({"e": "trade", "E": millis, "s": "AAAUSDT", "t": trade_id, "p": "1.5", "q": "2", "T": millis, "m": True, "M": True})
    return (b"AAAUSDT", text.encode(), "trades", 0, offset, traded + dt.timedelta(minutes=late_minutes), 0)


def test_texts_are_checked_to_their_end(spark):
    row = spark.range(1).select(
        parse_decimal_text(F.lit("1.5\n")).alias("number"), parse_decimal_text(F.lit(" 1.5 ")).alias("padded"),
        parse_iso_zoned(F.lit("2025-02-03T10:00:00Z\n")).alias("time")).first()
    assert (row.number, row.padded, row.time) == (None, 1.5, None)
    texts = ['{"e":"trade","t":1}', '{"e":"trade","t":2} xx}', '{"e":"trade","t":3}{"a":1}', ' {"e":"trade","x":{"y":"}"},"t":4} ', '{"e":"trade"']
    rows = spark.createDataFrame([(text.encode(),) for text in texts], "value binary")
    assert [r.j_t for r in trade_messages_parsed(rows).collect()] == ["1", "4"]
