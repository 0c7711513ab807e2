"""Hand-worked cases that pin the semantics of the core rules."""

import datetime as dt

import pytest

from pricewake.functions.labels import percent_label, run_duration
from pricewake.functions.numeric import parse_decimal_text, round_decimal_text, round_double_shortest
from pricewake.functions.timeparse import parse_batch_stamp, parse_cursor_text, parse_iso_zoned, timestamp_from_millis
from pricewake.plans.impact import event_impact


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def golden_facts(spark):
    # Made-up articles and bars for the test, all on 2024-01-01 UTC.
    articles = spark.createDataFrame(
        [("n1", ts("2024-01-01 10:00:30")), ("n2", ts("2024-01-01 10:00:31")), ("n3", ts("2024-01-01 10:00:30.900"))],
        "url string, event_time timestamp",
    )
    bars = spark.createDataFrame(
        [
            ("BTC", ts("2024-01-01 10:00:00"), 100.0), ("BTC", ts("2024-01-01 10:01:00"), 102.0),
            ("BTC", ts("2024-01-01 11:00:00"), 100.5), ("BTC", ts("2024-01-01 14:00:00"), 98.0),
            ("GOLD", ts("2024-01-01 10:00:00"), 0.0), ("GOLD", ts("2024-01-01 11:00:00"), 5.0),
            ("OIL", ts("2024-01-01 10:00:00"), -10.0), ("OIL", ts("2024-01-01 11:00:00"), -20.0),
        ],
        "symbol string, bar_time timestamp, close double",
    )
    rows = event_impact(articles, bars).collect()
    return {(r["url"], r["symbol"]): r for r in rows}


def test_nine_facts(golden_facts):
    assert len(golden_facts) == 9


def test_tie_takes_earlier_bar_and_threshold_is_strict(golden_facts):
    r = golden_facts[("n1", "BTC")]
    assert (r.price_at_event, r.price_1h, r.price_4h, r.price_24h) == (100.0, 100.5, 98.0, 98.0)
    assert r.return_1h == pytest.approx(0.005) and r.spike_flag is False
    assert r.return_24h == pytest.approx(-0.02)


def test_nearest_bar_can_be_later(golden_facts):
    r = golden_facts[("n2", "BTC")]
    assert r.price_at_event == 102.0 and r.spike_flag is True
    assert r.return_1h == pytest.approx(-0.014706, abs=1e-6)


def test_fractions_of_a_second_are_ignored(golden_facts):
    assert golden_facts[("n3", "BTC")].price_at_event == 100.0


def test_zero_and_negative_base(golden_facts):
    g = golden_facts[("n1", "GOLD")]
    assert g.price_at_event == 0.0 and g.return_1h is None and g.spike_flag is None
    o = golden_facts[("n1", "OIL")]
    assert o.return_1h == pytest.approx(1.0) and o.spike_flag is False


def test_numeric_text(spark):
    df = spark.createDataFrame([(" 42 ",), ("1.005",), ("1e3",), (".5",), ("NaN",), ("-",), ("",), ("-2.675",), ("0.0049999",)], "t string")
    got = df.select(parse_decimal_text("t").alias("p"), round_decimal_text("t", 2).alias("r")).collect()
    assert [(r.p, r.r) for r in got] == [
        (42.0, 42.0), (1.005, 1.01), (None, None), (None, None), (None, None), (None, None), (None, None),
        (-2.675, -2.68), (0.0049999, 0.0),
    ]


def test_shortest_form_rounding(spark):
    df = spark.createDataFrame([(67.87999725341797,), (1.0005,), (2.0004999,)], "x double")
    assert [r.r for r in df.select(round_double_shortest("x", 3).alias("r")).collect()] == [67.88, 1.001, 2.0]


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [("2026-04-24 09:30:00-04:00",), ("2026-04-24T13:30:00Z",), ("junk",), ("2025-02-30T01:00:00Z",), ("2025-02-10 09:31:00",), ("NaT",)],
        "t string",
    )
    got = [r.u for r in df.select(parse_iso_zoned("t").alias("u")).collect()]
    assert got[:2] == [ts("2026-04-24 13:30:00"), ts("2026-04-24 13:30:00")]
    assert got[2:] == [None, None, None, None]


def test_millis_and_stamps(spark):
    df = spark.createDataFrame([(1704067200123, "2025-02-03T00-08-25", "2025-02-03T00:08:25", "2025-02-03T00:08:25Z")], "m long, s string, c string, z string")
    r = df.select(
        timestamp_from_millis("m").alias("t"), parse_batch_stamp("s").alias("b"),
        parse_cursor_text("c").alias("c"), parse_cursor_text("z").alias("z"),
    ).first()
    assert r.t == ts("2024-01-01 00:00:00.123")
    assert r.b == ts("2025-02-03 00:08:25") and r.c == ts("2025-02-03 00:08:25") and r.z is None


def test_labels(spark):
    df = spark.createDataFrame(
        [(ts("2025-01-01 00:00:00"), ts("2025-01-01 00:00:59.900"), -0.0013), (ts("2025-01-01 00:00:00"), ts("2025-01-01 01:02:05"), 0.00125),
         (ts("2025-01-01 00:00:00"), None, None)],
        "s timestamp, e timestamp, x double",
    )
    got = df.select(run_duration("s", "e").alias("d"), percent_label("x").alias("p")).collect()
    assert [(r.d, r.p) for r in got] == [("0m 59s", "-0.13%"), ("62m 5s", "0.13%"), ("Actif", None)]


def test_pattern_parsing(spark):
    from pricewake.functions.timeparse import timestamp_from_pattern

    df = spark.createDataFrame([("03/02/2025 10:15",), ("2025-02-03",)], "t string")
    got = [r.u for r in df.select(timestamp_from_pattern("t", "dd/MM/yyyy HH:mm").alias("u")).collect()]
    assert got == [ts("2025-02-03 10:15:00"), None]


def test_drop_incomplete(spark):
    from pricewake.operators.dedup import drop_incomplete

    # A made-up article with a null author and a bar with a NaN close.
    df = spark.createDataFrame([("a", 1.0), (None, 2.0), ("c", float("nan")), (None, float("nan"))], "author string, close double")
    assert drop_incomplete(df).count() == 1
    assert drop_incomplete(df, how="all").count() == 3
    assert drop_incomplete(df, subset=["author"]).count() == 2


def test_json_layouts(spark, tmp_path):
    from pyspark.sql import types as T

    from pricewake.sources.files import read_json

    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "a.json").write_text('{"x": 1}\n{"x": 2}\n')
    doc = tmp_path / "doc"
    doc.mkdir()
    (doc / "a.json").write_text('[\n {"x": 1},\n {"x": 2}\n]\n')
    schema = T.StructType([T.StructField("x", T.LongType())])
    assert sorted(r.x for r in read_json(spark, str(lines), schema).collect()) == [1, 2]
    assert sorted(r.x for r in read_json(spark, str(doc), schema, multiline=True).collect()) == [1, 2]
