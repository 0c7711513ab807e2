"""Price paths around news, and the block-wise matching below them."""

import datetime as dt

import numpy as np
import pytest

from helpers import assert_same_rows, data_dir, duck_frame
from pricewake.operators.paths import match_offsets
from pricewake.plans import bars, event_study, silver

UTC = dt.timezone.utc
START = dt.datetime(2025, 2, 3, 12, tzinfo=UTC)
LATEST = "symbol string, bar_time timestamp, close double"


def plain_match(positions, at, side):
    before = max((p for p in positions if p <= at), default=None)
    after = min((p for p in positions if p >= at), default=None)
    if side == "nearest" and before is not None and after is not None:
        return before if at - before <= after - at else after
    return {"before": before, "after": after, "nearest": after if before is None else before}[side]


@pytest.mark.parametrize("width,seed", [(40, 1), (97, 2), (5000, 3)])
def test_matches_equal_a_plain_search(spark, width, seed):
    rng = np.random.default_rng(seed)
    # Made-up bars with gaps and repeats; key c has one bar far from everything.
    rows = [(k, int(p), int(s), float(s)) for k in "ab" for p, s in zip(rng.integers(0, 900, 50), rng.integers(0, 9, 50))] + [("c", -10**9, 1, 1.0)]
    times = sorted({int(t) for t in rng.integers(-200, 1200, 60)})
    offsets = [(-25, "before"), (0, "nearest"), (15, "after"), (15, "nearest")]
    found = match_offsets(spark.createDataFrame([(t,) for t in times + times], "at long"), spark.createDataFrame(rows, "k string, pos long, stamp long, value double"), "k", offsets, width)
    smallest = {}
    for k, p, s, _ in sorted(rows, reverse=True):
        smallest[k, p] = s
    got = {(r.k, r.at): r.stamps for r in found.collect()}
    assert got == {
        (k, t): [smallest.get((k, plain_match([p for key, p in smallest if key == k], t + shift, side))) for shift, side in offsets]
        for k in "abc" for t in times}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_event_study_equals_sql(spark, scale):
    sql = "WITH " + silver.CLEANED_ROWS_SQL + bars.LATEST_BARS_CTE_SQL + event_study.EVENT_STUDY_SQL
    actual = event_study.run_event_study(spark, data_dir(scale)).toPandas()
    assert_same_rows(actual, duck_frame(data_dir(scale), sql), list(actual.columns), rel=1e-7)


def test_equal_moves_and_a_bar_from_1970(spark):
    """The price doubles at publication of each article; the odd bar has a wrong date."""
    rows = [("A", dt.datetime(1970, 1, 2, tzinfo=UTC), 7.0), ("Z", START, 0.0)]
    articles = []
    for k in range(7):
        at = START + dt.timedelta(days=3 * k)
        articles += [(f"u{k}", at), (f"v{k}", at)]
        rows += [("A", at - dt.timedelta(minutes=1), 0.1 * 2**k), ("A", at, 0.2 * 2**k)]
    study = event_study.event_study(spark.createDataFrame(articles, "url string, event_time timestamp"), spark.createDataFrame(rows, LATEST))
    got = {(r.symbol, r.offset_minutes): r for r in study.collect()}
    assert {symbol for symbol, _ in got} == {"A"} and len(got) == 61
    assert all((got["A", m].articles, got["A", m].mean_move, got["A", m].sd_move) == (14, float(m > 0), 0.0) for m in range(0, 241, 5))
    one = event_study.event_study(spark.createDataFrame(articles[:1], "url string, event_time timestamp"), spark.createDataFrame(rows, LATEST))
    assert {r.sd_move for r in one.collect()} == {None}
