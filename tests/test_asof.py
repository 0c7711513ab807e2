"""The bucketed as-of lookup equals a brute-force search for any grid."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewake.operators.asof import build_bar_index, lookup_prev_next, nearest_of


def brute(bars, probes):
    out = {}
    for key, p in probes:
        pos = sorted(set(b for k, b, _ in bars if k == key))
        if not pos:
            continue
        prev = max((b for b in pos if b <= p), default=None)
        nxt = min((b for b in pos if b >= p), default=None)
        if prev is None:
            near = nxt
        elif nxt is None:
            near = prev
        else:
            near = prev if p - prev <= nxt - p else nxt
        out[(key, p)] = (prev, nxt, near)
    return out


@pytest.mark.parametrize("block,bucket,seed", [(7, 3, 1), (50, 10, 2), (1000, 1000, 3), (2, 1, 4)])
def test_lookup_matches_brute_force(spark, block, bucket, seed):
    rng = np.random.default_rng(seed)
    # Made-up bars with gaps and repeated positions, and probes before, inside and after them.
    bars = [(k, int(p), float(v)) for k in ("a", "b") for p, v in zip(rng.integers(0, 400, 60), rng.normal(size=60))]
    bars += [("c", 1000, 1.0)]
    probes = [(k, int(p)) for k in ("a", "b", "c") for p in rng.integers(-50, 500, 40)]
    bdf = spark.createDataFrame(bars, "k string, pos long, v double")
    pdf = spark.createDataFrame(probes, "k string, p long").distinct()
    index = build_bar_index(bdf, "k", F.col("pos"), F.struct("pos", "v"), block, bucket, reach=1000)
    looked = lookup_prev_next(pdf.join(index.ends, "k"), index, F.col("p"))
    got = {
        (r.k, r.p): (r.prev, r.next, r.near)
        for r in looked.select("k", "p", F.col("_prev._pos").alias("prev"), F.col("_next._pos").alias("next"), nearest_of()["_pos"].alias("near")).collect()
    }
    assert got == brute(bars, probes)
