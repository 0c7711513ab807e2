"""As-of lookup of the bars around a probe time, without a nested loop.

For every probe (a key and a position such as whole seconds) the lookup
returns the bar at or before the probe (``prev``) and the bar at or after it
(``next``). Nearest, backward and forward matches are chosen from these two.

How it scales:

1. Bars are reduced to one per (key, position) and split into blocks of
   ``block_width``. A window *within* each (key, block) links every bar to the
   following bar; a small table of block boundaries carries the link across
   empty blocks. No window ever spans a whole key, so a key holding a third
   of all bars is still spread over many tasks.
2. Each link ``[pos, next_pos)`` is an interval. Intervals are exploded onto
   the ``bucket_width`` grid they overlap, and probes are equi-joined to them
   on (key, bucket) with a range condition. Every probe inside the bar range
   meets exactly one interval. The join is a plain shuffle join, so adaptive
   execution can split a bucket that holds a hot share of the probes.
3. Probes before the first or at/after the last bar of their key are answered
   from the per-key ends table (one row per key).

Probes are never placed in a window and no probe is compared with more than
the few intervals of its bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class BarIndex:
    """Bar intervals on a bucket grid plus the first and last bar per key."""

    intervals: DataFrame  # key, _bucket, _pos, _bar, _next_pos, _next_bar
    ends: DataFrame  # key, _first (struct _pos, _bar), _last (struct _pos, _bar)
    key: str
    bucket_width: int


def build_bar_index(
    bars: DataFrame,
    key: str,
    pos: Column,
    bar: Column,
    block_width: int,
    bucket_width: int,
    reach: int,
) -> BarIndex:
    """Index ``bars`` for as-of lookups.

    ``pos`` is an integral position (seconds, microseconds, ...); ``bar`` a
    struct of the values to return. Bars sharing a key and position collapse
    to the smallest ``bar`` struct, which is how ties at one position are
    broken. ``block_width`` sizes the window partitions that link bars;
    ``bucket_width`` sizes the probe join grid. Both are in ``pos`` units, as is
    ``reach``: probes farther than that behind a bar need not find it, so a long
    gap between two bars makes no more intervals than a short one.
    """
    b = bars.select(F.col(key), pos.alias("_pos"), bar.alias("_bar"))
    # Straight from the bars, combined before the shuffle: callers size-check
    # this small table while they plan, which must not cost the steps below.
    ends = b.groupBy(key).agg(
        F.min(F.struct("_pos", "_bar")).alias("_first"),
        F.min(F.struct((-F.col("_pos")).alias("_back"), "_bar")).alias("_end"),
    ).select(key, "_first", F.struct((-F.col("_end._back")).alias("_pos"), F.col("_end._bar").alias("_bar")).alias("_last"))
    b = b.withColumn("_blk", F.floor(F.col("_pos") / F.lit(block_width)))
    # One exchange on (key, block) serves the reduction, the link window and
    # the block summary below.
    b = b.repartition(key, "_blk").groupBy(key, "_blk", "_pos").agg(F.min("_bar").alias("_bar"))
    in_block = Window.partitionBy(key, "_blk").orderBy("_pos")
    b = b.withColumns({"_next_pos": F.lead("_pos").over(in_block), "_next_bar": F.lead("_bar").over(in_block)})

    blocks = b.groupBy(key, "_blk").agg(F.min(F.struct("_pos", "_bar")).alias("_first"))
    # The block table has one row per non-empty (key, block): small, so a
    # per-key window over it is cheap even for a hot key.
    by_key = Window.partitionBy(key).orderBy("_blk")
    following = blocks.select(key, "_blk", F.lead("_first").over(by_key).alias("_following"))

    linked = b.join(following, [key, "_blk"], "left").select(
        key,
        "_pos",
        "_bar",
        F.coalesce("_next_pos", F.col("_following._pos")).alias("_next_pos"),
        F.when(F.col("_next_pos").isNull(), F.col("_following._bar")).otherwise(F.col("_next_bar")).alias("_next_bar"),
    ).filter(F.col("_next_pos").isNotNull())

    w = F.lit(bucket_width)
    intervals = linked.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col("_pos") / w), F.floor(F.least(F.col("_next_pos") - 1, F.col("_pos") + F.lit(reach)) / w))),
    )
    return BarIndex(intervals=intervals, ends=ends, key=key, bucket_width=bucket_width)


def lookup_prev_next(probes: DataFrame, index: BarIndex, probe_pos: Column) -> DataFrame:
    """Add ``_pp`` and structs ``_prev`` and ``_next`` (fields ``_pos``, ``_bar``).

    ``probes`` must already carry the ends columns ``_first`` and ``_last`` of
    their key (join ``index.ends`` on the key, or cross join it when every
    probe meets every key). ``_prev`` is the bar with the greatest position
    <= the probe, ``_next`` the bar with the smallest position >= it; either
    is null, or has null fields, when no such bar exists or the one before is out of reach.
    """
    k = index.key
    p = probes.withColumn("_pp", probe_pos).withColumn("_pb", F.floor(F.col("_pp") / F.lit(index.bucket_width)))
    iv = index.intervals.select(
        F.col(k).alias("_ik"),
        F.col("_bucket").alias("_ib"),
        F.col("_pos").alias("_ipos"),
        F.col("_bar").alias("_ibar"),
        F.col("_next_pos").alias("_inext_pos"),
        F.col("_next_bar").alias("_inext_bar"),
    )
    cond = (
        (F.col(k) == F.col("_ik"))
        & (F.col("_pb") == F.col("_ib"))
        & (F.col("_ipos") <= F.col("_pp"))
        & (F.col("_pp") < F.col("_inext_pos"))
    )
    j = p.join(iv, cond, "left")
    first_pos, last_pos, pp = F.col("_first._pos"), F.col("_last._pos"), F.col("_pp")
    inside_prev = F.struct(F.col("_ipos").alias("_pos"), F.col("_ibar").alias("_bar"))
    inside_next = F.when(
        F.col("_ipos") == pp, inside_prev
    ).otherwise(F.struct(F.col("_inext_pos").alias("_pos"), F.col("_inext_bar").alias("_bar")))
    prev = F.when(pp < first_pos, F.lit(None)).when(pp >= last_pos, F.col("_last")).otherwise(inside_prev)
    nxt = F.when(pp < first_pos, F.col("_first")).when(pp >= last_pos, F.when(pp == last_pos, F.col("_last"))).otherwise(inside_next)
    out = j.withColumns({"_prev": prev, "_next": nxt})
    return out.drop("_pb", "_ik", "_ib", "_ipos", "_ibar", "_inext_pos", "_inext_bar")


def nearest_of(prev: str = "_prev", nxt: str = "_next", pos: str = "_pp") -> Column:
    """The closer of ``prev`` and ``next``; a tie takes ``prev`` (the earlier bar)."""
    p, n, x = F.col(prev), F.col(nxt), F.col(pos)
    d_prev = x - p["_pos"]
    d_next = n["_pos"] - x
    return F.when(n.isNull(), p).when(p.isNull(), n).when(d_prev <= d_next, p).otherwise(n)
