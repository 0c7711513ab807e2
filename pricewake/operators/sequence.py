"""Per-key ordered operations that never put a whole key into one task.

Ordered computations (previous row, last non-null value, trailing-window
statistics) are normally windows partitioned by the key alone. A key that
holds a third of all rows would then run in one task. Here every window is
partitioned by (key, block), where a block is a fixed span of the ordering
position; what a block needs from earlier blocks is carried by a small table
with one row per non-empty (key, block).

Positions are integral columns (for times, ``unix_micros``); widths and
spans are in the same unit. One exchange on (key, block) serves the window
and the block summary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _blocked(df: DataFrame, key: Sequence[str], pos: str, block_width: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(pos) / F.lit(block_width))).repartition(*key, "_blk")


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    pos: str,
    values: Sequence[str],
    block_width: int = MICROS_PER_DAY,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``{prefix}{pos}`` and ``{prefix}{v}`` of the previous row of the key.

    Rows are ordered by ``pos``, which should be unique within a key. The
    first row of a key gets nulls.
    """
    key = list(key)
    d = _blocked(df, key, pos, block_width)
    packed = F.struct(F.col(pos), *[F.col(v) for v in values])
    d = d.withColumn("_prev", F.lag(packed).over(Window.partitionBy(*key, "_blk").orderBy(pos)))
    last = d.groupBy(*key, "_blk").agg(F.max(packed).alias("_last"))
    carry = last.select(*key, "_blk", F.lag("_last").over(Window.partitionBy(*key).orderBy("_blk")).alias("_carry"))
    d = d.join(carry, [*key, "_blk"], "left").withColumn("_prev", F.coalesce("_prev", "_carry"))
    return d.select(*df.columns, *[F.col("_prev")[c].alias(prefix + c) for c in [pos, *values]])


def fill_forward(
    df: DataFrame,
    key: Sequence[str],
    pos: str,
    column: str,
    out: str,
    block_width: int = MICROS_PER_DAY,
) -> DataFrame:
    """Add ``out``: the last non-null ``column`` at or before each row of the key."""
    key = list(key)
    d = _blocked(df, key, pos, block_width)
    running = Window.partitionBy(*key, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_ff", F.last(column, ignorenulls=True).over(running))
    last = d.groupBy(*key, "_blk").agg(F.max(F.when(F.col(column).isNotNull(), F.struct(F.col(pos), F.col(column)))).alias("_lv"))
    before = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*key, "_blk", F.last("_lv", ignorenulls=True).over(before).alias("_carry"))
    d = d.join(carry, [*key, "_blk"], "left").withColumn(out, F.coalesce(F.col("_ff"), F.col("_carry")[column]))
    return d.select(*df.columns, out)


def trailing_aggregate(
    df: DataFrame,
    key: Sequence[str],
    pos: str,
    span: int,
    aggregates: Mapping[str, Callable[[Window], Column]],
    block_width: int = MICROS_PER_DAY,
) -> DataFrame:
    """Add aggregates over the rows of the key with position in (pos - span, pos].

    Rows in the last ``span`` of a block are copied into the next block as
    look-back context, so each (key, block) window sees everything it needs;
    context copies are dropped after the window. Needs ``span <= block_width``.
    """
    if span > block_width:
        raise ValueError("span must not exceed block_width")
    key = list(key)
    d = df.withColumn("_blk", F.floor(F.col(pos) / F.lit(block_width))).withColumn("_ctx", F.lit(False))
    edge = (F.col("_blk") + 1) * F.lit(block_width) - F.lit(span)
    ctx = d.filter(F.col(pos) >= edge).withColumns({"_blk": F.col("_blk") + 1, "_ctx": F.lit(True)})
    both = d.unionByName(ctx).repartition(*key, "_blk")
    w = Window.partitionBy(*key, "_blk").orderBy(pos).rangeBetween(-(span - 1), 0)
    out = both.withColumns({name: f(w) for name, f in aggregates.items()}).filter(~F.col("_ctx"))
    return out.select(*df.columns, *aggregates.keys())


def cumulative_sums(
    df: DataFrame,
    key: Sequence[str],
    pos: str,
    values: Sequence[str],
    block_width: int = MICROS_PER_DAY,
    prefix: str = "cum_",
    spread_of: str | None = None,
) -> DataFrame:
    """Add ``{prefix}{v}``: the sum of ``v`` over the key's rows with position <= this row's.

    Rows at an equal position are all included. Nulls add nothing; a key
    with nothing summed yet gets 0. With ``spread_of``, ``{prefix}min`` and
    ``{prefix}max`` of that column over the same rows are added too.
    """
    key = list(key)
    d = _blocked(df, key, pos, block_width)
    upto = Window.partitionBy(*key, "_blk").orderBy(pos).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({f"_in_{v}": F.sum(v).over(upto) for v in values})
    ends = {"min": F.min, "max": F.max} if spread_of else {}
    d = d.withColumns({f"_in_{name}": f(spread_of).over(upto) for name, f in ends.items()})
    totals = d.groupBy(*key, "_blk").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in values], *[f(spread_of).alias(f"_t_{name}") for name, f in ends.items()])
    before = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*key, "_blk", *[F.sum(f"_t_{v}").over(before).alias(f"_c_{v}") for v in values],
                          *[f(f"_t_{name}").over(before).alias(f"_c_{name}") for name, f in ends.items()])
    d = d.join(carry, [*key, "_blk"], "left")
    outs = {
        f"{prefix}{v}": F.coalesce(F.col(f"_in_{v}"), F.lit(0)) + F.coalesce(F.col(f"_c_{v}"), F.lit(0))
        for v in values
    }
    if spread_of:
        outs[f"{prefix}min"] = F.least("_in_min", "_c_min")
        outs[f"{prefix}max"] = F.greatest("_in_max", "_c_max")
    return d.withColumns(outs).select(*df.columns, *outs.keys())
