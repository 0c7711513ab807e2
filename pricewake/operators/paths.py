"""Prices around many points in time: one pass answers all offsets of a time.

Every time meets every key, as every article meets every asset. Bars and times
come together in blocks of (key, span of time). A block holds its bars, those
of the next block, the last bar before and the first bar after them, however far away, so
it answers any offset up to its width. Inside a block the matches are binary
searches over sorted arrays: no row is made per offset, and none for a gap between
bars. A block is bounded by the number of positions in it, as repeated bars and
repeated times are reduced before they meet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewake.operators.sizing import bounded_broadcast
from pricewake.sources.files import store


def match(bars: np.ndarray, at: np.ndarray, side: str) -> np.ndarray:
    """Index of the bar for each position, or -1.

    ``before`` and ``after`` take a bar at the position itself too; ``nearest``
    takes the earlier of two equally distant bars. ``bars`` is sorted and distinct.
    """
    before = np.searchsorted(bars, at, side="right") - 1
    if side == "before" or not len(bars):
        return before
    after = np.searchsorted(bars, at, side="left")
    if side == "after":
        return np.where(after < len(bars), after, -1)
    after = np.minimum(after, len(bars) - 1)
    return np.where((before >= 0) & (at - bars[before] <= np.abs(bars[after] - at)), before, after)


def over_blocks(
    times: DataFrame,
    bars: DataFrame,
    key: str,
    offsets: Sequence[int],
    width: int,
    finish: Callable[..., dict[str, pa.Array]],
    schema: str,
    weight: str | None = None,
) -> DataFrame:
    """Run ``finish`` on each block that holds times, and add the block's key.

    ``times`` has a long column ``at``; ``bars`` has ``key``, a long ``pos``, a long ``stamp``
    and a double ``value``, of which the smallest (stamp, value) per position counts.
    ``finish`` gets the bars of the block as sorted arrays, and its distinct times; its
    result has the columns of ``schema``. ``width`` must hold all offsets. With
    ``weight``, a long column of ``times``, which then has each ``at`` once, ``finish`` gets its values too.
    """
    low, high = min(offsets), max(offsets)
    if high - low > width:
        raise ValueError("the offsets must lie within one block width")
    block = F.floor(F.col("pos") / F.lit(width))
    bar = F.struct("pos", "stamp", "value")
    reduced = bars.groupBy(key, "pos").agg(F.min(F.struct("stamp", "value")).alias("_bar"))
    reduced = store(reduced.select(key, "pos", "_bar.stamp", "_bar.value"), "bars")

    edges = reduced.groupBy(key, block.alias("_block")).agg(F.min(bar).alias("_first"), F.max(bar).alias("_last"))
    keys = bounded_broadcast(reduced.select(key).distinct())
    asked = times.select("at", *[weight] * bool(weight), F.floor((F.col("at") + F.lit(low)) / F.lit(width)).alias("_block")).distinct()
    asked = asked.filter("at IS NOT NULL").crossJoin(keys)

    # One row per block with bars or times: a key's rows of this table are few.
    blocks = edges.unionByName(asked.select(key, "_block").distinct(), allowMissingColumns=True)
    blocks = blocks.groupBy(key, "_block").agg(F.max("_first").alias("_first"), F.max("_last").alias("_last"))
    by_key = Window.partitionBy(key).orderBy("_block")
    far = blocks.select(
        key, "_block",
        F.last("_last", ignorenulls=True).over(by_key.rangeBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first("_first", ignorenulls=True).over(by_key.rangeBetween(2, Window.unboundedFollowing)).alias("_after"),
    ).select(key, "_block", F.explode(F.array("_before", "_after")).alias("_bar")).filter("_bar IS NOT NULL")
    near = reduced.select(key, F.explode(F.array(block, block - 1)).alias("_block"), bar.alias("_bar"))
    sides = near.unionByName(far).select(key, "_block", "_bar.*")

    def each(group: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        at = [right.column(name).to_numpy() for name in ("at", weight) if name]
        columns = {name: left.column(name).to_numpy() for name in ("pos", "stamp", "value")}
        order = np.argsort(columns["pos"])
        result = finish({name: values[order] for name, values in columns.items()}, *at) if len(at[0]) else {}
        rows = len(next(iter(result.values()))) if result else 0
        empty = {} if result else {name: pa.array([], kind) for name, kind in types.items()}
        return pa.table({key: pa.repeat(group[0], rows)} | result | empty)

    kinds = StructType.fromDDL(schema)
    types = {field.name: field.type for field in to_arrow_schema(kinds)}
    # New names on one side, as both come from the same table.
    asked = asked.select(F.col(key).alias("_of"), F.col("_block").alias("_in"), "at", *[weight] * bool(weight))
    grouped = sides.groupBy(key, "_block").cogroup(asked.groupBy("_of", "_in"))
    return grouped.applyInArrow(each, StructType([reduced.schema[key], *kinds]))


def match_offsets(times: DataFrame, bars: DataFrame, key: str, offsets: Sequence[tuple[int, str]], width: int) -> DataFrame:
    """The bar at each (offset, side) from each time, for every key.

    Returns one row per key and distinct ``at``, with arrays ``stamps`` and ``values`` in the
    order of ``offsets``; entries are null where no bar lies on that side. Parameters as in
    ``over_blocks``.
    """
    def finish(bar: dict[str, np.ndarray], at: np.ndarray) -> dict[str, pa.Array]:
        found = np.stack([match(bar["pos"], at + shift, side) for shift, side in offsets], axis=1)
        borders = pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(offsets))
        missing = (found < 0).ravel()
        return {"at": pa.array(at)} | {
            name + "s": pa.ListArray.from_arrays(borders, pa.array(bar[name][found].ravel(), mask=missing)) for name in ("stamp", "value")}

    return over_blocks(times, bars, key, [shift for shift, _ in offsets], width, finish, "at long, stamps array<long>, values array<double>")
