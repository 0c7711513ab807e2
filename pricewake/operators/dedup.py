"""De-duplication that stays deterministic and skew-safe.

``keep_smallest`` keeps, per key, the row whose ordering columns are
smallest. It is a ``groupBy`` with ``min(struct(...))``: Spark aggregates
partially before the shuffle, so a key with many copies (a hot key holding a
third of all rows) is reduced map-side and never gathered into one task,
unlike a ranking window over the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_smallest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` items may be expressions; they are compared left to right in
    struct order (nulls first). ``values`` are carried from the same row.
    Returns ``keys`` then ``values``.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(v).alias(v) for v in values],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[v].alias(v) for v in values])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    """Drop rows with ``any`` (or ``all``) of ``subset`` null, or NaN for doubles.

    All columns are checked when ``subset`` is None.
    """
    if how not in ("any", "all"):
        raise ValueError("how must be 'any' or 'all'")
    cols = list(subset) if subset is not None else df.columns
    types = dict(df.dtypes)
    missing = [
        F.col(c).isNull() | F.isnan(c) if types[c] in ("double", "float") else F.col(c).isNull()
        for c in cols
    ]
    if not missing:
        return df
    hit = missing[0]
    for m in missing[1:]:
        hit = (hit | m) if how == "any" else (hit & m)
    return df.filter(~hit)
