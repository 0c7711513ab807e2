"""Text labels used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_label(c) -> Column:
    """A fraction as a percentage with two decimals, rounded half-up: -0.13%.

    Null stays null. The rounding runs on the decimal form of the double.
    """
    x = _col(c)
    pct = F.round(x.try_cast("decimal(38,18)") * F.lit(100), 2)
    return F.when(x.isNotNull(), F.concat(pct.cast("decimal(38,2)").cast("string"), F.lit("%")))


def run_duration(start, end, unfinished: str = "Actif") -> Column:
    """``'{m}m {s}s'`` between two times, whole seconds, minutes not rolled.

    ``unfinished`` (French for active, as the run report has always shown it)
    is returned when the end time is null.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    secs = ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")
    text = F.format_string("%dm %ds", F.floor(secs / 60), F.pmod(secs, F.lit(60)))
    return F.when(_col(end).isNull(), F.lit(unfinished)).otherwise(text)
