"""Numeric text handling for landed price columns.

Landed prices arrive as decimal text, possibly padded with spaces or junk
(``""``, ``NaN``, ``-``, ``1e3``, ``N/A``). A text is a number only when,
after trimming spaces, it is an optional minus and digits, optionally followed
by a dot and digits. Everything else is invalid; the looser rules of a plain
cast (which accepts ``1e3``, ``.5``, ``+1`` and ``NaN``) are not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional minus, digits, optional dot and digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    """True when the trimmed text is plain decimal text; null for null."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def parse_decimal_text(c) -> Column:
    """The double value of plain decimal text, null for anything else."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def round_decimal_text(c, scale: int) -> Column:
    """Round plain decimal text half-up on its exact decimal value.

    Half-up rounding at ``scale`` places only depends on the digits up to
    place ``scale + 1``, so the text is cut there and rounded as a decimal,
    never through a binary double. Values too large for a decimal fall back
    to rounding the double.
    """
    t = F.trim(_col(c))
    head = F.regexp_extract(t, r"^-?[0-9]+(\.[0-9]{1,%d})?" % (scale + 1), 0)
    exact = F.round(head.try_cast(f"decimal(38,{scale + 1})"), scale).cast("double")
    approx = F.round(t.try_cast("double"), scale)
    return F.when(t.rlike(DECIMAL_TEXT), F.coalesce(exact, approx))


def round_double_shortest(c, scale: int) -> Column:
    """Round a double half-up on its shortest decimal form.

    Casting a double to decimal goes through its shortest decimal text, so
    float artefacts such as 67.87999725341797 round as written. NaN and
    infinities keep their value.
    """
    x = _col(c)
    exact = F.round(x.try_cast("decimal(38,18)"), scale).cast("double")
    return F.coalesce(exact, F.round(x, scale))
