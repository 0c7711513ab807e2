"""Physical-plan properties that matter at scale."""

import contextlib
import datetime as dt
import io
import re

from helpers import data_dir
from pricewake.plans.bars import run_rolling_volatility
from pricewake.plans.impact import run_event_impact


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def window_specs(plan: str) -> list[tuple[str, str]]:
    """(partition spec, order spec) of every Window node."""
    specs = []
    for block in plan.split("\n\n"):
        if re.match(r"^\(\d+\) Window", block.strip()):
            m = re.search(r"Arguments: \[.*\], \[(.*?)\], \[(.*?)\]", block)
            specs.append((m.group(1), m.group(2)) if m else ("", ""))
    return specs


def test_event_impact_plan(spark):
    """Blocks of (symbol, span) are the only thing gathered, and lineage columns are never read."""
    plan = formatted_plan(run_event_impact(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "FlatMapCoGroupsInArrow" in plan
    for part, order in window_specs(plan):
        assert part.strip() and order.startswith("_block"), (part, order)
    assert "PushedFilters: [IsNotNull(author)" in plan
    for scan in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan):
        assert "granularity" not in scan and "batch_stamp" not in scan


def test_rolling_volatility_windows_are_blocked(spark):
    """Row windows are partitioned by (symbol, block); a window over the symbol
    alone runs over the block table, ordered by block."""
    plan = formatted_plan(run_rolling_volatility(spark, data_dir("sf0.01")))
    specs = window_specs(plan)
    assert any("_blk" in part for part, _ in specs)
    for part, order in specs:
        assert "_blk" in part or order.startswith("_blk"), (part, order)
