"""Trade, audit and bar queries against independent DuckDB statements; lake round trip."""

import pytest

from helpers import assert_same_rows, data_dir, duck_frame
from pricewake.plans import bars, silver

CLEAN = "WITH " + silver.CLEANED_ROWS_SQL


def test_commodity_records_with_rows(spark):
    """The default symbol and day only exist in the larger tables."""
    root = data_dir("sf0.1")
    expected = duck_frame(root, CLEAN + bars.LATEST_BARS_CTE_SQL + bars.COMMODITY_RECORDS_SQL)
    assert len(expected) > 0
    assert_same_rows(bars.run_commodity_records(spark, root).toPandas(), expected, list(expected.columns))
