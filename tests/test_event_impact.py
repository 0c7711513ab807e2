import pytest

from helpers import assert_same_rows, data_dir, duck_frame
from pricewake.plans.impact import EVENT_IMPACT_BRUTE_FORCE_SQL, IMPACT_COLUMNS, run_event_impact
from pricewake.plans.silver import CLEANED_ROWS_SQL


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_event_impact_equals_brute_force(spark, scale):
    root = data_dir(scale)
    actual = run_event_impact(spark, root).toPandas()
    expected = duck_frame(root, "WITH " + CLEANED_ROWS_SQL + EVENT_IMPACT_BRUTE_FORCE_SQL)
    assert len(actual) > 0
    assert_same_rows(actual, expected, IMPACT_COLUMNS)
