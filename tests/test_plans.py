"""Plan shape: batch reports run without Python, read only the columns they need, and a
window table costs one shuffle."""

import re

from skytrace.plans import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_table_is_one_shuffle_and_prunes_columns(spark, sf001):
    df = quality.qc_windowed_gold(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "source_file" not in scan and "arrived_at" not in scan
