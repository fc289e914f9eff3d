"""What is moved between tasks to compare rows of the crash tables."""

from __future__ import annotations

import re
from roadlens.plans.quality import duplicate_report


def _shuffled_with(df, column: str) -> int:
    """How many of the plan's shuffles are keyed by the column."""
    return len(re.findall(rf"Exchange hashpartitioning\([^\n]*\b{column}#", df._jdf.queryExecution().executedPlan().toString()))


def test_duplicates_are_counted_by_digest(spark):
    cars = [("1", "1", "RED"), ("1", "1", "RED"), ("1", "1", None), ("2", None, "RED"), ("2", None, "BLUE"), ("3", "1", "RED")]
    tables = {"units": spark.createDataFrame(cars, "crash_id string, unit_nbr string, colour string")}
    found = duplicate_report(tables)
    assert _shuffled_with(found, "colour") == 0
    assert [tuple(r) for r in found.collect()] == [("units", 6, 5, 1, 2, 4)]
