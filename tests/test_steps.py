"""Each analysis step on its own, against its reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root
from roadlens.steps import STEPS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(STEPS))
def test_step_matches_reference_sql(spark, folder, name):
    query, sql = STEPS[name]
    root = data_root() / folder
    assert_same_rows(query(spark, str(root)), sql, root)
