"""Crash-report feed queries against their reference SQL, and the latest-version table."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root
from roadlens import runners
from roadlens.plans import reports
from roadlens.sources.tables import read_table, table_path

CASES = [
    ("upsert_crash_reports", reports.LATEST_REPORTS_SQL),
    ("county_severity_profile", reports.COUNTY_SEVERITY_PROFILE_SQL),
    ("monthly_crash_trend", reports.MONTHLY_CRASH_TREND_SQL),
    ("report_delay_stats", reports.REPORT_DELAY_STATS_SQL),
    ("crash_hour_profile", reports.CRASH_HOUR_PROFILE_SQL),
    ("severity_changes", reports.SEVERITY_CHANGES_SQL),
    ("crash_fact_table", reports.CRASH_FACT_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    root = data_root() / folder
    df = getattr(runners, name)(spark, str(root))
    assert_same_rows(df, sql, root)


def test_merge_in_any_split_and_order_is_idempotent(spark, scratch_dir):
    root = data_root() / "odd"
    feed = read_table(spark, table_path(str(root), "crash_reports"))
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=7)
    table = reports.ReportTable(spark, f"{scratch_dir}/latest")
    for part in (parts[2], parts[0], parts[1], parts[0]):
        merged = table.merge(part)
    assert_same_rows(merged.select(*feed.columns), reports.LATEST_REPORTS_SQL, root)
    before = sorted(map(tuple, table.read().collect()))
    table.merge(parts[1])
    assert sorted(map(tuple, table.read().collect())) == before


def test_compaction_keeps_the_latest_versions(spark, scratch_dir):
    root = data_root() / "odd"
    feed = read_table(spark, table_path(str(root), "crash_reports"))
    table = reports.ReportTable(spark, f"{scratch_dir}/latest", compact_every=2)
    for part in feed.randomSplit([1.0] * 5, seed=11):
        table.merge(part)
    assert any(kind == "full" for _, kind in table._runs())
    assert_same_rows(table.read().select(*feed.columns), reports.LATEST_REPORTS_SQL, root)
