"""Streams over tables that are folders of files, as Spark writes them."""

from __future__ import annotations

import pytest

from roadlens import runners

REPORTS = [
    ("1", "1", "2018-01-01 10:05:00", "KILLED"),
    ("1", "2", "2018-01-01 10:40:00", "KILLED"),
    ("1", "1", "2018-01-01 10:05:00", "KILLED"),
    ("2", "1", "2018-01-02 00:30:00", "UNKNOWN"),
]
EMPTY = ["crash_date", "crash_time", "rpt_city_nm", "rpt_cnty_id", "latitude", "longitude", "narrative"]
UNITS = [("1", "1", "FORD"), ("1", "2", "FORD"), ("1", "2", "FORD"), ("2", "1", "KIA")]

EXPECTED = {
    "stream_daily_report_volume": [("2018-01-01", "2", "1", "1"), ("2018-01-02", "1", "1", "0")],
    "stream_fatal_crash_alerts": [("1", "1", "2018-01-01 10:05:00")],
    "stream_hourly_fatal_reports": [("2018-01-01 10:00:00", "2018-01-01 11:00:00", "2", "1")],
    "stream_dedup_reports": [REPORTS[0], REPORTS[1], REPORTS[3]],
    "stream_report_upsert": [REPORTS[1], REPORTS[3]],
    "stream_running_make_counts": [("FORD", "2"), ("KIA", "1")],
    "stream_units_ingest": [UNITS[0], UNITS[1], UNITS[3]],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_streams_read_every_file_of_a_table_folder(spark, scratch_dir, name):
    reports = spark.createDataFrame(REPORTS, "crash_id string, report_version string, reported_at string, crash_sev_id string")
    reports = reports.selectExpr("crash_id", "int(report_version)", "timestamp(reported_at)", "crash_sev_id", *[f"string(NULL) AS {c}" for c in EMPTY])
    reports.repartition(2).write.parquet(f"{scratch_dir}/crash_reports.parquet")
    units = spark.createDataFrame(UNITS, "crash_id string, unit_nbr string, veh_make_id string")
    units.repartition(2).write.parquet(f"{scratch_dir}/units.parquet")
    rows = getattr(runners, name)(spark, scratch_dir).drop(*EMPTY)
    first = [c for c in ("crash_id", "report_version", "reported_at", "crash_sev_id") if c in rows.columns]
    rows = rows.selectExpr(*[f"string({c})" for c in [*first, *[c for c in rows.columns if c not in first]]])
    assert sorted(tuple(r) for r in rows.collect()) == EXPECTED[name]
