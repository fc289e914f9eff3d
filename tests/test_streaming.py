"""Streaming jobs: arrivals in several files, a stop part-way, a restart, and replays."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck_for
from roadlens.plans import reports
from roadlens.sources.tables import read_table, table_path
from roadlens.streaming import feeds


def _split_feed(spark, folder: Path, name: str, parts: int = 4) -> list[Path]:
    """Write a table as several Parquet files plus a re-sent copy of the first one."""
    df = read_table(spark, table_path(str(data_root() / "odd"), name))
    staging = folder / "staging"
    df.repartition(parts).write.parquet(str(staging))
    files = sorted(staging.glob("part-*.parquet"))
    resent = staging / f"zz-resent-{files[0].name}"
    shutil.copy(files[0], resent)
    return files + [resent]


def _deliver(files: list[Path], inbox: Path) -> None:
    inbox.mkdir(exist_ok=True)
    for f in files:
        shutil.copy(f, inbox / f.name)


def test_report_streams_survive_a_restart(spark, scratch_dir):
    work = Path(scratch_dir)
    files = _split_feed(spark, work, "crash_reports")
    inbox = work / "inbox"
    schema = read_table(spark, table_path(str(data_root() / "odd"), "crash_reports")).schema

    def run_all():
        stream = feeds.arriving_files(spark, str(inbox), schema, max_files_per_trigger=1)
        feeds.run_available(feeds.upsert_reports(spark, stream, f"{work}/latest", f"{work}/ck-latest"))
        feeds.run_available(feeds.dedup_reports(stream, f"{work}/forwarded", f"{work}/ck-forwarded"))
        feeds.run_available(feeds.fatal_crash_alerts(stream, f"{work}/alerts", f"{work}/ck-alerts"))
        for query in feeds.daily_report_volume(spark, stream, f"{work}/daily"):
            feeds.run_available(query)
        for query in feeds.hourly_fatal_reports(spark, stream, f"{work}/hourly"):
            feeds.run_available(query)

    _deliver(files[:2], inbox)
    run_all()
    _deliver(files[2:], inbox)
    run_all()
    run_all()

    root = data_root() / "odd"
    latest = reports.ReportTable(spark, f"{work}/latest").read()
    assert_same_rows(latest, reports.LATEST_REPORTS_SQL, root)
    assert_same_rows(spark.read.parquet(f"{work}/forwarded"), feeds.STREAM_DEDUP_REPORTS_SQL, root)
    assert_same_rows(feeds.daily_volume_result(spark, f"{work}/daily"), feeds.STREAM_DAILY_REPORT_VOLUME_SQL, root)
    assert_same_rows(feeds.hourly_fatal_result(spark, f"{work}/hourly"), feeds.STREAM_HOURLY_FATAL_REPORTS_SQL, root)
    alerts = spark.read.parquet(f"{work}/alerts")
    assert alerts.count() == alerts.select("crash_id").distinct().count()
    expected = spark.createDataFrame(
        [tuple(r) for r in duck_for(root).execute(feeds.STREAM_FATAL_CRASH_ALERTS_SQL).fetchall()],
        feeds.ALERT_SCHEMA,
    )
    assert alerts.select("crash_id").subtract(expected.select("crash_id")).count() == 0
    assert expected.select("crash_id").subtract(alerts.select("crash_id")).count() == 0


def test_units_ingest_and_make_counts_survive_a_restart(spark, scratch_dir):
    work = Path(scratch_dir)
    files = _split_feed(spark, work, "units")
    inbox = work / "inbox"
    schema = read_table(spark, table_path(str(data_root() / "odd"), "units")).schema

    def run_all():
        stream = feeds.arriving_files(spark, str(inbox), schema, max_files_per_trigger=2)
        feeds.run_available(feeds.ingest_units(stream, f"{work}/staged", f"{work}/ck-staged"))
        feeds.run_available(feeds.running_make_counts(spark, stream, f"{work}/makes", f"{work}/ck-makes"))

    _deliver(files[:1], inbox)
    run_all()
    _deliver(files[1:], inbox)
    run_all()

    root = data_root() / "odd"
    assert_same_rows(spark.read.parquet(f"{work}/staged"), feeds.STREAM_UNITS_INGEST_SQL, root)
    counts = feeds.UpdateLog(spark, f"{work}/makes").current(["veh_make_id"])
    assert_same_rows(counts, feeds.STREAM_RUNNING_MAKE_COUNTS_SQL, root)


def test_continuous_trigger_picks_up_new_files(spark, scratch_dir):
    work = Path(scratch_dir)
    files = _split_feed(spark, work, "crash_reports", parts=2)
    inbox = work / "inbox"
    schema = read_table(spark, table_path(str(data_root() / "odd"), "crash_reports")).schema
    _deliver(files[:1], inbox)
    stream = feeds.arriving_files(spark, str(inbox), schema)
    query = feeds.dedup_reports(stream, f"{work}/forwarded", f"{work}/ck", trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        first = spark.read.parquet(f"{work}/forwarded").count()
        _deliver(files[1:], inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    forwarded = spark.read.parquet(f"{work}/forwarded")
    assert 0 < first < forwarded.count()
    assert_same_rows(forwarded, feeds.STREAM_DEDUP_REPORTS_SQL, data_root() / "odd")


def test_update_log_folds_and_drops_old_batches(spark, scratch_dir):
    log = feeds.UpdateLog(spark, f"{scratch_dir}/log", ["make"], fold_every=2)
    for number, rows in enumerate([[("A", 1)], [("B", 1)], [("A", 2)], [("C", 1)], [("C", 2)], [("B", 5)]]):
        log.append(spark.createDataFrame(rows, "make string, units long"), number)
    log.append(spark.createDataFrame([("C", 2)], "make string, units long"), 4)  # a replay
    assert {tuple(r) for r in log.current(["make"]).collect()} == {("A", 2), ("B", 5), ("C", 2)}
    assert {int(f.name.split("=")[1]) for f in Path(log.path).glob("batch_id=*")} == {2, 3, 4, 5}


def test_report_table_drops_runs_after_two_compactions(spark, scratch_dir):
    feed = read_table(spark, table_path(str(data_root() / "odd"), "crash_reports"))
    table = reports.ReportTable(spark, f"{scratch_dir}/latest", compact_every=2)
    for part in range(6):
        table.merge(feed.filter(F.pmod(F.xxhash64("reported_at"), F.lit(6)) == part))
    assert_same_rows(table.read(), reports.LATEST_REPORTS_SQL, data_root() / "odd")
    kept = sorted(f.name for f in Path(table.path).glob("run-*"))
    assert len(kept) < 6 and kept[0].endswith("-full")


def test_alerts_keep_the_version_that_raised_them(spark, scratch_dir):
    work, at = Path(scratch_dir), datetime(2018, 1, 1)
    schema = "crash_id string, report_version int, crash_sev_id string, reported_at timestamp"

    def arrive(rows):
        spark.createDataFrame([(*r, at) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        stream = feeds.arriving_files(spark, f"{work}/inbox", spark.read.parquet(f"{work}/inbox").schema)
        feeds.run_available(feeds.fatal_crash_alerts(stream, f"{work}/alerts", f"{work}/ck"))
        return {r["crash_id"]: r["alert_version"] for r in spark.read.parquet(f"{work}/alerts").collect()}

    assert arrive([("1", 3, "KILLED"), ("1", 2, "KILLED"), ("1", 1, "UNKNOWN"), ("2", 1, "killed")]) == {"1": 2}
    assert arrive([("1", 1, "KILLED"), ("2", 2, "KILLED"), ("1", 2, "KILLED")]) == {"1": 2, "2": 2}
