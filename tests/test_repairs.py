"""Hand-built cases: NULL results in CSV, interrupted loads, archives, validation and linked groups."""

from __future__ import annotations

import zipfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadlens import steps
from roadlens.operators.components import connected_components
from roadlens.plans import quality, reports
from roadlens.plans.graph import linked_crash_groups
from roadlens.sources.incremental import IncrementalLoader
from roadlens.sources.sinks import read_written, write_table
from roadlens.sources.zipped import read_zipped_csv


def test_null_row_of_one_column_csv_survives(spark, scratch_dir):
    write_table(spark.createDataFrame([(None,), ("TX",)], "state string"), f"{scratch_dir}/one", "csv")
    back = read_written(spark, f"{scratch_dir}/one", "csv").collect()
    assert sorted([r[0] for r in back], key=str) == [None, "TX"]


def test_load_ignores_what_a_stopped_run_left(spark, scratch_dir):
    spark.createDataFrame([("1", "A"), ("2", None)], "crash_id string, unit_nbr string").coalesce(1).write.parquet(
        f"{scratch_dir}/arrivals"
    )
    # Made up: a bare temporary folder, and a finished write that was never logged.
    (Path(scratch_dir) / "staged/load-x/_temporary/0").mkdir(parents=True)
    (Path(scratch_dir) / "log/load-x/_temporary/0").mkdir(parents=True)
    spark.createDataFrame([("1", "A")], "crash_id string, unit_nbr string").write.parquet(
        f"{scratch_dir}/staged/load-y/crash_prefix=c1"
    )
    loader = IncrementalLoader(spark, f"{scratch_dir}/staged", f"{scratch_dir}/log")
    assert len(loader.load(f"{scratch_dir}/arrivals")) == 1
    assert loader.load(f"{scratch_dir}/arrivals") == []
    assert sorted(map(tuple, loader.table().collect())) == [("1", "A"), ("2", None)]


def test_archive_with_mark_and_blank_lines(spark, scratch_dir):
    with zipfile.ZipFile(f"{scratch_dir}/a.zip", "w") as archive:
        archive.writestr("in/Units_use.csv", "﻿CRASH_ID,EXTRA\r\n1,x\r\n\r\n2,\r\n")
    rows = read_zipped_csv(spark, scratch_dir, "units*.csv")
    assert rows.columns == ["crash_id", "extra"]
    assert sorted(map(tuple, rows.collect())) == [("1", "x"), ("2", None)]
    with pytest.raises(Exception, match="lacks the columns vin"):
        read_zipped_csv(spark, scratch_dir, "units*.csv", ["crash_id", "vin"]).collect()


def test_valid_rows_break_no_rule(spark, scratch_dir):
    units = spark.createDataFrame(
        [("10", "0", "0"), ("10", "0", "0"), ("00", "0", "0"), ("x", "0", "0"), ("11", "1.0", "0")],
        "crash_id string, tot_injry_cnt string, death_cnt string",
    )
    charges = spark.createDataFrame([("10", "SPEEDING"), ("99", "SPEEDING")], "crash_id string, charge string")
    quality.validate_crash_tables({"units": units, "charges": charges}, valid=f"{scratch_dir}/v").collect()
    assert [r[0] for r in spark.read.parquet(f"{scratch_dir}/v/units").collect()] == ["10"]
    assert [r[0] for r in spark.read.parquet(f"{scratch_dir}/v/charges").collect()] == ["10"]


def test_deaths_written_with_blanks_or_zeros_count(spark, scratch_dir):
    rows = [("MALE", d) for d in ("1", " 1", "01", "NA", "0", "11", None)] + [("FEMALE", "1")]
    people = spark.createDataFrame(rows, "prsn_gndr_id string, death_cnt string")
    assert sorted(r[1] for r in people.filter(steps.ONE_MALE_DEATH).collect()) == [" 1", "01", "1"]


def test_trend_queries_never_read_narratives(spark):
    columns = "crash_id string, report_version int, crash_date string, crash_time string, crash_sev_id string"
    feed = spark.createDataFrame([], f"{columns}, rpt_cnty_id string, narrative string, reported_at timestamp")
    for query in (reports.crash_hour_profile, reports.county_severity_profile):
        assert "narrative" not in query(feed)._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]


def test_long_delays_do_not_overflow(spark):
    row = ("1", 1, "01/01/2017", "1:00 AM", datetime(2017, 1, 2, 1))
    feed = spark.createDataFrame([row], "crash_id string, report_version int, crash_date string, crash_time string, reported_at timestamp")
    # So many crashes with so long a delay that their microseconds exceed 64 bits.
    many = feed.withColumn("reported_at", F.lit("9999-01-01").cast("timestamp")).crossJoin(spark.range(50))
    got = reports.report_delay_stats(many.withColumn("crash_id", F.col("id").cast("string")).drop("id")).first()
    assert got["crashes"] == 50 and got["mean_delay_hours"] > 69_000_000


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_one_group_holding_most_crashes(spark):
    vin = "1FTEW1EP5GKD{:05d}"
    rows = [(f"{i:03d}", vin.format(0)) for i in range(1, 60)] + [("900", vin.format(1)), ("901", vin.format(1))]
    rows += [("059", vin.format(2)), ("060", vin.format(2)), ("950", vin.format(3))]
    got = linked_crash_groups(spark.createDataFrame(rows, "crash_id string, vin string")).collect()
    sizes = {(r["group_id"], r["group_size"]) for r in got}
    assert len(got) == 62 and sizes == {("001", 60), ("900", 2)}
