"""Delivered files are read by several tasks."""

from __future__ import annotations

import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadlens.sources.csv import read_csv_inferred, read_csv_text
from roadlens.sources.zipped import read_zipped_csv


def _tasks(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_members_of_an_archive_are_read_by_several_tasks(spark, scratch_dir):
    with zipfile.ZipFile(f"{scratch_dir}/extract.zip", "w") as archive:
        for i in range(6):
            archive.writestr(f"{i}/Units_use.csv", f"CRASH_ID,UNIT_NBR\n{i},1\n{i},2\n")
    rows = read_zipped_csv(spark, scratch_dir, "units*.csv")
    assert rows.count() == 12
    assert _tasks(rows) == 6


@pytest.fixture
def small_splits(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "2000b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set(name, before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_a_large_csv_file_is_read_by_several_tasks(spark, scratch_dir, small_splits):
    lines = [f'{i:05},"CAR, 4-DOOR","say ""hi""", x ' for i in range(500)]
    Path(f"{scratch_dir}/units.csv").write_text("\n".join(["crash_id,body,said,pad", *lines]) + "\n")
    rows = read_csv_text(spark, scratch_dir)
    assert _tasks(rows) > 1
    assert sorted(tuple(r) for r in rows.collect()) == [(f"{i:05}", "CAR, 4-DOOR", 'say "hi"', " x ") for i in range(500)]


@pytest.mark.parametrize("value", ['"two\nlines"', '"two\rlines"', '"a\n","b"'])
def test_records_over_several_lines_stay_whole(spark, scratch_dir, small_splits, value):
    # Made-up values with line breaks inside quotes.
    lines = [f"{i},{value}" for i in range(500)]
    Path(f"{scratch_dir}/units.csv").write_bytes("\n".join(["a,b,c", *lines]).encode())
    assert read_csv_text(spark, scratch_dir).count() == 500


def test_inferred_csv_is_read_by_several_tasks(spark, scratch_dir, small_splits):
    Path(f"{scratch_dir}/units.csv").write_text("\n".join(["crash_id,body", *[f'{i},"CAR, 4-DOOR"' for i in range(500)]]))
    rows = read_csv_inferred(spark, scratch_dir)
    assert _tasks(rows) > 1
    assert rows.dtypes == [("crash_id", "int"), ("body", "string")]
    assert rows.agg(F.sum("crash_id")).first()[0] == sum(range(500))
