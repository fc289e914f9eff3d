"""Sources and sinks on small hand-built files with awkward values."""

from __future__ import annotations

import csv
import io
import zipfile
from pathlib import Path

import pytest

from conftest import data_root
from roadlens import runners
from roadlens.plans import batch
from roadlens.sources import incremental
from roadlens.sources.csv import read_csv_inferred, read_csv_text
from roadlens.sources.incremental import IncrementalLoader
from roadlens.sources.sinks import read_written, write_table
from roadlens.sources.tables import distinct_rows, read_extract, require_columns, stage_tables
from roadlens.sources.zipped import read_zipped_csv

HEADER = ["CRASH_ID", "VEH_BODY_STYL_ID", "OWNR_ZIP", "VEH_MAKE_ID"]
# Made-up rows exercising quoting, empty fields, placeholders and padding.
ROWS = [
    ["10000001", "PASSENGER CAR, 4-DOOR", "07001", "NA"],
    ["10000002", 'SAID "UNKNOWN"', "", "  FORD "],
    ["10000003", "LINE ONE\nLINE TWO", "77001-0042", "CHEVROLET"],
    ["10000003", "LINE ONE\nLINE TWO", "77001-0042", "CHEVROLET"],
]
EXPECTED = {
    ("10000001", "PASSENGER CAR, 4-DOOR", "07001", "NA"),
    ("10000002", 'SAID "UNKNOWN"', None, "  FORD "),
    ("10000003", "LINE ONE\nLINE TWO", "77001-0042", "CHEVROLET"),
}


def _csv_text(rows) -> str:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(HEADER)
    writer.writerows(rows)
    return out.getvalue()


def test_csv_keeps_text_exactly(spark, scratch_dir):
    folder = Path(scratch_dir) / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text(_csv_text(ROWS[:2]))
    (folder / "b.csv").write_text(_csv_text(ROWS[2:]))
    df = read_csv_text(spark, str(folder))
    assert df.columns == [h.lower() for h in HEADER]
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == 4
    assert set(rows) == EXPECTED
    assert dict(read_csv_inferred(spark, str(folder)).dtypes)["crash_id"] in ("int", "bigint")


def test_zipped_members_read_in_place(spark, scratch_dir):
    folder = Path(scratch_dir) / "zips"
    (folder / "deep").mkdir(parents=True)
    with zipfile.ZipFile(folder / "one.zip", "w") as archive:
        archive.writestr("x/", "")
        archive.writestr("x/units_1.csv", _csv_text(ROWS[:2]))
        archive.writestr("x/notes.txt", "made-up text, not a table\n")
        archive.writestr("x/charges_1.csv", "CRASH_ID,CHARGE\n1,SPEEDING\n")
    with zipfile.ZipFile(folder / "deep" / "two.zip", "w") as archive:
        archive.writestr("y/z/units_2.csv", _csv_text(ROWS[2:]))
    df = read_zipped_csv(spark, str(folder), "units*.csv", [h.lower() for h in HEADER])
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == 4
    assert set(rows) == EXPECTED


def test_write_table_replaces_and_keeps_header_for_empty(spark, scratch_dir):
    target = f"{scratch_dir}/out"
    df = spark.createDataFrame([("1", " padded ", None), ("2", "a,b", "x")], "k string, v string, w string")
    write_table(df, target, "csv")
    write_table(df.limit(1), target, "csv")
    assert read_written(spark, target, "csv").count() == 1
    write_table(df.filter("k = 'none'"), target, "csv")
    back = read_written(spark, target, "csv")
    assert back.columns == ["k", "v", "w"] and back.count() == 0
    write_table(df, target, "parquet")
    assert {tuple(r) for r in read_written(spark, target, "parquet").collect()} == {
        ("1", " padded ", None),
        ("2", "a,b", "x"),
    }
    write_table(df, target, "csv")
    assert {tuple(r) for r in read_written(spark, target, "csv").collect()} == {
        ("1", " padded ", None),
        ("2", "a,b", "x"),
    }


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("1",)], "crash_id string")
    with pytest.raises(ValueError, match="units.*unit_nbr"):
        require_columns("units", df)


def test_batch_refuses_shared_output_paths():
    with pytest.raises(ValueError, match="share the output path"):
        batch.output_paths("/out", {"top_state_non_female": "/out/top_ethnicity_by_body_style"})


def test_incremental_load_resumes_without_double_loading(spark, scratch_dir):
    arrivals = Path(scratch_dir) / "arrivals"
    arrivals.mkdir()
    rows = [("1", "A"), ("2", None), ("2", None), ("3", "C")]
    for i, chunk in enumerate([rows[:2], rows[1:3], rows[3:]]):
        spark.createDataFrame(chunk, "crash_id string, unit_nbr string").coalesce(1).write.parquet(
            f"{scratch_dir}/tmp{i}"
        )
        part = next(Path(f"{scratch_dir}/tmp{i}").glob("part-*.parquet"))
        part.rename(arrivals / f"units_{i:03d}.parquet")
    staged, log = f"{scratch_dir}/staged", f"{scratch_dir}/log"
    first = IncrementalLoader(spark, staged, log, fmt="parquet")
    assert len(first.load(str(arrivals), max_files=1)) == 1
    resumed = IncrementalLoader(spark, staged, log, fmt="parquet")
    assert len(resumed.load(str(arrivals))) == 2
    assert resumed.load(str(arrivals)) == []
    assert sorted(map(tuple, resumed.table().collect()), key=str) == sorted({("1", "A"), ("2", None), ("3", "C")}, key=str)


def test_staged_tables_skip_deduplication(spark, scratch_dir):
    raw_root = str(data_root() / "odd")
    raw = read_extract(spark, raw_root)
    stage_tables(spark, {n: distinct_rows(df) for n, df in raw.items()}, f"{scratch_dir}/staged")
    for name in ("two_wheelers", "top_alcohol_zips", "crash_summary"):
        direct = getattr(runners, name)(spark, raw_root)
        staged = getattr(runners, name)(spark, f"{scratch_dir}/staged")
        assert sorted(map(tuple, direct.collect()), key=str) == sorted(map(tuple, staged.collect()), key=str)
    plan = runners.two_wheelers(spark, f"{scratch_dir}/staged")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_incremental_load_keeps_leading_zero_prefixes_apart(spark, scratch_dir):
    arrivals = Path(scratch_dir) / "arrivals"
    arrivals.mkdir()
    batches = [[("00012345", "1"), ("12345000", "1")], [("00012345", "1"), ("00012346", "2")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "crash_id string, unit_nbr string").coalesce(1).write.parquet(f"{scratch_dir}/t{i}")
        next(Path(f"{scratch_dir}/t{i}").glob("part-*.parquet")).rename(arrivals / f"units_{i:03d}.parquet")
    loader = IncrementalLoader(spark, f"{scratch_dir}/staged", f"{scratch_dir}/log", prefix_length=3)
    loader.load(str(arrivals), max_files=1)
    loader.load(str(arrivals))
    assert sorted(map(tuple, loader.table().collect())) == [("00012345", "1"), ("00012346", "2"), ("12345000", "1")]


def test_tasks_of_an_incremental_load_follow_the_size_of_its_tables(spark, scratch_dir, monkeypatch):
    arrivals = f"{scratch_dir}/arrivals"
    ids = spark.range(3000).selectExpr("lpad(id % 1500, 8, '0') AS crash_id", "'1' AS unit_nbr")
    ids.coalesce(2).write.parquet(arrivals)
    monkeypatch.setattr(incremental, "BYTES_PER_TASK", 500)
    compared, repartition = [], type(ids).repartition
    monkeypatch.setattr(type(ids), "repartition", lambda df, n, *by: compared.append(n) or repartition(df, n, *by))
    loader = IncrementalLoader(spark, f"{scratch_dir}/staged", f"{scratch_dir}/log")
    loader.load(arrivals, max_files=1)
    loader.load(arrivals)
    assert 8 < compared[0] < compared[1]
    assert loader.table().count() == loader.table().distinct().count() == 1500


def test_executor_side_code_needs_no_installed_package(scratch_dir):
    import os
    import subprocess
    import sys

    repo = str(Path(__file__).resolve().parents[1])
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from roadlens import runners\n"
        "print('zips', runners.approx_frequent_zips(spark, %r).count())\n"
    ) % (repo, str(data_root() / "sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=600
    )
    assert "zips " in done.stdout, done.stderr[-2000:]


def test_extract_tables_read_from_csv_files(spark, scratch_dir):
    root = Path(scratch_dir)
    (root / "units.csv").mkdir()
    header = ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT"]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    # Made-up rows: a quoted comma, doubled quotes, a line break and an empty field.
    writer.writerow(["1", "1", 'SAID "FORD"', "PASSENGER CAR, 4-DOOR", "", "0"])
    writer.writerow(["1", "2", "NA", "LINE\nBREAK", "1", "1"])
    (root / "units.csv" / "part-0.csv").write_text(out.getvalue())
    units = read_extract(spark, str(root), ("units",), fmt="csv")["units"]
    assert units.columns == [h.lower() for h in header]
    assert {tuple(r) for r in units.collect()} == {
        ("1", "1", 'SAID "FORD"', "PASSENGER CAR, 4-DOOR", None, "0"),
        ("1", "2", "NA", "LINE\nBREAK", "1", "1"),
    }


def test_csv_round_trip_keeps_quotes_breaks_and_padding(spark, scratch_dir):
    # Made-up values exercising the CSV dialect.
    rows = [("1", 'he said "stop"', " padded "), ("2", "two\nlines", None), ("3", "a,b;c", "")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    write_table(df, f"{scratch_dir}/rt", "csv")
    back = {tuple(r) for r in read_written(spark, f"{scratch_dir}/rt", "csv").collect()}
    assert back == {("1", 'he said "stop"', " padded "), ("2", "two\nlines", None), ("3", "a,b;c", None)}


def test_zipped_records_keep_odd_fields(spark, scratch_dir):
    text = '\ufeff\n Crash_ID ,b,B\r\n"1","two\r\nlines, and ""quotes""",x\r\n\r\n2,,y\n3\n4,d,e,too much\n" 5",NA,""\n'
    with zipfile.ZipFile(f"{scratch_dir}/a.zip", "w") as archive:
        archive.writestr("sub/t_use.csv", text.encode())
        archive.writestr("t_none.csv", "crash_id,b\n")
    got = sorted(map(tuple, read_zipped_csv(spark, scratch_dir, "t*.csv", ["crash_id", "b"]).collect()))
    assert got == [(" 5", "NA"), ("1", 'two\r\nlines, and "quotes"'), ("2", None), ("3", None), ("4", "d")]
