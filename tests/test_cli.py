"""The command line: listing, staging, one query and the batch run."""

from __future__ import annotations

from conftest import data_root
from roadlens.__main__ import available_queries, main
from roadlens.sources.sinks import read_written


def test_list_names_every_query(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "top_alcohol_zips" in names and "join_using" in names
    assert set(names) == set(available_queries())


def test_stage_then_query_and_batch(spark, scratch_dir):
    root = str(data_root() / "sf0.001")
    main(["stage", "--tables", root, "--out", f"{scratch_dir}/staged"])
    main(["query", "top_alcohol_zips", "--tables", f"{scratch_dir}/staged", "--out", f"{scratch_dir}/zips"])
    zips = read_written(spark, f"{scratch_dir}/zips", "csv")
    assert zips.columns == ["drvr_zip", "count"] and zips.count() == 5
    main(["batch", "--tables", f"{scratch_dir}/staged", "--out", f"{scratch_dir}/batch", "--format", "parquet"])
    assert read_written(spark, f"{scratch_dir}/batch/two_wheelers", "parquet").count() > 0


def test_explain_prints_the_plan(spark, capsys):
    main(["explain", "top_alcohol_zips", "--tables", str(data_root() / "sf0.001")])
    out = capsys.readouterr().out
    assert "TakeOrderedAndProject" in out and "PushedFilters" in out
