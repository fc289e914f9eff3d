"""Batch run, headlines, loading and data-quality queries against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from roadlens import runners
from roadlens.plans import batch, quality
from roadlens.sources.tables import read_extract
from test_edge_cases import charges, units

CASES = [
    ("crash_batch_run", batch.CRASH_BATCH_RUN_SQL),
    ("headline_report", batch.HEADLINE_REPORT_SQL),
    ("load_crash_tables", quality.LOAD_CRASH_TABLES_SQL),
    ("write_table_round_trip", quality.WRITE_TABLE_CHARGES_SQL),
    ("validate_crash_tables", quality.VALIDATE_CRASH_TABLES_SQL),
    ("column_profile", quality.COLUMN_PROFILE_SQL),
    ("duplicate_report", quality.DUPLICATE_REPORT_SQL),
    ("orphan_rows", quality.ORPHAN_ROWS_SQL),
    ("preview", quality.PREVIEW_UNITS_SQL),
    ("project_by_position", quality.PROJECT_BY_POSITION_SQL),
    ("except_distinct", quality.EXCEPT_DISTINCT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    root = data_root() / folder
    df = getattr(runners, name)(spark, str(root))
    assert_same_rows(df, sql, root)


def test_quarantine_holds_every_violation(spark, scratch_dir):
    raw = read_extract(spark, str(data_root() / "odd"))
    counts = quality.validate_crash_tables(raw, quarantine=f"{scratch_dir}/q", valid=f"{scratch_dir}/v")
    expected = {(r.table_name, r.rule): r.violations for r in counts.collect()}
    for name in raw:
        held = spark.read.parquet(f"{scratch_dir}/q/{name}")
        got = {
            r.rule: r.n
            for r in held.groupBy("rule")
            .agg(F.sum(F.coalesce("extra_copies", F.lit(1))).alias("n"))
            .collect()
        }
        for (table, rule), n in expected.items():
            if table == name:
                assert got.get(rule, 0) == n, (table, rule)
        valid = spark.read.parquet(f"{scratch_dir}/v/{name}")
        assert valid.count() == valid.distinct().count()
        assert valid.filter(~F.col("crash_id").rlike(r"^[0-9]{1,12}$")).count() == 0


def test_rows_of_crashes_without_units_are_orphans(spark, scratch_dir):
    tables = read_extract(spark, str(data_root() / "sf0.001"))
    raw = {name: df.limit(0) for name, df in tables.items()}
    raw["units"] = units(spark, [{"crash_id": "1"}, {"crash_id": None}])
    given = charges(spark, [{"crash_id": c} for c in ("1", "2", None)])
    raw["charges"] = given.union(given.filter("crash_id = '2'"))
    counts = quality.validate_crash_tables(raw, f"{scratch_dir}/q", f"{scratch_dir}/v").filter("table_name = 'charges' AND violations > 0")
    assert {r.rule: r.violations for r in counts.collect()} == {"orphan": 3, "exact_duplicate": 1, "bad_crash_id": 1}
    assert [r.crash_id for r in spark.read.parquet(f"{scratch_dir}/v/charges").collect()] == ["1"]
    held = spark.read.parquet(f"{scratch_dir}/q/charges").filter("rule = 'orphan'")
    assert sorted(str(r.crash_id) for r in held.collect()) == ["2", "2", "None"]
