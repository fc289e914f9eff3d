"""Hand-built rows pinning the analyses' behaviour on edge cases, and plan shape checks."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from roadlens import runners
from roadlens.plans import analyses, batch, reports
from roadlens.schemas import CHARGE_COLUMNS, DAMAGE_COLUMNS, PERSON_COLUMNS, UNITS_COLUMNS
from roadlens.sources.sinks import read_written, write_table
from roadlens.sources.tables import distinct_rows, read_extract


def _table(spark, columns, rows):
    """Rows given as dicts; unlisted columns are 'NA'."""
    data = [tuple(r.get(c, "NA") for c in columns) for r in rows]
    schema = ", ".join(f"{c} string" for c in columns)
    return distinct_rows(spark.createDataFrame(data, schema))


def units(spark, rows):
    return _table(spark, UNITS_COLUMNS, rows)


def persons(spark, rows):
    return _table(spark, PERSON_COLUMNS, rows)


def charges(spark, rows):
    return _table(spark, CHARGE_COLUMNS, rows)


def damages(spark, rows):
    return _table(spark, DAMAGE_COLUMNS, rows)


def _dead_male(crash, n):
    return {"crash_id": crash, "prsn_nbr": str(n), "prsn_gndr_id": "MALE", "death_cnt": "1"}


def test_threshold_and_duplicates_and_bad_numbers(spark):
    rows = [_dead_male("1", i) for i in range(2)] + [_dead_male("2", i) for i in range(3)]
    rows += [_dead_male("3", 0), _dead_male("3", 0), _dead_male("3", 1)]
    rows += [{"crash_id": "2", "prsn_nbr": "9", "prsn_gndr_id": "MALE", "death_cnt": "NA"}]
    rows += [{"crash_id": "2", "prsn_nbr": "8", "prsn_gndr_id": "MALE", "death_cnt": " 1"}]
    rows += [{"crash_id": "2", "prsn_nbr": "7", "prsn_gndr_id": "MALE", "death_cnt": "1.0"}]
    rows += [{"crash_id": "2", "prsn_nbr": "6", "prsn_gndr_id": "Male", "death_cnt": "1"}]
    out = analyses.male_fatality_crashes(persons(spark, rows)).collect()
    assert [(r.crash_id, r["count"]) for r in out] == [("2", 4)]


def test_motorcycle_substring_is_case_sensitive(spark):
    rows = [
        {"crash_id": "1", "unit_nbr": "1", "veh_body_styl_id": "MOTORCYCLE"},
        {"crash_id": "1", "unit_nbr": "2", "veh_body_styl_id": "POLICE MOTORCYCLE"},
        {"crash_id": "1", "unit_nbr": "3", "veh_body_styl_id": "motorcycle"},
        {"crash_id": "1", "unit_nbr": "4", "veh_body_styl_id": None},
    ]
    assert sorted(r.unit_nbr for r in analyses.two_wheelers(units(spark, rows)).collect()) == ["1", "2"]


def test_fatal_airbag_counts_each_make_once_per_crash(spark):
    people = [
        {"crash_id": "1", "prsn_nbr": "1", "prsn_type_id": "DRIVER", "prsn_airbag_id": "NOT DEPLOYED", "death_cnt": "1"},
        {"crash_id": "1", "prsn_nbr": "2", "prsn_type_id": "DRIVER", "prsn_airbag_id": "NOT DEPLOYED", "death_cnt": "1"},
        {"crash_id": "2", "prsn_nbr": "1", "prsn_type_id": "DRIVER", "prsn_airbag_id": "NOT DEPLOYED", "death_cnt": "1"},
    ]
    vehicles = [
        {"crash_id": "1", "unit_nbr": "1", "veh_make_id": "FORD"},
        {"crash_id": "1", "unit_nbr": "2", "veh_make_id": "FORD"},
        {"crash_id": "1", "unit_nbr": "3", "veh_make_id": "NA"},
        {"crash_id": "2", "unit_nbr": "1", "veh_make_id": "NA"},
        {"crash_id": "2", "unit_nbr": "2", "veh_make_id": None},
    ]
    counts = analyses.fatal_no_airbag_make_counts(persons(spark, people), units(spark, vehicles))
    assert {(r.veh_make_id, r["count"]) for r in counts.collect()} == {("FORD", 1), ("NA", 2), (None, 1)}
    top = analyses.top_makes_fatal_no_airbag(persons(spark, people), units(spark, vehicles)).collect()
    assert [r.veh_make_id for r in top] == ["NA", "FORD", None]


def test_licence_pairs_cover_every_valid_driver(spark):
    people = [
        {"crash_id": "1", "prsn_nbr": "1", "prsn_type_id": "DRIVER", "drvr_lic_type_id": "DRIVER LICENSE"},
        {"crash_id": "1", "prsn_nbr": "2", "prsn_type_id": "DRIVER", "drvr_lic_type_id": "ID CARD"},
        {"crash_id": "1", "prsn_nbr": "3", "prsn_type_id": "DRIVER", "drvr_lic_type_id": "UNLICENSED"},
        {"crash_id": "1", "prsn_nbr": "4", "prsn_type_id": "DRIVER", "drvr_lic_type_id": None},
    ]
    filed = [
        {"crash_id": "1", "prsn_nbr": "9", "charge": "dwi; hit and run"},
        {"crash_id": "1", "prsn_nbr": "9", "charge": "HIT & RUN"},
    ]
    out = analyses.licensed_hit_and_run(persons(spark, people), charges(spark, filed)).collect()
    assert sorted(r.drvr_lic_type_id for r in out) == ["DRIVER LICENSE", "ID CARD"]


def test_non_female_counts_persons_not_crashes(spark):
    people = [
        {"crash_id": "1", "prsn_nbr": str(i), "prsn_gndr_id": g, "drvr_lic_state_id": "S1"}
        for i, g in enumerate(["MALE", "FEMALE", "UNKNOWN", None])
    ]
    people += [{"crash_id": "2", "prsn_nbr": "1", "prsn_gndr_id": "MALE", "drvr_lic_state_id": "S2"}]
    counts = analyses.non_female_state_counts(persons(spark, people))
    assert {(r.drvr_lic_state_id, r["count"]) for r in counts.collect()} == {("S1", 2), ("S2", 1)}


def test_casualties_skip_units_with_a_missing_operand(spark):
    rows = [
        {"crash_id": "1", "unit_nbr": "1", "veh_make_id": "A", "tot_injry_cnt": None, "death_cnt": "1"},
        {"crash_id": "1", "unit_nbr": "2", "veh_make_id": "A", "tot_injry_cnt": "1.0", "death_cnt": " 1"},
        {"crash_id": "1", "unit_nbr": "3", "veh_make_id": "B", "tot_injry_cnt": "NA", "death_cnt": "0"},
    ]
    totals = {r.veh_make_id: r.tot_casualties for r in analyses.casualty_totals(units(spark, rows)).collect()}
    assert totals == {"A": 2.0, "B": None}
    assert analyses.makes_by_casualty_rank(units(spark, rows)).collect() == []


def test_two_space_style_is_dropped_but_one_space_kept(spark):
    vehicles = [
        {"crash_id": "1", "unit_nbr": "1", "veh_body_styl_id": "OTHER  (EXPLAIN IN NARRATIVE)"},
        {"crash_id": "2", "unit_nbr": "1", "veh_body_styl_id": "OTHER (EXPLAIN IN NARRATIVE)"},
    ]
    people = [
        {"crash_id": "1", "prsn_nbr": "1", "prsn_ethnicity_id": "WHITE"},
        {"crash_id": "2", "prsn_nbr": "1", "prsn_ethnicity_id": "ASIAN"},
    ]
    out = analyses.top_ethnicity_by_body_style(persons(spark, people), units(spark, vehicles)).collect()
    assert [(r.veh_body_styl_id, r.prsn_ethnicity_id) for r in out] == [("OTHER (EXPLAIN IN NARRATIVE)", "ASIAN")]


def test_alcohol_pairs_fan_out_across_the_crash(spark):
    vehicles = [
        {"crash_id": "1", "unit_nbr": "1", "contrib_factr_1_id": "UNDER INFLUENCE - ALCOHOL"},
        {"crash_id": "1", "unit_nbr": "2", "contrib_factr_2_id": "UNDER INFLUENCE - ALCOHOL"},
        {"crash_id": "1", "unit_nbr": "3", "contrib_factr_1_id": "under influence - alcohol"},
    ]
    people = [{"crash_id": "1", "prsn_nbr": str(i), "drvr_zip": "07001"} for i in range(3)]
    people += [{"crash_id": "1", "prsn_nbr": "9", "drvr_zip": None}]
    out = analyses.top_alcohol_zips(units(spark, vehicles), persons(spark, people)).collect()
    assert [(r.drvr_zip, r["count"]) for r in out] == [("07001", 6)]


def test_no_damage_needs_a_damages_row(spark):
    vehicles = [
        {"crash_id": "1", "unit_nbr": "1", "veh_dmag_scl_1_id": "DAMAGED 5",
         "fin_resp_type_id": "PROOF OF LIABILITY INSURANCE"},
        {"crash_id": "2", "unit_nbr": "1", "veh_dmag_scl_2_id": "DAMAGED 7 HIGHEST",
         "fin_resp_type_id": "PROOF OF LIABILITY INSURANCE"},
    ]
    notes = [{"crash_id": "2", "damaged_property": "NONE"}, {"crash_id": "2", "damaged_property": "none"}]
    out = analyses.insured_severe_no_property_damage(units(spark, vehicles), damages(spark, notes)).collect()
    assert [(r.crash_id, r.damaged_property) for r in out] == [("2", "NONE")]


def test_null_plate_state_takes_a_slot_but_matches_nothing(spark):
    vehicles = [{"crash_id": str(i), "unit_nbr": "1", "veh_lic_state_id": None, "veh_color_id": "WHI",
                 "veh_make_id": "N"} for i in range(5)]
    vehicles += [{"crash_id": "10", "unit_nbr": "1", "veh_lic_state_id": "TX", "veh_color_id": "WHI",
                  "veh_make_id": "T"}]
    vehicles += [{"crash_id": "11", "unit_nbr": "1", "veh_lic_state_id": "OK", "veh_color_id": "WHI",
                  "veh_make_id": "O"}]
    vehicles += [{"crash_id": "12", "unit_nbr": "1", "veh_lic_state_id": "98", "veh_color_id": "WHI",
                  "veh_make_id": "X"}] * 9
    people = [{"crash_id": c, "prsn_nbr": "1", "drvr_lic_type_id": "DRIVER LICENSE"}
              for c in ["0", "1", "10", "11", "12"]]
    filed = [{"crash_id": c, "prsn_nbr": "1", "charge": "SPEEDING"} for c in ["0", "1", "10", "11", "12"]]
    out = analyses.top_speeding_makes(
        units(spark, vehicles), persons(spark, people), charges(spark, filed), top_states=2
    ).collect()
    assert [(r.veh_make_id, r["count"]) for r in out] == [("O", 1)]


def test_ties_go_to_the_smaller_key_under_any_partitioning(spark):
    rows = [{"crash_id": str(i), "unit_nbr": "1", "prsn_nbr": "1", "prsn_gndr_id": "MALE",
             "drvr_lic_state_id": s} for i, s in enumerate(["B", "A", "C", "A", "B", None, None])]
    people = persons(spark, rows)
    for parts in (1, 3, 7):
        assert [r.drvr_lic_state_id for r in analyses.top_state_non_female(people.repartition(parts)).collect()] == ["A"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode_or_duplicates(spark, ansi):
    rows = [_dead_male("5", i) for i in range(3)] + [{"crash_id": "5", "prsn_nbr": "7", "prsn_gndr_id": "MALE",
                                                      "death_cnt": "NA"}]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        people = persons(spark, rows + rows)
        assert [(r.crash_id, r["count"]) for r in analyses.male_fatality_crashes(people).collect()] == [("5", 3)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_empty_result_leaves_a_header_only_csv(spark, scratch_dir):
    empty = analyses.male_fatality_crashes(persons(spark, [_dead_male("1", 0)]))
    write_table(empty, f"{scratch_dir}/q1", "csv")
    files = list(Path(f"{scratch_dir}/q1").glob("part-*.csv"))
    assert any(p.read_text().strip() == "crash_id,count" for p in files)
    assert read_written(spark, f"{scratch_dir}/q1", "csv").columns == ["crash_id", "count"]


def test_analyses_plan_without_cartesian_products_or_python(spark):
    vehicles = units(spark, [{"crash_id": "1", "unit_nbr": "1"}])
    people = persons(spark, [{"crash_id": "1", "prsn_nbr": "1"}])
    filed = charges(spark, [{"crash_id": "1", "prsn_nbr": "1", "charge": "SPEEDING"}])
    notes = damages(spark, [{"crash_id": "1", "damaged_property": "NONE"}])
    tables = {"units": vehicles, "primary_person": people, "charges": filed, "damages": notes}
    for name, df in batch.ten_analyses(tables).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name
    top = batch.ten_analyses(tables)["top_alcohol_zips"]._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top


def test_fact_table_replaces_only_months_present(spark, scratch_dir):
    facts = spark.createDataFrame(
        [("1", "1", "1", "DRIVER", "MALE", "0", "FORD", "VAN", "KILLED", "2017-01-01"),
         ("2", "1", "1", "DRIVER", "MALE", "0", "FORD", "VAN", "KILLED", "2017-02-01")],
        "crash_id string, unit_nbr string, prsn_nbr string, prsn_type_id string, prsn_gndr_id string, "
        "death_cnt string, veh_make_id string, veh_body_styl_id string, crash_sev_id string, crash_month string",
    ).withColumn("crash_month", F.col("crash_month").cast("date"))
    path = f"{scratch_dir}/facts"
    reports.write_crash_fact_table(facts, path)
    reports.write_crash_fact_table(facts.filter("crash_id = '2'").replace("KILLED", "NOT INJURED"), path)
    got = {(r.crash_id, r.crash_sev_id) for r in reports.read_crash_fact_table(spark, path).collect()}
    assert got == {("1", "KILLED"), ("2", "NOT INJURED")}


def test_filters_reach_the_parquet_scan(spark):
    plan = runners.two_wheelers(spark, str(data_root() / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(veh_body_styl_id,MOTORCYCLE)" in plan
    zips = runners.top_alcohol_zips(spark, str(data_root() / "sf0.001"))
    optimized = zips._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    below = optimized[join_at:]
    assert below.count("Aggregate") >= 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_duplicated_or_repartitioned_input_changes_nothing(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        raw = read_extract(spark, str(data_root() / "odd"), ("units", "primary_person", "charges", "damages"))
        plain = {n: distinct_rows(df) for n, df in raw.items()}
        doubled = {n: distinct_rows(df.unionByName(df).repartition(3)) for n, df in raw.items()}
        first, second = batch.ten_analyses(plain), batch.ten_analyses(doubled)
        for name in first:
            a = sorted(map(tuple, first[name].collect()), key=str)
            b = sorted(map(tuple, second[name].collect()), key=str)
            assert a == b, name
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
