"""Incremental results, record linkage, rankings, summaries and private counts on hand-built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck_for
from roadlens import runners
from roadlens.operators import ranked_with_totals
from roadlens.plans import batch, linkage, private
from roadlens.plans.updates import TABLES, BatchResults
from roadlens.sources.sinks import read_written
from test_edge_cases import charges, damages, persons, units


def _small(spark):
    people = [{"crash_id": c, "prsn_nbr": str(i), "prsn_gndr_id": "MALE", "death_cnt": "1", "drvr_zip": f"7700{i}"} for c in "123" for i in range(int(c) + 1)]
    vehicles = [{"crash_id": c, "unit_nbr": "1", "veh_make_id": m, "contrib_factr_1_id": "HAD ALCOHOL", "tot_injry_cnt": n, "death_cnt": "0"} for c, m, n in [("1", "FORD", "5"), ("2", "KIA", "4"), ("3", "BMW", "3"), ("3", "AUDI", "NA")]]
    return {"units": units(spark, vehicles), "primary_person": persons(spark, people), "charges": charges(spark, []), "damages": damages(spark, [])}


def _headlines(results):
    return {r["analysis"]: r["value"] for r in results.headlines().collect()}


def test_results_follow_deliveries_and_withdrawals(spark, scratch_dir):
    tables, results = _small(spark), BatchResults(spark, f"{scratch_dir}/state")
    with pytest.raises(ValueError, match="lacks damages"):
        results.apply({n: df for n, df in tables.items() if n != "damages"})
    results.apply({n: df.filter("crash_id <> '3'") for n, df in tables.items()})
    first = _headlines(results)
    # Crash 2 has three men killed, crash 1 only two; both have ZIPs 77000 and 77001.
    assert (first["male_fatality_crashes"], first["makes_by_casualty_rank"], first["top_alcohol_zips"]) == ("1", "", "77000,77001,77002")
    results.apply({"units": tables["units"], "primary_person": tables["primary_person"].filter("crash_id = '3'")})
    second = _headlines(results)
    assert (second["male_fatality_crashes"], second["makes_by_casualty_rank"]) == ("2", "BMW, AUDI")
    # A stopped delivery leaves files without a log entry and changes nothing.
    tables["units"].withColumn("x", F.lit(1)).write.parquet(f"{scratch_dir}/state/rows/units/state_run=00000002-stopped")
    results.apply({}, {"units": tables["units"].filter("veh_make_id = 'FORD'"), "primary_person": tables["primary_person"].filter("crash_id = '2'")})
    third = _headlines(BatchResults(spark, f"{scratch_dir}/state"))
    assert (third["male_fatality_crashes"], third["makes_by_casualty_rank"], third["top_alcohol_zips"]) == ("1", "AUDI", "77000,77001,77002,77003")
    results.write_results(f"{scratch_dir}/out", "parquet")
    assert [tuple(r) for r in read_written(spark, f"{scratch_dir}/out/male_fatality_crashes", "parquet").collect()] == [("3", 4)]


def test_only_changes_are_added_to_the_state(spark, scratch_dir):
    tables, results = _small(spark), BatchResults(spark, f"{scratch_dir}/state")
    # Differs from a unit of crash 3 only in a column that no analysis reads.
    twin = tables["units"].filter("veh_make_id = 'BMW'").withColumn("vin", F.lit("other"))
    found = []
    for arrived, withdrawn in [(tables, {}), ({"units": tables["units"].unionByName(twin)}, {}), ({}, {"units": twin}), ({"units": twin}, {}), ({"units": twin}, {"units": twin})]:
        results.apply(arrived, withdrawn)
        pairs = {r["drvr_zip"]: r["count"] for r in results.ranked()["top_alcohol_zips"].collect()}
        found.append((pairs["77003"], spark.read.parquet(f"{scratch_dir}/state/rows/units").count()))
    assert found == [(2, 4), (3, 5), (2, 6), (3, 7), (2, 8)]


def test_updated_results_have_the_batchs_columns(spark, scratch_dir):
    tables, results = _small(spark), BatchResults(spark, f"{scratch_dir}/state")
    assert set(tables) == set(TABLES)
    results.apply(tables)
    results.write_results(f"{scratch_dir}/out", "parquet")
    for name, df in batch.ten_analyses(tables).items():
        written = read_written(spark, f"{scratch_dir}/out/{name}", "parquet")
        assert written.columns == df.columns, name
        assert sorted(map(str, written.collect())) == sorted(map(str, df.collect())), name


def test_a_second_record_of_a_person_is_recognised(spark):
    random = np.random.default_rng(1)  # made-up persons: two in each crash, one in ten recorded again with another age
    people = []
    for crash in range(400):
        for n in range(2):
            row = {"crash_id": str(crash), "unit_nbr": "1", "prsn_nbr": str(n), "prsn_age": str(random.integers(16, 90)), "drvr_zip": f"{random.integers(70000, 80000)}",
                   "prsn_gndr_id": str(random.choice(["MALE", "FEMALE"])), "prsn_ethnicity_id": str(random.choice(["WHITE", "BLACK", "ASIAN"]))}
            people.append(row)
            if crash % 5 == 0 and n == 0:
                people.append(row | {"prsn_nbr": "9", "prsn_age": "15"})
    got = {(r["crash_id"], r["prsn_nbr"], r["other_prsn_nbr"]) for r in linkage.people_recorded_twice(persons(spark, people)).collect()}
    assert got == {(str(c), "0", "9") for c in range(0, 400, 5)}


def test_ranks_and_running_totals_over_many_ranges(spark):
    values = np.random.default_rng(2).integers(1, 50, 3000).tolist()
    df = spark.createDataFrame(list(enumerate(values)), "id int, n long").repartition(5)
    got = sorted(ranked_with_totals(df, [F.desc("n"), F.asc("id")], "n").collect(), key=lambda r: r["rank"])
    want = sorted(enumerate(values), key=lambda x: (-x[1], x[0]))
    assert [(r["id"], r["n"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, 3001))
    assert [r["running_total"] for r in got] == np.cumsum([n for _, n in want]).tolist()
    assert {r["grand_total"] for r in got} == {sum(values)}


def test_vehicles_by_month_are_close_to_exact_counts(spark):
    root = data_root() / "sf0.01"
    got = {r["month"]: (r["vehicles_so_far"], r["not_seen_again"]) for r in runners.vehicles_seen_by_month(spark, str(root)).collect()}
    exact = duck_for(root).execute(r"""
        WITH latest AS (SELECT crash_id, max_by(crash_date, report_version) AS d FROM crash_reports GROUP BY crash_id),
        months AS (SELECT crash_id, date_trunc('month', try_strptime(d, '%m/%d/%Y'))::DATE AS month FROM latest
                   WHERE regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}')),
        span AS (SELECT vin, min(month) AS first, max(month) AS last FROM units JOIN months USING (crash_id)
                 WHERE month IS NOT NULL AND regexp_full_match(vin, '[0-9A-HJ-NPR-Z]{17}') GROUP BY vin),
        seen AS (SELECT DISTINCT month FROM months WHERE month IS NOT NULL)
        SELECT month, count(*) FILTER (first <= month), count(*) FILTER (last <= month) FROM seen, span GROUP BY month""").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, so_far, gone in exact:
        assert abs(got[month][0] - so_far) <= 0.05 * so_far and abs(got[month][1] - gone) <= 0.05 * so_far


def test_private_counts_keep_to_the_budget(spark, scratch_dir):
    people = persons(spark, [{"crash_id": "1", "prsn_nbr": str(i), "drvr_zip": " 77001-0042", "death_cnt": "1"} for i in range(500)])
    budget = private.PrivacyBudget(spark, f"{scratch_dir}/budget", 1.5)
    rows = {r["zip3"]: (r["persons"], r["dead"]) for r in private.private_casualty_counts(people, budget).collect()}
    assert len(rows) == 1000 and all(abs(n - 500) <= 60 for n in rows.pop("770"))
    for column in zip(*rows.values()):
        assert abs(np.mean(column)) < 0.6 and 1.5 < np.abs(column).mean() < 2.4
    with pytest.raises(ValueError, match="privacy budget"):
        private.private_casualty_counts(people, budget)
    assert budget.spent() == 1.0
