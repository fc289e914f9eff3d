"""Approximate, sampled, graph and learned queries against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from conftest import data_root, duck_for
from roadlens import runners
from roadlens.plans import graph, sketches
from roadlens.sources.tables import distinct_rows, read_table, table_path


@pytest.fixture(scope="module")
def units(spark):
    return read_table(spark, table_path(str(data_root() / "sf0.01"), "units"))


@pytest.fixture(scope="module")
def persons(spark):
    return read_table(spark, table_path(str(data_root() / "sf0.01"), "primary_person"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_vins_within_five_percent(spark, folder):
    root = data_root() / folder
    got = {r.veh_make_id: r.approx_vins for r in runners.approx_distinct_vins_by_make(spark, str(root)).collect()}
    exact = dict(duck_for(root).execute(sketches.EXACT_DISTINCT_VINS_BY_MAKE_SQL).fetchall())
    assert got.keys() == exact.keys()
    for make, n in exact.items():
        assert abs(got[make] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_quantiles_within_rank_error(spark, folder):
    root = data_root() / folder
    rows = runners.approx_age_quantiles(spark, str(root)).collect()
    ages: dict = {}
    for prsn_type, age in duck_for(root).execute(
        "SELECT prsn_type_id, CAST(trim(prsn_age) AS INTEGER) FROM (SELECT DISTINCT * FROM primary_person) "
        "WHERE regexp_full_match(prsn_age, '\\s*[0-9]+\\s*') AND CAST(trim(prsn_age) AS INTEGER) BETWEEN 0 AND 110"
    ).fetchall():
        ages.setdefault(prsn_type, []).append(age)
    assert {r.prsn_type_id for r in rows} == ages.keys()
    for r in rows:
        group = sorted(ages[r.prsn_type_id])
        assert r.persons == len(group)
        for value, q in ((r.age_p50, 0.5), (r.age_p90, 0.9)):
            target = q * len(group)
            low = group.index(value)
            high = len(group) - group[::-1].index(value)
            assert low - 0.01 * len(group) <= target <= high + 0.01 * len(group)


def test_frequent_zips_meet_their_guarantees(spark, persons):
    got = {r.drvr_zip: r.approx_rows for r in sketches.approx_frequent_zips(persons).collect()}
    exact = Counter(r.drvr_zip for r in persons.select("drvr_zip").collect() if r.drvr_zip is not None)
    total = sum(exact.values())
    for zip_code, n in exact.items():
        if n >= 0.011 * total:
            assert zip_code in got
        if n < 0.009 * total:
            assert zip_code not in got
    for zip_code, estimate in got.items():
        assert abs(estimate - exact[zip_code]) <= 0.001 * total


def test_misra_gries_bound_holds_with_few_counters(spark):
    # A long tail of rare values plus a few heavy ones, split over several tasks.
    values = [f"v{i % 3}" for i in range(3000)] + [f"rare{i}" for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "drvr_zip string").repartition(5)
    got = {r.drvr_zip: r.approx_rows for r in sketches.frequent_values(df, "drvr_zip", 0.05, counters=50).collect()}
    assert set(got) == {"v0", "v1", "v2"}
    for v in got:
        assert 1000 - len(values) / 51 <= got[v] <= 1000


def test_sample_is_repeatable_and_stratified(spark, units):
    distinct = distinct_rows(units)
    first = sketches.sample_units_by_body_style(distinct, 0.1, seed=3)
    again = sketches.sample_units_by_body_style(distinct.repartition(7), 0.1, seed=3)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    sizes = Counter(r.veh_body_styl_id for r in distinct.select("veh_body_styl_id").collect())
    kept = Counter(r.veh_body_styl_id for r in first.select("veh_body_styl_id").collect())
    for style, n in sizes.items():
        assert abs(kept.get(style, 0) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def _union_find_groups(pairs):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin: dict = {}
    for vin, crash in pairs:
        by_vin.setdefault(vin, set()).add(crash)
    linked = set()
    for crashes in by_vin.values():
        if len(crashes) >= 2:
            crashes = sorted(crashes)
            linked.update(crashes)
            for c in crashes[1:]:
                a, b = find(crashes[0]), find(c)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members: dict = {}
    for c in linked:
        members.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crash_groups_match_union_find(spark, folder):
    root = data_root() / folder
    got = {r.crash_id: (r.group_id, r.group_size) for r in runners.vehicle_linked_crash_groups(spark, str(root)).collect()}
    pairs = duck_for(root).execute(
        "SELECT DISTINCT vin, crash_id FROM units WHERE regexp_full_match(vin, '[0-9A-HJ-NPR-Z]{17}') "
        "AND crash_id <> '00000000'"
    ).fetchall()
    assert got == _union_find_groups(pairs)
    assert got == {c: (g, n) for c, g, n in duck_for(root).execute(graph.VEHICLE_LINKED_CRASH_GROUPS_SQL).fetchall()}


def test_chain_of_crashes_collapses_to_one_group(spark):
    # Made-up VINs linking ten crashes in a chain: 1-2, 2-3, ..., 9-10.
    rows = []
    for i in range(1, 10):
        vin = f"1HGCM82633A{i:06d}"
        rows += [(f"{i:08d}", vin), (f"{i + 1:08d}", vin)]
    units = spark.createDataFrame(rows, "crash_id string, vin string")
    got = {r.crash_id: (r.group_id, r.group_size) for r in graph.linked_crash_groups(units).collect()}
    assert got == {f"{i:08d}": ("00000001", 10) for i in range(1, 11)}


def _auc(scored) -> float:
    rows = sorted(((r.score, r.fatal) for r in scored), key=lambda t: t[0])
    pos = sum(f for _, f in rows)
    neg = len(rows) - pos
    rank_sum, i = 0.0, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        mean_rank = (i + j + 1) / 2
        rank_sum += mean_rank * sum(f for _, f in rows[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)
