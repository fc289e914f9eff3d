"""Hand-built cases for factor combinations, death odds, phrases in narratives and changes between extracts."""

from __future__ import annotations

import math

from conftest import assert_same_rows, data_root

from roadlens import runners
from roadlens.plans import phrases, risks

FACTORS = "crash_id string, contrib_factr_1_id string, contrib_factr_2_id string, contrib_factr_p1_id string"
REPORTS = "crash_id string, report_version int, crash_sev_id string"


def test_factor_combinations(spark):
    units = [("1", "A", "B", "NONE"), ("1", "A", None, "NA"), ("2", "A", None, None), ("2", None, "B", None)]
    units += [("3", "A", "C", None), ("4", "NA", None, "NONE"), ("00000000", "A", "C", None)]
    reports = [("1", 1, "KILLED"), ("1", 2, "UNKNOWN"), ("2", 2, "KILLED"), ("2", 1, None), ("3", 1, "killed"), ("3", 1, "killed")]
    got = risks.factor_combinations(spark.createDataFrame(units, FACTORS), spark.createDataFrame(reports, REPORTS), one_in=2)
    assert {(*r["factors"], r["crashes"], r["fatal_crashes"], r["fatal_share"], r["lift"]) for r in got.collect()} == {
        ("A", 3, 1, 1 / 3, 1.0),
        ("B", 2, 1, 0.5, 1.0),
        ("A", "B", 2, 1, 0.5, 0.5 / (0.75 * 0.5)),
    }


def test_no_factor_combinations_without_crashes(spark):
    assert risks.factor_combinations(spark.createDataFrame([], FACTORS), spark.createDataFrame([], REPORTS)).count() == 0


def _occupants(spark, rows):
    """Persons and their restraints from (type, gender, age, deaths, restraint)."""
    kinds = "crash_id string, unit_nbr string, prsn_nbr string"
    people = [("1", "1", str(i), *r[:4]) for i, r in enumerate(rows)]
    worn = [("1", "1", str(i), r[4]) for i, r in enumerate(rows)]
    return (
        spark.createDataFrame(people, f"{kinds}, prsn_type_id string, prsn_gndr_id string, prsn_age string, death_cnt string"),
        spark.createDataFrame(worn + worn[:3], f"{kinds}, prsn_rest_id string"),
    )


def test_death_odds_satisfy_the_conditions_of_a_maximum(spark):
    belt, passenger = "SHOULDER & LAP BELT", "PASSENGER/OCCUPANT"
    rows = [("DRIVER", "MALE", " 30", "1", "NONE"), ("DRIVER", "MALE", "41", "0", belt), (passenger, "FEMALE", "07", "0", belt)]
    rows += [(passenger, "MALE", "80", "02", "NONE"), ("DRIVER", "FEMALE", "55", "0", "NONE"), ("DRIVER", "FEMALE", "29", "1", belt)]
    unknown = [("DRIVER", "MALE", "121", "1", belt), ("DRIVER", "M", "30", "1", belt), ("DRIVER", "MALE", "30", "1.0", belt)]
    unknown += [("DRIVER", "MALE", "30", "1", "none"), ("PEDESTRIAN", "MALE", "30", "1", "NONE")]
    got = {r["term"]: math.log(r["odds_ratio"]) for r in risks.occupant_death_odds(*_occupants(spark, rows + unknown)).collect()}
    assert set(got) == {"unbelted", "male", "passenger", "age_decades"}

    terms = [
        {"unbelted": r[4] == "NONE", "male": r[1] == "MALE", "passenger": r[0] == passenger, "age_decades": int(r[2]) / 10}
        for r in rows
    ]
    died = [int(r[3]) > 0 for r in rows]

    def left(intercept: float) -> list[float]:
        return [d - 1 / (1 + math.exp(-intercept - sum(got[t] * x[t] for t in got))) for x, d in zip(terms, died)]

    low, high = -50.0, 50.0  # the intercept is not reported, but balances the deaths
    for _ in range(100):
        low, high = ((low + high) / 2, high) if sum(left((low + high) / 2)) > 0 else (low, (low + high) / 2)
    for term, value in got.items():
        assert abs(sum(x[term] * rest for x, rest in zip(terms, left(low))) - value) < 1e-9


def test_no_death_odds_where_nobody_died(spark):
    assert risks.occupant_death_odds(*_occupants(spark, [("DRIVER", "MALE", "30", "0", "NONE")])).count() == 0


def test_phrases_stand_between_other_characters_than_letters_and_digits(spark):
    charges = spark.createDataFrame([("Speeding",), ("speeding\t -  55",), ("na",), (" ",), (None,), ("aa a",), ("é",)], "charge string")
    damages = spark.createDataFrame([("FENCE",), ("Fence ",), ("& X",)], "damaged_property string")
    units = spark.createDataFrame([("BUS", "NONE", "UNKNOWN", None, "AA")], ", ".join(f"{c} string" for c in phrases.UNIT_PHRASES))
    feed = [
        ("1", 1, "a bus"),
        ("1", 2, "speeding -\n55, SPEEDING. Fences fence9 éfence fence"),
        ("2", 1, "AA A AA AA A"),
        ("3", 1, None),
        ("4", 1, "x& x busé NA"),
        ("5", 1, "É & x"),
    ]
    reports = spark.createDataFrame([*feed, feed[1]], "crash_id string, report_version int, narrative string")
    found = phrases.narrative_phrase_matches(reports, phrases.recorded_phrases(charges, units, damages))
    assert sorted(map(tuple, found.collect())) == [
        ("1", "FENCE", 1),
        ("1", "SPEEDING", 2),
        ("1", "SPEEDING - 55", 1),
        ("2", "AA", 3),
        ("2", "AA A", 2),
        ("5", "& X", 1),
        ("5", "É", 1),
    ]


def test_phrases_in_many_groups_and_slices(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASE_CHARS", 5_000)
    monkeypatch.setattr(phrases, "NARRATIVE_CHARS", 50_000)
    root = data_root() / "sf0.001"
    assert_same_rows(runners.narrative_phrase_matches(spark, str(root)), phrases.NARRATIVE_PHRASE_MATCHES_SQL, root)


def test_narratives_are_searched_only_for_phrases_that_can_occur(spark):
    told = spark.createDataFrame([(0, "HIT A FENCE; RAN. É - X"), (1, "RAN AND HIT A TREE")], "slice int, narrative string")
    wanted = ["FENCE", "A FENCE; RAN", "FENCE RAN", "RAN AND HIT", "HIT A", "FENCE; RAN; HIT A TREE", "-", "--", "&", "(É)"]
    sought = phrases.phrases_by_slice(told, spark.createDataFrame([(p,) for p in wanted], "phrase string"))
    assert sorted(map(tuple, sought.collect())) == [
        *[(0, p) for p in ("(É)", "-", "--", "A FENCE; RAN", "FENCE", "HIT A")], (1, "HIT A"), (1, "RAN AND HIT"),
    ]
