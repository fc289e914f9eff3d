"""The analyses against their reference SQL, on generated tables and on odd rows."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root
from roadlens import runners
from roadlens.plans import analyses

CASES = [
    ("male_fatality_crashes", analyses.MALE_FATALITY_CRASHES_SQL, True),
    ("two_wheelers", analyses.TWO_WHEELERS_SQL, False),
    ("top_makes_fatal_no_airbag", analyses.TOP_MAKES_FATAL_NO_AIRBAG_SQL, True),
    ("licensed_hit_and_run", analyses.LICENSED_HIT_AND_RUN_SQL, False),
    ("top_state_non_female", analyses.TOP_STATE_NON_FEMALE_SQL, True),
    ("makes_by_casualty_rank", analyses.MAKES_BY_CASUALTY_RANK_SQL, True),
    ("top_ethnicity_by_body_style", analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL, True),
    ("top_alcohol_zips", analyses.TOP_ALCOHOL_ZIPS_SQL, True),
    ("insured_severe_no_property_damage", analyses.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL, False),
    ("top_speeding_makes", analyses.TOP_SPEEDING_MAKES_SQL, True),
    ("ethnicity_for_body_style", analyses.ETHNICITY_FOR_BODY_STYLE_SQL, False),
    (
        "any_insurance_severe_no_property_damage",
        analyses.ANY_INSURANCE_SEVERE_NO_PROPERTY_DAMAGE_SQL,
        False,
    ),
    ("no_property_damage_units", analyses.NO_PROPERTY_DAMAGE_UNITS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    root = data_root() / folder
    df = getattr(runners, name)(spark, str(root))
    assert_same_rows(df, sql, root, ordered=ordered)
