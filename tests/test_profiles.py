"""Profile queries against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root
from roadlens import runners
from roadlens.plans import profiles

CASES = [
    ("road_user_outcomes", profiles.ROAD_USER_OUTCOMES_SQL),
    ("age_band_fatality", profiles.AGE_BAND_FATALITY_SQL),
    ("helmet_outcomes_for_riders", profiles.HELMET_OUTCOMES_FOR_RIDERS_SQL),
    ("crash_summary", profiles.CRASH_SUMMARY_SQL),
    ("speeding_offences_by_state", profiles.SPEEDING_OFFENCES_BY_STATE_SQL),
    ("fatality_rate_by_make", profiles.FATALITY_RATE_BY_MAKE_SQL),
    ("airbag_outcome_rates", profiles.AIRBAG_OUTCOME_RATES_SQL),
    ("charge_category_counts", profiles.CHARGE_CATEGORY_COUNTS_SQL),
    ("contributing_factor_counts", profiles.CONTRIBUTING_FACTOR_COUNTS_SQL),
    ("damage_level_distribution", profiles.DAMAGE_LEVEL_DISTRIBUTION_SQL),
    ("top_makes_per_state", profiles.TOP_MAKES_PER_STATE_SQL),
    ("make_body_rollup", profiles.MAKE_BODY_ROLLUP_SQL),
    ("repeat_vehicles", profiles.REPEAT_VEHICLES_SQL),
    ("injury_totals_by_plate_state", profiles.INJURY_TOTALS_BY_PLATE_STATE_SQL),
    ("licence_endorsement_restriction_profile", profiles.LICENCE_ENDORSEMENT_RESTRICTION_PROFILE_SQL),
    ("crashes_without_female_by_state", profiles.CRASHES_WITHOUT_FEMALE_BY_STATE_SQL),
    ("own_unit_ethnicity_by_body_style", profiles.OWN_UNIT_ETHNICITY_BY_BODY_STYLE_SQL),
    ("alcohol_crashes_by_zip", profiles.ALCOHOL_CRASHES_BY_ZIP_SQL),
    ("hit_and_run_vehicles_licensed", profiles.HIT_AND_RUN_VEHICLES_LICENSED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    root = data_root() / folder
    df = getattr(runners, name)(spark, str(root))
    assert_same_rows(df, sql, root)
