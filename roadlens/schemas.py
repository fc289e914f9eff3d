"""Table names, column layouts and the code lists the analyses filter on.

All extract columns are text.  Column names are handled in lower case; the
loaders lower-case whatever case the source header uses.
"""

from __future__ import annotations

# The six extract tables the batch loads, in load order.
EXTRACT_TABLES = (
    "units",
    "primary_person",
    "charges",
    "damages",
    "endorsements",
    "restrictions",
)

# The crash-report feed (one row per report version).
REPORT_TABLE = "crash_reports"

# Units columns in source-file order; positions matter for project_by_position.
UNITS_COLUMNS = (
    "crash_id",
    "unit_nbr",
    "unit_desc_id",
    "veh_parked_fl",
    "veh_hnr_fl",
    "veh_lic_state_id",
    "vin",
    "veh_mod_year",
    "veh_color_id",
    "veh_make_id",
    "veh_mod_id",
    "veh_body_styl_id",
    "emer_respndr_fl",
    "ownr_zip",
    "fin_resp_proof_id",
    "fin_resp_type_id",
    "veh_dmag_area_1_id",
    "veh_dmag_scl_1_id",
    "force_dir_1_id",
    "veh_dmag_area_2_id",
    "veh_dmag_scl_2_id",
    "force_dir_2_id",
    "veh_inventoried_fl",
    "veh_transp_name",
    "veh_transp_dest",
    "contrib_factr_1_id",
    "contrib_factr_2_id",
    "contrib_factr_p1_id",
    "veh_trvl_dir_id",
    "first_harm_evt_inv_id",
    "incap_injry_cnt",
    "nonincap_injry_cnt",
    "poss_injry_cnt",
    "non_injry_cnt",
    "unkn_injry_cnt",
    "tot_injry_cnt",
    "death_cnt",
)

PERSON_COLUMNS = (
    "crash_id",
    "unit_nbr",
    "prsn_nbr",
    "prsn_type_id",
    "prsn_occpnt_pos_id",
    "prsn_injry_sev_id",
    "prsn_age",
    "prsn_ethnicity_id",
    "prsn_gndr_id",
    "prsn_airbag_id",
    "prsn_helmet_id",
    "prsn_alc_rslt_id",
    "death_cnt",
    "tot_injry_cnt",
    "drvr_lic_type_id",
    "drvr_lic_state_id",
    "drvr_lic_cls_id",
    "drvr_zip",
)

CHARGE_COLUMNS = ("crash_id", "unit_nbr", "prsn_nbr", "charge", "citation_nbr")
DAMAGE_COLUMNS = ("crash_id", "damaged_property")
ENDORSEMENT_COLUMNS = ("crash_id", "unit_nbr", "drvr_lic_endors_id")
RESTRICTION_COLUMNS = ("crash_id", "unit_nbr", "drvr_lic_restric_id")

REPORT_COLUMNS = (
    "crash_id",
    "crash_date",
    "crash_time",
    "crash_sev_id",
    "rpt_city_nm",
    "rpt_cnty_id",
    "latitude",
    "longitude",
    "narrative",
    "report_version",
    "reported_at",
)

# Columns each extract table must have before any analysis runs.
REQUIRED_COLUMNS = {
    "units": (
        "crash_id",
        "unit_nbr",
        "veh_make_id",
        "veh_body_styl_id",
        "tot_injry_cnt",
        "death_cnt",
    ),
    "primary_person": ("crash_id", "prsn_gndr_id", "death_cnt", "drvr_zip"),
    "charges": ("crash_id", "charge"),
    "damages": ("crash_id", "damaged_property"),
    "endorsements": ("crash_id",),
    "restrictions": ("crash_id",),
}

# Crash id given to unit records that could not be matched to a crash.
PLACEHOLDER_CRASH_ID = "00000000"

# Body styles that say nothing about the vehicle; note the two spaces in the
# last one, which is how the source spells it.
UNINFORMATIVE_BODY_STYLES = (
    "NA",
    "UNKNOWN",
    "NOT REPORTED",
    "OTHER  (EXPLAIN IN NARRATIVE)",
)

# Ethnicity codes that say nothing about the person.
UNINFORMATIVE_ETHNICITIES = ("NA", "UNKNOWN")

# Licence types that do not make a driver licensed.
INVALID_LICENCE_TYPES = ("NA", "UNKNOWN", "UNLICENSED")

# Licence types accepted as a full driving licence.
FULL_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Financial-responsibility types accepted as insurance.
LIABILITY_INSURANCE = ("PROOF OF LIABILITY INSURANCE",)
ANY_INSURANCE = (
    "PROOF OF LIABILITY INSURANCE",
    "INSURANCE BINDER",
    "LIABILITY INSURANCE POLICY",
)

# Placeholder codes counted by the column profile.
PLACEHOLDER_CODES = ("NA", "UNKNOWN", "NOT REPORTED")
