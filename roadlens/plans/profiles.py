"""Profiles of crashes, vehicles, persons and charges over the de-duplicated extract.

Every function takes tables already reduced to their distinct rows and
returns a lazy DataFrame.  Joins that are only counted are pre-aggregated per
join key first (see ``roadlens.operators.count_pairs``), and per-crash
summaries are built as one union-then-aggregate instead of chained outer
joins, so every query is at most a couple of shuffles, each with a map-side
partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import int_text, normalise_spaces, valid_vin
from roadlens.operators import best_per_group, count_pairs, top_k, top_n_per_group
from roadlens.schemas import (
    FULL_LICENCE_TYPES,
    PLACEHOLDER_CRASH_ID,
    UNINFORMATIVE_BODY_STYLES,
    UNINFORMATIVE_ETHNICITIES,
)

# SQL snippet: the integer in a text value, or NULL (see roadlens.functions.int_text).
_INT = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)"


def _int_sql(column: str) -> str:
    return _INT.format(c=column)


def _ones(test: Column) -> Column:
    return F.count(F.when(test, F.lit(1)))


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash id in any of the four tables, with its row counts and harm.

    ``deaths`` and ``injuries`` sum ``death_cnt`` and ``tot_injry_cnt`` over the
    crash's person rows, counting integer values only.  The four tables are
    unioned into one narrow stream and aggregated once by crash id.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def part(df: DataFrame, rows: str, deaths: Column = zero, injuries: Column = zero) -> DataFrame:
        values = {c: zero for c in ("unit_rows", "person_rows", "charge_rows", "damage_rows")}
        values[rows] = one
        return df.select(
            "crash_id",
            *[v.alias(k) for k, v in values.items()],
            deaths.alias("deaths"),
            injuries.alias("injuries"),
        )

    stream = (
        part(units, "unit_rows")
        .unionByName(
            part(
                persons,
                "person_rows",
                F.coalesce(int_text("death_cnt"), zero),
                F.coalesce(int_text("tot_injry_cnt"), zero),
            )
        )
        .unionByName(part(charges, "charge_rows"))
        .unionByName(part(damages, "damage_rows"))
    )
    return stream.groupBy("crash_id").agg(
        F.sum("unit_rows").alias("unit_rows"),
        F.sum("person_rows").alias("person_rows"),
        F.sum("deaths").alias("deaths"),
        F.sum("injuries").alias("injuries"),
        F.sum("charge_rows").alias("charge_rows"),
        F.sum("damage_rows").alias("damage_rows"),
    )


CRASH_SUMMARY_SQL = f"""
WITH ids AS (
  SELECT crash_id FROM units UNION SELECT crash_id FROM primary_person
  UNION SELECT crash_id FROM charges UNION SELECT crash_id FROM damages
),
u AS (SELECT crash_id, count(*) AS n FROM (SELECT DISTINCT * FROM units) GROUP BY crash_id),
p AS (SELECT crash_id, count(*) AS n, sum(coalesce({_int_sql('death_cnt')}, 0)) AS deaths,
             sum(coalesce({_int_sql('tot_injry_cnt')}, 0)) AS injuries
      FROM (SELECT DISTINCT * FROM primary_person) GROUP BY crash_id),
c AS (SELECT crash_id, count(*) AS n FROM (SELECT DISTINCT * FROM charges) GROUP BY crash_id),
d AS (SELECT crash_id, count(*) AS n FROM (SELECT DISTINCT * FROM damages) GROUP BY crash_id)
SELECT ids.crash_id,
  CAST(coalesce(u.n, 0) AS BIGINT) AS unit_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS person_rows,
  CAST(coalesce(p.deaths, 0) AS BIGINT) AS deaths, CAST(coalesce(p.injuries, 0) AS BIGINT) AS injuries,
  CAST(coalesce(c.n, 0) AS BIGINT) AS charge_rows, CAST(coalesce(d.n, 0) AS BIGINT) AS damage_rows
FROM ids
LEFT JOIN u ON ids.crash_id IS NOT DISTINCT FROM u.crash_id
LEFT JOIN p ON ids.crash_id IS NOT DISTINCT FROM p.crash_id
LEFT JOIN c ON ids.crash_id IS NOT DISTINCT FROM c.crash_id
LEFT JOIN d ON ids.crash_id IS NOT DISTINCT FROM d.crash_id
"""


def speeding_offences_by_state(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Driver-licence states ranked by the number of speeding charges of their holders.

    A charge whose upper-cased text contains ``SPEED`` belongs to the persons
    with the same crash, unit and person number; it counts once per distinct
    non-NULL licence state among them.  Ordered by count, then state.
    """
    speeding = charges.filter(F.upper("charge").contains("SPEED")).select("crash_id", "unit_nbr", "prsn_nbr")
    holders = (
        persons.filter(F.col("drvr_lic_state_id").isNotNull())
        .select("crash_id", "unit_nbr", "prsn_nbr", "drvr_lic_state_id")
        .distinct()
    )
    counts = count_pairs([speeding, holders], ["crash_id", "unit_nbr", "prsn_nbr"], "drvr_lic_state_id")
    return counts.orderBy(F.desc("count"), F.asc("drvr_lic_state_id"))


SPEEDING_OFFENCES_BY_STATE_SQL = """
SELECT p.drvr_lic_state_id, count(*) AS count
FROM (SELECT DISTINCT * FROM charges) c
JOIN (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, drvr_lic_state_id FROM primary_person
      WHERE drvr_lic_state_id IS NOT NULL) p
  ON c.crash_id = p.crash_id AND c.unit_nbr = p.unit_nbr AND c.prsn_nbr = p.prsn_nbr
WHERE strpos(upper(c.charge), 'SPEED') > 0
GROUP BY p.drvr_lic_state_id
ORDER BY count DESC, p.drvr_lic_state_id
"""


def fatality_rate_by_make(units: DataFrame) -> DataFrame:
    """Share of units with at least one death, per make (NULL a group).

    Only units whose ``death_cnt`` is an integer count at all.
    """
    deaths = int_text("death_cnt")
    return (
        units.filter(deaths.isNotNull())
        .groupBy("veh_make_id")
        .agg(F.count(F.lit(1)).alias("units"), _ones(deaths >= 1).alias("fatal_units"))
        .withColumn("fatal_share", F.col("fatal_units") / F.col("units"))
    )


FATALITY_RATE_BY_MAKE_SQL = f"""
SELECT veh_make_id, count(*) AS units, CAST(count_if({_int_sql('death_cnt')} >= 1) AS BIGINT) AS fatal_units,
  CAST(count_if({_int_sql('death_cnt')} >= 1) AS DOUBLE) / count(*) AS fatal_share
FROM (SELECT DISTINCT * FROM units)
WHERE {_int_sql('death_cnt')} IS NOT NULL
GROUP BY veh_make_id
"""


def airbag_outcome_rates(persons: DataFrame) -> DataFrame:
    """Persons, deaths and death rate by airbag status and person type, as stored."""
    return (
        persons.groupBy("prsn_airbag_id", "prsn_type_id")
        .agg(F.count(F.lit(1)).alias("persons"), _ones(int_text("death_cnt") >= 1).alias("dead"))
        .withColumn("death_rate", F.col("dead") / F.col("persons"))
    )


AIRBAG_OUTCOME_RATES_SQL = f"""
SELECT prsn_airbag_id, prsn_type_id, count(*) AS persons, CAST(count_if({_int_sql('death_cnt')} >= 1) AS BIGINT) AS dead,
  CAST(count_if({_int_sql('death_cnt')} >= 1) AS DOUBLE) / count(*) AS death_rate
FROM (SELECT DISTINCT * FROM primary_person)
GROUP BY prsn_airbag_id, prsn_type_id
"""


def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Filings and crashes per individual charge.

    Combined charge texts are split at ``;``; each piece is trimmed, inner
    white space collapsed to one space and upper-cased; empty pieces dropped.
    """
    pieces = charges.filter(F.col("charge").isNotNull()).select(
        "crash_id", F.explode(F.split("charge", ";")).alias("piece")
    )
    normalised = pieces.select("crash_id", F.upper(normalise_spaces("piece")).alias("charge")).filter(
        F.col("charge") != ""
    )
    return normalised.groupBy("charge").agg(
        F.count(F.lit(1)).alias("filings"), F.count_distinct("crash_id").alias("crashes")
    )


CHARGE_CATEGORY_COUNTS_SQL = r"""
WITH pieces AS (
  SELECT crash_id, upper(trim(regexp_replace(piece, '\s+', ' ', 'g'), ' ')) AS charge
  FROM (SELECT crash_id, unnest(string_split(charge, ';')) AS piece
        FROM (SELECT DISTINCT * FROM charges) WHERE charge IS NOT NULL)
)
SELECT charge, count(*) AS filings, count(DISTINCT crash_id) AS crashes
FROM pieces WHERE charge <> '' GROUP BY charge
"""


def contributing_factor_counts(units: DataFrame) -> DataFrame:
    """Units citing each contributing factor over all three factor columns.

    NULL, ``'NA'`` and ``'NONE'`` are not citations; a factor repeated across
    one unit's columns counts once for it.  ``fatal_units`` are those with an
    integer ``death_cnt`` of at least 1.
    """
    factors = F.array_distinct(F.array("contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id"))
    cited = units.select(F.explode(factors).alias("factor"), (int_text("death_cnt") >= 1).alias("fatal"))
    return (
        cited.filter(F.col("factor").isNotNull() & ~F.col("factor").isin("NA", "NONE"))
        .groupBy("factor")
        .agg(F.count(F.lit(1)).alias("units"), _ones(F.col("fatal")).alias("fatal_units"))
    )


CONTRIBUTING_FACTOR_COUNTS_SQL = f"""
WITH u AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM units)),
cited AS (
  SELECT rid, contrib_factr_1_id AS factor, death_cnt FROM u
  UNION SELECT rid, contrib_factr_2_id, death_cnt FROM u
  UNION SELECT rid, contrib_factr_p1_id, death_cnt FROM u
)
SELECT factor, count(*) AS units, CAST(count_if({_int_sql('death_cnt')} >= 1) AS BIGINT) AS fatal_units
FROM cited WHERE factor IS NOT NULL AND factor NOT IN ('NA', 'NONE')
GROUP BY factor
"""


def _damage_level(label: str) -> Column:
    digit = F.regexp_extract(F.col(label), "[1-7]", 0)
    return F.when(digit != "", digit.cast("int"))


def damage_level_distribution(units: DataFrame) -> DataFrame:
    """Units by their highest damage level (first digit 1-7 of either label; NULL if none)."""
    level = F.greatest(_damage_level("veh_dmag_scl_1_id"), _damage_level("veh_dmag_scl_2_id"))
    return units.groupBy(level.alias("damage_level")).agg(F.count(F.lit(1)).alias("units"))


DAMAGE_LEVEL_DISTRIBUTION_SQL = """
SELECT greatest(
    CAST(NULLIF(regexp_extract(veh_dmag_scl_1_id, '[1-7]', 0), '') AS INTEGER),
    CAST(NULLIF(regexp_extract(veh_dmag_scl_2_id, '[1-7]', 0), '') AS INTEGER)) AS damage_level,
  count(*) AS units
FROM (SELECT DISTINCT * FROM units)
GROUP BY 1
"""


def top_makes_per_state(units: DataFrame, n: int = 3) -> DataFrame:
    """The n most frequent makes per plate state, ranked from 1, ties to the smaller make."""
    counts = units.groupBy("veh_lic_state_id", "veh_make_id").agg(F.count(F.lit(1)).alias("units"))
    ranked = top_n_per_group(counts, "veh_lic_state_id", "units", "veh_make_id", n, "rank_in_state")
    return ranked.select("veh_lic_state_id", "rank_in_state", "veh_make_id", "units")


TOP_MAKES_PER_STATE_SQL = """
SELECT veh_lic_state_id, CAST(rank_in_state AS INTEGER) AS rank_in_state, veh_make_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY veh_lic_state_id ORDER BY units DESC, veh_make_id ASC NULLS LAST)
    AS rank_in_state
  FROM (SELECT veh_lic_state_id, veh_make_id, count(*) AS units FROM (SELECT DISTINCT * FROM units) GROUP BY 1, 2)
) WHERE rank_in_state <= 3
"""


def make_body_rollup(units: DataFrame) -> DataFrame:
    """Unit counts per (make, style), per make, and in total, told apart by ``level``."""
    rolled = units.rollup("veh_make_id", "veh_body_styl_id").agg(
        F.count(F.lit(1)).alias("units"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "make_style").when(F.col("gid") == 1, "make").otherwise("total")
    )
    return rolled.select(level.alias("level"), "veh_make_id", "veh_body_styl_id", "units")


MAKE_BODY_ROLLUP_SQL = """
SELECT CASE grouping(veh_make_id, veh_body_styl_id) WHEN 0 THEN 'make_style' WHEN 1 THEN 'make' ELSE 'total' END
    AS level,
  veh_make_id, veh_body_styl_id, count(*) AS units
FROM (SELECT DISTINCT * FROM units)
GROUP BY ROLLUP (veh_make_id, veh_body_styl_id)
"""


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """Valid VINs seen in two or more crashes (the placeholder crash id is not a crash)."""
    sightings = units.filter(valid_vin("vin") & (F.col("crash_id") != PLACEHOLDER_CRASH_ID)).select(
        "vin", "crash_id"
    )
    return (
        sightings.groupBy("vin")
        .agg(
            F.count_distinct("crash_id").alias("crashes"),
            F.min("crash_id").alias("first_crash_id"),
            F.max("crash_id").alias("last_crash_id"),
        )
        .filter(F.col("crashes") >= 2)
    )


REPEAT_VEHICLES_SQL = """
SELECT vin, count(DISTINCT crash_id) AS crashes, min(crash_id) AS first_crash_id, max(crash_id) AS last_crash_id
FROM units
WHERE regexp_full_match(vin, '[0-9A-HJ-NPR-Z]{17}') AND crash_id <> '00000000'
GROUP BY vin HAVING count(DISTINCT crash_id) >= 2
"""


def total(column: str) -> Column:
    """Sum of the integer values of a text column; other values add 0."""
    return F.sum(F.coalesce(int_text(column), F.lit(0)))


def injury_totals_by_plate_state(units: DataFrame) -> DataFrame:
    """Units and injury/death totals per plate state, counting integer values only."""
    return units.groupBy("veh_lic_state_id").agg(
        F.count(F.lit(1)).alias("units"),
        total("incap_injry_cnt").alias("incapacitating"),
        total("nonincap_injry_cnt").alias("non_incapacitating"),
        total("poss_injry_cnt").alias("possible"),
        total("tot_injry_cnt").alias("total_injuries"),
        total("death_cnt").alias("deaths"),
    )


INJURY_TOTALS_BY_PLATE_STATE_SQL = f"""
SELECT veh_lic_state_id, count(*) AS units,
  CAST(sum(coalesce({_int_sql('incap_injry_cnt')}, 0)) AS BIGINT) AS incapacitating,
  CAST(sum(coalesce({_int_sql('nonincap_injry_cnt')}, 0)) AS BIGINT) AS non_incapacitating,
  CAST(sum(coalesce({_int_sql('poss_injry_cnt')}, 0)) AS BIGINT) AS possible,
  CAST(sum(coalesce({_int_sql('tot_injry_cnt')}, 0)) AS BIGINT) AS total_injuries,
  CAST(sum(coalesce({_int_sql('death_cnt')}, 0)) AS BIGINT) AS deaths
FROM (SELECT DISTINCT * FROM units)
GROUP BY veh_lic_state_id
"""


def licence_endorsement_restriction_profile(
    endorsements: DataFrame, restrictions: DataFrame, persons: DataFrame
) -> DataFrame:
    """Endorsement and restriction codes counted by the licence class of the unit's driver.

    Each row matches the ``DRIVER`` persons of the same crash and unit and
    counts once per distinct licence class among them, NULL if none matches.
    Rows are first counted per (crash, unit, code), so the join sees one row
    per distinct code of a unit.
    """
    classes = (
        persons.filter(F.col("prsn_type_id") == "DRIVER")
        .select("crash_id", "unit_nbr", "drvr_lic_cls_id")
        .distinct()
    )

    def profile(df: DataFrame, kind: str, code: str) -> DataFrame:
        per_unit = df.groupBy("crash_id", "unit_nbr", F.col(code).alias("code")).agg(
            F.count(F.lit(1)).alias("n")
        )
        matched = per_unit.join(classes, ["crash_id", "unit_nbr"], "left")
        return matched.groupBy("code", "drvr_lic_cls_id").agg(F.sum("n").alias("rows")).select(
            F.lit(kind).alias("kind"), "code", "drvr_lic_cls_id", "rows"
        )

    return profile(endorsements, "endorsement", "drvr_lic_endors_id").unionByName(
        profile(restrictions, "restriction", "drvr_lic_restric_id")
    )


LICENCE_ENDORSEMENT_RESTRICTION_PROFILE_SQL = """
WITH classes AS (
  SELECT DISTINCT crash_id, unit_nbr, drvr_lic_cls_id FROM primary_person WHERE prsn_type_id = 'DRIVER'
)
SELECT 'endorsement' AS kind, e.drvr_lic_endors_id AS code, c.drvr_lic_cls_id, count(*) AS rows
FROM (SELECT DISTINCT * FROM endorsements) e
LEFT JOIN classes c ON e.crash_id = c.crash_id AND e.unit_nbr = c.unit_nbr
GROUP BY 2, 3
UNION ALL
SELECT 'restriction', r.drvr_lic_restric_id, c.drvr_lic_cls_id, count(*)
FROM (SELECT DISTINCT * FROM restrictions) r
LEFT JOIN classes c ON r.crash_id = c.crash_id AND r.unit_nbr = c.unit_nbr
GROUP BY 2, 3
"""


def crashes_without_female_by_state(persons: DataFrame) -> DataFrame:
    """Licence states ranked by crashes that involve no person recorded exactly ``FEMALE``.

    Each such crash counts once per distinct non-NULL state among its persons.
    """
    female_crashes = persons.filter(F.col("prsn_gndr_id") == "FEMALE").select("crash_id").distinct()
    states = (
        persons.filter(F.col("drvr_lic_state_id").isNotNull())
        .select("crash_id", "drvr_lic_state_id")
        .distinct()
        .join(female_crashes, "crash_id", "left_anti")
    )
    return (
        states.groupBy("drvr_lic_state_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("drvr_lic_state_id"))
    )


CRASHES_WITHOUT_FEMALE_BY_STATE_SQL = """
SELECT drvr_lic_state_id, count(*) AS count
FROM (SELECT DISTINCT crash_id, drvr_lic_state_id FROM primary_person WHERE drvr_lic_state_id IS NOT NULL)
WHERE crash_id NOT IN (SELECT crash_id FROM primary_person WHERE prsn_gndr_id = 'FEMALE')
GROUP BY drvr_lic_state_id
ORDER BY count DESC, drvr_lic_state_id
"""


def own_unit_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the most frequent ethnicity of persons matched to their own unit.

    Persons match units on crash id and unit number, once per distinct unit
    row.  Uninformative styles and ethnicities are dropped; ties go to the
    smaller ethnicity.
    """
    styles = units.filter(
        F.col("veh_body_styl_id").isNotNull() & ~F.col("veh_body_styl_id").isin(*UNINFORMATIVE_BODY_STYLES)
    ).select("crash_id", "unit_nbr", "veh_body_styl_id")
    people = persons.filter(
        F.col("prsn_ethnicity_id").isNotNull()
        & ~F.col("prsn_ethnicity_id").isin(*UNINFORMATIVE_ETHNICITIES)
    ).select("crash_id", "unit_nbr", "prsn_ethnicity_id")
    counts = count_pairs([styles, people], ["crash_id", "unit_nbr"], ["veh_body_styl_id", "prsn_ethnicity_id"])
    return best_per_group(counts, "veh_body_styl_id", "count", "prsn_ethnicity_id")


OWN_UNIT_ETHNICITY_BY_BODY_STYLE_SQL = """
WITH pairs AS (
  SELECT u.veh_body_styl_id, p.prsn_ethnicity_id, count(*) AS count
  FROM (SELECT DISTINCT * FROM units) u
  JOIN (SELECT DISTINCT * FROM primary_person) p ON u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
  WHERE u.veh_body_styl_id IS NOT NULL
    AND u.veh_body_styl_id NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.prsn_ethnicity_id IS NOT NULL AND p.prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2
)
SELECT veh_body_styl_id, prsn_ethnicity_id, count FROM (
  SELECT *, row_number() OVER (PARTITION BY veh_body_styl_id ORDER BY count DESC, prsn_ethnicity_id) AS r FROM pairs
) WHERE r = 1
"""


def alcohol_crashes_by_zip(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The k driver ZIPs with the most distinct crashes where alcohol contributed.

    An alcohol crash has a unit with any factor column containing ``ALCOHOL``
    or ``DRINKING``, ignoring case; each distinct ZIP of a ``DRIVER`` of that
    crash counts the crash once.
    """
    factor_text = F.upper(F.concat_ws("\n", "contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id"))
    alcohol = units.filter(factor_text.contains("ALCOHOL") | factor_text.contains("DRINKING")).select("crash_id").distinct()
    zips = (
        persons.filter((F.col("prsn_type_id") == "DRIVER") & F.col("drvr_zip").isNotNull())
        .select("crash_id", "drvr_zip")
        .distinct()
        .join(alcohol, "crash_id", "left_semi")
    )
    return top_k(zips.groupBy("drvr_zip").agg(F.count(F.lit(1)).alias("count")), "count", "drvr_zip", k)


ALCOHOL_CRASHES_BY_ZIP_SQL = """
WITH alcohol AS (
  SELECT DISTINCT crash_id FROM units
  WHERE strpos(upper(contrib_factr_1_id), 'ALCOHOL') > 0 OR strpos(upper(contrib_factr_1_id), 'DRINKING') > 0
     OR strpos(upper(contrib_factr_2_id), 'ALCOHOL') > 0 OR strpos(upper(contrib_factr_2_id), 'DRINKING') > 0
     OR strpos(upper(contrib_factr_p1_id), 'ALCOHOL') > 0 OR strpos(upper(contrib_factr_p1_id), 'DRINKING') > 0
)
SELECT drvr_zip, count(*) AS count
FROM (SELECT DISTINCT crash_id, drvr_zip FROM primary_person WHERE prsn_type_id = 'DRIVER' AND drvr_zip IS NOT NULL)
WHERE crash_id IN (SELECT crash_id FROM alcohol)
GROUP BY drvr_zip
ORDER BY count DESC, drvr_zip
LIMIT 5
"""


def hit_and_run_vehicles_licensed(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Number of hit-and-run vehicles whose driver held a valid licence, as one row.

    A vehicle is a distinct (crash, unit number) with ``veh_hnr_fl = 'Y'``; it
    counts if a ``DRIVER`` of that unit holds a driver, commercial or
    occupational licence.
    """
    vehicles = units.filter(F.col("veh_hnr_fl") == "Y").select("crash_id", "unit_nbr").distinct()
    licensed = persons.filter(
        (F.col("prsn_type_id") == "DRIVER")
        & F.col("drvr_lic_type_id").isin(*FULL_LICENCE_TYPES, "OCCUPATIONAL")
    ).select("crash_id", "unit_nbr").distinct()
    return vehicles.join(licensed, ["crash_id", "unit_nbr"], "left_semi").agg(F.count(F.lit(1)).alias("vehicles"))


HIT_AND_RUN_VEHICLES_LICENSED_SQL = """
SELECT count(*) AS vehicles FROM (SELECT DISTINCT crash_id, unit_nbr FROM units WHERE veh_hnr_fl = 'Y') v
WHERE EXISTS (
  SELECT 1 FROM primary_person p
  WHERE p.crash_id = v.crash_id AND p.unit_nbr = v.unit_nbr AND p.prsn_type_id = 'DRIVER'
    AND p.drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.', 'OCCUPATIONAL')
)
"""


def helmet_outcomes_for_riders(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Deaths among motorcycle riders by helmet use.

    A rider is a distinct person matched to their own unit (same crash and
    unit number) whose body style contains ``MOTORCYCLE``; a person counts
    once however many distinct rows the unit has.  ``dead`` counts riders
    whose ``death_cnt`` is an integer of at least 1.
    """
    motorcycles = (
        units.filter(F.col("veh_body_styl_id").contains("MOTORCYCLE")).select("crash_id", "unit_nbr").distinct()
    )
    riders = persons.join(motorcycles, ["crash_id", "unit_nbr"], "left_semi")
    return (
        riders.groupBy("prsn_helmet_id")
        .agg(F.count(F.lit(1)).alias("riders"), _ones(int_text("death_cnt") >= 1).alias("dead"))
        .withColumn("death_rate", F.col("dead") / F.col("riders"))
    )


HELMET_OUTCOMES_FOR_RIDERS_SQL = f"""
SELECT prsn_helmet_id, count(*) AS riders, CAST(count_if({_int_sql('death_cnt')} >= 1) AS BIGINT) AS dead,
  CAST(count_if({_int_sql('death_cnt')} >= 1) AS DOUBLE) / count(*) AS death_rate
FROM (SELECT DISTINCT * FROM primary_person) p
WHERE EXISTS (SELECT 1 FROM units u WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
              AND strpos(u.veh_body_styl_id, 'MOTORCYCLE') > 0)
GROUP BY prsn_helmet_id
"""


def road_user_outcomes(units: DataFrame) -> DataFrame:
    """Units, units with a death, and deaths per road-user type (``unit_desc_id`` as stored).

    Pedestrians, cyclists and parked cars are units too; this shows how often
    each kind is involved in a fatal outcome.  Only integer ``death_cnt``
    values count towards deaths.
    """
    deaths = int_text("death_cnt")
    return units.groupBy("unit_desc_id").agg(
        F.count(F.lit(1)).alias("units"),
        _ones(deaths >= 1).alias("fatal_units"),
        F.sum(F.coalesce(deaths, F.lit(0))).alias("deaths"),
    )


ROAD_USER_OUTCOMES_SQL = f"""
SELECT unit_desc_id, count(*) AS units, CAST(count_if({_int_sql('death_cnt')} >= 1) AS BIGINT) AS fatal_units,
  CAST(sum(coalesce({_int_sql('death_cnt')}, 0)) AS BIGINT) AS deaths
FROM (SELECT DISTINCT * FROM units) GROUP BY unit_desc_id
"""


def age_band_fatality(persons: DataFrame, band_years: int = 10) -> DataFrame:
    """Persons, deaths and death rate per age band (0-9, 10-19, ...; NULL for unreadable ages).

    An age is ``prsn_age`` when it is plain digits from 0 to 110; the band is
    its lower bound.
    """
    digits = F.regexp_extract("prsn_age", r"^\s*([0-9]+)\s*$", 1)
    age = F.when(digits != "", digits.try_cast("int"))
    band = F.when(age.between(0, 110), (F.floor(age / band_years) * band_years).cast("int"))
    return (
        persons.groupBy(band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("persons"), _ones(int_text("death_cnt") >= 1).alias("dead"))
        .withColumn("death_rate", F.col("dead") / F.col("persons"))
    )


AGE_BAND_FATALITY_SQL = f"""
WITH p AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(prsn_age, '^\\s*([0-9]+)\\s*$', 1), '') AS INTEGER) AS age
  FROM (SELECT DISTINCT * FROM primary_person)
)
SELECT CASE WHEN age BETWEEN 0 AND 110 THEN CAST(age // 10 * 10 AS INTEGER) END AS age_band,
  count(*) AS persons, CAST(count_if({_int_sql('death_cnt')} >= 1) AS BIGINT) AS dead,
  CAST(count_if({_int_sql('death_cnt')} >= 1) AS DOUBLE) / count(*) AS death_rate
FROM p GROUP BY 1
"""
