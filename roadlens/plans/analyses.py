"""The crash analyses: ten batch questions and three related notebook queries.

Every function takes tables already reduced to their distinct rows (see
``roadlens.sources.tables.distinct_rows``) and returns a lazy DataFrame;
nothing here triggers a Spark job.  Where a question's wording and the
established computation differ, the docstring states what is computed.

Each analysis has a reference query in DuckDB SQL beside it (``*_SQL``), over
the raw tables registered as views under their own names; the test suite
checks the Spark plans against them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import contains_any, decimal_text, int_text
from roadlens.operators import best_per_group, count_pairs, rank_slice, top_k
from roadlens.schemas import (
    ANY_INSURANCE,
    FULL_LICENCE_TYPES,
    INVALID_LICENCE_TYPES,
    LIABILITY_INSURANCE,
    UNINFORMATIVE_BODY_STYLES,
    UNINFORMATIVE_ETHNICITIES,
    UNITS_COLUMNS,
)

# Damaged-property notes that report no damage (case-sensitive substrings).
NO_DAMAGE_NOTES = ("NO DAMAGE", "NONE")


def male_fatality_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes in which more than two males were killed, with the number killed.

    A person counts when ``prsn_gndr_id`` is exactly ``'MALE'`` and
    ``death_cnt`` is the integer 1.  Ordered by count, descending.
    """
    killed = persons.filter((F.col("prsn_gndr_id") == "MALE") & (int_text("death_cnt") == 1))
    return (
        killed.groupBy("crash_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > more_than)
        .orderBy(F.desc("count"), F.asc("crash_id"))
    )


MALE_FATALITY_CRASHES_SQL = r"""
SELECT crash_id, count(*) AS count
FROM (SELECT DISTINCT * FROM primary_person)
WHERE prsn_gndr_id = 'MALE'
  AND TRY_CAST(NULLIF(regexp_extract(death_cnt, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) = 1
GROUP BY crash_id
HAVING count(*) > 2
ORDER BY count DESC, crash_id
"""


def is_two_wheeler() -> Column:
    return F.col("veh_body_styl_id").contains("MOTORCYCLE")


def two_wheelers(units: DataFrame) -> DataFrame:
    """Units whose body style contains ``MOTORCYCLE`` (case-sensitive).

    Charges are not consulted, so every motorcycle unit counts, booked or not.
    """
    return units.filter(is_two_wheeler())


TWO_WHEELERS_SQL = r"""
SELECT DISTINCT * FROM units WHERE strpos(veh_body_styl_id, 'MOTORCYCLE') > 0
"""


def fatal_no_airbag_make_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    crashes = persons.filter(
        (int_text("death_cnt") == 1)
        & (F.col("prsn_airbag_id") == "NOT DEPLOYED")
        & (F.col("prsn_type_id") == "DRIVER")
    ).select("crash_id").distinct()
    makes = units.select("crash_id", "veh_make_id").distinct().join(crashes, "crash_id", "left_semi")
    return makes.groupBy("veh_make_id").agg(F.count(F.lit(1)).alias("count"))


def top_makes_fatal_no_airbag(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """The k makes in the most crashes where a driver died with the airbag not deployed.

    Each make counts once per qualifying crash.  Units of any body style
    count, and ``'NA'``, ``'UNKNOWN'`` and NULL are makes like any other.
    """
    return top_k(fatal_no_airbag_make_counts(persons, units), "count", "veh_make_id", k).select(
        "veh_make_id"
    )


TOP_MAKES_FATAL_NO_AIRBAG_SQL = r"""
WITH crashes AS (
  SELECT DISTINCT crash_id FROM (SELECT DISTINCT * FROM primary_person)
  WHERE TRY_CAST(NULLIF(regexp_extract(death_cnt, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) = 1
    AND prsn_airbag_id = 'NOT DEPLOYED' AND prsn_type_id = 'DRIVER'
), makes AS (
  SELECT DISTINCT crash_id, veh_make_id FROM units
)
SELECT veh_make_id FROM makes
WHERE crash_id IN (SELECT crash_id FROM crashes)
GROUP BY veh_make_id
ORDER BY count(*) DESC, veh_make_id ASC NULLS LAST
LIMIT 5
"""


def is_hit_and_run() -> Column:
    return F.upper("charge").contains("HIT AND RUN")


def licensed_hit_and_run(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Pairs of licensed drivers and hit-and-run charges filed in the same crash.

    Drivers are distinct (crash, licence type) of ``DRIVER`` persons whose
    licence type is not NULL, ``NA``, ``UNKNOWN`` or ``UNLICENSED`` (so
    ``ID CARD`` counts).  Charges are distinct (crash, charge) whose upper-cased
    text contains ``HIT AND RUN``.  The driver need not be the person charged.
    """
    drivers = (
        persons.filter(
            (F.col("prsn_type_id") == "DRIVER")
            & F.col("drvr_lic_type_id").isNotNull()
            & ~F.col("drvr_lic_type_id").isin(*INVALID_LICENCE_TYPES)
        )
        .select("crash_id", "drvr_lic_type_id")
        .distinct()
    )
    hit_and_run = (
        charges.filter(is_hit_and_run()).select("crash_id", "charge").distinct()
    )
    return drivers.join(hit_and_run, "crash_id", "inner").select("crash_id", "drvr_lic_type_id", "charge")


LICENSED_HIT_AND_RUN_SQL = r"""
WITH drivers AS (
  SELECT DISTINCT crash_id, drvr_lic_type_id FROM primary_person
  WHERE prsn_type_id = 'DRIVER' AND drvr_lic_type_id IS NOT NULL
    AND drvr_lic_type_id NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
), hr AS (
  SELECT DISTINCT crash_id, charge FROM charges WHERE strpos(upper(charge), 'HIT AND RUN') > 0
)
SELECT d.crash_id, d.drvr_lic_type_id, h.charge FROM drivers d JOIN hr h ON d.crash_id = h.crash_id
"""


def non_female_state_counts(persons: DataFrame) -> DataFrame:
    counted = persons.filter(F.col("prsn_gndr_id").isNotNull() & (F.col("prsn_gndr_id") != "FEMALE"))
    return counted.groupBy("drvr_lic_state_id").agg(F.count(F.lit(1)).alias("count"))


def top_state_non_female(persons: DataFrame) -> DataFrame:
    """The driver-licence state with the most persons not recorded as female.

    Counts persons, not crashes: persons count even in crashes that involve
    women.  NULL and ``'NA'`` are states like any other.
    """
    return top_k(non_female_state_counts(persons), "count", "drvr_lic_state_id", 1).select(
        "drvr_lic_state_id"
    )


TOP_STATE_NON_FEMALE_SQL = r"""
SELECT drvr_lic_state_id FROM (SELECT DISTINCT * FROM primary_person)
WHERE prsn_gndr_id IS NOT NULL AND prsn_gndr_id <> 'FEMALE'
GROUP BY drvr_lic_state_id
ORDER BY count(*) DESC, drvr_lic_state_id ASC NULLS LAST
LIMIT 1
"""


def casualty_totals(units: DataFrame) -> DataFrame:
    named = units.filter(F.col("veh_make_id").isNotNull() & (F.col("veh_make_id") != "NA"))
    casualties = decimal_text("tot_injry_cnt") + decimal_text("death_cnt")
    return named.groupBy("veh_make_id").agg(F.sum(casualties).alias("tot_casualties"))


def makes_by_casualty_rank(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by total injuries plus deaths.

    A unit adds ``tot_injry_cnt + death_cnt`` read as decimals; if either is
    missing or not a number it adds nothing.  Makes NULL or ``'NA'`` are left out.
    """
    return rank_slice(casualty_totals(units), "tot_casualties", "veh_make_id", first, last)


MAKES_BY_CASUALTY_RANK_SQL = r"""
SELECT veh_make_id, sum(
    TRY_CAST(NULLIF(regexp_extract(tot_injry_cnt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE)
  + TRY_CAST(NULLIF(regexp_extract(death_cnt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE)
) AS tot_casualties
FROM (SELECT DISTINCT * FROM units)
WHERE veh_make_id IS NOT NULL AND veh_make_id <> 'NA'
GROUP BY veh_make_id
ORDER BY tot_casualties DESC NULLS LAST, veh_make_id ASC NULLS LAST
LIMIT 3 OFFSET 2
"""


def style_ethnicity_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    styles = units.filter(
        F.col("veh_body_styl_id").isNotNull() & ~F.col("veh_body_styl_id").isin(*UNINFORMATIVE_BODY_STYLES)
    ).select("crash_id", "veh_body_styl_id")
    people = persons.filter(
        F.col("prsn_ethnicity_id").isNotNull()
        & ~F.col("prsn_ethnicity_id").isin(*UNINFORMATIVE_ETHNICITIES)
    ).select("crash_id", "prsn_ethnicity_id")
    return count_pairs([styles, people], "crash_id", ["veh_body_styl_id", "prsn_ethnicity_id"])


def best_ethnicity_per_style(counts: DataFrame) -> DataFrame:
    return best_per_group(counts, "veh_body_styl_id", "count", "prsn_ethnicity_id")


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the most frequent ethnicity among persons paired with such units.

    Every person is paired with every unit of the same crash, not only their
    own vehicle.  Uninformative styles and ethnicities are dropped (the style
    ``'OTHER  (EXPLAIN IN NARRATIVE)'`` with two spaces only).  Ties go to the
    smaller ethnicity; rows are ordered by the winning count, then style.
    """
    best = best_ethnicity_per_style(style_ethnicity_counts(persons, units))
    return best.orderBy(F.desc("count"), F.asc("veh_body_styl_id")).select(
        "veh_body_styl_id", "prsn_ethnicity_id"
    )


TOP_ETHNICITY_BY_BODY_STYLE_SQL = r"""
WITH pairs AS (
  SELECT u.veh_body_styl_id, p.prsn_ethnicity_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM units) u JOIN (SELECT DISTINCT * FROM primary_person) p ON u.crash_id = p.crash_id
  WHERE u.veh_body_styl_id IS NOT NULL
    AND u.veh_body_styl_id NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.prsn_ethnicity_id IS NOT NULL AND p.prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY veh_body_styl_id ORDER BY n DESC, prsn_ethnicity_id) AS r FROM pairs
)
SELECT veh_body_styl_id, prsn_ethnicity_id FROM ranked WHERE r = 1 ORDER BY n DESC, veh_body_styl_id
"""


def mentions_alcohol() -> Column:
    return F.col("contrib_factr_1_id").contains("ALCOHOL") | F.col("contrib_factr_2_id").contains("ALCOHOL")


def alcohol_zip_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    alcohol = units.filter(mentions_alcohol()).select("crash_id")
    zips = persons.filter(F.col("drvr_zip").isNotNull()).select("crash_id", "drvr_zip")
    return count_pairs([alcohol, zips], "crash_id", "drvr_zip")


def top_alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The k driver ZIPs with the most unit-person pairs involving an alcohol factor.

    Pairs every unit whose first or second contributing factor contains
    ``ALCOHOL`` (case-sensitive) with every person of the same crash that has
    a ZIP, so other vehicles' drivers count too.  ``contrib_factr_p1_id`` is
    not consulted.  ZIPs stay text as stored.
    """
    return top_k(alcohol_zip_counts(units, persons), "count", "drvr_zip", k)


TOP_ALCOHOL_ZIPS_SQL = r"""
SELECT p.drvr_zip, count(*) AS count
FROM (SELECT DISTINCT * FROM units) u JOIN (SELECT DISTINCT * FROM primary_person) p ON u.crash_id = p.crash_id
WHERE p.drvr_zip IS NOT NULL
  AND (strpos(u.contrib_factr_1_id, 'ALCOHOL') > 0 OR strpos(u.contrib_factr_2_id, 'ALCOHOL') > 0)
GROUP BY p.drvr_zip
ORDER BY count DESC, p.drvr_zip ASC NULLS LAST
LIMIT 5
"""


def is_severely_damaged() -> Column:
    return F.col("veh_dmag_scl_1_id").rlike("[5-9]") | F.col("veh_dmag_scl_2_id").rlike("[5-9]")


def _severe_units_without_property_damage(
    units: DataFrame, damages: DataFrame, insurance: Sequence[str] | None, severe_only: bool
) -> DataFrame:
    notes = damages.filter(contains_any("damaged_property", NO_DAMAGE_NOTES)).select(
        "crash_id", "damaged_property"
    )
    kept = units
    if severe_only:
        kept = kept.filter(is_severely_damaged())
    if insurance is not None:
        kept = kept.filter(F.col("fin_resp_type_id").isin(*insurance))
    # The pairs are the result, so this join is materialised.  Both sides are
    # filtered first; a crash id holding many units (the placeholder) is split
    # across tasks by adaptive skew-join handling rather than landing in one.
    return kept.join(notes, "crash_id", "inner").select(*UNITS_COLUMNS, "damaged_property")


def insured_severe_no_property_damage(
    units: DataFrame, damages: DataFrame, insurance: Sequence[str] = LIABILITY_INSURANCE
) -> DataFrame:
    """Insured units with damage above level four, paired with their crash's no-damage note.

    Needs a damages row saying so: a crash without one yields nothing.  A
    damage label qualifies if it contains any digit 5-9; the note must contain
    ``NO DAMAGE`` or ``NONE`` (case-sensitive); insurance is
    ``PROOF OF LIABILITY INSURANCE`` only.
    """
    return _severe_units_without_property_damage(units, damages, insurance, severe_only=True)


def any_insurance_severe_no_property_damage(
    units: DataFrame, damages: DataFrame, insurance: Sequence[str] = ANY_INSURANCE
) -> DataFrame:
    """As ``insured_severe_no_property_damage``, accepting any of three insurance types."""
    return _severe_units_without_property_damage(units, damages, insurance, severe_only=True)


def no_property_damage_units(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Units paired with their crash's damaged-property notes that report no damage."""
    return _severe_units_without_property_damage(units, damages, None, severe_only=False)


_UNITS_DAMAGE_SELECT = ", ".join(f"u.{c}" for c in UNITS_COLUMNS) + ", d.damaged_property"

INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = f"""
SELECT {_UNITS_DAMAGE_SELECT}
FROM (SELECT DISTINCT * FROM units) u JOIN (SELECT DISTINCT * FROM damages) d ON u.crash_id = d.crash_id
WHERE (strpos(d.damaged_property, 'NO DAMAGE') > 0 OR strpos(d.damaged_property, 'NONE') > 0)
  AND (regexp_matches(u.veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(u.veh_dmag_scl_2_id, '[5-9]'))
  AND u.fin_resp_type_id = 'PROOF OF LIABILITY INSURANCE'
"""

ANY_INSURANCE_SEVERE_NO_PROPERTY_DAMAGE_SQL = f"""
SELECT {_UNITS_DAMAGE_SELECT}
FROM (SELECT DISTINCT * FROM units) u JOIN (SELECT DISTINCT * FROM damages) d ON u.crash_id = d.crash_id
WHERE (strpos(d.damaged_property, 'NO DAMAGE') > 0 OR strpos(d.damaged_property, 'NONE') > 0)
  AND (regexp_matches(u.veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(u.veh_dmag_scl_2_id, '[5-9]'))
  AND u.fin_resp_type_id IN ('PROOF OF LIABILITY INSURANCE', 'INSURANCE BINDER', 'LIABILITY INSURANCE POLICY')
"""

NO_PROPERTY_DAMAGE_UNITS_SQL = f"""
SELECT {_UNITS_DAMAGE_SELECT}
FROM (SELECT DISTINCT * FROM units) u JOIN (SELECT DISTINCT * FROM damages) d ON u.crash_id = d.crash_id
WHERE strpos(d.damaged_property, 'NO DAMAGE') > 0 OR strpos(d.damaged_property, 'NONE') > 0
"""


def plate_state_counts(units: DataFrame) -> DataFrame:
    return units.filter(int_text("veh_lic_state_id").isNull()).groupBy("veh_lic_state_id").agg(F.count(F.lit(1)).alias("n"))


def colour_counts(units: DataFrame) -> DataFrame:
    named = units.filter(F.col("veh_color_id").isNotNull() & (F.col("veh_color_id") != "NA"))
    return named.groupBy("veh_color_id").agg(F.count(F.lit(1)).alias("n"))


def in_top_lists(units: DataFrame, plates: DataFrame, colours: DataFrame, top_states: int, top_colours: int) -> DataFrame:
    """Rows with one of the most frequent plate states and one of the most frequent colours."""
    # Both lists are bounded by their k, so broadcasting them is safe at any scale.
    states = F.broadcast(top_k(plates, "n", "veh_lic_state_id", top_states).select("veh_lic_state_id"))
    listed = F.broadcast(top_k(colours, "n", "veh_color_id", top_colours).select("veh_color_id"))
    return units.join(states, "veh_lic_state_id", "left_semi").join(listed, "veh_color_id", "left_semi")


def is_speeding() -> Column:
    return F.col("charge").contains("SPEED")


def speeding_triples(units: DataFrame, persons: DataFrame, charges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Speeding charge, licensed person and unit of one crash, counted by columns of the unit."""
    speeding = charges.filter(is_speeding()).select("crash_id")
    licensed = persons.filter(F.col("drvr_lic_type_id").isin(*FULL_LICENCE_TYPES)).select("crash_id")
    return count_pairs([speeding, licensed, units.select("crash_id", *by)], "crash_id", by)


def speeding_make_counts(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    top_states: int,
    top_colours: int,
) -> DataFrame:
    listed = in_top_lists(units, plate_state_counts(units), colour_counts(units), top_states, top_colours)
    return speeding_triples(listed, persons, charges, ["veh_make_id"])


def top_speeding_makes(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    top_states: int = 25,
    top_colours: int = 10,
    k: int = 5,
) -> DataFrame:
    """The k makes with the most speeding charge-person-unit triples.

    Units must have one of the ``top_colours`` most frequent colours (NULL and
    ``'NA'`` excluded) and one of the ``top_states`` most frequent plate states
    that are not integers (``'NA'`` qualifies; NULL can take a slot but matches
    nothing).  Charges contain ``SPEED`` (case-sensitive); persons hold a
    driver or commercial licence, whatever their person type.  Makes NULL and
    ``'NA'`` are kept.
    """
    counts = speeding_make_counts(units, persons, charges, top_states, top_colours)
    return top_k(counts, "count", "veh_make_id", k)


TOP_SPEEDING_MAKES_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM units),
states AS (
  SELECT veh_lic_state_id FROM u
  WHERE TRY_CAST(NULLIF(regexp_extract(veh_lic_state_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL
  GROUP BY veh_lic_state_id ORDER BY count(*) DESC, veh_lic_state_id ASC NULLS LAST LIMIT 25
), colours AS (
  SELECT veh_color_id FROM u WHERE veh_color_id IS NOT NULL AND veh_color_id <> 'NA'
  GROUP BY veh_color_id ORDER BY count(*) DESC, veh_color_id ASC NULLS LAST LIMIT 10
)
SELECT u.veh_make_id, count(*) AS count
FROM (SELECT DISTINCT * FROM charges) c
JOIN (SELECT DISTINCT * FROM primary_person) p ON c.crash_id = p.crash_id
JOIN u ON c.crash_id = u.crash_id
WHERE strpos(c.charge, 'SPEED') > 0
  AND p.drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.veh_lic_state_id IN (SELECT veh_lic_state_id FROM states)
  AND u.veh_color_id IN (SELECT veh_color_id FROM colours)
GROUP BY u.veh_make_id
ORDER BY count DESC, u.veh_make_id ASC NULLS LAST
LIMIT 5
"""


def ethnicity_for_body_style(
    persons: DataFrame, units: DataFrame, body_style: str = "POLICE MOTORCYCLE"
) -> DataFrame:
    """Ethnicity counts of persons paired with units of one body style in the same crash.

    ``'NA'``, ``'UNKNOWN'`` and NULL are kept as their own rows.
    """
    styled = units.filter(F.col("veh_body_styl_id") == body_style).select("crash_id")
    people = persons.select("crash_id", "prsn_ethnicity_id")
    return count_pairs([people, styled], "crash_id", "prsn_ethnicity_id")


ETHNICITY_FOR_BODY_STYLE_SQL = r"""
SELECT p.prsn_ethnicity_id, count(*) AS count
FROM (SELECT DISTINCT * FROM primary_person) p JOIN (SELECT DISTINCT * FROM units) u ON p.crash_id = u.crash_id
WHERE u.veh_body_styl_id = 'POLICE MOTORCYCLE'
GROUP BY p.prsn_ethnicity_id
"""
