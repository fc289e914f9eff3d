"""The batch run: ten analyses over shared, de-duplicated tables, and their headlines."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import ordered_join, rank_slice, top_k
from roadlens.plans import analyses
from roadlens.sources.sinks import read_written, write_table
from roadlens.sources.tables import distinct_rows, require_columns, stage_tables

# The ten batch analyses, in run order.
BATCH_ANALYSES = (
    "male_fatality_crashes",
    "two_wheelers",
    "top_makes_fatal_no_airbag",
    "licensed_hit_and_run",
    "top_state_non_female",
    "makes_by_casualty_rank",
    "top_ethnicity_by_body_style",
    "top_alcohol_zips",
    "insured_severe_no_property_damage",
    "top_speeding_makes",
)


def ten_analyses(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten batch analyses over de-duplicated tables, keyed by name, in run order."""
    units = tables["units"]
    persons = tables["primary_person"]
    charges = tables["charges"]
    damages = tables["damages"]
    return {
        "male_fatality_crashes": analyses.male_fatality_crashes(persons),
        "two_wheelers": analyses.two_wheelers(units),
        "top_makes_fatal_no_airbag": analyses.top_makes_fatal_no_airbag(persons, units),
        "licensed_hit_and_run": analyses.licensed_hit_and_run(persons, charges),
        "top_state_non_female": analyses.top_state_non_female(persons),
        "makes_by_casualty_rank": analyses.makes_by_casualty_rank(units),
        "top_ethnicity_by_body_style": analyses.top_ethnicity_by_body_style(persons, units),
        "top_alcohol_zips": analyses.top_alcohol_zips(units, persons),
        "insured_severe_no_property_damage": analyses.insured_severe_no_property_damage(units, damages),
        "top_speeding_makes": analyses.top_speeding_makes(units, persons, charges),
    }


def output_paths(output_root: str, overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """One output folder per analysis; refuses two analyses sharing a folder."""
    paths = {name: f"{output_root.rstrip('/')}/{name}" for name in BATCH_ANALYSES}
    paths.update(overrides or {})
    seen: dict[str, str] = {}
    for name, path in paths.items():
        key = path.rstrip("/")
        if key in seen:
            raise ValueError(f"analyses {seen[key]!r} and {name!r} share the output path {path!r}")
        seen[key] = name
    return paths


def crash_batch_run(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_root: str,
    fmt: str = "csv",
    staging: str | None = None,
    paths: Mapping[str, str] | None = None,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Load, de-duplicate once, run the ten analyses and write each to its own folder.

    ``tables`` are the six extract tables as read.  Each is checked for its
    required columns, reduced to its distinct rows and staged as Parquet under
    ``staging`` (default ``<output_root>/_staged``); all ten analyses then read
    the staged copies, so the de-duplication shuffles run once.  Every
    analysis replaces its folder's previous output; CSV output gets a header,
    also when empty.  Up to ``concurrent_writes`` outputs are written at
    once.  Returns ``(analysis, rows_written)``, counted from what was
    written.
    """
    targets = output_paths(output_root, paths)
    checked = {name: require_columns(name, df) for name, df in tables.items()}
    staged = stage_tables(
        spark,
        {name: distinct_rows(df) for name, df in checked.items()},
        staging or f"{output_root.rstrip('/')}/_staged",
    )
    results = ten_analyses(staged)
    # The ten writes are independent jobs; submitting them from a few threads
    # lets small top-k jobs run beside the large ones instead of queueing.
    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        list(pool.map(lambda name: write_table(results[name], targets[name], fmt), results))
    counts = []
    for name in results:
        written = read_written(spark, targets[name], fmt)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("analysis"), "rows_written"
        ))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def by_count(key: str) -> list[str]:
    """SQL order of a count ranking: count descending, then key ascending, NULLs last."""
    return ["`count` DESC NULLS LAST", f"`{key}` ASC NULLS LAST"]


def _headline(name: str, source: DataFrame, value) -> DataFrame:
    return source.agg(value.alias("value")).select(F.lit(name).alias("analysis"), "value")


def counted_analyses(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What each analysis counts or lists, before anything is ranked or cut to the best few."""
    units, persons = tables["units"], tables["primary_person"]
    charges, damages = tables["charges"], tables["damages"]
    return {
        "male_fatality_crashes": analyses.male_fatality_crashes(persons),
        "two_wheelers": analyses.two_wheelers(units),
        "top_makes_fatal_no_airbag": analyses.fatal_no_airbag_make_counts(persons, units),
        "licensed_hit_and_run": analyses.licensed_hit_and_run(persons, charges),
        "top_state_non_female": analyses.non_female_state_counts(persons),
        "makes_by_casualty_rank": analyses.casualty_totals(units),
        "top_ethnicity_by_body_style": analyses.style_ethnicity_counts(persons, units),
        "top_alcohol_zips": analyses.alcohol_zip_counts(units, persons),
        "insured_severe_no_property_damage": analyses.insured_severe_no_property_damage(units, damages),
        "top_speeding_makes": analyses.speeding_make_counts(units, persons, charges, 25, 10),
    }


def ranked_analyses(counted: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The results of ``counted_analyses`` as the batch ranks them, with the measures they are ranked by."""
    best = analyses.best_ethnicity_per_style(counted["top_ethnicity_by_body_style"])
    return {
        **counted,
        "top_makes_fatal_no_airbag": top_k(counted["top_makes_fatal_no_airbag"], "count", "veh_make_id", 5),
        "top_state_non_female": top_k(counted["top_state_non_female"], "count", "drvr_lic_state_id", 1),
        "makes_by_casualty_rank": rank_slice(counted["makes_by_casualty_rank"], "tot_casualties", "veh_make_id", 3, 5),
        "top_ethnicity_by_body_style": best.orderBy(F.desc("count"), F.asc("veh_body_styl_id")),
        "top_alcohol_zips": top_k(counted["top_alcohol_zips"], "count", "drvr_zip", 5),
        "top_speeding_makes": top_k(counted["top_speeding_makes"], "count", "veh_make_id", 5),
    }


def headline_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The one-line headline of each of the ten analyses, as ``(analysis, value)``.

    Row counts for male_fatality_crashes, two_wheelers and
    licensed_hit_and_run; distinct crashes for
    insured_severe_no_property_damage; the other six give their ranked
    members joined in rank order (``','`` for ZIPs, ``', '`` otherwise),
    NULL members left out and an empty list as ``''``.
    """
    return headlines(ranked_analyses(counted_analyses(tables)))


def headlines(ranked: Mapping[str, DataFrame]) -> DataFrame:
    """The headlines of ``headline_report`` from the ranked results."""
    pair = F.concat("veh_body_styl_id", F.lit(": "), "prsn_ethnicity_id").alias("pair")
    members = {
        "top_makes_fatal_no_airbag": ordered_join("veh_make_id", ", ", by_count("veh_make_id")),
        "top_state_non_female": ordered_join("drvr_lic_state_id", ", ", by_count("drvr_lic_state_id")),
        "makes_by_casualty_rank": ordered_join(
            "veh_make_id", ", ", ["`tot_casualties` DESC NULLS LAST", "`veh_make_id` ASC NULLS LAST"]
        ),
        "top_ethnicity_by_body_style": ordered_join("pair", ", ", by_count("veh_body_styl_id")),
        "top_alcohol_zips": ordered_join("drvr_zip", ",", by_count("drvr_zip")),
        "insured_severe_no_property_damage": F.count_distinct("crash_id").cast("string"),
        "top_speeding_makes": ordered_join("veh_make_id", ", ", by_count("veh_make_id")),
    }
    sources = {**ranked, "top_ethnicity_by_body_style": ranked["top_ethnicity_by_body_style"].select("veh_body_styl_id", "count", pair)}
    parts = [_headline(name, sources[name], members.get(name, F.count(F.lit(1)).cast("string"))) for name in BATCH_ANALYSES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_BATCH_SQL = {
    "male_fatality_crashes": analyses.MALE_FATALITY_CRASHES_SQL,
    "two_wheelers": analyses.TWO_WHEELERS_SQL,
    "top_makes_fatal_no_airbag": analyses.TOP_MAKES_FATAL_NO_AIRBAG_SQL,
    "licensed_hit_and_run": analyses.LICENSED_HIT_AND_RUN_SQL,
    "top_state_non_female": analyses.TOP_STATE_NON_FEMALE_SQL,
    "makes_by_casualty_rank": analyses.MAKES_BY_CASUALTY_RANK_SQL,
    "top_ethnicity_by_body_style": analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL,
    "top_alcohol_zips": analyses.TOP_ALCOHOL_ZIPS_SQL,
    "insured_severe_no_property_damage": analyses.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL,
    "top_speeding_makes": analyses.TOP_SPEEDING_MAKES_SQL,
}

CRASH_BATCH_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM ({sql})"
    for name, sql in _BATCH_SQL.items()
)

_INT_DEATH = r"TRY_CAST(NULLIF(regexp_extract(death_cnt, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)"

HEADLINE_REPORT_SQL = f"""
SELECT 'male_fatality_crashes' AS analysis, CAST(count(*) AS VARCHAR) AS value FROM ({analyses.MALE_FATALITY_CRASHES_SQL})
UNION ALL SELECT 'two_wheelers', CAST(count(*) AS VARCHAR) FROM ({analyses.TWO_WHEELERS_SQL})
UNION ALL SELECT 'top_makes_fatal_no_airbag',
  coalesce(string_agg(veh_make_id, ', ' ORDER BY n DESC, veh_make_id ASC NULLS LAST), '') FROM (
    SELECT veh_make_id, count(*) AS n FROM (SELECT DISTINCT crash_id, veh_make_id FROM units)
    WHERE crash_id IN (SELECT crash_id FROM primary_person WHERE {_INT_DEATH} = 1
                       AND prsn_airbag_id = 'NOT DEPLOYED' AND prsn_type_id = 'DRIVER')
    GROUP BY veh_make_id ORDER BY n DESC, veh_make_id ASC NULLS LAST LIMIT 5)
UNION ALL SELECT 'licensed_hit_and_run', CAST(count(*) AS VARCHAR) FROM ({analyses.LICENSED_HIT_AND_RUN_SQL})
UNION ALL SELECT 'top_state_non_female', coalesce(string_agg(drvr_lic_state_id, ', '), '') FROM (
    SELECT drvr_lic_state_id FROM (SELECT DISTINCT * FROM primary_person)
    WHERE prsn_gndr_id IS NOT NULL AND prsn_gndr_id <> 'FEMALE'
    GROUP BY drvr_lic_state_id ORDER BY count(*) DESC, drvr_lic_state_id ASC NULLS LAST LIMIT 1)
UNION ALL SELECT 'makes_by_casualty_rank',
  coalesce(string_agg(veh_make_id, ', ' ORDER BY tot_casualties DESC NULLS LAST, veh_make_id ASC NULLS LAST), '')
  FROM ({analyses.MAKES_BY_CASUALTY_RANK_SQL})
UNION ALL SELECT 'top_ethnicity_by_body_style',
  coalesce(string_agg(veh_body_styl_id || ': ' || prsn_ethnicity_id, ', ' ORDER BY n DESC, veh_body_styl_id), '') FROM (
    SELECT veh_body_styl_id, prsn_ethnicity_id, n FROM (
      SELECT *, row_number() OVER (PARTITION BY veh_body_styl_id ORDER BY n DESC, prsn_ethnicity_id) AS r FROM (
        SELECT u.veh_body_styl_id, p.prsn_ethnicity_id, count(*) AS n
        FROM (SELECT DISTINCT * FROM units) u JOIN (SELECT DISTINCT * FROM primary_person) p ON u.crash_id = p.crash_id
        WHERE u.veh_body_styl_id IS NOT NULL
          AND u.veh_body_styl_id NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
          AND p.prsn_ethnicity_id IS NOT NULL AND p.prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
        GROUP BY 1, 2))
    WHERE r = 1)
UNION ALL SELECT 'top_alcohol_zips',
  coalesce(string_agg(drvr_zip, ',' ORDER BY count DESC, drvr_zip ASC NULLS LAST), '') FROM ({analyses.TOP_ALCOHOL_ZIPS_SQL})
UNION ALL SELECT 'insured_severe_no_property_damage', CAST(count(DISTINCT crash_id) AS VARCHAR)
  FROM ({analyses.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL})
UNION ALL SELECT 'top_speeding_makes',
  coalesce(string_agg(veh_make_id, ', ' ORDER BY count DESC, veh_make_id ASC NULLS LAST), '')
  FROM ({analyses.TOP_SPEEDING_MAKES_SQL})
"""
