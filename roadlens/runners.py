"""Runnable jobs: each takes a session and the folder holding the tables.

A runner reads the tables it needs from ``<root>/<name>.parquet``, reduces
them to their distinct rows where its analysis asks for that, and returns the
analysis as a lazy DataFrame.  Runners that write (staging, batch output,
streams, models) put their files in a fresh folder under the session's shared
checkpoint folder (see ``roadlens.workspace``).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import (
    analyses,
    batch,
    graph,
    models,
    phrases,
    private,
    profiles,
    quality,
    reports,
    risks,
    safety,
    sketches,
)
from roadlens.plans.private import PrivacyBudget
from roadlens.schemas import EXTRACT_TABLES, REPORT_TABLE
from roadlens.sources.sinks import read_written, write_table
from roadlens.sources.tables import (
    distinct_extract,
    distinct_rows,
    read_extract,
    read_table,
    stage_tables,
    table_path,
)
from roadlens.streaming import feeds
from roadlens.workspace import new_folder, shared_root


def _distinct(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    tables = distinct_extract(spark, root, names)
    return [tables[n] for n in names]


def male_fatality_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes in which more than two males were killed."""
    (persons,) = _distinct(spark, root, "primary_person")
    return analyses.male_fatality_crashes(persons)


def two_wheelers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct motorcycle units."""
    (units,) = _distinct(spark, root, "units")
    return analyses.two_wheelers(units)


def top_makes_fatal_no_airbag(spark: SparkSession, root: str) -> DataFrame:
    """Top five makes in crashes where a driver died without airbag deployment."""
    persons, units = _distinct(spark, root, "primary_person", "units")
    return analyses.top_makes_fatal_no_airbag(persons, units)


def licensed_hit_and_run(spark: SparkSession, root: str) -> DataFrame:
    """Licensed drivers paired with hit-and-run charges of their crash."""
    persons, charges = _distinct(spark, root, "primary_person", "charges")
    return analyses.licensed_hit_and_run(persons, charges)


def top_state_non_female(spark: SparkSession, root: str) -> DataFrame:
    """Licence state with the most persons not recorded as female."""
    (persons,) = _distinct(spark, root, "primary_person")
    return analyses.top_state_non_female(persons)


def makes_by_casualty_rank(spark: SparkSession, root: str) -> DataFrame:
    """Makes ranked third to fifth by injuries plus deaths."""
    (units,) = _distinct(spark, root, "units")
    return analyses.makes_by_casualty_rank(units)


def top_ethnicity_by_body_style(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent ethnicity per body style over crash-level pairs."""
    persons, units = _distinct(spark, root, "primary_person", "units")
    return analyses.top_ethnicity_by_body_style(persons, units)


def top_alcohol_zips(spark: SparkSession, root: str) -> DataFrame:
    """Top five driver ZIPs by unit-person pairs with an alcohol factor."""
    units, persons = _distinct(spark, root, "units", "primary_person")
    return analyses.top_alcohol_zips(units, persons)


def insured_severe_no_property_damage(spark: SparkSession, root: str) -> DataFrame:
    """Insured, severely damaged units in crashes reporting no property damage."""
    units, damages = _distinct(spark, root, "units", "damages")
    return analyses.insured_severe_no_property_damage(units, damages)


def top_speeding_makes(spark: SparkSession, root: str) -> DataFrame:
    """Top five makes by speeding charges in top-colour, top-state units."""
    units, persons, charges = _distinct(spark, root, "units", "primary_person", "charges")
    shared_root(spark)
    # Read three times: reduced to its distinct rows once, keeping only what the analysis needs.
    listed = units.select("crash_id", "veh_lic_state_id", "veh_color_id", "veh_make_id").checkpoint()
    return analyses.top_speeding_makes(listed, persons, charges)


def ethnicity_for_body_style(spark: SparkSession, root: str) -> DataFrame:
    """Ethnicity counts of persons paired with police motorcycles."""
    persons, units = _distinct(spark, root, "primary_person", "units")
    return analyses.ethnicity_for_body_style(persons, units)


def any_insurance_severe_no_property_damage(spark: SparkSession, root: str) -> DataFrame:
    """As the insured-severe query, for three insurance types."""
    units, damages = _distinct(spark, root, "units", "damages")
    return analyses.any_insurance_severe_no_property_damage(units, damages)


def no_property_damage_units(spark: SparkSession, root: str) -> DataFrame:
    """Units paired with no-damage property notes of their crash."""
    units, damages = _distinct(spark, root, "units", "damages")
    return analyses.no_property_damage_units(units, damages)


def crash_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the ten analyses once over staged tables; rows written per analysis."""
    output = new_folder(spark, "batch")
    return batch.crash_batch_run(spark, read_extract(spark, root), output, fmt="csv")


def headline_report(spark: SparkSession, root: str) -> DataFrame:
    """One headline per batch analysis."""
    tables = distinct_extract(spark, root, ("units", "primary_person", "charges", "damages"))
    return batch.headline_report(stage_tables(spark, tables, new_folder(spark, "staged")))


def load_crash_tables(spark: SparkSession, root: str) -> DataFrame:
    """Check, de-duplicate and stage the six tables; raw and distinct row counts."""
    raw = read_extract(spark, root)
    staged = stage_tables(spark, {n: distinct_rows(df) for n, df in raw.items()}, new_folder(spark, "staged"))
    return quality.load_summary(raw, staged)


def write_table_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct charges as CSV to a fresh folder and read them back."""
    (charges,) = _distinct(spark, root, "charges")
    folder = new_folder(spark, "written")
    write_table(charges, folder, "csv")
    return read_written(spark, folder, "csv")


def validate_crash_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations per table, with offending rows quarantined."""
    folder = new_folder(spark, "validation")
    return quality.validate_crash_tables(
        read_extract(spark, root), quarantine=f"{folder}/quarantine", valid=f"{folder}/valid"
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality profile of every column of the six tables."""
    return quality.column_profile(read_extract(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and conflicting record versions per table."""
    return quality.duplicate_report(read_extract(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose crash has no unit, and units whose crash has no report."""
    reports = read_table(spark, table_path(root, REPORT_TABLE))
    return quality.orphan_rows(distinct_extract(spark, root, EXTRACT_TABLES), reports)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five distinct units rows in column order."""
    units = read_table(spark, table_path(root, "units"))
    return quality.preview(units)


def project_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Units columns 0, 1, 35 and 36 of every distinct row."""
    (units,) = _distinct(spark, root, "units")
    return quality.project_by_position(units)


def except_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Unit (crash, unit number) pairs with no primary person."""
    units = read_table(spark, table_path(root, "units"))
    persons = read_table(spark, table_path(root, "primary_person"))
    return quality.except_distinct(units, persons)


def crash_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-crash counts of units, persons, charges, damage notes, deaths and injuries."""
    units, persons, charges, damages = _distinct(spark, root, "units", "primary_person", "charges", "damages")
    return profiles.crash_summary(units, persons, charges, damages)


def speeding_offences_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Licence states ranked by speeding charges of their holders."""
    charges, persons = _distinct(spark, root, "charges", "primary_person")
    return profiles.speeding_offences_by_state(charges, persons)


def fatality_rate_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Share of units with a death, per make."""
    (units,) = _distinct(spark, root, "units")
    return profiles.fatality_rate_by_make(units)


def airbag_outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and death rate by airbag status and person type."""
    (persons,) = _distinct(spark, root, "primary_person")
    return profiles.airbag_outcome_rates(persons)


def charge_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filings and crashes per normalised individual charge."""
    (charges,) = _distinct(spark, root, "charges")
    return profiles.charge_category_counts(charges)


def contributing_factor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Units citing each contributing factor."""
    (units,) = _distinct(spark, root, "units")
    return profiles.contributing_factor_counts(units)


def damage_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Units by highest damage level."""
    (units,) = _distinct(spark, root, "units")
    return profiles.damage_level_distribution(units)


def top_makes_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Three most frequent makes per plate state."""
    (units,) = _distinct(spark, root, "units")
    return profiles.top_makes_per_state(units)


def make_body_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Unit counts by make and style with subtotals."""
    (units,) = _distinct(spark, root, "units")
    return profiles.make_body_rollup(units)


def repeat_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Valid VINs seen in more than one crash."""
    (units,) = _distinct(spark, root, "units")
    return profiles.repeat_vehicles(units)


def injury_totals_by_plate_state(spark: SparkSession, root: str) -> DataFrame:
    """Injury and death totals per plate state."""
    (units,) = _distinct(spark, root, "units")
    return profiles.injury_totals_by_plate_state(units)


def licence_endorsement_restriction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Endorsement and restriction codes by driver licence class."""
    endorsements, restrictions, persons = _distinct(spark, root, "endorsements", "restrictions", "primary_person")
    return profiles.licence_endorsement_restriction_profile(endorsements, restrictions, persons)


def crashes_without_female_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Licence states ranked by crashes with no female person."""
    (persons,) = _distinct(spark, root, "primary_person")
    return profiles.crashes_without_female_by_state(persons)


def own_unit_ethnicity_by_body_style(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent ethnicity per style, persons matched to their own unit."""
    persons, units = _distinct(spark, root, "primary_person", "units")
    return profiles.own_unit_ethnicity_by_body_style(persons, units)


def alcohol_crashes_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Top driver ZIPs by distinct alcohol crashes."""
    units, persons = _distinct(spark, root, "units", "primary_person")
    return profiles.alcohol_crashes_by_zip(units, persons)


def hit_and_run_vehicles_licensed(spark: SparkSession, root: str) -> DataFrame:
    """Hit-and-run vehicles with a validly licensed driver."""
    units, persons = _distinct(spark, root, "units", "primary_person")
    return profiles.hit_and_run_vehicles_licensed(units, persons)


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, REPORT_TABLE))


def upsert_crash_reports(spark: SparkSession, root: str) -> DataFrame:
    """Merge the report feed into a fresh latest-version table and return its rows."""
    return reports.upsert_crash_reports(spark, _reports(spark, root), new_folder(spark, "latest-reports"))


def monthly_crash_trend(spark: SparkSession, root: str) -> DataFrame:
    """Crashes, fatal crashes and deaths per crash month."""
    (persons,) = _distinct(spark, root, "primary_person")
    return reports.monthly_crash_trend(_reports(spark, root), persons)


def report_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Report delays per crash month."""
    return reports.report_delay_stats(_reports(spark, root))


def crash_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Crashes by day of week and hour."""
    return reports.crash_hour_profile(_reports(spark, root))


def severity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes whose severity changed across report versions."""
    return reports.severity_changes(_reports(spark, root))


def crash_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the person-level fact table by crash month and read it back."""
    persons, units = _distinct(spark, root, "primary_person", "units")
    facts = reports.crash_fact_table(persons, units, _reports(spark, root))
    path = new_folder(spark, "crash-facts")
    reports.write_crash_fact_table(facts, path)
    return reports.read_crash_fact_table(spark, path)


def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's files as a stream, whether it is one file or a folder of them."""
    schema = read_table(spark, table_path(root, name)).schema
    # Streams take a single file only by a pattern.
    return feeds.arriving_files(spark, table_path(root, name, "{parquet}"), schema, "*")


def stream_units_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the units file into a de-duplicated staged table; returns the staged rows."""
    work = new_folder(spark, "units-ingest")
    feeds.run_available(feeds.ingest_units(_stream_of(spark, root, "units"), f"{work}/staged", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/staged")


def stream_report_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream report versions into the latest-version table; returns its rows."""
    work = new_folder(spark, "report-upsert")
    stream = _stream_of(spark, root, REPORT_TABLE)
    feeds.run_available(feeds.upsert_reports(spark, stream, f"{work}/table", f"{work}/checkpoint"))
    return reports.ReportTable(spark, f"{work}/table").read()


def stream_hourly_fatal_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stream fatal report versions into per-hour counts; returns the current counts."""
    work = new_folder(spark, "hourly-fatal")
    for query in feeds.hourly_fatal_reports(spark, _stream_of(spark, root, REPORT_TABLE), work):
        feeds.run_available(query)
    return feeds.hourly_fatal_result(spark, work)


def stream_running_make_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream units into running distinct-row counts per make; returns the current counts."""
    work = new_folder(spark, "make-counts")
    query = feeds.running_make_counts(spark, _stream_of(spark, root, "units"), f"{work}/log", f"{work}/checkpoint")
    feeds.run_available(query)
    return feeds.UpdateLog(spark, f"{work}/log").current(["veh_make_id"])


def stream_fatal_crash_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream report versions into once-per-crash fatal alerts; returns the alerts."""
    work = new_folder(spark, "fatal-alerts")
    stream = _stream_of(spark, root, REPORT_TABLE)
    feeds.run_available(feeds.fatal_crash_alerts(stream, f"{work}/alerts", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/alerts")


def stream_dedup_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stream report versions, forwarding each version once; returns the forwarded rows."""
    work = new_folder(spark, "dedup-reports")
    stream = _stream_of(spark, root, REPORT_TABLE)
    feeds.run_available(feeds.dedup_reports(stream, f"{work}/forwarded", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/forwarded")


def stream_daily_report_volume(spark: SparkSession, root: str) -> DataFrame:
    """Stream report versions into per-day volumes; returns the current volumes."""
    work = new_folder(spark, "daily-volume")
    for query in feeds.daily_report_volume(spark, _stream_of(spark, root, REPORT_TABLE), work):
        feeds.run_available(query)
    return feeds.daily_volume_result(spark, work)


def approx_distinct_vins_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct valid VINs per make."""
    return sketches.approx_distinct_vins_by_make(read_table(spark, table_path(root, "units")))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile age per person type."""
    (persons,) = _distinct(spark, root, "primary_person")
    return sketches.approx_age_quantiles(persons)


def approx_frequent_zips(spark: SparkSession, root: str) -> DataFrame:
    """Driver ZIPs with about one percent or more of persons, in one bounded-memory pass."""
    return sketches.approx_frequent_zips(read_table(spark, table_path(root, "primary_person")))


def sample_units_by_body_style(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable ten-percent sample of distinct units in every body style."""
    (units,) = _distinct(spark, root, "units")
    return sketches.sample_units_by_body_style(units)


def vehicle_linked_crash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Crashes grouped by shared vehicles."""
    shared_root(spark)
    return graph.linked_crash_groups(read_table(spark, table_path(root, "units")))


def unit_fatality_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the unit fatality score, save it, and score the hold-out units."""
    (units,) = _distinct(spark, root, "units")
    return models.unit_fatality_model(units, model_path=new_folder(spark, "fatality-model"))


def crash_severity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Crashes clustered into severity profiles."""
    units, persons = _distinct(spark, root, "units", "primary_person")
    return models.crash_severity_clusters(units, persons)


def helmet_outcomes_for_riders(spark: SparkSession, root: str) -> DataFrame:
    """Deaths among motorcycle riders by helmet use."""
    persons, units = _distinct(spark, root, "primary_person", "units")
    return profiles.helmet_outcomes_for_riders(persons, units)


def county_severity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Crashes and fatal crashes per reporting county."""
    return reports.county_severity_profile(_reports(spark, root))


def road_user_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Units, fatal units and deaths per road-user type."""
    (units,) = _distinct(spark, root, "units")
    return profiles.road_user_outcomes(units)


def age_band_fatality(spark: SparkSession, root: str) -> DataFrame:
    """Persons, deaths and death rate per ten-year age band."""
    (persons,) = _distinct(spark, root, "primary_person")
    return profiles.age_band_fatality(persons)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "crash_reports"))


def restraint_outcomes_by_seat(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and injuries of occupants by seat and restraint use."""
    (persons,) = _distinct(spark, root, "primary_person")
    return safety.restraint_outcomes_by_seat(persons, read_table(spark, table_path(root, "person_restraints")))


def crash_report_history(spark: SparkSession, root: str) -> DataFrame:
    """Report versions with the periods in which they were in effect."""
    return safety.crash_report_history(_feed(spark, root))


def crash_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Cells where crashes cluster more than chance would explain."""
    return safety.crash_hotspots(_feed(spark, root))


def county_crash_surges(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a county had far more crashes than in the year before."""
    return safety.county_crash_surges(_feed(spark, root))


def uncoded_alcohol_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes whose narrative speaks of drink while nothing records it."""
    tables = [read_table(spark, table_path(root, n)) for n in ("units", "primary_person", "charges")]
    return safety.uncoded_alcohol_crashes(_feed(spark, root), *tables)


def public_person_release(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Persons prepared for publication and written to a folder; without a ``secret`` a random one is used and forgotten."""
    (persons,) = _distinct(spark, root, "primary_person")
    path = new_folder(spark, "public-persons")
    safety.public_person_release(persons, secret or secrets.token_hex(32)).write.parquet(path)
    return spark.read.parquet(path)


def high_injury_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every place with casualties, ranked, with the running share."""
    (units,) = _distinct(spark, root, "units")
    return safety.high_injury_locations(units, _feed(spark, root))


def vehicles_seen_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles up to each month and those not seen again, from monthly summaries stored first."""
    path = new_folder(spark, "vehicle-summaries")
    safety.vehicle_summaries(read_table(spark, table_path(root, "units")), _feed(spark, root)).write.parquet(path)
    return safety.vehicles_seen_by_month(spark.read.parquet(path))


def private_casualty_counts(spark: SparkSession, root: str, budget: PrivacyBudget | None = None) -> DataFrame:
    """One noisy release of persons and dead per ZIP area; without a ``budget`` it has one of its own."""
    (persons,) = _distinct(spark, root, "primary_person")
    folder = new_folder(spark, "private-counts")
    release = private.private_casualty_counts(persons, budget or PrivacyBudget(spark, f"{folder}/budget", 1.0))
    release.write.parquet(f"{folder}/release")
    return spark.read.parquet(f"{folder}/release")


def factor_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Contributing factors that occur together in crashes, and how deadly they are."""
    return risks.factor_combinations(read_table(spark, table_path(root, "units")), _feed(spark, root))


def occupant_death_odds(spark: SparkSession, root: str) -> DataFrame:
    """How much riding unbelted raises an occupant's odds of dying, other things being equal."""
    (persons,) = _distinct(spark, root, "primary_person")
    return risks.occupant_death_odds(persons, read_table(spark, table_path(root, "person_restraints")))


def narrative_phrase_matches(spark: SparkSession, root: str) -> DataFrame:
    """Charges, factors, unit types and damaged objects on record that a crash's narrative names."""
    tables = [read_table(spark, table_path(root, n)) for n in ("charges", "units", "damages")]
    return phrases.narrative_phrase_matches(_feed(spark, root), phrases.recorded_phrases(*tables))
