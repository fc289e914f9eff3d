"""Checks and profiles of the raw extract: rules, duplicates, orphans, column profiles.

These read the tables as delivered, duplicates included, unless stated
otherwise, and compute each measure with one aggregate pass per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import row_digest
from roadlens.schemas import (
    CHARGE_COLUMNS,
    DAMAGE_COLUMNS,
    ENDORSEMENT_COLUMNS,
    PERSON_COLUMNS,
    PLACEHOLDER_CODES,
    RESTRICTION_COLUMNS,
    UNITS_COLUMNS,
)
from roadlens.sources.tables import distinct_rows
from roadlens.workspace import new_folder

# Record key of each extract table, used to find conflicting versions.
RECORD_KEYS = {
    "units": ("crash_id", "unit_nbr"),
    "primary_person": ("crash_id", "unit_nbr", "prsn_nbr"),
    "charges": ("crash_id", "unit_nbr", "prsn_nbr", "charge"),
    "damages": ("crash_id", "damaged_property"),
    "endorsements": ("crash_id", "unit_nbr"),
    "restrictions": ("crash_id", "unit_nbr"),
}

# Count columns that must hold digits, NULL or 'NA', per table.
COUNT_COLUMNS = {
    "units": ("tot_injry_cnt", "death_cnt"),
    "primary_person": ("death_cnt",),
}


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _count_if(test: Column) -> Column:
    return F.count(F.when(test, F.lit(1)))


def load_summary(raw: Mapping[str, DataFrame], distinct: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, raw_rows, distinct_rows)`` per table."""
    parts = []
    for name, df in raw.items():
        distinct_count = distinct[name].agg(F.count(F.lit(1))).scalar()
        parts.append(
            df.agg(F.count(F.lit(1)).alias("raw_rows")).select(
                F.lit(name).alias("table_name"), "raw_rows", distinct_count.alias("distinct_rows")
            )
        )
    return _union(parts)


def _rule_flags(name: str, df: DataFrame, orphan_crashes: DataFrame | None) -> DataFrame:
    crash = F.col("crash_id")
    flagged = df.withColumn("bad_crash_id", ~F.coalesce(crash.rlike(r"^[0-9]{1,12}\z"), F.lit(False)))
    flagged = flagged.withColumn("placeholder_crash", F.coalesce(crash.rlike(r"^0+\z"), F.lit(False)))
    columns = COUNT_COLUMNS.get(name, ())
    if columns:
        bad = [
            F.coalesce((F.col(c) != "NA") & ~F.col(c).rlike(r"^[0-9]+\z"), F.lit(False)) for c in columns
        ]
        flagged = flagged.withColumn("bad_count", reduce(lambda a, b: a | b, bad))
    if orphan_crashes is not None:
        flagged = flagged.join(orphan_crashes.withColumn("_listed", F.lit(True)), "crash_id", "left")
        flagged = flagged.withColumn("orphan", crash.isNull() | F.col("_listed").isNotNull()).drop("_listed")
    return flagged


def _rules_of(name: str, is_units: bool) -> list[str]:
    rules = ["bad_crash_id", "placeholder_crash"]
    if name in COUNT_COLUMNS:
        rules.append("bad_count")
    rules.append("exact_duplicate")
    if not is_units:
        rules.append("orphan")
    return rules


def validate_crash_tables(
    raw: Mapping[str, DataFrame], quarantine: str | None = None, valid: str | None = None
) -> DataFrame:
    """Violations per table and rule, with the offending rows quarantined.

    Rules: ``bad_crash_id`` (not 1-12 ASCII digits), ``placeholder_crash``
    (only zeros), ``bad_count`` (a count column that is not NULL, ``'NA'`` or
    plain digits; units and primary_person), ``exact_duplicate`` (repeats of
    an earlier identical row) and ``orphan`` (no units row shares the crash
    id; all tables but units).  When ``quarantine`` is given, each table's
    violating rows are written there with their rule, repeats as one row with
    an ``extra_copies`` count.  When ``valid`` is given, the rows that break
    no rule are written there for loading, repeats once.
    """
    spark = raw["units"].sparkSession
    folder = new_folder(spark, "checked")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # Only the ids of crashes without units are looked up in whole rows. They are few as a rule, and their number is known once stored.
    crashes = reduce(DataFrame.union, [df.select("crash_id") for name, df in raw.items() if name != "units"])
    orphan_crashes = stored("orphan_crashes", crashes.filter("crash_id IS NOT NULL").distinct().join(raw["units"], "crash_id", "left_anti"))

    def checked(name: str) -> DataFrame:
        counted = raw[name].groupBy(*raw[name].columns).agg(F.count(F.lit(1)).alias("_copies"))
        return stored(name, _rule_flags(name, counted, None if name == "units" else orphan_crashes))

    parts = []
    for name in raw:
        is_units = name == "units"
        # Distinct rows, their counts and the rules they break; everything else follows from these.
        flagged = checked(name)
        rules = _rules_of(name, is_units)
        row_rules = [r for r in rules if r != "exact_duplicate"]
        violations = {r: F.when(F.col(r), F.col("_copies")) for r in row_rules} | {"exact_duplicate": F.col("_copies") - 1}
        summary = flagged.agg(*[F.coalesce(F.sum(violations[r]), F.lit(0)).alias(r) for r in rules])
        stacked = summary.select(
            F.explode(
                F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])
            ).alias("v")
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), "v.rule", "v.violations"))
        columns = raw[name].columns
        if quarantine is not None:
            _quarantine(name, columns, flagged, row_rules, f"{quarantine.rstrip('/')}/{name}")
        if valid is not None:
            broken = reduce(lambda a, b: a | b, [F.col(r) for r in row_rules])
            flagged.filter(~broken).select(*columns).write.mode("overwrite").parquet(f"{valid.rstrip('/')}/{name}")
    return _union(parts)


def _quarantine(name: str, columns: list[str], flagged: DataFrame, row_rules: list[str], path: str) -> None:
    rule_array = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in row_rules]), lambda x: x.isNotNull()
    )
    broken = reduce(lambda a, b: a | b, [F.col(r) for r in row_rules])
    by_rule = (
        flagged.filter(broken).select(*columns, "_copies", F.explode(rule_array).alias("rule"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
        .select(*columns, "rule", F.lit(None).cast("bigint").alias("extra_copies"))
    )
    repeats = flagged.filter("_copies > 1").select(
        *columns, F.lit("exact_duplicate").alias("rule"), (F.col("_copies") - 1).alias("extra_copies")
    )
    out = by_rule.unionByName(repeats).withColumn("table_name", F.lit(name))
    out.write.mode("overwrite").parquet(path)


VALIDATE_CRASH_TABLES_SQL = r"""
WITH unit_ids AS (SELECT DISTINCT crash_id FROM units WHERE crash_id IS NOT NULL),
flags AS (
  SELECT 'units' AS table_name,
    NOT coalesce(regexp_full_match(crash_id, '[0-9]{1,12}'), false) AS bad_crash_id,
    coalesce(regexp_full_match(crash_id, '0+'), false) AS placeholder_crash,
    (tot_injry_cnt IS NOT NULL AND tot_injry_cnt <> 'NA' AND NOT regexp_full_match(tot_injry_cnt, '[0-9]+'))
      OR (death_cnt IS NOT NULL AND death_cnt <> 'NA' AND NOT regexp_full_match(death_cnt, '[0-9]+')) AS bad_count,
    false AS orphan
  FROM units
  UNION ALL
  SELECT 'primary_person', NOT coalesce(regexp_full_match(crash_id, '[0-9]{1,12}'), false),
    coalesce(regexp_full_match(crash_id, '0+'), false),
    death_cnt IS NOT NULL AND death_cnt <> 'NA' AND NOT regexp_full_match(death_cnt, '[0-9]+'),
    coalesce(crash_id NOT IN (SELECT crash_id FROM unit_ids), true)
  FROM primary_person
  UNION ALL
  SELECT 'charges', NOT coalesce(regexp_full_match(crash_id, '[0-9]{1,12}'), false),
    coalesce(regexp_full_match(crash_id, '0+'), false), false, coalesce(crash_id NOT IN (SELECT crash_id FROM unit_ids), true)
  FROM charges
  UNION ALL
  SELECT 'damages', NOT coalesce(regexp_full_match(crash_id, '[0-9]{1,12}'), false),
    coalesce(regexp_full_match(crash_id, '0+'), false), false, coalesce(crash_id NOT IN (SELECT crash_id FROM unit_ids), true)
  FROM damages
  UNION ALL
  SELECT 'endorsements', NOT coalesce(regexp_full_match(crash_id, '[0-9]{1,12}'), false),
    coalesce(regexp_full_match(crash_id, '0+'), false), false, coalesce(crash_id NOT IN (SELECT crash_id FROM unit_ids), true)
  FROM endorsements
  UNION ALL
  SELECT 'restrictions', NOT coalesce(regexp_full_match(crash_id, '[0-9]{1,12}'), false),
    coalesce(regexp_full_match(crash_id, '0+'), false), false, coalesce(crash_id NOT IN (SELECT crash_id FROM unit_ids), true)
  FROM restrictions
),
dups AS (
  SELECT 'units' AS table_name, (SELECT count(*) FROM units) - (SELECT count(*) FROM (SELECT DISTINCT * FROM units)) AS n
  UNION ALL SELECT 'primary_person', (SELECT count(*) FROM primary_person) - (SELECT count(*) FROM (SELECT DISTINCT * FROM primary_person))
  UNION ALL SELECT 'charges', (SELECT count(*) FROM charges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charges))
  UNION ALL SELECT 'damages', (SELECT count(*) FROM damages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM damages))
  UNION ALL SELECT 'endorsements', (SELECT count(*) FROM endorsements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM endorsements))
  UNION ALL SELECT 'restrictions', (SELECT count(*) FROM restrictions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions))
),
sums AS (
  SELECT table_name, count_if(bad_crash_id) AS bad_crash_id, count_if(placeholder_crash) AS placeholder_crash,
         count_if(bad_count) AS bad_count, count_if(orphan) AS orphan
  FROM flags GROUP BY table_name
)
SELECT table_name, 'bad_crash_id' AS rule, CAST(bad_crash_id AS BIGINT) AS violations FROM sums
UNION ALL SELECT table_name, 'placeholder_crash', CAST(placeholder_crash AS BIGINT) FROM sums
UNION ALL SELECT table_name, 'bad_count', CAST(bad_count AS BIGINT) FROM sums WHERE table_name IN ('units', 'primary_person')
UNION ALL SELECT table_name, 'orphan', CAST(orphan AS BIGINT) FROM sums WHERE table_name <> 'units'
UNION ALL SELECT table_name, 'exact_duplicate', CAST(n AS BIGINT) FROM dups
"""


def column_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: totals, NULLs, placeholder codes, blanks, padding, distinct values, longest value.

    Each table is unpivoted to ``(column_name, value)`` and aggregated once by
    column name; the distinct count runs as a two-level aggregate, so no
    column's values gather in one task.
    """
    parts = []
    for name, df in raw.items():
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
            ).alias("cell")
        ).select("cell.column_name", "cell.value")
        value = F.col("value")
        profile = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows_total"),
            _count_if(value.isNull()).alias("nulls"),
            _count_if(value.isin(*PLACEHOLDER_CODES)).alias("na_codes"),
            _count_if(value.rlike(r"^\s*\z")).alias("blank"),
            _count_if(value.rlike(r"^\s|\s\z")).alias("padded"),
            F.count_distinct(value).alias("distinct_values"),
            F.max(F.length(value)).cast("int").alias("max_length"),
        )
        parts.append(profile.select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


def _column_profile_sql(table: str, columns: Sequence[str]) -> str:
    rows = []
    for c in columns:
        rows.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows_total, "
            f"count(*) - count({c}) AS nulls, count_if({c} IN ('NA', 'UNKNOWN', 'NOT REPORTED')) AS na_codes, "
            f"count_if(regexp_full_match({c}, '\\s*')) AS blank, "
            f"count_if(regexp_matches({c}, '^\\s|\\s$')) AS padded, "
            f"count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length FROM {table}"
        )
    return "\nUNION ALL\n".join(rows)


def column_profile_sql(layout: Mapping[str, Sequence[str]]) -> str:
    """Reference SQL for ``column_profile`` over tables with the given columns."""
    body = "\nUNION ALL\n".join(_column_profile_sql(t, cols) for t, cols in layout.items())
    return (
        "SELECT table_name, column_name, CAST(rows_total AS BIGINT) AS rows_total, CAST(nulls AS BIGINT) AS nulls, "
        "CAST(na_codes AS BIGINT) AS na_codes, CAST(blank AS BIGINT) AS blank, CAST(padded AS BIGINT) AS padded, "
        "CAST(distinct_values AS BIGINT) AS distinct_values, max_length FROM (\n" + body + "\n)"
    )


def duplicate_report(raw: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = RECORD_KEYS) -> DataFrame:
    """Per table: raw, distinct and repeated rows, and record keys with conflicting versions.

    A key conflicts when two or more distinct rows carry it; NULL key values
    compare equal.
    """
    parts = []
    for name, df in raw.items():
        # Rows are told apart by a digest, so that only that and their keys are moved.
        rows = df.groupBy(*keys[name], row_digest(*df.columns).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
        per_key = rows.groupBy(*keys[name]).agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"))

        def total(column: Column) -> Column:
            return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

        conflict = F.col("versions") >= 2
        parts.append(
            per_key.agg(
                total(F.col("copies")).alias("raw_rows"),
                total(F.col("versions")).alias("distinct_rows"),
                _count_if(conflict).alias("conflicting_keys"),
                total(F.when(conflict, F.col("versions"))).alias("conflicting_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "raw_rows",
                "distinct_rows",
                (F.col("raw_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                "conflicting_keys",
                "conflicting_rows",
            )
        )
    return _union(parts)


def _duplicate_report_sql(table: str, key: Sequence[str]) -> str:
    k = ", ".join(key)
    return f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS raw_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {k} HAVING count(*) >= 2)) AS conflicting_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY {k} HAVING count(*) >= 2)) AS conflicting_rows"""


DUPLICATE_REPORT_SQL = (
    "SELECT table_name, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows, "
    "CAST(duplicate_rows AS BIGINT) AS duplicate_rows, CAST(conflicting_keys AS BIGINT) AS conflicting_keys, "
    "CAST(conflicting_rows AS BIGINT) AS conflicting_rows FROM (\n"
    + "\nUNION ALL\n".join(_duplicate_report_sql(t, k) for t, k in RECORD_KEYS.items())
    + "\n)"
)


def orphan_rows(distinct: Mapping[str, DataFrame], reports: DataFrame) -> DataFrame:
    """Rows whose crash has no unit record, and units whose crash has no report.

    ``distinct`` holds the extract tables reduced to distinct rows; ``reports``
    is the crash-report feed.  The placeholder crash id is checked like any other.
    """
    unit_ids = distinct["units"].select("crash_id").distinct()
    report_ids = reports.select("crash_id").distinct()
    parts = []
    for name, df in distinct.items():
        reference = report_ids if name == "units" else unit_ids
        orphans = df.join(reference, "crash_id", "left_anti")
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphans"), F.count_distinct("crash_id").alias("orphan_crashes")
            ).select(F.lit(name).alias("table_name"), "orphans", "orphan_crashes")
        )
    return _union(parts)


def _orphan_sql(table: str, reference: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS orphans,
  CAST(count(DISTINCT crash_id) AS BIGINT) AS orphan_crashes
FROM (SELECT DISTINCT * FROM {table}) WHERE crash_id NOT IN (SELECT crash_id FROM {reference} WHERE crash_id IS NOT NULL)"""


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    [_orphan_sql("units", "crash_reports")]
    + [_orphan_sql(t, "units") for t in ("primary_person", "charges", "damages", "endorsements", "restrictions")]
)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n distinct rows when ordered by every column in table order.

    Ascending, NULLs first, text by code point; the same rows on every run.
    The n smallest values of the first column hold all of them, so only rows
    with these are de-duplicated.
    """
    order = [F.asc_nulls_first(f"`{c}`") for c in df.columns]
    leading = F.col(f"`{df.columns[0]}`")
    smallest = F.broadcast(df.select(leading.alias("leading_value")).distinct().orderBy(F.asc_nulls_first("leading_value")).limit(n))
    few = df.join(smallest, leading.eqNullSafe(F.col("leading_value")), "left_semi")
    return distinct_rows(few).orderBy(*order).limit(n)


PREVIEW_UNITS_SQL = (
    "SELECT DISTINCT * FROM units ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in UNITS_COLUMNS)
    + " LIMIT 5"
)


def project_by_position(df: DataFrame, positions: Sequence[int] = (0, 1, 35, 36)) -> DataFrame:
    """Columns picked by 0-based position in the table's column order, under their own names."""
    names = df.columns
    return df.select(*[F.col(f"`{names[i]}`") for i in positions])


PROJECT_BY_POSITION_SQL = "SELECT crash_id, unit_nbr, tot_injry_cnt, death_cnt FROM (SELECT DISTINCT * FROM units)"


def except_distinct(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (crash_id, unit_nbr) of units with no primary person of that pair.

    Exact text comparison, NULL equal to NULL; planned as a null-safe anti join.
    """
    return units.select("crash_id", "unit_nbr").subtract(persons.select("crash_id", "unit_nbr"))


EXCEPT_DISTINCT_SQL = "SELECT crash_id, unit_nbr FROM units EXCEPT SELECT crash_id, unit_nbr FROM primary_person"


COLUMN_PROFILE_SQL = column_profile_sql(
    {
        "units": UNITS_COLUMNS,
        "primary_person": PERSON_COLUMNS,
        "charges": CHARGE_COLUMNS,
        "damages": DAMAGE_COLUMNS,
        "endorsements": ENDORSEMENT_COLUMNS,
        "restrictions": RESTRICTION_COLUMNS,
    }
)

LOAD_CRASH_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS raw_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows"
    for t in ("units", "primary_person", "charges", "damages", "endorsements", "restrictions")
)

# Distinct charges as a CSV round trip returns them: empty text reads back as NULL.
WRITE_TABLE_CHARGES_SQL = (
    "SELECT DISTINCT NULLIF(crash_id, '') AS crash_id, NULLIF(unit_nbr, '') AS unit_nbr, "
    "NULLIF(prsn_nbr, '') AS prsn_nbr, NULLIF(charge, '') AS charge, NULLIF(citation_nbr, '') AS citation_nbr "
    "FROM charges"
)
