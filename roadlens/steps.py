"""The analyses' individual steps, each run on its own over the extract.

Every function takes a session and the folder holding the tables, applies one
relational step the way the analyses use it (a projection, a filter, a join,
an aggregate, a ranking or a text test) to the de-duplicated tables, and
returns the lazy result.  They make each step inspectable with ``explain``
and checkable on its own; each has reference SQL (DuckDB dialect) beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import decimal_text, int_text
from roadlens.operators import count_pairs, ordered_join, rank_slice, top_k, top_n_per_group
from roadlens.schemas import FULL_LICENCE_TYPES, INVALID_LICENCE_TYPES
from roadlens.sources.tables import distinct_extract, distinct_rows, read_table, table_path

_INT = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)"
_DEC = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE)"


def _units(spark: SparkSession, root: str) -> DataFrame:
    return distinct_extract(spark, root, ("units",))["units"]


def _persons(spark: SparkSession, root: str) -> DataFrame:
    return distinct_extract(spark, root, ("primary_person",))["primary_person"]


def _charges(spark: SparkSession, root: str) -> DataFrame:
    return distinct_extract(spark, root, ("charges",))["charges"]


def project(spark: SparkSession, root: str) -> DataFrame:
    """Named columns of every distinct unit."""
    return _units(spark, root).select("crash_id", "unit_nbr", "veh_make_id", "veh_body_styl_id")


PROJECT_SQL = "SELECT crash_id, unit_nbr, veh_make_id, veh_body_styl_id FROM (SELECT DISTINCT * FROM units)"


def derive_column(spark: SparkSession, root: str) -> DataFrame:
    """Units with a derived damage level: the first digit 1-7 of the first damage label."""
    digit = F.regexp_extract("veh_dmag_scl_1_id", "[1-7]", 0)
    return _units(spark, root).select(
        "crash_id", "unit_nbr", F.when(digit != "", digit.cast("int")).alias("damage_level")
    )


DERIVE_COLUMN_SQL = """
SELECT crash_id, unit_nbr, CAST(NULLIF(regexp_extract(veh_dmag_scl_1_id, '[1-7]', 0), '') AS INTEGER) AS damage_level
FROM (SELECT DISTINCT * FROM units)
"""


def rename_column(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units per make, with the count column renamed to ``units``."""
    return _units(spark, root).groupBy("veh_make_id").count().withColumnRenamed("count", "units")


RENAME_COLUMN_SQL = "SELECT veh_make_id, count(*) AS units FROM (SELECT DISTINCT * FROM units) GROUP BY veh_make_id"


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Distinct charges without the citation number."""
    return _charges(spark, root).drop("citation_nbr")


DROP_COLUMNS_SQL = "SELECT crash_id, unit_nbr, prsn_nbr, charge FROM (SELECT DISTINCT * FROM charges)"


# Counts are text: ' 1' and '01' are one death too.
ONE_MALE_DEATH = r"prsn_gndr_id = 'MALE' AND death_cnt RLIKE r'^\s*[+]?0*1\s*$'"


def filter_sql(spark: SparkSession, root: str) -> DataFrame:
    """Persons selected by a SQL predicate string (males recorded with one death)."""
    return _persons(spark, root).filter(ONE_MALE_DEATH)


FILTER_SQL_SQL = r"""
SELECT DISTINCT * FROM primary_person
WHERE prsn_gndr_id = 'MALE' AND regexp_full_match(death_cnt, '\s*[+]?0*1\s*')
"""


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Units whose make is not the text 'NA' (NULL makes fail the test too)."""
    return _units(spark, root).filter(F.col("veh_make_id") != "NA")


FILTER_COMPARE_SQL = "SELECT DISTINCT * FROM units WHERE veh_make_id <> 'NA'"


def filter_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Drivers who died with the airbag not deployed (three predicates combined with AND)."""
    test = (
        (int_text("death_cnt") == 1)
        & (F.col("prsn_airbag_id") == "NOT DEPLOYED")
        & (F.col("prsn_type_id") == "DRIVER")
    )
    return _persons(spark, root).filter(test)


FILTER_BOOLEAN_SQL = f"""
SELECT DISTINCT * FROM primary_person
WHERE {_INT.format(c='death_cnt')} = 1 AND prsn_airbag_id = 'NOT DEPLOYED' AND prsn_type_id = 'DRIVER'
"""


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """Persons holding a driver or commercial licence."""
    return _persons(spark, root).filter(F.col("drvr_lic_type_id").isin(*FULL_LICENCE_TYPES))


FILTER_IN_SQL = (
    "SELECT DISTINCT * FROM primary_person WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"
)


def filter_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose licence type is none of NA, UNKNOWN, UNLICENSED; NULL is excluded too."""
    return _persons(spark, root).filter(~F.col("drvr_lic_type_id").isin(*INVALID_LICENCE_TYPES))


FILTER_NOT_IN_SQL = (
    "SELECT DISTINCT * FROM primary_person WHERE drvr_lic_type_id NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')"
)


def filter_is_null(spark: SparkSession, root: str) -> DataFrame:
    """Units with no body style recorded."""
    return _units(spark, root).filter(F.col("veh_body_styl_id").isNull())


FILTER_IS_NULL_SQL = "SELECT DISTINCT * FROM units WHERE veh_body_styl_id IS NULL"


def drop_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Persons with a driver ZIP; the text 'NA' stays."""
    return _persons(spark, root).dropna(subset=["drvr_zip"])


DROP_NULLS_SQL = "SELECT DISTINCT * FROM primary_person WHERE drvr_zip IS NOT NULL"


def join_using(spark: SparkSession, root: str) -> DataFrame:
    """Every person paired with every unit of the same crash, one crash_id column kept."""
    persons = _persons(spark, root).select("crash_id", "prsn_nbr", "prsn_ethnicity_id")
    units = _units(spark, root).select("crash_id", "unit_nbr", "veh_body_styl_id")
    return persons.join(units, "crash_id", "inner")


JOIN_USING_SQL = """
SELECT p.crash_id, p.prsn_nbr, p.prsn_ethnicity_id, u.unit_nbr, u.veh_body_styl_id
FROM (SELECT DISTINCT * FROM primary_person) p JOIN (SELECT DISTINCT * FROM units) u ON p.crash_id = u.crash_id
"""


def join_on_condition(spark: SparkSession, root: str) -> DataFrame:
    """Persons matched to their own unit by an explicit condition, both key sets kept."""
    p = _persons(spark, root).select("crash_id", "unit_nbr", "prsn_nbr").alias("p")
    u = _units(spark, root).select("crash_id", "unit_nbr", "veh_make_id").alias("u")
    cond = (F.col("p.crash_id") == F.col("u.crash_id")) & (F.col("p.unit_nbr") == F.col("u.unit_nbr"))
    return p.join(u, cond, "inner").select(
        F.col("p.crash_id").alias("person_crash_id"),
        F.col("p.unit_nbr").alias("person_unit_nbr"),
        "p.prsn_nbr",
        F.col("u.crash_id").alias("unit_crash_id"),
        F.col("u.unit_nbr").alias("unit_unit_nbr"),
        "u.veh_make_id",
    )


JOIN_ON_CONDITION_SQL = """
SELECT p.crash_id AS person_crash_id, p.unit_nbr AS person_unit_nbr, p.prsn_nbr,
  u.crash_id AS unit_crash_id, u.unit_nbr AS unit_unit_nbr, u.veh_make_id
FROM (SELECT DISTINCT * FROM primary_person) p
JOIN (SELECT DISTINCT * FROM units) u ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
"""


def join_three_way(spark: SparkSession, root: str) -> DataFrame:
    """Speeding-charge, licensed-person and unit triples per make, counted without materialising them."""
    speeding = _charges(spark, root).filter(F.col("charge").contains("SPEED")).select("crash_id")
    licensed = _persons(spark, root).filter(F.col("drvr_lic_type_id").isin(*FULL_LICENCE_TYPES)).select("crash_id")
    units = _units(spark, root).select("crash_id", "veh_make_id")
    return count_pairs([speeding, licensed, units], "crash_id", "veh_make_id")


JOIN_THREE_WAY_SQL = """
SELECT u.veh_make_id, count(*) AS count
FROM (SELECT DISTINCT * FROM charges) c
JOIN (SELECT DISTINCT * FROM primary_person) p ON c.crash_id = p.crash_id
JOIN (SELECT DISTINCT * FROM units) u ON c.crash_id = u.crash_id
WHERE strpos(c.charge, 'SPEED') > 0 AND p.drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY u.veh_make_id
"""


def join_top_n_members(spark: SparkSession, root: str) -> DataFrame:
    """Units whose colour is among the ten most frequent (NULL and 'NA' excluded), by semi join."""
    units = _units(spark, root)
    colours = (
        units.filter(F.col("veh_color_id").isNotNull() & (F.col("veh_color_id") != "NA"))
        .groupBy("veh_color_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = F.broadcast(top_k(colours, "n", "veh_color_id", 10).select("veh_color_id"))
    return units.join(top, "veh_color_id", "left_semi").select(*units.columns)


JOIN_TOP_N_MEMBERS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
top AS (SELECT veh_color_id FROM u WHERE veh_color_id IS NOT NULL AND veh_color_id <> 'NA'
        GROUP BY veh_color_id ORDER BY count(*) DESC, veh_color_id LIMIT 10)
SELECT * FROM u WHERE veh_color_id IN (SELECT veh_color_id FROM top)
"""


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """The distinct rows of units, all columns compared, NULLs equal."""
    return distinct_rows(read_table(spark, table_path(root, "units")))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM units"


def distinct_projection(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (crash, make) combinations."""
    return _units(spark, root).select("crash_id", "veh_make_id").distinct()


DISTINCT_PROJECTION_SQL = "SELECT DISTINCT crash_id, veh_make_id FROM units"


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons per licence state, NULL a group."""
    return _persons(spark, root).groupBy("drvr_lic_state_id").count()


GROUP_COUNT_SQL = (
    "SELECT drvr_lic_state_id, count(*) AS count FROM (SELECT DISTINCT * FROM primary_person) GROUP BY 1"
)


def group_count_multi(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units per (make, body style)."""
    return _units(spark, root).groupBy("veh_make_id", "veh_body_styl_id").count()


GROUP_COUNT_MULTI_SQL = (
    "SELECT veh_make_id, veh_body_styl_id, count(*) AS count FROM (SELECT DISTINCT * FROM units) GROUP BY 1, 2"
)


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Injuries per make: the sum of decimal ``tot_injry_cnt`` values, skipping others."""
    return _units(spark, root).groupBy("veh_make_id").agg(F.sum(decimal_text("tot_injry_cnt")).alias("injuries"))


GROUP_SUM_SQL = f"""
SELECT veh_make_id, sum({_DEC.format(c='tot_injry_cnt')}) AS injuries FROM (SELECT DISTINCT * FROM units) GROUP BY 1
"""


def group_having(spark: SparkSession, root: str) -> DataFrame:
    """Crashes with more than two distinct units."""
    return _units(spark, root).groupBy("crash_id").agg(F.count(F.lit(1)).alias("count")).filter("count > 2")


GROUP_HAVING_SQL = (
    "SELECT crash_id, count(*) AS count FROM (SELECT DISTINCT * FROM units) GROUP BY crash_id HAVING count(*) > 2"
)


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """The number of distinct units, as one row."""
    return _units(spark, root).agg(F.count(F.lit(1)).alias("count"))


COUNT_ROWS_SQL = "SELECT count(*) AS count FROM (SELECT DISTINCT * FROM units)"


def count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The exact number of distinct crash ids among units, as one row."""
    return _units(spark, root).agg(F.count_distinct("crash_id").alias("crashes"))


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT crash_id) AS crashes FROM units"


def ordered_string_agg(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent makes of distinct units joined into one text, in rank order."""
    counts = _units(spark, root).groupBy("veh_make_id").agg(F.count(F.lit(1)).alias("count"))
    top = top_k(counts, "count", "veh_make_id", 5)
    return top.agg(
        ordered_join("veh_make_id", ", ", ["`count` DESC NULLS LAST", "`veh_make_id` ASC NULLS LAST"]).alias("makes")
    )


ORDERED_STRING_AGG_SQL = """
SELECT coalesce(string_agg(veh_make_id, ', ' ORDER BY n DESC, veh_make_id ASC NULLS LAST), '') AS makes FROM (
  SELECT veh_make_id, count(*) AS n FROM (SELECT DISTINCT * FROM units) GROUP BY 1
  ORDER BY n DESC, veh_make_id ASC NULLS LAST LIMIT 5)
"""


def top_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent make per plate state, by a numbered window per state."""
    counts = _units(spark, root).groupBy("veh_lic_state_id", "veh_make_id").agg(F.count(F.lit(1)).alias("count"))
    return top_n_per_group(counts, "veh_lic_state_id", "count", "veh_make_id", 1).drop("rank")


TOP_PER_GROUP_SQL = """
SELECT veh_lic_state_id, veh_make_id, count FROM (
  SELECT *, row_number() OVER (PARTITION BY veh_lic_state_id ORDER BY count DESC, veh_make_id ASC NULLS LAST) AS r
  FROM (SELECT veh_lic_state_id, veh_make_id, count(*) AS count FROM (SELECT DISTINCT * FROM units) GROUP BY 1, 2))
WHERE r = 1
"""


def sort_desc(spark: SparkSession, root: str) -> DataFrame:
    """Makes sorted by their number of distinct units, largest first."""
    counts = _units(spark, root).groupBy("veh_make_id").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last("veh_make_id"))


SORT_DESC_SQL = """
SELECT veh_make_id, count(*) AS count FROM (SELECT DISTINCT * FROM units) GROUP BY 1
ORDER BY count DESC, veh_make_id ASC NULLS LAST
"""


def top_k_makes(spark: SparkSession, root: str) -> DataFrame:
    """The ten makes with the most distinct units."""
    counts = _units(spark, root).groupBy("veh_make_id").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "count", "veh_make_id", 10)


TOP_K_SQL = """
SELECT veh_make_id, count(*) AS count FROM (SELECT DISTINCT * FROM units) GROUP BY 1
ORDER BY count DESC, veh_make_id ASC NULLS LAST LIMIT 10
"""


def most_frequent(spark: SparkSession, root: str) -> DataFrame:
    """The single most frequent body style of distinct units; NULL can win."""
    counts = _units(spark, root).groupBy("veh_body_styl_id").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "count", "veh_body_styl_id", 1).select("veh_body_styl_id")


MOST_FREQUENT_SQL = """
SELECT veh_body_styl_id FROM (SELECT DISTINCT * FROM units) GROUP BY 1
ORDER BY count(*) DESC, veh_body_styl_id ASC NULLS LAST LIMIT 1
"""


def rank_slice_makes(spark: SparkSession, root: str) -> DataFrame:
    """Makes ranked third to fifth by distinct units."""
    counts = _units(spark, root).groupBy("veh_make_id").agg(F.count(F.lit(1)).alias("count"))
    return rank_slice(counts, "count", "veh_make_id", 3, 5)


RANK_SLICE_SQL = """
SELECT veh_make_id, count(*) AS count FROM (SELECT DISTINCT * FROM units) GROUP BY 1
ORDER BY count DESC, veh_make_id ASC NULLS LAST LIMIT 3 OFFSET 2
"""


def str_contains(spark: SparkSession, root: str) -> DataFrame:
    """Charges whose text contains 'SPEED', case-sensitive."""
    return _charges(spark, root).filter(F.col("charge").contains("SPEED"))


STR_CONTAINS_SQL = "SELECT DISTINCT * FROM charges WHERE strpos(charge, 'SPEED') > 0"


def str_upper(spark: SparkSession, root: str) -> DataFrame:
    """Charges upper-cased, for case-insensitive matching."""
    return _charges(spark, root).select("crash_id", "prsn_nbr", F.upper("charge").alias("charge"))


STR_UPPER_SQL = "SELECT crash_id, prsn_nbr, upper(charge) AS charge FROM (SELECT DISTINCT * FROM charges)"


def regex_match(spark: SparkSession, root: str) -> DataFrame:
    """Units with a damage label holding a digit 5 to 9 anywhere."""
    return _units(spark, root).filter(
        F.col("veh_dmag_scl_1_id").rlike("[5-9]") | F.col("veh_dmag_scl_2_id").rlike("[5-9]")
    )


REGEX_MATCH_SQL = """
SELECT DISTINCT * FROM units
WHERE regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]')
"""


def lenient_int_cast(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's plate state read as an integer where it is one, NULL otherwise."""
    return _units(spark, root).select("crash_id", "unit_nbr", "veh_lic_state_id",
                                      int_text("veh_lic_state_id").alias("state_number"))


LENIENT_INT_CAST_SQL = f"""
SELECT crash_id, unit_nbr, veh_lic_state_id, {_INT.format(c='veh_lic_state_id')} AS state_number
FROM (SELECT DISTINCT * FROM units)
"""


def numeric_string_compare(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose text death count is the integer 1 (' 1' and '01' count, 'NA' and '1.0' do not)."""
    return _persons(spark, root).filter(int_text("death_cnt") == 1)


NUMERIC_STRING_COMPARE_SQL = f"SELECT DISTINCT * FROM primary_person WHERE {_INT.format(c='death_cnt')} = 1"


def numeric_string_add(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's injuries plus deaths, both text read as decimals; NULL if either is not a number."""
    return _units(spark, root).select(
        "crash_id", "unit_nbr", (decimal_text("tot_injry_cnt") + decimal_text("death_cnt")).alias("casualties")
    )


NUMERIC_STRING_ADD_SQL = f"""
SELECT crash_id, unit_nbr, {_DEC.format(c='tot_injry_cnt')} + {_DEC.format(c='death_cnt')} AS casualties
FROM (SELECT DISTINCT * FROM units)
"""

# Step name -> (query, reference SQL), in the order the analyses use them.
STEPS = {
    "project": (project, PROJECT_SQL),
    "derive_column": (derive_column, DERIVE_COLUMN_SQL),
    "rename_column": (rename_column, RENAME_COLUMN_SQL),
    "drop_columns": (drop_columns, DROP_COLUMNS_SQL),
    "filter_sql": (filter_sql, FILTER_SQL_SQL),
    "filter_compare": (filter_compare, FILTER_COMPARE_SQL),
    "filter_boolean": (filter_boolean, FILTER_BOOLEAN_SQL),
    "filter_in": (filter_in, FILTER_IN_SQL),
    "filter_not_in": (filter_not_in, FILTER_NOT_IN_SQL),
    "filter_is_null": (filter_is_null, FILTER_IS_NULL_SQL),
    "drop_nulls": (drop_nulls, DROP_NULLS_SQL),
    "join_using": (join_using, JOIN_USING_SQL),
    "join_on_condition": (join_on_condition, JOIN_ON_CONDITION_SQL),
    "join_three_way": (join_three_way, JOIN_THREE_WAY_SQL),
    "join_top_n_members": (join_top_n_members, JOIN_TOP_N_MEMBERS_SQL),
    "dedup_rows": (dedup_rows, DEDUP_ROWS_SQL),
    "distinct_projection": (distinct_projection, DISTINCT_PROJECTION_SQL),
    "group_count": (group_count, GROUP_COUNT_SQL),
    "group_count_multi": (group_count_multi, GROUP_COUNT_MULTI_SQL),
    "group_sum": (group_sum, GROUP_SUM_SQL),
    "group_having": (group_having, GROUP_HAVING_SQL),
    "count_rows": (count_rows, COUNT_ROWS_SQL),
    "count_distinct": (count_distinct, COUNT_DISTINCT_SQL),
    "ordered_string_agg": (ordered_string_agg, ORDERED_STRING_AGG_SQL),
    "top_per_group": (top_per_group, TOP_PER_GROUP_SQL),
    "sort_desc": (sort_desc, SORT_DESC_SQL),
    "top_k": (top_k_makes, TOP_K_SQL),
    "most_frequent": (most_frequent, MOST_FREQUENT_SQL),
    "rank_slice": (rank_slice_makes, RANK_SLICE_SQL),
    "str_contains": (str_contains, STR_CONTAINS_SQL),
    "str_upper": (str_upper, STR_UPPER_SQL),
    "regex_match": (regex_match, REGEX_MATCH_SQL),
    "lenient_int_cast": (lenient_int_cast, LENIENT_INT_CAST_SQL),
    "numeric_string_compare": (numeric_string_compare, NUMERIC_STRING_COMPARE_SQL),
    "numeric_string_add": (numeric_string_add, NUMERIC_STRING_ADD_SQL),
}
