"""Queries over the crash-report feed, where each row is one version of a crash report.

Rows with equal (crash_id, report_version) are copies.  The latest report of
a crash is its highest version, whatever its ``reported_at`` or arrival order.
Picking it is written as a ``max`` over a struct led by the version: one
aggregate per crash with a map-side partial step, so no single task holds a
crash with many versions.  Spark sorts the rows for it, so queries first select
the few columns they need; narratives are long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import crash_date, crash_hour, crash_timestamp, month_start
from roadlens.functions.text import int_text
from roadlens.schemas import REPORT_COLUMNS
from roadlens.workspace import delete_folder

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000
_LATE_HOURS = 168


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per crash id: its highest report version, all columns as in the feed."""
    others = [c for c in reports.columns if c not in ("crash_id", "report_version")]
    best = F.max(F.struct("report_version", *others)).alias("best")
    return reports.groupBy("crash_id").agg(best).select("crash_id", "best.*").select(*reports.columns)


LATEST_REPORTS_SQL = """
SELECT crash_id, crash_date, crash_time, crash_sev_id, rpt_city_nm, rpt_cnty_id, latitude, longitude, narrative,
  report_version, reported_at
FROM (SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY report_version DESC) AS r
      FROM (SELECT DISTINCT * FROM crash_reports))
WHERE r = 1
"""


class ReportTable:
    """A persistent table holding the latest version of every crash report.

    Stored as numbered runs of Parquet under one folder.  A merge writes only
    the incoming batch, reduced to its highest version per crash, as a new
    run, so its cost follows the batch, not the table.  Reading resolves the
    highest version per crash across the live runs (one aggregate with a
    map-side partial step).  Every ``compact_every`` merges the live runs are
    folded into one full run, which later reads start from.  A run counts
    only once Spark's commit marker (``_SUCCESS``) is there, so an interrupted
    merge leaves the table as it was.  A row is only ever superseded by a
    higher version, so merging a batch again, or batches in any order, gives
    the same rows.

    Runs that this object wrote are deleted once two full runs have followed
    them, so readers that began before a compaction can finish.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every
        self._written: list[tuple[int, str]] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hadoop_path.getFileSystem(conf), jvm

    def _runs(self) -> list[tuple[int, str]]:
        """Committed runs as (sequence number, kind), oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            parts = status.getPath().getName().split("-")
            if len(parts) == 3 and parts[0] == "run" and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            ):
                found.append((int(parts[1]), parts[2]))
        return sorted(found)

    def _live(self) -> list[tuple[int, str]]:
        runs = self._runs()
        fulls = [i for i, (_, kind) in enumerate(runs) if kind == "full"]
        return runs[fulls[-1]:] if fulls else runs

    def _folder(self, seq: int, kind: str) -> str:
        return f"{self.path}/run-{seq:010d}-{kind}"

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first merge."""
        live = self._live()
        if not live:
            return None
        if len(live) == 1 and live[0][1] == "full":
            return self.spark.read.parquet(self._folder(*live[0]))
        return latest_reports(self.spark.read.parquet(*[self._folder(*run) for run in live]))

    def _write(self, rows: DataFrame, kind: str) -> None:
        runs = self._runs()
        seq = runs[-1][0] + 1 if runs else 1
        rows.write.mode("overwrite").parquet(self._folder(seq, kind))
        self._written.append((seq, kind))

    def compact(self) -> None:
        """Fold the live runs into one full run."""
        current = self.read()
        if current is not None:
            oldest = self._live()[0]
            self._write(current, "full")
            for run in [r for r in self._written if r < oldest]:
                delete_folder(self.spark, self._folder(*run))
                self._written.remove(run)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of report versions and return the current rows (lazily)."""
        self._write(latest_reports(batch.select(*REPORT_COLUMNS)), "delta")
        if len(self._live()) > self.compact_every:
            self.compact()
        return self.read()


def upsert_crash_reports(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Merge the feed into the latest-version table at ``target`` and return its rows."""
    return ReportTable(spark, target).merge(feed)


def _latest_dated(reports: DataFrame) -> DataFrame:
    needed = reports.select("crash_id", "report_version", "crash_date", "crash_time", "crash_sev_id")
    return latest_reports(needed).select(
        "crash_id",
        crash_date("crash_date").alias("day"),
        crash_hour("crash_time").alias("hour"),
        (F.col("crash_sev_id") == "KILLED").alias("fatal"),
    )


def monthly_crash_trend(reports: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and reported deaths per month of the latest report's crash date.

    ``persons`` are distinct person rows; ``deaths`` sums their integer
    ``death_cnt`` values over all of the month's crashes, whatever their
    severity label.  Crashes without a readable date are left out.
    """
    dated = _latest_dated(reports).filter(F.col("day").isNotNull())
    deaths = persons.groupBy("crash_id").agg(F.sum(F.coalesce(int_text("death_cnt"), F.lit(0))).alias("deaths"))
    joined = dated.join(deaths, "crash_id", "left")
    return joined.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(F.col("fatal"), F.lit(1))).alias("fatal_crashes"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
    )


# SQL pieces: the latest report's date, hour and fatality per crash.
_LATEST_DATED_SQL = r"""
latest AS (
  SELECT crash_id, crash_date, crash_time, crash_sev_id FROM (
    SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY report_version DESC) AS r FROM crash_reports)
  WHERE r = 1
), dated AS (
  SELECT crash_id,
    CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS day,
    CASE WHEN regexp_full_match(crash_time, '[0-9]{1,2}:[0-9]{2} [AP]M')
          AND TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) BETWEEN 1 AND 12
          AND TRY_CAST(substr(split_part(crash_time, ':', 2), 1, 2) AS INTEGER) BETWEEN 0 AND 59
         THEN TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) % 12 + CASE WHEN crash_time LIKE '%PM' THEN 12 ELSE 0 END
    END AS hour,
    crash_sev_id = 'KILLED' AS fatal
  FROM latest
)"""

MONTHLY_CRASH_TREND_SQL = f"""
WITH {_LATEST_DATED_SQL},
deaths AS (
  SELECT crash_id, sum(coalesce(TRY_CAST(NULLIF(regexp_extract(death_cnt, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT), 0)) AS d
  FROM (SELECT DISTINCT * FROM primary_person) GROUP BY crash_id
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS crashes, CAST(count_if(fatal) AS BIGINT) AS fatal_crashes,
  CAST(coalesce(sum(d), 0) AS BIGINT) AS deaths
FROM dated LEFT JOIN deaths USING (crash_id)
WHERE day IS NOT NULL
GROUP BY 1
"""


def report_delay_stats(reports: DataFrame) -> DataFrame:
    """Delay from crash to first report version, per month of the crash.

    The crash time comes from the version-1 report's date and time, taken as
    UTC; crashes without both are left out.  Delays are computed in whole
    microseconds and converted to hours only at the end, so the mean does not
    depend on summation order.
    """
    first = reports.filter(F.col("report_version") == 1).select(
        "crash_id", "crash_date", "crash_time", "reported_at"
    ).distinct()
    timed = first.select(
        crash_date("crash_date").alias("day"),
        (F.unix_micros("reported_at") - crash_timestamp("crash_date", "crash_time")).alias("delay_us"),
    ).filter(F.col("delay_us").isNotNull())
    hours = F.lit(float(_MICROS_PER_HOUR))
    total = F.sum(F.col("delay_us").cast("decimal(20,0)"))  # a month's microseconds can exceed a BIGINT
    return timed.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"),
        (total.cast("double") / F.count(F.lit(1)) / hours).alias("mean_delay_hours"),
        (F.max("delay_us") / hours).alias("max_delay_hours"),
        (F.count(F.when(F.col("delay_us") > _LATE_HOURS * _MICROS_PER_HOUR, F.lit(1))) / F.count(F.lit(1))).alias(
            "late_share"
        ),
    )


REPORT_DELAY_STATS_SQL = r"""
WITH first AS (SELECT DISTINCT crash_id, crash_date, crash_time, reported_at FROM crash_reports WHERE report_version = 1),
parsed AS (
  SELECT reported_at,
    CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS day,
    CASE WHEN regexp_full_match(crash_time, '[0-9]{1,2}:[0-9]{2} [AP]M')
          AND TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) BETWEEN 1 AND 12
          AND TRY_CAST(substr(split_part(crash_time, ':', 2), 1, 2) AS INTEGER) BETWEEN 0 AND 59
         THEN TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) % 12 + CASE WHEN crash_time LIKE '%PM' THEN 12 ELSE 0 END
    END AS hour,
    TRY_CAST(substr(split_part(crash_time, ':', 2), 1, 2) AS INTEGER) AS minute
  FROM first
),
timed AS (
  SELECT day, epoch_us(reported_at) - (CAST(date_diff('day', DATE '1970-01-01', day) AS BIGINT) * 86400000000
         + CAST(hour AS BIGINT) * 3600000000 + CAST(minute AS BIGINT) * 60000000) AS delay_us
  FROM parsed WHERE day IS NOT NULL AND hour IS NOT NULL
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS crashes,
  CAST(sum(delay_us) AS DOUBLE) / count(*) / 3600000000.0 AS mean_delay_hours,
  CAST(max(delay_us) AS DOUBLE) / 3600000000.0 AS max_delay_hours,
  CAST(count_if(delay_us > 168 * 3600000000) AS DOUBLE) / count(*) AS late_share
FROM timed GROUP BY 1
"""


def crash_hour_profile(reports: DataFrame) -> DataFrame:
    """Crashes and fatal crashes by ISO day of week (1 = Monday) and hour, from the latest report."""
    dated = _latest_dated(reports).filter(F.col("day").isNotNull() & F.col("hour").isNotNull())
    return dated.groupBy(
        (F.weekday("day") + 1).alias("day_of_week"), F.col("hour").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(F.col("fatal"), F.lit(1))).alias("fatal_crashes"),
    )


CRASH_HOUR_PROFILE_SQL = f"""
WITH {_LATEST_DATED_SQL}
SELECT CAST(isodow(day) AS INTEGER) AS day_of_week, CAST(hour AS INTEGER) AS hour, count(*) AS crashes,
  CAST(count_if(fatal) AS BIGINT) AS fatal_crashes
FROM dated WHERE day IS NOT NULL AND hour IS NOT NULL
GROUP BY 1, 2
"""


def severity_changes(reports: DataFrame) -> DataFrame:
    """Crashes whose severity differs between the first and the latest report version.

    NULL differs from any text and equals NULL.  ``days_between`` is the
    latest minus the first version's ``reported_at``, in fractional days.
    """
    per_crash = reports.groupBy("crash_id").agg(
        F.min(F.struct("report_version", "crash_sev_id", "reported_at")).alias("first"),
        F.max(F.struct("report_version", "crash_sev_id", "reported_at")).alias("latest"),
        F.count_distinct("report_version").alias("versions"),
    )
    gap = F.unix_micros("latest.reported_at") - F.unix_micros("first.reported_at")
    return per_crash.filter(~F.col("first.crash_sev_id").eqNullSafe(F.col("latest.crash_sev_id"))).select(
        "crash_id",
        F.col("first.crash_sev_id").alias("first_severity"),
        F.col("latest.crash_sev_id").alias("latest_severity"),
        "versions",
        (gap / F.lit(float(_MICROS_PER_DAY))).alias("days_between"),
    )


SEVERITY_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT crash_id, report_version, crash_sev_id, reported_at FROM crash_reports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY report_version) AS up,
    row_number() OVER (PARTITION BY crash_id ORDER BY report_version DESC) AS down,
    count(*) OVER (PARTITION BY crash_id) AS versions
  FROM r
),
first AS (SELECT * FROM ranked WHERE up = 1),
latest AS (SELECT * FROM ranked WHERE down = 1)
SELECT f.crash_id, f.crash_sev_id AS first_severity, l.crash_sev_id AS latest_severity, f.versions,
  CAST(epoch_us(l.reported_at) - epoch_us(f.reported_at) AS DOUBLE) / 86400000000.0 AS days_between
FROM first f JOIN latest l ON f.crash_id = l.crash_id
WHERE f.crash_sev_id IS DISTINCT FROM l.crash_sev_id
"""


def crash_fact_table(persons: DataFrame, units: DataFrame, reports: DataFrame) -> DataFrame:
    """Person-level facts: each distinct person with their own unit and the crash's latest report.

    The own unit is the units row of the same crash and unit number; among
    several, the one with the smallest make (NULL last, then the smallest
    style).  ``crash_month`` is the first day of the latest report's crash
    month, NULL without a readable date.
    """
    own_unit = units.groupBy("crash_id", "unit_nbr").agg(
        F.min(
            F.struct(
                F.col("veh_make_id").isNull().alias("make_null"),
                F.col("veh_make_id").alias("veh_make_id"),
                F.col("veh_body_styl_id").isNull().alias("style_null"),
                F.col("veh_body_styl_id").alias("veh_body_styl_id"),
            )
        ).alias("unit")
    )
    needed = reports.select("crash_id", "report_version", "crash_date", "crash_sev_id")
    latest = latest_reports(needed).select(
        "crash_id", "crash_sev_id", month_start(crash_date("crash_date")).alias("crash_month")
    )
    return (
        persons.select("crash_id", "unit_nbr", "prsn_nbr", "prsn_type_id", "prsn_gndr_id", "death_cnt")
        .join(own_unit, ["crash_id", "unit_nbr"], "left")
        .join(latest, "crash_id", "left")
        .select(
            "crash_id",
            "unit_nbr",
            "prsn_nbr",
            "prsn_type_id",
            "prsn_gndr_id",
            "death_cnt",
            F.col("unit.veh_make_id").alias("veh_make_id"),
            F.col("unit.veh_body_styl_id").alias("veh_body_styl_id"),
            "crash_sev_id",
            "crash_month",
        )
    )


def write_crash_fact_table(facts: DataFrame, path: str, max_rows_per_file: int = 5_000_000) -> None:
    """Write facts partitioned by crash month, replacing only the months present in ``facts``.

    Rows are gathered by month, and a month too large for one task is split
    over as many as its size asks for, so a quiet month does not leave a file
    for every input task.  ``max_rows_per_file`` bounds a file's size.
    """
    (
        facts.hint("rebalance", F.col("crash_month"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", str(max_rows_per_file))
        .partitionBy("crash_month")
        .parquet(path)
    )


_FACT_COLUMNS = ("crash_id", "unit_nbr", "prsn_nbr", "prsn_type_id", "prsn_gndr_id", "death_cnt", "veh_make_id")
_FACT_SCHEMA = ", ".join(f"{c} string" for c in (*_FACT_COLUMNS, "veh_body_styl_id", "crash_sev_id"))


def read_crash_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table written by ``write_crash_fact_table``, columns in their usual order."""
    facts = spark.read.schema(f"{_FACT_SCHEMA}, crash_month date").parquet(path)
    return facts.select(
        "crash_id",
        "unit_nbr",
        "prsn_nbr",
        "prsn_type_id",
        "prsn_gndr_id",
        "death_cnt",
        "veh_make_id",
        "veh_body_styl_id",
        "crash_sev_id",
        "crash_month",
    )


CRASH_FACT_TABLE_SQL = """
WITH own AS (
  SELECT crash_id, unit_nbr, veh_make_id, veh_body_styl_id FROM (
    SELECT *, row_number() OVER (PARTITION BY crash_id, unit_nbr
                                 ORDER BY veh_make_id ASC NULLS LAST, veh_body_styl_id ASC NULLS LAST) AS r
    FROM (SELECT DISTINCT * FROM units))
  WHERE r = 1
), latest AS (
  SELECT crash_id, crash_sev_id,
    CAST(date_trunc('month', CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END) AS DATE) AS crash_month
  FROM (SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY report_version DESC) AS r FROM crash_reports)
  WHERE r = 1
)
SELECT p.crash_id, p.unit_nbr, p.prsn_nbr, p.prsn_type_id, p.prsn_gndr_id, p.death_cnt,
  own.veh_make_id, own.veh_body_styl_id, latest.crash_sev_id, latest.crash_month
FROM (SELECT DISTINCT * FROM primary_person) p
LEFT JOIN own ON p.crash_id = own.crash_id AND p.unit_nbr = own.unit_nbr
LEFT JOIN latest ON p.crash_id = latest.crash_id
"""


def county_severity_profile(reports: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per reporting county, from each crash's latest report.

    ``rpt_cnty_id`` is taken as stored (``'NA'`` and NULL are counties like
    any other); ``fatal_share`` is fatal crashes over crashes.
    """
    latest = latest_reports(reports.select("crash_id", "report_version", "rpt_cnty_id", "crash_sev_id"))
    return (
        latest.groupBy("rpt_cnty_id")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count(F.when(F.col("crash_sev_id") == "KILLED", F.lit(1))).alias("fatal_crashes"),
        )
        .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))
    )


COUNTY_SEVERITY_PROFILE_SQL = """
SELECT rpt_cnty_id, count(*) AS crashes, CAST(count_if(crash_sev_id = 'KILLED') AS BIGINT) AS fatal_crashes,
  CAST(count_if(crash_sev_id = 'KILLED') AS DOUBLE) / count(*) AS fatal_share
FROM (SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY report_version DESC) AS r FROM crash_reports)
WHERE r = 1
GROUP BY rpt_cnty_id
"""
