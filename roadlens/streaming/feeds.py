"""Structured Streaming jobs over arriving extract files and the crash-report feed.

Every job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder and writes to a sink that tolerates replays.
By default a job processes what has arrived and stops (for scheduled runs);
pass ``trigger={"processingTime": "1 minute"}`` to keep it running.

* de-duplicating jobs use Spark's stateful ``dropDuplicates`` and the file
  sink, which commits each micro-batch exactly once;
* running aggregates run in update mode and append each micro-batch's changed
  rows to an ``UpdateLog`` folder named by batch id, so a replayed batch
  overwrites itself and readers take each key's row from the latest batch;
* the latest-version table merges each micro-batch with ``ReportTable``,
  which only ever replaces a row by a higher version.

No watermark is set: late rows are never dropped, so de-duplication state
keeps every key seen.  On a cluster, set the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk and in checkpoints rather than on the JVM heap.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from roadlens.functions import utc_day, utc_hour_start
from roadlens.plans.reports import ReportTable
from roadlens.workspace import delete_folder

# Functions of this module run on executors (pandas batches); shipping them by
# value means executors need pandas, not an installed copy of this package.
register_pickle_by_value(sys.modules[__name__])


def arriving_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files appearing in ``folder`` whose names match ``name_glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


class UpdateLog:
    """Rows emitted by an update-mode aggregate, one folder per micro-batch.

    Each batch's rows are written to ``batch_id=<n>`` with overwrite, so a batch
    replayed after a restart replaces its own earlier attempt.  The current
    value of a key is its row from the highest batch id.

    Given the ``keys``, every ``fold_every``-th batch also takes over the current
    rows of all keys.  Folders that this object wrote are deleted once two such
    batches have followed them: readers can finish, and a replayed batch still
    finds what it folds.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (), fold_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys, self.fold_every = list(keys), fold_every
        self._written: set[int] = set()
        self._folds: set[int] = set()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id:012d}"

    def append(self, batch: DataFrame, batch_id: int) -> None:
        fold = self.keys and self._written and batch_id % self.fold_every == 0
        if fold:
            earlier = self.spark.read.parquet(self.path).filter(F.col("batch_id") < batch_id)
            rows = earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id)))
            batch = self._latest(rows, self.keys).select(*batch.columns)
        batch.write.mode("overwrite").parquet(self._folder(batch_id))
        self._written.add(batch_id)
        if fold:
            previous = max((f for f in self._folds if f < batch_id), default=0)
            for old in [b for b in self._written if b < previous]:
                delete_folder(self.spark, self._folder(old))
                self._written.remove(old)
            self._folds.add(batch_id)

    @staticmethod
    def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        latest = F.max(F.struct("batch_id", *values)).alias("latest")
        return rows.groupBy(*keys).agg(latest).select(*keys, *[f"latest.{c}" for c in values])

    def current(self, keys: list[str]) -> DataFrame:
        return self._latest(self.spark.read.parquet(self.path), keys)


# Default trigger: process what has arrived, then stop (for scheduled runs).
DRAIN = {"availableNow": True}


def _start(
    stream: DataFrame,
    checkpoint: str,
    sink=None,
    path: str | None = None,
    mode: str = "append",
    trigger: dict | None = None,
):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    return writer.trigger(**(trigger or DRAIN)).start()


def _first_copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once.  The state holds a SHA-256 of every row seen, not the row."""
    # Names go with the values, and NULLs are left out, so different rows never give the same text.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*rows.columns)), 256))
    return rows.withColumn("row_digest", digest).dropDuplicates(["row_digest"]).drop("row_digest")


def ingest_units(units: DataFrame, staged: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct units row to ``staged`` once, whenever and however often it arrives."""
    return _start(_first_copies(units), checkpoint, path=staged, trigger=trigger)


def dedup_reports(reports: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Forward each (crash_id, report_version) once to an append-only Parquet sink."""
    return _start(reports.dropDuplicates(["crash_id", "report_version"]), checkpoint, path=sink, trigger=trigger)


def upsert_reports(
    spark: SparkSession, reports: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest version of every crash report in ``target`` as versions arrive."""
    table = ReportTable(spark, target)
    return _start(reports, checkpoint, sink=lambda batch, _: table.merge(batch), trigger=trigger)


def running_make_counts(
    spark: SparkSession, units: DataFrame, log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of distinct units rows per make, repeated rows counted once."""
    counts = _first_copies(units).groupBy("veh_make_id").agg(F.count(F.lit(1)).alias("units"))
    updates = UpdateLog(spark, log, ["veh_make_id"])
    return _start(counts, checkpoint, sink=updates.append, mode="update", trigger=trigger)


def _windowed_counts(
    spark: SparkSession,
    versions: DataFrame,
    bucket,
    measures: dict,
    log: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    counts = versions.dropDuplicates(["crash_id", "report_version"]).groupBy(bucket).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return _start(counts, checkpoint, sink=UpdateLog(spark, log, [bucket]).append, mode="update", trigger=trigger)


def _distinct_crashes(
    spark: SparkSession,
    versions: DataFrame,
    bucket,
    name: str,
    log: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    pairs = versions.select(bucket, "crash_id")
    key = pairs.columns[0]
    counts = pairs.dropDuplicates([key, "crash_id"]).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return _start(counts, checkpoint, sink=UpdateLog(spark, log, [key]).append, mode="update", trigger=trigger)


def hourly_fatal_reports(
    spark: SparkSession, reports: DataFrame, folder: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Fatal report versions and distinct fatal crashes per UTC clock hour of arrival.

    Two queries share the source: one counts distinct versions per hour, the
    other distinct crashes per hour, each de-duplicated by its own state.
    """
    fatal = reports.filter(F.col("crash_sev_id") == "KILLED").withColumn(
        "window_start", utc_hour_start("reported_at")
    )
    return [
        _windowed_counts(
            spark, fatal, "window_start", {"fatal_versions": F.count(F.lit(1))},
            f"{folder}/versions", f"{folder}/checkpoints/versions", trigger,
        ),
        _distinct_crashes(
            spark, fatal, "window_start", "fatal_crashes", f"{folder}/crashes", f"{folder}/checkpoints/crashes",
            trigger,
        ),
    ]


def hourly_fatal_result(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-hour counts written by ``hourly_fatal_reports``."""
    versions = UpdateLog(spark, f"{folder}/versions").current(["window_start"])
    crashes = UpdateLog(spark, f"{folder}/crashes").current(["window_start"])
    return versions.join(crashes, "window_start", "inner").select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "fatal_versions",
        "fatal_crashes",
    )


def daily_report_volume(
    spark: SparkSession, reports: DataFrame, folder: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Versions, distinct crashes and amendments per UTC day of arrival."""
    dated = reports.withColumn("day", utc_day("reported_at"))
    return [
        _windowed_counts(
            spark,
            dated,
            "day",
            {
                "versions": F.count(F.lit(1)),
                "amendments": F.count(F.when(F.col("report_version") > 1, F.lit(1))),
            },
            f"{folder}/versions",
            f"{folder}/checkpoints/versions",
            trigger,
        ),
        _distinct_crashes(
            spark, dated, "day", "crashes", f"{folder}/crashes", f"{folder}/checkpoints/crashes", trigger
        ),
    ]


def daily_volume_result(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-day volume written by ``daily_report_volume``."""
    versions = UpdateLog(spark, f"{folder}/versions").current(["day"])
    crashes = UpdateLog(spark, f"{folder}/crashes").current(["day"])
    return versions.join(crashes, "day", "inner").select("day", "versions", "crashes", "amendments")


ALERT_SCHEMA = "crash_id string, alert_version int, alert_reported_at timestamp"


def _first_fatal_version(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.exists:
        return
    best = None
    for pdf in batches:
        killed = pdf[pdf["crash_sev_id"] == "KILLED"]
        if len(killed):
            row = killed.sort_values("report_version", kind="stable").iloc[0]
            if best is None or row["report_version"] < best[1]:
                best = (key[0], int(row["report_version"]), row["reported_at"])
    if best is not None:
        state.update((True,))
        yield pd.DataFrame([best], columns=["crash_id", "alert_version", "alert_reported_at"])


def fatal_crash_alerts(reports: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One alert per crash, the first time a version with severity ``KILLED`` arrives.

    Per-crash state remembers that the alert went out, across restarts; the
    file sink appends each alert exactly once.  Within the micro-batch that
    first shows a fatal version, the lowest such version is reported.
    """
    killed = reports.filter(F.col("crash_sev_id") == "KILLED").select(
        "crash_id", "report_version", "reported_at", "crash_sev_id"
    )
    alerts = killed.groupBy("crash_id").applyInPandasWithState(
        _first_fatal_version, ALERT_SCHEMA, "alerted boolean", "append", GroupStateTimeout.NoTimeout
    )
    return _start(alerts, checkpoint, path=sink, trigger=trigger)


# Reference SQL for the final state of each stream, over the whole tables.
STREAM_UNITS_INGEST_SQL = "SELECT DISTINCT * FROM units"

STREAM_DEDUP_REPORTS_SQL = "SELECT DISTINCT * FROM crash_reports"

STREAM_RUNNING_MAKE_COUNTS_SQL = (
    "SELECT veh_make_id, count(*) AS units FROM (SELECT DISTINCT * FROM units) GROUP BY veh_make_id"
)

STREAM_HOURLY_FATAL_REPORTS_SQL = """
WITH v AS (
  SELECT DISTINCT crash_id, report_version, epoch_us(reported_at) // 3600000000 * 3600000000 AS start_us
  FROM crash_reports WHERE crash_sev_id = 'KILLED'
)
SELECT to_timestamp(CAST(start_us // 1000000 AS DOUBLE)) AS window_start,
  to_timestamp(CAST((start_us + 3600000000) // 1000000 AS DOUBLE)) AS window_end,
  count(*) AS fatal_versions, count(DISTINCT crash_id) AS fatal_crashes
FROM v GROUP BY start_us
"""

STREAM_DAILY_REPORT_VOLUME_SQL = """
WITH v AS (
  SELECT DISTINCT crash_id, report_version,
    DATE '1970-01-01' + CAST(epoch_us(reported_at) // 86400000000 AS INTEGER) AS day
  FROM crash_reports
)
SELECT day, count(*) AS versions, count(DISTINCT crash_id) AS crashes, CAST(count_if(report_version > 1) AS BIGINT) AS amendments
FROM v GROUP BY day
"""

STREAM_FATAL_CRASH_ALERTS_SQL = """
SELECT crash_id, report_version AS alert_version, reported_at AS alert_reported_at FROM (
  SELECT crash_id, report_version, reported_at,
    row_number() OVER (PARTITION BY crash_id ORDER BY report_version) AS r
  FROM crash_reports WHERE crash_sev_id = 'KILLED'
) WHERE r = 1
"""
