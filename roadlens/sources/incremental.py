"""Loading newly arrived extract files into a staged, de-duplicated table.

A load lists the source folder, skips the files its log names, reads the new
ones, drops rows already staged (whole-row comparison, NULLs equal) and
writes the rest to a folder of its own; only then does it log that folder and
the files' names.  Readers see logged folders alone, so a load stopped at any
point leaves nothing behind that counts, and the next one takes the same files
again.  Both the staged table and the log live on shared storage.

Each load's rows are partitioned by a prefix of the crash id, and new rows are
compared only with the staged partitions of the prefixes they bring.  The
names of the source folder's files are listed on the Spark driver; no rows are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "file string, folder string"
_LOAD, _PREFIX, _KNOWN = "load", "crash_prefix", "already_staged"
BYTES_PER_TASK = 4 << 20  # of files, which may hold ten times as much once read


class IncrementalLoader:
    """Keeps a staged table in step with a folder of arriving files."""

    def __init__(
        self, spark: SparkSession, staged: str, log: str, fmt: str = "parquet", prefix_length: int = 2
    ):
        self.spark = spark
        self.staged = staged.rstrip("/")
        self.log = log.rstrip("/")
        self.fmt = fmt
        self.prefix_length = prefix_length

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _exists(self, path: str) -> bool:
        fs, hadoop_path = self._fs(path)
        return bool(fs.exists(hadoop_path))

    def arrived(self, source: str) -> list[str]:
        """Data files in ``source``, in name order (hidden and marker files skipped)."""
        fs, root = self._fs(source)
        names = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isFile() and not name.startswith(("_", ".")):
                names.append(status.getPath().toString())
        return sorted(names)

    def _entries(self) -> list[tuple[str, str]]:
        """(file, staged folder) of every finished load; a log entry counts once Spark has committed it."""
        if not self._exists(self.log):
            return []
        fs, root = self._fs(self.log)
        entries = [status.getPath().toString() for status in fs.listStatus(root) if status.isDirectory()]
        done = [entry for entry in entries if self._exists(f"{entry}/_SUCCESS")]
        return [tuple(r) for r in self.spark.read.schema(_LOG_SCHEMA).parquet(*done).collect()] if done else []

    def loaded(self) -> list[str]:
        """Files already loaded, as recorded in the log."""
        return [file for file, _ in self._entries()]

    def _staged(self) -> DataFrame | None:
        folders = sorted({f"{self.staged}/{folder}" for _, folder in self._entries()})
        if not folders:
            return None
        return self.spark.read.option("basePath", self.staged).parquet(*folders).drop(_LOAD)

    def _tasks(self, pending: list[str]) -> int:
        """How many tasks compare the rows of these files with the staged ones."""
        paths = [*pending, *{f"{self.staged}/{folder}" for _, folder in self._entries()}]
        size = sum(fs.getContentSummary(path).getLength() for fs, path in map(self._fs, paths))
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_TASK))

    def table(self) -> DataFrame:
        """The staged table, in its source columns; an error before the first load."""
        staged = self._staged()
        if staged is None:
            raise ValueError(f"nothing has been loaded into {self.staged} yet")
        return staged.drop(_PREFIX)

    def load(self, source: str, max_files: int | None = None) -> list[str]:
        """Load files not loaded before, oldest name first; returns the files loaded.

        ``max_files`` bounds one run's work; the next run resumes with the
        first file not yet in the log.
        """
        done = set(self.loaded())
        pending = [f for f in self.arrived(source) if f not in done]
        if max_files is not None:
            pending = pending[:max_files]
        if not pending:
            return []
        raw = self.spark.read.format(self.fmt).load(pending)
        # A letter in front keeps the partition value text when Spark infers partition types.
        prefix = F.concat(F.lit("c"), F.coalesce(F.substring("crash_id", 1, self.prefix_length), F.lit("")))
        incoming = raw.withColumn(_PREFIX, prefix)
        columns, rows = incoming.columns, incoming.withColumn(_KNOWN, F.lit(False))
        existing = self._staged()
        if existing is not None:
            touched = F.broadcast(incoming.select(_PREFIX).distinct())
            rows = rows.unionByName(existing.join(touched, _PREFIX, "left_semi").select(*columns, F.lit(True).alias(_KNOWN)))
        # Equal rows meet in tasks whose number follows the size of the tables, so that none has to hold much.
        met = rows.repartition(self._tasks(pending), *columns)
        incoming = met.groupBy(*columns).agg(F.max(_KNOWN).alias(_KNOWN)).filter(~F.col(_KNOWN)).drop(_KNOWN)
        name = f"{_LOAD}=run-{uuid.uuid4().hex}"
        # About one file for each prefix, more where a prefix holds much.
        spread = incoming.hint("rebalance", F.col(_PREFIX))
        spread.write.partitionBy(_PREFIX).parquet(f"{self.staged}/{name}")
        entry = self.spark.createDataFrame([(f, name) for f in pending], _LOG_SCHEMA)
        entry.coalesce(1).write.parquet(f"{self.log}/{name}")
        return pending
