"""Loading, checking, de-duplicating and staging the extract tables.

The extract arrives as one table per file set.  Column names are matched
without regard to case and handled in lower case.  Values stay exactly as read:
``'NA'`` is text and differs from NULL, and no column is trimmed or cast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import EXTRACT_TABLES, REQUIRED_COLUMNS
from roadlens.sources.sinks import csv_read_options
from roadlens.sources.zipped import read_zipped_csv


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Conventional location of a table under a folder: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (the source headers are upper case)."""
    return df.toDF(*[c.lower() for c in df.columns])


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one table in any Spark format, with lower-case column names.

    CSV is read with a header row and every column as text (no inference),
    so codes such as ``07001`` keep their leading zeros; quoted fields may
    hold commas, doubled quotes and line breaks.
    """
    settings = csv_read_options(spark, path, options) if fmt == "csv" else options or {}
    return lower_case_columns(spark.read.format(fmt).options(**settings).load(path))


def require_columns(name: str, df: DataFrame, required: Iterable[str] | None = None) -> DataFrame:
    """Fail, naming the table and column, if a required column is missing."""
    needed = REQUIRED_COLUMNS.get(name, ("crash_id",)) if required is None else tuple(required)
    present = {c.lower() for c in df.columns}
    for column in needed:
        if column.lower() not in present:
            raise ValueError(f"table {name!r} has no required column {column!r}")
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a table, comparing every column; NULLs compare equal.

    Planned as a hash aggregate over all columns with a map-side partial step,
    so many copies of one row are merged before the shuffle.
    """
    return df.distinct()


# How archive members' names begin where that is not the table's name.
ARCHIVE_STEMS = {"endorsements": "endorse", "restrictions": "restrict"}


def read_extract(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = EXTRACT_TABLES,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """The named tables as read from ``<root>/<name>.<fmt>``, checked, duplicates kept.

    With ``fmt="zip"``, ``root`` holds zip archives (at any depth) whose CSV
    members begin with the table's name, in any case.
    """
    tables = {}
    for name in names:
        if fmt == "zip":
            try:
                df = read_zipped_csv(spark, root, f"{ARCHIVE_STEMS.get(name, name)}*.csv")
            except ValueError as error:
                raise ValueError(f"table {name}: {error}") from error
        else:
            df = read_table(spark, table_path(root, name, fmt), fmt, options)
        tables[name] = require_columns(name, df)
    return tables


# Marker file written into a staged table's folder: its rows are already distinct.
DISTINCT_MARKER = "_DISTINCT_ROWS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_marked_distinct(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a staged table whose rows are known to be distinct."""
    fs, folder = _hadoop_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, DISTINCT_MARKER)
    return bool(fs.exists(marker))


def distinct_extract(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = EXTRACT_TABLES,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """The named tables reduced to their distinct rows, as every analysis expects.

    Tables staged by ``stage_tables`` carry a marker and are read as they
    are; others are de-duplicated here, which costs a shuffle of the table.
    """
    tables = read_extract(spark, root, names, fmt, options)
    return {
        name: df if is_marked_distinct(spark, table_path(root, name, fmt)) else distinct_rows(df)
        for name, df in tables.items()
    }


def stage_tables(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each de-duplicated table to ``<folder>/<name>.parquet`` and read it back.

    ``tables`` must already be reduced to distinct rows; each written folder
    gets a marker so that ``distinct_extract`` over ``folder`` skips the
    de-duplication.  Staging once lets every later query read the distinct
    rows from shared storage instead of shuffling the raw table again, and a
    lost executor costs a re-read rather than a re-shuffle.
    """
    staged = {}
    for name, df in tables.items():
        path = table_path(folder, name)
        df.write.mode("overwrite").parquet(path)
        fs, target = _hadoop_path(spark, path)
        fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, DISTINCT_MARKER), True).close()
        staged[name] = spark.read.parquet(path)
    return staged
