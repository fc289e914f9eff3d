"""Writing result tables in any Spark file format, and reading them back.

CSV output has a header row (also for an empty result, which leaves a
header-only file), keeps surrounding spaces, and doubles quotes inside quoted
values so ordinary CSV tools read it.  Reading it back uses the same dialect
and takes every column as text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV dialect used for every CSV this library writes.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matching options for reading such CSV back: quoted line breaks stay in values.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "multiLine": "true",
}

# A quoted field: at the start or after a comma, and closed before the next comma or the end.
_QUOTED = r'(^|,)"(?:[^"]++|"")*+"(?=,|\r?$)'


def csv_read_options(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """How to read the CSV files under ``path``: in parts, or whole where a record goes over several lines.

    Spark reads a file with ``multiLine`` in one task.  Without ``options``, a
    first pass looks for lines that are not whole records; if there are none,
    large files can be split.
    """
    if options:
        return {**CSV_READ_OPTIONS, **options}
    lines = spark.read.option("lineSep", "\n").text(path).filter(F.col("value").rlike('["\r]'))
    rest = F.regexp_replace("value", _QUOTED, "$1")
    broken = lines.filter(rest.contains('"') | F.col("value").rlike(r"\r(?!\z)"))
    return {**CSV_READ_OPTIONS, "multiLine": str(not broken.isEmpty()).lower()}


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace whatever ``path`` holds with ``df`` in format ``fmt``.

    The write runs in parallel, one file per partition; nothing is collected
    on the Spark driver.  A NULL in a CSV of one column would be a blank line,
    which readers skip, so it is written as quoted empty text, which reads
    back as NULL.
    """
    if fmt == "csv" and len(df.columns) == 1:
        name = df.columns[0]
        df = df.select(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(name))
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def read_written(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder written by ``write_table``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)
