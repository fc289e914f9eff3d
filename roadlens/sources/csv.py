"""Reading extract tables from CSV files with a header row.

The extract's CSV quotes fields holding commas, quotes or line breaks and
doubles quotes inside them.  Every column is read as text: codes such as
``07001`` keep their leading zeros, ``NA`` stays text and an empty field is
NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.sinks import csv_read_options
from roadlens.sources.tables import lower_case_columns


def read_csv_text(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """All rows of the CSV files under ``path``, every column as text.

    Large files are split over tasks unless they have quoted line breaks, which
    takes a first pass over them (see ``csv_read_options``).  Any ``options``
    replace that pass; files are then read whole unless ``multiLine`` is false.
    """
    return lower_case_columns(spark.read.format("csv").options(**csv_read_options(spark, path, options)).load(path))


def read_csv_inferred(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """The CSV files under ``path`` with a type inferred per column from its values.

    Inference costs an extra pass over the data (``samplingRatio`` bounds it);
    columns whose values are all integers become integers, and so on.  Codes
    with leading zeros lose them, which is why the analyses read text.
    """
    merged = {**csv_read_options(spark, path, options), "inferSchema": "true", **(options or {})}
    return lower_case_columns(spark.read.format("csv").options(**merged).load(path))
