"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order; each takes (spark, docs, root), where ``docs``
is what the stage before kept, and returns a DataFrame.  All but the last
return the columns of ``docs``.  ``run`` applies them to a folder's
``documents`` table, storing each result before the next stage reads it.
A stage's result must be stored before another stage starts, which deletes
what the first one wrote for itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import exact_dedup, mixing, near_dedup, packing, quality
from roadlens.llm.staging import discard, from_files, numbered, recording, stored

ROW = "row"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left: list[str] = []  # folders that earlier stages wrote for themselves


def _tidy(stage: Stage) -> Stage:
    """A stage that first deletes what earlier ones left, unless its ``docs`` still read it."""

    @wraps(stage)
    def tidy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        discard(spark, _left, docs)
        with recording(_left):
            return stage(spark, docs, root)

    return tidy


def _fields(rows: DataFrame, *names: str) -> DataFrame:
    return rows.select(ROW, *[F.col(f"whole.{n}").alias(n) for n in names])


def _keep(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The original columns of the rows that were not turned down."""
    dropped = stored(verdicts.filter("NOT kept").select(ROW), "dropped-rows")
    return rows.join(dropped, ROW, "left_anti").select("whole.*")


@_tidy
def quality_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = numbered(docs, ROW)
    return _keep(rows, quality.quality_verdicts(_fields(rows, "lang", "source", "text")))


@_tidy
def exact_dedup_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = numbered(docs, ROW)
    return _keep(rows, exact_dedup.duplicate_groups(_fields(rows, "doc_id", "text"), row_col=ROW))


@_tidy
def near_dedup_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows = numbered(docs, ROW)
    return _keep(rows, near_dedup.near_duplicates(_fields(rows, "doc_id", "text")))


@_tidy
def mixing_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in an order that interleaves the sources at their target weights."""
    return mixing.mixture(numbered(docs, ROW)).select("whole.*")


def _as_stored(docs: DataFrame) -> DataFrame:
    """Id and text in the order of the files' names and rows, which Spark does not keep: it reads large files first.

    Rows that do not come straight from files are in order already.
    """
    if not from_files(docs):
        return docs
    file = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    # Part numbers have five digits or more, so longer names come later.
    order = [F.length("file"), F.col("file"), F.col("place")]
    return file.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")


@_tidy
def packing_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, piece by piece, numbered in the documents' order."""
    return packing.packed_sequences(_as_stored(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("exact dedup", exact_dedup_stage),
    ("near dedup", near_dedup_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``root``/documents.parquet."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        result = stored(stage(spark, docs, root), name.replace(" ", "-"))
        discard(spark, _left, result)
        docs = result
    return docs
