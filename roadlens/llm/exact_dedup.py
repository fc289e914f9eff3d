"""Exact duplicates: one row stays of each group of texts equal after lower-casing A-Z.

Texts are compared by SHA-256.  A Misra-Gries summary per task finds the
digests that may be frequent.  Those are counted exactly and, being few by
construction, their winners are broadcast, so the rows of a huge group are
settled where they lie.  All other digests go through an ordinary shuffle, in
which no group can hold more than about 1/``counters`` of the rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.staging import stored

register_pickle_by_value(sys.modules[__name__])

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _summary(counters: int):
    """Misra-Gries over one task's digests: at most ``counters`` of them, each with its lower bound."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, object), np.zeros(0, np.int64)
        for batch in batches:
            found = batch.column(0).value_counts()
            values = np.array(found.field(0).to_pylist(), object)
            keys, where = np.unique(np.concatenate([keys, values]), return_inverse=True)
            counts = np.bincount(
                where, np.concatenate([counts, found.field(1).to_numpy()]), len(keys)
            ).astype(np.int64)
            if len(keys) > counters:
                counts -= np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1]
                keys, counts = keys[counts > 0], counts[counts > 0]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counts)], ["digest", "estimate"])

    return summarise


def frequent_digests(digests: DataFrame, counters: int = 1000) -> DataFrame:
    """Every digest with more than about 1/``counters`` of the rows, among at most ``2 * counters`` rows.

    Summaries are added up; an estimate falls short of the true count by at
    most rows / (counters + 1).
    """
    summed = (
        digests.select("digest")
        .mapInArrow(_summary(counters), "digest binary, estimate long")
        .groupBy("digest")
        .agg(F.sum("estimate").alias("estimate"))
    )
    return summed.orderBy(F.desc("estimate"), "digest").limit(2 * counters).select("digest")


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None, counters: int = 1000
) -> DataFrame:
    """One row per input row: doc_id, row, digest, keep_id, keep_row, group_size, kept.

    The row with the largest id of each group stays.  A NULL text equals an
    empty one, a NULL id is smaller than any other, and of rows that repeat an
    id the one with the larger ``row`` stays (``row_col``, or assigned here).
    An empty input gives an empty result.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    digests = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        ),
        "text-digests",
    )
    frequent = stored(frequent_digests(digests, counters), "frequent-digests")
    winner = F.max(F.struct("doc_id", "row"))

    def settle(part: DataFrame) -> DataFrame:
        return part.groupBy("digest").agg(winner.alias("winner"), F.count(F.lit(1)).alias("group_size"))

    # At most 2 * counters rows of a digest and three numbers: bounded whatever the input size.
    heavy = settle(digests.join(F.broadcast(frequent), "digest", "left_semi"))
    light = digests.join(F.broadcast(frequent), "digest", "left_anti")
    joined = digests.join(F.broadcast(heavy), "digest").unionByName(light.join(settle(light), "digest"))
    return joined.select(
        "doc_id",
        "row",
        "digest",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("winner.row").alias("keep_row"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
    )
