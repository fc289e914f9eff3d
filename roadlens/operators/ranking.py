"""Deterministic rankings: top-k, rank slices and top-n per group.

Every ranking orders by its measure descending, then by its key columns
ascending, NULLs last in both, so ties are settled the same way under any
partitioning.  ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``:
each task keeps only its own k best rows and no full sort or single-partition
exchange of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.workspace import new_folder


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def ranking_order(measure: str, keys: str | Sequence[str]) -> list[Column]:
    """Sort expressions: measure descending, then keys ascending, NULLs last."""
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in _names(keys)]


def top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int) -> DataFrame:
    """The k rows with the largest measure, in rank order."""
    return df.orderBy(*ranking_order(measure, keys)).limit(k)


def rank_slice(
    df: DataFrame, measure: str, keys: str | Sequence[str], first: int, last: int
) -> DataFrame:
    """Ranks ``first`` to ``last`` (1-based, inclusive), in rank order."""
    return df.orderBy(*ranking_order(measure, keys)).offset(first - 1).limit(last - first + 1)


def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    measure: str,
    keys: str | Sequence[str],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The n best rows of every group, numbered from 1 in ``rank_name``.

    Meant for aggregated input (one row per group and key).  Spark plans the
    filter on ``row_number`` as a ``WindowGroupLimit``, so each task drops rows
    beyond n before the exchange.
    """
    window = Window.partitionBy(*_names(group)).orderBy(*ranking_order(measure, keys))
    return df.withColumn(rank_name, F.row_number().over(window)).filter(F.col(rank_name) <= n)


def best_per_group(
    df: DataFrame, group: str | Sequence[str], measure: str, key: str
) -> DataFrame:
    """One row per group: the key with the largest measure, ties to the smaller key.

    Written as a ``min`` over a struct so it runs as a hash aggregate with a
    map-side partial step; a group holding most rows never lands in one sort.
    Rows whose key is NULL lose against any non-NULL key.
    """
    best = F.min(
        F.struct(
            (-F.col(measure)).alias("neg"),
            F.col(key).isNull().alias("key_is_null"),
            F.col(key).alias("key"),
        )
    ).alias("best")
    return df.groupBy(*_names(group)).agg(best).select(
        *_names(group),
        F.col("best.key").alias(key),
        (-F.col("best.neg")).alias(measure),
    )


def ranked_with_totals(df: DataFrame, order: Sequence[Column], measure: str) -> DataFrame:
    """Every row with its ``rank`` from 1, the ``running_total`` of ``measure`` so far and its ``grand_total``.

    ``order`` must leave no ties.  Rows are cut into ranges of the order, which
    are numbered and summed apart; the ranges before one are then added from
    their totals, a row each.  So no task sorts all rows, however many ranks there are.
    """
    path = new_folder(df.sparkSession, "ranked")
    ranges = df.repartitionByRange(*order).withColumn("ranked_range", F.spark_partition_id())
    ranges.write.parquet(path)
    ranges = df.sparkSession.read.schema(ranges.schema).parquet(path)
    upto = Window.orderBy("ranked_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("ranked_range").agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).alias("total"))
    before = totals.select(
        "ranked_range",
        F.coalesce(F.sum("rows").over(upto), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("total").over(upto), F.lit(0)).alias("total_before"),
        F.sum("total").over(Window.partitionBy(F.lit(0))).alias("grand_total"),
    )
    within = Window.partitionBy("ranked_range").orderBy(*order)
    numbered = ranges.withColumns(
        {"own_rank": F.row_number().over(within), "own_total": F.sum(measure).over(within.rowsBetween(Window.unboundedPreceding, 0))}
    )
    return numbered.join(F.broadcast(before), "ranked_range").select(
        *df.columns,
        (F.col("rows_before") + F.col("own_rank")).alias("rank"),
        (F.col("total_before") + F.col("own_total")).alias("running_total"),
        "grand_total",
    )
