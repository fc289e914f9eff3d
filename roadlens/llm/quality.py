"""Quality rules: fixed limits first, then outliers among texts of the same language and source.

Texts that pass the fixed limits are described by five transformed statistics
(word length, symbols, capitals, punctuation, short words).  For every
(language, source) cell a minimum-covariance-determinant estimate gives the
centre and spread of its ordinary texts: starting from medians, each
concentration step keeps the three quarters of the rows nearest to the current
centre and takes mean and covariance of those, which never raises the
determinant.  Texts far from their cell's centre by Mahalanobis distance are
rejected.  A cell with few texts says little about what is ordinary, so its
texts are held against all texts of their language, or against all there are.

Each step is a grouped quantile and grouped sums over one narrow stored table,
both pre-aggregated before the shuffle, so a source that holds most of the
rows is no heavier than any other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.staging import stored
from roadlens.llm.text_stats import COUNTS, text_counts

register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
CORE_SHARE = 0.75  # rows each concentration step keeps
CORE_FACTOR = 1.41  # makes the core's covariance that of all rows, for five normal statistics
SMOOTHING = 20  # words of an ordinary text added to each text, so that short ones vary no more than long ones
# The least standard deviation of each statistic: cells where nearly every text has no symbols stay invertible.
LEAST_SPREAD = {"word_length": 0.03, "symbols": 0.03, "capitals": 0.03, "marks": 0.03, "short_words": 0.05}
STATISTICS = tuple(LEAST_SPREAD)
PAIRS = tuple((i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS)))


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated eight-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _statistics() -> dict[str, Column]:
    words, chars = F.col("n_words"), F.col("word_chars")

    def root_share(name: str) -> Column:
        return F.sqrt(F.col(name) / (chars + 1))

    return {
        "word_length": F.log((chars + 5.0 * SMOOTHING) / (words + SMOOTHING)),
        "symbols": root_share("n_symbols"),
        "capitals": root_share("n_capitals"),
        "marks": root_share("n_marks"),
        "short_words": (F.col("n_short_words") + 0.4 * SMOOTHING) / (words + SMOOTHING),
    }


def _start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First estimate of each cell: medians, and half the width of the middle half as spread."""
    least = np.array(list(LEAST_SPREAD.values()))
    for cells in batches:
        out = []
        for cell, quartiles in zip(cells["cell"], cells["quartiles"]):
            low, middle, high = np.stack([np.asarray(q, float) for q in quartiles]).T
            spread = np.maximum((high - low) / 1.349, least)
            out.append((cell, middle, np.diag(spread**-2.0).ravel()))
        yield pd.DataFrame(out, columns=["cell", "centre", "precision"])


def _concentrate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each cell from the sums over its core."""
    least = np.array(list(LEAST_SPREAD.values()))
    for cells in batches:
        out = []
        for cell, n, sums, products in zip(cells["cell"], cells["n"], cells["sums"], cells["products"]):
            centre = np.asarray(sums, float) / n
            square = np.zeros((len(least), len(least)))
            for (i, j), value in zip(PAIRS, products):
                square[i, j] = square[j, i] = value / n - centre[i] * centre[j]
            out.append((cell, centre, np.linalg.inv(CORE_FACTOR * square + np.diag(least**2)).ravel()))
        yield pd.DataFrame(out, columns=["cell", "centre", "precision"])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's statistics from its cell's centre."""
    gap = [F.col(s) - F.col("centre")[i] for i, s in enumerate(STATISTICS)]
    width = len(STATISTICS)
    return reduce(
        add, [gap[i] * gap[j] * F.col("precision")[i * width + j] * (1 if i == j else 2) for i, j in PAIRS]
    )


def ordinary_texts(described: DataFrame, steps: int = 5) -> DataFrame:
    """(cell, centre, precision) for every cell of ``described``: the robust estimates, stored."""
    kinds = "cell string, centre array<double>, precision array<double>"
    quartiles = F.array(*[F.percentile_approx(s, [0.25, 0.5, 0.75], 1000) for s in STATISTICS])
    cells = described.groupBy("cell").agg(quartiles.alias("quartiles"))
    estimates = stored(cells.mapInPandas(_start, kinds), "cell-estimates")
    for _ in range(steps):
        far = described.join(estimates, "cell").withColumn("distance", _distance())
        reach = far.groupBy("cell").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("reach"))
        core = far.join(reach, "cell").filter(F.col("distance") <= F.col("reach"))
        sums = core.groupBy("cell").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(s) for s in STATISTICS]).alias("sums"),
            F.array(*[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in PAIRS]).alias("products"),
        )
        estimates = stored(sums.mapInPandas(_concentrate, kinds), "cell-estimates")
    return estimates


def quality_verdicts(docs: DataFrame, cutoff: float = 60.0, least_rows: int = 50) -> DataFrame:
    """``docs`` (text, lang, source and any id columns) with counts in place of the text, and a verdict.

    Adds base_failed, distance (squared; NULL if the fixed limits already
    failed) and kept.  A NULL text has no words and fails.  NULL languages and
    sources form cells of their own.  Texts of cells with fewer than
    ``least_rows`` are judged by all texts of their language, and where the
    language has fewer too, by all texts.  Equal rows get equal verdicts, and an empty
    input an empty result.  Columns that have the names of the new ones are replaced.
    """
    ids = [c for c in docs.columns if c not in ("text", "lang", "source")]
    # The other columns stay apart, so that none clashes with those used here.
    docs = docs.select("text", "lang", "source", F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in ids]).alias("ids"))
    counted = stored(
        text_counts(docs).withColumn("base_failed", base_failed()), "text-counts"
    )
    own = F.to_json(F.struct("lang", "source"))
    passed = counted.filter(~F.col("base_failed")).withColumns(_statistics()).withColumn("own_cell", own)
    by_language = Window.partitionBy("lang")
    sizes = stored(
        passed.groupBy("own_cell", "lang")
        .agg(F.count(F.lit(1)).alias("cell_rows"))
        .withColumn("language_rows", F.sum("cell_rows").over(by_language))
        .withColumn("least_cell", F.min("cell_rows").over(by_language))
        .drop("lang"),
        "cell-sizes",
    )
    language, everything = F.concat(F.lit("language "), F.to_json(F.struct("lang"))), F.lit("all")
    large, large_language = F.col("cell_rows") >= least_rows, F.col("language_rows") >= least_rows
    some_rare = not sizes.filter(~large_language).isEmpty()
    # Each text is judged by one cell, and counts towards all those it belongs to that judge any.
    described = stored(
        passed.join(sizes, "own_cell").withColumns(
            {
                "cell": F.when(large, F.col("own_cell")).when(large_language, language).otherwise(everything),
                "cells": F.array_compact(
                    F.array(
                        F.when(large, F.col("own_cell")),
                        F.when(large_language & (F.col("least_cell") < least_rows), language),
                        F.when(F.lit(some_rare), everything),
                    )
                ),
            }
        ),
        "text-statistics",
    )
    estimates = ordinary_texts(described.select(F.explode("cells").alias("cell"), *STATISTICS))
    judged = described.join(estimates, "cell").withColumn("distance", _distance())
    judged = judged.withColumn("kept", F.col("distance") <= cutoff)
    failed = counted.filter("base_failed").withColumns(
        {"distance": F.lit(None).cast("double"), "kept": F.lit(False)}
    )
    results = [*COUNTS, "base_failed", "distance", "kept"]
    kept = [F.col("ids").getField(c).alias(c) for c in ids if c not in results]
    return judged.select(failed.columns).unionByName(failed).select(*kept, "lang", "source", *results)
