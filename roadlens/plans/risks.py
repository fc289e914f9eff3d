"""What makes crashes deadly: combinations of contributing factors, and riding unbelted."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import int_text, is_digits
from roadlens.plans.reports import latest_reports
from roadlens.schemas import PLACEHOLDER_CRASH_ID
from roadlens.workspace import shared_root

FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id")
TERMS = ("unbelted", "male", "passenger", "age_decades")


def factor_combinations(units: DataFrame, reports: DataFrame, one_in: int = 500) -> DataFrame:
    """Sets of factors that occur together in at least one in ``one_in`` crashes, and how deadly they are.

    A crash has the factors of all its units.  ``lift`` is a set's share of all
    crashes divided by the product of its factors' own shares.  The sets are
    mined with FP-growth; fatal crashes are counted over distinct combinations
    of factors, not crash by crash.  Runs Spark jobs when called.
    """
    shared_root(units.sparkSession)
    factor = F.explode(F.array(*FACTOR_COLUMNS)).alias("factor")
    cited = units.filter(F.col("crash_id") != PLACEHOLDER_CRASH_ID).select("crash_id", factor)
    named = F.when(~F.col("factor").isin("NA", "NONE"), F.col("factor"))
    latest = latest_reports(reports.select("crash_id", "report_version", "crash_sev_id"))
    fatal = latest.filter(F.col("crash_sev_id") == "KILLED").select("crash_id", F.lit(True).alias("fatal"))
    crashes = cited.groupBy("crash_id").agg(F.array_sort(F.collect_set(named)).alias("all_factors"))
    crashes = crashes.join(fatal, "crash_id", "left").select("all_factors", "fatal").checkpoint()
    total = crashes.count()

    # A little below the limit, as rounding must not lose a set that just reaches it.
    mined = FPGrowth(itemsCol="all_factors", minSupport=(1 - 1e-9) / one_in).fit(crashes).freqItemsets
    sets = mined.filter(F.col("freq") * one_in >= total)
    sets = sets.select(F.array_sort("items").alias("factors"), F.col("freq").alias("crashes")).checkpoint()

    deadly = crashes.filter("fatal").groupBy("all_factors").agg(F.count(F.lit(1)).alias("fatal_crashes"))
    deadly = deadly.withColumn("first", F.explode("all_factors"))
    held = (F.col("factors")[0] == F.col("first")) & (F.size(F.array_except("factors", "all_factors")) == 0)
    deaths = sets.join(deadly, held).groupBy("factors").agg(F.sum("fatal_crashes").alias("fatal_crashes"))

    single = sets.filter(F.size("factors") == 1).select(
        F.col("factors")[0].alias("factor"), (F.col("crashes") / total).alias("share")
    )
    shares = sets.select("factors", F.explode("factors").alias("factor")).join(single, "factor")
    # Multiplied in a fixed order, so that the last digit does not depend on partitioning.
    chance = F.aggregate(F.array_sort(F.collect_list("share")), F.lit(1.0), lambda product, share: product * share)
    chances = shares.groupBy("factors").agg(chance.alias("chance"))
    fatal_crashes = F.coalesce("fatal_crashes", F.lit(0).cast("bigint"))
    return sets.join(deaths, "factors", "left").join(chances, "factors").select(
        "factors",
        "crashes",
        fatal_crashes.alias("fatal_crashes"),
        (fatal_crashes / F.col("crashes")).alias("fatal_share"),
        (F.col("crashes") / total / F.col("chance")).alias("lift"),
    )


def penalised_logistic(x: np.ndarray, rows: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Coefficients that maximise the log-likelihood minus half the sum of their squares, by Newton's method.

    Line i of ``x`` stands for ``rows[i]`` equal rows, ``events[i]`` of them with
    the event.  The first column is the intercept, which is not penalised.
    """
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return (rows * np.logaddexp(0, z) - events * z).sum() + (penalty * b * b).sum() / 2

    found = np.zeros(x.shape[1])
    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -(x @ found)))
        curvature = (x.T * (rows * p * (1 - p))) @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, x.T @ (events - rows * p) - penalty * found)
        while loss(found + step) > loss(found) and np.abs(step).max() > 1e-12:
            step /= 2
        found = found + step
        if np.abs(step).max() <= 1e-12:
            break
    return found


def occupant_death_odds(persons: DataFrame, restraints: DataFrame) -> DataFrame:
    """How riding unbelted, gender, role and ten years of age multiply an occupant's odds of dying.

    ``persons`` are distinct rows.  Only occupants whose age, gender, deaths and
    belt use are known count.  The rows are reduced to one for each combination
    of the four terms, fewer than a thousand, before the model is fitted; no
    rows come back if nobody or everybody died.  Runs a Spark job when called.
    """
    key = ["crash_id", "unit_nbr", "prsn_nbr"]
    known = (
        F.col("prsn_type_id").isin("DRIVER", "PASSENGER/OCCUPANT")
        & F.col("prsn_gndr_id").isin("MALE", "FEMALE")
        & is_digits("prsn_age")
        & int_text("prsn_age").between(0, 120)
        & is_digits("death_cnt")
    )
    worn = restraints.filter(F.col("prsn_rest_id").isin("NONE", "SHOULDER & LAP BELT"))
    cells = (
        persons.filter(known)
        .join(worn.select(*key, "prsn_rest_id").distinct(), key)
        .groupBy(
            (F.col("prsn_rest_id") == "NONE").cast("int").alias("unbelted"),
            (F.col("prsn_gndr_id") == "MALE").cast("int").alias("male"),
            (F.col("prsn_type_id") != "DRIVER").cast("int").alias("passenger"),
            int_text("prsn_age").alias("age"),
        )
        .agg(F.count(F.lit(1)), F.count_if(F.col("death_cnt").rlike("[1-9]")))
        .orderBy("unbelted", "male", "passenger", "age")
        .collect()
    )
    table = np.array(cells, float).reshape(-1, 6)
    rows, died = table[:, 4], table[:, 5]
    odds = []
    if 0 < died.sum() < rows.sum():
        x = np.column_stack([np.ones(len(table)), table[:, :3], table[:, 3] / 10])
        odds = [(t, float(np.exp(b))) for t, b in zip(TERMS, penalised_logistic(x, rows, died)[1:])]
    return persons.sparkSession.createDataFrame(odds, "term string, odds_ratio double")
