"""Approximate answers with bounded memory, and repeatable sampling.

* distinct VINs per make: HyperLogLog++ (``approx_count_distinct``);
* age quantiles per person type: Greenwald-Khanna style summaries
  (``percentile_approx``);
* frequent ZIP codes: a Misra-Gries summary per task, merged across tasks;
* stratified sampling: a per-row hash decides, so the sample does not depend
  on partitioning or task order.

Each runs as ordinary distributed aggregates; no data passes through the
Spark driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import valid_vin
from roadlens.workspace import shared_root

# Functions of this module run on executors (pandas batches); shipping them by
# value means executors need pandas, not an installed copy of this package.
register_pickle_by_value(sys.modules[__name__])


def approx_distinct_vins_by_make(units: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct valid VINs per make (NULL a group); makes without a valid VIN are absent.

    ``relative_error`` is the HyperLogLog++ standard error; 0.01 keeps every
    make's estimate well within 5% of the exact count.
    """
    return (
        units.filter(valid_vin("vin"))
        .groupBy("veh_make_id")
        .agg(F.approx_count_distinct("vin", rsd=relative_error).alias("approx_vins"))
    )


# Exact distinct counts, the quantity the estimate approximates.
EXACT_DISTINCT_VINS_BY_MAKE_SQL = """
SELECT veh_make_id, count(DISTINCT vin) AS approx_vins FROM units
WHERE regexp_full_match(vin, '[0-9A-HJ-NPR-Z]{17}') GROUP BY veh_make_id
"""


def _age() -> Column:
    digits = F.regexp_extract(F.col("prsn_age"), r"^\s*([0-9]+)\s*$", 1)
    value = F.when(digits != "", digits.try_cast("int"))
    return F.when(value.between(0, 110), value)


def approx_age_quantiles(persons: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact person counts and approximate median and 90th-percentile age per person type.

    Ages are plain digits from 0 to 110; other values are ignored.  The
    quantiles are ages from the group whose rank is within ``1/accuracy`` of
    the group size from the exact rank.
    """
    aged = persons.select("prsn_type_id", _age().alias("age")).filter(F.col("age").isNotNull())
    return aged.groupBy("prsn_type_id").agg(
        F.count(F.lit(1)).alias("persons"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "prsn_type_id",
        "persons",
        F.col("q")[0].cast("int").alias("age_p50"),
        F.col("q")[1].cast("int").alias("age_p90"),
    )


def _summarise(counters: int):
    """Misra-Gries summary of one task's values: at most ``counters`` (value, count) pairs."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch["value"].dropna()
            rows += len(values)
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"value": summary.index.astype(object), "estimate": summary.to_numpy(), "rows": 0})
        yield pd.concat(
            [out, pd.DataFrame({"value": [None], "estimate": [0], "rows": [rows]})], ignore_index=True
        )

    return summarise


def frequent_values(df: DataFrame, column: str, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Values of ``column`` holding at least about ``share`` of its non-NULL rows, in one pass.

    Each task keeps a Misra-Gries summary of at most ``counters`` values,
    which undercounts any value by at most the task's rows / (counters + 1);
    the summaries are summed across tasks, so an estimate is low by at most
    N / (counters + 1) in total.  Values whose estimate reaches ``share`` of N
    are reported with that estimate.  Runs one Spark job over the data when
    called (to checkpoint the summaries); the result reads only the summaries.
    """
    shared_root(df.sparkSession)
    # The summaries are small (at most counters + 1 rows per task); checkpointing
    # them lets the total and the merge both read one pass over the data.
    summaries = (
        df.select(F.col(column).cast("string").alias("value"))
        .mapInPandas(_summarise(counters), "value string, estimate long, rows long")
        .checkpoint()
    )
    total = summaries.agg(F.sum("rows")).scalar()
    merged = summaries.filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.sum("estimate").alias("estimate")
    )
    return merged.filter(F.col("estimate") >= F.lit(share) * total).select(
        F.col("value").alias(column), F.col("estimate").alias("approx_rows")
    )


def approx_frequent_zips(persons: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Driver ZIPs holding about one percent or more of the persons with a ZIP (rows as read)."""
    return frequent_values(persons, "drvr_zip", share, counters)


def sample_by_stratum(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``, the same rows for the same seed.

    The decision is a hash of the seed and the whole row, so every stratum
    (for example each body style) is sampled at the same rate, and a rerun
    over the same rows gives the same sample however they are partitioned.
    """
    mantissa = (1 << 53) - 1
    draw = F.xxhash64(F.lit(seed), *df.columns).bitwiseAND(F.lit(mantissa)) / F.lit(float(1 << 53))
    return df.filter(draw < F.lit(fraction))


def sample_units_by_body_style(units: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the distinct units of every body style (NULL a stratum)."""
    return sample_by_stratum(units, fraction, seed)
