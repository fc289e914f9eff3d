"""Finding people who were recorded twice in the same crash with small differences.

Two records of a crash are compared column by column.  How much an agreement
counts is learned from the pairs themselves, without known matches: pairs are
taken for a mixture of same and different people, and expectation-maximisation
finds how often each column agrees in either.  Ages and ZIP codes that agree say
much, as different people seldom share them; genders say little.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.workspace import new_folder

COMPARED = (
    "prsn_age", "prsn_gndr_id", "prsn_ethnicity_id", "drvr_zip", "prsn_occpnt_pos_id", "prsn_injry_sev_id",
    "prsn_type_id", "drvr_lic_type_id", "drvr_lic_state_id", "drvr_lic_cls_id",
)
MISSING = ("NA", "UNKNOWN")


def _agreement(one: Column, other: Column) -> Column:
    """Whether two values agree; NULL where either says nothing."""
    return F.when(~one.isin(*MISSING) & ~other.isin(*MISSING), one == other)


def candidate_pairs(persons: DataFrame) -> DataFrame:
    """Pairs of records of one crash that share the unit, or age, gender and ZIP, with the agreement of each column."""
    rows = persons.select("crash_id", F.struct("unit_nbr", "prsn_nbr", *COMPARED).alias("record")).distinct()
    unit, person = F.col("record.unit_nbr"), F.struct("record.prsn_age", "record.prsn_gndr_id", "record.drvr_zip")
    keys = F.array(F.to_json(F.struct(unit.alias("unit"))), F.when(F.col("record.drvr_zip").isNotNull(), F.to_json(person)))
    keyed = rows.withColumn("meeting", F.explode(F.array_compact(keys)))
    one, other = keyed.withColumnRenamed("record", "one"), keyed.withColumnRenamed("record", "other")
    # Records of one unit meet there, and only there.
    once = (F.col("one.unit_nbr") == F.col("other.unit_nbr")) == F.col("meeting").startswith('{"unit"')
    met = one.join(other, ["crash_id", "meeting"]).filter((F.col("one") < F.col("other")) & once)
    agreements = [_agreement(F.col(f"one.{c}"), F.col(f"other.{c}")).alias(c) for c in COMPARED]
    return met.select(
        "crash_id",
        F.col("one.unit_nbr").alias("unit_nbr"),
        F.col("one.prsn_nbr").alias("prsn_nbr"),
        F.col("other.unit_nbr").alias("other_unit_nbr"),
        F.col("other.prsn_nbr").alias("other_prsn_nbr"),
        *agreements,
    )


def _probability(share: float, same: dict[str, float], different: dict[str, float]) -> Column:
    """Probability that a pair is one person, given how often columns agree among the same and different people."""
    odds = [
        F.when(F.col(c), F.lit(same[c] / different[c])).when(~F.col(c), F.lit((1 - same[c]) / (1 - different[c]))).otherwise(1.0)
        for c in COMPARED
    ]
    logs = reduce(add, [F.log(o) for o in odds]) + F.log(F.lit(share / (1 - share)))
    return 1 / (1 + F.exp(-logs))


def learned_weights(pairs: DataFrame, steps: int = 25) -> tuple[float, dict[str, float], dict[str, float]]:
    """Share of pairs that are one person, and how often each column agrees among those and among the others.

    Runs one small aggregate a step over the distinct patterns of agreement,
    of which there are at most three to the power of the columns.
    """
    patterns = pairs.groupBy(*COMPARED).agg(F.count(F.lit(1)).alias("pairs")).checkpoint()
    share, same = 0.1, dict.fromkeys(COMPARED, 0.9)
    chance = [F.sum(F.when(F.col(c), F.col("pairs"))) / F.sum(F.when(F.col(c).isNotNull(), F.col("pairs"))) for c in COMPARED]
    start = patterns.agg(*[c.alias(n) for n, c in zip(COMPARED, chance)]).first()
    different = {c: min(max(start[c] or 0.5, 0.001), 0.85) for c in COMPARED}
    for _ in range(steps):
        p = patterns.withColumn("p", _probability(share, same, different))
        sums = {"pairs": F.sum("pairs"), "matches": F.sum(F.col("pairs") * F.col("p"))}
        for c in COMPARED:
            for part, weight in (("same", F.col("p")), ("different", 1 - F.col("p"))):
                known = F.col("pairs") * weight
                sums[f"{part} {c}"] = (F.sum(F.when(F.col(c), known).otherwise(0.0)) + 0.5) / (F.sum(F.when(F.col(c).isNotNull(), known).otherwise(0.0)) + 1)
        row = p.agg(*[v.alias(k) for k, v in sums.items()]).first()
        if not row["pairs"]:
            break
        share = min(max(row["matches"] / row["pairs"], 1e-6), 1 - 1e-6)
        same, different = ({c: row[f"{part} {c}"] for c in COMPARED} for part in ("same", "different"))
    return share, same, different


def people_recorded_twice(persons: DataFrame, weights_folder: str | None = None, least: float = 0.5) -> DataFrame:
    """Pairs of records of one crash that are probably the same person, with that probability.

    The record with the smaller (unit_nbr, prsn_nbr) comes first.  prsn_nbr is
    never evidence.  The learned weight of each column (the binary logarithm of
    how much likelier an agreement is among the same people) is written to
    ``weights_folder``, by default a new one.
    """
    spark = persons.sparkSession
    folder = new_folder(spark, "linkage")
    candidate_pairs(persons).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    share, same, different = learned_weights(pairs)
    weights = spark.createDataFrame([(c, same[c], different[c]) for c in COMPARED], "column_name string, same double, different double")
    weights = weights.withColumn("weight", F.log2(F.col("same") / F.col("different")))
    weights.coalesce(1).write.parquet(weights_folder or f"{folder}/weights")
    found = pairs.withColumn("match_probability", _probability(share, same, different))
    return found.filter(F.col("match_probability") > least).drop(*COMPARED)
