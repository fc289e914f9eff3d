"""Differentially private counts, and the budget that limits how much all releases together may tell."""

from __future__ import annotations

import uuid
from math import exp, floor, log
from random import SystemRandom

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import int_text, is_digits


class PrivacyBudget:
    """A ledger in a folder: each release records what it spends, and none may exceed the total.

    Meant for one release at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, total: float):
        self.spark, self.folder, self.total = spark, folder.rstrip("/"), total

    def spent(self) -> float:
        """The sum of all releases so far."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return 0.0
        entries = self.spark.read.schema("release string, epsilon double").option("recursiveFileLookup", "true").parquet(self.folder)
        return entries.agg(F.coalesce(F.sum("epsilon"), F.lit(0.0))).first()[0]

    def spend(self, release: str, epsilon: float) -> None:
        """Record a release before it is made; an error if the budget does not allow it."""
        if (spent := self.spent()) + epsilon > self.total + 1e-9:
            raise ValueError(f"release {release} needs {epsilon} of the privacy budget; {spent} of {self.total} are spent")
        entry = self.spark.createDataFrame([(release, float(epsilon))], "release string, epsilon double")
        entry.coalesce(1).write.parquet(f"{self.folder}/{uuid.uuid4().hex}")


def noise(epsilon: float, random: SystemRandom) -> int:
    """A whole number from the two-sided geometric distribution, which hides a change of one in a count."""
    one, other = (floor(log(1 - random.random()) / log(exp(-epsilon))) for _ in range(2))
    return one - other


def private_casualty_counts(persons: DataFrame, budget: PrivacyBudget, epsilon: float = 1.0) -> DataFrame:
    """Persons and dead for every three-digit ZIP area, each with fresh noise; spends ``epsilon`` of the budget.

    ``persons`` are distinct rows.  Adding or removing one changes either count
    of one area by at most one, so each count gets half of ``epsilon``.  All
    thousand areas are listed, as leaving out empty ones would tell something.
    """
    budget.spend("casualty counts by ZIP area", epsilon)
    random = SystemRandom()
    areas = [(f"{i:03}", noise(epsilon / 2, random), noise(epsilon / 2, random)) for i in range(1000)]
    noisy = persons.sparkSession.createDataFrame(areas, "zip3 string, more_persons long, more_dead long")
    zip3 = F.regexp_extract("drvr_zip", r"^\s*([0-9]{3})[0-9]{2}(-[0-9]{4})?\s*$", 1).alias("zip3")
    dead = F.count_if(is_digits("death_cnt") & (int_text("death_cnt") >= 1))
    exact = persons.groupBy(zip3).agg(F.count(F.lit(1)).alias("persons"), dead.alias("dead"))
    return noisy.join(exact, "zip3", "left").select(
        "zip3",
        (F.coalesce("persons", F.lit(0)) + F.col("more_persons")).alias("persons"),
        (F.coalesce("dead", F.lit(0)) + F.col("more_dead")).alias("dead"),
    )
