"""Groups of crashes linked through shared vehicles (connected components).

Every crash with a valid VIN is linked to the smallest crash id that VIN was
seen in, so a VIN of very many crashes gives as many links, not all pairs.
The groups are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import valid_vin
from roadlens.operators.components import connected_components
from roadlens.schemas import PLACEHOLDER_CRASH_ID
from roadlens.workspace import shared_root


def vehicle_links(units: DataFrame) -> DataFrame:
    """Distinct (vin, crash_id) pairs of valid VINs seen in two or more crashes."""
    sightings = (
        units.filter(valid_vin("vin") & (F.col("crash_id") != PLACEHOLDER_CRASH_ID))
        .select("vin", "crash_id")
        .distinct()
    )
    shared = sightings.groupBy("vin").agg(F.count(F.lit(1)).alias("crashes")).filter(F.col("crashes") >= 2)
    return sightings.join(shared.select("vin"), "vin", "left_semi")


def linked_crash_groups(units: DataFrame) -> DataFrame:
    """One row per crash sharing a valid VIN with another: its group's smallest crash id and size.

    Runs Spark jobs when called; the returned DataFrame reads stored labels
    and group sizes.
    """
    shared_root(units.sparkSession)
    links = vehicle_links(units).checkpoint()
    first = links.groupBy("vin").agg(F.min("crash_id").alias("dst"))
    labels = connected_components(links.join(first, "vin").select(F.col("crash_id").alias("src"), "dst"))
    # Stored sizes make this a join of two plain tables, which Spark splits where one group is huge.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    return labels.join(sizes, "component").select(
        F.col("node").alias("crash_id"), F.col("component").alias("group_id"), "group_size"
    )


# Reference SQL: reachability over shared-VIN links (quadratic in group size, for checking only).
VEHICLE_LINKED_CRASH_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT vin, crash_id FROM units
  WHERE regexp_full_match(vin, '[0-9A-HJ-NPR-Z]{17}') AND crash_id <> '00000000'
), shared AS (
  SELECT vin FROM links GROUP BY vin HAVING count(*) >= 2
), edges AS (
  SELECT DISTINCT a.crash_id AS src, b.crash_id AS dst
  FROM links a JOIN links b ON a.vin = b.vin WHERE a.vin IN (SELECT vin FROM shared)
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS crash_id, min(dst) AS group_id, count(*) AS group_size FROM reach GROUP BY src
"""
