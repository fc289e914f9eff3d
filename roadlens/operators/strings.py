"""Joining a ranked column into one display string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_join(value: str, separator: str, order: Sequence[str]) -> Column:
    """Aggregate that joins ``value`` in the given SQL order, skipping NULLs.

    ``order`` holds SQL sort items such as ``"count DESC NULLS LAST"``.  An
    empty group gives ``''`` rather than NULL.  Runs as a regular aggregate,
    so the values never pass through the Spark driver.
    """
    quoted = separator.replace("'", "''")
    listagg = F.expr(f"listagg(`{value}`, '{quoted}') WITHIN GROUP (ORDER BY {', '.join(order)})")
    return F.coalesce(listagg, F.lit(""))
