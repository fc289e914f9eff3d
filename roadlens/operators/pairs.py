"""Counting the rows of a many-to-many join without materialising it.

Several analyses pair every row of one table with every row of another that
shares a crash id, then only count the pairs per attribute.  Crash ids are not
unique (a bus crash has dozens of persons, and unmatched units share a
placeholder id), so the joined rows grow with the product of the per-crash row
counts and a hot id would put that product into one task.

``count_pairs`` gives the same counts from per-side aggregates: each side is
first collapsed to one row per join key and attribute with its row count (a
hash aggregate with a map-side partial step), the collapsed sides are joined,
and the products of the counts are summed.  The join then sees one row per
distinct (key, attribute) instead of one per source row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_pairs(
    sides: Sequence[DataFrame],
    on: str | Sequence[str],
    by: str | Sequence[str],
    name: str = "count",
) -> DataFrame:
    """Number of combinations of one row from each side that agree on ``on``.

    ``by`` columns may come from any side; each is taken from the first side
    that has it.  Rows with a NULL join key pair with nothing, as in an inner
    join.  The result has the ``by`` columns and a BIGINT ``name`` column.
    """
    keys = [on] if isinstance(on, str) else list(on)
    groups = [by] if isinstance(by, str) else list(by)
    claimed: set[str] = set(keys)
    collapsed = []
    for i, side in enumerate(sides):
        own = [c for c in groups if c in side.columns and c not in claimed]
        claimed.update(own)
        weight = f"_rows_{i}"
        collapsed.append(
            side.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
            .groupBy(*keys, *own)
            .agg(F.count(F.lit(1)).alias(weight))
        )
    missing = [c for c in groups if c not in claimed]
    if missing:
        raise ValueError(f"no side has the grouping columns {missing}")
    joined = reduce(lambda a, b: a.join(b, keys, "inner"), collapsed)
    product = reduce(lambda a, b: a * b, [F.col(f"_rows_{i}") for i in range(len(sides))])
    return joined.groupBy(*groups).agg(F.sum(product).alias(name))
