"""Interleaving sources so that every stretch of the corpus holds them at their target weights.

Each source is cut into blocks of about equal size.  If sources could be poured
together, a source of weight ``w`` would give its k-th block (from 0) between
the times ``k / w`` and ``(k + 1) / w``, on a clock that runs faster whenever a
source has run out and the others share its place.  Taking, for every slot, the
block with the earliest end among those whose time has begun keeps each source
within one block of its exact share at all times, however long the corpus is.

No document is dropped or repeated.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.staging import stored

register_pickle_by_value(sys.modules[__name__])


def schedule(blocks: Sequence[int], weights: Sequence[float]) -> Iterator[tuple[int, int]]:
    """(source, block) for every slot in turn, with sources by their place in ``blocks``.

    Weights count relative to each other; a source of weight 0 follows the
    others.  Ties go to the earlier source.
    """
    count, weight = np.array(blocks, float), np.maximum(weights, max(weights, default=0) * 1e-9 or 1)
    weights = weight.tolist()
    # The clock's time and the slot at which each source runs out, and the weight of those still there before that.
    ends = count / weight
    order = np.argsort(ends, kind="stable")
    ends, active = ends[order], np.cumsum(weight[order][::-1])[::-1]
    slots = np.cumsum(np.diff(ends, prepend=0) * active)
    waiting = [(0.0, i) for i, n in enumerate(blocks) if n]
    ready: list[tuple[float, int]] = []
    placed, stretch = [0] * len(blocks), 0
    for slot in range(1, sum(blocks) + 1):
        while stretch < len(slots) - 1 and slots[stretch] < slot:
            stretch += 1
        clock = ends[stretch] - (slots[stretch] - slot) / active[stretch]
        # Rounding must not let a block in whose time begins just when the slot ends.
        while waiting and (waiting[0][0] < clock * (1 - 1e-12) or not ready):
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, ((placed[i] + 1) / weights[i], i))
        _, i = heapq.heappop(ready)
        yield i, placed[i]
        placed[i] += 1
        if placed[i] < blocks[i]:
            heapq.heappush(waiting, (placed[i] / weights[i], i))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slot of every block of all sources, a few at a time."""
    if not (held := list(batches)):
        return
    sources = pa.Table.from_batches(held)
    names = sources.column("source").combine_chunks()
    slots = enumerate(schedule(sources.column("blocks").to_pylist(), sources.column("weight").to_pylist()))
    while part := list(islice(slots, 1 << 16)):
        source, block, slot = zip(*((i, block, slot) for slot, (i, block) in part))
        columns = [names.take(pa.array(source)), pa.array(block, pa.int64()), pa.array(slot, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["plan_source", "plan_block", "slot"])


def target_weights(sizes: Mapping[str | None, int], power: float = 0.7) -> dict[str | None, float]:
    """Each source's size to a power below one, which favours small sources."""
    return {s: float(max(1, n)) ** power for s, n in sizes.items()}


RESULTS = ("mix_block", "mix_slot", "mix_place")


def mixed(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_chars: int = 100_000,
    rows_together: int = 5_000,
    size: Column | None = None,
) -> DataFrame:
    """``docs`` (source and any other columns) with mix_block, mix_slot and mix_place added.

    Within a source documents come in a fixed pseudo-random order and are cut
    into blocks of ``block_chars`` characters; sorting by (mix_slot, mix_place)
    gives the mixture.  ``weights`` maps sources to weights and defaults to
    ``target_weights``; a source it lacks is an error.  ``size`` is a document's
    number of characters, by default that of its ``text``; all columns are
    shuffled, so large tables should give ids and sizes and join their texts
    afterwards.  A NULL source is a source, and empty or NULL texts count one
    character.  Columns that have the names of the new ones are replaced.

    Running totals are taken over groups of about ``rows_together`` rows, so a
    source with most of the rows is spread over many tasks.  The driver sees one
    row a source; one task works out the slots, about a second for 30 GB.
    """
    placed, _ = _placed(docs, weights, block_chars, rows_together, size)
    kept = [F.col("whole").getField(c).alias(c) for c in docs.columns if c not in RESULTS]
    return placed.select(*kept, *RESULTS)


def _order(docs: DataFrame) -> Column:
    """The documents' fixed pseudo-random order."""
    return F.xxhash64(F.lit("mix"), *[F.col(f"`{c}`").cast("string") for c in docs.columns if c != "text"])


def _placed(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    block_chars: int,
    rows_together: int,
    size: Column | None,
) -> tuple[DataFrame, int]:
    """``docs`` under ``whole`` with their places, and the number of groups that each source was dealt to."""
    size = F.length(F.col("text").cast("string")) if size is None else size
    size = F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")
    text = F.xxhash64("text") if "text" in docs.columns else F.lit(0)
    # The columns of ``docs`` stay apart, so that none clashes with those used here.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole")
    keyed = docs.select(whole, F.col("source"), size.alias("size"), _order(docs).alias("order"), text.alias("tie"))
    totals = {
        r["source"]: (r["chars"], r["rows"])
        for r in keyed.groupBy("source").agg(F.sum("size").alias("chars"), F.count(F.lit(1)).alias("rows")).collect()
    }
    groups = max([1, *(-(-rows // rows_together) for _, rows in totals.values())])
    blocks = {s: -(-chars // block_chars) for s, (chars, _) in sorted(totals.items(), key=lambda x: str(x[0]))}
    weights = weights or target_weights({s: chars for s, (chars, _) in totals.items()})
    if missing := [s for s in blocks if s not in weights]:
        raise ValueError(f"no target weight for sources {missing[:5]}")
    sources = docs.sparkSession.createDataFrame(
        [(s, n, float(weights[s])) for s, n in blocks.items()], "source string, blocks long, weight double"
    )
    plan = sources.coalesce(1).mapInArrow(_plan, "plan_source string, plan_block long, slot long")
    keyed = keyed.withColumn("group", F.pmod("order", F.lit(groups)))
    within = Window.partitionBy("source", "group").orderBy("order", "tie")
    upto = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("source", "group")
        .agg(F.sum("size").alias("group_chars"))
        .select(
            F.col("source").alias("group_source"),
            F.col("group").alias("group_number"),
            F.coalesce(F.sum("group_chars").over(upto), F.lit(0)).alias("group_start"),
            "group_chars",
        )
    )
    first, last = (F.floor(c / block_chars) for c in (F.col("group_start"), F.col("group_start") + F.col("group_chars") - 1))
    # Each group with the slots of its blocks; a source's later blocks have later slots.
    offsets = (
        offsets.withColumn("group_block", F.explode(F.sequence(first, last)))
        .join(plan, F.col("group_source").eqNullSafe(F.col("plan_source")) & (F.col("group_block") == F.col("plan_block")))
        .groupBy("group_source", "group_number", "group_start")
        .agg(F.min("group_block").alias("first_block"), F.array_sort(F.collect_list("slot")).alias("slots"))
    )
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        keyed.withColumn("mix_place", running)
        .join(offsets, F.col("source").eqNullSafe(F.col("group_source")) & (F.col("group") == F.col("group_number")))
        .withColumn("mix_place", F.col("mix_place") + F.col("group_start"))
        .withColumn("mix_block", F.floor(F.col("mix_place") / block_chars))
    )
    slot = F.element_at("slots", (F.col("mix_block") - F.col("first_block") + 1).cast("int"))
    return placed.withColumn("mix_slot", slot), groups


def mixture(rows: DataFrame, whole: str = "whole", block_chars: int = 100_000, rows_together: int = 5_000) -> DataFrame:
    """``rows`` in the order of their mixture; ``whole`` has source and text, the other columns tell rows apart.

    Texts are shuffled once.  A block holds a stretch of its source's order, so
    a table of where each stretch begins gives every row its slot where it is
    read.  That table has about one entry for ``block_chars`` characters.
    """
    sizes = rows.select(
        *[c for c in rows.columns if c != whole], F.col(f"{whole}.source").alias("source"), F.length(f"{whole}.text").alias("chars")
    )
    placed, groups = _placed(sizes, None, block_chars, rows_together, F.col("chars"))
    starts = placed.groupBy("source", "group", "mix_slot").agg(F.min("order").alias("start"))
    starts = starts.groupBy(F.col("source").alias("mix_source"), F.col("group").alias("mix_group")).agg(
        F.array_sort(F.collect_list(F.struct("start", "mix_slot"))).alias("starts")
    )
    keyed = rows.withColumns({"source": F.col(f"{whole}.source"), "chars": F.length(f"{whole}.text")})
    keyed = keyed.withColumn("order", _order(sizes)).withColumn("group", F.pmod("order", F.lit(groups)))
    same = F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("group") == F.col("mix_group"))
    begun = F.filter("starts", lambda s: s["start"] <= F.col("order"))
    slotted = keyed.join(F.broadcast(stored(starts, "mixture")), same).withColumn("mix_slot", F.element_at(begun, -1)["mix_slot"])
    place = ["mix_slot", "group", "order"]
    return slotted.select(*rows.columns, *place).repartitionByRange("mix_slot").sortWithinPartitions(*place).select(*rows.columns)
