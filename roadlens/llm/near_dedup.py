"""Near duplicates: documents whose sets of word shingles overlap by a given share, and what links to them.

Each document's shingle set gets a HyperMinHash sketch: for every bucket the
smallest hash, kept only as its leading-zero count and ten mantissa bits.
Four neighbouring registers make a band, and documents sharing a band are
candidates.  A collision-corrected Jaccard estimate from the sketches sorts out
the distant ones; the rest are confirmed on their full shingle sets.

Only components matter, not every pair, so no pairs are written out.  The
documents of a bucket gather at its hub, the smallest row in it; as similar
documents share most of their hubs, each is sent to few places.  A task
compares the documents of one place and returns only links that join
components.  Hubs with more documents than a task holds are split: documents
first meet one part, and then those outside the hub's largest component meet
all other parts.  Every candidate pair is thereby either confirmed, refuted or
known to be connected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.blocks import Spans, lower_ascii, mix, runs, windows, word_mask, word_spans
from roadlens.llm.staging import stored
from roadlens.operators.components import connected_components

register_pickle_by_value(sys.modules[__name__])

BANDS, BAND_WIDTH = 25, 4  # a pair at 0.8 shares no band with a chance of two in a million
MANTISSA = 10
CHANCE = 0.17 / 2**MANTISSA  # registers of different minima that agree all the same
FILTER_SLOTS = 1 << 20
MARGIN = 0.2  # five standard errors of an estimate from all registers
PART_ROWS, PART_SHINGLES = 2048, 1 << 21  # what a task compares at once
_SEEDS = np.random.default_rng(11).integers(0, 1 << 63, (BANDS * BAND_WIDTH, 2), dtype=np.uint64)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row of one run, and where each row's begin (plus the end).

    A row with fewer words than a shingle has its whole sequence as the only one.
    """
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(word_mask(data), offsets)
    hashes = Spans(data).hashes(starts, ends)
    keys, at = windows(hashes, firsts, words)
    row = np.searchsorted(firsts, at, "right") - 1
    sizes = np.diff(firsts)
    for n in range(1, words):
        few = np.flatnonzero(sizes == n)
        if len(few):
            whole = np.full(len(few), n, np.uint64)
            for k in range(n):
                whole = mix(whole) + hashes[firsts[few] + k]
            keys, row = np.concatenate([keys, mix(whole)]), np.concatenate([row, few])
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return keys[new], np.searchsorted(row[new], np.arange(len(offsets)))


def registers(keys: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sketch of every non-empty set: 16-bit registers, one column for each bucket."""
    out = np.empty((len(begins), len(_SEEDS)), np.uint16)
    for i, (flip, factor) in enumerate(_SEEDS):
        least = np.minimum.reduceat((keys ^ flip) * (factor | np.uint64(1)), begins)
        # As a double, a number's exponent is its leading-zero count and its fraction the mantissa.
        bits = (least | np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
        out[:, i] = (bits & np.uint64(0xFFFF)).astype(np.uint16)
    return out


def _sketch(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in runs(batch.column("text")):
                keys, firsts = shingles(data, offsets, words)
                sizes = np.diff(firsts)
                filled = np.flatnonzero(sizes)
                bands = np.zeros((end - first, BANDS), np.int64)
                prints = np.zeros((2, end - first), np.int64)
                if len(filled):
                    begins = firsts[filled]
                    bands[filled] = registers(keys, begins).view(np.int64)
                    prints[0, filled] = np.add.reduceat(keys, begins).view(np.int64)
                    prints[1, filled] = np.bitwise_xor.reduceat(mix(keys), begins).view(np.int64)
                flat = pa.array(bands.ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(sizes.astype(np.int64)), pa.array(prints[0]), pa.array(prints[1]), lists],
                    [*part.schema.names, "n_shingles", "print_a", "print_b", "bands"],
                )

    return sketch


class _Sets:
    """Shingle sets and sketches of some rows, compared a row at a time with all the others."""

    def __init__(self, keys: np.ndarray, begins: np.ndarray, sketches: np.ndarray):
        self.begins, self.sizes = begins[:-1], np.diff(begins)
        distinct, self.ids = np.unique(keys, return_inverse=True)
        self.marks = np.zeros(len(distinct), bool)
        self.sketches = sketches

    def similar(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``others`` whose sets overlap with that of row ``one`` by ``percent``."""
        equal = (self.sketches[others] == self.sketches[one]).mean(1)
        others = others[(equal - CHANCE) / (1 - CHANCE) >= percent / 100 - MARGIN]
        if not len(others):
            return others
        own = self.ids[self.begins[one] : self.begins[one] + self.sizes[one]]
        self.marks[own] = True
        both = np.add.reduceat(self.marks[self.ids], self.begins, dtype=np.int64)[others]
        self.marks[own] = False
        return others[100 * both >= percent * (self.sizes[others] + self.sizes[one] - both)]


def _links(words: int, percent: int):
    """Links that join the components of the rows of each ``place``; rows come sorted by it."""

    def of_place(sets: _Sets, row, component, asks, settled) -> Iterator[tuple[int, int]]:
        for one in np.flatnonzero(asks):
            others = np.flatnonzero((component != component[one]) & (settled | (row > row[one])))
            for other in sets.similar(one, others, percent) if len(others) else ():
                if component[other] != component[one]:
                    component[component == component[other]] = component[one]
                    yield row[one], row[other]

    def of_rows(rows: pa.Table) -> pa.RecordBatch:
        place, row, component, asks, settled = (
            rows.column(c).to_numpy() for c in ("place", "row", "component", "asks", "settled")
        )
        bounds = np.flatnonzero(np.diff(place)) + 1
        component, found = component.copy(), []
        text, bands = rows.column("text").combine_chunks(), rows.column("bands").combine_chunks()
        sketches = bands.flatten().to_numpy(zero_copy_only=False).reshape(-1, BANDS).view(np.uint16)
        parts = [shingles(data, offsets, words) for _, _, data, offsets in runs(text)]
        keys = np.concatenate([k for k, _ in parts])
        begins = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(firsts) for _, firsts in parts]))])
        for a, b in zip([0, *bounds.tolist()], [*bounds.tolist(), len(row)]):
            if b - a > 1:
                sets = _Sets(keys[begins[a] : begins[b]], begins[a : b + 1] - begins[a], sketches[a:b])
                found += of_place(sets, row[a:b], component[a:b], asks[a:b], settled[a:b])
        src, dst = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of a place that may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                rows = pa.concat_tables([held, rows]) if held else rows
                place = rows.column("place").to_numpy()
                last = int(np.searchsorted(place, place[-1]))
                if last:
                    yield of_rows(rows.slice(0, last))
                held = rows.slice(last)
        if held:
            yield of_rows(held)

    return links


def _likely(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``keys``, and a few others, found before any shuffle.

    The keys become single bits of at most FILTER_SLOTS numbers, so what is
    broadcast has a fixed largest size.  The more keys, the more other rows pass.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS))
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({column}), 58) AS int))")
    bits = keys.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    found = rows.withColumn("slot", slot).join(F.broadcast(bits), "slot")
    return found.filter(F.col("bits").bitwiseAND(bit) != 0).drop("slot", "bits")


def _parts(rows: Column, shingles: Column) -> Column:
    """In how many parts to split so many rows with so many shingles, for one task to hold any of them."""
    return F.ceil(F.greatest(rows / PART_ROWS, shingles / PART_SHINGLES)).cast("long")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("row"), F.col(parts))


def similar_links(nodes: DataFrame, sketched: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of every document linked with another, directly or through others.

    ``nodes`` is a stored table with row, n_shingles and bands, one row for each
    distinct shingle set; ``sketched`` is a stored table with the text and bands of these rows.
    """
    banded = nodes.select("row", F.posexplode("bands").alias("band", "key"))
    banded = banded.select("row", F.xxhash64("band", "key").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("row").alias("hub"), F.max("row").alias("last"))
    shared = stored(shared.filter("hub < last").select("bucket", "hub"), "shared-buckets")
    members = _likely(banded, shared, "bucket").join(shared, "bucket").select("hub", "row").distinct()
    members = stored(members.join(nodes.select("row", "n_shingles"), "row"), "hub-members")

    def compare(placed: DataFrame) -> DataFrame:
        rows = _likely(sketched.select("row", "text", "bands"), placed, "row").join(placed, "row")
        ordered = rows.repartition("place").sortWithinPartitions("place")
        return stored(ordered.mapInArrow(_links(words, percent), "src long, dst long"), "confirmed-links")

    # First each document meets the others of its smallest hub, or of a part of them.
    homes = members.groupBy("row", "n_shingles").agg(F.min("hub").alias("home"))
    sizes = homes.groupBy("home").agg(_parts(F.count(F.lit(1)), F.sum("n_shingles")).alias("parts"))
    homes = homes.join(stored(sizes, "home-sizes"), "home")
    homes = stored(homes.select("row", F.xxhash64("home", _part("parts")).alias("place")), "homes")
    links = compare(
        homes.select(
            "row", "place", F.col("row").alias("component"), F.lit(True).alias("asks"), F.lit(False).alias("settled")
        )
    )
    found = connected_components(links).withColumnRenamed("node", "row")

    # Then, around each hub, all documents outside the largest component meet all others.
    known = members.join(homes, "row").join(found, "row", "left")
    known = stored(known.withColumn("component", F.coalesce("component", "row")), "placed-members")
    counts = known.groupBy("hub", "component").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("n_shingles").alias("shingles"),
        F.min("place").alias("least"),
        F.max("place").alias("most"),
    )
    largest = F.max(F.struct("rows", "shingles", "component"))
    hubs = counts.groupBy("hub").agg(
        largest.alias("largest"),
        F.sum("rows").alias("rows"),
        F.sum("shingles").alias("shingles"),
        F.count(F.lit(1)).alias("components"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
    )
    # Where all documents of a hub have met in one place, nothing is left to compare.
    hubs = hubs.filter("components > 1 AND least < most").select(
        "hub",
        F.col("largest.component").alias("main"),
        _parts(F.col("rows"), F.col("shingles")).alias("parts"),
        _parts(F.col("rows") - F.col("largest.rows"), F.col("shingles") - F.col("largest.shingles")).alias("ask_parts"),
    )
    unsettled = known.join(stored(hubs, "open-hubs"), "hub").withColumn("settled", F.col("component") == F.col("main"))

    def meeting(rows: DataFrame, asks: bool, own: str, across: str) -> DataFrame:
        """One row for each part of the other side that the documents meet."""
        met = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(across) - 1)))
        pair = (_part(own), F.col("other")) if asks else (F.col("other"), _part(own))
        place = F.xxhash64("hub", *pair).alias("place")
        return met.select("row", place, "component", F.lit(asks).alias("asks"), "settled")

    asking = meeting(unsettled.filter("NOT settled"), True, "ask_parts", "parts")
    more = compare(asking.unionByName(meeting(unsettled, False, "parts", "ask_parts")))
    return connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per input row: the columns of ``docs`` but text, and n_shingles, component_id, group_size, kept.

    ``docs`` has doc_id, text and a unique ``row``.  Rows whose shingle sets
    overlap by ``percent`` or more are linked, ignoring the case of A-Z;
    component_id is the smallest doc_id reachable.  Of each component the row
    with that doc_id stays (the smallest ``row`` where the id repeats).  Texts
    without words are linked with nothing, and NULL ids come after all others.
    """
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    sketched = stored(
        docs.mapInArrow(
            _sketch(words), kinds + ", n_shingles long, print_a long, print_b long, bands array<long>"
        ),
        "sketched-documents",
    )
    sets = ["n_shingles", "print_a", "print_b"]
    filled = sketched.filter("n_shingles > 0")
    # One row stands for all rows with the same set.
    same = stored(filled.groupBy(*sets).agg(F.min("row").alias("leader")), "distinct-sets")
    leaders = same.select(F.col("leader").alias("row"))
    nodes = stored(sketched.select("row", "n_shingles", "bands").join(leaders, "row", "left_semi"), "sketches")
    found = similar_links(nodes, sketched, words, percent).select(F.col("node").alias("leader"), "component")
    plain = [c for c in sketched.columns if c not in ("text", "bands")]
    lone = sketched.filter("n_shingles = 0").select(*plain, F.col("row").alias("component"))
    placed = filled.select(*plain).join(same, sets).join(found, "leader", "left")
    placed = placed.select(*plain, F.coalesce("component", "leader").alias("component"))
    labelled = stored(placed.unionByName(lone), "labelled-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = stored(labelled.groupBy("component").agg(first, F.count(F.lit(1)).alias("group_size")), "groups")
    return labelled.join(groups, "component").select(
        *[c for c in docs.columns if c != "text"],
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
    )
