"""The trie of conversation prefixes: which conversations begin alike, for how long, and what sharing that saves.

Each conversation becomes the sequence of its turns' digests.  Sorted, those
that begin alike lie next to each other, and the number of turns each shares
with the one before (its LCP) describes the whole trie.  A prefix of a
conversation reaches left and right as far as no LCP in between falls below its
depth.  A sparse table of range minima finds both ends by binary search, for
each prefix on its own.  Sums over a subtree are then differences of running totals.

The sorted conversations are kept in blocks of bounded size.  A prefix that
reaches past its block is put together from its parts, of which there are at
most two blocks' edges times their depth.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.staging import stored

register_pickle_by_value(sys.modules[__name__])

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16  # bytes of a turn's digest
BLOCK_TURNS = 1 << 17  # a block closes once it has so many turns and conversations
BLOCKS = (
    "part int, number int, paths array<binary>, conv_ids array<long>, words array<array<long>>, before binary, after binary"
)
NODES = (
    "part int, number int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "shared long, above long, ends_sha256 string, ends binary, node binary, parent binary"
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversations as blocks; each knows its neighbours in the partition."""
    part, number, before = TaskContext.get().partitionId(), 0, None
    held: list[tuple] = []
    size = 0

    def block(after: bytes | None) -> pa.RecordBatch:
        values = (part, number, *map(list, zip(*held)), before, after)
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int64())), pa.binary(), pa.binary()]
        names = [field.split()[0] for field in BLOCKS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "words"))):
            if size >= BLOCK_TURNS:
                yield block(row[0])
                before, held, size, number = held[-1][0], [], 0, number + 1
            held.append(row)
            size += 1 + len(row[2])
    if held:
        yield block(None)


def shared_turns(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each sequence the number of leading turns it shares with the one before; -1 for the first."""
    lengths = np.diff(offsets)
    common = np.minimum(lengths[1:], lengths[:-1])
    place = np.arange(common.sum()) - np.repeat(np.cumsum(common) - common, common)
    row = np.repeat(np.arange(len(common)), common)
    differ = turns[offsets[row + 1] + place] != turns[offsets[row] + place]
    found = common.copy()
    np.minimum.at(found, row[differ], place[differ])
    return np.append(-1, found)


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level k holds the least of every 2^k neighbours."""
    table = [values]
    while len(table[-1]) > (step := 1 << len(table) - 1):
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    return table


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last conversation that share ``depth`` turns with the one at ``at``."""
    left, right = at.copy(), at.copy()
    for k in reversed(range(len(table))):
        step, last = 1 << k, len(table[k]) - 1
        right[(right + 1 <= last) & (table[k][np.minimum(right + 1, last)] >= depth)] += step
        start = left - step + 1
        left[(start >= 1) & (table[k][np.clip(start, 0, last)] >= depth)] -= step
    return left, right


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of each block, with what the block knows of them."""
    names, kinds = zip(*(field.split() for field in NODES.split(", ")))
    kinds = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k] for k in kinds]
    for batch in batches:
        for block in batch.to_pylist():
            rows = block_nodes(block["paths"], block["conv_ids"], block["words"], block["before"], block["after"])
            rows |= {c: np.full(len(rows["depth"]), block[c], np.int32) for c in ("part", "number")}
            yield pa.RecordBatch.from_arrays([pa.array(rows[c], k) for c, k in zip(names, kinds)], list(names))


def block_nodes(paths: list[bytes], conv_ids: list[int], words: list[list[int]], before: bytes | None, after: bytes | None) -> dict:
    """Columns of ``NODES`` for sorted conversations between two neighbours (None at either end of the corpus).

    ``shared`` adds up the words that members share with the one before them.
    A prefix that goes on in a neighbouring block has its digest in ``node`` and
    the ids of the conversations that end there in ``ends``.
    """
    count, ids = len(paths), np.array(conv_ids, np.int64)
    lengths = np.array([len(p) // DIGEST for p in paths])
    around = [before or b"", *paths, after or b""]
    turns = np.frombuffer(b"".join(around), f"V{DIGEST}")
    lcp = shared_turns(turns, np.cumsum([0] + [len(p) // DIGEST for p in around]))[1:]
    lcp[0], lcp[count] = (-1 if before is None else lcp[0]), (-1 if after is None else lcp[count])
    offsets = np.append(0, np.cumsum(lengths))
    total = np.append(0, np.cumsum(np.fromiter((w for some in words for w in some), np.int64, offsets[-1])))

    def upto(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Words of the first ``depth`` turns."""
        return total[offsets[row] + depth] - total[offsets[row]]

    # A conversation adds the prefixes that the one before lacks; the first one shows all of its own.
    least = np.append(0, lcp[1:count] + 1)
    new = lengths + 1 - least
    base = np.cumsum(new) - new
    at = np.repeat(np.arange(count), new)
    depth = np.arange(len(at)) - base[at] + least[at]
    table = minima(lcp[:count])
    left, right = extents(table, at, depth)
    over, _ = extents(table, at, depth - 1)
    parent = base[over] + depth - 1 - least[over]
    known = (at == 0) & (depth <= lcp[0])  # from the block before
    added = (depth > 0) & ~known
    members = right - left + 1
    level = np.log2(members).astype(int)
    smallest, least_id = minima(ids), np.zeros(len(at), np.int64)
    for k in range(len(smallest)):
        some = level == k
        least_id[some] = np.minimum(smallest[k][left[some]], smallest[k][right[some] - (1 << k) + 1])
    leaves = np.append(0, np.cumsum(lcp[1:] < lengths))
    overlap = upto(np.arange(count), np.maximum(lcp[:count], 0))
    overlaps = np.append(0, np.cumsum(overlap))
    opened = known | ((right == count - 1) & (depth <= lcp[count]))

    # Conversations that end at a prefix come first among its members.
    same = np.append(False, (lcp[1:count] == lengths[1:]) & (lengths[1:] == lengths[:-1]))
    firsts = np.flatnonzero(~same)
    ending = dict(zip(firsts.tolist(), np.append(firsts[1:], count).tolist()))
    hashes, pieces = [hashlib.sha256().hexdigest()] * len(at), [None] * len(at)
    for first, last in ending.items():
        node, text = base[first] + lengths[first] - least[first], ",".join(map(str, conv_ids[first:last])).encode()
        if opened[node]:
            pieces[node] = text
        else:
            hashes[node] = hashlib.sha256(text).hexdigest()
    keys = [None] * len(at)
    for node in np.flatnonzero(opened).tolist():
        keys[node] = hashlib.sha256(paths[at[node]][: DIGEST * depth[node]]).digest()
    above = depth > 0
    return {
        "depth": depth,
        "conv_id": least_id,
        "parent_conv_id": [least_id[p].item() if a else None for p, a in zip(parent.tolist(), above.tolist())],
        "n_convs": members,
        "n_children": np.bincount(parent[added], minlength=len(at)),
        "n_leaves": leaves[right + 1] - leaves[left],
        "shared": overlaps[right + 1] - overlaps[left] - np.where(known, 0, overlap[left]),
        "above": upto(at, np.maximum(depth - 1, 0)),
        "ends_sha256": hashes,
        "ends": pieces,
        "node": keys,
        "parent": [keys[p] if a else None for p, a in zip(parent.tolist(), above.tolist())],
    }


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, piece by piece, so that no list of them is ever held."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if key != node:
                done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(piece)
            else:
                digest.update(b"," + piece)
        yield _hashes(done)
    yield _hashes([(node, digest.hexdigest())])


def _hashes(found: list[tuple]) -> pa.RecordBatch:
    found = [x for x in found if x[0] is not None]
    columns = [pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["ended_node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text.  Turns are taken in the order of
    ``turn``, NULL first, and count as equal if role and text are; NULL is empty.
    ``conversations`` (conv_id) adds conversations without turns; repeated ids
    count once.  Turns without an id belong to no conversation.  Nothing gives
    no rows.

    conv_id is the smallest member and parent_conv_id that of the beginning one
    turn shorter.  n_convs counts members, n_children the longer beginnings by
    one turn, n_leaves the complete ones among all longer ones.  saved_tokens
    are the words that need not be read again if each distinct turn of the
    subtree is read once.  ends_sha256 is the SHA-256 of the ids of the
    conversations that end here, ascending and joined by commas.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    entries = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), words.alias("words")).alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    lists = entries.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    path = F.unhex(F.array_join("entries.digest", ""))
    sequences = stored(lists.select("conv_id", path.alias("path"), F.col("entries.words").alias("words")), "conversations")
    ordered = sequences.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    blocks = stored(ordered.mapInArrow(_blocks, BLOCKS), "conversation-blocks")

    # One row for each partition tells the neighbours of its first and last block.
    edges = blocks.filter("before IS NULL OR after IS NULL").groupBy("part").agg(
        F.min(F.element_at("paths", 1)).alias("first"), F.max(F.element_at("paths", -1)).alias("last")
    )
    order = Window.orderBy("part")
    edges = edges.select("part", F.lag("last").over(order).alias("left_of"), F.lead("first").over(order).alias("right_of"))
    placed = blocks.join(edges, "part").select(
        "part", "number", "paths", "conv_ids", "words",
        F.coalesce("before", F.when(F.col("number") == 0, F.col("left_of"))).alias("before"),
        F.coalesce("after", "right_of").alias("after"),
    )
    nodes = stored(placed.mapInArrow(_nodes, NODES), "prefixes")

    split = nodes.filter("node IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared")]
    merged = split.groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "above", "parent")], *sums
    )
    pieces = split.filter("ends IS NOT NULL").select("node", "part", "number", "ends")
    ends = pieces.repartition("node").sortWithinPartitions("node", "part", "number")
    ends = ends.mapInArrow(_joined_ends, "ended_node binary, ends_sha256 string")
    merged = merged.join(ends, F.col("node") == F.col("ended_node"), "left").drop("ended_node")
    merged = merged.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    whole = nodes.filter("node IS NULL").drop("part", "number", "ends").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("split_conv_id"))
    # Few prefixes have a split parent, and a join would send all others to one task.
    below = whole.filter("parent IS NOT NULL").join(parents, "parent")
    below = below.withColumn("parent_conv_id", F.col("split_conv_id")).drop("split_conv_id")
    saved = F.col("shared") - (F.col("n_convs") - 1) * F.col("above")
    return whole.filter("parent IS NULL").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"), "ends_sha256"
    )
