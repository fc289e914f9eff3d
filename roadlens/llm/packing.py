"""Packing documents into fixed training windows with next to no padding.

Each task packs its documents a few million tokens at a time.  Whole windows
are cut from long documents first.  What is left of each document falls into
one of 64 length classes.  All combinations of up to four classes that fill a
window are enumerated, and non-negative least squares finds how often to use
each one so that together they use up the histogram of classes.  Rounding down
leaves a few documents over; these are cut freely to fill the small gaps of the
combinations, and the rest of them follow each other in windows of their own.

Documents stay near their neighbours and sequences are numbered in the order of
their earliest document, so an order given to the documents beforehand (a
mixture of sources) survives packing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.encoding import Encoder, load, shared

register_pickle_by_value(sys.modules[__name__])

CLASSES = 64
DEPTH = 4  # most documents in one combination
GROUP_TOKENS = 1 << 22  # tokens packed together; bounds a task's memory
Piece = tuple[int, int, int]  # document, start within it, length


def combinations(classes: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """Every multiset of up to ``depth`` class sizes that add up to ``classes``, as rows of counts."""
    found = []

    def extend(left: int, least: int, chosen: list[int]) -> None:
        if left == 0:
            found.append(np.bincount(chosen, minlength=classes + 1))
        elif len(chosen) < depth:
            for size in range(least, left + 1):
                extend(left - size, size, [*chosen, size])

    extend(classes, 1, [])
    return np.array(found)[:, 1:]


def repeats(shapes: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """How often to use each combination: least squares against the histogram, without negative counts.

    Accelerated projected gradient, then rounded down and kept within what the
    histogram holds.
    """
    matrix = shapes.T.astype(float)
    rate = 1 / np.linalg.norm(matrix @ matrix.T, 2)
    x = ahead = np.zeros(len(shapes))
    for k in range(steps):
        new = np.maximum(0, ahead - rate * (matrix.T @ (matrix @ ahead - histogram)))
        ahead = new + k / (k + 3) * (new - x)
        x = new
    counts, left = np.zeros(len(shapes), int), histogram.astype(int).copy()
    for i in np.argsort(-x):
        used = shapes[i] > 0
        counts[i] = min(int(x[i] + 1e-6), int((left[used] // shapes[i][used]).min()))
        left -= counts[i] * shapes[i]
        if x[i] < 1:
            break
    # What rounding left over still fills whole combinations now and then.
    for i in np.argsort(-x):
        used = shapes[i] > 0
        more = int((left[used] // shapes[i][used]).min())
        counts[i] += more
        left -= more * shapes[i]
    return counts


def neighbours(shapes: np.ndarray, counts: np.ndarray, rest: list[list[Piece]]) -> list[list[Piece]]:
    """The pieces of each planned combination, taken out of ``rest`` so that those put together lie close together.

    Each combination in turn gets the earliest piece left, with the combination
    whose other pieces come soonest.  Pieces that none needs stay in ``rest``,
    evenly spread.
    """
    chosen = []
    for c, needed in enumerate((counts @ shapes).tolist()):
        picked = {(2 * k + 1) * len(rest[c]) // (2 * needed) for k in range(needed)}
        chosen.append([p for i, p in enumerate(rest[c]) if i in picked][::-1])
        rest[c] = [p for i, p in enumerate(rest[c]) if i not in picked]
    kinds = np.flatnonzero(counts)
    used, left = shapes[kinds] > 0, counts[kinds].copy()
    soonest = np.array([pieces[-1][0] if pieces else np.inf for pieces in chosen], float)
    planned = []
    for _ in range(left.sum()):
        fitting = np.flatnonzero(used[:, soonest.argmin()] & (left > 0))
        kind = fitting[np.where(used[fitting], soonest, -1).max(axis=1).argmin()]
        left[kind] -= 1
        planned.append([chosen[c].pop() for c in np.flatnonzero(used[kind]) for _ in range(shapes[kinds[kind]][c])])
        for c in np.flatnonzero(used[kind]):
            soonest[c] = chosen[c][-1][0] if chosen[c] else np.inf
    return planned


def pack(lengths: list[int], window: int, shapes: np.ndarray) -> list[list[Piece]]:
    """The sequences for documents of these lengths; each token is in exactly one piece.

    Full sequences come in the order of their earliest document.  What does not
    fill one follows in sequences whose lengths are falling powers of two,
    which need no padding either.
    """
    classes = shapes.shape[1]
    rest: list[list[Piece]] = [[] for _ in range(classes)]
    full: list[list[Piece]] = []
    for doc, length in enumerate(lengths):
        whole = length - length % window
        full.extend([(doc, start, window)] for start in range(0, whole, window))
        if length > whole:
            rest[-(-(length - whole) * classes // window) - 1].append((doc, whole, length - whole))
    own = sum(p[2] for pieces in rest for p in pieces) // window
    planned = neighbours(shapes, repeats(shapes, np.array([len(r) for r in rest])), rest)
    loose = [p for pieces in rest for p in pieces]
    if (excess := len(planned) - own) > 0:  # too little is loose to fill all gaps: take some combinations apart
        apart = {(2 * k + 1) * len(planned) // (2 * excess) for k in range(excess)}
        loose.extend(p for i in apart for p in planned[i])
        planned = [pieces for i, pieces in enumerate(planned) if i not in apart]
    own -= len(planned)  # sequences of loose pieces only
    loose.sort(reverse=True)  # taken from the end, so in the order they came

    def fill(sequence: list[Piece], room: int) -> list[Piece]:
        """The sequence with ``room`` tokens of the loose pieces moved into it."""
        while room:
            doc, start, length = loose.pop()
            taken = min(room, length)
            sequence.append((doc, start, taken))
            if taken < length:
                loose.append((doc, start + taken, length - taken))
            room -= taken
        return sequence

    for pieces in planned:
        while own and loose[-1] < min(pieces):
            full.append(fill([], window))
            own -= 1
        full.append(fill(pieces, window - sum(p[2] for p in pieces)))
    full.extend(fill([], window) for _ in range(own))
    full.sort(key=min)
    left, size = sum(p[2] for p in loose), window
    while left:
        while size > left:
            size //= 2
        full.append(fill([], size))
        left -= size
    return full


def _pack(memory: Broadcast, window: int, end_id: int):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shapes = Encoder(memory.value), combinations()
        sequence_id = TaskContext.get().partitionId() << 40

        def sequences(doc_ids: list, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows: list[tuple] = []
            for sequence in pack([len(t) // 4 for t in texts], window, shapes):
                offset = 0
                for doc, start, length in sequence:
                    ids = texts[doc][4 * start : 4 * (start + length)]
                    rows.append((doc_ids[doc], start, length, ids, len(texts[doc]) // 4, sequence_id, offset))
                    offset += length
                sequence_id += 1
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for first, last, ids, bounds in encoder.encode(batch.column("text"), end_id):
                doc_ids.extend(batch.column("doc_id")[first:last].to_pylist())
                raw = ids.astype("<u4").tobytes()
                texts.extend(raw[4 * a : 4 * b] for a, b in pairwise(bounds.tolist()))
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield from sequences(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
        yield from sequences(doc_ids, texts)

    return run


def packed_sequences(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``docs`` has doc_id and text; each document is its tokens and ``end_id``, so
    a NULL or empty text is one token.  ``start`` is the piece's first token
    within its document and ``offset`` its place within its sequence; ``ids``
    are little-endian 32-bit numbers.  A sequence holds ``window`` tokens (a
    power of two from 64 up) or, at the end of a group, a smaller power of
    two.  Repeated rows and NULL ids are packed like any others.
    """
    if window < CLASSES or window & (window - 1):
        raise ValueError(f"window must be a power of two from {CLASSES} up, not {window}")
    memory = shared(docs.sparkSession, load(tokenizer_file))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        _pack(memory, window, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
