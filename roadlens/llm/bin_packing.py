"""Packing whole documents into fixed training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared document lengths, when documents do not attend to each other).
Documents are placed from the longest down.  Each goes where, under every
constraint, it leaves the least room: the sequence with the smallest weighted
norm of what remains of the three capacities, or, as another rule, the largest
weighted dot product of the document's needs with what is left.

Each task packs a few million tokens at a time.  Sequences that stay fairly
empty are taken apart again and packed with the next documents, so only the
end of a task leaves any.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.encoding import Encoder, load, shared

register_pickle_by_value(sys.modules[__name__])

GROUP_TOKENS = 1 << 22  # tokens packed together; bounds a task's memory
FULL = 0.98  # sequences filled less than this wait for more documents
RULES = ("norm", "dot")
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int], weights: tuple[float, ...], rule: str) -> np.ndarray:
    """The sequence of each document, numbered from 0.

    No document may exceed a capacity on its own.  Documents of one length are
    placed together: the sequence that suits the first suits the others as
    long as it has room.
    """
    scale, weight = np.array(capacities, float), np.array(weights, float)
    order = np.argsort(-lengths, kind="stable")
    falling = -lengths[order]
    room = np.zeros((len(lengths) + 1, 3), np.int64)  # of every sequence that may be needed
    room[:] = capacities
    placed, opened, at = np.zeros(len(lengths), np.int64), 0, 0
    while at < len(order):
        length = -int(falling[at])
        need = np.array([length, 1, length * length])
        same = int(np.searchsorted(falling, -length, "right"))
        fits = np.flatnonzero((room[:opened] >= need).all(axis=1))
        if len(fits):
            left = room[fits] / scale
            score = ((left - need / scale) ** 2 @ weight) if rule == "norm" else -(left @ (weight * need / scale))
            chosen = fits[score.argmin()]
        else:
            chosen, opened = opened, opened + 1
        count = min(same - at, int((room[chosen] // need).min()))
        placed[order[at : at + count]] = chosen
        room[chosen] -= count * need
        at += count
    return placed


def _pack(memory: Broadcast, window: int, end_id: int, capacities: tuple[int, int, int], weights: tuple[float, ...], rule: str):
    longest = min(window, isqrt(capacities[2]))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence_id = Encoder(memory.value), TaskContext.get().partitionId() << 40

        def rows(sequences: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            for some in range(0, len(sequences), 500):
                found = []
                for sequence in sequences[some : some + 500]:
                    offset = 0
                    for piece in sequence:
                        found.append((*piece, sequence_id, offset))
                        offset += piece[3]
                    sequence_id += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

        def packed(pieces: list[tuple]) -> list[list[tuple]]:
            places = best_fit(np.array([p[3] for p in pieces], np.int64), capacities, weights, rule)
            sequences: list[list[tuple]] = [[] for _ in range(places.max(initial=-1) + 1)]
            for place, piece in zip(places.tolist(), pieces):
                sequences[place].append(piece)
            return sequences

        waiting: list[tuple] = []
        held = 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, _, ids, bounds in encoder.encode(batch.column("text"), end_id):
                raw, full = ids.astype("<u4").tobytes(), []
                for doc, (begin, end) in enumerate(pairwise(bounds.tolist()), first):
                    # Only the first piece of a long document can be shorter than the others.
                    cuts = [begin, *range(begin + ((end - begin) % longest or longest), end + 1, longest)]
                    for piece, (a, b) in enumerate(pairwise(cuts)):
                        row = (doc_ids[doc], piece, a - begin, b - a, raw[4 * a : 4 * b])
                        if b - a == window:
                            full.append([row])
                        else:
                            waiting.append(row)
                            held += b - a
                yield from rows(full)
                if held >= GROUP_TOKENS:
                    sequences = packed(waiting)
                    done = [s for s in sequences if sum(p[3] for p in s) >= FULL * window]
                    waiting = [p for s in sequences if sum(p[3] for p in s) < FULL * window for p in s]
                    if (held := sum(p[3] for p in waiting)) >= GROUP_TOKENS // 2:  # these fit badly with any others
                        done, waiting, held = sequences, [], 0
                    yield from rows(done)
        yield from rows(packed(waiting))

    return run


def best_fit_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 0,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id and offset.

    ``docs`` has doc_id and text; each document is its tokens and ``end_id``, so
    a NULL or empty text is one token.  Documents longer than ``window`` are cut
    into pieces of that length, of which the first may be shorter; others stay
    whole.  A sequence holds at most ``max_documents`` pieces whose squared
    lengths add up to at most ``max_attention``; by default neither binds
    before the tokens do.  With a lower attention limit, documents longer than
    its root are cut to that length.  ``weights`` are those of tokens, documents
    and attention in ``rule``, "norm" or "dot".  ``ids`` are little-endian 32-bit
    numbers.  Repeated rows and NULL ids are packed like any others.
    """
    capacities = (window, max_documents or window, max_attention or window**2)
    if rule not in RULES or min(capacities) < 1:
        raise ValueError(f"rule must be one of {RULES} and limits at least 1")
    memory = shared(docs.sparkSession, load(tokenizer_file))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_pack(memory, window, end_id, capacities, weights, rule), SCHEMA)
