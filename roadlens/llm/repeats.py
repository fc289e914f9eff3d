"""Removing passages that occur earlier in the corpus, down to single bytes.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further up in its own.

Two equal strings have the same smallest hash among their short substrings, so
that hash serves as their meeting place:

1. every chunk of documents reports its windows' smallest hashes, and learns
   which of them occur elsewhere too (few do);
2. the stretches of text around those, each once per chunk, meet by hash.
   There the Burrows-Wheeler transform of all stretches is expanded up to the
   wanted length, which groups equal strings, and the earliest of each stays;
   A hash with too many stretches for one sort (those around a very common
   line, say) is left out: its windows meet one by one, by a hash of all their
   bytes, which spreads them over all tasks;
3. every chunk gets its verdicts back and cuts its documents.

Only hashes of the whole corpus are shuffled, and text only where something
repeats.  A passage found in a third of all documents counts once per chunk.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.blocks import Spans, mix, runs
from roadlens.llm.staging import stored
from roadlens.llm.suffixes import long_matches

register_pickle_by_value(sys.modules[__name__])

GRAM = 24  # bytes of the substrings whose hashes are compared
CHUNK_BYTES = 4 << 20
PART_BYTES = 1 << 20  # text whose suffixes are sorted at once
BUCKET_BYTES = 8 << 20  # corpus text for each bucket of hashes
PLACE = np.uint64((1 << 30) - 1)  # room for a substring's place, beside the upper half of its hash
CHUNK = "chunk long, doc_ids array<long>, offsets array<long>, text binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents joined to chunks of a few megabytes; a longer document has one of its own."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column("doc_id")
        for first, end, data, offsets in runs(batch.column("text"), CHUNK_BYTES):
            packed = pa.compress(data.tobytes(), "zstd", asbytes=True)
            row = [[number], [ids.slice(first, end - first).to_pylist()], [offsets], [packed]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(row, kinds)], ["chunk", "doc_ids", "offsets", "text"]
            )
            number += 1


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, windows): runs of neighbouring windows of ``length`` bytes with the same smallest substring.

    Window p is the bytes from p on; no window crosses documents.  Equal
    windows have equal hashes: substrings are compared by the upper half of
    their hash, and of equal ones the leftmost counts.
    """
    count, reach = len(data) - length + 1, length - GRAM + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(data) - GRAM + 1)
    hashes = Spans(data).hashes(at, at + GRAM)
    least = (hashes & ~PLACE) | at.astype(np.uint64)
    wide = 1
    while 2 * wide <= reach:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[:count], least[reach - wide : reach - wide + count])
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:count] != row[: count - 1])
    begins = np.flatnonzero(new)
    sizes = np.add.reduceat(row[:count] == row[length - 1 :], begins, dtype=np.int64)
    begins, sizes = begins[sizes > 0], sizes[sizes > 0]
    return hashes[(least[begins] & PLACE).astype(np.int64)], begins, sizes


def _chunk_stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """``stretches`` of a chunk, a part of it at a time."""
    found, first = [], 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
        part = data[offsets[first] : offsets[end]]
        keys, starts, sizes = stretches(part, offsets[first : end + 1] - offsets[first], length)
        found.append((keys, starts + offsets[first], sizes))
        first = end
    return [np.concatenate(x) for x in zip(*found)]


def _unpacked(packed: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), size, "zstd"), np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            values = {n: row.column(n)[0].as_py() for n in batch.schema.names if n not in ("text", "offsets")}
            offsets = row.column("offsets").flatten().to_numpy(zero_copy_only=False)
            yield values, _unpacked(row.column("text")[0], int(offsets[-1])), offsets


def _batch(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in columns.values()], list(columns))


def _report(length: int, buckets: int):
    """Each chunk's smallest hashes, dealt to buckets, and how often it holds each: the power of two, rounded up."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, offsets in _rows(batches):
            keys, counts = np.unique(_chunk_stretches(text, offsets, length)[0], return_counts=True)
            powers = np.ceil(np.log2(counts)).astype(np.uint8)
            home = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(home, kind="stable")
            filled, begins = np.unique(home[order], return_index=True)
            spans = np.split(order, begins[1:])
            filled = filled if len(filled) else [0]  # a chunk of short texts must come back too
            yield _batch(
                {
                    "bucket": (filled, pa.int32()),
                    "chunk": ([row["chunk"]] * len(filled), pa.int64()),
                    "keys": ([keys[s].tobytes() for s in spans], pa.binary()),
                    "powers": ([powers[s].tobytes() for s in spans], pa.binary()),
                }
            )

    return report


def _shared(length: int) -> Callable[[pa.Table], pa.Table]:
    """For each chunk of one bucket, those of its hashes that occur at least twice in the corpus.

    Hashes with more stretches than can be sorted at once are listed apart, as common.
    """
    most = PART_BYTES // (2 * length - GRAM)

    def shared(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")]
        powers = np.concatenate([np.frombuffer(p.as_buffer(), np.uint8) for p in table.column("powers")])
        every = np.concatenate(keys)
        order = np.argsort(every)
        heads = np.flatnonzero(np.append(True, every[order][1:] != every[order][:-1])[: len(every)])
        totals = np.add.reduceat(np.exp2(powers[order], dtype=np.float32), heads) if len(heads) else np.zeros(0)
        count = np.zeros(len(every), np.float32)
        count[order] = np.repeat(totals, np.diff(np.append(heads, len(every))))
        common = count > most
        cuts = np.cumsum([0] + [len(k) for k in keys])
        pairs = list(zip(keys, cuts[:-1], cuts[1:]))
        repeated = (count > 1) & ~common
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "shared": pa.array([k[repeated[a:b]].tobytes() for k, a, b in pairs], pa.binary()),
                "common": pa.array([k[common[a:b]].tobytes() for k, a, b in pairs], pa.binary()),
            }
        )

    return shared


def _among(keys: np.ndarray, packed: list[bytes]) -> np.ndarray:
    """Which of the hashes are in the packed lists."""
    wanted = np.sort(np.frombuffer(b"".join(packed), np.uint64))
    if not len(wanted):
        return np.zeros(len(keys), bool)
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def _prints(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the bytes of each run of windows; ``starts`` ascend."""
    prints = np.zeros(len(starts), np.uint64)
    for first in range(0, len(text), 1 << 20):  # a part at a time, to save memory
        a, b = np.searchsorted(starts, [first, first + (1 << 20)])
        if a < b:
            spans = Spans(text[first : first + (1 << 20) + 2 * length])
            prints[a:b] = spans.hashes(starts[a:b] - first, starts[a:b] - first + sizes[a:b] + length - 1)
    return prints


def _candidates(row: dict, text: np.ndarray, offsets: np.ndarray, length: int):
    """The chunk's stretches at shared hashes, and the single windows at common ones.

    Stretches are hash, start, windows and a hash of their bytes; windows are start and a hash of their bytes.
    """
    keys, starts, sizes = _chunk_stretches(text, offsets, length)
    common = _among(keys, row["common"])
    wide = sizes[common]
    single = np.arange(wide.sum()) + np.repeat(starts[common] - np.cumsum(wide) + wide, wide)
    keep = _among(keys, row["shared"])
    keys, starts, sizes = keys[keep], starts[keep], sizes[keep]
    windows = single, _prints(text, single, np.ones(len(single), np.int64), length)
    return (keys, starts, sizes, _prints(text, starts, sizes, length)), windows


def _order(doc_ids: list, row: np.ndarray) -> np.ndarray:
    """Each stretch's document id; a missing id comes before all others."""
    ids = np.array([np.iinfo(np.int64).min if d is None else d for d in doc_ids], np.int64)
    return ids[row]


def _earliest(prints: np.ndarray, ids: np.ndarray, doc: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each distinct hash comes first in its chunk."""
    order = np.lexsort((starts, doc, ids, prints))
    return order[np.concatenate([[True], prints[order][1:] != prints[order][:-1]])[: len(order)]]


def _send(length: int, buckets: int):
    """The distinct candidate stretches and windows of each chunk, each where it is earliest, dealt to buckets."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, offsets in _rows(batches):
            (keys, starts, sizes, prints), (single, windows) = _candidates(row, text, offsets, length)
            doc = np.searchsorted(offsets, single, "right") - 1
            window_ids = _order(row["doc_ids"], doc)
            first = _earliest(windows, window_ids, doc, single)
            windows, window_ids = windows[first], window_ids[first]
            window_home = (windows % np.uint64(buckets)).astype(np.int64)
            by = np.argsort(window_home, kind="stable")
            windows, window_ids = windows[by], window_ids[by]
            cuts = np.searchsorted(window_home[by], np.arange(buckets + 1))
            doc = np.searchsorted(offsets, starts, "right") - 1
            ids = _order(row["doc_ids"], doc)
            order = _earliest(prints, ids, doc, starts)
            home = (keys[order] % np.uint64(buckets)).astype(np.int64)
            for bucket in np.union1d(home, window_home).tolist():
                own, apart = order[home == bucket], slice(cuts[bucket], cuts[bucket + 1])
                ends = starts[own] + sizes[own] + length - 1
                texts = [text[a:b].tobytes() for a, b in zip(starts[own], ends)]
                yield _batch(
                    {
                        "bucket": ([bucket], pa.int32()),
                        "chunk": ([row["chunk"]], pa.int64()),
                        "prints": ([prints[own].tobytes()], pa.binary()),
                        "ids": ([ids[own].tobytes()], pa.binary()),
                        "docs": ([doc[own].astype(np.int64).tobytes()], pa.binary()),
                        "starts": ([(starts[own] - offsets[doc[own]]).astype(np.int64).tobytes()], pa.binary()),
                        "sizes": ([sizes[own].tobytes()], pa.binary()),
                        "keys": ([keys[own].tobytes()], pa.binary()),
                        "texts": ([pa.compress(b"".join(texts), "zstd", asbytes=True)], pa.binary()),
                        "windows": ([windows[apart].tobytes()], pa.binary()),
                        "window_ids": ([window_ids[apart].tobytes()], pa.binary()),
                    }
                )

    return send


def _later_windows(table: pa.Table) -> list[bytes]:
    """For each chunk of one bucket, the hashes of those single windows that another chunk holds earlier."""
    windows = [np.frombuffer(w.as_buffer(), np.uint64) for w in table.column("windows")]
    ids = np.concatenate([np.frombuffer(i.as_buffer(), np.int64) for i in table.column("window_ids")])
    every, counts = np.concatenate(windows), [len(w) for w in windows]
    order = np.lexsort((np.repeat(table.column("chunk").to_numpy(), counts), ids, every))
    later = np.zeros(len(every), bool)
    later[order[1:]] = every[order][1:] == every[order][:-1]
    cuts = np.cumsum([0, *counts])
    return [w[later[a:b]].tobytes() for w, a, b in zip(windows, cuts[:-1], cuts[1:])]


def _earlier(length: int) -> Callable[[pa.Table], pa.Table]:
    """Marks, for every stretch of one bucket, the windows whose bytes also start earlier in the corpus."""

    def earlier(table: pa.Table) -> pa.Table:
        def numbers(name: str, kind=np.int64) -> list[np.ndarray]:
            return [np.frombuffer(v.as_buffer(), kind) for v in table.column(name)]

        prints = np.concatenate(numbers("prints", np.uint64))
        counts = [len(x) for x in numbers("ids")]
        chunk = np.repeat(table.column("chunk").to_numpy(), counts)
        ids, docs, starts, sizes = (np.concatenate(numbers(n)) for n in ("ids", "docs", "starts", "sizes"))
        # Place of each stretch in the corpus: documents by id (then chunk and row), then position.
        by = np.lexsort((docs, chunk, ids))
        fresh = np.ones(len(by), bool)
        for x in (ids, chunk, docs):
            fresh[1:] = fresh[1:] & (x[by][1:] == x[by][:-1])
        fresh[:1] = False
        place = np.empty(len(by), np.int64)
        place[by] = np.cumsum(~fresh)
        place = (place << 36) + starts
        order = np.lexsort((place, prints))
        lead = np.ones(len(order), bool)
        lead[1:] = prints[order][1:] != prints[order][:-1]
        leaders = order[lead]
        spans = sizes + length - 1
        cuts = np.cumsum([0, *counts])
        joined = np.concatenate(
            [_unpacked(t, int(spans[a:b].sum())) for t, a, b in zip(table.column("texts"), cuts[:-1], cuts[1:])]
        )
        begins = np.cumsum(spans) - spans
        # All windows of a stretch that is not the earliest of its kind are repeats.
        column = np.arange(length - GRAM + 1)
        marks = np.ones((len(prints), len(column)), bool)
        # Equal windows have equal hashes, so a bucket can be judged a part of the hashes at a time.
        parts = max(1, int(spans[leaders].sum()) // PART_BYTES)
        part = mix(np.concatenate(numbers("keys", np.uint64))[leaders]) % np.uint64(parts)
        for own in (leaders[part == i] for i in range(parts)):
            if not len(own):
                continue
            # Their texts, with a byte between them; windows never reach it.
            wide = spans[own] + 1
            at = np.cumsum(wide) - wide
            inner = np.arange(wide.sum()) - np.repeat(at, wide)
            text = np.zeros(len(inner), np.uint8)
            real = inner < np.repeat(spans[own], wide)
            text[real] = joined[(inner + np.repeat(begins[own], wide))[real]]
            suffix, group = long_matches(text, length)
            window = (inner < np.repeat(sizes[own], wide))[suffix]
            suffix, group = suffix[window], group[window]
            when = (inner + np.repeat(place[own], wide))[suffix]
            heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            first = np.repeat(np.minimum.reduceat(when, heads), np.diff(np.append(heads, len(when))))
            later = np.zeros(len(text), bool)
            later[suffix] = when > first
            marks[own] = later[np.minimum(at[:, None] + column, len(later) - 1)]
        marks &= column < sizes[:, None]
        packed = np.packbits(marks, axis=1)
        pairs = list(zip(cuts[:-1], cuts[1:]))
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "prints": pa.array([prints[a:b].tobytes() for a, b in pairs], pa.binary()),
                "ids": pa.array([((docs[a:b] << 36) + starts[a:b]).tobytes() for a, b in pairs], pa.binary()),
                "marks": pa.array([packed[a:b].tobytes() for a, b in pairs], pa.binary()),
                "later": pa.array(_later_windows(table), pa.binary()),
            }
        )

    return earlier


def _cut(length: int):
    """Documents without the marked windows' bytes."""
    width = length - GRAM + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, offsets in _rows(batches):
            gone = np.zeros(len(text) + 1, np.int64)
            if row["prints"]:
                (_, starts, sizes, prints), (single, windows) = _candidates(row, text, offsets, length)
                doc = np.searchsorted(offsets, single, "right") - 1
                again = np.ones(len(single), bool)
                again[_earliest(windows, _order(row["doc_ids"], doc), doc, single)] = False
                again |= _among(windows, row["later"])
                gone[single[again]] += 1
                gone -= np.bincount(single[again] + length, minlength=len(gone))
                judged = np.frombuffer(b"".join(row["prints"]), np.uint64)
                where = np.frombuffer(b"".join(row["ids"]), np.int64)
                marks = np.frombuffer(b"".join(row["marks"]), np.uint8).reshape(len(judged), -1)
                order = np.argsort(judged)
                match = order[np.searchsorted(judged[order], prints)] if len(prints) else order[:0]
                doc = np.searchsorted(offsets, starts, "right") - 1
                column = np.arange(width)
                sent = where[match] == (doc << 36) + starts - offsets[doc]
                own = np.unpackbits(marks[match], axis=1, count=width).astype(bool) | ~sent[:, None]
                own &= column < sizes[:, None]
                begins = (starts[:, None] + column)[own]
                gone += np.bincount(begins, minlength=len(gone)) - np.bincount(begins + length, minlength=len(gone))
            gone = np.cumsum(gone)[:-1] > 0
            out: dict[str, list] = {"starts": [], "lengths": [], "kept": []}
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0))
                out["starts"].append(edges[::2])
                out["lengths"].append(edges[1::2] - edges[::2])
                out["kept"].append(text[a:b][~gone[a:b]].tobytes() if len(edges) else text[a:b].tobytes())
            lists = pa.list_(pa.int64())
            yield _batch(
                {
                    "doc_id": (row["doc_ids"], pa.int64()),
                    "n_bytes": (np.diff(offsets), pa.int64()),
                    "starts": (out["starts"], lists),
                    "lengths": (out["lengths"], lists),
                    "kept": (out["kept"], pa.binary()),
                }
            )

    return cut


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes, the removed spans (starts, lengths) and the bytes kept.

    Texts are UTF-8 bytes, so a cut may split a character.  Repeats are judged
    on the input, not on what is left of it.  NULL and empty texts, and those
    shorter than ``length`` (at least 48), stay whole.  A missing id comes before all others, and of
    rows that repeat an id the one read first does.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}, not {length}")
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = stored(rows.mapInArrow(_chunks, CHUNK), "text-chunks")
    # As many buckets as the corpus needs for each to stay small, and enough for all tasks.
    size = chunks.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    reported = chunks.select("chunk", "offsets", "text").mapInArrow(
        _report(length, buckets), "bucket int, chunk long, keys binary, powers binary"
    )
    shared = reported.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(
        _shared(length), "chunk long, shared binary, common binary"
    )
    shared = shared.groupBy("chunk").agg(*[F.collect_list(c).alias(c) for c in ("shared", "common")])
    shared = stored(shared, "shared-hashes")
    asked = chunks.join(shared, "chunk")
    sent = asked.mapInArrow(
        _send(length, buckets),
        "bucket int, chunk long, prints binary, ids binary, docs binary, starts binary, sizes binary, keys binary, texts binary, "
        "windows binary, window_ids binary",
    )
    judged = sent.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(
        _earlier(length), "chunk long, prints binary, ids binary, marks binary, later binary"
    )
    verdicts = judged.groupBy("chunk").agg(*[F.collect_list(c).alias(c) for c in ("prints", "ids", "marks", "later")])
    verdicts = stored(verdicts, "repeat-verdicts")
    return asked.join(verdicts, "chunk", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, starts array<long>, lengths array<long>, kept binary"
    )
