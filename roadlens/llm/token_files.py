"""Token ids of a corpus in one long array, with Elias-Fano coded document boundaries.

The ids of all documents follow one another in ascending id order.  They are
kept in blocks of a few megabytes of text, each a self-contained record: the documents' ids, where each
document starts (a rising sequence, coded in about two bits plus the logarithm
of the mean length a document), and the token ids as 16 or 32 bits each.
A block's select structure finds any document's span without decoding the
others.  Blocks are rows of a Parquet folder, so any store that Spark writes to
will do, and a lost task rewrites only its own blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.encoding import Encoder, load, shared

register_pickle_by_value(sys.modules[__name__])

SAMPLE = 64  # one select sample for so many boundaries
BLOCK_SCHEMA = "part int, part_offset long, doc_ids array<long>, n_tokens long, boundaries binary, width int, ids binary"


class EliasFano:
    """A rising sequence of non-negative integers in near-minimal space, with random access.

    Bytes: count, low width and number of samples as 32-bit integers, then the
    samples, the low bits and the unary high bits.
    """

    def __init__(self, data: bytes):
        self.count, self.low, samples = np.frombuffer(data, "<u4", 3).tolist()
        at = 12 + 4 * samples
        self.samples = np.frombuffer(data, "<u4", samples, 12)
        self.lows = np.frombuffer(data, np.uint8, (self.count * self.low + 7) // 8, at)
        self.highs = np.frombuffer(data, np.uint8, offset=at + len(self.lows))

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        low = max(0, int(values[-1] // max(1, len(values))).bit_length() - 1) if len(values) else 0
        lows = np.packbits(((values[:, None] >> np.arange(low)) & 1).astype(np.uint8), bitorder="little")
        ones = (values >> low) + np.arange(len(values))
        highs = np.zeros(int(ones[-1]) + 1 if len(values) else 0, np.uint8)
        highs[ones] = 1
        samples = ones[::SAMPLE].astype("<u4")
        head = np.array([len(values), low, len(samples)], "<u4")
        return b"".join(x.tobytes() for x in (head, samples, lows, np.packbits(highs, bitorder="little")))

    def _low(self, i: int) -> int:
        first = i * self.low
        span = int.from_bytes(self.lows[first // 8 : (first + self.low + 7) // 8].tobytes(), "little")
        return (span >> (first % 8)) & ((1 << self.low) - 1)

    def select(self, i: int) -> int:
        """The i-th value, from the nearest sample on."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        word = int(self.highs[byte]) >> (at % 8) << (at % 8)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = int(self.highs[byte])
        for _ in range(left):
            word &= word - 1
        return ((byte * 8 + (word & -word).bit_length() - 1 - i) << self.low) | self._low(i)

    def all(self) -> np.ndarray:
        """Every value at once."""
        bits = np.unpackbits(self.lows, bitorder="little")[: self.count * self.low].reshape(self.count, self.low)
        lows = bits.astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))
        ones = np.flatnonzero(np.unpackbits(self.highs, bitorder="little"))[: self.count]
        return ((ones - np.arange(self.count)) << self.low) | lows


def _encode(memory: Broadcast, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = Encoder(memory.value), TaskContext.get().partitionId(), 0
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
        for batch in batches:
            for first, end, ids, starts in encoder.encode(batch.column("text"), end_id):
                row = {
                    "part": part, "part_offset": written, "doc_ids": batch.column("doc_id")[first:end].to_pylist(), "n_tokens": len(ids),
                    "boundaries": EliasFano.encode(starts), "width": kind.itemsize, "ids": ids.astype(kind).tobytes(),
                }
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))
                written += len(ids)

    return encode


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text and write the blocks to the new folder ``path``.

    ``docs`` has doc_id and text.  Each document ends with ``end_id``; a NULL
    or empty text has only that.  NULL ids come first, and rows that repeat an
    id follow each other in the order of their texts.
    """
    memory = shared(docs.sparkSession, load(tokenizer_file))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode(memory, end_id), BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def _decode(wanted: frozenset[int] | None):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                boundaries, doc_ids = EliasFano(row["boundaries"]), row["doc_ids"]
                if wanted is None:
                    bounds = boundaries.all()
                    starts, ends = bounds[:-1], bounds[1:]
                else:
                    places = [i for i, doc_id in enumerate(doc_ids) if doc_id in wanted]
                    doc_ids = [doc_ids[i] for i in places]
                    starts, ends = (np.array([boundaries.select(i + k) for i in places], np.int64) for k in (0, 1))
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                spans = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(spans, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return decode


def read_token_files(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian 32-bit) of every document in the folder.

    ``start`` counts the ids of all documents before this one.  An empty
    folder gives no rows.  With ``doc_ids``, a short list, only those documents
    are read: blocks without them are skipped, and in the others their spans
    are selected without decoding the rest.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("total").over(upto), F.lit(0)).alias("part_start"))
    if doc_ids is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast("array<long>")))
    # One row for each task that wrote the folder, so it stays small enough to broadcast.
    placed = blocks.join(F.broadcast(parts), "part").withColumn("before", F.col("part_start") + F.col("part_offset"))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    return placed.mapInArrow(_decode(wanted), "doc_id long, start long, n_tokens long, ids binary")
