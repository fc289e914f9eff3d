"""Token counts of whole texts, merging only the words that are not a token themselves.

A byte-level BPE vocabulary holds many strings that the tokenizer encodes, on
their own, as exactly one token.  They are found once, before the job, by
encoding every vocabulary string.  In the texts each word from that list
counts one, and only the others go through the tokenizer's merges.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.encoding import Encoder, load, shared

register_pickle_by_value(sys.modules[__name__])


def single_tokens(tokenizer) -> dict[str, int]:
    """Every string of the vocabulary that encodes, alone, as exactly one token, with that token."""
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return {s: e.ids[0] for s, e in zip(strings, encoded) if len(e.ids) == 1}


def _count(memory: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(memory.value)
        for batch in batches:
            texts = batch.column("text")
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            tokens = [np.diff(offsets) - 1 for _, _, _, offsets in encoder.encode(texts, end_id=0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(np.concatenate([np.zeros(0, np.int64), *tokens]))],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return count


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library,
    read once on the Spark driver.  NULL and empty texts have no bytes and no
    tokens; repeated rows and NULL ids are counted like any other.
    """
    tokenizer = load(tokenizer_file)
    memory = shared(docs.sparkSession, tokenizer, single_tokens(tokenizer))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counted = rows.mapInArrow(_count(memory), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
