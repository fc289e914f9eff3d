"""Word, symbol and repetition counts of whole texts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.blocks import Spans, per_row, runs, windows, word_mask, word_spans

register_pickle_by_value(sys.modules[__name__])

REPEAT_WINDOW = 8
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_marks", "n_short_words",
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, bool)  # ASCII punctuation
_MARK[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _in_row(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Keys that are equal only where both the key and the row are."""
    return keys + row.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)


def _line_counts(data, offsets, mask, spans) -> tuple[np.ndarray, np.ndarray]:
    """Lines holding a word, and those of them equal to an earlier line, per row."""
    cuts = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], cuts + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = np.where(data[ends - 1] == 10, ends - 1, ends) if len(ends) else ends
    filled = per_row(mask, np.append(starts, len(data))) > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(offsets, starts, "right") - 1
    lines = np.bincount(row, minlength=len(offsets) - 1)
    _, distinct = np.unique(_in_row(spans.hashes(starts, ends), row), return_index=True)
    return lines, lines - np.bincount(row[distinct], minlength=len(offsets) - 1)


def counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The COUNTS of every row of one run."""
    mask, spans = word_mask(data), Spans(data)
    starts, ends, firsts = word_spans(mask, offsets)
    keys, at = windows(spans.hashes(starts, ends), firsts, REPEAT_WINDOW)
    row = np.searchsorted(firsts, at, "right") - 1
    again = at[_repeated(_in_row(keys, row))]
    cover = np.bincount(again, minlength=len(starts) + 1) - np.bincount(
        again + REPEAT_WINDOW, minlength=len(starts) + 1
    )
    lines, dup_lines = _line_counts(data, offsets, mask, spans)
    lead = (data & 0xC0) != 0x80
    return {
        "n_words": np.diff(firsts),
        "word_chars": per_row(mask & lead, offsets),
        "n_symbols": per_row(_SYMBOL[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": per_row(np.cumsum(cover)[: len(starts)] > 0, firsts),
        "n_lines": lines,
        "n_capitals": per_row(_CAPITAL[data], offsets),
        "n_marks": per_row(_MARK[data], offsets),
        "n_short_words": per_row(ends - starts <= 3, firsts),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.schema.get_field_index("text")
        rest = [i for i in range(batch.num_columns) if i != text]
        for first, end, data, offsets in runs(batch.column(text)):
            found = counts(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).slice(first, end - first) for i in rest] + [pa.array(found[c]) for c in COUNTS],
                [batch.schema.names[i] for i in rest] + list(COUNTS),
            )


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` column replaced by the COUNTS columns; NULL text has none of anything."""
    rest = docs.drop("text")
    kinds = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + [f"{c} long" for c in COUNTS])
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(_measure, kinds)
