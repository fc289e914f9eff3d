"""Token ids of whole text columns, encoding each distinct piece of text once per worker.

A tokenizer never joins characters before white space that follows a visible
character, nor after a letter that ASCII punctuation follows.  Texts are cut at
those places with numpy, straight from their bytes.  Arrow finds the distinct
pieces, the ``tokenizers`` library encodes these, and the ids of the texts are
put together from them, so they equal those of encoding every text whole.
Texts that hold one of the tokenizer's special strings are not cut.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import SparkSession

from roadlens.llm.blocks import runs

register_pickle_by_value(sys.modules[__name__])

RUN_BYTES = 1 << 22  # texts encoded together; a longer text has a run of its own
REMEMBERED_CHARS = 6 << 20  # characters of pieces a worker remembers, about 700,000 pieces; beyond that only those seen again stay

_BLANK, _VISIBLE, _LETTER, _MARK, _TWO, _THREE, _LATIN = (np.zeros(256, bool) for _ in range(7))
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_VISIBLE[33:127] = True
_LETTER[65:91] = _LETTER[97:123] = True
_MARK[33:127] = ~_LETTER[33:127]
_MARK[48:58] = False
# First bytes of characters that are never white space, and of Latin letters.
_TWO[0xC3:0xE0] = _THREE[0xE4:0xF0] = _LATIN[0xC3:0xC6] = True


def load(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, without padding or truncation."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def shared(spark: SparkSession, tokenizer, known: dict[str, int] | None = None) -> Broadcast:
    """The tokenizer and the workers' memory, for ``Encoder``.

    ``known`` maps strings that encode as one token to that token; they are never encoded again.
    """
    return spark.sparkContext.broadcast({"tokenizer": tokenizer, "known": known or {}})


def cuts(data: np.ndarray, offsets: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Where pieces start: at every text, and inside texts that hold none of the strings in ``whole``."""
    before = [np.concatenate([np.zeros(k, np.uint8), data[:-k]])[: len(data)] for k in (1, 2, 3)]
    cut = _BLANK[data] & (_VISIBLE[before[0]] | _TWO[before[1]] | _THREE[before[2]])
    # Not letters, or not once lower-cased: the multiplication and division signs and the dotted capital I.
    sign = ((before[1] == 0xC3) & ((before[0] == 0x97) | (before[0] == 0xB7))) | ((before[1] == 0xC4) & (before[0] == 0xB0))
    cut |= _MARK[data] & (_LETTER[before[0]] | (_LATIN[before[1]] & ~sign))
    text = data.tobytes()
    for string in whole:
        at = text.find(string)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, "right")) - 1
            cut[offsets[row] : offsets[row + 1]] = False
            at = text.find(string, int(offsets[row + 1]))
    cut[offsets[offsets < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes columns of texts with one tokenizer, remembering the ids of pieces seen before.

    ``memory`` is the value of ``shared``: a worker process unpacks it once and
    keeps it for all its tasks, so what one task has encoded the next ones find.
    """

    def __init__(self, memory: dict):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.memory = memory["tokenizer"], memory
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        if "places" not in memory:
            self._forget()

    def _forget(self) -> None:
        known = self.memory["known"]
        self.memory.update(
            places=dict(zip(known, range(len(known)))),
            ids=np.fromiter(known.values(), np.uint32, len(known)),
            counts=np.ones(len(known), np.int64),
            again=np.ones(len(known), bool),
            chars=0,
        )

    def _keep_repeated(self) -> None:
        """Forget the pieces that were not seen again since the last time."""
        memory, again = self.memory, self.memory["again"]
        kept = list(compress(memory["places"], again.tolist()))
        chars = sum(map(len, kept[len(memory["known"]) :]))
        if 4 * chars > 3 * REMEMBERED_CHARS:
            self._forget()
            return
        stay = np.zeros(len(kept), bool)
        stay[: len(memory["known"])] = True
        memory.update(
            places=dict(zip(kept, range(len(kept)))),
            ids=memory["ids"][np.repeat(again, memory["counts"])],
            counts=memory["counts"][again],
            again=stay,
            chars=chars,
        )

    def places(self, pieces: list[str]) -> np.ndarray:
        """Where in the memory each of these distinct pieces lies, after encoding those that are new."""
        memory = self.memory
        if memory["chars"] > REMEMBERED_CHARS:
            self._keep_repeated()
        places, before = memory["places"], len(memory["places"])
        found = np.fromiter(map(places.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(found < 0)
        memory["again"][found[found >= 0]] = True
        if new := [pieces[i] for i in missing.tolist()]:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            places.update(zip(new, range(before, before + len(new))))
            memory["ids"] = np.append(memory["ids"], np.fromiter(chain.from_iterable(encoded), np.uint32))
            memory["counts"] = np.append(memory["counts"], np.fromiter(map(len, encoded), np.int64, len(encoded)))
            memory["again"] = np.append(memory["again"], np.zeros(len(new), bool))
            memory["chars"] += sum(map(len, new))
            found[missing] = np.arange(before, before + len(new))
        return found

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids, offsets) of consecutive runs of whole texts, each text closed by ``end_id``."""
        for first, end, data, offsets in runs(column, RUN_BYTES):
            starts = cuts(data, offsets, self.special)
            pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
            distinct = pieces.dictionary_encode()
            order = self.places(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())[distinct.indices.to_numpy()]
            counts, firsts = self.memory["counts"], np.searchsorted(starts, offsets)
            # The end token is one more piece, which follows each text.
            order = np.insert(order, firsts[1:], len(counts))
            flat, counts = np.append(self.memory["ids"], np.uint32(end_id)), np.append(counts, 1)
            lengths = counts[order]
            upto = np.concatenate([[0], np.cumsum(lengths)])
            ids = flat[np.repeat((np.cumsum(counts) - counts)[order] - upto[:-1], lengths) + np.arange(upto[-1])]
            yield first, end, ids, upto[firsts + np.arange(len(firsts))]
