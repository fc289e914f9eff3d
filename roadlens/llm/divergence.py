"""How the sources of each language differ in their words: by how much, and in which ones.

Texts are factored into chunks between white space.  Chunks are counted per
source and document, inside tasks first; each distinct chunk is then split into
terms once, and the terms are joined with the chunk's counts.  A term stays if
enough documents of its language hold it; beyond that number documents are no
longer told apart, so the counts of the most common words stay small.

Every figure is an exact integer.  A source gives a term the share
``1 + floor(10^9 (count + 1) / (all counts + terms))``, and two shares p and q
differ by ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.blocks import runs, word_mask, word_spans
from roadlens.llm.staging import stored

register_pickle_by_value(sys.modules[__name__])

SCALE = 10**9
RUN_BYTES = 1 << 22
TOGETHER = 1 << 17  # sorted rows merged at once
# How often a source (by its number) uses a word in one document, or in MANY: enough for the word to stay.
POSTING = np.dtype([("place", "<i4"), ("n", "<i8"), ("doc", "<i8")])
MANY = -1

_TERM, _LOWER = np.zeros(256, bool), np.arange(256, dtype=np.uint8)
_TERM[65:91] = _TERM[97:123] = _TERM[128:] = True
_LOWER[65:91] += 32


def _merged(word: np.ndarray, postings: np.ndarray, least_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Postings of each word (by its number) with those of one source and document, or of enough documents, added up."""

    def firsts(*columns: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))

    if not len(postings):
        return word, postings
    key = word * (int(postings["place"].max()) + 1) + postings["place"]
    order = np.lexsort((postings["doc"], key))
    key, word, postings = key[order], word[order], postings[order]
    heads = firsts(key, postings["doc"])
    n = np.add.reduceat(postings["n"], heads)
    key, word, postings = key[heads], word[heads], postings[heads]
    postings["n"] = n
    heads = firsts(key)
    docs = np.diff(np.append(heads, len(key)))
    enough = (docs >= least_docs) | (postings["doc"][heads] == MANY)
    postings["n"][heads[enough]] = np.add.reduceat(n, heads)[enough]
    postings["doc"][heads[enough]] = MANY
    stay = ~np.repeat(enough, docs)
    stay[heads] = True
    return word[stay], postings[stay]


def _packed(word: np.ndarray, postings: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct words, and the postings of each as bytes."""
    heads = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    bounds = (np.append(heads, len(word)) * POSTING.itemsize).astype(np.int32)
    return word[heads], pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(bounds), pa.py_buffer(postings.tobytes())])


def _unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All postings of a column, and the row of each."""
    rows = column.to_pylist()
    return np.repeat(np.arange(len(rows)), [len(r) // POSTING.itemsize for r in rows]), np.frombuffer(b"".join(rows), POSTING)


def _words(data: np.ndarray, mask: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All runs of masked bytes inside the rows, and where each row's begin."""
    starts, ends, firsts = word_spans(mask, offsets)
    bounds = np.append(0, np.cumsum(ends - starts))
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[mask])), firsts


def _sorted_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, many at a time, with equal ones always together."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) >= TOGETHER:
            rows = pa.concat_tables(held)
            last = reduce(pc.and_, [pc.equal(rows.column(k), rows.column(k)[-1]) for k in keys])
            whole = len(rows) - pc.sum(last).as_py()
            held = [rows.slice(whole)]
            if whole:
                yield rows.slice(0, whole)
    if held:
        yield pa.concat_tables(held)


def _chunks(least_docs: int):
    """Distinct chunks between white space with their postings, a few thousand documents at a time."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, docs = (batch.column(c).to_numpy() for c in ("place", "doc"))
            for first, _, data, offsets in runs(batch.column("text"), RUN_BYTES):
                found, firsts = _words(data, word_mask(data), offsets)
                found = found.dictionary_encode()
                row = first + np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                postings = np.empty(len(row), POSTING)
                postings["place"], postings["n"], postings["doc"] = places[row], 1, docs[row]
                chunk, packed = _packed(*_merged(found.indices.to_numpy().astype(np.int64), postings, least_docs))
                names = found.dictionary.take(pa.array(chunk)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([names, packed], ["chunk", "postings"])

    return chunks


def _terms(least_docs: int, lang_of: np.ndarray):
    """Postings of the terms of each language, splitting every distinct chunk once."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sorted_groups(batches, "chunk"):
            row, postings = _unpacked(rows.column("postings"))
            chunks = rows.column("chunk").combine_chunks().dictionary_encode()
            _, _, data, offsets = next(runs(chunks.dictionary, sys.maxsize >> 1))
            found, firsts = _words(_LOWER[data], _TERM[data], offsets)
            found = found.dictionary_encode()
            # Each posting of a chunk counts for all of its terms.
            chunk = chunks.indices.to_numpy()[row]
            held = np.diff(firsts)[chunk]
            place = np.repeat(firsts[chunk] - np.cumsum(held) + held, held) + np.arange(held.sum())
            postings = np.repeat(postings, held)
            lang = lang_of[postings["place"]]
            word = found.indices.to_numpy()[place].astype(np.int64) * len(lang_of) + lang
            word, packed = _packed(*_merged(word, postings, least_docs))
            names = found.dictionary.take(pa.array(word // len(lang_of))).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(word % len(lang_of), pa.int32()), names, packed], ["lang", "term", "postings"])

    return terms


def _kept(least_docs: int):
    """The terms in enough documents of their language, with all counts."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sorted_groups(batches, "lang", "term"):
            langs, terms = rows.column("lang").to_numpy(), rows.column("term").combine_chunks()
            row, postings = _unpacked(rows.column("postings"))
            same = (langs[1:] == langs[:-1]) & pc.equal(terms[1:], terms[:-1]).to_numpy(zero_copy_only=False)
            heads = np.flatnonzero(np.append(True, ~same))
            word, postings = _merged((np.cumsum(np.append(True, ~same)) - 1)[row], postings, least_docs)
            # Every document belongs to one source, so those of all sources add up.
            stay = np.bincount(word, np.where(postings["doc"] == MANY, least_docs, 1), len(heads)) >= least_docs
            postings = postings[stay[word]]
            word = word[stay[word]]
            # Documents no longer matter: one count for each source.
            postings["doc"] = MANY
            word, postings = _merged(word, postings, least_docs)
            bounds = np.searchsorted(word, np.append(np.flatnonzero(stay), len(heads))).astype(np.int32)
            counts = pa.StructArray.from_arrays([pa.array(postings["place"]), pa.array(postings["n"])], ["place", "n"])
            at = heads[stay]
            totals = np.diff(np.append(0, np.cumsum(postings["n"]))[bounds])
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[at]), terms.take(pa.array(at)), pa.array(totals), pa.ListArray.from_arrays(pa.array(bounds), counts)],
                ["lang", "term", "lang_n", "counts"],
            )

    return kept


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / total) by long division, three digits at a time, so that nothing overflows."""
    digits, rest = np.divmod(count + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        digits = digits * 1000 + more
    return digits + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _share(count: Column, total: Column) -> Column:
    """``share`` of columns."""
    return F.call_function("div", F.lit(SCALE) * (count + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def _apart(languages: dict[int, tuple[list[int], np.ndarray]]):
    """Sums of differences between all sources of a language, over the terms of a task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            langs, counts = batch.column("lang").to_numpy(), batch.column("counts")
            row = np.repeat(np.arange(len(langs)), np.diff(counts.offsets.to_numpy()))
            place, n = (counts.flatten().field(k).to_numpy() for k in ("place", "n"))
            for lang in set(langs.tolist()):
                places, totals = languages[lang]
                mine = np.flatnonzero(langs[row] == lang)
                table = np.zeros((int((langs == lang).sum()), len(places)), np.int64)
                table[np.unique(row[mine], return_inverse=True)[1], np.searchsorted(places, place[mine])] = n[mine]
                # Most terms are rare and share their few counts with many others.
                table, times = np.unique(table, axis=0, return_counts=True)
                shares = share(table, totals)
                total = found.setdefault(lang, np.zeros((len(places), len(places)), np.int64))
                for i in range(len(places)):
                    total[i] += times @ difference(shares[:, i : i + 1], shares)
        for lang, total in found.items():
            places = np.array(languages[lang][0], np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(places, len(places))), pa.array(np.tile(places, len(places))), pa.array(total.ravel())],
                ["place", "other", "value"],
            )

    return sums


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank for each source of each language.

    ``docs`` has text, lang and source; NULL counts as ''.  Terms are runs of
    letters and of characters outside ASCII, with A-Z lower-cased; those in fewer
    than ``least_docs`` documents of their language are left out.  Part "pair"
    ranks the language's other sources by how much they differ over all its
    terms; part "term" holds the ``top`` terms that the source uses more than its
    language does.  Ties go to the smaller item.  Repeated rows are documents of
    their own, and a source without terms still has its pairs.

    The driver sees one row for each language and source, and the pairs are the
    square of that number, so sources should number in the hundreds, not millions.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    langs = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in names}))}
    groups = spark.createDataFrame([(i, *name) for i, name in enumerate(names)], "place int, lang string, source string")
    lang_of = np.array([langs[lang] for lang, _ in names], np.int64)
    numbered = docs.join(F.broadcast(groups), ["lang", "source"]).select("place", "text", F.monotonically_increasing_id().alias("doc"))
    chunks = numbered.mapInArrow(_chunks(least_docs), "chunk string, postings binary")
    chunks = chunks.repartition("chunk").sortWithinPartitions("chunk")
    terms = chunks.mapInArrow(_terms(least_docs, lang_of), "lang int, term string, postings binary")
    terms = terms.repartition("lang", "term").sortWithinPartitions("lang", "term")
    kept = terms.mapInArrow(_kept(least_docs), "lang int, term string, lang_n long, counts array<struct<place:int,n:long>>")
    kept = stored(kept, "kept-terms")

    single = kept.select("term", "lang_n", F.inline("counts"))
    sizes = {r["place"]: r["n"] for r in single.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    vocabulary = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    languages, rows = {}, []
    for lang in langs.values():
        places, known = np.flatnonzero(lang_of == lang).tolist(), vocabulary.get(lang, 0)
        counted = [sizes.get(p, 0) for p in places]
        languages[lang] = places, np.array(counted) + known
        rows += [(p, *names[p], n + known, sum(counted) + known) for p, n in zip(places, counted)]
    groups = F.broadcast(spark.createDataFrame(rows, "place int, lang string, source string, total long, lang_total long"))

    apart = kept.mapInArrow(_apart(languages), "place int, other int, value long")
    apart = apart.groupBy("place", "other").agg(F.sum("value").alias("value"))
    others = groups.select(F.col("place").alias("other"), "lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").filter("place <> other").join(apart, ["place", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    p, q = _share(F.col("n"), F.col("total")), _share(F.col("lang_n"), F.col("lang_total"))
    over = single.join(groups, "place").withColumns({"p": p, "q": q}).filter("p > q")
    over = over.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = over.withColumn("rank", rank).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(ranked)
