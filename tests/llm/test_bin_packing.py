"""Best-fit packing: every token once, within all limits, close to the least number of sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from roadlens.llm import bin_packing, encoding

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("rule", bin_packing.RULES)
def test_best_fit_keeps_every_limit(rule):
    random = np.random.default_rng(3)
    lengths = np.concatenate([random.integers(1, 100, 3000), random.integers(1, 1000, 2000), np.ones(500, int)])
    capacities = (1000, 12, 700_000)
    lengths = lengths[lengths**2 <= capacities[2]]
    places = bin_packing.best_fit(lengths, capacities, (1, 0.1, 0.1), rule)
    for needs, capacity in zip((lengths, np.ones(len(lengths), int), lengths**2), capacities):
        assert np.bincount(places, needs).max() <= capacity
    free = bin_packing.best_fit(lengths, (1000, 1000, 10**6), (1, 0.01, 0.01), rule)
    assert free.max() + 1 <= 1.005 * np.ceil(lengths.sum() / 1000)


def test_best_fit_of_few():
    # 6 + 4 and 5 + 5 fill two sequences; taking them as they come would need three.
    assert np.bincount(bin_packing.best_fit(np.array([5, 4, 5, 6]), (10, 10, 100), (1, 0, 0), "norm"), [5, 4, 5, 6]).tolist() == [10, 10]
    assert not len(bin_packing.best_fit(np.zeros(0, int), (10, 10, 100), (1, 0, 0), "norm"))


@pytest.mark.parametrize("limits", [{}, {"max_documents": 3, "max_attention": 64 * 64}])
def test_sequences_hold_every_token_once(spark, limits, monkeypatch):
    monkeypatch.setattr(bin_packing, "GROUP_TOKENS", 2000)
    texts = [None, "", "a short text", "words " * 700, "<|endoftext|> é"] + [f"text {'again ' * (i % 90)}" for i in range(400)]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, piece int").repartition(2)
    got = bin_packing.best_fit_sequences(docs, BYTE_BPE, window=128, **limits).collect()
    tokenizer, longest = encoding.load(BYTE_BPE), 64 if limits else 128
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in got:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    assert set(pieces) == {i for i, _ in rows}
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(pieces[doc_id], key=lambda r: r["piece"])[:: 2 if doc_id == 7 else 1]
        assert [r["piece"] for r in found] == list(range(-(-len(ids) // longest)))
        assert all(r["length"] == longest for r in found[1:])
        assert [r["start"] for r in found] == np.cumsum([0, *(r["length"] for r in found)])[:-1].tolist()
        assert np.frombuffer(b"".join(bytes(r["ids"]) for r in found), "<u4").tolist() == ids
    for held in sequences.values():
        held.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == np.cumsum([0, *(r["length"] for r in held)])[:-1].tolist()
        assert sum(r["length"] for r in held) <= 128
        if limits:
            assert len(held) <= 3 and sum(r["length"] ** 2 for r in held) <= 64 * 64
    if not limits:
        assert len(sequences) <= np.ceil(sum(r["length"] for r in got) / 128) + 6
    assert bin_packing.best_fit_sequences(docs.limit(0), BYTE_BPE).count() == 0
