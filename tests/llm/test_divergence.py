"""The source audit against a plain Python version, on small made-up documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from roadlens.llm import divergence


def _plain(rows, top):
    """All results, straight from their definition."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
        groups[lang or ""].add(source or "")
    out = []
    for lang, sources in groups.items():
        terms = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in terms) + len(terms)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in terms}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in terms), o) for o, q in own.items() if o != s]
            over = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in terms if counts[lang, s][t] and p[t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", over, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_matches_the_definition(spark, monkeypatch):
    monkeypatch.setattr(divergence, "RUN_BYTES", 500)
    monkeypatch.setattr(divergence, "TOGETHER", 5)
    random = np.random.default_rng(8)
    stems = [*"abcdefgh", "été", "Été", "x1y", "don't", "A-a", "中文", "　", "z\x85z", "...", "𐐀"]
    rows = [
        (" ".join(random.choice(stems, random.integers(0, 12))), *random.choice(["en", "de", None], 1), *random.choice(["s", "t", "u", None], 1))
        for _ in range(150)
    ]
    rows += [(None, "en", "empty"), ("rare words only", "fr", "a"), ("", "fr", "b"), ("one one one", "es", None), *[("u!1 u!2", "en", "s")] * 2]
    docs = spark.createDataFrame([(*r, -1) for r in rows], "text string, lang string, source string, n int").repartition(4)
    got = divergence.source_divergence(docs, top=4)
    assert sorted(map(tuple, got.collect())) == _plain(rows, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_terms_spread_over_chunks_count_documents_once(spark):
    # Three documents hold the term, each in another chunk; two hold the other term in four chunks.
    texts = ["net/1", "net/2", "net/3", "web/1 web/2", "web/3 web/4"]
    docs = spark.createDataFrame([(t, "en", s) for s in "ab" for t in (texts if s == "a" else ["net"])], "text string, lang string, source string")
    terms = {r["item"] for r in divergence.source_divergence(docs.filter("source = 'a' OR text = 'net'")).collect() if r["part"] == "term"}
    assert terms <= {"net"}


def test_shares_do_not_overflow():
    for count, total in ((0, 1), (10**13, 10**15), (7, 9), (10**12, 3 * 10**12 + 1)):
        assert divergence.share(np.array([count]), total) == [1 + 10**9 * (count + 1) // total]
