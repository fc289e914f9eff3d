"""Corpus operators against brute-force versions and exact round trips, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from roadlens.llm import (
    encoding,
    exact_dedup,
    main_text,
    mixing,
    near_dedup,
    packing,
    quality,
    repeats,
    staging,
    suffixes,
    text_stats,
    token_counts,
    token_files,
    toxicity,
)
from roadlens import workspace

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _prose(seed: int, words: int) -> str:
    """Made-up words, with a line break now and then."""
    random = np.random.default_rng(seed)
    stems = ["".join(random.choice(list("abcdeghilmnorstu"), 5)) for _ in range(300)]
    return " ".join(f"{w}{'.' if i % 11 == 10 else ''}" for i, w in enumerate(random.choice(stems, words)))


LONG = _prose(1, 4000)
PASSAGE = _prose(2, 40)
TEXTS = [
    None, "", " \n\t ", "One", "one", "ÉTÉ été", LONG, LONG.upper(), LONG + " more", PASSAGE,
    f"{_prose(3, 50)} {PASSAGE} {_prose(4, 50)}", f"{_prose(5, 30)}\n{PASSAGE}\n{PASSAGE}", "ab" * 200,
    "a line of eight words that comes back again\n" * 5, "<|endoftext|> is text,  don't split\x1c!", PASSAGE,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Every text once, then a repeated row, a repeated id and a missing id; extra columns clash with results."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", -1) for i, t in enumerate(TEXTS)]
    rows += [rows[9], (9, "another text under a used id", "en", None, -1), (None, PASSAGE, None, None, -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def unique(docs):
    return docs.filter("doc_id IS NOT NULL AND text IS DISTINCT FROM 'another text under a used id'").dropDuplicates(["doc_id"])


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs):
    got = exact_dedup.duplicate_groups(docs, counters=2).collect()
    sizes = Counter((r["text"] or "").translate(ASCII_LOWER) for r in docs.collect())
    assert len(got) == docs.count() and sum(r["kept"] for r in got) == len(sizes)
    by_digest = {hashlib.sha256(t.encode()).digest(): n for t, n in sizes.items()}
    assert all(by_digest[bytes(r["digest"])] == r["group_size"] for r in got)
    assert {r["keep_id"] for r in got if r["doc_id"] in (9, 15, None)} == {15, 9}
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_counts_match_plain_python(docs):
    for row in text_stats.text_counts(docs.select("doc_id", F.col("text").alias("kept_text"), "text")).collect():
        text, words = row["kept_text"] or "", _words(row["kept_text"])
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if _words(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in text_stats.COUNTS[:5]) == want


def test_quality_rejects_outliers_of_their_source(spark):
    rows = [(i, _prose(i, 60 + i), "en", "s") for i in range(120)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in _prose(i, 60).split()), "en", "s") for i in range(10)]
    rows += [(2000, None, None, None), (2001, "too short", "en", "s")]
    got = {r["doc_id"]: r for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, r in got.items() if not r["kept"]} == {*range(1000, 1010), 2000, 2001}
    assert got[2000]["base_failed"] and not got[1000]["base_failed"]


def test_quality_judges_rare_sources_by_other_texts(spark):
    def junk(seed: int) -> str:  # made-up: words with symbols stuck to them
        return " ".join(w + "%%%" for w in _prose(seed, 60).split())

    rows = [(i, _prose(i, 60 + i), "en", None) for i in range(120)]
    rows += [(200, junk(1), "en", "rare"), (201, _prose(201, 80), "en", "small")]
    rows += [(202, junk(2), "xx", "rare"), (203, _prose(203, 80), None, "small")]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == len(rows) and {r["doc_id"] for r in got if not r["kept"]} == {200, 202}


@pytest.mark.parametrize("part_rows", [near_dedup.PART_ROWS, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(near_dedup, "PART_ROWS", part_rows)  # 8: groups are split over many tasks
    base = _prose(8, 200).split()
    random = np.random.default_rng(0)
    texts = []
    for i in range(60):  # made-up near copies, at similarities around the limit
        copy = list(base)
        for j in random.integers(0, 200, i % 12):
            copy[j] = f"x{i}"
        texts.append(" ".join(copy))
    texts += [None, "", "one two", "One  TWO", "one", *TEXTS[6:12]]
    got = near_dedup.near_duplicates(
        spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long"), words=4
    ).collect()
    sets = []
    for text in texts:
        words = _words((text or "").translate(ASCII_LOWER))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)
    }


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, row long")
    assert near_dedup.near_duplicates(empty).count() == 0


def _encoded(encoder, texts):
    """The ids of each text, without the end token."""
    runs = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [ids[a : b - 1].tolist() for _, _, ids, bounds in runs for a, b in pairwise(bounds.tolist())]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_ids_are_the_librarys(path, monkeypatch):
    tokenizer, random = encoding.load(path), np.random.default_rng(5)
    # Made-up texts of characters that tokenizers treat in special ways: white space of all kinds, marks, other scripts.
    odd = [*" \n\t\x0b\x1c\x85\xa0\u2003\u3000\ufeffabB1'.<|>-éİÀ×÷ĀяΣ中가\u0301\u0338", "  ", "'s", "'S", "<|endoftext|>", "😀"]
    texts = [None, *filter(None, TEXTS), *("".join(random.choice(odd, random.integers(0, 12))) for _ in range(5000))]
    want = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = encoding.Encoder({"tokenizer": tokenizer, "known": {}})
    assert _encoded(encoder, texts) == want
    monkeypatch.setattr(encoding, "REMEMBERED_CHARS", 100)
    monkeypatch.setattr(encoding, "RUN_BYTES", 2000)
    assert _encoded(encoder, texts) == want


def test_token_counts_are_the_librarys(docs):
    tokenizer = encoding.load(BYTE_BPE)
    sizes = {(len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for t in filter(None, TEXTS)}
    got = token_counts.token_counts(docs.filter("doc_id <> 9"), BYTE_BPE).collect()
    assert {(r["n_bytes"], r["n_tokens"]) for r in got} == sizes | {(0, 0)}
    assert all(r["over_limit"] == (r["n_tokens"] > 512) for r in got)


def test_boundaries_round_trip():
    for values in ([0], [0, 0, 5, 5, 900, 10**6], list(range(0, 70000, 7))):
        coded = token_files.EliasFano(token_files.EliasFano.encode(np.array(values)))
        assert coded.all().tolist() == values and [coded.select(i) for i in range(len(values))] == values


def test_token_files_round_trip(spark, docs, scratch_dir):
    token_files.write_token_files(docs, BYTE_BPE, f"{scratch_dir}/tokens")
    got = sorted(token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r["start"])
    tokenizer, start = encoding.load(BYTE_BPE), 0
    want = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, (doc_id, text) in zip(got, want, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    some = token_files.read_token_files(spark, f"{scratch_dir}/tokens", doc_ids=[6, 9, 77]).collect()
    assert sorted(some) == sorted(r for r in got if r["doc_id"] in (6, 9))
    token_files.write_token_files(docs.limit(0), BYTE_BPE, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packing_covers_every_token_once(unique):
    got = packing.packed_sequences(unique, WORD_BPE, window=256).collect()
    tokenizer = encoding.load(WORD_BPE)
    for doc_id, text in enumerate(TEXTS):
        parts = sorted((r for r in got if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(bytes(r["ids"]) for r in parts), "<u4").tolist() == ids
    sequences: dict[int, list] = {}
    for row in got:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_packing_keeps_the_order_of_documents():
    random, shapes = np.random.default_rng(4), packing.combinations()
    # Long and short documents take turns, as two sources with such documents would.
    lengths = [int(random.integers(3000, 9000) if i % 4 == 0 else random.integers(20, 2500)) for i in range(1200)]
    sequences = packing.pack(lengths, 4096, shapes)
    pieces = sorted(p for s in sequences for p in s)
    assert [sum(n for d, _, n in pieces if d == doc) for doc in range(0, 1200, 50)] == lengths[::50]
    assert sum(n for _, _, n in pieces) == sum(lengths)
    full = [s for s in sequences if sum(p[2] for p in s) == 4096]
    assert full == sequences[: len(full)] and len(sequences) - len(full) <= 12
    firsts = [min(s)[0] for s in full]
    assert firsts == sorted(firsts)
    share = sum(lengths[::4]) / sum(lengths)
    for part in np.array_split(np.arange(len(full)), 8):
        long = sum(n for i in part for d, _, n in full[i] if d % 4 == 0)
        assert abs(long / (4096 * len(part)) - share) < 0.1


def test_pipeline_packs_stored_documents_in_order(spark, scratch_dir):
    import corpus_pipeline

    # Later files are larger, and Spark reads the largest first.
    rows = [(i, _prose(i, 20 + 300 * (i // 50))) for i in range(200)]
    for part in range(4):
        table = spark.createDataFrame(rows[50 * part : 50 * part + 50], "doc_id long, text string").coalesce(1)
        table.write.mode("append").parquet(f"{scratch_dir}/{part}")
    names = [next(n for n in os.listdir(f"{scratch_dir}/{p}") if n.endswith(".parquet")) for p in range(4)]
    os.mkdir(f"{scratch_dir}/docs")
    for part, name in enumerate(names):
        os.link(f"{scratch_dir}/{part}/{name}", f"{scratch_dir}/docs/part-{part:05}.parquet")
    packed = corpus_pipeline.packing_stage(spark, spark.read.parquet(f"{scratch_dir}/docs"), "").collect()
    firsts: dict[int, int] = {}
    for row in packed:
        firsts[row["sequence_id"]] = min(row["doc_id"], firsts.get(row["sequence_id"], 200))
    first_of_task = [firsts[s] for s in sorted(firsts) if s % (1 << 40) == 0]
    assert first_of_task == sorted(first_of_task) and first_of_task[0] == 0
    assert {r["doc_id"] for r in packed} == set(range(200))


def _without_repeats(texts: list[str | None]) -> dict[int, bytes]:
    seen: set[bytes] = set()
    want = {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        want[doc_id] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return want


@pytest.mark.parametrize("part_bytes", [repeats.PART_BYTES, 400])
def test_repeats_match_brute_force(unique, monkeypatch, part_bytes):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)  # 400: most passages count as very common
    got = repeats.without_repeats(unique).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == _without_repeats(TEXTS)
    assert all(sum(r["lengths"]) == r["n_bytes"] - len(r["kept"]) for r in got)


def test_a_line_in_most_documents_is_not_sorted_at_once(spark, monkeypatch):
    part, sort = 20_000, repeats.long_matches

    def bounded(text, length):
        assert len(text) < 3 * part
        return sort(text, length)

    monkeypatch.setattr(repeats, "PART_BYTES", part)
    monkeypatch.setattr(repeats, "long_matches", bounded)
    line = _prose(50, 14)
    texts = [f"{_prose(100 + i % 900, 30)} {line} {_prose(2000 + i % 700, 30)}" for i in range(1000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = repeats.without_repeats(rows).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == _without_repeats(texts)


def test_common_prefixes_match_sorted_suffixes():
    random = np.random.default_rng(3)
    for _ in range(60):
        text = random.integers(97, 97 + random.integers(1, 4), random.integers(1, 70)).astype(np.uint8)
        data, length = text.tobytes(), int(random.integers(1, 9))
        order, group = suffixes.long_matches(text, length)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        for a, b, same in zip(order, order[1:], group[1:] == group[:-1]):
            assert same == (len(os.path.commonprefix([data[a:], data[b:]])) >= length)


@pytest.mark.parametrize("weights", [[0.7, 0.3], [5.0, 3.0, 1.0, 0.01], [0.6, 0.3999, 0.0001]])
def test_sources_stay_within_a_block_of_their_share(weights):
    share = np.array(weights) / sum(weights)
    blocks = np.ceil(share * 50_000).astype(int).tolist()
    slots = list(mixing.schedule(blocks, weights))
    for i, own in enumerate(share):
        assert [block for source, block in slots if source == i] == list(range(blocks[i]))
        placed = np.cumsum([source == i for source, _ in slots[:49_900]])
        assert np.abs(placed - own * np.arange(1, 49_901)).max() < 1 + 1e-6


def test_sources_left_share_the_place_of_those_that_ran_out():
    order = [source for source, _ in mixing.schedule([100, 4000, 2000, 5], [0.5, 0.3, 0.2, 0])]
    assert order[-5:] == [3] * 5 and sorted(order[:200]).count(0) in (99, 100)
    for time in range(200, 5100, 50):
        assert abs(order[200:time].count(1) - 0.6 * (time - 200)) < 2


def test_mixture_keeps_every_row(docs):
    mixture = mixing.mixed(docs, block_chars=1000, rows_together=2)
    assert sorted(map(str, mixture.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    blocks = {(r["source"], r["mix_block"], r["mix_slot"]) for r in mixture.collect()}
    assert len({b[:2] for b in blocks}) == len({b[2] for b in blocks}) == len(blocks)
    with pytest.raises(ValueError, match="no target weight"):
        mixing.mixed(docs, {"s0": 1.0})


def test_mixture_sorts_rows_by_their_slots_with_one_shuffle_of_texts(spark, docs):
    rows = staging.stored(docs.repartition(1).select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("whole")), "rows")
    sizes = rows.select("row", F.col("whole.source").alias("source"), F.length("whole.text").alias("chars"))
    slots = mixing.mixed(sizes, block_chars=1000, rows_together=2, size=F.col("chars"))
    mixture = mixing.mixture(rows, block_chars=1000, rows_together=2)
    got = mixture.coalesce(1).select("row").collect()
    assert got == slots.orderBy("mix_slot", "mix_place").select("row").collect()
    plan = mixture._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and "SortMergeJoin" not in plan


def test_clashing_columns_do_no_harm(spark):
    text = _prose(9, 60)
    rows = spark.createDataFrame(
        [(i, text, "en", "a", 7, 7, 7, 7) for i in range(3)],
        "doc_id long, text string, lang string, source string, n_words int, slots int, cell int, mix_slot int",
    )
    mixture = mixing.mixed(rows)
    assert mixture.columns == [*rows.columns[:-1], *mixing.RESULTS]
    assert {(r["slots"], r["n_words"], r["mix_slot"]) for r in mixture.collect()} == {(7, 7, 0)}
    verdicts = quality.quality_verdicts(rows).collect()
    assert [(r["n_words"], r["slots"], r["cell"]) for r in verdicts] == [(60, 7, 7)] * 3


def test_places_in_the_mixture_follow_from_its_rules(spark):
    random = np.random.default_rng(6)
    rows = [(i, "x" * int(random.integers(0, 300)), f"s{i * i % 3}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = mixing.mixed(docs, {"s0": 2.0, "s1": 1.0}, block_chars=1000, rows_together=40).collect()
    slots = {}
    counts = {s: -(-sum(max(1, len(t)) for _, t, x in rows if x == s) // 1000) for s in ("s0", "s1")}
    for slot, (source, block) in enumerate(mixing.schedule(list(counts.values()), [2.0, 1.0])):
        slots[list(counts)[source], block] = slot
    for source in counts:
        at = 0
        # Within a source, documents follow each other without gaps, each in the slot of the block it begins in.
        for row in sorted((r for r in got if r["source"] == source), key=lambda r: r["mix_place"]):
            assert (row["mix_place"], row["mix_block"], row["mix_slot"]) == (at, at // 1000, slots[source, at // 1000])
            at += max(1, len(row["text"]))
        assert at > 1000 * (counts[source] - 1)


def test_mixture_of_thousands_of_sources_is_scheduled_in_a_task(spark, monkeypatch):
    plain = mixing.schedule

    def inside_task(blocks, weights):
        assert TaskContext.get() is not None
        return plain(blocks, weights)

    monkeypatch.setattr(mixing, "schedule", inside_task)
    docs = spark.range(12_000).selectExpr("id AS doc_id", "repeat('x', id % 40) AS text", "concat('site', id * id % 7919) AS source")
    rows = mixing.mixed(docs, block_chars=20).collect()
    blocks = {(r["source"], r["mix_block"], r["mix_slot"]) for r in rows}
    assert len(rows) == 12_000 and len({b[:2] for b in blocks}) == len({b[2] for b in blocks}) == len(blocks)


def test_toxicity_on_held_out_and_misspelt_words(spark):
    # Made-up insults: two invented words stand for toxic language.
    random, vocabulary = np.random.default_rng(5), LONG.split()
    clean = [" ".join(random.choice(vocabulary, 60)) for _ in range(1501)]
    texts = [clean[i] + (" you grumblehead" if i % 3 == 0 else " you snarkwit" if i % 3 == 1 else "") for i in range(1500)]
    labels = np.array([i % 3 < 2 for i in range(1500)], int)
    model = toxicity.train(texts[:1440], labels[:1440], 2 / 3)
    rows = [(i, t) for i, t in enumerate([*texts[1440:], clean[1500] + " you grumblehaed", None, ""])]
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert np.mean([got[i]["predicted"] == labels[1440 + i] for i in range(60)]) > 0.9
    assert got[60]["score"] > np.median([got[i]["score"] for i in range(60) if not labels[1440 + i]])
    assert got[61]["score"] == got[62]["score"]


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
    <div class="ad">Buy now</div><article><h1>Big  &amp; new</h1><p>An <b>ar</b>ticle<br>of<p>two blocks.
    <div class="comments"><p>I disagree.</p></div></article><script>var t="</p>";</script><footer>&copy; us</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", "<p"), (1, "u", page)], "page_id long, url string, html string")
    got = main_text.page_texts(rows).collect()
    assert [r["text"] for r in got if r["page_id"] == 1] == ["Big & new An article of two blocks."] * 2
    assert {(r["page_id"], r["text"], r["n_chars"]) for r in got if r["page_id"] != 1} == {(2, "", 0), (None, "", 0)}


def test_marginals_equal_enumeration():
    model = main_text.train(steps=200)
    for source in ("<div><p>a</p><ul><li><a>b</a></li></ul></div><nav>c</nav>", "<article><p>text</p><aside><p>x</p></aside></article>"):
        page = main_text.parse(source)
        odds = [sum(model.weights[f] for f in held) for held in main_text.features(page)]
        sums = np.zeros((len(odds), 2))
        for labels in product((0, 1), repeat=len(odds)):
            score = sum(o for o, x in zip(odds, labels) if x)
            score += sum(model.agree[labels[n.parent]][x] for n, x in zip(page.nodes[1:], labels[1:]))
            sums[np.arange(len(odds)), labels] += np.exp(score)
        assert np.allclose(main_text.marginals(page, model), np.log(sums[:, 1] / sums[:, 0]))


def test_main_text_without_telling_names():
    model, text = main_text.train(), "A long paragraph about rivers and the people who live near them. " * 3
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News of today</a></li></ul>"
    pages = {
        f"<body><div class='q1'>{menu}</div><div class='k9'><p>{text}</p><p>{text}</p><p>{text}</p></div></body>": text * 3,
        f"<body><article><p>{text}</p><p data-comment-id='comment 12'>{text}</p></article></body>": text * 2,
        f"<body><nav>{menu}</nav><article><p>{text}</p><h2>Sources</h2><ul><li><a href='/a'>The river board</a></li></ul></article></body>": text + "Sources The river board",
    }
    for page, want in pages.items():
        assert main_text.main_text(page, model) == want.strip()


def test_main_text_keeps_formulas_and_what_follows_a_closed_drawing():
    page = """<html><body><header><svg class="icon" href="#menu"/></header><article><h1>Falling stones</h1>
    <p>A stone falls <math><mi>s</mi><mo>=</mo><mn>5</mn><mspace width="1em"/><msup><mi>t</mi><mn>2</mn></msup></math>
    metres in its first seconds, <math/>if nothing holds it up.</p><svg width=10/><text>a drawing</text></svg>
    <p>Feathers take longer, as everyone knows who has dropped one.</p></article><svg><path d="M0"/></svg></body></html>"""
    assert main_text.main_text(page, main_text.train()) == (
        "Falling stones A stone falls s=5t2 metres in its first seconds, if nothing holds it up. "
        "Feathers take longer, as everyone knows who has dropped one."
    )


def test_pipeline_deletes_what_stages_leave(spark, docs, scratch_dir):
    import corpus_pipeline

    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    shared = workspace.shared_root(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    packed = corpus_pipeline.run(spark, scratch_dir)
    left = {n.rsplit("-", 1)[0] for n in set(os.listdir(shared)) - before if not n.startswith("rdd-")}  # Spark's own checkpoints
    assert left == {n.replace(" ", "-") for n, _ in corpus_pipeline.STAGES}
    assert packed.count() > 0


def test_rows_of_files_keep_their_numbers(spark, scratch_dir):
    for part in range(2):
        spark.range(part * 50, part * 50 + 50).coalesce(1).write.parquet(f"{scratch_dir}/{part}")
    rows = staging.numbered(spark.read.parquet(f"{scratch_dir}/0", f"{scratch_dir}/1"), "row")
    numbers = {r["whole"]["id"]: r["row"] for r in rows.collect()}
    assert len(set(numbers.values())) == 100
    assert all(numbers[r["id"]] == r["row"] for r in rows.filter("whole.id % 7 = 0").select("row", "whole.id").collect())


def test_pipeline_on_small_and_empty_tables(spark, docs):
    import corpus_pipeline

    for table in (docs, docs.limit(0)):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, "")
            assert kept.columns == docs.columns
        rows = kept.collect()
        assert len({r["text"].translate(ASCII_LOWER) for r in rows}) == len(rows)
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
        assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in rows}


def test_repeats_in_many_more_buckets_than_partitions(unique, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", sum(len((t or "").encode()) for t in TEXTS) // 60)
    got = repeats.without_repeats(unique).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == _without_repeats(TEXTS)
