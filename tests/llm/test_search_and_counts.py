"""Search, token counts and run detection against plain-Python versions."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import periodic_runs, ranked_search, token_counts

SCHEMA = "doc_id long, text string, source string"
LOOP = "never ever again " * 9
# Made-up texts with the oddities that real tables have.
TEXTS = [
    None, "", " ", "\n\n\n", "one", "one two", "ONE one One", "Ünïcödé ﬁ 🙂🙂 one", "a" * 5000, "x " + LOOP + "y", LOOP,
    "é è é è é è é è é è", "a\tb\x0bc\r\nd", "<|endoftext|> and <|endoftext|>", "a  b   c    d\n\n e", "你好，世界。" * 3000,
    "don't we'll I'm 123 4567 !!", "\u0000 zero space wide \x1f unit", "one two " * 4000, "one", "one",
]
ROWS = [(k * 5, t, "s") for k, t in enumerate(TEXTS)] + [(None, "one two three", "s")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(docs, empty, name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        expected = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t, _ in ROWS]
    else:
        import sentencepiece
        expected = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for _, t, _ in ROWS])]
    found = token_counts.count_report(docs.withColumn("n_tokens", F.lit("clash")), path, limit=2).collect()
    assert {(r["doc_id"], r["n_tokens"], r["over_limit"]) for r in found} == {
        (d, n, n > 2) for (d, _, _), n in zip(ROWS, expected, strict=True)}
    assert {(r["doc_id"], r["n_bytes"]) for r in found} == {(d, len((t or "").encode())) for d, t, _ in ROWS}
    assert token_counts.count_report(empty, path).count() == 0


def test_pieces_keep_token_counts():
    lengths, cut = token_counts.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random = np.random.default_rng(4)
    signs = ["a", "the", "é", " ", " ", "  ", "\n", "\t", " ", "　", "\x1f", "'ll", "'", "7", "٣", "，", "。", "你", "ん", "!", "🙂",
             "́", "<|endoftext|>", "<|endo"]
    texts = ["".join(random.choice(signs, int(random.integers(1, 60)))) for _ in range(3000)]
    assert cut
    for text, whole in zip(texts, lengths(texts), strict=True):
        parts = list(token_counts.pieces(text, 5))
        assert "".join(parts) == text and sum(lengths(parts)) == whole


def plain_runs(words):
    """All runs, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = words[start:start + length]
            if length >= max(6, 4 * period) and not any(inside[q:] == inside[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looped_words(random):
    """Made-up words in which some stretches repeat what comes before them."""
    words = random.integers(0, int(random.integers(1, 5)), int(random.integers(0, 120)))
    for _ in range(3 if len(words) > 4 else 0):
        start, period = int(random.integers(0, len(words))), int(random.integers(1, 20))
        for k in range(start + period, int(random.integers(start, len(words) + 1))):
            words[k] = words[k - period]
    return words


def test_runs_do_not_depend_on_how_words_arrive():
    random = np.random.default_rng(5)
    for _ in range(1500):
        words, at = looped_words(random), 0
        finder = periodic_runs.RunFinder()
        while at < len(words):
            step = int(random.integers(1, 30))
            finder.append(words[at:at + step])
            at += step
        assert [tuple(r) for r in finder.runs().tolist()] == plain_runs(words.tolist())


def test_collapsed_texts_equal_a_plain_search(spark, docs, empty):
    random = np.random.default_rng(6)
    rows = [(k, " ".join(map(str, looped_words(random))), "s") for k in range(300)]
    rows += [r for r in ROWS if r[0] != 18 * 5]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("runs", F.lit("clash"))
    found = Counter(map(str, (tuple(r)[:1] + (r["text"], [tuple(x) for x in r["runs"]], r["collapsed_text"])
                              for r in periodic_runs.collapse_runs(table).collect())))
    expected = Counter()
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected[str((doc_id, text, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))] += 1
    assert found == expected
    assert periodic_runs.run_report(empty).count() == 0


def test_run_report(docs):
    found = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(found[45])[1:6] == (1, 1, 27, 3, 9000) and tuple(found[90])[1:6] == (1, 0, 8000, 2, 4_000_000)
    assert found[45]["runs_sha256"] == hashlib.sha256(b"1,27,3\n").hexdigest()
    assert found[45]["collapsed_sha256"] == hashlib.sha256(b"x never ever again y").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[0]) == (0, 0, None, None, None, None, nothing, nothing)


def plain_search(rows, items, k):
    """Score every document for every item."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [t.translate({c: c + 32 for c in range(65, 91)}) for t in found]
    docs = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in rows]
    n_docs, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, held in docs:
            score = 0
            for term in terms(text):
                if held[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    length = 100 - 25 + 25 * held.total() * n_docs // total
                    score += weight * (1000000000 * held[term] // (1000 * held[term] + 12 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def test_search_equals_scoring_everything(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 200)
    random = np.random.default_rng(7)
    common = (random.zipf(1.3, 40000) % 900).astype(str)
    # Lengths differ, some texts repeat, and shards are small.
    rows = [(k, " ".join(common[a:a + int(random.integers(0, 90))]), "s")
            for k, a in enumerate(random.integers(0, 39000, 1500).tolist())]
    rows += [(k + 5000, rows[k][1], "s") for k in range(200)]
    items = [(k, " ".join(common[a:a + 12])) for k, a in enumerate(random.integers(0, 39000, 40).tolist())]
    items += [(None, "7 7 8"), (3, "5 no-such-term"), (90, ""), (91, None), (92, "absent")]
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", 4000)
    for data, k in ((rows, 20), (rows, 3), (ROWS, 5)):
        wanted = items if data is rows else [(1, "ONE two"), (2, "é 你好"), (3, "one one three")]
        found = ranked_search.search_documents(spark.createDataFrame(data, SCHEMA).repartition(3),
                                               spark.createDataFrame(wanted, "item_id long, text string"), k)
        assert Counter(map(tuple, found.collect())) == plain_search(data, wanted, k)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert ranked_search.search_documents(empty, queries).count() == 0
    assert ranked_search.search_documents(docs, queries.limit(0)).count() == 0


def test_search_of_one_shard_after_another(monkeypatch):
    """Small blocks, and a bar that rises from shard to shard."""
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    random = np.random.default_rng(8)
    words = (random.zipf(1.4, 60000) % 500).astype(str)
    rows = [(k, " ".join(words[a:a + int(random.integers(0, 70))])) for k, a in enumerate(random.integers(0, 59000, 900).tolist())]
    items = [(k, " ".join(words[a:a + 9])) for k, a in enumerate(random.integers(0, 59000, 60).tolist())]
    shards = [ranked_search.shard([d for d, _ in part], [ranked_search.terms_of(t) for _, t in part])
              for part in (rows[k:k + 300] for k in range(0, 900, 300))]
    ranking = ranked_search.Ranking(sum(s["n_docs"] for s in shards), sum(s["n_terms"] for s in shards))
    holders = Counter(t for _, text in rows for t in set(ranked_search.terms_of(text)))
    found = Counter()
    for item_id, text in items:
        weights = {t: n * ranking.weight(holders[t]) for t, n in Counter(ranked_search.terms_of(text)).items()}
        best = ranked_search.Best(7)
        for part in (ranked_search.Shard(s, ranking) for s in shards):
            docs, scores = part.search(weights, best.least())
            best.add(part.ids[docs], scores)
        pairs = zip(best.ids.tolist(), best.scores.tolist(), strict=True)
        found.update((item_id, rank, *pair) for rank, pair in enumerate(pairs, 1))
    assert found == plain_search(rows, items, 7)


def test_search_leaves_hopeless_blocks_packed():
    """Common terms add little, so their blocks stay closed once rare ones have
    given good results."""
    texts = [[b"the"] * 2 + [b"word%d" % k] * 3 + [b"filler"] * (k % 50) for k in range(3000)]
    row = ranked_search.shard(list(range(3000)), texts)
    part = ranked_search.Shard(row, ranked_search.Ranking(row["n_docs"], row["n_terms"]))
    best = ranked_search.Best(1)
    weights = {b"the": 1, b"word700": 8000}
    found, scores = part.search(weights, best.least())
    best.add(part.ids[found], scores)
    opened = part.open.cache_info().currsize
    part.open.cache_clear()
    found, _ = part.search(weights, best.least())
    assert found.tolist() == [700] and part.open.cache_info().currsize <= 2 < opened
