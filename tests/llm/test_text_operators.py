"""Operators on whole texts against plain-Python versions."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import fingerprints, line_dedup, ngram_lm, piece_codec, quality_crf, source_mix, substring_dedup

SCHEMA = "doc_id long, text string, source string"
PASSAGE = " ".join(f"word{k}" for k in range(40))
# Made-up texts with the oddities that real tables have.
TEXTS = [
    None, "", " ", "\n\n\n\n", "one", "one two three four", PASSAGE, PASSAGE, "x " + PASSAGE + " end", "  two  spaces ",
    "tab\tand\nline\r\nfeed", "Ünïcödé ﬁ 🙂🙂 \u2581 mark", "a" * 500, "Ha " * 300, "a\nb\nc\nd\ne", "z\na\nb\nc\nd\ny",
    "word " * 3000 + PASSAGE, "\u0000 zero", "<s> </s> <unk>", "end of\u00a0text",
]
ROWS = [(k * 3, t, f"s{k % 3}" if k % 7 else None) for k, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_ids_equal_the_library(docs, empty):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(piece_codec.encode_texts(docs.withColumn("ids", F.lit("clash")), path))
    for doc_id, text, source in ROWS:
        expected = model.encode(text or "")
        assert found[doc_id]["ids"] == expected
        assert found[doc_id]["decoded_text"] == model.decode(expected)
        assert found[doc_id]["source"] == source
    assert piece_codec.token_digests(empty).count() == 0


def plain_removal(rows):
    seen, out = set(), {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_bytes_equal_a_plain_search(docs, empty):
    found = by_id(substring_dedup.removal_report(docs))
    assert {k: tuple(r)[1:] for k, r in found.items()} == plain_removal(ROWS)
    assert substring_dedup.removal_report(empty).count() == 0


def test_repeated_bytes_in_many_blocks(spark, monkeypatch):
    random = np.random.default_rng(5)
    words = ["alpha", "beta", "gamma", "delta", "é", "x"]
    base = " ".join(random.choice(words, 600))
    rows = []
    for k in range(60):
        a, b = sorted(random.integers(0, len(base), 2))
        rows.append((k, base[a:b] + " ".join(random.choice(words, int(random.integers(0, 60)))), "s"))
    found = by_id(substring_dedup.removal_report(spark.createDataFrame(rows, SCHEMA).repartition(7)))
    assert {k: tuple(r)[1:] for k, r in found.items()} == plain_removal(rows)


def test_language_model_scores(spark, docs, empty):
    found = by_id(ngram_lm.held_out_scores(docs))
    tokens = {d: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
              for d, t, _ in ROWS}
    training = [t for d, t in tokens.items() if zlib.crc32(str(d).encode()) % 10]
    def histories(text, k):  # one and two tokens long, as far as the text reaches back
        before = ("start", *text)[:k + 1]
        return [(1, before[-1:]), (2, before[-2:])]
    counts, grams = {}, {}
    for text in training:
        for k, token in enumerate(text):
            counts[token] = counts.get(token, 0) + 1
            for history in histories(text, k):
                for gram in (history, (history, token)):
                    grams[gram] = grams.get(gram, 0) + 1
    total = sum(counts.values())
    for doc_id, text in tokens.items():
        row, base, score = found[doc_id], 0.0, 0.0
        for k, token in enumerate(text):
            p = (counts.get(token, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))
            base += math.log10(p)
            for history in histories(text, k):
                p = (grams.get((history, token), 0) + 1000 * p) / (grams.get(history, 0) + 1000)
            score += math.log10(p)
        assert (row["n_tokens"], row["train_tokens"]) == (len(text), total)
        assert row["n_known"] == sum(t in counts for t in text)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score)
    assert ngram_lm.held_out_scores(empty).count() == 0


def test_longer_histories_help_on_repeated_text(spark):
    rows = [(k, PASSAGE, k == 0) for k in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    short, long = (by_id(ngram_lm.score_texts(df, order, 1.0))[0]["score"] for order in (2, 3))
    assert short < long < 0


def test_mix_meets_its_targets(spark, empty):
    random = np.random.default_rng(1)
    rows = [(k, "w " * int(random.integers(0, 300)), ["a", "b", "c", None][min(3, int(random.exponential(1)))]) for k in range(3000)]
    found = source_mix.mix_report(spark.createDataFrame(rows, SCHEMA)).toPandas()
    size = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    weights, target = {"a": 1, "b": 2, "c": 3, None: 1}, {}
    while len(target) < 4:  # share out, then hold what is over its limit
        left, weight = sum(size.values()) - sum(target.values()), sum(w for s, w in weights.items() if s not in target)
        over = [s for s, w in weights.items() if s not in target and left * w / weight > 3 * size[s]]
        target |= {s: 3 * size[s] for s in over} or {s: left * w / weight for s, w in weights.items() if s not in target}
    source = {d: s for d, _, s in rows}
    found["source"] = [source[d] or "null" for d in found["doc_id"]]
    for name, group in found.groupby("source"):
        name = None if name == "null" else name
        assert group["target"].iloc[0] == pytest.approx(target[name])
        assert group["source_size"].iloc[0] == size[name]
        assert abs(group["taken"].sum() - target[name]) <= 300
    assert (found["taken"] <= 3 * found["size"]).all() and len(found) == len(rows)
    assert source_mix.mix_report(empty).count() == 0


def test_mix_keeps_the_length_of_documents(spark):
    """One source has short documents only, and a larger share in the mix than in the
    corpus. The other one makes up for it with its long documents."""
    random = np.random.default_rng(2)
    rows = [(k, "w " * int(random.integers(1, 20) if k % 4 else random.integers(1, 2000)), "ab"[k % 4 == 0])
            for k in range(8000)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 6)).toPandas()
    log_length, words = np.log(found["size"]), found["size"] * found["copies"]
    before, after = np.average(log_length, weights=found["size"]), np.average(log_length, weights=words)
    flat = np.average(log_length, weights=found["size"] * found["target"] / found["source_size"])
    assert abs(flat - before) > 0.05 and abs(after - before) < abs(flat - before) / 3
    for _, group in found.assign(words=words).groupby("source"):
        assert group["words"].sum() == pytest.approx(group["target"].iloc[0], rel=0.01)


def test_mix_of_repeated_ids_and_texts_without_words(spark):
    rows = [(k // 2, "w " * (k % 9 + 1), "ab"[k % 2]) for k in range(400)] + [(7, "w w w", "a")] * 5
    rows += [(1000 + k, "  ", "a") for k in range(20)] + [(2000, None, "empty")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed, taken = source_mix.mix_sources(docs).toPandas(), source_mix.take_mix(docs).toPandas()
    assert len(mixed) == len(rows)
    assert (mixed["size"] * mixed["copies"]).sum() == taken["text"].fillna("").str.split().str.len().sum()
    assert (taken["doc_id"] >= 1000).sum() == 21


def test_mix_repeats_whole_documents(docs):
    copies = {r["doc_id"]: r["copies"] for r in source_mix.mix_sources(docs).collect()}
    taken = source_mix.take_mix(docs.withColumn("copies", F.lit("clash")))
    counts = {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert counts == {k: c for k, c in copies.items() if c}
    assert taken.columns == ["doc_id", "text", "source", "copies"]


def test_repeated_lines(spark, docs, empty):
    found = by_id(line_dedup.drop_repeated_lines(docs.withColumn("n_lines", F.lit("clash"))))
    texts = dict((d, t) for d, t, _ in ROWS)
    assert found[15 * 3]["text"] == "z\ny" and found[15 * 3]["n_removed"] == 4
    for k, row in found.items():
        if k != 15 * 3:
            assert row["text"] == texts[k] and row["n_removed"] == 0
            assert row["n_lines"] == (0 if texts[k] is None else texts[k].count("\n") + 1)
    rows = [(1, "a\nb\nc", "s"), (2, "a\nb\nc", "s"), (None, "q\na\nb\nc\nb\nc\nd\nb\nc\nd", "s"), (None, None, "s")]
    kept = sorted(r["text"] or "" for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    assert kept == ["", "", "a\nb\nc", "q\nb\nc\nd"]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_fingerprints_follow_similarity(spark, empty):
    random = np.random.default_rng(2)
    rows = [(int(k), " ".join(random.choice(5000, int(random.integers(1, 900))).astype(str)), "s") for k in random.permutation(400) * 7]
    rows += [(-5, None, "s"), (-6, "", "s"), (None, "no id", "s"), (3, "🙂" * 9, "s"), (4, "🙂" * 9, "s")]
    found = fingerprints.edit_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    assert len(found) == len(rows)
    found = found.dropna(subset="doc_id").set_index("doc_id")
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: -r[0])
    errors = []
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = found.loc[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = ({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in (text.split(), edited.split()))
        errors.append(row["near_edited"] - (len(a & b) / len(a | b) if a | b else 1))
    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.01
    assert found.loc[3, "fingerprint"] == found.loc[4, "fingerprint"]
    assert fingerprints.edit_report(empty).count() == 0


def test_neighbours_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    rows = [(k * k, f"text {k}", "s") for k in range(50)]
    found = by_id(fingerprints.edit_report(spark.createDataFrame(rows, SCHEMA)))
    texts = [t for _, t, _ in reversed(rows)]
    for (doc_id, text, _), after in zip(reversed(rows), texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        assert found[doc_id]["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()


def test_quality_on_held_out_documents(spark, empty, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = quality_crf.held_out_quality(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert len(found) > 50 and (found["predicted"] == found["quality"]).mean() > 0.95
    assert quality_crf.held_out_quality(empty, labels).count() == 0


def test_quality_learned_from_long_documents_only(spark, monkeypatch):
    """Made-up documents of 450 to 900 lines: prose, or marks and digits."""
    random = np.random.default_rng(9)
    words = {1: ["the", "river", "was", "calm,", "and", "they", "sailed", "home."], 0: ["$$$", "1234", "#!", "BUY", "NOW", "%%", "99", "||"]}
    rows = [(k, "\n".join(" ".join(random.choice(words[k % 2], 8)) for _ in range(int(random.integers(450, 900))))) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, quality int")
    for most in (quality_crf.TRAINING_LINES, 3000, 10):
        monkeypatch.setattr(quality_crf, "TRAINING_LINES", most)
        sample = quality_crf.training_sample(docs, labels)
        assert {label for _, label in sample} == {0, 1} and len(sample) == {3000: len(sample), 10: 2}.get(most, 20)
        scored = quality_crf.score_quality(docs, quality_crf.learn(docs, labels)).collect()
        assert all((r["score"] >= 0.3) == r["doc_id"] % 2 for r in scored)


def test_quality_of_odd_texts(docs, spark):
    labels = spark.createDataFrame([(k * 3, k % 2) for k in range(20)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = [r["score"] for r in quality_crf.score_quality(docs, quality_crf.learn(docs, labels)).collect()]
    assert len(scores) == len(ROWS) and all(0 <= s <= 1 for s in scores)
    assert quality_crf.keep_good(docs, labels.limit(0)).count() == len(ROWS)


def test_chain_marginals_equal_enumeration():
    random = np.random.default_rng(3)
    first = np.array([0, 1, 5, 8])
    own, stay = random.normal(size=8), 0.7
    forward, backward = quality_crf.line_odds(own, first, stay)
    for a, b in zip(first[:-1], first[1:], strict=True):
        n = b - a
        labels = (np.arange(2 ** n)[:, None] >> np.arange(n)) & 1
        weight = np.exp(labels @ own[a:b] + stay * (labels[:, 1:] == labels[:, :-1]).sum(axis=1))
        assert quality_crf.logistic(forward[a:b] + backward[a:b]) == pytest.approx(weight @ labels / weight.sum())
