"""Language-model scores from n-gram counts of the whole corpus.

The model is a weighted backoff automaton. A state is the history of up to
``order`` - 1 tokens; it has an arc for each token seen after it, and a failure
arc to the state of the shorter history. With the smoothing used here

    p(w | h) = (count(h w) + strength * p(w | shorter h)) / (count(h) + strength)

an arc weighs p(w | h), and the failure arc strength / (count(h) + strength).

The automaton grows with the corpus, so no task holds all of it: each block of
texts gets the part that its own texts walk through."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import bucket_count, shared_totals, text_array, text_blocks, totals_of, unpack
from marquee.llm.text_arrays import Words, chunks, mix

START, END = np.uint64(1), np.uint64(2)


class Grams:
    """All n-grams of a block's texts, the token after each text's last word being
    an end mark. ``keys[n - 1]`` has the hash of the n-gram that ends at each
    token; ``borders`` says where each text's tokens begin."""

    def __init__(self, row: dict, order: int):
        texts = pa.record_batch({"text": text_array(*unpack(row))})
        parts = [Words(batch.column("text"), lower=True) for batch in chunks([texts], most=1 << 20)]
        counts = np.concatenate([np.diff(w.borders) for w in parts])
        tokens = np.insert(np.concatenate([w.hashes for w in parts]), np.cumsum(counts), END)
        self.borders = np.concatenate([[0], np.cumsum(counts + 1)])
        self.keys = [tokens]
        for n in range(2, order + 1):
            history = np.concatenate([[START], self.keys[-1][:-1]])
            history[self.borders[:-1]] = START
            self.keys.append(mix(history * np.uint64(0x9E3779B97F4A7C15) + tokens, n))


def walk(totals: list[np.ndarray], borders: np.ndarray, unigram: np.ndarray, strength: float) -> np.ndarray:
    """Log10 probability of each token along the automaton, for all texts at
    once. Each step goes from the shortest history to the longest: where the
    longer history has an arc for the token, its weight replaces the one found,
    else the failure arc's weight is added."""
    found = np.log10(unigram)
    for n in range(1, len(totals)):
        history = np.concatenate([[0], totals[n - 1][:-1]])
        history[borders[:-1]] = totals[0][borders[1:] - 1]  # as many texts begin as end
        arc = np.log10((totals[n] + strength * 10 ** found) / (history + strength))
        found = np.where(totals[n] > 0, arc, found + np.log10(strength / (history + strength)))
    return found


SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def score_texts(docs: DataFrame, order: int = 2, strength: float = 1000.0) -> DataFrame:
    """Score each whole text (null: empty) by a model of all texts whose
    ``held_out`` is false: n_tokens (words and one end mark), n_known (those seen
    in training), train_tokens, base_score (smoothed word frequencies alone) and
    score (the automaton's log10 probability).

    A-Z count as a-z. Every row counts, equal rows too, and a null ``held_out``
    counts as true. Without training texts all tokens are equally likely; an
    empty table gives an empty result. ``order`` is the longest n-gram."""
    marked = docs.select("doc_id", F.coalesce("held_out", F.lit(True)).alias("held_out"), "text")
    blocks = text_blocks(marked, "doc_id", "held_out")

    def keys_of(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        grams = Grams(row, order)
        training = np.repeat(~np.array(row["held_out"], bool), np.diff(grams.borders))
        found = []
        for keys in grams.keys:
            distinct, place = np.unique(keys, return_inverse=True)
            found.append((distinct, np.bincount(place[training], minlength=len(distinct))))
        return found

    totals = shared_totals(blocks, keys_of, bucket_count(docs))
    known, tokens = totals.where("kind = 0").agg(
        F.coalesce(F.sum("n_distinct"), F.lit(0)), F.coalesce(F.sum("n_seen"), F.lit(0))).first()

    def score(group: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        grams = Grams(row, order)
        counts = [totals_of(parts, kind)[np.unique(keys, return_inverse=True)[1]] for kind, keys in enumerate(grams.keys)]
        unigram = (counts[0] + 0.1) / (tokens + 0.1 * (known + 1))
        starts = grams.borders[:-1]
        return pd.DataFrame({
            "doc_id": pd.array(list(row["doc_id"]), "Int64"), "held_out": row["held_out"], "n_tokens": np.diff(grams.borders),
            "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts), "train_tokens": tokens,
            "base_score": np.add.reduceat(np.log10(unigram), starts),
            "score": np.add.reduceat(walk(counts, grams.borders, unigram, strength), starts)})

    return (blocks.groupBy("block").cogroup(totals.select("block", "kind", "bucket", "totals").groupBy("block"))
            .applyInPandas(score, SCORES))


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw a tenth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), order=3)
