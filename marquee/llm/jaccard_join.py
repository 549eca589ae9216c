"""Joining near-duplicate texts by the Jaccard similarity of their word 5-grams."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.links import bucket_links, common_count, node_groups, possible_partners
from marquee.llm.storage import stored
from marquee.llm.text_arrays import Words, chunks, mix
from marquee.llm.url_filter import in_list, possible_hits

THRESHOLD = 0.8
TARGET_RECALL = 0.9999
SMALL_BUCKET = 4096
DEPTH = 4
# Tokens that a set follows from one path, on average: 1 / THRESHOLD keeps pairs
# at the threshold together on and on, while dissimilar ones die out.
BRANCHES = 1 / THRESHOLD
# The same where a large bucket is split: so many that splits hardly lose a pair.
SPLIT_BRANCHES = 4.0
# So many smallest hashes of a set tell whether a pair is worth comparing in full.
SAMPLE = 48


def runs_needed(recall: float = TARGET_RECALL) -> int:
    """Repetitions after which a pair at the threshold has met with this chance,
    even if each bucket it shares is split ``DEPTH`` times. Such a pair shares at
    least ``THRESHOLD`` of the larger set, just that if it contains the smaller
    one. A path is lost for the pair if all paths that it splits into are."""
    lost = 0.0
    for _ in range(DEPTH):
        lost = math.exp(-SPLIT_BRANCHES * THRESHOLD * (1 - lost))
    return math.ceil(math.log(1 - recall) / (-BRANCHES * THRESHOLD * (1 - lost)))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and their borders."""
    hashes, borders = Words(texts).shingles()
    doc = np.repeat(np.arange(len(texts)), np.diff(borders))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def chosen(tokens: np.ndarray, size: np.ndarray, path: int | np.ndarray,
           branches: float = BRANCHES) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens by which a path goes on, and the keys it leads to.
    The choice depends on path and token alone, so sets choose shared tokens alike."""
    keys = mix(tokens ^ mix(np.asarray(path, np.uint64)))
    at = np.flatnonzero(keys < (np.minimum(branches / size, 0.999999) * 2.0 ** 64).astype(np.uint64))
    return at, mix(keys[at], 1).view(np.int64)


def overlap(a: list[bytes], b: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many hashes each pair of sets shares, and the sizes of both sides."""
    left = [np.frombuffer(x, np.uint32) for x in a]
    right = left if a is b else [np.frombuffer(x, np.uint32) for x in b]
    sizes = [np.array([len(x) for x in side], float) for side in (left, right)]
    return common_count(left, right).astype(float), sizes[0][:, None], sizes[1]


def similar(a: list[bytes], b: list[bytes]) -> np.ndarray:
    common, left, right = overlap(a, b)
    return common / np.maximum(left + right - common, 1) >= THRESHOLD


def maybe_similar(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Whether samples share half their hashes. Those of a pair at the threshold
    share four fifths on average, and less than half once in 100,000 pairs."""
    common, left, right = overlap(a, b)
    return common >= np.minimum(left, right) / 2


def shingled(docs: DataFrame) -> DataFrame:
    """Per document the ``keys`` of the first choice in each run, and as binary
    ``payload`` its whole shingle set, 32 bits of each hash. Two sets of 500 agree
    by chance in one shingle of 10,000 comparisons, at any corpus size."""
    runs = runs_needed()

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, most=1 << 20):
            tokens, borders = shingle_sets(batch.column("text"))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(borders))
            size = np.diff(borders)[doc]
            found = [chosen(tokens, size, run) for run in range(runs)]
            row, keys = np.concatenate([doc[at] for at, _ in found]), np.concatenate([k for _, k in found])
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            short = (tokens >> np.uint64(32)).astype(np.uint32)
            sets = [short[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "digest": batch.column("digest"),
                                   "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order], pa.int64())),
                                   "payload": pa.array(sets, pa.binary())})

    return docs.mapInArrow(choose, "doc_id long, digest string, keys array<long>, payload binary")


def follow(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Split buckets: the (key, node) that each (key, node) goes on to, and as
    ``whole`` the key it comes from. Only sets in these buckets move, and once,
    however many of the buckets they are in."""
    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for paths, node, payload in zip(*[batch.column(c).to_pylist() for c in ("paths", "node", "payload")], strict=True):
                tokens = np.frombuffer(payload, np.uint32).astype(np.uint64)
                size = np.array(float(len(tokens)))
                found = [chosen(tokens, size, path & 0xFFFFFFFFFFFFFFFF, SPLIT_BRANCHES)[1] for path in paths]
                keys, first = np.unique(np.concatenate(found), return_index=True)
                whole = np.repeat(np.array(paths, np.int64), [len(x) for x in found])[first]
                yield pa.record_batch({"key": pa.array(keys, pa.int64()), "node": pa.array([node] * len(keys), pa.int64()),
                                       "whole": pa.array(whole, pa.int64())})

    paths = members.groupBy("node").agg(F.collect_list("key").alias("paths"))
    split = possible_hits(sets, members.select("node").distinct(), "node", "_split")
    return (split.where("_split").join(paths, "node").select("node", "paths", "payload")
            .mapInArrow(choose, "key long, node long, whole long"))


def shared_keys(members: DataFrame) -> DataFrame:
    """``members`` (key, node) that share their key, with the bucket's ``rows``."""
    sizes = members.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    return members.join(sizes, "key")


def small_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Split buckets over ``SMALL_BUCKET`` ``rows``, up to ``DEPTH`` times. Texts that are
    much alike stay together in several parts; where the parts would take as many
    comparisons as the bucket, it is compared as it is."""
    done = members.where(F.col("rows") <= SMALL_BUCKET)
    for _ in range(DEPTH):
        large = members.where(F.col("rows") > SMALL_BUCKET)
        if large.isEmpty():
            return done.select("key", "node")
        parts = stored(shared_keys(follow(large, sets)), "paths")
        pairs = parts.groupBy("whole").agg(F.sum("rows").alias("pairs"))
        alike = stored(large.select(F.col("key").alias("whole"), "rows").distinct().join(pairs, "whole")
                       .where("pairs >= rows * rows").select("whole"), "alike")
        done = done.unionByName(large.join(alike.withColumnRenamed("whole", "key"), "key", "left_semi"))
        members = parts.join(alike, "whole", "left_anti").select("key", "node", "rows")
        done = done.unionByName(members.where(F.col("rows") <= SMALL_BUCKET))
    return done.unionByName(members.where(F.col("rows") > SMALL_BUCKET)).select("key", "node")


def wanted(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``sets`` (node, payload) of the given ``nodes`` (node, copies); hardly any other moves."""
    return possible_hits(sets, nodes, "node", "_wanted").where("_wanted").join(nodes, "node").select("node", "copies", "payload")


def link_texts(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text): per row n_links, the
    other texts with a similarity of ``THRESHOLD`` or more, class_id, the
    smallest doc_id that can be reached by links, digest, the MD5 of the text, and
    kept, true for the document that gives the class its id.

    Equal texts (null counts as empty) are linked; they are compared once and
    counted as often as they occur. Otherwise a text without words links with
    nothing, and one of fewer than five words is its own single shingle. All
    links are exact; a pair at the threshold is missed with a chance of
    1 - ``TARGET_RECALL``. Equal doc_ids are kept apart by their texts."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    texts = stored(shingled(keyed).withColumn("row", F.monotonically_increasing_id()), "shingled")
    # Of equal texts one row stands for all.
    nodes = stored(texts.groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"),
                                               F.count("*").alias("copies"), F.first("keys").alias("keys")), "texts")
    members = nodes.select(F.explode(F.array_distinct("keys")).alias("key"), "node")
    first = stored(shared_keys(members), "paths")
    partnered = stored(nodes.join(first.select("node").distinct(), "node").select("node", "copies"), "partnered")
    sets = texts.select(F.col("row").alias("node"), "payload")
    buckets = small_buckets(first, sets)
    samples = sets.select("node", F.substring("payload", 1, 4 * SAMPLE).alias("payload"))
    buckets = possible_partners(buckets, wanted(samples, partnered), maybe_similar)
    alike = stored(partnered.join(buckets.select("node").distinct(), "node"), "alike")
    found = bucket_links(buckets, wanted(sets, alike), similar)
    groups = nodes.select("node", "digest").join(node_groups(nodes, found), "node")
    return (texts.select("doc_id", "digest").join(groups, "digest")
            .select("doc_id", "n_links", F.col("component_id").alias("class_id"), "digest")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest doc_id. Rows alike in doc_id and text count as one and stay or go
    together; only what may have to go is shuffled."""
    key = F.concat_ws(":", "doc_id", F.md5(F.coalesce("text", F.lit(""))))
    dropped = stored(link_texts(docs).where("NOT kept").select(
        F.concat_ws(":", "doc_id", "digest").alias("_key")).distinct(), "dropped")
    return in_list(docs.withColumn("_key", key), dropped, "_key", "_drop").where("NOT _drop").select(docs.columns)
