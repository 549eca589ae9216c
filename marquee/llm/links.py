"""Comparing rows inside hash buckets, and grouping what is linked.

Similarity joins hash rows so that similar ones meet in a bucket; what remains is
to compare each bucket's rows pairwise without handing all pairs, or one bucket
of any size, to one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

BLOCK_ROWS = 1024
Similar = Callable[[list[bytes], list[bytes]], np.ndarray]


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (key, node) in buckets of two or more; of buckets with the same
    members only one is left. ``rows`` tells a bucket's size."""
    def code(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "node").cast("decimal(20,0)")).alias(f"code{seed}")

    sizes = members.groupBy("key").agg(F.count("*").alias("rows"), code(1), code(2)).where("rows > 1")
    single = sizes.groupBy("rows", "code1", "code2").agg(F.min("key").alias("key")).select("key", "rows")
    return members.join(single, "key")


def incidence(lists: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """0/1 matrix: which of the sorted ``values`` each list holds."""
    out = np.zeros((len(lists), len(values)), np.float32)
    if len(values):
        row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        flat = np.concatenate(lists)
        at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
        hit = values[at] == flat
        out[row[hit], at[hit]] = 1
    return out


def common_count(a: list[np.ndarray], b: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each list of ``a`` shares with each other list of ``b``, as a
    product of 0/1 matrices over the values that both sides have."""
    if a is b:  # what only one list has can only be shared with itself
        values, times = np.unique(np.concatenate(a), return_counts=True)
        both = values[times > 1]
    else:
        both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    out = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(both), columns):
        part = both[start:start + columns]
        out += incidence(a, part) @ incidence(b, part).T
    return out


def linked_pairs(key: int, a: list[dict], b: list[dict] | None, similar: Similar) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """Links within ``a``, or between ``a`` and ``b``: all rows, and the places of the
    two rows of each link, once from either side.

    Rows can meet in several buckets; the smallest key they share counts."""
    payloads = [r["payload"] for r in a]
    linked = similar(payloads, payloads if b is None else [r["payload"] for r in b])
    if b is None:
        np.fill_diagonal(linked, False)
    if linked.any():
        lower = [np.array([k for k in r["keys"] if k < key], np.int64) for r in a]
        beside = lower if b is None else [np.array([k for k in r["keys"] if k < key], np.int64) for r in b]
        linked &= common_count(lower, beside) == 0
    i, j = np.nonzero(linked)
    if b is None:
        return a, i, j
    return a + b, np.concatenate([i, j + len(a)]), np.concatenate([j + len(a), i])


def compare(key: int, a: list[dict], b: list[dict] | None, similar: Similar) -> list[tuple[int, int, int]]:
    """For each row that is linked within ``a``, or between ``a`` and ``b``: its node,
    the copies it is linked to, and the smallest node it is joined with."""
    rows, i, j = linked_pairs(key, a, b, similar)
    node, copies = np.array([r["node"] for r in rows]), np.array([r["copies"] for r in rows])
    links = np.bincount(i, weights=copies[j], minlength=len(rows)).astype(np.int64)
    root, before = node.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
    return [(n, c, r) for n, c, r in zip(node.tolist(), links.tolist(), root.tolist(), strict=True) if c]


def in_buckets(members: DataFrame, nodes: DataFrame, columns: list[str],
               found_in: Callable[[int, list[dict], list[dict] | None], list[tuple]]) -> DataFrame:
    """Rows of ``columns`` (longs) that ``found_in`` gives for the ``nodes`` (node,
    copies, payload) of each bucket in ``members`` (key, node).

    A bucket over ``BLOCK_ROWS`` rows is cut into blocks by a hash of the node,
    and each pair of blocks is compared on its own."""
    buckets = stored(shared_buckets(members), "buckets")
    keys = buckets.groupBy("node").agg(F.collect_list("key").alias("keys"))
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    packed = (buckets.join(nodes.join(keys, "node"), "node")
              .withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("node"), blocks).cast("int")})
              .groupBy("key", "blocks", "block")
              .agg(F.collect_list(F.struct("node", "copies", "keys", "payload")).alias("a")))
    whole = packed.where("blocks = 1").select("key", F.array("a").alias("sides"))
    pairs = (packed.where("blocks > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list("a").alias("sides"))
             .where("low = high OR size(sides) = 2").select("key", "sides"))  # a block can be empty

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                found = found_in(row["key"], row["sides"][0], row["sides"][1] if len(row["sides"]) > 1 else None)
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=columns)

    return whole.unionAll(pairs).mapInArrow(search, ", ".join(f"{c} long" for c in columns))


def bucket_links(members: DataFrame, nodes: DataFrame, similar: Similar) -> DataFrame:
    """Links among ``nodes`` (node, copies, payload) that share a bucket in
    ``members`` (key, node): node, links (copies it is linked to), root."""
    return stored(in_buckets(members, nodes, ["node", "links", "root"],
                             lambda key, a, b: compare(key, a, b, similar)), "links")


def possible_partners(members: DataFrame, nodes: DataFrame, similar: Similar) -> DataFrame:
    """The ``members`` (key, node) that may have a link in their bucket, judged by a
    small sample of each node as ``payload``. Two nodes that may be linked both stay
    in the bucket with the smallest key that they share."""
    def found_in(key: int, a: list[dict], b: list[dict] | None) -> list[tuple[int, int]]:
        rows, i, _ = linked_pairs(key, a, b, similar)
        return [(key, rows[k]["node"]) for k in np.unique(i)]

    return stored(in_buckets(members, nodes, ["key", "node"], found_in).distinct(), "partners")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (node, root): each node with the smallest
    node that it reaches, itself left out where it is the smallest.

    Large-star and small-star steps take turns until every component is a star
    around its smallest node. Each step joins the edges with one row for each
    node, so a node with very many edges can be split over tasks."""
    def starred(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return pairs.join(least, "a")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    table = stored(edges.where("node != root").select(
        F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b")).distinct(), "edges")
    before, now = None, state(table)
    while now != before:
        both = table.unionAll(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = starred(both).where("b > a AND b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = starred(large)
        table = stored(small.select("a", F.col("m").alias("b"))
                       .unionAll(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                       .distinct(), "edges")
        before, now = now, state(table)
    return table.select(F.col("a").alias("node"), F.col("b").alias("component"))


def node_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, least_id, copies) with n_links of each of its copies and
    component_id, the smallest least_id that it reaches."""
    roots = components(links.select("node", "root"))
    grouped = (nodes.select("node", "least_id", "copies").join(roots, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (grouped.join(least, "component").join(counts, "node", "left")
            .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
