"""Near-duplicate embeddings by Euclidean p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.links import bucket_links, node_groups
from marquee.llm.storage import stored
from marquee.llm.text_arrays import mix

THRESHOLD = 0.93
TABLES = 24
PROJECTIONS = 5
WIDTH = 1.5
SEED = 20_240


def unit_vectors(payloads: list[bytes]) -> np.ndarray:
    stack = np.frombuffer(b"".join(payloads), np.float64).reshape(len(payloads), -1)
    stack = stack / np.abs(stack).max(axis=1, keepdims=True)  # no overflow in the squares
    return stack / np.sqrt((stack ** 2).sum(axis=1, keepdims=True))


def table_keys(units: np.ndarray, label: np.ndarray) -> np.ndarray:
    """One bucket key for each vector and table: ``PROJECTIONS`` random
    projections, shifted and cut into steps of ``WIDTH``.

    Unit vectors with a cosine of 0.93 lie 0.37 apart and share a step with a
    chance of 0.8, so one table misses them with 0.67 and all with 1 in 10,000."""
    random = np.random.default_rng((SEED, units.shape[1]))
    directions = random.standard_normal((units.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, WIDTH, TABLES * PROJECTIONS)
    steps = np.floor((units @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(units), TABLES, PROJECTIONS)
    keys = mix(label.astype(np.int64)[:, None] * (TABLES << 16) + np.arange(TABLES) + (units.shape[1] << 40))
    for k in range(PROJECTIONS):
        keys = mix(keys + steps[:, :, k].astype(np.uint64))
    return keys.view(np.int64)


def near(a: list[bytes], b: list[bytes]) -> np.ndarray:
    return unit_vectors(a) @ unit_vectors(b).T >= THRESHOLD


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) with n_links, component_id and kept.

    Vectors of the same label link at a cosine of ``THRESHOLD`` or more, in double
    precision. One that is null, empty, zero, or holds a null or non-finite value
    links with nothing, as does one without a label, or of another length. Equal
    vectors are compared once and counted as often as they occur; rows that
    share a vec_id are vectors of their own. ``kept`` marks each group's smallest
    vec_id. Further columns are dropped."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    marked = rows.withColumn("usable", usable)
    nodes = stored(marked.where("usable").groupBy("label", "embedding")
                   .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("embedding")], np.int64)
            for size in np.unique(sizes):  # one length, as a rule
                part = batch.filter(pa.array(sizes == size))
                stack = np.array(part.column("embedding").to_pylist(), np.float64).reshape(-1, size)
                payload = [x.tobytes() for x in stack]
                keys = table_keys(unit_vectors(payload), part.column("label").to_numpy())
                yield pa.record_batch({
                    "node": part.column("node"), "copies": part.column("copies"), "payload": pa.array(payload, pa.binary()),
                    "keys": pa.array(keys.tolist(), pa.list_(pa.int64()))})

    coded = nodes.mapInArrow(hashed, "node long, copies long, payload binary, keys array<long>")
    members = coded.select(F.explode("keys").alias("key"), "node")
    groups = node_groups(nodes, bucket_links(members, coded.drop("keys"), near))
    found = nodes.select("node", F.col("label").alias("_label"), F.col("embedding").alias("_embedding")).join(groups, "node")
    linked = marked.where("usable").join(
        found, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")))
    alone = marked.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.select("vec_id", "n_links", "component_id").unionAll(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
