"""Reading input tables and keeping warehouse tables as Parquet snapshots.

Parquet has no MERGE or UPDATE and a path cannot be overwritten while it is
read, so every stateful table is written as a new snapshot folder and a small
pointer file names the current one. A crash before the pointer moves leaves the
previous snapshot current, so a rerun starts from consistent state.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.schemas import TABLES


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, so a file
    with other types fails loudly instead of being reinterpreted."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; every executor can
    reach it. Only a local session without that setting gets a private folder,
    registered as its checkpoint folder; on a cluster each executor would write
    to its own disk there, so a missing setting is an error."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder: the context's own, or
    one under the shared work root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(work_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared work root."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class Part:
    """A folder (or file) of a table: where it lies, those of its columns that
    still belong to the table, and the column whose values split it into
    subfolders, if any. A part can be one such subfolder."""

    path: str
    columns: StructType
    split_by: str | None = None

    @property
    def base(self) -> str:
        """The folder whose subfolders are named by values of ``split_by``."""
        folder, name = os.path.split(self.path.rstrip("/"))
        return folder if self.split_by and name.startswith(f"{self.split_by}=") else self.path

    def to_json(self) -> str:
        return json.dumps({"path": self.path, "columns": self.columns.jsonValue(), "split_by": self.split_by})

    @classmethod
    def from_json(cls, line: str) -> "Part":
        held = json.loads(line)
        return cls(held["path"], StructType.fromJson(held["columns"]), held["split_by"])


def aligned(df: DataFrame, columns: StructType) -> DataFrame:
    """``df`` with exactly ``columns``: missing ones are NULL, and a value that
    another type can't hold becomes NULL."""
    held = {f.name: f.dataType for f in df.schema.fields}
    if list(held.items()) == [(f.name, f.dataType) for f in columns.fields]:
        return df
    return df.select(*[
        (F.lit(None).cast(f.dataType) if f.name not in held else
         F.col(f.name) if held[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in columns.fields])


class TableStore:
    """Named tables under one root folder, each a manifest of Parquet folders.

    A table's manifest has its columns and the parts that make up its current
    state. Manifests are numbered versions under ``<table>/_manifest``; the
    highest number is current, and a new version is written under a temporary
    name and then renamed, after the data it names is fully written. Nothing is
    ever deleted or overwritten: ``write`` adds a new folder and a manifest
    naming only it, ``append`` adds a folder to the list, ``replace_split``
    replaces some of a table's subfolders, ``adopt`` names existing Parquet data
    without copying it. A crash leaves the previous version current, and a reader
    keeps the version it started with.

    A table has the columns of what was written last. Parts without one of them
    show NULL there. A column that an append leaves out is gone for good: if a
    later one brings it back, the older parts' values stay hidden.
    """

    MANIFEST = "_manifest"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return jvm, fs, jpath

    def _names(self, folder: str) -> list[str]:
        _, fs, jpath = self._hadoop(folder)
        return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []

    def _manifest_dir(self, name: str) -> str:
        return os.path.join(self.root, name, self.MANIFEST)

    def _versions(self, name: str) -> list[int]:
        return sorted(int(n[2:]) for n in self._names(self._manifest_dir(name)) if re.fullmatch(r"v-\d+", n))

    def _current(self, name: str) -> tuple[StructType | None, list[Part]]:
        """The table's columns and parts."""
        versions = self._versions(name)
        if not versions:
            return None, []
        jvm, fs, jpath = self._hadoop(os.path.join(self._manifest_dir(name), f"v-{versions[-1]:012d}"))
        stream = fs.open(jpath)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = list(iter(reader.readLine, None))
        finally:
            stream.close()
        return StructType.fromJson(json.loads(lines[0])), [Part.from_json(line) for line in lines[1:]]

    def parts(self, name: str) -> list[str]:
        return [part.path for part in self._current(name)[1]]

    def _publish(self, name: str, columns: StructType, parts: list[Part]) -> None:
        versions = self._versions(name)
        number = (versions[-1] + 1) if versions else 1
        final = os.path.join(self._manifest_dir(name), f"v-{number:012d}")
        jvm, fs, jfinal = self._hadoop(final)
        tmp = jvm.org.apache.hadoop.fs.Path(f"{final}.tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray("\n".join([columns.json(), *(part.to_json() for part in parts)]).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, jfinal):
            raise RuntimeError(f"table {name} was changed concurrently (version {number} exists)")

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table's rows, with its own columns or those of ``schema``."""
        columns, parts = self._current(name)
        if columns is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has not been written under {self.root}")
            return empty_frame(self.spark, schema)
        return self._read(parts, schema or columns)

    def _read(self, parts: list[Part], columns: StructType) -> DataFrame:
        """Parts alike in columns are read together, but those split into
        subfolders one base folder at a time, as Spark asks for."""
        def kind(part: Part) -> tuple[str, str]:
            return part.base if part.split_by else "", part.columns.json()

        frames = []
        for (base, _), alike in groupby(sorted(parts, key=kind), kind):
            held = list(alike)
            reader = self.spark.read.schema(held[0].columns)
            if base:
                reader = reader.option("basePath", base)
            frames.append(aligned(reader.parquet(*(part.path for part in held)), columns))
        return reduce(DataFrame.unionByName, frames) if frames else empty_frame(self.spark, columns)

    def adopt(self, name: str, path: str, schema: StructType | None = None) -> None:
        """Make existing Parquet data at ``path`` the table's current state, with
        the columns of its files or those of ``schema``."""
        columns = schema or self.spark.read.parquet(path).schema
        self._publish(name, columns, [Part(path, columns)])

    def _new_folder(self, name: str, label: str) -> str:
        return os.path.join(self.root, name, f"{label}-{uuid.uuid4().hex}")

    def _store(self, df: DataFrame, path: str, split_by: str | None = None) -> Part:
        # Hashed keys fill much of the facts; zstd stores their digits in half the space.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if split_by:
            writer = writer.partitionBy(split_by)
        writer.parquet(path)
        return Part(path, df.schema, split_by)

    def write(self, name: str, df: DataFrame, split_by: str | None = None) -> str:
        """Replace the table with ``df``; returns the new folder. ``split_by``
        names a column that gets a subfolder for each of its values."""
        part = self._store(df, self._new_folder(name, "snapshot"), split_by)
        self._publish(name, df.schema, [part])
        return part.path

    def append(self, name: str, df: DataFrame, label: str | None = None) -> str:
        """Add ``df`` as a new folder of the table, which takes over its columns. A
        ``label`` (for example a stream batch id) replaces any earlier folder with
        the same label in the manifest, so a replayed batch is counted once."""
        new = self._store(df, self._new_folder(name, label or "part"))
        kept = [Part(part.path, StructType([f for f in part.columns.fields if f.name in df.columns]), part.split_by)
                for part in self._current(name)[1] if not (label and labelled(part.path, label))]
        self._publish(name, df.schema, [*kept, new])
        return new.path

    def prepare_split(self, name: str, df: DataFrame) -> Part:
        """Write rows for a split table that don't belong to it yet; ``replace_split``
        takes them over."""
        columns, parts = self._current(name)
        return self._store(df.select(*columns.names), self._new_folder(name, "change"), parts[0].split_by)

    def read_part(self, part: Part) -> DataFrame:
        return self._read([part], part.columns)

    def _subfolders(self, part: Part) -> list[str]:
        return [n for n in self._names(part.path) if n.startswith(f"{part.split_by}=")]

    def replace_split(self, name: str, df: DataFrame, values: list = (), prepared: Part | None = None) -> list[str]:
        """Replace those subfolders of a split table that ``df`` has rows for, and
        those of ``values``, which are empty from now on if it has none; returns their
        names. All others stay as they are. The replaced ones also get the rows that
        ``prepared`` has for them."""
        columns, parts = self._current(name)
        split_by = parts[0].split_by
        new = self._store(df.select(*columns.names), self._new_folder(name, "change"), split_by)
        filled = set(self._subfolders(new))
        replaced = filled | {f"{split_by}={value}" for value in values}
        kept = []
        for part in parts:
            inside = [os.path.basename(part.path)] if part.base != part.path else self._subfolders(part)
            if not replaced & set(inside):
                kept.append(part)
            else:
                kept += [Part(os.path.join(part.base, n), part.columns, split_by) for n in inside if n not in replaced]
        taken = [Part(os.path.join(prepared.path, n), prepared.columns, split_by)
                 for n in self._subfolders(prepared) if n in replaced] if prepared else []
        self._publish(name, columns, [*kept, *([new] if filled else []), *taken])
        return sorted(replaced)


def labelled(path: str, label: str) -> bool:
    """Whether a table folder was appended under ``label``."""
    return os.path.basename(path.rstrip("/")).startswith(f"{label}-")
