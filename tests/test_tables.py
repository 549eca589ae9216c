"""The Parquet table store: append-only manifests of folders."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.merge import differing_values
from marquee.sources.tables import TableStore, labelled


def _rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def test_write_append_and_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("t")
    assert store.read("t", _rows(spark, []).schema).count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("t")
    first = store.write("t", _rows(spark, [1, 2]))
    store.append("t", _rows(spark, [3]))
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2, 3]
    store.write("t", _rows(spark, [9]))
    assert [r[0] for r in store.read("t").collect()] == [9]
    # Nothing was deleted: the first snapshot and every manifest version remain.
    assert os.path.isdir(first)
    versions = sorted(n for n in os.listdir(tmp_path / "t" / "_manifest") if not n.startswith("."))
    assert versions == ["v-000000000001", "v-000000000002", "v-000000000003"]


def test_labelled_append_replaces_its_earlier_folder(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", _rows(spark, [1]))
    store.append("t", _rows(spark, [2]), label="batch-7")
    store.append("t", _rows(spark, [2]), label="batch-7")
    store.append("t", _rows(spark, [3]), label="batch-8")
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2, 3]
    assert sum(labelled(p, "batch-7") for p in store.parts("t")) == 1


def test_adopt_references_data_in_place(spark, tmp_path):
    source = str(tmp_path / "given")
    _rows(spark, [4, 5]).write.parquet(source)
    store = TableStore(spark, str(tmp_path / "store"))
    store.adopt("t", source)
    store.append("t", _rows(spark, [6]))
    assert sorted(r[0] for r in store.read("t").collect()) == [4, 5, 6]
    assert store.parts("t")[0] == source


def test_columns_follow_the_last_append(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.createDataFrame([(1, "7", "old")], "v int, n string, gone string"))
    store.append("t", spark.createDataFrame([(2, 8, True)], "v int, n bigint, added boolean"))
    assert store.read("t").dtypes == [("v", "int"), ("n", "bigint"), ("added", "boolean")]
    assert sorted(map(tuple, store.read("t").collect())) == [(1, 7, None), (2, 8, True)]
    # A column that comes back has new values only, even if the load is empty.
    store.append("t", spark.createDataFrame([], "v int, n string, gone string"))
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "7", None), (2, "8", None)]
    only = spark.createDataFrame([], "gone string, v int").schema
    assert store.read("t", only).columns == ["gone", "v"]


def test_replacing_some_subfolders(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def rows(*pairs):
        return spark.createDataFrame(pairs, "v int, month string")

    def found():
        return sorted(map(tuple, store.read("t").collect()))

    first = store.write("t", rows((1, "a"), (2, "b"), (3, "c"), (4, "d")), split_by="month")
    assert store.replace_split("t", rows((20, "b"), (21, "b"), (50, "e"))) == ["month=b", "month=e"]
    assert found() == [(1, "a"), (3, "c"), (4, "d"), (20, "b"), (21, "b"), (50, "e")]
    assert store.replace_split("t", rows((22, "b"), (30, "c"))) == ["month=b", "month=c"]
    assert found() == [(1, "a"), (4, "d"), (22, "b"), (30, "c"), (50, "e")]
    assert store.replace_split("t", rows((0, "z")).limit(0)) == []
    assert found() == [(1, "a"), (4, "d"), (22, "b"), (30, "c"), (50, "e")]
    assert os.path.isdir(os.path.join(first, "month=b"))
    plan = store.read("t").where("month = 'a'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_changed_subfolders_take_over_prepared_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def rows(*pairs):
        return spark.createDataFrame(pairs, "v int, month string")

    store.write("t", rows((1, "a"), (2, "b"), (3, "c")), split_by="month")
    prepared = store.prepare_split("t", rows((10, "a"), (20, "b"), (40, "d")))
    assert store.read("t").count() == 3 and store.read_part(prepared).count() == 3
    assert store.replace_split("t", rows((21, "b")), ["c", "d"], prepared) == ["month=b", "month=c", "month=d"]
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (20, "b"), (21, "b"), (40, "d")]


def test_differing_values_count_repeats_and_nulls(spark):
    def rows(*held):
        return spark.createDataFrame(held, "month string, x double, y double")

    before = rows(("same", 1.0, None), ("same", 1.0, 2.0), ("twice", 1.0, 1.0), ("moved", None, 5.0), ("gone", 1.0, 1.0))
    after = rows(("same", 1.0, 2.0), ("same", 1.0, None), ("twice", 1.0, 1.0), ("twice", 1.0, 1.0), ("moved", 5.0, None), ("new", 1.0, 1.0))
    assert sorted(differing_values(before, after, "month")) == ["gone", "moved", "new", "twice"]


def test_hashed_keys_are_stored_in_half_their_length(spark, tmp_path):
    keys = spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("key")).coalesce(1)
    folder = TableStore(spark, str(tmp_path)).write("t", keys)
    assert sum(os.path.getsize(os.path.join(folder, n)) for n in os.listdir(folder)) < 50_000 * 22
