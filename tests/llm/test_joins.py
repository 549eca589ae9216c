"""Similarity joins, their groups and the URL filter against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import embedding_dedup, jaccard_join, links, url_filter


def plain_groups(ids, linked):
    """Number of links and smallest reachable id for each row."""
    root = list(range(len(ids)))
    for _ in ids:
        root = [min([root[i], *(root[j] for j in range(len(ids)) if linked[i][j])], key=lambda r: ids[r]) for i in range(len(ids))]
    return sorted((i, int(sum(linked[k])), ids[r]) for k, (i, r) in enumerate(zip(ids, root, strict=True)))


def edited_copies(random, groups=12, copies=6, words=300):
    texts = []
    for g in range(groups):
        base = random.choice(2000, words).astype(str)
        for c in range(copies):
            text = base.copy()
            text[random.choice(words, c * 2, replace=False)] = "edit"
            texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("small, depth", [(256, 4), (3, 2)])
def test_text_links_equal_all_pairs(spark, monkeypatch, small, depth):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", small)
    monkeypatch.setattr(jaccard_join, "DEPTH", depth)
    monkeypatch.setattr(links, "BLOCK_ROWS", 4)
    random = np.random.default_rng(0)
    texts = edited_copies(random)
    texts += [texts[0], texts[0], "one two", "one two", "one  two", "", None, "word " * 9000]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").split() for t in texts)]
    linked = [[i != j and ((texts[i] or "") == (texts[j] or "") or len(a & b) >= 0.8 * max(1, len(a | b)))
               for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", F.lit("clash"))
    found = jaccard_join.link_texts(df).collect()
    assert sorted((r["doc_id"], r["n_links"], r["class_id"]) for r in found) == plain_groups(list(range(len(texts))), linked)
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert {r["doc_id"] for r in jaccard_join.one_of_each(df).collect()} == kept
    assert jaccard_join.link_texts(df.limit(0)).count() == 0


def test_no_link_is_lost_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 2)
    texts, expected = [], []
    for g in range(150):
        base = [f"footer{k}" for k in range(40)] + [f"word{g}x{k}" for k in range(280)]
        # A short text is all but contained in a long one, at 0.80 to 0.81; long ones are too unlike each other.
        texts += [" ".join([*base, f"end{g}x{c}"]) for c in range(4)]
        texts += [" ".join(base + [f"more{g}x{c}x{k}" for k in range(75)]) for c in range(4)]
        expected += [7] * 4 + [4] * 4
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_links"] for r in jaccard_join.link_texts(df).collect()}
    assert [found[k] for k in range(len(texts))] == expected


def test_embedding_links_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(20, 16))
    rows = []
    for k in range(200):
        vector = base[k % 20] + random.normal(size=16) * random.choice([0.05, 0.15, 0.3])
        rows.append((k, (vector * 10.0 ** (k % 5)).tolist(), k % 3 if k % 11 else None))
    rows += [(500, rows[1][1], 1), (501, rows[1][1], 1), (502, None, 1), (503, [0.0] * 16, 1), (504, [], 1),
             (505, [float("nan")] * 16, 1), (506, [None] * 16, 1), (507, [float("inf")] + [1.0] * 15, 1), (508, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    clean = [np.array(v, np.float32).astype(float) if v and all(x is not None for x in v) else np.zeros(1) for _, v, _ in rows]
    usable = [label is not None and len(v) > 2 and np.isfinite(v).all() and v.any() for v, (_, _, label) in zip(clean, rows, strict=True)]
    def near(i, j):
        return (i != j and usable[i] and usable[j] and rows[i][2] == rows[j][2]
                and clean[i] @ clean[j] / np.sqrt(clean[i] @ clean[i] * (clean[j] @ clean[j])) >= 0.93)
    linked = [[near(i, j) for j in range(len(rows))] for i in range(len(rows))]
    found = embedding_dedup.link_embeddings(df).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == plain_groups([r[0] for r in rows], linked)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert embedding_dedup.link_embeddings(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in links.components(spark.createDataFrame(edges, "node long, root long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, **{100 + k: 100 for k in range(1, 30)}, 201: 200}


def test_url_verdicts(spark):
    pages = [
        (1, "http://A.Example.org/es/x?q#f", "a.example.org", "/es/x", "example.org/es/", "block"),
        (2, "https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "https://badexample.org/en/12", "badexample.org", "/en/12", "org/", "allow"),
        (4, "x://y.com/de/?a", "y.com", "/de/", "com/de/", "block"),
        (5, "x://listed.net/a/#frag", "listed.net", "/a/", None, "block"),
        (6, "x://listed.net/b", "listed.net", "/b", None, "allow"),
        (7, None, "", "", None, "allow"), (8, "no scheme", "", "", None, "allow"), (9, "", "", "", None, "allow"),
        (10, "a://org", "org", "", None, "allow"), (11, "a://É.com?u=b://c/", "É.com", "", None, "allow"),
        (12, "a://h\nost/x\ny", "h\nost", "/x\ny", None, "allow"),
    ]
    df = spark.createDataFrame([p[:2] for p in pages], "page_id long, url string").withColumn("host", F.lit("clash"))
    listed = spark.createDataFrame([("listed.net/a",), ("listed.net/a",), ("",), (None,)], "address string")
    found = url_filter.judge_urls(df, listed).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found)) == [(p[0], *p[2:]) for p in pages]
    assert url_filter.page_verdicts(df.limit(0)).count() == 0


def test_filter_removes_false_positives(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", 1)  # so full that everything passes it
    rows = spark.range(3000).selectExpr("cast(id as string) AS key")
    found = url_filter.in_list(rows, rows.where("key % 3 = 0"), "key", "hit")
    assert found.count() == 3000 and found.where("hit != (key % 3 = 0)").count() == 0
