"""Title keys on invented titles covering every cleaning step."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.titles import clean_feed_title, metadata_title_key

# (title, feed key, metadata key); the titles are made up for the test.
CASES = [
    ("Harbor Lights", "harbor lights", "harbor lights"),
    ("Harbor Lights IMAX Edition", "harbor lights", "harbor lights imax edition"),
    ("Harbor Lights 25th Anniversary Cut", "harbor lights", "harbor lights 25th anniversary cut"),
    ("Harbor Lights (Subtitled)", "harbor lights", "harbor lights subtitled)"),
    ("Harbor Lights (2012 Re-release)", "harbor lights", "harbor lights 2012 re-release)"),
    ("Harbor Lights2012 Re-release", "harbor lights2012", "harbor lights2012 rerelease"),
    ("1984", "1984", "1984"),
    ("Orbit 2049", "orbit", "orbit 2049"),
    ("(Untitled)", "untitled)", "untitled)"),
    ("Salt & Iron", "salt iron", "salt  iron"),
    ("Red Salt & Iron", "red salt   iron", "red salt  iron"),
    ("Go, Go, Go!", "go go, go!", "go go, go!"),
    ("Moth-Man: Dawn", "moth-man: dawn", "mothman: dawn"),
    ("Pilot's Log", "pilot's log", "pilots log"),
    ("Café Noir", "caf noir", "caf noir"),
    ("ADHD Diaries", "ad", "adhd diaries"),
    ("3D Dreams", "", "3d dreams"),
    ("Tide\tand  Stone 1999", "tide and  stone", "tideand  stone 1999"),
    ("THE LONG ROAD 4K Remaster", "the long road", "the long road 4k remaster"),
    ("Quiet Harbor 10 th Year Anniversary", "quiet harbor", "quiet harbor 10 th year anniversary"),
]


@pytest.fixture(scope="module")
def keys(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES] + [(None,)], "title string")
    rows = df.select("title", clean_feed_title(F.col("title")).alias("feed"),
                     metadata_title_key(F.col("title")).alias("meta")).collect()
    return {r["title"]: (r["feed"], r["meta"]) for r in rows}


@pytest.mark.parametrize("title,feed,meta", CASES)
def test_title_keys(keys, title, feed, meta):
    assert keys[title] == (feed, meta)


def test_null_title_gives_null(keys):
    assert keys[None] == (None, None)


def test_metadata_key_ignores_case(spark):
    df = spark.createDataFrame([("Moth-Man: Dawn",), ("MOTH-MAN: DAWN",)], "t string")
    assert {r[0] for r in df.select(metadata_title_key(F.col("t"))).collect()} == {"mothman: dawn"}


def test_each_pattern_runs_once(spark):
    plan = spark.range(1).select(clean_feed_title(F.col("id").cast("string")).alias("key"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Re-release") == plan.count("Anniversary") == 1


def test_only_texts_bracketed_as_a_whole_keep_their_brackets(spark):
    # The first odd character, here a bracket, then turns into a space.
    titles = {"(The Film)": "the film)", "(A) b (C)": "a) b (c)", " (A)": "", "A Film  (B)": "a film", "A (B) (C)": "a b)", "(A": "a"}
    found = spark.createDataFrame([(t,) for t in titles], "title string").select("title", clean_feed_title(F.col("title"))).collect()
    assert {r[0]: r[1] for r in found} == titles
