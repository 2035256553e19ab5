"""Operators against brute-force Python versions on random small inputs with nulls and copies."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from podiumcart.operators.aggregates import extra_copies, present_in_all, tally
from podiumcart.operators.sketches import approx_distinct_by, heavy_hitters

SEEDS = [1, 2, 3]


def rows(seed, n=300, keys=(None, 1, 2, 3, 4), values=(None, 1, 2, 3, 5, 8)):
    rnd = random.Random(seed)
    return [(rnd.choice(keys), rnd.choice(values), rnd.randint(0, 3)) for _ in range(n)]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_tally_and_division(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "a"), (None, "a"), (None, "b"), ("z", None)],
                               "e string, i string")
    assert bag(present_in_all(df, "e", "i")) == Counter({("x", 2): 1, (None, 2): 1})
    counts = bag(tally(df, ["e"], {"a": F.col("i") == "a", "none": F.col("i").isNull()}))
    assert counts == Counter({("x", 1, 0): 1, ("y", 1, 0): 1, (None, 1, 0): 1, ("z", 0, 1): 1})


def test_sketches_are_exact_for_small_groups(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", None]), rnd.choice([None] + list(range(60)))) for _ in range(2000)]
    df = spark.createDataFrame(data, "g string, v int")
    expected = {g: len({v for gg, v in data if gg == g and v is not None}) for g in {g for g, _ in data}}
    assert dict(tuple(r) for r in approx_distinct_by(df, ["g"], "v", "n").collect()) == expected


def test_heavy_hitters_with_one_dominant_item(spark):
    rnd = random.Random(11)
    items = [0] * 3000 + [1] * 300 + [2] * 60 + [rnd.randint(3, 5000) for _ in range(6640)] + [None] * 50
    df = spark.createDataFrame([(i,) for i in items], "p int")
    got = dict(tuple(r) for r in heavy_hitters(df, "p", "n", min_share=0.01).collect())
    assert got == {0: 3000, 1: 300}


def test_heavy_hitters_finds_more_than_a_thousand_items(spark):
    df = spark.range(6000).selectExpr("id % 1500 as p")
    assert heavy_hitters(df, "p", "n", min_share=0.0005).count() == 1500


def test_copies_are_counted_from_digests_alone(spark):
    rows = [("a", "b"), ("a", "b"), ("a", "b"), ("a", None), ("a", None), (None, "a"), ("a-", ""), ("a", "-"), ("1:a", ""), ("", "1:a")]
    df = spark.createDataFrame(rows, "x string, y string")
    counted = spark.range(1).select(extra_copies(df))
    assert counted.first()[0] == 3
    assert "Join" not in counted._jdf.queryExecution().executedPlan().toString()
