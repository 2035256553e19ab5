"""Recommendations in small blocks, and purchase sequences against a comparison of all of them."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa

from podiumcart.plans import offers
from podiumcart.sources import schemas


def test_recommendations_do_not_depend_on_the_blocks(spark, monkeypatch):
    rng = random.Random(2)
    day, at = dt.date(2020, 1, 1), dt.datetime(2020, 1, 1)
    rows = [(rng.choice([None, *range(40)]), day, rng.choice([None, *range(30)]), at) for _ in range(500)]
    rows += [(99, day, p, at) for p in range(30)]  # bought everything
    purchases = spark.createDataFrame(rows, schemas.PURCHASES)
    products = spark.createDataFrame([(p, "p1", 5) for p in [*range(28), 3]], schemas.DELIVERED["products"])
    whole = sorted(map(tuple, offers.product_recommendations(purchases, products).collect()))
    assert whole and not any(r[0] == 99 or r[1] > 27 for r in whole)
    for name, value in (("GROUP_ROWS", 50), ("PRODUCT_BLOCK", 7), ("SCORES", 40)):
        monkeypatch.setattr(offers, name, value)
    assert sorted(map(tuple, offers.product_recommendations(purchases, products).collect())) == whole


def follows(days: list[set[int]], sequence: tuple[int, ...]) -> bool:
    at = 0
    for item in sequence:
        while at < len(days) and item not in days[at]:
            at += 1
        if at == len(days):
            return False
        at += 1
    return True


def test_sequences_equal_a_search_through_all(spark):
    rng = random.Random(1)
    rows = []
    for user in range(50):
        for _ in range(rng.randint(1, 9)):
            rows.append((user, dt.date(2020, 1, rng.randint(1, 8)), rng.choice([1, 1, 2, 3, 4]), dt.datetime(2020, 1, 9)))
    rows += [(None, dt.date(2020, 1, 1), 1, None), (1, None, 1, None), (60, dt.date(2020, 1, 1), None, None), rows[0]]
    histories = []
    for user in range(50):
        days = sorted({r[1] for r in rows if r[0] == user and r[1] and r[2]})
        histories.append([{r[2] for r in rows if r[0] == user and r[1] == day} for day in days])
    wanted, length = {}, 2
    while True:
        found = {s: sum(follows(h, s) for h in histories) for s in product([1, 2, 3, 4], repeat=length)}
        found = {s: n for s, n in found.items() if 100 * n >= 14 * 50}  # exactly 7 customers are enough
        if not found:
            break
        wanted |= found
        length += 1
    assert 7 in wanted.values() and length > 3
    got = offers.purchase_sequences(spark.createDataFrame(rows, schemas.PURCHASES), percent=14).collect()
    assert {tuple(r.sequence): r.customers for r in got} == wanted and len(got) == len(wanted)


def test_no_purchases(spark):
    nothing = spark.createDataFrame([], schemas.PURCHASES)
    assert offers.purchase_sequences(nothing).collect() == []
    assert offers.product_recommendations(nothing, spark.createDataFrame([], schemas.DELIVERED["products"])).collect() == []
    assert offers.price_change_effect(spark.createDataFrame([], schemas.DELIVERED["product_prices"]), nothing).collect() == []


def test_scores_held_at_once_take_little_memory():
    customers, products = np.arange(5_000), np.arange(1_200)
    bought = pa.table({"userid": np.repeat(customers, 2), "product_id": np.tile([1, 2], len(customers))})
    shares = pa.table({"source": np.repeat([1, 2], len(products)), "product_id": np.tile(products, 2), "share": np.tile(products, 2) + 1})
    tracemalloc.start()
    try:
        found = offers.best_products(bought, shares, 5)
        assert found.num_rows == 5 * len(customers)
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
