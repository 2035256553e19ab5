"""Region strengths and active customers meet the conditions that define them."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from podiumcart.plans import customers, editions
from podiumcart.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Tables(spark, os.path.join(data_root, "odd"))


def test_strengths_explain_all_wins(odd):
    region = {r.noc: r.region for r in odd.noc_regions.collect() if r.region is not None}
    medals = defaultdict(lambda: [0, 0, 0])
    for r in odd.athlete_events.select("games", "event", "noc", "medal").collect():
        if r.noc in region:
            count = medals[r.games, r.event, region[r.noc]]
            if (r.medal or "").lower() in ("gold", "silver", "bronze"):
                count[("gold", "silver", "bronze").index(r.medal.lower())] += 1
    events = defaultdict(list)
    for (games, event, name), count in medals.items():
        events[games, event].append((name, count))
    beat = defaultdict(int)
    for entered in events.values():
        for a, one in entered:
            for b, two in entered:
                beat[a, b] += one > two
    rated = {r.nation: r for r in editions.region_strength(odd.athlete_events, odd.noc_regions).collect()}
    assert set(rated) == {name for _, _, name in medals}
    product = 1.0
    # The imaginary opponent's strength follows from any one region's condition.
    opponents = []
    for a, r in rated.items():
        wins, losses = (sum(beat[p] for p in ((a, b) if way else (b, a) for b in rated)) for way in (True, False))
        assert (r.wins, r.losses) == (wins, losses)
        expected = sum((beat[a, b] + beat[b, a]) * r.strength / (r.strength + rated[b].strength) for b in rated if b != a)
        chance = (wins + 1 - expected) / 2
        opponents.append(r.strength * (1 - chance) / chance)
        product *= r.strength ** (1 / len(rated))
    assert max(opponents) == pytest.approx(min(opponents), rel=1e-4)
    assert product == pytest.approx(1)


def test_strengths_do_not_depend_on_partitions(odd):
    one, two = ({r.nation: r.strength for r in editions.region_strength(odd.athlete_events.repartition(n), odd.noc_regions).collect()} for n in (1, 7))
    assert one == pytest.approx(two, rel=1e-9)


def test_active_customers_equal_exact_counts(odd):
    days = defaultdict(set)
    for r in odd.purchases.where("userid is not null and created_date is not null").collect():
        days[r.created_date].add(r.userid)
    got = {r.day: r.active_customers for r in customers.active_customers(odd.purchases).collect()}
    assert got == {d: len(set().union(*(days.get(d - dt.timedelta(n), ()) for n in range(28)))) for d in days}


def test_survival_by_hand(spark):
    """Five customers: one joins after 2 days, one is watched for 2, one joins after 5, two are watched for 9."""
    day = dt.date(2020, 12, 22)
    users = [(1, day), (2, dt.date(2020, 12, 29)), (3, day), (4, day), (5, day), (6, day), (7, dt.date(2021, 1, 5))]
    gold = [(1, dt.date(2020, 12, 24)), (3, dt.date(2020, 12, 27)), (3, dt.date(2020, 12, 27)), (5, dt.date(2021, 2, 1)),
            (6, dt.date(2020, 12, 1)), (9, day)]
    result = customers.membership_survival(spark.createDataFrame(users, "userid long, signup_date date"),
                                           spark.createDataFrame(gold, "userid long, gold_signup_date date"))
    rows = sorted(map(tuple, result.collect()))
    assert [r[:3] for r in rows] == [(2, 5, 1), (5, 3, 1)]
    assert [r[3] for r in rows] == pytest.approx([4 / 5, 8 / 15])
