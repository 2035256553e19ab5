"""Quality rules and quarantine reasons on invented rows, one failure each."""

from __future__ import annotations

import datetime as dt
import os

from podiumcart.plans import quality
from podiumcart.sources import schemas
from tests.fixtures import NOC_REGIONS


def entry(i, sex="M", age="30", noc="AAA", games="2000 Summer", year=2000, season="Summer", medal="NA"):
    return (i, f"N{i}", sex, age, None, None, "T", noc, games, year, season, "X", "Hockey", "Hockey event", medal)


def test_each_rule_counts_its_own_failures(spark):
    # Invented rows: one clean entry, then one breaking each rule, then an exact repeat.
    rows = [
        entry(1),
        entry(2, sex="m"),
        entry(3, medal="gold"),
        entry(4, medal=None),
        entry(5, age=" 45"),
        entry(6, age=None),
        entry(7, age="4.5"),
        entry(8, games="2000  Summer"),
        entry(9, noc="ZZZ"),
        entry(10, noc=None),
        entry(11), entry(11), entry(11),
    ]
    ae = spark.createDataFrame(rows, schemas.ATHLETE_EVENTS)
    nr = spark.createDataFrame(NOC_REGIONS, schemas.NOC_REGIONS)
    report = dict(tuple(r) for r in quality.athlete_events_quality_report(ae, nr).collect())
    assert report == {"sex": 1, "medal": 2, "age": 3, "games": 1, "noc_unlisted": 2, "repeated": 2}


def test_quarantine_reasons_follow_the_check_order(spark, scratch_dir):
    at = dt.datetime(2020, 1, 1, 12, 0)
    day = dt.date(2020, 1, 1)
    # Invented rows: each fails a different first check; the last passes every check.
    rows = [(None, None, None, at), (1, None, None, at), (1, day, None, at), (7, day, 1, at), (1, day, 9, at),
            (1, day, 1, at), (1, day, 1, at)]
    purchases = spark.createDataFrame(rows, schemas.PURCHASES)
    users = spark.createDataFrame([(1, day), (2, day)], schemas.APP_USERS)
    products = spark.createDataFrame([(1, "p1", 10), (1, "p1", 12)], schemas.PRODUCTS)
    out = os.path.join(scratch_dir, "q")
    result = quality.purchases_quarantine(purchases, users, products, out)
    reasons = sorted((r["reject_reason"] or "") for r in result.collect())
    assert reasons == ["", "", "null_created_date", "null_product_id", "null_userid", "unknown_product_id",
                       "unknown_userid"]
