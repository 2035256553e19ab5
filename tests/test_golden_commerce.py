"""Commerce analyses on the small hand-checked data set, plus the edge cases of each rule."""

from __future__ import annotations

from collections import Counter

import pytest

from podiumcart.plans import commerce as c
from tests.fixtures import GOLD, PRODUCTS, SALES, commerce_tables, d


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def t(spark):
    return commerce_tables(spark)


def test_spend_and_visits(t):
    assert bag(c.customer_spend(t["purchases"], t["products"])) == Counter({(11, 504): 1, (12, 163): 1, (13, 470): 1})
    assert bag(c.customer_visit_days(t["purchases"])) == Counter({(11, 5): 1, (12, 3): 1, (13, 5): 1})


def test_points(t):
    """A p1 earns 8 points, a p2 60 and a p3 15."""
    assert set(bag(c.customer_points(t["purchases"], t["products"]))) == {(11, 203), (12, 31), (13, 196)}
    assert [tuple(r) for r in c.top_points_product(t["purchases"], t["products"]).collect()] == [(52, 360)]


def with_extra(spark, sales=(), products=None, gold=None):
    return commerce_tables(spark, sales=SALES + list(sales), products=products or PRODUCTS, gold=gold or GOLD)


def test_tier_without_rule_earns_null(spark):
    t = with_extra(spark, [(14, "2020-01-01", 54)], products=PRODUCTS + [(54, "p4", 100)])
    assert (14, None) in bag(c.customer_points(t["purchases"], t["products"]))


def test_purchase_gaps(t):
    gaps = {r["userid"]: (r["purchase_days"], r["longest_gap_days"]) for r in c.customer_purchase_gaps(t["purchases"]).collect()}
    assert gaps == {11: (5, 412), 12: (3, 237), 13: (5, 313)}


def test_cohort_years_turn_on_the_anniversary(spark):
    """The account starts on 29 February; purchases lie around its anniversaries."""
    t = commerce_tables(spark, sales=[(15, "2017-02-27", 51), (15, "2017-02-28", 52), (15, "2019-02-27", 53),
                                      (15, "2019-02-28", 53), (15, "2016-02-01", 51)],
                        users=[(15, d("2016-02-29")), (16, d("2016-06-01"))])
    rows = [tuple(r) for r in c.cohort_spend_by_signup_year(t["app_users"], t["purchases"], t["products"]).collect()]
    assert rows == [(2016, 1, 1, 43, 2), (2016, 2, 1, 128, 2), (2016, 3, 1, 77, 2)]
