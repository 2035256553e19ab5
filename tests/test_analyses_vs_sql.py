"""Every analysis with expected-result SQL returns the same rows as that SQL run on DuckDB.

Runs over the smallest generated tables and over the small copy with nulls, repeated rows
and repeated keys. Analyses whose result has a stated order are also checked for it.
"""

from __future__ import annotations

import os

import pytest

from podiumcart.plans import commerce, customers, editions, games, incremental, offers, quality, expected_sql, expected_sql_names
from podiumcart.sources import ingest
from podiumcart.streaming import deduplicated, feeds, visits
from tests.compare import assert_same_bag

FOLDERS = ("sf0.001", "odd")


def job_of(name: str):
    for module in (games, commerce, quality, ingest, feeds, incremental, customers, editions, offers, deduplicated, visits):
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


# Sort keys each ordered analysis promises: (column, descending).
ORDERS = {
    "games_list": [("year", False)],
    "nations_per_games": [("games", False)],
    "participation_extremes": [("total_countries", True)],
    "sports_in_all_games": [("sport", False)],
    "sports_played_once": [("sport", False)],
    "sports_per_games": [("total_sports", True)],
    "medal_table": [("gold_medals", True), ("silver_medals", True), ("bronze_medals", True)],
    "medal_table_by_games": [("games", False), ("gold_medals", True), ("silver_medals", True),
                             ("bronze_medals", True)],
    "medalists_without_gold": [("games", False), ("silver_medals", True), ("bronze_medals", True)],
    "nations_never_gold": [("silver_medals", True), ("bronze_medals", True)],
    "medal_leaders": [("games", False)],
    "medal_leaders_with_total": [("games", False)],
    "team_sport_medals_by_games": [("total_medals", True)],
    "product_popularity": [("sale_count", True)],
    "athlete_medals_by_id": [("total_medals", True), ("gold_medals", True)],
    "medal_share_by_games": [("games", False)],
    "late_arrivals_by_product": [("late_arrivals", True)],
    "sport_medal_concentration": [("leader_share_bp", True)],
    "medal_streaks": [("longest_streak", True)],
    "customer_retention_by_signup_year": [("signup_year", False), ("purchase_year", False)],
    "cohort_spend_by_signup_year": [("signup_year", False), ("year_after", False)],
    "product_tier_mix_by_month": [("month", False)],
}


def assert_ordered(rows, keys):
    def key(r):
        return tuple((-r[c] if desc else r[c]) if isinstance(r[c], int) else r[c] for c, desc in keys)
    for c, desc in keys:
        if not isinstance(rows[0][c] if rows else 0, int) and desc:
            raise AssertionError("descending order check needs numeric columns")
    values = [key(r) for r in rows if all(r[c] is not None for c, _ in keys)]
    assert values == sorted(values)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", expected_sql_names())
def test_matches_expected_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    result = job_of(name)(spark, data_dir)
    rows = assert_same_bag(result, data_dir, expected_sql(name))
    if name in ORDERS and rows:
        assert_ordered(rows, ORDERS[name])
