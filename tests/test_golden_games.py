"""Games analyses on the small hand-checked data set, plus the rules behind each result."""

from __future__ import annotations

from collections import Counter

import pytest

from podiumcart.plans import games as g
from tests.fixtures import ENTRIES, games_tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def t(spark):
    return games_tables(spark)


def test_editions(t):
    ae, _ = t
    assert bag(g.games_count(ae)) == Counter({(3,): 1})
    assert set(bag(g.games_list(ae))) == {(2000, "X", "Summer"), (2000, "Y", "Summer"), (2002, "W", "Winter"),
                                          (2004, "V", "Summer")}
    assert [tuple(r) for r in g.nations_per_games(ae).collect()] == [
        ("2000 Summer", 4), ("2002 Winter", 2), ("2004 Summer", 2)]
    assert set(bag(g.participation_extremes(ae))) == {(2000, 4), (2002, 2), (2004, 2)}
    assert set(bag(g.nations_per_games_approx(ae))) == set(bag(g.nations_per_games(ae)))


def test_all_and_once(t):
    ae, nr = t
    assert set(bag(g.nations_in_all_games(ae, nr))) == {(3, "Aland")}
    assert [tuple(r) for r in g.sports_in_all_games(ae).collect()] == [("Hockey", 2), ("Rowing", 2)]
    assert [tuple(r) for r in g.sports_played_once(ae).collect()] == [("2000 Summer", "Polo", 1),
                                                                      ("2002 Winter", "Skiing", 1)]
    assert [tuple(r) for r in g.sports_per_games(ae).collect()] == [("2000 Summer", 3), ("2004 Summer", 2),
                                                                    ("2002 Winter", 1)]


def test_sex_ratio(spark, t):
    ae, _ = t
    assert g.sex_ratio(ae).collect()[0]["ratio"] == "1:1.33"
    males_only, _ = games_tables(spark, [e for e in ENTRIES if e[2] == "M"])
    with pytest.raises(Exception, match="division by zero"):
        g.sex_ratio(males_only).collect()
    # Invented rows: 1,000 men and one woman.
    crowd = [(i, f"M{i}", "M", "30", "Aland", "AAA", 2000, "Summer", "X", "Hockey", "NA") for i in range(1000)]
    lopsided, _ = games_tables(spark, crowd + [ENTRIES[0]])
    with pytest.raises(Exception, match="overflow"):
        g.sex_ratio(lopsided).collect()
    ratio_of_201_to_200 = [(i, f"M{i}", "M", "30", "A", "AAA", 2000, "Summer", "X", "H", "NA") for i in range(201)]
    ratio_of_201_to_200 += [(1000 + i, f"F{i}", "F", "30", "A", "AAA", 2000, "Summer", "X", "H", "NA") for i in range(200)]
    close, _ = games_tables(spark, ratio_of_201_to_200)
    assert g.sex_ratio(close).collect()[0]["ratio"] == "1:1.01"


def test_medal_tables(t):
    ae, nr = t
    assert [tuple(r) for r in g.medal_table(ae, nr).collect()] == [("Bland", 3, 0, 1), ("Aland", 2, 2, 1),
                                                                  (None, 0, 1, 0)]
    by_games = [tuple(r) for r in g.medal_table_by_games(ae, nr).collect()]
    assert set(by_games) == {("2000 Summer", "Bland", 2, 0, 1), ("2000 Summer", "Aland", 2, 0, 0),
                             ("2000 Summer", None, 0, 1, 0), ("2002 Winter", "Aland", 0, 1, 0),
                             ("2004 Summer", "Bland", 1, 0, 0), ("2004 Summer", "Aland", 0, 1, 1)}
    assert [r[0] for r in by_games] == sorted(r[0] for r in by_games)
    assert [tuple(r) for r in g.medalists_without_gold(ae, nr).collect()] == [("2004 Summer", "Aland", 0, 1, 1)]
    assert [tuple(r) for r in g.nations_never_gold(ae, nr).collect()] == [(None, 0, 1, 0)]


def test_medal_leaders_multiply_ties_and_drop_incomplete_editions(t):
    ae, nr = t
    assert [tuple(r) for r in g.medal_leaders(ae, nr).orderBy("games", "gold").collect()] == [
        ("2000 Summer", "Aland - 2", " - 1", "Bland - 1"),
        ("2000 Summer", "Bland - 2", " - 1", "Bland - 1"),
        ("2004 Summer", "Bland - 1", "Aland - 1", "Aland - 1")]
    assert [tuple(r) for r in g.medal_leaders_with_total(ae, nr).orderBy("games", "gold").collect()] == [
        ("2000 Summer", "Aland - 2", " - 1", "Bland - 1", "Bland - 3"),
        ("2000 Summer", "Bland - 2", " - 1", "Bland - 1", "Bland - 3"),
        ("2004 Summer", "Bland - 1", "Aland - 1", "Aland - 1", "Aland - 2")]


def test_medal_matching_ignores_case(spark):
    # Invented rows: the same gold written in two cases.
    rows = [ENTRIES[0], ENTRIES[1][:10] + ("GOLD",)]
    ae, nr = games_tables(spark, rows)
    assert bag(g.medal_table(ae, nr)) == Counter({("Aland", 2, 0, 0): 1})


def test_medal_streaks_follow_the_season_calendar(t):
    ae, nr = t
    streaks = {(r["nation"], r["sport"], r["season"]): r["longest_streak"] for r in g.medal_streaks(ae, nr).collect()}
    assert streaks[("Aland", "Hockey", "Summer")] == 2
    assert streaks[("Bland", "Hockey", "Summer")] == 2
    assert streaks[("Aland", "Skiing", "Winter")] == 1
    assert streaks[("Bland", "Rowing", "Summer")] == 1
