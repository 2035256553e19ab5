"""Small hand-checked inputs."""

from __future__ import annotations

import datetime as dt

from podiumcart.sources import schemas


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Commerce, made up for the tests: three customers, three products, two memberships, thirteen purchases.
GOLD = [(11, d("2019-05-10")), (13, d("2018-08-01"))]
USERS = [(11, d("2018-01-05")), (12, d("2018-06-30")), (13, d("2017-12-24"))]
PRODUCTS = [(51, "p1", 43), (52, "p2", 128), (53, "p3", 77)]
SALES = [
    (11, "2018-02-03", 52), (11, "2019-01-20", 51), (11, "2019-06-02", 53), (11, "2019-06-30", 52), (11, "2020-08-15", 52),
    (12, "2018-07-07", 51), (12, "2018-07-09", 51), (12, "2019-03-03", 53),
    (13, "2018-03-17", 51), (13, "2018-05-05", 51), (13, "2018-09-21", 52), (13, "2019-07-31", 52), (13, "2020-01-02", 52),
]


def commerce_tables(spark, sales=SALES, products=PRODUCTS, gold=GOLD, users=USERS):
    purchases = spark.createDataFrame(
        [(u, d(c) if c else None, p, None) for u, c, p in sales], schemas.PURCHASES)
    return {
        "purchases": purchases,
        "products": spark.createDataFrame(products, schemas.PRODUCTS),
        "gold_members": spark.createDataFrame(gold, schemas.GOLD_MEMBERS),
        "app_users": spark.createDataFrame(users, schemas.APP_USERS),
    }


# Games: regions Aland (codes AAA, AAB), Bland (BBB), a null region (CCC); ZZZ is unlisted.
NOC_REGIONS = [("AAA", "Aland", None), ("AAB", "Aland", None), ("BBB", "Bland", None), ("CCC", None, None)]
# id, name, sex, age, team, noc, year, season, city, sport, medal
ENTRIES = [
    (1, "Ana", "F", "30", "Aland", "AAA", 2000, "Summer", "X", "Hockey", "Gold"),
    (2, "Bo", "M", "9", "Aland-2", "AAB", 2000, "Summer", "X", "Hockey", "Gold"),
    (3, "Cy", "M", "NA", "Bland", "BBB", 2000, "Summer", "X", "Rowing", "Gold"),
    (4, "Cy", "M", "NA", "Bland", "BBB", 2000, "Summer", "Y", "Polo", "Gold"),
    (5, "Di", "F", "25", "Cland", "CCC", 2000, "Summer", "X", "Rowing", "Silver"),
    (6, "Ed", "M", "41", "Bland", "BBB", 2000, "Summer", "X", "Hockey", "Bronze"),
    (7, "Ana", "F", "32", "Aland", "AAA", 2002, "Winter", "W", "Skiing", "Silver"),
    (8, "Fa", "M", "28", "Zland", "ZZZ", 2002, "Winter", "W", "Skiing", "Gold"),
    (9, "Ana", "F", "34", "Aland", "AAA", 2004, "Summer", "V", "Hockey", "Silver"),
    (10, "Bo", "M", "13", "Aland", "AAA", 2004, "Summer", "V", "Hockey", "Bronze"),
    (11, "Ed", "M", "45", "Bland", "BBB", 2004, "Summer", "V", "Hockey", "Gold"),
    (12, "Gil", "F", "22", "Bland", "BBB", 2004, "Summer", "V", "Rowing", "NA"),
]


def games_tables(spark, entries=ENTRIES):
    rows = [(i, n, s, a, None, None, t, c, f"{y} {se}", y, se, ci, sp, f"{sp} event", m)
            for i, n, s, a, t, c, y, se, ci, sp, m in entries]
    return (spark.createDataFrame(rows, schemas.ATHLETE_EVENTS),
            spark.createDataFrame(NOC_REGIONS, schemas.NOC_REGIONS))
