"""The stored feed holds every purchase once, also after it is read again. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from podiumcart.plans.customers import quantile_score
from podiumcart.sources import schemas
from podiumcart.streaming.deduplicated import purchase_feed_deduplicated


def test_each_purchase_is_stored_once(spark, scratch_dir):
    day, at = dt.date(2020, 5, 31), dt.datetime(2020, 6, 1, 8, 0, 0, 7)
    one, two, empty = (1, day, 5, at), (1, day, 5, at + dt.timedelta(microseconds=1)), (None, None, None, None)
    feed = f"{scratch_dir}/feed"
    for rows in ([one, one, empty], [two, one], [empty, (2, None, 5, at)]):
        spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.mode("append").parquet(feed)
    for checkpoint in ("first", "again"):
        table = purchase_feed_deduplicated(spark, feed, f"{scratch_dir}/table", f"{scratch_dir}/{checkpoint}", max_files=1)
        assert Counter(map(tuple, table.collect())) == Counter([one, two, empty, (2, None, 5, at)])


def test_scores_count_smaller_values(spark):
    values = [0, 0, 0, 1, 5, 5, 70_000, 70_000, 70_001, 200_000, 1 << 40, 1 << 40, 1 << 41]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    found = df.select("v", quantile_score(df, "v").alias("score")).collect()
    assert sorted(map(tuple, found)) == sorted((v, 1 + 5 * sum(x < v for x in values) // len(values)) for v in values)
    assert df.where("v < 0").select(quantile_score(df.where("v < 0"), "v")).collect() == []
