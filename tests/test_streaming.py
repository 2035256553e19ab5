"""Streams end with exactly the rows of their batch analyses, across restarts and replays.

The feed is the odd-rows purchase table cut into files in arrival order; files appear in two
steps with a restart in between, and one run is made to fail in the middle of a batch.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podiumcart.plans import commerce, expected_sql, games
from podiumcart.sources import schemas
from podiumcart.sources.tables import read_table
from podiumcart.streaming import feeds, visits
from tests.compare import assert_same_bag

PARTS = 4


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """Odd-rows purchases cut into PARTS single-file parts in arrival order."""
    import tempfile
    from pyspark.sql import Window
    purchases = read_table(spark, os.path.join(data_root, "odd"), "purchases")
    ranked = purchases.withColumn("__part", F.ntile(PARTS).over(Window.orderBy("recorded_at")))
    parts_dir = tempfile.mkdtemp(prefix="feed-parts-")
    files = []
    for i in range(1, PARTS + 1):
        out = os.path.join(parts_dir, f"part{i}")
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(out)
        files += [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")]
    return purchases, files


def deliver(files, upto, feed_dir):
    """Makes parts 1..upto visible in ``feed_dir``; new files are new data."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(feed_dir, f"part{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


def run_in_two_steps(files, tmp, job):
    feed_dir, table, ckpt = os.path.join(tmp, "feed"), os.path.join(tmp, "table"), os.path.join(tmp, "ckpt")
    deliver(files, 2, feed_dir)
    job(feed_dir, table, ckpt)
    deliver(files, PARTS, feed_dir)
    first = job(feed_dir, table, ckpt)
    again = job(feed_dir, table, ckpt)
    assert bag(first) == bag(again)
    return again


def test_medal_table_stream_equals_batch(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    result = feeds.medal_table_stream(spark, odd, read_table(spark, odd, "noc_regions"),
                                      os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"),
                                      file_glob="athlete_events.parquet")
    expected = games.medal_table(read_table(spark, odd, "athlete_events"), read_table(spark, odd, "noc_regions"))
    assert bag(result) == bag(expected)


def test_on_time_counts_add_up(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    result = feeds.daily_purchases_on_time(spark, odd, os.path.join(scratch_dir, "t"),
                                           os.path.join(scratch_dir, "c"), file_glob="purchases.parquet")
    per_day = dict(tuple(r) for r in read_table(spark, odd, "purchases").where("created_date IS NOT NULL")
                   .groupBy("created_date").count().collect())
    got = {r["created_date"]: r["purchases"] + r["late_dropped"] for r in result.collect()}
    assert got == per_day
    assert sum(r["late_dropped"] for r in result.collect()) > 0


def test_days_are_held_back_until_their_limit(spark, feed, scratch_dir):
    purchases, files = feed
    feed_dir, table, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "t", "c"))
    deliver(files, 2, feed_dir)
    everything = bag(feeds.daily_purchases_on_time(spark, feed_dir, table, ckpt, max_files=1))
    passed = spark.read.parquet(f"{table}/from=limit").collect()
    read = spark.read.schema(schemas.PURCHASES).parquet(feed_dir)
    reached = read.agg(F.max("recorded_at")).first()[0].date().toordinal()
    days = {r.created_date for r in read.where("created_date is not null").select("created_date").distinct().collect()}
    assert {r.created_date for r in passed} == {d for d in days if d.toordinal() + feeds.ON_TIME_DAYS <= reached}
    assert {d for d, _, _ in everything} == days and len(passed) < len(days)
    deliver(files, PARTS, feed_dir)
    final = {r.created_date: r.purchases for r in feeds.daily_purchases_on_time(spark, feed_dir, table, ckpt, max_files=1).collect()}
    assert all(final[r.created_date] == r.purchases for r in passed)


@pytest.mark.parametrize("name", ["purchase_sessions_stream", "repeat_orders_stream", "member_lapse_alerts"])
def test_customer_streams_after_restart(spark, data_root, feed, scratch_dir, name):
    """The feed arrives in parts; the result equals the SQL over the whole table, and late rows are kept apart."""
    purchases, files = feed
    odd, late = os.path.join(data_root, "odd"), os.path.join(scratch_dir, "late")
    between = [read_table(spark, odd, "gold_members")] if name == "member_lapse_alerts" else []

    def job(source, table, ckpt):
        return getattr(visits, name)(spark, source, *between, table, *([] if between else [late]), ckpt, max_files=1)

    assert_same_bag(run_in_two_steps(files, scratch_dir, job), odd, expected_sql(name))
    if not between:
        known = purchases.where("userid is not null and created_date is not null" + (" and product_id is not null" if "orders" in name else ""))
        assert bag(spark.read.schema(schemas.PURCHASES).parquet(late).select(*purchases.columns)) == bag(known.where(~feeds.is_on_time()))


def test_repeat_orders_pair_with_an_earlier_one_that_arrives_last(spark, scratch_dir):
    feed_dir, table, late, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "t", "late", "c"))
    for i, days in enumerate((["2020-03-10", "2020-06-01"], ["2020-03-05"], [])):
        rows = spark.createDataFrame([(1, d, 7) for d in days], "userid long, created_date string, product_id long")
        rows.select("userid", F.to_date("created_date").alias("created_date"), "product_id", F.to_timestamp("created_date").alias("recorded_at")
                    ).coalesce(1).write.mode("append").parquet(feed_dir)
        found = visits.repeat_orders_stream(spark, feed_dir, table, late, ckpt).collect()
        assert [(str(r.first_date), str(r.repeat_date)) for r in found] == [("2020-03-05", "2020-03-10")][:i]


def test_processing_time_trigger_keeps_running_until_stopped(spark, feed, scratch_dir):
    purchases, files = feed
    feed_dir = os.path.join(scratch_dir, "feed")
    deliver(files, PARTS, feed_dir)
    table = os.path.join(scratch_dir, "t")
    query = feeds.product_popularity_stream(spark, feed_dir, table, os.path.join(scratch_dir, "c"),
                                            trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert bag(spark.read.parquet(table)) == bag(commerce.product_popularity(purchases))
