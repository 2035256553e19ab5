"""Estimates against exact counts, incremental runs, loads, reports and query plans."""

from __future__ import annotations

import csv
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from podiumcart.streaming import feeds
from podiumcart.plans import commerce, editions, games, incremental, quality, expected_sql
from podiumcart.sources import ingest, schemas
from podiumcart.sources.tables import Tables
from tests.compare import duckdb_rows


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Tables(spark, os.path.join(data_root, "odd"))


def within(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_distinct_estimates_are_within_bounds(odd):
    exact = dict(tuple(r) for r in commerce.customer_visit_days(odd.purchases).collect())
    approx = dict(tuple(r) for r in commerce.customer_visit_days_approx(odd.purchases).collect())
    assert exact.keys() == approx.keys()
    assert all(within(approx[k], exact[k]) for k in exact)
    exact = dict(tuple(r) for r in games.nations_per_games(odd.athlete_events).collect())
    approx = games.nations_per_games_approx(odd.athlete_events).collect()
    assert [r[0] for r in approx] == sorted(exact)
    assert all(within(v, exact[k]) for k, v in approx)


def test_heavy_hitters_meet_their_bounds(odd):
    counts = dict(tuple(r) for r in odd.purchases.where("product_id IS NOT NULL").groupBy("product_id").count().collect())
    n = sum(counts.values())
    found = dict(tuple(r) for r in commerce.product_popularity_heavy_hitters(odd.purchases).collect())
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= found.keys()
    assert all(counts[p] >= 0.005 * n and counts[p] <= est <= counts[p] + 0.001 * n for p, est in found.items())
    assert None not in found


def test_incremental_merge_over_many_runs_equals_batch(odd, scratch_dir):
    table = os.path.join(scratch_dir, "spend")
    for upto in incremental.feed_positions(odd.purchases, 5) + [None, None]:
        result = incremental.customer_spend_incremental_merge(odd.purchases, odd.products, table, upto)
    assert bag(result) == bag(commerce.customer_spend(odd.purchases, odd.products))


def test_incremental_merge_rerun_after_stop_counts_once(spark, odd, scratch_dir):
    """A stop can leave partitions at different positions, and lose one that was being replaced."""
    old, new, mixed = (os.path.join(scratch_dir, x) for x in ("old", "new", "mixed"))
    cut = incremental.feed_positions(odd.purchases, 3)
    for table, upto in ((old, cut[0]), (new, cut[1])):
        incremental.customer_spend_incremental_merge(odd.purchases, odd.products, table, upto)
    parts = [spark.read.schema(incremental.STORED_SPEND).parquet(t).where(c) for t, c in ((old, "bucket % 3 = 0"), (new, "bucket % 3 = 1"))]
    parts[0].unionByName(parts[1]).write.partitionBy("bucket").parquet(mixed)
    result = incremental.customer_spend_incremental_merge(odd.purchases, odd.products, mixed)
    assert bag(result) == bag(commerce.customer_spend(odd.purchases, odd.products))


def test_redelivery_replaces_only_its_editions(odd, scratch_dir):
    table = os.path.join(scratch_dir, "entries")
    incremental.store_entries(odd.athlete_events, table)
    fixed = odd.athlete_events.where(F.col("year") == 2016).distinct()
    merged = bag(incremental.merge_redelivery(fixed, table, whole_editions=True))
    again = bag(incremental.merge_redelivery(fixed, table, whole_editions=True))
    expected = odd.athlete_events.where(F.col("year") != 2016).unionByName(fixed)
    assert merged == bag(expected) == again


def test_one_corrected_row_changes_only_its_entry(odd, scratch_dir):
    table = os.path.join(scratch_dir, "corrected")
    incremental.store_entries(odd.athlete_events, table)
    one = odd.athlete_events.orderBy("id", "games", "event").limit(1).withColumn("medal", F.lit("Gold"))
    row = one.first()
    merged = bag(incremental.merge_redelivery(one, table))
    same = (F.col("id") == row.id) & (F.col("games") == row.games) & (F.col("event") == row.event)
    assert merged == bag(odd.athlete_events.where(~same).unionByName(one))


def test_merged_entries_are_written_once(spark, odd, scratch_dir, monkeypatch):
    """The table gets its new rows straight from the merge, without a copy elsewhere."""
    table, elsewhere = (os.path.join(scratch_dir, x) for x in ("once", "elsewhere"))
    monkeypatch.setattr(incremental, "run_folder", lambda spark, job: elsewhere)
    incremental.store_entries(odd.athlete_events, table)
    assert bag(incremental.merge_redelivery(odd.athlete_events, table)) == bag(odd.athlete_events.distinct())
    assert not os.path.exists(elsewhere)


def test_corrected_entries_are_not_sorted_by_edition(spark, odd, data_root, scratch_dir, monkeypatch):
    monkeypatch.setattr(editions, "run_folder", lambda spark, job: scratch_dir)
    editions.medal_table_restated_job(spark, os.path.join(data_root, "odd"))
    assert not [name for name in os.listdir(os.path.join(scratch_dir, "entries")) if name.startswith("games=")]
    again = spark.read.parquet(os.path.join(data_root, "odd", "athlete_events_redelivery.parquet"))
    stored = incremental.read_entries(spark, os.path.join(scratch_dir, "entries"))
    assert bag(stored) == bag(incremental.corrected_entries(odd.athlete_events, again)) == bag(incremental.corrected_entries(stored, again))


def test_purchases_are_not_sorted_to_look_up_customers(odd):
    assert "ShuffledHashJoin [userid" in plan_text(quality.classify_purchases(odd.purchases, odd.app_users, odd.products))


def test_stream_reads_a_table_that_is_a_folder(spark, odd, scratch_dir):
    folder = os.path.join(scratch_dir, "delivery")
    odd.purchases.repartition(3).write.parquet(os.path.join(folder, "purchases.parquet"))
    assert bag(feeds.product_popularity_stream_job(spark, folder)) == bag(commerce.product_popularity(odd.purchases))


def test_late_rows_do_not_depend_on_the_time_zone(spark, odd):
    here = bag(commerce.late_arrivals_by_product(odd.purchases))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert bag(commerce.late_arrivals_by_product(odd.purchases)) == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_commerce_load_is_repeatable(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    ingest.ensure_database(spark, "load_test", os.path.join(scratch_dir, "load_test.db"))
    first = bag(ingest.load_commerce_tables(spark, data_dir, "load_test"))
    second = bag(ingest.load_commerce_tables(spark, data_dir, "load_test"))
    _, expected = duckdb_rows(data_dir, expected_sql("commerce_table_load"))
    assert first == second == Counter(expected)
    assert [f.dataType.simpleString() for f in spark.table("load_test.sales").schema] == ["bigint", "date", "bigint"]


def test_csv_ingest_keeps_placeholders_as_text(spark, scratch_dir):
    # Invented rows, written as the downloaded file would be.
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    with open(os.path.join(src, "athlete_events.csv"), "w", encoding="utf-8") as fh:
        fh.write('"ID","Name","Sex","Age","Height","Weight","Team","NOC","Games","Year","Season","City","Sport",'
                 '"Event","Medal"\n')
        fh.write('1,"Ana ""Ace"" Öberg",F,NA,NA,NA,Aland,AAA,2000 Summer,2000,Summer,X,Hockey,'
                 '"Hockey Women\'s Hockey",NA\n')
        fh.write('2,Bo,M,9,180,75.5,Aland-2,AAB,2000 Summer,2000,Summer,X,Hockey,"Hockey, Men",Gold\n')
    with open(os.path.join(src, "noc_regions.csv"), "w", encoding="utf-8") as fh:
        fh.write("NOC,region,notes\nAAA,Aland,\nAAB,Aland,historic\n")
    ingest.ensure_database(spark, "ingest_test", os.path.join(scratch_dir, "ingest_test.db"))
    counts = bag(ingest.ingest_athlete_events(spark, src, "ingest_test", fmt="csv"))
    assert counts == Counter({("athlete_events", 2): 1, ("noc_regions", 2): 1})
    rows = spark.table("ingest_test.athlete_events").orderBy("id").collect()
    assert rows[0]["name"] == 'Ana "Ace" Öberg' and rows[0]["age"] == "NA" and rows[0]["medal"] == "NA"
    assert rows[1]["event"] == "Hockey, Men" and rows[1]["age"] == "9"


def test_quarantine_splits_every_row_once(odd, scratch_dir):
    out = os.path.join(scratch_dir, "q")
    result = quality.purchases_quarantine(odd.purchases, odd.app_users, odd.products, out)
    assert result.count() == odd.purchases.count()
    spark = odd.spark
    accepted = spark.read.parquet(os.path.join(out, "outcome=accepted"))
    rejected = spark.read.parquet(os.path.join(out, "outcome=quarantine"))
    assert accepted.where("reject_reason IS NOT NULL").count() == 0
    assert rejected.where("reject_reason IS NULL").count() == 0
    assert {r[0] for r in rejected.select("reject_reason").distinct().collect()} >= {"unknown_product_id"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_and_no_cartesian_product(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    frames = [fn(t.athlete_events, t.noc_regions) if uses else fn(t.athlete_events)
              for _, fn, uses in games.QUESTIONS]
    tables = {"purchases": t.purchases, "products": t.products, "gold_members": t.gold_members}
    frames += [fn(*[tables[n] for n in reads]) for _, fn, reads in commerce.QUESTIONS]
    for df in frames:
        text = plan_text(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in text, (banned, text[:400])


def test_medal_leaders_scan_the_entries_once(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(games.medal_leaders_with_total(t.athlete_events, t.noc_regions))
    assert text.count("athlete_events.parquet") == 1


def test_filters_and_columns_reach_the_scan(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(games.team_sport_medals_by_games(t.athlete_events))
    assert "IsNotNull(medal), Not(EqualTo(medal,NA))]" in text
    assert "ReadSchema: struct<team:string,games:string,sport:string,medal:string>" in text


def test_csv_is_split_among_tasks_unless_values_span_lines(spark, scratch_dir):
    """All rows are made up for the test."""
    rows = [(f"N{i}", f'Region "{i}", north') for i in range(4000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, notes in (("plain", "one line"), ("broken", "two\nlines")):
            path = os.path.join(scratch_dir, f"{name}.csv")
            with open(path, "w", encoding="utf-8", newline="") as fh:
                csv.writer(fh, lineterminator="\n").writerows([("noc", "region", "notes"), *[(a, b, notes) for a, b in rows]])
            table = ingest.read_delivered(spark, path, schemas.NOC_REGIONS, "csv")
            assert bag(table) == Counter((a, b, notes) for a, b in rows)
            tasks = table.select(F.spark_partition_id()).distinct().count()
            assert tasks == 1 if name == "broken" else tasks > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_commerce_load_reads_month_first_dates(spark, scratch_dir):
    # Rows made up for the test; days over 12 show that the month comes first.
    src = os.path.join(scratch_dir, "csv")
    os.makedirs(src)
    files = {
        "app_users": "userid,signup_date\n70,10-31-2018\n71,02-05-2019\n72,12-24-2019\n",
        "gold_members": "userid,gold_signup_date\n71,06-07-2020\n",
        "products": "product_id,product_name,price\n900,p2,55\n901,p5,61\n",
        "purchases": "userid,created_date,product_id,recorded_at\n72,01-02-2020,901,2020-01-02 07:30:00\n70,,900,2020-04-18 19:05:00\n",
    }
    for name, text in files.items():
        with open(os.path.join(src, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    ingest.ensure_database(spark, "csv_load", os.path.join(scratch_dir, "csv_load.db"))
    counts = dict(tuple(r) for r in ingest.load_commerce_tables(spark, src, "csv_load", fmt="csv").collect())
    assert counts == {"users": 3, "goldusers_signup": 1, "product": 2, "sales": 2}
    import datetime as dt
    sales = {tuple(r) for r in spark.table("csv_load.sales").collect()}
    assert sales == {(72, dt.date(2020, 1, 2), 901), (70, None, 900)}
    assert [tuple(r) for r in spark.table("csv_load.goldusers_signup").collect()] == [(71, dt.date(2020, 6, 7))]


def test_command_line_runner_writes_the_result(spark, data_root, scratch_dir):
    from podiumcart.__main__ import main
    out = os.path.join(scratch_dir, "medal_table")
    main(["plans.games:medal_table_job", os.path.join(data_root, "sf0.001"), out])
    written = spark.read.parquet(out)
    expected = games.medal_table_job(spark, os.path.join(data_root, "sf0.001"))
    assert bag(written) == bag(expected)


def test_rollup_answers_equal_entry_answers(odd):
    ae, nr = odd.athlete_events, odd.noc_regions
    rollup = games.entry_rollup(ae)
    for name, fn, uses_regions in games.QUESTIONS:
        if name in games.FROM_ROLLUP_WEIGHTED:
            args = (rollup, nr) if uses_regions else (rollup,)
            got = fn(*args, weight=games.ROLLUP_WEIGHT)
        elif name in games.FROM_ROLLUP_DISTINCT:
            got = fn(rollup, nr) if uses_regions else fn(rollup)
        else:
            continue
        expected = fn(ae, nr) if uses_regions else fn(ae)
        assert bag(got) == bag(expected), name


def test_flagship_entry_fails_without_rows(spark, scratch_dir):
    from podiumcart.sources import schemas
    empty = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], schemas.ATHLETE_EVENTS).write.parquet(os.path.join(empty, "athlete_events.parquet"))
    spark.createDataFrame([], schemas.NOC_REGIONS).write.parquet(os.path.join(empty, "noc_regions.parquet"))
    with pytest.raises(RuntimeError, match="no rows"):
        games.flagship_entry_job(spark, empty)
