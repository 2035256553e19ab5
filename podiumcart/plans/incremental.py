"""Incremental batch jobs: fold new purchases into stored totals; merge re-delivered entries.

Both keep their stored table on shared storage and can be rerun after a stop without
changing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.plans.commerce import customer_spend
from podiumcart.session import run_folder
from podiumcart.sources import schemas
from podiumcart.sources.tables import Tables

STORED_SPEND = "userid long, total_amount long, taken_upto long, bucket int"
BUCKETS = 64


def customer_spend_incremental_merge(purchases: DataFrame, products: DataFrame, table_dir: str,
                                     upto: int | None = None) -> DataFrame:
    """One run: folds purchases not yet taken into the stored spend-per-customer table.

    Customers are dealt over BUCKETS partitions, and each partition holds how far its purchases have been
    taken, in microseconds since 1970 UTC. A run adds to every partition the rows recorded after that and at or before
    ``upto`` (default: the latest row present), and replaces totals and position together. After
    a stop some partitions are ahead of others or missing; the rerun takes for each just what it lacks.
    Returns the stored table after the run.
    """
    spark = purchases.sparkSession
    spark.createDataFrame([], STORED_SPEND).write.mode("ignore").partitionBy("bucket").parquet(table_dir)
    stored = spark.read.schema(STORED_SPEND).parquet(table_dir)
    recorded = F.unix_micros("recorded_at")
    taken = stored.groupBy("bucket").agg(F.max("taken_upto").alias("taken"))
    positions = [r.taken for r in taken.collect()]
    rows = purchases if upto is None else purchases.where(recorded <= upto)
    if len(positions) == BUCKETS:  # no partition needs older rows
        rows = rows.where(F.col("recorded_at") > F.timestamp_micros(F.lit(min(positions))))
    position = rows.agg(F.max(recorded)).first()[0]
    if position is not None:
        bucket = F.pmod(F.xxhash64("userid"), F.lit(BUCKETS)).cast("int").alias("bucket")
        fresh = (rows.where(recorded <= position).select("*", bucket).join(F.broadcast(taken), "bucket", "left")
                     .where(F.col("taken").isNull() | (recorded > F.col("taken"))))
        totals = stored.select("userid", "total_amount").unionByName(customer_spend(fresh, products))
        merged = run_folder(spark, "merged_spend")
        (totals.groupBy("userid").agg(F.sum("total_amount").alias("total_amount"))
               .select("*", F.lit(position).alias("taken_upto"), bucket).write.parquet(merged))
        (spark.read.schema(STORED_SPEND).parquet(merged).repartition("bucket").write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_dir))
    return spark.read.schema(STORED_SPEND).parquet(table_dir).select("userid", "total_amount")


def feed_positions(purchases: DataFrame, runs: int) -> list[int]:
    """``runs - 1`` positions that cut the feed into roughly equal runs by arrival time."""
    if runs < 2:
        return []
    fractions = [i / runs for i in range(1, runs)]
    return purchases.agg(F.percentile_approx(F.unix_micros("recorded_at"), fractions).alias("q")).first()["q"]


def customer_spend_incremental_merge_job(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Takes the whole feed in ``runs`` runs, as a scheduled job would over time."""
    t = Tables(spark, data_dir)
    table_dir = run_folder(spark, "customer_spend_incremental_merge") + "/table"
    for upto in feed_positions(t.purchases, runs) + [None]:
        result = customer_spend_incremental_merge(t.purchases, t.products, table_dir, upto)
    return result


def store_entries(entries: DataFrame, table_dir: str) -> DataFrame:
    """Writes the games entries as a table partitioned by edition."""
    entries.write.mode("overwrite").partitionBy("games").parquet(table_dir)
    return read_entries(entries.sparkSession, table_dir)


def read_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    stored = spark.read.schema(schemas.ATHLETE_EVENTS).parquet(table_dir)
    return stored.select(*schemas.ATHLETE_EVENTS.fieldNames())


ENTRY = ["id", "games", "event"]


def corrected_entries(entries: DataFrame, redelivered: DataFrame) -> DataFrame:
    """``entries`` with re-delivered entries replaced by their distinct rows delivered, and new entries added."""
    rows = redelivered.select(*schemas.ATHLETE_EVENTS.fieldNames()).distinct()
    return entries.join(rows.select(*ENTRY), ENTRY, "left_anti").select(*rows.columns).unionByName(rows)


def merge_redelivery(redelivered: DataFrame, table_dir: str, whole_editions: bool = False) -> DataFrame:
    """Replaces stored entries by their re-delivered rows, and adds entries that are new.

    An entry is one athlete in one event of one edition; all its stored rows give way to the
    distinct rows delivered. With ``whole_editions`` the file holds complete editions, and stored
    entries that it lacks go too. Only partitions of delivered editions are rewritten. Spark writes
    them beside the table and moves them in at the end, so the table can be read meanwhile.
    Merging the same file again gives the same table.
    """
    spark = redelivered.sparkSession
    rows = redelivered.select(*schemas.ATHLETE_EVENTS.fieldNames()).distinct()
    if not whole_editions:
        stored = read_entries(spark, table_dir).join(rows.select("games").distinct(), "games", "left_semi")
        rows = corrected_entries(stored, redelivered)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("games").parquet(table_dir)
    return read_entries(spark, table_dir)


def athlete_events_merge_redelivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the delivered entries and merges the second delivery into them."""
    table_dir = run_folder(spark, "athlete_events_merge_redelivery") + "/entries"
    store_entries(Tables(spark, data_dir).athlete_events, table_dir)
    second = spark.read.schema(schemas.ATHLETE_EVENTS).parquet(f"{data_dir}/athlete_events_redelivery.parquet")
    return merge_redelivery(second, table_dir)
