"""Streams over the purchase feed that follow customers: visits, repeated orders and lapsed members.

Purchases that reach the feed after their day's limit (``feeds.is_on_time``) take no part in visits and repeated orders.
They are written to a table of their own. Each function runs until the available input is processed and
returns its result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podiumcart.session import run_folder
from podiumcart.sources import schemas
from podiumcart.sources.tables import Tables
from podiumcart.streaming.feeds import is_on_time, keep_totals, read_feed


def add_batches(stream: DataFrame, table_dir: str, checkpoint_dir: str, schema: str | StructType | None = None,
                change: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch) -> DataFrame:
    """Adds what ``change`` makes of every micro-batch to a table as a folder of its own, which a repeated micro-batch replaces.

    ``schema`` is that of the table, by default the stream's. A new checkpoint numbers its batches anew, so it
    needs a new table.
    """
    spark = stream.sparkSession
    empty = spark.createDataFrame([], schema or stream.schema)
    empty.write.mode("ignore").parquet(f"{table_dir}/batch=-1")

    def store(batch: DataFrame, batch_id: int) -> None:
        change(batch, batch_id).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(empty.schema).parquet(table_dir).select(*empty.columns)


def keep_late_rows(feed: DataFrame, late_dir: str, checkpoint_dir: str) -> DataFrame:
    """Adds the rows of a feed that arrived after their day's limit to a table."""
    return add_batches(feed.where(~is_on_time()), late_dir, f"{checkpoint_dir.rstrip('/')}_late")


def day_time(day: str) -> Column:
    """Midnight UTC at the start of a date, for windows over time; the same in every time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def purchase_sessions_stream(spark: SparkSession, source_dir: str, table_dir: str, late_dir: str, checkpoint_dir: str,
                             gap_days: int = 7, max_files: int | None = None) -> DataFrame:
    """Each customer's runs of purchase days that are at most ``gap_days`` apart, kept current.

    A purchase that arrives between two sessions joins them. All sessions stay in the state, since
    one that the feed has left behind can still be the last; purchases can arrive in any order.
    """
    feed = read_feed(spark, source_dir, schemas.PURCHASES, max_files_per_trigger=max_files).where("userid is not null and created_date is not null")
    keep_late_rows(feed, late_dir, checkpoint_dir)
    # Days are whole, so half a day more than the gap joins days exactly that far apart.
    visit = F.session_window(day_time("created_date"), f"{gap_days} days 12 hours").alias("visit")
    sessions = feed.where(is_on_time()).groupBy("userid", visit).agg(
        F.min("created_date").alias("first_date"), F.max("created_date").alias("last_date"), F.count("*").alias("purchases"))
    return keep_totals(sessions, table_dir, checkpoint_dir, lambda rows: rows.select("userid", "first_date", "last_date", "purchases"))


ORDER = "userid long, product_id long, created_date date"


def repeats(orders: DataFrame, days: int) -> DataFrame:
    """Pairs of orders of one product by one customer, the second 1 to ``days`` days after the first.

    Orders meet by period of ``days`` days, so that a long history is never compared with itself as a whole.
    """
    def named(name: str, *periods: Column) -> DataFrame:
        return orders.select("userid", "product_id", F.col("created_date").alias(f"{name}_date"), F.col("batch").alias(f"{name}_batch"),
                             F.explode(F.array(*periods)).alias("period"))

    period = F.floor(F.unix_date("created_date") / days)
    # The second order falls into the period of the first or the next one.
    return (named("first", period).join(named("repeat", period, period - 1), ["userid", "product_id", "period"])
            .where(F.date_diff("repeat_date", "first_date").between(1, days)))


def repeat_orders_stream(spark: SparkSession, source_dir: str, table_dir: str, late_dir: str, checkpoint_dir: str,
                         days: int = 30, max_files: int | None = None) -> DataFrame:
    """Pairs of purchases of one product by one customer, the second 1 to ``days`` days after the first.

    Every micro-batch stores its purchases beside the checkpoint, and is paired with all those stored so far that are near
    enough in time. Purchases can arrive in any order. A micro-batch repeated after a stop replaces what it had stored.
    """
    feed = read_feed(spark, source_dir, schemas.PURCHASES, max_files_per_trigger=max_files)
    feed = feed.where("userid is not null and created_date is not null and product_id is not null")
    keep_late_rows(feed, late_dir, checkpoint_dir)
    orders_dir = f"{checkpoint_dir.rstrip('/')}_orders"

    def pairs(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.write.mode("overwrite").parquet(f"{orders_dir}/batch={batch_id}")
        stored = batch.sparkSession.read.schema(f"{ORDER}, batch long").parquet(orders_dir)
        first, last = stored.where(F.col("batch") == batch_id).agg(F.min("created_date"), F.max("created_date")).first()
        near = stored.where((F.col("batch") <= batch_id) & F.col("created_date").between(F.date_sub(F.lit(first), days), F.date_add(F.lit(last), days)))
        return repeats(near, days).where(F.greatest("first_batch", "repeat_batch") == batch_id).select("userid", "product_id", "first_date", "repeat_date")

    orders = feed.where(is_on_time()).select("userid", "product_id", "created_date")
    return add_batches(orders, table_dir, checkpoint_dir, "userid long, product_id long, first_date date, repeat_date date", pairs)


def lapses(latest: DataFrame, gold_members: DataFrame, days: int) -> DataFrame:
    """Days on which a member had bought nothing for ``days`` days, by what was known when the day began.

    ``latest`` has the latest purchase date per customer and day of arrival, and when its last row arrived.
    """
    reached = latest.agg(F.max("last_seen")).scalar()
    members = gold_members.groupBy("userid").agg(F.min("gold_signup_date").alias("gold_signup_date"))
    by_arrival = Window.partitionBy("userid").orderBy("arrived")
    known = (latest.where("userid is not null and last_date is not null").join(members, "userid")
                   .select("userid", "gold_signup_date", "arrived", F.lead("arrived").over(by_arrival).alias("next"),
                           F.max("last_date").over(by_arrival.rowsBetween(Window.unboundedPreceding, 0)).alias("last_date"))
                   .withColumn("alert_date", F.date_add("last_date", days + 1)))
    # What arrives on a day is known from the next day on, and until the day after the next arrival begins.
    alert = F.unix_date("alert_date")
    return known.where((alert > F.col("arrived")) & (F.col("next").isNull() | (alert <= F.col("next")))
                       & (F.col("alert_date") >= F.col("gold_signup_date")) & (alert.cast("bigint") * 86_400_000_000 <= reached)
                       ).select("userid", "last_date", "alert_date")


def member_lapse_alerts(spark: SparkSession, source_dir: str, gold_members: DataFrame, table_dir: str, checkpoint_dir: str,
                        days: int = 90, max_files: int | None = None) -> DataFrame:
    """One alert each time a gold member has bought nothing for ``days`` days, kept current.

    An alert rests on the purchases that had arrived when its day began; later arrivals withdraw none. The state
    has a row per customer and day of arrival.
    """
    feed = read_feed(spark, source_dir, schemas.PURCHASES, max_files_per_trigger=max_files)
    arrived = F.floor(F.unix_micros("recorded_at") / 86_400_000_000).cast("int").alias("arrived")
    latest = feed.groupBy("userid", arrived).agg(F.max("created_date").alias("last_date"), F.max(F.unix_micros("recorded_at")).alias("last_seen"))
    return keep_totals(latest, table_dir, checkpoint_dir, lambda rows: lapses(rows, gold_members, days))


def purchase_sessions_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "purchase_sessions_stream")
    return purchase_sessions_stream(spark, f"{data_dir}/purchases.parque[t]", f"{root}/table", f"{root}/late", f"{root}/checkpoint")


def repeat_orders_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "repeat_orders_stream")
    return repeat_orders_stream(spark, f"{data_dir}/purchases.parque[t]", f"{root}/table", f"{root}/late", f"{root}/checkpoint")


def member_lapse_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "member_lapse_alerts")
    return member_lapse_alerts(spark, f"{data_dir}/purchases.parque[t]", Tables(spark, data_dir).gold_members, f"{root}/table", f"{root}/checkpoint")
