"""Structured Streaming jobs that keep analysis results current while a feed is read.

Every job reads its feed with ``readStream`` (a folder of Parquet files, new files being new
data) and keeps its result in a Parquet table. There are two ways:

* Aggregates keep their running state in Spark's checkpointed state store. Every micro-batch hands over the
  whole result, which replaces the table.
* Where a join with members needs few rows per customer, every micro-batch stores what it adds to the result as a part
  of its own beside the checkpoint, and the result is put together from all parts.

A micro-batch that is repeated after a stop writes the same table and the same part again, so no row is lost or
counted twice. A new checkpoint reads the feed from its start and replaces the table. No row is dropped for
lateness unless the job's purpose is to measure lateness.

Each job function takes the feed folder, the fixed lookup tables as DataFrames, and the folders
for the result table and the checkpoint; it runs until the available input is processed and
returns the result table. ``trigger`` may name a processing-time interval instead, in which case
the started query is returned and keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from podiumcart.functions.expressions import DEFAULT_POINT_RULES, count_where, whole_units
from podiumcart.operators.ranking import rows_at_extreme
from podiumcart.plans import commerce, games
from podiumcart.session import run_folder
from podiumcart.sources import schemas
from podiumcart.sources.tables import Tables


def read_feed(spark: SparkSession, source_dir: str, schema: StructType, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``source_dir`` (optionally name-filtered)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _purchase_feed(spark, source_dir, file_glob, max_files):
    return read_feed(spark, source_dir, schemas.PURCHASES, file_glob, max_files)


def run_batches(stream: DataFrame, store: Callable[[DataFrame, int], None], schema: StructType, table_dir: str, checkpoint_dir: str,
                output_mode: str, trigger: str | None = None) -> DataFrame | StreamingQuery:
    """Hands every micro-batch to ``store`` and returns the table that it keeps in ``table_dir``."""
    spark = stream.sparkSession
    # A feed without files has no micro-batch, and still has a table.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(table_dir)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    if trigger:
        return writer.trigger(processingTime=trigger).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(schema).parquet(table_dir)


def keep_totals(totals: DataFrame, table_dir: str, checkpoint_dir: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                trigger: str | None = None) -> DataFrame | StreamingQuery:
    """Keeps the result of a streaming aggregate in a table; ``finish`` maps the aggregate's rows to the table's."""

    def store(batch: DataFrame, _: int) -> None:
        finish(batch).write.mode("overwrite").parquet(table_dir)

    schema = finish(totals.sparkSession.createDataFrame([], totals.schema)).schema
    return run_batches(totals, store, schema, table_dir, checkpoint_dir, "complete", trigger)


def keep_parts(feed: DataFrame, reduce: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame],
               table_dir: str, checkpoint_dir: str, trigger: str | None = None) -> DataFrame | StreamingQuery:
    """Keeps what ``reduce`` makes of each micro-batch, and the table that ``combine`` makes of all these parts."""
    parts = f"{checkpoint_dir.rstrip('/')}_parts"
    schema = reduce(feed.sparkSession.createDataFrame([], feed.schema)).schema

    def store(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{parts}/batch={batch_id}")
        combine(batch.sparkSession.read.schema(schema).parquet(parts).drop("batch")).write.mode("overwrite").parquet(table_dir)

    result = combine(feed.sparkSession.createDataFrame([], schema)).schema
    return run_batches(feed, store, result, table_dir, checkpoint_dir, "append", trigger)


def customer_spend_stream(spark: SparkSession, source_dir: str, products: DataFrame, table_dir: str,
                          checkpoint_dir: str, file_glob: str | None = None, max_files: int | None = None,
                          trigger: str | None = None):
    """Total price per customer over purchases of listed products, kept current."""
    feed = _purchase_feed(spark, source_dir, file_glob, max_files)
    return keep_totals(commerce.customer_spend(feed, products), table_dir, checkpoint_dir, trigger=trigger)


def product_popularity_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                              file_glob: str | None = None, max_files: int | None = None,
                              trigger: str | None = None):
    """Purchases per product id (null id counting 0), kept current."""
    feed = _purchase_feed(spark, source_dir, file_glob, max_files)
    return keep_totals(commerce.product_popularity(feed), table_dir, checkpoint_dir, trigger=trigger)


def customer_visit_days_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                               file_glob: str | None = None, max_files: int | None = None,
                               trigger: str | None = None):
    """Distinct purchase days per customer, kept current.

    The state keeps one entry per (customer, day) seen, so a late row on a counted day changes
    nothing and a late row on a new day adds one.
    """
    feed = _purchase_feed(spark, source_dir, file_glob, max_files)
    days = feed.groupBy("userid", "created_date").count()
    return keep_totals(days, table_dir, checkpoint_dir, commerce.customer_visit_days, trigger)


def customer_points_stream(spark: SparkSession, source_dir: str, products: DataFrame, table_dir: str,
                           checkpoint_dir: str, rules: Mapping[str, tuple[int, int]] = DEFAULT_POINT_RULES,
                           file_glob: str | None = None, max_files: int | None = None,
                           trigger: str | None = None):
    """Loyalty points per customer, kept current; points are computed once per catalogue row."""
    feed = _purchase_feed(spark, source_dir, file_glob, max_files)
    return keep_totals(commerce.customer_points(feed, products, rules), table_dir, checkpoint_dir, trigger=trigger)


def first_year_points_stream(spark: SparkSession, source_dir: str, products: DataFrame, gold_members: DataFrame,
                             table_dir: str, checkpoint_dir: str, years: int = 1, unit: int = 10, points: int = 5,
                             file_glob: str | None = None, max_files: int | None = None,
                             trigger: str | None = None):
    """First-year points per member, kept current.

    A part holds each member's first-year spend in one micro-batch; points are derived
    from the total, since truncating division does not distribute over a sum. A purchase
    arriving months late still counts when its date lies in the year.
    """
    feed = _purchase_feed(spark, source_dir, file_glob, max_files)

    def total(parts: DataFrame) -> DataFrame:
        return parts.groupBy("userid").agg(F.sum("spend").alias("spend")).select("userid", whole_units("spend", unit, points).alias("points"))

    return keep_parts(feed, lambda batch: commerce.first_year_spend(batch, products, gold_members, years), total,
                      table_dir, checkpoint_dir, trigger)


def first_purchase_as_member_stream(spark: SparkSession, source_dir: str, gold_members: DataFrame,
                                    table_dir: str, checkpoint_dir: str, file_glob: str | None = None,
                                    max_files: int | None = None, trigger: str | None = None):
    """Each member's earliest purchases since joining, kept current.

    A part holds the earliest qualifying purchases per member in one micro-batch. Those at the earliest date of all
    parts are the answer, so a late row with an earlier date replaces it.
    """
    feed = _purchase_feed(spark, source_dir, file_glob, max_files)
    return keep_parts(feed, lambda batch: commerce.first_purchase_as_member(batch, gold_members),
                      lambda parts: rows_at_extreme(parts, ["userid"], "created_date"), table_dir, checkpoint_dir, trigger)


def medal_table_stream(spark: SparkSession, source_dir: str, noc_regions: DataFrame, table_dir: str,
                       checkpoint_dir: str, file_glob: str | None = None, max_files: int | None = None,
                       trigger: str | None = None):
    """All-time gold, silver and bronze rows per region, kept current while entries arrive."""
    feed = read_feed(spark, source_dir, schemas.ATHLETE_EVENTS, file_glob, max_files)
    return keep_totals(games.medal_table(feed, noc_regions), table_dir, checkpoint_dir, trigger=trigger)


# A purchase is on time when it reaches the feed before midnight UTC starting the fourth day
# after its purchase day, i.e. at most three days after that day ends.
ON_TIME_DAYS = 4


def day_start(day: Column, days_later: int = 0) -> Column:
    """Midnight UTC at the start of a date, in microseconds since 1970, whatever the session's time zone."""
    return (F.unix_date(day).cast("bigint") + days_later) * 86_400_000_000


def is_on_time() -> Column:
    """Whether a purchase reached the feed within its day's limit; rows without a date or time did not."""
    return F.coalesce(F.unix_micros("recorded_at") < day_start(F.col("created_date"), ON_TIME_DAYS), F.lit(False))


def daily_purchases_on_time(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                            file_glob: str | None = None, max_files: int | None = None,
                            trigger: str | None = None):
    """Purchases per day split into on-time rows and rows that arrived too late.

    Every row is accounted for: on-time plus late equals the day's rows. A day enters the table once a row
    recorded at or after its limit has been read. From then on only its ``late_dropped`` can grow. Days still held
    back when the available feed has been read are added then. The state holds one entry per purchase day.
    """
    feed = _purchase_feed(spark, source_dir, file_glob, max_files)
    per_day = feed.groupBy("created_date").agg(count_where(is_on_time()).alias("purchases"), count_where(~is_on_time()).alias("late_dropped"),
                                               F.max(F.unix_micros("recorded_at")).alias("last_seen"))
    held_dir = f"{checkpoint_dir.rstrip('/')}_held"
    columns = ["created_date", "purchases", "late_dropped"]
    schema = per_day.select(*columns).schema

    def store(batch: DataFrame, _: int) -> None:
        reached = batch.agg(F.max("last_seen")).first()[0]
        passed = F.coalesce(day_start(F.col("created_date"), ON_TIME_DAYS) <= F.lit(reached), F.lit(False))
        days = batch.where("created_date is not null")
        days.where(~passed).select(*columns).write.mode("overwrite").parquet(held_dir)
        days.where(passed).select(*columns).write.mode("overwrite").parquet(f"{table_dir}/from=limit")
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table_dir}/from=end")

    spark.createDataFrame([], schema).write.mode("ignore").parquet(held_dir)
    started = run_batches(per_day, store, schema, f"{table_dir}/from=limit", checkpoint_dir, "complete", trigger)
    if trigger:
        return started
    spark.read.schema(schema).parquet(held_dir).write.mode("overwrite").parquet(f"{table_dir}/from=end")
    return spark.read.schema(schema).parquet(table_dir).select(*columns)


# Jobs over a data folder: the delivered table is read as the feed, lookups as fixed tables;
# the result table and checkpoint go to a new folder under the session's checkpoint root.
def _feed_path(data_dir: str, table: str) -> str:
    """A pattern that a stream reads whether the table is one file or a folder of files."""
    return f"{data_dir}/{table}.parque[t]"


def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def customer_spend_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _run(spark, "customer_spend_stream")
    return customer_spend_stream(spark, _feed_path(data_dir, "purchases"), Tables(spark, data_dir).products, table, ckpt)


def product_popularity_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _run(spark, "product_popularity_stream")
    return product_popularity_stream(spark, _feed_path(data_dir, "purchases"), table, ckpt)


def customer_visit_days_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _run(spark, "customer_visit_days_stream")
    return customer_visit_days_stream(spark, _feed_path(data_dir, "purchases"), table, ckpt)


def customer_points_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _run(spark, "customer_points_stream")
    return customer_points_stream(spark, _feed_path(data_dir, "purchases"), Tables(spark, data_dir).products, table, ckpt)


def first_year_points_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    table, ckpt = _run(spark, "first_year_points_stream")
    return first_year_points_stream(spark, _feed_path(data_dir, "purchases"), t.products, t.gold_members, table, ckpt)


def first_purchase_as_member_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _run(spark, "first_purchase_as_member_stream")
    return first_purchase_as_member_stream(spark, _feed_path(data_dir, "purchases"), Tables(spark, data_dir).gold_members, table, ckpt)


def medal_table_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _run(spark, "medal_table_stream")
    return medal_table_stream(spark, _feed_path(data_dir, "athlete_events"), Tables(spark, data_dir).noc_regions, table, ckpt)


def daily_purchases_on_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _run(spark, "daily_purchases_on_time")
    return daily_purchases_on_time(spark, _feed_path(data_dir, "purchases"), table, ckpt)
