"""The purchase feed without re-delivered rows, kept as a table while the feed is read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.session import run_folder
from podiumcart.sources import schemas
from podiumcart.streaming.feeds import read_feed

COLUMNS = schemas.PURCHASES.fieldNames()


def read_deduplicated(spark: SparkSession, table_dir: str) -> DataFrame:
    """The purchases stored so far."""
    return spark.read.schema(schemas.PURCHASES).parquet(table_dir).select(*COLUMNS)


def purchase_feed_deduplicated(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                               max_files: int | None = None) -> DataFrame:
    """Stores each distinct purchase of the feed once, however far apart its deliveries arrive.

    Rows are one purchase if they agree in all columns, a null being equal to a null. Every batch
    adds the rows that the table lacks. This holds for a batch repeated after a stop and for a feed
    read again, so neither adds a row twice. The table is partitioned by month of purchase, and a
    batch is compared only with the months it holds.
    """
    month = F.date_format("created_date", "yyyy-MM")

    def add_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*COLUMNS).distinct().withColumn("month", F.coalesce(month, F.lit("none"))).persist()
        try:
            months = [r.month for r in rows.select("month").distinct().collect()]  # as many as the calendar has
            stored = spark.read.schema(rows.schema).parquet(table_dir).where(F.col("month").isin(months))
            same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rows.columns])
            (rows.alias("new").join(stored.alias("old"), same, "left_anti")
                 .write.mode("append").partitionBy("month").parquet(table_dir))
        finally:
            rows.unpersist()

    # The first batch needs a table to compare with.
    (spark.createDataFrame([], schemas.PURCHASES).withColumn("month", month)
          .write.mode("append").partitionBy("month").parquet(table_dir))
    feed = read_feed(spark, source_dir, schemas.PURCHASES, max_files_per_trigger=max_files)
    (feed.writeStream.foreachBatch(add_new).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start().awaitTermination())
    return read_deduplicated(spark, table_dir)


def purchase_feed_deduplicated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the delivered purchases as a feed into a new table."""
    root = run_folder(spark, "purchase_feed_deduplicated")
    return purchase_feed_deduplicated(spark, f"{data_dir}/purchases.parque[t]", f"{root}/table", f"{root}/checkpoint")
