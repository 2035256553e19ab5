"""Data-quality jobs run before the analyses: rule counts on the entries and a purchase quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.operators.aggregates import extra_copies
from podiumcart.session import run_folder
from podiumcart.sources.storage import path_exists
from podiumcart.sources.tables import Tables

# Values the analyses expect, compared exactly.
SEX_VALUES = ("M", "F")
MEDAL_VALUES = ("Gold", "Silver", "Bronze", "NA")


def _fails(ok) -> F.Column:
    """Counts rows where ``ok`` is not true (false or null)."""
    return F.count_if(~F.coalesce(ok, F.lit(False))).cast("bigint")


def athlete_events_quality_report(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """One row per value rule with the number of entry rows (repeats included) breaking it.

    Rules: ``sex`` is exactly M or F; ``medal`` is exactly Gold, Silver, Bronze or NA;
    ``age`` is NA or ASCII digits; ``games`` reads year, a space, season; ``noc_unlisted``:
    the code has a ``noc_regions`` row; ``repeated``: rows beyond the first of each set of
    identical rows. The first five are counted in one pass; repeats are found from digests of
    whole rows (``extra_copies``).
    """
    listed = nr.select("noc").where(F.col("noc").isNotNull()).distinct().withColumn("__listed", F.lit(True))
    checked = ae.join(listed, "noc", "left")
    repeats = extra_copies(ae)
    expected_games = F.concat(F.col("year").cast("string"), F.lit(" "), F.col("season"))
    counts = checked.agg(
        _fails(F.col("sex").isin(*SEX_VALUES)).alias("sex"),
        _fails(F.col("medal").isin(*MEDAL_VALUES)).alias("medal"),
        _fails((F.col("age") == "NA") | F.col("age").rlike(r"^[0-9]+\z")).alias("age"),
        _fails(F.col("games").eqNullSafe(expected_games)).alias("games"),
        _fails(F.col("__listed")).alias("noc_unlisted"),
    )
    checks = ["sex", "medal", "age", "games", "noc_unlisted"]
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("failing_rows")) for c in checks],
                   F.struct(F.lit("repeated").alias("check"), repeats.alias("failing_rows")))
    return counts.select(F.explode(rows).alias("r")).select("r.check", "r.failing_rows")


def athlete_events_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return athlete_events_quality_report(t.athlete_events, t.noc_regions)


def classify_purchases(purchases: DataFrame, app_users: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase row with ``reject_reason``: the first failing check, or null.

    Checks in order: null_userid, null_created_date, null_product_id, unknown_userid,
    unknown_product_id. Ids are looked up with left joins against the distinct known ids,
    so no purchase row is duplicated or dropped. A task holds its share of the customers in
    a hash table and passes the purchases by, instead of sorting them all.
    """
    users = app_users.select("userid").where(F.col("userid").isNotNull()).distinct().withColumn("__user", F.lit(True)).hint("shuffle_hash")
    known = products.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
                    .withColumn("__product", F.lit(True))
    looked_up = purchases.join(users, "userid", "left").join(known, "product_id", "left")
    reason = (F.when(F.col("userid").isNull(), "null_userid")
               .when(F.col("created_date").isNull(), "null_created_date")
               .when(F.col("product_id").isNull(), "null_product_id")
               .when(F.col("__user").isNull(), "unknown_userid")
               .when(F.col("__product").isNull(), "unknown_product_id"))
    return looked_up.select("userid", "created_date", "product_id", "recorded_at", reason.alias("reject_reason"))


def purchases_quarantine(purchases: DataFrame, app_users: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Writes usable rows to ``<out_dir>/accepted`` and rejected rows to ``<out_dir>/quarantine``.

    Both tables come from a single pass: the classified rows are written once, split by
    outcome into two folders, each a table of its own. Returns both tables read back, which
    together hold every input row once.
    """
    classified = classify_purchases(purchases, app_users, products)
    outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("quarantine")
    (classified.withColumn("outcome", outcome)
               .write.mode("overwrite").partitionBy("outcome").parquet(out_dir))
    spark = purchases.sparkSession
    return read_split(spark, out_dir, "accepted", classified.schema).unionByName(
        read_split(spark, out_dir, "quarantine", classified.schema))


def read_split(spark: SparkSession, out_dir: str, outcome: str, schema) -> DataFrame:
    """One of the two written tables; an outcome with no rows is an empty table."""
    path = f"{out_dir}/outcome={outcome}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def purchases_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases_quarantine(t.purchases, t.app_users, t.products, run_folder(spark, "purchases_quarantine"))
