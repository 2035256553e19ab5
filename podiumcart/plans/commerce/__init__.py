"""Commerce analyses: spend, visits, first purchases, product popularity, membership and points.

Each analysis is a pure function of the ``purchases``, ``products`` and ``gold_members``
DataFrames, followed by a job function of ``(spark, data_dir)``. A purchase row is one unit of
one product; identical rows are separate units and all count. A null customer id is one
customer. Joins to ``products`` pair a purchase with every catalogue row of its id, so an id
listed twice pairs twice; unlisted ids find no pair. ``products`` is a small catalogue, so
Spark broadcasts it by its file size; membership and purchase tables are never broadcast
by hint, since both grow with the customer base.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcart.functions.expressions import DEFAULT_POINT_RULES, add_years, points_for, whole_units
from podiumcart.operators.sketches import approx_distinct_by, heavy_hitters
from podiumcart.sources.tables import Tables


def _one():
    return F.lit(1).cast("bigint")


def _sales(purchases: DataFrame) -> DataFrame:
    return purchases.select("userid", "created_date", "product_id")


def _spend_by_day(purchases: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Purchases and their prices per customer and day, before any join on the customer.

    One customer adds at most a row a day to such a join, however much they bought.
    """
    priced = _sales(purchases).join(products.select("product_id", "price"), "product_id", how)
    return priced.groupBy("userid", "created_date").agg(F.count("product_id").alias("bought"), F.sum("price").alias("spend"))


# 1
def customer_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of prices per customer over purchases of listed products; null if all prices are null."""
    paired = purchases.select("userid", "product_id").join(products.select("product_id", "price"), "product_id", "inner")
    return paired.groupBy("userid").agg(F.sum("price").cast("bigint").alias("total_amount"))


# 2
def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-null purchase dates per customer."""
    return purchases.groupBy("userid").agg(F.count_distinct("created_date").cast("bigint").alias("days_visited"))


def _first_dates(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy("userid").agg(F.min("created_date").alias("first_date"))
                     .where(F.col("first_date").isNotNull()))


def first_purchase_matched_user(purchases: DataFrame) -> DataFrame:
    """Each customer's own purchases on their earliest non-null date, copies kept."""
    firsts = _first_dates(purchases).where(F.col("userid").isNotNull())
    sales = _sales(purchases)
    cond = (firsts["userid"] == sales["userid"]) & (firsts["first_date"] == sales["created_date"])
    return firsts.join(sales, cond, "inner").select(firsts["userid"], "first_date", "product_id")


# 4a
def product_popularity(purchases: DataFrame) -> DataFrame:
    """Purchases per product id, including unlisted ids and a null id with 0, most first."""
    return (purchases.groupBy("product_id").agg(F.count("product_id").alias("sale_count"))
                     .orderBy(F.col("sale_count").desc()))


# 4b
def product_purchases_by_customer(purchases: DataFrame, product_id: int = 4200017) -> DataFrame:
    """Purchases of one product per customer; customers who never bought it are omitted."""
    return (purchases.where(F.col("product_id") == F.lit(product_id).cast("bigint"))
                     .groupBy("userid").agg(F.count(F.lit(1)).alias("count_purchase")))


# The buyers of one product are joined in so many groups, as the most bought one has very many.
BUYER_GROUPS = 256


# 5a
def customer_product_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per (customer, product) pair; a null product pair counts 0."""
    return purchases.groupBy("userid", "product_id").agg(F.count("product_id").alias("count_products"))


_MEMBER_PURCHASE = ["userid", "gold_signup_date", "created_date", "product_id", "rn"]


def _product_points(products: DataFrame, rules: Mapping[str, tuple[int, int]]) -> DataFrame:
    return products.select("product_id", points_for("product_name", "price", rules).alias("points"))


# 9a
def customer_points(purchases: DataFrame, products: DataFrame,
                    rules: Mapping[str, tuple[int, int]] = DEFAULT_POINT_RULES) -> DataFrame:
    """Loyalty points per customer; points are computed once per catalogue row."""
    paired = purchases.select("userid", "product_id").join(_product_points(products, rules), "product_id", "inner")
    return paired.groupBy("userid").agg(F.sum("points").cast("bigint").alias("total_points"))


# 9b
def top_points_product(purchases: DataFrame, products: DataFrame,
                       rules: Mapping[str, tuple[int, int]] = DEFAULT_POINT_RULES) -> DataFrame:
    """The one product with most points; ties go to the lowest id, null totals rank last."""
    paired = purchases.select("product_id").join(_product_points(products, rules), "product_id", "inner")
    totals = paired.groupBy("product_id").agg(F.sum("points").cast("bigint").alias("total_points"))
    return totals.orderBy(F.col("total_points").desc_nulls_last(), F.col("product_id").asc()).limit(1)


# The commerce questions in their published order, each with default parameters, and the
# tables each one reads.
QUESTIONS = (
    ("customer_spend", customer_spend, ("purchases", "products")),
    ("customer_visit_days", customer_visit_days, ("purchases",)),
    ("product_popularity", product_popularity, ("purchases",)),
    ("product_purchases_by_customer", product_purchases_by_customer, ("purchases",)),
    ("customer_product_counts", customer_product_counts, ("purchases",)),
    ("customer_points", customer_points, ("purchases", "products")),
    ("top_points_product", top_points_product, ("purchases", "products")),
)


# Jobs: read the delivered tables under ``data_dir`` and run one analysis.
def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_spend(t.purchases, t.products)


def customer_visit_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_visit_days(Tables(spark, data_dir).purchases)


def first_purchase_matched_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_purchase_matched_user(Tables(spark, data_dir).purchases)


def product_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_popularity(Tables(spark, data_dir).purchases)


def product_purchases_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_purchases_by_customer(Tables(spark, data_dir).purchases)


def customer_product_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_product_counts(Tables(spark, data_dir).purchases)


def customer_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_points(t.purchases, t.products)


def top_points_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return top_points_product(t.purchases, t.products)


def customer_visit_days_approx(purchases: DataFrame) -> DataFrame:
    """Estimated distinct purchase days per customer from mergeable sketches.

    Exact below 16,384 distinct days per customer, which covers any realistic history; a
    customer with only null dates gets 0.
    """
    return approx_distinct_by(purchases, ["userid"], "created_date", "days_visited")


def product_popularity_heavy_hitters(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products making up at least ``min_share`` of purchases with a known product id.

    A frequent-items sketch proposes candidates in bounded memory; their exact counts are
    then taken in one broadcast pass, so every reported count is exact.
    """
    return heavy_hitters(purchases, "product_id", "est_sale_count", min_share=min_share)


def customer_visit_days_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_visit_days_approx(Tables(spark, data_dir).purchases)


def product_popularity_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_popularity_heavy_hitters(Tables(spark, data_dir).purchases)


# A purchase arrives late when it reaches the feed on or after midnight UTC starting the fourth
# day after its purchase day.
LATE_AFTER_DAYS = 4


def late_arrivals_by_product(purchases: DataFrame) -> DataFrame:
    """Per product id, purchases in the feed and those that arrived late, most late first.

    Rows with a null date or null arrival time are not judged and count in neither column.
    """
    judged = purchases.where(F.col("created_date").isNotNull() & F.col("recorded_at").isNotNull())
    # In microseconds since 1970 UTC, whatever the session's time zone.
    late = F.unix_micros("recorded_at") >= (F.unix_date("created_date").cast("bigint") + LATE_AFTER_DAYS) * 86_400_000_000
    return (judged.groupBy("product_id")
                  .agg(F.count(F.lit(1)).alias("purchases"), F.count_if(late).cast("bigint").alias("late_arrivals"))
                  .orderBy(F.col("late_arrivals").desc()))


def late_arrivals_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_by_product(Tables(spark, data_dir).purchases)


def customer_retention_by_signup_year(app_users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per sign-up year and purchase year, how many of the year's new customers bought.

    ``cohort_size`` is the number of accounts created in the sign-up year; ``customers`` the
    number of them with a dated purchase in the purchase year (a purchase may precede the
    sign-up). Purchases are first reduced to one row per customer and year, so a customer
    with a huge history adds at most one row per year to the join.
    """
    cohorts = app_users.select("userid", F.year("signup_date").alias("signup_year"))
    sizes = cohorts.groupBy("signup_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (purchases.where(F.col("userid").isNotNull() & F.col("created_date").isNotNull())
                       .select("userid", F.year("created_date").alias("purchase_year")).distinct())
    buyers = (cohorts.join(active, "userid", "inner")
                     .groupBy("signup_year", "purchase_year").agg(F.count(F.lit(1)).alias("customers")))
    return (buyers.join(sizes, "signup_year", "inner")
                  .select("signup_year", "purchase_year", "customers", "cohort_size")
                  .orderBy("signup_year", "purchase_year"))


def customer_retention_by_signup_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_retention_by_signup_year(t.app_users, t.purchases)


def customer_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Per customer, distinct purchase days, first and last day, and the longest gap in days.

    ``longest_gap_days`` is the largest number of days between two consecutive purchase days,
    null for a customer with a single day. Undated purchases and purchases without a customer
    are left out. The window runs over one row per customer and day, so a customer's rows in
    one task are bounded by the calendar, not by how much they bought.
    """
    days = (purchases.where(F.col("userid").isNotNull() & F.col("created_date").isNotNull())
                     .select("userid", "created_date").distinct())
    previous = F.lag("created_date").over(Window.partitionBy("userid").orderBy("created_date"))
    gaps = days.withColumn("__gap", F.datediff(F.col("created_date"), previous))
    return gaps.groupBy("userid").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("created_date").alias("first_day"),
        F.max("created_date").alias("last_day"),
        F.max("__gap").cast("bigint").alias("longest_gap_days"))


def customer_purchase_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_purchase_gaps(Tables(spark, data_dir).purchases)


def cohort_spend_by_signup_year(app_users: DataFrame, purchases: DataFrame, products: DataFrame,
                                years: int = 3) -> DataFrame:
    """Per sign-up year, buyers and spend in each of the first ``years`` years after sign-up.

    Year ``n`` runs from the (n-1)-th anniversary of the account's sign-up day up to the day
    before the n-th (29 February anniversaries fall on 28 February). Purchases pair with every
    catalogue row of their id (unlisted ids dropped); purchases before sign-up are left out.
    ``cohort_size`` counts the accounts created in the sign-up year.
    """
    accounts = app_users.select("userid", "signup_date", F.year("signup_date").alias("signup_year"))
    sizes = accounts.groupBy("signup_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    paired = accounts.join(_spend_by_day(purchases.where(F.col("created_date").isNotNull()), products), "userid", "inner")
    whole = F.year("created_date") - F.year("signup_date")
    elapsed = F.when(F.add_months("signup_date", whole * 12) <= F.col("created_date"), whole).otherwise(whole - 1)
    inside = paired.withColumn("year_after", (elapsed + 1).cast("int")).where(F.col("year_after").between(1, years))
    spend = inside.groupBy("signup_year", "year_after").agg(
        F.count_distinct("userid").alias("customers"), F.sum("spend").cast("bigint").alias("spend"))
    return (spend.join(sizes, "signup_year", "inner")
                 .select("signup_year", "year_after", "customers", "spend", "cohort_size")
                 .orderBy("signup_year", "year_after"))


def cohort_spend_by_signup_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohort_spend_by_signup_year(t.app_users, t.purchases, t.products)


def product_tier_mix_by_month(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per calendar month of purchase and stored tier name, purchases and spend.

    Purchases pair with every catalogue row of their id (unlisted ids dropped); tier names are
    kept as stored, so ``P1`` and ``p1`` stay apart. Undated purchases are left out; null
    prices add nothing to spend. By month, then most purchases first.
    """
    priced = (purchases.where(F.col("created_date").isNotNull()).select("created_date", "product_id")
                       .join(products.select("product_id", "product_name", "price"), "product_id", "inner"))
    month = F.trunc("created_date", "month").alias("month")
    return (priced.groupBy(month, "product_name")
                  .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").cast("bigint").alias("spend"))
                  .orderBy("month", F.col("purchases").desc()))


def product_tier_mix_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return product_tier_mix_by_month(t.purchases, t.products)


def member_churn_signals(purchases: DataFrame, gold_members: DataFrame) -> DataFrame:
    """Per gold member, signs of lapsing: last purchase day, days since it, median gap.

    ``days_since_last`` counts from the latest purchase day in the whole feed;
    ``median_gap_days`` is the median of the day gaps between consecutive purchase days
    (interpolated, so it may end in .5), null with fewer than two purchase days. Members
    without dated purchases appear with 0 purchase days and nulls. Gaps come from one row per
    member and day, so a heavy buyer's rows in one task are bounded by the calendar.
    """
    members = gold_members.select("userid").where(F.col("userid").isNotNull()).distinct()
    feed_end = purchases.agg(F.max("created_date")).scalar()
    days = (purchases.where(F.col("created_date").isNotNull()).select("userid", "created_date").distinct()
                     .join(members, "userid", "left_semi"))
    previous = F.lag("created_date").over(Window.partitionBy("userid").orderBy("created_date"))
    per_member = (days.withColumn("__gap", F.datediff(F.col("created_date"), previous))
                      .groupBy("userid")
                      .agg(F.count(F.lit(1)).alias("purchase_days"), F.max("created_date").alias("last_day"),
                           F.median("__gap").alias("median_gap_days")))
    return (members.join(per_member, "userid", "left")
                   .select("userid", F.coalesce("purchase_days", F.lit(0)).cast("bigint").alias("purchase_days"),
                           "last_day", F.datediff(feed_end, F.col("last_day")).cast("bigint").alias("days_since_last"),
                           F.col("median_gap_days").cast("double").alias("median_gap_days")))


def member_churn_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return member_churn_signals(t.purchases, t.gold_members)
