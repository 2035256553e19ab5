"""Jobs about single customers: scores for targeting offers, and monthly statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcart.functions.expressions import int_div, text_in, same_text
from podiumcart.operators.sketches import THETA_LG_NOMINAL_ENTRIES
from podiumcart.session import run_folder
from podiumcart.sources.tables import Tables

#: Values are counted in ranges of this many whole numbers, each sorted by itself.
RANGE_BITS = 16


def quantile_score(df: DataFrame, value: str, parts: int = 5) -> Column:
    """A score from 1 to ``parts`` for the whole number ``value`` among all rows of ``df``.

    With ``b`` of ``n`` rows strictly smaller, the score is ``1 + parts * b / n``, truncated, so
    equal values share a score. Rows are counted per distinct value, and the distinct values of one
    range are sorted together, so no task sorts all rows. What remains are the least values of
    each score.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n")).withColumn("__range", F.shiftright(value, RANGE_BITS))
    ranges = counts.groupBy("__range").agg(F.sum("__n").alias("__rows"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("__range", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    smaller = Window.partitionBy("__range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = (counts.withColumn("__inside", F.coalesce(F.sum("__n").over(smaller), F.lit(0)))
                   .join(ranges, "__range").withColumn("__below", F.col("__before") + F.col("__inside")))
    least = [F.min(F.when(F.col("__below") * parts >= F.col("__total") * s, F.col(value))) for s in range(1, parts)]
    total = df.agg(F.count(F.lit(1))).scalar()
    steps = below.withColumn("__total", total).agg(F.array(*least).alias("steps")).scalar()
    passed = [F.when(steps[i] <= F.col(value), 1).otherwise(0) for i in range(parts - 1)]
    return sum(passed, F.lit(1)).cast("int")


def customer_rfm_scores(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Scores every customer from 1 to 5 on how recently, how often and for how much they bought.

    Customers without an id or without any dated purchase are left out. Undated and identical
    purchases count. Spend takes every catalogue row of a product; unlisted products and null
    prices add nothing. The customers' totals are stored first, since every score reads them all.
    """
    prices = products.groupBy("product_id").agg(F.sum("price").alias("price"))
    customers = (purchases.where(F.col("userid").isNotNull()).select("userid", "created_date", "product_id")
                          .join(prices, "product_id", "left").groupBy("userid")
                          .agg(F.max("created_date").alias("last_date"), F.count(F.lit(1)).alias("purchases"),
                               F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("spend"))
                          .where(F.col("last_date").isNotNull())
                          .withColumn("__day", F.unix_date("last_date").cast("bigint")))
    path = run_folder(purchases.sparkSession, "customer_totals")
    customers.write.parquet(path)
    customers = purchases.sparkSession.read.schema(customers.schema).parquet(path)
    return customers.select("userid", "last_date", "purchases", "spend",
                            quantile_score(customers, "__day").alias("recency_score"),
                            quantile_score(customers, "purchases").alias("frequency_score"),
                            quantile_score(customers, "spend").alias("monetary_score"))


def monthly_customer_statements(purchases: DataFrame, product_prices: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases, spend and points per customer and month, with the balance of points so far.

    A purchase costs what its product cost on that day: the price of the latest ``valid_from`` up to
    the day. Purchases without such a price are counted as ``unpriced``. A product listed as ``p1`` or
    ``p3`` earns a point for every 5 of its price, one listed as ``p2`` 5 points for every 10. Purchases
    without a customer or a date are left out. The balance runs over one row per customer and month.
    """
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    prices = (product_prices.where(F.col("valid_from").isNotNull()).groupBy("product_id", "valid_from")
                            .agg(F.max("price").alias("price")).withColumn("valid_to", following))
    tiers = products.groupBy("product_id").agg(F.max(text_in("product_name", ("p1", "p3"))).alias("by_five"),
                                               F.max(same_text("product_name", "p2")).alias("by_ten"))
    b, p = purchases.alias("b"), prices.alias("p")
    valid = ((F.col("b.product_id") == F.col("p.product_id")) & (F.col("b.created_date") >= F.col("p.valid_from"))
             & (F.col("p.valid_to").isNull() | (F.col("b.created_date") < F.col("p.valid_to"))))
    priced = (b.where(F.col("userid").isNotNull() & F.col("created_date").isNotNull()).join(p, valid, "left")
               .select("b.userid", "b.created_date", "b.product_id", "p.price").join(tiers, "product_id", "left"))
    points = F.when(F.col("by_five"), int_div("price", 5)).when(F.col("by_ten"), int_div("price", 10) * 5)
    months = priced.groupBy("userid", F.trunc("created_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("spend"),
        F.coalesce(F.sum(points), F.lit(0)).cast("bigint").alias("points"))
    so_far = Window.partitionBy("userid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("points_balance", F.sum("points").over(so_far))


def membership_survival(app_users: DataFrame, gold_members: DataFrame, last_day: str = "2020-12-31") -> DataFrame:
    """How many customers joined after how many days, and the share that hasn't by then.

    Customers who haven't joined by ``last_day`` count as watched until then, not as never joining. Those with a
    membership from before their account are left out. Customers are counted per number of days
    first, so the running figures span a few thousand rows.
    """
    end = F.to_date(F.lit(last_day))
    joined = gold_members.groupBy("userid").agg(F.min("gold_signup_date").alias("joined_on"))
    known = (app_users.select("userid", "signup_date").where(F.col("signup_date") <= end).join(joined, "userid", "left")
                      .where(F.col("joined_on").isNull() | (F.col("joined_on") >= F.col("signup_date"))))
    by_end = F.coalesce(F.col("joined_on") <= end, F.lit(False))
    counts = (known.groupBy(F.datediff(F.when(by_end, F.col("joined_on")).otherwise(end), "signup_date").alias("days"))
                   .agg(F.count("*").alias("watched"), F.count_if(by_end).alias("joined")))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    stays = 1 - F.col("joined") / F.col("at_risk")
    return (counts.withColumn("at_risk", F.sum("watched").over(longer)).where("joined > 0")
                  .select("days", "at_risk", "joined", F.product(stays).over(so_far).alias("not_yet_gold")))


def active_customers(purchases: DataFrame, days: int = 28) -> DataFrame:
    """Estimated customers with a purchase on a day or in the ``days - 1`` days before, for every day with purchases.

    Each day's customers are drawn into a sketch once, and a day's figure merges the sketches of its window. The
    estimate is exact up to 16,384 customers, and beyond has a standard error of 0.8 %.
    """
    known = purchases.where("userid is not null and created_date is not null")
    daily = known.groupBy("created_date").agg(F.theta_sketch_agg("userid", THETA_LG_NOMINAL_ENTRIES).alias("customers"))
    reach = daily.select(F.explode(F.sequence("created_date", F.date_add("created_date", days - 1))).alias("day"), "customers")
    merged = reach.groupBy("day").agg(F.theta_union_agg("customers", THETA_LG_NOMINAL_ENTRIES).alias("customers"))
    return (merged.join(daily.select(F.col("created_date").alias("day")), "day", "left_semi")
                  .select("day", F.theta_sketch_estimate("customers").cast("bigint").alias("active_customers")))


def membership_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return membership_survival(t.app_users, t.gold_members)


def active_customers_28_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customers(Tables(spark, data_dir).purchases)


def customer_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_rfm_scores(t.purchases, t.products)


def monthly_customer_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return monthly_customer_statements(t.purchases, t.product_prices, t.products)
