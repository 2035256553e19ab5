"""Jobs that help to decide what to offer: recommendations, sequences, price changes and demand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcart.sources.tables import Tables

SHARE_UNIT = 1_000_000
#: Customers' products are scored in groups of about this many rows, against this many products at a time.
GROUP_ROWS = 1_000_000
PRODUCT_BLOCK = 2_048
#: Scores held at once while a group is worked on.
SCORES = 1 << 20


def best_products(bought: pa.Table, shares: pa.Table, k: int) -> pa.Table:
    """The ``k`` best products of a block for each customer of a group.

    ``shares`` has a row per pair of products bought together. A customer's scores are the sum of the rows
    of a matrix that belong to what they bought.
    """
    sources, source = np.unique(shares["source"].to_numpy(), return_inverse=True)
    targets, target = np.unique(shares["product_id"].to_numpy(), return_inverse=True)
    if not len(targets) or not bought.num_rows:
        return pa.table({"userid": pa.array([], pa.int64()), "product_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    matrix = np.zeros((len(sources) + 1, len(targets)), np.int64)
    matrix[source, target] = shares["share"].to_numpy()
    user, product = bought["userid"].to_numpy(), bought["product_id"].to_numpy()
    order = np.argsort(user, kind="stable")
    user, product = user[order], product[order]
    row = np.minimum(np.searchsorted(sources, product), len(sources) - 1)
    row = np.where(sources[row] == product, row, len(sources))  # the last row is empty
    column = np.minimum(np.searchsorted(targets, product), len(targets) - 1)
    own = targets[column] == product
    heads = np.append(np.flatnonzero(np.diff(user, prepend=user[0] - 1)), len(user))
    found = []
    step = max(1, SCORES // len(targets))
    for at in range(0, len(heads) - 1, step):
        head = heads[at:at + step + 1]
        scores = np.zeros((len(head) - 1, len(targets)), np.int64)
        for low in range(head[0], head[-1], step):
            part = slice(low, min(low + step, head[-1]))
            start = np.unique(np.maximum(head[:-1], low))
            start = start[start < part.stop]
            scores[np.searchsorted(head, start, "right") - 1] += np.add.reduceat(matrix[row[part]], start - low)
        who = np.repeat(np.arange(len(head) - 1), np.diff(head))
        mine = own[head[0]:head[-1]]
        scores[who[mine], column[head[0]:head[-1]][mine]] = 0
        # Of equal scores the lower product comes first.
        rank = scores * len(targets) + np.arange(len(targets))[::-1]
        best = np.argpartition(-rank, min(k, len(targets)) - 1, axis=1)[:, :k]
        who = np.repeat(np.arange(len(best)), best.shape[1])
        best = best.ravel()
        some = scores[who, best] > 0
        found.append((user[head[:-1]][who[some]], targets[best[some]], scores[who[some], best[some]]))
    return pa.table(dict(zip(("userid", "product_id", "score"), map(np.concatenate, zip(*found)))))


def product_recommendations(purchases: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products per customer that buyers of the same products bought most, and they did not.

    The share from one product to another is how many of its buyers, in millionths, bought the other too. A
    product's score for a customer is the sum of the shares from everything they bought. Repeated purchases and
    listings change nothing; purchases without a customer and unlisted products are left out.

    Products bought together are counted by a join on the customer, which adaptive execution splits where one bought
    everything. The shares then meet the customers in blocks: a group of customers, and a block of products.
    """
    bought = (purchases.where("userid is not null").select("userid", "product_id")
                       .join(products.select("product_id"), "product_id", "left_semi").distinct())
    source = bought.select("userid", F.col("product_id").alias("source"))
    buyers = source.groupBy("source").agg(F.count("*").alias("buyers"))
    both = source.join(bought, "userid").where("source != product_id").groupBy("source", "product_id").agg(F.count("*").alias("both"))
    shares = (both.join(buyers, "source")
                  .select("source", "product_id", F.expr(f"both * {SHARE_UNIT} div buyers").alias("share")).where("share > 0"))

    rows, listed = bought.agg(F.count("*"), F.count_distinct("product_id")).first()
    groups, blocks = 1 + rows // GROUP_ROWS, 1 + listed // PRODUCT_BLOCK
    group, block = (F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for c, n in (("userid", groups), ("product_id", blocks)))
    left = bought.select("userid", "product_id", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = shares.select("source", "product_id", "share", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), block.alias("block"))
    found = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(
        lambda one, two: best_products(one, two, k), "userid long, product_id long, score long")
    rank = F.row_number().over(Window.partitionBy("userid").orderBy(F.desc("score"), "product_id")).cast("bigint")
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def purchase_sequences(purchases: DataFrame, percent: int = 2) -> DataFrame:
    """Products that at least ``percent`` % of the customers bought one after another, each on a later day.

    Patterns grow by prefix projection. A product that too few customers bought is in no such
    sequence, so those go first, and a customer's history holds each remaining product once a day.
    Rows without a customer, date or product are left out, and repeated rows change nothing.
    """
    known = purchases.select("userid", "created_date", "product_id").dropna().distinct()
    customers = known.agg(F.count_distinct("userid")).first()[0]
    needed = max(1, -(-percent * customers // 100))
    common = known.groupBy("product_id").agg(F.count_distinct("userid").alias("buyers")).where(F.col("buyers") >= needed)
    days = (known.join(common.select("product_id"), "product_id", "left_semi")
                 .groupBy("userid", "created_date").agg(F.collect_list("product_id").alias("products")))
    histories = days.groupBy("userid").agg(F.sort_array(F.collect_list(F.struct("created_date", "products"))).alias("days"))
    histories = histories.select(F.col("days.products").alias("sequence"))
    with_buyers = histories.count()
    if not with_buyers:
        return purchases.sparkSession.createDataFrame([], "sequence array<bigint>, customers bigint")
    # Half a customer less keeps the support from being rounded up past the bound.
    finder = PrefixSpan(minSupport=(needed - 0.5) / with_buyers, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = finder.findFrequentSequentialPatterns(histories)
    return (found.where("size(sequence) > 1 and forall(sequence, day -> size(day) = 1)")
                 .select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("customers")))


def price_change_effect(product_prices: DataFrame, purchases: DataFrame, days: int = 28) -> DataFrame:
    """How often a product was bought in the ``days`` before and after each new price.

    A product's first price is no change. Changes whose days lie partly outside the feed are left out. Purchases
    are counted per product and day first, so a popular product joins with few rows.
    """
    by_day = Window.partitionBy("product_id").orderBy("valid_from")
    changes = (product_prices.select("product_id", "valid_from", "price").dropDuplicates(["product_id", "valid_from"])
                             .select("product_id", "valid_from", F.lag("price").over(by_day).alias("old_price"), F.col("price").alias("new_price"),
                                     F.row_number().over(by_day).alias("number")).where("number > 1"))
    bought = (purchases.where("product_id is not null and created_date is not null").groupBy("product_id", "created_date")
                       .agg(F.count("*").alias("bought")))
    first, last = (purchases.agg(f("created_date").alias("day")).scalar() for f in (F.min, F.max))
    inside = (F.date_sub("valid_from", days) >= first) & (F.date_add("valid_from", days - 1) <= last)
    c, b = changes.where(inside).alias("c"), bought.alias("b")
    near = ((F.col("c.product_id") == F.col("b.product_id")) & (F.col("created_date") >= F.date_sub("valid_from", days))
            & (F.col("created_date") < F.date_add("valid_from", days)))
    before = F.col("created_date") < F.col("valid_from")
    return (c.join(b, near, "left").groupBy("c.product_id", "valid_from", "old_price", "new_price")
             .agg(F.coalesce(F.sum(F.when(before, F.col("bought"))), F.lit(0)).alias("purchases_before"),
                  F.coalesce(F.sum(F.when(~before, F.col("bought"))), F.lit(0)).alias("purchases_after"))
             .select("product_id", "valid_from", "old_price", "new_price", "purchases_before", "purchases_after"))


def product_demand_forecast(purchases: DataFrame, from_day: str = "2020-12-04", days: int = 28, periods: int = 13) -> DataFrame:
    """Expected purchases per product in the ``days`` from ``from_day``, beside those before and those made.

    The forecast is the mean of the last ``periods`` periods of that length: single periods vary by chance more
    than demand changes in a year.
    """
    start = F.to_date(F.lit(from_day))
    day, known = F.col("created_date"), purchases.where("product_id is not null and created_date is not null")

    def bought(low: int, high: int):
        return F.count_if((day >= F.date_add(start, low)) & (day < F.date_add(start, high)))

    return (known.groupBy("product_id").agg(F.min("created_date").alias("first"), bought(-days, 0).alias("previous"), bought(0, days).alias("actual"),
                                            (bought(-days * periods, 0) / periods).alias("forecast"))
                 .where(F.col("first") < start).drop("first"))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return product_recommendations(t.purchases, t.products)


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_sequences(Tables(spark, data_dir).purchases)


def price_change_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return price_change_effect(t.product_prices, t.purchases)


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_demand_forecast(Tables(spark, data_dir).purchases)
