"""Bounded-memory estimates: distinct counts per group and heavy hitters.

Both are mergeable aggregates, so each task keeps a small sketch per group and only sketches
cross the shuffle, never the raw (group, value) pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the theta sketch's nominal entries: exact up to 16,384 distinct values per group and
# about 0.8% relative standard error beyond.
THETA_LG_NOMINAL_ENTRIES = 14


def _sketchable(c: Column, dtype: str) -> Column:
    # Theta sketches take numbers, strings and binaries; dates become day numbers.
    if dtype == "date":
        return F.unix_date(c).cast("bigint")
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp"))
    return c


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: str, name: str,
                       lg_nominal_entries: int = THETA_LG_NOMINAL_ENTRIES) -> DataFrame:
    """One row per group of ``keys`` with an estimate of distinct non-null ``value``s.

    The theta sketch is exact while a group holds fewer distinct values than its nominal
    entries and estimates beyond; a group of only nulls gets 0. A null key is one group.
    """
    dtype = dict(df.dtypes)[value]
    sketch = F.theta_sketch_agg(_sketchable(F.col(value), dtype), lg_nominal_entries)
    return (df.groupBy(*keys).agg(sketch.alias("__sketch"))
              .select(*keys, F.theta_sketch_estimate("__sketch").cast("bigint").alias(name)))


#: The most items that Spark's frequent-items sketch tracks.
MAX_TRACKED = 1_000_000


def heavy_hitters(df: DataFrame, item: str, name: str, min_share: float = 0.01) -> DataFrame:
    """Items making up at least ``min_share`` of the non-null rows, with their counts.

    At most ``1 / min_share`` items can qualify. A frequent-items sketch tracks ten times as many,
    so that its error stays well below the share, and proposes all of them. The proposals are
    broadcast and their rows counted exactly in a second pass, so the reported counts are exact
    and no item below the share is reported. Null items are never returned. A share too small
    for the sketch raises an error.
    """
    tracked = max(10_000, math.ceil(10 / min_share))
    if tracked > MAX_TRACKED:
        raise ValueError(f"min_share must be at least {10 / MAX_TRACKED}")
    items = df.select(F.col(item).alias("__item")).where(F.col("__item").isNotNull())
    total = items.agg(F.count(F.lit(1))).scalar()
    proposals = (items.agg(F.expr(f"approx_top_k(__item, {tracked}, {tracked})").alias("__top"))
                      .select(F.explode("__top").alias("__e"))
                      .select(F.col("__e.item").alias("__item")))
    exact = (items.join(F.broadcast(proposals), "__item", "left_semi")
                  .groupBy("__item").agg(F.count(F.lit(1)).alias(name)))
    return (exact.where(F.col(name) >= F.lit(min_share) * total)
                 .select(F.col("__item").alias(item), F.col(name).cast("bigint")))
