"""Grouped aggregation operators: conditional tallies, relational division and exact copy counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcart.functions.expressions import count_where


def tally(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], weight: str | None = None) -> DataFrame:
    """One row per group with a zero-filled count for each named condition.

    All categories are counted in one pass with partial aggregation, instead of one scan per
    category; ``pivot().count()`` would give null, not zero, for an empty category. With
    ``weight``, each input row counts as that many rows.
    """
    return df.groupBy(*keys).agg(*[count_where(cond, weight).alias(name) for name, cond in measures.items()])


def present_in_all(df: DataFrame, entity: str, item: str, universe: DataFrame | None = None,
                   count_name: str = "n_items") -> DataFrame:
    """Entities seen with every distinct ``item`` of ``universe`` (default: ``df`` itself).

    Returns ``entity`` and ``count_name``, the number of distinct items, equal to the size of
    the universe on every row. A null entity is one group; null items are not counted.
    """
    universe = df if universe is None else universe
    total = universe.agg(F.count_distinct(item)).scalar()
    per_entity = df.groupBy(entity).agg(F.count_distinct(item).alias(count_name))
    return per_entity.where(F.col(count_name) == total)


def extra_copies(df: DataFrame) -> Column:
    """Scalar subquery: rows beyond the first of each set of identical rows.

    Rows are told apart by the SHA-256 digest of their values, so only digests cross the shuffle, however
    many rows have copies. Each value is preceded by its length, and a null by none, so that different
    rows never give the same text.
    """
    texts = [F.col(c).cast("string") for c in df.columns]
    row = F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    copies = df.groupBy(F.unhex(F.sha2(row, 256)).alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
    return copies.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")).scalar()
