"""Bounded samples of documents for fitting small models on Spark's driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def sample_texts(docs: DataFrame, ids: DataFrame, rows: int) -> pa.Array:
    """Whole texts of at most ``rows`` documents with an id in ``ids``, the same on every call."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").toArrow()
    return found.sort_by("doc_id").column("text").combine_chunks()
