"""Readers for the delivered tables: one Parquet file or folder per table under a data folder."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from podiumcart.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one delivered table with its declared schema (no inference).

    Column pruning and predicate pushdown reach the Parquet scan because the result is a plain
    relation; callers select and filter after this call.
    """
    return spark.read.schema(schemas.DELIVERED[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy handles on the delivered tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def athlete_events(self) -> DataFrame:
        return self._read("athlete_events")

    @cached_property
    def noc_regions(self) -> DataFrame:
        return self._read("noc_regions")

    @cached_property
    def host_cities(self) -> DataFrame:
        return self._read("host_cities")

    @cached_property
    def product_prices(self) -> DataFrame:
        return self._read("product_prices")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def app_users(self) -> DataFrame:
        return self._read("app_users")

    @cached_property
    def gold_members(self) -> DataFrame:
        return self._read("gold_members")

    @cached_property
    def purchases(self) -> DataFrame:
        return self._read("purchases")
