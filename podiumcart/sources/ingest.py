"""Loading delivered files into typed tables.

* ``read_delivered`` reads a games file (CSV as downloaded, or Parquet) with a declared schema,
  keeping the text placeholder ``NA`` as text and every value verbatim.
* ``ingest_athlete_events`` overwrites the ``athlete_events`` and ``noc_regions`` tables.
* ``load_commerce_tables`` rebuilds the four typed commerce catalog tables: drop, create with the
  declared schema, append every delivered row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podiumcart.functions.expressions import parse_month_first_date
from podiumcart.session import run_folder
from podiumcart.sources import schemas
from podiumcart.sources.tables import read_table


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a CSV file or folder has values that run over several lines: such a line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_delivered(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Reads one delivered table with ``schema``; CSV keeps quotes, 'NA' and spaces as text.

    A CSV file is split among tasks, unless a quoted value holds a line break: then one task reads the file.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", True).option("quote", '"').option("escape", '"')
                        .option("multiLine", has_quoted_line_breaks(spark, path)).option("mode", "FAILFAST")
                        .option("nullValue", None).option("emptyValue", "")
                        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
        return reader.csv(path)
    return reader.format(fmt).load(path)


def read_commerce_csv(spark: SparkSession, path: str, schema: StructType, date_pattern: str = "MM-dd-yyyy") -> DataFrame:
    """Reads a commerce CSV whose dates are written month first (``09-22-2017``).

    Dates are read as text and converted with the pattern, since a plain cast of month-first
    text fails; every other column takes its declared type.
    """
    from pyspark.sql.types import DateType, StringType, StructField
    as_text = StructType([StructField(f.name, StringType() if isinstance(f.dataType, DateType) else f.dataType, True)
                          for f in schema.fields])
    raw = read_delivered(spark, path, as_text, "csv")
    return raw.select(*[parse_month_first_date(f.name).alias(f.name) if isinstance(f.dataType, DateType)
                        else F.col(f.name) for f in schema.fields])


def _row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n.split(".")[-1]).alias("table_name"), "row_count")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Creates ``database`` at ``location`` unless the session already knows it."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def ingest_athlete_events(spark: SparkSession, source_dir: str, database: str, fmt: str = "parquet") -> DataFrame:
    """Overwrites ``<database>.athlete_events`` and ``<database>.noc_regions`` from ``source_dir``.

    Values are kept verbatim (no trimming, case change, deduplication or conversion), so a
    rerun gives identical tables. Returns ``table_name, row_count`` per written table.
    """
    written = []
    for name, schema in (("athlete_events", schemas.ATHLETE_EVENTS), ("noc_regions", schemas.NOC_REGIONS)):
        ext = "csv" if fmt == "csv" else "parquet"
        df = read_delivered(spark, f"{source_dir.rstrip('/')}/{name}.{ext}", schema, fmt)
        full = f"`{database}`.`{name}`"
        df.write.mode("overwrite").format("parquet").saveAsTable(full)
        written.append(f"{database}.{name}")
    return _row_counts(spark, written)


def athlete_events_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    database = "podiumcart_games"
    ensure_database(spark, database, run_folder(spark, "catalog") + f"/{database}.db")
    return ingest_athlete_events(spark, data_dir, database)


# Delivered table, catalog table, column mapping: the commerce tables keep their names.
COMMERCE_SOURCES = (
    ("app_users", "users", ("userid", "signup_date")),
    ("gold_members", "goldusers_signup", ("userid", "gold_signup_date")),
    ("products", "product", ("product_id", "product_name", "price")),
    ("purchases", "sales", ("userid", "created_date", "product_id")),
)


def load_commerce_tables(spark: SparkSession, data_dir: str, database: str, fmt: str = "parquet") -> DataFrame:
    """Rebuilds ``users``, ``goldusers_signup``, ``product`` and ``sales`` in ``database``.

    Each table is dropped, created empty with its declared schema and then filled with every
    delivered row (no deduplication, filtering or trimming; ``recorded_at`` is not kept).
    A rerun, also after a stop part way, drops and rebuilds, so it leaves the same tables.
    ``fmt="csv"`` reads ``<source>.csv`` files with month-first dates instead of Parquet.
    Returns ``table_name, row_count`` per table.
    """
    written = []
    for source, target, columns in COMMERCE_SOURCES:
        schema = schemas.COMMERCE_CATALOG[target]
        full = f"`{database}`.`{target}`"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(f"{database}.{target}", source="parquet", schema=schema)
        delivered = (read_commerce_csv(spark, f"{data_dir.rstrip('/')}/{source}.csv", schemas.DELIVERED[source])
                     if fmt == "csv" else read_table(spark, data_dir, source))
        rows = delivered.select(
            *[F.col(c).cast(schema[c].dataType).alias(c) for c in columns])
        rows.write.insertInto(full, overwrite=False)
        written.append(f"{database}.{target}")
    return _row_counts(spark, written)


def commerce_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    database = "podiumcart_commerce"
    ensure_database(spark, database, run_folder(spark, "catalog") + f"/{database}.db")
    return load_commerce_tables(spark, data_dir, database)
