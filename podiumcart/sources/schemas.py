"""Declared schemas of the delivered tables and of the typed commerce catalog tables.

Every field is nullable: the delivered files declare no key or NOT NULL constraint, so no
analysis may assume one.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()

ATHLETE_EVENTS = _struct(
    ("id", T.LongType()),
    ("name", S),
    ("sex", S),
    ("age", S),
    ("height", S),
    ("weight", S),
    ("team", S),
    ("noc", S),
    ("games", S),
    ("year", T.IntegerType()),
    ("season", S),
    ("city", S),
    ("sport", S),
    ("event", S),
    ("medal", S),
)

NOC_REGIONS = _struct(("noc", S), ("region", S), ("notes", S))

HOST_CITIES = _struct(("city", S), ("region", S))

PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("product_name", S),
    ("price", T.IntegerType()),
)

PRODUCT_PRICES = _struct(("product_id", T.LongType()), ("price", T.IntegerType()), ("valid_from", T.DateType()))

APP_USERS = _struct(("userid", T.LongType()), ("signup_date", T.DateType()))

GOLD_MEMBERS = _struct(("userid", T.LongType()), ("gold_signup_date", T.DateType()))

PURCHASES = _struct(
    ("userid", T.LongType()),
    ("created_date", T.DateType()),
    ("product_id", T.LongType()),
    ("recorded_at", T.TimestampType()),
)

DELIVERED = {
    "athlete_events": ATHLETE_EVENTS,
    "noc_regions": NOC_REGIONS,
    "host_cities": HOST_CITIES,
    "products": PRODUCTS,
    "product_prices": PRODUCT_PRICES,
    "app_users": APP_USERS,
    "gold_members": GOLD_MEMBERS,
    "purchases": PURCHASES,
}

# Typed catalog tables the commerce analyses were first written against.
USERS = _struct(("userid", T.LongType()), ("signup_date", T.DateType()))
GOLDUSERS_SIGNUP = _struct(("userid", T.LongType()), ("gold_signup_date", T.DateType()))
PRODUCT = _struct(
    ("product_id", T.LongType()),
    ("product_name", S),
    ("price", T.IntegerType()),
)
SALES = _struct(
    ("userid", T.LongType()),
    ("created_date", T.DateType()),
    ("product_id", T.LongType()),
)

COMMERCE_CATALOG = {
    "users": USERS,
    "goldusers_signup": GOLDUSERS_SIGNUP,
    "product": PRODUCT,
    "sales": SALES,
}
