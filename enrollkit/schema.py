"""Declared schemas of the source tables and of the published report tables.

Sources are always read with these schemas, so a drifted file fails loudly
instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_SUM2 = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_FACT = _struct(
    ("orderid", S), ("productid", S), ("product_name", S), ("businessoffering", S),
    ("order_time", TS), ("order_price", MONEY), ("order_coupondiscount", MONEY),
    ("coupon_code", S), ("couponid", S), ("order_donationamount", MONEY),
    ("upgradedfrom", S), ("financeexamcategory", S), ("exam", S),
    ("isattribution", B), ("isprimary", B), ("issat", B), ("isvidyapeeth", B),
    ("ispathshala", B), ("organizationid", S), ("type", S), ("updatedat", TS),
)

STORE_ORDERS = _struct(
    ("_id", S), ("batch_order_id", S), ("net_price", MONEY), ("quantity", T.IntegerType()),
    ("product_title", S), ("createdat", TS),
)

BATCHES = _struct(
    ("_id", S), ("name", S), ("exam", S), ("startdate", TS), ("language", S), ("createdat", TS),
)

BATCH_PLANS = _struct(
    ("_id", S), ("batchid", S), ("businessoffering", S), ("displayorder", T.IntegerType()),
    ("status", S), ("price", MONEY),
)

VIDEO_STATS = _struct(
    ("glob_unique_id", S), ("batch_id", S), ("type_id", S), ("user_id", T.LongType()),
    ("session_date", TS), ("time_watched_in_sec", T.DoubleType()),
    ("time_watched_in_sec_timestamp", S),
)

USER_ACTIVITY = _struct(
    ("activity_id", S), ("user_id", T.LongType()), ("session_date", TS), ("platform", S),
    ("app_version", S), ("duration_sec", T.IntegerType()),
)

ORDER_BUYERS = _struct(("orderid", S), ("user_id", T.LongType()))

REPORT_LINES = _struct(("sheet", S), ("line_no", T.IntegerType()), ("line", S))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_fact": ORDER_FACT,
    "store_orders": STORE_ORDERS,
    "batches": BATCHES,
    "batch_plans": BATCH_PLANS,
    "video_stats": VIDEO_STATS,
    "user_activity": USER_ACTIVITY,
    "report_lines": REPORT_LINES,
    "order_buyers": ORDER_BUYERS,
}

# The 17-column enrollment detail, in published order.
DETAIL_COLUMNS = (
    "_id", "batchid", "plan", "converteddate", "name", "net_amount", "coupondiscount",
    "couponcode", "couponid", "donationamount", "Exam_2", "order_type", "batch_eligibility",
    "startdate", "ADD_ON_STORE", "leader_fin", "type_2",
)

_DETAIL_TYPES = {
    "converteddate": DATE, "startdate": DATE,
    "net_amount": MONEY, "coupondiscount": MONEY, "donationamount": MONEY,
}


def detail_schema(addon_type: T.DataType = MONEY_SUM) -> T.StructType:
    """Detail schema; the add-on column is a sum (28,2) when enriched, (18,2) when loaded from tabs."""
    types = {**_DETAIL_TYPES, "ADD_ON_STORE": addon_type}
    return _struct(*[(c, types.get(c, S)) for c in DETAIL_COLUMNS])


DETAIL = detail_schema()
LOADED_DETAIL = detail_schema(MONEY)

DETAIL_AMOUNTS = ("net_amount", "coupondiscount", "donationamount", "ADD_ON_STORE")
DETAIL_DATES = ("converteddate", "startdate")
