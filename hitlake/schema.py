"""The session-hit data model.

A hit is one page or event hit of a visitor's visit. It travels as a JSON
message with 32 fields, sits in CSV exports as 32 text cells, and is stored in
the lake table with the declared types below plus ``timeOnSiteMinute``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 hit fields in their declared order, with their lake types.
HIT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("fullVisitorId", T.StringType()),
    ("channelGrouping", T.StringType()),
    ("time", T.TimestampType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("totalTransactionRevenue", T.DoubleType()),
    ("transactions", T.DoubleType()),
    ("timeOnSite", T.DoubleType()),
    ("pageviews", T.IntegerType()),
    ("sessionQualityDim", T.DoubleType()),
    ("date", T.DateType()),
    ("visitId", T.LongType()),
    ("type", T.StringType()),
    ("productRefundAmount", T.DoubleType()),
    ("productQuantity", T.DoubleType()),
    ("productPrice", T.LongType()),
    ("productRevenue", T.DoubleType()),
    ("productSKU", T.StringType()),
    ("v2ProductName", T.StringType()),
    ("v2ProductCategory", T.StringType()),
    ("productVariant", T.StringType()),
    ("currencyCode", T.StringType()),
    ("itemQuantity", T.DoubleType()),
    ("itemRevenue", T.DoubleType()),
    ("transactionRevenue", T.DoubleType()),
    ("transactionId", T.StringType()),
    ("pageTitle", T.StringType()),
    ("searchKeyword", T.StringType()),
    ("pagePathLevel1", T.StringType()),
    ("eCommerceAction_type", T.IntegerType()),
    ("eCommerceAction_step", T.IntegerType()),
    ("eCommerceAction_option", T.StringType()),
)

FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in HIT_FIELDS)
FIELD_TYPES: dict[str, T.DataType] = dict(HIT_FIELDS)
STRING_FIELDS: tuple[str, ...] = tuple(n for n, t in HIT_FIELDS if isinstance(t, T.StringType))
TYPED_FIELDS: tuple[str, ...] = tuple(n for n, t in HIT_FIELDS if not isinstance(t, T.StringType))

MINUTES_COLUMN = "timeOnSiteMinute"
LAKE_COLUMNS: tuple[str, ...] = FIELD_NAMES + (MINUTES_COLUMN,)

# Columns the four headline reports read.
REPORT_COLUMNS: tuple[str, ...] = ("fullVisitorId", "channelGrouping", "type", "v2ProductName")

PAGE = "PAGE"
PLACEHOLDER = "None"
TOPIC = "sessions"

HIT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HIT_FIELDS])
LAKE_SCHEMA = T.StructType(list(HIT_SCHEMA.fields) + [T.StructField(MINUTES_COLUMN, T.DoubleType(), True)])
# Every field as text: how a message or a CSV record carries a hit.
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in FIELD_NAMES])

# The columns a topic scan returns (Kafka's fixed source schema).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
