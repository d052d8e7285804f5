"""Schemas of the offer shape, the raw landing layer and the warehouse tables."""

from pyspark.sql import types as T

OFFER_FIELDS = [
    "external_id", "name", "category", "brand", "source",
    "price", "currency", "availability", "url",
]

OFFER = T.StructType([
    T.StructField("external_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("availability", T.BooleanType()),
    T.StructField("url", T.StringType()),
])

# One landed collector file: an envelope around the records of one run.
SNAPSHOT_ENVELOPE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("collected_at", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_count", T.LongType()),
    T.StructField("records", T.ArrayType(OFFER)),
])

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(18, 8)

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

PRICES = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("price_rub", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("availability", T.BooleanType()),
    T.StructField("raw_payload", T.StringType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("history_date", T.DateType()),
    T.StructField("min_price", MONEY),
    T.StructField("max_price", MONEY),
    T.StructField("avg_price", MONEY),
    T.StructField("availability_status", T.StringType()),
    T.StructField("observations_count", T.LongType()),
])

INGESTION_LOG = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

CURRENCY_RATES = T.StructType([
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("rate", RATE),
    T.StructField("rate_date", T.DateType()),
])

# Warehouse column limits, as characters.
NAME_MAX = 512
SOURCE_MAX = 64
TEXT_MAX = 128
CURRENCY_MAX = 8
# Prices are stored as DECIMAL(12,2): absolute values must stay below 10^10.
PRICE_LIMIT = 10_000_000_000
