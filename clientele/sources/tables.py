"""Readers for the landed customer-marketing tables.

Four tables arrive from source systems:

* ``customer_records`` - raw customer rows, one per delivered version, dirty;
* ``record_batches`` - the manifest of delivered batch files;
* ``markets`` - country reference data;
* ``campaigns`` - campaign reference data.

Readers only declare what is read; Catalyst prunes columns and pushes
filters into the Parquet scan, so callers select what they need later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spend per product group, in the order the source delivers them.
PRODUCT_COLUMNS = ["mnt_wines", "mnt_fruits", "mnt_meat", "mnt_fish", "mnt_sweets", "mnt_gold"]
PRODUCT_NAMES = ["wines", "fruits", "meat", "fish", "sweets", "gold"]

# The four purchase channels; web visits are tracked next to them but are
# not a purchase channel.
CHANNEL_COLUMNS = ["num_deals", "num_web", "num_catalog", "num_store"]
CHANNEL_NAMES = ["deals", "web", "catalog", "store"]
PURCHASE_COLUMNS = CHANNEL_COLUMNS + ["num_web_visits"]

# Campaign acceptance flags in source column order (campaigns 3, 4, 5, 1, 2).
CAMPAIGN_FLAGS = ["accepted_cmp3", "accepted_cmp4", "accepted_cmp5", "accepted_cmp1",
                  "accepted_cmp2"]
CAMPAIGN_FLAGS_BY_NUMBER = ["accepted_cmp1", "accepted_cmp2", "accepted_cmp3",
                            "accepted_cmp4", "accepted_cmp5"]
OTHER_FLAGS = ["response", "complain"]
TEXT_COLUMNS = ["education", "marital_status", "country"]

RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("year_birth", T.LongType()),
    T.StructField("education", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("income", T.StringType()),
    T.StructField("dt_customer", T.StringType()),
    T.StructField("recency", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in PRODUCT_COLUMNS],
    *[T.StructField(c, T.LongType()) for c in PURCHASE_COLUMNS],
    *[T.StructField(c, T.IntegerType()) for c in CAMPAIGN_FLAGS],
    *[T.StructField(c, T.IntegerType()) for c in OTHER_FLAGS],
    T.StructField("country", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])
RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()
# Every column that describes a record version; batch_id only says where a
# copy of it arrived, so two rows equal on these are the same record.
RECORD_VALUE_COLUMNS = [c for c in RECORD_COLUMNS if c != "batch_id"]

BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("date_format", T.StringType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("load_note", T.StringType()),
])

MARKET_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("currency_code", T.StringType()),
])

CAMPAIGN_SCHEMA = T.StructType([
    T.StructField("campaign_no", T.IntegerType()),
    T.StructField("flag_column", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("launched_on", T.DateType()),
])

SCHEMAS = {
    "customer_records": RECORD_SCHEMA,
    "record_batches": BATCH_SCHEMA,
    "markets": MARKET_SCHEMA,
    "campaigns": CAMPAIGN_SCHEMA,
}


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table and conform it to its declared schema.

    Columns are selected by name and cast to the declared type, so a source
    that widens a type or reorders columns still yields the same frame.
    """
    df = spark.read.parquet(table_location(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_records")


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_batches")


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")
