"""Column names and schemas of the order feed, from landing to publication."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of an order file, in their standard order.
ORDER_COLUMNS = (
    "order_id",
    "customer_name",
    "email",
    "order_date",
    "product",
    "quantity",
    "unit_price",
    "country",
    "status",
)

# Source file and line number uniquely identify a feed row. Arrival order sorts by landing time, then by these.
ORIGIN_COLUMNS = ("object_key", "line_no")
ARRIVAL_ORDER = ("landed_at", *ORIGIN_COLUMNS)

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in ORDER_COLUMNS])

FEED_SCHEMA = StructType(
    [
        *RAW_SCHEMA,
        StructField("object_key", StringType()),
        StructField("line_no", IntegerType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

CLEAN_COLUMNS = (*ORDER_COLUMNS, "order_total", "cleaned_at", "pipeline_version")

_NUMBER_TYPES = {
    "quantity": IntegerType(),
    "unit_price": DoubleType(),
    "order_total": DoubleType(),
}

# Published data is partitioned by status, so status is read back as the last column.
PUBLISHED_COLUMNS = (*(name for name in CLEAN_COLUMNS if name != "status"), "status")
PUBLISHED_SCHEMA = StructType(
    [
        StructField(name, _NUMBER_TYPES.get(name, StringType()))
        for name in PUBLISHED_COLUMNS
    ]
)

_NOTICE_RECORD = StructType(
    [
        StructField("event_name", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("object_key", StringType()),
        StructField("size_bytes", LongType()),
        StructField("uploader", StringType()),
    ]
)

NOTICE_SCHEMA = StructType(
    [
        StructField("notice_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("records", ArrayType(_NOTICE_RECORD)),
    ]
)

# The fixed schema of Spark's binaryFile source, which lists files without opening them unless content is selected.
FILE_LISTING_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
