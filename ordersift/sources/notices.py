"""Filter object store event notifications for new order files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The key prefix and suffix of order files, and the event name prefixes. All are case-sensitive.
ORDERS_PREFIX = "raw/orders/"
ORDERS_SUFFIX = ".csv"
CREATED_EVENT_PREFIX = "ObjectCreated:"
REMOVED_EVENT_PREFIX = "ObjectRemoved:"


def is_watched(object_key: Column) -> Column:
    """Return whether a file with this key should trigger a run."""
    return object_key.startswith(ORDERS_PREFIX) & object_key.endswith(ORDERS_SUFFIX)


def explode_records(notices_df: DataFrame) -> DataFrame:
    """Explode notices into one row per record, with ``notice_id``, ``sent_at`` and a one-based ``record_no``.

    Supports batch and streaming DataFrames. Redelivered notices are not deduplicated.
    """
    exploded_df = notices_df.select(
        "notice_id", "sent_at", F.posexplode("records").alias("place", "record")
    )
    return exploded_df.select(
        "notice_id", "sent_at", (F.col("place") + 1).alias("record_no"), "record.*"
    )


def get_creation_events(notices_df: DataFrame) -> DataFrame:
    """Return the object creation events from ``explode_records``."""
    return explode_records(notices_df).filter(
        F.col("event_name").startswith(CREATED_EVENT_PREFIX)
    )


def get_trigger_events(notices_df: DataFrame) -> DataFrame:
    """Return the creation events for watched files."""
    return get_creation_events(notices_df).filter(is_watched(F.col("object_key")))
