"""Builders for small test inputs. All names and addresses in the tests are synthetic."""

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersift.schema import (
    FEED_SCHEMA,
    NOTICE_SCHEMA,
    ORDER_COLUMNS,
    PUBLISHED_SCHEMA,
    RAW_SCHEMA,
)

HEADER = ",".join(ORDER_COLUMNS)
START_TIME = datetime(2025, 3, 9)

_VALID_ORDER = {
    "order_id": "1",
    "customer_name": "Ann Lee",
    "email": "ann@shop.example",
    "order_date": "2025-03-05",
    "product": "Lamp",
    "quantity": "2",
    "unit_price": "10.00",
    "country": "Veloria",
    "status": "pending",
}
_PUBLISHED_VALUES = {
    "quantity": 2,
    "unit_price": 10.0,
    "order_total": 20.0,
    "cleaned_at": "2025-01-01 00:00:00",
    "pipeline_version": "0.9.0",
}


def at_minute(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a local DataFrame that can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_order(**overrides) -> dict:
    """Build a raw order from valid defaults and the given overrides."""
    return _VALID_ORDER | overrides


def raw_orders(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_df(spark, RAW_SCHEMA, orders)


def feed(
    spark: SparkSession, *orders: dict, at: float = 0, key: str | None = None
) -> DataFrame:
    """Build feed rows for one file that landed at minute ``at``. Each order can override its source metadata."""
    metadata = {"object_key": key or f"raw/orders/{at}.csv", "landed_at": at_minute(at)}
    return make_df(
        spark,
        FEED_SCHEMA,
        (metadata | {"line_no": n} | order for n, order in enumerate(orders, start=2)),
    )


def published(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build a DataFrame with one published order per dict of overrides."""
    return make_df(
        spark,
        PUBLISHED_SCHEMA,
        (_VALID_ORDER | _PUBLISHED_VALUES | row for row in row_overrides),
    )


def notices(
    spark: SparkSession,
    *uploads: tuple[str, float],
    uploader: str | None = "shop",
    event: str = "ObjectCreated:Put",
) -> DataFrame:
    """Build one arrival notice per (file name, minute) pair, with ``sent_at`` equal to the event time."""

    def make_notice(notice_id: int, file_name: str, at: float) -> dict:
        record = {
            "event_name": event,
            "object_key": f"raw/orders/{file_name}",
            "event_time": at_minute(at),
        }
        return {
            "notice_id": notice_id,
            "sent_at": at_minute(at),
            "records": [record | {"uploader": uploader}],
        }

    return make_df(
        spark,
        NOTICE_SCHEMA,
        (make_notice(notice_id, *upload) for notice_id, upload in enumerate(uploads)),
    )


def make_csv_line(**overrides) -> str:
    """Build an order CSV line from valid defaults and the given overrides."""
    return ",".join(make_order(**overrides).values())


def write_csv(path: Path, *lines: str, header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted(
        df.select(*columns or df.columns).collect(),
        key=lambda row: [(x is not None, x) for x in row],
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Evaluate a column expression on each string and return a mapping from input to result."""
    df = make_df(spark, "text string", ((text,) for text in texts)).repartition(1)
    return dict(df.select("text", expression(F.col("text"))).collect())
