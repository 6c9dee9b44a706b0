"""Generate small test tables of edge-case rows. All names, addresses and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordersift.schema import (
    CLEAN_COLUMNS,
    FEED_SCHEMA,
    NOTICE_SCHEMA,
    ORDER_COLUMNS,
    PUBLISHED_SCHEMA,
)

NAN, INFINITY = float("nan"), float("inf")

_VALID_VALUES = {
    "order_id": [str(number) for number in range(40)] + ["007", "hot"] * 12,
    "customer_name": [
        "Ann Lee",
        "ann lee",
        "Anne Lee",
        "o'neil-MOSS",
        "éMILE  Zø",
        "иван",
        "ブラ 🎁",
    ],
    "email": [None, "ann@shop.example", "ANN@SHOP.EXAMPLE", "a..b@-.test", "x%+_@y.zz"],
    "order_date": [
        "2025-03-05",
        "5/3/2025",
        "2025/3/5",
        "may 5 2025",
        "MARCH\t 5 2025",
        "29-02-2024",
        "2099-12-31",
    ],
    "product": [
        "Lamp",
        "lamp",
        'Mirror 18", round',
        "Back\\slash\\",
        "Two\nlines",
        "Cr\r\nlf",
        "#tag",
        "x" * 5000,
    ],
    "quantity": ["1", "2", "2.9", "+3", "10000", "\t4\n", "0005."],
    "unit_price": ["9.99", "1.005", ".5", "1e2", "5d", "7F", "2.675", "123456.785"],
    "country": ["URV", "urv", "côte d'ombrel", "Tarvel, republic OF"],
    "status": [
        None,
        "",
        " ",
        "pending",
        "PENDING",
        "shipped",
        "completed",
        "01",
        "a/b",
        "50%25 = x",
        "über+:",
    ],
}
_MISSING_VALUES = [None, "", "  ", "NULL", " null ", "\t"]
_INVALID_VALUES = {
    "order_id": [" "],
    "customer_name": ["null null"],
    "email": ["ann@", "ann@shop.example\n", "é@shop.example", "a@b.c", "a@@b.cc"],
    "order_date": [
        "03/25/2025",
        "5/3/25",
        "2025-02-29",
        "0000-01-01",
        "2025-004-11",
        "Sept 9 2025",
        "2025-03/05",
    ],
    "product": ["\ufeffLamp"],
    "quantity": [
        "0",
        "-1",
        "10001",
        "1e2",
        "1,200",
        ".5",
        "2147483647",
        "2147483648",
        "٣",
    ],
    "unit_price": [
        "0",
        "-0",
        "$5",
        "1,5",
        "nan",
        "-NaN",
        "+INF",
        "-Infinity",
        "1e300",
        "1e999",
    ],
    "country": ["urv "],
    "status": ["line\nbreak"],
}

_HEADER = ",".join(ORDER_COLUMNS)
_ROW = "1,Ann Lee,ann@shop.example,2025-03-05,Lamp,2,9.99,URV,pending"
_UPLOADS = {
    "raw/orders/a plain+100%.csv": [
        _HEADER,
        _ROW,
        _ROW,
        _HEADER,
        "",
        "  ",
        "2,short",
        f"{_ROW},too,long",
        ",,,",
    ],
    "raw/orders/b_marked.csv": [
        f"\ufeff{_HEADER}",
        _HEADER,
        '3,"Lee, Ann","",5/3/2025,"18\\", round",1,2,U"RV, x ',
    ],
    "raw/orders/c_late_header.txt": [
        "\ufeff ",
        "",
        _HEADER.upper().replace(",", ", "),
        "#4,Bo,,2025-1-2,Lamp,1,1,U,",
    ],
    "raw/orders/d_moved.CSV": [
        "status,order_id,,coupon_code,order_id,note,note",
        "shipped,5,x,SAVE,6,a,b",
        "01,7",
    ],
    "raw/orders/e_header_only.csv": [_HEADER],
    "raw/orders/f_blank.csv": ["", "   "],
    "raw/orders/g_semicolons.csv": [_HEADER.replace(",", ";"), _ROW.replace(",", ";")],
    "raw/orders/_hidden.csv": [
        _HEADER,
        "\t",
        _ROW.replace("Lamp", "Stool"),
        _ROW + "," * 21_000,
    ],
    "raw/orders/z [late].csv": [_HEADER, f"{_ROW}{'ly' * 2_500}"],
    "raw/orders/2025/nested.csv": [_HEADER, _ROW.replace("Lamp", "Desk")],
    "raw/typed/1.csv": [
        "i,b,d,t,f,s,none",
        "+2147483647,2147483648,1e3,2024-02-29,TRUE,NaN,",
        "-01,5,.5,,false, 1",
    ],
    "raw/typed/2.csv": ["b,i,d,t,new", "9223372036854775808,1.,7,2025-02-29,x"],
    "raw/shipments/1.csv": [
        "shipped_on,order_id",
        "9/3/2025, 1",
        "2025-03-20,1",
        ",#4",
        "2025-01-01,unknown",
    ],
    "raw/refunds/1.csv": [
        "refund_id,order_id,amount,approved",
        *["1,1,2.5,TRUE"] * 2,
        "2,1,2.5,true",
        "3,1,9,false",
    ],
    "tmp/other.csv": [_HEADER, _ROW],
    "loose.csv": ["x", "1"],
}

_SCHEMAS = {
    "raw_orders": to_arrow_schema(FEED_SCHEMA),
    "upload_lines": pa.schema(
        {"object_key": "string", "line_no": "int32", "line_text": "string"}
    ),
    "arrival_notices": to_arrow_schema(NOTICE_SCHEMA),
    "order_archive": pa.schema(
        [to_arrow_schema(PUBLISHED_SCHEMA).field(name) for name in CLEAN_COLUMNS]
    ),
    "reseller_orders": pa.schema(
        {
            name: "string"
            for name in (*ORDER_COLUMNS, "channel", "gift_note")
            if name != "email"
        }
        | {"order_id": "int64", "quantity": "int32"}
    ),
}


def _make_raw_order(rng: random.Random) -> dict:
    def sample_value(column: str) -> str | None:
        value = rng.choice(
            rng.choices(
                [_VALID_VALUES[column], _INVALID_VALUES[column], _MISSING_VALUES],
                [92, 5, 3],
            )[0]
        )
        return f" {value} " if value and rng.random() < 0.05 else value

    return {column: sample_value(column) for column in ORDER_COLUMNS}


def _make_feed(rng: random.Random) -> list[dict]:
    files = [
        [_make_raw_order(rng) for _ in range(rng.randint(1, 40))] for _ in range(40)
    ]
    files += [
        files[0][::-1] * 2,
        files[0],
        files[1][:-1],
        [files[2][0]] * 300,
        [dict.fromkeys(ORDER_COLUMNS)] * 2,
    ]
    # Several files share a timestamp, and one timestamp falls in the DST gap of some time zones.
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 7, 1),
        datetime(2025, 11, 1),
    ]
    timestamps += [
        datetime(2025, 1, 1) + timedelta(days=rng.randrange(365), microseconds=-1)
        for _ in range(25)
    ]
    rows = []
    for file_index, orders in enumerate(files):
        key = f"raw/orders/{rng.choice('aZé')}{file_index}.{rng.choice(['csv'] * 8 + ['CSV'])}"
        landed_at = rng.choice(timestamps)
        rows += [
            order | {"object_key": key, "line_no": line_no, "landed_at": landed_at}
            for line_no, order in enumerate(orders, start=2)
        ]
    return rng.sample(rows, len(rows))


def _make_notifications(rng: random.Random, feed: list[dict]) -> list[dict]:
    microsecond = timedelta(microseconds=1)
    notifications = []
    file_arrivals = sorted({(row["object_key"], row["landed_at"]) for row in feed})
    for notice_id in range(90):
        key, landed_at = rng.choice(file_arrivals)
        event_time = (
            datetime(2025, 3, 9)
            + timedelta(minutes=10 * rng.randrange(30))
            + rng.choice([0, 0, 1]) * microsecond
        )
        record = {
            "event_name": rng.choice(
                ["ObjectCreated:Put"] * 8 + ["ObjectRemoved:Delete", None]
            ),
            "event_time": rng.choice([event_time] * 9 + [None]),
            "object_key": rng.choice(
                [key] * 12 + ["raw/orders/never.csv", "tmp/x.csv", None]
            ),
            "uploader": rng.choice(["webshop", "webshop", None, ""]),
        }
        delay = rng.choice(
            [
                -microsecond,
                timedelta(0),
                timedelta(minutes=40),
                timedelta(hours=1),
                timedelta(hours=1) + microsecond,
            ]
        )
        records = rng.choice([[record]] * 8 + [[None, record, record], [], None])
        notifications.append(
            {"notice_id": notice_id, "sent_at": landed_at + delay, "records": records}
        )
    return notifications + notifications[:5]


def _make_archive(rng: random.Random) -> list[dict]:
    long_text = "Pasted text é" * 200
    choices = {
        "order_id": ["", "1", "007", "7", "hot", "hot", "old"],
        "customer_name": [
            "",
            "A",
            "B",
            "Ann",
            "Anne",
            " Ann",
            "An🎁",
            "Ilvara Tessomund",
            long_text,
            long_text[1:],
            '"\\\n,',
        ],
        "email": [None] * 30
        + ["", "BAD"]
        + [f"{number}@shop.example" for number in range(400)],
        "order_date": [
            "2024-12-31",
            "2025-01-01",
            "2024-12-25",
            "2024-02-29",
            "2023-02-29",
            "2023/1/2",
            "0001-01-01",
        ],
        "product": [
            "",
            "Lamp",
            "LAMP",
            "Lamps",
            "Ramps",
            "Desk",
            "Dësk ",
            long_text,
            long_text + "x",
            "a\r\nb",
            "NULL",
        ],
        "quantity": [1, 2, 0, -1, 10001, 2147483647],
        "unit_price": [9.99, 9.99, 10.5, 12.0, 999.0, 0.09, 0.0, -1.0, NAN, INFINITY],
        "country": [
            "Urv",
            "Urv",
            "URV",
            "",
            "Éstravie",
            *(f"Land {number}" for number in range(9)),
        ],
        "status": [
            None,
            "",
            "completed",
            "completed",
            "pending",
            "01",
            "shipped/partial",
            "backordered",
            "A%20b",
        ],
        "order_total": [9.99, 19.98, 10.51, 0.0, -3.5, 1234567.89],
        "cleaned_at": ["2024-01-01 00:00:00", "2025-01-01 00:00:00"],
        "pipeline_version": ["0.9.0", "1.0.0"],
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(300)
    ]
    for row in rows[60:]:
        row["email"] = None
    rows[0] |= {"order_total": NAN, "status": "test"}
    rows[1] |= {"order_total": INFINITY, "status": "only", "order_id": "hot"}
    return rows + rows[2:12]


def _make_reseller_orders(rng: random.Random) -> list[dict]:
    def make_reseller_fields() -> dict:
        return {
            "order_id": rng.choice([None, -5, 7, 2**63 - 1]),
            "quantity": rng.choice([None, 0, 1, 2, 3]),
            "channel": rng.choice([None, " Web ", "null"]),
            "gift_note": rng.choice([None, ' "Hi"\n🎁 ']),
        }

    rows = [_make_raw_order(rng) | make_reseller_fields() for _ in range(60)]
    return rows + rows[:10] + [row | {"channel": "shop"} for row in rows[:10]]


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write all five tables as Parquet files with no rows."""
    return _write_tables(output_dir, {})


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all five tables with nulls, duplicates, skewed keys, ties and malformed text."""
    rng = random.Random(seed)
    feed = _make_feed(rng)
    lines = [
        {"object_key": key, "line_no": line_no, "line_text": text}
        for key, texts in _UPLOADS.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    tables = {
        "raw_orders": feed,
        "upload_lines": rng.sample(lines, len(lines)),
        "arrival_notices": _make_notifications(rng, feed),
        "order_archive": _make_archive(rng),
        "reseller_orders": _make_reseller_orders(rng),
    }
    return _write_tables(output_dir, tables)
