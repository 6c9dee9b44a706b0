"""Small examples with hand-computed results that document the semantics of the reports."""

from datetime import date

from ordersift.history.versions import (
    latest_order_versions,
    order_status_history,
    refresh_changes,
)
from ordersift.matching.files import find_reuploaded_files
from ordersift.matching.names import group_product_spellings, link_customer_names
from ordersift.quality.date_formats import recover_month_first_dates
from ordersift.quality.landings import daily_reject_rates, uploader_quality
from ordersift.quality.rejects import reject_resolutions
from ordersift.quality.repairs import repair_rejects
from ordersift.uploads.fulfilment import summarize_fulfilment
from tests.builders import (
    HEADER,
    feed,
    make_df,
    make_csv_line,
    at_minute,
    notices,
    make_order,
    published,
    values,
)

MINUTES_PER_DAY = 24 * 60


def test_reuploaded_old_file_does_not_revert_order(spark):
    versions = [
        make_order(),
        make_order(quantity="3"),
        make_order(status="shipped"),
        make_order(),
        make_order(status="lost", quantity="0"),
    ]
    feed_df = feed(
        spark,
        *(
            version | {"landed_at": at_minute(minute)}
            for minute, version in enumerate(versions)
        )
    )
    assert values(
        latest_order_versions(feed_df), "status", "landed_at", "versions"
    ) == [("shipped", at_minute(2), 3)]
    assert values(order_status_history(feed_df)) == [
        ("1", 1, "pending", at_minute(0), at_minute(2)),
        ("1", 2, "shipped", at_minute(2), None),
    ]
    changes_df = refresh_changes(feed_df, since=at_minute(2))
    assert values(changes_df) == [
        ("1", "updated", "quantity,status", "pending", "shipped", 30.0, 20.0)
    ]


def test_daily_reject_rate_alerts_only_above_twice_the_four_week_baseline(spark):
    rejects_by_day = {0: 1, 28: 2, 56: 5, 85: 9}
    rows = (
        make_order(
            email="x" if row_index < reject_count else None,
            landed_at=at_minute(day * MINUTES_PER_DAY),
        )
        for day, reject_count in rejects_by_day.items()
        for row_index in range(10)
    )
    rates = values(
        daily_reject_rates(feed(spark, *rows)), "reject_rate", "baseline_rate", "alert"
    )
    assert rates == [
        (0.1, None, False),
        (0.2, 0.1, False),
        (0.5, 0.2, True),
        (0.9, None, False),
    ]


def test_month_first_parsing_requires_enough_unambiguous_dates_per_file(spark):
    unambiguous = ["3/25/2025", "3/26/2025", "3/27/2025"]
    files = {
        "month-first": [*unambiguous, "3/4/2025", "3/3/2025", "2025/3/4"],
        "too few": [*unambiguous[:2], "3/4/2025"],
    }
    feed_df = feed(
        spark,
        *(
            make_order(object_key=key, order_date=raw_date)
            for key, raw_dates in files.items()
            for raw_date in raw_dates
        )
    )
    assert values(
        recover_month_first_dates(feed_df), "object_key", "meant_date", "repair"
    ) == [
        ("month-first", date(2025, 3, 4), "corrected"),
        *(("month-first", date(2025, 3, day), "recovered") for day in (25, 26, 27)),
    ]


def test_reject_is_resolved_only_by_later_valid_row(spark):
    emails_by_order = {
        "resolved": ["x", None, "x"],
        "stale": [None, "x"],
        "missing": ["x"],
        "fine": [None],
    }
    feed_df = feed(
        spark,
        *(
            make_order(order_id=order_id, email=email)
            for order_id, emails in emails_by_order.items()
            for email in emails
        )
    )
    outcomes = values(reject_resolutions(feed_df), "order_id", "outcome")
    assert outcomes == [(name, name) for name in ("missing", "resolved", "stale")]


def test_repairs_only_unambiguous_formatting_errors(spark):
    # Deliberately malformed values, as (column, raw value, expected repair).
    repairable = [
        ("email", "ann at shop.example\t", "ann@shop.example"),
        ("email", "ann@@shop.example; bo@shop.example", "ann@shop.example"),
        ("email", "  ", None),
        ("order_date", "Sept 9, 2025 10:30:00", "Sep 9 2025"),
        ("order_date", "5.3.2025", "5/3/2025"),
        ("quantity", "1,200 pcs", "1200"),
        ("unit_price", "$1,5", "1.5"),
    ]
    unrepairable = [
        make_order(order_date="5/3/25"),
        make_order(unit_price="1,200"),
        make_order(unit_price="$5", quantity="-1"),
    ]
    feed_df = feed(
        spark,
        *(make_order(**{column: raw_value}) for column, raw_value, _ in repairable),
        *unrepairable
    )
    repaired = repair_rejects(feed_df).orderBy("line_no").collect()
    assert [(row.repaired_columns, row[row.repaired_columns]) for row in repaired] == [
        case[::2] for case in repairable
    ]


def test_shared_emails_link_customer_names_transitively(spark):
    name_email_pairs = [
        ("C", "1"),
        ("B", "1"),
        ("B", "2"),
        ("A", "2"),
        ("D", ""),
        ("E", ""),
        ("D", None),
        ("E", None),
    ]
    orders_df = published(
        spark,
        *({"customer_name": name, "email": email} for name, email in name_email_pairs)
    )
    assert values(link_customer_names(orders_df)) == [
        *((name, "A", 3) for name in "ABC"),
        ("D", "D", 1),
        ("E", "E", 1),
    ]


def test_product_spellings_map_to_most_frequent_in_cluster(spark):
    orders_df = published(
        spark,
        *(
            {"product": name}
            for name in ("LAMP", "Lamp", "Lamp", "Lamps", "ramps", "Desk")
        )
    )
    canonical = dict(
        values(group_product_spellings(orders_df), "product", "canonical_product")
    )
    assert canonical == dict.fromkeys(["LAMP", "Lamp", "Lamps", "ramps"], "Lamp") | {
        "Desk": "Desk"
    }


def test_reupload_is_detected_by_identical_row_set(spark):
    files = {"first": "12", "shuffled": "2112", "cut short": "1", "longer": "123"}
    feed_df = feed(
        spark,
        *(
            make_order(object_key=key, order_id=order_id)
            for key, ids in files.items()
            for order_id in ids
        )
    )
    assert values(find_reuploaded_files(feed_df)) == [("shuffled", "first", 2)]


def test_fulfilment_ignores_placeholder_dates_and_deduplicates_refunds(spark):
    orders = [
        *(make_csv_line(order_id=str(n)) for n in (1, 2, 3, 4)),
        make_csv_line(order_id="5", order_date="31/12/2099"),
    ]
    shipments = [
        "1,2025-03-07",
        "1,2025-04-01",
        "2,9/3/2025",
        "3,2025-12-24",
        "5,2025-03-06",
    ]
    refunds = [
        "7,1,4,true",
        " 7,1,4.00,TRUE",
        "8,2,9,true",
        "8,2,9,false",
        ",3,1,true",
        ",3,2,true",
    ]
    files = {
        "raw/orders/a.csv": [HEADER, *orders],
        "raw/shipments/a.csv": ["order_id,shipped_on", *shipments],
        "raw/refunds/a.csv": ["refund_id,order_id,amount,approved", *refunds],
    }
    lines = [
        (key, line_no, text)
        for key, file_lines in files.items()
        for line_no, text in enumerate(file_lines)
    ]
    (result,) = summarize_fulfilment(
        make_df(spark, "object_key string, line_no int, line_text string", lines)
    ).collect()
    assert result.asDict() == {
        "country": "Veloria",
        "orders": 5,
        "shipped_orders": 4,
        "shipped_before_ordered": 1,
        "days_to_ship": 4.0,
        "refunded_orders": 2,
        "revenue": 100.0,
        "refunded": 7.0,
        "net_revenue": 93.0,
    }


def test_file_is_attributed_to_first_non_null_uploader(spark):
    notified_df = feed(
        spark, make_order(), make_order(email="x"), key="raw/orders/a.csv"
    )
    unnotified_df = feed(spark, make_order(), make_order(order_id="2"), at=1)
    notifications_df = notices(spark, ("a.csv", 5)).union(
        notices(spark, ("a.csv", 6), uploader="later")
    )
    quality_df = uploader_quality(
        notified_df.union(unnotified_df),
        notifications_df.union(notices(spark, ("a.csv", 0), uploader=None)),
    )
    columns = (
        "uploader",
        "files",
        "raw_rows",
        "duplicate_rows",
        "email_rows",
        "clean_rows",
        "reject_rate",
    )
    assert values(quality_df, *columns) == [
        (None, 1, 2, 1, 0, 1, 0.0),
        ("shop", 1, 2, 0, 1, 1, 0.5),
    ]
