"""Tests that compare every query expressible in SQL with its DuckDB reference query."""

import pytest

from ordersift.cleansing import queries as cleansing
from ordersift.cleansing import sql as cleansing_sql
from ordersift.history import queries as history
from ordersift.history import sql as history_sql
from ordersift.matching import queries as matching
from ordersift.matching import sql as matching_sql
from ordersift.models import queries as models
from ordersift.models import sql as models_sql
from ordersift.plans import queries as plans
from ordersift.plans import sql as plans_sql
from ordersift.quality import queries as quality
from ordersift.quality import sql as quality_sql
from ordersift.reports import queries as reports
from ordersift.reports import sql as reports_sql
from ordersift.sources import queries as sources
from ordersift.sources import sql as sources_sql
from ordersift.uploads import queries as uploads
from ordersift.uploads import sql as uploads_sql
from tests.compare import assert_matches_sql, fetch_rows

STATEMENTS = {
    cleansing.clean_orders: cleansing_sql.CLEAN_ORDERS,
    cleansing.dedup_exact: cleansing_sql.DISTINCT_RAW_ROWS,
    cleansing.normalize_text: cleansing_sql.NORMALIZED_TEXT,
    cleansing.normalize_dates: cleansing_sql.NORMALIZED_DATES,
    cleansing.cast_numbers: cleansing_sql.CAST_NUMBERS,
    cleansing.validate_email: cleansing_sql.EMAIL_VALIDATION_RESULTS,
    cleansing.evolve_schema: cleansing_sql.COMBINED_SOURCES,
    cleansing.cleanse_two_sources: cleansing_sql.COMBINED_SOURCES_CLEANED,
    cleansing.trim_strings: cleansing_sql.TRIMMED_STRINGS,
    cleansing.nullify_sentinels: cleansing_sql.NULLED_SENTINELS,
    cleansing.title_case: cleansing_sql.TITLE_CASED,
    cleansing.lower_case: cleansing_sql.LOWER_CASED,
    cleansing.cast_integer: cleansing_sql.CAST_QUANTITIES,
    cleansing.cast_double: cleansing_sql.CAST_PRICES,
    cleansing.derive_total: cleansing_sql.RECOMPUTED_TOTALS,
    cleansing.add_audit_columns: cleansing_sql.RESTAMPED_ORDERS,
    cleansing.require_fields: cleansing_sql.ROWS_WITH_REQUIRED_FIELDS,
    cleansing.filter_range: cleansing_sql.QUANTITIES_IN_RANGE,
    cleansing.filter_positive: cleansing_sql.POSITIVE_PRICES,
    quality.quality_funnel: quality_sql.QUALITY_FUNNEL,
    quality.run_summary: quality_sql.RUN_SUMMARY,
    quality.rule_violation_counts: quality_sql.RULE_VIOLATION_COUNTS,
    quality.repair_counts: quality_sql.REPAIR_COUNTS,
    quality.rejected_revenue: quality_sql.REJECTED_REVENUE,
    quality.file_quality_scorecard: quality_sql.FILE_QUALITY_SCORECARD,
    quality.daily_reject_rates: quality_sql.DAILY_REJECT_RATES,
    quality.date_format_usage: quality_sql.DATE_FORMAT_USAGE,
    quality.recover_month_first_dates: quality_sql.MONTH_FIRST_DATES,
    quality.reject_resolutions: quality_sql.REJECT_RESOLUTIONS,
    quality.repair_rejects: quality_sql.REPAIRED_REJECTS,
    quality.uploader_quality: quality_sql.UPLOADER_QUALITY,
    quality.reconcile_arrivals: quality_sql.RECONCILED_ARRIVALS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.audit_clean_table: quality_sql.PUBLISHED_RULE_VIOLATIONS,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    uploads.read_csv_by_header: uploads_sql.ROWS_BY_HEADER,
    uploads.audit_csv_files: uploads_sql.FILE_AUDIT,
    uploads.discover_file_schemas: uploads_sql.FILE_SCHEMAS,
    uploads.schema_change_log: uploads_sql.SCHEMA_CHANGE_LOG,
    uploads.order_fulfilment: uploads_sql.FULFILMENT_BY_COUNTRY,
    history.latest_order_versions: history_sql.LATEST_ORDER_VERSIONS,
    history.order_status_history: history_sql.ORDER_STATUS_HISTORY,
    history.refresh_changes: history_sql.REFRESH_CHANGES,
    history.conflicting_order_ids: history_sql.CONFLICTING_ORDER_IDS,
    history.arrival_lag: history_sql.ARRIVAL_LAG,
    history.open_order_backlog: history_sql.OPEN_ORDER_BACKLOG,
    reports.count_orders: reports_sql.ORDER_COUNT,
    reports.revenue_by_status: reports_sql.REVENUE_BY_STATUS,
    reports.orders_by_country: reports_sql.ORDERS_BY_COUNTRY,
    reports.top_countries: reports_sql.TOP_COUNTRIES,
    reports.lookup_customer: reports_sql.SINGLE_CUSTOMER_ORDERS,
    reports.preview_orders: reports_sql.FIRST_ORDERS,
    reports.revenue_cube: reports_sql.REVENUE_CUBE,
    reports.daily_revenue_trend: reports_sql.DAILY_REVENUE_TREND,
    reports.top_products_by_country: reports_sql.TOP_PRODUCTS_BY_COUNTRY,
    reports.customer_summary: reports_sql.CUSTOMER_SUMMARY,
    reports.customer_cohorts: reports_sql.CUSTOMER_COHORTS,
    matching.similar_customer_names: matching_sql.SIMILAR_CUSTOMER_NAMES,
    matching.link_customer_names: matching_sql.LINKED_CUSTOMER_NAMES,
    matching.group_product_spellings: matching_sql.PRODUCT_SPELLING_GROUPS,
    matching.reuploaded_files: matching_sql.REUPLOADED_FILES,
    models.fill_missing_country: models_sql.PROPOSED_COUNTRIES,
    sources.write_partitioned: sources_sql.PUBLISHED_ARCHIVE,
    sources.read_status_partition: sources_sql.CHOSEN_STATUSES,
    sources.export_result: sources_sql.CUSTOMER_PRODUCT_SALES,
    plans.crawl_clean_table: plans_sql.PUBLISHED_COLUMN_FILL,
    plans.publish_order_reports: plans_sql.STANDARD_REPORT_SUMMARY,
    plans.query_clean: plans_sql.COMPLETED_SALES_BY_PRODUCT,
    plans.quarantine_rejects: plans_sql.QUARANTINED_ROWS,
    plans.backfill_old_runs: plans_sql.ARCHIVE_AFTER_BACKFILL,
    plans.erase_customer: plans_sql.ERASURE_RECEIPT,
    plans.upsert_orders: plans_sql.ARCHIVE_AFTER_UPSERT,
}

ALWAYS_NONEMPTY_QUERIES = [
    quality.quality_funnel,
    quality.run_summary,
    quality.rule_violation_counts,
    quality.repair_counts,
    quality.rejected_revenue,
    quality.column_profile,
    plans.crawl_clean_table,
    plans.publish_order_reports,
]


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)


@pytest.mark.parametrize("query", ALWAYS_NONEMPTY_QUERIES)
def test_empty_input_returns_zero_counts(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), STATEMENTS[query], empty_dir)


@pytest.mark.parametrize(
    "query",
    [reports.revenue_by_status, reports.orders_by_country, reports.preview_orders],
)
def test_report_sort_order_matches_reference_sql(spark, odd_dir, query):
    expected = fetch_rows(STATEMENTS[query], odd_dir)
    assert [row[:2] for row in query(spark, odd_dir).collect()] == [
        row[:2] for row in expected
    ]
