"""Every job by name, for running them from the command line or a scheduler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopframe.plans import accounts, behaviour, changes, constraints, listings, orders, reports, sales, sales_schema
from shopframe.sources import catalog, layout
from shopframe.streaming import sales_stream

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (sales, sales_schema, behaviour, orders, listings, constraints, changes, accounts, reports, catalog, layout, sales_stream)

# Functions of (spark, data_dir) that are jobs, by module.
_NAMES = {
    sales: [
        "sales_in_region", "sales_in_category", "sales_above", "sales_at_loss", "sales_in_period",
        "sales_preview", "total_records", "category_sales", "region_average_sales", "segment_line_count",
        "category_quantity", "monthly_sales", "repeated_order_ids", "sales_null_checks",
        "sales_validation_summary", "top_products_by_sales", "top_customers_by_sales", "top_cities_by_profit",
        "top_products_by_profit", "top_categories_by_sales", "monthly_sales_trend",
    ],
    sales_schema: ["sales_to_order_schema"],
    behaviour: ["customer_retention", "customer_value_segments", "products_bought_together"],
    orders: [
        "customers_scan", "customer_names", "distinct_categories", "orders_delivered",
        "products_category_above", "customers_joined_in_state", "orders_active_in_period", "orders_on_date",
        "customers_joined_year", "customers_joined_range", "total_orders", "delivered_revenue",
        "category_average_price", "status_summary", "category_price_range", "expensive_categories",
        "price_tiers", "delivery_split", "orders_with_customers", "customer_orders_left",
        "customer_orders_right", "customer_orders_full", "customer_orders_union", "order_item_details",
    ],
    listings: [
        "table_shape", "column_profile", "missing_counts", "listing_profile_report", "describe_numeric",
        "describe_numeric_approx", "describe_rating", "coerce_prices", "fill_missing", "duplicate_row_count",
        "drop_duplicate_rows", "clean_listings", "price_difference", "popularity_metric", "feature_preview",
        "rating_price_preview", "top_categories", "rating_histogram", "price_box_stats",
        "price_box_stats_approx", "price_outliers", "listing_analysis", "category_market_report",
    ],
    constraints: [
        "primary_key_audit", "unique_violations", "not_null_violations", "check_violations",
        "foreign_key_violations", "order_schema_load",
    ],
    changes: [
        "order_batch_apply", "order_batches_resume", "customer_checked_insert", "stock_update",
        "customer_insert_outcomes", "order_batch_next_orders", "order_batch_next_items", "order_batch_next_products",
        "order_batch_next_tables",
    ],
    accounts: ["store_changes_run", "customer_account_merge"],
    reports: ["sales_analysis_report", "order_schema_report"],
    catalog: ["sales_import", "table_inventory"],
    layout: ["orders_date_layout"],
    sales_stream: ["sales_stream_ingest", "sales_stream_monthly"],
}

JOBS: dict[str, Job] = {name: getattr(module, name) for module in _MODULES for name in _NAMES[module]}
