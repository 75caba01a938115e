"""Runnable jobs: each takes a Spark session and the folder holding the tables.

``root`` holds one Parquet dataset per table (``<root>/<table>.parquet``).
Jobs that store tables write below a new run folder inside the shared folder
named by ``spark.checkpoint.dir`` (see :mod:`shoplake.settings`) and return
what they stored, read back. Stream jobs read their input table as a file
stream, process everything present, and return the final result; with the
``output`` folder of an earlier run they go on where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import (
    approx,
    baskets,
    cancelling,
    catalog,
    facts,
    feeds,
    ingest,
    inventory,
    layout,
    names,
    ordering,
    people,
    publishing,
    quality,
    reports,
)
from shoplake.settings import run_folder
from shoplake.sources.tables import (
    CUSTOMER_REQUESTS_SCHEMA,
    ORDER_ITEMS,
    ORDER_REQUESTS_SCHEMA,
    SHIPMENTS,
    SHOP_ORDERS,
    STOCK_REQUESTS_SCHEMA,
)
from shoplake.sources.warehouse import Warehouse, read_customer_requests, read_feed, read_order_requests
from shoplake.streaming import aggregates, requests as request_streams, restock, tracking
from shoplake.streaming.tables import stream_table


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.load(spark, root)


def _stream(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    return stream_table(spark, f"{root.rstrip('/')}/{table}.parquet*", schema)


# ---------------------------------------------------------------------------
# Reports


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its category name (NULL when the category is missing)."""
    return reports.product_catalog(_wh(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and sales per product name, zero for names never sold."""
    return reports.product_sales(_wh(spark, root))


def product_sales_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and sales per product record, namesakes kept apart."""
    return reports.product_sales_by_id(_wh(spark, root))


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per sold product name, highest revenue first."""
    return reports.product_revenue(_wh(spark, root))


def customer_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders per customer name, for names with orders."""
    return reports.customer_order_counts(_wh(spark, root))


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer name, zero for names without order lines."""
    return reports.customer_revenue(_wh(spark, root))


def customer_revenue_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer record, zero when it has no lines."""
    return reports.customer_revenue_by_id(_wh(spark, root))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customer records that placed no order."""
    return reports.customers_without_orders(_wh(spark, root))


def top_categories(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Category names at the n highest sales totals (default 1), ties kept."""
    return reports.top_categories(_wh(spark, root), n)


def category_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sales and dense rank of every category name that sold anything."""
    return reports.category_sales_ranking(_wh(spark, root))


def category_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category name and month, line price times quantity as originally defined."""
    return reports.category_monthly_sales(_wh(spark, root))


def category_monthly_sales_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category name and month, summing line prices once."""
    return reports.category_monthly_sales_reconciled(_wh(spark, root))


def out_of_stock(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock row shows zero units."""
    return reports.out_of_stock(_wh(spark, root))


def stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Each product's remaining stock valued at its exact discounted unit price."""
    return reports.stock_value_report(_wh(spark, root))


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Product records that appear on no order line."""
    return reports.unsold_products(_wh(spark, root))


def stock_check(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product name and stock level, lowest stock first."""
    return reports.stock_check(_wh(spark, root))


def best_sellers(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Product names at the n highest distinct unit totals (default 3), ties kept."""
    return reports.best_sellers(_wh(spark, root), n)


def potential_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales so far plus remaining stock at the discounted price, per product row."""
    return reports.potential_revenue(_wh(spark, root))


def monthly_sales(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Sales per month of the calendar year of as_of (default today)."""
    return reports.monthly_sales(_wh(spark, root), as_of)


def monthly_sales_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Sales per calendar month over every year of orders."""
    return reports.monthly_sales_all_years(_wh(spark, root))


def top_couriers(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Courier names used for the most shipments (n highest counts, default 1), ties kept."""
    return reports.top_couriers(_wh(spark, root), n)


def courier_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Shipment counts and dense rank of every courier name, most used first."""
    return reports.courier_ranking(_wh(spark, root))


def orders_without_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have no shipment record."""
    return reports.orders_without_shipment(_wh(spark, root))


def city_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer city, NULL city a group of its own."""
    return reports.city_revenue(_wh(spark, root))


def city_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer city and product name."""
    return reports.city_product_revenue(_wh(spark, root))


def best_product_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Top-revenue product name in each customer city, ties kept."""
    return reports.best_product_per_city(_wh(spark, root))


def shipment_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to shipment per courier name."""
    return reports.shipment_lead_times(_wh(spark, root))


def discount_usage(spark: SparkSession, root: str) -> DataFrame:
    """Products, units sold and revenue per discount name."""
    return reports.discount_usage(_wh(spark, root))


# ---------------------------------------------------------------------------
# Exports and data quality


def order_line_facts(spark: SparkSession, root: str) -> DataFrame:
    """Writes the denormalized order-line fact table partitioned by order year; returns it."""
    return facts.write_order_line_facts(spark, _wh(spark, root), run_folder(spark, "order_line_facts"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue by month, category and city, with every subtotal."""
    return facts.sales_cube(_wh(spark, root))


def product_catalog_full(spark: SparkSession, root: str) -> DataFrame:
    """Catalog export with category, stock, discount and discounted unit price."""
    return facts.product_catalog_full(_wh(spark, root))


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Each customer with contact data and address."""
    return facts.customer_directory(_wh(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every declared key, NOT NULL and width rule."""
    return quality.check_constraints(_wh(spark, root))


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Writes valid and quarantined rows of every table; returns the quarantined keys and reasons."""
    return quality.quarantine_invalid_rows(spark, _wh(spark, root), run_folder(spark, "quarantine"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """NULL and dangling references for each implied parent-child link."""
    return quality.orphan_references(_wh(spark, root))


def ambiguous_names(spark: SparkSession, root: str) -> DataFrame:
    """Customer, product and courier names held by more than one row."""
    return quality.ambiguous_names(_wh(spark, root))


def deduplicate_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Writes the order lines with repeated exports removed; returns them."""
    return quality.deduplicate_order_items(spark, _wh(spark, root), run_folder(spark, "deduplicated_order_items"))


# ---------------------------------------------------------------------------
# Loading and onboarding


def load_warehouse(spark: SparkSession, root: str, database: str = "shop") -> DataFrame:
    """Loads the ten tables with their declared types into one database; returns row counts."""
    return ingest.load_warehouse(spark, root, run_folder(spark, "warehouse"), database)


def cluster_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the indexed tables sorted on their lookup keys; returns row counts."""
    return ingest.cluster_tables(spark, _wh(spark, root), run_folder(spark, "clustered"))


def tables_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Stores orders, lines and shipments by year, in buckets of their order; returns the rows of each table and year."""
    wh = layout.store_by_order(spark, _wh(spark, root), run_folder(spark, "tables_by_order"))
    return layout.rows_by_year(wh)


def register_couriers(spark: SparkSession, root: str) -> DataFrame:
    """Appends couriers named in order requests but missing from the table; returns them."""
    wh = _wh(spark, root)
    return ingest.register_couriers(
        spark, wh, read_order_requests(spark, root), run_folder(spark, "couriers")
    )


def add_customers(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Adds one customer and address per valid sign-up request; returns each request's status."""
    return ingest.add_customers(
        spark, read_customer_requests(spark, root), batch_id or root, run_folder(spark, "add_customers")
    )


# ---------------------------------------------------------------------------
# Order requests


def resolve_order_requests(spark: SparkSession, root: str) -> DataFrame:
    """Keys, unit price, percent and match counts of every order request."""
    return ordering.resolve_order_requests(_wh(spark, root), read_order_requests(spark, root))


def price_order_requests(spark: SparkSession, root: str) -> DataFrame:
    """The priced line of every order request."""
    return ordering.price_order_requests(_wh(spark, root), read_order_requests(spark, root))


def place_orders(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Places every order request, writing orders, shipments, lines, rejects and new stock; returns the placed rows."""
    return ordering.place_orders(
        spark, _wh(spark, root), read_order_requests(spark, root), batch_id or root, run_folder(spark, "place_orders")
    )


def order_request_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Writes the rejected order requests with their reason to a quarantine folder; returns them."""
    out = run_folder(spark, "order_request_rejects")
    ordering.order_request_rejects(_wh(spark, root), read_order_requests(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of order requests per outcome."""
    return ordering.reject_reason_summary(_wh(spark, root), read_order_requests(spark, root))


def stock_after_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stock snapshot after the accepted requests' lines apply in request order."""
    return ordering.stock_after_requests(_wh(spark, root), read_order_requests(spark, root))


def product_revenue_after_requests(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product name including the accepted requests' new lines."""
    return ordering.product_revenue_after_requests(_wh(spark, root), read_order_requests(spark, root))


# ---------------------------------------------------------------------------
# Stock


def apply_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Writes the stock snapshot after all order lines apply; returns it."""
    return inventory.write_inventory_snapshot(spark, _wh(spark, root), run_folder(spark, "inventory"))


def oversold_stock_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows whose ordered quantity exceeds the opening stock, with the shortfall."""
    return inventory.oversold_stock_rows(_wh(spark, root))


def out_of_stock_after_orders(spark: SparkSession, root: str) -> DataFrame:
    """Products at zero stock once all order lines apply."""
    return inventory.out_of_stock_after_orders(_wh(spark, root))


def potential_revenue_after_orders(spark: SparkSession, root: str) -> DataFrame:
    """Potential revenue with stock taken after all order lines apply."""
    return inventory.potential_revenue_after_orders(_wh(spark, root))


# ---------------------------------------------------------------------------
# Approximate reports


def approx_best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate heavy-hitter product names by units sold."""
    return approx.approx_best_sellers(spark, _wh(spark, root))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ordering customers per month."""
    return approx.approx_distinct_customers_by_month(_wh(spark, root))


def approx_distinct_products_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct products bought per customer city."""
    return approx.approx_distinct_products_by_city(_wh(spark, root))


def approx_customer_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per customer."""
    return approx.approx_customer_revenue_quantiles(_wh(spark, root))


# ---------------------------------------------------------------------------
# Streams


def stream_product_sales(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the order lines into running units and sales per product name."""
    folder = output or run_folder(spark, "stream_product_sales")
    aggregates.stream_product_sales(_stream(spark, root, "order_items", ORDER_ITEMS.schema), folder)
    return aggregates.product_sales_totals(spark, _wh(spark, root), folder)


def stream_monthly_sales(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the order lines into running sales per calendar month."""
    folder = output or run_folder(spark, "stream_monthly_sales")
    aggregates.stream_monthly_sales(_wh(spark, root), _stream(spark, root, "order_items", ORDER_ITEMS.schema), folder)
    return aggregates.monthly_sales_totals(spark, folder)


def stream_city_revenue(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the order lines into running revenue per customer city."""
    wh, folder = _wh(spark, root), output or run_folder(spark, "stream_city_revenue")
    aggregates.stream_city_revenue(wh, _stream(spark, root, "order_items", ORDER_ITEMS.schema), folder)
    return aggregates.city_revenue_totals(spark, wh, folder)


def stream_top_couriers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the shipments into a live leader board of courier names."""
    folder = output or run_folder(spark, "stream_top_couriers")
    aggregates.stream_courier_counts(_stream(spark, root, "shipments", SHIPMENTS.schema), folder)
    return aggregates.top_couriers_live(spark, _wh(spark, root), folder)


def stream_customer_order_counts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the orders into running order counts per customer name."""
    folder = output or run_folder(spark, "stream_customer_order_counts")
    aggregates.stream_customer_order_counts(_stream(spark, root, "shop_orders", SHOP_ORDERS.schema), folder)
    return aggregates.customer_order_count_totals(spark, _wh(spark, root), folder)


def stream_inventory(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the order lines into live levels of the stock rows they reach."""
    wh, folder = _wh(spark, root), output or run_folder(spark, "stream_inventory")
    aggregates.stream_inventory(wh, _stream(spark, root, "order_items", ORDER_ITEMS.schema), folder)
    return aggregates.live_stock_levels(spark, wh, folder)


def stream_out_of_stock(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the order lines, logging levels for out-of-stock alerts; returns products now at zero."""
    wh, folder = _wh(spark, root), output or run_folder(spark, "stream_out_of_stock")
    aggregates.stream_inventory(wh, _stream(spark, root, "order_items", ORDER_ITEMS.schema), folder, log_levels=True)
    return aggregates.live_out_of_stock(spark, wh, folder)


def stream_order_request_rejects(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the order requests, quarantining rejects; returns them."""
    folder = output or run_folder(spark, "stream_order_request_rejects")
    request_streams.stream_order_request_rejects(_wh(spark, root), _stream(spark, root, "order_requests", ORDER_REQUESTS_SCHEMA), folder)
    return request_streams.rejects(spark, folder)


def stream_place_orders(spark: SparkSession, root: str, batch_id: str | None = None, output: str | None = None) -> DataFrame:
    """Streams the order requests into orders, shipments, lines, rejects and stock; returns outcomes."""
    folder = output or run_folder(spark, "stream_place_orders")
    request_streams.stream_place_orders(_wh(spark, root), _stream(spark, root, "order_requests", ORDER_REQUESTS_SCHEMA), folder, batch_id or root)
    return request_streams.outcomes(spark, folder)


def stream_add_customers(spark: SparkSession, root: str, batch_id: str | None = None, output: str | None = None) -> DataFrame:
    """Streams the sign-up requests into customers and addresses; returns each status."""
    folder = output or run_folder(spark, "stream_add_customers")
    request_streams.stream_add_customers(_stream(spark, root, "customer_requests", CUSTOMER_REQUESTS_SCHEMA), folder, batch_id or root)
    return request_streams.statuses(spark, folder)


def restock_requests(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams the stock replenishments; returns the new level of every stock row they reach."""
    wh, folder = _wh(spark, root), output or run_folder(spark, "restock_requests")
    requests = _stream(spark, root, "stock_requests", STOCK_REQUESTS_SCHEMA)
    restock.stream_restock(wh, requests, folder, stored=read_feed(spark, root, "stock_requests"))
    return restock.restocked_levels(spark, wh, folder)


def stream_order_tracking(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Streams orders, lines and shipments side by side; returns the state of every order."""
    folder = output or run_folder(spark, "stream_order_tracking")
    tracking.stream_order_tracking(*(_stream(spark, root, t.name, t.schema) for t in (SHOP_ORDERS, ORDER_ITEMS, SHIPMENTS)), folder)
    return tracking.tracked_orders(spark, folder)


# ---------------------------------------------------------------------------
# Buying habits, catalog upkeep and whole feeds


def discount_bands(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and revenue per band of discount percent."""
    return baskets.discount_bands(_wh(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue by month of the first order and months since."""
    return baskets.customer_retention(_wh(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How often two product names are bought in the same order."""
    return baskets.products_bought_together(_wh(spark, root))


def consolidate_categories(spark: SparkSession, root: str) -> DataFrame:
    """Writes categories with one record per name and products that point to them; returns the merged names."""
    return catalog.consolidate_categories(spark, _wh(spark, root), run_folder(spark, "consolidate_categories"))


def add_products(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Adds a product with category, stock and discount per valid onboarding request; returns the stored values."""
    return ingest.add_products(spark, read_feed(spark, root, "product_requests"), batch_id or root, run_folder(spark, "add_products"))


def process_request_feeds(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Loads the product, sign-up and order requests; returns orders and revenue per customer name afterwards."""
    requests = [read_feed(spark, root, f"{kind}_requests") for kind in ("product", "customer", "order")]
    return feeds.customer_activity(feeds.load_requests(spark, _wh(spark, root), *requests, batch_id or root, run_folder(spark, "request_feeds")))


def _assessed_orders(spark: SparkSession, root: str, batch_id: str | None, folder: str) -> DataFrame:
    """The order requests with their outcome and the keys that placing them gives, stored below ``folder``."""
    assessed = ordering.assess(_wh(spark, root), read_order_requests(spark, root))
    ordering.with_new_keys(assessed, batch_id or root).write.parquet(f"{folder}/assessed")
    return spark.read.parquet(f"{folder}/assessed")


def cancel_orders(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Refunds the orders named in the cancel requests and restores their stock; returns each request's status."""
    wh, folder = _wh(spark, root), run_folder(spark, "cancel_orders")
    placed = _assessed_orders(spark, root, batch_id, folder)
    after = wh.with_tables(inventory=ordering.stock_after_lines(wh, ordering.accepted_lines(placed)))
    return cancelling.cancel_orders(spark, after, read_feed(spark, root, "cancel_requests"), placed, batch_id or root, folder)


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every order, cancellation and replenishment as a movement of its stock row, with the levels around it."""
    placed = _assessed_orders(spark, root, None, run_folder(spark, "stock_ledger"))
    return feeds.stock_ledger(_wh(spark, root), placed, read_feed(spark, root, "cancel_requests"), read_feed(spark, root, "stock_requests"))


# ---------------------------------------------------------------------------
# Clean names and people, and the nightly reports


def suggest_names(spark: SparkSession, root: str) -> DataFrame:
    """Stored names that were probably meant by the unknown names in order requests."""
    return names.suggest_names(_wh(spark, root), read_order_requests(spark, root))


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    """Writes customers with one record per person and orders that point to them; returns who became whom."""
    return people.merge_customers(spark, _wh(spark, root), run_folder(spark, "merge_customers"))


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stores fifteen reports as tables in place of the earlier ones; returns their row counts."""
    return publishing.publish_reports(spark, _wh(spark, root), run_folder(spark, "publish_reports"))
