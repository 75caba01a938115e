"""Order placement from a table of requests.

One request names a customer, a product and a courier and asks for one order,
one shipment and one priced line. Names are looked up exactly as stored;
each lookup table is first reduced to one row per name (with its match count),
so requests never fan out, and the joins on customer and product names are
salted because a popular product or busy customer may be named by a large
share of the requests.

A request is accepted or rejected whole; the first reason that applies wins:
``ambiguous_customer``, ``ambiguous_courier``, ``ambiguous_product``,
``unknown_product``, ``missing_discount`` (no discount row or NULL percent),
``constraint_violation`` (NULL date or quantity, status over 50 characters,
or a line total that does not fit ``decimal(18,2)``). An unknown customer or
courier is accepted with a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.keys import request_key
from shoplake.functions.money import line_total
from shoplake.operators.joins import hot_keys, salted_join
from shoplake.operators.stock import apply_moves
from shoplake.plans import reports
from shoplake.sources.tables import ORDER_ITEMS, SHIPMENTS, SHOP_ORDERS
from shoplake.sources.warehouse import Warehouse

ACCEPTED = "accepted"
STATUS_WIDTH = 50

RESOLVED_COLUMNS = (
    "request_id",
    "customer_id",
    "courier_id",
    "product_id",
    "discount_id",
    "unit_price",
    "discount_percent",
    "customer_matches",
    "courier_matches",
    "product_matches",
)

PLACED_COLUMNS = (
    "request_id",
    "order_id",
    "shipment_id",
    "order_item_id",
    "tracking_number",
    "customer_id",
    "courier_id",
    "product_id",
    "order_date",
    "shipment_date",
    "status",
    "quantity",
    "line_total",
)


# Columns a request takes from the single product matching its product name.
_PRODUCT_LOOKUP = ("product_id", "discount_id", "price", "inventory_id", "discount_percent")


def _single(matches: str, value) -> F.Column:
    return F.when(F.col(matches) == 1, value)


def _name_key(col: str, collation: str | None) -> F.Column:
    return F.collate(F.col(col), collation) if collation else F.col(col)


def _look_up(requests: DataFrame, names: DataFrame, key: str, stored: DataFrame | None = None) -> DataFrame:
    """``requests`` with their row of ``names``; busy names of ``stored`` requests are spread over several tasks.

    The keys of a stream can't be counted beforehand. Its micro-batches are of limited size, and
    adaptive execution splits their skewed partitions.
    """
    if requests.isStreaming:
        return requests.join(names, key, "left")
    return salted_join(requests, names, key, hot_keys(requests if stored is None else stored, key), "left")


def resolve(wh: Warehouse, requests: DataFrame, collation: str | None = None) -> DataFrame:
    """Adds the looked-up keys, unit price, percent and match counts to every request.

    Names match exactly by default. With a ``collation`` (e.g. ``'UTF8_LCASE_RTRIM'``, which
    ignores case and trailing spaces) names are compared and counted under that collation.
    """
    customers = wh.customers.groupBy(_name_key("customer_name", collation).alias("_customer_key")).agg(
        F.count("*").alias("customer_matches"), F.min("customer_id").alias("_customer")
    )
    couriers = wh.couriers.groupBy(_name_key("courier_name", collation).alias("_courier_key")).agg(
        F.count("*").alias("courier_matches"), F.min("courier_id").alias("_courier")
    )
    discounts = wh.products_discount.select("discount_id", "discount_percent").dropDuplicates(["discount_id"])
    # The discount percent joins the products (a dimension-sized join) before products are
    # reduced to one row per name, so requests need no row-level join on discount_id.
    products = (
        wh.products.join(discounts, "discount_id", "left")
        .groupBy(_name_key("product_name", collation).alias("_product_key"))
        .agg(
            F.count("*").alias("product_matches"),
            # Used only when exactly one product has the name; each minimum is then its value.
            *[F.min(c).alias(f"_product_{c}") for c in _PRODUCT_LOOKUP],
        )
    )
    keyed = requests.withColumns(
        {
            "_customer_key": _name_key("customer_name", collation),
            "_courier_key": _name_key("courier_name", collation),
            "_product_key": _name_key("product_name", collation),
        }
    )
    with_customers = _look_up(keyed, customers, "_customer_key")
    with_couriers = with_customers.join(couriers, "_courier_key", "left")
    return (
        _look_up(with_couriers, products, "_product_key", keyed)
        .withColumns(
            {
                "customer_matches": F.coalesce("customer_matches", F.lit(0)),
                "courier_matches": F.coalesce("courier_matches", F.lit(0)),
                "product_matches": F.coalesce("product_matches", F.lit(0)),
            }
        )
        .withColumns(
            {
                "customer_id": _single("customer_matches", F.col("_customer")),
                "courier_id": _single("courier_matches", F.col("_courier")),
                "product_id": _single("product_matches", F.col("_product_product_id")),
                "discount_id": _single("product_matches", F.col("_product_discount_id")),
                "unit_price": _single("product_matches", F.col("_product_price")),
                "inventory_id": _single("product_matches", F.col("_product_inventory_id")),
                "discount_percent": _single("product_matches", F.col("_product_discount_percent")),
            }
        )
        .drop(
            "_customer_key",
            "_courier_key",
            "_product_key",
            "_customer",
            "_courier",
            *[f"_product_{c}" for c in _PRODUCT_LOOKUP],
        )
    )


def resolve_order_requests(wh: Warehouse, requests: DataFrame, collation: str | None = None) -> DataFrame:
    """Keys, unit price, percent and match counts per request."""
    return resolve(wh, requests, collation).select(*RESOLVED_COLUMNS)


# Common table expressions that look up, price and assess every order request (ending in `assessed`).
ASSESSED_REQUESTS_CTE = """
WITH cu AS (SELECT customer_name, COUNT(*) AS n, MIN(customer_id) AS id FROM customers GROUP BY 1),
co AS (SELECT courier_name, COUNT(*) AS n, MIN(courier_id) AS id FROM couriers GROUP BY 1),
pr AS (SELECT product_name, COUNT(*) AS n, MIN(product_id) AS id, MIN(discount_id) AS did,
              MIN(price) AS price FROM products GROUP BY 1),
r AS (
  SELECT q.*, COALESCE(cu.n, 0) AS customer_matches, COALESCE(co.n, 0) AS courier_matches,
         COALESCE(pr.n, 0) AS product_matches,
         CASE WHEN cu.n = 1 THEN cu.id END AS customer_id, CASE WHEN co.n = 1 THEN co.id END AS courier_id,
         CASE WHEN pr.n = 1 THEN pr.id END AS product_id, CASE WHEN pr.n = 1 THEN pr.did END AS discount_id,
         CASE WHEN pr.n = 1 THEN pr.price END AS unit_price
  FROM order_requests q
  LEFT JOIN cu ON q.customer_name = cu.customer_name
  LEFT JOIN co ON q.courier_name = co.courier_name
  LEFT JOIN pr ON q.product_name = pr.product_name),
d AS (
  SELECT r.*, pd.discount_percent,
         TRY_CAST(CAST(r.quantity AS DECIMAL(38,0)) * r.unit_price * (100 - pd.discount_percent) * 0.01
                  AS DECIMAL(18,2)) AS line_total
  FROM r LEFT JOIN products_discount pd ON r.discount_id = pd.discount_id),
assessed AS (
  SELECT d.*, CASE
    WHEN customer_matches > 1 THEN 'ambiguous_customer'
    WHEN courier_matches > 1 THEN 'ambiguous_courier'
    WHEN product_matches > 1 THEN 'ambiguous_product'
    WHEN product_matches = 0 THEN 'unknown_product'
    WHEN discount_percent IS NULL THEN 'missing_discount'
    WHEN order_date IS NULL OR shipment_date IS NULL OR quantity IS NULL OR length(status) > 50
         OR line_total IS NULL THEN 'constraint_violation'
    ELSE 'accepted' END AS outcome
  FROM d)
"""

RESOLVE_ORDER_REQUESTS_SQL = (
    ASSESSED_REQUESTS_CTE
    + """SELECT request_id, customer_id, courier_id, product_id, discount_id, unit_price, discount_percent,
       customer_matches, courier_matches, product_matches FROM d"""
)


def price(resolved: DataFrame) -> DataFrame:
    """Adds ``line_total``: quantity × unit price less the percent, rounded once to cents."""
    return resolved.withColumn(
        "line_total", line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"))
    )


def price_order_requests(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """The priced line of every request (NULL when it cannot be priced)."""
    return price(resolve(wh, requests)).select("request_id", "line_total")


PRICE_ORDER_REQUESTS_SQL = ASSESSED_REQUESTS_CTE + "SELECT request_id, line_total FROM d"


def assess(wh: Warehouse, requests: DataFrame, collation: str | None = None) -> DataFrame:
    """Resolves and prices every request and adds ``outcome``: 'accepted' or the reject reason."""
    priced = price(resolve(wh, requests, collation))
    c = F.col
    outcome = (
        F.when(c("customer_matches") > 1, "ambiguous_customer")
        .when(c("courier_matches") > 1, "ambiguous_courier")
        .when(c("product_matches") > 1, "ambiguous_product")
        .when(c("product_matches") == 0, "unknown_product")
        .when(c("discount_percent").isNull(), "missing_discount")
        .when(
            c("order_date").isNull()
            | c("shipment_date").isNull()
            | c("quantity").isNull()
            | F.coalesce(F.char_length("status") > STATUS_WIDTH, F.lit(False))
            | c("line_total").isNull(),
            "constraint_violation",
        )
        .otherwise(ACCEPTED)
    )
    return priced.withColumn("outcome", outcome)


def with_new_keys(assessed: DataFrame, batch_id: str) -> DataFrame:
    """Adds the order, shipment, line and tracking keys an accepted request creates."""
    rid = F.col("request_id")
    return assessed.withColumns(
        {
            "order_id": request_key("order", batch_id, rid),
            "shipment_id": request_key("shipment", batch_id, rid),
            "order_item_id": request_key("order_item", batch_id, rid),
            "tracking_number": request_key("tracking", batch_id, rid),
        }
    )


def order_request_rejects(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """[request_id, reason] of every rejected request."""
    return (
        assess(wh, requests)
        .where(F.col("outcome") != ACCEPTED)
        .select("request_id", F.col("outcome").alias("reason"))
    )


ORDER_REQUEST_REJECTS_SQL = (
    ASSESSED_REQUESTS_CTE + "SELECT request_id, outcome AS reason FROM assessed WHERE outcome <> 'accepted'"
)


def reject_reason_summary(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Number of requests per outcome ('accepted' or a reject reason)."""
    return assess(wh, requests).groupBy("outcome").agg(F.count("*").alias("requests"))


REJECT_REASON_SUMMARY_SQL = ASSESSED_REQUESTS_CTE + "SELECT outcome, COUNT(*) AS requests FROM assessed GROUP BY 1"


def accepted_lines(assessed: DataFrame) -> DataFrame:
    """The new order line of every accepted request: [request_id, product_id, inventory_id, quantity, price]."""
    return assessed.where(F.col("outcome") == ACCEPTED).select(
        "request_id", "product_id", "inventory_id", "quantity", F.col("line_total").alias("price")
    )


def stock_after_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Stock snapshot after the new ``lines`` apply one at a time in request_id order.

    Each line carries its product's ``inventory_id`` from the lookup, so no further join with
    the products is needed; lines whose stock row does not exist change nothing.
    """
    return apply_moves(
        wh.inventory,
        lines.where(F.col("inventory_id").isNotNull()),
        key="inventory_id",
        level="stock_quantity",
        order_by=[F.col("request_id")],
    )


def stock_after_requests(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Stock snapshot after placing every request (only the accepted requests' lines apply)."""
    return stock_after_lines(wh, accepted_lines(assess(wh, requests)))


def product_revenue_after_requests(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Revenue per product name over the existing lines plus one new line per accepted request."""
    new_lines = accepted_lines(assess(wh, requests)).select("product_id", "quantity", "price")
    items = wh.order_items.select("product_id", "quantity", "price").unionByName(new_lines)
    return reports.product_revenue(wh, items)


PRODUCT_REVENUE_AFTER_REQUESTS_SQL = (
    ASSESSED_REQUESTS_CTE
    + """, lines AS (
  SELECT product_id, quantity, price FROM order_items
  UNION ALL SELECT product_id, quantity, line_total FROM assessed WHERE outcome = 'accepted')
SELECT p.product_name, SUM(l.quantity) AS total_quantity_sold, SUM(l.price) AS total_revenue
FROM products p JOIN lines l ON p.product_id = l.product_id
GROUP BY p.product_name"""
)


def place_orders(
    spark: SparkSession, wh: Warehouse, requests: DataFrame, batch_id: str, out_dir: str
) -> DataFrame:
    """Places a batch of requests and stores everything it writes under ``out_dir``.

    Writes, each to its own folder: the assessed requests (written once, then every other output
    reads them back, so lookups run once), the new ``shop_orders``, ``shipments`` and
    ``order_items`` rows, the ``rejects`` with their reason, and the new ``inventory`` snapshot
    with the accepted lines applied in request_id order. Keys derive from ``batch_id`` and the
    request id, so retrying a batch reproduces them. Returns the accepted requests as stored.
    """
    with_new_keys(assess(wh, requests), batch_id).write.parquet(f"{out_dir}/assessed")
    assessed = spark.read.parquet(f"{out_dir}/assessed")
    accepted = assessed.where(F.col("outcome") == ACCEPTED)
    write_order_rows(accepted, out_dir)
    assessed.where(F.col("outcome") != ACCEPTED).select(
        "request_id", F.col("outcome").alias("reason")
    ).write.parquet(f"{out_dir}/rejects")
    stock_after_lines(wh, accepted_lines(assessed)).write.parquet(f"{out_dir}/inventory")
    return accepted.select(*PLACED_COLUMNS)


def after_placement(spark: SparkSession, wh: Warehouse, out_dir: str) -> Warehouse:
    """The warehouse with the orders, shipments, lines and stock that :func:`place_orders` stored in ``out_dir``."""
    new = {s.name: spark.read.schema(s.schema).parquet(f"{out_dir}/{s.name}") for s in (SHOP_ORDERS, SHIPMENTS, ORDER_ITEMS)}
    stock = spark.read.schema(wh.inventory.schema).parquet(f"{out_dir}/inventory")
    return wh.with_appended(**new).with_tables(inventory=stock)


def write_order_rows(accepted: DataFrame, out_dir: str) -> None:
    """Writes the order, shipment and line rows of accepted, keyed requests."""
    accepted.select(
        F.col("order_id"), F.col("customer_id"), F.col("order_date")
    ).select(*SHOP_ORDERS.columns).write.parquet(f"{out_dir}/shop_orders")
    accepted.select(
        "shipment_id", "order_id", "shipment_date", "courier_id", "tracking_number", "status"
    ).select(*SHIPMENTS.columns).write.parquet(f"{out_dir}/shipments")
    accepted.select(
        "order_item_id", "order_id", "product_id", "quantity", F.col("line_total").alias("price")
    ).select(*ORDER_ITEMS.columns).write.parquet(f"{out_dir}/order_items")
