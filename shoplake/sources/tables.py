"""Declared layout of the shop warehouse and its two request feeds.

Every table has a string key in its first column. The specs below carry the
declared column types, the NOT NULL columns, the maximum text widths (in
characters) and the lookup keys each table is clustered on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DateType()
_MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    not_null: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    sort_keys: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.schema.fieldNames()[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CATEGORIES = TableSpec(
    "categories",
    _schema(("category_id", _S), ("category_name", _S)),
    not_null=("category_id", "category_name"),
    widths={"category_name": 100},
    sort_keys=("category_name",),
)

PRODUCTS = TableSpec(
    "products",
    _schema(
        ("product_id", _S),
        ("product_name", _S),
        ("category_id", _S),
        ("inventory_id", _S),
        ("discount_id", _S),
        ("price", _MONEY),
    ),
    not_null=("product_id", "product_name", "price"),
    widths={"product_name": 100},
    sort_keys=("category_id", "product_name", "inventory_id", "discount_id"),
)

INVENTORY = TableSpec(
    "inventory",
    _schema(("inventory_id", _S), ("stock_quantity", _I)),
    not_null=("inventory_id", "stock_quantity"),
    sort_keys=("stock_quantity",),
)

PRODUCTS_DISCOUNT = TableSpec(
    "products_discount",
    _schema(
        ("discount_id", _S),
        ("discount_name", _S),
        ("discount_percent", _I),
        ("deleted_at", T.TimestampNTZType()),
    ),
    not_null=("discount_id",),
    widths={"discount_name": 100},
)

CUSTOMERS = TableSpec(
    "customers",
    _schema(
        ("customer_id", _S),
        ("customer_name", _S),
        ("email", _S),
        ("phone", _S),
        ("address_id", _S),
    ),
    not_null=("customer_id", "customer_name", "email"),
    widths={"customer_name": 100, "email": 100, "phone": 20},
    sort_keys=("customer_name",),
)

CUSTOMERS_ADDRESS = TableSpec(
    "customers_address",
    _schema(("address_id", _S), ("address_line", _S), ("city", _S), ("province", _S)),
    not_null=("address_id",),
    widths={"address_line": 255, "city": 100, "province": 20},
    sort_keys=("city", "province"),
)

COURIERS = TableSpec(
    "couriers",
    _schema(("courier_id", _S), ("courier_name", _S)),
    not_null=("courier_id", "courier_name"),
    widths={"courier_name": 50},
    sort_keys=("courier_name",),
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    _schema(("order_id", _S), ("customer_id", _S), ("order_date", _D)),
    not_null=("order_id", "order_date"),
    sort_keys=("customer_id", "order_date"),
)

SHIPMENTS = TableSpec(
    "shipments",
    _schema(
        ("shipment_id", _S),
        ("order_id", _S),
        ("shipment_date", _D),
        ("courier_id", _S),
        ("tracking_number", _S),
        ("status", _S),
    ),
    not_null=("shipment_id", "shipment_date"),
    widths={"status": 50},
    sort_keys=("order_id", "shipment_date", "courier_id", "status"),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _schema(
        ("order_item_id", _S),
        ("order_id", _S),
        ("product_id", _S),
        ("quantity", _I),
        ("price", _MONEY),
    ),
    not_null=("order_item_id", "quantity", "price"),
    sort_keys=("product_id", "order_id"),
)

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    CATEGORIES,
    PRODUCTS,
    INVENTORY,
    PRODUCTS_DISCOUNT,
    CUSTOMERS,
    CUSTOMERS_ADDRESS,
    COURIERS,
    SHOP_ORDERS,
    SHIPMENTS,
    ORDER_ITEMS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in WAREHOUSE_TABLES}

# One row per order placement call.
ORDER_REQUESTS_SCHEMA = _schema(
    ("request_id", T.LongType()),
    ("customer_name", _S),
    ("product_name", _S),
    ("courier_name", _S),
    ("order_date", _D),
    ("shipment_date", _D),
    ("status", _S),
    ("quantity", _I),
    ("received_at", T.TimestampNTZType()),
)

# One row per customer sign-up call.
CUSTOMER_REQUESTS_SCHEMA = _schema(
    ("request_id", T.LongType()),
    ("customer_name", _S),
    ("email", _S),
    ("phone", _S),
    ("address_line", _S),
    ("city", _S),
    ("province", _S),
    ("received_at", T.TimestampNTZType()),
)

# One row per product onboarding call.
PRODUCT_REQUESTS_SCHEMA = _schema(
    ("request_id", T.LongType()),
    ("product_name", _S),
    ("category_name", _S),
    ("price", _MONEY),
    ("quantity", _I),
    ("discount_name", _S),
    ("discount_percent", _I),
    ("deleted_at", T.TimestampNTZType()),
)

# One row per stock replenishment.
STOCK_REQUESTS_SCHEMA = _schema(
    ("request_id", T.LongType()),
    ("inventory_id", _S),
    ("quantity", _I),
    ("received_at", T.TimestampNTZType()),
)

# One row per cancelled or returned order; order_request_id is the request that placed it.
CANCEL_REQUESTS_SCHEMA = _schema(
    ("request_id", T.LongType()),
    ("order_request_id", T.LongType()),
    ("received_at", T.TimestampNTZType()),
)

FEEDS = {
    "order_requests": ORDER_REQUESTS_SCHEMA,
    "customer_requests": CUSTOMER_REQUESTS_SCHEMA,
    "product_requests": PRODUCT_REQUESTS_SCHEMA,
    "stock_requests": STOCK_REQUESTS_SCHEMA,
    "cancel_requests": CANCEL_REQUESTS_SCHEMA,
}
