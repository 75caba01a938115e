"""One customer record for each person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.operators.joins import hot_keys, salted_join
from shoplake.sources.tables import CUSTOMERS, SHOP_ORDERS
from shoplake.sources.warehouse import Warehouse


def shared_contacts(customers: DataFrame) -> DataFrame:
    """Links (a, b) from each customer to the smallest customer_id with the same email or phone number.

    Emails are compared in lower case without spaces around them, phone numbers by their digits; empty ones link nothing.
    """
    contacts = (
        customers.select(
            "customer_id",
            F.explode(F.array(F.concat(F.lit("@"), F.trim(F.lower("email"))), F.concat(F.lit("#"), F.regexp_replace("phone", "[^0-9]", "")))).alias("contact"),
        )
        .where(F.char_length("contact") > 1)
    )
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return salted_join(contacts, first, "contact", hot_keys(contacts, "contact")).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))


def merge_customers(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Keeps one customers row for each person and points all of the person's orders to it.

    Rows that share an email or a phone number are one person, over any number of steps; the smallest id stays.
    Writes new ``customers`` and ``shop_orders`` tables below ``out_dir``, and in ``people`` which record stands for
    which. Orders without a known customer stay as they are. Returns [customer_id, main_customer_id, records,
    orders] for every customers row, with the person's number of records and orders.
    """
    people = connected_components(shared_contacts(wh.customers)).select(F.col("node").alias("customer_id"), F.col("component").alias("main_customer_id"))
    wh.customers.select("customer_id").join(people, "customer_id", "left").select(
        "customer_id", F.coalesce("main_customer_id", "customer_id").alias("main_customer_id")
    ).write.parquet(f"{out_dir}/people")
    people = spark.read.schema("customer_id string, main_customer_id string").parquet(f"{out_dir}/people")

    merged = people.where("customer_id <> main_customer_id")
    wh.customers.join(merged, "customer_id", "left_anti").select(*CUSTOMERS.columns).write.parquet(f"{out_dir}/customers")
    orders = salted_join(wh.shop_orders, merged, "customer_id", hot_keys(wh.shop_orders, "customer_id"), "left")
    orders.withColumn("customer_id", F.coalesce("main_customer_id", "customer_id")).select(*SHOP_ORDERS.columns).write.parquet(f"{out_dir}/shop_orders")

    stored = spark.read.schema(SHOP_ORDERS.schema).parquet(f"{out_dir}/shop_orders")
    placed = stored.groupBy(F.col("customer_id").alias("main_customer_id")).agg(F.count("*").alias("orders"))
    totals = (
        people.groupBy("main_customer_id")
        .agg(F.count("*").alias("records"))
        .join(placed, "main_customer_id", "left")
        .select("main_customer_id", "records", F.coalesce("orders", F.lit(0)).alias("orders"))
    )
    return salted_join(people, totals, "main_customer_id", hot_keys(people, "main_customer_id")).select(
        "customer_id", "main_customer_id", "records", "orders"
    )
