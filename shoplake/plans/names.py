"""Names in order requests that nothing in the warehouse bears, and what was probably meant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.similar import nearest_texts
from shoplake.settings import ensure_checkpoint_dir
from shoplake.sources.warehouse import Warehouse

#: The tables that order requests refer to by name, with the column of the name in both.
NAMED = {"customers": "customer_name", "products": "product_name", "couriers": "courier_name"}


def comparable(name: str) -> Column:
    """The name in lower case, with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def suggest_names(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """[table_name, name, requests, suggestion, distance] for every name that no row of its table has exactly.

    There is one row for each stored name at the smallest distance, or one without a suggestion if no stored name
    is similar: within a fifth of the unknown name's length, compared by :func:`comparable`.
    """
    named = F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(c).alias("name")) for t, c in NAMED.items()]))
    asked = requests.select(named.alias("n")).select("n.*").where("name is not null").groupBy("table_name", "name").agg(F.count("*").alias("requests"))
    stored = reduce(DataFrame.union, (wh.table(t).select(F.lit(t).alias("table_name"), F.col(c).alias("name")) for t, c in NAMED.items())).distinct()
    ensure_checkpoint_dir(requests.sparkSession)
    unknown = asked.join(stored, ["table_name", "name"], "left_anti").withColumn("text", comparable("name")).checkpoint()
    stored = stored.withColumn("text", comparable("name"))
    meant = nearest_texts(unknown, stored, "table_name").join(
        stored.select("table_name", F.col("text").alias("match"), F.col("name").alias("suggestion")), ["table_name", "match"]
    )
    return unknown.join(meant, ["table_name", "text"], "left").select("table_name", "name", "requests", "suggestion", "distance")
