"""Approximate reports within their stated error bounds of the exact answer."""

from __future__ import annotations

import pandas as pd
import pytest
from compare import duck
from pyspark.sql import functions as F

from shoplake.operators.sketches import frequent_items
from shoplake.plans import approx
from shoplake.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_estimates_within_five_percent(spark, folder):
    wh, con = Warehouse.load(spark, folder), duck(folder)
    for df, sql, keys, col in (
        (approx.approx_distinct_customers_by_month(wh), approx.DISTINCT_CUSTOMERS_BY_MONTH_SQL, 2, "customers_estimate"),
        (approx.approx_distinct_products_by_city(wh), approx.DISTINCT_PRODUCTS_BY_CITY_SQL, 1, "products_estimate"),
    ):
        exact = {tuple(r[:keys]): r[keys] for r in con.sql(sql).fetchall()}
        got = {tuple(r[:keys]): r[col] for r in df.collect()}
        assert set(got) == set(exact)
        for k, v in exact.items():
            assert abs(got[k] - v) <= 0.05 * v


def test_misra_gries_bound_with_few_counters(spark):
    # Many light items plus two heavy ones; with 8 counters per partition the error stays within W/(k+1).
    rows = [(f"light{i % 300}", 1) for i in range(3000)] + [("heavy", 1)] * 900 + [("second", 1)] * 400
    rows += [("heavy", -3)] * 10
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["item", "weight"])).repartition(4)
    summary = frequent_items(df, "item", "weight", 8)
    est = {
        r.item: r.e
        for r in summary.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg((F.sum("positive") - F.sum("negative")).alias("e"))
        .collect()
    }
    positive, negative = 3000 + 900 + 400, 30
    assert summary.agg(F.sum("weight")).first()[0] == positive - negative
    assert abs(est["heavy"] - 870) <= (positive + negative) / 9
    assert abs(est["second"] - 400) <= (positive + negative) / 9
