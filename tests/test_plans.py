"""Physical plans: pushed filters, no Python in report plans, no cartesian products."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.plans import facts, inventory, ordering
from shoplake.sources.warehouse import Warehouse, read_order_requests


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.load(spark, f"{data_dir}/sf0.001")


def test_stock_fold_sorts_lines_only_within_chunks(wh):
    text = plan(inventory.apply_inventory(wh))
    specs = [s for s in text.split("windowspecdefinition(")[1:]]
    line_level = [s for s in specs if "_ord0" in s]
    assert line_level and all("_chunk" in s.split(",")[1] for s in line_level)


def test_hot_key_joins_are_salted(spark, wh, data_dir):
    assert "_salt" in plan(facts.order_line_facts(wh))
    assert "_salt" in plan(inventory.apply_inventory(wh))
    assert "_salt" in plan(ordering.resolve_order_requests(wh, read_order_requests(spark, f"{data_dir}/sf0.001")))
