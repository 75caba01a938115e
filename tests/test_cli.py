"""The command-line runner."""

from __future__ import annotations

import ast
import tempfile

from shoplake import jobs
from shoplake.__main__ import JOBS, main


def test_every_job_is_runnable_by_name():
    with open(jobs.__file__, encoding="utf-8") as source:
        functions = {node.name for node in ast.parse(source.read()).body if isinstance(node, ast.FunctionDef)}
    assert set(JOBS) == {name for name in functions if not name.startswith("_")}


def test_cli_writes_a_result(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["city_revenue", tiny_dir, "--output", out, "--shuffle-partitions", "8"])
    assert spark.read.parquet(out).columns == ["city", "total_revenue"]
