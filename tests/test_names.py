"""Name suggestions against comparing every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from compare import rows, spark_rows
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import similar
from shoplake.operators.similar import nearest_texts
from shoplake.plans.names import NAMED, suggest_names
from shoplake.sources.warehouse import Warehouse, read_order_requests


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(text: str, known) -> list[tuple]:
    """(known text, distance) of all that are nearest within a fifth of the length."""
    limit = len(text) // 5
    found = {k: edits(text, k) for k in known if abs(len(k) - len(text)) <= limit}
    best = min(found.values(), default=limit + 1)
    return [(k, d) for k, d in found.items() if d == best <= limit]


def test_nearest_texts_are_found_without_comparing_all(spark):
    rng = random.Random(5)
    known = ["".join(rng.choices("abé", k=rng.randrange(0, 45))) for _ in range(150)]
    asked = [*known[:5], "", "a"]
    for text in known:
        letters = list(text)
        for _ in range(rng.randrange(0, len(text) // 4 + 1)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "é", "c"])
        asked.append("".join(letters))
    expected = [("x", a, *match) for a in set(asked) for match in nearest(a, set(known))]
    frames = [spark.createDataFrame([("x", t) for t in [*texts, None]] + [("y", "alone")] * own, "kind string, text string") for own, texts in enumerate((asked, known))]
    assert spark_rows(nearest_texts(*frames, "kind")) == rows(expected)
    assert len({d for *_, d in expected}) > 4


def test_names_of_common_syllables_are_compared_with_few_others(spark, monkeypatch):
    rng, compared = random.Random(3), []
    syllables = [a + b for a in "kmrst" for b in "aeiou"]
    asked, known = ({"".join(rng.choices(syllables, k=6)) for _ in range(n)} for n in (100, 3000))

    def counted(search):
        def run(*args):
            found = search(*args)
            compared.append(found.count())
            return found

        return run

    for name in [n for n in vars(similar) if n.endswith("_candidates")]:
        monkeypatch.setattr(similar, name, counted(getattr(similar, name)))
    frames = [spark.createDataFrame([("x", t) for t in texts], "kind string, text string") for texts in (asked, known)]
    assert spark_rows(nearest_texts(*frames, "kind")) == rows([("x", a, *match) for a in asked for match in nearest(a, known)])
    assert 0 < sum(compared) < len(asked) * len(known) / 50


def test_requests_are_read_once(spark, data_dir):
    wh, requests = Warehouse.load(spark, f"{data_dir}/odd"), read_order_requests(spark, f"{data_dir}/odd")
    read = spark.sparkContext.accumulator(0)
    passed = F.udf(lambda name: read.add(1) or name).asNondeterministic()
    suggest_names(wh, requests.withColumn("customer_name", passed("customer_name"))).collect()
    assert read.value == requests.count()


def test_only_texts_of_a_similar_length_are_cut_into_pieces(spark, monkeypatch):
    cut, whole = set(), similar._with_pieces

    def counted(df, radius):
        if "match" in df.columns:
            cut.update(len(r.match) for r in df.select("match").collect())
        return whole(df, radius)

    monkeypatch.setattr(similar, "_with_pieces", counted)
    asked, known = (spark.createDataFrame([("x", "ab" * n) for n in sizes], "kind string, text string") for sizes in ([20], [0, 3, 10, 17, 22, 30]))
    assert spark_rows(nearest_texts(asked, known, "kind")) == rows([("x", "ab" * 20, "ab" * 22, 4)])
    assert cut == {34, 44}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unknown_names_get_the_nearest_stored_ones(spark, data_dir, folder):
    root, expected = f"{data_dir}/{folder}", []
    requests = pq.read_table(f"{root}/order_requests.parquet").to_pylist()
    for table, column in NAMED.items():
        stored = {r[column] for r in pq.read_table(f"{root}/{table}.parquet").to_pylist()}
        spelled = defaultdict(list)
        for name in stored:
            spelled[re.sub(" +", " ", name.lower()).strip(" ")].append(name)
        for name, n in Counter(r[column] for r in requests if r[column] is not None and r[column] not in stored).items():
            found = nearest(re.sub(" +", " ", name.lower()).strip(" "), spelled)
            expected += [(table, name, n, s, d) for k, d in found for s in spelled[k]] or [(table, name, n, None, None)]
    assert spark_rows(jobs.suggest_names(spark, root)) == rows(expected)
