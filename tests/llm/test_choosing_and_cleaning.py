"""Importance resampling, page texts and spelling variants against plain calculations."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from test_corpus import SCHEMA, made_up_rows

from shoplake.llm import content, importance, spelling
from shoplake.llm.ranks import with_rank
from shoplake.llm.words import ALPHANUMERIC, LOWER, Words, crc32

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


def test_spans_have_their_crc32():
    text = "Émile wrote 12 long Words " + "x" * 300 + " end"
    words = Words.of(pa.array([text, None, "", text]), ALPHANUMERIC, LOWER)
    spans = [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
    before = np.arange(len(spans), dtype=np.uint32) * 77777
    assert crc32(words.data, words.starts, words.ends).tolist() == [zlib.crc32(s) for s in spans]
    assert crc32(words.data, words.starts, words.ends, before).tolist() == [zlib.crc32(s, int(b)) for s, b in zip(spans, before)]


@pytest.mark.parametrize("samples", [3, 100_000])
def test_ranks_follow_the_order_and_never_repeat(spark, samples):
    # A third of the rows share one key, and some keys are null.
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") * 7919 % 1000).otherwise(5).alias("a"), F.when(F.col("id") % 7 > 0, -F.col("id")).alias("b"))
    found = with_rank(rows.repartition(6), ["a", "b"], samples=samples).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 3001))
    order = [(r.a, r.b is None, r.b) for r in found]
    assert [o[:2] for o in order] == sorted(o[:2] for o in order)
    assert all(x[2] <= y[2] for x, y in zip(order, order[1:]) if x[:2] == y[:2] and not x[1])


def test_resampling_equals_a_plain_calculation(spark, docs):
    target = [("abc bcd ABC 12",), (None,), ("jiha é",)]
    got = importance.resample(docs, spark.createDataFrame(target, "text string"), percent=30, seed=5, buckets=50).collect()

    def buckets(text):
        return [zlib.crc32(w.encode()) % 50 for w in re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER_ASCII))]

    texts = [(r[0], buckets(r[1])) for r in made_up_rows()]
    s, t = Counter(b for _, f in texts for b in f), Counter(b for (text,) in target for b in buckets(text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = []
    for doc_id, found in texts:
        h = int(hashlib.sha256(f"5:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    assert Counter(tuple(r)[:4] for r in got) == Counter(expected)
    last = lambda doc_id: (doc_id is None, doc_id or 0)
    eligible = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], last(r[0])))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [tuple(r)[:4] for r in drawn] == eligible[: len(eligible) * 30 // 100]
    assert [r["rank"] for r in drawn] == list(range(1, len(drawn) + 1))


def test_resampling_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance.resample(none, none).count() == 0


#: Invented pages: the labelled kind that weights are learned from, and odd ones with their main text.
LABELLED = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">home</a></li><li><a href="/b">news</a></li></ul></nav><div class="ad">Buy this now.</div>
<article><h1>Title {0}</h1><p>Some words of text &amp;&nbsp;more <b>of</b> them.<br>Line two.<p>Second</p></article><footer>&copy; us</footer></body></html>"""
PAGES = {
    "": "",
    "no markup at all": "no markup at all",
    "<html><body><nav>only a menu</nav></body></html>": "",
    "<div id=top><a>logo</a></div><h2>Head</h2><p>One two three four five.</p><ul><li>a point</li></ul><div class='newsletterBox'>Sign up</div>"
    "<p>The end of it.</p><div id=\"comments\"><article><p>I liked this very much indeed</p></article></div>": "Head\nOne two three four five.\na point\nThe end of it.",
    "<main><header><h1>Kept</h1></header><p>a &lt;b&gt; c</p><form>Your name</form><aside>more</aside><p style='display: none'>unseen</p><p>un<i>bro</i>ken</p>": "Kept\na <b> c\nunbroken",
    "<article><p>cut off <b>in the midd": "cut off in the midd",
    "<article><p title='a > b' data-x=\">\">quoted</p><!-- <p>gone</p> --><p>5 < 6</p></article><script>never closed <p>x</p>": "quoted\n5 < 6",
}


def test_main_text_of_pages(spark):
    rows = [(i, f"u{i}", LABELLED.format(i), "x") for i in range(30)] + [(100 + i, None, page, "x") for i, page in enumerate(PAGES)]
    rows += [(None, "u", None, None), (5, "u5", LABELLED.format(5), "x")]
    found = content.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    text = {r.page_id: r.text for r in found}
    assert text[7] == "Title 7\nSome words of text & more of them. Line two.\nSecond"
    assert [text[100 + i] for i in range(len(PAGES))] == list(PAGES.values())
    assert text[None] == ""


def test_pages_without_labels_or_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<ul><li><a>x</a></li></ul><p>All of this is text.</p>")], "page_id long, url string, html string")
    assert content.main_text(pages).first().text == "All of this is text."
    assert content.main_text(pages.limit(0)).count() == 0


def near_words(counts: dict[str, int]) -> dict[str, set[str]]:
    """Words one edit apart, by trying every edit."""
    letters = set("".join(counts))
    near = defaultdict(set)
    for w in counts:
        for i in range(len(w) + 1):
            tries = [w[:i] + c + w[i:] for c in letters] + [w[:i] + w[i + 1 :]] + [w[:i] + c + w[i + 1 :] for c in letters if i < len(w)]
            near[w] |= {t for t in tries if t in counts and t != w}
    return near


def test_variants_equal_a_plain_calculation(spark):
    rng = np.random.default_rng(2)
    stems = ["".join(rng.choice(list("abcéö"), rng.integers(5, 9))) for _ in range(40)]
    words = [w[:k] + c + w[k + e :] for w in stems for k, c, e in zip(rng.integers(0, 5, 9), rng.choice(list("abcé") + [""], 9), rng.integers(0, 2, 9))] + stems
    uses = [w for w in words for _ in range(int(rng.choice([1, 2, 11, 60, 300])))]
    rng.shuffle(uses)
    texts = [" ".join(uses[i::50]).replace("a", "A") + "÷×" for i in range(50)] + [None, "", "12 _", "ab"]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER_ASCII)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}
    near, form = near_words(counts), {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    found = {tuple(r) for r in spelling.variants(docs, least_count=2).collect()}
    assert found == {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}
    assert any(root(w) != form[w] for w in form)
    assert spelling.variants(docs.limit(0)).count() == 0
