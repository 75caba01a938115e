"""The corpus operators against brute force on small made-up texts, with odd rows among them."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import contamination, language, mixture, quality_model, quality_rules, sharding, simhash, substrings, tokens, toxicity
from shoplake.llm.words import Words
from shoplake.settings import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
OPERATORS = {
    "shards": lambda d: sharding.shard_by_bytes(d, 4),
    "mix": lambda d: mixture.mix(d.withColumn("topic", mixture.topic_of(F.col("text")))),
    "rules": quality_rules.judge,
    "near": simhash.near_duplicates,
    "repeats": lambda d: substrings.remove_repeats(d, 12),
    "language": lambda d: language.identify(d, d),
}


def made_up_rows(n: int = 120) -> list[tuple]:
    """Invented texts with copies, shared passages, nulls, blanks, repeated rows and a very long text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda k: " ".join(rng.choice(words) for _ in range(k))
    shared = text(40)
    rows = [(i, text(rng.randint(1, 90)), rng.choice(["en", "de", None]), f"s{i % 3}", "x") for i in range(n)]
    rows += [(200 + i, rows[i][1], "en", "s0", None) for i in range(10)]
    rows += [(300 + i, f"{text(9)} {shared}\n{text(7)}", "en", None, None) for i in range(8)]
    rows += [(400, None, None, None, None), (401, "", "en", "s1", None), (402, " \n\t ", "de", "s1", None), (403, "é" * 9 + " 12 ..", "de", "s1", None)]
    rows += [(404, text(30_000), "en", "s2", None), (405, "one two " * 60, "en", "s2", None)]
    return rows + [rows[5], rows[5], (None, rows[7][1], "en", "s1", None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_no_rows_give_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_are_contiguous_and_balanced(docs):
    rows = sharding.shard_by_bytes(docs, 4).collect()
    want = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, *_ in made_up_rows())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    rows.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert sum(r.size for r in own) <= sum(r.size for r in rows) / 4 + max(r.size for r in rows)


def test_raking_meets_all_margins(spark):
    cells = spark.createDataFrame([(s, g, t, 10 * (i + 1)) for i, (s, g, t) in enumerate((s, g, t) for s in "ab" for g in "xyz" for t in "pq")], "source string, lang string, topic string, tokens long")
    wanted = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.2, "y": 0.3, "z": 0.5}, "topic": {"p": 0.7, "q": 0.3}}
    column = lambda m: F.coalesce(*(F.when(F.col(m) == k, F.lit(v)) for k, v in wanted[m].items()))
    rows = mixture.rake(cells, {m: column(m) for m in wanted}, sweeps=12).collect()
    whole = sum(r.raked for r in rows)
    for margin, shares in wanted.items():
        for value, share in shares.items():
            assert sum(r.raked for r in rows if r[margin] == value) / whole == pytest.approx(share, abs=1e-4)


def test_mix_keeps_all_rows_and_repeats_its_draw(docs):
    with_topic = docs.withColumn("topic", mixture.topic_of(F.col("text")))
    first, second = (sorted(mixture.mix(d).select("doc_id", "text", "probability", "selected").collect(), key=repr) for d in (with_topic, with_topic.repartition(2)))
    assert [r.selected for r in first] == [r.selected for r in second] and len(first) == len(made_up_rows())
    assert all(0 < r.probability <= 1 for r in first) and all(r.selected for r in first if not (r.text or "").split())


def test_a_rare_source_costs_the_others_nothing(spark):
    # Made-up texts: 2,000 long documents from two sources, and one short document from a third.
    rows = [(i, f"w{i} " * 100, "en", f"s{i % 2}", "general") for i in range(2000)] + [(5000, "a b c d e f g h i j", "en", "odd", "general")]
    mixed = mixture.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string"))
    copies = Counter(r.doc_id for r in mixture.drawn(mixed).collect())
    assert sum(copies[i] > 0 for i in range(2000)) > 1980
    # The wanted total of the rare source is 10 ** 0.9 of 2 * 100_000 ** 0.9 + 10 ** 0.9 parts of all tokens.
    weight = 10**0.9 / (2 * 100_000**0.9 + 10**0.9) * 200_010 / 10
    assert copies[5000] in (int(weight), int(weight) + 1) and weight > 2
    assert {r.doc_id: r.weight for r in mixed.collect()}[5000] == pytest.approx(weight)


def test_rules_count_like_a_loop(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def counts(text):
        found = word.findall(text or "")
        grams = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        covered = {i + k for i in range(len(found) - 7) if grams[tuple(found[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if word.search(x)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((d, *counts(t)) for d, t, *_ in made_up_rows())


def test_rules_reject_long_texts_without_common_words(spark):
    # Made-up texts: the letters look alike in all, but only the last one holds no common word.
    rng = random.Random(6)
    invented = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) + "x"
    prose = lambda: " ".join(rng.choice(quality_rules.COMMON_WORDS["en"]) if rng.random() < 0.3 else invented() for _ in range(300))
    rows = [(i, prose(), "en") for i in range(40)] + [(40, " ".join(invented() for _ in range(300)), "en")]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert kept == {i: i < 40 for i in range(41)}


def test_fingerprint_follows_its_definition():
    text = "One two THREE four\x0bfive é one two three"
    found = text.translate({i: i + 32 for i in range(65, 91)}).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]), 42) for i in range(len(found) - 2)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert f"{simhash.fingerprint('A b'):x}" == f"{_majority([xxhash.xxh64_intdigest('a b', 42)]):x}"


def _majority(hashes):
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(links: np.ndarray) -> np.ndarray:
    """Smallest reachable row for each row of a matrix of links."""
    label = np.arange(len(links))
    while True:
        least = np.where(links, label, len(links)).min(axis=1)
        if (least == label).all():
            return label
        label = least


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_bit_sliced_groups_equal_brute_force(distance):
    rng = np.random.default_rng(distance)
    prints = rng.integers(0, 1 << 63, 40, np.uint64)[rng.integers(0, 40, 700)]
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)
    blocks = np.sort(rng.integers(0, 5, 700))
    want = _groups((np.bitwise_count(prints[:, None] ^ prints) <= distance) & (blocks[:, None] == blocks))
    got = simhash.groups_within(blocks, prints, distance)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_near_duplicates_equal_brute_force(docs):
    rows = [(d, simhash.fingerprint(t)) for d, t, *_ in made_up_rows()]
    prints = np.array([p for _, p in rows], np.uint64)
    label = _groups(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    smallest = {g: min((d for (d, _), l in zip(rows, label) if l == g and d is not None), default=None) for g in set(label)}
    got = simhash.near_duplicates(docs).collect()
    assert Counter(map(tuple, got)) == Counter((d, f"{p:016x}", smallest[g]) for (d, p), g in zip(rows, label))


def test_pipeline_stages_tell_rows_apart_without_ids(spark):
    # Made-up texts under missing and repeated ids.
    rng = random.Random(12)
    text = lambda: " ".join("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(60))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (3, d), (2, d), (None, d), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (3, c), (2, d), (None, e)])
    folder = run_folder(spark, "test")
    spark.createDataFrame([(1, f"{b}. answer"), (2, f"{c}. answer")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    leaky = spark.createDataFrame([(None, f"{b}. answer"), (3, f"{c}. answer"), (3, d), (None, e), (None, None)], "doc_id long, text string")
    clean = corpus_pipeline.remove_benchmark_leaks(spark, leaky, folder)
    assert Counter(map(tuple, clean.collect())) == Counter([(3, d), (None, e), (None, None)])


def test_repeats_equal_brute_force(docs):
    length, texts = 12, [(d, (t or "").encode().split()) for d, t, *_ in made_up_rows()]
    windows = Counter(tuple(w[i : i + length]) for _, w in texts for i in range(len(w) - length + 1))
    want = Counter()
    for d, w in texts:
        gone = {i + k for i in range(len(w) - length + 1) if windows[tuple(w[i : i + length])] > 1 for k in range(length)}
        want[d, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    assert Counter(map(tuple, substrings.remove_repeats(docs, length).collect())) == want


def test_leaks_are_found_and_near_misses_left_alone(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijkl", k=6)) for _ in range(5000)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(20), text(4)) for i in range(70)] + [(None, text(9), "x"), (90, None, None), (3, text(10), text(3))]
    rows = [(i, f"{text(i * 7)} {q.upper()}, {a}! {text(50)}") for i, q, a in items[:40]]
    rows += [(100 + i, f"{text(30)} {q} {text(90)}") for i, q, _ in items[:10]] + [(200, None), (201, ""), (None, items[5][1] + " " + items[5][2])]
    found = contamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted(map(tuple, found.select("doc_id", "item_id").collect()), key=repr) == sorted([(i, i) for i in range(40)] + [(None, 5)], key=repr)
    assert contamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "item_id long, question string, answer string")).count() == 0


def test_long_items_leave_short_ones_exact(spark):
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(1, text(2000), text(5)), (2, text(12), text(4)), (3, text(150), text(4))]
    scattered = " ".join(f"{text(60)} {w}" for w in f"{items[1][1]} {items[1][2]}".split())
    rows = [(i, f"{text(500)} {q} {a} {text(500)}") for i, q, a in items] + [(4, scattered)]
    found = contamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "item_id").collect()) == [(1, 1), (2, 2), (3, 3)]


def test_pipeline_stages_keep_columns_named_like_their_own(spark):
    names = ["_row", "_hash", "topic", "weight", "copies", "probability", "selected", "n_tokens", "_copy", "_kept0"]
    rows = [(i, f"made up text number {i} " * 9, "web", "en", *[f"{n}{i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "lang", *names])
    folder = run_folder(spark, "test")
    spark.createDataFrame([(1, "Another text. Elsewhere")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for stage in (corpus_pipeline.remove_near_duplicates, corpus_pipeline.remove_benchmark_leaks, corpus_pipeline.balance_sources):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(rows)
        assert not kept.isEmpty()


def _tokenizer() -> str:
    """A made-up word-level tokenizer."""
    vocabulary = {"[UNK]": 0} | {f"{a}{b}": i + 1 for i, (a, b) in enumerate((a, b) for a in "abcdefghij" for b in "abcdefghij")}
    return json.dumps({"version": "1.0", "added_tokens": [], "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "decoder": None, "truncation": None, "padding": None, "model": {"type": "WordLevel", "vocab": vocabulary, "unk_token": "[UNK]"}})


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    folder, definition = f"file://{run_folder(spark, 'test')}".replace("file://file:", "file:"), _tokenizer()
    files = tokens.write(docs, folder, definition, end_id=1)
    encode = Tokenizer.from_str(definition)
    rows = sorted(tokens.read(spark, folder).collect(), key=lambda r: r.start)
    pack = lambda text: (lambda ids: struct.pack(f"<{len(ids)}I", *ids))(encode.encode(text or "", add_special_tokens=False).ids + [1])
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((d, pack(t)) for d, t, *_ in made_up_rows())
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1]]
    assert [r.doc_id or -1 for r in rows[2:]] == sorted(r.doc_id or -1 for r in rows[2:])
    file = tokens.TokenFile(folder, files.orderBy("part").first().path)
    assert file.document(3).astype("<u4").tobytes() == bytes(rows[3].ids)


def test_dictionary_learns_from_whole_documents(spark):
    # Made-up texts: random words first, and one phrase again and again after the 5,000th word.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=2))
    phrase = [word() for _ in range(40)]
    texts = [(i, " ".join([word() for _ in range(5000)] + phrase * 100)) for i in range(60)]
    definition = _tokenizer()
    encode = lambda texts: tokens.encoder(definition, None)(texts)
    dictionary = tokens.train_dictionary(spark.createDataFrame(texts, "doc_id long, text string"), encode, "<u2")
    assert next(encode(pa.array([" ".join(phrase[10:20])]))).astype("<u2").tobytes() in dictionary


def test_words_encode_as_in_whole_texts(monkeypatch):
    # A byte-level tokenizer that composes characters, lower-cases and cuts words at marks; some invented awkward texts.
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = open(path, encoding="utf-8").read()
    texts = [r[1] for r in made_up_rows()] + ["E\u0301tait-ce IT'S we'll 'tis x'", "a\x01b \x01 \x01\x01 \x02", "\u00a0no\u2003break\u2028line\x85", "١٢٣ 日本語テキスト \U0001f600\ufe0f", "<|endoftext|> <|start", "İstanbul ΣΑΣ ß"]
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    encoder, whole = tokens.Encoder(definition, 1), Tokenizer.from_str(definition)
    for _ in range(2):  # the second time some words are known
        found = [ids.tolist() for ids in encoder(pa.array(texts))]
        assert found == [whole.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_no_rows_give_an_empty_token_store(spark):
    folder = f"file://{run_folder(spark, 'test')}".replace("file://file:", "file:")
    assert tokens.write(spark.createDataFrame([], SCHEMA), folder, _tokenizer()).count() == 0
    assert tokens.read(spark, folder).count() == 0


def test_classifiers_learn_what_is_held_out(spark):
    # Made up for the test: toxic texts insult, bad texts are symbols, the two languages use different letters.
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(3, 7)))
    rows, labels = [], []
    for i in range(600):
        toxic, good, lang = i % 4 == 0, i % 3 > 0, "aa" if i % 2 else "bb"
        text = [word("abcdefgh" if i % 2 else "mnopqrst") for _ in range(60)]
        text += ["you", "stupid", "idiot"] * 3 if toxic else []
        rows.append((i, " ".join(t if good else t + "%%%" for t in text), lang))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, None), (700, "", None), rows[1]], "doc_id long, text string, lang string")
    known = spark.createDataFrame([*labels[:400], (None, 1, 1), (401, None, None), labels[0]], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.toxicity_score for r in toxicity.score(docs, known).collect()}
    good = {r.doc_id: r.quality_score for r in quality_model.score(docs, known).collect()}
    assert len(toxic) == len(good) == 602 and all(0 <= v <= 1 for v in [*toxic.values(), *good.values()])
    assert sum((toxic[i] >= 0.7) == bool(t) and (good[i] >= 0.5) == bool(g) for i, g, t in labels[400:]) >= 195
    found = {r.doc_id: r.nearest_lang for r in language.identify(docs, docs.where("doc_id < 400")).collect()}
    assert sum(found[i] == lang for i, _, lang in rows[400:]) == 200 and found[None] == found[700] == "und"
    nothing = known.where("false")
    assert {r.toxicity_score for r in toxicity.score(docs, nothing).collect()} == {0.5}
    assert {r.quality_score for r in quality_model.score(docs, nothing).collect()} == {0.5}


def test_abuse_that_shows_in_how_often_stems_come_up(spark):
    # Made up for the test: words with "grol" are common in toxic texts and rare in others; one text has copies.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("aeinrst", k=rng.randint(3, 6)))
    text = lambda share: " ".join("grol" + word() if rng.random() < share else word() for _ in range(200))
    rows = [(i, text(0.04 if i % 5 == 0 else 0.004), i % 5 == 0) for i in range(900)] + [(1000 + i, "copied " * 50, i % 9 == 0) for i in range(99)]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t, _ in rows], "doc_id long, text string, toxicity_score string, _kept2 int")
    known = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    left = toxicity.drop_toxic(docs, known)
    assert left.columns == docs.columns and {tuple(r)[2:] for r in left.collect()} == {("kept", 1)}
    found = {r.doc_id for r in left.collect()}
    unseen = [(i, y) for i, _, y in rows[:900] if i % 3 == 0]
    assert sum((i not in found) == y for i, y in unseen) >= 0.97 * len(unseen)


def test_every_language_is_learned(spark):
    # 250 invented languages, each with trigrams of its own.
    rng = random.Random(6)
    letters = [rng.sample("abcdefghijklmnopqrstuvwxyz", 5) for _ in range(250)]
    rows = [(i, " ".join("".join(rng.choices(letters[i % 250], k=5)) for _ in range(60)), f"l{i % 250}") for i in range(3500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.nearest_lang for r in language.identify(docs, docs.where("doc_id < 3000")).collect()}
    assert {found[i] for i in range(3500)} == {f"l{i}" for i in range(250)}
    assert sum(found[i] == lang for i, _, lang in rows[3000:]) >= 490


def test_words_end_with_their_text():
    words = Words.of(pa.array(["ab cd", None, "", "cd", " ab"]))
    hashes = words.hashes()
    assert words.counts.tolist() == [2, 0, 0, 1, 1] and hashes[1] == hashes[2] != hashes[0] == hashes[3]
    assert hashlib.sha1(hashes.tobytes()).digest() == hashlib.sha1(Words.of(pa.array(["ab cd cd ab"])).hashes().tobytes()).digest()
