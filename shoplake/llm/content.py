"""The main text of a web page: its best-scoring stretch.

A page is a sequence of words and tags. Words score for the page's content, less so or even against it
in kinds of elements that usually hold menus and the like; every tag scores against it. One pass over
the scores finds the stretch with the largest sum. The weights come from pages that label their own
content with an article element; what they teach also serves pages without one. Elements that say
what they are, such as a footer or a list of comments, are left out of the sequence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bounds import hash_sample
from shoplake.llm.learning import apply, types
from shoplake.settings import ensure_checkpoint_dir

#: Labelled pages that the weights are learned from, at most.
SAMPLE = 2_000
#: Elements whose content is no text to read, closing tag included.
_SILENT = "script style noscript template textarea select svg math iframe object title head"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<silent>" + "|".join(n for n in _SILENT.split() if n != "head") + r")\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that stand inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind ends when it was left open.
_ENDED = {"p": {"p"}, "li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
ARTICLES = {"article", "main"}
#: Elements that never hold the content, and words in class, id or role that say the same.
ASIDES = set("nav footer aside form dialog menu button".split())
ASIDE_WORDS = set(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies disclaimer footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended
    related share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)
#: What such elements are called here.
ASIDE = ("aside", "comment")
COMMENT_WORDS = set("comment comments commentlist disqus discussion replies reply respond".split())
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.IGNORECASE)
_HEADING = re.compile(r"^h[1-6]$")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag, or the text between two tags, which has a kind that starts with a space.

    ``home`` numbers the article element around it, 0 for none.
    """

    kind: str
    home: int
    block: int
    text: str | None = None

    @property
    def size(self) -> int:
        return 1 if self.text is None else len(self.text.split())


def _aside(name: str, rest: str) -> str:
    """"comment", "aside" or "" for an element, by its name and attributes."""
    marks = {w.lower() for groups in _MARK.findall(rest) for w in _WORD.findall("".join(groups))} if rest else set()
    if marks & COMMENT_WORDS:
        return "comment"
    return "aside" if name in ASIDES or marks & ASIDE_WORDS or rest and _HIDDEN.search(rest) else ""


def tokens(page: str) -> Iterator[Token]:
    """The tags of ``page`` that aren't part of a line, and the texts between all tags, in order.

    A text's kind is the name of the innermost such element around it, or "a" in a link. All that
    stands in an aside or a comment has that kind.
    """
    around = [("", "", 0)]  # (name, aside or comment, home) of the open elements
    block = homes = at = 0
    link = False

    def words(text: str) -> Token:
        name, aside, home = around[-1]
        return Token(f" {aside or ('a' if link else name)}", home, block, text)

    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield words(page[at : found.start()])
        at = found.end()
        name = _HEADING.sub("h", (found["name"] or "").lower())
        if name == "br":
            yield words(" ")
        elif name == "a":
            link = not found["end"]
        if not name or name in INLINE:
            continue
        block += 1
        _, aside, home = around[-1]
        if found["end"]:
            link = False
            for depth in range(len(around) - 1, 0, -1):
                if around[depth][0] == name:
                    del around[depth:]
                    break
        elif name not in VOID:
            while around[-1][0] in _ENDED.get(name, {"p"}):
                around.pop()
            _, aside, home = around[-1]
            own = "" if name in ("html", "body") else _aside(name, found["rest"])
            if name == "header" and not home:
                own = own or "aside"
            if name in ARTICLES and "comment" not in (own, aside):
                homes += 1
                aside, own, home = "", "", homes
            aside = aside or own
            around.append((name, aside, home))
        yield Token(aside or ("/" if found["end"] else "") + name, home, block)
    if at < len(page):
        yield words(page[at:])


Weights = dict[str, float]


def _counts(page: str) -> Counter:
    """How many words and tags of each kind lie inside and outside of the labelled content."""
    out: Counter = Counter()
    for token in tokens(page):
        out[token.kind, token.home > 0 and token.kind.strip() not in ASIDE] += token.size
    return out


def _weight(kind: str, content: int = 0, other: int = 0) -> float:
    """Words count as content and tags as something else until ten or more of their kind say otherwise."""
    word = kind.startswith(" ")
    share = (content + 10 * word) / (content + other + 10)
    return 2 * share - 1 if word else min(2 * share - 1, -0.1)


def learn(pages: DataFrame, sample: int = SAMPLE) -> Weights:
    """Weights of kinds of words and tags, from up to ``sample`` pages (``html``) with an article element.

    A weight runs from -1, never part of the content, to 1, always part of it. Tags stay below zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter = Counter()
            for page in batch["html"]:
                total += _counts(page.as_py())
            yield pa.record_batch({"kind": [k for k, _ in total], "inside": [i for _, i in total], "n": pa.array(total.values(), pa.int64())})

    ensure_checkpoint_dir(pages.sparkSession)
    labelled = hash_sample(pages.select("html").where(F.col("html").rlike("(?i)<article[ >]")), sample, "html")
    schema = "kind string, inside boolean, n long"
    n = lambda inside: F.sum(F.when(F.col("inside") == inside, F.col("n")).otherwise(0))
    seen = labelled.mapInArrow(run, schema).groupBy("kind").agg(n(True).alias("content"), n(False).alias("other")).collect()
    return {r.kind: _weight(r.kind, r.content, r.other) for r in seen}


def extract(page: str | None, weights: Weights) -> str:
    """The main text of ``page``: a line for each block, white space inside it made single."""
    sequence = [t for t in tokens(page or "") if t.kind.strip() not in ASIDE]
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, token in enumerate(sequence):
        total += token.size * (weights[token.kind] if token.kind in weights else _weight(token.kind))
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    chosen = sequence[slice(*region)]
    homes: Counter = Counter()
    for token in chosen:
        homes[token.home] += token.size
    if homes and (home := homes.most_common(1)[0][0]):  # the article element that holds most of the stretch sets its ends
        chosen = [t for t in sequence if t.home == home]
    blocks: dict[int, list[str]] = {}
    for token in chosen:
        blocks.setdefault(token.block, []).append(token.text or "")
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def main_text(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """[page_id, url, text] of every row of ``pages`` (page_id, url, html).

    A null or empty page, and one without content, has an empty text. Repeated rows are read each,
    other columns are ignored, and an empty table gives no rows. Broken markup is read as far as it
    can be told apart: an element left open ends with the one around it.
    """
    weights = learn(pages, sample)
    renamed = pages.select("page_id", "url", F.col("html").alias("text"))
    return apply(renamed, types(renamed, ["page_id", "url"]), {"main_text": "string"}, lambda t: {"main_text": [extract(p.as_py(), weights) for p in t]}).select(
        "page_id", "url", F.col("main_text").alias("text")
    )
