"""The main text of web pages, from a graphical model over the page's element tree.

Every block element is a node that either is main text or is not.  Its tag, the
words of its class, id and role, the length of its text, the share of it in
links and prose of its own speak for one or the other; a potential between parent and child says how
often the two agree.  Sum-product messages, first from the leaves up and then
from the root down, give each node's exact marginal, so an article keeps its
short lines and a menu inside it still goes.  Both kinds of potential are
trained on labelled pages.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.labelled_pages import PAGES

register_pickle_by_value(sys.modules[__name__])

TAG = re.compile(
    r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|$)""", re.S
)
HINT = re.compile(r"""(?<![\w:.-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
UNQUOTED = re.compile(r"""=\s*[^\s"'>]+$""")  # a last value without quotes, which may end in "/"
FORMULA = frozenset(
    "annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
    "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
    "none semantics".split()
)
INLINE = FORMULA | frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
APART = frozenset(["annotation", "annotation-xml", "mtd"])  # inline, but not joined to the text before
HIDDEN = frozenset("script style noscript template svg head title iframe object canvas textarea select".split())
# A start tag ends an open element of its group, up to the nearest of the enclosing ones.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# What words in class, id and role say; any other word says nothing.
HINTS = {
    "main": "article content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination tabs toc",
    "advert": "ad ads advert advertisement banner promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr modal notice overlay popup warning",
    "frame": "aside copyright footer header masthead sidebar widget",
    "comment": "comment comments disqus discussion replies reply respond",
    "extra": "form login newsletter related search share sharing signup social subscribe",
}
HINT_OF = {word: kind for kind, words in HINTS.items() for word in words.split()}
TAGS = "article aside body button div fieldset footer form h1 header html main nav p section table ul".split()
FEATURES = ["always", *(f"tag {t}" for t in TAGS), "tag heading", "tag text", *(f"hint {h}" for h in HINTS)]
FEATURES += ["long text", "some text", "no text", "many links", "some links", "long lines", "in article"]
INDEX = {name: i for i, name in enumerate(FEATURES)}
ASIDE = frozenset("aside button fieldset footer form nav".split())
TEXT_TAGS = frozenset("blockquote dd dl dt figcaption li ol pre td th tr".split())


@dataclass
class Node:
    tag: str
    parent: int
    hints: set[str]
    label: int | None = None
    own: int = 0  # characters of its own text
    linked: int = 0  # those of them inside links


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, set(), 0)])
    texts: list[tuple[int, str]] = field(default_factory=list)  # node and text, " " where a block begins or ends


def parse(source: str) -> Page:
    """The page's block elements and texts; unclosed, misplaced and cut-off tags are put up with."""
    page, stack, at, links = Page(), [("html", 0)], 0, 0
    size = len(source)

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            node = page.nodes[stack[-1][1]]
            shown = len(text) if not text.isspace() else 0
            node.own += shown
            node.linked += shown if links else 0
            page.texts.append((stack[-1][1], text))

    while at < size:
        found = TAG.search(source, at)
        if not found:
            add(source[at:])
            break
        add(source[at : found.start()])
        at = found.end()
        end, tag, rest = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE or tag in APART:
            page.texts.append((stack[-1][1], " "))
        if end:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            # An inline element's end never closes a block around it.
            if depth and (tag not in INLINE or all(name in INLINE for name, _ in stack[depth:])):
                del stack[depth:]
                links = sum(name == "a" for name, _ in stack)
            continue
        if tag in VOID:
            continue
        # Only drawings and formulas have start tags that close themselves.
        if (tag == "svg" or tag in FORMULA) and rest.endswith("/") and not UNQUOTED.search(rest):
            continue
        if tag in HIDDEN:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = close.end() if close else (size if tag in ("script", "style", "textarea", "title") else at)
            continue
        if tag not in INLINE:
            closes, within = CLOSES.get(tag, (("p",), ("article", "body", "div", "section", "td", "li", "blockquote")))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in closes:
                    del stack[i:]
                    links = sum(name == "a" for name, _ in stack)
                    break
                if stack[i][0] in within:
                    break
        hints = set()
        if rest and "=" in rest:
            words = WORD.findall(" ".join(a or b or c for a, b, c in HINT.findall(rest)))
            hints = {HINT_OF[w.lower()] for w in words if w.lower() in HINT_OF}
        node = stack[-1][1]
        if tag not in INLINE or hints - {"main"}:
            label = page.nodes[node].label
            if rest and label is not None:
                label = 1 if " keep" in rest else 0 if " drop" in rest else label
            page.nodes.append(Node(tag, node, hints, label))
            node = len(page.nodes) - 1
        links += tag == "a"
        stack.append((tag, node))
    return page


def features(page: Page) -> list[list[int]]:
    """The features that hold for each node, by their place in FEATURES."""
    total, linked = [n.own for n in page.nodes], [n.linked for n in page.nodes]
    for i in range(len(page.nodes) - 1, 0, -1):
        total[page.nodes[i].parent] += total[i]
        linked[page.nodes[i].parent] += linked[i]
    out, inside = [], []
    for node, size, links in zip(page.nodes, total, linked):
        # Lists of links are mostly menus, but not inside an article, unless something in between says so.
        apart = node.tag in ASIDE or node.hints - {"main"}
        inside.append(not apart and (node.tag == "article" or (node.parent >= 0 and inside[node.parent])))
        heading = len(node.tag) == 2 and node.tag[0] == "h" and node.tag[1].isdigit()
        kind = "heading" if heading else "text" if node.tag in TEXT_TAGS else node.tag
        held = [0, *(INDEX[f"hint {h}"] for h in node.hints)]
        if f"tag {kind}" in INDEX:
            held.append(INDEX[f"tag {kind}"])
        held.append(INDEX["long text" if size > 150 else "some text" if size else "no text"])
        if links * 2 > size:
            held.append(INDEX["many links"])
        elif links * 10 > size:
            held.append(INDEX["some links"])
        if inside[-1]:
            held.append(INDEX["in article"])
        if node.own - node.linked > 100:  # prose of its own, whatever the element is called
            held.append(INDEX["long lines"])
        out.append(held)
    return out


@dataclass
class Model:
    weights: list[float]  # log-odds for main text, by feature
    agree: list[list[float]]  # log-potential of (parent, child)


def train(pages: Sequence[str] = PAGES, steps: int = 4000) -> Model:
    """Logistic regression for the nodes; for the edges, how much likelier each pair is than by chance."""
    rows, labels, pairs = [], [], np.ones((2, 2))
    for page in map(parse, pages):
        for held, node in zip(features(page), page.nodes):
            rows.append(np.bincount(held, minlength=len(FEATURES)))
            labels.append(node.label)
            if node.parent >= 0:
                pairs[page.nodes[node.parent].label, node.label] += 1
    x, y, weights = np.array(rows, float), np.array(labels, float), np.zeros(len(FEATURES))
    for _ in range(steps):
        weights -= 0.5 * (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + 0.0005 * weights)
    pairs /= pairs.sum()
    agree = np.log(pairs / np.outer(pairs.sum(1), pairs.sum(0)))
    return Model(weights.tolist(), agree.tolist())


def marginals(page: Page, model: Model) -> list[float]:
    """Log-odds of main text for every node, by one pass of messages up the tree and one down."""
    weights, ((no_no, no_yes), (yes_no, yes_yes)) = model.weights, model.agree
    odds = [sum(weights[f] for f in held) for held in features(page)]
    up = [0.0] * len(odds)

    def through(x: float, a: float, b: float, c: float, d: float) -> float:
        """log((e^c + e^(d+x)) / (e^a + e^(b+x))), the message of a node with log-odds x."""
        high, low = (c, d + x) if c > d + x else (d + x, c)
        first, second = (a, b + x) if a > b + x else (b + x, a)
        return high + log1p(exp(low - high)) - first - log1p(exp(second - first))

    for i in range(len(odds) - 1, 0, -1):  # children come after their parents
        up[i] = through(odds[i], no_no, no_yes, yes_no, yes_yes)
        odds[page.nodes[i].parent] += up[i]
    for i in range(1, len(odds)):
        odds[i] += through(odds[page.nodes[i].parent] - up[i], no_no, yes_no, no_yes, yes_yes)
    return odds


def main_text(source: str | None, model: Model, threshold: float = 0.5) -> str:
    """The text of all nodes that are likelier than ``threshold`` main text, blocks joined by one space."""
    if not source:
        return ""
    page = parse(source)
    limit = log(threshold / (1 - threshold))
    kept = [x > limit for x in marginals(page, model)]
    return " ".join("".join(text if kept[node] else " " for node, text in page.texts).split())


def _extract(model: Model):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py(), model) for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "url")), texts], ["page_id", "url", "text"]
            )

    return extract


def page_texts(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    A NULL or empty page, and one without main text, has an empty text.
    Repeated rows and NULL ids or addresses are kept as they are.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    kinds = f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string"
    texts = rows.withColumn("url", F.col("url").cast("string")).mapInArrow(_extract(model or train()), kinds)
    return texts.withColumn("n_chars", F.length("text").cast("long"))
