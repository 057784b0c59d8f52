"""Main text of web pages by gradient-boosted trees over their elements.

Each block element is described by its subtree's text and link density, its attribute tokens, its
depth and its siblings. The trees score how likely it is part of the article. The elements are then
decided together: the article begins somewhere on a path from the root, parts of it can be removed,
and nothing below a removed part comes back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, tags (end, name, attributes) and declarations. As in a browser, quotes only count after an equals sign.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "select", "button", "textarea", "title", "object", "canvas"}
#: Skipped elements in which nothing but their end tag counts as markup.
RAW = {"script", "style", "textarea", "title"}
#: Skipped elements that a slash at the end of the start tag closes.
SELF_CLOSING = {"svg", "title"}
EMPTY = {"br", "hr", "img", "meta", "link", "input", "wbr", "source", "col", "area", "base", "embed", "track", "param"}
BLOCKS = {"html", "head", "body", "div", "p", "article", "main", "section", "nav", "aside", "header", "footer", "form", "ul", "ol", "li", "dl", "dt", "dd",
          "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "blockquote", "pre", "figure", "figcaption", "address", "details", "summary",
          "fieldset", "h1", "h2", "h3", "h4", "h5", "h6", "dialog", "center", "menu"}
#: Elements that end when another of the second group begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"}}
#: Tags and attribute tokens that name what an element is for.
ARTICLE = {"article", "main", "articlebody", "content", "post", "entry", "story"}
OTHER = {"nav", "navigation", "menu", "header", "footer", "aside", "sidebar", "form", "ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored",
         "promo", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "comment", "comments", "disqus", "reply", "replies", "share",
         "social", "related", "recommended", "breadcrumb", "breadcrumbs", "newsletter", "subscribe", "subscription", "signup", "login", "search", "pagination",
         "copyright", "toolbar", "widget", "tags", "complementary", "contentinfo", "dialog", "skip"}

#: The score (log odds) from which on an element clearly isn't part of an article.
UNWANTED = -1.0


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    tokens: frozenset[str]
    own: int = 0  # characters directly in it
    text: int = 0  # in the whole subtree, as all below
    links: int = 0
    stops: int = 0
    elements: int = 1
    children: list[int] = field(default_factory=list)


def _raw_end(html: str, tag: str, begin: int) -> int:
    end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, begin)
    close = html.find(">", end.start()) if end else -1
    return close + 1 if close >= 0 else len(html)


def _closed(html: str) -> dict[int, int]:
    """Where skipped elements end, by the end of their start tag, if they do so within their parent block."""
    ends: dict[int, int] = {}
    stack: list[tuple[str, int]] = []
    unended: Counter[str] = Counter()
    m = TOKEN.search(html)
    while m:
        begin = m.end()
        tag = (m[2] or "").lower()
        if m[1]:
            while unended[tag]:
                last, start = stack.pop()
                unended[last] -= 1
                if last == tag:
                    ends[start] = begin
                    break
        elif tag in SELF_CLOSING and m[0].endswith("/>"):
            pass
        elif tag in RAW:
            begin = _raw_end(html, tag, begin)
        elif tag in SKIPPED or tag in BLOCKS:
            stack.append((tag, begin))
            unended[tag] += 1
        m = TOKEN.search(html, begin)
    return ends


def _next_block(html: str, begin: int) -> int:
    """Where the next tag of a block is."""
    return next((m.start() for m in TOKEN.finditer(html, begin) if (m[2] or "").lower() in BLOCKS), len(html))


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements of a page in order, and (element, text) of each block of text.

    A skipped element without an end tag ends where the next block begins or its own one ends.
    """
    elements = [Element("", -1, 0, frozenset())]
    blocks: list[tuple[int, str]] = []
    stack = [(0, "")]  # (element, tag); inline elements share the number of their block
    parts: list[str] = []
    link, begin = 0, 0
    ends: dict[int, int] | None = None
    blocks_open: Counter[str] = Counter()
    inline_open = [Counter[str]()]  # for each open block

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                at = elements[stack[-1][0]]
                at.own += len(text)
                at.stops += sum(map(text.count, ".,;:!?"))
                blocks.append((stack[-1][0], text))

    def close(at: int) -> None:
        nonlocal link
        while len(stack) > at:
            _, last = stack.pop()
            link -= last == "a"
            if last in BLOCKS:
                blocks_open[last] -= 1
                inline_open.pop()
            else:
                inline_open[-1][last] -= 1

    m = TOKEN.search(html)
    while m:
        if m.start() > begin:
            parts.append(html[begin : m.start()])
            if link:
                elements[stack[-1][0]].links += m.start() - begin
        begin = m.end()
        tag = (m[2] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag in SKIPPED and not m[1]:
            if tag in SELF_CLOSING and m[0].endswith("/>"):
                pass
            elif tag in RAW:
                begin = _raw_end(html, tag, begin)
            else:
                ends = _closed(html) if ends is None else ends
                begin = ends.get(begin) or _next_block(html, begin)
        elif tag and m[1]:
            if (blocks_open if tag in BLOCKS else inline_open[-1])[tag]:
                if tag in BLOCKS:
                    flush()
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == tag))
        elif tag and tag not in EMPTY:
            if tag in BLOCKS:
                flush()
                for at in range(len(stack) - 1, 0, -1):
                    if stack[at][1] in ENDED_BY and tag in ENDED_BY[stack[at][1]]:
                        close(at)
                        break
                    if stack[at][1] in BLOCKS:
                        break
                tokens = {t for a in ATTRIBUTE.findall(m[3]) for t in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(a)).lower())}
                if HIDDEN.search(m[3]):
                    tokens.add("popup")
                parent = stack[-1][0]
                elements.append(Element(tag, parent, elements[parent].depth + 1, frozenset(tokens)))
                elements[parent].children.append(len(elements) - 1)
                stack.append((len(elements) - 1, tag))
                blocks_open[tag] += 1
                inline_open.append(Counter())
            else:
                link += tag == "a"
                inline_open[-1][tag] += 1
                stack.append((stack[-1][0], tag))
        elif tag == "hr":
            flush()
        m = TOKEN.search(html, begin)
    parts.append(html[begin:])
    flush()
    for e in reversed(elements):
        e.text += e.own
        if e.parent >= 0:
            p = elements[e.parent]
            p.text, p.links, p.stops, p.elements = p.text + e.text, p.links + e.links, p.stops + e.stops, p.elements + e.elements
    return elements, blocks


def purpose(elements: list[Element]) -> list[int]:
    """1 where tags or attributes name an element or the nearest named one above it as article.

    -1 if they name something else, 0 if nothing is named. A header in an article is part of it.
    """
    out: list[int] = []
    for e in elements:
        names = e.tokens | {e.tag}
        above = out[e.parent] if e.parent >= 0 else 0
        other = bool(names & OTHER) and not (e.tag == "header" and above > 0 and not e.tokens & OTHER) or e.tag == "head"
        out.append(-1 if above < 0 or other else 1 if above > 0 or names & ARTICLE else 0)
    return out


def describe(elements: list[Element]) -> np.ndarray:
    """A row of features for each element."""
    named = purpose(elements)
    total = max(elements[0].text, 1)
    done, rows = 0, []
    for e, name in zip(elements, named):
        parent = elements[max(e.parent, 0)]
        text = max(e.text, 1)
        rows.append((e.depth, np.log1p(e.text), e.links / text, e.text / e.elements, 100 * e.stops / text, e.own / text, name > 0, name < 0,
                     e.tag[:1] == "h" and e.tag[1:].isdigit(), e.tag in ("p", "blockquote", "pre"), e.tag in ("li", "ul", "ol", "td"), len(parent.children),
                     e.text / max(parent.text, 1), done / total, e.text / total, sum(elements[c].tag == e.tag for c in parent.children[:50])))
        done += e.own
    return np.array(rows, np.float32)


class BoostedTrees:
    """Trees of depth 3 fitted one after the other to the gradient of the logistic loss."""

    def __init__(self) -> None:
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def raw(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for features, cuts, values in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(3):
                at = 2 * at + 1 + (x[np.arange(len(x)), features[at]] > cuts[at])
            total += values[at - 7]
        return total

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3) -> None:
        edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, 33)[:-1])) for k in range(x.shape[1])]
        bins = np.stack([np.searchsorted(edge, x[:, k], "left") for k, edge in enumerate(edges)], 1)
        score = np.zeros(len(x))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            features, cuts, at = np.zeros(7, np.int64), np.full(7, np.inf, np.float32), np.zeros(len(x), np.int64)
            for node in range(7):
                own = np.flatnonzero(at == node)
                best = 1e-6
                for k, edge in enumerate(edges):
                    g = np.cumsum(np.bincount(bins[own, k], gradient[own], len(edge) + 1))
                    h = np.cumsum(np.bincount(bins[own, k], weight[own], len(edge) + 1))
                    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                    if len(gain) and gain.max() > best:
                        best, features[node], cuts[node] = gain.max(), k, edge[gain.argmax()]
                at[own] = 2 * node + 1 + (x[own, features[node]] > cuts[node])
            leaf = at - 7
            values = rate * np.bincount(leaf, gradient, 8) / (np.bincount(leaf, weight, 8) + 1)
            self.trees.append((np.append(features, np.zeros(8, np.int64)), np.append(cuts, np.zeros(8, np.float32)), values))
            score += values[leaf]


def train(pages: DataFrame, sample_rows: int = 400) -> BoostedTrees | None:
    """Learn from pages whose markup names their parts, to find the parts where nothing does.

    At most ``sample_rows`` pages, chosen by a hash of their text, are described. Half of the rows
    are shown without the names, so that text, links and structure have to decide. Without named
    articles and other parts there is no model.
    """
    chosen = pages.where("html is not null").select(F.xxhash64("html").alias("h"), "html").orderBy("h").limit(sample_rows)
    rows, labels = [], []
    for _, html in chosen.toLocalIterator():
        elements, _ = parse(html)
        named, x = np.array(purpose(elements)), describe(elements)
        kept = (named != 0) & (x[:, 1] > 0)
        rows.append(x[kept])
        labels.append(named[kept] > 0)
    y = np.concatenate([*labels, np.zeros(0, bool)])
    if not 0 < y.sum() < len(y):
        return None
    x = np.concatenate(rows)
    plain, misplaced = x.copy(), x[y]
    plain[:, 6:8] = 0
    misplaced[:, 6:8] = 0, 1  # other parts can look like an article
    model = BoostedTrees()
    model.fit(np.concatenate([x, x, plain, misplaced]), np.concatenate([y, y, y, np.zeros(len(misplaced), bool)]).astype(float))
    return model


def decide(elements: list[Element], score: np.ndarray) -> list[bool]:
    """Whether each element is part of the article, by the best consistent choice for all.

    An element is before, in, or removed from the article. Below a removed one everything is
    removed. Beginning or removing a part costs as much as a few words, but removing one that
    clearly doesn't belong costs nothing, however short it is.
    """
    change = 25.0
    removal = np.where(score <= UNWANTED, 0.0, change).tolist()
    best = [[0.0, 0.0, 0.0] for _ in elements]
    for i in range(len(elements) - 1, -1, -1):
        e = elements[i]
        own = best[i]
        own[1] += float(np.clip(score[i], -4, 4)) * (e.own + 1)
        if e.parent >= 0:
            above = best[e.parent]
            above[0] += max(own[0], own[1] - change)
            above[1] += max(own[1], own[2] - removal[i])
    state = [0] * len(elements)
    for i, e in enumerate(elements):
        own, above = best[i], state[e.parent] if i else 0
        if above == 0:
            state[i] = int(own[1] - change > own[0])
        elif above == 1:
            state[i] = 1 if own[1] >= own[2] - removal[i] else 2
        else:
            state[i] = 2
    return [s == 1 for s in state]


def main_text(pages: DataFrame, model: BoostedTrees | None, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of the whole ``html``, of every row.

    Blocks are joined by an empty line. Null pages and pages without an article have an empty text.
    Repeated rows are each kept. Time grows in proportion to a page's length, however it is nested.
    """
    chosen = pages.select(*keep, F.col("html").cast("string").alias("_html"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]), "text string"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                parsed = [parse(html or "") for html in part.column(part.num_columns - 1).to_pylist()]
                if model:
                    scores = model.raw(np.concatenate([describe(elements) for elements, _ in parsed]))
                else:
                    scores = 3.0 * np.array([n for elements, _ in parsed for n in purpose(elements)])
                found, at = [], 0
                for elements, blocks in parsed:
                    kept = decide(elements, scores[at : at + len(elements)])
                    at += len(elements)
                    found.append("\n\n".join(text for i, text in blocks if kept[i]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.string())], names=[*part.schema.names[:-1], "text"])

    return chosen.mapInArrow(texts, schema)
