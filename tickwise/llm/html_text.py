"""Main text of web pages by boosted trees over the nodes of the document tree.

Every block element gets the probability that its subtree holds part of the
article.  The most likely labelling in which no element is kept below one that
is dropped decides what is returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.boosted_trees import BoostedTrees

#: Elements that structure a page; all others only mark up text within them.
BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th blockquote pre "
                   "figure figcaption nav header footer aside form fieldset menu dialog details summary address hr".split())
UNREAD = frozenset("script style template noscript title svg iframe object select button textarea".split())
#: Unread elements that never hold the parts of a page below; where one of these starts, the unread one was not closed.
UNCLOSED = frozenset("svg select button title iframe".split())
PARTS = BLOCKS - frozenset("div hr table tbody tr td th".split())
VOID = frozenset("hr br img input meta link area base col embed source track wbr".split())
#: Open elements that the start of another one ends, up to the given container.
IMPLIED_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
                "td": ("td th", "tr"), "th": ("td th", "tr")}
FRAME_TAGS = frozenset("nav header footer aside form menu dialog".split())
ARTICLE_WORDS = frozenset("article articlebody content main post entry story text body blog page hentry".split())
FRAME_WORDS = frozenset("nav navbar menu header footer sidebar side aside ad ads advert adverts advertisement banner sponsor sponsored promo "
                        "cookie consent notice alert popup modal newsletter subscribe signup login search form comment comments reply respond "
                        "discussion disqus related recommended share social breadcrumb breadcrumbs pagination widget copyright tags meta".split())
#: Pages that a task reads before it scores their elements together.
PAGES = 256
_MARK = "\ue000"


class _Node:
    __slots__ = ("tag", "parent", "depth", "frame", "article", "children", "chars", "linked", "marks", "nodes")

    def __init__(self, tag, parent, words):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        self.frame, self.article = bool(words & FRAME_WORDS), bool(words & ARTICLE_WORDS)
        self.children, self.chars, self.linked, self.marks, self.nodes = [], 0, 0, 0, 1
        if parent:
            parent.children.append(self)


class PageTree(HTMLParser):
    """Block elements of a page and its pieces of text in order, each with the element that holds it."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.at = _Node("html", None, frozenset())
        self.nodes, self.pieces = [self.at], [(self.at, [])]
        self.links, self.unread = 0, []  # open unread elements, each with the element that holds it
        self.feed(page)
        self.close()
        for node in reversed(self.nodes[1:]):  # children follow their parents
            up = node.parent
            up.chars, up.linked, up.marks, up.nodes = up.chars + node.chars, up.linked + node.linked, up.marks + node.marks, up.nodes + node.nodes

    def parse_marked_section(self, i, report=1):
        """Read ``<![...>`` as the comment that browsers take it for."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _move(self, node):
        self.at = node
        self.pieces.append((node, []))

    def _end(self, tags, until=()):
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in until:
            node = node.parent
        if node.parent and node.tag in tags:
            self._move(node.parent)
            while self.unread and self.unread[-1][1].depth > self.at.depth:
                self.unread.pop()

    def handle_starttag(self, tag, attrs):
        if tag in UNREAD:
            self.unread.append((tag, self.at))
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.pieces[-1][1].append(" ")
        elif tag in BLOCKS and tag != "html":
            while self.unread and self.unread[-1][0] in UNCLOSED and tag in PARTS:
                self.unread.pop()
            if self.at.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                self._move(self.at.parent)
            if tag in IMPLIED_ENDS:
                ends, until = IMPLIED_ENDS[tag]
                self._end(ends.split(), until.split())
            words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower()
            self.links = 0
            node = _Node(tag, self.at, frozenset(re.findall("[a-z]+", words)))
            self.nodes.append(node)
            self._move(self.at if tag in VOID else node)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag in BLOCKS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in UNREAD:
            at = max((i for i, (name, _) in enumerate(self.unread) if name == tag), default=None)
            if at is not None:
                del self.unread[at:]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self._end((tag,))

    def handle_data(self, data):
        if self.unread:
            return
        self.pieces[-1][1].append(data)
        self.at.marks += _MARK in data
        size = len(data.strip())
        self.at.chars += size
        self.at.linked += size if self.links else 0

    def features(self) -> list[tuple]:
        """One row per element: kind, attribute words, depth, siblings, and density of text and links below it.

        A form around most of the page's text is no part of its frame.
        """
        rows, above, most = [], {None: (False, False)}, self.nodes[0].chars / 2
        for node in self.nodes:
            framed, within = above[node.parent]
            frame_tag = node.tag in FRAME_TAGS and not (node.tag == "form" and node.chars > most)
            framed, within = framed or node.frame or frame_tag, within or node.article or node.tag in ("article", "main")
            above[node] = framed, within
            peers = node.parent.children if node.parent else [node]
            up = node.parent or node
            rows.append((frame_tag, node.tag in ("article", "main"), node.tag[0] == "h" and node.tag[1:].isdigit(), node.tag == "p",
                         node.tag in ("li", "ul", "ol"), node.tag in ("html", "body"), node.frame, node.article, framed, within, node.depth,
                         len(peers), log1p(node.chars), node.linked / (node.chars + 1), log1p(node.nodes), node.chars / node.nodes,
                         node.chars / (up.chars + 1)))
        return rows

    def text(self, chances) -> str:
        """Text blocks of the kept elements, one per line."""
        keep, drop = {}, {}
        for node, p in zip(reversed(self.nodes), reversed(chances)):
            p = min(max(float(p), 1e-6), 1 - 1e-6)
            drop[node] = log(1 - p) + sum(drop[c] for c in node.children)
            keep[node] = log(p) + sum(max(keep[c], drop[c]) for c in node.children)
        kept = set()
        for node in self.nodes:
            if (node.parent is None or node.parent in kept) and keep[node] > drop[node]:
                kept.add(node)
        blocks = (" ".join("".join(parts).split()) for node, parts in self.pieces if node in kept)
        return "\n".join(b for b in blocks if b)


def example_page(rng: np.random.Generator) -> str:
    """A made-up page for training; its article text carries a mark."""
    pick = lambda *options: options[rng.integers(len(options))]
    words = lambda n: " ".join("x" * k for k in rng.integers(1, 10, max(1, n)))
    main = lambda n: _MARK + words(n)
    links = lambda n: "".join(f"<li><a href='/'>{words(int(rng.integers(1, 4)))}</a></li>" for _ in range(n))
    wrap = lambda tag, name, inner: f"<{tag}{f' class={chr(34)}{name}{chr(34)}' if name else ''}>{inner}</{tag}>"

    def frame():
        name = pick(*sorted(FRAME_WORDS))
        inner = pick(words(int(rng.integers(1, 40))), f"<ul>{links(int(rng.integers(2, 12)))}</ul>",
                     "".join(f"<p>{words(int(rng.integers(3, 60)))}</p>" for _ in range(rng.integers(1, 6))),
                     f"<h3>{words(2)}</h3><div><p>{words(int(rng.integers(3, 50)))}</p></div>")
        return pick(wrap(pick(*sorted(FRAME_TAGS)), "", inner), wrap(pick("div", "section", "ul"), name, inner))

    size = lambda: int(np.exp(rng.uniform(0, 6)))
    parts = [f"<h1>{main(int(rng.integers(1, 12)))}</h1>"] * int(rng.random() < 0.9)
    for _ in range(int(np.exp(rng.uniform(0, 3)))):
        parts.append(pick(*[f"<p>{main(size())}</p>"] * 6, f"<p><b>{main(size())}<br>", f"<h2>{main(3)}</h2>", f"<blockquote><p>{main(20)}</p></blockquote>",
                          "<ul>" + "".join(f"<li>{main(int(rng.integers(1, 20)))}</li>" for _ in range(4)) + "</ul>", f"<div>{main(size())}</div>"))
        if rng.random() < 0.05:
            parts.append(frame())
    inner = "".join(parts)
    article = pick(wrap("article", "", inner), wrap("article", "", inner), wrap("main", "", inner), wrap(pick("div", "section"), pick(*sorted(ARTICLE_WORDS)), inner),
                   wrap("main", "", wrap("div", "", inner)))
    around = lambda: "".join(frame() for _ in range(rng.integers(0, 4)))
    return f"<html><body>{around()}{article}{around()}</body></html>"


@lru_cache(maxsize=1)
def train_extractor(pages: int = 500, seed: int = 3) -> BoostedTrees:
    """Fit the trees on made-up pages with varied containers, frames and lengths."""
    rng = np.random.default_rng(seed)
    trees = [PageTree(example_page(rng)) for _ in range(pages)]
    rows = np.array([f for t in trees for f in t.features()], float)
    return BoostedTrees().fit(rows, np.array([n.marks > 0 for t in trees for n in t.nodes], float))


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page; empty for null pages and pages without an article."""
    trees = [PageTree(page or "") for page in pages]
    chances = model.probabilities(np.array([f for t in trees for f in t.features()], float)) if trees else []
    out, at = [], 0
    for tree in trees:
        out.append(tree.text(chances[at:at + len(tree.nodes)]))
        at += len(tree.nodes)
    return out


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    Blocks of the article are joined by line feeds, white space inside a block
    is one space, and character references are decoded.  Null and empty pages
    give an empty text.  Rows that repeat an id are each returned; other columns
    are not read.
    """
    model = train_extractor()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAGES):
                part = batch.slice(at, PAGES)
                texts = extract(part.column(2).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
