"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a row of text blocks. A classifier says how likely each block
is to be content; the two costs of deciding against it are the capacities of
the block's edges to the terminals. Neighbouring blocks, and blocks under one
parent element, are joined by smoothness edges that weaken with their distance
in the document tree. The minimum cut is the labelling of least total cost: an
odd short line inside an article stays, a long sentence in a menu goes.

The classifier adds two parts: what the enclosing elements say about
themselves, and a logistic regression on the block's shape (length, links,
punctuation), trained here on blocks whose elements leave no doubt.

Names mislead on wrappers: ``<div class="with-sidebar">`` may hold the whole
page, and so may a form. An element around the page's chief text is therefore
no boilerplate, whatever it is called.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import hashed_sample
from martlens.llm.logistic import fit_logistic

#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas audio video map".split())
#: Form controls and their labels.
CONTROLS = frozenset("form button select option optgroup textarea input label fieldset legend datalist output".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that a sibling of the same kind, or for p any block, ends.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

BOILERPLATE_ELEMENTS = frozenset("nav footer aside menu dialog".split()) | CONTROLS - {"form"}
CONTENT_ELEMENTS = frozenset("article main".split())
#: Whole words in class, id and role that name boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination pager footer header masthead sidebar aside widget related recommended share sharing social comment "
    "comments respond disqus replies reply complementary contentinfo search toolbar copyright legal disclaimer".split()
)
#: Those of them that name what readers wrote; the page's chief text is never in there.
READER_NAMES = frozenset("comment comments respond disqus replies reply".split())
CONTENT_NAMES = frozenset("article content main post entry story body".split())

#: Log-odds of being content, by what the nearest telling element is.
CUES = {"boilerplate": -8.0, "content": 4.0, "": 0.0}
SMOOTHNESS = 1.5
#: Weights of a block's shape, and the intercept, where no page has telling elements: long sentences without links are content.
USUAL_SHAPE = (0.8, -3.0, 1.0, 0.0, -2.0)
#: Without any content element, the element that holds this share of a page's text is its wrapper.
WRAPPED_SHARE = 0.8


@dataclass
class Block:
    text: str
    cue: str
    parent: int
    depth: int
    link_share: float


def _says(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """What an element says about itself: boilerplate, named (boilerplate by its name alone), readers, header, main, article, content or nothing."""
    if tag in BOILERPLATE_ELEMENTS:
        return "boilerplate"
    if tag in CONTENT_ELEMENTS:
        return tag
    if tag in ("html", "body"):
        return ""
    names = {w for key, value in attrs if key in ("class", "id", "role") and value for w in re.findall(r"[a-z]+", value.lower())}
    if tag == "form" or names & BOILERPLATE_NAMES:
        return "header" if tag == "header" else "readers" if names & READER_NAMES else "named"
    return "header" if tag == "header" else "content" if names & CONTENT_NAMES else ""


class _Blocks(HTMLParser):
    """Collects the text blocks of a page; markup may be unclosed, misnested or cut off."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]  # tag, number
        self.elements: list[tuple[int, str]] = [(0, "")]  # the enclosing element's number, and what this one says
        self.inside: list[int] = []  # the innermost element of each block
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.unseen = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            level = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] not in INLINE)
            parent = self.open[max(level - 1, 0)][1]
            self.blocks.append(Block(text, "", parent, level, min(1.0, self.linked / len(text))))
            self.inside.append(self.open[-1][1])
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            ends = SELF_CLOSING.get(tag, set()) | {"p"}
            while self.open[-1][0] in ends or self.open[-1][0] in INLINE and any(t in ends for t, _ in self.open[-6:]):
                self.end_innermost()
        if tag in VOID:
            return
        self.elements.append((self.open[-1][1], _says(tag, attrs)))
        self.open.append((tag, len(self.elements) - 1))
        self.unseen += tag in UNSEEN

    def updatepos(self, i, j):
        return j  # line numbers aren't needed

    def end_innermost(self) -> None:
        self.unseen -= self.open.pop()[0] in UNSEEN

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        if any(t == tag for t, _ in self.open):
            while self.open[-1][0] != tag:
                self.end_innermost()
            self.end_innermost()

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            if any(t == "a" for t, _ in self.open[-3:]):
                self.linked += len(data)


    def wrappers(self) -> set[int]:
        """The elements around the page's chief text: its ``main``, or else its longest article or other content element."""
        size = [0] * len(self.elements)
        for element, block in zip(self.inside, self.blocks):
            size[element] += len(block.text)
        for element in range(len(size) - 1, 0, -1):
            size[self.elements[element][0]] += size[element]
        written = [False]  # by readers
        for outer, says in self.elements[1:]:
            written.append(written[outer] or says == "readers")
        for kind in ("main", "article", "content"):
            told = (e for e, (_, says) in enumerate(self.elements) if says == kind and size[e] and not written[e])
            chief = max(told, key=size.__getitem__, default=0)
            if chief:
                break
        else:
            chief = max((e for e in range(len(size)) if size[e] >= WRAPPED_SHARE * size[0]), default=0)
        found = {chief}
        while chief:
            chief = self.elements[chief][0]
            found.add(chief)
        return found

    def with_cues(self) -> list[Block]:
        """The blocks, each with what the elements around it say: boilerplate if any does, else content if any does."""
        around, cues = self.wrappers(), [""]
        for element, (outer, says) in enumerate(self.elements[1:], 1):
            told = cues[outer]
            if told != "boilerplate":
                if says == "boilerplate" or says in ("named", "readers") and element not in around or says == "header" and told != "content":
                    told = "boilerplate"
                elif says in ("main", "article", "content"):
                    told = "content"
            cues.append(told)
        for element, block in zip(self.inside, self.blocks):
            block.cue = cues[element]
        return self.blocks


def text_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.with_cues()


def shape(block: Block) -> list[float]:
    words = block.text.count(" ") + 1
    return [np.log1p(words), block.link_share, float(block.text[-1] in ".!?…\"'”»"), np.log1p(len(block.text) / words)]


def content_labels(to_content: np.ndarray, to_boilerplate: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """The cheapest labelling: True for content.

    ``to_content[i]`` is paid if block i is labelled boilerplate and
    ``to_boilerplate[i]`` if content; an edge (i, j, w) costs w if its ends
    differ. Flow is pushed along rising distances from the source, content,
    until no way is left, then distances are taken anew; in the end the source
    is cut off.
    """
    direct = np.minimum(to_content, to_boilerplate)
    supply, demand = (to_content - direct).tolist(), (to_boilerplate - direct).tolist()
    near: list[dict[int, float]] = [{} for _ in supply]
    for i, j, w in edges:
        near[i][j] = near[i].get(j, 0) + w
        near[j][i] = near[j].get(i, 0) + w
    ways = [list(others) for others in near]
    while True:
        distance = {i: 0 for i, s in enumerate(supply) if s > 1e-9}
        sources, queue, reached = list(distance), deque(distance), False
        while queue:
            i = queue.popleft()
            reached |= demand[i] > 1e-9
            for j in ways[i]:
                if near[i][j] > 1e-9 and j not in distance:
                    distance[j] = distance[i] + 1
                    queue.append(j)
        if not reached:
            return np.array([i in distance for i in range(len(supply))], bool)
        tried = [0] * len(supply)
        for source in sources:
            path = [source]
            while path and supply[source] > 1e-9:
                i = path[-1]
                if demand[i] > 1e-9:
                    steps = list(zip(path, path[1:]))
                    flow = min([supply[source], demand[i], *(near[a][b] for a, b in steps)])
                    supply[source] -= flow
                    demand[i] -= flow
                    for a, b in steps:
                        near[a][b] -= flow
                        near[b][a] += flow
                    path = [source]
                elif tried[i] == len(ways[i]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    j = ways[i][tried[i]]
                    if near[i][j] > 1e-9 and distance.get(j) == distance[i] + 1:
                        path.append(j)
                    else:
                        tried[i] += 1


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page in order, joined by one blank; empty if there are none."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    odds = np.array([shape(b) for b in blocks]) @ weights[:-1] + weights[-1] + [CUES[b.cue] for b in blocks]
    edges, last_under = [], {}
    for i, block in enumerate(blocks):
        if i:
            apart = abs(block.depth - blocks[i - 1].depth) + (block.parent != blocks[i - 1].parent)
            edges.append((i - 1, i, SMOOTHNESS / (1 + apart)))
        if last_under.get(block.parent, i) < i - 1:
            edges.append((last_under[block.parent], i, SMOOTHNESS / 2))
        last_under[block.parent] = i
    kept = content_labels(np.logaddexp(0, odds), np.logaddexp(0, -odds), edges)
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def shape_weights(pages: DataFrame, html: str = "html", sample_pages: int = 1000, sample_shapes: int = 200_000, seed: int = 17) -> np.ndarray:
    """Trains the shape classifier on blocks of about ``sample_pages`` pages whose elements are telling.

    Of the shapes found there, ``sample_shapes`` are used at most. Pages and
    shapes are chosen by a hash, so the same table always gives the same
    weights. Half the log-odds are kept, as shape alone says less than a page's
    own markup. Pages without telling elements give USUAL_SHAPE.
    """
    sample = hashed_sample(pages.select(html), html, sample_pages, seed)

    def shapes(batches):
        for batch in batches:
            told = [(shape(b), b.cue == "content") for page in batch[html] for b in text_blocks(page) if b.cue]
            if told:
                yield pd.DataFrame({"shape": [s for s, _ in told], "content": [c for _, c in told]})

    rows = sample.mapInPandas(shapes, "shape array<double>, content boolean").distinct()
    rows = rows.orderBy(F.xxhash64("shape", F.lit(seed)), "shape", "content").limit(sample_shapes).toPandas()
    if rows["content"].nunique() < 2:
        return np.array(USUAL_SHAPE)
    return fit_logistic(np.array(rows["shape"].tolist()), rows["content"].to_numpy(float)) / 2


def with_main_text(pages: DataFrame, name: str = "text", html: str = "html", weights: np.ndarray | None = None) -> DataFrame:
    """``pages`` with the main text of ``html`` as column ``name``.

    Character references are decoded and white space runs become one blank.
    A null or empty page, or one without content, gives an empty text. Pages
    are read whole, however long.
    """
    learned = shape_weights(pages, html) if weights is None else weights

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, learned) for page in batch], dtype=object)

    return pages.withColumn(name, extract(F.col(html)))
