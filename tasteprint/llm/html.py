"""Main text of web pages by belief propagation over the element tree.

Each block element of a page is either part of the article or not.  Its own
traits (tag, names, text length, links) speak for one or the other, and an
element mostly agrees with its parent.  Both potentials are counted on labelled
pages.  Messages are passed from the leaves to the root and back, which gives
each element's exact probability given the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.llm.labelled_pages import PAGES

#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q ruby rt rp s samp"
    " small source span strike strong sub sup time tt u var wbr br".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button canvas audio video".split())
#: What may stand in a page's head; anything else ends it, as its end tag can be left out.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: A new element of these ends an open one of the same group; a paragraph is ended by any block.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in classes, ids and roles that say what an element is for.
NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|aside|widget"
    r"|related|recommended|share|sharing|social|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login"
    r"|search|form|comments?|replies|discussion|article\w*|content|main|post|entry|story|body|text)(?![a-z])"
)
#: Names that mean the same.
KIND = {
    "ad": "ads? advert\\w* sponsor\\w* promo\\w* banner",
    "menu": "nav\\w* menu breadcrumbs? header masthead footer",
    "beside": "sidebar aside widget related recommended share sharing social",
    "notice": "cookies? consent notice alert popup modal",
    "form": "newsletter subscribe signup login search form",
    "comment": "comments? replies discussion",
    "article": "article\\w* content main post entry story body text",
}
_KIND = [(kind, re.compile(words.replace(" ", "|"))) for kind, words in KIND.items()]


@dataclass
class Element:
    tag: str
    parent: int
    kinds: tuple[str, ...] = ()
    labelled: bool = False
    letters: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """The block elements of a page in order, parents first, and its blocks of text."""

    html: str
    elements: list[Element] = field(default_factory=lambda: [Element("page", -1)])
    #: (element, pieces of text)
    blocks: list[tuple[int, list[str]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.hidden, self.links = [0], [], 0
        self.fresh = True
        self.feed(self.html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and self.hidden[-1][0] == "head" and tag not in IN_HEAD:
            self.hidden.pop()
        if tag in HIDDEN:
            self.hidden.append((tag, len(self.open)))
        elif tag == "body":
            self.hidden.clear()
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
        else:
            self.fresh = True
            if not self.hidden:
                self._imply(tag)
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            found = {next(kind for kind, words in _KIND if words.fullmatch(n)) for n in NAMES.findall(names)} if names else ()
            marked = any(k == "data-main" for k, _ in attrs)
            self.elements.append(Element(tag, self.open[-1], tuple(found), marked))
            if tag not in EMPTY:
                self.open.append(len(self.elements) - 1)

    def _imply(self, tag: str) -> None:
        top = self.elements[self.open[-1]].tag
        while top == "p" or top in CLOSES.get(tag, ()):
            self.open.pop()
            top = self.elements[self.open[-1]].tag

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            tags = [hidden for hidden, _ in self.hidden]
            if tag in tags:
                del self.hidden[tags.index(tag) :]
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        else:
            self.fresh, self.links = True, 0
            for depth in range(len(self.open) - 1, 0, -1):
                if self.elements[self.open[depth]].tag == tag:
                    del self.open[depth:]
                    # A hidden element that was never closed ends with the one around it.
                    self.hidden = [(hidden, at) for hidden, at in self.hidden if at <= depth]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append((self.open[-1], []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        element = self.elements[self.open[-1]]
        element.letters += len(data)
        element.linked += len(data) * (self.links > 0)


def traits(element: Element) -> Iterable[str]:
    """What speaks for or against an element by itself."""
    yield "tag " + element.tag
    for kind in element.kinds:
        yield "name " + kind
    if element.letters:
        yield f"letters {min(2, element.letters // 40)}"
        yield f"linked {2 * element.linked > element.letters}"


@dataclass
class MainTextModel:
    """Potentials of single elements and of parent and child, as ratios or shares of labelled elements."""

    odds: dict[str, float]
    #: agree[p][c]: share of children labelled c under a parent labelled p
    agree: list[list[float]]

    @classmethod
    def fit(cls, pages: Iterable[str]) -> MainTextModel:
        """Count on pages whose article blocks carry ``data-main``; an element around blocks goes with most of their text."""
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        total, pairs = [1, 1], [[1, 1], [1, 1]]
        for page in map(Page, pages):
            weight = [[0, e.letters][:: 1 if e.labelled else -1] for e in page.elements]
            for i in range(len(weight) - 1, 0, -1):
                up = weight[page.elements[i].parent]
                up[0] += weight[i][0]
                up[1] += weight[i][1]
            label = [int(w[1] > w[0]) for w in weight]
            for i, element in enumerate(page.elements[1:], 1):
                if sum(weight[i]):
                    total[label[i]] += 1
                    seen[label[i]].update(traits(element))
                    if element.parent:
                        pairs[label[element.parent]][label[i]] += 1
        shares = [{t: (seen[y][t] + 0.5) / (total[y] + 1) for t in seen[0].keys() | seen[1].keys()} for y in (0, 1)]
        odds = {trait: share / shares[0][trait] for trait, share in shares[1].items()}
        return cls(odds, [[n / sum(row) for n in row] for row in pairs])

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of belonging to the article: sum-product up and down the tree."""
        own = []
        for element in elements:
            odds = 1.0
            for trait in traits(element):
                odds *= self.odds.get(trait, 1.0)
            own.append(odds / (1 + odds))
        (oo, om), (mo, mm) = self.agree
        # Beliefs from below, as the share of "article"; what a child tells its parent is kept for the way down.
        below, told = own[:], [0.5] * len(own)
        for i in range(len(own) - 1, 0, -1):
            b = below[i]
            other, main = oo * (1 - b) + om * b, mo * (1 - b) + mm * b
            told[i] = main / (other + main)
            up = elements[i].parent
            below[up] = _both(below[up], told[i])
        belief = below[:]
        for i in range(1, len(own)):
            rest = _both(belief[elements[i].parent], 1 - told[i])
            above = _share((1 - rest) * om + rest * mm, (1 - rest) * oo + rest * mo)
            belief[i] = _both(below[i], above)
        return belief

    def main_text(self, html: str | None) -> str:
        """The article's blocks, white space in each made single, joined by empty lines; empty if there is none."""
        page = Page(html or "")
        belief = self.marginals(page.elements)
        blocks = (" ".join("".join(pieces).split()) for element, pieces in page.blocks if belief[element] > 0.5)
        return "\n\n".join(filter(None, blocks))


def _share(yes: float, no: float) -> float:
    return min(max(yes / (yes + no), 1e-12), 1 - 1e-12)


def _both(a: float, b: float) -> float:
    """Two independent beliefs taken together."""
    return _share(a * b, (1 - a) * (1 - b))


def extract_main_text(pages: DataFrame, labelled: Iterable[str] = PAGES) -> DataFrame:
    """``pages`` with a column ``text`` (replacing any) that holds the main text of ``html``; null and empty pages give an empty text."""
    model = MainTextModel.fit(labelled)

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(h) for h in html], dtype="object")

    return pages.withColumn("text", extracted("html"))


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
