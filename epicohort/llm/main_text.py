"""The main text of web pages, chosen block by block with boosted trees.

Every block element has features of its own, its subtree, its ancestors and its siblings. The trees
give the odds that its text belongs to the article. The choices are then made from the top down: a
subtree is kept as a whole, dropped as a whole, or left to its children, whichever fits the odds best,
so no block is kept inside a part that is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.llm.boosting import Boosted, fit
from epicohort.llm.example_pages import NAMES, example_page
from epicohort.llm.tables import steps

EXAMPLES = 1200
#: What it costs, in log odds, to treat children differently.
SPLIT = 0.5
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template head title svg object iframe select option button textarea canvas audio video".split())
#: Elements in whose language a slash closes an element.
FOREIGN = frozenset(["svg", "math"])
#: Elements that can't stand in a picture or formula and end it, and parts of these in which they can.
ENDS_FOREIGN = frozenset("b big blockquote body br center code dd div dl dt em h1 h2 h3 h4 h5 h6 head hr i img li menu nobr ol p pre s small span strike strong sub sup table tt u ul var".split())
HTML_INSIDE = frozenset("foreignobject desc title mtext mi mo mn ms annotation-xml".split())
#: What can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: An open element on the left ends when one on the right begins.
ENDS = {"p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
CLOSED_BY = {new: {old for old, news in ENDS.items() if new in news} for news in ENDS.values() for new in news}
#: Elements that an implied end never reaches out of.
WALLS = frozenset("table ul ol dl div article section main body html td th".split())
KINDS = [*NAMES]
KIND_OF = {word: i for i, (kind, names) in enumerate(NAMES.items()) for name in names.split() for word in [name]}
TAG_GROUPS = ["p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol li dl dt dd", "table tr td th tbody", "div", "article main", "section", "nav", "header", "footer", "aside", "form fieldset", "figure figcaption", "body html"]
TAG_GROUP = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}


@lru_cache(1 << 14)
def _kinds(names: str) -> tuple[int, ...]:
    """Which kinds of page parts the class and id names point to."""
    whole = names.lower().split()
    words = {*whole, *(w for n in whole for w in re.split(r"[-_]+", re.sub(r"\d+", "", n)))}
    return tuple({KIND_OF[w] for w in words if w in KIND_OF})


class _Page(HTMLParser):
    """The block elements of a page in page order, and its pieces of text with their blocks."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.names, self.marks = ["html"], [-1], [0], [()], [None]
        self.pieces: list[tuple[int, str, bool]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.silent, self.links = 0, 0
        self.feed(html)
        self.close()

    def _leave(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            if tag not in INLINE:
                self.pieces.append((-1, " ", False))
        del self.open[at:]

    def _leave_head(self) -> None:
        at = next((i for i, (tag, _) in enumerate(self.open) if tag == "head"), 0)
        if at:
            self._leave(at)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._leave_head()
        if tag in ENDS_FOREIGN:
            inside = [at for at, (open_tag, _) in enumerate(self.open) if open_tag in FOREIGN]
            if inside and not any(open_tag in HTML_INSIDE for open_tag, _ in self.open[inside[-1] :]):
                self._leave(inside[-1])
        if tag in CLOSED_BY:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in CLOSED_BY[tag]:
                    self._leave(at)
                    break
                if self.open[at][0] in WALLS:
                    break
        if tag not in INLINE:
            self.pieces.append((-1, " ", False))
        if tag in VOID:
            return
        block = self.open[-1][1]
        if tag not in INLINE and tag not in SILENT:
            found = dict(attrs)
            self.tags.append(tag)
            self.parents.append(block)
            self.depths.append(self.depths[block] + 1)
            self.names.append(_kinds(f"{found.get('class') or ''} {found.get('id') or ''}"))
            self.marks.append(found.get("data-main"))
            block = len(self.tags) - 1
        self.open.append((tag, block))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        # Browsers ignore the slash, but for pictures and formulas.
        if tag in FOREIGN or any(open_tag in FOREIGN for open_tag, _ in self.open):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._leave(at)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._leave_head()
        if not self.silent:
            self.pieces.append((self.open[-1][1], data, self.links > 0))

    def features(self) -> np.ndarray:
        n = len(self.tags)
        own = np.zeros((n, 4))  # characters, those in links, signs, words
        for block, text, link in self.pieces:
            if block >= 0:
                size = len(text.strip())
                row = own[block]
                row[0] += size
                row[1] += size * link
                row[2] += text.count(".") + text.count(",")
                row[3] += text.count(" ") + (size > 0)
        parents = self.parents
        total, children = own.copy(), np.zeros(n)
        groups = np.array([TAG_GROUP.get(t, len(TAG_GROUPS)) for t in self.tags])
        paragraphs = (groups == 0).astype(float)
        kinds = np.zeros((n, len(KINDS)))
        for i, names in enumerate(self.names):
            for k in names:
                kinds[i, k] = 1
        tags = np.eye(len(TAG_GROUPS) + 1)[groups]
        above, above_tags = np.zeros_like(kinds), np.zeros_like(tags)
        for i in range(1, n):
            p = parents[i]
            above[i] = np.maximum(above[p], kinds[p])
            above_tags[i] = np.maximum(above_tags[p], tags[p])
        for i in range(n - 1, 0, -1):
            total[parents[i]] += total[i]
            paragraphs[parents[i]] += paragraphs[i]
            children[parents[i]] += 1
        parent = np.maximum(np.array(parents), 0)
        before = np.zeros(n)  # text of the sibling before
        last: dict[int, int] = {}
        for i in range(1, n):
            before[i] = total[last[parents[i]], 0] if parents[i] in last else 0
            last[parents[i]] = i
        size = total[:, 0]
        ratio = lambda a, b: a / np.maximum(b, 1)
        return np.column_stack([
            np.log1p(own[:, 0]), np.log1p(size), ratio(total[:, 1], size), ratio(total[:, 2], total[:, 3]), ratio(size, total[:, 3]), ratio(size, size[0]), ratio(size, size[parent]),
            np.log1p(before), np.log1p(paragraphs), paragraphs[parent], children, children[parent], np.array(self.depths), np.cumsum(own[:, 0]) / max(1, size[0]), tags, above_tags[:, 4:], kinds, above,
        ])

    def text(self, odds: np.ndarray) -> str:
        """The text of the blocks that the best consistent choice keeps."""
        n, odds = len(odds), np.clip(odds, -6, 6)
        all_of, best = odds.copy(), np.zeros(n)  # keeping a whole subtree; the best of its three ways
        of_children = np.zeros(n)
        for i in range(n - 1, -1, -1):
            best[i] = max(all_of[i], -all_of[i], abs(odds[i]) + of_children[i] - SPLIT)
            if i:
                all_of[self.parents[i]] += all_of[i]
                of_children[self.parents[i]] += best[i]
        # 1 keep all, -1 drop all, 0 let the children decide.
        way = np.where(best == all_of, 1, np.where(best == -all_of, -1, 0))
        for i in range(1, n):
            if way[self.parents[i]]:
                way[i] = way[self.parents[i]]
        kept = np.where(way == 0, odds > 0, way > 0)
        return " ".join("".join(text for block, text, _ in self.pieces if block < 0 or kept[block]).split())


@lru_cache(1)
def main_text_model() -> Boosted:
    """The model, trained on ``EXAMPLES`` made-up pages; always the same."""
    x, y = [], []
    for seed in range(EXAMPLES):
        page = _Page(example_page(seed))
        marks = page.marks
        for i in range(1, len(marks)):
            marks[i] = marks[i] or marks[page.parents[i]]
        features = page.features()
        some = [i for i in range(1, len(marks)) if features[i, 0] > 0 or marks[i] == "1" or page.tags[i] != "div"]
        x.append(features[some])
        y.append(np.array([marks[i] == "1" for i in some], dtype=float))
    return fit(np.concatenate(x), np.concatenate(y))


def extract(pages: list[str | None], model: Boosted) -> list[str]:
    """The main text of each page."""
    parsed = [_Page(html) if html else None for html in pages]
    features = [p.features() for p in parsed if p]
    if not features:
        return [""] * len(pages)
    odds = iter(np.split(model.odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1]))
    return [p.text(next(odds)) if p else "" for p in parsed]


def main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without ``html``, with ``text``, the article of each page, and its length ``n_chars``.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space. A null or empty page, or one without an article, has an empty text. Pages of any
    length are read whole. Input columns ``text`` and ``n_chars`` are replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(main_text_model())
    pages = pages.drop(*({"text", "n_chars"} - {html}))
    others = [c for c in pages.columns if c != html]
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != html]

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, html, 1 << 20):
            texts = extract(batch.column(html).to_pylist(), model.value)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(texts, type=pa.string())], names=[*others, "text"])

    return pages.mapInArrow(take, ", ".join([*kinds, "text string"])).withColumn("n_chars", F.char_length("text").cast("bigint"))
