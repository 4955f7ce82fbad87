"""The main text of web pages, by how much text lies between their tags.

The standard library's parser reads a page as a stream of events.  Each block
of it is a line with its text and its number of tags.  Prose has much text for
each tag, menus and link lists have little.  Ratios are smoothed along the
page, so that a short paragraph among long ones counts as one of them, and a
threshold separates the two kinds.  The regions of the page made of the first
kind are its content.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.llm.batches import map_texts, named

#: Elements that break a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul"
    .split())
#: Elements that are never part of the main text.
NEVER = frozenset(
    "aside button canvas dialog footer form head iframe input math menu nav noscript object option script select "
    "style svg template textarea title".split())
#: Words in an element's class, id or role that say the same.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|"
    r"header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|promoted|related|replies|"
    r"share|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of their own kind, unless one of ``HOLDERS`` lies between.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = frozenset(["ul", "ol", "menu", "dl", "table"])
#: Elements that hold a region of the page.
REGIONS = frozenset(["article", "main", "section", "div", "td", "body"])
#: Weights of a line and its neighbours, a Gaussian of one line's width.
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Lines(HTMLParser):
    """Collects ``lines``: [text, tags, region, characters in links] of all that could be content.

    An article inside an element that is marked as something else is a ``spare``
    one: it counts if the page has no other, as where the mark names a layout.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.articles: set[int] = set()
        self.spare: set[int] = set()
        self.parents = [0]  # by region
        self._open: list[tuple[str, bool, int, bool]] = []  # element, hidden, region, by its mark alone
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._tags = 1

    def _state(self) -> tuple[bool, int, bool]:
        return self._open[-1][1:] if self._open else (False, 0, False)

    def flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._state()[1], self._linked))
            self._tags = 1
        self._text, self._linked = [], 0

    def _close(self, tags: tuple[str, ...], walls: frozenset[str]) -> None:
        """End the innermost of ``tags`` and all within it, unless an element of ``walls`` lies between."""
        if not any(self._count[tag] for tag in tags):
            return
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] in tags:
                self._count.subtract(name for name, *_ in self._open[at:])
                del self._open[at:]
                return
            if self._open[at][0] in walls:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
            self._close(("p",), BLOCKS - {"p"})  # a block ends an open paragraph
            if tag in ITEMS:
                self._close(ITEMS[tag], HOLDERS)
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        hidden, region, by_mark = self._state()
        in_article = region in self.articles or region in self.spare
        never = tag in NEVER or (tag == "header" and not in_article)
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        marked = tag not in ("html", "body", "article", "main") and bool(MARKED.search(marks))
        if tag in REGIONS and not in_article:
            self.parents.append(region)
            region = len(self.parents) - 1
            if tag in ("article", "main") and (by_mark or not hidden):
                (self.spare if hidden else self.articles).add(region)
                hidden = False
        by_mark = not never and (by_mark if hidden else marked)
        self._open.append((tag, hidden or never or marked, region, by_mark))
        self._count[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        self._tags += 1
        self._close((tag,), frozenset() if tag in BLOCKS or tag in NEVER else BLOCKS)

    def handle_data(self, data):
        if not self._state()[0]:
            self._text.append(data)
            if self._count["a"]:
                self._linked += len(data)


def _regions(page: _Lines) -> np.ndarray:
    """Each line's region; one that holds a single line is a paragraph of the region around it."""
    region = [r for _, _, r, _ in page.lines]
    held = Counter(region)
    home = list(range(len(page.parents)))
    for r in range(len(home) - 1, 0, -1):
        parent = page.parents[r]
        if held[r] == 1 and parent and r not in page.articles and r not in page.spare:
            home[r] = parent
        if held[r]:
            held[parent] += 1
    for r in range(1, len(home)):  # a parent's number is below its own
        home[r] = home[home[r]] if home[r] != r else r
    return np.array([home[r] for r in region])


def main_text(html: str) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    page = _Lines()
    page.feed(html)
    page.close()
    page.flush()
    if not page.lines:
        return ""
    texts, tags, _, linked = zip(*page.lines)
    size = np.array([len(text) for text in texts], dtype=float)
    ratio = size / tags
    region = _regions(page)
    # Lines of one region count as neighbours, those of the next do not.
    runs = np.split(ratio, np.flatnonzero(np.diff(region)) + 1)
    smooth = np.concatenate([
        np.convolve(run, KERNEL)[2:-2] / np.convolve(np.ones(len(run)), KERNEL)[2:-2] for run in runs])
    threshold = min(smooth.std(), smooth.max())
    dense = smooth >= threshold
    total = np.bincount(region, size)
    content = np.bincount(region, size * dense)
    chosen = {r for r in np.flatnonzero(total).tolist() if 2 * content[r] >= total[r]}
    held = set(region.tolist())
    articles = (chosen & page.articles) or (page.spare & held if not page.articles & held else set())
    if articles:
        return "\n".join(text for text, r in zip(texts, region) if r in articles)
    chosen = (chosen - page.spare) or {int(content.argmax())}
    # Outside articles a region can begin or end with a menu that is a block of its own.
    menu = (2 * np.array(linked) > size) & (ratio < threshold)
    if menu[np.isin(region, list(chosen))].all():
        menu[:] = False
    return "\n".join(text for text, r, m in zip(texts, region, menu) if r in chosen and not m)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``.

    Character references are decoded and white space within a block becomes one
    space.  A missing or empty page has an empty text; repeated rows are
    repeated; an empty table gives an empty result.
    """

    def work(batch: pa.RecordBatch) -> dict:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                "n_chars": [len(t) for t in texts]}

    rows = named(pages, page_id=id_col, url=url_col, html=F.coalesce(pages[html_col], F.lit("")))
    id_type = pages.schema[id_col].dataType.simpleString()
    return map_texts(rows, lambda: work, f"page_id {id_type}, url string, text string, n_chars long", "html")
