"""Main text of web pages by boosted trees over the nodes of their element tree.

For every element the trees estimate which share of its text belongs to the
article, from the density of text, links and marks in its subtree, from the
names it and its ancestors carry, and from its depth and place among siblings.
Decoding takes the best choice for the tree as a whole: up from the leaves, then
down from the root.  An element is decided against its parent only where its text
outweighs the price of a switch, so a short line doesn't contradict the part
around it, and an advert inside an article still goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.boosting import Trees, fit
from bunkhouse.llm.example_pages import PageMaker
from bunkhouse.llm.sending import received, send

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.DOTALL
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose text is never shown as part of a page's body.
HIDDEN = frozenset("head title script style noscript template iframe object svg select textarea button".split())
RAW = frozenset("script style textarea title".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split()
)
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
#: Elements that may stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
ITEMS = frozenset("li dt dd tr td th".split())
#: Hidden elements that don't hold their like.  Without an end tag they end at the next block.
FLAT = {tag: re.compile(rf"<(/?){tag}(?=[\s/>])", re.IGNORECASE) for tag in ("button", "select", "noscript")}
MARKS = re.compile(r"[.,;:!?]")
TRAINING_PAGES = 1500
#: Price, in characters, of deciding an element otherwise than its parent.
SWITCH = 4.0


def _last(tags: list[str], tag: str) -> int:
    """Place of the innermost open ``tag``.  Those passed over end with it, so a page's searches add up to its size."""
    at = len(tags) - 1
    while tags[at] != tag:
        at -= 1
    return at


class Page:
    """A page's elements in page order, and its pieces of text with their element.

    Tolerates missing end tags: an element ends with its parent at the latest, a
    paragraph with the next block, and an item with the next one.  The head ends
    where the body or anything that only a body holds starts.
    """

    def __init__(self, source: str) -> None:
        self.parents, self.names, self.ends, self.attributes = [-1], [("",)], [0], [""]
        self.pieces: list[tuple[int, str]] = []
        self.links = [False]
        stack, tags, at, hidden = [0], [""], 0, 0
        self._open = Counter(tags)
        endless: set[int] = set()
        size = len(source)
        while at < size:
            start = source.find("<", at)
            found = TOKEN.match(source, start) if start >= 0 else None
            stop = size if start < 0 else start if found else start + 1
            if hidden and tags[-1] == "head" and source[at:stop].strip():
                hidden -= self._close(stack, tags, len(tags) - 1)
            if stop > at and not hidden:
                self.pieces.append((stack[-1], source[at:stop]))
            at = stop if found is None else found.end()
            if found is None or found[2] is None:
                continue
            tag = found[2].lower()
            if found[1]:
                if self._open[tag]:
                    hidden -= self._close(stack, tags, _last(tags, tag))
                if tag not in INLINE:
                    self.pieces.append((-1, " "))
                continue
            if endless and (tag in ENDS_PARAGRAPH or tag in ITEMS or tag in FLAT or tag == "body"):
                if left := next((i for i, node in enumerate(stack) if node in endless), 0):
                    hidden -= self._close(stack, tags, left)
                endless.clear()
            if hidden and (tags[-1] == "head" and tag not in IN_HEAD or tag == "body" and self._open["head"]):
                hidden -= self._close(stack, tags, tags.index("head"))
            if tag in ENDS_PARAGRAPH and self._open["p"]:
                hidden -= self._close(stack, tags, _last(tags, "p"))
            elif (tag in ITEMS or tag == "option") and tags[-1] == tag:
                hidden -= self._close(stack, tags, len(tags) - 1)
            if tag not in INLINE:
                self.pieces.append((-1, " "))
            if tag in EMPTY:
                continue
            given = found[3]
            names = (p.lower() for m in NAMES.finditer(given) for p in PARTS.findall(m[1] or m[2] or m[3] or "")) if given else ()
            self.parents.append(stack[-1])
            self.names.append((f"<{tag}", *names))
            self.attributes.append(given)
            self.links.append(tag == "a" or self.links[stack[-1]])
            self.ends.append(0)
            stack.append(len(self.parents) - 1)
            tags.append(tag)
            self._open[tag] += 1
            hidden += tag in HIDDEN
            if tag in FLAT and not ((after := FLAT[tag].search(source, at)) and after[1]):
                endless.add(stack[-1])
            if tag in RAW:
                close = re.compile(f"</{tag}", re.IGNORECASE).search(source, at)
                at = close.start() if close else size
        self._close(stack, tags, 0)

    def _close(self, stack: list[int], tags: list[str], left: int) -> int:
        """End the open elements from place ``left`` on; return how many were hidden ones."""
        for node in stack[left:]:
            self.ends[node] = len(self.parents)
        hidden = sum(tag in HIDDEN for tag in tags[left:])
        self._open.subtract(tags[left:])
        del stack[left:], tags[left:]
        return hidden

    def sizes(self) -> np.ndarray:
        """Per element, of its own text: characters, in links, marks, and pieces."""
        own = np.zeros((len(self.parents), 4))
        for node, text in self.pieces:
            if node >= 0 and (length := len(text.strip())):
                own[node] += (length, length * self.links[node], len(MARKS.findall(text)), 1)
        return own

    def features(self, scores: dict[str, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One row per element, and the characters of its own and of its subtree's text."""
        parents, ends = np.array(self.parents), np.array(self.ends)
        every, own = np.arange(len(parents)), self.sizes()
        sums = np.concatenate([np.zeros((1, 4)), np.cumsum(own, axis=0)])
        below = sums[ends] - sums[:-1]
        text, links, marks, pieces = below.T
        named = np.array([min((scores.get(n, 0.0) for n in names), key=lambda s: -abs(s)) for names in self.names])
        low, high, depth, order = named.tolist(), named.tolist(), [0] * len(parents), [0] * len(parents)
        children = [0] * len(parents)
        for i, parent in enumerate(self.parents[1:], 1):
            low[i], high[i] = min(low[i], low[parent]), max(high[i], high[parent])
            depth[i], order[i] = depth[parent] + 1, children[parent]
            children[parent] += 1
        over = parents.clip(0)
        safe = np.maximum(text, 1)
        rows = np.stack([
            np.log1p(text), links / safe, marks / safe, np.log1p(text / (ends - every)), np.log1p(text / np.maximum(pieces, 1)),
            depth, np.log1p(np.array(children)[over]), np.array(order) / np.maximum(np.array(children)[over], 1),
            text / np.maximum(text[over], 1), np.log1p(text[over]), (links / safe)[over], sums[:-1, 0] / max(text[0], 1),
            named, low, high,
        ], axis=1)
        return rows, own[:, 0], text

    def main_text(self, shares: np.ndarray, own: np.ndarray) -> str:
        """The text of the elements kept by the cheapest choice for the whole tree.

        An element costs the characters of its own text that its estimate speaks
        against, and SWITCH more when it is decided otherwise than its parent.
        """
        weight = own + 1
        keep, drop = (weight * (1 - shares)).tolist(), (weight * shares).tolist()
        for i in range(len(keep) - 1, 0, -1):
            parent = self.parents[i]
            keep[parent] += min(keep[i], drop[i] + SWITCH)
            drop[parent] += min(drop[i], keep[i] + SWITCH)
        kept = [keep[0] < drop[0]]
        for i, parent in enumerate(self.parents[1:], 1):
            lean = SWITCH if kept[parent] else -SWITCH
            kept.append(keep[i] < drop[i] + lean)
        return " ".join(html.unescape("".join([t for i, t in self.pieces if i < 0 or kept[i]])).split())


def train(pages: int = TRAINING_PAGES, seed: int = 7) -> tuple[dict[str, float], Trees]:
    """Scores of element and attribute names, and the trees, from made-up pages."""
    maker = PageMaker(seed)
    parsed = [Page(maker.page()) for _ in range(pages)]
    counts: dict[str, list[float]] = {}
    shares = []
    for page in parsed:
        main = [False] * len(page.parents)
        for i, given in enumerate(page.attributes):
            main[i] = ("data-main" in given or main[page.parents[i]]) and "data-other" not in given if i else False
        sizes = page.sizes()[:, 0]
        sums = np.concatenate([np.zeros((1, 2)), np.cumsum(np.stack([sizes, sizes * main], 1), axis=0)])
        text, content = (sums[page.ends] - sums[:-1]).T
        share = np.where(text > 0, content / np.maximum(text, 1), main)
        shares.append(share)
        for names, value in zip(page.names, share.tolist(), strict=True):
            for name in set(names):
                seen = counts.setdefault(name, [1.0, 1.0])
                seen[0] += value
                seen[1] += 1 - value
    scores = {name: float(np.log(a / b)) for name, (a, b) in counts.items()}
    rows, _, text = (np.concatenate(x) for x in zip(*(p.features(scores) for p in parsed), strict=True))
    return scores, fit(rows, np.concatenate(shares), np.log1p(text))


def _extract(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    scores, trees = received(model)
    for batch in batches:
        texts = []
        for at in range(0, batch.num_rows, 200):
            pages = [Page(x or "") for x in batch.column(1).slice(at, 200).to_pylist()]
            read = [page.features(scores) for page in pages]
            shares = trees.predict(np.concatenate([rows for rows, _, _ in read])).clip(0, 1)
            edges = np.cumsum([len(rows) for rows, _, _ in read])[:-1]
            for page, share, (_, own, _) in zip(pages, np.split(shares, edges), read, strict=True):
                texts.append(page.main_text(share, own))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "main_text"])


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` without the html and with ``main_text``, the article's text.

    Character references are decoded and white space becomes single spaces.
    NULL, empty and pure-markup pages give an empty text.  Repeated rows have a text each.  An input column named
    ``main_text`` is replaced.
    """
    others = [pages[c] for c in pages.columns if c not in (html_column, "main_text")]
    rows = pages.select(F.struct(F.lit(0).alias("__0"), *others).alias("row"), F.col(html_column).alias("html"))
    model = send(pages.sparkSession, train())
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(partial(_extract, model=model), f"row {kind}, main_text string").select("row.*", "main_text").drop("__0")
