"""Extracting the main text of web pages by a minimum cut.

A page is a row of text blocks.  Each block has a cost for calling it content
and one for calling it boilerplate, from its tags, their classes and its links.
Neighbours on the page, and blocks under the same element, pay for different
labels.  The cheapest labelling is a minimum cut of the graph of blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
# The rest of a tag: a bracket inside quotes does not end it.
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
# Elements whose content is no text of the page.
_RAW = {t: re.compile(rf"</{t}\s*+>", re.IGNORECASE) for t in "script style template noscript textarea title svg iframe select".split()}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is seldom the article's.
BOILERPLATE_TAGS = frozenset("nav footer aside form button menu dialog head fieldset".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_WORDS = frozenset(
    """
    ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion menu nav navbar navigation
    breadcrumb breadcrumbs sidebar aside widget footer header masthead cookie cookies consent gdpr notice notification
    alert popup modal overlay newsletter subscribe signup login register search share sharing social related recommended
    recommendations popular trending comment comments respond reply replies disqus discussion toolbar pagination pager
    copyright disclaimer complementary contentinfo skip
    """.split()
)
CONTENT_WORDS = frozenset("article content entry main post story body text".split())


@dataclass
class Element:
    tag: str
    parent: Element | None
    pull: float  # above 0 towards boilerplate, below 0 towards content
    named: bool = False  # its names speak for boilerplate, its tag does not
    telling: Element | None = None  # the nearest element, itself included, that speaks for either
    held: int = 0  # characters of content inside


@dataclass
class Block:
    """Text without a break, the element it stands in, and how much of it is links."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _tokens(page: str) -> Iterator[tuple[str, str, str, str]]:
    """(text, "", "", "") or ("", slash, tag, attributes) in page order, without comments, scripts and the like.

    Every character is looked at a bounded number of times.  A bracket that no
    other one closes is text.  Where a quote is never closed, quotes count no
    more in the rest of the page.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while at < len(page):
        start = page.find("<", at)
        if start < 0 or start > last:
            yield page[at:], "", "", ""
            return
        if start > at:
            yield page[at:start], "", "", ""
        tag = _TAG.match(page, start)
        if tag is None:
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                at = end + 3 if end >= 0 else len(page)
            elif page.startswith(("<!", "<?"), start):
                at = page.find(">", start) + 1
            else:
                yield "<", "", "", ""
                at = start + 1
            continue
        rest = _REST.match(page, tag.end()) if quotes else None
        quotes = rest is not None
        at = rest.end() if rest else page.find(">", tag.end()) + 1
        name = tag[2].lower()
        if name in _RAW and not tag[1]:
            closed = _RAW[name].search(page, at)
            at = closed.end() if closed else len(page)
        else:
            yield "", tag[1], name, page[tag.end() : at - 1]


def _opened(tag: str, attributes: str, parent: Element, in_content: bool) -> Element:
    """The element, with how much it speaks for boilerplate by itself."""
    own, named = 0.0, False
    if tag in BOILERPLATE_TAGS or _HIDDEN.search(attributes):
        own = 4.0
    elif tag == "header" and not in_content:
        own = 4.0
    elif tag in CONTENT_TAGS:
        own = -2.0
    if attributes and tag not in ("html", "body"):
        words = {w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower())}
        if words & CONTENT_WORDS:
            words.discard("header")  # the title of an article
        if words & BOILERPLATE_WORDS:
            own, named = own if tag in CONTENT_TAGS else max(own, 4.0), own <= 0
        elif words & CONTENT_WORDS:
            own = min(own, -1.0) if own <= 0 else own
    return Element(tag, parent, own, named)


def _inherit(elements: list[Element], blocks: list[Block]) -> None:
    """Add to each element's pull what those around it speak for.

    A name like ``with-sidebar`` can tell of one part of a wrapper that holds
    the article as well, so names do not count where most of the content is:
    the text whose nearest telling element is content, or all text if none is.
    """
    # Parents come before what is inside them.
    for element in elements:
        element.telling = element if element.pull or element.parent.telling is None else element.parent.telling
    sizes = [sum(map(len, block.parts)) - block.linked for block in blocks]
    marked = []
    for block, size in zip(blocks, sizes, strict=True):
        nearest = block.element.telling
        marked.append(size if nearest is not None and nearest.pull < 0 and not nearest.named else 0)
    weights = marked if any(marked) else sizes
    for block, weight in zip(blocks, weights, strict=True):
        block.element.held += weight
    for element in reversed(elements):
        element.parent.held += element.held
    for element in elements:
        if element.named and 2 * element.held > sum(weights):
            element.pull = min(element.pull, 0.0)
    for element in elements:
        own, around = element.pull, element.parent.pull
        # What is boilerplate stays so, whatever is inside it.
        element.pull = max(own, around) if around > 0 or own > 0 else min(own, around)


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order.  Unclosed and stray tags are taken as browsers take them, roughly."""
    root = Element("", None, 0.0)
    at, links, found, elements, opened = root, 0, [], [], Counter()
    block = Block(root)

    def end_block() -> None:
        nonlocal block
        if any(not part.isspace() for part in block.parts):
            found.append(block)
        block = Block(at)

    for text, slash, tag, attributes in _tokens(page):
        if text:
            block.parts.append(text)
            block.linked += len(text) if links else 0
            continue
        if tag == "a":
            links = 0 if slash else 1
        if tag in INLINE:
            continue
        if not slash:
            if tag == "p" and at.tag == "p":
                opened[at.tag] -= 1
                at = at.parent
            if tag not in VOID:
                at = _opened(tag, attributes, at, any(opened[t] for t in CONTENT_TAGS))
                elements.append(at)
                opened[tag] += 1
        elif opened[tag]:
            # What was not closed inside ends with it.
            while at.tag != tag:
                opened[at.tag] -= 1
                at = at.parent
            opened[tag] -= 1
            at = at.parent
        end_block()
    end_block()
    _inherit(elements, found)
    return found


def minimum_cut(source: list[float], sink: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    ``source`` and ``sink`` are each node's capacities to the terminals,
    ``edges`` those between nodes, equal in both directions.
    """
    n = len(source)
    # What flows straight through a node leaves it with a surplus or a need.
    surplus = [a - b for a, b in zip(source, sink, strict=True)]
    left: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), capacity in edges.items():
        left[a][b] = left[a].get(b, 0.0) + capacity
        left[b][a] = left[b].get(a, 0.0) + capacity
    settled = [False] * n
    for needy in range(n):
        while surplus[needy] < -1e-9:
            # Searched from the need, which a surplus close by can mostly meet.
            came, queue, giver = {needy: needy}, deque([needy]), None
            while queue and giver is None:
                i = queue.popleft()
                for j in left[i]:
                    if j not in came and not settled[j] and left[j][i] > 1e-9:
                        came[j] = i
                        if surplus[j] > 1e-9:
                            giver = j
                            break
                        queue.append(j)
            if giver is None:
                # Nothing can flow here any more, nor through here to others.
                for i in came:
                    settled[i] = True
                break
            path = [giver]
            while path[-1] != needy:
                path.append(came[path[-1]])
            steps = list(pairwise(path))
            flow = min(surplus[giver], -surplus[needy], *(left[a][b] for a, b in steps))
            surplus[giver] -= flow
            surplus[needy] += flow
            for a, b in steps:
                left[a][b] -= flow
                left[b][a] += flow
    fed = [surplus[i] > 1e-9 for i in range(n)]
    queue = deque(i for i in range(n) if fed[i])
    while queue:
        i = queue.popleft()
        for j, capacity in left[i].items():
            if capacity > 1e-9 and not fed[j]:
                fed[j] = True
                queue.append(j)
    return fed


def main_text(page: str, smoothness: float = 0.4) -> str:
    """The texts of content blocks, in page order, joined by one space."""
    blocks = blocks_of(page)
    texts = [b.text() for b in blocks]
    content, boilerplate, edges = [], [], {}
    last_under: dict[int, int] = {}
    for i, block in enumerate(blocks):
        pull, length = block.element.pull, max(1, sum(map(len, block.parts)))
        content.append(1.0 + max(0.0, -pull) + min(1.0, len(texts[i]) / 200))
        boilerplate.append(3 * max(0.0, pull) + 2.0 * (block.linked / length > 0.6) + 0.5 * (len(texts[i]) < 25))
        if i:
            edges[i - 1, i] = smoothness
        # Blocks whose elements have one parent belong together, whatever lies between them.
        sibling = last_under.get(id(block.element.parent))
        if sibling is not None:
            edges[sibling, i] = edges.get((sibling, i), 0.0) + smoothness
        last_under[id(block.element.parent)] = i
    kept = minimum_cut(content, boilerplate, edges)
    return " ".join(t for t, keep in zip(texts, kept, strict=True) if keep and t)


def extract(pages: DataFrame, *, smoothness: float = 0.4) -> DataFrame:
    """``pages`` with ``main_text``, which is empty where there is none.

    Needs a string column ``html``; an existing column ``main_text`` is
    replaced.  Null html is an empty page.  Pages are read whole, each row on
    its own, so repeated rows get equal texts and an empty table stays empty.
    """
    kept = pages.drop("main_text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py() or "", smoothness) for value in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "main_text"]
            )

    return kept.mapInArrow(add, T.StructType(list(kept.schema.fields)).add("main_text", "string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    text = F.col("main_text")
    return extract(pages).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
