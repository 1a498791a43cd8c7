"""Main text of web pages, cut from its surroundings by a minimum cut.

A page becomes a row of text blocks.  What a block is like and where it stands says how
much it costs to call it content or boilerplate; these costs are the capacities to the
two terminals of a graph.  Edges between neighbouring blocks, and between blocks under
the same parent, make it costly to tell close blocks apart.  The minimum cut then labels
the whole page at once, so a short line amid an article stays and a long one in a list of
comments goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.shingles import few_rows
from fleetlens.llm.tables import read

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names made by programs, such as css-1ad9x: a digit before a letter.
HASHED = re.compile(r"[0-9][a-zA-Z]")

# Elements within a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
# Elements without an end tag, and elements whose content is no text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("canvas iframe math noscript object script select style svg template textarea title".split())
# Elements that end an open element of the same kind.
ITEMS = frozenset("p li dt dd tr td th option".split())

# What an element, or a word in its class, id or role, says about the text within.
ELEMENTS = {"article": 3.0, "main": 2.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "header": -5.0, "form": -6.0, "button": -9.0, "menu": -9.0, "dialog": -9.0}
BOILERPLATE = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer discussion disqus footer form gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notification pager pagination popup promo promoted promotion recommended related replies
    reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
CONTENT = frozenset("article body content entry main post story text".split())
# Words of boilerplate that name parts and subjects of articles as well; good text outweighs them.
TOPICS = frozenset("""advertising alert banner consent copyright disclaimer discussion form header navigation notice notification
    promotion recommended related replies reply search sharing social subscription""".split())
# Words in names like has-sidebar and comments-open, which tell of another element.
TOLD_OF_NEXT, TOLD_OF_LAST = frozenset("has no with without".split()), frozenset("open closed enabled disabled on off".split())
REMARKS = frozenset("comment comments discussion disqus replies reply respond".split())
# The least share of a page's text in an element that wraps the page or its article.
WRAPPER_SHARE = 0.5
BOILERPLATE_NAME, TOPIC_NAME, CONTENT_NAME = -9.0, -3.0, 1.5
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Costs of telling neighbours apart, by what they have in common.
SAME_PARENT, NEAR, FAR = 1.5, 0.5, 0.1


class Element:
    """An element with the words in its names, the length of all text in it, and whether it holds the page's subject."""

    __slots__ = ("evidence", "hidden", "name", "parent", "size", "subject", "words")

    def __init__(self, name: str, parent: Element | None, attributes: str = ""):
        self.name, self.parent, self.size, self.evidence = name, parent, 0, 0.0
        named = attributes and name not in ("html", "body")
        self.hidden = bool(named and HIDDEN.search(attributes))
        # Names of headings are anchors, made from what they say.
        self.words = _words(attributes) if named and name not in HEADINGS else frozenset()
        self.subject = name in ("article", "main", "h1") and not self.words & BOILERPLATE


def _words(attributes: str) -> frozenset[str]:
    """The words of an element's own names that say what it is."""
    found = set()
    for name in " ".join("".join(x) for x in NAMES.findall(attributes)).split():
        if not HASHED.search(name):
            words = [x.lower() for x in PARTS.findall(name)]
            found.update(word for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False)
                         if before not in TOLD_OF_NEXT and after not in TOLD_OF_LAST)
    return frozenset(found)


def _weigh(elements: list[Element]) -> None:
    """Set the evidence of all elements, given in the order of their start: the strongest doubt above each, or the nearest support."""
    page = elements[0]
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.subject |= element.subject
    for element in elements[1:]:
        above, own, cost = element.parent.evidence, ELEMENTS.get(element.name, 0.0), 0.0
        doubt, support = element.words & BOILERPLATE, element.words & CONTENT
        # Whatever it is called, an element around the article is not beside it.
        if (doubt or element.name == "form") and element.size >= WRAPPER_SHARE * page.size and (
                element.subject or not (page.subject or doubt & REMARKS)):
            doubt, own = frozenset(), max(own, 0.0)
        if element.name == "header" and above > 0:
            own = 0.0
        if doubt and (not support or doubt & {"comment", "comments"}) and not (own == 0.0 and element.name == "header"):
            if doubt <= TOPICS:
                cost = TOPIC_NAME
            else:
                own = min(own, BOILERPLATE_NAME)
        elif support and not doubt:
            own = own or CONTENT_NAME
        if element.hidden:
            own = BOILERPLATE_NAME
        element.evidence = min(above, own) if above < 0 or own < 0 else max(above, own) + cost


def blocks(page: str) -> list[tuple[str, int, Element]]:
    """The page's blocks of text: each with the characters in links, and the element that holds it."""
    root = here = Element("", None)
    elements, n_open = [root], Counter()
    found, text, n_linked, link = [], [], 0, False
    at, end = 0, len(page)

    def close() -> None:
        nonlocal text, n_linked
        if text:
            said = " ".join(html.unescape("".join(text)).split())
            if said:
                found.append((said, n_linked, here))
                here.size += len(said)
            text, n_linked = [], 0

    def leave() -> None:
        nonlocal here
        n_open[here.name] -= 1
        here = here.parent

    while at < end:
        tag = TAG.search(page, at)
        start = tag.start() if tag else end
        if start > at:
            text.append(page[at:start])
            n_linked += (start - at) * link
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                link = not closing
            elif name == "br":
                text.append(" ")
            continue
        if name in UNSEEN:
            if not closing and not attributes.endswith("/"):
                over = re.compile(f"</{re.escape(name)}(?![\\w-])[^>]*+(?:>|\\Z)", re.IGNORECASE).search(page, at)
                at = over.end() if over else end
            continue
        close()
        link = False
        if closing:
            if n_open[name]:
                while here.name != name:
                    leave()
                leave()
        elif name not in VOID:
            if here.name == "p" or (name in ITEMS and here.name == name):
                leave()
            here = Element(name, here, attributes)
            n_open[name] += 1
            elements.append(here)
    close()
    _weigh(elements)
    return found


def leaning(text: str, n_linked: int, element: Element) -> float:
    """Above 0 if a block looks like content by itself, below if like boilerplate."""
    length = len(text)
    score = element.evidence - 0.5 + min(length, 400) / 200
    score += 0.5 * (text[-1] in ".!?:;…\"'")
    score += 1.0 * (element.name in ("h1", "h2", "h3", "p", "pre", "blockquote"))
    return score - 3.0 * min(1.0, n_linked / length)


def content_side(leanings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The blocks on the content side of the minimum cut.

    A positive leaning is a capacity from the source, a negative one to the sink.  Flow is
    pushed along shortest open paths until none is left.
    """
    if all(x > 0 for x in leanings) or all(x <= 0 for x in leanings):
        return [x > 0 for x in leanings]
    supply = list(leanings)
    open_: list[dict[int, float]] = [{} for _ in leanings]
    for a, b, cost in edges:
        open_[a][b] = open_[a].get(b, 0.0) + cost
        open_[b][a] = open_[b].get(a, 0.0) + cost
    while True:
        before = {i: i for i, x in enumerate(supply) if x > 1e-9}
        queue, sinks = list(before), []
        for node in queue:
            for other, room in open_[node].items():
                if room > 1e-9 and other not in before:
                    before[other] = node
                    if supply[other] < -1e-9:
                        sinks.append(other)
                    else:
                        queue.append(other)
        if not sinks:
            return [i in before for i in range(len(leanings))]
        for sink in sinks:
            path, node = [], sink
            while before[node] != node:
                path.append((before[node], node))
                node = before[node]
            flow = min(supply[node], -supply[sink], *(open_[a][b] for a, b in path))
            if flow > 1e-9:
                supply[node] -= flow
                supply[sink] += flow
                for a, b in path:
                    open_[a][b] -= flow
                    open_[b][a] += flow


def main_text(page: str | None) -> str:
    """The content blocks of a page in their order, joined by empty lines."""
    found = blocks(page or "")
    edges, last_under = [], {}
    for i, (_, _, element) in enumerate(found):
        parent = element.parent
        if i:
            other = found[i - 1][2]
            edges.append((i - 1, i, SAME_PARENT if other.parent is parent else NEAR if parent in (other, other.parent and other.parent.parent) else FAR))
        if last_under.get(id(parent), i - 1) != i - 1:
            edges.append((last_under[id(parent)], i, SAME_PARENT))
        last_under[id(parent)] = i
    stays = content_side([leaning(*block) for block in found], edges)
    return "\n\n".join(block[0] for block, stay in zip(found, stays, strict=True) if stay)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` in place of the markup.

    The whole page is read.  Character references are decoded and white space within a
    block becomes one space.  A null or empty page, or one without content, has an empty
    text.  All other columns stay, but for one named ``text``.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = [main_text(page.as_py()) for page in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, "text"])

    chosen = pages.select(*[F.col(f"`{c}`") for c in others], F.col(html_col))
    schema = chosen.select(*[F.col(f"`{c}`") for c in others], F.lit("").alias("text")).schema
    return chosen.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
