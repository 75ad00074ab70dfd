"""Extract the main text of raw web pages by scoring the page's element tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A tag; quoted values may hold ``>``.  No quantifier gives anything back, so that each pattern reads a text once.
TAG = re.compile(r"""<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.I)
#: A tag up to the next ``>``, for pages where a quoted value never ends.
BROKEN_TAG = re.compile(r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>[^>]*+)>", re.I)
#: Elements whose contents are no markup, by the pattern that ends them.
RAW_ENDS = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in "script style noscript template textarea iframe svg title".split()}
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
#: Character references with more digits than any character has.
ENDLESS = re.compile(r"&#(?:[0-9]{1000,}+|x[0-9a-f]{1000,}+);?", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold main text.
DROPPED = frozenset("head nav header footer aside menu dialog button select option".split())
#: Class names, ids and roles that mark notices, adverts, menus and reader comments: made of these words and ones for places and parts.
_MARKS = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|widget)"
)
_PLACES = r"(?:site|main|top|bottom|left|right|primary|secondary|global|mobile)"
_PARTS = r"(?:\d+|area|articles|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|posts|section|signup|slot|stories|unit|wrap|wrapper)"
BOILERPLATE = re.compile(rf"(?<!\S)(?:{_PLACES}[_-])*{_MARKS}(?:[_-](?:{_MARKS}|{_PLACES}|{_PARTS}))*(?!\S)", re.I)
#: Elements that are main text whatever their names are.
UNMARKED = frozenset("html body main article".split())
#: A marked element with less text outside links than this is never the page's main text, unless an article is in it.
LEAST_MARKED = 200
#: An element that opens ends an open one of these, up to the given containers.
IMPLIED_END = {"li": ("li", "ul ol menu"), "dd": ("dd dt", "dl"), "dt": ("dd dt", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
SPACE = re.compile(r"\s+")
#: What an ancestor gets of a paragraph's points, from the parent up.
SHARES = (1.0, 0.5, 1 / 3)
#: Elements whose text counts for the element around them.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
#: A container's sibling with this part of its points belongs to the text even if it is mostly links.
SIBLING_SHARE = 0.2
#: Points that elements made for the main text start with.
HEAD_START = {"article": 25.0, "main": 10.0}


class Node:
    """An element.  What is asked of its ancestors is stored when it opens, so deep pages cost no more than flat ones."""

    __slots__ = ("tag", "parent", "depth", "dropped", "points", "chars", "linked", "block", "holder", "article", "marked", "scored")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, marked: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.depth = parent.depth + 1 if parent else 0
        self.points, self.chars, self.linked, self.scored = HEAD_START.get(tag, 0.0), 0, 0, False
        self.block = tag in BLOCKS
        #: The innermost block, article and element marked as boilerplate around it, or itself.
        self.holder: Node = self if self.block or not parent else parent.holder
        self.article: Node | None = self if tag in HEAD_START else parent.article if parent else None
        self.marked: Node | None = self if marked else parent.marked if parent else None


def tokens(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """(text before it, tag) for each tag of a page, and at last the rest of the text."""
    last = page.rfind(">")
    tag, start, at = TAG, 0, page.find("<")
    while 0 <= at < last:
        following = page[at + 1]
        if following in "!?" or (following == "/" and not page[at + 2].isalpha()):
            yield page[start:at], None
            end, close = (page.find("-->", at + 4), 3) if page.startswith("<!--", at) else (page.find(">", at), 1)
            start = end + close if end >= 0 else len(page)
        elif found := tag.match(page, at) or BROKEN_TAG.match(page, at):
            if found.re is not tag:
                tag = BROKEN_TAG
            yield page[start:at], found
            start = found.end()
            if not found["end"] and (raw := RAW_ENDS.get(found["tag"].lower())):
                end = raw.search(page, start)
                start = end.end() if end else len(page)
        else:
            at = page.find("<", at + 1)
            continue
        at = page.find("<", start)
    # A tag that is cut off at the end of the page is no text.
    cut = re.compile(r"<[a-z!?/]", re.I).search(page, max(start, last + 1))
    yield page[start : cut.start() if cut else len(page)], None


def blocks_of(page: str) -> tuple[list[Node], list[tuple[Node, str, int]]]:
    """All elements, and (element, text, characters inside links) for each text block, both in page order.

    Elements that never hold main text give no blocks.
    """
    here = Node("", None, False)
    nodes, found = [here], []
    opened: dict[str, list[Node]] = {}
    parts, linked, links = [], 0, 0

    def flush() -> None:
        nonlocal parts, linked
        text = SPACE.sub(" ", "".join(parts)).strip()
        if text:
            found.append((here.holder, text, linked))
        parts, linked = [], 0

    def close(names: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        """End the innermost open element of these names, unless one of ``until`` is nearer."""
        nonlocal here, links
        innermost = lambda tags: max((opened[t][-1].depth for t in tags if opened.get(t)), default=0)
        depth = innermost(names)
        if not depth or innermost(until) > depth:
            return
        while here.depth >= depth:
            if here.block:
                flush()
            links -= here.tag == "a"
            opened[here.tag].pop()
            here = here.parent

    for before, tag_found in tokens(page):
        if before and not here.dropped:
            text = html.unescape(ENDLESS.sub("\ufffd", before) if "&#" in before else before)
            parts.append(text)
            linked += len(text) if links else 0
        if not tag_found:
            continue
        tag = tag_found["tag"].lower()
        if tag_found["end"]:
            if tag == "br":
                parts.append(" ")
            close((tag,))
            continue
        if tag in RAW_ENDS:
            continue
        if tag in BLOCKS:
            flush()
            close(("p",), ("td", "th", "li", "div", "section", "article", "body"))
            if tag in IMPLIED_END:
                ended, within = IMPLIED_END[tag]
                close(tuple(ended.split()), tuple(within.split()))
        if tag in VOID:
            parts.append(" ")
            continue
        rest = tag_found["rest"]
        names = " ".join(filter(None, (g for x in NAMES.findall(rest) for g in x))) if "=" in rest else ""
        marked = tag == "form" or bool(names and tag not in UNMARKED and BOILERPLATE.search(names))
        here = Node(tag, here, here.dropped or tag in DROPPED or (marked and tag not in BLOCKS), marked)
        nodes.append(here)
        opened.setdefault(tag, []).append(here)
        links += tag == "a"
    flush()
    return nodes, found


def points_of(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def without_marked(nodes: list[Node], blocks: list[tuple[Node, str, int]]) -> list[tuple[Node, str, int]]:
    """``blocks`` outside marked elements; one that holds most of a page without another article is not boilerplate."""
    marked = [n for n in nodes if n.marked is n]
    if not marked:
        return blocks
    held = {n: [0.0, 0, False] for n in marked}
    for holder, text, linked in blocks:
        if holder.marked:
            own = held[holder.marked]
            own[0] += points_of(text)
            own[1] += max(len(text) - linked, 0)
            own[2] |= holder.article is not None
    for n in reversed(marked):
        if outer := n.parent.marked:
            held[outer] = [a + b for a, b in zip(held[outer], held[n], strict=True)]
    half = sum(points_of(text) for _, text, _ in blocks) / 2
    other = any(not holder.marked and holder.article for holder, _, _ in blocks)
    clean: dict[Node | None, bool] = {None: True}
    for n in marked:
        points, chars, articles = held[n]
        stays = not other and points > half and ((articles and not n.article) or chars >= LEAST_MARKED)
        clean[n] = stays and clean[n.parent.marked]
    return [block for block in blocks if clean[block[0].marked]]


def main_text(page: str) -> str:
    """The page's main text: its blocks joined by line ends; empty if there is none.

    Each block passes points for its length and commas to the elements around
    it, less the further up.  Points count for as much as the element's text is
    not links.  The element with most points, or the article around it, is kept
    whole, along with the text and elements beside it that are not mostly links
    or have a good part of its points.  The work grows with the page's length,
    however deeply its elements are nested and whatever is broken in it.
    """
    nodes, blocks = blocks_of(page)
    blocks = without_marked(nodes, blocks)
    if not blocks:
        return ""
    for holder, text, linked in blocks:
        holder.chars += len(text)
        holder.linked += min(linked, len(text))
        node = holder.parent if holder.tag in TEXTS else holder
        node.scored = True
        points = points_of(text)
        for share in SHARES:
            if node:
                node.points += points * share
                node = node.parent
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.linked += node.linked
        node.parent.scored |= node.scored
    worth = {n: n.points * (1 - n.linked / n.chars) for n in nodes if n.scored}
    best = max(worth, key=worth.get)
    best = best.article or best
    least = SIBLING_SHARE * worth.get(best, 0)
    #: The best element or its sibling around each element.
    beside: dict[Node | None, Node | None] = {None: None}
    for n in nodes:
        beside[n] = n if n is best or n.parent is best.parent else beside[n.parent]

    def belongs(holder: Node, text: str, linked: int) -> bool:
        if holder is best.parent:
            return 2 * linked <= len(text)
        node = beside[holder]
        return bool(node) and (node is best or 2 * node.linked <= node.chars or worth.get(node, 0) >= least > 0)

    return "\n".join(text for holder, text, linked in blocks if belongs(holder, text, linked))


PAGE_TEXT = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each page; a NULL or empty page has an empty text.

    Pages are handled one by one: repeated rows give repeated results, and no
    page is cut or left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=PAGE_TEXT.names)

    return pages.select("page_id", "url", "html").mapInArrow(run, PAGE_TEXT)


def corpus_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
