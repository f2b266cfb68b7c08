"""Main text of web pages by a style tree of each site.

Pages of one host share templates. Their documents are merged into a style tree: a
node is a path of elements with their classes, less what tells pages of one template
apart (ids, numbers in classes, and the classes of the body), and it knows on how many pages it
stands, how many different contents it has there and how its children are laid
out. A node's importance is the entropy of its contents or, if that is higher, of its
children's layouts, against the highest its number of pages allows: navigation that
every page repeats has almost none, an article's paragraphs have nearly all.
Branches whose importance is low are cut from each page, but a heading stays with the
important text that it stands over, however many pages repeat it. Copies of a page, also those
with other adverts or menus, count as one page, or their article would look like a template.

A host of few pages, or a block that is rare on its host, proves nothing by entropy.
There, and for adverts, forms and comments that change from page to page, the names of
classes decide; elements made for a page's frame, such as ``nav``, always go. No name
counts against a page's body, a heading, or what stands around the article. Where a page
marks its article, text outside it goes too.

Texts keep their page order. A block ends where a block element begins or ends;
white space inside it becomes one blank. Null pages have an empty text. Pages without
a host count as one site.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import by_size
from tillroll.sources.checkpoints import staged

LEAST_IMPORTANCE = 0.35
LEAST_PAGES = 10  # pages of a host on which a node must stand for its entropy to count
SMALL = 200_000  # paths that may be broadcast

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is never text to read, up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select"}
#: Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li",
    "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that frame a page's text.
FRAME = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
#: Elements whose own names say nothing against their text.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NEVER_FRAME = {"html", "body", "main", "article", *HEADINGS}


#: Before a word, these say how a page looks and not what an element holds.
STATE = "".join(rf"(?<!{w}[-_])" for w in ("has", "with", "no", "without"))
OF_ARTICLE = "".join(rf"(?<!{w}[-_])" for w in ("article", "entry", "post", "story"))
#: Words in names of what changes from page to page without being its text.
CHANGING_NAMES = re.compile(
    rf"(?<![a-z]){STATE}(?:ads?|advert\w*|sponsor\w*|promo\w*|newsletter|subscribe|login|comments?|replies|reply|related)(?![a-z])"
)
#: Words in names of the other parts of a frame, which entropy finds where there are pages enough.
FRAME_NAMES = re.compile(
    rf"(?<![a-z]){STATE}(?:banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|{OF_ARTICLE}header|footer|"
    r"side-?bar|widget|share|social|search)(?![a-z])"
)
#: Elements that an open one of the same group ends.
CLOSES = {"li": {"li"}, "p": {"p"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"tr", "td", "th"}, "option": {"option"}}


class Node:
    """An open element: ``path`` names it and all around it.

    ``framed``: it or an element around it is part of the page's frame. ``named``: only a name says so.
    """

    __slots__ = ("around", "children", "frames", "framed", "in_article", "named", "names_frame", "path", "tag")

    def __init__(self, tag: str, names: str, classes: str, around: Node | None):
        classes = "" if tag in ("html", "body") else re.sub(r"\d+", "0", classes)
        label = ".".join([tag, *sorted(set(classes.split()))])
        self.tag, self.path, self.around = tag, f"{around.path}/{label}" if around else label, around
        inside = around is not None and around.in_article
        self.in_article = inside or tag in ("article", "main")
        self.frames, self.names_frame = tag in FRAME and not (tag == "header" and inside), False
        if names and tag not in NEVER_FRAME:
            names = names.lower()
            self.frames = self.frames or bool(CHANGING_NAMES.search(names))
            self.names_frame = bool(FRAME_NAMES.search(names.replace("header", "") if inside else names))
        self.inherit()
        self.children: list[str] = []

    def inherit(self) -> None:
        self.framed = self.frames or self.around is not None and self.around.framed
        self.named = self.names_frame or self.around is not None and self.around.named


def _free_article(found: list[tuple[Node, str]], nodes: list[Node]) -> None:
    """Where names put a page's article into its frame, take what stands around the article out of it.

    That is an article longer than all the text outside the frame; teasers in a side bar are shorter.
    """
    if not any(n.tag in ("article", "main") and (n.framed or n.named) for n in nodes):
        return
    sizes: dict[Node, int] = {}
    outside = 0
    for node, text in found:
        outside += 0 if node.framed or node.named else len(text)
        around = node
        while around is not None:
            if around.tag in ("article", "main") and (around.framed or around.named):
                sizes[around] = sizes.get(around, 0) + len(text)
            around = around.around
    article = max(sizes, key=sizes.get, default=None)
    if article is not None and sizes[article] > outside:
        while article is not None:
            article.frames = article.names_frame = False
            article = article.around
        for node in nodes:
            node.inherit()


def blocks(html: str | None) -> tuple[list[tuple[Node, str]], list[Node]]:
    """The blocks of text of a page with the element each stands in, and all elements in page order."""
    html = html or ""
    stack = [Node("", "", "", None)]
    found: list[tuple[Node, str]] = []
    nodes: list[Node] = []
    parts: list[str] = []

    def flush(owner: Node) -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            found.append((owner, text))
        parts.clear()

    def owner() -> Node:
        return next(n for n in reversed(stack) if n.tag in BLOCKS or n is stack[0])

    at = 0
    while match := TOKEN.search(html, at):
        parts.append(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if tag in BLOCKS:
                flush(owner())
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in BLOCKS:
            flush(owner())
            if tag in CLOSES and stack[-1].tag not in BLOCKS | {""}:
                # Inline elements left open end with the block they stand in.
                while len(stack) > 1 and stack[-1].tag not in BLOCKS:
                    stack.pop()
            while len(stack) > 1 and stack[-1].tag in CLOSES.get(tag, ()):
                stack.pop()
        elif tag == "br":
            parts.append(" ")
        if tag in VOID or match[3].endswith("/"):
            continue
        named = [(kind.lower(), a or b or c) for kind, a, b, c in NAMES.findall(match[3])] if match[3] else []
        node = Node(tag, " ".join(n for _, n in named), " ".join(n for kind, n in named if kind == "class"), stack[-1])
        stack[-1].children.append(tag)
        stack.append(node)
        nodes.append(node)
    parts.append(html[at:])
    flush(owner())
    _free_article(found, nodes)
    return found, nodes


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``host, path, content, layout, page`` of the elements that hold text; copies have the same ``page``."""
    for batch in by_size(batches, 1):
        hosts, paths, contents, layouts, copies = [], [], [], [], []
        for host, html in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            found, nodes = blocks(html)
            own: dict[str, list[str]] = {}
            for node, text in found:
                own.setdefault(node.path, []).append(text)
            layout = {n.path: " ".join(n.children) for n in nodes}
            hosts += [host] * len(own)
            paths += own
            contents += [hash_text("\n".join(t)) for t in own.values()]
            layouts += [hash_text(layout.get(p, "")) for p in own]
            copies += [hash_text("\n".join(text for node, text in found if not node.framed))] * len(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(contents, pa.int64()),
             pa.array(layouts, pa.int64()), pa.array(copies, pa.int64())], ["host", "path", "content", "layout", "page"])


def hash_text(text: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(text.encode()) >> 1


def host_of(url):
    """The host of a column of addresses, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


def style_tree(pages: DataFrame) -> DataFrame:
    """``host, path, pages, importance`` (0 to 1) of the elements that hold text; ``pages`` has ``host`` and ``html``."""
    schema = "host string, path string, content long, layout long, page long"
    nodes = staged(pages.select("host", "html").mapInArrow(_nodes, schema).distinct(), "page-nodes")

    def entropy(of: str) -> DataFrame:
        each = nodes.groupBy("host", "path", of).agg(F.count("*").alias("n"))
        sums = each.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
        share = F.when(F.col("pages") > 1, (F.log("pages") - F.col("s") / F.col("pages")) / F.log("pages")).otherwise(1.0)
        return sums.select("host", "path", "pages", share.alias(f"{of}_entropy"))

    both = entropy("content").join(entropy("layout").drop("pages"), ["host", "path"])
    return both.select("host", "path", "pages", F.greatest("content_entropy", "layout_entropy").alias("importance"))


def main_text(html: str | None, cut: set[str], kept: set[str] = frozenset()) -> str:
    """The text of a page without the branches at the paths in ``cut``; names don't count against those in ``kept``."""
    found, _ = blocks(html)
    found = [(node, text) for node, text in found if not node.framed]
    headed = {id(node.around) for node, _ in found if node.path not in cut}
    found = [(node, text) for node, text in found if node.path not in cut or node.tag in HEADINGS and id(node.around) in headed]
    # Where names leave nothing, they don't mean the frame.
    found = [(node, text) for node, text in found if not node.named or node.path in kept] or found
    marked = any(node.in_article for node, _ in found)
    return "\n\n".join(text for node, text in found if node.in_article or not marked)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page with its main ``text``, empty if there is none."""
    rows = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"), F.struct(*keep).alias("row"))
    low = F.col("importance") < LEAST_IMPORTANCE
    known = style_tree(rows).filter((F.col("pages") >= LEAST_PAGES) & (low | F.lower("path").rlike(FRAME_NAMES.pattern)))
    paths = lambda which: F.collect_list(F.when(which, F.col("path")))
    known = staged(known.groupBy("host").agg(paths(low).alias("cut"), paths(~low).alias("kept")), "page-branches")
    few = (known.agg(F.sum(F.size("cut") + F.size("kept")).alias("n")).first()["n"] or 0) <= SMALL
    rows = rows.join(F.broadcast(known) if few else known, "host", "left").select("html", "cut", "kept", "row")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            texts = [main_text(h, set(c or ()), set(k or ())) for h, c, k in zip(*(batch[i].to_pylist() for i in range(3)), strict=True)]
            yield pa.RecordBatch.from_arrays([batch[3], pa.array(texts, pa.string())], ["row", "text"])

    schema = rows.select("row").schema.add("text", "string")
    return rows.mapInArrow(extract, schema).select("row.*", "text")
