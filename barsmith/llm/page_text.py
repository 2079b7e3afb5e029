"""Extract the main text of web pages with a style tree for each site.

The pages of a host are merged into one tree: blocks with the same chain of
elements and classes are one node. What such a node says on many pages, like a
menu or a footer, is boilerplate; what differs from page to page is content.
A node's importance is one minus the normalised entropy of its sentences over
the pages, where every different sentence weighs the same: an article that many
pages copy is one article. As a young host has few pages to compare, the tree of
all hosts together is consulted too, and the lower importance counts.

Nodes below the threshold are cut from every page, except within ``article`` and
``main`` elements, whose text is content however often it repeats. Where a part of
a name in there raises doubt, like ``share`` in ``share-price``, the tree decides
too. Cut as well are nodes whose element or whole name says that they are no
article text, which entropy cannot see: scripts, forms, or comments that readers
wrote. Such a mark does not hide the article of a
page: where marked elements lie around every ``article`` and ``main`` element,
those within the fewest are the page's own, and a form around the whole page
counts as no form.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import batch, row_schema, stored, text_slices

MIN_IMPORTANCE = 0.7
#: Most hosts whose cut nodes are sent to every task; beyond it they are joined by shuffle.
BROADCAST_HOSTS = 20_000

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ROLES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that flow within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = set("p li dt dd tr td th option".split())
ARTICLE_ELEMENTS = ("article", "main")
NO_ARTICLE_ELEMENTS = set("nav footer aside form head select button dialog menu object canvas audio video".split())
NO_ARTICLE_ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer"
    r"|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|search|share|sharing"
    r"|sidebar|signup|social|sponsored|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that say how a page is laid out, and not what the element holds.
LAYOUT_NAMES = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no)[_-]\S+|\S*[_-](?:has|with|without|no)[_-]sidebars?\S*|\S*sidebars?[_-](?:wrap|wrapper|layout)\S*)",
    re.IGNORECASE,
)
#: Marked elements and roles that often hold articles of their own, such as teasers and readers' comments.
OTHER_ARTICLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|aside|comments?|complementary|contentinfo|disqus|footer|menu|nav|navbar|navigation"
    r"|promo|related|replies|sidebar|sponsored)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Last parts of names that tell a container and not what it holds.
CONTAINERS = set(
    "area articles bar block body box button buttons container content form group inner item items link links list panel posts row section slot stories thread unit wrap wrapper".split()
)
#: How an element is marked, if at all. Whether a suspect is article text is left to the style tree.
FORM, NO_ARTICLE, OTHERS, SUSPECT = 1, 2, 3, 4
SENTENCE_ENDS = re.compile(r"[.!?:;|·•]+")


@dataclass
class Block:
    """A run of text and the node of the style tree that it belongs to."""

    node: int
    text: str
    in_article: bool
    """Within an ``article`` or ``main`` element, and nothing speaks against it."""


@lru_cache(maxsize=100_000)
def node_id(path: tuple[str, ...]) -> int:
    return int.from_bytes(hashlib.blake2b("/".join(path).encode(), digest_size=8).digest(), "little", signed=True)


def _style(tag: str, roles: str) -> str:
    """Element and classes; numbers are left out, as they tell pages apart and not styles."""
    return f"{tag}.{re.sub('[0-9]+', '', roles)}" if roles else tag


@lru_cache(maxsize=100_000)
def _marked_roles(roles: str) -> int:
    """How the names in an element's class, id and role mark it; 0 if they do not."""
    roles = LAYOUT_NAMES.sub("", roles)
    if not NO_ARTICLE_ROLES.search(roles):
        return 0
    return OTHERS if OTHER_ARTICLES.search(roles) else NO_ARTICLE


@lru_cache(maxsize=100_000)
def _names_no_article(roles: str) -> bool:
    """Whether a name says as a whole what is no article text: ``reader-comments`` does, ``share-price`` does not."""
    for name in roles.lower().split():
        parts = [part for part in re.split("[_-]+", name) if part]
        while len(parts) > 1 and parts[-1] in CONTAINERS:
            parts.pop()
        if parts and NO_ARTICLE_ROLES.fullmatch(parts[-1]):
            return True
    return False


def _mark(tag: str, roles: str, inside: list[tuple[str, str, int]]) -> int:
    in_article = any(t in ARTICLE_ELEMENTS for t, _, _ in inside)
    if tag == "header":  # an article may have a header of its own
        return 0 if in_article else NO_ARTICLE
    by_roles = _marked_roles(roles) if roles and tag not in ("html", "body", *ARTICLE_ELEMENTS) else 0
    if by_roles and in_article and not _names_no_article(LAYOUT_NAMES.sub("", roles)):
        by_roles = SUSPECT
    if tag == "form":
        return FORM
    if tag in NO_ARTICLE_ELEMENTS:
        return OTHERS if OTHER_ARTICLES.search(tag) or by_roles == OTHERS else NO_ARTICLE
    return by_roles


def page_blocks(page: str) -> list[Block]:
    """Blocks of text of one page in order, without those that are marked as no article text."""
    found, parts, open_elements = [], [], []
    form_around_all = True

    def close_block() -> None:
        nonlocal form_around_all
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if not text:
            return
        marks = [mark for _, _, mark in open_elements]
        form_around_all = form_around_all and FORM in marks
        article = max((i for i, (tag, _, _) in enumerate(open_elements) if tag in ARTICLE_ELEMENTS), default=-1)
        within = marks[article + 1 :]
        if NO_ARTICLE not in within and OTHERS not in within:
            block = Block(node_id(tuple(style for _, style, _ in open_elements)), text, article >= 0 and SUSPECT not in within)
            found.append((block, FORM in within, marks[: article + 1].count(OTHERS) if article >= 0 else None))

    at = 0
    for token in TOKENS.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in VOID - {"hr"}:
            continue
        roles = " ".join(x for found in ROLES.findall(token["attributes"]) for x in found if x) if token["attributes"] else ""
        if tag in INLINE and not (roles and _marked_roles(roles)) and not any(t == tag for t, _, _ in open_elements):
            continue
        close_block()
        if token["end"] or tag in SELF_CLOSING:
            _close(open_elements, tag)
        if not token["end"] and tag != "hr":
            open_elements.append((tag, _style(tag, roles), _mark(tag, roles, open_elements)))
    parts.append(page[at:])
    close_block()
    kept = [(block, others) for block, in_form, others in found if form_around_all or not in_form]
    fewest = min((others for _, others in kept if others is not None), default=None)
    return [block for block, others in kept if others is None or others == fewest]


def _close(open_elements: list[tuple[str, str, int]], tag: str) -> None:
    """Close the innermost open element of a kind and all within it; items of an outer list stay open."""
    for i in range(len(open_elements) - 1, -1, -1):
        if open_elements[i][0] == tag:
            del open_elements[i:]
            return
        if tag in SELF_CLOSING and open_elements[i][0] in ("ul", "ol", "dl", "table", "div", "article", "section", "blockquote"):
            return


def _sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of a page outside its article, the hashes of its sentences, and one row with none."""
    for rows, pages in text_slices(batches, "text"):
        found = {}
        for row, (host, page) in enumerate(zip(rows.column("host").to_pylist(), pages, strict=True)):
            for block in page_blocks((page or b"").decode()):
                if block.in_article:
                    continue
                found[row, host, block.node, None] = True
                for sentence in SENTENCE_ENDS.split(block.text):
                    if sentence.strip():
                        digest = hashlib.blake2b(sentence.strip().encode(), digest_size=8).digest()
                        found[row, host, block.node, int.from_bytes(digest, "little", signed=True)] = True
        columns = list(zip(*found, strict=True)) or [()] * 4
        types = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[1:], types, strict=True)], ["host", "node", "sentence"])


def _importance(counted: DataFrame, *keys: str) -> DataFrame:
    """Importance of each node from ``pages``, the number of pages that hold each sentence."""
    said = F.col("sentence").isNotNull()
    sums = counted.groupBy(*keys).agg(
        F.avg(F.when(said, F.ln("pages"))).alias("repeated"),
        F.max(F.when(~said, F.col("pages"))).alias("tree_pages"),
    )
    importance = 1 - F.col("repeated") / F.ln("tree_pages")
    return sums.select(*keys, F.when(F.col("tree_pages") > 1, importance).alias("importance"))


def site_of(url: str) -> Column:
    """Host name in an address, lower-cased; empty for null and for what is no address."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """For each ``host``, the ``cut`` nodes whose text repeats over pages."""
    sentences = pages.mapInArrow(_sentences, "host string, node long, sentence long")
    counted = stored(sentences.groupBy("host", "node", "sentence").agg(F.count("*").alias("pages")), "sentences")
    own = _importance(counted, "host", "node")
    everywhere = counted.groupBy("node", "sentence").agg(F.sum("pages").alias("pages"))
    common = _importance(everywhere, "node").withColumnRenamed("importance", "common")
    low = own.join(common, "node").where(F.least("importance", "common") < MIN_IMPORTANCE)
    return stored(low.groupBy("host").agg(F.collect_list("node").alias("cut")), "cut-nodes")


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Add the main text to every page.

    ``pages`` has ``url`` and ``html``. Returns ``row`` (a struct of the input
    columns) and ``text``: the blocks that stay, in page order, with character
    references decoded, white space collapsed, and one space between blocks. It
    is empty for null pages and for pages without article text. Repeated rows and
    pages of any length are treated like others.
    """
    rows = pages.select(F.struct("*").alias("row"), site_of("url").alias("host"), F.col("html").alias("text"))
    cut = unimportant_nodes(rows.select("host", "text"))
    if cut.count() <= BROADCAST_HOSTS:
        cut = F.broadcast(cut)
    rows = rows.join(cut, "host", "left").drop("host")
    return rows.mapInArrow(_extract, row_schema(rows, "text string"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, pages in text_slices(batches, "text"):
        texts = []
        for page, cut in zip(pages, rows.column("cut").to_pylist(), strict=True):
            cut = set(cut or ())
            texts.append(" ".join(b.text for b in page_blocks((page or b"").decode()) if b.in_article or b.node not in cut))
        yield batch(rows.column("row"), text=pa.array(texts, pa.string()))
