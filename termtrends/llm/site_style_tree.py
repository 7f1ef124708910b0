"""Takes the main text out of web pages with a style tree for each site.

The pages of a host are laid over one another: elements with the same path of
tags and classes are one node of the site's style tree.  What the pages show at
a node is compared in two ways, by the order of its child elements (its
presentation) and by its text (its content).  The entropy of both tells how
much the node says about a page.  Where it is low, the node is part of the
site's template and its branch is cut from every page.  Elements that their
markup declares to be menus, adverts, forms and the like are cut on any page,
also on a site with a single page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.session import read_table, ship_by_value, written

# A node is judged if at least so many different pages of the site have it, and so large a part of them;
# a site therefore has at most 1 / LEAST_SHARE times as many judged nodes as its mean page.
LEAST_PAGES, LEAST_SHARE = 5, 0.01
# Nodes of less importance, between 0 (the same on every page) and 1 (different on each), are cut.
IMPORTANCE = 0.25

# What follows the name of a tag up to its end; a > in a quoted value doesn't end it.
TAG_REST = re.compile(r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+|["'])*+>""")
TAG_NAME = re.compile(r"[A-Za-z][^\s/>]*")
ATTRIBUTE = re.compile(r"""([^\s/>=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")
# Elements whose content is no markup; none of them holds main text.
RAW_END = {tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in "script style textarea title iframe noembed noframes xmp".split()}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul""".split())
# Elements that end an open <p>, and elements that end an open one of the same kind within the named parents.
ENDS_P = BLOCKS - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot", "option"}
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SIBLING_PARENTS = {"ul", "ol", "menu", "dl", "table", "tbody", "thead", "tfoot", "select"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Elements that never hold the main text.
FURNITURE_TAGS = set("""aside button canvas dialog embed footer form head iframe math menu nav noscript object option script search select
    style svg template textarea title""".split())
# Words in a class, id or role that declare an element to be page furniture.
FURNITURE_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo related replies
    respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar""".split())
# The header of a page is furniture, but not that of its article.
HEADER_WORDS = {"header"}
KEEPS = {"html", "body", "main", "article", "h1"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An open element: its place in the style tree and what it has shown so far."""

    __slots__ = ("tag", "node", "cut", "article", "shape", "content")

    def __init__(self, tag: str, node: int, cut: bool, article: bool):
        self.tag, self.node, self.cut, self.article = tag, node, cut, article
        self.shape: list[int] = []
        self.content: list[bytes] = []


def _hash(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(data, seed) - (1 << 63)


def _is_furniture(tag: str, names: list[str], in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    if tag in KEEPS:
        return False
    for name in names:
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        # A class such as with-sidebar describes what else is on the page.
        if not {"no", "has", "with", "without"}.intersection(parts) and (
                FURNITURE_WORDS.intersection(parts) or HEADER_WORDS.intersection(parts) and not in_article):
            return True
    return False


class PageReader:
    """Reads a page into blocks of text, leaving out furniture and the ``noisy`` nodes.

    With ``judge`` it also notes what every node shows: ``shown`` maps a node
    to the order of its child elements and to digests of its text.  Markup is
    read as browsers do: end tags may be missing, an open comment hides the
    rest of the page, and a tag that the page breaks off in is no text.
    """

    def __init__(self, noisy: set[int] = frozenset(), judge: bool = False):
        self.noisy, self.judge = noisy, judge
        self.open, self.tags = [Element("", 0, False, False)], Counter()
        self.blocks: list[str] = []
        self.block: list[str] = []
        self.shown: dict[int, tuple[list[int], list[bytes]]] = {}

    def read(self, html: str) -> PageReader:
        at = text = 0
        while (at := html.find("<", at)) >= 0:
            end_tag = html.startswith("/", at + 1)
            name = TAG_NAME.match(html, at + 1 + end_tag)
            if not name and html[at + 1:at + 2] not in ("!", "?", "/"):
                at += 1
                continue
            self._text(html[text:at])
            if name:
                rest = TAG_REST.match(html, name.end())
                at = rest.end() if rest else len(html)
                tag = name[0].lower()
                if rest and end_tag:
                    self._end_tag(tag)
                elif rest and tag in RAW_END:
                    end = RAW_END[tag].search(html, at)
                    at = end.start() if end else len(html)
                elif rest:
                    self._start_tag(tag, rest[0])
            else:
                comment = html.startswith("<!--", at)
                end = html.find("-->", at + 2) if comment else html.find(">", at)
                at = len(html) if end < 0 else end + (3 if comment else 1)
            text = at
        self._text(html[text:])
        while len(self.open) > 1:
            self._end()
        self._break()
        return self

    def _text(self, text: str) -> None:
        if text and not self.open[-1].cut:
            self.block.append(unescape(text))

    def _break(self) -> None:
        if self.block:
            text = " ".join("".join(self.block).split())
            if text:
                self.blocks.append(text)
                if self.judge:
                    self.open[-1].content.append(text.encode("utf-8", "replace"))
            self.block = []

    def _end(self) -> None:
        element = self.open[-1]
        if element.tag in BLOCKS:
            self._break()
        self.open.pop()
        self.tags[element.tag] -= 1
        parent = self.open[-1]
        if self.judge and not element.cut:
            if element.node != parent.node:
                shape, content = self.shown.setdefault(element.node, ([], []))
                shape.extend(element.shape)
                content.extend(element.content)
                parent.content.append(xxhash.xxh3_64_digest(b"\0".join(element.content)) if element.content else b"")
            else:
                parent.shape.extend(element.shape)
                parent.content.extend(element.content)

    def _end_up_to(self, kinds: tuple[str, ...], parents: set[str] = frozenset()) -> None:
        """Ends the nearest open element of the given kinds unless one of ``parents`` lies between."""
        if any(self.tags[kind] for kind in kinds):
            for depth in range(len(self.open) - 1, 0, -1):
                tag = self.open[depth].tag
                if tag in parents:
                    return
                if tag in kinds:
                    while len(self.open) > depth:
                        self._end()
                    return

    def _start_tag(self, tag: str, rest: str) -> None:
        if self.tags["head"] and tag not in IN_HEAD:
            self._end_up_to(("head",))
        if tag in ENDS_P:
            self._end_up_to(("p",), BLOCKS - {"p"})
        if tag in SIBLINGS:
            self._end_up_to(SIBLINGS[tag], SIBLING_PARENTS)
        if tag in BLOCKS:
            self._break()
        elif tag == "br":
            self.block.append(" ")
        if tag in VOID:
            return
        parent = self.open[-1]
        names = [name for key, *value in ATTRIBUTE.findall(rest) if key.lower() in ("class", "id", "role") for name in "".join(value).split()]
        node = parent.node
        if tag in BLOCKS:
            classes = sorted({re.sub(r"\d+", "", name) for name in names})
            node = _hash(" ".join([tag, *classes]).encode("utf-8", "replace"), parent.node & (1 << 64) - 1)
            if not parent.shape or parent.shape[-1] != node:
                parent.shape.append(node)
        cut = parent.cut or node in self.noisy or _is_furniture(tag, names, parent.article)
        self.open.append(Element(tag, node, cut, parent.article or tag in ("article", "main")))
        self.tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._break()
        # A misplaced end of an inline element doesn't end the block around it.
        self._end_up_to((tag,), frozenset() if tag in BLOCKS else BLOCKS)


def with_host(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with the host that a page came from, null where the url names none."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.when(host != "", host).alias("host"))


def _shown_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("node", pa.int64()), ("shape", pa.int64()), ("content", pa.int64())]))
    for batch in batches:
        pages = []
        for html in batch["html"].to_pylist():
            shown = PageReader(judge=True).read(html).shown
            pages.append([(node, _hash(b"".join(x.to_bytes(8, "little", signed=True) for x in shape)), _hash(b"\0".join(content)))
                          for node, (shape, content) in shown.items() if any(content)])
        digests = [_hash(repr(page).encode()) for page in pages]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(digests, pa.int64()), pa.array(pages, kinds)], ["host", "page", "nodes"])


def template_nodes(pages: DataFrame) -> DataFrame:
    """For each host the nodes of its style tree that say little about a page.

    ``pages`` come from ``with_host``.  Pages that show the same everywhere
    count once, so copies of an article don't make it a template.
    """
    shown = pages.where("host is not null").select("host", "html").mapInArrow(
        _shown_nodes, "host string, page long, nodes array<struct<node: long, shape: long, content: long>>").dropDuplicates(["host", "page"])
    shown = written(shown, "page-nodes")
    sizes = shown.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    nodes = shown.select("host", F.explode("nodes").alias("n")).select("host", "n.*")
    # One row for each way of showing a node, with the number of pages that do.
    ways = nodes.select("host", "node", F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("way")) for kind in ("shape", "content")]))
                        .alias("k")).groupBy("host", "node", "k.kind", "k.way").agg(F.count("*").alias("c"))
    entropy = (F.log("m") - F.col("clogc") / F.col("m")) / F.log("m")
    judged = ways.groupBy("host", "node", "kind").agg(F.sum("c").alias("m"), F.sum(F.col("c") * F.log("c")).alias("clogc")) \
        .where(F.col("m") >= LEAST_PAGES).groupBy("host", "node").agg(F.max("m").alias("m"), F.avg(entropy).alias("importance"))
    return judged.where(F.col("importance") < IMPORTANCE).join(sizes, "host").where(F.col("m") >= LEAST_SHARE * F.col("pages")) \
        .groupBy("host").agg(F.collect_list("node").alias("noisy"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page of ``pages`` (page_id, url, html).

    Blocks follow one another on lines of their own, with single spaces
    inside.  A null or empty page, or one of nothing but furniture, gives an
    empty text.  Pages without a host have no site to learn from and lose only
    declared furniture.  Repeated rows and ids are kept, other columns are
    left out.
    """
    pages = with_host(pages)
    templates = written(template_nodes(pages), "site-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(PageReader(set(noisy or ())).read(html).blocks) for html, noisy in zip(batch["html"].to_pylist(), batch["noisy"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(templates, "host", "left").select("page_id", "url", "html", "noisy").mapInArrow(run, "page_id long, url string, text string")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


ship_by_value(__name__)
