"""Main text of web pages.

Pages of one host are filled into a template.  Its parts are deduced from where they
occur: for every token of a host (an element with the path to it, or a piece of text
at a path) the number of times that each page has it is its occurrence vector, and
tokens with equal vectors form a class.  Classes that many pages have, and whose
tokens keep their order and nest on a page, are the template there; what lies between
them are the slots that the site filled in.

The main text is what fills the slots of the article: the template's own texts, and
slots in elements that are named as menus, headers, adverts and the like, are left out.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import kept
from tidemark.session import ship_by_value
from tidemark.sources.tables import read_table

#: A token belongs to a host's template if at least so many pages, and this share of all, have it.
LEAST_PAGES, LEAST_SHARE = 3, 0.5
#: Hosts whose templates a task keeps at hand.
REMEMBERED_HOSTS = 256
#: Outside an article, a block with a larger share of its characters in links is a menu.
MOST_LINKED = 0.5

#: Elements whose content is never shown as text.
UNSEEN = "script|style|title|textarea|noscript|template|iframe|noframes|noembed|xmp|svg|math|object"
#: Elements that are no part of an article, and roles and words in a class or id that name such parts.
APART = set("nav footer aside head button select dialog menu datalist audio video canvas".split())
APART_ROLES = set("navigation banner contentinfo complementary search menu menubar dialog alertdialog form".split())
APART_WORDS = set("comment comments commentlist respond replies disqus related recommended teaser teasers".split())
ADVERTS = set("ad ads adbox adslot advert adverts advertisement advertising advertorial promo promotion sponsor sponsored".split())
#: Words that may also stand on an element around the whole article.
OFTEN_APART = ADVERTS | set("""banner breadcrumb breadcrumbs consent cookie cookies disclaimer footer form gdpr masthead menu modal
    nav navbar navigation newsletter notice notification pager pagination popup share sharing sidebar signup skip social
    subscribe subscription toolbar topbar""".split())
#: Names such as ``with-sidebar`` or ``comments-open`` describe the page, not the element.
_SETTING = re.compile(r"^(?:no|not|has|with|without|is)[-_]|[-_](?:open|closed|on|off|enabled|disabled)$", re.IGNORECASE)
#: Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary
    table tbody tfoot thead tr ul""".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of their kind, unless one of the others lies between.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
            "option": ({"option"}, {"select", "datalist"})}

_MARKUP = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<(?P<unseen>{UNSEEN})(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[A-Za-z/!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: A token that every page has once; as a signed number it is -1.
PAGE = (1 << 64) - 1

#: How far from the main text an element is.
INSIDE, OFTEN, ALWAYS_APART = 0, 1, 2
#: How surely an element is the article.
ANYWHERE, MAIN, ARTICLE = 0, 1, 2


@dataclass(slots=True)
class Element:
    name: str
    path: int
    apart: int = INSIDE
    within: int = ANYWHERE
    linked: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, as pieces with their tokens."""

    within: int
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(piece for _, piece, _ in self.pieces).split())

    def tokens(self) -> set[int]:
        return {token for token, piece, _ in self.pieces if piece.strip()}

    def linked_share(self) -> float:
        """The share of its characters inside links."""
        return sum(len(piece) for _, piece, linked in self.pieces if linked) / sum(len(piece) for _, piece, _ in self.pieces)


def _opened(name: str, rest: str, parent: Element) -> Element:
    said = {key.lower(): a or b or c for key, a, b, c in _NAMES.findall(rest)} if "=" in rest else {}
    named = f"{said.get('class', '')} {said.get('id', '')}".split()
    label = f"{name} {said.get('class', '')}"
    own = Element(name, zlib.crc32(label.encode("utf-8", "replace"), parent.path), parent.apart, parent.within,
                  parent.linked or name == "a")
    if name in ("html", "body"):
        return own
    words = {word.lower() for one in named if not _SETTING.search(one) for word in _WORDS.findall(one)}
    role = said.get("role", "").lower()
    if name == "article" or said.get("itemprop", "").lower() == "articlebody" or role == "article":
        own.within = ARTICLE
    elif name == "main" or role == "main":
        own.within = max(own.within, MAIN)
    if words & APART_WORDS or name in APART or role in APART_ROLES:
        own.apart = ALWAYS_APART
    elif own.within > parent.within:
        own.apart = ALWAYS_APART if parent.apart == ALWAYS_APART or words & ADVERTS else INSIDE
    elif words & OFTEN_APART or name == "form" or parent.within == ANYWHERE and (name == "header" or "header" in words):
        own.apart = max(own.apart, OFTEN)
    return own


def read_page(page: str) -> tuple[list[int], list[Block]]:
    """All tokens of a page in their order, and its blocks of text outside the parts named apart.

    The parser mends what browsers do: open paragraphs and list items end where the
    next begins, and end tags without a beginning are skipped.
    """
    root = Element("", 0)
    open_elements, tokens, blocks = [root], [], []
    block, at = Block(ANYWHERE), 0

    def add(text: str) -> None:
        here = open_elements[-1]
        said = html.unescape(text) if "&" in text else text
        short = " ".join(said.split())
        token = here.path << 32 | zlib.crc32(short.encode("utf-8", "replace"))
        if short:
            tokens.append(token)
        if here.apart == INSIDE:
            block.pieces.append((token, said, here.linked))

    def boundary() -> None:
        nonlocal block
        if block.pieces:
            blocks.append(block)
        block = Block(open_elements[-1].within)

    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            add(page[at:markup.start()])
        at = markup.end()
        name = (markup["name"] or "").lower()
        if not name:
            continue
        if markup["end"]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].name == name:
                    del open_elements[i:]
                    break
                if name not in BLOCKS and open_elements[i].name in BLOCKS:
                    break  # an inline end tag ends nothing outside its block
        else:
            if open_elements[-1].name == "head" and name not in VOID:
                open_elements.pop()
            ended, around = SIBLINGS.get(name, ((), ()))
            for i in range(len(open_elements) - 1, 0, -1):
                other = open_elements[i].name
                if other in ended or other == "p" and name in BLOCKS:
                    del open_elements[i:]
                elif other in around or other in BLOCKS and not ended:
                    break
            own = _opened(name, markup["rest"], open_elements[-1])
            tokens.append(own.path << 32)
            if name not in VOID:
                open_elements.append(own)
        if name in BLOCKS:
            boundary()
        elif name in ("br", "td", "th") and block.pieces:
            block.pieces.append((0, " ", False))
    if at < len(page):
        add(page[at:])
    boundary()
    return tokens, blocks


def template_tokens(tokens: list[int], classes: dict[int, tuple[int, int]]) -> set[int]:
    """Those tokens of a page that are its template.

    ``classes`` gives the class of each frequent token and its place in the class.  A
    class counts where its tokens come in their order, over and over if the page has
    several of each, and where it lies in one gap of every class around it.
    """
    present = [(token, *classes[token]) for token in tokens if token in classes]
    members = {}
    for token, kind, place in present:
        members.setdefault(kind, {})[place] = token
    follows = {kind: dict(zip(places := sorted(known), places[1:] + places[:1])) for kind, known in members.items()}
    first = {kind: min(known) for kind, known in members.items()}
    due, wrong, around = dict(first), set(), []
    for _, kind, place in present:
        if kind in wrong:
            continue
        if due[kind] != place:
            wrong.add(kind)
            continue
        if place == first[kind]:
            around.append(kind)
        elif around[-1] != kind:  # classes that began since then reach across the gap
            inner = len(around) - around[::-1].index(kind)
            wrong.update(around[inner:])
            del around[inner:]
        due[kind] = follows[kind][place]
        if due[kind] == first[kind]:
            around.pop()
    wrong.update(around)
    return {token for token, kind, _ in present if kind not in wrong}


def main_text(page: str | None, classes: dict[int, tuple[int, int]]) -> str:
    """The blocks of a page's main text, one a line.

    In an article element every slot counts, and so do texts that all pages have: copies
    of one article look the same.  Without one, texts of the template are left out, as
    are blocks made of links.
    """
    tokens, blocks = read_page(page or "")
    found = [(block, text) for block in blocks if (text := block.text())]
    level = max((block.within for block, _ in found), default=ANYWHERE)
    found = [(block, text) for block, text in found if block.within == level]
    if level != ARTICLE:
        found = [(block, text) for block, text in found if block.linked_share() <= MOST_LINKED]
        template = template_tokens(tokens, classes)
        own = [(block, text) for block, text in found if not block.tokens() <= template]
        found = own or found  # where pages have nothing of their own, they are copies
    return "\n".join(text for _, text in found)


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: each host's frequent tokens with their class and place in it.

    ``pages`` has ``page_id``, ``host`` and ``html``.  Occurrence vectors are compared
    by sums of a hash over the pages, so that they are combined before the shuffle and
    a host of any size is spread over many tasks.  A host has at most as many frequent
    tokens as two of its pages have on average.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, rows, found, times, places = [], [], [], [], []
            for row, (host, page) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html"))):
                tokens, _ = read_page(page.as_py() or "")
                counts = Counter(tokens)
                order = dict(zip(reversed(tokens), range(len(tokens) - 1, -1, -1)))
                counts[PAGE], order[PAGE] = 1, -1
                hosts += [host] * len(counts)
                rows += [row] * len(counts)
                found += counts.keys()
                times += counts.values()
                places += [order[token] for token in counts]
            yield pa.record_batch({"host": pa.array(hosts, pa.string()), "page": batch.column("page").take(pa.array(rows, pa.int32())),
                                   "token": pa.array([t - (1 << 64) if t >> 63 else t for t in found], pa.int64()),
                                   "times": pa.array(times, pa.int32()), "place": pa.array(places, pa.int32())})

    seen = pages.select("host", F.xxhash64("page_id", "html").alias("page"), "html").mapInArrow(
        scan, "host string, page long, token long, times int, place int")
    vector = F.xxhash64("page", "times")
    tokens = seen.groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.sum(vector.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned(vector, 32)).alias("high"), F.min(F.struct("page", "place"))["place"].alias("place"))
    tokens = kept(tokens.where(F.col("pages") >= LEAST_PAGES), "page-tokens")
    sizes = tokens.where("token = -1").select("host", F.col("pages").alias("of"))
    frequent = tokens.where("token != -1").join(sizes, "host").where(F.col("pages") >= LEAST_SHARE * F.col("of"))
    return frequent.groupBy("host").agg(F.collect_list(F.struct(
        "token", F.xxhash64("pages", "low", "high").alias("kind"), "place")).alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of each page, its blocks in page order, one a line.

    Character references are decoded and white space inside a block is one space.
    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Each input row
    gives one row, repeated rows too.  A null or empty page has an empty text.  Pages
    whose url names no host are taken for pages of one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    templates = kept(host_templates(pages), "page-templates")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            texts = []
            for host, page, template in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("template")):
                if host not in known:
                    if len(known) == REMEMBERED_HOSTS:
                        known.clear()
                    known[host] = {t["token"] % (1 << 64): (t["kind"], t["place"]) for t in template.as_py() or ()}
                texts.append(main_text(page.as_py(), known[host]))
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    return pages.join(templates, "host", "left").mapInArrow(scan, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


ship_by_value(__name__)
