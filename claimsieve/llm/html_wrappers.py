"""Main text of web pages, by wrappers inferred from pages of the same host.

A page becomes a stream of block tags and texts. A wrapper is a regular
expression without alternatives over such tokens that fits all pages of a
host: it starts as one page, and aligning it with the next resolves every
mismatch. Neighbouring repeats fold into a repeated group, tokens that only
some pages have become optional, and texts that differ become slots. Pages of
one shape are first combined by plain aggregation, and a host's shapes are
merged in a tree of groups of bounded size, so no task sees all pages of a large
host.

The wrapper tells a host's template text from the texts of its pages: what most
pages have in the same place, always the same, is none of any article. A heading
is, where what it heads is. A page's main text is what the slots of its
article hold, or without one, those of the whole page but for bare lists of
links. Menus, headers, footers, sidebars, notices, adverts, forms, comments,
scripts and styles are left out everywhere.

Null and empty pages have an empty text. Pages whose address has no host share
one wrapper. Repeated rows are extracted repeatedly.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.tables import stage, unused_prefix

#: Tags that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span"
    " strike strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("img wbr".split())
#: Block tags that hold no others or whose end may be left out; they never decide what a text belongs to.
LOOSE = frozenset("p br hr li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6 meta link input base col".split())
ARTICLE = frozenset("article main".split())
ARTICLE_NAMES = frozenset(
    "articlebody main main-content post-content entry-content article-body article-content story-body".split()
)
ASIDE = frozenset("nav footer aside form button select dialog menu head iframe object".split())
#: Whole names in a class, id or role that mark a part of the page as none of its article. Their words alone say
#: little: "has-sidebar" and "comments-open" stand on what surrounds the article, "article-header" on its headline.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent"
    " contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice notification pagination pager popup promo promoted related recommended reply replies search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " ad-banner ad-container ad-slot ad-wrapper comment-body comment-form comment-list comment-respond comments-area"
    " comments-list comments-section cookie-banner cookie-bar cookie-consent cookie-notice footer-menu main-menu main-nav"
    " main-navigation nav-menu newsletter-signup page-footer related-articles related-posts search-form share-buttons"
    " site-footer site-header site-nav site-navigation social-links social-share widget-area".split()
)
WHOLE_PAGE = frozenset("html body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th".split())
LISTS = frozenset("ul ol".split())
#: Longest run of tokens that folds into a repeated group, unless it is a block of its own. Those fold at any length.
LONGEST_GROUP = 12
#: Tokens that are aligned at a time where two pages differ. Longer stretches are cut in proportion.
ALIGNED = 1_000
#: Columns of a wrapper: its tokens, and what is known of each.
WRAPPER = ("shape", "low", "high", "pages")
#: Fewest different pages that show what a host's template is. Two may share most of their article.
TEMPLATE_PAGES = 5
#: Shapes or wrappers of a host that one step merges.
MERGED_SHAPES = 32

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    # No part of a tag runs over the next "<", so broken markup is read in linear time.
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']++|\"[^<\"]*+\"|'[^<']*+')*+)>"
    r"|</?[a-z!?][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_TEXT = "#"


@dataclass
class Page:
    """Tokens of a page; per text token also the text and where it stands. ``links`` are those of bare lists of links."""

    tokens: list[str] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)
    aside: set[int] = field(default_factory=set)
    article: set[int] = field(default_factory=set)
    links: set[int] = field(default_factory=set)
    headings: set[int] = field(default_factory=set)


@dataclass(eq=False)
class Block:
    """A block of a page. ``aside`` and ``in_article`` also hold for what is inside it."""

    tag: str = ""
    parent: Block | None = None
    aside: bool = False  # by a tag
    in_article: bool = False
    article: bool = False
    named_aside: bool = False
    marked: bool = False  # left out for its names, unless it holds the article
    size: int = 0
    list: Block | None = None  # the innermost around or at it


def _names(attributes: str) -> tuple[str, set[str]]:
    """A tag's names as the end of its token, and each without a number at its end."""
    names = [w for found in _NAMES.findall(attributes) for w in "".join(found).lower().split()] if "=" in attributes else []
    token = "".join(f".{name}" for name in sorted(re.sub(r"\d+", "0", name) for name in names))
    return token, {re.sub(r"-?\d+$", "", name.replace("_", "-")) for name in names}


def _open(tag: str, attributes: str, parent: Block) -> tuple[str, Block]:
    """Token of an opened block, and the block."""
    names, whole = _names(attributes)
    # A header inside the article is the article's own.
    own_header = tag == "header" and parent.in_article
    aside = parent.aside or tag in ASIDE or (tag == "header" and not own_header)
    article = tag in ARTICLE or (tag not in WHOLE_PAGE and tag not in ASIDE and bool(whole & ARTICLE_NAMES))
    named_aside = bool(whole & ASIDE_NAMES) or ("header" in whole and not parent.in_article)
    # An article inside another may be a comment or an advert.
    never = tag in WHOLE_PAGE or tag == "main" or own_header or (tag == "article" and not parent.in_article)
    block = Block(tag, parent, aside, parent.in_article or article, article, named_aside, named_aside and not never)
    block.list = block if tag in LISTS else parent.list
    return f"<{tag}>{names}", block


def _left_out(blocks: list[Block], texts: list[tuple[Block, str]]) -> set[Block]:
    """Blocks that are none of the article, by their names or those of a block around them."""
    for block, text in texts:
        block.size += len(text)
    for block in reversed(blocks):
        if block.parent and not block.marked:
            block.parent.size += block.size
    articles = [b for b in blocks if b.article and not b.aside]
    holder = max(articles, key=lambda b: (not b.named_aside, b.size), default=None)
    holders = set()
    while holder:
        holders.add(holder)
        holder = holder.parent
    out: set[Block] = set()
    for block in blocks:
        if block.parent in out or (block.marked and block not in holders):
            out.add(block)
    return out


def read_page(source: str | None) -> Page:
    page, open_blocks = Page(), [Block()]
    blocks = list(open_blocks)
    stands: dict[int, Block] = {}
    pieces: list[str] = []
    linked = in_link = 0
    loose, left_out = "", False  # the last tag of no block of its own, and whether its names leave its text out
    skipped: list[str] = []  # open tags within a text whose names leave out what they hold

    def close_text() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            at = len(page.tokens)
            page.tokens.append(_TEXT)
            page.texts[at] = text
            stands[at] = open_blocks[-1]
            if left_out:
                page.aside.add(at)
            if loose in HEADINGS:
                page.headings.add(at)
            if linked >= 0.8 * sum(len(p.strip()) for p in pieces):
                page.links.add(at)
        pieces.clear()
        linked = 0

    at = 0
    source = source or ""
    for found in _MARKUP.finditer(source):
        if found.start() > at and not skipped:
            pieces.append(source[at : found.start()])
            linked += len(pieces[-1].strip()) if in_link else 0
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        if not tag:
            continue
        if tag in INLINE:
            if found[2]:
                if skipped and skipped[-1] == tag:
                    skipped.pop()
            elif skipped or ("=" in (found[4] or "") and _names(found[4])[1] & ASIDE_NAMES):
                skipped += [tag] if tag not in VOID else []
            continue
        close_text()
        skipped.clear()
        loose, left_out = "", False
        if found[2]:
            page.tokens.append(f"</{tag}>")
            depth = next((i for i in range(len(open_blocks) - 1, 0, -1) if open_blocks[i].tag == tag), None)
            if depth is not None:
                del open_blocks[depth:]
        elif tag in LOOSE:
            names, whole = _names(found[4] or "")
            page.tokens.append(f"<{tag}>{names}")
            loose, left_out = tag, bool(whole & ASIDE_NAMES)
        else:
            token, block = _open(tag, found[4] or "", open_blocks[-1])
            page.tokens.append(token)
            if not (found[4] or "").endswith("/"):
                open_blocks.append(block)
                blocks.append(block)
    if at < len(source) and not skipped:
        pieces.append(source[at:])
    close_text()
    texts = [(block, page.texts[at]) for at, block in stands.items() if not block.aside]
    out = _left_out(blocks, texts) if any(b.marked for b in blocks) else set()
    page.aside |= {at for at, block in stands.items() if block.aside or block in out}
    page.article = {at for at, block in stands.items() if block.in_article}
    more_than_links = {block.list for at, block in stands.items() if at not in page.links}
    page.links = {at for at in page.links if stands[at].list and stands[at].list not in more_than_links}
    return page


@dataclass
class Node:
    """A token of a wrapper. A text that was always the same has equal bounds."""

    token: str
    repeated: bool = False
    optional: bool = False
    low: int = 0
    high: int = 0
    pages: int = 0  # different pages that surely have it

    def __str__(self) -> str:
        return self.token + "+" * self.repeated + "?" * self.optional


def fold(tokens: list[str]) -> tuple[list[Node], list[int]]:
    """Fold neighbouring repeats; also the place of each token in the folded shape."""
    shape: list[Node] = []
    kept: list[list[int]] = []
    starts: list[tuple[str, int]] = []  # where the open blocks start
    for at, token in enumerate(tokens):
        shape.append(Node(token))
        kept.append([at])
        sizes = list(range(1, min(LONGEST_GROUP, len(shape) // 2) + 1))
        tag = token.strip("<").partition(">")[0]
        if token.startswith("</"):
            while starts and starts[-1][0] != tag[1:]:
                starts.pop()
            if starts and LONGEST_GROUP < (size := len(shape) - starts.pop()[1]) <= len(shape) // 2:
                sizes.append(size)
        elif token != _TEXT and tag not in LOOSE:
            starts.append((tag, len(shape) - 1))
        for size in sizes:
            if all(shape[-i].token == shape[-i - size].token for i in range(1, size + 1)):
                for i in range(size, 0, -1):
                    shape[-i - size].repeated = True
                    kept[-i - size] += kept[-i]
                del shape[-size:], kept[-size:]
                break
    where = [0] * len(tokens)
    for place, members in enumerate(kept):
        for at in members:
            where[at] = place
    return shape, where


def _steps(a: list[str], b: list[str]) -> Iterator[tuple[bool, int, int, int, int]]:
    """How two token streams align: stretches of each, and whether they are equal. Time is linear in their length."""
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    end = next((i for i, (x, y) in enumerate(zip(reversed(a[start:]), reversed(b[start:]))) if x != y), min(len(a), len(b)) - start)
    yield True, 0, start, 0, start
    rest_a, rest_b = len(a) - start - end, len(b) - start - end
    parts = max(1, -(-max(rest_a, rest_b) // ALIGNED))
    for part in range(parts):
        (a_at, a_to), (b_at, b_to) = ((start + rest * part // parts, start + rest * (part + 1) // parts) for rest in (rest_a, rest_b))
        for kind, *at in SequenceMatcher(None, a[a_at:a_to], b[b_at:b_to], autojunk=False).get_opcodes():
            yield kind == "equal", a_at + at[0], a_at + at[1], b_at + at[2], b_at + at[3]
    yield True, len(a) - end, len(a), len(b) - end, len(b)


def merge(wrapper: list[Node], other: list[Node]) -> list[Node]:
    """The wrapper that fits what either of the two fits."""
    result: list[Node] = []
    for equal, a, a_end, b, b_end in _steps([n.token for n in wrapper], [n.token for n in other]):
        if equal:
            for x, y in zip(wrapper[a:a_end], other[b:b_end]):
                low, high, pages = min(x.low, y.low), max(x.high, y.high), x.pages + y.pages
                result.append(Node(x.token, x.repeated or y.repeated, x.optional or y.optional, low, high, pages))
            continue
        for run in (wrapper[a:a_end], other[b:b_end]):
            before = result[-len(run) :] if run else []
            if run and [n.token for n in before] == [n.token for n in run]:  # once more what came before
                for x, y in zip(before, run):
                    x.repeated, x.low, x.high = True, min(x.low, y.low), max(x.high, y.high)
                    x.pages = max(x.pages, y.pages)  # both may count the same pages
            else:
                result += [Node(n.token, n.repeated, True, n.low, n.high, n.pages) for n in run]
    return result


def _outline(source: str | None) -> tuple[str, list[int], int]:
    """A page's folded shape, the hash of the text at each place of it (0 for a tag, or texts that differ), and of all."""
    page = read_page(source)
    shape, where = fold(page.tokens)
    hashes: list[set[int]] = [set() for _ in shape]
    for at, text in page.texts.items():
        hashes[where[at]].add(crc32(text.encode()) + 1)
    whole = crc32("\n".join(page.texts.values()).encode())
    return "\n".join(map(str, shape)), [found.pop() if len(found) == 1 else 0 for found in hashes], whole


def _nodes(shape: str, low: Sequence[int], high: Sequence[int], pages: Sequence[int]) -> list[Node]:
    nodes = []
    for token, least, most, count in zip(shape.split("\n"), low, high, pages):
        bare = token.rstrip("?").rstrip("+")
        nodes.append(Node(bare, "+" in token[len(bare) :], token.endswith("?"), least, most, count))
    return nodes


def _merge_shapes(shapes: pa.Table) -> pa.Table:
    """One wrapper from the wrappers or shapes of a group, in a fixed order."""
    rows = sorted(shapes.to_pylist(), key=lambda r: (len(r["shape"]), r["shape"]))
    wrapper = _nodes(*(rows[0][name] for name in WRAPPER))
    for row in rows[1:]:
        wrapper = merge(wrapper, _nodes(*(row[name] for name in WRAPPER)))
    merged = rows[0] | {"shape": "\n".join(map(str, wrapper))}
    merged |= {name: [getattr(n, name) for n in wrapper] for name in WRAPPER[1:]}
    return pa.Table.from_pylist([merged], schema=shapes.schema)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host from all its pages: ``host, shape, low, high, pages``. ``pages`` has ``host, html``."""

    @F.arrow_udf("shape string, texts array<bigint>, whole bigint")
    def outline(sources: pa.Array) -> pa.Array:
        shapes, texts, whole = zip(*map(_outline, sources.to_pylist())) if len(sources) else ((), (), ())
        kinds = [pa.array(shapes, pa.string()), pa.array(texts, pa.list_(pa.int64())), pa.array(whole, pa.int64())]
        return pa.StructArray.from_arrays(kinds, names=["shape", "texts", "whole"])

    outlined = pages.select("host", outline(F.col("html")).alias("o"))
    wrappers = (
        outlined.select("host", "o.shape", "o.texts", "o.whole")
        .distinct()  # copies of a page say nothing about what pages share
        # An inner explode would filter on the outlines first, and so compute them twice.
        .select("host", "shape", F.posexplode_outer("texts").alias("place", "text"))
        .where("place is not null")
        .groupBy("host", "shape", "place")
        .agg(F.min("text").alias("low"), F.max("text").alias("high"), F.count("*").alias("pages"))
        .groupBy("host", "shape")
        .agg(F.sort_array(F.collect_list(F.struct("place", "low", "high", "pages"))).alias("places"))
        .select("host", F.lit(0).cast("bigint").alias("part"), "shape", "places.low", "places.high", "places.pages")
    )
    while True:
        wrappers = stage(wrappers, "wrappers")
        groups = wrappers.groupBy("host").agg(F.count("*").alias("shapes"))
        most = groups.agg(F.max("shapes")).first()[0] or 0
        if most <= 1:
            return wrappers.drop("part")
        # One row per host.
        number = F.ceil(F.col("shapes") / MERGED_SHAPES)
        dealt = wrappers.join(groups, "host").withColumn("part", F.pmod(F.xxhash64("shape"), number))
        wrappers = dealt.select(wrappers.columns).groupBy("host", "part").applyInArrow(_merge_shapes, wrappers.schema)


class Wrapper:
    """A host's wrapper, ready to tell template texts of its pages."""

    def __init__(self, shape: str, low: tuple[int, ...], high: tuple[int, ...], pages: tuple[int, ...]):
        self._nodes = _nodes(shape, low, high, pages)
        self._tokens = [n.token for n in self._nodes]
        self._varies = any(n.token == _TEXT and n.low != n.high for n in self._nodes)
        self._most = max(TEMPLATE_PAGES, max(pages, default=0) // 2 + 1)
        self._known: dict[str, list[bool]] = {}

    def template_places(self, shape: list[Node]) -> list[bool]:
        """For each place of a page's shape, whether most pages of the host have a text there, always the same."""
        key = "\n".join(n.token for n in shape)
        if key not in self._known:
            fixed = [False] * len(shape)
            for equal, a, a_end, b, _ in _steps(self._tokens, [n.token for n in shape]) if self._varies else ():
                for i in range(a_end - a if equal else 0):
                    node = self._nodes[a + i]
                    fixed[b + i] = node.token == _TEXT and node.low == node.high > 0 and node.pages >= self._most
            if len(self._known) > 1_000:
                self._known.clear()
            self._known[key] = fixed
        return self._known[key]


@lru_cache(maxsize=256)
def _wrapper(shape: str, low: tuple[int, ...], high: tuple[int, ...], pages: tuple[int, ...]) -> Wrapper:
    return Wrapper(shape, low, high, pages)


def main_text(source: str | None, wrapper: Wrapper | None) -> str:
    """The article of a page: its blocks, joined by one blank."""
    page = read_page(source)
    shape, where = fold(page.tokens)
    template = wrapper.template_places(shape) if wrapper else [False] * len(shape)
    slots = {at for at in page.texts if at not in page.aside and not template[where[at]]}
    in_article = slots & page.article
    kept = in_article or slots - page.links
    headed = False
    for at in sorted(page.texts, reverse=True):
        if at not in page.headings:
            headed = at in kept
        elif headed and at not in page.aside and (at in page.article or not in_article):
            kept.add(at)
    return " ".join(page.texts[at] for at in sorted(kept))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each as ``text``, in place of a column of that name."""
    hosts = host_of(F.col(url_col))
    wrappers = infer_wrappers(pages.select(hosts.alias("host"), F.col(html_col).alias("html")))
    own = unused_prefix(pages)
    wrappers = wrappers.toDF(*[f"{own}{name}" for name in wrappers.columns])

    @F.arrow_udf("string")
    def extract(sources: pa.Array, shapes: pa.Array, lows: pa.Array, highs: pa.Array, counts: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (sources, shapes, lows, highs, counts)))
        return pa.array(
            [main_text(s, _wrapper(shape, *map(tuple, known)) if shape else None) for s, shape, *known in rows],
            pa.string(),
        )

    text = extract(F.col(html_col), *[F.col(f"{own}{name}") for name in WRAPPER])
    columns = [c for c in pages.columns if c != "text"]
    return pages.join(wrappers, hosts == F.col(f"{own}host"), "left").select(*columns, text.alias("text"))
