"""Main text of web pages, found with the template that the pages of a host share.

Tags and texts that occur equally often on every page of a host belong to the same part of
its template.  So each gets an occurrence vector, its count on each page, and those with
equal vectors form a class.  The vector itself is never built: the counts are hashed with
their pages and summed, and equal sums stand for equal vectors.  Pages of a host with the
same tags and texts count as one, as copies tell nothing about a template.

At first a tag is known by its path alone.  Classes that keep one order on every page and do
not cross each other then tell tags and texts of one path apart, by the place in a class
where they stand.  This gives new vectors and larger classes, and is repeated until nothing
more is told apart.  An element is part of the template if its opening and its closing tag
fall into one class; such elements nest, and the text between their tags fills the
template's slots.

Text that nearly all pages with a slot have in it is template too, unless it stands in an
element that is named as the article.  Of the slots that then still hold text, those of
the article are picked by the names and classes of the elements around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .tables import stored, text_slices

#: Fewest pages that must have a text in the same slot for it to be template.
TEXT_PAGES = 10
#: Share of the pages with a slot that must have the text there.
TEXT_SHARE = 0.9
#: A tag is template only if at least one page in so many of its host has it.
RARE = 50
#: Fewest tags and texts in a class that tells others apart; it must be on ``TEXT_PAGES`` pages.
CLASS_SIZE = 3
HOSTS_KEPT = 1000
TOKENS_AT_ONCE = 1 << 18

# Elements whose content is never text.
RAW = ("script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "object")
# Elements inside a block of text.
INLINE = frozenset(("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data",
                    "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp",
                    "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
                    "time", "tt", "u", "var", "wbr"))
# Elements that structure a page and can therefore be part of its template.
PARTS = frozenset(("article", "aside", "body", "button", "dialog", "div", "footer", "form", "head",
                   "header", "html", "main", "menu", "nav", "section", "table", "td", "ul", "ol"))
# Parts that are not the article.
SIDE_PARTS = frozenset(("head", "nav", "footer", "aside", "form", "button", "dialog", "menu"))
# The same, told by a class, an id or a role that is made of these words and of OTHER_WORDS.
SIDE_WORDS = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus",
    "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pagination", "popup", "promo", "recommended", "related", "replies",
    "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget", "widgets"))
# Words that name the article itself.
ARTICLE_WORDS = frozenset(("article", "content", "entry", "post", "story"))
# Words that leave the meaning of a name as it is: "site-footer" is a footer, but
# "has-sidebar" and "comments-open" tell something about the article.
OTHER_WORDS = ARTICLE_WORDS | frozenset((
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form",
    "global", "group", "head", "header", "icons", "inner", "item", "items", "left", "link", "links",
    "list", "main", "media", "page", "posts", "primary", "results", "right", "secondary", "section",
    "site", "text", "title", "top", "wrap", "wrapper"))

SPLIT = re.compile(
    r"(<!--.*?(?:-->|\Z)|" + "|".join(rf"<{n}\b.*?(?:</{n}\s*>|\Z)" for n in RAW)
    + r"""|</?[a-z](?:[^>"']|"[^"]*"|'[^']*')*+>|</?[a-z][^>]*>|<[!?][^>]*>)""",
    re.IGNORECASE | re.DOTALL).split
NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)").match
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I).findall
WORDS = re.compile("[a-z]+").findall

#: What an element's tag or names say of its text, as far as it may hold the article ...
PLAIN, LABELLED, ARTICLE, MAIN = range(4)
ROOTS = {"article": ARTICLE, "main": MAIN}
#: ... and as far as it may not.  A header counts as a side part only outside the article.
NO_SIDE, HEADER, NAMED, SIDE = range(4)
SIDES = {**dict.fromkeys(SIDE_PARTS, SIDE), "header": HEADER, "form": NAMED}
CLOSED = ">"
ALL_PAGES = ""


class Part(NamedTuple):
    """An element around a block of text; ``number`` is its place among the page's tokens."""

    path: str
    root: int
    side: int
    number: int


def is_named(words: list[str], meant: frozenset) -> bool:
    """Whether a name as a whole, given as its words, means one of ``meant``."""
    return not meant.isdisjoint(words) and all(w in meant or w in OTHER_WORDS for w in words)


def described(tag: str, name: str) -> tuple[str, int, int]:
    """An opening tag without its variable parts, and what it says of its text."""
    names = [] if name in ("html", "body") else [
        WORDS(x) for found in LABELS(tag) for x in "".join(found).lower().split()]
    root, side = ROOTS.get(name, PLAIN), SIDES.get(name, NO_SIDE)
    if side < NAMED and any(is_named(words, SIDE_WORDS) for words in names):
        side = NAMED
    elif root == PLAIN and any(is_named(words, ARTICLE_WORDS) for words in names):
        root = LABELLED
    return ".".join((name, *sorted({w for words in names for w in words}))), root, side


class Page(NamedTuple):
    """A page's blocks of text, each with the parts around it and its place among the tokens,
    the count of every template tag, and a token for every tag and block in page order.

    An opening tag's owner is its own place, a text's that of the tag around it, and a closing
    tag has the inverted (``~``) place of its opening one.
    """

    found: list[tuple[tuple, str, int]]
    tags: Counter
    tokens: list[int]
    owners: list[int]


def read_page(html: str) -> Page:
    """The texts and tags of a page; the page as a whole counts as its outermost element.

    A part that lacks its closing tag ends with the part around it.
    """
    found, tags, parts, block = [], Counter(), (), []
    tokens, owners = [tag_token(ALL_PAGES)], [0]

    def end_block() -> None:
        if text := " ".join("".join(block).split()):
            found.append((parts, text, len(tokens)))
            tokens.append(text_token(parts, text))
            owners.append(parts[-1].number if parts else 0)
        block.clear()

    for k, piece in enumerate(SPLIT(html)):
        if k % 2 == 0:
            if piece:
                block.append(unescape(piece) if "&" in piece else piece)
            continue
        match = NAME(piece)
        name = match[1].lower() if match else ""
        if not name or name in INLINE or name in RAW:
            if name == "br":
                block.append(" ")
            continue
        if block:
            end_block()
        if name not in PARTS:
            continue
        if piece[1] != "/":
            key, root, side = described(piece, name)
            path = f"{parts[-1].path}/{key}" if parts else key
            parts += (Part(path, root, side, len(tokens)),)
            tags[path] += 1
            owners.append(len(tokens))
            tokens.append(tag_token(path))
            continue
        for depth in range(len(parts) - 1, -1, -1):
            path = parts[depth].path
            if path.rpartition("/")[2].partition(".")[0] == name:
                tags[path + CLOSED] += 1
                tokens.append(tag_token(path + CLOSED))
                owners.append(~parts[depth].number)
                parts = parts[:depth]
                break
    end_block()
    return Page(found, tags, [*tokens, tag_token(ALL_PAGES + CLOSED)], [*owners, ~0])


def article_of(left: list, level: int, side_of: Callable) -> tuple:
    """The parts down to the page's article: the outermost of ``level`` with the most text.

    One in a side part counts if it is a main element, or if no other has text and it
    holds more than all that lies outside side parts.
    """
    sizes, outside = Counter(), 0
    for parts, text in left:
        depth = next((i for i, p in enumerate(parts) if p.root >= level), None)
        if depth is not None:
            sizes[parts[:depth + 1]] += len(text)
        if not any(map(side_of, parts)):
            outside += len(text)
    aside = {root for root in sizes if NAMED in map(side_of, root)}
    best = max(sizes, default=(), key=lambda r: (r[-1].root == MAIN or r not in aside, sizes[r]))
    return () if best in aside and best[-1].root != MAIN and sizes[best] <= outside else best


def article_blocks(found: list, tags: Counter, template: set[int]) -> list[str]:
    """The texts of the page's article: what the template leaves, without side parts.

    ``template`` has the places of the page's tags and texts that belong to the template.

    A side part counts only if the host's template has it or if this page closes it, for
    else it would swallow what follows.  One told by its name does not count if it is or
    holds the article.  All other main and article elements are kept too, as an article
    may come in pieces.  Without any, elements named like an article take their place,
    with the text that stands directly in the elements around them, such as a title.
    """
    def side_of(part: Part) -> int:
        real = part.side and (part.number in template or tags[part.path] == tags[part.path + CLOSED])
        return part.side if real else NO_SIDE

    # An article's own headings may stand on every page too, so they are no template.
    left = [(parts, text) for parts, text, number in found if SIDE not in map(side_of, parts)
            and (any(p.root for p in parts) or number not in template)]
    for level in (ARTICLE, LABELLED):
        article = article_of(left, level, side_of)
        if not article:
            continue
        own = []
        for parts, text in left:
            depth = next((i for i, p in enumerate(parts) if p.root >= level), None)
            around = level == LABELLED and parts == article[:len(parts)] and not any(
                p.side for p in parts)
            if around or depth is not None and not any(
                    side_of(p) == NAMED or (side_of(p) == HEADER and i < depth)
                    for i, p in enumerate(parts) if p not in article):
                own.append(text)
        return own
    return [text for parts, text in left if not any(map(side_of, parts))]


def tag_token(path: str) -> int:
    """A signed number for an opening tag, always even, or for a closing one: the next odd."""
    token = xxh64_intdigest(path.removesuffix(CLOSED)) >> 1 << 1 | path.endswith(CLOSED)
    return token - (1 << 64) if token >> 63 else token


def text_token(parts: tuple, text: str) -> int:
    token = xxh64_intdigest(text, xxh64_intdigest(parts[-1].path if parts else ALL_PAGES))
    return token - (1 << 64) if token >> 63 else token


def host() -> Column:
    """The host in ``url``, in lower case; empty where there is none."""
    found = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(found, F.lit(""))


def orders(tokens: list[int], classes: list[list[int]]) -> dict[int, list[int]]:
    """The order in which a page has the tokens of each of its ``classes``, by their number.

    It is empty where a class does not keep its order or crosses one that comes before it.
    """
    numbers = {token: c for c, own in enumerate(classes) for token in own}
    seen, around, broken = {}, [], set()
    for token in tokens:
        c = numbers.get(token)
        if c is None:
            continue
        own, size = seen.setdefault(c, []), len(classes[c])
        place = len(own) % size
        if len(own) >= size and own[place] != token:
            broken.add(c)
        own.append(token)
        if place == 0:
            around.append(c)
        else:
            broken.update(max(c, other) for other in around[around.index(c) + 1:])
        if place == size - 1:
            around.remove(c)
    whole = {c: own[:len(classes[c])] for c, own in seen.items()}
    return {c: [] if c in broken or len(set(own)) < len(classes[c]) else own for c, own in whole.items()}


def told_apart(tokens: list[int], owners: list[int], classes: list[list[int]]) -> list[int]:
    """New tokens that also tell where in the innermost of the ordered ``classes`` each stands.

    An element is told by the places of both its tags, a text by its own and its element.
    """
    places = {token: (own, k) for own in classes for k, token in enumerate(own)}
    around, before = [0], []
    for token in tokens:
        own, k = places.get(token, ((), 0))
        if k:
            around.pop()
        before.append(around[-1])
        if k < len(own) - 1:
            around.append(token)
    ends = {~owner: before[k] for k, owner in enumerate(owners) if owner < 0}
    new = []
    for k, (token, owner) in enumerate(zip(tokens, owners)):
        if not token:
            new.append(0)
        elif owner < 0:
            new.append(new[~owner] | 1)
        elif owner == k:
            new.append(hash((token, before[k], ends.get(k, 1))) >> 1 << 1)
        else:
            new.append(hash((token, before[k], new[owner])))
    return new


class HostValues:
    """Values of a column that is equal in all rows of a host, each converted once."""

    def __init__(self, convert: Callable):
        self.convert, self.known = convert, {}

    def of(self, piece: pa.RecordBatch, column: str) -> Iterator:
        values = piece.column(column)
        for k, name in enumerate(piece.column("host").to_pylist()):
            if name not in self.known:
                if len(self.known) >= HOSTS_KEPT:
                    self.known.clear()
                self.known[name] = self.convert(values[k].as_py())
            yield self.known[name]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """(host, page, tokens, owners): the tokens of pages that differ in them, by host."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "html"):
            read = [read_page(html) for html in piece.column("html").to_pylist()]
            yield pa.record_batch({
                "host": piece.column("host"),
                "page": pa.array([xxh64_intdigest(np.array(p.tokens, np.int64).tobytes()) for p in read],
                                 pa.uint64()).view(pa.int64()),
                "tokens": pa.array([p.tokens for p in read], pa.list_(pa.int64())),
                "owners": pa.array([p.owners for p in read], pa.list_(pa.int32()))})

    return pages.where("html IS NOT NULL").select(host().alias("host"), "html").mapInArrow(
        run, "host string, page bigint, tokens array<bigint>, owners array<int>"
    ).where("size(tokens) > 2").dropDuplicates(["host", "page"])


def token_vectors(pages: DataFrame) -> DataFrame:
    """(host, slot, token, low, high, pages): the hashed occurrence vector of every token.

    The slot of a text is the tag around it; a tag is its own slot.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "tokens", TOKENS_AT_ONCE):
            sizes = batch.column("tokens").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            start = (np.cumsum(sizes) - sizes)[row]
            tokens, owners = (batch.column(c).flatten().to_numpy() for c in ("tokens", "owners"))
            slots = np.where(owners < 0, tokens, tokens[start + np.maximum(owners, 0)])
            order = np.lexsort((tokens, row))
            order = order[tokens[order] != 0]
            new = np.flatnonzero(np.diff(row[order], prepend=-1) | (np.diff(tokens[order], prepend=0) != 0))
            first = order[new]
            yield pa.record_batch({
                "host": batch.column("host").take(pa.array(row[first])),
                "page": batch.column("page").take(pa.array(row[first])),
                "slot": pa.array(slots[first]), "token": pa.array(tokens[first]),
                "count": pa.array(np.diff(new, append=len(order)))})

    each = pages.mapInArrow(run, "host string, page bigint, slot bigint, token bigint, count bigint").select(
        "host", "slot", "token", F.xxhash64("page", "count").alias("part"))
    # Halves of the hashes, as their sums stay within 64 bits.
    return each.groupBy("host", "slot", "token").agg(
        F.sum(F.col("part").bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftrightunsigned("part", 32)).alias("high"), F.count("*").alias("pages"))


def ordered_classes(pages: DataFrame, common: DataFrame) -> DataFrame:
    """(host, tokens): classes of ``common`` tokens in the one order that all pages keep."""
    # Stored, as small tables are then joined without moving a host's pages into one task.
    large = stored(
        common.where(F.col("pages") >= TEXT_PAGES).groupBy("host", "low", "high")
        .agg(F.sort_array(F.collect_set("token")).alias("tokens"))
        .where(F.size("tokens") >= CLASS_SIZE).groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct((-F.size("tokens")).alias("rank"), "tokens")))
             .getField("tokens").alias("classes")), "host_classes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = HostValues(list)
        for batch in text_slices(batches, "tokens", TOKENS_AT_ONCE):
            found = {(name, c, tuple(order)) for name, tokens, own in zip(
                batch.column("host").to_pylist(), batch.column("tokens").to_pylist(),
                classes.of(batch, "classes")) for c, order in orders(tokens, own).items()}
            names, numbers, tokens = zip(*found) if found else ((), (), ())
            yield pa.record_batch({"host": pa.array(names, pa.string()), "number": pa.array(numbers, pa.int32()),
                                   "tokens": pa.array(tokens, pa.list_(pa.int64()))})

    return (pages.join(large, "host").select("host", "tokens", "classes")
            .mapInArrow(run, "host string, number int, tokens array<bigint>").groupBy("host", "number")
            .agg(F.min("tokens").alias("tokens"), F.max("tokens").alias("other"))
            .where("tokens = other AND size(tokens) > 0").select("host", "tokens"))


def pages_told_apart(pages: DataFrame, classes: DataFrame, common: DataFrame) -> DataFrame:
    """``pages`` with new tokens by their places in ``classes``; those not ``common`` become 0."""
    by_host = stored(common.groupBy("host").agg(F.collect_set("token").alias("common")).join(
        classes.groupBy("host").agg(F.collect_list("tokens").alias("classes")), "host", "left"), "host_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        commons, classes = HostValues(frozenset), HostValues(lambda found: found or [])
        for batch in text_slices(batches, "tokens", TOKENS_AT_ONCE):
            new = [told_apart([t if t in kept else 0 for t in tokens], owners, own)
                   for tokens, owners, kept, own in zip(
                       batch.column("tokens").to_pylist(), batch.column("owners").to_pylist(),
                       commons.of(batch, "common"), classes.of(batch, "classes"))]
            yield pa.record_batch({"host": batch.column("host"), "page": batch.column("page"),
                                   "tokens": pa.array(new, pa.list_(pa.int64())),
                                   "owners": batch.column("owners")})

    return pages.join(by_host, "host").mapInArrow(run, pages.schema)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the parts and texts that make up each host's template.

    ``template`` has the ``steps`` by which tokens are told apart, each with the classes that
    it uses, and the ``tokens`` that are template after the last step.

    A text is template if ``TEXT_SHARE`` of the pages with its slot have it there, so pages
    that are empty, cut or built in another way do not matter.  Tokens on fewer than
    one page in ``RARE`` are no template, which bounds its size by that of a page.
    """
    pages = stored(distinct_pages(pages), "distinct_pages")
    tokens = stored(token_vectors(pages), "token_vectors")
    totals = tokens.where(F.col("token") == tag_token(ALL_PAGES)).select(
        "host", F.col("pages").alias("total"))
    steps = []
    while True:
        common = (tokens.join(totals, "host").where(F.col("pages") * RARE >= F.col("total"))
                  .where((F.col("slot") == F.col("token")) | (F.col("pages") >= TEXT_PAGES)))
        classes = stored(ordered_classes(pages, common), "ordered_classes")
        if classes.isEmpty():
            break
        apart = stored(pages_told_apart(pages, classes, common), "distinct_pages")
        vectors = stored(token_vectors(apart), "token_vectors")
        if vectors.count() == common.count():
            break
        steps.append(classes.withColumn("step", F.lit(len(steps))))
        pages, tokens = apart, vectors
    slots = common.where("slot = token")
    closed = F.filter("tokens", lambda t: (t.bitwiseAND(1) == 0)
                      & F.array_contains("tokens", t.bitwiseOR(1)))
    tags = slots.groupBy("host", "low", "high").agg(F.collect_set("token").alias("tokens"))
    texts = (tokens.where((F.col("slot") != F.col("token")) & (F.col("pages") >= TEXT_PAGES))
             .join(slots.select("host", "slot", F.col("pages").alias("of_slot")), ["host", "slot"])
             .where(F.col("pages") >= TEXT_SHARE * F.col("of_slot")))
    found = (tags.select("host", F.explode(closed).alias("token"))
             .unionByName(texts.select("host", "token"))
             .groupBy("host").agg(F.collect_list("token").alias("tokens")))
    none = F.array().cast("array<array<bigint>>")
    for k, classes in enumerate(steps):
        found = found.join(classes.groupBy("host").agg(F.collect_list("tokens").alias(f"step{k}")), "host", "left")
    return found.select("host", F.struct(
        F.array(*[F.coalesce(f"step{k}", none) for k in range(len(steps))])
        .cast("array<array<array<bigint>>>").alias("steps"), "tokens").alias("template"))


def in_template(page: Page, template: dict | None) -> set[int]:
    """The places of a page's tags and texts that belong to its host's template."""
    if not template:
        return set()
    tokens = page.tokens
    for classes in template["steps"]:
        tokens = told_apart(tokens, page.owners, classes)
    return {k for k, token in enumerate(tokens) if token in template["tokens"]}


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of every page.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by an empty line in the order of the page.  A page without main
    text, and a null or empty one, gives an empty text.  Repeated rows are all returned.
    Pages without a host share one template.  Other columns are not read.
    """
    templates = stored(host_templates(pages), "host_templates")
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                          host().alias("host")).join(templates, "host", "left")
    kinds = [source.schema[c].dataType.simpleString() for c in ("page_id", "url")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = HostValues(lambda found: found and found | {"tokens": frozenset(found["tokens"])})
        for piece in text_slices(batches, "html"):
            texts = []
            for html, template in zip(piece.column("html").to_pylist(), templates.of(piece, "template")):
                page = read_page(html)
                texts.append("\n\n".join(article_blocks(page.found, page.tags, in_template(page, template))))
            yield pa.record_batch({"page_id": piece.column("page_id"), "url": piece.column("url"),
                                   "text": pa.array(texts, pa.string())})

    return source.mapInArrow(run, f"page_id {kinds[0]}, url {kinds[1]}, text string")
