"""Main text of web pages, by wrappers that are inferred from the pages of each host.

A wrapper is a regular expression over tags and texts that fits all pages of a
host and has no alternatives.  It starts as the tokens of one page and is then
aligned with page after page.  Texts that differ become slots, elements that are
missing from some page become optional, and elements that occur a different
number of times become repeated groups.  Text that stays the same beside changing
articles belongs to the template.  Each page is then read through its host's
wrapper, which says where article text lies.

Every task aligns the pages it reads; the partial wrappers of a host are then
aligned with each other in rounds, so no task sees all pages of a large host.
"""

from __future__ import annotations

import hashlib
import html
import json
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import url_filters
from strata.llm.shared import stored
from strata.llm.tokens import small_batches

#: Elements whose text never belongs to an article.
DROPPED = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object svg canvas audio video dialog menu".split())
#: Words in the class, id or role of an element that say the same of it.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo "
    "promoted promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe teaser toolbar widget widgets".split()
)
#: Beside these words the others describe the layout of a page, as in ``with-sidebar``.
LAYOUT = frozenset("article body container content has layout main no page post story with without wrapper".split())
#: How much of a page's remaining text an article element must hold for the rest to go.
ARTICLE_SHARE = 0.25
_REGIONS = {"main": 1, "article": 2}
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "iframe")}
#: Start tags that end an open element of these kinds; all other blocks end an open paragraph.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)|</[^>]*(?:>|\Z)""", re.DOTALL
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that are deeper are aligned as parts of the one at this depth.
_DEPTH = 64
#: Elements of one kind below one parent that are told apart by their number; more form a repeated group.
_PLACES = 16
#: Kinds of element below one parent that are told apart by class; if there are more, only the tag counts.
_KINDS = 256
#: Different articles beside which a text must be the same to belong to the template.
_ARTICLES = 3
#: Longer texts are held as a hash in a wrapper.
_TEXT = 80
#: Elements of partial wrappers that a task holds before it hands them on.
_HELD_PARTS = 200_000
_FAN_IN = 64
#: Wrappers of up to this many bytes in all are sent to every executor.
BROADCAST_BYTES = 64 << 20


class Block(NamedTuple):
    """A text of a page; ``steps`` lead to its element, as pairs of kind and number among its siblings of that kind."""

    steps: tuple[tuple[str, int], ...]
    text: str
    linked: int
    dropped: bool
    #: 2 inside an article element, 1 inside the main element, else 0.
    region: int


def _kind(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's tag with its class, id and role; whether they rule out article text; whether it's a header."""
    if not attributes or attributes.isspace():
        return tag, tag in DROPPED, tag == "header"
    names = [name for found in _NAMED.findall(attributes) for name in "".join(found).split()]
    words = [[word.lower() for word in _WORD.findall(name)] for name in names]
    marked = any(not MARKS.isdisjoint(own) and (LAYOUT.isdisjoint(own) or own[0].startswith("comment")) for own in words)
    header = tag == "header" or any("header" in own and LAYOUT.isdisjoint(own) for own in words)
    dropped = tag in DROPPED or (marked and tag not in ("html", "body")) or _HIDDEN.search(attributes) is not None
    return ".".join([tag, *sorted({name for name in names if not any(map(str.isdigit, name))})]), dropped, header


def blocks_of(page: str) -> Iterator[Block]:
    """The texts of a page in order, references decoded and white space turned into single spaces."""
    tags, steps, states, counts = [], [], [(False, 0)], [{}]
    text, linked, link, at = [], 0, False, 0

    def ended() -> Iterator[Block]:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            yield Block(tuple(steps[:_DEPTH]), words, min(linked, len(words)), *states[-1])
        text.clear()
        linked = 0

    def leave(depth: int) -> None:
        del tags[depth:], steps[depth:], states[depth + 1 :], counts[depth + 1 :]

    while at < len(page):
        found = _MARKUP.search(page, at)
        begin = found.start() if found else len(page)
        text.append(page[at:begin])
        linked += link * (begin - at)
        if not found:
            break
        at = found.end()
        tag, closing, attributes = (found[2] or found[5] or "").lower(), found[1] or found[4], found[3] or found[6]
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            link = not closing
        if not tag or tag in _EMPTY:
            continue
        if closing:
            if tag not in _INLINE or tag in tags:
                yield from ended()
            if tag in tags:
                leave(len(tags) - 1 - tags[::-1].index(tag))
            continue
        kind, dropped, header = _kind(tag, attributes)
        if tag in _INLINE and not dropped:
            continue
        yield from ended()
        for back in range(len(tags) - 1, -1, -1) if tag not in _INLINE else ():
            if tags[back] in _ENDS.get(tag, ("p",)):
                leave(back)
                break
            if tags[back] not in _INLINE and tags[back] not in ("p", "td", "th"):
                break
        if tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = page.find(">", end.end()) + 1 or len(page) if end else len(page)
            continue
        above, region = states[-1]
        dropped = above or dropped or (header and region < 2)
        number = counts[-1][kind] = counts[-1].get(kind, -1) + 1
        tags.append(tag)
        steps.append((kind, number))
        states.append((dropped, region if dropped else max(region, _REGIONS.get(tag, 0))))
        counts.append({})
    yield from ended()


class Part:
    """An element of a wrapper.

    ``parts`` holds the elements below it by kind, each as a list of places; a
    repeated group has one place and is named in ``repeated``.  ``text`` is None for
    a slot, and ``beside`` has hashes of the articles beside which it was seen.
    """

    __slots__ = ("pages", "parts", "repeated", "text", "beside", "size", "linked", "plain")

    def __init__(self) -> None:
        self.pages, self.parts, self.repeated, self.plain = 1, {}, set(), False
        self.text, self.beside, self.size, self.linked = "", frozenset(), 0, 0

    def place(self, kind: str, number: int) -> Part | None:
        kind = kind.split(".")[0] if self.plain else kind
        places = self.parts.get(kind, ())
        number = 0 if kind in self.repeated else number
        return places[number] if number < len(places) else None

    def add(self, other: Part) -> None:
        """Align this element with the same one of another page or wrapper."""
        self.pages += other.pages
        if self.size and other.size and self.text != other.text:
            self.text = None
        elif other.size:
            self.text = other.text
        self.beside = frozenset(sorted(self.beside | other.beside)[:_ARTICLES])
        self.size, self.linked = self.size + other.size, self.linked + other.linked
        if self.plain != other.plain:
            (other if self.plain else self).drop_classes()
        for kind, places in other.parts.items():
            own = self.parts.setdefault(kind, places)
            if own is places:
                self.repeated |= {kind} & other.repeated
            elif kind in self.repeated or kind in other.repeated or len(own) != len(places):
                self.repeat(kind, [*own, *places])
            else:
                for mine, its in zip(own, places, strict=True):
                    mine.add(its)
        if len(self.parts) > _KINDS and not self.plain:
            self.drop_classes()

    def repeat(self, kind: str, places: list[Part]) -> None:
        first, *rest = places
        for part in rest:
            first.add(part)
        self.parts[kind] = [first]
        self.repeated.add(kind)

    def drop_classes(self) -> None:
        parts, self.parts, self.repeated, self.plain = self.parts, {}, set(), True
        for kind, places in parts.items():
            tag = kind.split(".")[0]
            self.repeat(tag, [*self.parts.get(tag, ()), *places])

    def expression(self) -> str:
        """The wrapper as text: ``#`` is a slot, ``?`` follows what some pages lack and ``+`` what may repeat."""
        inner = ["#" if self.text is None else json.dumps(self.text, ensure_ascii=False)] if self.size else []
        for kind, places in self.parts.items():
            for part in places:
                inner.append(f"<{kind}>{part.expression()}</>" + "+" * (kind in self.repeated) + "?" * (part.pages < self.pages))
        return " ".join(inner)

    def count(self) -> int:
        return 1 + sum(part.count() for places in self.parts.values() for part in places)


@lru_cache(256)
def _loaded(wrapper: bytes) -> Part:
    return pickle.loads(wrapper)


def _hashed(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=12).hexdigest()


def page_wrapper(page: str) -> Part:
    """The wrapper of a single page: its own tokens, without elements that can't hold article text."""
    root, blocks = Part(), [block for block in blocks_of(page) if not block.dropped]
    beside = frozenset([_hashed(max((block.text for block in blocks), key=len, default=""))])
    for block in blocks:
        part = root
        for kind, number in block.steps:
            places = part.parts.setdefault(kind, [])
            if number >= _PLACES and kind not in part.repeated:
                part.repeat(kind, places or [Part()])
            if kind not in part.repeated:
                places.extend(Part() for _ in range(number + 1 - len(places)))
            part = part.place(kind, number)
        own = Part()
        own.text, own.size, own.linked, own.beside, own.pages = block.text if len(block.text) <= _TEXT else _hashed(block.text), len(block.text), block.linked, beside, 0
        part.add(own)
    return root


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return (host, pages, wrapper, expression) for every host of ``pages`` (host, html); ``expression`` is for people to read."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Part] = {}
        parts, number = 0, TaskContext.get().partitionId()

        def handed_on() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(list(held), pa.string()), pa.array([number] * len(held), pa.int64()), pa.array(map(pickle.dumps, held.values()), pa.binary())], ["host", "number", "wrapper"])
            held.clear()
            return batch

        for batch in small_batches(batches):
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                wrapper = page_wrapper(page or "")
                if host in held:
                    held[host].add(wrapper)
                else:
                    held[host] = wrapper
                    parts += wrapper.count()
            if parts > _HELD_PARTS:
                yield handed_on()
                parts = 0
        yield handed_on()

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        first, *rest = map(pickle.loads, group["wrapper"])
        for wrapper in rest:
            first.add(wrapper)
        return pd.DataFrame({"host": group["host"].iloc[:1], "number": group["number"].iloc[:1] // _FAN_IN, "pages": first.pages, "wrapper": pickle.dumps(first), "expression": first.expression()})

    partial = pages.select("host", "html").mapInArrow(aligned, "host string, number long, wrapper binary")
    while True:
        partial = stored(partial.groupBy("host", F.expr(f"number div {_FAN_IN}")).applyInPandas(merged, "host string, number long, pages long, wrapper binary, expression string"))
        if not partial.agg(F.max("number")).first()[0]:
            return partial.drop("number")


def main_text(page: str, wrapper: Part) -> str:
    """The article blocks of a page, one a line."""
    kept = []
    for block in blocks_of(page):
        part = wrapper
        for step in block.steps:
            part = part and part.place(*step)
        template = part and part.text is not None and len(part.beside) >= _ARTICLES
        listed = part and block.region < 2 and 2 * part.linked > part.size
        if not (block.dropped or template or listed):
            kept.append(block)
    sizes = [sum(len(block.text) for block in kept if block.region >= region) for region in range(3)]
    region = max(region for region in range(3) if sizes[region] >= ARTICLE_SHARE * sizes[0])
    return "\n".join(block.text for block in kept if block.region >= region)


def extract(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    Menus, headers, footers, adverts, forms, comments and what all articles of a host have beside
    them are left out; the article itself is whole.  Blocks are joined by line feeds.  Null or empty
    pages have an empty text.  Pages without a URL or host are taken as one host.  Repeated rows are
    answered again, but copies of an article don't turn its text into template text.
    """
    pages = pages.select("page_id", "url", "html", url_filters.host_and_path(F.col("url"))[0].alias("host"))
    wrappers = infer_wrappers(pages).select("host", "wrapper")
    small = (wrappers.agg(F.sum(F.octet_length("wrapper"))).first()[0] or 0) <= BROADCAST_BYTES

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(page or "", _loaded(wrapper)) for page, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    texts = pages.join(F.broadcast(wrappers) if small else wrappers, "host").mapInArrow(read, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
