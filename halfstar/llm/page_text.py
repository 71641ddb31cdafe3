"""The main text of web pages, by wrappers inferred from each host's pages.

A host's pages come from a few templates. Each page is read as a stream of
text slots, each known by the elements it stands in. The streams of a host are
aligned, one after the other: where only one has a slot, the slot repeats the
one before it or becomes optional; where the texts of a slot differ, the slot
is open. What comes out is the host's wrapper, a regular expression without
unions. Text that never differs between pages belongs to the template.

Every page is then matched against its host's wrapper. Its main text is what
stands in the article. A page without an article element has all text outside
of navigation and the like that isn't the template's; if that leaves nothing,
as on a host with a single page, the template's text counts too.

Pages are merged where they are read, and what comes of that in a few steps, so
a host with a third of all pages sends few rows to one task. Pages meet their
host's wrapper in an ordinary join, which Spark splits where a host is large.

A null or empty page has an empty text; pages without a readable host share
one wrapper. Repeated rows are read each and count as one page of the host; an
empty table gives an empty result.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.words import slices
from halfstar.session import cut_lineage

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?]?[a-z][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that stand inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track"}
ARTICLE = {"article", "main"}
# Elements, and words in their class, id or role, that hold no main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "head", "title", "button", "dialog", "menu"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "contentinfo", "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social",
               "sponsor", "sponsored", "subscribe"}
# A host's wrappers are merged in so many groups, then in fewer.
MERGES = (1024, 32, 1)


class Slot(NamedTuple):
    """A place for text in a wrapper."""

    path: str
    text: int | None  # checksum of the text, if it never differs
    page: int | None  # checksum of the page, if only one has the slot
    mark: str = ""  # "?" if optional, "+" if repeated


def read_page(page: str) -> Iterator[tuple[str, str]]:
    """``path, text`` of every text slot in order.

    A path names the open elements, marked '-' for those that hold no main text.
    """
    open_elements: list[str] = []
    text: list[str] = []

    def slot() -> Iterator[tuple[str, str]]:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            yield "/".join(open_elements), " ".join(words)

    end = 0
    for tag in MARKUP.finditer(page):
        text.append(page[end:tag.start()])
        end = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE:
            continue
        yield from slot()
        if name in EMPTY:
            continue
        if tag[2]:
            closed = [i for i, e in enumerate(open_elements) if e.lstrip("-") == name]
            if closed:
                del open_elements[closed[-1]:]
        else:
            # A paragraph ends where another block begins, a list item where the next one does.
            if open_elements and open_elements[-1].lstrip("-") in ("p", name if name == "li" else "p"):
                open_elements.pop()
            names = {w for m in NAMES.finditer(tag[4]) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
            open_elements.append("-" + name if name in ASIDE or names & ASIDE_NAMES else name)
    text.append(page[end:])
    yield from slot()


def pair_slots(left: list[str], right: list[str]) -> Iterator[tuple[int | None, int | None]]:
    """Places of equal paths in both streams, in order; None where a stream lacks the other's slot.

    Where the streams differ, the one that comes back to the other's path sooner is read on.
    """
    places: tuple[dict[str, list[int]], ...] = (defaultdict(list), defaultdict(list))
    for found, stream in zip(places, (left, right)):
        for i, path in enumerate(stream):
            found[path].append(i)

    def ahead(found: dict[str, list[int]], path: str, start: int) -> float:
        at = found.get(path, ())
        k = bisect_left(at, start)
        return at[k] - start if k < len(at) else float("inf")

    i = j = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            yield i, j
            i, j = i + 1, j + 1
        elif ahead(places[0], right[j], i) < ahead(places[1], left[i], j):
            yield i, None
            i += 1
        else:
            yield None, j
            j += 1
    yield from ((k, None) for k in range(i, len(left)))
    yield from ((None, k) for k in range(j, len(right)))


def align(left: list[Slot], right: list[Slot]) -> list[Slot]:
    """One wrapper that covers both."""
    def joined(x: Slot, y: Slot, mark: str) -> Slot:
        return Slot(x.path, x.text if x.text == y.text else None, x.page if x.page == y.page else None, mark)

    out: list[Slot] = []
    for i, j in pair_slots([s.path for s in left], [s.path for s in right]):
        if i is not None and j is not None:
            out.append(joined(left[i], right[j], max(left[i].mark, right[j].mark, key=" ?+".find)))
            continue
        extra = left[i] if i is not None else right[j]
        if out and out[-1].path == extra.path:
            out[-1] = joined(out[-1], extra, "+")
        else:
            out.append(extra._replace(mark=extra.mark or "?"))
    return out


def main_text(page: list[tuple[str, str]], wrapper: list[Slot]) -> str:
    """The main text among a page's slots, by its host's wrapper."""
    clean = [(path, text) for path, text in page if "-" not in path]
    inside = [text for path, text in clean if ARTICLE & set(path.split("/"))]
    if inside or not clean:
        return " ".join(inside)
    own = [text for i, j in pair_slots([s.path for s in wrapper], [path for path, _ in page]) if j is not None
           for path, text in page[j:j + 1] if "-" not in path
           and (i is None or wrapper[i].page is not None or wrapper[i].text != crc32(text.encode("utf-8", "replace")))]
    return " ".join(own or [text for _, text in clean])


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _write(wrapper: list[Slot]) -> str:
    return json.dumps(wrapper)


def _read(wrapper: str) -> list[Slot]:
    return [Slot(*slot) for slot in json.loads(wrapper)]


def _merge(table: pa.Table) -> pa.Table:
    first, *others = sorted(set(table.column("wrapper").to_pylist()))
    wrapper = _read(first)
    for other in others:
        wrapper = align(wrapper, _read(other))
    return pa.table({"host": table.column("host")[:1], "wrapper": [_write(wrapper)]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` of ``pages`` (``host, html``): the slots of each host's pages, as JSON."""
    def wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found: dict[str, list[Slot]] = {}
                for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    number = crc32(page.encode("utf-8", "replace"))
                    slots = [Slot(path, crc32(text.encode("utf-8", "replace")), number) for path, text in read_page(page)]
                    found[host] = align(found[host], slots) if host in found else slots
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(map(_write, found.values()), pa.string())],
                                                 ["host", "wrapper"])

    merged = pages.mapInArrow(wrappers, "host string, wrapper string")
    for groups in MERGES:
        part = F.pmod(F.xxhash64("wrapper"), F.lit(groups)).alias("part")
        merged = merged.select("host", "wrapper", part).groupBy("host", "part").applyInArrow(_merge, "host string, wrapper string")
    return merged


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = "", []
        for batch in batches:
            for part in slices(batch, "html"):
                out = []
                for page, written in zip(part.column("html").to_pylist(), part.column("wrapper").to_pylist()):
                    if written != last:
                        last, wrapper = written, _read(written)
                    out.append(main_text(list(read_page(page)), wrapper))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(out, pa.string())],
                                                 ["page_id", "url", "text"])

    known = pages.select("page_id", "url", _host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = cut_lineage(infer_wrappers(known.select("host", "html")), "wrappers")
    joined = known.join(wrappers, "host").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(texts, "page_id bigint, url string, text string")
