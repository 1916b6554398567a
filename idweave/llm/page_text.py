"""Main text of web pages, with boilerplate found per host.

A page is read as a stream of text blocks.  The word streams of all of a host's
pages are indexed by a sparse suffix array: suffixes begin at every block and
every few words inside it, and are ordered by their first ``MIN_RUN`` words.
Suffixes of distinct pages that agree so far are neighbours in that order and
belong to a repeated substring; a block that such substrings cover is
boilerplate, and unique runs stay.  Where markup names the part that a block
belongs to, it then corrects this: text of the article stays though other pages
share it, and menus, headers, footers, sidebars, notices, adverts, forms and
comments go though they are unique.

The array is never held in one place: only suffixes that start alike can be
neighbours, so they are grouped by host and beginning, and a group is summed up
by its first and last page.  A host with a third of all pages is thus spread
over all tasks.

Defined cases: a page without html has an empty text; a null url is a host of
its own; repeated rows of one page are one page; an empty table gives an empty
result.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.tables import release, stored
from idweave.llm.words import hash_words, mix64

# Words that two pages must share in a row to make a repeated substring.
MIN_RUN = 6

_TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)/?>""", re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements whose content is no text of the page.
RAW = frozenset("script style noscript template iframe svg head textarea select button object".split())
#: Elements that hold no article text.
CHROME = frozenset("nav footer aside form menu dialog".split())
ARTICLE = frozenset("article main".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS_AND_PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Names in class, id or role that mark a part as chrome, alone or put together (``cookie-notice``).
CHROME_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo menu nav navbar navigation sidebar footer header masthead cookie"
    " cookies consent notice banner popup modal newsletter subscribe signup comment comments disqus share social"
    " breadcrumb breadcrumbs related complementary contentinfo search".split()
)
#: Words that may stand beside them in a name (``site-footer``).
BESIDE = frozenset("site global top bottom bar box links slot".split())


def _is_chrome(name: str, attributes: str, in_article: bool) -> bool:
    if name in CHROME or (name == "header" and not in_article):
        return True
    for attribute, *found in _NAMES.findall(attributes) if attributes else ():
        if attribute.lower() == "id" and in_article and name in HEADINGS_AND_PARAGRAPHS:
            # The target of a link to this place.
            continue
        for whole in "".join(found).lower().split():
            words = set(re.findall("[^-_]+", whole))
            if not words.isdisjoint(CHROME_NAMES) and words <= CHROME_NAMES | BESIDE:
                return True
    return False


def _wrappers(tags: list[re.Match]) -> set[int]:
    """Where the elements begin that hold the page's first article or main part, html and body included."""
    found: set[int] = set()
    inside: list[tuple[str, int]] = []
    seen: set[str] = set()
    raw = ""
    for tag in tags:
        name, closing = (tag[2] or "").lower(), bool(tag[1])
        if raw or not name or name in EMPTY:
            raw = "" if closing and name == raw else raw
        elif closing:
            places = [i for i, (other, _) in enumerate(inside) if other == name]
            if places:
                del inside[places[-1] :]
        elif name in RAW:
            raw = name
        else:
            if name in ("html", "body"):
                found.add(tag.start())
            if name in ARTICLE and name not in seen:
                seen.add(name)
                found.update(start for _, start in inside)
            inside.append((name, tag.start()))
    return found


def page_blocks(page: str) -> list[tuple[str, str]]:
    """``(part, text)`` of every text block; part is ``article``, ``chrome`` or ``other``."""
    blocks: list[tuple[str, str]] = []
    pieces: list[str] = []
    # The element that hides or marks what is inside it, and how deep its own name is nested.
    outer, depth, raw, articles, at = "", 0, "", 0, 0

    def close() -> None:
        text = " ".join(entities.unescape("".join(pieces)).split())
        if text:
            blocks.append(("chrome" if outer else "article" if articles else "other", text))
        pieces.clear()

    tags = list(_TAG.finditer(page))
    wrappers = _wrappers(tags)

    def is_chrome(tag: re.Match, name: str) -> bool:
        return tag.start() not in wrappers and _is_chrome(name, tag[3], articles > 0)

    for tag in tags:
        if not raw:
            pieces.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        closing = bool(tag[1])
        if raw:
            if closing and name == raw:
                raw = ""
            continue
        if name in RAW and not closing:
            raw = name
            continue
        if name in INLINE and not (outer == name or (not closing and not outer and is_chrome(tag, name))):
            if name == "br":
                pieces.append(" ")
            continue
        if outer:
            # A paragraph or list item also ends where the next one begins.
            ends = name == outer and (closing or outer in ("p", "li"))
            if ends and depth == 1:
                close()
                outer, depth = "", 0
                if closing:
                    continue
            else:
                close()
                depth += (name == outer) * (-1 if closing else 1)
                continue
        close()
        if name in ARTICLE:
            articles = max(0, articles + (-1 if closing else 1))
        elif not closing and name not in EMPTY and is_chrome(tag, name):
            outer, depth = name, 1
    if not raw:
        pieces.append(page[at:])
    close()
    return blocks


def _windows(blocks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix beginnings of a page's stream: hash, first word and end of each."""
    words = hash_words(pa.array(blocks, pa.string()))
    total = len(words.hashes)
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words.first
    starts = np.concatenate([np.append(np.arange(a, b, MIN_RUN), max(a, b - MIN_RUN)) for a, b in zip(words.first[:-1], words.first[1:]) if b > a])
    starts = np.unique(np.minimum(starts, max(0, total - MIN_RUN)))
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(min(MIN_RUN, total)):
        hashes = mix64(hashes * np.uint64(31) + words.hashes[starts + step])
    return hashes.view(np.int64), starts, words.first


def extract_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """``page_id, url, text`` of every page (``page_id, url, html``).

    With ``trust_markup=False`` repetition alone settles every block.
    """
    schema = (
        "page_id long, url string, host string, parts array<string>, blocks array<string>,"
        " windows array<long>, starts array<int>, first array<int>"
    )

    def read(batches: Iterator[pa.RecordBatch], indexed: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                rows: list[list] = [[], [], [], [], []]
                for page in part.column("html").to_pylist():
                    found = page_blocks(page or "")
                    # Chrome is part of the stream of words, but its text is not needed again.
                    texts = [None if trust_markup and kind == "chrome" else text for kind, text in found]
                    if indexed and found:
                        values = _windows([text for _, text in found])
                    else:
                        # One space stands between the words of a block.
                        values = ([], [], np.cumsum([0, *(text.count(" ") + 1 for _, text in found)]))
                    for column, value in zip(rows, ([kind for kind, _ in found], texts, *values)):
                        column.append(value)
                kinds = [pa.list_(pa.string())] * 2 + [pa.list_(pa.int64())] + [pa.list_(pa.int32())] * 2
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("page_id", "url", "host")), *map(pa.array, rows, kinds)],
                    names=["page_id", "url", "host", "parts", "blocks", "windows", "starts", "first"],
                )

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/?#]*)", 1))
    named = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")
    # Pages with the same blocks, chrome aside, count as one, or copies of a page would mark its article as repeated.
    # Pages are read twice, which costs less than storing all texts; the second time needs no suffixes.
    indexed, table = (
        named.mapInArrow(partial(read, indexed=index), schema).withColumn("key", F.xxhash64("blocks")) for index in (True, False)
    )
    suffixes = stored(
        indexed.select("host", "key", F.explode(F.arrays_zip("windows", "starts")).alias("suffix")).select(
            F.xxhash64("host", "suffix.windows").alias("window"), "key", F.col("suffix.starts").alias("start")
        ),
        "page-suffixes",
    )
    shared = (
        suffixes.groupBy("window").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("window")
    )
    repeated = stored(suffixes.join(shared, "window").groupBy("key").agg(F.collect_set("start").alias("repeated")), "page-repeats")
    release(suffixes)
    joined = table.select("page_id", "url", "parts", "blocks", "first", "key").join(repeated, "key", "left")

    # A block goes when repeated substrings cover all its words.
    def covered(first, last):
        return F.forall(
            F.sequence(first, last - 1),
            lambda word: F.exists("repeated", lambda start: (start <= word) & (word < start + MIN_RUN)),
        )

    def stays(i):
        unique = F.col("repeated").isNull() | ~covered(F.element_at("first", i), F.element_at("first", i + 1))
        if not trust_markup:
            return unique
        # Where markup names the part, it corrects what repetition says.
        part = F.element_at("parts", i)
        return F.when(part == "other", unique).otherwise(part == "article")

    every = F.sequence(F.lit(1), F.size("blocks"))
    kept = F.filter(every, stays)
    if trust_markup:
        # What markup has not marked as chrome is repeated as a whole: another edition of the page.
        kept = F.when(F.size(kept) > 0, kept).otherwise(F.filter(every, lambda i: F.element_at("parts", i) != "chrome"))
    some = F.when(F.size("blocks") > 0, F.array_join(F.transform(kept, lambda i: F.element_at("blocks", i)), "\n"))
    return joined.select("page_id", "url", F.coalesce(some, F.lit("")).alias("text"))
