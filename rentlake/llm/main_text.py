"""Main text of web pages by comparing each page with its nearest neighbour on the site.

Pages of a host are put in order of their URL paths, and each is paired with the
neighbour whose path has the longest beginning in common. Copies of a page, with
equal text lines, are passed over as neighbours. The text lines of both
are aligned by their longest common subsequence, and lines that both pages have
are taken for the site's furniture and deleted.

Markup is a check on this. Lines in an element for menus, adverts, forms and the
like go even when no other page has them. Where elements marked as the article
hold most of what only this page has, the lines outside them go too. Where they
hold less, they mark something else, such as teasers, and don't count. An article
that is mostly shared is a version of the neighbour's, and keeps all its lines.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose content is no markup and never read, and those that hold something other than the article.
UNREAD = "script style noscript template iframe textarea title".split()
FURNITURE = "head nav footer aside form menu dialog button svg select object canvas".split()
# Names in an element's class, id or role that say the same, alone or with each other and words for places and shapes:
# 'site-footer' and 'comments-area', but not 'has-sidebar' or 'comments-open'.
FURNITURE_NAMES = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
 disqus footer header masthead menu nav navbar navigation newsletter notice popup promo related share
 sharing sidebar signup social sponsored subscribe toolbar widget""".split())
PLACE_NAMES = set("""area bar block bottom box button buttons container form global group inner left links list main modal outer overlay page
 panel posts primary right row secondary section side site slot stories sub top unit wrap wrapper""".split())
ARTICLE = "article main".split()
# Elements that begin and end a line of text.
BLOCKS = set("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3
 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

# A start tag of one of these ends the element before it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}, "p": BLOCKS}

_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<unread>{'|'.join(UNREAD)})(?=[\s/>])[^>]*>.*?(?:</(?P=unread)\s*>|\Z)"
                    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Line:
    text: str
    furniture: bool
    article: bool


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ARTICLE or not attributes.strip():
        return False
    for names in _NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            parts = {part for part in re.split(r"[_-]+|\d+", name) if part}
            known = parts & FURNITURE_NAMES
            # An article has a header of its own, with the headline.
            if known and parts <= FURNITURE_NAMES | PLACE_NAMES and not (in_article and known == {"header"}):
                return True
    return False


def page_lines(source: str) -> list[Line]:
    """The text lines of a page: one for each block with text, white space made single.

    An element without an end tag ends with the element around it, or where HTML
    ends it by itself.
    """
    lines: list[Line] = []
    parts: list[str] = []
    tags: list[str] = []  # the elements now open
    times: Counter[str] = Counter()  # and how often each tag is among them
    furniture = 0  # how many elements are open down to the outermost one that is furniture; 0 outside
    at = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, bool(furniture), times["article"] + times["main"] > 0))

    def close() -> None:
        nonlocal furniture
        if len(tags) == furniture:
            end_line()
            furniture = 0
        times[tags.pop()] -= 1

    for token in _TOKEN.finditer(source):
        parts.append(source[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in VOID or tag in ("html", "body"):
            if tag in BLOCKS:
                end_line()
            continue
        if tag in BLOCKS:
            end_line()
        if token["close"]:
            if times[tag]:
                while tags[-1] != tag:
                    close()
                close()
            continue
        while tags and tag in ENDED_BY.get(tags[-1], ()):
            close()
        if tag == "svg" and token["rest"].endswith("/"):
            continue
        starts = not furniture and _is_furniture(tag, token["rest"], times["article"] + times["main"] > 0)
        if starts:
            end_line()
        tags.append(tag)
        times[tag] += 1
        if starts:
            furniture = len(tags)
    parts.append(source[at:])
    end_line()
    return lines


def shared_places(lines: list[str], others: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``."""
    # What both begin or end with belongs to one.
    head = len(commonprefix([lines, others]))
    tail = len(commonprefix([lines[head:][::-1], others[head:][::-1]]))
    ends_with = set(range(len(lines) - tail, len(lines)))
    return set(range(head)) | ends_with | {head + i for i in _common_places(lines[head:len(lines) - tail], others[head:len(others) - tail])}


def _common_places(lines: list[str], others: list[str]) -> set[int]:
    places: dict[str, list[int]] = {}
    for i in range(len(others) - 1, -1, -1):
        places.setdefault(others[i], []).append(i)
    ends: list[int] = []  # ends[n]: the earliest place in others where a common subsequence of n + 1 lines ends
    chains: list[tuple] = []  # and that subsequence, as (place in lines, the chain before it)
    for i, line in enumerate(lines):
        for j in places.get(line, ()):
            n = bisect_left(ends, j)
            chain = (i, chains[n - 1] if n else None)
            ends[n:n + 1], chains[n:n + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_lines(lines: list[Line], neighbour: list[Line]) -> list[str]:
    """The lines of a page's main text, given the lines of the page nearest to it."""
    shared = shared_places([line.text for line in lines], [line.text for line in neighbour])
    content = [(i, line) for i, line in enumerate(lines) if not line.furniture]
    article = [(i, line) for i, line in content if line.article]

    def own(part: list[tuple[int, Line]]) -> int:
        return sum(len(line.text) for i, line in part if i not in shared)

    length = sum(len(line.text) for _, line in article)
    if article and 2 * own(article) < length and 2 * length >= sum(len(line.text) for _, line in content):
        return [line.text for _, line in article]
    if 2 * own(article) > own(content):
        content = article
    return [line.text for i, line in content if i not in shared]


def main_texts(pages: DataFrame, id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``id``, ``url`` and the main ``text`` of each page, its blocks joined by line breaks.

    Pages without HTML, and pages of nothing but furniture, have an empty text.
    Pages without a URL are neighbours of each other. A page at the edge of a
    partition is compared with its one neighbour there, and a page that is alone
    on its host with none.
    """
    address = F.coalesce(F.col(f"`{url}`").cast("string"), F.lit(""))
    ordered = (pages.select(
        F.col(f"`{id}`"), F.col(f"`{url}`"), F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("source"),
        F.lower(F.regexp_extract(address, r"^\w+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^(?:\w+://[^/?#]*)?([^?#]*)", 1).alias("path"))
        .toDF("id", "url", "source", "host", "path").repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for row in _page_texts(_rows(batches)):
            done.append(row)
            if len(done) >= 500:
                yield _batch(done, types)
                done = []
        yield _batch(done, types)

    schema = T.StructType([*ordered.select("id", "url").schema.fields, T.StructField("text", T.StringType())])
    types = [pa.int64() if isinstance(f.dataType, T.LongType) else pa.string() for f in schema]
    return ordered.mapInArrow(compare, schema).toDF(id, url, "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 100):
            part = batch.slice(start, 100)
            for id, url, source, host, path in zip(*(c.to_pylist() for c in part.columns), strict=True):
                yield id, url, host, path, page_lines(source)


def _page_texts(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Id, URL and main text of pages that come in order, as id, URL, host, path and lines."""
    before = None
    copies: list[tuple] = []  # consecutive pages of a host with equal text lines
    for page in pages:
        if not page[4]:
            yield page[0], page[1], ""
            continue
        if copies and page[2] == copies[0][2] and [line.text for line in page[4]] == [line.text for line in copies[0][4]]:
            # Equal lines are held once, however many copies there are.
            copies.append((*page[:4], copies[0][4]) if page[4] == copies[0][4] else page)
            continue
        yield from ((copy[0], copy[1], _text(before, copy, page)) for copy in copies)
        before, copies = copies[-1] if copies else None, [page]
    yield from ((copy[0], copy[1], _text(before, copy, None)) for copy in copies)


def _text(before: tuple | None, page: tuple, after: tuple | None) -> str:
    near = [other for other in (before, after) if other and other[2] == page[2]]
    nearest = max(near, key=lambda other: len(commonprefix([page[3], other[3]])), default=None)
    return "\n".join(main_lines(page[4], nearest[4] if nearest else []))


def _batch(rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], types[i]) for i in range(3)], names=["id", "url", "text"])
