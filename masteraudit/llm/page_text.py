"""Main text of web pages by differencing each page with the page nearest by URL.

Pages of one host share their template.  Pages are sorted by host and path, each
is paired with the neighbour whose path starts most alike, and the text lines of
both are aligned by a longest common subsequence.  Shared lines are template and
go, unless the neighbour on the other side shows that the nearest one is a copy.
Markup has its say first: navigation, forms and the like never count as text, and
what stands in an article element always stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose whole content is no main text.
LEFT_OUT = frozenset(
    "head nav header footer aside form button select menu dialog iframe object canvas svg template".split()
)
# Whole class names, ids and roles that mark such content on any element.  Names
# that text can have too, such as header or notice, are left to the comparison.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo popup modal nav navbar navigation"
    " breadcrumb breadcrumbs masthead footer sidebar aside cookie cookies"
    " newsletter subscribe signup login share sharing social related recommended comment comments respond disqus"
    " complementary contentinfo dialog".split()
)
# Words that mark such content as part of a longer name too, as in cookie-notice or userComments, unless the name
# only tells how its element is laid out, as in has-sidebar.
MARKED_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo popup modal nav navbar navigation menu breadcrumb breadcrumbs"
    " masthead footer sidebar cookie cookies consent gdpr notice notices banner newsletter subscribe signup related recommended"
    " recommendations teaser teasers comment comments disqus".split()
)
LAYOUT_PARTS = frozenset("no non not has have with without is".split())
# Elements that end a block of text where they start or end.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that hold others and have to be closed, unlike paragraphs.
HOLDERS = (BLOCKS | LEFT_OUT) - frozenset("p li dd dt hr h1 h2 h3 h4 h5 h6 tr thead tbody tfoot".split())
MAIN = frozenset(["article", "main"])

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|textarea|title|xmp)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Page(NamedTuple):
    lines: list[str]
    main: list[bool]


def marked(attributes: str) -> bool:
    """Whether a class, id or role names something that is no main text."""
    return any(name in MARKED for found in NAMED.findall(attributes) for name in "".join(found).lower().split())


def partly_marked(attributes: str) -> bool:
    """Whether part of a class, id or role names something that is no main text."""
    names = [[part.lower() for part in PART.findall(name)] for found in NAMED.findall(attributes) for name in "".join(found).split()]
    return any(not MARKED_PARTS.isdisjoint(parts) and LAYOUT_PARTS.isdisjoint(parts) for parts in names)


def keep_most(blocks: list[tuple[list, bool]]) -> None:
    """Keep elements that are left out for part of their name if they hold most of the text; an article settles it otherwise."""
    if any(main for _, main in blocks):
        return
    total, held = 0, {}
    for pieces, _ in blocks:
        for text, holders in pieces:
            left = [h for h in holders if h[1]]
            if all(h[2] for h in left):
                size = len(text.strip())
                total += size
                for holder in left:
                    held.setdefault(id(holder), [holder, 0])[1] += size
    for holder, size in held.values():
        if 2 * size > total:
            holder[1] = False


def page_lines(html: str) -> Page:
    """A page's blocks of visible text, and whether each stands in an article or main element.

    An element that turns out to hold an article or main element is never left
    out.  One that is marked by part of its name only also stays if it holds the
    headline or most of the text.
    """
    open_: list[list] = []  # holders, whether they are left out, and whether only part of a name says so
    out: tuple[list, ...] = ()  # those that are left out so far
    inside = 0
    block: list[tuple[str, tuple]] = []
    blocks: list[tuple[list, bool]] = []

    def end_block() -> None:
        nonlocal block
        if block:
            blocks.append((block, inside > 0))
            block = []

    at = 0
    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            block.append((html[at : tag.start()], out))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS or name in LEFT_OUT:
            end_block()
        elif name in ("br", "td", "th"):
            block.append((" ", ()))
        if tag[2]:
            if any(holder[0] == name for holder in open_):
                while True:
                    closed, left, _ = open_.pop()
                    out = out[:-1] if left else out
                    inside -= closed in MAIN
                    if closed == name:
                        break
            continue
        if open_ and open_[-1][0] == "head" and name in BLOCKS:
            out = out[:-1] if open_.pop()[1] else out
        if name == "h1" and any(holder[2] for holder in out):
            for holder in out:
                holder[1] = holder[1] and not holder[2]
            out = tuple(holder for holder in out if holder[1])
        if name in HOLDERS or tag[4] and name == "span" and marked(tag[4]):
            if tag[4].endswith("/"):
                continue
            if name in MAIN and all(holder[0] != "template" for holder in open_):
                for holder in out:
                    holder[1] = False
                out = ()
            # The header of an article holds its headline.
            left = name in LEFT_OUT and not (name == "header" and inside)
            left = left or name not in MAIN and name != "body" and bool(tag[4]) and marked(tag[4])
            partly = not left and name not in MAIN and name != "body" and bool(tag[4]) and partly_marked(tag[4])
            left = left or partly
            open_.append([name, left, partly])
            out = (*out, open_[-1]) if left else out
            inside += name in MAIN
    block.append((html[at:], out))
    end_block()
    keep_most(blocks)
    page = Page([], [])
    for pieces, main in blocks:
        shown = "".join(text for text, holders in pieces if not any(holder[1] for holder in holders))
        if line := " ".join(unescape(shown).split()):
            page.lines.append(line)
            page.main.append(main)
    return page


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``others``."""
    where = defaultdict(list)
    for j, line in enumerate(others):
        where[line].append(j)
    ends: list[int] = []  # the smallest end in others of a common subsequence of each length
    chains: list[tuple] = []  # its positions in lines, linked backwards
    for i, line in enumerate(lines):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(page: Page, *neighbours: Page) -> str:
    """The lines that are the page's own or stand in an article, one below the other.

    ``neighbours`` are up to two other pages of the host, the nearest first.  The
    second tells whether the first is a copy: a copy also shares most of what the
    second lacks, while a template is shared by both.
    """
    shared, *second = [shared_lines(page.lines, other.lines) for other in neighbours] or [set()]
    if second:
        own = {i: len(line) for i, line in enumerate(page.lines) if i not in second[0]}
        if 2 * sum(size for i, size in own.items() if i in shared) > sum(own.values()):
            shared = second[0]
    if len(shared) == len(page.lines):  # nothing of its own, so a copy of all it is compared with
        shared = set()
    return "\n".join(line for i, (line, main) in enumerate(zip(*page)) if main or i not in shared)


def texts(rows: Iterable[tuple]) -> Iterator[tuple[tuple, str]]:
    """Each row with its main text, compared with the nearest different pages before and after it.

    Rows are ``(host, path, fingerprint, ..., page)`` in order.  Equal pages in a
    row count as one.  The first and last page of a host are compared with the two
    pages on their one side.  Pages without a host or fingerprint have no neighbours.
    """
    runs: list[tuple[list[tuple], Page]] = []  # equal pages of one host: up to two runs before the next, and those after
    at = 0  # the next run to finish

    def finished(k: int) -> Iterator[tuple[tuple, str]]:
        members, page = runs[k]
        sides = [(runs[i][0][end][1], runs[i][1]) for i, end in ((k - 1, -1), (k + 1, 0)) if 0 <= i < len(runs)]
        further = [runs[i][1] for i in (k - 2, k + 2) if len(sides) == 1 and 0 <= i < len(runs)]
        done = {}
        for row in members:
            likeness = [len(commonprefix([path, row[1]])) for path, _ in sides]
            swap = len(sides) == 2 and likeness[1] > likeness[0]
            if swap not in done:
                near = [side for _, side in sides]
                done[swap] = main_text(page, *(reversed(near) if swap else near), *further)
            yield row, done[swap]

    for *row, page in rows:
        if not row[0] or row[2] is None:
            yield tuple(row), main_text(page)
            continue
        last = runs[-1][0][-1] if runs else None
        if last and last[0] == row[0] and last[2] == row[2]:
            runs[-1][0].append(tuple(row))
            continue
        if last and last[0] != row[0]:
            for k in range(at, len(runs)):
                yield from finished(k)
            runs, at = [], 0
        runs.append(([tuple(row)], page))
        if len(runs) - at > 2:
            yield from finished(at)
            at += 1
            if at > 2:
                del runs[0]
                at -= 1
    for k in range(at, len(runs)):
        yield from finished(k)


def order_key(host: str, path: str, fingerprint: int, page_id: object) -> tuple:
    """What pages are sorted by, a null id first."""
    return host, path, page_id is not None, page_id, fingerprint


def borders(rows: DataFrame, page_id: str, parts: int) -> tuple[list[tuple], dict[tuple, set[int]]]:
    """Where each part of the sorted pages begins, and which pages other parts need as neighbours.

    Only addresses and fingerprints are sorted here, and a few rows of each part are collected.
    """
    order = ["_host", "_path", page_id, "_print"]
    keys = rows.where("_host != '' and _print is not null").select("_host", "_path", "_print", page_id)
    keys = keys.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: list[tuple] = []  # the first rows of the first three runs of equal pages
        last: deque[tuple] = deque(maxlen=3)  # the last rows of the last three
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if last and (last[-1][0], last[-1][2]) == (row[0], row[2]):
                    last[-1] = row
                    continue
                if len(first) < 3:
                    first.append(row)
                last.append(row)
        if first:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*first, *last), schema)]
            begins = pa.array([i == 0 for i in range(len(first) + len(last))])
            yield pa.RecordBatch.from_arrays([*columns, begins], [*schema.names, "_begins"])

    ends_of_parts = keys.mapInArrow(run, keys.withColumn("_begins", F.lit(True)).schema)
    found = [(order_key(*row), begins) for *row, begins in ends_of_parts.collect()]
    starts = sorted({key for key, begins in found if begins})
    ends = sorted({key for key, _ in found})
    needed = defaultdict(set)
    for part, start in enumerate(starts[1:], 1):
        i = bisect_left(ends, start)
        for to, here, others in ((part, i, range(i - 1, -1, -1)), (part - 1, i - 1, range(i, len(ends)))):
            near, runs = ends[here], 0
            for j in others:
                if ends[j][0] != near[0] or runs == 2:
                    break
                if ends[j][-1] != near[-1]:
                    near, runs = ends[j], runs + 1
                    needed[near].add(to)
    return starts, dict(needed)


def extract_text(pages: DataFrame, page_id: str = "page_id") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    Blocks are joined by one line feed, white space inside a block becomes one
    space, and character references are decoded.  A null or empty page has an
    empty text.  A page without a URL has no neighbour and is judged by its
    markup alone.  Repeated rows each return a row, and other columns are ignored.
    """
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 2)
    # Pages with nothing in them are no neighbours.
    fingerprint = F.when(F.trim("html") != "", F.xxhash64("html")).alias("_print")
    rows = pages.select(F.lower(address).alias("_host"), path.alias("_path"), fingerprint, page_id, "url", "html")
    # Parts by range, not by host, so a host of any size spreads over tasks.
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts, needed = borders(rows, page_id, parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each page's lines, for its own part and for those that need it as a neighbour."""
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                *columns, html = (c.to_pylist() for c in batch.columns)
                dealt = []
                for i, (host, path, fingerprint, key, url) in enumerate(zip(*columns)):
                    page = page_lines(html[i] or "")
                    if host and fingerprint is not None:
                        place = order_key(host, path, fingerprint, key)
                        dealt.append((i, max(0, bisect_right(starts, place) - 1), True, *page))
                        dealt += [(i, part, False, *page) for part in needed.get(place, ())]
                    else:
                        dealt.append((i, crc32(repr((key, url)).encode()) % parts, True, *page))
                rows, *added = zip(*dealt)
                kinds = [pa.int32(), pa.bool_(), pa.list_(pa.string()), pa.list_(pa.bool_())]
                kept = [c.take(pa.array(rows)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, added, kinds)], [*batch.schema.names[:-1], *names])

    names = ["_part", "_own", "_lines", "_main"]
    added = T._parse_datatype_string("_part int, _own boolean, _lines array<string>, _main array<boolean>")
    dealt = rows.mapInArrow(deal, T.StructType([*rows.drop("html").schema.fields, *added.fields]))
    dealt = dealt.repartitionById(parts, "_part").sortWithinPartitions("_host", "_path", page_id, "_print").drop("_part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {}

        def read() -> Iterator[tuple]:
            for batch in batches:
                kinds.update({f.name: f.type for f in batch.schema})
                for *row, lines, main in zip(*(c.to_pylist() for c in batch.columns)):
                    yield (*row, Page(lines, main))

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            ids, urls, found = zip(*done)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kinds[page_id]), pa.array(urls, kinds["url"]), pa.array(found, pa.string())],
                [page_id, "url", "text"],
            )

        done = []
        for (*_, key, url, own), text in texts(read()):
            if own:
                done.append((key, url, text))
            if len(done) == 1000:
                yield batch_of(done)
                done = []
        if done:
            yield batch_of(done)

    return dealt.mapInArrow(run, pages.select(page_id, "url", F.lit("").alias("text")).schema)
