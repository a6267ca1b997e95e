"""Main text of web pages by template deduction over all pages of a host.

Pages of one host are made from a template.  A whole page is read as tokens: its
containers and its single words, each told apart by its place in the nesting.  A
token's occurrence vector says how often it stands on each page of the host; tokens
with equal vectors form a class.  A class is valid if it has containers, is on three
different pages or more, and its words lie inside its containers; those words belong
to the template, as they come with the container wherever it stands.  Classes nest
as their containers do.  What the template leaves open are its slots: a page's main
text is its own article or main element and the blocks in the slots that don't
consist of the template's words, without the parts for menus, notices and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.common import pair_hash, read_table, stage, text_bytes, text_slices, word_hashes
from consentlake.operators.skew import find_hot_keys, salted_join

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
# What is left of a tag where a page breaks off, be it in a quoted value.
_UNFINISHED = re.compile(r"</?(?:[a-zA-Z][^>]*+)?\Z")
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = frozenset("script style noscript template iframe object svg annotation textarea title select canvas audio video".split())
# Their content is no markup: it ends at the first closing tag, whatever stands before it.
_RAW = frozenset("script style noscript iframe textarea title".split())
_CHROME = frozenset("head nav header footer aside button dialog menu fieldset".split())
_CONTAINERS = frozenset("html body div section article main table ul ol dl details figure center form".split()) | _CHROME
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr td th caption figcaption hr address summary".split())
# Words in tag, class, id and role that name parts beside the article.
_BESIDE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent contentinfo disqus footer "
    "form header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Those that an article may also be about: its parts with such names are left out only if they hold no paragraph.
_TOPICS = frozenset("form header menu search".split())
# The least pages of a class: two pages may share a passage by chance.
_SUPPORT = 3
_TOKENS = pa.schema([("host", pa.string()), ("token", pa.int64()), ("vector", pa.int64()), ("pages", pa.list_(pa.int64())), ("around", pa.list_(pa.int64())), ("direct", pa.bool_())])


class Block(NamedTuple):
    frame: str  # the containers around it, by name, class, id (after #) and role
    text: str
    tag: str
    linked: bool  # whether most of its text is in links


_HEADLINE = re.compile("h[1-6]")


def _around_headline(stack: list[str]) -> list[str]:
    """The containers around a headline, without the header of its own article: the headline is the article's."""
    inside = False
    for i, part in enumerate(stack):
        if inside and "header" in re.split(r"[^a-z]+", part.lower()):
            return stack[:i]
        inside = inside or part.split(".")[0] in ("article", "main")
    return stack


def read_page(page: str) -> tuple[list[Block], Counter[str]]:
    """The text blocks of a page, in order, and how often each container is opened."""
    found, opened, stack, text, links, end, skip, block, link = [], Counter(), [], [], [], 0, "", "", False

    def flush(tag=""):
        nonlocal block
        if words := " ".join(html.unescape("".join(text)).split()):
            linked = bool(links) and 2 * len(" ".join(html.unescape("".join(links)).split())) > len(words)
            found.append(Block("/".join(_around_headline(stack) if _HEADLINE.fullmatch(block) else stack), words, block, linked))
        text.clear()
        links.clear()
        block = tag

    while token := _TOKEN.search(page, end):
        if not skip:
            text.append(page[end : token.start()])
            if link:
                links.append(text[-1])
        end = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if tag in _HIDDEN and not closing and (tag in _RAW or not skip):
            if not token[0].endswith("/>"):
                if (close := re.compile(rf"</{tag}(?=[\s/>]|$)", re.I).search(page, end)) is None:
                    end = len(page)
                    break
                if tag in _RAW:
                    end = close.start()
                else:
                    skip = tag
        elif skip:
            if closing and tag == skip:
                skip = ""
        elif tag in _CONTAINERS:
            flush()
            if not closing:
                names = " ".join(("#" if name.lower() == "id" else "") + x.strip("\"'") for name, x in _NAMED.findall(token[3]))
                stack.append(f"{tag}.{names}".replace("/", " ") if names else tag)
                opened["/".join(stack)] += 1
            else:
                link = False
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].split(".")[0] == tag:
                        del stack[i:]
                        break
        elif tag in _BLOCKS:
            flush("" if closing else tag)
        elif tag == "a":
            link = not closing
        elif tag == "br":
            text.append(" ")
    if not skip:
        text.append(_UNFINISHED.sub("", page[end:]))
    flush()
    return found, opened


@lru_cache(10_000)
def _named_beside(part: str, words: frozenset[str] = _BESIDE) -> bool:
    """Whether a container's own tag and names are those of a part beside the article; a whole page is never one."""
    return part.split(".")[0] not in ("html", "body") and not words.isdisjoint(re.split(r"[^a-z]+", part.lower()))


@lru_cache(10_000)
def _articles(frame: str) -> tuple[str, ...]:
    """The article and main elements that a frame lies in."""
    return tuple(part for part in frame.split("/") if part.split(".")[0] in ("article", "main"))


def usable_blocks(found: list[Block]) -> list[Block]:
    """The text blocks of a page that don't lie in a part beside the article.

    Names such as "has-sidebar" or "search-page" also stand on containers around
    the article.  So names don't count for a container that holds most of the
    text in article and main elements, or most of the page's text if there are
    none.  Elements that are themselves named as comments, teasers and the like
    are measured only if there are no others.  An article may be about searching or
    menus, so names of that kind don't count for its parts that hold paragraphs.
    """
    size: dict[str, int] = {}
    for block in found:
        size[block.frame] = size.get(block.frame, 0) + len(block.text)
    prose = {block.frame + "/" for block in found if block.tag == "p" and not block.linked and _articles(block.frame)}
    plain = [frame for frame in size if _articles(frame) and not any(map(_named_beside, _articles(frame)))]
    measured = plain or [frame for frame in size if _articles(frame)] or list(size)
    held: dict[str, int] = {}
    for frame in measured:
        parts = frame.split("/")
        for i in range(1, len(parts) + 1):
            around = "/".join(parts[:i])
            held[around] = held.get(around, 0) + size[frame]
    half = sum(size[frame] for frame in measured) / 2

    def named(parts, i):
        if not _named_beside(parts[i]) or held.get(around := "/".join(parts[: i + 1]), 0) > half:
            return False
        topic = not _named_beside(parts[i], _BESIDE - _TOPICS) and _articles("/".join(parts[:i]))
        return not (topic and any(frame.startswith(around + "/") for frame in prose))

    def beside(frame):
        parts = frame.split("/")
        return any(part.split(".")[0] in _CHROME or named(parts, i) for i, part in enumerate(parts))

    out = {frame for frame in size if beside(frame)}
    return [block for block in found if block.frame not in out]


@lru_cache(10_000)
def _place(frame: str) -> str:
    """A frame without what only one page has: names of html and body, ids beside a class, and numbers in names."""
    parts = []
    for part in frame.split("/"):
        tag, _, names = part.partition(".")
        words = [] if tag in ("html", "body") else names.split()
        words = [word for word in words if word[0] != "#"] or words
        parts.append(re.sub(r"\d+", "0", f"{tag}.{' '.join(words)}") if words else tag)
    return "/".join(parts)


def host(url: str = "url"):
    """The host part of a URL column, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _token(*words: str) -> int:
    return int.from_bytes(blake2b("\n".join(words).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(10_000)
def _containers(place: str) -> tuple[int, ...]:
    """The tokens of the containers of a place, from the outermost to the place itself."""
    parts = place.split("/")
    return tuple(_token("/".join(parts[: i + 1])) for i in range(len(parts)))


def _words(places: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words of some texts, each with its text's place, and each text's number of words."""
    words, sizes = word_hashes(*text_bytes(pa.array(texts, pa.string())))
    place = np.array([_containers(place)[-1] for place in places], np.int64).view(np.uint64)
    return pair_hash(np.repeat(place, sizes), words).view(np.int64), sizes


def tokens(hosts: list[str], pages: list[int], texts: list[str | None]) -> pa.RecordBatch:
    """The tokens of some pages, each once for a host: containers, and the words that may belong with one.

    `vector` sums up how often the token stands on each page, `pages` holds up to
    three different ones.  `around` are the containers that a word lies in; `direct`
    says whether text of a slot may stand right in a container.  A word whose vector
    differs from those of all containers around it is in no valid class, whatever
    other pages hold, and is left out.
    """
    blocks, opened, direct, read = [], [], set(), set()
    for host, page, text in zip(hosts, pages, texts, strict=True):
        if (host, page) in read:
            continue
        read.add((host, page))
        found, containers = read_page(text or "")
        blocks += [(host, page, _place(block.frame), block.text) for block in found]
        opened += [(host, page, _containers(_place(frame))[-1], n) for frame, n in containers.items()]
        direct.update((host, _containers(_place(block.frame))[-1]) for block in usable_blocks(found) if not _articles(block.frame))
    number = {host: i for i, host in enumerate(dict.fromkeys(hosts))}
    names = list(number)

    def vectors(host, page, token, times):
        """For each host's token: host, token, vector, its first row, and its pages' bounds in the column of pages."""
        order = np.lexsort((page, token, host))
        host, page, token, times = host[order], page[order], token[order], times[order]
        new = np.ones(len(host), bool)
        new[1:] = (host[1:] != host[:-1]) | (token[1:] != token[:-1])
        start = np.flatnonzero(new | np.concatenate(([True], page[1:] != page[:-1]))[: len(new)])
        count = np.add.reduceat(times, start) if len(start) else times
        entry = pair_hash(page[start].view(np.uint64), count.astype(np.uint64))
        first = np.flatnonzero(new[start])
        vector = np.add.reduceat(entry, first) if len(first) else entry
        return host[start[first]], token[start[first]], vector.view(np.int64), order[start[first]], first, page[start]

    word, sizes = _words([place for _, _, place, _ in blocks], [text for *_, text in blocks])
    block = np.repeat(np.arange(len(blocks)), sizes)
    column = lambda rows, i: np.array([row[i] for row in rows], np.int64)
    place_host, place_page = np.array([number[row[0]] for row in blocks], np.int64), column(blocks, 1)
    of_words = vectors(place_host[block], place_page[block], word, np.ones(len(word), np.int64))
    of_containers = vectors(np.array([number[row[0]] for row in opened], np.int64), *(column(opened, i) for i in (1, 2, 3)))
    known = {(h, t): v for h, t, v in zip(*(x.tolist() for x in of_containers[:3]), strict=True)}
    rows = []
    for (host, token, vector, row, first, page), is_word in ((of_words, True), (of_containers, False)):
        last, likely = np.append(first, len(page))[1:], np.isin(vector, of_containers[2])
        for h, t, v, r, i, j in zip(*(x[likely].tolist() for x in (host, token, vector, row, first, last)), strict=True):
            around = _containers(blocks[block[r]][2]) if is_word else None
            if not is_word or any(known.get((h, c)) == v for c in around):
                rows.append((names[h], t, v, page[i : min(j, i + _SUPPORT)], around, not is_word and (names[h], t) in direct))
    columns = list(zip(*rows, strict=True)) or [[]] * len(_TOKENS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TOKENS.types, strict=True)], schema=_TOKENS)


def templates(pages: DataFrame) -> DataFrame:
    """Each host's template, one row for every host: `fixed`, its words, and `slots`, the containers in which text stands.

    Copies of a page count once, as their equal texts say nothing about the template.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "html", 1 << 24):
                yield tokens(*(part.column(c).to_pylist() for c in ("host", "page", "html")))

    read = pages.select(host().alias("host"), "html", F.xxhash64("html").alias("page"))
    found = read.mapInArrow(run, "host string, token bigint, vector bigint, pages array<bigint>, around array<bigint>, direct boolean")
    # A page that is repeated counts as often in the vectors of all its tokens, so equal ones stay equal.
    different = F.size(F.array_distinct(F.flatten(F.collect_list("pages"))))
    known = found.groupBy("host", "token").agg(
        F.sum(F.col("vector").cast("decimal(20,0)")).alias("vector"), different.alias("pages"), F.first("around").alias("around"), F.max("direct").alias("direct")
    ).filter(F.col("pages") >= _SUPPORT)
    known = stage(known, "templates")  # small, and read three times below
    texts, containers = known.filter("around is not null").alias("t"), known.filter("around is null")
    same_class = F.expr("t.host = c.host and t.vector = c.vector and array_contains(t.around, c.token)")
    fixed = texts.join(containers.alias("c"), same_class, "left_semi").select("host", F.col("token").alias("fixed"), F.lit(None).cast("long").alias("slot"))
    slots = containers.filter("direct").select("host", F.lit(None).cast("long").alias("fixed"), F.col("token").alias("slot"))
    hosts = pages.select(host().alias("host")).distinct().select("host", F.lit(None).cast("long").alias("fixed"), F.lit(None).cast("long").alias("slot"))
    found = fixed.union(slots).union(hosts).groupBy("host").agg(F.collect_list("fixed").alias("fixed"), F.collect_list("slot").alias("slots"))
    return stage(found, "templates")  # its size is then known: where it is small, the pages need not be shuffled to it


def main_text(page: str | None, slots: list[int] | None = None, fixed: list[int] | None = None) -> str:
    """The blocks of a page's main text, joined by an empty line.

    These are the page's own article and main elements and the text in the host's
    slots.  A page without such elements also gives text that lies in no known slot.
    Lists of links outside of articles are left out.  If nothing else is left, as on
    a page that all of its host's pages resemble, the page gives all of its text.
    """
    usable = usable_blocks(read_page(page or "")[0])
    slots, fixed = set(slots or []), set(fixed or [])
    own = any(_articles(block.frame) for block in usable)
    size, linked = Counter(), Counter()
    for block in usable:
        size[block.frame] += len(block.text)
        linked[block.frame] += len(block.text) * block.linked

    def wanted(block):
        if _articles(block.frame):
            return True
        place = _place(block.frame)
        if 2 * linked[block.frame] > size[block.frame] or fixed and fixed.issuperset(_words([place], [block.text])[0].tolist()):
            return False
        return not own or not slots.isdisjoint(_containers(place))

    return "\n\n".join([block.text for block in usable if wanted(block)] or [block.text for block in usable])


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    Takes page_id, url and html; other columns are ignored.  Null or empty html
    gives an empty text.  Pages without a host in their URL share one template.
    Repeated rows are extracted each time.  Hosts with many pages are dealt out
    over several tasks.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "html", 1 << 22):
                texts = [main_text(*row) for row in zip(*(part.column(name).to_pylist() for name in ("html", "slots", "fixed")), strict=True)]
                yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string()), "n_chars": np.array([len(t) for t in texts], np.int64)})

    read = pages.select("page_id", "url", "html", host().alias("host"))
    template = templates(pages).withColumnRenamed("host", "of")
    with_template = salted_join(read, template, "host", "of", "inner", find_hot_keys(read, "host"))
    return with_template.select("page_id", "url", "html", "slots", "fixed").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract(read_table(spark, folder, "pages"))
