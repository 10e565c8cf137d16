"""Main text of web pages by wrappers that are inferred per host.

Pages of one host are filled templates. Their element streams are aligned one after the
other: what all have is required, what some lack becomes optional, what recurs becomes
a repeated group, and text becomes a slot, which is fixed while all pages agree on it.
The result is a regular expression without unions, the wrapper. From what its slots hold
over all pages, the part with the article is chosen, and each page is read through it.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import groups_of, over_groups, stored, table, text_slices
from veritab.llm.url_rules import host_and_path

# Partial wrappers of a host are merged in so many groups first, then together.
FIRST_GROUPS = 64
# The part with the article holds at least this share of the text outside menus and the like.
MAIN_SHARE = 0.25
# Replies may be longer than the article. Only an element with more than this share of a page's text holds both.
REPLIES_SHARE = 0.95
# Elements nested deeper belong to the one at this depth.
DEEPEST = 100

_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>?""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template textarea title iframe svg math object".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# A new element of the first kind ends an open one of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = frozenset("ul ol dl table body article section div nav aside main td th".split())
_ENDS_P = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_ASIDE_TAGS = frozenset("nav footer aside menu button dialog select head".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget form".split()
)
_REPLY_NAMES = frozenset("comment comments disqus replies".split())
_MAIN_NAMES = (frozenset(["article"]), frozenset(["main"]), frozenset("content post entry story".split()))


class Page:
    """Block elements of a page as ``labels`` with ``parents``, and its ``pieces`` of text with their element and link."""

    def __init__(self, source: str):
        self.labels, self.parents = ["body"], [-1]
        self.key = zlib.crc32(source.encode("utf-8", "replace"))
        self.pieces: list[tuple[int, bool, str]] = []
        open_, inline, at = [("body", 0)], 0, 0
        while at < len(source):
            less = source.find("<", at)
            if less != at:
                text = source[at : less if less >= 0 else len(source)]
                self.pieces.append((open_[-1][1], inline > 0, html.unescape(text) if "&" in text else text))
                if less < 0:
                    break
            if source.startswith("<!--", less):
                end = source.find("-->", less + 4)
                at = end + 3 if end >= 0 else len(source)
                continue
            match = _TAG.match(source, less)
            if match is None:
                if source[less + 1 : less + 2] in ("!", "?", "/"):
                    end = source.find(">", less)
                    at = end + 1 if end >= 0 else len(source)
                else:  # a plain less-than sign
                    self.pieces.append((open_[-1][1], inline > 0, "<"))
                    at = less + 1
                continue
            at = match.end()
            closing, name, rest = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
            name = name.lower()
            if name in _INLINE:
                if name == "a":
                    inline = 0 if closing else 1
                continue
            self.pieces.append((-1, False, " "))
            if name in ("html", "body") or name in _VOID:
                continue
            if name in _RAW and not closing:
                end = re.compile(f"</{name}", re.I).search(source, at)
                if end is None:
                    break
                at = source.find(">", end.end()) + 1 or len(source)
                continue
            if closing:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
                if depth:
                    del open_[depth:]
                    inline = 0
                continue
            if name in _ENDS_P and open_[-1][0] == "p":
                open_.pop()
                inline = 0
            ends = _ENDS.get(name)
            if ends:
                depth = len(open_) - 1
                while depth and open_[depth][0] not in _HOLDS:
                    if open_[depth][0] in ends:
                        del open_[depth:]
                    depth -= 1
            if len(open_) >= DEEPEST:
                open_.append((name, open_[-1][1]))
                continue
            names = {word.lower() for value in _NAMES.findall(rest) for word in _WORDS.findall(value)} if rest else ()
            self.labels.append(" ".join([name, *sorted(names)]))
            self.parents.append(open_[-1][1])
            if not rest.endswith("/"):
                open_.append((name, len(self.labels) - 1))
        # An element without text of its own also goes by what it begins with.
        speaking, first = {owner for owner, _, text in self.pieces if text.strip()}, {}
        for number, parent in enumerate(self.parents):
            first.setdefault(parent, self.labels[number].partition(" ")[0])
        for number in range(1, len(self.labels)):
            if number not in speaking:
                self.labels[number] += f" >{first.get(number, '')}"


# A part of a wrapper is [label, may be missing, may recur, parts, slot, elements]. The
# elements are known only while a page is read. A slot is
# [text hash or None once pages differ, characters, characters in links, pages on which the
# element holds the article less those on which it does not, hash of the only page that has
# the element or None once several have it].


def page_wrapper(page: Page, elements: bool = False) -> list:
    """The wrapper of a single page. With ``elements``, each part lists the numbers of its elements."""
    nodes = [[label, 0, 0, [], [0, 0, 0, 0, page.key], [number] * elements] for number, label in enumerate(page.labels)]
    for owner, linked, text in page.pieces:
        if owner >= 0 and (size := len(text.strip())):
            slot = nodes[owner][4]
            slot[0] = zlib.crc32(text.strip().encode("utf-8", "replace"), slot[0])
            slot[1] += size
            slot[2] += size * linked
    for node, holds in zip(nodes, holding_article(page, [node[4][1] - node[4][2] for node in nodes]), strict=True):
        node[4][3] = 1 if holds else -1
    for number in range(len(nodes) - 1, 0, -1):
        node = nodes[number]
        node[3] = _fold(node[3][::-1])
        nodes[page.parents[number]][3].append(node)
    nodes[0][3] = _fold(nodes[0][3][::-1])
    return nodes[0]


def holding_article(page: Page, own: list[int]) -> list[bool]:
    """Which elements are around the article or most of it, whatever their names say.

    ``own`` has the unlinked characters of each element. A layout class such as
    ``with-sidebar``, or a form around the whole page, does not set an element aside.
    """
    count, names = len(own), [set(label.split()) for label in page.labels]

    def sizes(left_out: list[bool]) -> list[int]:
        out = left_out.copy()
        for i in range(1, count):
            out[i] |= out[page.parents[i]]
        total = [0 if gone else size for gone, size in zip(out, own, strict=True)]
        for i in range(count - 1, 0, -1):
            total[page.parents[i]] += total[i]
        return total

    apart = [_tag(label) in _ASIDE_TAGS for label in page.labels]
    size = sizes(apart)
    replies = [bool(n & _REPLY_NAMES) and one <= REPLIES_SHARE * size[0] for n, one in zip(names, size, strict=True)]
    if any(replies):
        size = sizes([a or b for a, b in zip(apart, replies, strict=True)])
    aside = [_named_aside(n) for n in names]
    under = aside.copy()
    for i in range(1, count):
        under[i] |= under[page.parents[i]]
    core = 0
    for kind, known in enumerate(_MAIN_NAMES):
        # Content and the like also name parts of a sidebar, so there they do not count.
        tops, within = [], [False] * count
        for i in range(1, count):
            within[i] = within[page.parents[i]]
            if not within[i] and names[i] & known and size[i] and not (under[i] if kind == 2 else aside[i]):
                within[i] = True
                tops.append(i)
        if len(tops) == 1 and size[tops[0]] >= MAIN_SHARE * size[0]:
            core = tops[0]
            break
    inside, holds = [False] * count, [False] * count
    for i in range(count):
        inside[i] = i == core or (i > 0 and inside[page.parents[i]])
        holds[i] = inside[i] and 2 * size[i] > size[core]
    while core >= 0:
        holds[core], core = True, page.parents[core]
    return holds


def _fold(parts: list) -> list:
    """Turn runs of up to three parts that follow each other again into one repeated run."""
    width = 1
    while width <= 3:
        at = 0
        while at + 2 * width <= len(parts):
            if all(parts[at + i][0] == parts[at + width + i][0] for i in range(width)):
                for i in range(width):
                    one = _merge(parts[at + i], parts[at + width + i], same_page=True)
                    one[2] = 1
                    parts[at + i] = one
                del parts[at + width : at + 2 * width]
            else:
                at += 1
        width += 1
    return parts


def _merge(one: list, two: list, same_page: bool = False) -> list:
    a, b = one[4], two[4]
    page = a[4] if a[4] == b[4] else None
    # Texts of different pages are compared, also where a run is folded after pages were aligned.
    both = same_page and a[4] == b[4] and None not in (a[0], b[0])
    text = zlib.crc32(str(b[0]).encode(), a[0]) if both else a[0] if a[0] == b[0] else None
    holds = max(a[3], b[3]) if same_page else a[3] + b[3]
    one[5].extend(two[5])
    slot = [text, a[1] + b[1], a[2] + b[2], holds, page]
    return [one[0], one[1] | two[1], one[2] | two[2], _align(one[3], two[3], same_page), slot, one[5]]


def _pairs(one: list, two: list) -> Iterator[tuple[list | None, list | None]]:
    """Pair two part lists by their longest common subsequence of labels; the rest comes alone."""
    if [part[0] for part in one] == [part[0] for part in two]:
        yield from zip(one, two, strict=True)
        return
    best = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
    for i in range(len(one) - 1, -1, -1):
        for j in range(len(two) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if one[i][0] == two[j][0] else max(best[i + 1][j], best[i][j + 1])
    i, j = 0, 0
    while i < len(one) or j < len(two):
        if i < len(one) and j < len(two) and one[i][0] == two[j][0]:
            yield one[i], two[j]
            i, j = i + 1, j + 1
        elif j == len(two) or (i < len(one) and best[i + 1][j] >= best[i][j + 1]):
            yield one[i], None
            i += 1
        else:
            yield None, two[j]
            j += 1


def _align(one: list, two: list, same_page: bool = False) -> list:
    """Merge what two part lists have in common; the rest becomes optional."""
    out, alone = [], False
    for a, b in _pairs(one, two):
        if a and b:
            out.append(_merge(a, b, same_page))
        else:
            part, alone = a or b, True
            out.append([part[0], 1, *part[2:]])
    return _fold(out) if alone else out


def reading_plan(wrapper: list) -> list:
    """Which slots hold the article: [label, read, recurs, parts, whether unknown elements within are read] per part.

    Menus, adverts, comments and the like are known by their element or names, unless
    the article lies within them on most of their pages. Of what is left, the first kind
    of main element with enough text is read. Without one, all of it is read but slots on
    whose text several pages agree, if pages differ elsewhere.
    """
    sizes, varies = [0] * (len(_MAIN_NAMES) + 1), False

    def measure(part: list, inside: frozenset) -> None:
        nonlocal varies
        names = set(part[0].split())
        if _beside(part, bool(inside)):
            return
        inside |= {kind for kind, known in enumerate(_MAIN_NAMES) if names & known}
        size = part[4][1] - part[4][2]
        varies |= part[4][0] is None
        for kind in inside | {len(_MAIN_NAMES)}:
            sizes[kind] += size
        for child in part[3]:
            measure(child, inside)

    measure(wrapper, frozenset())
    main = next((kind for kind, size in enumerate(sizes[:-1]) if size and size >= MAIN_SHARE * sizes[-1]), None)

    def plan(part: list, inside: bool, beside: bool) -> list:
        names = set(part[0].split())
        beside |= _beside(part, inside)
        inside |= main is not None and bool(names & _MAIN_NAMES[main])
        fixed = main is None and varies and part[4][0] is not None and part[4][4] is None
        within = not beside and (inside or main is None)
        return [part[0], within and not fixed, part[2], [plan(child, inside, beside) for child in part[3]], within]

    return plan(wrapper, False, False)


def _tag(label: str) -> str:
    return label.partition(" ")[0]


def _named_aside(names: set[str]) -> bool:
    return bool(names & _ASIDE_NAMES or names & _ASIDE_TAGS)


def _beside(part: list, inside: bool) -> bool:
    """Whether an element stands beside the article. A header within it holds its title."""
    names = set(part[0].split())
    return _tag(part[0]) in _ASIDE_TAGS or (part[4][3] <= 0 and (_named_aside(names) or ("header" in names and not inside)))


def read_page(page: Page, plan: list) -> str:
    """Text of the slots to be read, in page order, with one space for any white space.

    The page is aligned with the wrapper as when that was inferred. An element without a
    part of its own goes by a recurring part of its label, or else by the element around it.
    """
    read = [False] * len(page.labels)

    def follow(part: list, known: list) -> None:
        for number in part[5]:
            read[number] = known[1]
        for child, own in _pairs(part[3], known[3]):
            if child:
                own = own or next((other for other in known[3] if other[2] and other[0] == child[0]), None)
                within = known[4] and not _beside(child, True)
                follow(child, own or [child[0], within, 0, [], within])

    follow(page_wrapper(page, elements=True), plan)
    return " ".join("".join(text for owner, _, text in page.pieces if owner < 0 or read[owner]).split())


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host of the pages at hand."""
    for number, batch in enumerate(text_slices(batches, "html")):
        known: dict[str, list] = {}
        for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            own = page_wrapper(Page(source))
            known[host] = _merge(known[host], own) if host in known else own
        rows = [(host, zlib.crc32(f"{host} {number} {len(known)} {batch.num_rows}".encode()) % FIRST_GROUPS, json.dumps(w)) for host, w in known.items()]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["host", "part", "wrapper"])


def _merged(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    starts, sizes = groups_of(rows["key"].to_numpy())
    hosts, wrappers = rows["host"], rows["wrapper"]
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        one = json.loads(wrappers[start].as_py())
        for at in range(start + 1, start + size):
            one = _merge(one, json.loads(wrappers[at].as_py()))
        yield pa.RecordBatch.from_arrays([pa.array([hosts[start].as_py()]), pa.array([json.dumps(one)])], ["host", "wrapper"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each ``host`` from all its pages (``html``), as JSON.

    Tasks merge what they read, and the partial wrappers of a host are merged in groups
    and then together, so no task sees all pages of a host.
    """
    found = pages.where("html is not null").select("host", "html").mapInArrow(_page_wrappers, "host string, part long, wrapper string")
    first = over_groups(found.withColumn("key", F.xxhash64("host", "part")), "key", _merged, "host string, wrapper string")
    return over_groups(first.withColumn("key", F.xxhash64("host")), "key", _merged, "host string, wrapper string")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plans: dict[str, list] = {}
    for batch in text_slices(batches, "html"):
        texts = []
        for host, wrapper, source in zip(*(batch[c].to_pylist() for c in ("host", "wrapper", "html")), strict=True):
            if source is None or wrapper is None:
                texts.append("")
                continue
            if host not in plans:
                if len(plans) > 1000:
                    plans.clear()
                plans[host] = reading_plan(json.loads(wrapper))
            texts.append(read_page(Page(source), plans[host]))
        columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def main_texts(df: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for every page.

    ``df`` has ``page_id`` (long), ``url`` and ``html``; other columns are ignored. Character
    references are decoded, white space becomes one space, and blocks are joined by
    one. A null or empty page has an empty text. Pages without a host share a wrapper.
    """
    pages = df.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumn("host", host_and_path("url")[0])
    wrappers = stored(infer_wrappers(pages))
    return pages.join(wrappers, "host", "left").mapInArrow(_read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each of the ``pages``."""
    return main_texts(table(spark, folder, "pages"))
