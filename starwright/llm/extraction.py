"""Main text of web pages through wrappers inferred for each host.

The pages of a host come from one template.  Its wrapper is a union-free regular expression
over tags and text slots.  It starts as the token stream of one page and is aligned with one
page after another: where they differ, the part that only one of them has becomes optional,
``( ... )?``, and neighbours with the same tag become one repeated group, ``( ... )+``.  Tasks
merge the pages they read and pass on one wrapper for each host, so a host with very many
pages is never gathered.  With it go digests of the texts that all pages have in the same
slot outside of ``article`` and ``main``; they belong to the template.  The slots of the
finished wrapper that belong to the article then say which other texts of a page to keep.
Rows that repeat are extracted again.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Tags that build the page; all others only mark up text inside a block.
BLOCKS = frozenset(
    "html head body title header footer nav aside main article section div form button select "
    "textarea fieldset dialog h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption pre blockquote figure figcaption address hr".split())
#: Tags that never hold article text.
ASIDE_TAGS = frozenset("head title header footer nav aside form button select textarea dialog".split())
#: Words in a class, id or role that mark a block as something beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsored subscribe toolbar widget".split())
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
                 "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_PHRASE_HOLDERS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_HEADINGS = _PHRASE_HOLDERS - {"p"}
_NO_CONTENT = frozenset({"hr"})
#: Tags that hold the article, whatever their class, id or role says.
_HOLDERS = frozenset("html body main article".split())
TEXT = "#"
#: So many different pages must repeat a text before it counts as template.  Two alone are
#: often versions of one article.
TEMPLATE_PAGES = 3


def _label(tag: str, attributes: str) -> str:
    """A tag with the marking words of its class, id and role, such as ``div.ad``.

    Only whole names count: ``has-header`` and ``share-prices`` mark nothing.
    """
    if tag in _HOLDERS:
        return tag
    words = {w for value in _NAMED.findall(attributes) for w in value.strip("\"'").lower().split()}
    return ".".join([tag, *sorted(words & ASIDE_WORDS)])


def text_slots(page: str) -> Iterator[tuple[tuple[str, ...], int, str]]:
    """Each piece of text with the labels of the blocks around it and a number for its block."""
    path: list[str] = []
    number, at = 0, 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield tuple(path), number, page[at:token.start()]
        at = token.end()
        tag = (token.group(3) or "").lower()
        if tag == "br":
            yield tuple(path), number, " "
        if tag not in BLOCKS:
            continue
        number += 1
        tags = [label.split(".")[0] for label in path]
        if token.group(2):
            if tag in tags:
                del path[len(tags) - 1 - tags[::-1].index(tag):]
            continue
        if tags and tags[-1] in _PHRASE_HOLDERS:
            path.pop()
            tags.pop()
        while tags and tags[-1] in _SELF_CLOSING.get(tag, ()):
            path.pop()
            tags.pop()
        if tag not in _NO_CONTENT:
            path.append(_label(tag, token.group(4)))
    if at < len(page):
        yield tuple(path), number, page[at:]


def block_texts(slots: Iterable[tuple[tuple[str, ...], int, str]]) -> Iterator[tuple[tuple[str, ...], str]]:
    """The plain text of each block that has any, with the labels of the blocks around it."""
    for (_, path), parts in groupby(slots, key=lambda slot: (slot[1], slot[0])):
        text = " ".join(html.unescape("".join(part[2] for part in parts)).split())
        if text:
            yield path, text


def _digest(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


# A wrapper node is [label, optional, repeated, children]; a text slot is labelled "#".

def page_wrapper(slots: Iterable[tuple[tuple[str, ...], int, str]]) -> list:
    """The token stream of one page, from its text slots, as a wrapper without optional parts."""
    root: list = ["page", False, False, []]
    last: tuple[str, ...] = ()
    nodes = [root]
    block = -1
    for path, number, text in slots:
        if not text.strip():
            continue
        same = 0
        while same < min(len(path), len(last)) and path[same] == last[same]:
            same += 1
        if number != block and same == len(path) == len(last) and same:
            same -= 1  # another block of the same kind
        del nodes[same + 1:]
        for label in path[same:]:
            nodes[-1][3].append([label, False, False, []])
            nodes.append(nodes[-1][3][-1])
        if not nodes[-1][3] or nodes[-1][3][-1][0] != TEXT:
            nodes[-1][3].append([TEXT, False, False, []])
        last, block = path, number
    return _fold(root)


def _fold(node: list) -> list:
    """Neighbours with the same label become one repeated group."""
    children: list = []
    for child in map(_fold, node[3]):
        if children and children[-1][0] == child[0]:
            children[-1] = align(children[-1], child)
            children[-1][2] = child[0] != TEXT
        else:
            children.append(child)
    return [node[0], node[1], node[2], children]


def align(one: list, other: list) -> list:
    """The least wrapper that covers two with the same label."""
    left, right, children = one[3], other[3], []
    i = j = 0
    while i < len(left) or j < len(right):
        ahead = next((k for k in range(j, len(right)) if i < len(left) and right[k][0] == left[i][0]), None)
        if ahead is None and i < len(left):
            children.append([left[i][0], True, *left[i][2:]])
            i += 1
            continue
        stop = len(right) if ahead is None else ahead
        # What only the other one has up to the next common tag is optional.
        children += [[child[0], True, *child[2:]] for child in right[j:stop]]
        j = stop
        if ahead is not None:
            children.append(align(left[i], right[j]))
            i, j = i + 1, j + 1
    merged: list = []
    for child in children:
        if merged and merged[-1][0] == child[0]:
            both = align(merged[-1], child)
            merged[-1] = [child[0], merged[-1][1] and child[1], child[0] != TEXT, both[3]]
        else:
            merged.append(child)
    return [one[0], one[1] or other[1], one[2] or other[2], merged]


def expression(node: list) -> str:
    """A wrapper as text: tags, ``#`` for text slots, ``( )?`` and ``( )+`` for groups."""
    inner = "".join(map(expression, node[3]))
    text = TEXT if node[0] == TEXT else f"<{node[0]}>{inner}</{node[0]}>"
    mark = {(True, True): "*", (True, False): "?", (False, True): "+"}.get((node[1], node[2]))
    return f"({text}){mark}" if mark else text


def _place(path: tuple[str, ...]) -> int | None:
    """0 for text inside the article, 1 for other text, None for text beside the article.

    A marked block around ``main`` is part of the layout.  One around an ``article`` may be,
    but may also hold comments, so that text only counts as other text.
    """
    inside = doubtful = marked = aside = False
    for tag, *words in (label.split(".") for label in path):
        if tag == "main":
            inside, doubtful, marked, aside = True, False, False, False
        elif tag == "article":
            inside, doubtful, marked = True, doubtful or marked, False
        else:
            aside = aside or tag in ASIDE_TAGS
            marked = marked or bool(words)
    if aside or marked:
        return None
    return 0 if inside and not doubtful else 1


def _may_be_template(path: tuple[str, ...]) -> bool:
    """Whether a text there is template once all pages repeat it.  Articles share headings and phrases too."""
    return _place(path) == 1 and not (path and path[-1].split(".")[0] in _HEADINGS)


def article_slots(wrapper: list) -> tuple[frozenset[str], frozenset[str]]:
    """Paths of the text slots that hold the article: inside ``article`` or ``main``, and others.

    Blocks beside the article are left out by their tag or marking words.
    """
    found: tuple[set[str], set[str]] = set(), set()

    def walk(node: list, path: tuple[str, ...]) -> None:
        for child in node[3]:
            if child[0] != TEXT:
                walk(child, (*path, child[0]))
            elif (place := _place(path)) is not None:
                found[place].add("/".join(path))

    walk(wrapper, ())
    return frozenset(found[0]), frozenset(found[1])


def extract(page: str, places: tuple[frozenset[str], frozenset[str]], template: frozenset[int]) -> str:
    """The texts of a page in the slots of the article, one paragraph for each block.

    A page without text there has its text in the other slots.
    """
    found: tuple[list[str], list[str]] = [], []
    for path, text in block_texts(text_slots(page)):
        slot = "/".join(path)
        for slots, texts in zip(places, found):
            if slot in slots and not (template and _digest(slot, text) in template):
                texts.append(text)
    return "\n\n".join(found[0] or found[1])


def host_of(url: Column) -> Column:
    """The host of a URL; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/:?#]*)", 1))


def _merged(batches):
    """One wrapper for each host among the rows of a task.

    ``shared`` has the digests of possible template texts that all pages of the host repeat, and
    ``versions`` those of some different pages.  Text beside the article counts in neither, and a page
    without other text does not count.
    """
    known: dict[str, list] = {}
    shared: dict[str, set[int]] = {}
    versions: dict[str, set[int]] = {}
    seen: set[tuple[str, str]] = set()
    for batch in batches:
        for row in batch.to_pylist():
            host = row["host"]
            if "wrapper" in row:
                wrapper, texts, pages = json.loads(row["wrapper"]), set(row["shared"]), row["versions"]
            else:
                slots = list(text_slots(row["html"] or ""))
                wrapper = page_wrapper(slots)
                blocks = [(path, _digest("/".join(path), text)) for path, text in block_texts(
                    slot for slot in slots if _place(slot[0]) is not None)]
                texts = {digest for path, digest in blocks if _may_be_template(path)}
                pages = [_digest(*(str(digest) for _, digest in blocks))] if blocks else []
            if pages:
                shared[host] = shared[host] & texts if host in shared else texts
                versions[host] = set(sorted(versions.get(host, set()).union(pages))[:TEMPLATE_PAGES])
            shape = (host, json.dumps(wrapper))
            if shape not in seen:
                seen.add(shape)
                known[host] = align(known[host], wrapper) if host in known else wrapper
    yield pa.RecordBatch.from_arrays(
        [pa.array(known, pa.string()), pa.array(map(json.dumps, known.values()), pa.string()),
         pa.array([sorted(shared.get(host, ())) for host in known], pa.list_(pa.int64())),
         pa.array([sorted(versions.get(host, ())) for host in known], pa.list_(pa.int64()))],
        ["host", "wrapper", "shared", "versions"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (nested JSON) and ``template`` for each host of ``pages(url, html)``.

    ``template`` has the digests of the texts that belong to the template of the host.
    """
    columns = "host string, wrapper string, shared array<long>, versions array<long>"
    merged = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_merged, columns)
    return merged.repartition("host").mapInArrow(_merged, columns).select(
        "host", "wrapper", F.when(F.size("versions") >= TEMPLATE_PAGES, F.col("shared"))
        .otherwise(F.array().cast("array<long>")).alias("template"))


#: Wrappers up to this size together are sent to every task; larger sets are joined by host.
BROADCAST_BYTES = 32 << 20


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every page; NULL html gives an empty text."""
    wrappers = infer_wrappers(pages).checkpoint()
    size = wrappers.agg(F.sum(F.octet_length("wrapper") + 8 * F.size("template"))).first()[0] or 0

    @F.arrow_udf("string")
    def article(htmls: pa.Array, wrapper: pa.Array, template: pa.Array) -> pa.Array:
        places = {w: article_slots(json.loads(w)) for w in wrapper.unique().to_pylist()}
        return pa.array([extract(page or "", places[w], frozenset(texts)) for page, w, texts in zip(
            htmls.to_pylist(), wrapper.to_pylist(), template.to_pylist())], pa.string())

    return (pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
            .join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host", "left")
            .select("page_id", "url", article("html", "wrapper", "template").alias("text")))


def extract_pages(spark: SparkSession, src_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_articles(read(spark, src_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
