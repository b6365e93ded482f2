"""Main text of web pages by two passes of rules over their blocks.

A page is cut into blocks of text at block-level tags. The first pass decides on each
block by where it stands (menus, footers, forms, adverts and the like), by how much of
it is link text, by its length and by its share of stop words. Short and unclear
blocks stay open; the second pass gives them the label of the nearest decided blocks.
An article or main element is one more hint: long blocks in it need no stop words, and
its short blocks are judged by their neighbours in the same element.

Names of elements are hints too: a page inside ``<form id=page>`` is no form. An element
that looks like furniture is opened up if it holds the page's article, or if nothing
outside such elements reads like one. Furniture inside it, such as reader comments, stays
out, however long it is.

Time grows with the length of a page, also where its markup is broken.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parley.session import table_path

_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<!--|</?[A-Za-z!?][^>]*>")
#: Tags of a page whose quotes do not pair up.
_UNQUOTED_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)([^>]*)>|<!--|<[/!?][^>]*>")
_ZEROS = re.compile(r"&#0+(?=[0-9])")
_NO_CHARACTER = re.compile(r"&#[0-9]{8,};?")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"\w+")

#: Elements whose content is no text of the page.
SKIPPED = frozenset("script style noscript template title textarea select svg math iframe object canvas".split())
#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements, and words in class, id or role, that hold everything but the article.
FURNITURE = frozenset("nav footer aside form menu dialog button".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related reply replies search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Elements and names that never stand around the page's own article.
ASIDES = frozenset("nav footer aside menu dialog button comment comments disqus related reply replies".split())
#: ``has-sidebar`` and the like name a layout, not a sidebar.
LAYOUT_WORDS = frozenset("has with no without".split())
_UNCLOSED = frozenset("p li dd dt tr td th option hr thead tbody tfoot caption".split())

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it was for on are as with his they at be this from have or by not but what all were when we there an which "
    "der die und das von den mit ist des auf dem nicht ein eine zu sich auch es an als für im "
    "le la les de et un une est que dans du qui pas pour sur au plus avec ce il ne se "
    "el los las y en por con no su para al lo como más pero sus".split()
)
SHORT_CHARS = 70
LEAST_STOP_WORDS = 0.2
MOST_LINK_TEXT = 0.5


def _character_references(text: str) -> str:
    if "&#" in text:  # numbers of thousands of digits are no characters
        text = _NO_CHARACTER.sub("\ufffd", _ZEROS.sub("&#", text))
    return html.unescape(text)


def _name_words(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    words = set()
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = re.split(r"[_-]+", name)
            words.update(part for before, part in zip(["", *parts], parts) if before not in LAYOUT_WORDS)
    return words


def _end_of_skipped(page: str, name: str, at: int, last: int) -> int:
    """Where an element without text ends; drawings may hold others of their kind."""
    depth = 1
    for tag in re.compile(rf"<(/?){re.escape(name)}\b[^>]*>", re.IGNORECASE).finditer(page, at, last):
        if tag[1]:
            depth -= 1
        elif name in ("svg", "math", "object") and not tag[0].endswith("/>"):
            depth += 1
        if not depth:
            return tag.end()
    return len(page)


def _blocks(page: str) -> tuple[list[tuple[str, int, int, int]], list[int], int]:
    """The page's blocks in order, the furniture around each piece of furniture, and the furniture around the article.

    A block is (text, characters in links, number of the innermost furniture, number of
    the innermost article). Number 0 is the page itself.
    """
    blocks, pieces = [], []
    open_elements: list[tuple[str, int, int]] = []  # name, and the furniture and article around it
    names_open: Counter[str] = Counter()
    around, holder = [0], 0
    furniture = own = article = articles = links = linked = 0  # own: furniture of the current block alone
    aside = [False]

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            blocks.append((text, linked, own or furniture, article))
        pieces.clear()
        linked = 0

    tags, last, at = _TAG, page.rfind(">") + 1, 0
    while at < len(page):
        tag = tags.search(page, at, last) if at < last else None
        start = tag.start() if tag else len(page)
        if not tag and (comment := page.find("<!--", at)) >= 0:
            start = comment
        if raw := page[at:start]:
            text = _character_references(raw)
            pieces.append(text)
            linked += len(text.strip()) if links else 0
        if not tag:
            break
        at = tag.end()
        if tag[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            continue
        if not tag[2]:
            if tag[0][1] not in "!?":
                tags = _UNQUOTED_TAG
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in ("svg", "math") and tag[3].endswith("/"):
            continue
        if name in SKIPPED and not closing:
            at = _end_of_skipped(page, name, at, last)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS or name in FURNITURE:
            end_block()
            own = 0
            if closing:
                while names_open[name]:
                    ended, furniture, article = open_elements.pop()
                    names_open[ended] -= 1
                    if ended == name:
                        break
                continue
            words = _name_words(tag[3]) if tag[3] else set()
            is_furniture = name in FURNITURE or name == "header" and not article or bool(tag[3]) and (
                not FURNITURE_NAMES.isdisjoint(words) and name not in ("html", "body", "article", "main") or bool(_HIDDEN.search(tag[3])))
            if is_furniture:
                around.append(furniture)
                aside.append(aside[furniture] or not ASIDES.isdisjoint({name} | words))
            if name in _UNCLOSED:
                own = len(around) - 1 if is_furniture else 0
                continue
            open_elements.append((name, furniture, article))
            names_open[name] += 1
            if is_furniture:
                furniture = len(around) - 1
            if name in ("article", "main"):
                article = articles = articles + 1
                if not holder and not aside[furniture]:
                    holder = furniture
    end_block()
    return blocks, around, holder


def _first_pass(text: str, linked: int, article: int) -> bool | None:
    if linked > MOST_LINK_TEXT * len(text):
        return False
    if len(text) < SHORT_CHARS:
        return None
    if article:
        return True
    words = _WORD.findall(text.lower())
    return True if sum(word in STOP_WORDS for word in words) >= LEAST_STOP_WORDS * len(words) else None


def _opened(blocks: list[tuple[str, int, int, int]], labels: list[bool | None], around: list[int], holder: int) -> set[int]:
    """Numbers of the furniture whose own blocks are content after all, and 0 for the page.

    Furniture is opened from the outside in, that around the article first, then the one
    with most text, until something reads like an article. Furniture around the article
    is opened in any case if it holds more than all that stands outside.
    """
    size, good = [0] * len(around), [0] * len(around)
    for (text, linked, furniture, article), label in zip(blocks, labels, strict=True):
        size[furniture] += max(len(text) - linked, 0)
        if label or label is None and article:
            good[furniture] += len(text)
    inner: list[list[int]] = [[] for _ in around]
    for i in range(len(around) - 1, 0, -1):
        size[around[i]] += size[i]
        inner[around[i]].append(i)
    path = set()
    while holder:
        path.add(holder)
        holder = around[holder]
    opened, found = {0}, good[0]
    closed = [(i not in path, -size[i], i) for i in inner[0]]
    heapify(closed)
    while closed and (not found or not closed[0][0] and -closed[0][1] > found):
        *_, i = heappop(closed)
        found += good[i]
        if good[i]:
            opened.add(i)
        for j in inner[i]:
            heappush(closed, (j not in path, -size[j], j))
    return opened


def _second_pass(labels: list[bool | None]) -> list[bool]:
    """Open labels become that of the nearest decided one; of two at the same distance, the good one counts."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    closed, following = [], 0
    for i, label in enumerate(labels):
        if label is None:
            while following < len(decided) and decided[following] < i:
                following += 1
            near = sorted((abs(j - i), not labels[j]) for j in decided[max(0, following - 1) : following + 1])
            label = not near or not near[0][1]
        closed.append(label)
    return closed


def main_text(page: str) -> str:
    """The blocks of the main text, joined by line feeds."""
    blocks, around, holder = _blocks(page)
    labels = [_first_pass(text, linked, article) for text, linked, _, article in blocks]
    opened = _opened(blocks, labels, around, holder)
    members: dict[int, list[int]] = {}
    for i, (_, _, furniture, article) in enumerate(blocks):
        if furniture not in opened:
            labels[i] = False
        elif article:
            members.setdefault(article, []).append(i)
    for own in members.values():
        for i, label in zip(own, _second_pass([labels[i] for i in own]), strict=True):
            labels[i] = label
    return "\n".join(text for (text, *_), good in zip(blocks, _second_pass(labels), strict=True) if good)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): one row for each input row; text is empty where a page has none or is null."""
    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(page) if page else "" for page in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract(spark.read.parquet(table_path(tables_dir, "pages")))
    return texts.selectExpr("page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars")
