"""Main text of web pages by wrappers inferred per host.

A host's pages come from one template. Aligning their streams of elements and
texts, page after page, gives the host's wrapper, a regular expression without
alternatives: texts that differ become slots, elements that some pages lack
become optional, and runs of like elements become repeated groups. Each page is
then aligned with its wrapper. What is the same on every page is the template's;
what varies, and is neither labelled nor built as something beside the article,
is the page's text.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.texts import read_table, scan_texts
from feedflow.session import shared_dir

# A comment, an element whose content is no markup, or a tag. Text is what lies between.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<[a-zA-Z/!?](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|<[a-zA-Z/!?][^>]*>""", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# An element that ends when one of the same kind, or for a paragraph any block, begins.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HOLDERS = {"article", "aside", "blockquote", "body", "div", "dl", "footer", "header", "main", "nav", "ol", "section",
           "table", "ul"}
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "head", "menu", "dialog"}
# Words that mark an aside wherever they stand in a label.
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
               "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
               "sidebar", "sponsored", "toolbar"}
# Words that do so as a whole label; "related-work" or "share-prices" may also be part of an article.
ASIDE_LABELS = {"banner", "consent", "copyright", "modal", "promo", "related", "reply", "respond", "share", "social",
                "subscribe"}
DEEPEST = 40    # elements nested more deeply count as text of those around them
WIDEST = 64     # parts that a wrapper keeps of one element; the rarest go, and pages that have them are judged without
NO_TEXT, VARIES = 0, -1
# Columns beside a table's own.
HOST, WRAPPER = "page host", "host wrapper"


@dataclass(slots=True)
class Element:
    """An element of a page that can hold its article or a part of it."""
    tag: str
    name: str = ""
    depth: int = 0
    doubtful: bool = False
    own: list[str] = field(default_factory=list)
    parts: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0


class Part(NamedTuple):
    """An element of a wrapper: its name, ``?`` if optional or ``+`` if repeated, the pages that have it, and digests
    of its own text and of all text in it, or ``VARIES``."""
    name: str
    sign: str
    pages: int
    own: int
    whole: int
    parts: tuple[Part, ...]


@lru_cache(maxsize=65536)
def judge(tag: str, labels: str) -> tuple[bool, bool]:
    """Whether an element is about the page and not part of the article, and whether that is in doubt."""
    if tag in ("html", "body", "article", "main"):
        return False, False
    words = re.split(r"[^a-z]+", labels)
    aside = tag in ASIDE_TAGS or not ASIDE_WORDS.isdisjoint(words) or not ASIDE_LABELS.isdisjoint(labels.split())
    return aside, not aside and not ASIDE_LABELS.isdisjoint(words)


def read_page(page: str) -> tuple[list[Element], list[tuple[str, int, bool]]]:
    """The elements outside asides, and their texts as ``(text, element, begins a block)``.

    Missing end tags are supplied: paragraphs and list items end where the next begins.
    """
    elements, texts = [Element("")], []
    opened = [("", 0, False)]    # tags, the elements that hold their texts (-1 in an aside), and whether in a link
    block, at = True, 0
    for m in [*MARKUP.finditer(page), None]:
        text = page[at:m.start() if m else len(page)]
        _, holder, linked = opened[-1]
        if holder >= 0 and text.strip():
            texts.append((text, holder, block))
            element = elements[holder]
            element.own.append(text)
            element.chars += len(text)
            element.linked += linked * len(text)
            block = False
        elif holder >= 0 and text and not block:
            texts.append((" ", holder, False))
        at = m.end() if m else at
        if m is None or m[1] or not (tag := TAG.match(m[0])):
            continue
        name = tag[2].lower()
        block = block or name not in INLINE
        if name == "br" and holder >= 0:
            texts.append((" ", holder, False))
        if tag[1]:
            for i in range(len(opened) - 1, 0, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    break
                if name in INLINE and opened[i][0] in HOLDERS:
                    break
        elif name not in VOID:
            for i in range(len(opened) - 1, 0, -1):
                if opened[i][0] == name and name in SELF_ENDING or opened[i][0] == "p" and name not in INLINE:
                    del opened[i:]
                    break
                if opened[i][0] in HOLDERS:
                    break
            _, holder, linked = opened[-1]
            if holder >= 0:
                labels = " ".join(x for g in LABEL.findall(m[0]) for x in g if x).lower()
                aside, doubtful = judge(name, labels)
                if aside or name == "header" and all(o[0] != "article" for o in opened):
                    holder = -1
                elif (name in HOLDERS or doubtful) and elements[holder].depth < DEEPEST:
                    elements[holder].parts.append(len(elements))
                    label = re.sub(r"[\d\s]+", " ", f"{name} {labels}").strip()
                    elements.append(Element(name, label, elements[holder].depth + 1, doubtful))
                    holder = len(elements) - 1
            opened.append((name, holder, linked or name == "a"))
    return elements, texts


def outline(elements: list[Element]) -> list[Part]:
    """Each element as a wrapper of this page alone; adds up their characters."""
    parts: list = [None] * len(elements)
    for i in range(len(elements) - 1, -1, -1):
        e = elements[i]
        own = zlib.crc32(" ".join(" ".join(e.own).split()).encode()) + 1 if e.own else NO_TEXT
        inside = tuple(parts[p] for p in e.parts)
        texts = [p.whole for p in inside if p.whole]
        parts[i] = Part(e.name, "", 1, own, zlib.crc32(repr((own, texts)).encode()) + 1 if own or texts else NO_TEXT, inside)
        e.chars += sum(elements[p].chars for p in e.parts)
        e.linked += sum(elements[p].linked for p in e.parts)
    return parts


def in_order(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """The longest series of places at which two sequences without repeats agree in the same order."""
    places = {x: j for j, x in enumerate(b)}
    ends: list[int] = []
    series: list[tuple] = []    # for each length, the series that ends earliest in b, linked backwards
    for i, x in enumerate(a):
        if (j := places.get(x)) is not None:
            n = bisect_left(ends, j)
            ends[n:n + 1] = [j]
            series[n:n + 1] = [(i, j, series[n - 1] if n else None)]
    found, last = [], series[-1] if series else None
    while last:
        found.append(last[:2])
        last = last[2]
    return found[::-1]


def match(a: Sequence[Part], b: Sequence[Part]) -> list[tuple[int | None, int | None]]:
    """Pairs the parts of two elements in order; those without a partner stand alone.

    Parts with a text that each side has once hold the alignment; between them, names decide.
    """
    def texts(parts: Sequence[Part], side: str) -> list:
        keys = [(p.name, p.whole) for p in parts]
        count = Counter(keys)
        return [k if k[1] > 0 and count[k] == 1 else (side, i) for i, k in enumerate(keys)]

    def names(parts: Sequence[Part]) -> list:
        seen: Counter = Counter()
        for p in parts:
            seen[p.name] += 1
        keys = []
        for p in reversed(parts):
            keys.append((p.name, seen[p.name]))
            seen[p.name] -= 1
        return keys[::-1]

    pairs = []
    i = j = 0
    for x, y in [*in_order(texts(a, "a"), texts(b, "b")), (len(a), len(b))]:
        pairs += [(i + k, j + n) for k, n in in_order(names(a[i:x]), names(b[j:y]))]
        pairs.append((x, y))
        i, j = x + 1, y + 1
    matched: list[tuple[int | None, int | None]] = []
    i = j = 0
    for x, y in pairs:
        matched += [(k, None) for k in range(i, x)] + [(None, n) for n in range(j, y)]
        if x < len(a):
            matched.append((x, y))
        i, j = x + 1, y + 1
    return matched


def align(a: Part, b: Part) -> Part:
    """The wrapper of two wrappers: texts that differ become slots, parts that one lacks optional or repeated."""
    parts: list[Part] = []
    for i, j in match(a.parts, b.parts):
        if i is not None and j is not None:
            parts.append(align(a.parts[i], b.parts[j]))
            continue
        part = a.parts[i] if j is None else b.parts[j]
        last = parts[-1] if parts else None
        if last and last.name == part.name and last.whole == VARIES and (part.whole == VARIES or part.pages == 1):
            parts[-1] = align(last, part)._replace(sign="+", pages=max(last.pages, part.pages))
        else:
            parts.append(part._replace(sign=part.sign or "?"))
    if len(parts) > WIDEST:
        common = sorted(range(len(parts)), key=lambda i: -parts[i].pages)[:WIDEST]
        parts = [parts[i] for i in sorted(common)]
    return Part(a.name, max(a.sign, b.sign, key=("", "?", "+").index), a.pages + b.pages,
                a.own if a.own == b.own else VARIES, a.whole if a.whole == b.whole else VARIES, tuple(parts))


def expression(wrapper: Part) -> str:
    """A wrapper as a regular expression over tags, with ``#`` for texts that vary and ``=`` for fixed ones."""
    tag = wrapper.name.partition(" ")[0]
    text = {NO_TEXT: "", VARIES: "#"}.get(wrapper.own, "=") + "".join(map(expression, wrapper.parts))
    text = f"<{wrapper.name}>{text}</{tag}>" if tag else text
    return f"({text}){wrapper.sign}" if wrapper.sign else text


def merge(wrappers: list[str]) -> Part:
    """One wrapper of several, given as JSON."""
    merged = load(wrappers[0])
    for w in wrappers[1:]:
        merged = align(merged, load(w))
    return merged


def load(wrapper: str) -> Part:
    def part(values: list) -> Part:
        return Part(*values[:-1], tuple(map(part, values[-1])))

    return part(json.loads(wrapper))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (JSON) and ``expression`` of each host with pages that differ.

    Equal pages count once in a task. Each task first aligns the pages that it
    holds of a host, so that what meets per host is one wrapper for each task.
    """
    def partly(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, Part] = {}
        seen = set()
        for frame in frames:
            for host, page in zip(frame["host"], frame["page"], strict=True):
                if (key := (host, hash(page))) not in seen:
                    seen.add(key)
                    wrappers[host] = align(wrappers[host], load(page)) if host in wrappers else load(page)
        yield pd.DataFrame({"host": list(wrappers), "page": [json.dumps(w) for w in wrappers.values()]}, dtype=object)

    def whole(frame: pd.DataFrame) -> pd.DataFrame:
        wrapper = merge(sorted(set(frame["page"])))
        row = {"host": frame["host"].iloc[0], "wrapper": json.dumps(wrapper), "expression": expression(wrapper)}
        return pd.DataFrame([row] if wrapper.whole == VARIES else [], columns=list(row), dtype=object)

    def outlines(texts: list[bytes | None]) -> list:
        return [[json.dumps(outline(read_page((t or b"").decode())[0])[0]) for t in texts]]

    return (scan_texts(pages.select("host", "html"), outlines, "page string", text="html")
            .mapInPandas(partly, "host string, page string")
            .groupBy("host").applyInPandas(whole, "host string, wrapper string, expression string"))


@lru_cache(maxsize=1024)
def known_wrapper(wrapper: str) -> tuple[Part, str, bool]:
    """A wrapper, the tag that holds its articles (``article``, ``main`` or none), and whether their text varies."""
    root = load(wrapper)
    found, todo = set(), [root]
    while todo:
        part = todo.pop()
        found.add((part.name.partition(" ")[0], part.whole == VARIES, part.whole != NO_TEXT))
        todo += part.parts
    for varies in (True, False):
        for tag in ("article", "main"):
            if (tag, varies, True) in found:
                return root, tag, varies
    return root, "", False


def article_elements(elements: list[Element], wrapper: str | None) -> set[int]:
    """The elements whose own text belongs to the article.

    Outside ``article`` or ``main``, texts that most pages of the host share are
    the template's, and an element of links beside no text of its own is a menu.
    Inside, only parts with a doubtful label go, if they are either of these.
    """
    parts = outline(elements)
    root, tag, varies = known_wrapper(wrapper) if wrapper else (None, "", False)
    tags = {e.tag for e in elements if e.chars}
    if tag not in tags:
        tag, varies = next((t for t in ("article", "main") if t in tags), ""), False

    def shared(pattern: Part, text: int) -> bool:
        return text > 0 and 1 < pattern.pages and root.pages <= 2 * pattern.pages

    kept = set()
    todo: list[tuple[int, Part | None, bool]] = [(0, root, not tag)]
    while todo:
        i, pattern, inside = todo.pop()
        element = elements[i]
        if inside and (tag or pattern is None or not shared(pattern, pattern.own)):
            kept.add(i)
        partners = dict(match(parts[i].parts, pattern.parts)) if pattern else {}
        for k, p in enumerate(element.parts):
            part = elements[p]
            partner = pattern.parts[partners[k]] if partners.get(k) is not None else None
            fixed = partner is not None and shared(partner, partner.whole)
            menu = part.chars < 2 * part.linked
            if inside and (part.doubtful or not tag and not element.own) and menu or fixed and (
                    part.doubtful or not tag or varies and part.tag == tag and not inside):
                continue
            todo.append((p, partner, inside or part.tag == tag))
    return kept


def article_text(page: str, wrapper: str | None) -> str:
    """A page's main text, one line per block."""
    elements, texts = read_page(page)
    kept = article_elements(elements, wrapper)
    blocks: list[list[str]] = []
    for text, element, new in texts:
        if element in kept:
            if new or not blocks:
                blocks.append([])
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def extract_main_text(pages: DataFrame, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Adds ``text``, the article of each page, to ``url`` and other columns; ``html`` goes.

    Wrappers of up to ``broadcast_bytes`` in all go to every executor; more of
    them meet their pages by a shuffle. Pages without a host share one wrapper,
    and a page that is its host's only one is judged by its own tags and labels.
    Null and empty pages have an empty text; repeated rows stay, each with its text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    pages = pages.drop("text").withColumn(HOST, host)
    shared_dir(pages.sparkSession)  # checkpoints go there
    wrappers = infer_wrappers(pages.select(F.col(HOST).alias("host"), "html")).select(
        F.col("host").alias(HOST), F.col("wrapper").alias(WRAPPER)).checkpoint()
    size = wrappers.agg(F.sum(F.length(WRAPPER) + F.length(HOST))).first()[0] or 0
    joined = pages.join(F.broadcast(wrappers) if size <= broadcast_bytes else wrappers, HOST, "left").drop(HOST)

    def scan(texts: list[bytes | None], wrappers: list[str | None]) -> list:
        return [[article_text((t or b"").decode(), w) for t, w in zip(texts, wrappers, strict=True)]]

    return scan_texts(joined, scan, "text string", text="html", beside=(WRAPPER,))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
