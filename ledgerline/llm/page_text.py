"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks.  A classifier trained on pages that mark their
parts gives each block a cost for being called content and one for
boilerplate; these are the capacities to the two terminals.  Blocks next to
each other, the more so the closer they sit in the document tree, are joined
by smoothness edges.  The minimum cut is the cheapest labelling of the page.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict, deque
from typing import Generator, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 2000  # most pages that the classifier is fitted on
SMOOTHNESS = 0.5

# A comment, a tag (slash, name, attributes) or a declaration.  A quote opens a
# value only behind an equals sign.  Nothing is read twice within a match.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
                    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|(?![\"'])[^\s>]*+))*+)>|<[!?/][^>]*+>", re.S)
# The same where a quote is left open to the end of the page.
_PLAIN_TOKEN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_SPACE = re.compile(r"\s+")

# Elements whose text is never shown as part of a page.  Those in ``RAW`` hold
# text only and, if never closed, take the rest of the page.
RAW = {"script", "style", "textarea", "title", "iframe"}
UNSEEN = RAW | {"noscript", "template", "select", "svg", "math", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "br", "img", "wbr", "input"}
# Elements that end an open element of the same group.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
FRAME = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
STORY = {"article", "main"}
# Words in class, id and role that name page furniture or the article.
FRAME_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|footer|gdpr|"
    r"login|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|search|share|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Names of parts that hold articles of their own beside the page's.
APART_WORDS = re.compile(r"(?:^|\s)(?:comments?|related)(?:$|[\s_-])", re.I)
STORY_WORDS = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)


class Place(NamedTuple):
    """An element of the document tree, linked to the one around it."""
    parent: Place | None
    depth: int


class Block(NamedTuple):
    text: str
    place: Place
    frame: bool
    story: bool
    features: tuple[float, ...]


class Open(NamedTuple):
    """An open element.  ``doubt`` numbers the nearest element around its text
    that is furniture unless it wraps the page; 0 is none."""
    tag: str
    place: Place
    frame: bool
    story: bool
    doubt: int


def tags(page: str) -> Generator[tuple[str, re.Match | None], int | None, None]:
    """Text pieces of a page, each with the tag or comment behind it.

    The caller may send back where to go on reading.

    Every character is read a bounded number of times.  Where an attribute's
    quote is never closed, the rest of the page is read without regard to quotes.
    """
    at, token, last = 0, _TOKEN, page.rfind(">")
    while (start := page.find("<", at)) >= 0 and (start < last or page.startswith("<!--", start)):
        m = token.match(page, start)
        if m is None and token is _TOKEN and page[start + 1:start + 2].isalpha():
            token = _PLAIN_TOKEN
            m = token.match(page, start)
        if m is None:
            yield page[at:start + 1], None
            at = start + 1
        else:
            text, at = page[at:start], m.end()
            skip = yield text, m
            at = max(at, skip or 0)
    yield page[at:], None


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, white space collapsed and trimmed.

    Forms and elements with a furniture word in their names can also wrap the
    whole page.  They do if they enclose its first article or main element
    or, where it has neither, over half of its text; then they are no furniture.
    """
    out: list[tuple[Block, int]] = []
    top = Open("", Place(None, 0), False, False, 0)
    stack, opened = [top], defaultdict(int)
    outer = [0]  # the next doubtful element around each one, by number
    wrappers: set[int] = set()
    met: set[str] = set()
    endless: set[str] = set()
    text: list[str] = []
    linked = 0
    where, heading, item = top, False, False

    def flush() -> None:
        nonlocal linked
        body = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if body:
            words = body.count(" ") + 1
            out.append((Block(body, where.place, where.frame, where.story, (
                1.0, float(where.frame), float(where.story and not where.frame), math.log1p(words), min(1.0, linked / len(body)),
                float(body[-1] in ".!?…:;\"”"), float(heading), float(item))), where.doubt))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked, where, heading, item
        if piece:
            if not text:
                where, heading, item = stack[-1], opened["h1"] + opened["h2"] + opened["h3"] > 0, opened["li"] > 0
            text.append(piece)
            if opened["a"]:
                linked += len(piece)

    def close(k: int) -> None:
        for e in stack[k:]:
            opened[e.tag] -= 1
        del stack[k:]

    pieces = tags(page)
    skip = None
    while True:
        try:
            piece, m = pieces.send(skip)
        except StopIteration:
            break
        skip = None
        add(piece)
        if m is None or not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            flush()
        elif tag == "br":
            add(" ")
        if m[1]:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, -1, -1) if stack[k].tag == tag))
        elif tag in UNSEEN:
            if tag in ("svg", "math") and m[3].endswith("/"):
                continue
            end = None if tag in endless else re.compile(rf"</{tag}\s*>", re.I).search(page, m.end())
            if end:
                skip = end.end()
            else:
                endless.add(tag)
                skip = len(page) if tag in RAW else None
        elif tag not in VOID:
            for k in range(len(stack) - 1, 0, -1) if tag in SIBLINGS else ():
                if stack[k].tag in SIBLINGS[tag]:
                    close(k)
                    break
                if stack[k].tag not in INLINE and stack[k].tag not in ("td", "th"):
                    break
            _, place, frame, story, doubt = stack[-1]
            names = " ".join(filter(None, (g for n in _NAMES.findall(m[3]) for g in n)))
            if tag in STORY or (names and STORY_WORDS.search(names)):
                story = True
            if tag not in ("html", "body"):
                named = bool(names and FRAME_WORDS.search(names))
                # Articles carry their topics as names, so a furniture word says nothing about them.
                if (tag in FRAME - {"form"} or (tag == "header" and not story) or _HIDDEN.search(m[3])
                        or (named and APART_WORDS.search(names))):
                    frame = True
                elif tag == "form" or (named and tag not in STORY):
                    outer.append(doubt)
                    doubt = len(outer) - 1
            if tag in STORY and tag not in met and not frame:
                met.add(tag)
                around = doubt
                while around and around not in wrappers:
                    wrappers.add(around)
                    around = outer[around]
            stack.append(Open(tag, place if tag in INLINE else Place(place, place.depth + 1), frame, story, doubt))
            opened[tag] += 1
    flush()
    if not met:
        sizes = [0] * len(outer)
        for block, doubt in out:
            sizes[doubt] += len(block.text)
        half = sum(sizes) / 2
        for k in range(len(outer) - 1, 0, -1):
            if sizes[k] > half:
                wrappers.add(k)
            sizes[outer[k]] += sizes[k]
    framed = [False]
    for k in range(1, len(outer)):
        framed.append(framed[outer[k]] or k not in wrappers)
    return [_framed(block) if framed[doubt] else block for block, doubt in out]


def _framed(block: Block) -> Block:
    """The block as part of page furniture."""
    return block._replace(frame=True, features=(block.features[0], 1.0, 0.0, *block.features[3:]))


def steps_between(a: Place, b: Place) -> int:
    """Edges between two elements of the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


# What the weights are before any page is seen, in the order of the features.
PRIOR = np.array([-1.0, -8.0, 8.0, 0.5, -3.0, 0.5, 0.5, -0.5])


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps, held near the prior weights."""
    w = PRIOR.copy()
    for _ in range(steps if len(labels) else 0):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        grad = features.T @ (p - labels) + (w - PRIOR)
        w -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + np.eye(len(w)), grad)
    return w


def train(pages: DataFrame, limit: int = TRAINING_PAGES) -> np.ndarray:
    """Fit the classifier on at most ``limit`` pages.

    Blocks inside an article or main element are examples of content, blocks
    inside page furniture of boilerplate.  Each counts twice, once without its
    markup features, so that pages without such markup are judged by the rest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(list(b.features), float(not b.frame)) for v in batch.column(0) for b in blocks(v.as_py() or "")
                    if b.frame or b.story]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.float64())),
                                              pa.array([r[1] for r in rows], pa.float64())], ["x", "y"])

    # The ids are chosen first, so that no page is sorted.
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(limit).collect()
    sample = pages.where(F.col("page_id").isin([r.page_id for r in chosen])).select("html")
    rows = sample.mapInArrow(run, "x array<double>, y double").groupBy("x", "y").count().toPandas()
    if rows.empty:
        return PRIOR
    x, y = np.array(rows["x"].tolist()), rows["y"].to_numpy()
    bare = x.copy()
    bare[:, 1:3] = 0
    return fit(np.concatenate([x, bare]), np.concatenate([y, y]))


def cut(lean: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: True where a block stays on the content side.

    ``lean`` is each block's boilerplate cost less its content cost, which is
    what remains after the flow straight through the block.  Flow from blocks
    leaning to content augments towards the others until no path is left.
    """
    room: list[dict[int, float]] = [{} for _ in lean]
    for a, b, w in edges:
        room[a][b] = room[a].get(b, 0) + w
        room[b][a] = room[b].get(a, 0) + w
    left = list(lean)
    # Blocks that no path leads out of; no later path passes through them either.
    closed: set[int] = set()
    for source in range(len(left)):
        while left[source] > 1e-12 and source not in closed:
            came, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                a = queue.popleft()
                for b, w in room[a].items():
                    if w > 1e-12 and b not in came and b not in closed:
                        came[b] = a
                        if left[b] < -1e-12:
                            sink = b
                            break
                        queue.append(b)
            if sink < 0:
                closed.update(came)
                break
            flow, b = min(left[source], -left[sink]), sink
            while b != source:
                flow = min(flow, room[came[b]][b])
                b = came[b]
            b = sink
            while b != source:
                room[came[b]][b] -= flow
                room[b][came[b]] += flow
                b = came[b]
            left[source] -= flow
            left[sink] += flow
    reached = {k for k, v in enumerate(left) if v > 1e-12}
    queue = deque(reached)
    while queue:
        for b, w in room[queue.popleft()].items():
            if w > 1e-12 and b not in reached:
                reached.add(b)
                queue.append(b)
    return [k in reached for k in range(len(lean))]


def main_text(page: str, weights: np.ndarray) -> str:
    """Content blocks of a page, joined by line feeds."""
    found = blocks(page)
    if not found:
        return ""
    lean = (np.array([b.features for b in found]) @ weights).tolist()
    edges = [(k - 1, k, SMOOTHNESS / (1 + steps_between(found[k - 1].place, found[k].place))) for k in range(1, len(found))]
    return "\n".join(b.text for b, keep in zip(found, cut(lean, edges)) if keep)


def extract(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page, or one without content, has an empty text.
    """
    w = train(pages) if weights is None else weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(v.as_py() or "", w) for v in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
