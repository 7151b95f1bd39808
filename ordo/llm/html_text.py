"""Extract a web page's main text by a minimum cut between content and boilerplate.

The page becomes a list of text blocks. A small linear classifier scores each
block from its containers, links and wording. The scores are the capacities
between the block and two terminals, content and boilerplate; blocks that
follow each other or share a parent are tied by smoothness edges. The minimum
cut is then the labelling with the least total cost: a short paragraph between
long ones stays, and a lone sentence in a menu goes.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Score of a block per unit of each feature; above 0 speaks for content.
WEIGHTS = {
    "bias": -0.5,
    "in_content": 3.5,
    "in_boilerplate": -9.0,
    "words": 0.06,  # each, up to 40
    "link_share": -3.0,  # this and list_item not in an article, which may list its sources
    "sentence_end": 0.7,
    "heading": 0.3,
    "list_item": -0.5,
}
#: Cost of parting two blocks that follow each other: with one parent, or with different ones.
NEXT_SIBLING, NEXT_OTHER = 0.8, 0.2
#: Cost of parting a block from the last earlier block of its parent, if others lie between.
SAME_PARENT = 0.5

_NAME = r"[a-zA-Z][^\s/>]*+"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)({_NAME})([^>\"']*+(?:\"[^\"]*+\"[^>\"']*+|'[^']*+'[^>\"']*+)*+)>|<(/?)({_NAME})([^>]*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements whose text is not shown as prose.
SKIPPED = frozenset("script style noscript template textarea title svg math iframe object select button canvas audio video head".split())
#: Of these, the ones whose text is not parsed for tags.
RAW = frozenset("script style textarea title iframe".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong "
    "sub sup time tt u var wbr nobr input link meta".split()
)
VOID = frozenset("br hr img input link meta area base col embed source track wbr param".split())
#: Blocks that hold text and end where the next block begins.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 dt dd pre address summary figcaption caption legend".split())
#: An opening tag of these ends an open element of the same name.
REPEATED = frozenset("li td th tr option".split())

CONTENT_ELEMENTS = frozenset("article main".split())
BOILERPLATE_ELEMENTS = frozenset("nav footer aside menu dialog".split())
#: Boilerplate unless an article lies inside, or they lie inside an article.
OUTER_ELEMENTS = frozenset("header form fieldset".split())
CONTENT_WORDS = frozenset("article content post entry story main body".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices notification alert newsletter subscribe subscription signup login popup modal overlay nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar rail widget widgets related recommended recommendations share sharing social footer masthead topbar "
    "toolbar pagination pager copyright disclaimer paywall".split()
)
COMMENT_WORDS = frozenset("comment comments disqus respond replies reply".split())
CONTENT_ROLES = frozenset("main article".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())

#: Elements whose id is often made from their title, whatever that is about.
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())

OPEN, CONTENT, ARTICLE, BOILERPLATE = 0, 1, 2, 3


@dataclass
class Block:
    """A run of text without a block border inside."""

    text: str
    parent: int
    place: int
    tag: str
    linked: int


def _place(tag: str, attributes: str, outer: int) -> int:
    """Whether an element opens content, an article or boilerplate, given what it lies in.

    An id doesn't make boilerplate of a part of an article, nor of a titled part of other content.
    """
    if outer == BOILERPLATE:
        return outer
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip(" /\n") else {}
    style = found.get("style", "").replace(" ", "").lower()
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or "display:none" in style or "visibility:hidden" in style:
        return BOILERPLATE
    role = found.get("role", "").lower()
    named = "" if outer == ARTICLE or (outer == CONTENT and tag in TITLED) else found.get("id", "")
    words = {w.lower() for w in _WORD.findall(f"{found.get('class', '')} {named}")}
    if tag in BOILERPLATE_ELEMENTS or role in BOILERPLATE_ROLES or words & COMMENT_WORDS:
        return BOILERPLATE
    names_content = bool(words & CONTENT_WORDS)
    if words & BOILERPLATE_WORDS and not names_content and tag not in CONTENT_ELEMENTS:
        return BOILERPLATE
    if "article" in (tag, role):
        return ARTICLE
    if tag in CONTENT_ELEMENTS or role in CONTENT_ROLES or (names_content and not words & BOILERPLATE_WORDS):
        return max(outer, CONTENT)
    return outer


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space reduced and character references decoded.

    Tags need not be closed or nested properly. A ``<`` that starts no tag is
    text. An unclosed comment or script runs to the end of the page.
    """
    blocks: list[Block] = []
    stack = [("", 0, OPEN, False)]  # tag, number, place, whether an outer element such as a form
    parts: list[str] = []
    leaf, leaf_place, linked, in_link, numbered, at = "", OPEN, 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                _, parent, place, outer = stack[-1]
                place = BOILERPLATE if leaf_place == BOILERPLATE or (outer and place == OPEN) else place
                blocks.append(Block(text, parent, place, leaf or stack[-1][0], linked))
        linked = 0

    while True:
        found = _TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not found:
            break
        at = found.end()
        name = found[2] or found[5]
        if not name:
            continue
        name, closing = name.lower(), bool(found[1] or found[4])
        if name in SKIPPED and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>" if name in RAW or name != "head" else r"</head\b[^>]*>|(?=<body\b)", re.IGNORECASE).search(page, at)
            at = end.end() if end else (len(page) if name in RAW else at)
            continue
        if name in INLINE:
            if name == "a":
                in_link = not closing
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        in_link = False
        if name in LEAVES:
            leaf = "" if closing else name
            leaf_place = OPEN if closing else _place(name, found[3] or found[6] or "", stack[-1][2])
            continue
        leaf, leaf_place = "", OPEN
        if name in VOID or name in ("html", "body"):
            continue
        if closing or (name in REPEATED and stack[-1][0] == name):
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        if not closing:
            numbered += 1
            _, _, outer_place, outer = stack[-1]
            place = _place(name, found[3] or found[6] or "", outer_place)
            stack.append((name, numbered, place, outer or name in OUTER_ELEMENTS))
    close()
    return blocks


def score(block: Block) -> float:
    """The classifier: how much speaks for content, negative for boilerplate."""
    w = WEIGHTS
    total = w["bias"] + w["words"] * min(40, block.text.count(" ") + 1)
    total += w["in_content"] * (block.place in (CONTENT, ARTICLE)) + w["in_boilerplate"] * (block.place == BOILERPLATE)
    total += w["sentence_end"] * block.text.endswith((".", "!", "?", "…", '."', ".”"))
    total += w["heading"] * (block.tag[:1] == "h" and block.tag[1:].isdigit())
    if block.place == ARTICLE:
        return total
    return total + w["link_share"] * min(1.0, block.linked / len(block.text)) + w["list_item"] * (block.tag == "li")


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels of least cost: true pays ``-score`` where negative, false pays ``score`` where positive.

    Every edge whose ends differ costs its weight. A node whose score outweighs
    all its edges has its label in some minimum; it is settled first and its
    edges are added to its neighbours' scores. Augmenting paths find the
    maximum flow through what remains.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    scores, label = list(scores), [None] * len(scores)
    queue = deque(range(len(scores)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(scores[i]) >= sum(near[i].values()):
            label[i] = scores[i] > 0
            for k, weight in near[i].items():
                scores[k] += weight if label[i] else -weight
                del near[k][i]
                queue.append(k)
            near[i] = {}
    rest = [i for i, known in enumerate(label) if known is None]
    if not rest:
        return label
    source, sink = -1, -2
    room = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
    for i in rest:
        end = (source, i) if scores[i] > 0 else (i, sink)
        room[end[0]][end[1]] = abs(scores[i])
        room[end[1]].setdefault(end[0], 0.0)
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for k, free in room[i].items():
                if free > 1e-9 and k not in came:
                    came[k] = i
                    queue.append(k)
        if sink not in came:
            break
        path, k = [], sink
        while k != source:
            path.append((came[k], k))
            k = came[k]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow
    for i in rest:
        label[i] = i in came
    return label


def main_text(page: str | None) -> str:
    """The blocks labelled as content, one per line; empty if there are none."""
    blocks = text_blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        before = last.get(block.parent)
        if i and before != i - 1:
            edges[i - 1, i] = NEXT_OTHER
        if before is not None:
            edges[before, i] = NEXT_SIBLING if before == i - 1 else SAME_PARENT
        last[block.parent] = i
    return "\n".join(b.text for b, kept in zip(blocks, minimum_cut([score(b) for b in blocks], edges)) if kept)


def extract(page: Column) -> Column:
    """:func:`main_text` for a column of pages; never null."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(page)
