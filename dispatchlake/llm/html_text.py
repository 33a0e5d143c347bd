"""Main text of web pages by tag-path ratios.

A page is read into text blocks, each with its path of tags from the root. Text length,
punctuation and link share are summed per path: the paths of an article hold much punctuated
text in few nodes, those of menus and footers little. The scores of the paths are smoothed
over the neighbouring blocks, the fused score picks the blocks of running text, and the
element that holds most of them is the article. Parts whose class or id says that they lie
beside the article are left out, unless they hold the running text themselves.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only right after an equals sign. Nothing here is ever read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|[^<]+|<",
    re.S,
)
SKIPPED = frozenset("script style noscript template iframe svg canvas object select option button textarea datalist title head nav footer aside dialog".split())
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SAME_LEVEL = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Words in class, id and role that mark parts beside the article. "has-sidebar" and
# "comments-open" tell of such a part elsewhere.
BESIDE = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[_-])(?:ads?|adverts?|advertisement|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?"
    r"|sidebar|side|aside|widget|footer|foot|masthead|site-header|page-header|topbar|toolbar|comments?|respond|disqus|replies|share|sharing|social|related|recommended|pagination|pager|search|login)(?=$|[_-])(?!-(?:open|closed)$)",
    re.I,
)
# An article may mention comments among its classes; a reader's comment starts with the word.
COMMENT = re.compile(r"^comment(?!s?-(?:open|closed)$)", re.I)
READERS = re.compile(r"(?:comments?|respond|disqus|replies)$", re.I)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?、。，]")


class Elements:
    """The block elements of a page in order: tag, parent, and the path of tags as a number.
    Element 0 is the page."""

    def __init__(self) -> None:
        self.tag, self.parent, self.path = [""], [0], [0]
        self._paths: dict[tuple[int, str], int] = {}
        self.last: list[int] = []

    def add(self, tag: str, parent: int) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        self.path.append(self._paths.setdefault((self.path[parent], tag), len(self._paths) + 1))
        return len(self.tag) - 1

    def close(self) -> None:
        """Note the last element inside each one. Those inside have higher numbers."""
        self.last = list(range(len(self.tag)))
        for e in range(len(self.tag) - 1, 0, -1):
            self.last[self.parent[e]] = max(self.last[self.parent[e]], self.last[e])

    def holds(self, element: int, inner: int) -> bool:
        return element <= inner <= self.last[element]

    def up(self, element: int) -> Iterator[int]:
        """The element and those around it, innermost first, without the page."""
        while element:
            yield element
            element = self.parent[element]

    def around(self, blocks: list[Block]) -> set[int]:
        """All elements around the blocks."""
        found: set[int] = set()
        for b in blocks:
            for e in self.up(b.element):
                if e in found:
                    break
                found.add(e)
        return found


@dataclass
class Block:
    """A run of text between block tags: its innermost element, path, text and linked text."""

    element: int
    path: int
    text: str
    linked: int


@dataclass
class Part:
    """Text inside a block, whether it is linked, and the marks of the elements around it."""

    text: str
    linked: bool
    marks: frozenset[str]


def _is_skipped(tag: str, attributes: list[tuple[str, str]], inside: Counter[str]) -> bool:
    """Whether an element never holds text of the article: hidden, a form's control, a menu."""
    if tag in SKIPPED or tag == "header" and not inside["article"] and not inside["main"] or tag == "label" and inside["form"]:
        return True
    return any(
        name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value)
        for name, value in attributes
    )


def _marks(tag: str, attributes: list[tuple[str, str]]) -> set[str]:
    """The names in class, id and role that mark a part beside the article, each up to the word that
    says so. A form is such a part by its tag."""
    if tag in ("html", "body", "main"):
        return set()
    if tag == "form":
        return {tag}
    words = COMMENT if tag == "article" else BESIDE
    names = [n for name, value in attributes if name in ("class", "id", "role") for n in value.lower().split()]
    return {n[: m.end()] for n in names for m in words.finditer(n)}


def _page_parts(html: str) -> tuple[Elements, list[tuple[int, list[Part]]]]:
    """The page's elements, and for each text block in order its innermost element and its parts."""
    # Open tags: (tag, block element, skipped, marks of it and the elements around it).
    stack: list[tuple[str, int, bool, frozenset[str]]] = [("", 0, False, frozenset())]
    elements, blocks, parts, inside = Elements(), [], [], Counter()

    def close_block() -> None:
        if any(not p.text.isspace() for p in parts):
            blocks.append((stack[-1][1], parts.copy()))
        parts.clear()

    def close_from(k: int) -> None:
        inside.subtract(e[0] for e in stack[k:])
        del stack[k:]

    at, last_tag = 0, html.rfind(">")
    while at < len(html):
        if at > last_tag:
            # No tag ends here any more, so the rest is text up to an open comment.
            if not stack[-1][2]:
                parts.append(Part(html[at:].split("<!--")[0], any(e[0] == "a" for e in stack[-4:]), stack[-1][3]))
            break
        m = TOKEN.match(html, at)
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            if not m[0].startswith(("<!", "<?")) and not stack[-1][2]:
                parts.append(Part(m[0], any(e[0] == "a" for e in stack[-4:]), stack[-1][3]))
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(Part(" ", False, frozenset()))
        if m[1]:
            if inside[tag] > 0:
                close_from(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        # A new block element ends what it cannot stand in.
        closed = ("p",) if tag in ENDS_PARAGRAPH else SAME_LEVEL.get(tag, ())
        if any(inside[c] > 0 for c in closed):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in closed:
                    close_from(k)
                elif stack[k][0] in INLINE:
                    continue
                break
        if tag in VOID or m[3].endswith("/") and tag not in ENDS_PARAGRAPH:
            continue
        attributes = [(name.lower(), value.strip("\"'")) for name, value in ATTRIBUTE.findall(m[3])]
        _, around, skipped, marks = stack[-1]
        skipped = skipped or _is_skipped(tag, attributes, inside)
        element = around if tag in INLINE else elements.add(tag, around)
        stack.append((tag, element, skipped, marks | _marks(tag, attributes) if attributes or tag == "form" else marks))
        inside[tag] += 1
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(html, at)
            at = end.start() if end else len(html)
    close_block()
    elements.close()
    return elements, blocks


def _joined(elements: Elements, element: int, parts: list[Part]) -> Block:
    text = " ".join(unescape("".join(p.text for p in parts)).split())
    return Block(element, elements.path[element], text, sum(len(p.text) for p in parts if p.linked))


def _layout_marks(elements: Elements, page: list[tuple[int, list[Part]]]) -> set[str]:
    """The marks that do not tell what lies beside the article here, because the elements with
    them hold the page's running text."""
    around = [frozenset.intersection(*(p.marks for p in parts if not p.text.isspace())) for _, parts in page]
    seen: dict[str, int] = {}
    for i, found in enumerate(around):
        for mark in found:
            seen.setdefault(mark, i)
    marks = sorted(seen, key=lambda mark: (bool(READERS.search(mark)), seen[mark], mark))
    if not marks:
        return set()
    blocks = [_joined(elements, *b) for b in page]
    scores = path_scores(blocks)
    threshold = sum(scores) / len(scores) * 0.2
    running = [(b, m, len(b.text) - min(b.linked, len(b.text))) for b, m, score in zip(blocks, around, scores) if score >= threshold]
    # What readers wrote does not count against the article, however long it is.
    written = [r for r in running if not any(READERS.search(m) for m in r[1])]
    held: dict[str, int] = defaultdict(int)
    for _, found, size in running:
        for mark in found:
            held[mark] += size
    layout, total = set(), sum(r[2] for r in written)
    for mark in marks:
        readers = bool(READERS.search(mark))
        own = running if readers else written
        if 2 * held[mark] <= total:
            continue
        inside, outside = [r for r in own if mark in r[1]], [r for r in own if r[1] <= layout]
        size, rest = sum(r[2] for r in inside), sum(r[2] for r in outside)
        if 2 * size <= sum(r[2] for r in own) or readers and rest:
            continue
        # Another article on the page, or much text and no title in here: the mark is right.
        others = elements.around([r[0] for r in outside]) - elements.around([r[0] for r in inside])
        apart = any(elements.tag[e] in ("article", "main") for e in others)
        titled = any(mark in m and elements.tag[b.element] == "h1" for b, m in zip(blocks, around))
        if not apart and size >= (0.5 if titled else 0.9) * (size + rest):
            layout.add(mark)
    return layout


def text_blocks(html: str) -> tuple[Elements, list[Block]]:
    """The page's elements and its text blocks in order, without the parts that tags or attributes
    mark as lying beside the article."""
    elements, page = _page_parts(html)
    layout = _layout_marks(elements, page)
    blocks = [_joined(elements, element, [p for p in parts if p.marks <= layout]) for element, parts in page]
    return elements, [b for b in blocks if b.text]


def path_scores(blocks: list[Block]) -> list[float]:
    """Score of each block by its path, smoothed over the neighbours."""
    raw = _own_scores(blocks)
    return [(raw[max(0, i - 1)] + 2 * r + raw[min(len(raw) - 1, i + 1)]) / 4 for i, r in enumerate(raw)]


def _own_scores(blocks: list[Block]) -> list[float]:
    """Fused score of each block: unlinked text per node of its path, times punctuation per node."""
    length, marks, nodes = defaultdict(float), defaultdict(float), defaultdict(int)
    for b in blocks:
        length[b.path] += max(0, len(b.text) - b.linked)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        nodes[b.path] += 1
    return [length[b.path] / nodes[b.path] * (0.1 + marks[b.path] / nodes[b.path]) for b in blocks]


def _whole_article(elements: Elements, blocks: list[Block], element: int, scores: list[float], threshold: float) -> list[Block]:
    """The blocks of the article around the element with most running text: those of the
    ``article`` or ``main`` it lies in, or else of the outermost element that adds running text
    or only headings. Links that such an element adds outside paragraphs and headings are menus."""
    for marked in ("article", "main"):
        for e in elements.up(element):
            if elements.tag[e] == marked:
                return [b for b in blocks if elements.holds(e, b.element)]
    core, own = element, _own_scores(blocks)
    held = [i for i, b in enumerate(blocks) if elements.holds(core, b.element)]
    first, end, headings = held[0], held[-1] + 1, True
    for parent in elements.up(elements.parent[core]):
        # The blocks of an element follow each other, so each one is looked at once.
        added = []
        while first and elements.holds(parent, blocks[first - 1].element):
            first -= 1
            added.append(first)
        while end < len(blocks) and elements.holds(parent, blocks[end].element):
            added.append(end)
            end += 1
        headings = headings and all(elements.tag[blocks[i].element] in HEADINGS for i in added)
        running = False
        for i in added:
            b = blocks[i]
            inner = elements.parent[b.element] if elements.tag[b.element] == "p" else b.element
            # The score of a short paragraph right beside the text column rests on its neighbours.
            beside = scores[i] >= threshold and parent in (inner, b.element) and PUNCTUATION.search(b.text)
            running = running or 2 * b.linked < len(b.text) and (own[i] >= threshold or bool(beside))
        if running or headings:
            element, headings = parent, True
    prose = HEADINGS | {"p"}
    return [
        b for b in blocks
        if elements.holds(core, b.element) or elements.holds(element, b.element) and (2 * b.linked < len(b.text) or elements.tag[b.element] in prose)
    ]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, separated by an empty line; empty if there is none."""
    elements, blocks = text_blocks(html or "")
    if not blocks:
        return ""
    scores = path_scores(blocks)
    threshold = sum(scores) / len(scores) * 0.2
    weight: dict[int, int] = defaultdict(int)
    for b, score in zip(blocks, scores):
        if score >= threshold:
            weight[b.element] += len(b.text) - min(b.linked, len(b.text))
    for e in range(len(elements.tag) - 1, 0, -1):
        if e in weight:
            weight[elements.parent[e]] += weight[e]
    # The innermost element that holds nearly all running text is the article.
    most = max(weight.values(), default=0)
    article = max((e for e, w in weight.items() if w >= 0.9 * most), default=0)
    if article and all(b.element == article for b in blocks if elements.holds(article, b.element)):
        # A single paragraph: its siblings, such as the heading, belong to it.
        article = elements.parent[article]
    if article:
        blocks = _whole_article(elements, blocks, article, scores, threshold)
    return "\n\n".join(b.text for b in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars, its length in code points.

    White space inside a block becomes one space and character references are decoded. A null
    or empty page has an empty text; repeated rows are returned each.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(html) for html in pages], dtype=object)

    found = pages.select("page_id", "url", F.pandas_udf(extract, "string")("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
