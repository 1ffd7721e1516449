"""Parse HTML pages into flattened trees of block elements and text nodes.

Inline markup is merged into the surrounding text, so links and emphasis stay in their sentence.
Malformed HTML is handled much as in browsers: open elements are closed as needed and unmatched end
tags are ignored. Non-rendered content, such as scripts, styles and comments, is skipped.
"""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html import unescape

import numpy as np

# Keywords in tag names, classes, ids and roles, grouped by the page section they indicate.
CUE_WORDS = {
    "content": "article main content post entry story text prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc links",
    "header": "header masthead banner topbar logo",
    "footer": "footer foot contentinfo copyright legal",
    "sidebar": "aside sidebar side widget complementary related recommended popular trending rail",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup overlay disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter button label",
    "comments": "comments comment reply replies respond responses discussion thread reviews",
    "social": "share sharing social follow tags",
    "hidden": "hidden",
}
# Block elements grouped by role. Any other element is treated as inline unless it has a cue.
TAG_KINDS = {
    "text": "",
    "box": "div section center details fieldset address hgroup form menu dialog nav aside",
    "page": "html body",
    "landmark": "article main",
    "margin": "header footer",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "paragraph": "p",
    "excerpt": "blockquote pre figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
}
CUES = {name: 1 << bit for bit, name in enumerate(CUE_WORDS)}
KINDS = {name: index for index, name in enumerate(TAG_KINDS)}
LABEL_ATTRIBUTE = "data-main"

_CUE_BY_WORD = {
    word: CUES[name] for name, words in CUE_WORDS.items() for word in words.split()
}
_KIND_BY_TAG = {
    tag: KINDS[name] for name, tags in TAG_KINDS.items() for tag in tags.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (script|style|title|template|noscript|textarea|select|iframe|svg)
            (?:\s[^<>]*+)?(?<!/)> .*?(?:</\1\s*>|\Z)
          | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
          | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate to eight digits: that is already out of range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_FIELDS = ("parent", "kind", "depth", "cues", "inherited", "suspect", "mark")
_COUNTS = ("chars", "link_chars", "tags", "stops")
_ONE_TAG = (0, 0, 1, 0)


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[int, int | None]:
    """Return the cue bitmask and the label, if any, from an element's attributes."""
    cues, label = 0, None
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _NAME_WORD.findall(value):
                cues |= _CUE_BY_WORD.get(word.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            cues |= CUES["hidden"]
        elif name == LABEL_ATTRIBUTE:
            label = int(value.strip("\"'") != "no")
    return cues, label


class _PageParser:
    """Parses one page and appends a row for each node to the forest's shared lists."""

    def __init__(self, rows: list[tuple], ends: list[int], texts: list[str]):
        self._rows = rows
        self._ends = ends
        self._texts = texts
        self._open = [("", len(rows))]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._add((-1, KINDS["page"], 0, 0, 0, len(rows), 0, *_ONE_TAG))

    def read(self, html: str) -> None:
        parts = _MARKUP.split(
            _DECIMAL_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff"))
        )
        self._pieces.append(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._pieces.append(text)
                self._link_chars += self._in_link and len(text)
        self._flush()
        while self._open:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        self._in_link |= tag == "a"
        cues, label = _parse_attributes(attributes) if attributes else (0, None)
        if self._open_tags["pre"] and tag not in _KIND_BY_TAG:
            # In code blocks, classes such as "comment" and "label" are just syntax highlighting.
            cues &= CUES["hidden"]
        cues |= _CUE_BY_WORD.get(tag, 0)
        if tag not in _KIND_BY_TAG and cues <= CUES["content"] and label is None:
            return
        self._flush()
        while tag in _KIND_BY_TAG and self._open[-1][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        kind = _KIND_BY_TAG.get(tag, KINDS["box"])
        # Ignore cues on <html> and <body>: their classes describe the layout, not a section.
        cues *= kind != KINDS["page"]
        parent = self._open[-1][1]
        _, _, depth, parent_cues, inherited, suspect, parent_label = self._rows[parent][
            : len(_FIELDS)
        ]
        suspect = len(self._rows) if cues > CUES["content"] else suspect
        self._open.append((tag, len(self._rows)))
        self._open_tags[tag] += 1
        label = parent_label if label is None else label
        self._add(
            (
                parent,
                kind,
                depth + 1,
                cues,
                inherited | parent_cues,
                suspect,
                label,
                *_ONE_TAG,
            )
        )

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            self._flush()
            while self._pop() != tag:
                pass
            self._in_link = False
        elif tag in _KIND_BY_TAG or tag == "br":
            self._pieces.append(" ")

    def _flush(self) -> None:
        """Emit any buffered text as a text node and reset the buffer."""
        if not self._pieces:
            return
        if text := " ".join("".join(map(unescape, self._pieces)).split()):
            parent = self._open[-1][1]
            _, _, *parent_fields = self._rows[parent][: len(_FIELDS)]
            link_chars = min(self._link_chars, len(text))
            counts = len(text), link_chars, len(self._pieces) - 1, text.count(".")
            self._add((parent, KINDS["text"], *parent_fields, *counts), text)
        self._pieces, self._link_chars = [], 0

    def _add(self, row: tuple, text: str = "") -> None:
        self._rows.append(row)
        self._ends.append(len(self._rows))
        self._texts.append(text)

    def _pop(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._ends[node] = len(self._rows)
        return tag


class DomForest:
    """DOM nodes of several pages in document order; node ``i``'s subtree is ``[i, ends[i])``.

    ``forest[name]`` returns a column: ``parent`` (-1 for a root), ``kind`` and ``depth``; ``cues``
    and ``inherited`` (cue bitmasks of the node and of its ancestors); ``suspect`` (the nearest
    enclosing element with a boilerplate cue, or else the root); ``mark`` (the training label); and
    the node's own counts of ``chars``, ``link_chars``, ``tags`` and ``stops`` (periods).
    """

    def __init__(self, pages: Iterable[str]):
        rows, ends, self.texts = [], [], []
        for html in pages:
            _PageParser(rows, ends, self.texts).read(html)
        names = _FIELDS + _COUNTS
        self._columns = dict(
            zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T)
        )
        self.ends = np.array(ends, np.int64)
        self.roots = np.flatnonzero(self["parent"] < 0)
        self.pages = np.cumsum(self["parent"] < 0) - 1

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    def __len__(self) -> int:
        return len(self.ends)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]
