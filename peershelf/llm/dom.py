"""Parse HTML pages into block-level DOM trees and compute numeric features for each node.

Each block element is a node, as is each text run between block elements. Inline markup only contributes to its
enclosing run, so a sentence is kept or dropped whole. Content that a browser would not render, such as scripts,
styles and hidden elements, yields no text.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# In training pages, this attribute labels an element's text as main text ("1") or boilerplate ("0").
LABEL_ATTRIBUTE = "data-main"

# Matches comments, raw text elements, tags and declarations. Each also matches when truncated by the end of the
# page, so no markup is ever scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python's int() rejects strings with thousands of digits. Stripping leading zeros and truncating to eight digits
# is safe because any eight-digit value already exceeds the largest code point.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by how the tree builder handles them.
_IGNORED_TAGS = frozenset("html head body".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q ruby s samp small span strike "
    "strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Tag names and attribute tokens that indicate an element's role. Each kind is one bit in a node's hint bitmask.
HINT_WORDS = {
    "content": "article articlebody body content entry hentry main post prose story",
    "header": "banner header masthead topbar",
    "comment": "comment commentlist comments disqus replies reply respond",
    "form": "button fieldset form login newsletter signup subscribe",
    "side": "aside complementary recommended related sidebar teaser trending widget",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination share sharing tags toolbar",
    "footer": "byline colophon contentinfo copyright footer meta",
    "notice": "consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts promo sponsor sponsored",
}
# Ambiguous tokens that can indicate the same roles but are just as likely to describe an article's topic.
WEAK_HINT_WORDS = {
    "header": "head",
    "comment": "discussion feedback responses thread",
    "form": "label search",
    "side": "popular rail side",
    "menu": "links social",
    "footer": "foot legal",
    "notice": "alert",
    "advert": "promotion",
}
# Tokens that only describe an element's position or layout.
LAYOUT_WORDS = (
    "area bar block bottom box buttons col column container desktop global inline inner item left list mobile module "
    "outer page panel posts primary right row secondary section site slot stories text top unit wrap wrapper"
).split()
_KIND_TO_BIT = {kind: 1 << bit for bit, kind in enumerate(HINT_WORDS)}
_HINT_WORD_TO_BIT = {
    word: _KIND_TO_BIT[kind]
    for kind, words in HINT_WORDS.items()
    for word in words.split()
}
_MENTION_WORD_TO_BIT = _HINT_WORD_TO_BIT | {
    word: _KIND_TO_BIT[kind]
    for kind, words in WEAK_HINT_WORDS.items()
    for word in words.split()
}
_KNOWN_WORDS = frozenset([*_MENTION_WORD_TO_BIT, *LAYOUT_WORDS])
_CONTENT_BIT = _KIND_TO_BIT["content"]
_HINT_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
# Elements whose id is usually an anchor slug generated from their text.
_ANCHOR_TARGET_TAGS = _HEADING_TAGS | {"section"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tag groups, numbered from 1 and stored as a node's `shape`. All other elements are in group 0.
_TAG_GROUPS = [
    "#text",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "blockquote pre",
    "li dt dd",
    "ul ol dl",
    "td th",
    "table tbody tr",
]
_TAG_TO_GROUP = {
    tag: group_id
    for group_id, tags in enumerate(_TAG_GROUPS, 1)
    for tag in tags.split()
}


class DomForest:
    """The DOM nodes of several pages in document order, stored as one array per field.

    `roots` holds each page's root index, and `end` the exclusive end of each node's subtree. `inherited` is the
    bitwise OR of the hints of a node and its ancestors, and `hinted` is the nearest of those nodes with any hints.
    An ambiguous name containing a hint word, such as "side-effects", sets `mentions` instead of `hints`. `texts` is
    empty for element nodes.
    """

    def __init__(self, pages: Iterable[str]):
        builder = _TreeBuilder()
        self.roots = np.array([builder.add_page(page) for page in pages])
        self.texts = builder.texts
        self.end = np.array(builder.ends)
        nodes = np.array(builder.nodes, np.int64).T
        self.parent, self.depth, self.shape, self.hints, self.mentions = nodes[:5]
        self.inherited, self.hinted, self.mentioned = nodes[5:8]
        self.chars, self.link_chars, self.stops, self.markup, self.label = nodes[8:]
        self.page = np.cumsum(self.depth == 0) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        node = np.arange(len(self.parent))
        parent = self.parent
        root = self.roots[self.page]
        own_non_link_chars = self.chars - self.link_chars
        chars = self.below(self.chars)
        non_link_chars = self.below(own_non_link_chars)
        n_blocks = self.below(self.chars > 0)
        link_density = _safe_ratio(chars - non_link_chars, chars)
        page_share = _safe_ratio(non_link_chars, non_link_chars[root])
        hint_score = np.select(
            [self.hints > _CONTENT_BIT, self.hints == _CONTENT_BIT], [-1, 1], 0
        )
        content_chars = self.below(
            own_non_link_chars
            * (hint_score[self.hinted] > 0)
            * (self.inherited & _HINT_WORD_TO_BIT["comment"] == 0)
        )
        is_title = (self.shape == _TAG_TO_GROUP["h1"]) & (chars > 0)
        n_titles = self.below(is_title)
        # Count the non-link characters in each element's child paragraphs and find the element with the most per page.
        paragraph_chars = np.bincount(parent[parent], own_non_link_chars, len(node))
        densest = np.lexsort((-paragraph_chars, self.page))[self.roots][self.page]

        density_features = [
            self.shape,
            chars,
            link_density,
            page_share,
            _safe_ratio(chars, self.below(self.markup + 1)),
        ]
        density_features += [
            n_blocks,
            _safe_ratio(self.below(self.stops), n_blocks),
            n_titles,
            hint_score,
        ]
        density_features += [
            _safe_ratio(paragraph_chars, non_link_chars),
            _safe_ratio(non_link_chars, n_blocks),
        ]
        hint_features = [
            hint_score[self.hinted],
            page_share[self.hinted],
            n_titles[self.hinted],
            self.inherited > _CONTENT_BIT,
        ]
        hint_features += [self.inherited >> bit & 1 for bit in range(len(HINT_WORDS))]
        hint_features += [
            _safe_ratio(content_chars, non_link_chars),
            content_chars[root] > 0,
        ]

        # Disambiguate mentions using the element's content and surrounding context.
        is_heading = np.isin(self.shape, [_TAG_TO_GROUP["h1"], _TAG_TO_GROUP["h2"]])
        starts_with_heading = np.append(is_heading[1:], False) & (self.end > node + 1)
        chars_per_block = _safe_ratio(non_link_chars, n_blocks)
        n_nested = self.below(self.shape == 0) - (self.shape == 0)
        mention_features = [
            self.mentions > 0,
            self.mentions & _KIND_TO_BIT["comment"],
            self.shape,
            starts_with_heading,
            link_density,
            page_share,
        ]
        hint_features += [
            values[self.mentioned]
            for values in (
                *mention_features,
                chars_per_block,
                n_blocks,
                n_nested,
                n_titles,
            )
        ]
        hint_features += [
            hint_score[self.hinted[parent[self.mentioned]]],
            self.hints[self.hinted] & _CONTENT_BIT,
        ]

        next_sibling = np.where(self.end < self.end[parent], self.end, node)
        prev_sibling = node.copy()
        prev_sibling[next_sibling[next_sibling != node]] = node[next_sibling != node]
        sibling_features = [
            np.bincount(parent, minlength=len(node))[parent],
            _safe_ratio(chars, chars[parent]),
        ]
        sibling_features += [
            values[sibling]
            for values in (chars, link_density, n_titles)
            for sibling in (prev_sibling, next_sibling)
        ]

        title = np.maximum.reduceat(np.where(is_title, node, root), self.roots)[
            self.page
        ]
        containers = parent[title], parent[parent[title]], densest, parent[densest]
        position_features = [
            self.depth,
            _safe_ratio(node - root, self.end[root] - root),
            np.sign(node - title),
            n_titles[root],
        ]
        position_features += [
            (node >= container) & (node < self.end[container])
            for container in containers
        ]

        ancestor_features = [
            values[ancestor]
            for ancestor in (parent, parent[parent])
            for values in density_features
        ]
        return np.array(
            [
                *density_features,
                *ancestor_features,
                *hint_features,
                *sibling_features,
                *position_features,
            ],
            np.float32,
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _OpenElement(NamedTuple):
    """An element on the parser's stack of open elements, with the state its descendants inherit."""

    tag: str
    node: int
    inherited: int
    hinted: int
    mentioned: int
    shown: bool
    label: int


class _TreeBuilder:
    """A lenient HTML tree builder that infers missing end tags and ignores unmatched ones."""

    def __init__(self):
        self.nodes, self.texts, self.ends = [], [], []

    def add_page(self, html: str) -> int:
        """Parse a page and return the index of its root node, which is its own parent."""
        root = len(self.nodes)
        self._pieces, self._link_chars, self._markup, self._in_link = [], 0, 0, False
        # Track the open inline element that has hints, and the hints shared by all text in the current run.
        self._inline_tag, self._inline_hints, self._run_hints = "", 0, -1
        self._n_open = Counter()
        self._open = [_OpenElement("", root, 0, root, root, True, 0)]
        self._add((root, 0, 0, 0, 0, 0, root, root, 0, 0, 0, 0, 0), "")
        first_text, *rest = _MARKUP_PATTERN.split(html)
        self._text(first_text)
        for _, is_end_tag, tag, attributes, text in zip(*[iter(rest)] * 5):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._flush()
        while self._open:
            self._pop()
        return root

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            self._markup += 1
        elif tag not in _IGNORED_TAGS:
            hints, mentions, hidden, label = (
                _parse_attributes(tag, attributes)
                if attributes
                else (0, 0, False, None)
            )
            # An inline element becomes a node only if it is hidden or nested in a hidden element with the same tag.
            if tag not in _INLINE_TAGS or hidden or self._n_open[tag]:
                self._push(
                    tag,
                    hints | _MENTION_WORD_TO_BIT.get(tag, 0),
                    mentions,
                    hidden or tag in _NON_TEXT_TAGS,
                    label,
                )
            else:
                self._markup += 1
                if hints > _CONTENT_BIT:
                    self._inline_tag, self._inline_hints = tag, hints
            if tag == "a":
                self._in_link = "href" in attributes.lower()

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            self._flush()
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")
        elif tag == self._inline_tag:
            self._inline_hints = 0
        if tag in ("a", "li", "td"):
            self._in_link = False

    def _text(self, text: str) -> None:
        if self._open[-1].shown:
            self._pieces.append(
                unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._in_link:
                self._link_chars += len(text.strip())
            if self._run_hints and text.strip():
                self._run_hints &= self._inline_hints

    def _push(
        self, tag: str, hints: int, mentions: int, hidden: bool, own_label: int | None
    ) -> None:
        self._flush()
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        parent, node = self._open[-1], len(self.nodes)
        hint_state = (
            parent.inherited | hints,
            node if hints else parent.hinted,
            node if mentions else parent.mentioned,
        )
        self._add(
            (
                parent.node,
                len(self._open),
                _TAG_TO_GROUP.get(tag, 0),
                hints,
                mentions,
                *hint_state,
                0,
                0,
                0,
                0,
                0,
            ),
            "",
        )
        label = parent.label if own_label is None else own_label
        self._open.append(
            _OpenElement(tag, node, *hint_state, parent.shown and not hidden, label)
        )
        self._n_open[tag] += 1

    def _pop(self) -> str:
        closed = self._open.pop()
        self.ends[closed.node] = len(self.nodes)
        self._n_open[closed.tag] -= 1
        return closed.tag

    def _flush(self) -> None:
        """Emit the buffered text run as a node.

        The run takes the hints of an inline element that wraps all of it, unless its parent is in `_TAG_GROUPS`.
        """
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._open[-1]
                hints = 0 if parent.tag in _TAG_TO_GROUP else self._run_hints
                hint_state = (
                    parent.inherited | hints,
                    len(self.nodes) if hints else parent.hinted,
                    parent.mentioned,
                )
                counts = (
                    len(text),
                    min(self._link_chars, len(text)),
                    text.count(".") + text.count(","),
                    self._markup,
                )
                self._add(
                    (
                        parent.node,
                        len(self._open),
                        _TAG_TO_GROUP["#text"],
                        hints,
                        0,
                        *hint_state,
                        *counts,
                        parent.label,
                    ),
                    text,
                )
            self._pieces, self._link_chars, self._markup = [], 0, 0
        self._inline_hints, self._run_hints = 0, -1

    def _add(self, node: tuple, text: str) -> None:
        self.nodes.append(node)
        self.texts.append(text)
        self.ends.append(len(self.nodes))


def _parse_attributes(tag: str, attributes: str) -> tuple[int, int, bool, int | None]:
    """Return an element's hint bitmask, boilerplate mention bitmask, hidden flag and optional training label."""
    hints, mentions, hidden, label = 0, 0, False, None
    for raw_attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = raw_attribute.lower()
        if attribute in _HINT_ATTRIBUTES:
            for name in value.split():
                words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
                kind_mask = sum({_MENTION_WORD_TO_BIT.get(word, 0) for word in words})
                is_anchor = (
                    attribute == "id"
                    and tag in _ANCHOR_TARGET_TAGS
                    and (tag, kind_mask) != ("section", _KIND_TO_BIT["comment"])
                )
                if (
                    _KNOWN_WORDS.issuperset(words)
                    and (len(words) > 1 or _HINT_WORD_TO_BIT.keys() & words)
                    and not is_anchor
                ):
                    hints |= kind_mask
                else:
                    mentions |= kind_mask & ~_CONTENT_BIT
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hidden = True
        elif attribute == LABEL_ATTRIBUTE:
            label = int(value.strip("'\"") != "0")
    return hints, mentions, hidden, label
