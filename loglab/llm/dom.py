"""Parse an HTML page into a tree of block elements, and align two such trees.

Inline markup is flattened into text blocks. Repeated siblings, such as the paragraphs of an article,
collapse into one node, so pages built from the same template have the same tree regardless of length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

from loglab.llm.html_text import unescape_character_references

# Node kinds inferred from markup: unclassified, article content, or boilerplate.
PLAIN, ARTICLE, FURNITURE = 0, 1, 2

# HTML elements grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_ELEMENTS = HEADINGS | frozenset("blockquote dd dt figure li p pre".split())
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BLOCKS = (
    PROSE_ELEMENTS
    | BOILERPLATE_ELEMENTS
    | frozenset(
        "address article caption center details div dl fieldset figcaption hgroup legend main ol section summary "
        "table td th tr ul".split()
    )
)
INLINE_CONTAINERS = frozenset("a ins small span".split())
NON_TEXT_ELEMENTS = frozenset("audio canvas object svg template video".split())
RAW_TEXT_ELEMENTS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes and the containers that limit its scope.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Keywords in a class, id or role that indicate an advert or other boilerplate.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies "
    "share sidebar social subscribe".split()
)
# Names such as `has-sidebar` or `tag-social` describe a state or a topic, not the element.
DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")

# From this count onward, siblings with the same label are treated as a list and share one node.
LIST_LENGTH = 8
# As in browsers, elements nested beyond this depth become siblings.
MAX_DEPTH = 128

# Matches a comment, tag or declaration. As in browsers, an unclosed one consumes the rest of the page.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|[!?/][^>]*+>?)""",
    re.I | re.S | re.A,
)
NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Tree(NamedTuple):
    """Parallel arrays of node parents, labels and kinds. Node 0 is the root, and parents precede their children."""

    parents: Sequence[int]
    labels: Sequence[str]
    kinds: Sequence[int]

    def children(self) -> list[list[int]]:
        """Return the children of each node in document order."""
        children = [[] for _ in self.parents]
        for node, parent in enumerate(self.parents[1:], 1):
            children[parent].append(node)
        return children

    def lineage(self, node: int) -> Iterator[int]:
        """Yield a node, then its ancestors up to the root."""
        while node >= 0:
            yield node
            node = self.parents[node]

    def tag(self, node: int) -> str:
        return self.labels[node].partition(".")[0]


class Block(NamedTuple):
    """A run of `text` directly inside a `node`. `linked` is the number of characters of link text."""

    node: int
    text: str
    linked: int


def parse_page(html: str) -> tuple[Tree, list[Block]]:
    """Parse any string into a tree and its visible text blocks in document order, excluding inline adverts."""
    builder = _TreeBuilder()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := MARKUP.search(html, position):
        if position < match.start():
            builder.add_text(html[position : match.start()])
        (closing, tag, attributes), position = match.groups(), match.end()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag not in RAW_TEXT_ELEMENTS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, position)
            position = end_tag.start() if end_tag else len(html)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.tree, builder.blocks


def match_trees(left: Tree, right: Tree) -> dict[int, int]:
    """Map nodes of `left` to nodes of `right` using simple tree matching (Yang, 1991).

    The result is a maximum matching in which matched nodes have equal labels and matched parents, and
    sibling order is preserved. Ties are broken in favour of earlier siblings.
    """
    left_children = left.children()
    right_children = right.children()

    @cache
    def match_subtrees(left_node: int, right_node: int) -> tuple[int, tuple | None]:
        """Return the maximum matching size for subtrees with matched roots, and the child pairs as a linked list."""
        children_by_label = defaultdict(list)
        for right_child in reversed(right_children[right_node]):
            children_by_label[right.labels[right_child]].append(right_child)
        # One row of the DP table, stored as breakpoints: `scores[i]` is achievable from right child `ends[i]` onward.
        ends, scores, chains = [-1], [0], [None]
        for left_child in left_children[left_node]:
            for right_child in children_by_label.get(left.labels[left_child], ()):
                index = bisect_left(ends, right_child)
                score = scores[index - 1] + match_subtrees(left_child, right_child)[0]
                if (
                    index == len(ends)
                    or ends[index] > right_child
                    or scores[index] < score
                ):
                    dominated = slice(index, bisect_left(scores, score + 1, index))
                    ends[dominated], scores[dominated] = [right_child], [score]
                    chains[dominated] = [(left_child, right_child, chains[index - 1])]
        return 1 + scores[-1], chains[-1]

    matches, pending = {}, [(0, 0)]
    while pending:
        left_node, right_node = pending.pop()
        matches[left_node], chain = right_node, match_subtrees(left_node, right_node)[1]
        while chain:
            *pair, chain = chain
            pending.append(pair)
    return matches


class _TreeBuilder:
    def __init__(self) -> None:
        self.tree = Tree([-1], ["page"], [PLAIN])
        self.blocks = []
        # Stack of open block elements as (tag, node, in_article), and the stack positions of each tag.
        self.stack = [("page", 0, False)]
        self.depths = defaultdict(list)
        self.siblings = defaultdict(list)
        self.pieces = []
        self.linked = 0
        self.in_link = False
        self.unseen = Counter()
        # The open inline advert's tag, repeated for each nested element with that tag, and its enclosing block's depth.
        self.advert, self.advert_depth = [], 0

    def add_text(self, markup: str) -> None:
        if not self.unseen and not self.advert:
            self.pieces.append(unescape_character_references(markup))
            if self.in_link:
                self.linked += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(self.stack[-1][1], text, min(self.linked, len(text)))
                )
            self.pieces, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in NON_TEXT_ELEMENTS and not attributes.endswith("/"):
            self.unseen[tag] += 1
        elif self.unseen:
            return
        elif tag in BLOCKS:
            self.end_block()
            self._end_implied(tag)
            in_article = self.stack[-1][2]
            label, kind = _classify_element(tag, attributes, in_article)
            self.depths[tag].append(len(self.stack))
            self.stack.append(
                (tag, self._node(tag, label, kind), in_article or kind == ARTICLE)
            )
        elif self.advert:
            if tag == self.advert[0]:
                self.advert.append(tag)
        elif _is_inline_advert(tag, attributes):
            self.advert, self.advert_depth = [tag], len(self.stack) - 1
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.pieces.append(" ")

    def close(self, tag: str) -> None:
        if self.unseen:
            self.unseen -= Counter([tag])
        elif tag in BLOCKS:
            self.end_block()
            self.in_link = False
            if depth := self._innermost(HEADINGS if tag in HEADINGS else (tag,)):
                self._end_from(depth)
        elif tag in self.advert[:1]:
            self.advert.pop()
        elif tag == "a":
            self.in_link = False

    def _node(self, tag: str, label: str, kind: int) -> int:
        parent = self.stack[min(len(self.stack), MAX_DEPTH) - 1][1]
        matching_siblings = self.siblings[parent, label, kind]
        if len(matching_siblings) < (1 if tag in PROSE_ELEMENTS else LIST_LENGTH):
            matching_siblings.append(len(self.tree.parents))
            for column, value in zip(self.tree, (parent, label, kind)):
                column.append(value)
        return matching_siblings[-1]

    def _end_implied(self, tag: str) -> None:
        current_tag = self.stack[-1][0]
        if current_tag == "p" or current_tag in HEADINGS and tag in PROSE_ELEMENTS:
            self._end_from(len(self.stack) - 1)
        if tag in IMPLIED_END_TAGS:
            element_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if element_depth > scope_depth:
                self._end_from(element_depth)

    def _innermost(self, tags: Sequence[str]) -> int:
        return max(
            [0, *(depths[-1] for tag in tags if (depths := self.depths.get(tag)))]
        )

    def _end_from(self, depth: int) -> None:
        if depth <= self.advert_depth:
            self.advert = []
        while len(self.stack) > depth:
            self.depths[self.stack.pop()[0]].pop()


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """Return an element's label and kind. The label is its tag plus its first class or its id, with digits removed."""
    label, words = tag, set()
    if naming_attrs := _parse_naming_attributes(attributes):
        primary_name = "".join(
            f"{naming_attrs.get('class', '')} {naming_attrs.get('id', '')}".split()[:1]
        )
        label = ".".join([tag, *NAME_WORD.findall(primary_name)])
        words = _words(naming_attrs)
    boilerplate_markers = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_ELEMENTS
    if in_article:
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_markers.discard("header")
    if boilerplate_markers:
        return label, FURNITURE
    return label, (
        ARTICLE if {tag, naming_attrs.get("role")} & {"article", "main"} else PLAIN
    )


def _is_inline_advert(tag: str, attributes: str) -> bool:
    """Check for advert keywords only; other boilerplate keywords are valid inline, e.g. `comment` in a code listing."""
    if tag not in INLINE_CONTAINERS or attributes.endswith("/"):
        return False
    return bool(
        (naming_attrs := _parse_naming_attributes(attributes))
        and _words(naming_attrs) & ADVERT_WORDS
    )


def _parse_naming_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(groups)
        for name, *groups in NAMING_ATTRIBUTE.findall(attributes)
    }


def _words(naming_attrs: dict[str, str]) -> set[str]:
    return set(
        map(
            str.lower,
            NAME_WORD.findall(
                DESCRIPTIVE_NAME.sub("", " ".join(naming_attrs.values()))
            ),
        )
    )
