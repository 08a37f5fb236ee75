"""Parse HTML pages into trees of block elements, and align and merge those trees."""

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache, partial
from string import digits
from typing import NamedTuple

import numpy as np

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p pre".split())
BODY_TEXT_TAGS = PARAGRAPH_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure li ol summary ul".split()
)
_BLOCK_TAGS = BODY_TEXT_TAGS | frozenset(
    "article aside center dialog div fieldset footer form header hgroup main menu nav section table"
    " tbody td tfoot th thead tr".split()
)
_WRAPPER_TAGS = frozenset("article div form h1 main section".split())
_BREAK_TAGS = frozenset("br hr".split())
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu nav navbar"
    " navigation newsletter notice promo related replies share sidebar social sponsor sponsored"
    " subscribe unshown".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile("[a-z][a-z0-9]*")
_HIDDEN_PATTERN = re.compile(
    r"""display:\s*none|(?<![^\s"'])(?<!: )hidden(?![^\s"'])"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
# Elements nested deeper than this share their parent's node. Their text is still kept.
_MAX_DEPTH = 64

ROOT = 0


@dataclass
class Tree:
    """A tree stored with parents before children. Labels are a dot-joined tag and its tokens."""

    labels: list[str] = field(default_factory=lambda: ["body"])
    parents: list[int] = field(default_factory=lambda: [ROOT])
    children: list[list[int]] = field(default_factory=lambda: [[]])

    @classmethod
    def from_shape(cls, shape: str) -> "Tree":
        tree = cls()
        for entry in shape.split():
            parent, _, label = entry.partition(":")
            tree.add(int(parent), label)
        return tree

    def shape(self) -> str:
        return " ".join(map("{}:{}".format, self.parents[1:], self.labels[1:]))

    def add(self, parent: int, label: str) -> int:
        self.children[parent].append(len(self.labels))
        self.labels.append(label)
        self.parents.append(parent)
        self.children.append([])
        return len(self.labels) - 1

    def tag(self, node: int) -> str:
        return self.labels[node].partition(".")[0]

    def ancestry(self, node: int) -> list[int]:
        """Return the path from the node up to the root, inclusive."""
        path = [node]
        while path[-1] != ROOT:
            path.append(self.parents[path[-1]])
        return path


class Block(NamedTuple):
    """A text block, its containing node, and its number of non-link characters (``prose``)."""

    node: int
    text: str
    prose: int


class Page:
    """A parsed HTML page: a ``tree`` of block elements and text ``blocks`` in document order.

    Sibling paragraphs, headings or list items with the same label share a node, so the tree does
    not depend on article length. Text in scripts, styles and elements marked as boilerplate is
    dropped. Malformed markup is parsed on a best-effort basis.
    """

    def __init__(self, markup: str):
        self.tree, self.blocks = Tree(), []
        self._open: list[tuple[str, int, int]] = [("body", ROOT, 0)]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._last_child: dict[tuple[int, str, bool], int] = {}
        self._declared: set[int] = set()
        self._pieces, self._linked = [], 0
        self._read(markup)
        boilerplate = self._furniture()
        self.blocks = [block for block in self.blocks if block.node not in boilerplate]

    def _read(self, markup: str) -> None:
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._text(markup[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _NO_CONTENT_TAGS:
                continue
            if tag in _BREAK_TAGS:
                self._pieces.append(" ")
            elif closing:
                self._end(tag)
            elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
                self._start(tag, _names(attributes) if attributes else [])
        self._text(markup[position:])
        self._flush()

    def _text(self, fragment: str) -> None:
        if "&" in fragment:
            fragment = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", fragment))
        self._pieces.append(fragment)
        if self._open_at["a"]:
            self._linked += len(fragment.strip()) + 1

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, max(len(text) - self._linked, 0))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, tokens: list[str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            for tag_to_close in _IMPLIED_END_TAGS.get(tag, ()):
                if self.tree.tag(self._open[-1][1]) == tag_to_close:
                    self._end(tag_to_close)
        _, node, depth = self._open[-1]
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(
                token.rstrip(digits) for token in tokens
            )
            or (
                tag == "header"
                and not self._open_at["article"]
                and not self._open_at["main"]
            )
        )
        if (tag in _BLOCK_TAGS and depth < _MAX_DEPTH) or (
            is_boilerplate and depth <= _MAX_DEPTH
        ):
            self._flush()
            node = self._node(node, tag, tokens, is_boilerplate)
            depth = depth + 1
        self._open_at[tag].append(len(self._open))
        self._open.append((tag, node, depth))

    def _node(
        self, parent: int, tag: str, tokens: list[str], is_boilerplate: bool
    ) -> int:
        label = ".".join([tag, *tokens])
        key = parent, label, is_boilerplate
        if key not in self._last_child or tag not in BODY_TEXT_TAGS:
            self._last_child[key] = self.tree.add(parent, label)
        if is_boilerplate:
            self._declared.add(self._last_child[key])
        return self._last_child[key]

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        if not self._open_at[tag]:
            return
        level = self._open_at[tag][-1]
        if self._open[level - 1][1] != self._open[-1][1]:
            self._flush()
        while len(self._open) > level:
            self._open_at[self._open.pop()[0]].pop()

    def _furniture(self) -> set[int]:
        """Return boilerplate nodes and descendants, except wrappers like "layout with-sidebar"."""
        tree, boilerplate = self.tree, set(self._declared)
        for node in range(len(tree.labels)):
            if tree.tag(node) in ("h1", "main"):
                boilerplate -= {
                    n for n in tree.ancestry(node) if tree.tag(n) in _WRAPPER_TAGS
                }
        for node, parent in enumerate(tree.parents):
            if parent in boilerplate:
                boilerplate.add(node)
        return boilerplate


def _names(attributes: str) -> list[str]:
    """Tokenize an element's class, id and role, skipping numbers, which vary by page."""
    tokens = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            tokens += _NAME_PATTERN.findall(value)
        if name == "hidden" or (
            name in ("class", "style") and _HIDDEN_PATTERN.search(value)
        ):
            tokens.append("unshown")
    return tokens


def align_trees(left: Tree, right: Tree) -> list[int | None]:
    """Map each node of ``left`` to its node of ``right`` in a maximum matching, or to None.

    Uses simple tree matching (Yang, 1991): matched nodes have equal labels and matched parents,
    and matched siblings keep their order. Identical subtrees are compared only once.
    """
    canonicalize_left = _make_subtree_canonicalizer(left)
    canonicalize_right = _make_subtree_canonicalizer(right)

    @cache
    def index_children(right_node: int) -> dict[str, list[int]]:
        columns_by_label = defaultdict(list)
        for column, right_child in enumerate(right.children[right_node]):
            columns_by_label[right.labels[right_child]].append(column)
        return columns_by_label

    @lru_cache
    def compute_scores(right_node: int, left_child: int) -> np.ndarray:
        row = np.zeros(len(right.children[right_node]), np.int32)
        for column in index_children(right_node).get(left.labels[left_child], ()):
            row[column] = count_matches(
                left_child, canonicalize_right(right.children[right_node][column])
            )
        return row

    def get_scores(right_node: int, left_child: int) -> np.ndarray:
        return compute_scores(right_node, canonicalize_left(left_child))

    @cache
    def count_matches(left_node: int, right_node: int) -> int:
        score_rows = map(partial(get_scores, right_node), left.children[left_node])
        return 1 + _alignment_scores(score_rows, len(right.children[right_node]))[-1]

    matches: list[int | None] = [ROOT] + [None] * (len(left.labels) - 1)
    for left_node, right_node in enumerate(matches):
        if right_node is None or not left.children[left_node]:
            continue
        right_children = right.children[right_node]
        for child, column in _hirschberg_pairs(
            partial(get_scores, right_node),
            left.children[left_node],
            0,
            len(right_children),
        ):
            matches[child] = right_children[column]
    return matches


def _make_subtree_canonicalizer(tree: Tree) -> Callable[[int], int]:
    """Return a function that maps nodes with identical subtrees to the same canonical node."""
    seen = {}

    @cache
    def canonicalize(node: int) -> int:
        return seen.setdefault(
            (tree.labels[node], *map(canonicalize, tree.children[node])), node
        )

    return canonicalize


def _alignment_scores(score_rows: Iterable[np.ndarray], num_columns: int) -> np.ndarray:
    """Return, for each n, the best score for aligning ``score_rows`` with the first n columns."""
    totals = np.zeros(num_columns + 1, np.int32)
    for scores in score_rows:
        np.maximum.accumulate(
            np.maximum(totals[1:], totals[:-1] + scores), out=totals[1:]
        )
    return totals


def _hirschberg_pairs(
    get_scores: Callable[[int], np.ndarray], nodes: list[int], start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the (node, column) pairs of an optimal alignment in linear space (Hirschberg, 1975)."""
    if start == end:
        return
    if len(nodes) == 1:
        if (row := get_scores(nodes[0])[start:end]).any():
            yield nodes[0], start + int(row.argmax())
        return
    head = nodes[: len(nodes) // 2]
    tail = nodes[len(nodes) // 2 :]
    forward = _alignment_scores(
        (get_scores(node)[start:end] for node in head), end - start
    )
    backward = _alignment_scores(
        (get_scores(node)[start:end][::-1] for node in tail[::-1]), end - start
    )
    totals = forward + backward[::-1]
    # Break ties between maximum matchings by preferring the earliest nodes and columns.
    split = start + int(np.where(totals == totals.max(), forward, -1).argmax())
    yield from _hirschberg_pairs(get_scores, head, start, split)
    yield from _hirschberg_pairs(get_scores, tail, split, end)


def merge(template: Tree, page: Tree) -> Tree:
    """Return the union of two trees, with matched nodes appearing once."""
    matches = align_trees(page, template)
    merged = Tree()

    def merge_children(
        parent: int, template_children: list[int], page_children: list[int]
    ) -> None:
        pairs, pending = [], list(template_children)
        for node in page_children:
            while (
                matches[node] is not None
                and (skipped := pending.pop(0)) != matches[node]
            ):
                pairs.append((skipped, None))
            pairs.append((matches[node], node))
        for template_node, page_node in [
            *pairs,
            *((skipped, None) for skipped in pending),
        ]:
            merge_children(
                merged.add(
                    parent,
                    (
                        page.labels[page_node]
                        if template_node is None
                        else template.labels[template_node]
                    ),
                ),
                [] if template_node is None else template.children[template_node],
                [] if page_node is None else page.children[page_node],
            )

    merge_children(ROOT, template.children[ROOT], page.children[ROOT])
    return merged
