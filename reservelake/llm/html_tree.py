"""Parse HTML into a tree of blocks and extract features for each node."""

import html
import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass

from reservelake.llm.html_names import ARTICLE_NAMES, BOILERPLATE

TEXT, ROOT = "#text", "#root"
# Standard HTML elements, grouped by layout and end-tag rules.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
RAW_TEXT_TAGS = frozenset("script style textarea".split())
IGNORED_TAGS = RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noframes noscript object select svg template title video".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "blockquote"}

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?""",
    re.DOTALL,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
QUOTED_STRING_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
RATIO_BIN_EDGES = (0.02, 0.2, 0.5, 0.8)
LENGTH_BIN_EDGES = (20, 80, 250)
CONTENT_SIGNAL_TAGS = frozenset({"article", "h1", "main", "p"})
PROSE_WEIGHTS = {"article": 10.0, "none": 1.0, "boilerplate": 0.001}


@dataclass(slots=True)
class Node:
    """A block element, or a ``TEXT`` node holding the text between two block boundaries."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0


def parse_blocks(page: str) -> list[Node]:
    """Return the root and all nodes with visible text in document order. Accepts malformed HTML."""
    builder, position, unclosed_tags = _TreeBuilder(), 0, set()
    while match := MARKUP_PATTERN.search(page, position):
        builder.add_text(page[position : match.start()])
        position, (slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if slash:
            builder.end(tag)
        elif tag in IGNORED_TAGS or tag not in BLOCK_TAGS and _is_hidden(attributes, tag):
            if tag in unclosed_tags or tag in VOID_TAGS or attributes.endswith("/"):
                continue
            end_tag_pattern = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE)
            if end_match := end_tag_pattern.search(page, position):
                position = end_match.end()
            elif tag in RAW_TEXT_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
        else:
            builder.start(tag, attributes)
    builder.add_text(page[position:])
    return builder.finish()


def tokenize_names(names: str) -> list[str]:
    """Split class and id names into lowercase tokens, stripping any plural ``s`` suffix."""
    return [token.lower().removesuffix("s") for token in NAME_TOKEN_PATTERN.findall(names)]


ARTICLE_KEYWORDS = {"article", "main", *tokenize_names(" ".join(ARTICLE_NAMES))}
BOILERPLATE_TAGS = {tag for tag, _ in BOILERPLATE.values()}
BOILERPLATE_KEYWORDS = {
    tokenize_names(name)[0]
    for _, names in BOILERPLATE.values()
    for name in filter(str.isalpha, names.split())
}


def extract_node_features(nodes: list[Node]) -> list[tuple[str, ...]]:
    """Return the markup, content hint, text and position features of each node."""
    name_tokens = list(map(_get_name_tokens, nodes))
    hints = [_infer_content_hint(node.tag, tokens) for node, tokens in zip(nodes, name_tokens)]
    descendant_tags = [set() for _ in nodes]
    for node, tags in zip(nodes[:0:-1], descendant_tags[:0:-1]):
        if tags or node.tag in CONTENT_SIGNAL_TAGS:
            descendant_tags[node.parent] |= tags | {node.tag} & CONTENT_SIGNAL_TAGS
    features_by_node, total_prose_chars = [], max(nodes[0].chars - nodes[0].link_chars, 1)
    for node, position, hint, tokens, tags in zip(nodes, _classify_positions(nodes, hints), hints, name_tokens, descendant_tags):
        kind = "text" if node.tag == TEXT else "line" if node.tag in PARAGRAPH_TAGS else "box"
        link_density_bin = bisect(RATIO_BIN_EDGES, node.link_chars / max(node.chars, 1))
        features = [f"tag {node.tag}", f"{kind} links {link_density_bin}", f"{kind} {position}", f"hint {hint}"]
        if kind == "text":
            features += f"in {nodes[node.parent].tag}", f"length {bisect(LENGTH_BIN_EDGES, node.chars)}"
        elif kind == "box":
            prose_ratio_bin = bisect(RATIO_BIN_EDGES, (node.chars - node.link_chars) / total_prose_chars)
            features += f"share {prose_ratio_bin}", *(f"holds {tag}" for tag in sorted(tags))
        features_by_node.append((*features, *dict.fromkeys(f"name {token}" for token in tokens)))
    return features_by_node


def compute_node_weights(nodes: list[Node]) -> list[float]:
    """Weight each node's influence on its ancestors. Same-tag siblings split the parent's weight."""
    sibling_counts, weights = Counter((node.parent, node.tag) for node in nodes), [1.0]
    for node in nodes[1:]:
        weights.append(weights[node.parent] / sibling_counts[node.parent, node.tag])
    return weights


def label_article_nodes(nodes: list[Node]) -> list[bool] | None:
    """Return a boolean mask of the main-text nodes.

    Return ``None`` unless there is exactly one ``article`` and it contains the title and most of
    the prose.
    """
    article_indices = [index for index, node in enumerate(nodes) if node.tag == "article"]
    if len(article_indices) != 1:
        return None
    content_indices = set(article_indices)
    for index, node in enumerate(nodes):
        is_title = node.tag == "header" and nodes[index + 1].tag in HEADINGS
        if node.parent in content_indices and (is_title or _infer_content_hint(node.tag, _get_name_tokens(node)) != "boilerplate"):
            content_indices.add(index)
    text_indices = {index for index in content_indices if len(nodes[index].text) > 2 * nodes[index].link_chars}
    prose_chars = sum(nodes[index].chars for index in text_indices)
    if 2 * prose_chars < nodes[0].chars or all(nodes[index].tag != "h1" for index in content_indices):
        return None
    return [index in text_indices for index in range(len(nodes))]


def _get_name_tokens(node: Node) -> list[str]:
    if not node.attributes:
        return []
    return tokenize_names(" ".join(NAME_ATTRIBUTE_PATTERN.findall(node.attributes)))


def _infer_content_hint(tag: str, name_tokens: list[str]) -> str:
    if tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(name_tokens):
        return "boilerplate"
    return "none" if ARTICLE_KEYWORDS.isdisjoint((tag, *name_tokens)) else "article"


def _classify_positions(nodes: list[Node], hints: list[str]) -> list[str]:
    """Classify each node's position relative to the *core*, the element with most direct prose.

    If the core isn't marked as an article, children before its first paragraph or text node are
    ``leading``, and those after its last are ``trailing``.
    """
    prose_scores, weights = [0.0] * len(nodes), [1.0]
    for node, hint in zip(nodes[1:], hints[1:]):
        weights.append(min(weights[node.parent] * PROSE_WEIGHTS[hint], PROSE_WEIGHTS["article"]))
        if node.tag == TEXT:
            parent = nodes[node.parent]
            container = parent.parent if parent.tag in PARAGRAPH_TAGS else node.parent
            prose_scores[container] += weights[-1] * (node.chars - node.link_chars)
    ancestor = core = prose_scores.index(max(prose_scores))
    positions = ["before"] * core + ["core"]
    paragraph_indices = [
        index
        for index, node in enumerate(nodes)
        if node.parent == core and (node.tag in PARAGRAPH_TAGS or node.tag == TEXT)
    ]
    for index, node in enumerate(nodes[core + 1 :], core + 1):
        position = positions[node.parent] if node.parent > core else "after"
        if node.parent == core:
            has_bounds = paragraph_indices and hints[core] != "article"
            is_inside = not has_bounds or paragraph_indices[0] <= index <= paragraph_indices[-1]
            position = "inside" if is_inside else "leading" if index < paragraph_indices[0] else "trailing"
        positions.append(position)
    while (ancestor := nodes[ancestor].parent) >= 0:
        positions[ancestor] = "above"
    return positions


def _is_hidden(attributes: str, tag: str) -> bool:
    """Return whether an element is hidden by an attribute or inline style.

    ``html`` and ``body`` always count as visible, since pages only hide them until a script runs.
    """
    if tag in ("html", "body") or not re.search("hidden|none", attributes, re.IGNORECASE):
        return False
    attribute_tokens = QUOTED_STRING_PATTERN.sub("", attributes).lower().replace("=", " ").split()
    return "hidden" in attribute_tokens or bool(HIDDEN_STYLE_PATTERN.search(attributes))


class _TreeBuilder:
    """Builds the block tree from start and end tags, inferring any omitted end tags."""

    def __init__(self):
        self.nodes, self.open_nodes = [Node(-1, 0, ROOT)], [0]
        self.open_tags, self.hidden = Counter(), set()
        self.pieces, self.link_chars, self.in_link = [], 0, False

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            text = html.unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw_text)) if "&" in raw_text else raw_text
            self.pieces.append(text)
            self.link_chars += len(text.strip()) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_text()
            while (current_tag := self.nodes[self.open_nodes[-1]].tag) == "p" or current_tag in HEADINGS:
                self._close()
            while self.nodes[self.open_nodes[-1]].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if self.open_nodes[-1] in self.hidden or _is_hidden(attributes, tag):
                self.hidden.add(len(self.nodes))
            self.nodes.append(Node(self.open_nodes[-1], len(self.open_nodes), tag, attributes))
            self.open_nodes.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self._end_text()

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_text()
            target_open_count = max(self.open_tags[tag] - 1, 0)
            while self.open_tags[tag] > target_open_count:
                self._close()
        self.in_link &= tag != "a" and tag not in BLOCK_TAGS

    def finish(self) -> list[Node]:
        self._end_text()
        while len(self.open_nodes) > 1:
            self._close()
        return self.nodes

    def _end_text(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and self.open_nodes[-1] not in self.hidden:
            parent, depth = self.open_nodes[-1], len(self.open_nodes)
            node = Node(parent, depth, TEXT, "", text, len(text), min(self.link_chars, len(text)))
            self.nodes.append(node)
            self._count_in_parent(node)
        self.pieces, self.link_chars = [], 0

    def _close(self) -> None:
        index = self.open_nodes.pop()
        node = self.nodes[index]
        self.open_tags[node.tag] -= 1
        self.hidden.discard(index)
        self._count_in_parent(node)
        if not node.chars:
            del self.nodes[index:]

    def _count_in_parent(self, node: Node) -> None:
        self.nodes[node.parent].chars += node.chars
        self.nodes[node.parent].link_chars += node.link_chars
