"""Synthetic labelled pages for training an extractor when a corpus has no labels.

Pages are randomly generated from common web layouts and populated with filler text.
"""

import random
from collections.abc import Iterator

from reservelake.llm.html_names import (
    ARTICLE_NAMES,
    BODY_NAMES,
    BOILERPLATE,
    WRAPPER_NAMES,
)

# Boilerplate types, grouped by position relative to the article.
TOP_BOILERPLATE = ("notice", "header", "menu", "advert", "menu")
SIDE_BOILERPLATE = ("sidebar", "advert", "links", "form", "menu")
INLINE_BOILERPLATE = ("advert", "advert", "links", "form", "sidebar", "notice", "menu")
BOTTOM_BOILERPLATE = ("links", "comments", "form", "advert", "footer")
MAIN_CONTENT_TAGS = (
    "h2 h3 h4 pre blockquote ul ol dl table figure section section div".split()
)


def generate_layout_examples(
    count: int = 400, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs for ``count`` synthetic pages."""
    for index in range(count):
        page = _SyntheticPage(random.Random(f"{seed} {index}"))
        yield page.compose(), "\n\n".join(page.main_blocks)


class _SyntheticPage:
    """Builder for a random page whose sections use semantic tags, class names, both or neither."""

    def __init__(self, rng: random.Random):
        self.draws = rng
        self.main_blocks = []
        self.blocks = 0
        self.element_share = rng.choice((0, 0.5, 1, 1))
        self.name_share = rng.choice((0, 0.6, 1, 1))

    def compose(self) -> str:
        body = (
            self.parts(SIDE_BOILERPLATE, 0.12)
            + self.article()
            + self.parts(("comments",), 0.4)
        )
        if not self.element_share and self.chance(0.2):
            cells = [self.links(), body, self.parts(SIDE_BOILERPLATE, 0.25)]
            rows = [self.filler(8), "<td>".join(cells), self.filler(12)]
            return "<table><tr><td>" + "<tr><td>".join(rows) + "</table>"
        if self.chance(self.element_share / 2):
            body = f"<main>{body}</main>"
        body = self.wrapped(
            self.parts(SIDE_BOILERPLATE, 0.1)
            + body
            + self.parts(SIDE_BOILERPLATE, 0.25)
        )
        return self.wrapped(
            self.parts(TOP_BOILERPLATE, 0.45)
            + body
            + self.parts(BOTTOM_BOILERPLATE + ("footer",), 0.3)
        )

    def chance(self, probability: float) -> bool:
        return self.draws.random() < probability

    def filler(self, max_words: int) -> str:
        self.blocks += 1
        return f"b{self.blocks}" + " filler" * int(max_words ** self.draws.random() - 1)

    def wrapped(self, inner_html: str) -> str:
        while self.chance(0.35):
            inner_html = (
                f"<div{self.naming(WRAPPER_NAMES, self.name_share)}>{inner_html}</div>"
            )
        return inner_html

    def naming(self, class_names: list[str], probability: float) -> str:
        return (
            f' class="{self.draws.choice(class_names)}"'
            if self.chance(probability)
            else ""
        )

    def article(self) -> str:
        has_semantic_tag = self.chance(self.element_share)
        tag = (
            self.draws.choice(("article", "article", "main"))
            if has_semantic_tag
            else "div"
        )
        class_attr = self.naming(
            ARTICLE_NAMES, self.name_share / (2 if has_semantic_tag else 1)
        )
        title = self.main_block("h1", 12) if self.chance(0.8) else ""
        if title and self.chance(0.2) and has_semantic_tag:
            title = f"<header>{title}</header>"
        if (has_semantic_tag or class_attr) and self.chance(0.3):
            count = self.draws.choice((0 if title else 1, 1, 1, 2, 8))
            paragraphs = "".join(self.main_block("p", 12) for _ in range(count))
            return f"<{tag}{class_attr}>{title}{paragraphs}</{tag}>"
        body = self.main_block("p", 60, least_words=30)
        for _ in range(self.draws.randint(0, 6)):
            body += (
                self.parts(INLINE_BOILERPLATE, 0.03, is_inside=True) + self.main_part()
            )
        if self.chance(0.3):
            body = f"<div{self.naming(ARTICLE_NAMES, self.name_share)}>{body}</div>"
        body += self.parts(BOTTOM_BOILERPLATE, 0.12, is_inside=True)
        if not has_semantic_tag and self.chance(0.2):
            return title + body
        return f"<{tag}{class_attr}>{title}{body}</{tag}>"

    def main_block(self, tag: str, max_words: int, least_words: int = 0) -> str:
        text = self.filler(max_words) + " filler" * least_words
        self.main_blocks.append(text)
        if len(text) > 40 and self.chance(0.25):
            anchor_text = " filler" * self.draws.randint(1, len(text) // 18)
            text = text.replace(anchor_text, f'<a href="/">{anchor_text}</a>', 1)
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<hr>"

    def main_part(self) -> str:
        def generate_blocks(tag: str, max_words: int) -> str:
            return "".join(
                self.main_block(tag, max_words) for _ in range(self.draws.randint(1, 3))
            )

        if self.chance(0.45):
            return self.main_block(
                self.draws.choice(("p", "p", "p", "p", "div", "")), 150
            )
        tag = self.draws.choice(MAIN_CONTENT_TAGS)
        if tag in ("section", "div"):
            inner_html = self.main_block("h2", 8) + generate_blocks("p", 200)
            return f"<{tag}{self.naming(BODY_NAMES, 0.4)}>{inner_html}</{tag}>"
        if tag == "table":
            rows = f"<tr>{generate_blocks('th', 3)}</tr><tr>{generate_blocks('td', 8)}</tr>"
            return (
                f"<table><tbody>{rows}</table>"
                if self.chance(0.5)
                else f"<table>{rows}</table>"
            )
        child_tag = dict(
            ul="li", ol="li", dl="dd", figure="figcaption", blockquote="p"
        ).get(tag)
        if child_tag and (tag != "blockquote" or self.chance(0.5)):
            return f"<{tag}>{generate_blocks(child_tag, 30)}</{tag}>"
        return self.main_block(tag, 10 if tag.startswith("h") else 60)

    def parts(
        self, kinds: tuple[str, ...], probability: float, is_inside: bool = False
    ) -> str:
        return "".join(
            self.boilerplate(kind, is_inside)
            for kind in kinds
            if self.chance(probability)
        )

    def boilerplate(self, kind: str, is_inside: bool) -> str:
        """Generate a boilerplate section of the given kind.

        Comments and boilerplate prose inside the article always get a semantic tag or class name,
        since they would otherwise be indistinguishable from the main content.
        """
        semantic_tag, class_names = BOILERPLATE[kind]
        is_link_list = (
            kind in ("menu", "links")
            or kind in ("sidebar", "footer")
            and self.chance(0.4)
        )
        tag_prob_divisor = 4 if kind in ("advert", "notice", "links") else 1
        has_semantic_tag = semantic_tag and self.chance(
            self.element_share / tag_prob_divisor
        )
        requires_class = (
            not has_semantic_tag
            and not is_link_list
            and (is_inside or kind == "comments")
        )
        class_prob = (
            1 if requires_class else self.name_share / (3 if has_semantic_tag else 1)
        )
        class_attr = self.naming(class_names.split(), class_prob)
        max_words = 120 if has_semantic_tag or class_attr else 15
        tag = (
            semantic_tag
            if has_semantic_tag
            else self.draws.choice(("div", "div", "div", "section"))
        )
        if is_link_list:
            inner_html = self.links()
        elif kind == "comments":
            inner_html = "".join(
                self.comment() for _ in range(self.draws.randint(1, 3))
            )
        elif self.chance(0.5):
            tag = (
                "p" if class_attr and not has_semantic_tag and self.chance(0.3) else tag
            )
            return f"<{tag}{class_attr}>{self.filler(max_words)}</{tag}>"
        else:
            inner_html = "".join(
                f"<p>{self.filler(max_words)}</p>"
                for _ in range(self.draws.randint(1, 2))
            )
        if self.chance(0.35):
            heading = (
                "h1" if kind == "header" else self.draws.choice(("h2", "h3", "h4"))
            )
            inner_html = f"<{heading}>{self.filler(4)}</{heading}>{inner_html}"
        elif (
            inner_html.startswith("<ul>") and not has_semantic_tag and self.chance(0.4)
        ):
            return inner_html.replace("<ul>", f"<ul{class_attr}>")
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def links(self) -> str:
        links = [
            f'<a href="/">{self.filler(8)}</a>' for _ in range(self.draws.randint(2, 4))
        ]
        return (
            "<ul><li>" + "<li>".join(links) + "</ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def comment(self) -> str:
        tag = self.draws.choice(("div", "div", "li", "article"))
        class_attr = self.naming(["comment", "comment-body", "reply"], 0.6)
        return f"<{tag}{class_attr}><p>{self.filler(250)}</p></{tag}>"
