"""Generate labelled synthetic training pages by filling random layouts with words from real pages.

Crawled pages only provide labels for sections with semantic markup. Synthetic pages also include sections without
it, so that the classifier learns to identify them by their links, wording and position in the page.
"""

from __future__ import annotations

import html
import string
from collections.abc import Iterator, Sequence
from random import Random

from blotter.llm.html_blocks import ROLE_MARKUP, Block, Role, parse_leaf_blocks

# Marks main text until a page is parsed into blocks. This Unicode noncharacter does not occur in normal text.
_MAIN_TEXT_MARKER = "\ufdd0"

# Boilerplate phrases for each section role.
_PHRASES = {
    Role.MENU: (
        "Home",
        "About",
        "News",
        "Contact",
        "Shop",
        "Blog",
        "Sign in",
        "Next",
        "Previous",
        "Skip to content",
    ),
    Role.HEADER: ("Welcome to our site", "Sign in", "Subscribe", "Daily news and more"),
    Role.FOOTER: (
        "© All rights reserved.",
        "Copyright ©",
        "Privacy policy",
        "Terms of use",
        "Powered by",
    ),
    Role.SIDEBAR: (
        "Related articles",
        "Popular posts",
        "Share this",
        "Read more",
        "You may also like",
        "Follow us",
    ),
    Role.NOTICE: (
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Please enable JavaScript.",
    ),
    Role.ADVERT: (
        "Advertisement",
        "Sponsored",
        "Buy now and save!",
        "Special offer, click here",
    ),
    Role.FORM: (
        "Subscribe to our newsletter",
        "Your email",
        "Search",
        "Submit",
        "Log in",
        "Leave a comment",
    ),
    Role.COMMENTS: ("Comments", "Reply", "says:", "wrote:", "Posted by", "2 days ago"),
}
_ROLES_BEFORE_ARTICLE = (
    Role.NOTICE,
    Role.HEADER,
    Role.MENU,
    Role.FORM,
    Role.SIDEBAR,
    Role.ADVERT,
)
_ROLES_AFTER_ARTICLE = (
    Role.ADVERT,
    Role.COMMENTS,
    Role.FORM,
    Role.SIDEBAR,
    Role.MENU,
    Role.FOOTER,
    Role.NOTICE,
)

# Generic container templates that wrap a section without revealing its role.
_BOX = '<div class="{}">{}</div>'
_CELL = '<td class="{}">{}</td>'
_ROW = f"<tr>{_CELL}</tr>"
_TABLE = f"<table>{_ROW}</table>"


def generate_synthetic_pages(
    words: Sequence[str], n_pages: int
) -> Iterator[tuple[list[Block], list[bool]]]:
    """Yield the blocks and main-text labels of ``n_pages`` pages filled with spans sampled from ``words``."""
    rng = Random(0)
    for _ in range(n_pages):
        blocks = parse_leaf_blocks(
            _PageGenerator(rng, words or ["text"]).page().replace("<a>", "<a href>")
        )
        yield [
            b._replace(text=b.text.replace(_MAIN_TEXT_MARKER, "")) for b in blocks
        ], [_MAIN_TEXT_MARKER in b.text for b in blocks]


class _PageGenerator:
    def __init__(self, rng: Random, words: Sequence[str]):
        self._random, self._words = rng, words
        self._naming = rng.choice([0.0, 0.6, 1.0, 1.0])
        self._paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])
        self._frame = rng.choice([_BOX] * 6 + [_ROW, _CELL, _TABLE])

    def page(self) -> str:
        if self._chance(0.06):
            return self._body()
        if self._chance(0.04):
            return "".join(
                self._part(role, True)
                for role in _ROLES_AFTER_ARTICLE
                if self._chance(0.4)
            )
        section_prob = self._random.uniform(0.2, 0.8)
        before, after = (
            [self._part(role) for role in roles if self._chance(section_prob)]
            for roles in (_ROLES_BEFORE_ARTICLE, _ROLES_AFTER_ARTICLE)
        )
        article = self._article()
        if self._chance(0.4):
            n_nested = self._random.randint(0, min(2, len(after)))
            article = self._wrap(Role.MAIN, article + "".join(after[:n_nested]))
            after = after[n_nested:]
        page = "".join([*before, article, *after])
        for _ in range(self._random.choice([0, 0, 1, 3])):
            page = self._nameless(page)
        if self._chance(0.05):
            page = self._wrap(
                self._random.choice([Role.FORM, Role.SIDEBAR]), page, True
            )
        return f"<table>{page}</table>" if self._frame in (_ROW, _CELL) else page

    def _article(self) -> str:
        semantic = self._chance(self._naming)
        role = self._random.choice([Role.ARTICLE, Role.ARTICLE, Role.MAIN])
        headline = f"<h1>{self._main_text(1, 14)}</h1>" if self._chance(0.75) else ""
        if semantic and role == Role.ARTICLE and self._chance(0.2):
            headline = f"<header>{headline}<p>{self._text(2, 8)}</p></header>"
        parts = (
            [headline, self._body()]
            if semantic
            else [headline, self._paragraph(25), self._body()]
        )
        while self._chance(0.3):
            parts.append(
                self._links()
                if self._chance(0.1)
                else self._part(self._random.choice(_ROLES_AFTER_ARTICLE), True)
            )
            parts.append(self._body() if self._chance(0.6) else "")
        return (
            self._wrap(role, "".join(parts), True)
            if semantic
            else self._nameless("".join(parts))
        )

    def _body(self) -> str:
        elements = [
            self._paragraph() if self._chance(0.75) else self._insert()
            for _ in range(self._size(1, 9))
        ]
        body = "".join(elements)
        return self._random.choice(
            [body, body, body, f"<section>{body}</section>", self._nameless(body)]
        )

    def _paragraph(self, min_words: int = 0) -> str:
        text = self._main_text(min_words or self._random.choice([1, 8, 20]), 160)
        if self._chance(0.3):
            tag = self._random.choice(["a", "a", "b", "span"])
            wrap_all = not min_words and self._chance(0.15)
            text = (
                f"<{tag}>{text}</{tag}>"
                if wrap_all
                else f"{text} <{tag}>{self._text(1, 6)}</{tag}>"
            )
        return f"<{self._paragraph_tag}>{text}</{self._paragraph_tag}>"

    def _insert(self) -> str:
        """Generate an in-article heading, list, table or similar from a tag path whose leaf tag wraps each item."""
        tag_paths = "h2 h3 h4 ul/li ol/li dl/dt dl/dd blockquote blockquote/p pre table/tbody/tr/td table/tr/th span"
        *parent_tags, leaf_tag = self._random.choice(
            [*tag_paths.split(), "figure/figcaption"]
        ).split("/")
        inner = "".join(
            f"<{leaf_tag}>{self._main_text(1, 30)}</{leaf_tag}>"
            for _ in range(self._size(1, 5) if parent_tags else 1)
        )
        return "".join(
            [
                *(f"<{tag}>" for tag in parent_tags),
                inner,
                *(f"</{tag}>" for tag in reversed(parent_tags)),
            ]
        )

    def _part(self, role: Role, semantic: bool = False) -> str:
        """Generate a boilerplate section. With semantic markup, its content may be identical in style to an article."""
        semantic = semantic or self._chance(self._naming)
        if role == Role.MENU:
            inner = self._links()
        elif role == Role.COMMENTS:
            max_words = 150 if semantic else 40
            posts = (
                f"{self._line(role)}<p>{self._text(4, max_words)}</p>"
                for _ in range(self._size(1, 5))
            )
            post_role = self._random.choice([Role.COMMENTS, Role.ARTICLE, Role.MAIN])
            inner = "".join(
                self._wrap(post_role, post) if semantic else self._nameless(post)
                for post in posts
            )
        elif semantic and self._chance(0.3):
            inner = self._body().replace(_MAIN_TEXT_MARKER, "")
        else:
            inner = "".join(self._line(role) for _ in range(self._size(1, 3)))
            inner += (
                self._links()
                if role in (Role.HEADER, Role.SIDEBAR, Role.FOOTER)
                and self._chance(0.6)
                else ""
            )
        return self._wrap(role, inner, True) if semantic else self._nameless(inner)

    def _line(self, role: Role) -> str:
        phrase = self._random.choice(_PHRASES[role])
        filler = self._text(1, 16)
        text = self._random.choice([phrase, filler, f"{phrase} {filler}"])
        tag = self._random.choice(
            ["", "", "p", "div", "span", "a", "h1" if role == Role.HEADER else "h3"]
        )
        return f"<{tag}>{text}</{tag}> " if tag else f"{text} "

    def _links(self) -> str:
        use_phrases = self._chance(0.4)
        n_links = self._size(3, 9)
        texts = (
            (
                self._random.choice(_PHRASES[Role.MENU])
                if use_phrases
                else self._text(1, 6)
            )
            for _ in range(n_links)
        )
        if self._chance(0.7):
            return (
                "<ul>" + "".join(f"<li><a>{text}</a></li>" for text in texts) + "</ul>"
            )
        return self._nameless(
            self._random.choice([" ", " | "]).join(f"<a>{text}</a>" for text in texts)
        )

    def _wrap(self, role: Role, inner: str, semantic: bool = False) -> str:
        if not semantic and not self._chance(self._naming):
            return self._nameless(inner)
        tags, class_names = (options.split() for options in ROLE_MARKUP[role])
        if tags and self._chance(0.5):
            tag = self._random.choice(tags)
            return f"<{tag}>{inner}</{tag}>"
        tag = self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{self._random.choice(class_names)}">{inner}</{tag}>'

    def _nameless(self, inner: str) -> str:
        class_name = (
            "".join(self._random.choices(string.ascii_lowercase, k=6))
            if self._chance(0.6)
            else ""
        )
        needs_table = self._frame in (_ROW, _CELL) and "<td class" in inner
        return self._frame.format(
            class_name, f"<table>{inner}</table>" if needs_table else inner
        )

    def _main_text(self, min_words: int, max_words: int) -> str:
        return _MAIN_TEXT_MARKER + self._text(min_words, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        n_words = self._size(min_words, max_words)
        words = (
            self._words[position % len(self._words)]
            for position in range(start, start + n_words)
        )
        return html.escape(" ".join(words)) + (
            "." if n_words > 5 and self._chance(0.7) else ""
        )

    def _size(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly from ``[low, high)``, favouring small values."""
        return int(low * (high / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
