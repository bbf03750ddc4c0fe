"""Synthetic training pages with known labels, built from corpus words and random site layouts.

Crawled pages can only be labelled where their markup is explicit. Synthetic pages also teach the
labeller to recognize menus, adverts and comments that have no identifying tags or classes.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence
from html import escape

# Common boilerplate phrases, by type.
PHRASES = {
    "link": (
        "Home",
        "About us",
        "Contact",
        "Privacy policy",
        "Sign in",
        "Read more",
        "Reply",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "Subscribe to our newsletter.",
    ),
    "advert": ("Advertisement", "Sponsored content", "Buy now and save!"),
    "heading": ("Comments", "Related articles", "Most read", "Leave a reply"),
    "footer": ("© All rights reserved.", "Copyright © Terms of use apply."),
}

# Maps each page section to its semantic HTML tag and common CSS class names.
PAGE_SECTIONS = {
    "header": ("header", ("header", "site-header", "masthead", "topbar")),
    "menu": ("nav", ("menu", "nav", "navbar", "breadcrumbs")),
    "notice": ("div", ("cookie-banner", "notice", "consent", "alert")),
    "advert": ("div", ("ad", "ad-slot", "sponsored", "promo")),
    "sidebar": ("aside", ("sidebar", "related", "widget")),
    "form": ("form", ("newsletter", "search", "login")),
    "comments": ("section", ("comments", "discussion", "comment-list")),
    "comment": ("article", ("comment", "reply")),
    "footer": ("footer", ("footer", "site-footer", "copyright")),
    "main": ("main", ("main", "content", "container", "wrapper")),
    "article": ("article", ("post", "entry-content", "story", "article-body", "text")),
}

# Elements inserted between article paragraphs, as nested tags. Common ones are listed twice.
ARTICLE_ELEMENTS = """h2 h2 h3 h4 ul>li ul>li ol>li blockquote blockquote>p pre table>tr>td table>tbody>tr>th
figure>figcaption dl>dd section>p""".split()


class SyntheticPage:
    """A random page: ``html`` holds its markup and ``article`` the texts of its article blocks."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._rng = words, rng
        self._style = rng.choice(("semantic", "classes", "anonymous", "mixed"))
        self._in_tables = self._chance(0.15)
        self.article: set[str] = set()

        main_html = self._some(0.2, self._menu, self._advert) + self._article()
        main_html += self._some(
            0.4, self._comments, self._advert, self._sidebar, self._form
        )
        body = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        body += self._some(0.2, self._sidebar)
        body += self._part("main", main_html) if self._chance(0.5) else main_html
        body += self._some(0.3, self._sidebar) + self._some(0.9, self._footer)
        body += self._some(0.2, self._notice)
        self.html = f"<body>{self._box(body) if self._chance(0.4) else body}</body>"

    def _article(self) -> str:
        if self._chance(0.03):
            return ""
        title = self._kept(
            self._rng.choice(("h1", "h1", "h1", "h2")), self._text(1, 12)
        )
        title = title if self._chance(0.9) else ""
        tag = "p" if self._chance(0.75) else self._rng.choice(("div", "br"))
        body = ""
        for _ in range(self._rng.choice((1, 2, 3, 4, 6, 9, 14))):
            body += self._kept(
                tag, self._text(1, 8) if self._chance(0.2) else self._text(8, 110)
            )
            body += self._some(0.25, self._insert) + self._some(0.07, self._advert)
        if self._style != "anonymous":
            body += self._some(
                0.1, self._footer, self._sidebar, self._comments, self._form
            )
        if self._style == "semantic" and self._chance(0.3):
            title = f"<header>{title}</header>"
        if self._chance(0.3):
            body = self._box(body, self._rng.choice(("div", "div", "section")))
        elif self._style != "semantic" and self._chance(0.1):
            return title + self._part("article", body)
        return self._part("article", title + body)

    def _insert(self) -> str:
        """Generate an article element such as a subheading, list, quotation or table."""
        *parent_tags, tag = self._rng.choice(ARTICLE_ELEMENTS).split(">")
        count = self._rng.randint(2, 4) if tag in ("li", "td", "th", "dd") else 1
        inner_html = "".join(self._kept(tag, self._text(1, 14)) for _ in range(count))
        for parent_tag in reversed(parent_tags):
            inner_html = f"<{parent_tag}>{inner_html}</{parent_tag}>"
        return inner_html

    def _kept(self, tag: str, text: str) -> str:
        self.article.add(text)
        words = escape(text).split()
        if self._chance(0.2) and (len(words) > 4 or self._style == "semantic"):
            link_start = self._rng.randrange(len(words))
            link_end = link_start + self._rng.randint(1, 1 + len(words) // 2)
            words[link_start:link_end] = [
                f"<a>{' '.join(words[link_start:link_end])}</a>"
            ]
        content = " ".join(words)
        return (
            f"{content}<br><br>" if tag == "br" else self._box(content, tag, named=0.1)
        )

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.6) else self._line(1, 3)
        site_name = self._box(site_name, self._rng.choice(("div", "div", "p", "h1")))
        tagline = self._box(self._line(2, 9), "p") if self._chance(0.4) else ""
        return self._part(
            "header", site_name + tagline + self._some(0.4, self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _notice(self) -> str:
        text = self._line(6, 40, "notice") + " " + self._some(0.5, self._link)
        return self._part("notice", self._box(text, "p") if self._chance(0.5) else text)

    def _advert(self) -> str:
        text = self._line(2, 25, "advert")
        text = f"<a>{text}</a>" if self._chance(0.5) else text
        return self._part("advert", self._box(text, "p") if self._chance(0.3) else text)

    def _sidebar(self) -> str:
        def make_teasers() -> str:
            indices = range(self._rng.randint(1, 3))
            return "".join(
                self._box(f"<h4>{self._link(8)}</h4>{make_blurb()}") for _ in indices
            )

        def make_blurb() -> str:
            return f"<p>{self._line(6, 60)}</p>"

        inner_html = self._some(0.4, make_teasers, make_blurb) + self._some(
            0.7, lambda: self._links(9)
        )
        return self._part("sidebar", self._some(0.7, self._heading) + inner_html)

    def _comments(self) -> str:
        author_tag = self._rng.choice(("div", "p", "h4", "b"))
        link_author = self._chance(0.5)
        show_author = self._chance(0.8)
        inner_html = self._some(0.7, self._heading)
        for _ in range(self._rng.randint(1, 5)):
            author = self._box(
                self._link() if link_author else self._line(1, 4), author_tag
            )
            body = "".join(
                f"<p>{self._line(2, 90)}</p>" for _ in range(1 + self._chance(0.2))
            )
            inner_html += self._part(
                "comment", author * show_author + body + self._some(0.3, self._link)
            )
        return self._part("comments", inner_html + self._some(0.3, self._form))

    def _form(self) -> str:
        text = self._box(self._line(1, 20, "notice"), self._rng.choice(("label", "p")))
        return f"<form>{text}<input></form>"

    def _footer(self) -> str:
        text = self._line(3, 30, "footer")
        text = self._box(text, "p") if self._chance(0.6) else text
        return self._part("footer", self._some(0.5, lambda: self._links(3)) + text)

    def _heading(self) -> str:
        return self._box(
            self._line(1, 4, "heading"), self._rng.choice(("h2", "h3", "h4"))
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._rng.randint(2, 6))]
        if self._chance(0.35):
            return self._rng.choice((" ", " | ", " &gt; ")).join(links)
        list_tag, item_tag = ("ul", "li") if self._chance(0.8) else ("div", "div")
        return self._box(
            "".join(f"<{item_tag}>{link}</{item_tag}>" for link in links), list_tag
        )

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._line(1, max_words, 'link')}</a>"

    def _part(self, section: str, inner_html: str) -> str:
        tag, classes = PAGE_SECTIONS[section]
        style = self._style
        if style == "mixed":
            style = self._rng.choice(
                ("semantic", "semantic", "classes", "classes", "anonymous")
            )
        if style == "anonymous" and self._in_tables:
            return f"<table><tr>{self._box(inner_html, 'td')}</tr></table>"
        if style == "anonymous":
            return self._box(inner_html)
        if style == "semantic" and tag not in ("div", "section") and self._chance(0.7):
            return self._box(inner_html, tag)
        tag = tag if style == "semantic" else "div"
        return f'<{tag} class="{self._rng.choice(classes)}">{inner_html}</{tag}>'

    def _box(self, inner_html: str, tag: str = "div", named: float = 0.5) -> str:
        css_class = "".join(
            self._rng.choices(string.ascii_lowercase, k=7)
        ) * self._chance(named)
        return (
            f'<{tag} class="{css_class}">{inner_html}</{tag}>'
            if css_class
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _line(
        self, min_words: int, max_words: int, phrase_type: str | None = None
    ) -> str:
        use_phrase = phrase_type and self._chance(0.3)
        return escape(
            self._rng.choice(PHRASES[phrase_type])
            if use_phrase
            else self._text(min_words, max_words)
        )

    def _text(self, min_words: int, max_words: int) -> str:
        text = " ".join(
            self._rng.choices(self._words, k=self._rng.randint(min_words, max_words))
        )
        return text + "." * self._chance(0.85 if max_words > 14 else 0.3)

    def _some(self, probability: float, *builders) -> str:
        """Call each builder with the given probability, in random order, and join the results."""
        shuffled = self._rng.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
