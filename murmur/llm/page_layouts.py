"""Labelled training pages: common page layouts filled with made-up words.

Each page comes with its main text, so that a model can learn which blocks
belong to the article from their place in the page and their shape.
"""

from __future__ import annotations

import html
import random

#: Names that sites give to the parts of a page, by part.
NAMES = {
    "article": ["article", "content", "post", "entry-content", "article-body", "story", "main-content", "text", "page-content"],
    "header": ["header", "masthead", "top-bar", "site-header", "branding"],
    "menu": ["menu", "navigation", "navbar", "nav-links", "breadcrumbs", "main-menu"],
    "sidebar": ["sidebar", "related", "widget", "aside", "recommended", "more-stories"],
    "notice": ["cookie-notice", "consent", "banner", "alert", "notice", "newsletter", "popup"],
    "advert": ["ad", "ads", "advert", "sponsored", "promo", "ad-slot"],
    "comments": ["comments", "comment-list", "discussion", "responses", "reader-comments"],
    "footer": ["footer", "copyright", "site-footer", "legal", "bottom"],
    "form": ["search", "subscribe", "login", "signup", "contact-form"],
}
#: Elements that HTML has for these parts.
ELEMENTS = {"article": ["article", "main", "section"], "header": ["header"], "menu": ["nav"], "sidebar": ["aside"],
            "footer": ["footer"], "form": ["form"]}


class Page:
    """One random page; ``html`` and ``text`` hold the page and its main text."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.main: list[str] = []
        self.html = self.page()
        self.text = "\n".join(self.main)

    def words(self, low: int, high: int) -> str:
        letters = "aeioulnrstdmpéüñбщ中"
        made = ["".join(self.random.choices(letters, k=self.random.randint(2, 8))) for _ in range(self.random.randint(low, high))]
        ends = [w + self.random.choice(["", "", "", "", ",", "."]) for w in made]
        return " ".join(ends).capitalize()

    def part(self, kind: str, inner: str) -> str:
        """``inner`` inside an element that is recognisable by its tag, its class, its id, or both."""
        tag = self.random.choice(ELEMENTS.get(kind, ["div"]) + ["div"])
        name = self.random.choice(NAMES[kind])
        mark = self.random.choice([f' class="{name}"', f' id="{name}"', f' class="box {name}"', "" if tag != "div" else f" class={name}"])
        return f"<{tag}{mark}>{inner}</{tag}>"

    def links(self, count: int) -> str:
        items = [f'<a href="/{k}">{self.words(1, 4)}</a>' for k in range(count)]
        return self.random.choice(["<ul><li>" + "</li><li>".join(items) + "</li></ul>", " | ".join(items),
                                   "".join(f"<div>{i}</div>" for i in items)])

    def body(self) -> str:
        """The blocks of the article, some of them left open, with an advert or a form in between at times."""
        blocks = []
        for k in range(self.random.choice([1, 2, 3, 6, 12])):
            text = self.words(*self.random.choice([(1, 5), (8, 40), (40, 120)]))
            tag = self.random.choice(["p"] * 8 + ["h2", "li", "blockquote", "td", "div", "pre"]) if k else "p"
            shown = html.escape(text)
            if self.random.random() < 0.2:
                first, _, rest = shown.partition(" ")
                shown = self.random.choice([f'<a href="#">{first}</a> {rest}', f"<b>{first}</b> {rest}", f"<b>{first} {rest}<br>"])
            outer = {"li": "<ul>%s</ul>", "td": "<table><tr>%s</tr></table>"}.get(tag, "%s")
            end = "" if tag == "p" and self.random.random() < 0.2 else f"</{tag}>"
            blocks.append(outer % f"<{tag}>{shown}{end}")
            self.main.append(text)
            if self.random.random() < 0.08:
                blocks.append(self.part(self.random.choice(["advert", "form", "notice", "sidebar"]), f"<p>{self.words(3, 30)}</p>"))
        return "".join(blocks)

    def page(self) -> str:
        r, other = self.random, lambda kind, low, high: self.part(kind, f"<p>{self.words(low, high)}</p>" if r.random() < 0.5 else self.words(low, high))
        title = self.words(3, 10)
        headline = r.random() < 0.8
        if headline:
            self.main.append(title)
        article = self.part("article", (f"<h1>{html.escape(title)}</h1>" if headline else "") + self.body())
        before = [self.part("header", self.words(1, 6)), self.part("menu", self.links(r.randint(3, 9))), other("notice", 5, 30),
                  other("advert", 4, 40), self.part("form", f"<label>{self.words(1, 3)}</label><button>{self.words(1, 2)}</button>")]
        remark = "".join(f'<div class="comment"><b>{self.words(1, 2)}</b><p>{self.words(4, 60)}</p></div>' for _ in range(r.randint(1, 5)))
        after = [self.part("comments", remark), other("sidebar", 5, 40), self.part("sidebar", self.links(r.randint(2, 6))), other("advert", 4, 40)]
        chosen = [[x for x in parts if r.random() < 0.5] for parts in (before, after)]
        foot = self.part("footer", f"&copy; {self.words(2, 12)}") if r.random() < 0.9 else ""
        return (f"<html><head><title>{html.escape(title)}</title></head><body>{''.join(chosen[0])}{article}"
                f"{''.join(chosen[1])}{foot}</body></html>")


def labelled_pages(count: int = 800) -> list[tuple[str, str]]:
    """Pages and their main texts, the same ones in every run."""
    return [(page.html, page.text) for page in map(Page, range(count))]
