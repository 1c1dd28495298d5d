"""Extraction of search cards, articles and reader comments from landed HTML.

This module is self-contained (standard library only) because Spark ships it
to the Python workers by value: :func:`parse_batches` runs inside
``mapInPandas``, once per page, and a page that cannot be parsed yields empty
fields instead of failing the task.

Markup is repaired the way browsers do for the cases the pages need: void
elements never open a scope, an unclosed ``<p>`` ends where the next ``<p>``
starts or where its parent closes, a stray end tag is ignored, script and
style contents are not text, and a page cut short is read as far as it goes.

Class matching: one class name matches any class of an element; a string of
several names must equal the whole ``class`` attribute.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
# Elements that hold paragraphs of their own: a <p> inside them leaves an outer one open.
HOLDS_P = frozenset((
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol pre section table td th ul li"
).split())


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def has_class(self, cls: str) -> bool:
        value = self.attrs.get("class")
        if value is None:
            return False
        if " " in cls.strip():
            return value == cls
        return cls in value.split()

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str, cls: str | None = None):
        for n in self.iter():
            if n.tag == tag and (cls is None or n.has_class(cls)):
                yield n

    def find(self, tag: str, cls: str | None = None):
        return next(self.find_all(tag, cls), None)

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def _open_tags(self):
        n = self.current
        while n is not None and n is not self.root:
            yield n
            n = n.parent

    def _close(self, node: Node) -> None:
        self.current = node.parent or self.root

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            for n in self._open_tags():
                if n.tag == "p":
                    self._close(n)
                if n.tag == "p" or n.tag in HOLDS_P:
                    break
        if tag == "li" and self.current.tag == "li":
            self._close(self.current)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        for n in self._open_tags():
            if n.tag == tag:
                self._close(n)
                return
        # A stray end tag with no open element is ignored.

    def handle_data(self, data):
        self.current.children.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip a marked section; one of an unknown kind ends at the next '>'."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:  # a page cut short keeps what was read
        pass
    return builder.root


def _stripped(node: Node | None):
    return None if node is None else node.text().strip()


SEARCH_AREA = ("div", "search_results row")
CARD_LAYOUTS = (("div", "col-12 col-sm-6 col-md-4 col-xl-3"),
                ("div", "col-12 col-sm-6 col-md-6 col-xl-4 px-2"))
CARD_TITLE = ("h3", "card-title")
CARD_DATE = ("small", "text-muted time")
CARD_LINK = ("a", "stretched-link")
ARTICLE_TITLE = ("h1", "post-title")
ARTICLE_DATE = ("span", "date-post")
ARTICLE_TAGS = ("section", "box-tags")
ARTICLE_BODY = ("div", "article-content")
COMMENT_AREA = ("ul", "comment-list hide-comments")
COMMENT_ITEM_CLASS = "comment even thread-even depth-1 not-reply"
COMMENT_DATE = ("div", "comment-date")
COMMENT_TEXT = ("div", "comment-text")
COMMENT_REACTIONS = ("span", "comment-recat-number")
NOT_AVAILABLE = "not available"


def search_cards(root: Node) -> list[dict]:
    """Cards of a search page: title, date text and link, in layout order."""
    area = root.find(*SEARCH_AREA)
    if area is None:
        return []
    cards = []
    for layout in CARD_LAYOUTS:
        for card in area.find_all(*layout):
            title = card.find(*CARD_TITLE)
            date = card.find(*CARD_DATE)
            link = card.find(*CARD_LINK)
            if title is None or date is None or link is None:
                continue
            cards.append({"title": _stripped(title), "date_text": _stripped(date),
                          "link": link.attrs.get("href")})
    return cards


def article_fields(root: Node) -> dict:
    """Title, date text, tags and body of an article page."""
    title = _stripped(root.find(*ARTICLE_TITLE))
    date = _stripped(root.find(*ARTICLE_DATE))
    tags_section = root.find(*ARTICLE_TAGS)
    tags = "" if tags_section is None else ", ".join(
        a.text().strip() for a in tags_section.find_all("a"))
    body_div = root.find(*ARTICLE_BODY)
    body = None if body_div is None else "\n".join(
        p.text().strip() for p in body_div.find_all("p"))
    return {"title": NOT_AVAILABLE if title is None else title,
            "date_text": NOT_AVAILABLE if date is None else date,
            "tags": tags, "body": body}


def article_comments(root: Node) -> list[dict]:
    """Reader comments having a date, a text and a reaction count (texts as is)."""
    area = root.find(*COMMENT_AREA)
    if area is None:
        return []
    out = []
    for li in area.find_all("li"):
        if li.attrs.get("class") != COMMENT_ITEM_CLASS:
            continue
        parts = [li.find(*COMMENT_DATE), li.find(*COMMENT_TEXT), li.find(*COMMENT_REACTIONS)]
        if any(p is None for p in parts):
            continue
        out.append({"comment_date": parts[0].text(), "comment_text": parts[1].text(),
                    "reactions": parts[2].text()})
    return out


def parse_page(html: str | None, is_search: bool) -> dict:
    """All fields of one page; a search page gives cards, an article the rest."""
    empty = {"ok": html is not None, "cards": [], "title": None, "date_text": None,
             "tags": None, "body": None, "comments": []}
    if html is None:
        return empty
    try:
        root = parse(html)
        if is_search:
            return {**empty, "cards": search_cards(root)}
        return {**empty, **article_fields(root), "comments": article_comments(root)}
    except Exception:  # broken markup never fails the job
        return {**empty, "ok": False}


PARSED_SCHEMA = (
    "page_url string, keyword string, fetched_at timestamp, ok boolean, "
    "cards array<struct<title:string, date_text:string, link:string>>, "
    "title string, date_text string, tags string, body string, "
    "comments array<struct<comment_date:string, comment_text:string, reactions:string>>"
)


def parse_batches(batches):
    """``mapInPandas`` body: (page_url, keyword, fetched_at, html) -> PARSED_SCHEMA."""
    import pandas as pd

    for pdf in batches:
        rows = []
        for url, keyword, fetched, html in zip(pdf["page_url"], pdf["keyword"],
                                                pdf["fetched_at"], pdf["html"]):
            page = parse_page(html if isinstance(html, str) else None,
                              isinstance(keyword, str))
            rows.append({"page_url": url, "keyword": keyword, "fetched_at": fetched, **page})
        yield pd.DataFrame(rows, columns=["page_url", "keyword", "fetched_at", "ok", "cards",
                                          "title", "date_text", "tags", "body", "comments"])
