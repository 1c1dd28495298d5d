"""HTML extraction on pages rendered here from known values (made-up pages)."""

import datetime as dt
import html as html_lib

from murmur.functions import html as parser
from murmur.operators import pages

T = dt.datetime(2024, 5, 1, 12, 0)


def card(layout, title=None, date=None, link="keep", anchor=True):
    inner = ""
    if title is not None:
        inner += f'<h3 class="card-title"> {html_lib.escape(title)} </h3>'
    if date is not None:
        inner += f'<small class="text-muted time">\n {date} </small>'
    if anchor:
        href = "" if link is None else f' href="{link}"'
        inner = f'<a class="stretched-link"{href}>{inner}</a>'
    return f'<div class="{layout}"><div class="card">{inner}</div></div>'


L1 = "col-12 col-sm-6 col-md-4 col-xl-3"
L2 = "col-12 col-sm-6 col-md-6 col-xl-4 px-2"

SEARCH = (
    "<html><head><script>if (a < b) { document.write('</p>'); }</script></head><body>"
    '<div class="search_results row">'
    + card(L2, "Second & layout", "Monday 6 May 2024 - 10:00", "https://n.example/a/2.html")
    + card(L1, "First", "Sunday 5 May 2024 - 09:00", "https://n.example/a/1.html")
    + card(L1, "No date", None, "https://n.example/a/3.html")
    + card(L1, "No href", "Sunday 5 May 2024 - 09:30", None)
    + card(L1, "No anchor", "Sunday 5 May 2024 - 09:45", anchor=False)
    + "</div></body></html>"
)

ARTICLE = (
    "<html><body><article>"
    '<h1 class="post-title">  Title &quot;one&quot;\n</h1>'
    '<span class="date-post">\n Monday 6 May 2024 - 11:00 </span>'
    '<section class="box-tags"><a> city </a><a>bus</a></section>'
    '<div class="article-content"><p>first <b>bold</p><p>second<p>third</div>'
    "<script>var x = '</p>';</script>"
    "</article>"
    '<ul class="comment-list hide-comments">'
    '<li class="comment even thread-even depth-1 not-reply"><div class="comment-date"> d1 </div>'
    '<div class="comment-text"><p> good one </p></div><span class="comment-recat-number"> 12 </span></li>'
    '<li class="comment odd thread-odd depth-1 not-reply"><div class="comment-date">d2</div>'
    '<div class="comment-text">odd class</div><span class="comment-recat-number">3</span></li>'
    '<li class="comment even thread-even depth-1 not-reply"><div class="comment-date">d3</div>'
    '<div class="comment-text">no reactions</div></li>'
    '<li class="comment even thread-even depth-1 not-reply"><div class="comment-date">d4</div>'
    '<div class="comment-text">x</div><span class="comment-recat-number">n/a</span></li>'
    "</ul></body></html>"
)

BARE = "<html><body><h1>Nothing here</h1><p>cut short <b>mid"


def test_search_cards_in_layout_order():
    cards = parser.search_cards(parser.parse(SEARCH))
    assert [c["title"] for c in cards] == ["First", "No href", "Second & layout"]
    assert cards[0]["date_text"] == "Sunday 5 May 2024 - 09:00"
    assert cards[1]["link"] is None
    assert cards[2]["link"] == "https://n.example/a/2.html"


def test_article_fields_and_comments():
    root = parser.parse(ARTICLE)
    fields = parser.article_fields(root)
    assert fields["title"] == 'Title "one"'
    assert fields["date_text"] == "Monday 6 May 2024 - 11:00"
    assert fields["tags"] == "city, bus"
    assert fields["body"] == "first bold\nsecond\nthird"
    comments = parser.article_comments(root)
    assert [c["comment_text"] for c in comments] == [" good one ", "x"]
    assert comments[0]["comment_date"] == " d1 " and comments[0]["reactions"] == " 12 "


def test_missing_parts_and_cut_pages():
    root = parser.parse(BARE)
    assert parser.search_cards(root) == []
    assert parser.article_fields(root) == {"title": "not available",
                                           "date_text": "not available", "tags": "", "body": None}
    assert parser.article_comments(root) == []


def test_page_operators(spark):
    rows = [("https://n.example/search?q=city", "city", T, SEARCH),
            ("https://n.example/a/1.html", None, T, ARTICLE),
            ("https://n.example/a/1.html", None, T + dt.timedelta(hours=1), ARTICLE),
            ("https://n.example/a/2.html", None, T, BARE),
            ("https://n.example/a/9.html", None, T, None),
            ("https://n.example/a/8.html", None, T, "<<<>>>&&&<p"),
            ("https://n.example/search?q=x", "x", T, BARE)]
    df = spark.createDataFrame(rows, "page_url string, keyword string, fetched_at timestamp, "
                                     "html string")
    parsed = pages.parse_pages(df, search=True).union(pages.parse_pages(df, search=False)).cache()
    cards = pages.search_cards(parsed)
    assert [r["card_position"] for r in cards.orderBy("card_position").collect()] == [1, 2, 3]
    arts = pages.extract_articles(parsed)
    assert arts.count() == 4
    comments = pages.article_comments(parsed)
    assert comments.count() == 4
    links = pages.resolve_links(cards, arts)
    # card 1 links an article fetched twice; card 3 links a page with no title
    assert sorted((r["card_position"], r["title"]) for r in links.collect()) == [
        (1, 'Title "one"'), (1, 'Title "one"'), (3, "not available")]
    dated = pages.drop_invalid_dates(arts)
    assert sorted(r["page_url"] for r in dated.collect()) == ["https://n.example/a/1.html"] * 2
    counts = comments.select(pages.reactions_count(comments["reactions"])).collect()
    assert sorted(r[0] for r in counts if r[0] is not None) == [12, 12]
    parsed.unpersist()


def test_arbitrary_markup_never_fails():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up fragments of broken markup, shuffled together.
    pieces = st.sampled_from(["<p>", "</p>", "<div class=\"article-content\">", "</div>", "<b>",
                              "<script>", "</script>", "<!--", "-->", "<li class=\"comment even "
                              "thread-even depth-1 not-reply\">", "&amp;", "&#x1F600;", "<", ">",
                              "<a href=\"x\">", "text", "é", "</ul>", "<br/>", "<![CDATA[", "\x00"])

    @settings(max_examples=200, deadline=None)
    @given(st.lists(pieces, max_size=40))
    def check(parts):
        html = "".join(parts)
        for is_search in (True, False):
            page = parser.parse_page(html, is_search)
            assert isinstance(page["cards"], list) and isinstance(page["comments"], list)

    check()
