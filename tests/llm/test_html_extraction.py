import time

import pytest

from kwaal.llm.html_extraction import main_text, page_articles

# An invented page with everything that stands around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site work better for you and for everybody.</p></div>
<article><h1>Head&shy;line &amp; more</h1><!-- <p>no</p> --><p>First <b>para</b>graph
with a <a href="x>y">link</a>.<br>Next line<p>Short.<ul><li>One</li><li>Two</li></ul>
<script>document.write("</p>no")</script><div class="ad">Buy this fine product now, only today and only here!</div>
<section id="comments"><p>I liked this article very much, thank you for writing it.</p></section></article>
<aside><p>Other readers also looked at these many fine things.</p></aside>
<form><p>Your name and address please</p><button>Send</button></form><footer>&copy; 2020 Site</footer></body></html>"""


def test_only_the_article_is_kept():
    assert main_text(PAGE) == "Head\xadline & more\n\nFirst paragraph with a link. Next line\n\nShort.\n\nOne\n\nTwo"


def test_page_without_an_article_element():
    body = "This long paragraph tells a story in many words, as the main text of a page mostly does. " * 2
    menu = "".join(f"<li><a href=/{i}>Item {i}</a>" for i in range(5))
    assert main_text(f"<body><ul>{menu}</ul><div><p>{body}</p><p>{body}</p></div>") == f"{body.strip()}\n\n{body.strip()}"


@pytest.mark.parametrize("element", ["article", "div"])
@pytest.mark.parametrize("footer", ["", "<footer>&copy; 2020 Site</footer>", "<div>Site of 2020</div>"])
def test_one_paragraph_right_after_a_menu(element, footer):
    body = "One long paragraph is all there is. " * 20
    page = f"<body><ul><li><a href=/a>Home</a><li><a href=/b>All news</a></ul><{element}><p>{body}</p></{element}>{footer}"
    assert main_text(page).startswith(body.strip())


@pytest.mark.parametrize("element", ["article", "div"])
def test_headline_between_menu_and_byline(element):
    body = "The story goes on for some time. " * 9
    page = f"<nav><a href=/a>All news</a></nav><{element}><h1>Harbour bridge opens again today</h1><p>By Ann</p><p>{body}</p></{element}>"
    assert main_text(page) == f"Harbour bridge opens again today\n\nBy Ann\n\n{body.strip()}"


@pytest.mark.parametrize("before", [(0, 0.0), (1, 1.0), (3, 1.0), (9, 0.6), (2, 0.0), (80, 0.0)])
@pytest.mark.parametrize("after", [(0, 0.0), (2, 1.0), (3, 0.0), (16, 0.0), (80, 0.0)])
def test_plain_text_is_kept_whatever_stands_around_it(before, after):
    def block(words, linked):
        n = round(words * linked)
        return f"<p><a href=/x>{'link ' * n}</a>{'plain ' * (words - n)}</p>"

    for n, element in ((1, "article"), (6, "article"), (300, "article"), (25, "div"), (300, "div")):
        text = " ".join(["story"] * n)
        assert text in main_text(f"<{element}>{block(*before)}<p>{text}</p>{block(*after)}</{element}>").split("\n\n")


@pytest.mark.parametrize(
    "start",
    [
        '<body class="single has-sidebar"><article>',
        '<html class="cookies"><body id=social><main class="widget"><article class="post comments-open">',
        '<body><div class="layout has-sidebar"><div class="post comments-open">',
        "<body><div class='content-sidebar-wrap no-ads'><div id=story>",
    ],
)
def test_names_that_tell_of_the_page_do_not_hide_the_article(start):
    body = "The story goes on for some time. " * 9
    assert main_text(f"{start}<h1>Harbour bridge opens again</h1><p>{body}</p>") == f"Harbour bridge opens again\n\n{body.strip()}"


LEAKING = ["ad-300x250", "related-articles", "cookie-policy", "sidebar-left", "user-comments", "adsbygoogle", "navMenu"]


@pytest.mark.parametrize("name", ["comments", "comment-list", "site-nav", "cookie-notice", "box related-posts", "ad_slot-3", "Newsletter-signup", *LEAKING])
def test_named_boxes_beside_the_article_are_left_out(name):
    body, other = "The story goes on for some time. " * 9, "Something else stands here in quite a few words. " * 3
    assert main_text(f'<main><p>{body}</p><div class="{name}"><p>{other}</p></div></main>') == body.strip()
    assert main_text(f'<article><p>{body}</p><article class="comment"><p>{other}</p></article></article>') == body.strip()


@pytest.mark.parametrize("html,text", [(None, ""), ("", ""), ("<p", ""), ("<article>a < b &lt;i&gt;</article>", "a < b <i>"), ("<script>x", "")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, None, "t"), (1, "u", PAGE, "t"), (None, "u", "<main>" + "<p>é b</p>" * 20_000, "t")], "page_id long, url string, html string, text string")
    rows = page_articles(pages).collect()
    assert [r["n_chars"] for r in rows] == [0, len(main_text(PAGE)), 20_000 * 5 - 2]
    assert page_articles(pages.limit(0)).collect() == []


def test_anchor_that_is_never_closed_hides_nothing():
    body = "The story goes on for some time. " * 9
    for anchor in ('<a name="top">', "<p>See <a href=/x>this</p>", "<p>See <a href=/x>this<p>"):
        assert body.strip() in main_text(f"<body>{anchor}<div><p>{body}</p><p>{body}</p></div>")


def test_link_around_blocks_counts_as_link():
    cards = "".join(f"<a href=/{i}><h3>Other story {i}</h3><p>More here</p></a>" for i in range(6))
    body = "The story goes on for some time. " * 9
    assert main_text(f"<div><p>{body}</p></div><div>{cards}</div>") == body.strip()


def test_cells_and_items_beside_the_article():
    body, other = "The story goes on for some time. " * 9, "Something else stands here in quite a few words. " * 3
    cells = f"<table><tr><td class=sidebar><p>{other}</p><td><p>{body}</p><table><tr><td>In</table><p>After</p></table>"
    assert main_text(f"<article>{cells}</article>") == f"{body.strip()}\n\nIn\n\nAfter"
    items = f"<ul><li class=comment><p>{other}</p><ul><li><p>{other}</p></ul><p>{other}</p><li><p>{body}</p></ul>"
    assert main_text(f"<article>{items}</article>") == body.strip()
    assert main_text(f"<article><dl><dd class=advert><p>{other}</p></dd><dt>Term</dl></article>") == "Term"


def test_advert_inside_a_block():
    page = "<article><p>One <span class=ad>Buy <span>this</span> now</span>two <ins class='adsbygoogle'>x</ins> three<p>four</article>"
    assert main_text(page) == "One two three\n\nfour"
    assert main_text("<article><p>One <span class=ad>never closed</p><p>two</p></article>") == "One\n\ntwo"


@pytest.mark.parametrize("piece", ["<div>", "<div><p>a", "<li>", "<article class=x><td>", "</p><div></ul>", '<a href="'])
def test_deep_pages_take_no_longer_than_flat_ones(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 15  # seconds; searching all open elements for each tag takes minutes
