"""Main texts of made-up pages with the usual surroundings."""

import timeit

from tripmart.llm.main_text import main_text, with_main_text

LONG = "The first sentence has some length, a comma, and an end."


def page(body, head=""):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style>{head}<script>var t='</p>';</script></head><body>{body}</body></html>"


def test_article_with_unclosed_elements():
    html = page(
        f"<nav><ul><li><a href='/x'>Menu</a></li></ul></nav><!-- ad --><div class=\"ad\">Buy, now, here!</div>"
        f"<article><h1>Head &amp;&amp; more</h1><p><b>{LONG}<br><p>Two\n  <i>wo</i>rds, t&eacute;xt.</p><p>&lt;b&gt;</p>"
        f"<div class='comments'><p>Nice, very nice, article!</p></div></article><footer>&copy; me</footer>"
    )
    assert main_text(html) == f"Head && more {LONG} Two words, téxt. <b>"


def test_best_container_and_siblings_without_an_article():
    html = page(
        f"<div id=top><a href=/a>Home</a> <a href=/b>News</a></div><div id=page><div class='sidebar'><p>{LONG}</p></div>"
        f"<div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p><ul><li>one</li><li>two</ul></div>"
        f"<div><a href=/c>More links, more links, more</a></div><form><p>{LONG}</p></form></div>"
    )
    assert main_text(html) == f"Title {LONG} {LONG} {LONG} one two"


def test_short_sections_and_bare_text_without_an_article():
    menu = "<a href=/a>Home</a> <a href=/b>News</a>"
    html = page(f"<div id=page>{menu}<section>{f'<p>{LONG}</p>' * 20}</section><section><p>The end.</p></section><div>Bare <a href=/c>t</a>ext.</div><div>{menu}</div></div>")
    assert main_text(html) == f"{' '.join([LONG] * 20)} The end. Bare text."
    assert main_text(page(f"<div>{menu}</div><div><div>{LONG}</div><div>{LONG}<br>More, <i>of</i> it.</div><div>End</div></div>")) == f"{LONG} {LONG} More, of it. End"


def test_wrappers_named_after_their_sidebar_keep_the_article():
    side = f"<div class='sidebar'><p>{LONG}</p></div>"
    for name in ("class='content-sidebar-wrap'", "class=has-sidebar", "id='with_comments'"):
        assert main_text(page(f"<div {name}><article><p>{LONG}</p></article>{side}</div>")) == LONG
        assert main_text(page(f"<div {name}><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>{side}</div>")) == f"{LONG} {LONG} {LONG}"
    comments = f"<div id=comments>{f'<article class=comment><p>{LONG}</p></article>' * 9}</div>"
    assert main_text(page(f"<main><p>{LONG}</p>{comments}</main>")) == LONG


def test_attribute_values_are_not_attributes():
    html = page("<article><p>All <a href='/hidden-costs' title='an id=ad hidden'>hidden costs</a> count.</p><p hidden>Not this.</p></article>")
    assert main_text(html) == "All hidden costs count."


def test_pages_inside_a_form():
    search = "<form><p>Search, find, look for anything here</p></form>"
    assert main_text(page(f"<form id=aspnetForm><nav>Menu</nav><article><p>{LONG}</p></article>{search}</form>")) == LONG
    assert main_text(page(f"<form>{search}<div><p>{LONG}</p><p>{LONG}</p></div></form>")).endswith(f"{LONG} {LONG}")


def test_an_article_ends_an_open_header():
    assert main_text(page(f"<header><h1>Site</h1><nav><a href=/>Home</a><main><p>{LONG}</p></main>")) == LONG
    assert main_text(page(f"<article><header><h1>Title</h1></header><p>{LONG}</p></article>")) == LONG


def test_class_names_about_a_subject_are_kept():
    html = f"<article><p class='social-history'>{LONG}</p><p class=ad-slot>Buy</p><div class='share-buttons'>Tell</div><p id='searchAndRescue'>Saved.</p></article>"
    assert main_text(page(html)) == f"{LONG} Saved."


def test_a_closing_section_with_some_links_stays():
    end = "<div><p>More is told in <a href=/r>the long report</a> of May.</p></div>"
    html = page(f"<div id=x><div><p>{LONG}</p><p>{LONG}</p></div>{end}<div><a href=/a>Home</a> <a href=/b>News</a></div></div>")
    assert main_text(html) == f"{LONG} {LONG} More is told in the long report of May."


def test_time_grows_with_the_page_not_with_its_depth():
    def seconds(n):
        html = f"<div>{LONG}" * n + "</i>" * n
        return min(timeit.repeat(lambda: main_text(html), number=1, repeat=3))

    assert seconds(16_000) < 16 * seconds(2000)


def test_odd_pages(spark):
    assert [main_text(x) for x in (None, "", "<p>", "<", "plain, text", "<script>x", "a <b", "<p title='x>y'>z, z</p>", "</p></div>")] == [
        "", "", "", "<", "plain, text", "", "a", "z, z", ""]
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    pages = spark.createDataFrame([(1, None, "u"), (2, page(f"<p>{LONG}</p>"), "v"), (2, "", None)], "page_id int, html string, page string")
    found = with_main_text(pages)
    assert found.columns == ["page_id", "page", "text"]
    assert sorted(map(str, [tuple(r) for r in found.collect()])) == ["(1, 'u', '')", f"(2, 'v', '{LONG}')", "(2, None, '')"]
    assert with_main_text(pages.limit(0)).count() == 0


def test_articles_of_the_given_pages(spark, sf_mid):
    import html as h
    import re

    for row in spark.read.parquet(f"{sf_mid}/pages.parquet").collect():
        inner = re.search(r"<article>(.*?)(</article>|$)", row["html"], re.S)[1]
        plain = re.sub(r"</?b>", "", inner)
        assert main_text(row["html"]) == " ".join(h.unescape(re.sub(r"<[^>]*>", " ", plain)).split()), row["page_id"]
