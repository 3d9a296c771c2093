import time

import pytest

from strata.llm.html_text import extract_main_text, main_text

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>"</script></head><body>
<header><p>Site name</p></header><nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First   <b>bold</b>
text.<p>Second&nbsp;one.<br>Next<div class="ad">Buy now</div><form><p>Sign up</p><input></form>
<p>Short.</p><section id="comments"><p>A reader writes a comment that is long enough to count.</p></section>
</article><aside><p>Elsewhere on the site there is a lot to read as well.</p></aside><footer>&copy; x</footer>"""


def test_keeps_the_article_only():
    assert main_text(PAGE) == "Head & line\nFirst bold text.\nSecond one. Next\nShort."


def test_page_without_article_element():
    body = "".join(f"<p>Sentence number {i} of the text is here to be read.</p>" for i in range(6))
    html = f"<div><a href=x>One</a> <a href=y>Two</a></div><div id=nav>menu</div><div>{body}</div><div class=footer>f</div>"
    assert main_text(html).split("\n") == [f"Sentence number {i} of the text is here to be read." for i in range(6)]


@pytest.mark.parametrize("html", ["", "<", "<p", "<!-- never closed", "<script>x", "<nav><p>menu", "<a href='>x"])
def test_odd_markup_does_not_fail(html):
    assert main_text(html) in {"", "<", "<p", "<a href='>x", "x"}


def test_unclosed_menu_before_the_article():
    assert main_text("<nav><a>m</a><article><p>Text.</p></article>") == "Text."


@pytest.mark.parametrize("html", [
    '<div class="content-sidebar-wrap"><main><p>Text.</p></main></div>',
    '<body class="has-sidebar"><div class="has-sidebar"><article class="post category-social"><p>Text.</p></article></div>',
    '<div class="widget"><main><div class="widget"><article class="social"><p>Text.</p></article></div></main></div>',
    '<aside><p>Elsewhere</p></aside><div id="comments"><article><p>Text.</p><div class="share">Share</div></article></div>'])
def test_names_around_the_article_do_not_hide_it(html):
    assert main_text(html) == "Text."


def test_text_beside_teasers_is_found():
    body = [f"Sentence number {i} of the text is here to be read." for i in range(6)]
    teasers = "".join(f"<article><h2><a href=x>Other {i}</a></h2><p>Teaser {i}.</p></article>" for i in range(3))
    found = main_text(f"<div>{''.join(f'<p>{b}</p>' for b in body[:4])}{teasers}<p>{body[4]}</p><p>{body[5]}</p></div>")
    assert [line for line in found.split("\n") if line in body] == body


def test_little_text_beside_a_long_article_is_left_out():
    article = "Sentence of the text that is here to be read. " * 20
    note = "<div><p>This site keeps a few things in your browser, and here it tells you so at some length.</p></div>"
    assert main_text(f"{note}<article><p>{article}</p></article>{note}") == article.strip()


def test_linked_blocks_of_the_article_are_kept():
    links = "".join(f"<p><a href=x>Link {i}</a></p>" for i in range(5))
    html = f"<div><a href=x>Home</a></div><article><h1><a href=x>Title</a></h1>{links}<p>Text.</p>{links}</article>"
    listed = [f"Link {i}" for i in range(5)]
    assert main_text(html).split("\n") == ["Title", *listed, "Text.", *listed]


def test_form_around_the_whole_page():
    body = [f"Sentence number {i} of the text is here to be read." for i in range(6)]
    page = "<form id=page><nav><a href=x>Home</a></nav><div>{}</div><footer>f</footer></form>"
    assert main_text(page.format("".join(f"<p>{b}</p>" for b in body))).split("\n") == body
    sign_up = "<form><p>Leave your address and read all that is new here, every single week of the year.</p></form>"
    assert main_text("".join(f"<p>{b}</p>" for b in body) + sign_up).split("\n") == body


def test_formulas_are_text():
    formula = '<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding="tex">x=2</annotation></math>'
    assert main_text(f"<article><p>So {formula} holds.</p></article>") == "So x=2 holds."


@pytest.mark.parametrize("part", [
    "<a ", "<a '>", "<a \"<a >\" ", "<div>", "<div class=ad>", "<div></b>", "<h1>", "<article>x", "<div class=ad><main>",
    "</script ", "<script></script ", "<!-- ", "a" * 9 + "<"])
def test_broken_markup_takes_time_by_its_length(part):
    begun = time.process_time()
    main_text("<" + "b" * 100_000 + part * (500_000 // len(part)))
    main_text(part * (500_000 // len(part)))
    assert time.process_time() - begun < 10   # with the square of the length it takes minutes


def test_number_of_a_character_without_end():
    assert main_text(f"<article><p>A&#{'1' * 5000};B</p></article>") == "A\ufffdB"


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None, "t"), (2, None, PAGE, "t"), (2, None, PAGE, "t"), (3, "u", "", "t")],
                                  "page_id long, url string, html string, text string")
    rows = sorted(extract_main_text(pages).collect(), key=lambda r: r.page_id)
    assert [r.page_id for r in rows] == [1, 2, 2, 3]
    assert rows[0].text == "" and rows[0].n_chars == 0 and rows[1].n_chars == len(rows[1].text)
    assert extract_main_text(pages.limit(0)).count() == 0
