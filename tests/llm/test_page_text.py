"""Main text of web pages; all pages are made up for these tests."""

import pytest

from tidemark.llm.page_text import extract_text, main_text, template_tokens

PARTS = """<nav><a href=/>Home</a></nav><header class=top><p>Site name</p></header><div class="cookie-notice">We use cookies</div>
<aside>Side</aside><form><p>Search</p></form><div id=comments><article class=comment><p>First!</p></article></div>
<div class="adBox"><p>Buy</p></div><footer>&copy; us</footer><script>var a = "<p>no</p>";</script>"""


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &lt;b&gt; text", "plain <b> text"), (PARTS, ""),
    (f"<title>No</title>{PARTS}<article><h1>A &amp; B</h1><p>One\n <b>two</b>th<br>ree<p>Four</article>{PARTS}", "A & B\nOne twoth ree\nFour"),
    ("<article><p><b>Never closed.<br><p>Next</p></article><footer>x</footer>", "Never closed.\nNext"),
    ("<article><header><h1>Title</h1></header><p>Text</p><div class=share>Share</div><footer>Tags</footer></article>", "Title\nText"),
    ("<div class='page with-sidebar menu'><main><p>Body</p></main></div>", "Body"),
    ("<article><ul><li>a<li>b <i>c</i></ul><table><tr><td>1<td>2<tr><td>3</table></article>", "a\nb c\n1 2\n3"),
    ("<article><p>cut off &am", "cut off &am"), ("<article><p>cut off</p><div cla", "cut off"),
    ("<head><meta charset=utf-8><p>No body tag <!-- > --> here", "No body tag here"),
    ("<p title='a > b'>a < b</p><P CLASS=x>C</P></div></i>", "a < b\nC"),
    ("<article class='ad'><p>Buy</p></article><article><p>News</p></article>", "News"),
])
def test_single_pages(page, text):
    assert main_text(page, {}) == text


def test_classes_keep_their_order_and_nest():
    classes = {1: ("outer", 0), 2: ("outer", 9), 3: ("list", 1), 4: ("list", 2), 5: ("text", 3)}
    assert template_tokens([1, 3, 4, 3, 4, 7, 5, 2], classes) == {1, 2, 3, 4, 5}
    assert template_tokens([2, 3, 4, 1], classes) == {3, 4}
    assert template_tokens([1, 3, 2, 4], classes) == {1, 2}


@pytest.fixture(scope="module")
def site(spark):
    """Pages without telling names: only their template shows what belongs to the site."""
    rows = [(i, f"http://Site.example/{i}", f"<div><b>Weather and more</b></div><div><p>Story {i} goes on</p><p>Part {i % 2}</p></div>"
                                            f"<div>Call us any time</div>", "x") for i in range(8)]
    rows += [(20, None, None, "x"), (21, "http://lone.example/", "<p>Weather and more</p>", "x"), (8, *rows[7][1:])]
    rows += [(i, f"https://copies.example/{i}", "<div><p>The same text</p></div>", "x") for i in range(30, 34)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string")


def test_template_texts_are_left_out(site):
    texts = {r.page_id: r.text for r in extract_text(site).collect()}
    assert len(texts) == 15
    for i in range(8):
        assert texts[i].startswith(f"Story {i} goes on") and "Weather" not in texts[i] and "Call" not in texts[i]
    assert texts[20] == "" and texts[21] == "Weather and more"
    assert {texts[i] for i in range(30, 34)} == {"The same text"}


def test_repeated_rows_and_empty_tables(site):
    assert extract_text(site.unionAll(site)).count() == 30
    assert extract_text(site.limit(0)).count() == 0
