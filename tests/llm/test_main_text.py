import pytest

from cartlens.llm import main_text

LONG = "This made-up sentence has enough words to be taken for a paragraph of an article, and then some more."


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("just words, no markup: 3 < 4", "just words, no markup: 3 < 4"),
        ("<nav><a href='/'>Home</a></nav><script>var t='</p>'</script>", ""),
        ("<article><h1>Hi</h1><p>A.<br>B <b>bo</b>ld</p></article>", "Hi A. B bold"),
        (f"<nav>Home</nav><article><p>{LONG}<p>Caf&eacute; &amp; bar&#33;\n\t x</article><footer>Us</footer>", f"{LONG} Café & bar! x"),
        (f"<div id=menu><a>One</a></div><div><p>{LONG}</p><p>End.</p></div><div class='site-footer'>All rights</div>", f"{LONG} End."),
        (f"<article><p>A.</p><div class='ad'>Buy!</div><p>B.</p></article><div id='comments'><p>{LONG}</p></div>", "A. B."),
        (f"<ul><li><a>One</a><li><a>Two</a><li><a>Three</a><li><a>Four</a></ul><p>{LONG}</p>", LONG),
        ("<main><header><h1>Title</h1></header><form>Name <input></form><p>Body</p><aside>More</aside></main><p>Out</p>", "Title Body"),
        ("<article><p>cut <b>off", "cut off"),
        ("<article><p>x <!-- no --> y</p><p hidden>z</p></article>", "x y"),
    ],
)
def test_main_text_of_a_page(page, text):
    assert main_text.main_text(page) == text


def test_very_long_and_deep_pages():
    words = " ".join(["word"] * 300_000)
    assert main_text.main_text(f"<article><p>{words}</p></article>") == words
    assert main_text.main_text("<div>" * 5_000 + LONG + "</div>" * 5_000) == LONG


def test_all_rows_are_kept(spark):
    rows = [(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (2, None, None, None), (None, "v", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, main_text.extract(pages).collect()), key=str)
    assert got == sorted([(1, "u", "a", 1), (1, "u", "a", 1), (2, None, "", 0), (None, "v", "", 0)], key=str)
    assert main_text.extract(pages.limit(0)).count() == 0
