"""The main text of made-up pages from several templates."""

from __future__ import annotations

from orderlens.llm.main_text import with_main_text
from orderlens.llm.page_blocks import page_blocks

LONG = ("A long enough paragraph of the story goes on here with many ordinary words that tell "
        "the reader what happened on that day and why it mattered.")
PAGES = {
    "sections": (
        f"<header><h1>Site</h1></header><div class='cookie-notice'>{LONG}</div><main><article><header><h1>Real title</h1>"
        f"</header><p>One.<p>{LONG}<form><label>Mail</label></form><aside>{LONG}</aside><p>Two &amp; three &lt;4&gt;.</p>"
        f"<footer>By me</footer></article><section class=comments><article class=comment>{LONG}</article></section></main>",
        f"Real title\nOne.\n{LONG}\nTwo & three <4>.",
    ),
    "class names": (
        f"<body class='post ads'><div id=top-bar><a href=/>Home</a></div><div class='layout with-sidebar'><div class=post-body>"
        f"<h1>Title</h1><p>{LONG}<p>Short  <b>o</b>ne.\n</p></div><div class=sidebar>{LONG}</div></div><div id=comments>{LONG}</div>",
        f"Title\n{LONG}\nShort one.",
    ),
    "no names": (
        f"<table><tr><td><a href=a>Home</a></td><td><a href=b>Shop</a></td></tr></table><div><h1>The title of the page</h1>"
        f"<p>{LONG}</p><p>Then they left the town.</p><p>{LONG}</p></div><div><a href=x>About</a> <a href=y>Terms</a> 2024</div>",
        f"The title of the page\n{LONG}\nThen they left the town.\n{LONG}",
    ),
    "broken": (
        f"<article><!-- <p>no</p> --><script>var t = '</p><p>no';</script><p>a < b &am<br>{LONG} <a title='x > y'>end</article><nav>no<!-- open",
        f"a < b &am {LONG} end",
    ),
    "nothing": ("<nav><a href=/>Home</a></nav>", ""), "empty": ("", ""), "null": (None, ""),
}


def test_main_text_of_several_templates(spark):
    rows = [(name, html, 1) for name, (html, _) in PAGES.items()] * 2
    pages = spark.createDataFrame(rows, "name string, html string, main_text int")
    found = with_main_text(pages).collect()
    assert len(found) == len(rows) and found[0].main_text == 1
    for row in found:
        assert row._main_text == PAGES[row.name][1], row.name
    assert with_main_text(pages.limit(0)).count() == 0


def test_blocks_of_deep_and_long_pages():
    deep = "<div>" * 50_000 + "text" + "</span></p>" * 50_000
    assert [b.text for b in page_blocks(deep)] == ["text"]
    assert sum(b.words for b in page_blocks("<p class='x>" + "word " * 100_000)) == 100_000
    assert len(page_blocks("<p>w " * 100_000)) == 100_000
