"""Main text of small pages, well formed and broken."""

from __future__ import annotations

import pytest

from forgetrail.llm.html_text import main_text

ARTICLE = "<h1>A title</h1><p>First &amp; foremost,\n a   paragraph.<p>Second with <b>bold</b> text.<br>Same block."
TEXT = "A title\n\nFirst & foremost, a paragraph.\n\nSecond with bold text. Same block."


@pytest.mark.parametrize("around", [
    "<nav><a href=/>Home</a></nav><article>{}</article><footer>Imprint</footer>",
    "<header>Site</header><main>{}<aside>More</aside></main>",
    "<article>{}<div class='ad-box'>Buy</div><section id=comments><p>Nice!</p></section></article><div class=sidebar>Links</div>",
    "<script>var a='<p>no</p>'</script><article>{}<form><p>Sign up</p></form>",
    "<article>{}<p",
    "<article>{}</article><!-- cut off <p>no</p>",
])
def test_article_without_its_surroundings(around):
    assert main_text(around.format(ARTICLE)) == TEXT


LONG = "A long paragraph of running text that holds what the page is about. " * 4


@pytest.mark.parametrize("page, text", [
    ("<main><h1>A title</h1><article><p>{}</p></article></main>", ["A title", LONG]),
    ("<article><p>{}</p></article><article><p>Short news.</p></article>", [LONG, "Short news."]),
    ("<article><p>{}</p></article><article><a href=/>Next article</a></article>", [LONG]),
    ("<article><p>{}</p><section class=search><p>How the search went on that day, in some detail and in plain words.</p></section></article>",
     [LONG, "How the search went on that day, in some detail and in plain words."]),
    ("<article><p>{}</p><div class=search><a href=/a><b>a</b></a> <a href=/b><b>b</b></a></div></article>", [LONG]),
    ("<article><p>{}</p><div class='search comments'><p>A reader's comment that is as long as other text on the page here.</p></div></article>", [LONG]),
])
def test_articles_are_kept_whole(page, text):
    assert main_text(page.format(LONG)) == "\n\n".join(t.strip() for t in text)


def test_without_an_article_dense_lines_count():
    body = "<div><p>" + "</p><p>".join(["A long paragraph of running text that holds what the page is about. " * 4] * 3) + "</p></div>"
    links = "<ul>" + "".join(f"<li><a href=/{i}><b>L{i}</b></a></li>" for i in range(8)) + "</ul>"
    found = main_text(f"<body>{links}{body}{links}</body>")
    assert "running text" in found and "L3" not in found


@pytest.mark.parametrize("page", [
    "<body>{}</body>",
    "<body><div><a href=/>Home</a></div><div><div>{}</div></div><div><a href=/>Imprint</a></div></body>",
    "<table><tr><td><a href=/>Home</a><td>{}</table>",
])
def test_without_an_article_its_part_of_the_page_is_kept_whole(page):
    long = "A long paragraph of running text that holds what the page is about. " * 4
    text = ["A title", long.strip(), "Short.", long.strip(), "A heading", long.strip()]
    html = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(*text)
    assert main_text(page.format(html)) == "\n\n".join(text)


@pytest.mark.parametrize("around", [
    "<div class='layout has-sidebar'><div class=sidebar>Links</div><article>{}</article></div>",
    "<div id=content-with-menu><main>{}</main></div>",
    "<div class=has-sidebar><div class=with-menu><article>{}</article><section id=comments><article>Nice!</article></section></div></div>",
    "<div class=has-sidebar>{}</div>",
])
def test_wrappers_named_after_a_menu_stay(around):
    assert main_text(around.format(ARTICLE)) == TEXT


@pytest.mark.parametrize("html", [None, "", "<html></html>", "<nav>Menu</nav>", "<!-- nothing -->"])
def test_pages_without_content(html):
    assert main_text(html) == ""
