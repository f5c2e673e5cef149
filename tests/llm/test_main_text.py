"""Main-text extraction. All pages, adverts and reader comments are made up for the tests."""

import random

from clickyard.llm.main_text import with_main_text
from tests.helpers import make_df, get_physical_plan, collect_rows
from tests.llm.corpus import random_text

ONE, TWO, COMMENT = (random_text(random.Random(seed), 70) for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(12))

PAGES = {
    "marked up": (
        f"""<!DOCTYPE html><head><title>Site</title><style>p {{ color: red }}</style></head><body>
        <header>Our site</header><nav><ul>{LINKS}</ul></nav><div id="cookie-notice">{COMMENT}</div>
        <main><article><header><h1>Head&shy;line</h1></header><p>{ONE}<div class="ad">Buy</div>
        <p>Yes.<script>var x = "</p><p>";</script></p><!-- <p>old</p> --><p>{TWO}</p><p>End.</p>
        <form><label>Mail</label><input></form><article><p>{COMMENT}</p></article></article>
        <section class="comments"><p>{COMMENT}</p></section></main><aside>{COMMENT}</aside>
        <footer>Small print</footer>""",
        f"Head\xadline {ONE} Yes. {TWO} End.",
    ),
    "no hints at all": (
        f"""<div><div>Welcome back</div><ul>{LINKS}</ul></div><div><h2>Title</h2><p>{ONE}</p></div>
        <div>Part two</div><div><p>{TWO}</p><p>End.</p><a href="/next">Next story</a></div>
        <div><ul>{LINKS}</ul></div><div>Made in 2024 by us</div>""",
        f"Title {ONE} Part two {TWO} End.",
    ),
    "advert before the end": (
        f"<div><p>{ONE}<div id=ad_2>Buy</div><p>End.</div>",
        f"{ONE} End.",
    ),
    "unmarked notice": (
        f"<div>{COMMENT}</div><article><p>{ONE}</article><p>Small print",
        ONE,
    ),
    "wrapped in a form": (
        f"<body class=has-sidebar><form><article>{ONE}</article></form>",
        ONE,
    ),
    "names run together": (
        f"""<div class=cookieBanner>{COMMENT}</div><div><p>{ONE}<ins class=adSlot>Buy</ins></div>
        <ol class=commentlist><li>{COMMENT}</ol><div id=rightsidebar>{COMMENT}</div>""",
        ONE,
    ),
    "harmless names": (f"<div class='commentary address shared'>{ONE}</div>", ONE),
    "wrapper named after its sidebar": (
        f"""<p>Welcome<div class=content-sidebar-wrap><article class='post comments-open'>
        <header><h1>Title</h1></header><p>{ONE}<p class=share>Share</article>
        <div class=sidebar>{COMMENT}</div></div>""",
        f"Title {ONE}",
    ),
    "teaser with a headline": (
        f"<div class=sidebar><article><h1>Other</h1>{COMMENT}</article></div><div>{ONE}</div>",
        ONE,
    ),
    "headline in a named header": (
        f"<div class=site-header>Site</div><div class=entry-header><h1>Title</h1></div><p>{ONE}",
        f"Title {ONE}",
    ),
    "comments under a heading": (
        f"<div><p>{ONE}</div><div><h3>2 Responses to “Title”</h3><p>{COMMENT}<p>{COMMENT}</div>",
        ONE,
    ),
    "comments in a section": (
        f"<p>{ONE}<section><h2>Comments</h2><div>{COMMENT}</div>",
        ONE,
    ),
    "comments end the article": (
        f"<article><p>{ONE}<h2>Comments (1)</h2><p>{COMMENT}",
        ONE,
    ),
    "an article on comments": (
        f"<p>{ONE}<h2>Comments</h2><p>{TWO}",
        f"{ONE} Comments {TWO}",
    ),
    "count under the headline": (
        f"<h1>A</h1><h4>3 comments</h4><p>{ONE}",
        f"A 3 comments {ONE}",
    ),
    "links in prose": (
        f'<p>See <a href="a>b">this</a>, <B>bo</B>ld.<p><a href=x>Source</a><p>{ONE}',
        f"See this, bold. Source {ONE}",
    ),
    "entities": (
        "<p>&lt;b&gt; &amp;amp; &#x1F600;&nbsp;\n &eacute; 1 < 2",
        "<b> &amp; 😀 é 1 < 2",
    ),
    "blocks": ("<ul><li>a<li>b</ul>c<br>d<table><tr><td>e<td>f</table>", "a b c d e f"),
    "unclosed advert": (
        "<article><p class=ad>Buy<p>Hi<span hidden>x</span></i></article>",
        "Hi",
    ),
    "cut off": ("<p>Text<script>never closed", "Text"),
    "cut off in a tag": ('<p>Text<a href="never closed', "Text"),
    "only furniture": (f"<nav>Home</nav><ul>{LINKS}</ul><footer>{ONE}</footer>", ""),
    "deep": ("<div>" * 50_000 + "Deep" + "</span>" * 50_000, "Deep"),
    "hostile": ("<p>Text</p>" + '<a b="' * 50_000, "Text"),
    "very long": (f"<article>{f'<p>{ONE}' * 5000}</article>", " ".join([ONE] * 5000)),
    "plain text": ("No markup", "No markup"),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_extracts_main_text_from_each_page(spark, clashing_columns):
    rows = [(name, html, "old") for name, (html, _) in PAGES.items()]
    pages_df = make_df(spark, "name string, html string, text string", rows * 2)
    extracted_df = with_main_text(pages_df.withColumns(clashing_columns))
    assert extracted_df.columns == [*pages_df.columns, *clashing_columns]
    assert "Exchange" not in get_physical_plan(extracted_df)
    actual = collect_rows(extracted_df.select("name", "text"))
    assert len(actual) == 2 * len(PAGES)
    for name, text in actual:
        assert text == PAGES[name][1], name
