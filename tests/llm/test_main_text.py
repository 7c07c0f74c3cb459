"""Tests for main text extraction. The HTML pages are synthetic, and some are intentionally malformed."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake.llm import queries
from claimlake.llm.main_text import extract_main_text, with_main_text
from tests.llm.corpus import make_prose, read_stored_rows, write_corpus
from tests.support import row_multiset, collect_rows

ARTICLE = [
    "A headline",
    make_prose(1, 80),
    "Sub",
    make_prose(2, 50),
    "one",
    "two",
    "Short.",
    make_prose(3, 70),
]
BODY = "<h1>{}</h1><p>{}<h2>{}</h2><p>{}<ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote><p>{}".format(
    *ARTICLE
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{make_prose(i, 9)}</a>' for i in range(30))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>user{i}</b><p>{make_prose(i, 120)}</p></div>" for i in range(10, 16)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}<aside>{make_prose(4, 60)}</aside>"
    f"</article><section>{COMMENTS}</section></main><footer><p>{make_prose(5, 40)}</footer>",
    "named": f'<body class="has-sidebar"><div id="cookieNotice">{make_prose(4, 90)}</div><div class="story">{BODY}'
    f'<div class="ad-slot">{make_prose(6, 30)}</div><form><p>{make_prose(7, 30)}</form></div><div id="comments">{COMMENTS}</div>',
    "anonymous": f'<div class="x1">{LINKS}</div><div class="k">{make_prose(4, 12)}</div><div class="q"><div class="z">{BODY}'
    f'</div><div class="w"><h3>More</h3><p>{make_prose(5, 15)}</p>{LINKS}</div></div><div class="f"><p>{make_prose(6, 14)}</div>',
    "unnamed_comments": f'<div class="k"><p>{make_prose(4, 45)}</div><div class="q"><div class="z">{BODY}</div>'
    f'<div class="w"><h3>Six replies</h3>{COMMENTS}</div></div><div class="f"><p>{make_prose(6, 40)}<p>{make_prose(7, 30)}</div>',
    "comments_in_article": f"<article>{BODY}<div>{COMMENTS}</div></article>",
    "only_divs": f'<div class="k">{make_prose(4, 30)}</div><div class="z"><h1>{ARTICLE[0]}</h1>'
    f'<div>{"</div><div>".join(ARTICLE[1:])}</div></div><div class="w">{COMMENTS}</div>',
    "bare_divs": f"<div>{LINKS}</div><div>{make_prose(4, 20)}</div><div>{BODY}</div><div>{make_prose(5, 20)}</div>",
    "table": f'<table><tr><td>{LINKS}<td class="c"><div>{BODY}</div><tr><td class="f">{make_prose(4, 10)}</table>',
    "one_form": f'<form id="page"><div class="menu">{LINKS}</div>'
    f'<div class="layout-sidebar"><div>{BODY}</div></div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; b &lt;i&gt; &#233;&#x1F600; &copy</p>", "a &amp; b <i> é😀 ©"),
        (
            "<p> un<b>bro</b>ken,\n\t <a href=x>linked</a>&nbsp; words. </p>",
            "unbroken, linked words.",
        ),
        ("<div>one<br>line.<br> <br>Next one.</div>", "one line.\nNext one."),
        (
            '<title>t</title><script>a="</p><p>"</script><style>p{}</style><!-- c --><p>kept',
            "kept",
        ),
        (
            '<p>a<span hidden>b</span>c<svg><text>d</text></svg></p><p style="display: none">e</p>',
            "ac",
        ),
        (
            f"<div class=ad>{make_prose(1, 50)}</div><article><h1>Hi</h1><p><b>Hi<br></article><footer>x</footer>",
            "Hi\nHi",
        ),
        (
            "<article><header><h1>Title</h1><p>By someone</p></header><p>Body.</p></article>",
            "Title\nBody.",
        ),
        ("<nav>menu</nav><article></article><footer>Small print.</footer>", ""),
        ("no markup at all", "no markup at all"),
        ("<![if x]></div></b><p>a < b &#" + "9" * 5_000 + ";", "a < b \ufffd"),
    ],
    ids=range(10),
)
def test_extracted_text_matches_browser_rendering(page, text):
    assert extract_main_text(page) == text


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert extract_main_text("<p>Again.</p>" * 30_000).count("Again.") == 30_000
    assert extract_main_text("<div>" * 30_000 + "Deep." + "</span>" * 30_000) == "Deep."


@pytest.mark.parametrize("opening", ["<a ", "<!-- >", "</", "<?"])
def test_drops_unterminated_markup(opening):
    assert extract_main_text("<p>Kept.</p>" + opening * 200_000) == "Kept."


FRAGMENTS = "<p> </p> <div> </div> <li> <td> <article> <header> <h1> </h1> <svg> </body> <![ <!-- & < > a .".split()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " ", "<a href>", "<article class=header>"])
        | st.text(max_size=3)
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(page):
        blocks = re.split("<h1>|<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_stored_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert row_multiset(queries.page_texts(spark, sample)) == Counter(expected)


def test_handles_nulls_duplicates_empty_input_and_column_conflicts(
    spark, tmp_path, empty_corpus
):
    corpus_dir = write_corpus(
        tmp_path, pages=[(None, None, None), (1, "u", ""), *[(2, "u", "<p>😀</p>")] * 2]
    )
    assert row_multiset(queries.page_texts(spark, corpus_dir)) == {
        (None, None, "", 0): 1,
        (1, "u", "", 0): 1,
        (2, "u", "😀", 1): 2,
    }
    assert queries.page_texts(spark, empty_corpus).collect() == []
    conflicting_df = spark.range(1).select(
        F.lit(5).alias("text"), F.lit("<p>new").alias("html")
    )
    assert collect_rows(with_main_text(conflicting_df)) == [("new", "<p>new")]
