import html
import re

import pytest

from tallyweave.llm import queries
from tallyweave.llm.main_text import extract_main_text, extract_page_text
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows, data_folder
from tests.llm.corpus import load_table_rows, with_conflicting_columns

# All pages are synthetic test data.
FIRST_PARAGRAPH = (
    "The river rose all night and by morning the road was gone. " * 3 + "End."
)
SECOND_PARAGRAPH = "Nobody was hurt. " * 8 + "End."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><p>No.</p>"
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}\nNo."
BOILERPLATE = (
    "This site would like to tell you about many other things that are not the story at all. "
    * 2
)
LINKS = "<ul>" + "<li><a href='/a'>Another section of the site</a></li>" * 9 + "</ul>"

LAYOUTS = {
    "elements": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE}</aside>"
    f"<form><label>{BOILERPLATE}</label></form><footer>{BOILERPLATE}</footer>",
    "names": f'<div class="cookie-notice">{BOILERPLATE}</div><div id=content>{ARTICLE_HTML}<div class="userComments"><p>{BOILERPLATE * 9}'
    f'</div></div><div role="contentinfo">{BOILERPLATE}</div>',
    "no hints": f'<div class="a">{LINKS}</div><div class="b">{BOILERPLATE}</div><div class="c">{ARTICLE_HTML}</div>'
    f'<div class="d"><div><p>{BOILERPLATE}</p></div><div><p>{BOILERPLATE * 3}</p></div></div>',
    "wrappers": f'<body class="has-sidebar"><form><div class="with-sidebar"><main>{ARTICLE_HTML}</main>'
    f'<div class="sidebar">{BOILERPLATE}</div></div></form></body>',
    "hidden": f'<title>{BOILERPLATE}</title><style>p {{}}</style><div>{ARTICLE_HTML}<script>x = "</div><p>"</script>'
    f'<!-- <p>no</p> --><p hidden>{BOILERPLATE}</p><p style="display: none">{BOILERPLATE}</p></div>',
    "interrupted": "<div>"
    + ARTICLE_HTML.replace(
        "<p>Yes", f'<div class="ad">{BOILERPLATE}</div>{LINKS}<p>Yes'
    )
    + "</div>",
    "bare boxes": f"<div><p>{BOILERPLATE}</p></div><div>{ARTICLE_HTML}</div><div><p>{BOILERPLATE}</p><p>{BOILERPLATE}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td><p>{BOILERPLATE}</p><tr><td>{BOILERPLATE}</table>",
    "teaser": "<div>"
    + ARTICLE_HTML.replace(
        "<p>Yes", f"<div>{BOILERPLATE} <a href=/buy>Buy</a></div><p>Yes"
    )
    + "</div>",
    "sections": "<section>"
    + ARTICLE_HTML.replace("<p>Yes", "</section><section><p>Yes")
    + f"</section><div>{BOILERPLATE}</div>",
    "topics": f'<article class="tag-social has-comments">{ARTICLE_HTML}</article><div id=comments>{BOILERPLATE * 9}</div>',
    "nested comments": f"<article>{ARTICLE_HTML}<section><article><p>{BOILERPLATE * 9}</p></article></section></article>",
    "marked comments": f'<article>{ARTICLE_HTML}<div itemprop="comment"><p>{BOILERPLATE * 9}</p></div></article>',
    "announced comments": f"<article>{ARTICLE_HTML}<h3>2 Comments</h3><p>{BOILERPLATE}</p><div>{BOILERPLATE * 9}</div></article>",
    "comments midway": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Yes", f"<section><h2>Comments (1)</h2><p>{BOILERPLATE}</p></section><p>Yes"
    ),
    "comments first": f"<h2>Comments</h2><p>{BOILERPLATE}</p>{ARTICLE_HTML}",
    "wrapped article": f"<article>\n<nav>{LINKS}</nav>\n<div>\n<article>{ARTICLE_HTML.replace('h1', 'h2')}</article></div>",
    "boxed body": f"<div>{BOILERPLATE}</div><main>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></main>",
    "unclosed": "<ARTICLE>"
    + ARTICLE_HTML.replace("</p>", "").replace("<p>", "<P title='a > b'><b>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "layout",
    [
        "<main>{0}<section id=a>{1}</section><section id=b>{2}</section><section id=c>{3}</section>{4}</main>",
        "<body>{0}<section id=a>{1}{2}</section><section id=b>{3}</section>{4}</body>",
        "<main><section id=a>{0}{1}{2}</section><section id=b><div>{3}</div></section>{4}</main>",
        "<div><div class=t>{0}</div><div><section id=a>{1}{2}</section><section id=b>{3}</section></div>{4}</div>",
        "<div>{0}{1}{2}<section>{3}</section>{4}</div>",
        "<main>{0}<div class=a>{1}{2}</div>{5}<div class=b>{3}</div></main>",
    ],
)
@pytest.mark.parametrize("repeats", [1, 20])
def test_keeps_all_sections_under_headline_regardless_of_length(layout, repeats):
    parts = (
        "<h1>Flood</h1>",
        f"<p>{FIRST_PARAGRAPH}</p>",
        "<p>Yes.</p>",
        f"<p>{SECOND_PARAGRAPH * repeats}</p><p>See <a href=/m>a map</a>.",
    )
    page = layout.format(
        *parts,
        f"<div class=x>{BOILERPLATE}</div>",
        f"<div>{BOILERPLATE} <a href=/buy>Buy</a></div>",
    )
    expected = (
        f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH * repeats}\nSee a map."
    )
    assert extract_page_text(f"{page}<section id=z>{BOILERPLATE}</section>") == expected


def test_keeps_paragraphs_wrapped_in_separate_divs():
    assert (
        extract_page_text(
            "".join(
                f'<div class="para">{line}</div>' for line in ARTICLE_TEXT.split("\n")
            )
        )
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(
            f"<div>{ARTICLE_HTML.replace('<p>Yes.</p>', '<div>Yes.</div>')}</div><div>{BOILERPLATE}</div>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t b&nbsp;<i>c</i>d &amp;lt; &#233;&#x1F600; &lt;p&gt; 1 < 2 </p>",
            "a b cd &lt; é😀 <p> 1 < 2",
        ),
        ("<p>one<br>two</p>", "one\ntwo"),
        (
            "<div><h1>A headline</h1></div><div><p>A very short</p><p>story</p></div>",
            "A very short\nstory",
        ),
        ("plain text", "plain text"),
        (
            "<article><h1>Comments</h1><h2>Comments in C</h2><p>Use few.",
            "Comments\nComments in C\nUse few.",
        ),
        (f"<nav>{LINKS}</nav><footer>{BOILERPLATE}</footer>", ""),
        ("<div class=a>tie one</div><div class=b>tie two</div>", "tie one"),
        ("<p>cut off<a href='x", "cut off"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
    ],
)
def test_decodes_and_normalizes_text(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<div>", "</p>", "<!--", "<script>", '<a b="', "<b><p>"]
)
def test_parses_repeated_malformed_markup_in_linear_time(junk):
    assert extract_page_text(
        f"<article>{ARTICLE_HTML * 300}</article>" + junk * 50_000
    ) == "\n".join([ARTICLE_TEXT] * 300)


def test_returns_text_for_every_row(spark):
    schema = "page_id long, url string, html string"
    rows = [
        (1, "u", ARTICLE_HTML),
        (1, "u", ARTICLE_HTML),
        (None, None, ARTICLE_HTML * 5000),
        (2, "v", None),
        (3, None, ""),
    ]
    expected_texts = [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([ARTICLE_TEXT] * 5000),
        "",
        "",
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, schema)
    ).selectExpr("*", "1 AS text")
    assert_same_rows(
        extract_main_text(pages),
        [(*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)],
    )
    assert extract_main_text(create_small_dataframe(spark, [], schema)).count() == 0


def test_query_extracts_article_element_from_generated_pages(spark):
    expected = []
    for page in load_table_rows("pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.extract_page_articles(spark, data_folder("sf0.01")), expected
    )
