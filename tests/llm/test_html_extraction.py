"""Test that extraction returns the full article without boilerplate, using synthetic pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import jobs
from ledgerlens.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    smooth,
    two_means_threshold,
)
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import assert_rows, create_df

FIRST = generate_text(1)
SECOND = generate_text(2)
OTHER = generate_text(3, 80)
ARTICLE = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
TEXT = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
LINKS = "".join(f'<li><a href="/{n}">Page {n}</a>' for n in range(8))
BADGES = "".join(f"<div><span><i></i><b>Item {n}</b></span></div>" for n in range(8))
BODY = ARTICLE.removeprefix("<h1>Title</h1>")
MENU = f"<div><ul>{LINKS}</ul></div>"
NOTE = generate_text(4, 20)
COMMENTS = "".join(
    f"<div class=c><div><a href=/u>user{n}</a> <i>today</i></div><p>{generate_text(20 + n)}</p></div>"
    for n in range(6)
)
TEASER = f"<article><h2><a href=/x>Another story</a></h2><p>{NOTE}</p></article>"

LAYOUTS = {
    "unnamed notices": f"<div>{NOTE}</div>{MENU}<div>{ARTICLE}</div><div>{NOTE}</div>",
    "opaque classes": f"<div class=a>{NOTE}</div><div class=b>{ARTICLE}</div><div class=c>{NOTE}",
    "longer comments": f"{MENU}<div>{ARTICLE}</div><div>{COMMENTS}</div>",
    "comments in the same box": f"{MENU}<div>{ARTICLE}<div>{COMMENTS}</div></div>",
    "comments in main": f"<main><article>{ARTICLE}</article><section>{COMMENTS}</section></main>",
    "headed comments": f"<article>{ARTICLE}<div><h3>6 comments</h3>{COMMENTS}</div></article>",
    "only comments are articles": f"<div>{ARTICLE}</div><div><article><p>{NOTE}</article></div>",
    "teasers": f"<main><article>{ARTICLE}</article><div>{TEASER * 2}</div></main>",
    "table": f"<table><tr><td><ul>{LINKS}</ul>{NOTE}<td>{ARTICLE}</tr><tr><td>{NOTE}</table>",
    "divs as paragraphs": f"{MENU}<div>{ARTICLE.replace('p>', 'div>')}</div>{MENU}",
    "sections": f"{MENU}<div>{ARTICLE.replace('p>', 'section>')}</div><div>{NOTE}</div>",
    "title in a header": f"{MENU}<div><div class=post-header><h1>Title</h1></div><div>{BODY}</div>",
    "title above the article": f"<main><h1>Title</h1><article>{BODY}</article></main>",
    "site name as a title": f"<div><h1>Site</h1></div>{MENU}<div>{ARTICLE}</div>",
    "form around everything": f"<form>{MENU}<div>{ARTICLE}</div></form>",
    "layout class": f"<div class=content-sidebar><article>{ARTICLE}</article><aside>{OTHER}</aside>",
    "state class": f"<article class='post comments-open'>{ARTICLE}</article>",
    "unclosed menu": f"<nav><ul>{LINKS}</ul><article>{ARTICLE}</article>",
    "block in a fallback": ARTICLE.replace(
        "Short", "Sh<noscript><div>No</div></noscript>ort"
    ),
}


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE,
        f"<header>{OTHER}</header><nav><ul>{LINKS}</ul></nav>{ARTICLE}<footer>{OTHER}</footer>",
        f"<div>{OTHER}</div><article>{ARTICLE}<div class='ad-box'>{OTHER}</div></article>",
        f"<main>{ARTICLE}<section id=readerComments><article><p>{OTHER}</article></section></main>",
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE}</div><div>{BADGES}</div>",
        f"<form><article>{ARTICLE}<form>{OTHER}<button>Go</button></form></article></form>",
        f"<div class='has-sidebar'><article class='post tag-social'>{ARTICLE}</article></div>",
        f"<div class='sidebar-left'><main>{ARTICLE}</main><aside>{OTHER}</aside></div>",
        f"<title>x</title><script>a='</p>'</script>{ARTICLE}<style>p{{}}</style><!-- {OTHER} -->",
        f"<p hidden>{OTHER}<div style='display: none'>{OTHER}</div>{ARTICLE}</span></div><![x]>",
    ],
    ids=range(10),
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == TEXT


@pytest.mark.parametrize("layout", LAYOUTS)
def test_handles_missing_or_misleading_semantic_markup(layout):
    assert extract_page_text(LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    "box",
    [
        BADGES,
        "<div class=x><a href=/buy><img src=a></a><span><b>Buy</b> <i>now</i></span></div>",
        "<div><div><a href=/u>user</a> <i>today</i></div><p>Nice one.</p></div>" * 6,
    ],
    ids=["badges", "advert", "remarks"],
)
def test_tag_ratios_remove_unlabelled_boilerplate_inside_article(box):
    assert extract_page_text(f"<article>{ARTICLE}<div>{box}</div></article>") == TEXT
    assert extract_page_text(
        f"<article>{ARTICLE}{box}{BODY}</article>"
    ) == TEXT + TEXT.removeprefix("Title")


@pytest.mark.parametrize(
    "box, text",
    [
        (f"<div><p><b><i>{NOTE}</i></b></p></div>", NOTE),
        ("<div><div><p>No.</p></div></div>", "No."),
        ("<div><h2><span><b>End</b></span></h2></div>", "End"),
        ("<section><ul><li><b>2</b> eggs<li>Salt</ul></section>", "2 eggs\n\nSalt"),
        ("<div><table><tr><td>1</td><td>2</td></tr></table></div>", "1\n\n2"),
        ("<div><pre><i>a</i> <b>=</b> <i>1</i></pre></div>", "a = 1"),
    ],
    ids=["dense", "short", "heading", "list", "table", "code"],
)
def test_preserves_nested_content_inside_article(box, text):
    assert (
        extract_page_text(f"<article>{ARTICLE}{box}</article>") == f"{TEXT}\n\n{text}"
    )


def test_extraction_continues_after_ad():
    page = f"{MENU}<div class=a>{ARTICLE}</div><div class=ad>{NOTE}</div><div class=b>{BODY}</div>"
    assert extract_page_text(page + f"<div>{NOTE}</div>") == TEXT + TEXT.removeprefix(
        "Title"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>Title</h1><div class=a>{}</div>{}</main>",
        "<main><div class=a><h1>Title</h1>{}</div>{}</main>",
        "<div><h1>Title</h1><div class=a>{}</div>{}</div>",
    ],
    ids=["main", "title in the first part", "div"],
)
@pytest.mark.parametrize(
    "ending, paragraphs",
    [
        (f"<p>{FIRST}<p>{SECOND}<p>{NOTE}", [FIRST, SECOND, NOTE]),
        (f"<p>{FIRST}", [FIRST]),
        (f"<p>{FIRST}<p><a href=/x>More</a><p>{SECOND}", [FIRST, SECOND]),
        (f"<div><p>{FIRST}</div>", [FIRST]),
    ],
    ids=["small share", "one paragraph", "link line", "nested"],
)
def test_preserves_short_final_section_of_long_article(layout, ending, paragraphs):
    main_paragraphs = [generate_text(100 + n) for n in range(20)]
    trailing_html = f"<div class=ad>{OTHER}</div><div class=b>{ending}</div>"
    page = layout.format("<p>" + "<p>".join(main_paragraphs), trailing_html)
    expected = "\n\n".join(["Title", *main_paragraphs, *paragraphs])
    assert (
        extract_page_text(page)
        == extract_page_text(f"{MENU}{page}<div>{OTHER}</div>")
        == expected
    )


def test_removes_only_links_from_short_section_after_titled_container():
    main_paragraphs = [generate_text(100 + n) for n in range(40)]
    ending = f"<div class=b><p>{FIRST}<p><a href=/x>More</a><p>{SECOND}</div>"
    page = f"<div>{BODY}</div><div class=a><h1>Title</h1><p>{'<p>'.join(main_paragraphs)}</div>{ending}"
    assert extract_page_text(page) == "\n\n".join(
        ["Title", *main_paragraphs, FIRST, SECOND]
    )


@pytest.mark.parametrize(
    "other", [COMMENTS, f"<div>{COMMENTS}</div>", TEASER * 2], ids=range(3)
)
def test_excludes_comments_and_teasers_inside_main(other):
    assert (
        extract_page_text(
            f"<main><h1>Title</h1><div class=a>{BODY}</div>{other}</main>"
        )
        == TEXT
    )


def test_selects_full_article_over_long_nested_container():
    page = f"{MENU}<div><h1>Title</h1><div>{BODY}</div><p>The end.</p></div>"
    assert extract_page_text(page) == TEXT + "\n\nThe end."


def test_selects_short_article_over_long_comments():
    page = f"{MENU}<div><h1>Title</h1><p>{FIRST}</p></div><div>{COMMENTS}</div>"
    assert extract_page_text(page) == f"Title\n\n{FIRST}"


def test_site_name_is_not_extracted_as_title():
    header = "<header><h1>Site</h1><p>Its motto</p></header>"
    assert extract_page_text(header) == ""
    assert extract_page_text(f"{header}<div>{BODY}</div>") == TEXT.removeprefix(
        "Title\n\n"
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<main><p><b>A &amp;amp; B&#233;\n\t c<br>d<p> e<i>f</i>&nbsp;&lt;g&gt; <ul><li>h<li>i"
    assert extract_page_text(page) == "A &amp; Bé c d\n\nef <g>\n\nh\n\ni"


def test_smoothing_and_clustering():
    assert smooth(np.full(5, 3.0), 1) == pytest.approx([3] * 5)
    assert smooth(np.array([0, 0, 9.0, 0, 0]), 1).argmax() == 2
    assert two_means_threshold(np.array([0.2, 5, 0.9, 4, 6])) == 4
    assert two_means_threshold(np.array([5, 4.5, 6])) == 4.5


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"<>/!&#;[]-= a\x00", "p", "div", "<a href>", "script", "nav"])
    )
)
def test_malformed_html_never_raises(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_rows(spark):
    deeply_nested_html = "<div>" * 20_000 + f"<p>{FIRST}" * 3000
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu</nav>"),
        (None, ARTICLE),
        (None, ARTICLE),
        (4, deeply_nested_html),
    ]
    expected_texts = ["", "", "", TEXT, TEXT, "\n\n".join([FIRST] * 3000)]
    pages_df = create_df(
        spark, "page_id int, html string, text int", *((*page, 0) for page in pages)
    )
    assert_rows(
        extract_main_text(pages_df),
        *((*page, text) for page, text in zip(pages, expected_texts)),
    )
    assert_rows(extract_main_text(pages_df.limit(0)))


def test_page_texts_job_matches_reference(spark, sample_dir):
    def extract_reference_article(page):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        cleaned = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, cleaned))
        return text, len(text)

    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_rows(
        jobs.page_texts(spark, sample_dir),
        *(
            (page_id, url, *extract_reference_article(page))
            for page_id, url, page in pages
        ),
    )
