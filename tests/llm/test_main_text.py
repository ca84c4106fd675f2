"""Tests for main text extraction. All pages other than those in the sample corpus are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.main_text import extract_article, main_text
from tests.llm.support import generate_prose, with_clashing_columns
from tests.support import read_pandas

FIRST, SECOND, THIRD, OTHER = (generate_prose(seed, 70) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}<p>Yes.<p>{THIRD}</p>"
EXPECTED_TEXT = "\n".join(["Title", FIRST, "Part", "one", "two", SECOND, "Yes.", THIRD])
LINKS_HTML = "<ul>" + '<li><a href="/x">Some page, too.</a></li>' * 30 + "</ul>"
COMMENTS_HTML = f"<div><div>Someone</div><p>{generate_prose(9, 25)}</p></div>" * 8

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}<footer>Tags, more.</footer>"
    f"<section id='comments'><p>{OTHER * 9}</p></section></article></main><aside><p>{OTHER}</p></aside>",
    "named": f"<div class='cookieNotice'><p>{OTHER}</p></div><div class='page with-sidebar'><div class=text>{ARTICLE_HTML}"
    f"<div class='ad-slot'>Buy this, now.</div><form><p>Sign up, today.</p></form></div></div>",
    "nameless": f"<div class=a>{LINKS_HTML}</div><div class=b>We use cookies, sorry.</div>"
    f"<div class=c><div class=d>{ARTICLE_HTML}</div><div class=e>{COMMENTS_HTML}</div><div class=f><p>{generate_prose(8, 20)}</p></div>"
    "</div><div class=g>© Someone.</div>",
    "outweighed": f"<article class='has-comments'>{ARTICLE_HTML}</article><div class=z><p>{OTHER * 9}</p></div>",
    "table": f"<table><tr><td class=l>{LINKS_HTML}<td class=m>{ARTICLE_HTML}<td class=r>Buy this, now.</table>",
    "inside a form": f"<form><div>{LINKS_HTML}</div><div class=x>{ARTICLE_HTML}</div></form>",
    "nested comments": f"<article>{ARTICLE_HTML}<article><p>{OTHER}</p></article><p hidden>{OTHER}</p></article>",
    "headline apart": f"<div><div class=t><h1>Title</h1></div><div class=u>{ARTICLE_HTML[14:]}</div></div>{LINKS_HTML}",
}


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_dir):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_pandas(corpus_dir, "pages").set_index("page_id").html.fillna("")
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in jobs.page_articles(spark, corpus_dir).collect()
    }
    assert actual == {
        page_id: (get_expected_text(page), len(get_expected_text(page)))
        for page_id, page in pages.items()
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    head = "<head><title>Site</title><style>p{}</style><script>var a='</p><p>no';</script></head>"
    assert (
        extract_article(
            f"<!DOCTYPE html><html>{head}<body class=has-sidebar>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<P title='a>b'>A&nbsp;&amp;\n <B>b</B>c &#233;&#x41; &lt;p&gt; 1 < 2<!--<p>x--></P>",
            "A & bc éA <p> 1 < 2",
        ),
        ("<div>One,<br>two.<br> <br>Three.</div>", "One, two.\nThree."),
        (
            "<article><p>See <a href=x>this</a>, then.<table><tr><td>1<td>2</table></article>",
            "See this, then.\n1\n2",
        ),
        ("<div class=a>Tie.</div><div class=b>Tie.</div>", "Tie.\nTie."),
        (
            "<nav>Menu.</nav><div class=ad>Buy.</div><article></article><footer>End.</footer>",
            "",
        ),
        ("plain text</div></p><unclosed", "plain text"),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav><button>Menu</nav><p>One.<span hidden>No.</p><p>Two.</p>", "One.\nTwo."),
        (
            "<div>One, <span hidden><div>no</div><span>no</span></li>no</span>two.</div>",
            "One, two.",
        ),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article(page) == text


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/\"'= &;.a", *"<p> </p> <li> <tr> </div> <article> <svg> <!--".split()]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_article("".join(fragments)).splitlines()
    )


def test_handles_null_empty_long_and_duplicate_pages(table):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>Twice."),
        (2, "<p>Twice."),
        (3, f"<p>{FIRST}" * 5000),
    ]
    pages = with_clashing_columns(table("page_id long, html string", rows))
    texts = [row[0] for row in pages.select(main_text("html")).collect()]
    assert texts == ["", "", "Twice.", "Twice.", "\n".join([FIRST] * 5000)]
    assert pages.limit(0).select(main_text("html")).isEmpty()
