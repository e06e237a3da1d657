import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorbook.llm import plans
from tenorbook.llm.corpus import read_table
from tenorbook.llm.main_text import extract_main_text, extract_article_text
from tests.helpers import assert_same_rows, rows, table, values
from tests.llm.corpora import (
    assert_passed_through,
    random_clean_text,
    with_clashing_columns,
    split_words,
)

ONE, TWO, THREE, NOISE = (random_clean_text(seed, 50) for seed in range(4))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
COMMENTS = f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 6

# Synthetic pages that contain the same article in different layouts.
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article><header><h1>Title</h1></header>{BODY}"
        f"<footer>{NOISE}</footer></article><section id='comments'>{COMMENTS}</section></main><aside>{NOISE}</aside>"
    ),
    "named": (
        f"<div class='cookieNotice'>{NOISE}</div><div class='sidebar-layout'><div class='post'><h1>Title</h1>"
        f"<p>{ONE}<div class='ad-slot'>{NOISE}</div><p>{TWO}<form>{NOISE}</form><p>{THREE}</div>"
        f"<div role='complementary'><p>{NOISE}</p></div></div>"
    ),
    "unnamed": (
        f"<div><ul>{LINKS}</ul></div><div>{random_clean_text(5, 15)}</div><div><div><h1>Title</h1>{BODY}<ul>{LINKS}</ul></div>"
        f"<div><h3>More</h3><ul>{LINKS}</ul><p>{random_clean_text(6, 12)}</p></div></div><div>{random_clean_text(7, 9)}</div>"
    ),
    "sections": (
        f"<ul>{LINKS}</ul><div><h1>Title</h1><section><p>{ONE}<p>{TWO}</section><section><p>{THREE}</section></div>"
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
    "one form": f"<form><ul>{LINKS}</ul><div><h1>Title</h1><div>{BODY}</div></div></form>",
    "blog": (
        f"<div class='site-header'><h1>Site</h1></div><div class='post has-comments'>"
        f"<div class='post-header'><h1>Title</h1></div><div class='post-body'>{BODY}</div></div>"
    ),
    "cards": (
        f"<div><h1>Title</h1>{BODY}</div><div><p>{NOISE}</p><p>{NOISE}</p></div>"
        f"<a href='/next'><div>{COMMENTS}</div></a>"
    ),
    "bare": f"<title>Tab</title><h1>Title</h1>{BODY}<script>'</p>{NOISE}'</script><p hidden>{NOISE}</p><!-- {NOISE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]) == f"Title\n{ONE}\n{TWO}\n{THREE}"


@pytest.mark.parametrize("menu", ["", f"<ul>{LINKS}</ul>"], ids=["alone", "with menus"])
@pytest.mark.parametrize("wrapper", ["div", "main"])
def test_extracts_full_article_split_across_uneven_unlabelled_divs(wrapper, menu):
    parts = f"<div>{BODY * 4}</div><div><p>{ONE}</p><div><p>{TWO}</p><p>{THREE}</p></div></div><div>{ONE}</div>"
    page = f"{menu}<{wrapper}><h1>Title</h1>{parts}{menu}</{wrapper}><div>{NOISE}</div>"
    assert extract_article_text(page).split("\n") == [
        "Title",
        *[ONE, TWO, THREE] * 5,
        ONE,
    ]


@pytest.mark.parametrize("body", [BODY, f"<div>{BODY}</div>"], ids=["bare", "boxed"])
def test_containers_inside_article_tag_are_filtered_by_text_density(body):
    # Synthetic boilerplate with no class, ID or role to identify it.
    notice = "<div><a href='/in'>Sign in to your account</a> or <a href='/up'>subscribe today</a></div>"
    listings = "<div><table><tr><td>1<td>2</table></div><div><pre><b>x</b><i>=</i><b>y</b></pre></div>"
    article = f"<header><h1>Title</h1></header>{body}{notice}{listings}<div><p>{ONE}</p></div><p>End.</p>"
    expected = ["Title", ONE, TWO, THREE, "1", "2", "x=y", ONE, "End."]
    assert (
        extract_article_text(f"<ul>{LINKS}</ul><article>{article}</article>").split(
            "\n"
        )
        == expected
    )


def test_entities_are_decoded_once_and_inline_markup_does_not_split_text():
    page = "<article><p> A&amp;amp;B &lt;i&gt;\n\t caf&eacute; &#x4e2d;<b>x</b>y <a href='/'>link</a></p><p>.</article>"
    assert extract_article_text(page) == "A&amp;B <i> café 中xy link\n."


def test_prefers_short_titled_article_over_longer_unlabelled_boilerplate():
    article = "<article><h1>Title</h1><pre>x <span class='comment'># why</span></pre></article>"
    assert (
        extract_article_text(f"<div><p>{NOISE}</p></div>{article}") == "Title\nx # why"
    )


FRAGMENTS = [
    "<p>",
    "</p>",
    "<a href>",
    "</a>",
    "<div>",
    "</div>",
    "<article>",
    "<main>",
    "<nav>",
    "<h1>",
    "<li>",
]
FRAGMENTS += ["<br/>", "<![x[", "<", "&#", "9" * 5_000, ";", "x", "two words", " "]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_article_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(random_clean_text(seed, 20) for seed in range(10_000))
    expected_by_page = {
        None: "",
        "": "",
        "plain text": "plain text",
        f"<nav>{NOISE}</nav><ul>{LINKS}</ul>": "",
        "<div>" * 20_000 + "deep": "deep",
        "<p>" + long_text.replace("\n", "<p>"): long_text,
        "<article><p>first</p></article><article><p>other</p></article>": "first\nother",
    }
    input_df = with_clashing_columns(
        table(spark, "html string", [[page] for page in expected_by_page] * 2), "text"
    )
    result = extract_main_text(input_df)
    assert_same_rows(rows(result, "html", "text"), [*expected_by_page.items()] * 2)
    assert_passed_through(result)
    assert extract_main_text(input_df.limit(0)).collect() == []


def extract_marked_article(page: str) -> str:
    blocks = re.split(
        r"</?(?:h1|p|b|br)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
    )
    return "\n".join(
        filter(None, (" ".join(split_words(html.unescape(block))) for block in blocks))
    )


def test_plan_extracts_exact_articles_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    articles = [
        (page_id, url, extract_marked_article(page))
        for page_id, url, page in rows(read_table(spark, data_dir, "pages"))
    ]
    assert_same_rows(
        rows(plans.page_articles(spark, data_dir)),
        [(*row, len(row[2])) for row in articles],
    )


def test_text_density_finds_most_articles_without_semantic_markup(spark, sample_book):
    pages = values(read_table(spark, sample_book, "pages"), "html")
    stripped = [
        re.sub(r"<(/?)(article|nav|footer)>", r"<\1div>", page).replace(
            ' class="ad"', ""
        )
        for page in pages
    ]
    assert sum(
        extract_article_text(stripped_page) == extract_marked_article(page)
        for stripped_page, page in zip(stripped, pages)
    ) > 0.9 * len(pages)
