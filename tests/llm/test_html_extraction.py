"""Test article extraction on synthetic sites, with and without semantic markup, and on the sample pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.made_up import make_df
from tickerpulse.llm import dom, queries
from tickerpulse.llm.html_extraction import extract_text
from tickerpulse.llm.wrapper import Shape, Slot, extract_articles, match_trees

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p>b{{}}</style></head><body>
        <header><h1>Site</h1><p>{other}</p></header><nav>{links}</nav><div class="cookie-notice">{other}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class=ad>{other}</div>
        <section id="comments"><article><p>{other} {other}</p></article></section></article></main>
        <aside>{other}</aside><form><p>{other}</p></form><script>a="</p>{other}"</script><footer>{other}</footer>""",
    "nameless divs": """<div class=a><div>Example Site</div><div>{links}</div></div><div class=b>We use biscuits.</div>
        <div class=c><div class=d><h1>{title}</h1>{body}<p>Thanks for reading Example Site!</p><ul>{links}</ul></div>
        <div class=e><h3>Elsewhere</h3><div>{other}</div></div></div><div class=f>All rights reserved.</div>""",
    "table": """<table><tr><td colspan=2>Example Site<tr><td class=l>{links}<td class=r><h1>{title}</h1>{body}
        <tr><td>Copyright Example Site</table>""",
    "title apart": """<form><div class="has-sidebar"><div class=t><h1>{title}</h1></div><div class=x>{body}</div>
        <div class=y>{other}</div></div></form>""",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page with the given layout and return its HTML and expected article text."""
    title = random_text(seed, 5)
    paragraphs = [random_text(1000 * seed + n + 999, 40) for n in range(1 + seed % 4)]
    links = "".join(
        f"<li><a href='/{word}'>{word}</a>"
        for word in random_text(-seed - 77, 3 + seed % 3).split()
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    markup = LAYOUTS[layout].format(
        title=title, body=body, links=links, other=random_text(seed + 500, 8)
    )
    return markup, "\n".join([title, *paragraphs])


def parse_and_extract_articles(*pages: str) -> list[str]:
    return extract_articles([dom.parse(markup) for markup in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("count", [2, 12])
def test_removes_boilerplate_and_preserves_article(layout, count):
    pages, articles = zip(*[page(layout, seed) for seed in range(count)])
    assert parse_and_extract_articles(*pages) == list(articles)


def test_handles_multiple_layouts_per_site():
    pages, articles = zip(
        *[page(layout, seed) for seed, layout in enumerate(list(LAYOUTS) * 5)]
    )
    assert parse_and_extract_articles(*pages, "", "<h1>Not found</h1>") == [
        *articles,
        "",
        "Not found",
    ]


def test_extracts_article_from_single_and_duplicate_pages():
    markup, article = page("semantic", 3)
    assert parse_and_extract_articles(markup) == [article]
    assert parse_and_extract_articles(markup, markup) == [article] * 2
    edited = markup.replace("</p><div class=ad>", " edited</p><div class=ad>")
    assert parse_and_extract_articles(markup, edited) == [article, f"{article} edited"]


def test_paragraph_shared_by_some_articles_is_not_boilerplate():
    pages = [
        f"<article><p>{random_text(n, 30)}<p>{'A famous line.' if n % 2 else n}</article>"
        for n in range(10)
    ]
    assert (
        sum(
            article.endswith("\nA famous line.")
            for article in parse_and_extract_articles(*pages)
        )
        == 5
    )
    assert all(
        article.endswith("\nA famous line.")
        for article in parse_and_extract_articles(pages[1], pages[3])
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp; b &lt;p&gt; &#233;&#x1F984;&copy; &amp;lt;",
            "a & b <p> é🦄© &lt;",
        ),
        (
            "<P> one\n\t t<B>w</B>o&nbsp;three<BR>four <p><i>five<p>six",
            "one two three four\nfive\nsix",
        ),
        ("before<div>inside</div>after<hr>rule", "before\ninside\nafter\nrule"),
        (
            "<p title='a>b'>1 < 2 <!-- <p>no --> <span hidden>no</span><button>no</button><a href=",
            "1 < 2",
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></p></div>", "a\nb\nc\nd"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"&#{'9' * 5000};&#xD800;", "\ufffd" * 2),
        (
            "".join(f"<div id={chr(0x4E00 + i)}>x</div>" for i in range(20_000)),
            "\n".join("x" * 20_000),
        ),
    ],
    ids=[
        "references",
        "white space",
        "blocks",
        "markup",
        "lists",
        "nesting",
        "impossible characters",
        "many ids",
    ],
)
def test_text_is_decoded_and_joined_by_block(markup, text):
    assert parse_and_extract_articles(f"<article>{markup}") == [text]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                '< > </ p div td a article h1 script = " x & <p> <div> </div>'.split()
            )
        )
    )
)
def test_arbitrary_markup_returns_one_result_per_page(pages):
    assert len(parse_and_extract_articles(*map("".join, pages))) == len(pages)


def test_tree_matching_preserves_order_and_ancestry():
    slot = Slot("", "root", None, [Slot("", label, None) for label in "abc"])
    slot.children[0].children.append(Slot("", "x", None))
    x, b, c = (Shape("", label, ()) for label in "xbc")
    size, pairs = match_trees(
        Shape("", "root", (b, Shape("", "a", (x, b)), x, c)), slot
    )
    assert (size, [pair[0].label for pair in pairs]) == (4, ["a", "c"])


def test_handles_edge_cases_and_skewed_host(spark):
    long_text = random_text(1, 200_000)
    hosts = ["https://www.example.com", "http://WWW.example.com:80"]
    cases = [(n, f"{hosts[n % 2]}/{n}", *page("nameless divs", n)) for n in range(200)]
    cases += [
        (300, None, *page("semantic", 1)),
        (None, "no url", None, ""),
        (301, "http://b.example/", "", ""),
    ]
    cases += [(302, "http://c.example/", *page("semantic", 2))] * 2 + [
        (303, "//d.example", f"<p>{long_text}", long_text)
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows_equal(extract_text(pages, cohort_pages=8, lane_pages=50), expected)


def test_sample_data_matches_article_element_text(spark, samples):
    expected = []
    for row in queries.table(spark, str(samples / "sf0.01"), "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        expected.append((row.page_id, "\n".join(filter(None, texts))))
    assert_rows_equal(
        queries.page_articles(spark, str(samples / "sf0.01")).select("page_id", "text"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []
