"""Tests for HTML parsing, tree matching and wrapper induction on synthetic sites."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.html_extraction import extract_main_text
from casemill.llm.html_outline import parse_outline
from casemill.llm.wrappers import Slot, align_layouts, main_text, match
from tests.llm.corpus import assert_keeps_clashing_columns, prose, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

STORY = "H\nOur whole story"
TAG_SOUP = "<p> </p> <div> </div> <a <!-- --> <script> <li> <h1> <nav> <main> <article> x & < > ' ="


def extract_page_text(page):
    return main_text(align_layouts([]), parse_outline(page))


def make_pages(spark, *pages):
    rows = [(n, "https://site.example/", page) for n, page in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(
        2
    )


def extract_first_page_text(spark, *pages):
    return (
        extract_main_text(make_pages(spark, *pages)).filter("page_id = 0").first().text
    )


def make_non_semantic_page(headline, *paragraphs):
    """Build a page with no tags or classes that identify its boilerplate."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div>The Daily Example, since 1999</div><div><a href=/x>{headline} and more</a></div>"
        f"<div><h1>{headline}</h1><div>Tell your friends!</div>{body}<div>The end.</div></div>"
        f"<div>{'This long legal note is on every page. ' * 30}</div>"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("just\n text &amp;lt; &#233;&#x41; 1 < 2", "just text &lt; éA 1 < 2"),
        ("<P><b>un</b>closed<br><p>next <a href='>'>link</a>.", "unclosed\nnext link."),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x",
            "x",
        ),
        ("<p>press <button>Buy</button> now <svg/>or never", "press now or never"),
        ("<article>a<p>b</p>c<ul><li>d<li>e</ul><h2>f</h2><p>g", "a\nb\nc\nd\ne\nf\ng"),
        (
            "<form><div class=sidebar-layout><h1>Head</h1><p>wrapped</div></form>",
            "Head\nwrapped",
        ),
        ("<div class='story has-ads'>kept</div>", "kept"),
        (
            "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul><p>Plain text.",
            "Plain text.",
        ),
        (
            "<div><h1>H</h1><p>Our whole story</div>"
            + "<div><p>A reader says</div>" * 4,
            STORY,
        ),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_page_text(page) == expected


def test_removes_variable_boilerplate_longer_than_article():
    noise = prose(Random(1), 200)
    page = (
        f"<header><h1>Site</h1></header><div id=cookie-notice>{noise}</div><div>{noise}</div>"
        "<article><header><h1>Title</h1></header><p>Short.<div class='box ad'>Buy</div><p hidden>no"
        f"<section id=comments><article><p>{noise}</article></section><form>Mail</form></article>"
        f"<aside>{noise}</aside>"
    )
    assert extract_page_text(page) == "Title\nShort."


def test_tree_matching_preserves_sibling_order():
    wrapper = Slot.layout_of(
        parse_outline("<ul><li>a</ul><div><p>b<h2>c</h2></div><ol></ol>")
    )
    pairs = match(
        wrapper, parse_outline("<div></div><div><p>x<h2>y</h2></div><ul></ul><ol></ol>")
    )
    assert sorted(slot.label for _, slot in pairs) == ["body", "div", "h2", "ol", "p"]


def test_duplicates_and_shared_paragraphs_are_not_treated_as_template(spark):
    rng = Random(2)
    body = prose(rng, 400)
    versions = [
        f"<article><h1>Take {n}</h1><h2>Part</h2><div>{body}</div>" for n in range(3)
    ]
    assert extract_first_page_text(spark, *[versions[0]] * 5) == f"Take 0\nPart\n{body}"
    assert extract_first_page_text(spark, *versions) == f"Take 0\nPart\n{body}"
    pages_with_quote = [
        f"<article><p>{prose(rng, 20)}<p>A much quoted line." for _ in range(5)
    ]
    assert extract_first_page_text(spark, *pages_with_quote).endswith(
        "\nA much quoted line."
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TAG_SOUP.split())).map("".join), min_size=1, max_size=4
    )
)
def test_handles_malformed_html(pages):
    layouts = [Slot.layout_of(parse_outline(page)) for page in pages]
    root = Slot.from_json(align_layouts(layouts).to_json())
    assert all(len(match(root, layout)) == len(layout.walk()) for layout in layouts)
    assert "\n\n" not in extract_page_text(pages[0])


def test_learns_and_removes_template_per_host(spark):
    rng, rows = Random(3), []
    for n in range(40):
        blocks = [
            f"Story {n}",
            *(prose(rng, 12) for _ in range(1 + n % 4 + 5_000 * (n == 7))),
        ]
        rows.append(
            (
                f"https://News.example/{n}",
                make_non_semantic_page(*blocks),
                "\n".join(blocks),
            )
        )
    rows += [
        (
            "https://news.example/other",
            "<main><p>Another layout.</main>",
            "Another layout.",
        ),
        (
            "https://other.example/",
            "<div>Tell your friends!</div>",
            "Tell your friends!",
        ),
        (None, "<p>No address.", "No address."),
        ("https://news.example/lost", None, ""),
        rows[0],
    ]
    pages = spark.createDataFrame([row[:2] for row in rows], "url string, html string")
    extracted = extract_main_text(with_clashing_columns(pages))
    assert_same_rows(collect_rows(extracted, "url", "html", "text"), rows)
    assert_keeps_clashing_columns(extracted)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_removes_rare_layout_templates_and_preserves_content(spark):
    rng, rows = Random(4), []

    def add_page(template, *shared_blocks, body=None):
        headline = f"Story {len(rows)}"
        body = body or prose(rng, 40)
        page = template.format(f"<h1>{headline}</h1><p>{body}</p>")
        rows.append((page, "\n".join([headline, body, *shared_blocks])))

    class_names = ["".join(letters) for letters in product("qxz", repeat=4)]
    for name in class_names[:40] * 3:
        add_page(
            f"<article>{{}}<div>Tell your friends!</div></article><div class={name}></div>"
        )
    # These layouts have one page each, so the template can only be learned from their shared slot.
    for name in class_names[40:45]:
        add_page(
            f"<main>{{}}<div>From our archive.</div></main><div class={name}></div>"
        )
    body = prose(rng, 40)
    for _ in range(2):
        add_page(
            "<article>{}<div>More sport tomorrow.</div></article><div class=sport></div>"
        )
        add_page(
            "<article>{}<blockquote>A shared quote.</blockquote></article>",
            "A shared quote.",
        )
        add_page("<div class=reprint>{}</div>", body=body)
    assert_same_rows(
        collect_rows(extract_main_text(make_pages(spark, *dict(rows))), "html", "text"),
        rows,
    )
