"""Round-trip tests for article extraction using synthetic sites."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import PAGE_SCHEMA, generate_text, table, collect_sorted_tuples
from tickwatch.llm import dom
from tickwatch.llm.html_extraction import extract_articles
from tickwatch.llm.wrappers import Slot, Wrapper, simple_tree_matching

# A layout with semantic markup, in which every section varies between pages.
SEMANTIC_LAYOUT = """<!DOCTYPE html><html><head><title>{aside}</title><style>p {{}}</style>
<script>document.write("<p>{aside}</p>")</script></head><body class="has-sidebar">
<header><h1>{aside}</h1></header><nav><ul><li><a href="/">{aside}</a></ul></nav>
<div id="cookieNotice">{aside}</div><main><article>{article}<div class="ad-slot">{aside}</div>
<form><label>{aside}</label><button>Send</button></form></article>
<section id="comments"><article><p>{comment}</p></article></section></main>
<aside>{comment}</aside><footer>&copy; {aside}</footer><!-- <p>{aside}</p> --></body></html>"""

# A layout of plain divs, where boilerplate can only be detected by comparing pages.
DIV_LAYOUT = """<div><div><a href="/a">{aside}</a> <a href="/b">More</a></div></div>{extra}
<div class="x"><div class="y">{article}<p>Thank you for reading our site.</p></div>
<div class="z">%s<div class="w">{aside}</div></div></div>
<div>All rights reserved.</div>""" % generate_text(
    -1, 900
)


def make_article(seed):
    return [
        generate_text(seed, 4),
        *(f"{generate_text(seed * 50 + k, 30)} <&>" for k in range(1 + seed % 5)),
    ]


def render_page(layout, seed):
    title, *paragraphs = map(html.escape, make_article(seed))
    return layout.format(
        article=f"<h1>{title}</h1>" + "".join(f"<p>\n {text}" for text in paragraphs),
        aside=generate_text(-seed - 1000, 5),
        comment=generate_text(-seed - 5000, 400),
        extra='<div class="sale">Only today!</div>' * (seed % 2),
    )


def extract_block_texts(*pages):
    trees = list(map(dom.parse, pages))
    wrapper = Wrapper(trees)
    return [[block.text for block in wrapper.content(tree)] for tree in trees]


def test_extracts_articles_from_sites_of_any_size(spark):
    sites = [("big.invalid", DIV_LAYOUT)] * 150 + [("small.invalid", DIV_LAYOUT)] * 6
    sites += [("news.invalid", SEMANTIC_LAYOUT)] * 9 + [
        ("lonely.invalid", SEMANTIC_LAYOUT)
    ]
    rows = [
        (i, f"https://{host}/{i}", render_page(layout, i))
        for i, (host, layout) in enumerate(sites)
    ]
    expected = [
        (i, url, text := "\n\n".join(make_article(i)), len(text)) for i, url, _ in rows
    ]
    assert collect_sorted_tuples(
        extract_articles(table(spark, PAGE_SCHEMA, rows), cohort_pages=30)
    ) == collect_sorted_tuples(expected)


def test_extracts_text_for_every_edge_case_row(spark):
    duplicate_row = (
        1,
        "http://copies.invalid/",
        "<article><p>One &amp; the same</p></article>",
    )
    paragraphs = [generate_text(i, 20) for i in range(20_000)]
    rows = [
        *[duplicate_row] * 300,
        (2, None, None),
        (None, None, ""),
        (3, "no host", "just 🚀 text"),
    ]
    rows += [
        (4, "http://a.invalid", "<nav>menu</nav>"),
        (5, "http://b.invalid", "<p>".join(paragraphs)),
    ]
    expected = [
        *[(1, "One & the same")] * 300,
        (2, ""),
        (None, ""),
        (3, "just 🚀 text"),
        (4, ""),
    ]
    expected.append((5, "\n\n".join(paragraphs)))
    actual_df = extract_articles(table(spark, PAGE_SCHEMA, rows)).select(
        "page_id", "text", "n_chars"
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        (i, text, len(text)) for i, text in expected
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p><b>a<br><p>b</p>c</p>d", ["a", "b", "c", "d"]),
        ("<p>a<br>b <i>c</i>d<script>x</script>e\t\n f", ["a b cde f"]),
        ("<p>&lt;b&gt; &amp;amp; &#x41;&#66; &eacute;", ["<b> &amp; AB é"]),
        ("<p>a</p><ul><li>b<li>c<ol><li>d</ol></ul><p>e<hr>f", list("abcdef")),
        ("<p>a<table><tr><td>b<td>c<tr><td>d</table>", list("abcd")),
        (
            '<p>a<span hidden><span>x</span>y</span><p style="display: none">z<p>b',
            ["a", "b"],
        ),
        (
            '<article><header><h1><a href="/">a</a></h1></header><p>b</article>',
            ["a", "b"],
        ),
        ('<form><div class="with-sidebar"><h1>a</h1><p>b</p></div></form>', ["a", "b"]),
        ("<div>" * 5000 + "<p>a<script>x</script><p>b", ["a", "b"]),
        ("<![bad]><p>a &#" + "9" * 5000 + ";", ["a \ufffd"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert extract_block_texts(markup) == [blocks]


def test_paragraph_shared_by_few_articles_is_not_boilerplate():
    pages = [
        f"<article><p>Own text {i}<p>A common licence line</article>" for i in range(4)
    ]
    assert all(len(blocks) == 2 for blocks in extract_block_texts(*pages))


def test_table_cell_shared_by_few_pages_is_not_boilerplate():
    pages = [
        f"<p>{generate_text(i, 30)}" + "<table><tr><th>Name</table>" * (i < 6)
        for i in range(30)
    ]
    assert [blocks[1:] for blocks in extract_block_texts(*pages)] == [["Name"]] * 6 + [
        []
    ] * 24


@pytest.mark.parametrize(
    "layout", ["<div>{}</div><article><p>{}", "<article><p>{}<p>{}"]
)
def test_keeps_article_when_all_pages_are_near_duplicates(layout):
    pages = [layout.format(f"Seen {i} times", generate_text(0, 50)) for i in range(20)]
    assert {blocks[-1] for blocks in extract_block_texts(*pages)} == {
        generate_text(0, 50)
    }


def test_tree_matching_preserves_sibling_order_and_prefers_large_subtrees():
    def build_tree(node_cls, tag, *children):
        return node_cls(
            tag, [], children=[build_tree(node_cls, *child) for child in children]
        )

    large_subtree = ("div", ("p",), ("ul", ("li",)))
    node = build_tree(dom.Node, "body", ("h1",), ("h2",), large_subtree, ("footer",))
    slot = build_tree(
        Slot, "body", ("div", ("p",)), large_subtree, ("h1",), ("h2",), ("footer",)
    )
    pairs = simple_tree_matching(node, slot)
    assert [matched.tag for matched, _ in pairs] == [
        "body",
        "div",
        "p",
        "ul",
        "li",
        "footer",
    ]
    assert dict(pairs)[node.children[2]] is slot.children[1]


TAGS = "p div a li td tr h1 main article nav svg script title span".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>&x ",
    "<!",
    "<![",
    "-->",
    "&#",
]


@settings(max_examples=500, derandomize=True, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_malformed_html_yields_trimmed_blocks_and_serialization_round_trips(pages):
    assert all(
        text == " ".join(text.split()) != ""
        for texts in extract_block_texts(*pages)
        for text in texts
    )
    for serialized in (dom.to_bytes(dom.parse(markup)) for markup in pages):
        assert dom.to_bytes(dom.from_bytes(serialized)) == serialized
