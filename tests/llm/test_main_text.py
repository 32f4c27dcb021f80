"""Test main-text extraction on pages with known article text. All pages are synthetic."""

import re
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_physical_plan
from wardlake.llm.html_blocks import Dom
from wardlake.llm.main_text import NodeImportance, main_text
from wardlake.llm.queries import page_texts
from wardlake.llm.style_tree import extract_main_text, build_site_style_trees


def extract_without_site_tree(html):
    return main_text(Dom(html), {}).decode()


def create_pages_df(spark, rows):
    return create_df(
        spark, rows, url=pa.string(), html=pa.string(), expected=pa.string()
    )


def make_non_semantic_page(host, page_id):
    """Build a page whose article can only be separated from boilerplate by comparing pages from the same site."""
    title = generate_text(f"title {page_id}", 4)
    paragraphs = [generate_text(f"{page_id} {i}", 25) for i in range(page_id % 3 + 2)]
    first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
    comments = "".join(
        f"<div><h4>Reader</h4><p>{generate_text(f'r{page_id}{i}', 12)}</p></div>"
        for i in range(page_id % 4)
    )
    html = f"""<div class=k1><h1>{host}</h1></div><div class=q><div class=z><p>{generate_text(host, 400)}</p></div>
        <div class=w><h1>{title}</h1>{first}<div class=v>{generate_text(f"offer {page_id % 3}", 9)}</div>{"".join(rest)}
        <p class=u>Read {page_id * 37} times</p></div><div class=y>{comments}</div></div><div>© 20{page_id} {host}</div>"""
    return f"https://{host}/{page_id}", html, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        (
            "<P>a&amp;lt;b&#x41;&nbsp;&eacute;\n\t<b>c</b><i>d</I><br>e<p>f",
            "a&lt;bA é cd e f",
        ),
        (
            "<title>t</title><style>p{}</style><script>s='</p>'</script><!-- <p>c --><p title='>'>a</p><!-- open",
            "a",
        ),
        (
            "<p>a<span hidden>b<b>c</b></span><button>d</button><svg/>e<span style='display: none'>f</p><p>g",
            "ae g",
        ),
        (
            "<header>h</header><nav>n</nav><main><p>a</p><form>f</form></main><aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            "<div>long notice</div><article><header><h1>t</h1></header>a<div id=userComments>c</div></article>",
            "t a",
        ),
        (
            "<form><div class=has-sidebar><h1>t</h1><p>article</p><div class='x ad'>b</div></div></form>",
            "t article",
        ),
        (
            "<div><ul><li><a href=1>one<li><a href=2>two</a></ul><p>see <a href=3>this</a><ol><li>x<li>y",
            "see this x y",
        ),
        (
            "<h1>t</h1><section><p>one</p></section><section><p>second</p></section><div>c</div>",
            "t one second",
        ),
        (
            "<article><h1>t</h1><table><tr><td>a<td>b<tr><td>c</table></article>",
            "t a b c",
        ),
        ("<nav><p>only a menu</p></nav>", ""),
    ],
)
def test_single_page_extraction_uses_markup(html, text):
    assert extract_without_site_tree(html) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        extract_without_site_tree("<div>" * 20_000 + "deep" + "</b>" * 20_000) == "deep"
    )
    assert extract_without_site_tree("<article>" + "<p>word " * 50_000) == " ".join(
        ["word"] * 50_000
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<!|<div>|<p>|<h1>|<li>|<article>|div|<a href=|'| hidden|svg|x| |&".split(
                "|"
            )
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    text = extract_without_site_tree("".join(fragments))
    assert text == " ".join(split_words(text))


def test_site_tree_finds_articles_missed_by_single_page_extraction(spark):
    rows = [
        make_non_semantic_page(host, page_id)
        for host in ("a.example", "B.example")
        for page_id in range(24)
    ]
    assert all(
        extract_without_site_tree(html) != expected for _, html, expected in rows
    )
    edge_cases = [
        (None, "<p>x", "x"),
        ("no host", None, ""),
        ("https://a.example/empty", "", ""),
        *[rows[0]] * 30,
    ]
    pages = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, rows + edge_cases))
    )
    assert_rows(
        pages.select("url", "text"),
        [(url, expected) for url, _, expected in rows + edge_cases],
    )
    assert_conflicting_columns_preserved(pages)


def make_plain_page(host, page_id):
    text = generate_text(f"plain {page_id}", 8)
    return f"https://{host}/plain/{page_id}", f"<article><p>{text}</p></article>", text


def test_detects_template_for_small_section_of_large_host(spark):
    section_rows = [
        make_non_semantic_page("a.example", page_id) for page_id in range(24)
    ]
    rows = section_rows + [
        make_plain_page("a.example", page_id) for page_id in range(3000)
    ]
    pages = extract_main_text(create_pages_df(spark, rows))
    assert_rows(
        pages.select("url", "text"), [(url, expected) for url, _, expected in rows]
    )


@pytest.mark.parametrize("trees_given", [False, True])
def test_per_page_node_lookup_matches_full_tree_extraction(
    spark, like_a_cluster, trees_given
):
    rows = [make_non_semantic_page("a.example", page_id) for page_id in range(24)]
    restyled_rows = [
        (url, html.replace("class=y", "class=x"), None) for url, html, _ in rows[:8]
    ]
    rows += [
        *restyled_rows,
        *[rows[0]] * 30,
        *(make_plain_page("a.example", page_id) for page_id in range(2)),
    ]
    pages = create_pages_df(spark, [*rows, (None, rows[1][1], None)])
    trees = build_site_style_trees(pages)
    site_tree = {
        node: NodeImportance(*stats)
        for node, *stats in trees.select("node", *NodeImportance._fields).collect()
    }
    expected = [
        (url, main_text(Dom(html), site_tree).decode()) for url, html, _ in rows
    ] + [(None, extract_without_site_tree(rows[1][1]))]
    assert_rows(
        extract_main_text(pages, trees if trees_given else None).select("url", "text"),
        expected,
    )


def test_trees_small_on_disk_but_large_in_memory_are_not_broadcast(spark, monkeypatch):
    pages = create_pages_df(
        spark,
        [("http://a.example", "<div>x</div>" * size, None) for size in range(50, 100)],
    )
    assert "_salt" not in get_physical_plan(extract_main_text(pages))
    monkeypatch.setattr("wardlake.operators.lookup.BROADCAST_BYTES", 200_000)
    assert "_salt" in get_physical_plan(extract_main_text(pages))


def test_node_importance_matches_hand_computed_values(spark):
    bodies = ["<p>one</p>", "<p>two</p>", "<p>six</p><p>ten</p>"]
    rows = [
        ("http://a.example", f"<h2>Same</h2><div>{body}</div>", None)
        for body in bodies * 2
    ]
    two_style_importance = 0.459148
    expected = [
        (3, 1, 0.0, 1.0),
        (3, 1, 0.0, 0.207519),
        (3, 2, two_style_importance, 1.0),
        (3, 1, 0.0, 1.0),
    ]
    assert_rows(
        build_site_style_trees(create_pages_df(spark, rows)).select(
            "pages", "styles", "presentation", "content"
        ),
        expected,
    )


def extract_article_text(html):
    return " ".join(
        split_words(
            unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", html)[0])
            )
        )
    )


def test_page_texts_returns_article_text(spark, sample_dir):
    pages = read_parquet_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(html), len(extract_article_text(html)))
        for page_id, url, html in pages
    ]
    assert_rows(page_texts(spark, sample_dir), expected)


def test_extracts_sample_articles_without_semantic_markup(spark, sample_dir):
    def strip_semantic_markup(html):
        generic_html = re.sub(
            r"(</?)(nav|article|footer)\b", r"\1div", html.replace(' class="ad"', "")
        )
        return re.sub(
            r"(</?)a\b", r"\1span", re.sub(r"(</?)h1\b", r"\1h2", generic_html)
        )

    rows = [
        (url, strip_semantic_markup(html), extract_article_text(html))
        for url, html in read_parquet_rows(sample_dir, "pages", "url", "html")
    ]
    assert extract_main_text(create_pages_df(spark, rows)).filter(
        "text = expected"
    ).count() >= 0.98 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
