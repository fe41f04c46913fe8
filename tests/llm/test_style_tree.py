"""Tests for main text extraction. All sites, pages and malformed markup are synthetic."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepanel.llm import queries, style_tree
from storepanel.llm.html_blocks import Page
from storepanel.llm.page_cleaning import extract_article_text
from storepanel.llm.style_tree import extract_main_text, build_site_style_trees
from tests.llm.corpus import sort_rows, prose, read_rows, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Only one site uses semantic markup; on the others, boilerplate is detectable only by repetition.
HTML_TEMPLATES = {
    "semantic.example.com": """<header><h1>{stock[0]}</h1></header><nav>{menu}</nav>
        <div class="cookie-notice">{stock[1]}</div><main><article><header><h1>{title}</h1></header>
        {body}<div class="adSlot">{advert}</div><form><p>{stock[2]}</p></form>
        <section id="comments">{comments}</section></article></main>
        <aside><p>{advert}</p></aside><footer>{stock[3]}</footer>""",
    "plain.example.com": """<div class="a1"><h1>{stock[0]}</h1>{menu}</div><div class="a2">
        <div class="b1"><h1>{title}</h1><div class="c1">{stock[1]}</div>{body}<p>{stock[2]}</p>
        </div><div class="b2">{comments}</div></div><div class="a3"><p>{stock[3]}</p></div>""",
    "tables.example.com": """<table><tr><td>{menu}<p>{stock[0]}<td><h2>{title}</h2>{body}
        <td><p>{stock[3]}</table>""",
    "nested.example.com": """<div><div>{stock[3]}</div><div id="post-{number}"><div><h1>{title}</h1>
        </div><div>{body}</div><div><h3>2 Comments</h3>{comments}</div></div></div>""",
    "unique.example.com": """<div class="top">{stock[3]}</div>
        <div class="k{number}x"><h1>{title}</h1>{body}</div>""",
}


def make_site_pages(host, count):
    """Yield (url, markup, article) tuples. The boilerplate footer is longer than many articles."""
    rng = random.Random(host)
    boilerplate = [
        prose(f"{host}{part}", size, size)
        for part, size in enumerate((10, 20, 20, 150))
    ]
    for page_number in range(count):
        seed = f"{host}/{page_number}"
        blocks = [prose(f"{seed}/{i}", 40) for i in range(rng.randint(1, 6))]
        title = prose(seed, 10)
        markup = HTML_TEMPLATES[host].format(
            number=page_number,
            stock=boilerplate,
            title=title,
            body="".join(f"<p>{block}</p>" for block in blocks),
            menu=f"<ul><li><a href='/'>Home</a><li><a href=/{page_number}>{prose(-page_number, 10)}</a></ul>",
            advert=prose(f"{seed} advert", 20),
            comments="".join(
                f"<div><b>Kim</b><p>{prose(seed + suffix, 30)}</div>" for suffix in "ab"
            ),
        )
        yield f"https://{seed}", markup, "\n\n".join([title, *blocks])


def extract_without_site_context(markup):
    return extract_article_text(Page(markup), {}, set())


def test_extracts_articles_from_generated_pages(spark, medium_dir):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(queries.page_texts(spark, medium_dir)) == sort_rows(expected)


def test_learns_templates_per_site(spark, without_broadcasts):
    pages = [page for host in HTML_TEMPLATES for page in make_site_pages(host, 12)]
    pages += [pages[15]] * 40
    pages_df = spark.createDataFrame(
        [(i, *page[:2]) for i, page in enumerate(pages)], PAGES_SCHEMA
    )
    extracted = extract_main_text(pages_df).sort("page_id").collect()
    assert [row.text for row in extracted] == [article for *_, article in pages]
    assert (
        sum(
            extract_without_site_context(markup) != article
            for _, markup, article in pages[:60]
        )
        >= 24
    )


def make_section_pages(section, count):
    """Yield pages with a section-specific wrapper, a boilerplate notice and a non-semantic footer."""
    notice = prose(f"{section} notice", 10)
    footer = prose(f"{section} footer", 150, 150)
    for page_number in range(count):
        article = prose(f"{section}/{page_number}", 40)
        markup = f"<div class={section}><div><p>{article}<p>{notice}</div><div><p>{footer}</div></div>"
        yield f"https://big.example.com/{section}/{page_number}", markup, article


def assert_extracts_articles(spark, pages):
    pages_df = spark.createDataFrame(
        [(i, *page[:2]) for i, page in enumerate(pages)], PAGES_SCHEMA
    )
    extracted = extract_main_text(pages_df).sort("page_id").collect()
    assert [row.text for row in extracted] == [article for *_, article in pages]


def test_scores_rare_layouts_within_host(spark):
    rare_pages = [page for i in range(25) for page in make_section_pages(f"s{i}x", 5)]
    assert_extracts_articles(spark, [*make_section_pages("common", 200), *rare_pages])


def test_splitting_style_tree_across_rows_preserves_output(spark, monkeypatch):
    monkeypatch.setattr(style_tree, "ENTRIES_PER_ROW", 30)
    large_site_pages = [
        page for i in range(25) for page in make_section_pages(f"s{i}x", 5)
    ]
    assert_extracts_articles(
        spark,
        [
            *large_site_pages,
            large_site_pages[0],
            *make_site_pages("unique.example.com", 6),
        ],
    )


def test_text_shared_only_by_article_revisions_is_not_boilerplate(spark):
    pages = list(make_section_pages("common", 40))
    (url, markup, article), quote = pages.pop(), prose("quote", 20)
    for revision in range(5):
        edited = markup.replace(
            article, f"{article}<blockquote>{quote}</blockquote><p>v{revision}"
        )
        pages.append((url, edited, f"{article}\n\n{quote}\n\nv{revision}"))
    assert_extracts_articles(spark, [*pages, (url, markup.replace(article, ""), "")])


def test_node_importance_is_one_minus_text_entropy(spark):
    markup = [
        f"<p>{prose(i)}</p><pre>text {i % 8}</pre><h6>same</h6>" for i in range(16)
    ]
    rows = [(i, "http://Site.example.com:80/", page) for i, page in enumerate(markup)]
    [tree] = build_site_style_trees(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    importance = [
        dict(tree.nodes)[element.node] for element in Page(markup[0]).elements[1:]
    ]
    assert tree.host == "site.example.com"
    assert importance == pytest.approx([1, 1 - math.log(2, 16), 0])


def test_handles_edge_case_rows(spark):
    article = prose("copied", 40)
    paragraphs = [prose(i, 40) for i in range(5_000)]
    cases = [
        (1, "http://a.example.com/1", None, ""),
        (2, "http://a.example.com/2", "", ""),
        (3, "http://a.example.com/3", "<nav>Only a menu</nav>", ""),
        (4, "http://a.example.com/4", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (5, "http://b.example.com/1", "<div>" * 3_000 + "deep", "deep"),
        (6, "http://b.example.com/2", "<div>" * 3_000 + "down", "down"),
        (None, None, "No markup &amp; no address", "No markup & no address"),
        (7, "not a url", "<p>Alone</p>", "Alone"),
        *[(8, "http://c.example.com/", f"<p>{article}", article)] * 2,
        *(
            (i, "http://d.example.com/", f"<p>{article}<p>v{i}", f"{article}\n\nv{i}")
            for i in range(10, 16)
        ),
    ]
    pages_df = spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    result_df = extract_main_text(
        add_conflicting_columns(pages_df, "text", "host", "nodes", "page")
    )
    assert sort_rows(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_handles_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<P>a <b>b</B>c\n\t d<br>e&nbsp;&#233;&lt;i&gt;<p> </p><p>f",
            "a bc d e é<i>\n\nf",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->d',
            "d",
        ),
        (
            '<p title="a > b">1 < 2</p><p hidden>x</p><p style="display: none">y',
            "1 < 2",
        ),
        ("<b><p>a</b>b</p><ul><li>c<li>d</ul></div>e<hr>f", "ab\n\nc\n\nd\n\ne\n\nf"),
        (
            "<p>a <a href=x>link</a><button>Go</button><svg/> b</p><p class='cut",
            "a link b",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>Body</p></div></form>',
            "T\n\nBody",
        ),
        (
            "<article><p>a<table><tr><td>b<td>c</table></article><div>d</div>",
            "a\n\nb\n\nc",
        ),
        (f"a&#{'9' * 5_000};b", "a\N{REPLACEMENT CHARACTER}b"),
    ],
    ids=range(8),
)
def test_parses_malformed_html_like_a_browser(markup, text):
    assert extract_without_site_context(markup) == text


@pytest.mark.parametrize(
    "markup",
    [
        "<div>{0}<br> <br>{1}<span class='ad'>Buy now</span></div>",
        "<article><p>{0}<p>{1}<article>{2}</article></article>",
        "<article><p>{0}<p>{1}<div class=x><h4>Views</h4>{3}{3}</div></article>",
        "<div class=k><div>{0}</div><div>{1}</div></div><div class=j><div>{2}</div></div>",
        "<div class=part><div><p>{0}</div></div><div class=x>{3}</div><div class=part><p>{1}</div>",
    ],
    ids=[
        "line breaks",
        "nested article",
        "signed entries",
        "paragraph containers",
        "parts",
    ],
)
def test_identifies_article_from_page_structure_alone(markup):
    first = prose(1, 40)
    second = prose(2, 30)
    unrelated = prose(3, 10)
    user_comment = f"<div class=y><div>Kim, 3 May</div><p>{unrelated}</p></div>"
    assert (
        extract_without_site_context(
            markup.format(first, second, unrelated, user_comment)
        )
        == f"{first}\n\n{second}"
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <h1> </h2> <li> <td> <tr> </table> <article> </article> <b>
            </b> <nav> <a/href=x> </a> word word Comments < <!-- &amp""".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    text = extract_without_site_context("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )
