"""Tests for main text extraction. All pages, including their ads and reader comments, are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm import style_tree
from rankloom.llm.dom import Page
from rankloom.llm.pruning import extract_page_text
from rankloom.llm.style_tree import extract_main_text
from tests.llm import corpus

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAGS = [
    "td class=ad",
    *"p a b div li td tr h1 nav form header main article script".split(),
]

# {body} is the article text in <p> tags and {lines} is the same text joined by <br>.
# {other} varies by page, while {fixed} is constant for a template.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav><a href=/>{other}</a></nav><main><article>
        <header><h1>{title}</h1><p>By {other}</p></header>{body}<div class="adSlot">{other}</div></article>
        <section id="comments"><article><p>{other} {fixed}</article></section></main><aside>{other}</aside>
        <form><label>{other}<input></form><footer>{other}</footer>""",
    "classes": """<div class="page has-sidebar"><div id=top-menu>{other}</div><div class=post><h1>{title}</h1>{body}
        <p class=x1>Tell your friends about us</p></div><div class="comment-list"><p>{other}</div></div>""",
    "anonymous": """<div><a href=/a>{other}</a></div><div><div>{title}<br>{lines}</div></div><div><p>{fixed}</p></div>
        <div>Visitor {no}, all rights reserved</div>""",
    "opaque": """<div class=q><h1>Site</h1></div><div class=r><div class=s><h1>{title}</h1><div class=t>{body}
        <div class=u>{fixed}</div></div></div><div class=v><div class=w><p>{other}</p></div></div></div>""",
    "untitled": "<div><div><h2>{title}</h2>{body}</div><div><div><p>{other}</div></div></div><div>{fixed}</div>",
    "tables": "<table><tr><td>{fixed}<td><h2>{title}</h2>{body}<tr><td>Imprint</table>",
    "form": "<form><ul><li>Home<li>About</ul><div><h1>{title}</h1>{body}</div><p>{fixed}</form>",
}


def extract_without_site_stats(markup: str) -> str:
    return extract_page_text(Page("host", markup), {}, 0.3)


def make_page(template_name: str, page_num: int) -> tuple[str, str]:
    """Return a page's HTML and its expected main text.

    Many articles end with the same sentence, which still counts as content rather than boilerplate.
    """
    title, paragraphs = corpus.generate_text((template_name, page_num), 4), [
        corpus.generate_text((template_name, page_num, i), 25)
        for i in range(1 + page_num % 4)
    ]
    paragraphs += ["Thanks for reading."] * (page_num % 3 > 0)
    parts = {
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "lines": "<br>".join(paragraphs),
        "title": title,
    }
    markup = TEMPLATES[template_name].format(
        other=corpus.generate_text(-page_num, 9),
        fixed=corpus.generate_text(template_name, 200),
        no=page_num,
        **parts,
    )
    return (
        f"<html><head><title>{title}</title></head><body>{markup}</body></html>",
        " ".join([title, *paragraphs]),
    )


def test_removes_template_boilerplate_per_host(spark, either_join):
    cases = [
        (f"http://{name}.example/{i}", *make_page(name, max(i, 4)))
        for name in TEMPLATES
        for i in range(15)
    ]
    pages_df = corpus.table(
        spark,
        [(i, url, markup) for i, (url, markup, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    actual = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [(row.url, row.text, row.n_chars) for row in actual] == [
        (url, text, len(text)) for url, _, text in cases
    ]


def test_article_content_is_not_misclassified_as_boilerplate(spark):
    snippets = {
        "<section id=binary-search><p>{words}</p></section>": "{words}",
        "<pre><code>x = 1 <span class=hljs-comment># {words}</span></code></pre>": "x = 1 # {words}",
        "<p>see <a class=related href=/>{words}</a> for more</p>": "see {words} for more",
        "<div>see <a class=related href=/>this</a> {words}</div>": "see this {words}",
        "<table><tr><th>Item<th>Price<tr><td>Lot {no}<td>{no}.50 EUR</table>": "Item Price Lot {no} {no}.50 EUR",
        "<div class=figures>Sales {no} m, up {no}%</div>": "Sales {no} m, up {no}%",
    }
    cases = []
    for host, templates in enumerate(snippets.items()):
        for i in range(12):
            markup, text = (
                template.format(words=corpus.generate_text(i, 6), no=i)
                for template in templates
            )
            title = corpus.generate_text((host, i), 3)
            lead = corpus.generate_text((i, host), 30)
            article = f"<article><h1>{title}</h1><p>{lead}</p>{markup}<div class=share-buttons>{lead}</div></article>"
            cases.append(
                (
                    0,
                    f"x://{host}/",
                    f"<nav>Home</nav>{article}",
                    f"{title} {lead} {text}",
                )
            )
    actual = extract_main_text(
        corpus.table(spark, cases, f"{PAGES_SCHEMA}, expected string")
    ).collect()
    assert [row.text for row in actual] == [row.expected for row in actual]


def test_importance_scores_match_reference_implementation(spark):
    pages = [(name, make_page(name, i)[0]) for name in TEMPLATES for i in range(9)]
    styles = defaultdict(lambda: defaultdict(list))
    texts = defaultdict(lambda: defaultdict(Counter))
    for i, parsed in enumerate(Page(*page) for page in pages):
        for node in parsed.nodes:
            styles[node.path][i] += [child.label for child in node.children]
        for node, text in parsed.blocks:
            texts[node.path][text][i] += 1

    def entropy(counts: Counter, base: int) -> float:
        return -sum(
            n / counts.total() * math.log(n / counts.total(), base)
            for n in counts.values()
        )

    expected = {}
    for path, styles_by_page in styles.items():
        if (n_pages := len(styles_by_page)) > 1:
            variants = Counter(map(tuple, styles_by_page.values()))
            sizes = {
                text: len(text.encode()) * counts.total()
                for text, counts in texts[path].items()
            }
            weighted_entropy = sum(
                size * entropy(texts[path][text], n_pages)
                for text, size in sizes.items()
            )
            content_importance = 1 - weighted_entropy / max(sum(sizes.values()), 1)
            expected[path] = pytest.approx(
                (
                    n_pages,
                    len(variants),
                    entropy(variants, n_pages),
                    content_importance,
                ),
                abs=1e-8,
            )
    pages_df = corpus.table(
        spark,
        [(i, *page) for i, page in enumerate(pages)],
        "page bigint, host string, markup string",
    )
    tree = style_tree._build_style_tree(style_tree._extract_observations(pages_df).rows)
    assert {row[0]: row[1:] for row in tree.rows.collect()} == expected


@pytest.mark.parametrize("name", ["classes", "anonymous", "opaque", "tables"])
def test_template_removal_requires_site_stats(name):
    markup, text = make_page(name, 1)
    assert extract_without_site_stats(markup) != text


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b&#33;&nbsp;\n <b>bo</b>ld<br>c<p>d", "a &lt; b! bold c d"),
        (
            '<script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<p>a<span hidden>no</span> b<div style='DISPLAY: none'>no</div></i></div>c<script>no",
            "a b c",
        ),
        (
            "<article><h1>T</h1><p>a</p><ul><li><a href=x>b</a><li>c</ul></article>d",
            "T a b c",
        ),
        ("<h2 id=related-work>a</h2><table><tr><td>b<td>c<tr><td>d</table>", "a b c d"),
        (
            "<article><h1>T</h1><section><p>long enough</section><section><p>b</section></article>",
            "T long enough b",
        ),
        ("<nav>menu</nav><article><h1></h1></article><footer>end</footer>", ""),
        (
            "<div class=k><h1>T</h1><p>long enough</div><div class=m>no</div><div class=k><p>b</div>",
            "T long enough b",
        ),
        (
            "<form><div class='post tag-cookies'><div>a</div><div>long</div><div>b</div></div></form>",
            "a long b",
        ),
        ("plain text", "plain text"),
        ("<div class=k><p>first</div><div class=m><p>equal</div>", "first"),
    ],
)
def test_extracts_text_from_markup(markup, text):
    assert extract_without_site_stats(markup) == text


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" x",
                "<!--",
                *(f"<{slash}{tag}>" for slash in ("", "/") for tag in TAGS),
            ]
        )
    )
)
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = extract_without_site_stats("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_text = corpus.generate_text("long", 100_000)
    duplicate_template = "<div class=ad>{}</div><article><h1>Same</h1><p>story</p><ul><li>twice</ul></article>"
    cases = [
        (1, "x://a/", None, ""),
        (2, "x://a/", "", ""),
        (None, None, "<p>no host 😀</p>", "no host 😀"),
        (None, None, "<p>no host 😀</p>", "no host 😀"),
        (3, "x://b/", "<div>" * 5000 + long_text, long_text),
        (4, "x://c/1", duplicate_template.format("one"), "Same story twice"),
        (4, "x://c/2", duplicate_template.format("two"), "Same story twice"),
    ]
    pages_df = corpus.with_conflicting_columns(
        corpus.table(spark, cases, f"{PAGES_SCHEMA}, expected string")
    )
    actual = extract_main_text(pages_df.selectExpr("*", "0 AS text")).collect()
    assert len(actual) == len(cases)
    assert all(
        (row.text, row.n_chars) == (row.expected, len(row.expected)) for row in actual
    )
    assert corpus.preserves_conflicting_columns(actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []
