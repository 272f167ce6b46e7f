"""Tests for main text extraction by wrapper induction against each page's source article. All pages are synthetic."""

import html
import random
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglab.llm import queries
from loglab.llm.dom import Tree, match_trees, parse_page
from loglab.llm.wrappers import describe_templates, extract_main_text, induce_templates
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, make_df

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_pages_df(spark, cases):
    """Build a pages DataFrame from `(host, html, expected main text)` test cases."""
    rows = [
        (n, host and f"https://{host}/{n}", page)
        for n, (host, page, _) in enumerate(cases)
    ]
    return make_df(spark, PAGE_SCHEMA, rows).repartition(3)


def assert_extracts(spark, cases, known_templates=None):
    actual = dict(
        extract_main_text(make_pages_df(spark, cases), known=known_templates)
        .select("page_id", "text")
        .collect()
    )
    assert actual == {n: text for n, (*_, text) in enumerate(cases)}


def make_article(seed, n_paragraphs=3):
    """Return the HTML and plain text of a generated article with a title and paragraphs."""
    title, *paragraphs = generate_text(f"title {seed}", 4), *(
        generate_text(f"{seed} {n}", 25) for n in range(n_paragraphs)
    )
    return f"<h1>{title}</h1>" + "".join(
        f"<p>{text}</p>" for text in paragraphs
    ), " ".join([title, *paragraphs])


def extract_article_by_regex(page):
    """Extract the text of a sample page's `article` element using regexes instead of the DOM parser."""
    inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def random_tree(rng):
    size = rng.randint(1, 18)
    return Tree(
        [-1, *(rng.randrange(min(n, 5)) for n in range(1, size))],
        ["", *rng.choices("ab", k=size - 1)],
        [],
    )


def tree_matching_reference(left, right, left_node=0, right_node=0):
    if left.labels[left_node] != right.labels[right_node]:
        return 0
    left_children = left.children()[left_node]
    right_children = right.children()[right_node]
    dp = [[0] * (len(right_children) + 1) for _ in range(len(left_children) + 1)]
    for i, left_child in enumerate(left_children):
        for j, right_child in enumerate(right_children):
            match_score = dp[i][j] + tree_matching_reference(
                left, right, left_child, right_child
            )
            dp[i + 1][j + 1] = max(dp[i][j + 1], dp[i + 1][j], match_score)
    return 1 + dp[-1][-1]


def test_tree_matching_is_valid_and_matches_reference_size():
    rng = random.Random(0)
    for _ in range(1500):
        left, right = random_tree(rng), random_tree(rng)
        matches = match_trees(left, right)
        assert (
            len(set(matches.values()))
            == len(matches)
            == tree_matching_reference(left, right)
        )
        for left_node, right_node in matches.items():
            assert left.labels[left_node] == right.labels[right_node]
            assert matches.get(left.parents[left_node], -1) == right.parents[right_node]
            matched_children = [
                matches[child]
                for child in left.children()[left_node]
                if child in matches
            ]
            assert matched_children == sorted(matched_children)


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b> c<br>d<p>e", [("p", "ab c d"), ("p", "e")]),
        (
            "<P TITLE='a > b'> x &amp;lt; &#x1F600;&nbsp;\n y </P>",
            [("p", "x &lt; 😀 y")],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><p>1 < 2',
            [("p", "1 < 2")],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul>d",
            [("li", "a"), ("li", "b"), ("li", "c"), ("page", "d")],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div>",
            [("td", "a"), ("td", "b"), ("td", "c")],
        ),
        (
            "<h1>a</h2>b<svg><text>c</text></svg><svg/>d<script>never closed<p>e",
            [("h1", "a"), ("page", "bd")],
        ),
        (
            '<div class="post-17 x">a<p>b</p>c</div><a href="cut',
            [("div.post", "a"), ("p", "b"), ("div.post", "c")],
        ),
    ],
)
def test_parses_malformed_html_like_a_browser(page, blocks):
    tree, parsed_blocks = parse_page(page)
    assert [(tree.labels[node], text) for node, text, _ in parsed_blocks] == blocks


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a<span class='inline-ad'>Buy <span>this</span> now</span>b <span>c</span>",
            ["a b c"],
        ),
        ("<div>a <a id=sponsorLink href=/x><div>Buy</div> now</a> b</div>", ["a", "b"]),
        ("<p>a <ins class=advert>never closed<p>b", ["a", "b"]),
        (
            "<p>a <span class='ad'/>b <a href='/ads'>c</a> <span class='lead shadow'>d</span>",
            ["a b c d"],
        ),
        ("<pre>x = 1 <span class='code-comment'># one</span></pre>", ["x = 1 # one"]),
    ],
)
def test_removes_inline_ads_and_preserves_surrounding_text(page, texts):
    assert [block.text for block in parse_page(page)[1]] == texts


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<div>x</div>",
        "<",
        "<a b='",
        '<p c="',
        "</p>",
        "<!--",
        "<li><b>",
        "&#1",
    ],
)
def test_pathological_pages_are_processed_in_linear_time(piece):
    start = time.process_time()
    tree, _ = parse_page(piece * 50_000)
    match_trees(tree, tree)
    assert time.process_time() - start < 5


def test_query_extracts_all_sample_articles(spark, larger_sample_dir):
    pages = pq.read_table(f"{larger_sample_dir}/pages.parquet").to_pylist()
    texts = [extract_article_by_regex(page["html"]) for page in pages]
    expected = Counter(
        (page["page_id"], page["url"], text, len(text))
        for page, text in zip(pages, texts)
    )
    result = queries.main_texts(spark, larger_sample_dir)
    assert (
        result.dtypes[2:] == [("text", "string"), ("n_chars", "bigint")]
        and bag(result) == expected
    )


def test_extracts_sample_articles_without_semantic_markup(spark, largest_sample_dir):
    pages = pq.read_table(f"{largest_sample_dir}/pages.parquet").to_pylist()
    semantic_tags = re.compile(r'(?<=[</])(?:article|nav|footer|div class="ad")(?=>)')
    cases = [
        (
            p["url"].split("/")[2],
            semantic_tags.sub("div", p["html"]),
            extract_article_by_regex(p["html"]),
        )
        for p in pages
    ]
    assert_extracts(spark, cases)


def test_alignment_handles_nodes_shifted_by_optional_siblings(spark):
    cases = []
    for n in range(12):
        text = generate_text(n, 30)
        banner = "<div><center>Sale ends soon</center></div>" * (n % 4 == 0)
        boilerplate = generate_text(f"stock {n % 2}", 8)
        page = f"{banner}<div><ul><li>Home</ul></div><div><p>{text}</div><div><pre>{boilerplate}</pre></div><div>Legal</div>"
        cases.append(("shifting.example", page, text))
    assert_extracts(spark, cases)


def test_drops_page_specific_boilerplate_and_comments(spark):
    cases = []
    for n in range(6):
        markup, text = make_article(n)
        boilerplate = [generate_text(f"{n} around {i}", 12) for i in range(7)]
        page = (
            f"<form><div class='page with-sidebar'><header><h1>Site</h1>{boilerplate[0]}</header>"
            f"<div id=cookieNotice>{boilerplate[1]}</div><main><article><header>{markup}</header>"
            f"<div class='ad-slot'>{boilerplate[2]}</div><ul><li><a href=/x>{boilerplate[3]}</a></ul>"
            f"<form><label>{boilerplate[4]}</label></form><ol><li>item {n}</ol><p>See <a href=/y>page {n}</a></article>"
            f"<section id=comments><article><p>{generate_text(f'{n} comment', 300)}</article></section></main>"
            f"<aside>{boilerplate[5]}</aside><div role=contentinfo>{boilerplate[6]}</div></div></form>"
        )
        cases.append(
            (
                "busy.example" if n else "lone.example",
                page,
                f"{text} item {n} See page {n}",
            )
        )
    assert_extracts(spark, cases)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    markup, text = make_article("long", 4000)
    rows = [
        (1, "https://a.example/", None),
        (2, "https://a.example/", ""),
        (None, None, "<p>x"),
        (3, "no url", "<p>x"),
    ]
    rows += [(4, "https://a.example/long", markup)] * 2 + [
        (5, "https://a.example/", "<nav>only a menu</nav>")
    ]
    result = extract_main_text(
        with_clashing_columns(make_df(spark, PAGE_SCHEMA, rows)).withColumn(
            "text", F.lit(0)
        )
    ).collect()
    expected = [(1, ""), (2, ""), (None, "x"), (3, "x"), (4, text), (4, text), (5, "")]
    assert Counter((row.page_id, row.text) for row in result) == Counter(expected)
    assert_clashing_columns_preserved(result)
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).collect() == []


def test_templates_from_empty_input_do_not_affect_extraction(spark):
    cases = [
        ("a.example", f"<div>Top</div><div>text {n}</div>", f"text {n}")
        for n in range(2)
    ]
    assert_extracts(spark, cases, induce_templates(make_df(spark, PAGE_SCHEMA, [])))


def test_describe_templates_reports_stats_per_path(spark):
    rows = [
        (
            n,
            f"http://www.a.example/{n}",
            f"<div id=top>Hello</div><div><p>text {n}</div>",
        )
        for n in range(3)
    ]
    assert bag(describe_templates(make_df(spark, PAGE_SCHEMA, rows))) == Counter(
        [
            ("a.example", "page/div.top", 3, 1, 0, False),
            ("a.example", "page/div/p", 3, 0, 18, True),
        ]
    )
