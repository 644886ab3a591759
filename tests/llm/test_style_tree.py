"""Tests for site style trees and main text extraction. All pages are synthetic."""

import html
import math
import random
import re
from collections import Counter

import pytest

from tests.helpers import to_multiset, make_df
from tests.llm.helpers import generate_text
from tradequay.llm.dom import Page
from tradequay.llm.queries import main_texts, read_table
from tradequay.llm.style_tree import extract_main_text, build_site_style_trees


def pages(spark, rows: list[tuple]):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return make_df(
        spark, "page_id bigint, url string, html string", rows_with_ids
    ).repartition(3)


def extract_texts(spark, rows: list[tuple]) -> list[str]:
    return [row.text for row in sorted(extract_main_text(pages(spark, rows)).collect())]


def make_unlabelled_page(seed: int) -> str:
    """Build a page with no semantic markup identifying the article."""
    return f"""<div>Welcome to our shop of fine things</div>
        <div><div><h2>{generate_text(seed, 4)}</h2><p>{generate_text(100 + seed, 40)}<p>{generate_text(200 + seed, 30)}</div>
            <div><p>Opening hours and how to find us</p><p>Offer: {generate_text(seed % 2, 3)}</p></div></div>
        <div>Printed on day {seed}. All prices include tax.</div>"""


def test_template_is_learned_per_host(spark):
    rows = [
        (f"http{'s' * (n % 2)}://Shop.example:80/{n}", make_unlabelled_page(n))
        for n in range(12)
    ]
    *shop_texts, other_host_text = extract_texts(
        spark, [*rows, ("http://other.example/", make_unlabelled_page(0))]
    )
    assert shop_texts == [
        f"{generate_text(n, 4)}\n\n{generate_text(100 + n, 40)}\n\n{generate_text(200 + n, 30)}"
        for n in range(12)
    ]
    assert other_host_text.startswith("Welcome")


def test_removes_template_of_small_section_on_large_host(spark):
    section_pages = [make_unlabelled_page(n) for n in range(12)]
    other_texts = [generate_text(1_000 + n, 8) for n in range(1_500)]
    rows = [
        ("//shop.example", source)
        for source in [
            *section_pages,
            *(f"<section>{text}</section>" for text in other_texts),
        ]
    ]
    articles = [
        f"{generate_text(n, 4)}\n\n{generate_text(100 + n, 40)}\n\n{generate_text(200 + n, 30)}"
        for n in range(12)
    ]
    assert extract_texts(spark, rows) == articles + other_texts


def test_importance_propagates_up_every_level_of_deep_tree(spark):
    rows = [
        ("//deep.example", "<div>" * 64 + generate_text(seed, 9)) for seed in range(3)
    ]
    importances = {
        node.depth: node.importance
        for node in build_site_style_trees(pages(spark, rows)).collect()
    }
    assert importances == pytest.approx(
        {depth: 0.9 ** (64 - depth) for depth in range(65)}
    )


def test_importances_are_entropies_over_host_pages(spark):
    sources = [
        f"<h1>same</h1><div>{'ab'[n % 2]}</div><p>{generate_text(n, 9)}</p>{'<ul></ul>' * (n < 4)}"
        for n in range(8)
    ]
    rows = [("//a.example", source) for source in sources]
    nodes = (
        build_site_style_trees(pages(spark, rows))
        .where("pages = 8")
        .select("depth", "presentation", "content")
    )
    one_bit = math.log(2, 8)
    assert to_multiset(nodes) == to_multiset(
        [(0, one_bit, 0.0), (1, 0.0, 0.0), (1, 0.0, one_bit), (1, 0.0, 1.0)]
    )


def test_repetition_alone_does_not_remove_an_article(spark):
    duplicate_pages = [("//copies.example", "<div>The only story</div>")] * 5
    pages_with_footer = [
        (
            "//signed.example",
            f"<article><h1>Diary</h1><p>{generate_text(n, 50)}<div>Follow us</div>",
        )
        for n in range(5)
    ]
    assert extract_texts(spark, duplicate_pages + pages_with_footer) == [
        "The only story"
    ] * 5 + [f"Diary\n\n{generate_text(n, 50)}" for n in range(5)]


def test_standalone_and_edge_case_pages_fall_back_to_markup_heuristics(spark):
    long_text = generate_text(0, 50_000)
    expected = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><form>Name</form>": "",
        "bare &lt;text&gt; 1 < 2": "bare <text> 1 < 2",
        """<header><h1>Site</h1></header><div class="has-sidebar"><article><header><h1>Title</h1></header>
        <p>One <span class=ad>Buy <span>it</span> now</span>two<button>Like</button><p hidden>No
        <section id="comments"><article>First!</article></section></article><aside>More</aside></div>
        <div class="cookie-notice">OK?</div><footer>Bye</footer>""": "Title\n\nOne two",
        "<form><main><p>Wrapped</p></main></form>": "Wrapped",
        "<div class=sidebar-left><article><h1>Title</h1><p>Text<aside>More</aside></article>": "Title\n\nText",
        "<div class=site-header>Site</div><div class=post-header><h1>Title</h1></div><p>Text": "Title\n\nText",
        "<div><a href=a>Home</a> | <a href=b>Contact</a></div><p>See <a href=c>this</a> for more": "See this for more",
        "<div>" * 5_000 + long_text: long_text,
    }
    assert extract_texts(spark, [(None, source) for source in expected]) == list(
        expected.values()
    )


def test_selects_article_by_structure_despite_misleading_classes_and_ids(spark):
    article = "<h1>Title</h1><p>Text</p>"
    comments = f"<p>{generate_text(0, 40)}</p>" * 5
    sources = [
        f"<article>{article}</article><div>{comments}</div>",
        f"<main><article>{article}</article><div>{comments}</div></main>",
        f"<article>{article}<section><article>{comments}</article></section></article>",
        f"<article>{article}</article><article><h2>Also new</h2>{comments}</article>",
        f"<article><article>{article}</article></article>",
        f"<article>{article}<div class=share-buttons>Share</div><ul id=related-posts><li>More</ul></article>",
        f'<div>Hello</div><article class="post comments-open">{article}</article>',
        f'<div class="post comments-open">{article}</div><div class=disqus-comments>{comments}</div>',
        f"<form><nav>Home</nav><div id=content>{article}</div></form><form><p>Search</p></form>",
        f"<div class=widget>{article}</div><footer>Bye</footer>",
        "<article><h1 class=entry-title><a href=/>Title</a></h1><p class=source><a href=/>Text</a></article>",
        "<article><section id=related-work><h2 id=social>Title</h2><p>Text</p></section></article>",
        "<article><pre><span class=comment>Title</span></pre><p><span class=hljs-comment>Text</span></article>",
        "<div>Hello</div><h1>Title</h1><article><p>Text</p></article>",
    ]
    teaser_page = (
        f"<div>{article}</div><article><h3><a href=/>Elsewhere</a></h3></article>"
    )
    *texts, teaser_page_text = extract_texts(
        spark, [(None, source) for source in [*sources, teaser_page]]
    )
    assert dict(zip(sources, texts)) == dict.fromkeys(sources, "Title\n\nText")
    assert teaser_page_text.startswith("Title\n\nText")


def test_style_tree_overrides_article_element_repeated_on_every_page(spark):
    rows = [
        (
            "//a.example",
            f"<article><p>About us</p></article><div>{generate_text(n, 30)}</div>",
        )
        for n in range(5)
    ]
    assert extract_texts(spark, rows) == [generate_text(n, 30) for n in range(5)]


def test_importances_match_recursive_reference_on_random_hosts(spark):
    rng = random.Random(1)

    def generate_tree(depth: int) -> tuple:
        tags = [
            tag for tag in ("div", "section", "center") if depth and rng.random() < 0.6
        ]
        return rng.choice(["", "same", "other", generate_text(rng.randrange(9), 3)]), {
            tag: generate_tree(depth - 1) for tag in tags
        }

    def render_html(text: str, children: dict) -> str:
        return text + "".join(
            f"<{tag}>{render_html(*child)}</{tag}>" for tag, child in children.items()
        )

    def count_chars(text: str, children: dict) -> int:
        return len(text) + sum(count_chars(*child) for child in children.values())

    def compute_importance(host: str, depth: int, nodes: list[tuple]) -> float:
        count = len(nodes)
        if count < 3:
            return 1
        layouts = Counter(tuple(children) for _, children in nodes)
        texts = Counter(text for text, _ in nodes)
        presentation = -sum(
            n / count * math.log(n / count, count) for n in layouts.values()
        )
        text_score = sum(
            len(text) * n * (1 - math.log(n, count)) for text, n in texts.items()
        )
        branches = [
            [children[tag] for _, children in nodes if tag in children]
            for tag in set().union(*layouts)
        ]
        sizes = [sum(count_chars(*child) for child in branch) for branch in branches]
        weighted_sum = text_score + sum(
            size * compute_importance(host, depth + 1, branch)
            for size, branch in zip(sizes, branches)
        )
        damping = 0.9 ** len(layouts) if sum(sizes) else 1
        importance = (1 - damping) * presentation + damping * weighted_sum / max(
            sum(count_chars(*node) for node in nodes), 1
        )
        expected.append((host, depth, count, importance))
        return importance

    trees_by_host = {
        f"h{i}.example": [generate_tree(3) for _ in range(3 + 2 * i)] for i in range(6)
    }
    expected = []
    for host, trees in trees_by_host.items():
        compute_importance(host, 0, trees)
    rows = [
        (f"//{host}", render_html(*tree))
        for host, trees in trees_by_host.items()
        for tree in trees
    ]
    assert to_multiset(
        build_site_style_trees(pages(spark, rows)).select(
            "host", "depth", "pages", "importance"
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<title>T</title><SCRIPT>s='</p><p>x'</SCRIPT><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p><b>a<br>b<p>c\n\t d</b>e</p></p></i>f", ["a b", "c de", "f"]),
        ("<p title='a>b' class=x>&amp;amp; &#233;&#x20AC;&copy", ["&amp; é€©"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        ("a<script>never closed", ["a"]),
        ('a<p class="never closed', ["a"]),
    ],
)
def test_parses_malformed_html_like_a_browser(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_extracts_exact_article_from_every_sample_page(spark, sample_dir):
    def extract_article(source: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    rows = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in rows
    ]
    assert to_multiset(main_texts(spark, sample_dir)) == to_multiset(expected)
