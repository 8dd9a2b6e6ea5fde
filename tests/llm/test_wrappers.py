"""Test main text extraction on synthetic sites with known article content."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paperkite.llm import queries, tree_matching
from paperkite.llm.page_tree import parse_page
from paperkite.llm.tree_matching import Slot, merge_outline, match_trees
from paperkite.llm.wrappers import WrapperSettings, extract_main_text
from tests.helpers import assert_same_rows, make_df, collect_sorted_tuples
from tests.llm.corpora import read_stored_columns, generate_text
from tests.llm.one_site import extract_main_texts


def texts_of(*pages):
    return [text for text, *_ in extract_main_texts(pages)]


def make_article(number):
    return [
        f"Title {number}",
        *(generate_text(f"{number} {n}", 30) for n in range(1 + number % 4)),
    ]


def unmarked_page(number, blocks=None):
    """Build a page without semantic markup, so its template can only be inferred from other pages."""
    title, *paragraphs = blocks or make_article(number)
    promo_banner = "<div class=x><div>Only today: ten percent off</div></div>" * (
        number % 2
    )
    return (
        f"<body><div class=a><div>Our site</div><div>Since 1999</div></div>{promo_banner}"
        f"<div class=b{number}><h2>{title}</h2><div class=c>Read aloud</div>"
        f"<p>{'<p>'.join(paragraphs)}</div>"
        f"<table><tr><td>Slogan {number % 2}<td>Imprint</table>"
    )


def test_simple_tree_matching_preserves_order_and_depth():
    def make_tree(signature, *children):
        return Slot(signature, children=list(children))

    left = make_tree(
        "r",
        make_tree("a", make_tree("x")),
        make_tree("b", make_tree("y"), make_tree("z")),
        make_tree("c"),
    )
    right = make_tree(
        "r",
        make_tree("b", make_tree("y"), make_tree("z")),
        make_tree("a", make_tree("x")),
        make_tree("c"),
        make_tree("x"),
    )
    matching = match_trees(left, right)
    assert (matching.size, [pair[:2] for pair in matching.pairs]) == (
        5,
        [(1, 0), (2, 2)],
    )
    assert match_trees(left, make_tree("s", make_tree("c"))).size == 0


@pytest.mark.parametrize("seed", range(5))
def test_wide_node_matching_equals_standard_matching(seed, monkeypatch):
    rng = random.Random(seed)

    def make_children(count, depth):
        return [
            Slot(
                rng.choice("abcd"),
                rng.choice(["", "", "x", "x-y"]),
                children=make_children(rng.randint(0, depth), depth - 1),
            )
            for _ in range(count)
        ]

    left, right = (
        Slot("r", children=[Slot(str(n)), *make_children(n, 3)]) for n in (130, 110)
    )
    wide_matching = match_trees(left, right)
    monkeypatch.setattr(tree_matching, "_MAX_CHILD_PAIRS", 1 << 30)
    assert wide_matching == match_trees(left, right)


def test_constant_paragraph_is_removed_from_very_long_pages():
    articles = [
        [generate_text(f"{page} {n}", 10) for n in range(201 + 2 * page)]
        for page in range(6)
    ]
    tags = "<h2>{}</h2>", "<p>{}</p>"
    pages = [
        "<p>Welcome to our site</p>"
        + "".join(tags[n % 2].format(x) for n, x in enumerate(blocks))
        for blocks in articles
    ]
    assert [text.split("\n\n") for text in texts_of(*pages)] == articles


def test_removes_constant_slots_and_keeps_varying_slots():
    expected = ["\n\n".join(make_article(number)) for number in range(6)]
    assert texts_of(*map(unmarked_page, range(6))) == expected
    assert "Our site" in texts_of(unmarked_page(0))[0]


def test_preserves_text_of_duplicates_revisions_and_shared_paragraphs():
    articles = [make_article(3)] * 20 + [
        [*make_article(3), f"Update {n}"] for n in range(20)
    ]
    articles += [
        [*make_article(number), "A line that many end with."] for number in range(4, 9)
    ]
    pages = [unmarked_page(number, blocks) for number, blocks in enumerate(articles)]
    assert texts_of(*pages) == ["\n\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p> a &amp;amp;\n b&nbsp;&#20320;<b>c<br>d<p>e &lt;p&gt;",
            "a &amp; b 你c d\n\ne <p>",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->a",
            "a",
        ),
        ("<header>site</header><nav>menu</nav><p>a</p><form>f</form><footer>z", "a"),
        (
            "x<article><header><h1>t</h1></header><p>a<aside>s</aside><p>b</article>",
            "t\n\na\n\nb",
        ),
        (
            "<main><p>a<div id=userComments><article>no</article></div><ul><li>b<li>c",
            "a\n\nb\n\nc",
        ),
        (
            "<div class='cookie-notice'>n</div><p>a<span class=ad>x</span><p hidden>h",
            "a",
        ),
        (
            "<form><div class=has-sidebar><article>a <a href=/>link</a></article></div>",
            "a link",
        ),
        ("<ul><li><a href=/>Home</a><li><a href=/b>About</a></ul><p>a", "a"),
        ("<![odd[ x ]]><p>a</div></p></p>b<p", "a\n\nb"),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<pre><span class='token comment'># a</span> b</pre><p><i class=share>x</i>",
            "# a b",
        ),
        (
            "<x-app class=widget><h1>t</h1><article>a</article></x-app><form>Log in",
            "t\n\na",
        ),
        (
            f"<article></article><div class=comments><p>{generate_text(1, 99)}</div><p class=menu>m",
            "",
        ),
    ],
)
def test_single_page_extraction_uses_markup_heuristics(page, expected):
    assert texts_of(page) == [expected]


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <a> </a> <svg> <nav> <h1> <![ <!-- &# & < > x \0".split()
TAG_SOUP = st.lists(st.sampled_from([*HTML_FRAGMENTS, "<a href=x>"]), max_size=30).map(
    "".join
)


@settings(deadline=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=4))
def test_alignment_handles_malformed_markup(pages):
    assert len(texts_of(*pages)) == len(pages)


def test_splits_large_host_and_handles_edge_case_rows(spark):
    rows = [(n, f"https://Big.example/{n}", unmarked_page(n)) for n in range(150)]
    expected = [(n, "\n\n".join(make_article(n))) for n in range(150)]
    long_page_blocks = [generate_text(n, 10) for n in range(20_000)]
    long_page = "".join(
        f"<{'ph'[n % 2]}{'2' * (n % 2)}>{x}" for n, x in enumerate(long_page_blocks)
    )
    rows += [(200, None, None), (None, "x", ""), *[(201, "http://b/", "<p>same")] * 300]
    rows += [(202, "http://c/", long_page), (203, "http://d/", f"<p>&#{'9' * 5_000};")]
    expected += [(200, ""), (None, ""), *[(201, "same")] * 300]
    expected += [
        (202, "\n\n".join(long_page_blocks)),
        (203, "\N{REPLACEMENT CHARACTER}"),
    ]
    pages_df = make_df(
        spark, "page_id long, url string, html string, host int, text int", rows
    )
    result_df = extract_main_text(pages_df, WrapperSettings(cohort_size=25))
    assert_same_rows(collect_sorted_tuples(result_df, "page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def make_semantic_page(number, notice=""):
    title, *paragraphs = make_article(number)
    return f"<nav>Menu</nav><article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}{notice}</article>"


def make_site_df(spark, pages):
    rows = [(n, f"https://big.example/{n}", page) for n, page in enumerate(pages)]
    return make_df(spark, "page_id long, url string, html string", rows)


def test_detects_rare_layouts_and_notices_as_template_on_large_host(spark):
    notice = "<div class=z>Prices may have changed since.</div>"
    pages = [make_semantic_page(n, notice * (n % 20 == 0)) for n in range(6_340)]
    pages += map(unmarked_page, range(6_340, 6_400))
    actual = collect_sorted_tuples(
        extract_main_text(make_site_df(spark, pages)), "page_id", "text"
    )
    assert len(actual) == len(pages)
    assert sum(text != "\n\n".join(make_article(n)) for n, text in actual) == 0


def test_cohorts_share_template_and_preserve_text_of_revisions(spark, as_if_large):
    articles = [make_article(n) for n in range(40)] + [make_article(43)] * 10
    articles += [[*make_article(43), f"Update {n}"] for n in range(40)]
    articles += [make_article(n) for n in range(44, 48)]
    notices = [f"<div class={name}>Made in {name}</div>" for name in "jklmnopq"]
    pages = [make_semantic_page(n, notices[n % 8]) for n in range(40)]
    pages += [unmarked_page(n, blocks) for n, blocks in enumerate(articles[40:])]
    unpartitioned_results = extract_main_texts(pages)
    assert [text for text, *_ in unpartitioned_results] == [
        "\n\n".join(blocks) for blocks in articles
    ]
    result_df = extract_main_text(
        make_site_df(spark, pages), WrapperSettings(cohort_size=3)
    ).drop("url")
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [(n, *result) for n, result in enumerate(unpartitioned_results)],
    )


def make_slug(number):
    return "".join(random.Random(number).choices("abcdefghijklmnopqrstuvwxyz", k=9))


# Common layouts with misleading class names, IDs or <article> tags. Each should yield only the story blocks.
PAGE_TEMPLATES = [
    "<div class=content-sidebar-wrap><article>{story}</article><div class=sidebar>{other}</div>",
    "<article class='post comments-open'>{story}</article><div id=comments><p>{long}</div>",
    "<div class='widget Blog'>{story}</div><div class='widget Label'><p>{other}</div>",
    "<div class='widget Blog'><h3>{title}</h3><div class=post-body>{body}</div></div>",
    "<article><h1>{title}</h1><section id=related-work>{body}</section>"
    "<div class=related-posts>{other}</div></article>",
    "<article><h1><span class=hljs-comment>{title}</span></h1>{body}</article>",
    "<div class=story>{story}</div><article><h2>Read next</h2><p>{other}</article>",
    "<div id=page-{slug}><div class=a>Our site</div><div class=b>{story}</div>Imprint</div>",
    "<div class={slug}-cookie><div class=a>Our site</div><div id={slug}>{story}</div><p>End</div>",
    "<form><div class=a>Our site</div><div><h2>{title}</h2>{body}</div></form>",
    "<main><article>{story}<div class=google-ad>{other}</div></article>"
    "<article class=next><p>{other}</article><ul><li><a href=/>{other}</a></ul></main>",
    "<main><div class='ad-free post'>{story}</div><div class=js-comments><p>{other}</div></main>",
    "<div class=banner><h1>{title}</h1></div><article>{body}</article><div>{other}</div>",
    "<div>" * 5_000 + "<nav><ul><li>{other}</ul></nav><article>{title}{body}</article>",
]


def render_page(layout, number):
    title, *paragraphs = make_article(number)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    template_values = {
        "other": generate_text(-number, 12),
        "long": generate_text(-number, 900),
        "slug": make_slug(number),
    }
    return layout.format(
        title=title, body=body, story=f"<h1>{title}</h1>{body}", **template_values
    )


def test_extracts_main_text_despite_misleading_class_names_and_ids(spark):
    page_keys = [
        (site, number) for site in range(len(PAGE_TEMPLATES)) for number in range(8)
    ]
    rows = [
        (n, f"https://{site}.example/", render_page(PAGE_TEMPLATES[site], n))
        for site, n in page_keys
    ]
    result_df = extract_main_text(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    expected = [(n, url, "\n\n".join(make_article(n))) for n, url, _ in rows]
    assert_same_rows(
        collect_sorted_tuples(result_df, "page_id", "url", "text"), expected
    )


def test_aligns_text_at_every_level_of_deeply_nested_pages():
    articles = [[f"line {page} {level}" for level in range(3_000)] for page in range(2)]
    pages = ["<div>".join([*blocks, "<p>Imprint"]) for blocks in articles]
    assert [text.split("\n\n") for text in texts_of(*pages)] == articles


def test_per_page_class_names_and_ids_do_not_add_wrapper_slots():
    wrapper = Slot("")
    for number in range(500):
        merge_outline(wrapper, parse_page(render_page(PAGE_TEMPLATES[8], number))[0])
    assert len(wrapper.leaves()) == 4


@pytest.mark.parametrize("wrapper_slots", [2_000, 1])
def test_large_host_with_per_page_element_ids_has_one_template(spark, wrapper_slots):
    pages_df = make_site_df(
        spark, [render_page(PAGE_TEMPLATES[7], number) for number in range(2_000)]
    )
    result_df = extract_main_text(
        pages_df, WrapperSettings(wrapper_slots=wrapper_slots)
    )
    expected = [
        (number, "\n\n".join(make_article(number)), 2) for number in range(2_000)
    ]
    assert (
        collect_sorted_tuples(result_df, "page_id", "text", "n_template_blocks")
        == expected
    )


def test_query_returns_article_text_blocks(spark, data_dir):
    expected = []
    for page_id, url, page in read_stored_columns(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        parts = (
            re.sub("<b>|<br>", "", part)
            for part in re.split("</?(?:p|h1)>", article_html)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in parts))
        )
        expected.append((page_id, url, text, len(text)))
    result_df = queries.extract_page_main_texts(spark, data_dir)
    assert_same_rows(
        collect_sorted_tuples(result_df, "page_id", "url", "text", "n_chars"), expected
    )
