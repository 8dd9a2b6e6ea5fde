"""Test captured page parsing against the stdlib HTML parser and hand-computed expected results."""

import random
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from paperkite.functions import markup
from paperkite.plans import claims, posting_audit
from paperkite.settings import Site
from paperkite.sources import web_pages
from paperkite.sources.layouts import CAMPAIGNS, LINK_LINES, SUBMISSIONS, WEB_CAPTURES
from paperkite.sources.pinned_notes import pinned_note_ids
from tests.builders import (
    START_MILLIS,
    time_at,
    make_note_html,
    make_note_link,
    make_pinned_card,
    make_profile_html,
    profile_link,
    visit,
)
from tests.helpers import evaluate, read_stored_table, table, collect_sorted_tuples

AUTHOR_ID = "0123456789abcdef01234567"


class ReferenceHtmlParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.metas, self.links, self.scripts = [], [], []
        self.in_body = self.in_script = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        self.in_body |= tag == "body"
        self.in_script = tag == "script" and self.in_body
        self.scripts += [""] * self.in_script
        if tag == "meta":
            self.metas.append(
                {"name": attributes.get("name"), "content": attributes.get("content")}
            )
        if tag == "a" and "name" in attributes.get("class", "").split():
            self.links.append(attributes.get("href"))

    def handle_endtag(self, tag):
        self.in_body &= tag != "body"
        self.in_script = False

    def handle_data(self, data):
        if self.in_script:
            self.scripts[-1] += data


def assert_matches_stdlib_parser(spark, pages):
    def parse_html(html):
        elements = markup.extract_elements(html)
        link = markup.find_link_by_class(elements, "name")
        return F.struct(
            markup.extract_meta_tags(elements),
            link,
            markup.get_body_script(elements, 1),
        )

    for html, result in zip(pages, evaluate(spark, parse_html, pages)):
        reference = ReferenceHtmlParser(html)
        expected = [
            reference.metas,
            [*reference.links, None][0],
            [*reference.scripts, None, None][1],
        ]
        assert list(result.values()) == expected, html


def test_stored_page_parsing_matches_stdlib_parser(spark, data_dir):
    pages = [
        row["html"]
        for row in read_stored_table(data_dir, WEB_CAPTURES)
        if row["html"] is not None
    ]
    assert_matches_stdlib_parser(spark, pages)


# Synthetic edge cases designed to break a naive HTML tokenizer.
HTML_FRAGMENTS = [
    '<meta name="a" content="x > y &amp;lt; &#20013;&#x1F600; &hellip;&apos; &nosuch; R&D">',
    "<META\nCONTENT = 'it name=\"b\"' NAME=c>",
    '<meta data-name="d" property="a" content-type="t" content=""/>',
    '<meta name="e"content>',
    '<meta name=f content=1/2 name="g">',
    '<metadata name="h">',
    '<!-- -- <meta name="i"> <script> -->',
    '<style>a::after { content: "<meta name=j>" }</style>',
    """<script>if (1<2) w('<a class="name" href="/k"><!-- </scripts>')</script>""",
    '<SCRIPT src="l>"></SCRIPT >',
    """<img alt="<meta name='m'> <!--" title=it's>""",
    '<a class="nickname name-x" href="/n">',
    '<a href="/o?a=1&amp;b=2" class="big\tname">',
    "<a class=name>",
    '<abbr class="name" href="/p">',
    "1 < 2 and it's \"so",
    "</p><p>",
]


def test_adversarial_markup_parsing_matches_stdlib_parser(spark):
    rng = random.Random(4)

    def random_markup():
        return "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(12)))

    pages = [
        f"{random_markup()}<BODY id=b>{random_markup()}{random_markup()}</body>{random_markup()}"
        for _ in range(400)
    ]
    assert_matches_stdlib_parser(
        spark, [*pages, *HTML_FRAGMENTS, '<meta name="cut" content="x']
    )


def test_large_pages_are_parsed_without_truncation(spark):
    text = "undefined \\ - < &amp; " * 50_000 + "end"
    attributes = "<p " + "a=b " * 50_000 + ">"
    state_marker = '"note": {"noteDetailMap"'
    html = make_note_html("n", description=text).replace(
        "<body>", f"<!--{text}--><body>{attributes}"
    )
    html = html.replace(
        state_marker, '"x": [' + '"\\"",undefined,' * 50_000 + f"0], {state_marker}"
    )
    captures_df = table(spark, WEB_CAPTURES, [visit("u", html + "<b " * 50_000)])
    assert collect_sorted_tuples(
        web_pages.parse_note_pages(captures_df), "description", "note_id"
    ) == [(text.replace("&amp;", "&"), "n")]


def test_pinned_note_extraction_respects_card_nesting(spark):
    card = '<section class="x note-item">'
    badge = '<div class="top-wrapper y">置顶</div>'
    cases = {
        make_pinned_card("a") + make_pinned_card("b"): ["a", "b"],
        f'{card}{badge}<a name="x"></a><a href="/a"></a><a href="/b"></a></section>': [
            "a"
        ],
        f'{card}<a href="/a"></a>{card}<a href="/b"><img></a>{badge}</section>': ["b"],
        f'{card}<section><p><a href="/a"></section>{badge}': ["a"],
        f'{card}<a href="/a"></a></section>{badge}': [],
        f'<div>{card}<a href="/a"></a></div>{badge}': [],
        f'{card}{badge}</section><a href="/a"></a><![odd]>': [],
        make_pinned_card("a").replace("置顶", "<b>置</b>&#39030;"): ["a"],
        make_pinned_card("a").replace("置顶", " 置顶"): [],
        f"<!-- {make_pinned_card('a')} -->": [],
        None: [],
    }
    assert dict(zip(cases, evaluate(spark, pinned_note_ids, cases))) == cases


def make_link_lines_df(spark, list_kind, lines):
    return table(
        spark,
        LINK_LINES,
        [{"list_kind": list_kind, "line_text": line} for line in lines],
    )


def test_counter_tag_prefix_is_configurable(spark):
    captures_df = table(
        spark, WEB_CAPTURES, [visit("u", make_note_html("n").replace("og:note_", "x:"))]
    )
    parsed_df = web_pages.parse_note_pages(captures_df, Site(counter_tag_prefix="x:"))
    assert collect_sorted_tuples(
        parsed_df, "status", "likes", "collects", "comments"
    ) == [("ok", 1, 2, 3)]


# Feed -> expected positions. Note types: P = pinned (and old), N = new, O = old, X = inaccessible.
FEED_CASES = {
    "NNNNNN": [1, 2, 3, 4],
    "PNN": [2, 3],
    "NON": [1],
    "NXNNNXN": [1, 2, 3, 4, 5, 6],
    "OXN": [],
    "X": [1],
}


def run_posting_audit(spark, window):
    captures = []
    for feed in FEED_CASES:
        note_ids = [f"{feed}{index}" for index in range(len(feed))]
        cards = "".join(
            make_pinned_card(note_id)
            for note_id, note_type in zip(note_ids, feed)
            if note_type == "P"
        )
        captures.append(visit(profile_link(feed), make_profile_html(note_ids, cards)))
        captures += [
            visit(
                make_note_link(note_id),
                make_note_html(
                    note_id, START_MILLIS - (note_type != "N"), description=feed
                ),
            )
            for note_id, note_type in zip(note_ids, feed)
            if note_type != "X"
        ]
    captures = table(spark, WEB_CAPTURES, captures)
    link_lines_df = make_link_lines_df(
        spark, "profile", map(profile_link, [*FEED_CASES, "gone"])
    )
    links_df = posting_audit.filter_audit_links(link_lines_df)
    profiles_df = posting_audit.get_audited_profiles(links_df, captures)
    return (
        links_df,
        profiles_df,
        posting_audit.get_recent_feed_items(profiles_df, captures, window),
    )


def test_feed_scan_stops_at_old_note_or_note_limit(spark):
    links_df, profiles_df, items_df = run_posting_audit(
        spark, posting_audit.AuditWindow("20250822")
    )
    expected = [
        (profile_link(feed), position)
        for feed, positions in FEED_CASES.items()
        for position in positions
    ]
    assert collect_sorted_tuples(items_df, "profile_url", "feed_pos") == sorted(
        expected
    )
    campaigns_df = table(spark, CAMPAIGNS, [{"keywords": " PN  zz"}])
    verdicts_df = posting_audit.evaluate_compliance(
        links_df, profiles_df, items_df, campaigns_df
    )
    assert dict(
        collect_sorted_tuples(
            verdicts_df, F.substring_index("profile_url", "/", -1), "verdict"
        )
    ) == {
        **dict.fromkeys(FEED_CASES, "posted_other"),
        "PNN": "posted_campaign",
        "OXN": "not_posted",
        "X": "unknown",
        "gone": "no_profile",
    }


@pytest.mark.parametrize(
    "options, listed", [({"time_zone": "UTC"}, 1), ({"note_limit": 1}, 6)]
)
def test_time_zone_and_note_limit_are_configurable(spark, options, listed):
    *_, items_df = run_posting_audit(
        spark, posting_audit.AuditWindow("20250822", **options)
    )
    assert items_df.count() == listed


@pytest.mark.parametrize(
    "start", [("20250230",), ("2025822",), ("20250822", "Mars/Base")]
)
def test_audit_window_rejects_invalid_start(start):
    with pytest.raises(ValueError, match="invalid start date"):
        posting_audit.AuditWindow(*start)


def test_claims_join_to_nearest_capture_within_three_days(spark):
    link = make_note_link("n")
    captures = [
        visit(link, make_note_html("n", likes=9), 2),
        visit(link, make_note_html("n", likes=1000)),
    ]
    submissions = [
        {
            "note_url": f"see {link} now",
            "submission_time": str(time_at(hours)),
            "like_number": "1000",
        }
        for hours in (-73, -72, 1, 74, 75)
    ]
    parsed_df = web_pages.parse_note_pages(table(spark, WEB_CAPTURES, captures))
    comparison_df = claims.compare_claims_to_captures(
        table(spark, SUBMISSIONS, submissions), parsed_df
    )
    assert collect_sorted_tuples(
        comparison_df, "submission_id", "fetch_id", "overclaimed"
    ) == [
        (2, 2, False),
        (3, 2, False),
        (4, 1, True),
    ]


def test_entity_decoding_follows_html_attribute_rules(spark):
    cases = {
        "a &amp b&nbsp x&eacute": "a & b\xa0 xé",
        "&#20320 x&#x4F60z&#128512;": "你 x你z😀",
        "&#150;&#x80;&#129;": "–€\x81",
        "&#0;&#xD800;&#1114112;&#99999999999;": "\N{REPLACEMENT CHARACTER}" * 4,
        "?a=1&copy=2&ampx&hellip &unknown; &#; &": "?a=1&copy=2&ampx&hellip &unknown; &#; &",
        "&amp;lt;&&lt;": "&lt;&<",
    }
    assert evaluate(spark, markup.decode_entities, list(cases)) == list(cases.values())
