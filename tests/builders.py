"""Builders for synthetic API responses and captured pages used in tests."""

import json
from datetime import datetime, timedelta

HOST = "https://www.example.test"
START_MILLIS = 1_755_792_000_000
RATE_LIMITED_BODY = '{"code":429,"success":false,"msg":"slow down"}'


def time_at(hours):
    return datetime(2025, 9, 1) + timedelta(hours=hours)


def make_response_body(endpoint, items, pages=1, **envelope):
    """Build a successful JSON response body that reports the given page count."""
    if endpoint == "search":
        data = {"total": pages and 20 * pages - 19, "kols": items}
    else:
        data = {"totalPage": pages, "list": items}
    return json.dumps({"code": 0, "success": True, "data": data, **envelope})


def make_page(endpoint, capture_id, page_num, body, hours=0):
    page_key = {"endpoint": endpoint, "capture_id": capture_id, "page_num": page_num}
    return {**page_key, "fetched_at": time_at(hours), "body": body}


def make_single_page(endpoint, capture_id, items, hours=0):
    return make_page(
        endpoint, capture_id, 1, make_response_body(endpoint, items), hours
    )


def make_creator_detail(detail_id, hours, **creator):
    metadata = {
        "detail_id": detail_id,
        "user_id": creator["userId"],
        "fetched_at": time_at(hours),
    }
    return {**metadata, "body": json.dumps({"data": creator})}


def visit(url, html, hours=0, fetch_status="ok"):
    return {
        "url": url,
        "html": html,
        "fetched_at": time_at(hours),
        "fetch_status": fetch_status,
    }


def _make_html(head, content, state):
    scripts = f"<script>go()</script><script>window.__INITIAL_STATE__={json.dumps(state)}</script>"
    return f"<html><head><script></script>{head}</head><body>{content}{scripts}</body></html>"


def make_note_link(note_id):
    return f"{HOST}/explore/{note_id}?xsec_token=t"


def make_note_html(
    note_id, millis=START_MILLIS, likes=1, description="", author="", omit_tag=None
):
    tags = {"og:title": note_id, "keywords": "k", "description": description}
    tags |= {"og:note_like": likes, "og:note_collect": 2, "og:note_comment": 3}
    head = "".join(
        f'<meta name="{name}" content="{value}">'
        for name, value in tags.items()
        if name != omit_tag
    )
    state = {"note": {"noteDetailMap": {note_id: {"note": {"time": millis}}}}}
    return _make_html(
        head, f'<a class="name" href="/user/profile/{author}">x</a>', state
    )


def profile_link(user_id):
    return f"{HOST}/user/profile/{user_id}"


def make_profile_html(feed=(), cards="", interactions=()):
    data = {
        "basicInfo": {"nickname": "ana", "redId": "r1"},
        "interactions": interactions,
    }
    notes = [[{"id": note_id, "xsecToken": "t"} for note_id in feed], [{"id": "liked"}]]
    return _make_html("", cards, {"user": {"userPageData": data, "notes": notes}})


def make_pinned_card(note_id):
    badge = '<div class="top-wrapper">置顶</div>'
    return f'<section class="note-item"><a href="/explore/{note_id}/?a=b/c"></a>{badge}</section>'
