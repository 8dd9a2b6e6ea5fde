"""Classify HTML elements as main content or boilerplate, with varying levels of confidence.

Tags and ARIA roles are explicit signals. Keywords in classes and ids are only heuristics: an
article's wrapper may be named after the adjacent sidebar, and a slug may contain any word.
"""

import re

# PLAIN: no signal. MAIN: the element is marked up as an article or as the main content.
PLAIN, MAIN = 0, 1
# A class mixes a boilerplate keyword with unrelated words, e.g. "hljs-comment".
BOILERPLATE_HINT = 2
# An entire class or id denotes boilerplate, e.g. "sidebar-left". Also covers forms, and containers
# with an ad or comment keyword in a class, e.g. "google-ad".
BOILERPLATE_BY_NAME = 3
# An entire class or id denotes third-party text (ads or comments), which varies like content does.
AD_OR_COMMENT = 4
# The tag or ARIA role denotes boilerplate, or the element is hidden.
BOILERPLATE = 5

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTAINER_TAGS = ("div", "ol", "section", "ul")
_BOILERPLATE_ARIA_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_AD_OR_COMMENT_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts comment comments disqus replies reply".split()
)
_BOILERPLATE_WORDS = _AD_OR_COMMENT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs consent cookie cookies footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Positional and structural words, which do not affect how a name is classified.
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons col column container content
    entry form global icons inline inner item items left link links list main outer page panel post
    posts primary reader right secondary section side site slot stories text thread top unit user
    wrap wrapper zone""".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HEADER_NAMES = ("header", "site-header")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def classify_element(tag: str, attrs: dict, in_main: bool) -> tuple[str, int]:
    """Return an element's normalized name (from its first class, or else its id) and its role."""
    name, role = "", PLAIN
    if attrs:
        classes, ids = ((attrs.get(key) or "").split() for key in ("class", "id"))
        # Ids are often slugs or heading anchors, so ignore partial keyword matches.
        id_roles = (
            role for role in map(_infer_role_from_name, ids) if role != BOILERPLATE_HINT
        )
        role = max([PLAIN, *map(_infer_role_from_name, classes), *id_roles])
        if (
            role == BOILERPLATE_HINT
            and tag in _CONTAINER_TAGS
            and any(map(_has_ad_or_comment_words, classes))
        ):
            role = BOILERPLATE_BY_NAME
        # One "widget" may hold the post and another a tag cloud, so include all classes and ids.
        name = "-".join(
            _words(
                " ".join((classes + ids)[: None if role == BOILERPLATE_BY_NAME else 1])
            )
        )
    if tag in ("html", "body"):
        return name, PLAIN
    if tag == "main" or attrs.get("role") == "main":
        return name, MAIN
    if tag in _BOILERPLATE_TAGS or (attrs and _is_hidden_or_boilerplate(attrs)):
        return name, BOILERPLATE
    # A header inside an article contains the headline, so it is not boilerplate.
    if (tag == "header" or name in _HEADER_NAMES) and not in_main:
        return name, BOILERPLATE
    if tag == "article" and role <= BOILERPLATE_HINT:
        return name, MAIN
    return name, max(role, BOILERPLATE_BY_NAME) if tag == "form" else role


def _words(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(name)]


def _infer_role_from_name(name: str) -> int:
    words = set(_words(name))
    if words.isdisjoint(_BOILERPLATE_WORDS) or name.startswith(_DESCRIPTIVE_PREFIXES):
        return PLAIN
    if words - _BOILERPLATE_WORDS - _NEUTRAL_WORDS:
        return BOILERPLATE_HINT
    return AD_OR_COMMENT if words & _AD_OR_COMMENT_WORDS else BOILERPLATE_BY_NAME


def _has_ad_or_comment_words(name: str) -> bool:
    return _infer_role_from_name(name) != PLAIN and not _AD_OR_COMMENT_WORDS.isdisjoint(
        _words(name)
    )


def _is_hidden_or_boilerplate(attrs: dict) -> bool:
    return bool(
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role") in _BOILERPLATE_ARIA_ROLES
        or _HIDDEN_STYLE.search(attrs.get("style") or "")
    )
