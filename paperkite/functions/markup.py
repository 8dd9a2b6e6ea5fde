"""Extract tags, attributes and scripts from HTML in the JVM.

Captured pages make up most of the data and only a few of their tags are needed, so one linear
regex scan finds those tags instead of building a DOM in Python. Possessive quantifiers prevent
backtracking and stack overflows on any input.
"""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.functions.evaluation import let
from paperkite.functions.text import regexp_extract_or_null

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+{_VALUE})?+"
_ATTRIBUTES = rf"[^>=]*+(?:{_VALUE}[^>=]*+)*+"


def _raw_text_element_pattern(name: str) -> str:
    return rf"{name}{_NAME_END}{_ATTRIBUTES}>(?:[^<]++|<(?!/{name}{_NAME_END}))*+"


# Also match comments, styles and other tags so that their contents are not mistaken for tags.
_ELEMENT = (
    r"(?is)<(?:!--(?:[^-]++|-(?!->))*+"
    rf"|((?:meta|a|/?body){_NAME_END}{_ATTRIBUTES}>|{_raw_text_element_pattern('script')})"
    rf"|{_raw_text_element_pattern('style')}"
    rf"|[a-z][^\s/>]*+{_ATTRIBUTES})"
)

# Spark map lookups are linear scans, so put the entities that browsers emit first.
_COMMON_ENTITIES = ("amp;", "quot;", "lt;", "gt;", "nbsp;")
_NAMED_ENTITIES = json.dumps(
    {name: html5[name] for name in (*_COMMON_ENTITIES, *html5)}
)
# The semicolon is optional for numeric entities. In attributes, it is also optional for legacy
# named entities unless "=" follows.
_ENTITY = r"\A&(?:#[0-9]++;?|#[xX]\p{XDigit}++;?|\p{Alnum}++(?:;|(?!=)))"
# HTML decodes numeric entities in the C1 control range (128-159) as Windows-1252.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_C1_REPLACEMENTS = "".join(unescape(f"&#{ord(control)};") for control in _C1_CONTROLS)


def extract_elements(html: Column | str) -> Column:
    """Extract meta, a, body and script tags in document order as (name, source) structs.

    A script's source includes its content. The closing body tag is named '/body'.
    """
    sources = F.array_remove(F.regexp_extract_all(html, F.lit(_ELEMENT), 1), "")
    return F.transform(
        sources,
        lambda source: F.struct(
            F.lower(F.regexp_extract(source, r"\A/?\w+", 0)).alias("name"),
            source.alias("source"),
        ),
    )


def _get_tag_sources(elements: Column, name: str) -> Column:
    return F.filter(elements, lambda element: element["name"] == name)["source"]


def get_attribute(source: Column, name: str) -> Column:
    """Return an attribute's value without decoding entities; '' if valueless, null if absent."""
    name_pattern = rf"[\s/]*+{name}(?![^\s/>=])"
    value_pattern = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"(?i)\A\w++(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}(?:{value_pattern})?"
    return regexp_extract_or_null(source, pattern, group=1)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal_digits = regexp_extract_or_null(entity, r"\A&#0*([0-9]{1,7});?\z", group=1)
    hex_digits = regexp_extract_or_null(
        entity, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", group=1
    )

    def decode_code_point(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
        decoded = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        remapped = F.translate(decoded, _C1_CONTROLS, _C1_REPLACEMENTS)
        return F.when(is_valid, remapped).otherwise("\N{REPLACEMENT CHARACTER}")

    return let(
        F.coalesce(F.conv(hex_digits, 16, 10), decimal_digits).cast("int"),
        decode_code_point,
    )


def decode_entities(text: Column) -> Column:
    """Decode HTML entities in an attribute value, leaving unknown named entities unchanged."""
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_entity(entity: Column) -> Column:
        named_value = F.try_element_at(entity_map, F.substr(entity, F.lit(2)))
        return F.when(
            entity.startswith("&#"), _decode_numeric_entity(entity)
        ).otherwise(named_value)

    def decode_segment(segment: Column) -> Column:
        character = let(F.regexp_substr(segment, F.lit(_ENTITY)), decode_entity)
        return F.coalesce(
            F.concat(character, F.regexp_replace(segment, _ENTITY, "")), segment
        )

    def decode_value(value: Column) -> Column:
        segments = F.transform(F.split(value, "(?=&)"), decode_segment)
        return F.when(value.contains("&"), F.array_join(segments, "")).otherwise(value)

    return let(text, decode_value)


def extract_meta_tags(elements: Column) -> Column:
    """Extract the meta tags from a page's elements as structs of name and decoded content."""
    return F.transform(
        _get_tag_sources(elements, "meta"),
        lambda source: F.struct(
            get_attribute(source, "name").alias("name"),
            decode_entities(get_attribute(source, "content")).alias("content"),
        ),
    )


def find_meta_tag(tags: Column, name: str) -> Column:
    """Return the first meta tag with the given name, or null if there is none."""
    return F.get(tags, (F.array_position(tags["name"], name) - 1).cast("int"))


def find_link_by_class(elements: Column, css_class: str) -> Column:
    """Return the href of the first anchor with the CSS class, or null if that anchor has none."""
    links = F.filter(
        _get_tag_sources(elements, "a"),
        lambda source: F.array_contains(
            F.split(get_attribute(source, "class"), r"\s+"), css_class
        ),
    )
    return F.get(
        F.transform(
            links, lambda source: decode_entities(get_attribute(source, "href"))
        ),
        0,
    )


def get_body_script(elements: Column, index: int) -> Column:
    """Return the content of the body script at a zero-based index, or null if out of range."""
    start = F.array_position(elements["name"], "body")
    end = F.array_position(F.array_append(elements["name"], "/body"), "/body")
    body = F.when((start > 0) & (end > start), F.slice(elements, start, end - start))
    source = F.get(_get_tag_sources(body, "script"), index)
    return F.regexp_replace(source, rf"\A\w++{_ATTRIBUTES}>", "")
