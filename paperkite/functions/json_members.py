"""Parse schemaless JSON in the JVM without losing numeric precision.

Spark's JSON reader converts numbers to doubles before rendering them as strings. To avoid this, a
first pass *masks* each string and number literal as a type-tagged string: ``12.50`` becomes
``"12.50:"`` and ``"abc"`` becomes ``":abc"``. The reader then only parses the structure, and a
second pass restores the original literals. Both passes run in linear time at any nesting depth.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.functions.evaluation import let

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_TOKEN = rf'(?s)"({_STRING_BODY})"|(-?[0-9][-+.0-9eE]*+)'
_MASKED_TOKEN = rf'(?s)("):({_STRING_BODY}")|"([^":]++):"'

# JSON type of a masked value, keyed by its first character. Any other prefix indicates a number.
_JSON_TYPE_BY_PREFIX = {
    ":": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Limit exponents to four digits: longer ones could expand past a spreadsheet cell's size limit.
_NUMBER = r"\A(-?)([0-9]+)\.?([0-9]*)(?:[eE]([-+]?0*[0-9]{1,4}))?\z"


def extract_array_items(text: Column | str, path: Sequence[str]) -> Column:
    """Extract the objects in the array at a nested key path as compact JSON strings.

    Number formatting, key order and duplicate keys are preserved, and characters are escaped only
    where required. If a key in the path is duplicated, its last occurrence is used.
    """
    schema = reduce(
        lambda acc, key: f"struct<`:{key}`: {acc}>", reversed(path), "array<string>"
    )
    items = reduce(
        lambda acc, key: acc[f":{key}"], path, F.from_json(_mask_literals(text), schema)
    )
    return F.transform(items, _unmask_literals)


def members(text: Column | str) -> Column:
    """Parse a JSON object into an ordered array of ``key``, ``kind`` and ``text`` structs.

    Returns null if the input is not an object. ``kind`` is array, boolean, number, object or
    string, or null for a JSON null. ``text`` is the value itself for strings; other types are
    serialized as in :func:`extract_array_items`. A duplicate key keeps its first position and
    its last value.
    """

    def parse_member(entry: Column) -> Column:
        value = entry["value"]
        first_char = F.left(value, F.lit(1))
        type_cases = [
            F.when(first_char == prefix, name)
            for prefix, name in _JSON_TYPE_BY_PREFIX.items()
        ]
        unmasked_text = (
            F.when(first_char == ":", F.substr(value, F.lit(2)))
            .when(first_char.isin("{", "["), _unmask_literals(value))
            .otherwise(F.rtrim(value, F.lit(":")))
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"),
            F.coalesce(*type_cases, F.when(value.isNotNull(), "number")).alias("kind"),
            unmasked_text.alias("text"),
        )

    entries = F.map_entries(F.from_json(_mask_literals(text), "map<string,string>"))
    return F.transform(let(entries, _deduplicate_keys), parse_member)


def cell_text(member: Column) -> Column:
    """Format a struct returned by :func:`members` as a spreadsheet cell value.

    Numbers use plain decimal notation unless their exponent exceeds 9999 in magnitude. Booleans
    become 'True' or 'False'. Strings, objects and arrays are unchanged.
    """
    json_type, text = member["kind"], member["text"]
    return (
        F.when(json_type == "boolean", F.initcap(text))
        .when((json_type == "number") & text.rlike(_NUMBER), _normalize_number(text))
        .otherwise(text)
    )


def _mask_literals(text: Column | str) -> Column:
    return F.regexp_replace(text, _TOKEN, '"$2:$1"')


def _unmask_literals(text: Column) -> Column:
    return let(F.regexp_replace(text, _MASKED_TOKEN, "$1$2$3"), _decode_surrogate_pairs)


def _deduplicate_keys(entries: Column) -> Column:
    def keep_last_per_key(reversed_entries: Column) -> Column:
        def get_last_entry(key: Column) -> Column:
            return F.element_at(
                reversed_entries,
                F.array_position(reversed_entries["key"], key).cast("int"),
            )

        return F.transform(keys, get_last_entry)

    keys = F.array_distinct(entries["key"])
    has_duplicates = F.size(keys) < F.size(entries)
    return F.when(has_duplicates, let(F.reverse(entries), keep_last_per_key)).otherwise(
        entries
    )


def _normalize_number(text: Column) -> Column:
    """Expand the exponent and strip trailing zeros, using string operations to avoid rounding."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _NUMBER, n) for n in (1, 2, 3, 4)
    )
    shift = F.when(exponent == "", 0).otherwise(exponent.cast("int"))
    digits = F.concat(
        F.repeat(F.lit("0"), -shift), integer, fraction, F.repeat(F.lit("0"), shift)
    )
    point_pos = F.length(integer) + F.greatest(shift, F.lit(0))
    decimal = F.overlay(digits, F.lit("."), point_pos + 1, F.lit(0))
    normalized = F.concat(
        sign, F.regexp_replace(decimal, r"\A0+(?=[0-9])|(?:\.|(?<!0))0*+\z", "")
    )
    return F.regexp_replace(normalized, r"\A-0\z", "0")


def _decode_surrogate_pairs(text: Column) -> Column:
    """Decode the escaped surrogate pairs that Spark writes for emoji in JSON strings."""
    pair_pattern = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"
    tokens = F.regexp_extract_all(text, F.lit(rf"(?s){pair_pattern}|\\.|[^\\]++"), 0)

    def decode_token(token: Column) -> Column:
        character = F.decode(F.unhex(F.replace(token, F.lit("\\u"))), "UTF-16BE")
        return F.when(token.rlike(pair_pattern), character).otherwise(token)

    decoded = F.array_join(F.transform(tokens, decode_token), "")
    return F.when(text.contains("\\uD"), decoded).otherwise(text)
