"""Strict parsing of captured JSON, which may be truncated or not JSON at all."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse the text into a struct, or return null unless it is exactly one valid JSON object.

    On its own, ``from_json`` returns partial results for malformed input and ignores anything
    after the closing brace. Wrapping the text in an outer document detects both cases.
    """
    document = F.from_json(
        F.concat(F.lit('{"items":['), text, F.lit('],"closed":true}')),
        f"items array<struct<{schema}>>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_single_item(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"]
            & parsed["corrupt"].isNull()
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    return let(document, unwrap_single_item)


def undefined_as_null(script: Column | str) -> Column:
    """Replace JavaScript ``undefined`` with JSON ``null``, except inside string literals."""
    prefix_pattern = rf'(?:[^"u]++|{_STRING}|u(?!ndefined))*+'
    return F.regexp_replace(script, rf"(?s)\G({prefix_pattern})undefined", "$1null")
