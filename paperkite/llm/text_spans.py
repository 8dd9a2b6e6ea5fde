"""Resolve overlapping text spans and replace them, using only built-in Spark SQL functions.

A span is a struct with a ``start`` and an exclusive ``end``. Both are byte offsets, because Spark
indexes bytes in constant time but must scan a string to find a character. This keeps texts with
many spans cheap to process.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.functions.evaluation import let


def find_match_offsets(text: Column, pattern: str) -> Column:
    """Return the byte offsets at which a zero-width pattern matches.

    A space is prepended to the text, so the pattern must treat the start of the text like a space.
    """
    lengths = F.transform(F.split(F.concat(F.lit(" "), text), pattern), F.octet_length)
    ends = F.transform(
        _prefix_scan(lengths, lambda acc, x: acc + x), lambda end: end - 1
    )
    return let(ends, lambda offsets: F.slice(offsets, 1, F.size(offsets) - 1))


def decode_byte_range(data: Column, start: Column, end: Column) -> Column:
    """Decode a byte range as a string. Patterns see a split multi-byte character as U+FFFD."""
    return F.substring(data, start + 1, end - start).cast("string")


def resolve_overlaps(
    spans: Column, priority_key: Callable[[Column], list[Column]]
) -> Column:
    """Drop spans that overlap a selected span of higher priority. Spans must be sorted by start.

    Lower ``priority_key`` values take precedence. Each cluster of overlapping spans is resolved
    independently, and the result is sorted by start.
    """

    def resolve_cluster(cluster: Column) -> Column:
        def append_if_disjoint(acc: Column, span: Column) -> Column:
            start, end = span["start"], span["end"]
            overlaps = F.exists(
                acc, lambda other: (other["start"] < end) & (start < other["end"])
            )
            return F.when(overlaps, acc).otherwise(F.array_append(acc, span))

        selected = F.aggregate(
            _sort_array_by(cluster, priority_key),
            F.slice(cluster, 1, 0),
            append_if_disjoint,
        )
        return _sort_array_by(selected, lambda span: [span["start"]])

    def split_into_clusters(all_spans: Column) -> Column:
        def find_boundaries(running_max_end: Column) -> Column:
            def boundary_or_null(span: Column, i: Column) -> Column:
                return F.when(
                    span["start"]
                    >= F.coalesce(F.get(running_max_end, i - 1), F.lit(0)),
                    i,
                )

            return F.array_append(
                F.array_compact(F.transform(all_spans, boundary_or_null)),
                F.size(all_spans),
            )

        def slice_clusters(bounds: Column) -> Column:
            cluster_ends = F.slice(bounds, 2, F.size(bounds))
            return F.transform(
                cluster_ends,
                lambda end, i: F.slice(all_spans, bounds[i] + 1, end - bounds[i]),
            )

        return let(
            let(_prefix_scan(all_spans["end"], F.greatest), find_boundaries),
            slice_clusters,
        )

    return F.flatten(F.transform(let(spans, split_into_clusters), resolve_cluster))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``value``. Spans must be sorted and non-overlapping."""

    def apply_replacements(data: Column) -> Column:
        def gap_before(i: Column, end: Column) -> Column:
            return decode_byte_range(
                data, F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)), end
            )

        parts = F.transform(
            spans, lambda span, i: F.concat(gap_before(i, span["start"]), span["value"])
        )
        return F.concat(
            F.array_join(parts, ""), gap_before(F.size(spans), F.length(data))
        )

    return let(text.cast("binary"), apply_replacements)


def _sort_array_by(values: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        values, lambda x: F.struct(F.array(*key(x)).alias("key"), x.alias("item"))
    )
    return F.sort_array(keyed)["item"]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers in log n passes (Hillis-Steele)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(F.coalesce(F.get(acc, i - stride), F.lit(0)), x)
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)
