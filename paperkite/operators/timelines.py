"""As-of joins on an ordered column such as a timestamp.

Rows and events are unioned and sorted per key, then events are forward- or backward-filled. This
takes one sort however many rows and events share a key, whereas a range join would compare every
pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.operators.columns import concat_batches
from paperkite.operators.ordering import OrderedGroups, ordered_groups
from paperkite.session import materialize


def _build_timeline(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time_col: str,
    event_time_col: str,
) -> OrderedGroups:
    """Union rows and events and order them by time within each key. Events sort first on ties."""
    payload = F.struct(*(name for name in events.columns if name not in on))
    timeline_events = events.dropna(subset=[*on, event_time_col]).select(
        *on, F.col(event_time_col).alias("_time"), payload.alias("_event")
    )
    # The hash is a tiebreaker, so many rows with the same key and time can still be split into slices.
    timeline_rows = df.withColumns(
        {"_time": F.col(row_time_col), "_spread": F.xxhash64(*df.columns)}
    )
    combined = materialize(concat_batches(timeline_rows, timeline_events))
    return ordered_groups(combined, on, ["_time", "_spread"])


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest event for each row's key at or before its time as a struct, or null if none.

    Event times must be unique per key.
    """
    timeline = _build_timeline(df, events, on, row_time_col, event_time_col).previous(
        "_event", output_col
    )
    return timeline.rows.where(F.isnull("_event")).select(*df.columns, output_col)


def join_surrounding(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add the structs ``before`` (as in :func:`join_as_of`) and ``after`` (the next event)."""
    timeline = _build_timeline(df, events, on, row_time_col, event_time_col)
    filled = timeline.previous("_event", "before").following("_event", "after")
    return filled.rows.where(F.isnull("_event")).select(*df.columns, "before", "after")
