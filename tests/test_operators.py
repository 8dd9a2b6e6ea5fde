"""Test generic operators against brute force on skewed data (a third of the rows share one key)."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paperkite.operators import columns
from paperkite.operators.components import connected_components
from paperkite.operators.joins import skew_aware_join, probably_listed
from paperkite.operators.matching import match_within_one_edit, find_words
from paperkite.operators.neighbours import find_nearest_neighbours
from paperkite.operators.ordering import (
    descending,
    nulls_last,
    ordered_groups,
    with_position,
)
from paperkite.operators.ranges import expand_range
from paperkite.operators.records import profile_fields, records_to_tables
from paperkite.operators.selection import first_per_group, latest_per_key
from paperkite.operators.timelines import join_as_of, join_surrounding
from tests.helpers import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.plain_python import find_connected_components, edit_distance


@pytest.fixture(params=["whole groups", "cut groups"])
def either_slicing(request):
    if request.param == "cut groups":
        request.getfixturevalue("as_if_large")


def make_skewed_rows(count=1500):
    rng = random.Random(7)

    def random_key():
        return rng.choice(["hot", None, f"k{rng.randrange(60)}"])

    def random_sparse_value():
        return rng.randrange(100) if rng.random() < 0.02 else None

    return [
        (random_key(), row_id, rng.randrange(5), random_sparse_value())
        for row_id in range(count)
    ]


SKEWED_SCHEMA = "key string, id bigint, size bigint, mark bigint"


def group_rows_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        groups[row[0]].append(row)
    return groups.values()


def test_ordered_groups_match_sequential_reference(spark, either_slicing):
    rows = make_skewed_rows()
    expected = []
    for group in group_rows_by_key(rows):
        marks = [row[3] for row in group]
        running_sums = itertools.accumulate(row[2] for row in group)
        for index, (row, running_sum) in enumerate(zip(group, running_sums)):
            previous_mark = next(
                (mark for mark in reversed(marks[:index]) if mark is not None), None
            )
            next_mark = next(
                (mark for mark in marks[index + 1 :] if mark is not None), None
            )
            expected.append((*row, index + 1, running_sum, previous_mark, next_mark))

    shuffled_df = make_df(spark, SKEWED_SCHEMA, rows).repartition(5, "id")
    groups = ordered_groups(shuffled_df, ["key"], [descending("size"), "id"])
    groups_with_sums = groups.position("n").running_sum("size", "so_far")
    result = groups_with_sums.previous("mark", "before").following("mark", "after")
    assert_same_rows(collect_dicts(result.rows), expected)


def test_hot_key_is_spread_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id * id AS id"
    )
    numbered_df = with_position(df, ["key"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = collect_sorted_tuples(
        numbered_df.where("key = -1").groupBy("task").count(), "count"
    )
    assert max(partition_counts)[0] < 20_000 / 2


def test_global_ordering_with_nulls_last_and_extreme_values(spark, either_slicing):
    values = [None, -(2**63), 2**63 - 1, *range(300)]
    numbered_df = with_position(
        make_df(spark, "value bigint", zip(values)),
        [],
        nulls_last(descending("value")),
        start=0,
    )
    expected = [2**63 - 1, *reversed(range(300)), -(2**63), None]
    assert collect_sorted_tuples(numbered_df, "position", "value") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("count", [3, 1001])
def test_first_per_group_returns_top_n_rows(spark, count):
    rows = make_skewed_rows(4000)
    expected = [
        (*row, rank)
        for group in group_rows_by_key(rows)
        for rank, row in enumerate(group[:count], 1)
    ]
    top_n_df = first_per_group(
        make_df(spark, SKEWED_SCHEMA, rows), ["key"], [descending("size"), "id"], count
    )
    assert_same_rows(collect_dicts(top_n_df), expected)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark, "key string, at int, value string", [(None, 1, "old"), (None, 2, None)]
    )
    assert collect_sorted_tuples(
        latest_per_key(df, ["key"], ["at"], first=F.min("at"))
    ) == [(None, 2, None, 1)]


def test_skew_aware_join_is_null_safe_only_when_enabled(spark):
    df = make_df(spark, "key string", [("a",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted_tuples(skew_aware_join(df, lookup_df, "key")) == [
        (None, None),
        ("a", 1),
    ]
    assert collect_sorted_tuples(
        skew_aware_join(df, lookup_df, "key", nulls_match=True)
    ) == [(None, 2), ("a", 1)]


def test_skew_aware_join_allows_aqe_skew_split_against_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    counts_df = df.groupBy("key").count()
    joined_df = (
        skew_aware_join(df, counts_df, "key")
        .groupBy("key")
        .agg(F.max("x"), F.max("count"))
    )
    assert len(joined_df.collect()) == 60_001
    assert "skew=true" in get_physical_plan(joined_df)


def test_as_of_and_surrounding_joins_match_brute_force(spark, either_slicing):
    rng = random.Random(3)
    keys = ["hot", "hot", "a", "b", None]
    probes = [(rng.choice(keys), rng.randrange(200)) for _ in range(600)]
    probes += [("hot", 50)] * 200 + [("hot", None), ("unknown", 5)]
    events = list({(rng.choice(keys), rng.randrange(200)) for _ in range(25)})

    def find_surrounding_times(key, time):
        event_times = [
            event_time
            for event_key, event_time in events
            if key is not None and event_key == key
        ]
        prior_times = [
            event_time
            for event_time in event_times
            if time is not None and event_time <= time
        ]
        return max(prior_times, default=None), min(
            set(event_times) - set(prior_times), default=None
        )

    inputs = (
        make_df(spark, "key string, time int", probes),
        make_df(spark, "key string, at int", events),
    )
    expected = [(*probe, *find_surrounding_times(*probe)) for probe in probes]
    surrounding_df = join_surrounding(*inputs, ["key"], "time", "at")
    assert_same_rows(
        collect_dicts(
            surrounding_df.selectExpr("key", "time", "before.at b", "after.at a")
        ),
        expected,
    )
    as_of_df = join_as_of(*inputs, ["key"], "time", "at", "last").select(
        "key", "time", "last.at"
    )
    assert_same_rows(collect_dicts(as_of_df), [row[:3] for row in expected])


def test_expand_range_handles_empty_single_and_large_ranges(spark):
    ranges_df = make_df(spark, "first int, last int", [(3, 2), (5, 5), (1, 200_000)])
    expanded_df = expand_range(ranges_df, F.col("first"), F.col("last"), "n")
    summary_df = expanded_df.groupBy("first").agg(
        F.count("*"), F.count_distinct("n"), F.max("n")
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, 200_000, 200_000, 200_000),
        (5, 1, 1, 5),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(1000)]
    edges += [(5000, node) for node in range(5001, 5800)] + [(7000, 7000)]
    edges += [(rng.randrange(-500, 0), rng.randrange(-500, 0)) for _ in range(260)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component[component].add(node)
    expected = [nodes for nodes in find_connected_components(edges) if len(nodes) > 1]
    assert sorted(nodes_by_component.values(), key=min) == sorted(expected, key=min)
    assert connected_components(
        make_df(spark, "a bigint, b bigint", [(1, 1)])
    ).isEmpty()


def test_connected_components_spreads_edges_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges_df = spark.range(3, 3_003).select("id", F.col("id") % 3)
    original_map_in_arrow = type(edges_df).mapInArrow
    partition_sizes = []

    def spy_map_in_arrow(df, *args):
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    component_by_node = dict(collect_sorted_tuples(connected_components(edges_df)))
    assert component_by_node == {
        node: component_by_node[node % 3] for node in range(3_003)
    }
    assert [component_by_node[node] % 3 for node in range(3)] == [0, 1, 2]
    assert max(partition_sizes) < 1_000


def test_fuzzy_match_misses_no_candidate_within_one_edit(spark):
    rng = random.Random(11)

    def random_name():
        return "".join(rng.choices('ab"𠮷', k=rng.randrange(1, 6)))

    names = {random_name() for _ in range(150)}
    candidates = list(enumerate([random_name() for _ in range(120)] + ["aab"] * 60))
    expected = []
    for name in names:
        ranked = sorted(
            (edit_distance(name, text), candidate_id)
            for candidate_id, text in candidates
        )
        top_matches = [candidate for candidate in ranked if candidate[0] <= 1][:3]
        expected += [
            (name, rank, *candidate) for rank, candidate in enumerate(top_matches, 1)
        ]
    names_df = make_df(spark, "name string", zip(names))
    candidates_df = make_df(spark, "id int, t string", candidates)
    matches_df = match_within_one_edit(names_df, "name", candidates_df, "t", "id", 3)
    assert_same_rows(
        collect_sorted_tuples(matches_df, "name", "choice", "distance", "id"), expected
    )


@pytest.mark.parametrize("max_shared_characters", [0, 1000])
def test_find_words_matches_substrings_at_any_position(spark, max_shared_characters):
    keywords = ["a", "ab", "2.0+", "𠮷\n田", "?x", "the very end"]
    texts = [
        "xab",
        "2x00",
        "v2.0+𠮷\n田",
        "𠮷x",
        "",
        None,
        "y" * 100_000 + "the very end",
    ]
    matches_df = find_words(
        make_df(spark, "id int, text string", enumerate(texts)),
        "id",
        "text",
        make_df(spark, "word string", zip(keywords * 2)),
        max_shared_characters,
    )
    assert collect_sorted_tuples(matches_df) == [
        (0, ["a", "ab"]),
        (2, ["2.0+", "𠮷\n田"]),
        (6, ["the very end"]),
    ]


SCHEMALESS_JSON_ROWS = [
    (2, '{"z":null,"a.b":[1],"Z":"x"}'),
    (1, '{"z":1.5,"退款":{"k":true}}'),
    (3, "{}"),
]


def test_json_fields_become_columns_in_first_seen_order(spark):
    (wide_df,) = records_to_tables(
        make_df(spark, "n int, record string", SCHEMALESS_JSON_ROWS), "record", ["n"]
    )
    assert wide_df.columns == ["z", "退款", "a.b", "Z"]
    assert [tuple(row) for row in wide_df.collect()] == [
        ("1.5", '{"k":true}', None, None),
        (None, None, "[1]", "x"),
        (None, None, None, None),
    ]


def test_field_profile_distinguishes_null_from_missing(spark):
    json_df = make_df(spark, "n int, record string", SCHEMALESS_JSON_ROWS).withColumn(
        "at", F.col("n")
    )
    assert collect_sorted_tuples(profile_fields(json_df, "record", ["n"], "at")) == [
        ("Z", 4, 1, 0, 2, ["string"], 2),
        ("a.b", 3, 1, 0, 2, ["array"], 2),
        ("z", 1, 2, 1, 1, ["number"], 1),
        ("退款", 2, 1, 0, 2, ["object"], 1),
    ]


def test_header_mapping_renames_and_validates_columns(spark):
    sheet_df = make_df(spark, "`点赞.数` string, extra int", [("5", 1)])
    renamed_df = columns.from_headers(sheet_df, {"likes": "点赞.数"}, "sheet")
    assert collect_dicts(columns.to_headers(renamed_df, {"likes": "赞"})) == [
        {"赞": "5"}
    ]
    with pytest.raises(
        columns.MissingColumnsError, match="sheet lacks required columns: 甲, 乙"
    ):
        columns.from_headers(
            sheet_df, {"a": "甲", "likes": "点赞.数", "b": "乙"}, "sheet"
        )


def test_concat_batches_unions_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a int", [(1,)])
    second_df = make_df(spark, "b int, a int", [(2, 1)])
    assert collect_sorted_tuples(
        columns.concat_batches(first_df, second_df, first_df)
    ) == [(1, None), (1, None), (1, 2)]


def test_surrounding_rows_span_slice_boundaries(spark, either_slicing):
    rows = make_skewed_rows()
    result = ordered_groups(
        make_df(spark, SKEWED_SCHEMA, rows), ["key"], ["id"]
    ).surrounding("id", "ids", 2)
    expected = []
    for key in {row[0] for row in rows}:
        ids = [row[1] for row in rows if row[0] == key]
        expected += [
            (row_id, ids[max(index - 2, 0) : index + 3])
            for index, row_id in enumerate(ids)
        ]
    assert collect_sorted_tuples(result.rows, "id", "ids") == sorted(expected)


def test_nearest_neighbours_are_independent_of_slicing(spark, configure):
    rng = random.Random(8)
    rows = [(n, "g", *(rng.random() for _ in "xyz")) for n in range(3000)]
    points_df = make_df(
        spark, "id int, kind string, x double, y double, z double", rows
    )
    expected = collect_sorted_tuples(
        find_nearest_neighbours(points_df, "id", "kind", list("xyz"), 2)
    )
    configure(LARGE_INPUT_SETTINGS)
    assert (
        collect_sorted_tuples(
            find_nearest_neighbours(points_df, "id", "kind", list("xyz"), 2)
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 1_000_000, 10).union(make_df(spark, "id long", [(None,)]))
    filtered_df = probably_listed(
        spark.range(1_000_000).union(keys_df.where("id IS NULL")), keys_df
    )
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 100_100
