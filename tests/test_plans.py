"""Tests for the main query plans: scans, shuffles, Python execution and materialization."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from paperkite import session
from paperkite.queries.catalog import QUERIES
from paperkite.sources import uploads, web_pages
from paperkite.sources.captures import get_accepted_pages
from paperkite.sources.layouts import API_PAGES, WEB_CAPTURES
from tests.builders import (
    RATE_LIMITED_BODY,
    make_note_html,
    make_note_link,
    make_page,
    make_single_page,
    visit,
)
from tests.helpers import (
    LARGE_INPUT_SETTINGS,
    make_df,
    local,
    get_physical_plan,
    save,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(spark, data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


def test_kpi_report_uses_single_scan_of_two_columns(plan_of):
    read_schemas = re.findall(r"ReadSchema: (\S+)", plan_of("campaign_kpi_report"))
    assert read_schemas == ["struct<campaign_id:bigint,likes:bigint>"]


def test_payout_totals_avoid_window_and_prune_unused_columns(plan_of):
    plan = plan_of("payout_price_modes")
    assert "Window" not in plan and "douyin" not in plan


def test_export_pushes_down_endpoint_filter(plan_of):
    assert "EqualTo(endpoint,tasks)" in plan_of("export_task_orders")


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_creators_by_clicks"))


@pytest.mark.parametrize("name", ["settle_payouts", "follower_issue_summary"])
def test_plan_has_no_python_operators(plan_of, name):
    assert not re.search("EvalPython|MapInArrow|InPandas", plan_of(name))


def test_materialize_uses_shared_folder_and_cleans_up_scoped_tables(spark):
    long_lived_df = session.materialize(spark.range(3))
    with session.short_lived_tables():
        temp_path, *_ = map(local, session.materialize(spark.range(3)).inputFiles())
        assert temp_path.exists() and temp_path.is_relative_to(
            local(session.get_shared_folder(spark))
        )
    assert not temp_path.exists()
    assert long_lived_df.count() == 3


@pytest.mark.parametrize(
    "master, folder", [("yarn", "s3a://w/paperkite"), ("local[2]", "/own")]
)
def test_local_folder_is_used_only_in_local_mode(monkeypatch, master, folder):
    monkeypatch.setenv(session.LOCAL_FOLDER_ENV_VAR, "/own")
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "s3a://w"}, sparkContext=context
    )
    assert session.get_shared_folder(spark) == folder


@pytest.mark.parametrize(
    "warehouse", ["file:/home/me/spark-warehouse", "/spark-warehouse"]
)
def test_local_warehouse_dir_is_rejected_on_cluster(warehouse):
    context = SimpleNamespace(
        master="spark://master:7077", getCheckpointDir=lambda: None
    )
    spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)


def test_keeping_only_result_deletes_intermediate_files(spark):
    intermediate_paths = []

    @session.keeping_only_result
    def duplicate_rows(df):
        intermediate_df = session.materialize(df)
        intermediate_paths.extend(map(local, intermediate_df.inputFiles()))
        return intermediate_df.union(intermediate_df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)


def get_shuffle_row_counts(df, column):
    """Execute the query and return the row count of each shuffle that includes the column."""

    def get_children(node):
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(index) for index in range(node.children().size())]

    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        stack += get_children(node := stack.pop())
        if node.nodeName() == "Exchange" and f"{column}#" in node.output().toString():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


@pytest.fixture
def no_automatic_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", **LARGE_INPUT_SETTINGS})


def test_upload_check_pushes_down_kind_filter_and_shuffles_bytes_once(
    spark, data_root, no_automatic_broadcasts, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    files_df = spark.read.parquet(str(data_root / "sf0.1/sheet_files.parquet"))
    checked_df = uploads.check_uploads(files_df, ["costs"])
    assert re.search(
        r"EqualTo\(sheet_kind,costs\).*ReadSchema.*file_bytes",
        get_physical_plan(checked_df),
    )
    cost_file_count = files_df.where("sheet_kind = 'costs'").count()
    assert (
        cost_file_count / 2
        < sum(get_shuffle_row_counts(checked_df, "file_bytes"))
        <= 1.1 * cost_file_count
    )


def test_only_duplicate_and_rejected_bodies_are_shuffled(
    spark, tmp_path, no_automatic_broadcasts
):
    pages = [
        make_single_page("tasks", capture_id, [{}]) for capture_id in [*range(200), 7]
    ]
    path = save(
        tmp_path / "pages",
        API_PAGES,
        [*pages, make_page("tasks", 200, 1, RATE_LIMITED_BODY)],
    )
    accepted_df = get_accepted_pages(spark.read.parquet(path), "tasks")
    assert get_shuffle_row_counts(accepted_df, "body") == [3]
    assert accepted_df.count() == 200


def test_visits_to_unlisted_urls_are_not_parsed(
    spark, tmp_path, no_automatic_broadcasts
):
    visits = [
        visit(make_note_link(n), make_note_html(str(n)), hour)
        for n in range(5050)
        for hour in (0, 1)
    ]
    captures_df = spark.read.parquet(save(tmp_path / "visits", WEB_CAPTURES, visits))
    links_df = make_df(spark, "url string", [(make_note_link(n),) for n in range(50)])
    observation = Observation()

    def parse_and_count(pages_df):
        return web_pages.note_tags(
            pages_df.observe(observation, F.count("html").alias("parsed"))
        )

    parsed_df = web_pages.parse_latest_visits(captures_df, links_df, parse_and_count)
    assert get_shuffle_row_counts(parsed_df, "html") == []
    assert 50 <= observation.get["parsed"] <= 51
    assert collect_sorted_tuples(parsed_df, "fetch_id") == [
        (n,) for n in range(2, 101, 2)
    ]
