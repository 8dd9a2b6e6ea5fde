"""Test approximations and scores against exact results, and predictions against holdout data."""

import bisect
import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter
from statistics import fmean, median

import numpy as np
import pytest

from paperkite.jobs import learning
from paperkite.models import audiences, promotion_lift, recommendations
from paperkite.queries import estimates, payees, promotions
from paperkite.sources.layouts import (
    API_PAGES,
    CREATOR_DETAILS,
    PAYEE_REGISTRATIONS,
    PUBLISHED_POSTS,
    SUBMISSIONS,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_dicts,
    save,
    run_named_sql,
    read_stored_table,
    collect_sorted_tuples,
)
from tests.plain_python import (
    area_under_roc,
    find_connected_components,
    edit_distance,
    group_by,
)

CREATOR_METRICS_SCHEMA = (
    "user_id string, fans_num bigint, click_mid_num bigint, picture_price double"
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path of a dataset large enough for meaningful accuracy checks."""
    return str(data_root / "sf0.1")


def exact(data_dir, query_name):
    return run_named_sql(data_dir, query_name).to_pylist()


def get_creator_input_paths(data_dir):
    return f"{data_dir}/api_pages.parquet", f"{data_dir}/creator_details.parquet"


def scores(spark, report):
    return collect_dicts(spark.read.parquet(f"{report.folder}/scores"))


def is_near_quantile(sorted_values, value, quantile, tolerance):
    """Return whether ``value`` occurs at a relative rank within ``tolerance`` of ``quantile``."""
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    margin = tolerance * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - margin <= quantile * len(sorted_values) <= max_rank + margin
    )


def test_payee_suggestions_match_brute_force(spark, data_dir):
    def normalize_name(name):
        return "".join(unicodedata.normalize("NFKC", name or "").lower().split())

    candidates = [
        (normalize_name(payee["nickname"]), payee)
        for payee in exact(data_dir, "current_payees")
    ]
    posts = exact(data_dir, "settle_payouts")
    expected = []
    for name in {post["nickname"] for post in posts if post["registration_id"] is None}:
        matches = sorted(
            (distance, payee["registration_id"], payee["nickname"], payee["red_id"])
            for normalized, payee in candidates
            if min(len(normalized), len(normalize_name(name))) >= 3
            and len(set(normalized) ^ set(normalize_name(name))) <= 2
            and (distance := edit_distance(normalize_name(name), normalized)) <= 1
        )
        expected += [
            (name, rank, *match[1:], match[0])
            for rank, match in enumerate(matches[:3], 1)
        ]
    assert_same_rows(
        collect_dicts(payees.suggest_payee_matches(spark, data_dir)), expected
    )


def test_identity_clusters_match_reference_connected_components(spark, data_dir):
    registrations = {
        row["registration_id"]: row
        for row in read_stored_table(data_dir, PAYEE_REGISTRATIONS)
    }
    edges = [
        (registration_id, registration_id) for registration_id in registrations
    ] + [
        (registration_id, (column, "".join(row[column].split())))
        for registration_id, row in registrations.items()
        for column in ("red_id", "cloud_phone", "cloud_bank_number", "cloud_id_number")
        if set(row[column] or "") & set("0123456789")
    ]
    expected = []
    for component in find_connected_components(edges):
        members = component & registrations.keys()
        names = {
            (registrations[member]["nickname"] or "").strip() for member in members
        } - {""}
        expected += [
            (member, min(members), len(members), len(names)) for member in members
        ]
    assert_same_rows(
        collect_dicts(payees.payee_identity_clusters(spark, data_dir)), expected
    )


def test_market_rank_matches_reference_bipartite_pagerank(spark, data_dir):
    adjacency = defaultdict(Counter)
    for order in exact(data_dir, "upsert_order_states"):
        if None not in (order["kol_id"], order["brand_id"]) and order["state"] != 5:
            creator = ("creator", order["kol_id"])
            brand = ("brand", order["brand_id"])
            adjacency[creator][brand] += 1
            adjacency[brand][creator] += 1
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(15):
        contributions = {
            node: ranks[node] / adjacency[node].total() for node in adjacency
        }
        ranks = {
            node: 0.15
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in weights.items()
            )
            for node, weights in adjacency.items()
        }
    expected = [
        (node[1], len(weights), weights.total(), ranks[node])
        for node, weights in adjacency.items()
        if node[0] == "creator"
    ]
    assert_same_rows(
        collect_dicts(estimates.creator_market_rank(spark, data_dir)), expected
    )


def test_performance_effects_match_row_level_reference_fit(spark, data_dir):
    posts = [
        (row["account_name"].strip(), row["campaign_id"], math.log1p(row["likes"]))
        for row in read_stored_table(data_dir, PUBLISHED_POSTS)
        if (row["account_name"] or "").strip()
        and row["likes"] is not None
        and row["likes"] >= 0
    ]
    global_mean = fmean(post[2] for post in posts)
    groups_by_factor = [group_by(posts, itemgetter(factor)) for factor in (0, 1)]
    effects = [{}, defaultdict(float)]
    for factor in [0, 1] * 10:
        other_effects = effects[1 - factor]
        effects[factor] = {
            key: sum(
                post[2] - global_mean - other_effects[post[1 - factor]]
                for post in group
            )
            / (len(group) + 5)
            for key, group in groups_by_factor[factor].items()
        }
    expected = [
        (name, len(group), len({post[1] for post in group}), math.exp(effects[0][name]))
        for name, group in groups_by_factor[0].items()
    ]
    assert_same_rows(
        collect_dicts(estimates.creator_performance_effects(spark, data_dir)), expected
    )


def test_approx_reach_is_within_five_percent(spark, large_dir):
    posts = [post for post in exact(large_dir, "ranked_posts") if post["submitted_at"]]
    posts_by_period = {"all": posts}
    posts_by_period |= group_by(posts, lambda post: f"{post['submitted_at']:%Y-%m}")
    posts_by_period |= group_by(posts, lambda post: f"{post['submitted_at']:%Y-%m-%d}")
    result = collect_dicts(estimates.approx_creator_reach(spark, large_dir))
    assert sorted(row["period"] for row in result) == sorted(posts_by_period)
    for row in result:
        assert row["posts"] == len(posts_by_period[row["period"]])
        for estimate_column, source_column in (
            ("creators", "nickname"),
            ("links", "url"),
        ):
            exact_count = len(
                {post[source_column] for post in posts_by_period[row["period"]]}
                - {None, ""}
            )
            assert abs(row[estimate_column] - exact_count) <= max(2, 0.05 * exact_count)


def test_like_percentiles_are_within_rank_tolerance(spark, large_dir):
    followers = exact(large_dir, "normalize_follower_counts")
    fans_wan_by_submission = {row["submission_id"]: row["wan"] for row in followers}

    def get_fans_tier(post):
        fans_wan = fans_wan_by_submission[post["submission_id"]]
        tiers = ("5", "1", "0.5", "0.1", "0")
        return (
            "unknown"
            if fans_wan is None
            else next(t for t in tiers if fans_wan >= float(t))
        )

    posts_by_tier = group_by(exact(large_dir, "ranked_posts"), get_fans_tier)
    result = collect_dicts(estimates.approx_like_percentiles(spark, large_dir))
    assert sorted(row["fans_tier"] for row in result) == sorted(posts_by_tier)
    for row in result:
        likes = sorted(post["like_number"] for post in posts_by_tier[row["fans_tier"]])
        assert row["posts"] == len(likes)
        assert all(
            is_near_quantile(likes, row[f"p{p}"], p / 100, 0.002) for p in (50, 90, 99)
        )


def test_price_benchmarks_are_within_rank_tolerance(spark, data_dir):
    prices_by_group = defaultdict(list)
    for creator in exact(data_dir, "upsert_creator_master"):
        for tag in set(creator["content_tags"] or []):
            for post_format in ("picture", "video"):
                if (creator[f"{post_format}_price"] or 0) > 0:
                    prices_by_group[tag, post_format].append(
                        creator[f"{post_format}_price"]
                    )
    result = collect_dicts(estimates.approx_price_benchmarks(spark, data_dir))
    assert len(result) == len(prices_by_group)
    for row in result:
        prices = sorted(prices_by_group[row["content_tag"], row["post_format"]])
        assert row["creators"] == len(prices)
        assert (row["min_price"], row["max_price"]) == (prices[0], prices[-1])
        assert all(
            is_near_quantile(prices, row[f"p{p}"], p / 100, 0.01) for p in (25, 50, 75)
        )


def compute_log_features(creators):
    valid_rows = [
        row
        for row in creators
        if all((row[column] or 0) > 0 for column in audiences.FEATURE_COLUMNS)
    ]
    return valid_rows, np.log(
        [[row[column] for column in audiences.FEATURE_COLUMNS] for row in valid_rows]
    )


def check_lookalikes(spark, data_dir):
    result = collect_dicts(estimates.approx_lookalike_creators(spark, data_dir))
    lookalikes_by_creator = group_by(
        sorted(result, key=itemgetter("position")), itemgetter("user_id")
    )
    tagged_creators = [
        row for row in exact(data_dir, "upsert_creator_master") if row["content_tags"]
    ]
    is_true_neighbour = []
    for members in group_by(
        tagged_creators, lambda row: row["content_tags"][0]
    ).values():
        creators, points = compute_log_features(members)
        index_by_user_id = {row["user_id"]: index for index, row in enumerate(creators)}
        for user_id, index in index_by_user_id.items():
            distances = np.linalg.norm(points - points[index], axis=1)
            nearest_distances = np.sort(np.delete(distances, index))[:5]
            rows = lookalikes_by_creator[user_id]
            lookalike_indices = [index_by_user_id[row["lookalike_id"]] for row in rows]
            assert [row["position"] for row in rows] == list(
                range(1, len(nearest_distances) + 1)
            )
            assert len({index, *lookalike_indices}) == len(nearest_distances) + 1
            assert [row["distance"] for row in rows] == pytest.approx(
                sorted(distances[lookalike_indices])
            )
            is_true_neighbour += [
                row["distance"] <= nearest_distances[-1] + 1e-9 for row in rows
            ]
    assert len(is_true_neighbour) == len(result)
    return fmean(is_true_neighbour)


def test_lookalike_recall_on_large_dataset(spark, large_dir):
    assert check_lookalikes(spark, large_dir) >= 0.95


def test_lookalike_recall_in_small_and_split_categories(spark, data_dir):
    assert check_lookalikes(spark, data_dir) >= 0.95


def test_segments_are_compact_and_saved_model_assigns_nearest_centroid(
    spark, data_dir, tmp_path
):
    inputs = get_creator_input_paths(data_dir)
    report = learning.segment_creators(spark, *inputs, str(tmp_path))
    assignments = {row["user_id"]: row for row in scores(spark, report)}
    creators, points = compute_log_features(exact(data_dir, "upsert_creator_master"))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([assignments[row["user_id"]]["segment"] for row in creators])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert len(assignments) == len(creators) and set(segments) == set(range(6))
    assert [
        assignments[row["user_id"]]["distance"] for row in creators
    ] == pytest.approx(assigned_distances)
    assert fmean(distances.argmin(axis=1) == segments) >= 0.97
    size_buckets = np.array_split(points[points[:, 0].argsort()], 6)
    assert (assigned_distances**2).sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in size_buckets
    )

    scoring_report = learning.place_creators(
        spark, *inputs, f"{report.folder}/model", str(tmp_path)
    )
    predicted_segments = {
        row["user_id"]: row["segment"] for row in scores(spark, scoring_report)
    }
    assert [predicted_segments[row["user_id"]] for row in creators] == distances.argmin(
        axis=1
    ).tolist()


@pytest.mark.parametrize(
    "sizes", [[], [7], [1, 2, 2], [9] * 300 + [10, 11, 12, 13, 10**9]]
)
def test_segments_with_few_distinct_points(spark, tmp_path, sizes):
    rows = [(str(index), size, 3, 0.1) for index, size in enumerate(sizes)] + [
        ("x", 0, 1, 1.0)
    ]
    assignments_df = audiences.fit_segments(
        make_df(spark, CREATOR_METRICS_SCHEMA, rows), str(tmp_path / "model")
    )
    result = collect_dicts(assignments_df)
    assert {row["segment"] for row in result} == set(range(len(set(sizes))))
    assert [row["distance"] for row in result] == pytest.approx(
        [0] * len(sizes), abs=1e-9
    )


def test_price_model_outperforms_median_baseline(spark, data_dir, tmp_path):
    report = learning.predict_prices(
        spark, *get_creator_input_paths(data_dir), str(tmp_path), "2025-11-15"
    )
    creators = exact(data_dir, "upsert_creator_master")
    by_holdout = group_by(
        creators, lambda row: row["last_seen"] >= datetime(2025, 11, 15)
    )
    result = scores(spark, report)
    get_id_and_price = itemgetter("user_id", "picture_price")
    assert_same_rows(
        map(get_id_and_price, result), map(get_id_and_price, by_holdout[True])
    )
    assert all(0 < row["fair_price"] < math.inf for row in result)

    def filter_priced(rows):
        return [row for row in rows if (row["picture_price"] or 0) > 0]

    median_price = median(
        row["picture_price"] for row in filter_priced(by_holdout[False])
    )
    priced_rows = filter_priced(result)
    error = fmean(
        abs(math.log(row["fair_price"] / row["picture_price"])) for row in priced_rows
    )
    baseline_error = fmean(
        abs(math.log(median_price / row["picture_price"])) for row in priced_rows
    )
    assert error <= 0.5 * baseline_error
    assert report.figures["error"] == pytest.approx(error)
    assert report.figures["baseline_error"] == pytest.approx(baseline_error, rel=0.01)


@pytest.mark.parametrize("old_price, fair", [(0, None), (250, pytest.approx(250))])
def test_price_model_with_minimal_training_data(spark, tmp_path, old_price, fair):
    bodies = [
        f'{{"data":{{"userId":"a","picturePrice":{old_price}}}}}',
        '{"data":{"userId":"b"}}',
    ]
    details = [
        {"user_id": "", "fetched_at": datetime(2025, month, 1), "body": body}
        for month, body in zip((6, 12), bodies)
    ]
    inputs = save(tmp_path / "p", API_PAGES, []), save(
        tmp_path / "d", CREATOR_DETAILS, details
    )
    report = learning.predict_prices(
        spark, *inputs, str(tmp_path / "out"), "2025-11-15"
    )
    assert scores(spark, report) == [
        {"user_id": "b", "picture_price": None, "fair_price": fair}
    ]


def test_viral_posts_are_predicted_without_target_leakage(spark, data_dir, tmp_path):
    result = collect_dicts(estimates.predict_viral_posts(spark, data_dir))
    holdout_labels = [
        (post["submission_id"], post["like_number"] >= 1000)
        for post in exact(data_dir, "ranked_posts")
        if post["submitted_at"] and post["submitted_at"] >= datetime(2025, 11, 1)
    ]
    assert_same_rows(map(itemgetter("submission_id", "viral"), result), holdout_labels)
    assert area_under_roc([(row["viral"], row["probability"]) for row in result]) >= 0.7

    count_columns = [
        name for name in SUBMISSIONS.headers if name.endswith(("_number", "_1"))
    ]
    scored_ids = {row["submission_id"] for row in result}
    perturbed_rows = [
        (
            row | dict.fromkeys(count_columns, "77777")
            if row["submission_id"] in scored_ids
            else row
        )
        for row in read_stored_table(data_dir, SUBMISSIONS)
    ]
    save(tmp_path / "submissions.parquet", SUBMISSIONS, perturbed_rows)
    perturbed_scores = collect_sorted_tuples(
        estimates.predict_viral_posts(spark, tmp_path), "submission_id", "probability"
    )
    original_scores = {row["submission_id"]: row["probability"] for row in result}
    assert dict(perturbed_scores) == pytest.approx(original_scores, abs=1e-9)


def test_inflated_claim_classifier_meets_auc_threshold(spark, large_dir, tmp_path):
    inputs = f"{large_dir}/submissions.parquet", f"{large_dir}/web_captures.parquet"
    report = learning.detect_inflated_claims(
        spark, *inputs, str(tmp_path), "2025-10-01"
    )
    claim_checks = exact(large_dir, "claimed_vs_captured_likes")
    labels = {row["submission_id"]: row["overclaimed"] for row in claim_checks}
    expected = [
        (post["submission_id"], post["like_number"], labels.get(post["submission_id"]))
        for post in exact(large_dir, "ranked_posts")
        if post["like_number"] >= 1000
        and (post["submitted_at"] or datetime.min) >= datetime(2025, 10, 1)
    ]
    result = scores(spark, report)
    assert_same_rows([tuple(row.values())[:3] for row in result], expected)
    auc = area_under_roc([(row["overclaimed"], row["risk"]) for row in result])
    assert auc >= 0.9
    assert report.figures["area_under_roc"] == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize("old_likes", [[], ["5"], ["5000", "9" * 18]])
def test_probabilities_are_valid_with_empty_or_single_class_training_data(
    spark, tmp_path, old_likes
):
    posts = [("2025-6-1 0:0", likes, "1") for likes in old_likes]
    posts += [("2025-12-1 0:0", None, None), ("2025-12-1 0:0", "-5", "9" * 400)]
    rows = [
        {"note_url": "u", "submission_time": time, "like_number": likes, "fans": fans}
        for time, likes, fans in posts
    ]
    path = save(tmp_path / "submissions.parquet", SUBMISSIONS, rows)
    report = learning.predict_viral_posts(
        spark, path, str(tmp_path / "out"), "2025-11-01"
    )
    assert [0 <= row["probability"] <= 1 for row in scores(spark, report)] == [
        True,
        True,
    ]
    assert report.figures["area_under_roc"] is None


def test_recommendations_outperform_popularity_baseline(spark, large_dir, tmp_path):
    inputs = get_creator_input_paths(large_dir)
    report = learning.recommend_creators(spark, *inputs, str(tmp_path), "2025-10-01")
    train_pairs, holdout_pairs = set(), set()
    for order in exact(large_dir, "timed_orders"):
        if (
            None not in (pair := (order["brand_id"], order["kol_id"]))
            and order["created_at"]
        ):
            (
                train_pairs
                if order["created_at"] < datetime(2025, 10, 1)
                else holdout_pairs
            ).add(pair)
    popularity = Counter(creator for _, creator in train_pairs)
    popular_creators = sorted(
        popularity, key=lambda creator: (-popularity[creator], creator)
    )

    result = sorted(scores(spark, report), key=itemgetter("position"))
    recommendations_by_brand = group_by(result, itemgetter("brand_id"))
    assert recommendations_by_brand.keys() == {brand for brand, _ in train_pairs}
    baseline_hits = 0
    for brand, rows in recommendations_by_brand.items():
        candidates = [
            creator
            for creator in popular_creators
            if (brand, creator) not in train_pairs
        ]
        baseline_hits += sum(
            (brand, creator) in holdout_pairs for creator in candidates[:10]
        )
        assert [row["position"] for row in rows] == list(range(1, 11))
        assert len({row["kol_id"] for row in rows} & set(candidates)) == 10
        assert rows == sorted(rows, key=lambda row: -row["score"])
        assert all(
            row["booked_later"] == ((brand, row["kol_id"]) in holdout_pairs)
            for row in rows
        )
    hits = sum(row["booked_later"] for row in result)
    assert hits > 2 * baseline_hits
    assert (report.figures["hits"], report.figures["baseline_hits"]) == (
        hits,
        baseline_hits,
    )
    assert report.figures["invitation_lists"] == len(result)


def test_recommends_only_unbooked_creators_when_few_remain(spark):
    history = [("big", f"c{index}") for index in range(40)] + [
        ("small", "c0"),
        ("small", "new"),
    ]
    creators_df = make_df(
        spark, "user_id string, content_tags array<string>", [("c0", ["x"]), ("c1", [])]
    )
    orders_df = make_df(spark, "brand_id string, kol_id string", history)
    recommended = collect_sorted_tuples(
        recommendations.recommend(orders_df, creators_df), "brand_id", "kol_id"
    )
    assert [pair for pair in recommended if pair[0] == "big"] == [("big", "new")]
    assert len(recommended) == 11 and not set(recommended) & set(history)


def test_lift_recovers_known_effect_despite_confounding_by_creator_size(spark):
    rng = random.Random(2)
    fetched_at = datetime(2025, 9, 1)
    notes = []
    promotion_rows = []
    for index in range(6000):
        author = rng.choice(["small", "big"])
        likes = {"small": 200, "big": 4000}[author] * rng.lognormvariate(0, 0.7)
        if rng.random() < {"small": 0.1, "big": 0.6}[author]:
            promotion_rows.append((str(index), "2025-08-23 00:00:00", 100.0))
            likes *= 1.5
        notes.append(
            (str(index), fetched_at, index, author, 1_755_792_000_000, round(likes))
        )
    notes.append(("late", fetched_at, -1, "big", 1_755_792_000_000, 1))
    promotion_rows.append(("late", "2025-12-01 00:00:00", 100.0))
    observations_df = promotion_lift.build_note_observations(
        make_df(
            spark,
            "note_id string, fetched_at timestamp_ntz, fetch_id bigint, author_id string, "
            "published_ms bigint, likes bigint",
            notes,
        ),
        make_df(
            spark,
            "note_id string, heat_start_time string, spend double",
            promotion_rows,
        ),
        make_df(
            spark,
            CREATOR_METRICS_SCHEMA,
            [("small", 900, 100, 1.0), ("big", 90_000, 9_000, 1.0)],
        ),
    )
    overall = collect_dicts(
        promotion_lift.estimate_lift(observations_df).where("fans_tier = 'all'")
    )[0]
    assert (
        overall["matched_notes"] == overall["promoted_notes"] == len(promotion_rows) - 1
    )
    assert 1.35 < overall["lift_low"] < 1.5 < overall["lift_high"] < 1.65
    assert overall["extra_likes"] == pytest.approx(overall["likes"] / 3, rel=0.1)


def test_lift_tier_counts_sum_to_total(spark, data_dir):
    result = collect_dicts(promotions.estimate_promotion_lift(spark, data_dir))
    rows_by_tier = {row["fans_tier"]: row for row in result}
    overall = rows_by_tier.pop("all")
    for column in ("promoted_notes", "matched_notes", "control_notes"):
        assert overall[column] == sum(row[column] for row in rows_by_tier.values())
    assert 0 < overall["lift_low"] < overall["lift"] < overall["lift_high"]
