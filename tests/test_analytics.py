import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.support import (
    assert_rows,
    assert_df_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from watchmart.analytics import (
    churn,
    engagement,
    estimates,
    jobs,
    keywords,
    recommendations,
    tastes,
)
from watchmart.analytics.households import link_households
from watchmart.analytics.recommendations import recommend_titles
from watchmart.crosscheck import build_query
from watchmart.models.activity import as_day_masks
from watchmart.models.staging import Staging
from watchmart.sources.ingest import ingest_keyword_mapping
from watchmart.workspace import materialize


def query_exact_rows(data_dir, select_list, query_name, clauses=""):
    return collect_rows(
        run_sql(
            f"SELECT {select_list} FROM ({build_query(query_name)}) {clauses}", data_dir
        )
    )


def expected_split(key):
    return "holdout" if hashlib.md5(key.encode()).hexdigest()[0] in "012" else "train"


def test_weekly_window_spans_months_and_includes_days_before_start_date(spark):
    days = create_df(
        spark,
        "user_id string, day date",
        ("a", date(2022, 2, 23)),
        ("b", date(2022, 3, 2)),
        ("b", None),
    )
    subscribers = create_df(spark, "user_id string", ("b",), ("b",))
    counts = engagement.daily_active_users(
        as_day_masks(days, "user_id", "day"),
        subscribers,
        date(2022, 3, 1),
        date(2022, 3, 4),
    )
    assert_rows(
        counts,
        (date(2022, 3, 1), 0, 0, 1),
        (date(2022, 3, 2), 1, 1, 1),
        (date(2022, 3, 3), 0, 0, 1),
    )


def test_households_link_transitively_but_not_on_placeholders_or_across_id_types(spark):
    contracts = create_df(
        spark,
        "contract string, user_id string, mac string",
        *(("c1", "u2", "aa"), ("c3", "u1", "BB"), ("c4", "u1", None), ("c4", "u3", "")),
        *(
            ("c5", "u4", "null"),
            ("c6", "u5", "null"),
            ("", "u6", "aa"),
            ("", "u7", None),
            ("u4", "aa", "c5"),
        ),
    )
    viewing = create_df(
        spark,
        "contract string, mac_address string",
        ("unowned", "AA"),
        ("unowned", "bb"),
        ("Null", "c5"),
    )
    singletons = [(user, user, 1) for user in ("u4", "u5", "u6", "u7", "aa")]
    households = link_households(contracts, viewing)
    assert_rows(
        households, *((user, "u1", 3) for user in ("u1", "u2", "u3")), *singletons
    )


def test_approx_title_audience_is_within_tolerance(spark, data_dir):
    columns = "content_name, coalesce(report_month::VARCHAR, 'all'), count(*), count(DISTINCT user_id)"
    expected = {
        row[:3]: row[3]
        for row in query_exact_rows(
            data_dir, columns, "view_facts", "GROUP BY 1, ROLLUP (report_month)"
        )
    }
    actual = {
        row[:3]: row[3]
        for row in collect_rows(jobs.approx_title_audience(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - user_count) <= max(0.05 * user_count, 2)
        for key, user_count in expected.items()
    )


def test_audience_sketches_stay_bounded_and_merge_large_overlapping_audiences(spark):
    columns = (
        "'title' AS content_name",
        "id DIV 150000 AS report_month",
        "id % 200000 AS user_id",
    )
    facts = spark.range(300_000).selectExpr(*columns)
    sketches = estimates.build_audience_sketches(facts)
    assert all(
        len(sketch) < 8300 for (sketch,) in collect_rows(sketches.select("audience"))
    )
    actual = dict(
        collect_rows(
            estimates.estimate_title_audience(sketches).select("period", "approx_users")
        )
    )
    assert actual == pytest.approx(
        {"0": 150_000, "1": 150_000, "all": 200_000}, rel=0.05
    )


def test_approx_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    columns = "content_type, list(total_duration ORDER BY total_duration)"
    durations = dict(
        query_exact_rows(
            data_dir,
            columns,
            "classify_content",
            "WHERE total_duration IS NOT NULL GROUP BY 1",
        )
    )
    actual = collect_rows(jobs.approx_duration_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (content_type, p) for content_type in sorted(durations) for p in (50, 90, 99)
    ]
    for content_type, percentile, count, duration in actual:
        min_rank = bisect_left(durations[content_type], duration) + 1
        max_rank = bisect_right(durations[content_type], duration)
        tolerance = 0.001 * count + 1
        assert count == len(durations[content_type])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_every_keyword_gets_a_category_from_the_training_set(spark, data_dir, tmp_path):
    actual = collect_rows(
        jobs.learn_keyword_categories(spark, data_dir, str(tmp_path / "new"))
    )
    labels = dict(
        query_exact_rows(
            data_dir, "*", "keyword_labels", "WHERE normalized_keyword <> ''"
        )
    )
    unlabelled = {
        keyword
        for (keyword,) in query_exact_rows(data_dir, "keyword", "unmapped_keywords")
    }
    expected = [(key, expected_split(key), label) for key, label in labels.items()]
    assert sorted(row[:3] for row in actual) == sorted(
        expected + [(key, "unlabelled", None) for key in unlabelled]
    )
    assert {row[3] for row in actual} <= {
        label for _key, split, label in expected if split == "train"
    }

    ingested = ingest_keyword_mapping(
        spark, str(tmp_path / "new/labels-000001"), str(tmp_path / "bronze")
    )
    assert_rows(
        ingested.select("keyword", "category_std"),
        *((row[0], row[3]) for row in actual if row[0] in unlabelled),
    )


def test_keyword_classifier_meets_holdout_accuracy_threshold(spark, sample_dir):
    holdout = jobs.learn_keyword_categories(spark, sample_dir).where(
        "split = 'holdout'"
    )
    assert (
        holdout.agg(avg(expr("int(known_category = predicted_category)"))).first()[0]
        > 0.8
    )


def test_holdout_keyword_labels_do_not_leak_into_training(spark):
    schema = "keyword string, split string, known_category string"
    unseen_rows = [("blue tango", "holdout", "Secret"), ("blue", "unlabelled", None)]
    train_rows = [
        ("red tango", "train", "Music"),
        ("red car", "train", "Sport"),
        ("fast car", "train", "Sport"),
    ]
    predictions = keywords.predict_categories(
        create_df(spark, schema, *train_rows, *unseen_rows)
    ).where("split <> 'train'")
    assert_rows(
        predictions.select("keyword", "predicted_category"),
        ("blue tango", "Music"),
        ("blue", "Sport"),
    )
    untrained_predictions = keywords.predict_categories(
        create_df(spark, schema, *unseen_rows)
    )
    assert_rows(untrained_predictions.select("predicted_category"), (None,), (None,))


def test_every_june_searcher_gets_a_churn_score(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        "user_id, most_search_m7 IS NULL",
        "search_taste",
        "WHERE most_search_m6 IS NOT NULL",
    )
    scored = jobs.predict_search_churn(spark, data_dir).where(
        "churn_score BETWEEN 0 AND 1"
    )
    assert_rows(
        scored.drop("churn_score"),
        *((user, expected_split(user), churned) for user, churned in expected),
    )


def test_churn_model_meets_holdout_auc_threshold_without_label_leakage(
    spark, sample_root
):
    examples = churn.build_churn_examples(
        Staging.of_folder(spark, str(sample_root / "sf0.1")).searches()
    )
    scored = (
        churn.score_churn(examples)
        .where("split = 'holdout'")
        .toPandas()
        .sort_values("user_id")
    )
    churned_scores, retained_scores = (
        scored.churn_score[scored.churned == label].to_numpy()
        for label in (True, False)
    )
    assert len(scored) > 500
    assert (churned_scores[:, None] > retained_scores).mean() > 0.7

    flipped = examples.withColumn(
        "churned", col("churned") != (col("split") == "holdout")
    )
    rescored = (
        churn.score_churn(flipped)
        .where("split = 'holdout'")
        .toPandas()
        .sort_values("user_id")
    )
    assert list(rescored.churn_score) == list(scored.churn_score)


def test_taste_shares_match_duration_proportions(spark, data_dir):
    duration_rows = query_exact_rows(
        data_dir, "contract, greatest(COLUMNS('duration_'), 0)", "content_stats"
    )
    durations = {contract: np.array(seconds) for contract, *seconds in duration_rows}
    actual = collect_rows(jobs.cluster_viewing_tastes(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        key for key, seconds in durations.items() if seconds.any()
    )
    for contract, *shares, cluster_id in actual:
        assert shares == pytest.approx(durations[contract] / durations[contract].sum())
        assert cluster_id in range(5)


def test_taste_clusters_converge_with_low_inertia(spark, sample_dir):
    clustered = jobs.cluster_viewing_tastes(spark, sample_dir).toPandas()
    points = clustered[tastes.SHARE_COLUMNS].to_numpy()
    cluster_ids = clustered.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert ((points - centroids[cluster_ids]) ** 2).sum() < 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() > 0.99


def test_empty_clusters_are_reseeded(spark):
    schema = "contract int, " + ", ".join(
        f"{name} double" for name in tastes.SHARE_COLUMNS
    )
    shares = create_df(
        spark, schema, *((step, step / 4, 1 - step / 4, 0, 0, 0) for step in range(5))
    )
    assert_df_equal(
        tastes.cluster_tastes(shares).select("cluster_id"),
        shares.selectExpr("contract AS cluster_id"),
    )


def test_clustering_raises_if_not_converged(spark):
    shares = create_df(
        spark,
        ", ".join(f"{name} double" for name in tastes.SHARE_COLUMNS),
        (0.6, 0.4, 0.0, 0.0, 0.0),
    )
    with pytest.raises(RuntimeError, match="not settled"):
        tastes.cluster_tastes(shares, max_passes=1)


def test_recommendations_exclude_seen_titles_and_beat_popularity_baseline(
    spark, sample_dir
):
    views = query_exact_rows(
        sample_dir, "DISTINCT user_id, content_name, report_month = 6", "view_facts"
    )
    june_views = {(user, title) for user, title, is_june in views if is_june}
    seen = defaultdict(set)
    for user, title, is_june in views:
        if not is_june:
            seen[user].add(title)
    viewer_counts = Counter(title for titles in seen.values() for title in titles)
    popular_titles = sorted(
        viewer_counts, key=lambda title: (-viewer_counts[title], title)
    )
    baseline = {
        (user, t)
        for user in seen
        for t in islice((t for t in popular_titles if t not in seen[user]), 10)
    }

    rows = collect_rows(jobs.recommend_titles(spark, sample_dir))
    assert sorted(row[:2] for row in rows) == [
        (user, rank) for user in sorted(seen) for rank in range(1, 11)
    ]
    assert len({(user, title) for user, _, title, _ in rows}) == len(rows)
    assert all(
        title in viewer_counts and title not in seen[user] for user, _, title, _ in rows
    )
    assert all(hit == ((user, title) in june_views) for user, _, title, hit in rows)
    assert sum(hit for *_, hit in rows) >= 1.4 * len(baseline & june_views)


def test_recommends_all_unseen_titles_when_fewer_than_requested(spark):
    views = create_df(
        spark, "user_id string, content_name string", *zip("aaabbcc", "xyzxxyx")
    )
    assert_rows(recommend_titles(views), ("b", 1, "y"), ("b", 2, "z"), ("c", 1, "z"))


def test_recommends_co_viewed_titles_regardless_of_popularity_or_count(spark):
    popular_views = [
        (f"fan {fan}", f"hit {number}") for fan in range(3) for number in range(110)
    ]
    niche_titles = [f"niche {number:02}" for number in range(31)]
    rows = [
        *popular_views,
        *(("expert", title) for title in niche_titles),
        ("novice", niche_titles[0]),
    ]
    recommended = recommend_titles(
        create_df(spark, "user_id string, content_name string", *rows), count=30
    )
    assert_rows(
        recommended.where("user_id = 'novice'"),
        *(("novice", rank, niche_titles[rank]) for rank in range(1, 31)),
    )


def brute_force_recommendations(rows, count):
    seen = defaultdict(set)
    title_weights = Counter()
    pair_weights = Counter()
    for user, title in rows:
        seen[user].add(title)
    for titles in seen.values():
        weight = int(1e6 / len(titles) ** 0.5 + 0.5)
        title_weights.update(dict.fromkeys(titles, weight))
        pair_weights.update(dict.fromkeys(permutations(titles, 2), weight))
    viewer_counts = Counter(title for _, title in set(rows))
    scores = Counter(
        {
            pair: int(weight / (title_weights[pair[0]] + 1e6) * 1e6 + 0.5)
            for pair, weight in pair_weights.items()
        }
    )
    for user, history in seen.items():
        ranked = sorted(
            (-sum(scores[seed, item] for seed in history), -viewer_counts[item], item)
            for item in viewer_counts.keys() - history
        )
        yield from (
            (user, rank, title) for rank, (*_, title) in enumerate(ranked[:count], 1)
        )


def test_recommendations_match_brute_force_with_small_blocks_and_groups(
    spark, monkeypatch, as_if_large
):
    for name, value in {
        "_PAIRS_PER_BLOCK": 500,
        "_VIEWS_PER_GROUP": 300,
        "_FIRST_BAND": 4,
    }.items():
        monkeypatch.setattr(recommendations, name, value)
    samples = np.random.default_rng(0).random((1200, 2))
    rows = [
        (f"user {int(200 * user)}", f"title {int(150**title)}")
        for user, title in samples
    ]
    rows += [
        *(("kiosk", f"title {number}") for number in range(40, 200)),
        (None, "title 7"),
        ("loner", "home video"),
    ]
    recommended = recommend_titles(
        create_df(spark, "user_id string, content_name string", *rows)
    )
    assert_rows(recommended, *brute_force_recommendations(rows, 10))


def test_title_pairs_from_long_history_are_not_broadcast(spark, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    rows = [
        ("guest", "title 000"),
        *(("kiosk", f"title {number:03}") for number in range(300)),
    ]
    recommended = recommend_titles(
        create_df(spark, "user_id string, content_name string", *rows), count=2
    )
    plans.append(get_physical_plan(recommended))
    broadcast_schemas = re.findall(
        r"BroadcastExchange.*?ReadSchema: ([^\n]*)", "\n".join(plans), re.DOTALL
    )
    assert broadcast_schemas and not [
        schema
        for schema in broadcast_schemas
        if "array" in schema or "binary" in schema
    ]
    assert_rows(recommended, ("guest", 1, "title 001"), ("guest", 2, "title 002"))
