"""Model tests that independently measure accuracy on held-out data and check for data leakage."""

import math
import statistics
from collections import Counter
from datetime import timedelta
from operator import itemgetter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import group_by
from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    to_records,
    count_rows_on_disk,
    run_sql,
    tuples,
)
from tillroll.functions.duckdb_sql import CLEAN
from tillroll.models import customers, imputation, merchants, purchases, queries
from tillroll.models.queries import FORECAST_FROM, HELD_OUT_FROM
from tillroll.schemas import CORRUPT_MERCHANT
from tillroll.sources.datasets import SCHEMAS, load


@pytest.fixture
def raw(spark, medium_dir):
    return load(spark, medium_dir, "bronze_transactions")


@pytest.fixture
def known(spark, medium_dir):
    return load(spark, medium_dir, "known_merchants")


@pytest.fixture
def totals(spark, medium_dir):
    return load(spark, medium_dir, "served_totals")


@pytest.fixture
def spent(totals) -> dict[str, dict]:
    """Return each customer's finite, positive totals, keyed by date."""
    valid_rows = [row for row in tuples(totals) if row[2] and 0 < row[2] < math.inf]
    by_customer = group_by(valid_rows, itemgetter(0))
    return {
        customer: {day: total for _, day, total in rows}
        for customer, rows in by_customer.items()
    }


def test_segments_are_compact_and_deterministic(totals, spent):
    segments_df = customers.segment_customers(totals, seed=1)
    rows = to_records(segments_df)
    assert sorted(row["customer_id"] for row in rows) == sorted(spent)
    for row in rows:
        daily_totals = spent[row["customer_id"]]
        weekend_share = statistics.mean(day.weekday() >= 5 for day in daily_totals)
        features = [
            math.log(len(daily_totals)),
            np.log([*daily_totals.values()]).mean(),
            weekend_share,
        ]
        assert [row[name] for name in customers.SEGMENT_FEATURES] == pytest.approx(
            features
        )
    points = np.array(
        [[row[name] for name in customers.SEGMENT_FEATURES] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["segment"] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()

    rerun_df = customers.segment_customers(totals.repartition(5), seed=1)
    assert_same_rows(
        *(df.select("customer_id", "segment") for df in (segments_df, rerun_df))
    )


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 5.0], [5.0, 5.0, 90.0]])
def test_one_segment_per_distinct_profile_when_fewer_than_k(frame, amounts):
    rows = [
        (f"C{index}", FORECAST_FROM, amount) for index, amount in enumerate(amounts)
    ]
    segment_rows = to_records(
        customers.segment_customers(frame(SCHEMAS["served_totals"], rows), seed=1)
    )
    assert len({row["segment"] for row in segment_rows}) == len(set(amounts))


def test_forecast_beats_previous_week_baseline_without_leakage(totals, spent):
    forecasts_df, metrics = customers.forecast_week(totals, FORECAST_FROM)
    assert tuples(forecasts_df.drop("forecast_total")) == [
        (
            customer,
            day,
            daily_totals.get(day, 0),
            daily_totals.get(day - timedelta(7), 0),
        )
        for customer, daily_totals in spent.items()
        if min(daily_totals) < FORECAST_FROM
        for day in (FORECAST_FROM + timedelta(offset) for offset in range(7))
    ]
    log_totals = np.log1p(
        forecasts_df.select(
            "forecast_total", "baseline_total", "actual_total"
        ).toPandas()
    )
    error, baseline_error, _ = np.sqrt(
        (log_totals.sub(log_totals["actual_total"], axis=0) ** 2).mean()
    )
    assert metrics == pytest.approx({"error": error, "baseline_error": baseline_error})
    assert error <= 0.85 * baseline_error

    history_df = totals.where(col("transaction_date") < FORECAST_FROM).repartition(3)
    no_holdout_df = customers.forecast_week(history_df, FORECAST_FROM).predictions
    assert_same_rows(
        no_holdout_df.drop("actual_total"), forecasts_df.drop("actual_total")
    )


def test_churned_customers_rank_high_without_leakage(totals, spent):
    cutoff = HELD_OUT_FROM.date()
    scored_df, metrics = customers.predict_churn(totals, cutoff)
    assert tuples(scored_df.drop("probability")) == [
        (customer, not any(0 <= (day - cutoff).days < 14 for day in daily_totals))
        for customer, daily_totals in spent.items()
        if any(-28 <= (day - cutoff).days < 0 for day in daily_totals)
    ]
    churned, retained = (
        np.array([row["probability"] for row in to_records(scored_df.where(condition))])
        for condition in ("lapsed", "NOT lapsed")
    )
    assert metrics["auc"] == pytest.approx(
        (np.sign(churned[:, None] - retained).mean() + 1) / 2
    )
    assert metrics["auc"] >= 0.75

    no_holdout_result = customers.predict_churn(
        totals.where(col("transaction_date") < cutoff), cutoff
    )
    assert_same_rows(
        no_holdout_result.predictions.drop("lapsed"), scored_df.drop("lapsed")
    )


def test_merchant_imputation_beats_most_frequent_baseline_without_leakage(raw, known):
    predictions_df, metrics = imputation.impute_merchants(raw, known, HELD_OUT_FROM)
    labels = dict(tuples(raw.select("seq", "merchant")))
    test_rows = to_records(predictions_df.where("row_role = 'test'"))
    accuracy = statistics.mean(
        row["predicted_merchant"] == labels[row["seq"]] for row in test_rows
    )
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= 3 * metrics["baseline_accuracy"] > 0

    names = [row["merchant"] for row in to_records(known)]
    is_test_label = (col("landed_at") >= HELD_OUT_FROM) & col("merchant").isin(names)
    masked_df = raw.withColumn(
        "merchant", when(is_test_label, names[0]).otherwise(col("merchant"))
    )
    masked_result = imputation.impute_merchants(
        masked_df.repartition(3), known, HELD_OUT_FROM
    )
    assert_same_rows(masked_result.predictions, predictions_df)


def test_imputation_scores_each_purchase_in_one_row_regardless_of_history_size(frame):
    train_time = HELD_OUT_FROM - timedelta(days=1)
    test_time = HELD_OUT_FROM
    shops = [
        (f"SHOP_{category}", f"kind {category}", 3.0**category)
        for category in range(10)
    ]
    transactions = [(train_time, "C1", amount, shop) for shop, _, amount in shops] * 3
    transactions += [
        (test_time, customer, amount, None)
        for customer in ("C1", "C2", None)
        for *_, amount in shops
    ]
    rows = [
        (seq, 1, 1, landed_at, f"T{seq}", customer, amount, None, shop)
        for seq, (landed_at, customer, amount, shop) in enumerate(transactions)
    ]
    raw_df = frame(SCHEMAS["bronze_transactions"], rows)
    merchants_df = frame(SCHEMAS["known_merchants"], [shop[:2] for shop in shops])
    plans = []
    original_materialize = imputation.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    with mock.patch.object(imputation, "materialize", materialize_spy):
        predictions_df = imputation.impute_merchants(
            raw_df, merchants_df, HELD_OUT_FROM
        ).predictions
    # A purchase context has weight 35 for its own category and 5 for the other nine. C1 has 3 visits
    # to each; all customers have prior 0.2 and evidence 10: 3.2 * 35 / (3 * 80 + 10) and 0.2 * 35 / 10.
    expected = [
        (shop, confidence) for confidence in (0.448, 0.7, 0.7) for shop, *_ in shops
    ]
    assert [row[2:] for row in tuples(predictions_df)] == expected
    assert not [
        line
        for line in plans[-1].splitlines()
        if "Aggregate" in line and "seq#" in line
    ]


def test_recommends_top_unvisited_merchants_and_beats_popularity_baseline(raw, known):
    visits_df = raw.dropna(subset="customer_id").join(known, "merchant")
    train_visits, test_visits = (
        set(tuples(visits_df.where(period).select("customer_id", "merchant")))
        for period in (
            col("landed_at") < HELD_OUT_FROM,
            col("landed_at") >= HELD_OUT_FROM,
        )
    )
    customer_ids = sorted({customer for customer, _ in train_visits})
    names = sorted(row["merchant"] for row in to_records(known))
    visited = np.array(
        [
            [(customer, name) in train_visits for name in names]
            for customer in customer_ids
        ],
        float,
    )
    popularity = visited.sum(axis=0)
    scores = visited @ np.rint(
        1e9
        * (visited.T @ visited)
        / np.maximum(np.outer(popularity, popularity) ** 0.5, 1)
    )

    def recommend_top_three(score_matrix: np.ndarray) -> list[tuple]:
        top_indices = np.lexsort(
            (np.broadcast_to(-popularity, score_matrix.shape), -score_matrix, visited)
        )[:, :3]
        return [
            (customer, rank, names[index], (customer, names[index]) in test_visits)
            for customer, indices in zip(customer_ids, top_indices)
            for rank, index in enumerate(indices, start=1)
            if (customer, names[index]) not in train_visits
        ]

    expected = recommend_top_three(scores)
    baseline = recommend_top_three(scores * 0)
    hits, baseline_hits = (
        sum(row[-1] for row in rows) for rows in (expected, baseline)
    )
    assert hits >= 1.5 * baseline_hits
    for tile_width in (256, 16):
        result = merchants.recommend(raw, known, HELD_OUT_FROM, tile_width=tile_width)
        assert tuples(result.predictions) == expected
        assert result.metrics == {"hits": hits, "baseline_hits": baseline_hits}


def test_detects_inflated_amounts_without_label_leakage(spark, medium_dir, raw):
    reviews_df = load(spark, medium_dir, "amount_reviews")
    scored_df, metrics = purchases.score_inflated_amounts(
        raw, reviews_df, HELD_OUT_FROM
    )
    splits = group_by(
        to_records(scored_df.join(reviews_df, "seq")), itemgetter("row_role")
    )
    base_rate = statistics.mean(row["inflated"] for row in splits["train"])
    error = statistics.mean(
        (row["probability"] - row["inflated"]) ** 2 for row in splits["test"]
    )
    baseline_error = statistics.mean(
        (base_rate - row["inflated"]) ** 2 for row in splits["test"]
    )
    assert metrics == pytest.approx({"error": error, "baseline_error": baseline_error})
    assert error <= 0.35 * baseline_error

    train_reviews_df = reviews_df.where(col("reviewed_at") < HELD_OUT_FROM)
    no_holdout_df = purchases.score_inflated_amounts(
        raw, train_reviews_df, HELD_OUT_FROM
    ).predictions
    assert_same_rows(no_holdout_df.drop("row_role"), scored_df.drop("row_role"))


def test_anomaly_scores_rank_inflated_amounts_high_without_labels(spark, medium_dir):
    ranked_df = queries.transaction_anomaly_scores(spark, medium_dir)
    reviews_df = load(spark, medium_dir, "amount_reviews")
    inflated_rows = to_records(ranked_df.join(reviews_df, "seq").where("inflated"))
    rank_cutoff = 0.03 * ranked_df.count()
    assert (
        statistics.mean(row["anomaly_rank"] <= rank_cutoff for row in inflated_rows)
        >= 0.85
    )
    assert (
        statistics.mean(row["main_reason"] == "amount" for row in inflated_rows) >= 0.85
    )


def test_all_edge_case_purchases_are_ranked_by_anomaly_score(spark, awkward_dir):
    ranked_df = queries.transaction_anomaly_scores(spark, awkward_dir)
    assert_same_rows(
        ranked_df.select("seq"), run_sql(awkward_dir, f"SELECT seq FROM {CLEAN}")
    )
    ranks, scores = zip(*tuples(ranked_df.select("anomaly_rank", "anomaly_score")))
    assert list(ranks) == list(range(1, len(ranks) + 1))
    assert list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (queries.customer_segments, "segment", 4),
        (queries.forecast_customer_spend, "forecast_total", 1e308),
        (queries.predict_customer_lapse, "probability", 1),
        (queries.detect_inflated_amounts, "probability", 1),
    ],
)
def test_edge_case_predictions_are_in_range(spark, awkward_dir, query, column, highest):
    values = [row[column] for row in to_records(query(spark, awkward_dir))]
    assert values
    assert all(math.isfinite(value) and 0 <= value <= highest for value in values)


def test_imputes_known_merchant_for_every_null_or_corrupt_merchant(spark, awkward_dir):
    names = {
        row["merchant"]
        for row in to_records(load(spark, awkward_dir, "known_merchants"))
    }
    raw_rows = to_records(load(spark, awkward_dir, "bronze_transactions"))
    invalid_seqs = [
        row["seq"] for row in raw_rows if row["merchant"] in (None, CORRUPT_MERCHANT)
    ]
    predictions = tuples(queries.impute_invalid_merchants(spark, awkward_dir))
    assert [seq for seq, role, _, _ in predictions if role == "imputed"] == sorted(
        invalid_seqs
    )
    assert all(
        name in names and 0 <= confidence <= 1 for _, _, name, confidence in predictions
    )


def test_recommendation_count_is_capped_by_unvisited_merchants(spark, awkward_dir):
    visited_count_sql = """
        SELECT customer_id, count(DISTINCT merchant) AS used
        FROM bronze_transactions JOIN known_merchants USING (merchant)
        WHERE customer_id IS NOT NULL AND landed_at < '2024-03-18' GROUP BY 1"""
    merchant_count = load(spark, awkward_dir, "known_merchants").count()
    rows = run_sql(awkward_dir, visited_count_sql).to_pylist()
    expected = Counter(
        {row["customer_id"]: min(3, merchant_count - row["used"]) for row in rows}
    )
    recommendations = to_records(queries.recommend_merchants(spark, awkward_dir))
    assert Counter(row["customer_id"] for row in recommendations) == expected


def test_anomaly_scoring_leaves_one_copy_of_rows_in_scratch_space(
    spark, raw, known, tmp_path
):
    with mock.patch(
        "tillroll.sources.scratch.shared_folder", return_value=str(tmp_path)
    ):
        scored_count = purchases.score_anomalies(raw, known).count()
    assert scored_count <= count_rows_on_disk(tmp_path) < 1.01 * scored_count
