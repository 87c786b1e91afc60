"""Tests that ML models beat simple baselines on held-out data and have no target leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_reference_sql, collect_rows
from tillworks.jobs import all_jobs
from tillworks.learning import demand, loyalty, order_lines, recommendations, visits
from tillworks.models.shop import SourceShopModels
from tillworks.period import DEFAULT_PERIOD, utc_instant

NEW_YEAR = date(2025, 1, 1)
APRIL = date(2025, 4, 1)
JUNE = date(2025, 6, 2)
MODELS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__.startswith("tillworks.learning")
}


@pytest.fixture(scope="module")
def sales(large):
    return run_reference_sql("sales_in_context", large).to_pandas()


@pytest.fixture(scope="module")
def shop(spark, messy):
    return SourceShopModels(spark, messy, DEFAULT_PERIOD)


def auc(labels, scores):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores, float)).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def predict_group_means(train_pdf, test_pdf, group, label_col):
    """Return baseline predictions: the mean training label of each test row's group."""
    labels = train_pdf[label_col].astype(float)
    means = labels.groupby(train_pdf[group].fillna("none")).mean()
    return test_pdf[group].fillna("none").map(means).fillna(labels.mean())


def replace_values_from_date(df, date_col, start_date, **replacements):
    """Replace the given columns' values in rows dated on or after `start_date`."""
    should_replace = F.col(date_col) >= start_date
    return df.withColumns(
        {
            name: F.when(should_replace, value).otherwise(F.col(name))
            for name, value in replacements.items()
        }
    )


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert MODELS[name](spark, empty).collect() == []


def test_return_risk_beats_category_rate_baseline(spark, large, sales):
    lines_pdf = sales[sales.is_cancelled.eq(False)]
    train_pdf = lines_pdf[lines_pdf.order_date < NEW_YEAR]
    test_pdf = lines_pdf[lines_pdf.order_date >= NEW_YEAR]
    baseline = predict_group_means(train_pdf, test_pdf, "category", "is_returned")

    scored_pdf = order_lines.return_risk_model(spark, large).toArrow().to_pandas()

    assert (len(scored_pdf), scored_pdf.is_returned.sum()) == (
        len(test_pdf),
        test_pdf.is_returned.sum(),
    )
    assert auc(scored_pdf.is_returned, scored_pdf.return_probability) > auc(
        test_pdf.is_returned, baseline
    )
    assert scored_pdf.return_probability.mean() == pytest.approx(
        train_pdf.is_returned.mean(), abs=0.02
    )


def test_delivery_days_model_beats_country_mean_baseline(spark, large, sales):
    train_pdf = sales[sales.order_date < NEW_YEAR]
    test_pdf = sales[sales.order_date >= NEW_YEAR]
    baseline_error = (
        predict_group_means(train_pdf, test_pdf, "country", "days_to_deliver")
        - test_pdf.days_to_deliver
    )

    scored_pdf = order_lines.delivery_days_model(spark, large).toArrow().to_pandas()

    assert len(scored_pdf) == len(test_pdf)
    assert (
        scored_pdf.predicted_days - scored_pdf.days_to_deliver
    ).abs().mean() < baseline_error.abs().mean()


def test_session_purchase_model_beats_channel_rate_baseline(spark, large):
    sessions_pdf = run_reference_sql("fct_sessions", large).to_pandas()
    is_train = sessions_pdf.started_at < utc_instant(NEW_YEAR)
    baseline = predict_group_means(
        sessions_pdf[is_train],
        sessions_pdf[~is_train],
        "traffic_source",
        "has_purchase",
    )

    scored_pdf = visits.session_purchase_model(spark, large).toArrow().to_pandas()

    assert sorted(scored_pdf.session_id) == sorted(sessions_pdf[~is_train].session_id)
    assert auc(scored_pdf.has_purchase, scored_pdf.purchase_probability) > auc(
        sessions_pdf[~is_train].has_purchase, baseline
    )
    assert scored_pdf.purchase_probability.mean() == pytest.approx(
        sessions_pdf[is_train].has_purchase.mean(), abs=0.02
    )


def test_repeat_purchase_model_beats_order_count_baseline(spark, large, sales):
    order_counts = (
        sales[sales.order_date < APRIL].groupby("customer_id").order_id.nunique()
    )
    ordered_again = order_counts.index.isin(
        sales[sales.order_date.between(APRIL, date(2025, 6, 29))].customer_id
    )

    scored_pdf = (
        loyalty.repeat_purchase_model(spark, large)
        .orderBy("customer_id")
        .toArrow()
        .to_pandas()
    )

    assert list(scored_pdf.customer_id) == list(order_counts.index)
    assert list(scored_pdf.ordered_again) == list(ordered_again)
    assert auc(ordered_again, scored_pdf.repeat_probability) > auc(
        ordered_again, order_counts
    )


def make_synthetic_order_lines(spark, num_groups, rows_per_group, label_fn):
    """Generate order lines whose group sets category and country; return equal pandas train/test splits and Spark model args."""
    rng = np.random.default_rng(0)
    group = np.tile(np.arange(num_groups), 2 * rows_per_group)
    lines_pdf = pd.DataFrame(
        {
            "order_item_id": np.arange(len(group)),
            "order_id": 1,
            "sale_price": 10.0,
            "group": group,
        }
    )
    lines_pdf = lines_pdf.assign(
        is_cancelled=False,
        customer_id=group,
        product_id=5 * group + rng.integers(5, size=len(group)),
    )
    lines_pdf = lines_pdf.assign(
        order_date=np.repeat([date(2024, 6, 1), NEW_YEAR], len(group) // 2),
        **label_fn(rng, group)
    )
    products_df = spark.range(5 * num_groups).selectExpr(
        "id product_id", "id div 5 category", "id % 5 distribution_center_id"
    )
    customers_df = spark.range(num_groups).selectExpr(
        "id customer_id", "string(id) country", "30 age"
    )
    train_pdf = lines_pdf[lines_pdf.order_date < NEW_YEAR]
    test_pdf = lines_pdf[lines_pdf.order_date >= NEW_YEAR]
    return (
        train_pdf,
        test_pdf,
        (
            spark.createDataFrame(pa.table(lines_pdf)),
            products_df,
            customers_df,
            NEW_YEAR,
        ),
    )


def chances_by_group(rng, group):
    return {
        "is_returned": rng.random(len(group)) < rng.beta(1, 3, group.max() + 1)[group]
    }


def test_return_risk_handles_high_cardinality_categories(spark):
    train_pdf, test_pdf, model_args = make_synthetic_order_lines(
        spark, 2000, 12, chances_by_group
    )
    baseline_auc = auc(
        test_pdf.is_returned,
        predict_group_means(train_pdf, test_pdf, "group", "is_returned"),
    )

    scored_pdf = order_lines.score_return_risk(*model_args).toArrow().to_pandas()

    assert (
        auc(scored_pdf.is_returned, scored_pdf.return_probability)
        >= baseline_auc - 0.01
    )
    assert scored_pdf.return_probability.mean() == pytest.approx(
        train_pdf.is_returned.mean(), abs=0.02
    )


def test_return_risk_predicts_base_rate_for_constant_features(spark):
    train_pdf, _, model_args = make_synthetic_order_lines(
        spark, 1, 40, lambda _, group: {"is_returned": np.arange(len(group)) % 4 < 1}
    )

    probabilities = [
        row.return_probability
        for row in order_lines.score_return_risk(*model_args).collect()
    ]

    assert probabilities == pytest.approx([train_pdf.is_returned.mean()] * 40, abs=1e-4)


def test_session_purchase_model_handles_high_cardinality_channels_and_ignores_noise(
    spark,
):
    train_pdf, test_pdf, (lines_df, *_) = make_synthetic_order_lines(
        spark, 2000, 12, chances_by_group
    )
    baseline_auc = auc(
        test_pdf.is_returned,
        predict_group_means(train_pdf, test_pdf, "group", "is_returned"),
    )
    sessions_df = lines_df.selectExpr(
        "string(order_item_id) session_id",
        "timestamp_seconds(unix_date(order_date) * 86400L) started_at",
        "is_returned has_purchase",
        "string(`group`) traffic_source",
        "string(hash(order_item_id) % 3000) browser",
        "'/' landing_uri",
    )

    scored_pdf = visits.score_sessions(sessions_df, NEW_YEAR).toArrow().to_pandas()

    assert (
        auc(scored_pdf.has_purchase, scored_pdf.purchase_probability)
        >= baseline_auc - 0.01
    )
    assert scored_pdf.purchase_probability.mean() == pytest.approx(
        train_pdf.is_returned.mean(), abs=0.02
    )


@pytest.mark.parametrize(("countries", "rows_each"), [(8, 100), (2000, 6)])
def test_delivery_days_model_is_no_worse_than_baseline_without_distribution_center_effect(
    spark, countries, rows_each
):
    def generate_delivery_days(rng, group):
        return {
            "days_to_deliver": rng.integers(2, 20, countries)[group]
            + rng.integers(3, size=len(group))
        }

    train_pdf, test_pdf, model_args = make_synthetic_order_lines(
        spark, countries, rows_each, generate_delivery_days
    )
    baseline_error = (
        predict_group_means(train_pdf, test_pdf, "group", "days_to_deliver")
        - test_pdf.days_to_deliver
    )

    scored_pdf = order_lines.predict_delivery_days(*model_args).toArrow().to_pandas()

    assert (
        scored_pdf.predicted_days - scored_pdf.days_to_deliver
    ).abs().mean() <= baseline_error.abs().mean() + 1e-12


@pytest.mark.parametrize(
    "score", [order_lines.score_return_risk, order_lines.predict_delivery_days]
)
def test_order_line_predictions_have_no_target_leakage(shop, score):
    altered_df = replace_values_from_date(
        shop.fact,
        "order_date",
        NEW_YEAR,
        is_returned=True,
        days_to_ship=50,
        days_to_deliver=99,
    )
    before, after = (
        collect_rows(
            score(fact_df, shop.products, shop.customers, NEW_YEAR).drop(
                "is_returned", "days_to_deliver"
            )
        )
        for fact_df in (shop.fact, altered_df)
    )

    assert all(list(row.values())[-1] >= 0 for row in before)
    assert_same_rows(after, before)


def test_session_predictions_have_no_target_leakage(shop):
    altered_df = replace_values_from_date(
        shop.sessions,
        "started_at",
        utc_instant(NEW_YEAR),
        has_purchase=True,
        event_count=99,
    )

    assert_same_rows(
        *(
            visits.score_sessions(df, NEW_YEAR).drop("has_purchase")
            for df in (altered_df, shop.sessions)
        )
    )


def test_future_orders_do_not_leak_into_repeat_probability(shop):
    fact_dfs = shop.fact, shop.fact.where(F.col("order_date") < APRIL)

    assert_same_rows(
        *(
            loyalty.score_repeat_purchase(df, shop.customers, APRIL).drop(
                "ordered_again"
            )
            for df in fact_dfs
        )
    )


def test_future_orders_do_not_leak_into_forecast(shop):
    fact_dfs = shop.fact, shop.fact.where(F.col("order_date") < JUNE)

    assert_same_rows(
        *(
            demand.forecast_demand(df, shop.products, JUNE).drop("actual_items")
            for df in fact_dfs
        )
    )


@pytest.mark.parametrize(
    ("scored_from", "chance"), [(date(2024, 1, 1), 0.0), (NEW_YEAR, 1.0)]
)
def test_empty_or_single_class_training_set_gives_constant_prediction(
    shop, scored_from, chance
):
    all_returned_df = shop.fact.withColumn("is_returned", F.lit(True))
    scored_df = order_lines.score_return_risk(
        all_returned_df, shop.products, shop.customers, scored_from
    )

    assert {row.return_probability for row in scored_df.collect()} == {chance}


def test_segments_are_compact_and_ordered_by_spend(spark, large, sales):
    segments_pdf = (
        loyalty.customer_segments(spark, large)
        .orderBy("customer_id")
        .toArrow()
        .to_pandas()
    )
    features = np.column_stack(
        [
            segments_pdf.recency_days,
            np.log(segments_pdf.order_count),
            np.log1p(segments_pdf.gross_revenue.clip(0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    sales_by_customer = sales.groupby("customer_id")

    assert list(segments_pdf.order_count) == list(sales_by_customer.order_id.nunique())
    assert list(segments_pdf.gross_revenue) == pytest.approx(
        list(sales_by_customer.sale_price.sum())
    )
    assert list(segments_pdf.recency_days) == [
        (DEFAULT_PERIOD.today - day).days for day in sales_by_customer.order_date.max()
    ]
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.97
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() < 0.35 * (
        features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


def test_fewer_customers_than_segments(spark, small):
    assert sorted(
        row.segment for row in loyalty.customer_segments(spark, small).collect()
    ) == [0, 1, 2]


def test_single_customer_produces_single_segment(shop):
    segments_df = loyalty.segment_customers(
        shop.fact.where("customer_id = 1"), DEFAULT_PERIOD.today
    )

    assert [row.segment for row in segments_df.collect()] == [0]


def test_forecast_error_is_within_tolerance_of_eight_week_mean_baseline(
    spark, large, sales
):
    def count_items_sold(category, start_date, weeks):
        order_dates = sales.order_date[sales.category == category]
        return order_dates.between(
            start_date, start_date + timedelta(weeks=weeks), inclusive="left"
        ).sum()

    forecast = demand.category_demand_forecast(spark, large).collect()
    baseline_error = sum(
        abs(
            count_items_sold(row.category, JUNE - timedelta(weeks=8), 8) / 8
            - row.actual_items
        )
        for row in forecast
    )

    assert len(forecast) == 4 * sales.category.nunique()
    assert all(
        row.actual_items == count_items_sold(row.category, row.week_start, 1)
        for row in forecast
    )
    assert (
        sum(abs(row.forecast_items - row.actual_items) for row in forecast)
        <= 1.25 * baseline_error
    )


def test_recommendations_beat_popularity_baseline(spark, large, sales):
    def get_purchase_pairs(lines_pdf):
        return set(
            lines_pdf[["customer_id", "product_id"]]
            .dropna()
            .itertuples(index=False, name=None)
        )

    train_pairs = get_purchase_pairs(sales[sales.order_date < NEW_YEAR])
    test_pairs = get_purchase_pairs(sales[sales.order_date >= NEW_YEAR])
    buyer_counts = Counter(product for _, product in train_pairs)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, product)
        for customer in {customer for customer, _ in train_pairs}
        for product in islice(
            (
                candidate
                for candidate in best_sellers
                if (customer, candidate) not in train_pairs
            ),
            10,
        )
    }

    recommended_pairs = set(
        recommendations.product_recommendations(spark, large)
        .select("customer_id", "product_id")
        .collect()
    )

    assert len(recommended_pairs) == len(baseline_pairs)
    assert not recommended_pairs & train_pairs
    assert len(recommended_pairs & test_pairs) > len(baseline_pairs & test_pairs)


def test_recommendations_match_brute_force_scoring(shop, messy, many_partitions):
    products_by_customer = defaultdict(set)
    category_by_product = {}
    for sale in collect_rows(run_reference_sql("sales_in_context", messy)):
        if sale["customer_id"] is not None and sale["product_id"] is not None:
            products_by_customer[sale["customer_id"]].add(sale["product_id"])
            category_by_product[sale["product_id"]] = sale["category"]
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    category_totals = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )
    prior_weight = recommendations.PRIOR_PURCHASES / buyer_counts.total()
    expected = []
    for customer, products in products_by_customer.items():
        customer_category_counts = Counter(
            category_by_product[product] for product in products
        )
        weights = {
            category: customer_category_counts[category] / total + prior_weight
            for category, total in category_totals.items()
        }
        ranked = sorted(
            (-weights[category_by_product[product]] * buyer_counts[product], product)
            for product in buyer_counts.keys() - products
        )
        expected += [
            {
                "customer_id": customer,
                "pick_rank": rank,
                "product_id": product,
                "score": -score,
            }
            for rank, (score, product) in enumerate(ranked[:10], start=1)
        ]

    assert_same_rows(recommendations.recommend(shop.fact, shop.products), expected)
