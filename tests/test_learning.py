"""Tests for the ML models: holdout accuracy, data leakage, and edge-case or empty input."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.learning.delivery import delivery_days_model, late_delivery_model
from orderloom.learning.demand import category_demand_forecast
from orderloom.learning.freight import freight_cost_model
from orderloom.learning.recommendations import product_recommendations, recommend
from orderloom.learning.reviews import low_review_model
from orderloom.learning.segments import MEASURES, customer_segments
from orderloom.learning.topics import group_similar_topics, review_complaint_topics
from orderloom.networks.copurchase import product_communities
from orderloom.session import create_small_df
from tests.support import (
    assert_df_equal,
    run_reference_query,
    file_name,
    row,
    settings,
    collect_sorted,
    connect_with_models,
)

MODELS = (
    "stg_orders",
    "stg_order_items",
    "stg_customers",
    "stg_products",
    "stg_reviews",
)
DELIVERY_DAYS_SQL = (
    "date_sub('microsecond', purchased_at, delivered_customer_at) / 86400e6"
)
DELIVERED_ORDERS_SQL = (
    f"FROM stg_orders WHERE is_delivered AND {DELIVERY_DAYS_SQL} IS NOT NULL"
)
# Maps each prediction job to the SQL for its expected rows and an upper bound on its predictions.
PREDICTIONS = {
    delivery_days_model: (
        f"SELECT order_id, {DELIVERY_DAYS_SQL} AS actual_days {DELIVERED_ORDERS_SQL} AND purchased_at >= '2025-07-01'",
        1e9,
    ),
    late_delivery_model: (
        f"""SELECT order_id, delivered_customer_at > estimated_delivery_at AS is_late {DELIVERED_ORDERS_SQL}
            AND is_late IS NOT NULL AND purchased_at >= '2025-07-01'""",
        1,
    ),
    low_review_model: (
        """SELECT review_id, review_score <= 2 AS is_low FROM stg_reviews
           WHERE review_score BETWEEN 1 AND 5 AND comment_message != ''
               AND created_at >= '2025-07-01'""",
        1,
    ),
    category_demand_forecast: (
        """SELECT category_name, DATE '2025-09-01' + 7 * week::INT AS week_start,
               count(*) FILTER (date_trunc('week', purchased_at) = week_start) AS actual_items
           FROM (SELECT *, unnest(range(8)) AS week FROM stg_order_items)
           JOIN stg_orders USING (order_id) JOIN stg_products USING (product_id)
           WHERE category_name IS NOT NULL
           GROUP BY category_name, week_start HAVING min(purchased_at) < '2025-09-01'""",
        1e9,
    ),
}


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def compute_roc_auc(predictions_df):
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    _, labels, scores = (column for _, column in predictions_df.toPandas().items())
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


@pytest.mark.parametrize("data", ["messy", "empty", "untrained"])
@pytest.mark.parametrize("job", PREDICTIONS, ids=lambda job: job.__name__)
def test_every_row_gets_a_prediction(spark, folders, deliver, job, data):
    folder = folders.get(data) or deliver(
        orders=[
            row(
                "o",
                None,
                "delivered",
                "2025-08-01",
                None,
                None,
                "2025-08-09",
                "2025-08-05",
            )
        ],
        reviews=[row("r", "o", 1, None, "?!", "2025-08-10")],
    )
    sql, upper_bound = PREDICTIONS[job]
    predictions_df = job(spark, folder)
    expected = connect_with_models(folder, *MODELS).sql(sql).to_arrow_table()
    assert_df_equal(predictions_df.drop(predictions_df.columns[-1]), expected)
    assert all(
        0 <= values[-1] <= upper_bound for values in collect_sorted(predictions_df)
    )


def test_late_delivery_and_low_review_models_meet_auc_thresholds(spark, large):
    assert compute_roc_auc(late_delivery_model(spark, large)) >= 0.7
    assert compute_roc_auc(low_review_model(spark, large)) >= 0.9


def test_delivery_days_model_beats_median_baseline(spark, folders):
    median_sql = f"SELECT median({DELIVERY_DAYS_SQL}) {DELIVERED_ORDERS_SQL} AND purchased_at < '2025-07-01'"
    [(median,)] = (
        connect_with_models(folders["sample"], "stg_orders").sql(median_sql).fetchall()
    )
    result = delivery_days_model(spark, folders["sample"]).toPandas()
    mae = (result.actual_days - result.predicted_days).abs().mean()
    assert mae <= 0.85 * (result.actual_days - median).abs().mean()


@pytest.mark.parametrize("job", [delivery_days_model, late_delivery_model])
def test_post_purchase_data_does_not_leak_into_predictions(spark, deliver, job):
    def predict(delivered_at):
        training_orders = (
            row(
                str(n),
                "c",
                "delivered",
                "2025-01-01",
                None,
                None,
                f"2025-01-{n}",
                "2025-01-15",
            )
            for n in range(10, 25)
        )
        holdout_order = row(
            "new", "c", "delivered", "2025-08-01", *[delivered_at] * 3, "2025-08-15"
        )
        return job(spark, deliver(orders=[*training_orders, holdout_order])).first()[-1]

    assert predict("2025-08-02") == pytest.approx(predict("2025-12-24"))


def test_forecast_beats_historical_mean_baseline(spark, large):
    weekly_means = connect_with_models(large, *MODELS).sql(
        """SELECT category_name, count(*) * 7
               / (DATE '2025-09-01' - date_trunc('week', min(min(purchased_at)) OVER ())::DATE)
           FROM stg_order_items JOIN stg_orders USING (order_id)
           JOIN stg_products USING (product_id)
           WHERE purchased_at < '2025-09-01' GROUP BY category_name"""
    )
    result = category_demand_forecast(spark, large).toPandas()
    baseline = result.category_name.map(dict(weekly_means.fetchall()))
    total_abs_error = (result.actual_items - result.forecast_items).abs().sum()
    assert total_abs_error <= 0.85 * (result.actual_items - baseline).abs().sum()


def test_forecast_error_is_stable_when_one_order_has_a_third_of_items(
    spark, large, tmp_path
):
    for table in ("orders", "products"):
        (tmp_path / file_name(table)).symlink_to(f"{large}/{file_name(table)}")
    order_id_sql = (
        "SELECT min(order_id) FROM stg_orders WHERE purchased_at::DATE = '2025-08-12'"
    )
    [(order_id,)] = (
        connect_with_models(large, "stg_orders").sql(order_id_sql).fetchall()
    )
    items_df = spark.read.parquet(f"{large}/{file_name('order_items')}")
    bulk_order_cols = {
        "order_id": lit(order_id),
        "order_item_id": F.hash("order_id", "order_item_id"),
    }
    skewed_df = items_df.union(
        items_df.sample(0.5, seed=0).withColumns(bulk_order_cols)
    )
    skewed_df.write.parquet(str(tmp_path / file_name("order_items")))

    total_abs_error = F.sum(F.abs(col("actual_items") - col("forecast_items")))
    baseline_error, skewed_error = (
        category_demand_forecast(spark, str(folder)).agg(total_abs_error).first()[0]
        for folder in (large, tmp_path)
    )
    assert skewed_error == pytest.approx(baseline_error, rel=0.01)


def test_forecast_is_robust_to_bulk_order_outlier(spark, deliver):
    days = [str(date(2025, 8, 28) - timedelta(weeks=n)) for n in range(20)]
    items = [row(day, n, "steady") for day in days for n in range(10)]
    items += [row(days[2], n, "bulk") for n in range(10, 5000)]
    folder = deliver(
        orders=[row(day, None, None, day) for day in days],
        products=[row(name, name) for name in ("steady", "bulk")],
        order_items=items,
    )
    for category, _, _, forecast in collect_sorted(
        category_demand_forecast(spark, folder)
    ):
        assert forecast == pytest.approx(10 if category == "steady" else 0, abs=1)


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_freight_coefficients_match_least_squares(spark, folders, data):
    samples_by_state = connect_with_models(folders[data], *MODELS).sql(
        """SELECT state, list([1, weight_g / 1000, price, freight_value]::DOUBLE[])
           FROM stg_order_items JOIN stg_orders USING (order_id)
           JOIN stg_customers USING (customer_id) JOIN stg_products USING (product_id)
           WHERE weight_g + price + freight_value IS NOT NULL
           GROUP BY state HAVING count(*) >= 30"""
    )
    expected = {}
    for state, samples in samples_by_state.fetchall():
        samples = np.array(samples)
        coefficients, (rss,), *_ = np.linalg.lstsq(samples[:, :3], samples[:, 3])
        expected[state] = pytest.approx(
            [len(samples), *coefficients, math.sqrt(rss / len(samples))]
        )
    actual = collect_sorted(freight_cost_model(spark, folders[data]))
    assert {state: fit_stats for state, *fit_stats in actual} == expected


def test_freight_model_skips_state_with_collinear_price_and_weight(spark, deliver):
    price_fns = {"tied": lambda n: n / 10, "free": lambda n: n % 7}
    folder = deliver(
        customers=[row(state, customer_state=state) for state in price_fns],
        orders=[row(state, state) for state in price_fns],
        products=[
            row(str(n), product_weight_g=999_999_000_000 + 300 * n) for n in range(200)
        ],
        order_items=[
            row(
                state,
                n,
                str(n),
                price=price_fn(n),
                freight_value=3 + 2 * price_fn(n) // 1,
            )
            for state, price_fn in price_fns.items()
            for n in range(200)
        ],
    )
    assert collect_sorted(freight_cost_model(spark, folder)) == [
        ("free", 200, 3.0, 0.0, 2.0, 0.0)
    ]


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_segments_cluster_customers_by_rfm(spark, folders, data):
    result = customer_segments(spark, folders[data])
    assert_df_equal(
        result.drop("segment"),
        run_reference_query("customer_rfm", folders[data]).select(range(4)),
    )
    result = result.toPandas()
    assert set(result.segment) <= set(range(5))
    if data == "sample":
        features = np.log1p(result[list(MEASURES)].astype(float).clip(lower=0))
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(result.segment).mean()
        distances = pd.DataFrame(
            {s: ((features - centroids.loc[s]) ** 2).sum(axis=1) for s in range(5)}
        )
        assert (distances.idxmin(axis=1) == result.segment).mean() >= 0.95
        assert (
            distances.to_numpy()[result.index, result.segment].sum()
            <= 0.4 * features.size
        )


def test_recommendations_find_held_out_purchases(spark):
    rng = random.Random(0)
    preferences = {
        str(b): [f"{b % 8}-{p}" for p in rng.sample(range(12), 5)] for b in range(400)
    }
    purchases = [
        (buyer, product)
        for buyer, products in preferences.items()
        for product in products[1:]
    ]
    purchases = create_small_df(
        spark, purchases, "customer_unique_id string, product_id string"
    )
    buyers_df, catalogue_df = (
        purchases.select(c).distinct() for c in ("customer_unique_id", "product_id")
    )
    recommendations = collect_sorted(
        recommend(buyers_df, purchases, catalogue_df).select(
            "customer_unique_id", "product_id"
        )
    )
    # Picking 10 of 96 equally popular products at random would give a hit rate of about 1 in 9.
    assert sum(
        product == preferences[buyer][0] for buyer, product in recommendations
    ) >= 0.9 * len(preferences)


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_recommends_ten_unpurchased_products_per_buyer(spark, folders, data):
    db = connect_with_models(folders[data], *MODELS)
    purchases = db.sql(
        """SELECT customer_unique_id, list(product_id)
           FROM stg_order_items JOIN stg_orders USING (order_id)
           JOIN stg_customers USING (customer_id)
           WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
    )
    buyers = dict.fromkeys(
        db.table("stg_customers").df().customer_unique_id.dropna(), set()
    )
    purchases = buyers | {
        buyer: set(products) for buyer, products in purchases.fetchall()
    }
    candidates = set().union(*purchases.values()) & set(
        db.table("stg_products").df().product_id
    )
    recommendations = defaultdict(list)
    for buyer, rank, product, score, _ in collect_sorted(
        product_recommendations(spark, folders[data])
    ):
        recommendations[buyer].append((-score, product))
        assert (
            rank == len(recommendations[buyer])
            and product in candidates - purchases[buyer]
        )
    for buyer, products in purchases.items():
        assert len(set(recommendations[buyer])) == min(10, len(candidates - products))
        assert recommendations[buyer] == sorted(recommendations[buyer])


def test_recommendations_learn_across_orders_and_ignore_line_numbers(spark, deliver):
    purchases = [(b, p) for b in "abcdefgh" for p in ("tent", "pegs")] + [
        ("new", "tent")
    ]
    purchases += [(f"other {n}", "soap" if n < 12 else f"thing {n}") for n in range(60)]

    def get_recommendations(line_number_fn):
        folder = deliver(
            customers=[row(buyer, buyer) for buyer, _ in purchases],
            orders=[row(buyer + product, buyer) for buyer, product in purchases],
            order_items=[
                row(b + p, line_number_fn(n), p) for n, (b, p) in enumerate(purchases)
            ],
            products=[row(product) for _, product in purchases],
        )
        return collect_sorted(product_recommendations(spark, folder))

    recommendations = get_recommendations(lambda n: 1)
    assert (
        "new",
        1,
        "pegs",
        pytest.approx(8 / 29),
        "bought_together",
    ) in recommendations
    assert get_recommendations(lambda n: 7 * n) == recommendations


def test_topics_separate_synthetic_complaints(spark, deliver):
    # Generate synthetic reviews with a distinct complaint vocabulary for each seller.
    rng = random.Random(0)
    phrases = {
        "slow": "late waited weeks courier",
        "shoddy": "broken cracked dented torn",
    }
    reviews, items = [], []
    for n in range(300):
        seller, score = rng.choice(list(phrases)), rng.choice([1, 5])
        words = rng.sample(
            phrases[seller].split() if score == 1 else ["fine", "great", "fast"], 3
        )
        reviews.append(
            row(str(n), str(n), score, None, " ".join(["The", "parcel", *words]))
        )
        items += [row(str(n), line_number, "p", seller) for line_number in (1, 2)]
    topics_df = review_complaint_topics(
        spark, deliver(reviews=reviews, order_items=items), topics=2
    )
    dominant_topics = topics_df.where("weight > 0.7").collect()
    assert {r.seller_id: set(r.top_words[:4]) for r in dominant_topics} == {
        seller: set(phrase.split()) for seller, phrase in phrases.items()
    }
    assert sum(r.low_reviews for r in dominant_topics) == sum(
        review[2] == 1 for review in reviews
    )


def test_similar_topics_are_grouped():
    weights = np.array([[3, 1, 0, 0], [0, 0, 5, 4], [9, 8, 0, 1]])
    assert group_similar_topics(weights) == [[2, 0], [1]]


def test_dominant_topics_have_disjoint_top_words(spark, large):
    seller_topics_df = review_complaint_topics(spark, large)
    topics = seller_topics_df.groupBy("top_words").sum("topic_reviews").collect()
    total_reviews = sum(count for _, count in topics)
    dominant_topics = [
        words for words, count in topics if count >= 0.15 * total_reviews
    ]
    assert len(dominant_topics) >= 2
    assert (
        max(Counter(word for words in dominant_topics for word in words[:5]).values())
        == 1
    )


def test_topics_do_not_depend_on_partitioning(spark, folders):
    def compute_topic_weights(shuffle_partitions, max_partition_bytes):
        conf = {
            "spark.sql.shuffle.partitions": shuffle_partitions,
            "spark.sql.files.maxPartitionBytes": max_partition_bytes,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, conf):
            topics = review_complaint_topics(spark, folders["sample"]).collect()
        return {(t.seller_id, t.topic, *t.top_words): t.weight for t in topics}

    assert compute_topic_weights("3", "128m") == pytest.approx(
        compute_topic_weights("13", "64k")
    )


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_topics_count_all_low_reviews_with_text_and_weights_sum_to_one(
    spark, folders, data
):
    expected = connect_with_models(folders[data], "stg_reviews", "stg_order_items").sql(
        r"""SELECT seller_id, count(DISTINCT review_id)
            FROM stg_reviews JOIN stg_order_items USING (order_id)
            WHERE review_score IN (1, 2) AND seller_id IS NOT NULL
                AND regexp_matches(concat(comment_title, comment_message), '\S')
            GROUP BY seller_id"""
    )
    topics_df = review_complaint_topics(spark, folders[data])
    totals = collect_sorted(topics_df.groupBy("seller_id", "low_reviews").sum("weight"))
    assert totals == [
        (*seller, pytest.approx(1)) for seller in sorted(expected.fetchall())
    ]


def test_communities_recover_synthetic_product_groups(spark, deliver):
    rng = random.Random(0)
    baskets = [
        [20 * (n % 6) + p for p in rng.sample(range(20), 2 + n % 11)]
        for n in range(300)
    ]
    baskets += [rng.sample(range(120), 2) for _ in range(40)]
    items = [
        row(str(n), *item)
        for n, b in enumerate(baskets)
        for item in enumerate(map(str, b))
    ]
    products = product_communities(spark, deliver(order_items=items)).collect()
    community_group_pairs = {
        (product.community_id, int(product.product_id) // 20) for product in products
    }
    assert len(community_group_pairs) == len(dict(community_group_pairs)) == 6


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_communities_cover_every_product_with_a_neighbour(spark, folders, data):
    products = product_communities(spark, folders[data]).collect()
    expected_ids = run_reference_query("product_copurchase_rank", folders[data])[
        "product_id"
    ].to_pylist()
    assert sorted(product.product_id for product in products) == sorted(expected_ids)
    sizes = Counter(product.community_id for product in products)
    assert all(p.community_size == sizes[p.community_id] for p in products)
    assert all(p.community_id <= p.product_id for p in products)
    if data == "sample":
        community_by_product = {
            product.product_id: product.community_id for product in products
        }
        assert_no_merge_raises_modularity(folders[data], community_by_product)


def assert_no_merge_raises_modularity(folder, community_by_product):
    """Check modularity on the full co-purchase graph, with edges weighted by shared order count."""
    baskets = connect_with_models(folder, "stg_order_items").sql(
        """SELECT list(DISTINCT product_id) FROM stg_order_items
           WHERE product_id IS NOT NULL GROUP BY order_id"""
    )
    edges = (
        pair
        for (basket,) in baskets.fetchall()
        for pair in itertools.permutations(basket, 2)
    )
    weights = Counter(
        (community_by_product[a], community_by_product[b]) for a, b in edges
    )
    degrees = Counter(a for a, _ in weights.elements())
    total = weights.total()
    gains = {
        (a, b): (w - degrees[a] * degrees[b] / total) / total
        for (a, b), w in weights.items()
    }
    assert sum(gain for (a, b), gain in gains.items() if a == b) > 0.3
    assert max(gain for (a, b), gain in gains.items() if a != b) <= 1e-12
