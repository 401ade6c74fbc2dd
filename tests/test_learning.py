"""Tests for held-out model accuracy and the absence of data leakage."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, upper

from shelfsync.functions.times import timestamp_literal
from shelfsync.learning import name_clusters
from shelfsync.learning.abnormal_runs import compute_run_metrics, rank_runs
from shelfsync.learning.classifier import MODEL_QUALITY, ModelQuality, report_quality
from shelfsync.learning.listing_match import score_pairs
from shelfsync.learning.name_clusters import cluster_names
from shelfsync.learning.stockout import predict_stockout_risk
from shelfsync.plans.models import cluster_product_names
from shelfsync.plans.sql import statement
from shelfsync.sources.tables import read_table, read_tables
from tests.support import (
    NOON,
    make_input_df,
    page,
    make_product,
    query_sql,
    redmart_body,
    collect_rows,
    settings,
    capture_plan_metrics,
)

CUTOFF = datetime(2025, 3, 8)


def area_under_roc(labeled_scores: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in labeled_scores if label is target]
        for target in (True, False)
    )
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )


def test_listing_match_is_accurate_and_invariant_to_test_labels_pair_order_and_case(
    spark, data_dir
):
    pairs_df, products_df = read_tables(spark, data_dir, "match_labels", "products")
    prediction = score_pairs(pairs_df, products_df)
    scores = dict(collect_rows(prediction.scores, "pair_id", "score"))
    labels = dict(collect_rows(pairs_df, "pair_id", "same_product"))
    auc = area_under_roc(
        [
            (scores[pair_id], label)
            for pair_id, label in labels.items()
            if pair_id % 5 == 0
        ]
    )
    assert auc > 0.92 and prediction.quality.area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    swapped_df = pairs_df.toDF(
        "pair_id",
        "right_store_id",
        "right_platform_id",
        "left_store_id",
        "left_platform_id",
        "label",
    )
    flipped_labels_df = swapped_df.withColumn(
        "same_product", col("label") != (col("pair_id") % 5 == 0)
    )
    perturbed_prediction = score_pairs(
        flipped_labels_df, products_df.withColumn("product_name", upper("product_name"))
    )
    assert dict(
        collect_rows(perturbed_prediction.scores, "pair_id", "score")
    ) == pytest.approx(scores, abs=1e-9)


def test_listing_match_handles_missing_products_and_single_class_training_set(spark):
    pair_keys = {
        "left_store_id": "shopee",
        "left_platform_id": "1",
        "right_store_id": "lazada",
        "right_platform_id": "2",
    }
    labels = {1: True, 5: False, 6: None}
    pairs = [
        {**pair_keys, "pair_id": pair_id, "same_product": label}
        for pair_id, label in labels.items()
    ]
    prediction = score_pairs(
        make_input_df(spark, "match_labels", pairs),
        make_input_df(spark, "products", [make_product("1")]),
    )
    assert collect_rows(prediction.scores) == [
        (1, "train", 2 / 3),
        (5, "test", 2 / 3),
        (6, "unlabeled", 2 / 3),
    ]
    assert prediction.quality == ModelQuality(0, 1, None)


def test_stockout_risk_is_accurate_without_future_data_leakage(spark, data_dir):
    _, ground_truth = query_sql(
        data_dir,
        f"""SELECT platform_id, store_id, arg_max(stock, run_id) FILTER (extracted_at < '{CUTOFF}') AS last_stock,
            arg_min(stock, run_id) FILTER (extracted_at >= '{CUTOFF}') <= 0
        FROM ({statement("sightings")}) WHERE stock IS NOT NULL GROUP BY ALL HAVING last_stock > 0 ORDER BY ALL""",
    )
    staged_df = read_table(spark, data_dir, "staged_products")
    prediction = predict_stockout_risk(staged_df, CUTOFF)
    risks = collect_rows(prediction.scores)
    assert [row[:3] for row in risks] == [row[:3] for row in ground_truth]
    auc = area_under_roc(
        [(row[3], outcome[3]) for row, outcome in zip(risks, ground_truth)]
    )
    assert auc > 0.82 and prediction.quality.area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    pre_cutoff_prediction = predict_stockout_risk(
        staged_df.filter(col("extracted_at") < timestamp_literal(CUTOFF)), CUTOFF
    )
    assert [
        row[3] for row in collect_rows(pre_cutoff_prediction.scores)
    ] == pytest.approx([row[3] for row in risks], abs=1e-9)


def test_quality_reports_are_stored(dataset):
    report_quality(dataset, "first", ModelQuality(3, 4, 0.5))
    report_quality(dataset, "second", ModelQuality(0, 1, None))
    assert collect_rows(dataset.read(MODEL_QUALITY)) == [
        ("first", 3, 4, 0.5),
        ("second", 0, 1, None),
    ]


@pytest.mark.parametrize("clusters", [3, None], ids=["given", "learned"])
def test_names_cluster_by_category_not_brand_or_colour(spark, clusters):
    category_words = {
        "drink": ("iced herbal roasted", "tea coffee cocoa soda"),
        "pan": ("steel enamel copper", "wok kettle skillet steamer"),
        "wear": ("linen slim knitted", "shirt dress scarf socks"),
    }
    shared_words = ("Acme Zeta Nova Orbit", "red blue grey teal")
    rng = Random(6)
    products = [
        make_product(
            f"{category} {n}",
            product_name=" ".join(
                rng.choice(part.split()) for part in (*parts, *shared_words)
            ),
        )
        for category, parts in category_words.items()
        for n in range(80)
    ]
    unnamed_products = [make_product("x"), make_product("y", product_name=" 500ml ")]
    clustered_df = cluster_names(
        make_input_df(spark, "products", products + unnamed_products), clusters
    )
    assignments = collect_rows(
        clustered_df, "platform_id", "cluster_id", "cluster_label"
    )
    assert assignments[-2:] == [("x", None, None), ("y", None, None)]
    group_sizes = Counter(
        (key.split()[0], cluster, label) for key, cluster, label in assignments[:-2]
    )
    assert (
        list(group_sizes.values()) == [80] * 3
        and len({cluster for _, cluster, _ in group_sizes}) == 3
    )
    assert all(
        set(label.split()) <= set(" ".join(category_words[category]).split())
        for category, _, label in group_sizes
    )


@pytest.mark.parametrize(("kinds", "words", "names"), [(20, 120, 400), (70, 12, 80)])
def test_clustering_uses_full_vocabulary_and_finds_every_category(
    spark, kinds, words, names
):
    def make_name(category):
        digits = " ".join(
            f"{category:03d}{word_id:03d}" for word_id in rng.sample(range(words), 4)
        )
        return digits.translate(str.maketrans("0123456789", "abcdefghij"))

    rng = Random(7)
    products = [
        make_product(f"{category} {n}", product_name=make_name(category))
        for category in range(kinds)
        for n in range(names)
    ]
    clustered_df = cluster_names(
        make_input_df(
            spark, "products", [*products, make_product("lone", product_name="Unique")]
        )
    )
    *assignments, (_, outlier_cluster) = collect_rows(
        clustered_df, "platform_id", "cluster_id"
    )
    groups = {(key.split()[0], cluster) for key, cluster in assignments}
    assert (
        len(groups) == len({cluster for _, cluster in groups} - {None}) == kinds
        and outlier_cluster is not None
    )


def test_vectors_are_shuffled_per_block_not_per_name(spark, monkeypatch):
    """Use synthetic names from three categories of 26 words each, filling nine blocks."""
    rng = Random(8)
    products = [
        make_product(
            f"{category} {n}",
            product_name=" ".join(
                category + suffix for suffix in rng.sample(ascii_lowercase, 6)
            ),
        )
        for category in "abc"
        for n in range(1_500)
    ]
    monkeypatch.setattr(name_clusters, "_BLOCK_COORDINATES", 100_000)
    shuffle_bytes = capture_plan_metrics(monkeypatch, "Exchange", "dataSize")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assignments = collect_rows(
            cluster_names(make_input_df(spark, "products", products), 3),
            "platform_id",
            "cluster_id",
        )
    group_sizes = Counter((key[0], cluster) for key, cluster in assignments)
    assert (
        list(group_sizes.values()) == [1_500] * 3
        and len({cluster for _, cluster in group_sizes}) == 3
    )
    per_name_baseline_bytes = len(products) * 32 * 8 * 7
    assert sum(shuffle_bytes) < per_name_baseline_bytes


def test_propagation_sums_name_means_per_word_across_blocks(spark):
    occurrences = [(0, 1, "a"), (0, 1, "b"), (1, 2, "a"), (1, 2, "c"), (1, 3, "c")]
    occurrences_df = spark.createDataFrame(
        occurrences, "block long, name long, word string"
    )
    vectors = [("a", [0, 1], 4.0, 2.0), ("b", [0], 2.0, 4.0), ("c", [1], 4.0, 8.0)]
    vectors_df = spark.createDataFrame(
        vectors, "word string, blocks array<long>, weight double, x0 double"
    )
    propagated_df = name_clusters._propagate_vectors(
        occurrences_df, vectors_df.select("word", "weight"), vectors_df
    )
    assert collect_rows(propagated_df, "word", "x0") == [
        ("a", (3 + 5 - 1) / 4),
        ("b", (3 - 1) / 2),
        ("c", (5 + 8 - 6) / 4),
    ]


def test_sample_catalog_clusters_have_disjoint_label_words(spark, data_dir):
    clustered_df = cluster_product_names(spark, data_dir)
    assert clustered_df.filter(
        r"cluster_id is null and product_name rlike '(^| )\\p{L}+( |$)'"
    ).isEmpty()
    cluster_sizes = collect_rows(clustered_df.groupBy("cluster_label").count().dropna())
    label_words = [word for label, _ in cluster_sizes for word in label.split()]
    assert (
        5 <= len(cluster_sizes) <= 20
        and len(set(label_words)) == len(label_words)
        and min(count for _, count in cluster_sizes) > 20
    )


def test_abnormal_runs_are_detected_against_per_account_baseline(spark):
    slow_run_id = 3
    low_volume_run_id = 16
    failing_run_id = 18
    runs, pages, requests = [], [], []
    for run_id in range(20):
        shop_id, seconds, record_count = (
            (1, 5 + run_id % 2, 4) if run_id < 10 else (2, 900 + run_id, 90)
        )
        run = {"run_id": run_id, "shop_id": shop_id, "platform": "redmart"}
        duration = timedelta(seconds=900 if run_id == slow_run_id else seconds)
        runs.append({**run, "started_at": NOON, "ended_at": NOON + duration})
        body = redmart_body(
            dict.fromkeys(range(4 if run_id == low_volume_run_id else record_count))
        )
        pages += [page("redmart", body, run_id, shop_id=shop_id)] * (1 + run_id % 3)
        requests.append(
            {
                **run,
                "request_id": run_id,
                "http_status": None if run_id == failing_run_id else 200,
            }
        )
    runs.append({"run_id": 99, "shop_id": 3, "platform": "lazada", "started_at": NOON})
    tables = {"sync_runs": runs, "api_pages": pages, "api_requests": requests}
    ranked_df = rank_runs(
        compute_run_metrics(
            *(make_input_df(spark, name, records) for name, records in tables.items())
        )
    )
    assert collect_rows(ranked_df, "rank") == [(rank,) for rank in range(1, 22)]
    assert collect_rows(ranked_df.filter("abnormal"), "rank", "run_id", "reason") == [
        (1, slow_run_id, "high seconds"),
        (2, low_volume_run_id, "low records"),
        (3, failing_run_id, "high failed_request_share"),
    ]
