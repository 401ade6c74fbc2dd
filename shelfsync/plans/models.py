"""Queries that train models on the input tables. Classifiers log their holdout metrics and write them to a table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsync.learning.abnormal_runs import compute_run_metrics, rank_runs
from shelfsync.learning.classifier import report_quality
from shelfsync.learning.listing_match import score_pairs
from shelfsync.learning.name_clusters import cluster_names
from shelfsync.learning.stockout import predict_stockout_risk
from shelfsync.plans._datasets import empty_dataset
from shelfsync.sources.tables import read_landed_pages, read_table, read_tables


def learn_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each candidate pair of listings refers to the same product."""
    prediction = score_pairs(*read_tables(spark, data_dir, "match_labels", "products"))
    report_quality(empty_dataset(spark), "listing_match", prediction.quality)
    return prediction.scores


def learn_stockout_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 8)
) -> DataFrame:
    """Predict the probability that each product in stock at `cutoff` is out of stock at its next sync."""
    prediction = predict_stockout_risk(
        read_table(spark, data_dir, "staged_products"), cutoff
    )
    report_quality(empty_dataset(spark), "stockout_risk", prediction.quality)
    return prediction.scores


def cluster_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into categories based on their names."""
    return cluster_names(read_table(spark, data_dir, "products"))


def detect_abnormal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by how far their duration, volume and errors deviate from their account's baseline."""
    runs_df, requests_df = read_tables(spark, data_dir, "sync_runs", "api_requests")
    return rank_runs(
        compute_run_metrics(runs_df, read_landed_pages(spark, data_dir), requests_df)
    )
