"""Detect runs whose duration, record count or error rates are anomalous for their account.

Baselines use the median and the interquartile range (IQR), so they are robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from shelfsync.functions.times import seconds_between
from shelfsync.ingest.envelopes import OK, parse_pages
from shelfsync.ingest.feeds import SHOPEE_LIST
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.operators.ordered import OrderedGroups, row_index
from shelfsync.schemas import ACCOUNT_KEY, PAGE_KEY
from shelfsync.storage import materialize

# Size metrics are compared on a log scale and ratios on a linear scale. Each has a minimum spread, because an
# account with zero variance would otherwise get an infinite score for the slightest change.
_SIZE_MIN_SPREADS = {"seconds": 0.3, "records": 0.25}
_RATIO_MIN_SPREADS = {"bad_page_share": 0.15, "failed_request_share": 0.15}
_MIN_SPREADS = _SIZE_MIN_SPREADS | _RATIO_MIN_SPREADS

# An account with fewer observations than this falls back to its platform's baseline.
_MIN_HISTORY_RUNS = 3

# The IQR of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_run_metrics(
    runs: DataFrame, pages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per run in any of the three tables. A metric is null if its source table lacks the run."""
    run_columns = ["run_id", *ACCOUNT_KEY]
    seconds = seconds_between(col("started_at"), col("ended_at"))
    product_count = when(col("feed") == SHOPEE_LIST.name, 0).otherwise(
        col("record_count")
    )
    metric_sources = [
        runs.select(
            *run_columns, "status", when(seconds >= 0, seconds).alias("seconds")
        ),
        parse_pages(pages)
        .select(*PAGE_KEY, *ACCOUNT_KEY, product_count.alias("records"), "verdict")
        .distinct(),
        requests.select(
            *run_columns,
            "request_id",
            (~col("http_status").eqNullSafe(200)).alias("failed"),
        ).distinct(),
    ]
    return (
        union_all(metric_sources)
        .groupBy("run_id")
        .agg(
            *(F.min(name).alias(name) for name in (*ACCOUNT_KEY, "status", "seconds")),
            F.sum("records").alias("records"),
            avg((col("verdict") != OK).cast("int")).alias("bad_page_share"),
            avg(col("failed").cast("int")).alias("failed_request_share"),
        )
    )


def _scale_metric(measure: str) -> Column:
    return log1p(measure) if measure in _SIZE_MIN_SPREADS else col(measure)


def _compute_baselines(
    run_metrics: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    baselines = (
        struct(
            count(measure).alias("runs"),
            percentile_approx(_scale_metric(measure), [0.25, 0.5, 0.75], 200).alias(
                "quartiles"
            ),
        ).alias(measure)
        for measure in _MIN_SPREADS
    )
    return run_metrics.groupBy(*keys).agg(struct(*baselines).alias(output_column))


def _deviation(measure: str) -> Column:
    account = col("own")[measure]
    platform = col("general")[measure]
    quartiles = when(
        account["runs"] >= _MIN_HISTORY_RUNS, account["quartiles"]
    ).otherwise(platform["quartiles"])
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREADS[measure])
    )
    z_score = (_scale_metric(measure) - quartiles[1]) / spread
    return struct(
        coalesce(F.abs(z_score), lit(0.0)).alias("size"),
        when(z_score > 0, f"high {measure}")
        .when(z_score < 0, f"low {measure}")
        .alias("reason"),
        (expm1(quartiles[1]) if measure in _SIZE_MIN_SPREADS else quartiles[1]).alias(
            "usual"
        ),
    )


def rank_runs(run_metrics: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Rank runs by `score`, the Euclidean norm of their robust z-scores. Rank 1 is the most anomalous.

    `reason` names the metric with the largest deviation, and `usual` is that metric's baseline median.
    """
    run_metrics = materialize(run_metrics)
    joined = lookup_join(
        run_metrics, _compute_baselines(run_metrics, ACCOUNT_KEY, "own"), ACCOUNT_KEY
    )
    joined = lookup_join(
        joined,
        materialize(_compute_baselines(run_metrics, ["platform"], "general")),
        ["platform"],
    )
    deviations = col("departures")
    score = sqrt(
        sum(F.pow(deviations[index]["size"], 2) for index in range(len(_MIN_SPREADS)))
    )
    scored = materialize(
        joined.withColumn("departures", array(*map(_deviation, _MIN_SPREADS))).select(
            *run_metrics.columns,
            score.alias("score"),
            (score >= threshold).alias("abnormal"),
            *(array_max(deviations)[name].alias(name) for name in ("reason", "usual")),
        )
    )
    ordered = scored.withColumns({"everyone": lit(True), "normality": -col("score")})
    ranked = OrderedGroups(["everyone"], ["normality", "run_id"], like=ordered).scan(
        ordered, before=row_index()
    )
    return ranked.select((col("before") + 1).alias("rank"), *scored.columns)
