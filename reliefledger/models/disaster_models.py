"""Disaster-level models. Projects are aggregated to one row per disaster before training."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    datediff,
    exp,
    expr,
    from_json,
    greatest,
    isnotnull,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import ArrayType

from reliefledger.functions.money import sum_or_null
from reliefledger.models.training import clamp, role, training_rows
from reliefledger.operators.keys import with_consecutive_keys
from reliefledger.operators.skew import salted_lookup_join, with_group_aggregates
from reliefledger.storage.scratch import materialize

# A project is early if it is first obligated within this many days of its disaster's start.
EARLY_DAYS = 180
# Bounds on log(final cost / early cost). The lower bound keeps forecasts from rounding to below the early cost.
LOG_GROWTH_RANGE = (1e-12, 40.0)
FORECAST_FEATURES = [
    "log_early_cost",
    "log_early_projects",
    "mean_log_amount",
    "mean_wait",
]

CLUSTER_COUNT = 5
MIN_PROFILE_PROJECTS = 20
# k-means can converge to a poor local optimum, so it is run once per seed and the best model is kept.
CLUSTER_SEEDS = (1, 2, 3)
# Maximum feature dimension, since k-means broadcasts its centroids. Beyond it, the lowest-weight codes share feature
# indices with others during training. No code is dropped, and final centroids and distances treat each separately.
PROFILE_AXES = 2**16


def forecast_costs(projects: DataFrame, open_from_year: int) -> DataFrame:
    """Forecast each disaster's final cost from its early projects.

    Fits a ridge regression of log cost growth on the count, size and time to obligation of those projects.
    Disasters that started in ``open_from_year`` or later are still accruing costs, so they are unlabeled.
    """
    disasters = materialize(
        _build_forecast_features(projects, open_from_year), "early-costs"
    )
    scored = VectorAssembler(
        inputCols=FORECAST_FEATURES, outputCol="features"
    ).transform(disasters)
    train_df = training_rows(scored).withColumn(
        "label", log("known_cost") - log("early_cost")
    )
    if train_count := train_df.count():
        scored = (
            LinearRegression(solver="normal", regParam=1 / train_count)
            .fit(train_df)
            .transform(scored)
        )
    else:
        scored = scored.withColumn("prediction", lit(0.0))
    forecast = col("early_cost").cast("double") * exp(
        clamp(col("prediction"), *LOG_GROWTH_RANGE)
    )
    return scored.select(
        "disaster_number",
        "role",
        "early_cost",
        "known_cost",
        forecast.alias("forecast_cost"),
    )


def cluster_by_damage(
    projects: DataFrame,
    num_clusters: int = CLUSTER_COUNT,
    min_projects: int = MIN_PROFILE_PROJECTS,
) -> DataFrame:
    """Cluster disasters with k-means on the share of their projects in each damage category.

    ``distance`` is the Euclidean distance from a disaster's shares to its cluster centroid.
    """
    shares = _compute_category_shares(projects, min_projects)
    if shares.isEmpty():
        return shares.selectExpr(
            "disaster_number", "projects", "0 AS cluster_id", "0D AS distance"
        )
    features = _to_feature_vectors(shares)
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=100).fit(features)
        for seed in CLUSTER_SEEDS
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = materialize(
        best_model.transform(features).selectExpr(
            "disaster_number", "prediction AS cluster_id"
        ),
        "members",
    )

    # Sizes and squared norms are safe to broadcast: one row per cluster, regardless of disaster and code counts.
    cluster_sizes = broadcast(assignments.groupBy("cluster_id").count())
    clustered_shares = shares.join(assignments, "disaster_number")
    by_cluster_code = clustered_shares.join(cluster_sizes, "cluster_id").groupBy(
        "cluster_id", "code"
    )
    centroids = materialize(
        by_cluster_code.agg(F.sum(col("share") / col("count")).alias("mean")), "centres"
    )
    squared_norms = broadcast(
        centroids.groupBy("cluster_id").agg(
            _fixed_point_sum(col("mean") ** 2).alias("length")
        )
    )

    # Codes absent from a disaster have a zero share, so each adds its squared centroid value to the squared distance.
    output_cols = ["disaster_number", "projects", "cluster_id"]
    mean = col("mean")
    by_disaster = salted_lookup_join(
        clustered_shares, centroids, ["cluster_id", "code"]
    ).groupBy(*output_cols)
    distance_terms = by_disaster.agg(
        F.sum((col("share") - mean) ** 2).alias("gap"),
        _fixed_point_sum(mean**2).alias("met"),
    )
    distance = sqrt(col("gap") + (col("length") - col("met")))
    return distance_terms.join(squared_norms, "cluster_id").select(
        *output_cols, distance.alias("distance")
    )


def _build_forecast_features(projects: DataFrame, open_from_year: int) -> DataFrame:
    """Return one row per disaster with early projects, containing its role, costs and model features."""
    amount = when(col("project_amount") > 0, col("project_amount"))
    # Pre-aggregate by obligation date so each partition of the start-date window has at most one row per day.
    daily_totals = projects.groupBy(
        "disaster_number", col("first_obligation_date").cast("date").alias("day")
    ).agg(
        F.min("declaration_date").alias("declared"),
        count(amount).alias("projects"),
        F.sum(amount).alias("cost"),
        F.sum(log(amount)).alias("log_amounts"),
    )
    daily_totals = daily_totals.withColumn(
        "start", F.min("declared").over(Window.partitionBy("disaster_number"))
    )
    wait_days = datediff("day", "start")
    total_wait_days = greatest(wait_days, lit(0)) * col("projects")
    early_stats = when(
        wait_days <= EARLY_DAYS,
        struct("projects", "cost", "log_amounts", total_wait_days.alias("waited")),
    )
    early_project_count = F.sum("early.projects")
    return (
        daily_totals.withColumn("early", early_stats)
        .groupBy("disaster_number")
        .agg(
            role(year(F.min("start")) < open_from_year).alias("role"),
            sum_or_null("early.cost").alias("early_cost"),
            sum_or_null("cost").alias("known_cost"),
            log(F.sum("early.cost")).alias("log_early_cost"),
            log(early_project_count).alias("log_early_projects"),
            try_divide(F.sum("early.log_amounts"), early_project_count).alias(
                "mean_log_amount"
            ),
            try_divide(F.sum("early.waited"), early_project_count).alias("mean_wait"),
        )
        .filter(isnotnull("early_cost"))
    )


def _compute_category_shares(projects: DataFrame, min_projects: int) -> DataFrame:
    """Compute each code's ``share`` of a disaster's ``projects``, for disasters with at least ``min_projects``."""
    counts = (
        projects.groupBy("disaster_number", col("damage_category_code").alias("code"))
        .count()
        .dropna()
    )
    totals = with_group_aggregates(
        materialize(counts, "counts"), ["disaster_number"], {"projects": F.sum("count")}
    )
    shares = totals.filter(col("projects") >= min_projects).withColumn(
        "share", col("count") / col("projects")
    )
    return materialize(shares.drop("count"), "work-shares")


def _to_feature_vectors(shares: DataFrame) -> DataFrame:
    """Convert each disaster's shares to sparse ``features``. Codes get indices round-robin by descending weight."""
    weights = materialize(
        shares.groupBy("code").agg(
            (-_fixed_point_sum(col("share"))).alias("lightness")
        ),
        "codes",
    )
    num_features = min(weights.count(), PROFILE_AXES)
    indexed_codes = with_consecutive_keys(
        weights, "number", ["lightness", "code"], after=-1
    )
    feature_index = (col("number") % num_features).cast("int").alias("axis")
    entries = (
        salted_lookup_join(shares, indexed_codes, ["code"])
        .groupBy("disaster_number", feature_index)
        .agg(F.sum("share").alias("share"))
    )
    sorted_entries = sort_array(collect_list(struct("axis", "share")))
    profiles = entries.groupBy("disaster_number").agg(sorted_entries.alias("cells"))
    # Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    vector_struct = expr(
        f"named_struct('type', 0, 'size', {num_features}, 'indices', cells.axis, 'values', cells.share)"
    )
    features = from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]
    return materialize(
        profiles.select("disaster_number", features.alias("features")), "work-profiles"
    )


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point, so the result is independent of row order and equal sums cancel exactly."""
    return F.sum(value.cast("decimal(26, 24)"))
