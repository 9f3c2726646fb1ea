"""Project-level predictions. Each model is fitted on the training rows only and scores every row.

The two linear models first aggregate projects with identical features into one weighted row. This gives
the same fit as training on individual projects, while each optimizer iteration scans only the aggregates.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    log10,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from reliefledger.models.training import (
    clamp,
    linear_score,
    role,
    training_rows,
    with_features,
)
from reliefledger.operators.skew import broadcast_if_small, salted_lookup_join
from reliefledger.schemas import COUNTY_KEY, PROJECT_KEY, WORK_CATEGORY_KEY
from reliefledger.storage.scratch import materialize, staged

# A project is labeled slow if its first obligation takes more than this many days.
SLOW_AFTER_DAYS = 180
# Ridge penalty, expressed as the project count at which a category's effect is shrunk by about half.
PRIOR_PROJECTS = 20
# Smoothing for word votes: the title count at which the observations and the prior have equal weight.
PRIOR_TITLES = 20
# Convergence tolerance on the relative improvement in loss. A fit that reaches the iteration limit fails.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1_000
# Logs of the smallest and largest positive amounts that the table can store.
LOG_AMOUNT_RANGE = (math.log(0.01), math.log(1e16))


def predict_amounts(projects: DataFrame) -> DataFrame:
    """Predict each project's cost, for imputing amounts that are missing or were loaded as zero.

    Fits a ridge regression of the log amount on incident type, work category, location and year.
    """
    amount = col("project_amount")
    feature_cols = [*WORK_CATEGORY_KEY, "state_abbreviation", "county_id", "decades"]
    prepared = projects.withColumns(
        {
            "role": role(amount > 0),
            "county_id": concat_ws("/", *COUNTY_KEY),
            "decades": _scaled_declaration_year(),
        }
    )
    groups = (
        training_rows(prepared)
        .groupBy(*feature_cols)
        .agg(avg(log(amount)).alias("label"), count("*").alias("weight"))
    )
    with staged(projects.sparkSession, groups, "amount-groups") as train_df:
        project_count = train_df.agg(F.sum("weight")).first()[0]
        if project_count:
            log_amount = _fit_ridge(
                LinearRegression(solver="l-bfgs"),
                with_features(train_df, feature_cols),
                project_count,
            )
        else:
            log_amount = lit(0.0)
    predicted = F.round(exp(clamp(log_amount, *LOG_AMOUNT_RANGE)), 2).alias(
        "predicted_amount"
    )
    return with_features(prepared, feature_cols).select(
        *PROJECT_KEY, "role", "project_amount", predicted
    )


def predict_delay_risk(projects: DataFrame, open_from_year: int) -> DataFrame:
    """Predict the probability of a delayed first obligation for each project with a declaration date.

    Fits a logistic regression on incident type, work category, state and amount magnitude. Projects
    declared in ``open_from_year`` or later may still be obligated in time, so they are unlabeled.
    """
    amount = col("project_amount")
    has_label = F.year("declaration_date") < open_from_year
    is_slow = coalesce(
        datediff("first_obligation_date", "declaration_date") > SLOW_AFTER_DAYS,
        lit(True),
    )
    feature_cols = [*WORK_CATEGORY_KEY, "state_abbreviation", "is_priced", "magnitude"]
    prepared = projects.filter(isnotnull("declaration_date")).withColumns(
        {
            "role": role(has_label),
            "is_slow": when(has_label, is_slow),
            "is_priced": amount > 0,
            # Orders of magnitude relative to 10,000, rounded to one decimal place.
            "magnitude": F.round(log10(amount) - 4, 1),
        }
    )
    label = col("is_slow").cast("double").alias("label")
    groups = (
        training_rows(prepared)
        .groupBy(*feature_cols, label)
        .agg(count("*").alias("weight"))
    )
    with staged(projects.sparkSession, groups, "wait-groups") as train_df:
        class_counts = dict(train_df.groupBy("label").sum("weight").collect())
        if len(class_counts) == 2:
            estimator = LogisticRegression(family="binomial")
            log_odds = _fit_ridge(
                estimator,
                with_features(train_df, feature_cols),
                sum(class_counts.values()),
            )
        else:
            # With fewer than two classes in the training data, every project gets the same smoothed odds.
            log_odds = lit(
                math.log(
                    (class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)
                )
            )
    probability = F.round(1 / (1 + exp(-log_odds)), 6).alias("slow_probability")
    return with_features(prepared, feature_cols).select(
        *PROJECT_KEY, "role", "is_slow", probability
    )


def predict_categories(projects: DataFrame) -> DataFrame:
    """Predict each project's damage category from its title, for imputing missing codes.

    Each word in the title votes for the code it co-occurred with most often in training, weighted by its gain in
    that code's log odds. A title with no informative words gets the most frequent code. The model is a table with
    one row per word, so neither the vocabulary size nor the number of codes is limited.
    """
    code = col("damage_category_code")
    # The end of a title matches as an empty token. Every title has one, so its counts are the class frequencies.
    words = array_distinct(
        regexp_extract_all(lower("application_title"), lit(r"[\p{L}\p{N}]+|\z"), 0)
    )
    output_cols = [*PROJECT_KEY, "role", "damage_category_code"]
    titled_projects = projects.filter(isnotnull("application_title")).withColumn(
        "role", role(code.isNotNull())
    )
    occurrences = titled_projects.select(*output_cols, explode(words).alias("word"))

    votes = materialize(_compute_word_votes(training_rows(occurrences)), "word-votes")
    project_votes = salted_lookup_join(
        occurrences, broadcast_if_small(votes, votes.count()), ["word"], "left"
    )
    vote_totals = project_votes.groupBy(*output_cols, "vote").agg(
        F.sum("weight").alias("weight")
    )
    return vote_totals.groupBy(*output_cols).agg(
        F.max(struct("weight", "vote"))["vote"].alias("predicted_code")
    )


def _compute_word_votes(train_df: DataFrame) -> DataFrame:
    """Return (word, vote, weight) rows. Weights are integer millionths, so their sums are independent of row order."""
    counts = materialize(
        train_df.groupBy("word", col("damage_category_code").alias("vote")).count(),
        "word-counts",
    )
    class_counts = counts.filter("word = ''").select(
        "vote", col("count").alias("code_titles")
    )
    title_count = class_counts.agg(F.sum("code_titles")).scalar()
    top_codes = counts.groupBy("word").agg(
        F.max(struct("count", "vote")).alias("top"), F.sum("count").alias("seen")
    )

    prior = col("code_titles") / (title_count + 1)
    posterior = (col("count") + PRIOR_TITLES * prior) / (col("seen") + PRIOR_TITLES)
    log_odds_gain = log(posterior / (1 - posterior)) - log(prior / (1 - prior))
    word_stats = top_codes.select("word", "seen", "top.*").join(class_counts, "vote")
    return word_stats.select("word", "vote", ceil(log_odds_gain * 1e6).alias("weight"))


def _fit_ridge(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    project_count: int,
) -> Column:
    """Fit an L2-regularized model and return its linear score. Raise ``ArithmeticError`` if it does not converge."""
    params = {
        "regParam": PRIOR_PROJECTS / project_count,
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
    }
    model = estimator.setParams(weightCol="weight", tol=TOLERANCE, **params).fit(
        train_df
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The fit has not converged after {MAX_ITERATIONS} iterations"
        )
    return linear_score(model)


def _scaled_declaration_year() -> Column:
    """Return the declaration year in decades from 2010, clamped so that a mistyped year cannot distort the trend."""
    year = F.year("declaration_date")
    return when(year.isNotNull(), clamp((year - 2010) / 10, -5.0, 5.0))
