"""Model tests: accuracy on held-out disasters, data leakage and edge-case inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from reliefledger.models import disaster_models, project_models
from reliefledger.models.county_index import county_cost_index
from reliefledger.models.disaster_models import (
    PROFILE_AXES,
    cluster_by_damage,
    forecast_costs,
)
from reliefledger.models.project_models import (
    predict_amounts,
    predict_categories,
    predict_delay_risk,
)
from reliefledger.schemas import COUNTY_KEY, PROJECT_KEY, PROJECTS, WORK_CATEGORY_KEY
from reliefledger.sources.landed import STORED_PROJECTS, read_table
from tests.builders import make_df, project
from tests.comparing import assert_same_rows, run_duckdb

HOLDOUT_CONDITION = "disaster_number % 5 = 0"
SPLIT_EXPR = f"if({HOLDOUT_CONDITION}, 'test', 'train')"


@pytest.fixture(scope="module")
def projects(spark, data_dir):
    return read_table(spark, data_dir, STORED_PROJECTS)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def log_transform(amounts):
    return np.log(amounts.astype(float))


def with_unknown_damage_codes(projects):
    unknown_code_sql = "concat('stray', disaster_number, '/', pw_number)"
    code = expr(
        f"IF(hash({unknown_code_sql}) % 5 = 0, {unknown_code_sql}, damage_category_code)"
    )
    return projects.withColumn("damage_category_code", code)


def assert_same_predictions(predict_fn, original_df, modified_df, prediction_col):
    before, after = (
        predict_fn(df).select(*PROJECT_KEY, prediction_col).collect()
        for df in (original_df, modified_df)
    )
    assert_same_rows(after, before)


def test_amount_model_outperforms_training_mean_baseline(projects):
    predictions = to_pandas(predict_amounts(projects))
    train = predictions[predictions.role == "train"]
    test = predictions[predictions.role == "test"]
    y_true = log_transform(test.project_amount)
    baseline_mse = ((y_true - log_transform(train.project_amount).mean()) ** 2).mean()
    assert len(test) >= 500
    assert (
        (y_true - log_transform(test.predicted_amount)) ** 2
    ).mean() < 0.65 * baseline_mse


def test_holdout_amounts_do_not_leak_into_model(projects):
    modified_df = projects.withColumn(
        "project_amount", expr(f"IF({HOLDOUT_CONDITION}, 1, project_amount)")
    )
    assert_same_predictions(predict_amounts, projects, modified_df, "predicted_amount")


def test_every_project_gets_split_and_positive_predicted_amount(spark, folder):
    predictions = predict_amounts(read_table(spark, folder, STORED_PROJECTS)).collect()
    _, expected = run_duckdb(
        folder,
        f"""SELECT disaster_number, pw_number, if(project_amount > 0, {SPLIT_EXPR}, 'unlabelled'), project_amount
            FROM stored_projects""",
    )
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert all(0 < row.predicted_amount < np.inf for row in predictions)


def test_title_classifier_meets_accuracy_threshold(projects):
    test = to_pandas(predict_categories(projects).where("role = 'test'"))
    assert len(test) >= 500
    assert (test.predicted_code == test.damage_category_code).mean() > 0.75


def test_title_classifier_ignores_holdout_labels_case_and_whitespace(projects):
    noisy_title_sql = "concat(' ', replace(translate(application_title, 'aeiou', 'AEIOU'), ' ', ' \t '))"
    modified_df = projects.withColumns(
        {
            "damage_category_code": expr(
                f"IF({HOLDOUT_CONDITION}, 'ZZ', damage_category_code)"
            ),
            "application_title": expr(
                f"IF({HOLDOUT_CONDITION}, {noisy_title_sql}, application_title)"
            ),
        }
    )
    assert_same_predictions(predict_categories, projects, modified_df, "predicted_code")


def test_every_title_gets_code_seen_in_training(spark, folder):
    predictions = predict_categories(
        read_table(spark, folder, STORED_PROJECTS)
    ).collect()
    _, expected = run_duckdb(
        folder,
        f"""SELECT disaster_number, pw_number, if(damage_category_code IS NULL, 'unlabelled', {SPLIT_EXPR}),
                   damage_category_code
            FROM stored_projects WHERE application_title IS NOT NULL""",
    )
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert {row.predicted_code for row in predictions} <= {
        row.damage_category_code for row in predictions if row.role == "train"
    }


def test_title_classifier_keeps_all_rows_and_stays_accurate_with_many_unknown_codes(
    projects,
):
    predictions = to_pandas(predict_categories(with_unknown_damage_codes(projects)))
    assert len(predictions) == projects.dropna(subset="application_title").count()
    assert predictions.damage_category_code.nunique() > 1000
    test = predictions[
        (predictions.role == "test")
        & ~predictions.damage_category_code.str.startswith("stray", na=True)
    ]
    assert (test.predicted_code == test.damage_category_code).mean() > 0.75


def test_large_vocabulary_retains_rarest_token(spark):
    common_rows = [
        project(
            n,
            application_title=" ".join(map(str, range(70_000))),
            damage_category_code="A",
        )
        for n in "abc"
    ]
    rare_rows = [
        project("d", disaster, application_title="rare", damage_category_code="B")
        for disaster in (1, 5)
    ]
    predictions = predict_categories(make_df(spark, PROJECTS, common_rows + rare_rows))
    assert predictions.where("role = 'test'").first().predicted_code == "B"


def test_fit_raises_when_not_converged(projects, monkeypatch):
    monkeypatch.setattr(project_models, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        predict_amounts(projects)


def test_delay_model_meets_auc_threshold(projects):
    test = to_pandas(predict_delay_risk(projects, 2023).where("role = 'test'"))
    positive_count = test.is_slow.sum()
    negative_count = (~test.is_slow).sum()
    u_statistic = (
        test.slow_probability.rank()[test.is_slow].sum()
        - positive_count * (positive_count + 1) / 2
    )
    assert len(test) >= 500
    assert u_statistic / (positive_count * negative_count) > 0.85


def test_holdout_delays_do_not_leak_into_model(projects):
    modified_df = projects.withColumn(
        "first_obligation_date",
        expr(f"IF({HOLDOUT_CONDITION}, NULL, first_obligation_date)"),
    )
    assert_same_predictions(
        lambda df: predict_delay_risk(df, 2023),
        projects,
        modified_df,
        "slow_probability",
    )


def test_every_declared_project_gets_label_and_probability(spark, folder):
    predictions = predict_delay_risk(
        read_table(spark, folder, STORED_PROJECTS), 2023
    ).collect()
    _, expected = run_duckdb(
        folder,
        f"""SELECT disaster_number, pw_number, if(year(declaration_date) < 2023, {SPLIT_EXPR}, 'unlabelled') AS role,
                   if(role = 'unlabelled', NULL,
                      coalesce(first_obligation_date::DATE - declaration_date::DATE > 180, true))
            FROM stored_projects WHERE declaration_date IS NOT NULL""",
    )
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert all(0 <= row.slow_probability <= 1 for row in predictions)


def test_forecast_outperforms_early_cost_baseline(projects):
    test = to_pandas(forecast_costs(projects, 2022).where("role = 'test'"))
    y_true = log_transform(test.known_cost)
    assert len(test) >= 20
    assert ((y_true - log_transform(test.forecast_cost)) ** 2).mean() < 0.4 * (
        (y_true - log_transform(test.early_cost)) ** 2
    ).mean()


def test_forecast_is_at_least_early_cost(spark, folder):
    predictions = forecast_costs(
        read_table(spark, folder, STORED_PROJECTS), 2022
    ).collect()
    _, expected = run_duckdb(
        folder,
        f"""SELECT disaster_number, if(year(started) < 2022, {SPLIT_EXPR}, 'unlabelled'),
                   sum(project_amount) FILTER (first_obligation_date::DATE <= started + 180) AS early,
                   sum(project_amount)
            FROM (SELECT *, min(declaration_date::DATE) OVER (PARTITION BY disaster_number) AS started
                  FROM stored_projects)
            WHERE project_amount > 0 GROUP BY disaster_number, started HAVING early IS NOT NULL""",
    )
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert all(row.early_cost <= row.forecast_cost < np.inf for row in predictions)


@pytest.mark.parametrize("disaster_number", [1, 5])
def test_models_handle_single_project(spark, disaster_number):
    dates = {"declaration_date": "2010-01-01", "first_obligation_date": "2010-02-01"}
    row = project(
        1,
        disaster_number,
        project_amount=50,
        application_title="",
        damage_category_code="A",
        **dates,
    )
    df = make_df(spark, PROJECTS, [row])
    assert predict_amounts(df).first().predicted_amount > 0
    assert 0 < predict_delay_risk(df, 2023).first().slow_probability < 1
    assert predict_categories(df).first().predicted_code == (
        "A" if disaster_number == 1 else None
    )
    assert forecast_costs(df, 2022).first().forecast_cost == pytest.approx(50)
    assert tuple(cluster_by_damage(df, min_projects=1).first()) == (
        disaster_number,
        1,
        0,
        0.0,
    )


@pytest.mark.parametrize(
    ("has_strays", "axes"), [(False, PROFILE_AXES), (True, PROFILE_AXES), (True, 500)]
)
def test_clusters_have_low_inertia_and_correct_centroid_distances(
    projects, monkeypatch, has_strays, axes
):
    monkeypatch.setattr(disaster_models, "PROFILE_AXES", axes)
    projects = with_unknown_damage_codes(projects) if has_strays else projects
    damage_codes = to_pandas(
        projects.select("disaster_number", "damage_category_code").dropna()
    )
    counts = pd.crosstab(
        damage_codes.disaster_number, damage_codes.damage_category_code
    ).loc[lambda table: table.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = (
        to_pandas(cluster_by_damage(projects)).set_index("disaster_number").sort_index()
    )
    assert assignments.projects.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.cluster_id) == set(range(5))

    centroids = profiles.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        assignments.distance,
        distances[range(len(assignments)), assignments.cluster_id],
        rtol=0,
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments.cluster_id).mean() >= 0.99
    assert (assignments.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def reference_backfit(projects, iterations):
    pdf = to_pandas(
        projects.where("project_amount > 0").dropna(subset=list(COUNTY_KEY))
    )
    county_ids, category_ids = (
        pdf.groupby(list(key), dropna=False).ngroup()
        for key in (COUNTY_KEY, WORK_CATEGORY_KEY)
    )
    pdf["y"], pdf["effect"] = (
        log_transform(pdf.project_amount) - log_transform(pdf.project_amount).mean(),
        0.0,
    )
    for _ in range(iterations):
        category_effect = (pdf.y - pdf.effect).groupby(category_ids).transform("mean")
        pdf["effect"] = (pdf.y - category_effect).groupby(county_ids).transform("mean")
    return [
        (
            *key,
            len(group),
            float(np.exp(group.y.mean())),
            float(np.exp(group.effect.mean())),
        )
        for key, group in pdf.groupby(list(COUNTY_KEY))
    ]


def test_county_index_matches_reference_backfit(spark, folder):
    projects = read_table(spark, folder, STORED_PROJECTS)
    assert_same_rows(
        county_cost_index(projects).collect(), reference_backfit(projects, 10)
    )


def test_county_index_matches_reference_with_skewed_county_and_category(spark):
    projects = spark.range(18_000).selectExpr(
        "'AA' AS state_abbreviation",
        "IF(id % 3 = 0, '000', CAST(id DIV 3 AS STRING)) AS county_code",
        "IF(id % 3 = 1, NULL, CAST(id DIV 3 AS STRING)) AS incident_type",
        "'A' AS damage_category_code",
        "CAST(1 + pmod(hash(id), 9999) AS DECIMAL(18, 2)) AS project_amount",
    )
    assert_same_rows(
        county_cost_index(projects, sweeps=2).collect(), reference_backfit(projects, 2)
    )
