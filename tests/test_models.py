"""Compare models with simple baselines on the held-out year and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from entrepot.models import (
    clusters,
    forecast,
    gravity,
    prices,
    recommendations,
    survival,
    suspects,
)
from entrepot.queries import models as queries
from entrepot.sources.dataset import Dataset
from tests.support import assert_same_rows, create_flows_df, load_positive_flows

PARAMETRIZE_ALL_DATASETS = pytest.mark.parametrize(
    "data", ["small_dir", "awkward_dir", "empty_dir"]
)
PARAMETRIZE_REALISTIC_DATASETS = pytest.mark.parametrize(
    "data", ["small_dir", "medium_dir"]
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def split_last_year(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    flows = load_positive_flows(data_dir)
    return flows[flows.t < flows.t.max()], flows[flows.t == flows.t.max()]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


@PARAMETRIZE_ALL_DATASETS
def test_gravity_regression_matches_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for year, rows in load_positive_flows(data_dir).query("i != j").groupby("t"):
        routes = rows.groupby(["i", "j"]).v.sum()
        log_totals = [np.log(routes.groupby(side).transform("sum")) for side in "ij"]
        target = np.log(routes)
        coefs, (rss,), *_ = np.linalg.lstsq(
            np.c_[np.ones(len(routes)), *log_totals], target
        )
        r_squared = 1 - rss / len(routes) / target.var(ddof=0)
        expected.append((int(year), len(routes), *coefs, r_squared))
    assert_same_rows(queries.gravity_regression(spark, data_dir), expected)


def test_gravity_regression_returns_nulls_without_unique_solution(spark):
    routes_by_year = {
        1: [(1, 2, 5.0)],
        2: [(1, 2, 1.0), (1, 3, 2.0), (1, 4, 3.0), (1, 5, 4.0)],
        3: [(1, 2, 1.0), (3, 4, 2.0), (5, 6, 3.0), (7, 8, 4.0)],
        4: [(1, 2, 0.3), (1, 3, 0.3), (2, 3, 0.3), (4, 5, 0.1), (4, 5, 0.2)],
    }
    rows = [
        (t, i, j, "k", v, None)
        for t, routes in routes_by_year.items()
        for i, j, v in routes
    ]
    expected = [
        (t, min(len(routes), 4), None, None, None, None)
        for t, routes in routes_by_year.items()
    ]
    assert_same_rows(
        gravity.fit_gravity_regression(create_flows_df(spark, rows)), expected
    )


@PARAMETRIZE_REALISTIC_DATASETS
def test_imputation_outperforms_product_median_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train, holdout = split_last_year(data_dir)
    result = to_pandas(queries.impute_quantities(spark, data_dir))
    assert len(result) == len(holdout) + train.q.isna().sum()
    train_prices = train.query("q > 0").eval("price = v / q")
    labeled = result.query("q > 0")
    median_price = labeled.k.map(train_prices.groupby("k").price.median()).fillna(
        train_prices.price.median()
    )
    baseline_error = np.log(labeled.v / median_price / labeled.q).abs().mean()
    assert np.log(labeled.estimated_q / labeled.q).abs().mean() < baseline_error


def test_imputes_quantities_whenever_training_data_exists(spark, awkward_dir):
    estimates = to_pandas(queries.impute_quantities(spark, awkward_dir)).estimated_q
    assert (np.isfinite(estimates) & (estimates > 0)).all()
    holdout = [(2020, 1, 2, None, 8.0, None), (2020, 3, 4, "new", 4.0, 9.0)]
    without_history = prices.impute_quantities(create_flows_df(spark, holdout))
    assert_same_rows(without_history, [(*flow, None) for flow in holdout])
    with_history = prices.impute_quantities(
        create_flows_df(spark, [*holdout, (2019, 5, 6, "k", 6.0, 3.0)])
    )
    assert_same_rows(with_history, [(*flow, flow[4] / 2) for flow in holdout])


@PARAMETRIZE_REALISTIC_DATASETS
def test_survival_model_outperforms_value_and_base_rate_baselines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = load_positive_flows(data_dir).pivot_table("v", ["i", "j", "k"], "t", "sum")
    holdout = values.iloc[:, -2:].dropna(subset=values.columns[-2])
    result = queries.predict_link_survival(spark, data_dir)
    expected = [
        (*link, before, not np.isnan(after))
        for link, before, after in holdout.itertuples()
    ]
    assert_same_rows(result.drop("survival_chance"), expected)

    links = to_pandas(result)
    active = values.notna().to_numpy()
    base_rate = active[:, 1:-1][active[:, :-2]].mean()
    baseline_auc = area_under_curve(links.previous_value, links.survived)
    assert area_under_curve(links.survival_chance, links.survived) > baseline_auc
    brier_score = ((links.survival_chance - links.survived) ** 2).mean()
    assert brier_score < ((base_rate - links.survived) ** 2).mean()


@PARAMETRIZE_REALISTIC_DATASETS
def test_forecast_outperforms_previous_year_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = load_positive_flows(data_dir).pivot_table(
        "v", ["i", "chapter"], "t", "sum", fill_value=0
    )
    expected = values[values.iloc[:, :-1].any(axis=1)].iloc[:, -2:]
    result = queries.forecast_chapter_exports(spark, data_dir)
    assert_same_rows(
        result.drop("forecast_value"), [(*key, *v) for key, *v in expected.itertuples()]
    )

    log_values = np.log1p(to_pandas(result).filter(like="_value"))
    rmsle = (log_values.sub(log_values.actual_value, axis=0) ** 2).mean() ** 0.5
    assert rmsle.forecast_value < 0.95 * rmsle.previous_value


def test_forecast_training_includes_earliest_years(spark):
    def forecast_with_history(early_values):
        early_rows = [
            (1950 + n, 2, 9, "02", value, 1.0) for n, value in enumerate(early_values)
        ]
        constant_rows = [(year, 1, 9, "01", 100.0, 1.0) for year in range(1990, 2024)]
        result = forecast.forecast_chapter_exports(
            create_flows_df(spark, early_rows + constant_rows)
        )
        return result.where("i = 1").first().forecast_value

    # Both orderings of the early values produce identical features from 2013 onward.
    flat = forecast_with_history([1.0] * 4 + [1e6] * 4)
    alternating = forecast_with_history([1.0, 1e6] * 4)
    assert abs(flat / alternating - 1) > 0.01


def test_priors_are_competitive_with_baselines_given_one_training_year(
    spark, medium_dir
):
    second_year = int(load_positive_flows(medium_dir).t.min()) + 1
    flows = Dataset(spark, medium_dir).flows.where(F.col("t") <= second_year)
    links = to_pandas(survival.predict_link_survival(flows))
    baseline_auc = area_under_curve(links.previous_value, links.survived)
    assert area_under_curve(links.survival_chance, links.survived) > baseline_auc - 0.01
    log_values = np.log1p(
        to_pandas(forecast.forecast_chapter_exports(flows)).filter(like="_value")
    )
    rmsle = (log_values.sub(log_values.actual_value, axis=0) ** 2).mean() ** 0.5
    assert rmsle.forecast_value < 0.98 * rmsle.previous_value


@PARAMETRIZE_ALL_DATASETS
def test_recommendations_exclude_previously_exported_headings(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train, holdout = (flows.dropna(subset="k") for flows in split_last_year(data_dir))
    result = to_pandas(queries.recommend_new_exports(spark, data_dir))
    assert set(result.i) <= set(train.i)
    for exporter, history in train.groupby("i"):
        candidates = set(train.heading) - set(history.heading)
        recommended = result[result.i == exporter]
        assert sorted(recommended.pos) == list(range(1, min(10, len(candidates)) + 1))
        assert recommended.heading.is_unique and set(recommended.heading) <= candidates
        assert recommended.exported.equals(
            recommended.heading.isin(holdout.heading[holdout.i == exporter])
        )


def test_recommendations_outperform_random_baseline(spark, medium_dir):
    train, holdout = (flows.dropna(subset="k") for flows in split_last_year(medium_dir))
    headings, baseline_hits = set(train.heading), 0
    for exporter, history in train.groupby("i"):
        candidates = headings - set(history.heading)
        baseline_hits += (
            10
            * len(candidates & set(holdout.heading[holdout.i == exporter]))
            / len(candidates)
        )
    hits = queries.recommend_new_exports(spark, medium_dir).where("exported").count()
    assert hits > 3 * baseline_hits


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (prices.impute_quantities, ["q"]),
        (survival.predict_link_survival, ["survived"]),
        (forecast.forecast_chapter_exports, ["actual_value"]),
        (recommendations.recommend_new_exports, ["exported"]),
    ],
    ids=["quantities", "survival", "forecast", "recommendations"],
)
def test_holdout_year_does_not_leak_into_predictions(spark, small_dir, model, outcomes):
    flows = Dataset(spark, small_dir).flows
    column, new_value = (
        ("q", F.col("q") * 50) if outcomes == ["q"] else ("k", F.reverse("k"))
    )
    is_holdout = F.col("t") == int(load_positive_flows(small_dir).t.max())
    perturbed = flows.withColumn(
        column, F.when(is_holdout, new_value).otherwise(F.col(column))
    )
    assert_same_rows(model(perturbed).drop(*outcomes), model(flows).drop(*outcomes))


@pytest.mark.parametrize(
    "rows", [[], [(2020, 1, 2, "k", 1.0, 1.0), (2021, 1, 2, "k", 1.0, 1.0)]]
)
@pytest.mark.parametrize(
    "model",
    [
        prices.impute_quantities,
        survival.predict_link_survival,
        forecast.forecast_chapter_exports,
        clusters.cluster_export_profiles,
    ],
)
def test_models_handle_empty_and_minimal_input(spark, model, rows):
    result = to_pandas(model(create_flows_df(spark, rows)))
    assert result.empty == (not rows)
    assert np.isfinite(result.iloc[:, -1]).all()


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_profiles_are_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exports = load_positive_flows(data_dir).pivot_table(
        "v", ["t", "i"], "chapter", "sum", fill_value=0
    )
    result = to_pandas(queries.cluster_export_profiles(spark, data_dir))
    result = result.set_index(["t", "i"]).sort_index()
    assert result.index.equals(exports.index)
    assert set(result.cluster_id) == set(range(6))
    shares = exports.div(result.total_value, axis=0)
    centroids = shares.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id]
    )
    assert np.isclose(result.distance, distances.min(axis=1)).mean() >= 0.98


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    exports = [
        (1, "01", 0.1),
        (1, "02", 0.2),
        (2, "01", 1.0),
        (2, "02", 2.0),
        (3, "03", 5.0),
    ]
    flows = create_flows_df(spark, [(2020, i, 9, k, v, None) for i, k, v in exports])
    cluster_ids = dict(
        clusters.cluster_export_profiles(flows).select("i", "cluster_id").collect()
    )
    assert cluster_ids[1] == cluster_ids[2] and set(cluster_ids.values()) == {0, 1}


def test_injected_unit_errors_get_high_anomaly_scores(spark, small_dir):
    # Inject synthetic unit errors by converting about 2% of quantities to kilograms.
    flows = Dataset(spark, small_dir).flows.where(
        "v > 0 AND q > 0 AND NOT isnan(v + q)"
    )
    flows = flows.withColumn("planted", F.pmod(F.xxhash64(*flows.columns), 50) == 0)
    scored = to_pandas(
        suspects.score_flows(flows.withColumn("q", F.expr("if(planted, q * 1000, q)")))
    )
    assert len(scored) == flows.count()
    assert area_under_curve(scored.score, scored.planted) > 0.9


def test_audited_misreports_score_higher_than_valid_flows(spark, medium_dir):
    audits = pd.read_parquet(f"{medium_dir}/flow_audits.parquet").dropna(
        subset="misreported"
    )
    audited = audits.merge(
        to_pandas(suspects.score_flows(Dataset(spark, medium_dir).flows))
    )
    assert area_under_curve(audited.score, audited.misreported.astype(bool)) > 0.6


def test_suspect_ranking_puts_revised_flows_last(spark):
    history = [
        (year, 1, j, "k", 10.0 + year % 3, 5.0)
        for year in range(2010, 2020)
        for j in (2, 3)
    ]
    flows = create_flows_df(
        spark, [*history, (2020, 1, 2, "k", 9e3, 4e3), (2020, 1, 3, "k", 9e3, 4e3)]
    )
    ranked = suspects.rank_suspect_flows(
        flows, revisions=flows.where("t = 2020 AND j = 3")
    )
    anomalies = ranked.where("score >= 2").select("pos", "t", "j", "revised")
    assert_same_rows(anomalies, [(1, 2020, 2, False), (2, 2020, 3, True)])


def test_suspect_ranking_is_complete_and_independent_of_slice_size(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    ranked = suspects.rank_suspect_flows(
        dataset.flows, dataset.revisions, min_slice_rows=1
    )
    assert_same_rows(ranked.select(dataset.flows.columns), dataset.flows)
    assert_same_rows(ranked, queries.score_suspect_flows(spark, small_dir))


@PARAMETRIZE_ALL_DATASETS
def test_suspect_ranking_is_ordered_by_revision_status_then_score(spark, request, data):
    ranked = to_pandas(
        queries.score_suspect_flows(spark, request.getfixturevalue(data))
    )
    assert np.isfinite(ranked.score).all()
    for _, year_rows in ranked.sort_values("pos").groupby("t"):
        assert year_rows.pos.tolist() == list(range(1, len(year_rows) + 1))
        assert year_rows.revised.is_monotonic_increasing
        assert (
            year_rows.score.round(3)
            .groupby(year_rows.revised)
            .is_monotonic_decreasing.all()
        )
