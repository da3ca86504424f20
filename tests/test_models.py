"""Tests for fitted models against brute-force references or synthetic data with known ground truth."""

import datetime
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meancross.analytics.daily import daily_signals
from meancross.models import direction
from meancross.models.clusters import BEHAVIOUR_FEATURES, with_clusters
from meancross.models.regimes import REGIMES, label_regimes
from meancross.operators.components import with_component
from meancross.plans import models
from meancross.plans import sql_parts as sql
from meancross.sources.tables import read_table
from tests.compare import assert_rows_equal, assert_frames_equal, run_sql
from tests.made_up import make_dataframe

POINTS_SCHEMA = "buy_share double, flip_share double"
SAMPLES_SQL = f"""
SELECT symbol, bar_date, lead(close_price) OVER w > close_price AS rose, lead(bar_date) OVER w AS next_date,
       ma_short / ma_long - 1 AS trend, close_price / ma_short - 1 AS stretch
FROM {sql.DAILY_SIGNALS} WINDOW w AS ({sql.PER_SYMBOL_BY_DATE})"""


def fit_by_gradient_descent(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by gradient descent, preconditioned with a fixed Hessian bound."""
    penalty = np.diag([0.0, 1.0, 1.0])
    preconditioner = np.linalg.inv(features.T @ features / 4 + penalty)
    weights = np.zeros(3)
    for _ in range(2_000):
        weights -= preconditioner @ (
            features.T @ (1 / (1 + np.exp(-features @ weights)) - labels)
            + penalty @ weights
        )
    return weights


def scatter(points: np.ndarray, labels: np.ndarray) -> float:
    scaled = points / np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1)
    return sum(
        ((scaled[labels == label] - scaled[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_classifier_matches_reference_fit(spark, data_dir):
    def build_features(samples):
        return np.array(
            [
                [1, *np.clip([row["trend"], row["stretch"]], -0.2, 0.2)]
                for row in samples
            ]
        )

    samples = run_sql(SAMPLES_SQL, data_dir).to_pylist()
    split_date = datetime.date(2023, 7, 1)
    train = [
        row for row in samples if row["next_date"] and row["next_date"] < split_date
    ]
    holdout = [row for row in samples if row["bar_date"] >= split_date]
    probabilities = 1 / (
        1
        + np.exp(
            -build_features(holdout)
            @ fit_by_gradient_descent(
                build_features(train), np.array([row["rose"] for row in train])
            )
        )
    )
    expected = [
        (row["symbol"], row["bar_date"], row["rose"], p_rise)
        for row, p_rise in zip(holdout, probabilities)
    ]
    assert_rows_equal(models.direction_classifier(spark, data_dir), expected)


def test_loaded_model_reproduces_fitted_model_scores(spark, odd_dir, tmp_path):
    signals = daily_signals(read_table(spark, odd_dir, "daily_bars"))
    scored = direction.train_and_score(signals, str(tmp_path / "model"))
    model = direction.DirectionModel.load(spark, str(tmp_path / "model"))
    holdout = direction.direction_samples(signals).where(
        F.col("bar_date") >= direction.HOLD_OUT_START
    )
    assert_frames_equal(
        holdout.withColumn("p_rise", model.p_rise()).select(*scored.columns), scored
    )


def test_classifier_converges_on_separable_samples_and_requires_both_classes(spark):
    label = F.col("id") < 40
    features = F.when(label, 0.2).otherwise(-0.2), F.lit(0.1)
    samples = (
        spark.range(900).select(*features, label).toDF(*direction.FEATURES, "rose")
    )
    model = direction.fit_direction(samples)
    samples_pdf = samples.toArrow().to_pandas()
    expected = fit_by_gradient_descent(
        np.column_stack([np.ones(900), samples_pdf[list(direction.FEATURES)]]),
        samples_pdf["rose"].to_numpy(),
    )
    assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-8)
    assert direction.fit_direction(samples.where("rose")) is None


@pytest.mark.parametrize("seed", [0, 1])
def test_clustering_reaches_minimum_inertia(spark, seed):
    points = np.random.default_rng(seed).random((8, 2)) * [1, 0.01]
    clustered = (
        with_clusters(make_dataframe(spark, points.tolist(), POINTS_SCHEMA))
        .toArrow()
        .to_pandas()
    )
    min_inertia = min(
        scatter(points, np.array([0, *labels]))
        for labels in itertools.product(range(4), repeat=7)
    )
    assert set(clustered["cluster_no"]) == {0, 1, 2, 3}
    assert scatter(
        clustered[list(BEHAVIOUR_FEATURES)].to_numpy(),
        clustered["cluster_no"].to_numpy(),
    ) == pytest.approx(min_inertia)


def test_clustering_recovers_imbalanced_clusters(spark):
    true_labels = np.repeat(range(4), [3_000, 500, 100, 30])
    points = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])[
        true_labels
    ] + np.random.default_rng(0).normal(0, 0.04, (3_630, 2))
    rows = [
        (*point, label) for point, label in zip(points.tolist(), true_labels.tolist())
    ]
    clustered = with_clusters(
        make_dataframe(spark, rows, f"{POINTS_SCHEMA}, planted int")
    )
    label_pairs = clustered.select("planted", "cluster_no").distinct().collect()
    assert len(label_pairs) == len({row.cluster_no for row in label_pairs}) == 4


def test_clustering_splits_three_dense_groups_into_four_low_inertia_clusters(spark):
    true_labels = np.repeat(range(3), 2_000)
    points = np.array([[0, 0], [0, 1], [1, 0]])[true_labels] + np.random.default_rng(
        0
    ).uniform(-1e-4, 1e-4, (6_000, 2))
    clustered = (
        with_clusters(make_dataframe(spark, points.tolist(), POINTS_SCHEMA))
        .toArrow()
        .to_pandas()
    )
    baseline_labels = np.where((true_labels == 0) & (points[:, 0] > 0), 3, true_labels)
    assert set(clustered["cluster_no"]) == {0, 1, 2, 3}
    inertia = scatter(
        clustered[list(BEHAVIOUR_FEATURES)].to_numpy(),
        clustered["cluster_no"].to_numpy(),
    )
    assert inertia < 1.05 * scatter(points, baseline_labels)


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    clustered = with_clusters(
        make_dataframe(spark, [(0.1, 0.3)] * 7 + [(0.2, 0.3)] * 2, POINTS_SCHEMA)
    )
    assert_rows_equal(clustered.distinct(), [(0.1, 0.3, 0), (0.2, 0.3, 1)])


def test_cluster_query_returns_features_per_symbol(spark, data_dir):
    features_sql = f"""
        SELECT symbol, avg(buy::INTEGER) AS buy_share, count(*) FILTER (crossed) / (count(*) - 1) AS flip_share
        FROM {sql.DAILY_SIGNALS} GROUP BY symbol HAVING count(*) > 1"""
    clustered = models.symbol_clusters(spark, data_dir)
    assert_frames_equal(clustered.drop("cluster_no"), run_sql(features_sql, data_dir))
    assert_rows_equal(
        clustered.select("cluster_no").distinct(), [(0,), (1,), (2,), (3,)]
    )


def test_label_regimes_recovers_ground_truth(spark):
    rng = np.random.default_rng(0)
    rows = []
    for symbol in range(30):
        true_regimes = np.repeat(rng.integers(3, size=4 + symbol // 5), 70)
        returns = (
            0.5 * (true_regimes - 1) + rng.normal(size=len(true_regimes))
        ) * rng.uniform(0.002, 0.05)
        closes = np.exp(returns.cumsum())
        closes[100] *= 10
        rows += [
            (str(symbol), day, close, REGIMES[true_regimes[day]])
            for day, close in enumerate(closes.tolist())
        ]
    closes = make_dataframe(
        spark, rows, "symbol string, day int, close_price double, planted string"
    )
    closes = closes.withColumn("bar_date", F.date_from_unix_date("day"))
    labelled = label_regimes(closes.drop("planted")).join(
        closes, ["symbol", "bar_date"]
    )
    accuracy, n_rows = labelled.agg(
        F.avg((F.col("regime") == F.col("planted")).cast("int")), F.count("*")
    ).first()
    assert n_rows == len(rows) - 30
    assert accuracy > 0.75


def test_regime_query_labels_every_return_with_valid_probabilities(spark, data_dir):
    expected_sql = f"""
        SELECT symbol, bar_date, buy FROM {sql.with_row_signal(sql.DAILY_CLOSES, sql.PER_SYMBOL_BY_DATE)}
        WHERE row_no > 1"""
    labelled = models.trend_regimes(spark, data_dir).toArrow()
    assert_frames_equal(
        labelled.select(["symbol", "bar_date", "buy"]), run_sql(expected_sql, data_dir)
    )
    probabilities = pd.DataFrame({name: labelled[f"p_{name}"] for name in REGIMES})
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert list(probabilities.idxmax(axis=1)) == labelled["regime"].to_pylist()


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [(node, node + 1) for node in range(199)]
    star = [(200, node) for node in range(200, 400)]
    nodes = spark.range(401).toDF("node")
    labelled = with_component(
        nodes, "node", make_dataframe(spark, chain + star + chain, "a long, b long")
    )
    components = (
        labelled.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_rows_equal(components, [(0, 199, 200), (200, 399, 200), (400, 400, 1)])
