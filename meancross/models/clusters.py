"""Cluster symbols by the behaviour of their daily signal.

Fits k-means over all symbols. A single run often converges to a poor local optimum, so multiple restarts run
together and share each pass over the data. Only per-cluster aggregates are collected to the driver.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.analytics.daily import crossed
from meancross.functions.lists import array_literal
from meancross.scratch import materialize
from meancross.series import require_positive

BEHAVIOUR_FEATURES = ("buy_share", "flip_share")
RESTARTS = 32
# A run has converged when an iteration reduces its cost (sum of squared distances) by less than this fraction.
MIN_IMPROVEMENT = 1e-4

Centres = list[list[float]]


def signal_behaviour(signals: DataFrame) -> DataFrame:
    """Compute the buy rate and the flip rate between consecutive signals for each symbol with at least two signals."""
    return (
        signals.withColumn("crossed", crossed())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n"),
            F.count_if("buy").alias("n_buy"),
            F.count_if("crossed").alias("n_flips"),
        )
        .filter(F.col("n") > 1)
        .select(
            "symbol",
            (F.col("n_buy") / F.col("n")).alias("buy_share"),
            (F.col("n_flips") / (F.col("n") - 1)).alias("flip_share"),
        )
    )


def with_clusters(
    points: DataFrame, features: Sequence[str] = BEHAVIOUR_FEATURES, clusters: int = 4
) -> DataFrame:
    """Add a zero-based `cluster_no` by running k-means on the features scaled to unit variance.

    No cluster is empty. If there are fewer distinct points than `clusters`, each gets its own cluster.
    """
    require_positive(clusters=clusters)
    points = materialize(points)
    stddev_aggs = [
        F.when(F.max(name) > F.min(name), F.stddev_pop(name)) for name in features
    ]
    scaled = [
        F.col(name) / (stddev or 1.0)
        for name, stddev in zip(features, points.agg(*stddev_aggs).first())
    ]
    coordinates = points.select(*(x.alias(f"x{axis}") for axis, x in enumerate(scaled)))
    runs = _init_kmeans_plus_plus(coordinates, clusters)
    if not runs:
        return points.withColumn("cluster_no", F.lit(0))
    centres = sorted(_fit_best_centres(coordinates, runs))
    return points.withColumn(
        "cluster_no",
        _nearest_centre_index(_squared_distances(scaled, F.lit(centres), len(centres))),
    )


def _init_kmeans_plus_plus(points: DataFrame, n_clusters: int) -> dict[int, Centres]:
    """Initialise each run with k-means++, sampling seeds weighted by squared distance to the nearest existing seed.

    Sampling takes the minimum of exponential variates with the weights as rates, so it is a plain aggregation.
    """
    runs, point = {run: [] for run in range(RESTARTS)}, F.array(*points.columns)
    point_counts = points.groupBy(*points.columns).count()
    for n_seeds in range(n_clusters):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("run", F.lit(n_seeds), point), 12) + 0.5
        ) / 2**52
        weight = F.col("count") * (F.array_min("distances") if n_seeds else 1)
        candidates = _with_run_distances(point_counts, points.columns, runs).filter(
            weight > 0
        )
        new_seeds = (
            candidates.groupBy("run")
            .agg(F.min_by(point, -F.log(uniform) / weight))
            .collect()
        )
        if not new_seeds:
            break
        runs = {run: [*runs[run], seed] for run, seed in new_seeds}
    return {run: seeds for run, seeds in runs.items() if seeds}


def _fit_best_centres(points: DataFrame, runs: dict[int, Centres]) -> Centres:
    """Iterate Lloyd's algorithm until every run converges, and return the centres of the lowest-cost run."""
    best_by_run: dict[int, tuple[float, Centres]] = {}
    while runs:
        cluster_stats = (
            _with_run_distances(points, points.columns, runs)
            .groupBy("run", _nearest_centre_index(F.col("distances")).alias("cluster"))
            .agg(
                F.sum(F.array_min("distances")).alias("scatter"),
                F.array(*map(F.avg, points.columns)).alias("mean"),
            )
            .collect()
        )
        active_runs = {}
        for run, run_clusters in groupby(
            sorted(cluster_stats), key=lambda cluster: cluster.run
        ):
            costs, means = zip(
                *((cluster.scatter, cluster.mean) for cluster in run_clusters)
            )
            has_improved = (
                run not in best_by_run
                or sum(costs) < (1 - MIN_IMPROVEMENT) * best_by_run[run][0]
            )
            if has_improved and len(means) == len(runs[run]):
                best_by_run[run], active_runs[run] = (sum(costs), runs[run]), list(
                    means
                )
        runs = active_runs
    return min(best_by_run.values())[1]


def _with_run_distances(
    points: DataFrame, features: Sequence[str], runs: dict[int, Centres]
) -> DataFrame:
    """Explode each point into one row per `run` and add its squared `distances` to that run's centres."""
    centres = (
        array_literal(list(runs.values()))
        .cast("array<array<array<double>>>")
        .alias("centres")
    )
    exploded_runs = F.inline(F.arrays_zip(F.lit(list(runs)).alias("run"), centres))
    distances = _squared_distances(
        list(map(F.col, features)), F.col("centres"), max(map(len, runs.values()))
    )
    return points.select("*", exploded_runs).withColumn("distances", distances)


def _squared_distances(point: Sequence[Column], centres: Column, count: int) -> Column:
    deltas_by_centre = (
        [x - centres[i][axis] for axis, x in enumerate(point)] for i in range(count)
    )
    return F.array(
        *(sum(delta * delta for delta in deltas) for deltas in deltas_by_centre)
    )


def _nearest_centre_index(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
