"""User segmentation: MLlib k-means over standardised recency, frequency and monetary value (RFM).

Most users share their RFM values with many others, so the distinct points are clustered,
weighted by user count. Users are then assigned to clusters with a SQL expression.
"""

import math
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched, product

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.models.shards import shard_count
from clickloom.operators.ordering import literal, over
from clickloom.operators.profiles import RFM_MEASURES
from clickloom.schemas import Schema
from clickloom.session import SEED, cached, run_concurrently
from clickloom.sources.storage import materialize

SEGMENTS = 4

Centres = Sequence[Sequence[float]]

_AXES = ("z_r", "z_f", "z_m")
_CENTROID_AGGREGATES = {
    f"centre_{axis[-1]}": f"sum({axis} * users) / sum(users)" for axis in _AXES
}
_SWEEP_SCHEMA = Schema(
    k="int",
    cluster="int",
    users="bigint",
    **dict.fromkeys(_CENTROID_AGGREGATES, "double"),
    within_ss="double",
)
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6
_RESTARTS = 3
_ATTEMPTS = 10
_COPIES_PER_ROW = 1_024


def _squared_distances(centres: Centres) -> str:
    def build_distance_expr(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow({axis} - {literal(coord)}, 2)"
            for axis, coord in zip(_AXES, centre, strict=True)
        )

    return f"array({', '.join(map(build_distance_expr, centres))})"


def _nearest_centre(centres: Centres) -> str:
    distances = _squared_distances(centres)
    return f"int(array_position({distances}, array_min({distances}))) - 1"


class RfmSpace:
    """Users as points in standardised RFM space. ``users`` is read several times."""

    def __init__(self, users: DataFrame):
        stddev_exprs = (
            f"if(min({name}) < max({name}), stddev_pop({name}), 0D)"
            for name in RFM_MEASURES
        )
        mean_exprs = (f"avg(double({name}))" for name in RFM_MEASURES)
        self._size, *moments = users.selectExpr(
            "count(*)", *mean_exprs, *stddev_exprs
        ).first()
        z_score_exprs = {
            axis: (
                f"(double({name}) - {literal(mean)}) / {literal(stddev)}"
                if stddev
                else "0D"
            )
            for axis, name, mean, stddev in zip(
                _AXES, RFM_MEASURES, moments[:3], moments[3:], strict=True
            )
        }
        self._users = extend(users, **z_score_exprs)
        distinct_df = users.groupBy(*RFM_MEASURES).agg(*named_exprs(users="count(*)"))
        self._points = extend(materialize(distinct_df), **z_score_exprs)
        self.distinct_points = self._points.count()

    def _weighted_vectors(self) -> DataFrame:
        """Build weighted feature vectors for MLlib, whose k-means initialisation ignores weights.

        High-weight points are therefore split into copies of average weight, which at most doubles
        the row count. Otherwise nearly all initial centres would be drawn from the few high spenders.
        """
        copies_expr = f"ceil(users / {self._size / self.distinct_points}D)"
        weighted_df = extend(
            self._points, copies=copies_expr, weight=f"users / {copies_expr}"
        )
        chunks_df = extend(
            weighted_df, first=f"explode(sequence(1L, copies, {_COPIES_PER_ROW}L))"
        )
        partitioned_df = chunks_df.repartition(
            shard_count(self.distinct_points), *RFM_MEASURES, "first"
        )
        copy_index_expr = (
            f"explode(sequence(first, least(first + {_COPIES_PER_ROW - 1}, copies)))"
        )
        exploded_df = extend(
            partitioned_df.sortWithinPartitions(*RFM_MEASURES), copy=copy_index_expr
        )
        return exploded_df.select(
            array_to_vector(F.array(*_AXES)).alias("features"), "weight"
        )

    @staticmethod
    def _fit(
        vectors_df: DataFrame, k: int, init_mode: str, seed: int
    ) -> tuple[float, Centres]:
        """Return the cost and centres of one run. The cost is infinite if it did not converge or a cluster is empty."""
        kmeans = KMeans(
            k=k,
            weightCol="weight",
            initMode=init_mode,
            initSteps=3,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            seed=seed,
        )
        model = kmeans.fit(vectors_df)
        is_valid = (
            model.summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        )
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
        return model.summary.trainingCost if is_valid else math.inf, centres

    def _centres(
        self, vectors_df: DataFrame, k: int, seed: int, restarts: int = 1
    ) -> Centres:
        """Return the centres of a converged fit with ``k`` clusters, or one per point given at most ``k`` points.

        k-means|| initialisation can waste clusters on single outliers, and random initialisation can miss
        a small segment. Each mode is tried ``restarts`` times, and the lowest-cost result is kept.
        """
        if self.distinct_points <= k:
            return sorted(self._points.select(*_AXES).collect())
        for seeds in batched(range(seed, seed + _ATTEMPTS * restarts), restarts):
            runs = (
                partial(self._fit, vectors_df, k, *init_args)
                for init_args in product(("k-means||", "random"), seeds)
            )
            cost, centres = min(run_concurrently(self._points.sparkSession, *runs))
            if cost < math.inf:
                return centres
        raise RuntimeError(
            f"k-means found no converged grouping into {k} clusters in {_ATTEMPTS} attempts"
        )

    def _means(self, centres: Centres) -> Centres:
        """Return the mean of each non-empty cluster, in cluster order."""
        clusters_df = self._points.groupBy(
            *named_exprs(cluster=_nearest_centre(centres))
        ).agg(*named_exprs(**_CENTROID_AGGREGATES))
        return [row[1:] for row in sorted(clusters_df.collect())]

    def segment(self, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
        """Return the users with their assigned ``cluster`` and their ``distance`` to its mean."""
        if not self.distinct_points:
            return extend(self._users, cluster="0", distance="0D").drop(*_AXES)
        with cached(self._weighted_vectors()) as vectors_df:
            centres = self._centres(vectors_df, k, seed, _RESTARTS)
        assigned_df = extend(self._users, cluster=_nearest_centre(centres))
        distance_expr = f"sqrt({_squared_distances(self._means(centres))}[cluster])"
        return extend(assigned_df, distance=distance_expr).drop(*_AXES)

    def sweep(
        self, k_values: Iterable[int] = range(2, 9), seed: int = SEED
    ) -> DataFrame:
        """Return cluster sizes, centres and within-cluster sums of squares for each feasible k, largest cluster first."""
        spark = self._points.sparkSession
        k_values = [k for k in k_values if k <= self.distinct_points]
        if not k_values:
            return _SWEEP_SCHEMA.empty(spark)
        with cached(self._weighted_vectors()) as vectors_df:
            fits = run_concurrently(
                spark, *(partial(self._centres, vectors_df, k, seed) for k in k_values)
            )
        stack_args = ", ".join(
            f"{len(centres)}, {_squared_distances(centres)}" for centres in fits
        )
        distances_df = self._points.selectExpr(
            "*", f"stack({len(fits)}, {stack_args}) AS (k, distances)"
        )
        clusters_df = distances_df.groupBy(
            "k", *named_exprs(found="array_position(distances, array_min(distances))")
        ).agg(
            *named_exprs(
                users="sum(users)",
                **_CENTROID_AGGREGATES,
                within_ss="sum(users * array_min(distances))",
            )
        )
        return _SWEEP_SCHEMA.conform(
            extend(
                clusters_df,
                cluster=f"row_number() {over(['k'], 'users DESC, found')} - 1",
            )
        )
