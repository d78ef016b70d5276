"""Minimum covariance determinant estimates (Rousseeuw and Van Driessen, 1999) of many groups, as aggregates.

A concentration step takes the points that are nearest to a group's estimate and estimates again from them, which
never makes the determinant greater. Here it is two aggregates over all groups at once: a quantile of the distances,
and the moments of the points within it. Both are summed up before they are shuffled, so one estimator serves a
group of any size. A matrix is an array of its rows, one after another.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    sequence,
    var_pop,
    xxhash64,
    zip_with,
)

from lakedock.operators.ranking import top_n_per_key
from lakedock.session import materialize, materialize_with_metrics

_SEARCH_KEY = ["group", "start"]
_MAX_STEPS = 50
_POOL_POINTS = 256
_REWEIGHTING_QUANTILE = 0.975

# Keeps the scatter of equal points invertible.
_MIN_VARIANCE = 1e-9


def chi_square_quantile(share: float, degrees: int) -> float:
    """By Wilson and Hilferty's approximation, in which the cube root is normal."""
    variance = 2 / (9 * degrees)
    return degrees * NormalDist(1 - variance, variance**0.5).inv_cdf(share) ** 3


def _consistency_factor(share: float, degrees: int) -> float:
    """The factor by which the innermost ``share`` of a normal cloud has less variance than all of it."""
    if share >= 1:
        return 1.0
    variance = 2 / (9 * (degrees + 2))
    root = (chi_square_quantile(share, degrees) / (degrees + 2)) ** (1 / 3)
    return share / NormalDist(1 - variance, variance**0.5).cdf(root)


def invert_matrix(matrix: str, size: int) -> Column:
    """The ``precision`` and ``log_determinant`` of a positive definite matrix, by Gauss-Jordan elimination."""
    row = f"(at DIV {size})"
    column = f"(at % {size})"
    pivot = f"done.precision[k * {size + 1}]"
    return expr(f"""
        aggregate(sequence(0, {size - 1}), struct({matrix} AS precision, 0D AS log_determinant), (done, k) -> struct(
            transform(done.precision, (value, at) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / value
                WHEN {row} = k THEN value / {pivot}
                WHEN {column} = k THEN -value / {pivot}
                ELSE value - done.precision[{row} * {size} + k] * done.precision[k * {size} + {column}] / {pivot}
            END) AS precision,
            done.log_determinant + ln({pivot}) AS log_determinant))
    """)


def squared_mahalanobis_distance(size: int) -> Column:
    """The squared Mahalanobis distance of a ``vector`` from a ``center``, given the ``precision``."""
    offsets = [col("vector")[at] - col("center")[at] for at in range(size)]
    cells = combinations_with_replacement(range(size), 2)
    terms = (
        col("precision")[i * size + j] * offsets[i] * offsets[j] * (1 if i == j else 2)
        for i, j in cells
    )
    return greatest(reduce(operator.add, terms), lit(0.0))


def _select_best_estimates(estimates: DataFrame, n: int) -> DataFrame:
    return top_n_per_key(
        estimates, ["group"], [col("log_determinant"), col("start")], n
    ).drop("rank")


class GroupedMcd:
    """The estimates for a stored table of ``points``, each with a ``group`` and a ``vector`` of ``size`` numbers.

    ``support`` is the share of a group that is taken to be sound. Each scatter is shrunk towards the variances of
    all points: it gets the share ``shrinkage`` of them, and ``prior_points`` in ``n`` more if it rests on only
    ``n`` points. Each group is searched from its medians and from ``n_starts`` random subsets. After two steps
    only the best fifth go on, until a step lowers the determinant's logarithm by at most ``tolerance``.
    """

    def __init__(
        self,
        points: DataFrame,
        size: int,
        support: float,
        shrinkage: float = 0,
        prior_points: float = 0,
        n_starts: int = 9,
        tolerance: float = 0.1,
    ) -> None:
        self._points = points
        self._size = size
        self._support = support
        self._n_starts = n_starts
        self._tolerance = tolerance
        self._values = [col("vector")[at] for at in range(size)]
        self._distance = squared_mahalanobis_distance(size)
        variances = points.agg(*map(var_pop, self._values)).first()
        share = shrinkage + prior_points / (col("n") + prior_points)
        self._added = [
            share * (variance or 0) + _MIN_VARIANCE for variance in variances
        ]
        # A covariance is asked for twice, but equal aggregates are computed once.
        covariances = (
            covar_pop(self._values[min(cell)], self._values[max(cell)])
            for cell in self._cells()
        )
        center = array(*map(avg, self._values))
        self._moments = (
            count("*").alias("n"),
            center.alias("center"),
            array(*covariances).alias("scatter"),
        )

    def raw(self) -> DataFrame:
        """Per ``group``: the ``center``, ``scatter`` and ``precision`` of the ``n`` points of least determinant."""
        searches, steps = self._starts(), []
        is_falling = col("earlier") - col("log_determinant") > self._tolerance
        nearest = percentile_approx(self._distance, self._support).alias("reach")
        for number in range(1, _MAX_STEPS + 1):
            reaches = (
                self._points.join(searches, "group").groupBy(*_SEARCH_KEY).agg(nearest)
            )
            bounded = materialize(searches.join(reaches, _SEARCH_KEY), "reaches")
            step, found = materialize_with_metrics(
                self._within(bounded), "step", n_falling=count_if(is_falling)
            )
            steps.append(step)
            if not found["n_falling"]:
                break
            if number == 2:
                step = materialize(
                    _select_best_estimates(step, 1 + self._n_starts // 5), "best"
                )
            searches = step.filter(is_falling)
        return _select_best_estimates(reduce(DataFrame.union, steps), 1)

    def reweighted(self) -> DataFrame:
        """The same of all ``n`` points that are no outliers to the ``raw`` estimate, which is far less noisy."""
        reach = chi_square_quantile(
            _REWEIGHTING_QUANTILE, self._size
        ) * _consistency_factor(self._support, self._size)
        bounded = materialize(self.raw().withColumn("reach", lit(reach)), "raw")
        return self._within(
            bounded, _consistency_factor(_REWEIGHTING_QUANTILE, self._size)
        )

    def _cells(self) -> list[tuple[int, int]]:
        return list(product(range(self._size), repeat=2))

    def _completed(self, estimates: DataFrame, factor: float = 1.0) -> DataFrame:
        added = array(
            *(self._added[i] if i == j else lit(0.0) for i, j in self._cells())
        )
        shrunk = estimates.withColumn(
            "scatter", zip_with("scatter", added, lambda own, more: factor * own + more)
        )
        return shrunk.withColumn(
            "inverse", invert_matrix("scatter", self._size)
        ).select(*estimates.columns, "inverse.*")

    def _starts(self) -> DataFrame:
        quartiles = [
            percentile_approx(value, [0.25, 0.5, 0.75]) for value in self._values
        ]
        spreads = (
            (quartiles[i][2] - quartiles[i][0]) ** 2 if i == j else lit(0.0)
            for i, j in self._cells()
        )
        robust = array(*(own[1] for own in quartiles)), array(*spreads)
        from_medians = self._points.groupBy("group", lit(-1).alias("start")).agg(
            count("*"), *robust
        )

        # The fewer points a subset has, the likelier it is to be free of outliers.
        pool = top_n_per_key(
            self._points, ["group"], [xxhash64("vector")], _POOL_POINTS
        )
        pool = pool.withColumn("start", explode(sequence(lit(1), lit(self._n_starts))))
        subsets = top_n_per_key(
            pool, _SEARCH_KEY, [xxhash64("start", "vector")], self._size + 1
        )
        starts = subsets.groupBy(*_SEARCH_KEY).agg(*self._moments).union(from_medians)
        return materialize(
            self._completed(starts).withColumn("log_determinant", lit(float("inf"))),
            "starts",
        )

    def _within(self, estimates: DataFrame, factor: float = 1.0) -> DataFrame:
        """New estimates from the points within each one's ``reach``, with its ``earlier`` log determinant."""
        near = self._points.join(estimates, "group").filter(
            self._distance <= col("reach")
        )
        grouped = near.groupBy(*_SEARCH_KEY, col("log_determinant").alias("earlier"))
        return self._completed(grouped.agg(*self._moments), factor)
