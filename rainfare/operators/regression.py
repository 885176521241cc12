"""Single-pass least squares regression for a small number of features.

Spark computes means and covariances, which are numerically stable even for large sums, and the
normal equations are solved on the driver. Unlike ``pyspark.ml``, this reports collinear features
instead of picking an arbitrary solution, and it needs no feature vector per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.session import defaulted

MAX_LEVELS = 1_000
# Each covariance uses four buffer fields, and by default Spark skips codegen above 100 fields.
_WIDE_AGGREGATE_SETTINGS = {"spark.sql.codegen.maxFields": "400"}
# Features count as collinear if their correlation matrix has an eigenvalue below this.
_SINGULAR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. It has no ``intercept`` or ``slopes`` if the fit is not unique."""

    n_rows: int
    intercept: float | None = None
    slopes: dict[str, float] = field(default_factory=dict)
    category: str | None = None
    offsets: dict[object, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Build the prediction from the feature columns. Unseen category levels get no offset."""
        value = F.lit(self.intercept).cast("double")
        for feature, slope in self.slopes.items():
            value += F.col(feature) * slope
        if self.offsets:
            offsets = F.create_map(
                *(F.lit(part) for item in self.offsets.items() for part in item)
            )
            value += F.coalesce(F.try_element_at(offsets, self.category), F.lit(0.0))
        return value


def fit_least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    category: str | None = None,
    ridge: float = 0.0,
) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept. The columns must not contain nulls.

    Each level of ``category``, up to ``MAX_LEVELS``, gets its own offset to the intercept.
    ``ridge`` is an L2 penalty on the standardized slopes, which makes any fit unique.
    """
    columns = [*features, target]
    upper = np.triu_indices(len(columns))
    summary = df.groupBy(category or F.lit(True)).agg(
        F.count("*"),
        F.array(*(F.min(feature) < F.max(feature) for feature in features)),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper))),
    )
    with defaulted(df.sparkSession, _WIDE_AGGREGATE_SETTINGS):
        level_stats = summary.take(MAX_LEVELS + 1)
    if len(level_stats) > MAX_LEVELS:
        raise ValueError(f"{category} has more than {MAX_LEVELS} levels")
    if not level_stats:
        return LinearFit(0)

    levels, counts, has_variance, means, covariances = zip(*level_stats)
    moments = np.zeros((len(columns), len(columns)))
    moments[upper] = moments.T[upper] = np.average(covariances, axis=0, weights=counts)
    slopes = _solve(moments, np.any(has_variance, axis=0), ridge)
    if slopes is None:
        return LinearFit(sum(counts))
    intercepts = np.array(means) @ np.append(-slopes, 1)
    intercept = float(np.average(intercepts, weights=counts))
    offsets = dict(zip(levels, (intercepts - intercept).tolist())) if category else {}
    return LinearFit(
        sum(counts), intercept, dict(zip(features, slopes.tolist())), category, offsets
    )


def _solve(
    moments: np.ndarray, has_variance: np.ndarray, ridge: float
) -> np.ndarray | None:
    # Rounding can give a constant feature a tiny variance; an infinite scale zeroes it exactly.
    variances = np.diag(moments)[:-1]
    scales = np.where(
        has_variance & (variances > 0), np.sqrt(np.abs(variances)), np.inf
    )
    correlations = moments[:-1, :-1] / np.outer(scales, scales) + ridge * np.eye(
        len(scales)
    )
    if np.linalg.eigvalsh(correlations)[0] < _SINGULAR_TOLERANCE:
        return None
    return np.linalg.solve(correlations, moments[:-1, -1] / scales) / scales
