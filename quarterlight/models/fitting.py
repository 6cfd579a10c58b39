"""Fit linear models with MLlib and apply them as native column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, coalesce_zero, safe_divide, total
from quarterlight.sources.workspace import materialize

# Clip features at this many standard deviations from the mean to limit the effect of outliers.
_INPUT_LIMIT = 5.0
# Clip log odds at this magnitude to keep every probability strictly between 0 and 1.
_LOG_ODDS_LIMIT = 15.0
# A variance below this fraction of the mean square is floating-point error on a constant column.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FitResult:
    """A model's output ``rows`` and a ``report`` of its evaluation metrics."""

    rows: DataFrame
    report: Mapping[str, float | None]


def repeatable(parameter: float) -> float:
    """Round a fitted parameter to 7 significant digits, as later digits vary with task order."""
    return float(f"{parameter:.7g}")


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the given bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


@dataclass(frozen=True)
class FeatureScale:
    """The mean and standard deviation of a feature."""

    mean: float
    deviation: float

    def standardize(self, name: str) -> Column:
        """Scale the column to zero mean and unit variance, imputing nulls with the mean."""
        return coalesce_zero((as_double(name) - self.mean) / self.deviation)


def compute_feature_scales(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> tuple[int, dict[str, FeatureScale]]:
    """Return the weighted row count and the scale of each non-constant column in ``columns``.

    ``weight`` is a frequency weight: the number of identical rows that each row represents.
    """

    def compute_moments(name: str) -> Column:
        value = as_double(name)
        non_null_count = F.sum(F.when(value.isNotNull(), weight))
        raw_moments = (
            safe_divide(F.sum(term * weight), non_null_count)
            for term in (value, value * value)
        )
        return F.struct(*raw_moments)

    count, *moments = df.agg(
        total(F.lit(weight)), *map(compute_moments, columns)
    ).first()
    return count, {
        name: FeatureScale(
            repeatable(mean), repeatable(math.sqrt(mean_square - mean**2))
        )
        for name, (mean, mean_square) in zip(columns, moments)
        if mean is not None
        and mean_square - mean**2 > _ROUNDING_TOLERANCE * mean_square
    }


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over standardized features."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)
    scales: Mapping[str, FeatureScale] = field(default_factory=dict)

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the model's feature columns."""
        terms = (
            _standardize_feature(name, self.scales) * weight
            for name, weight in self.weights.items()
        )
        log_odds = sum(terms, F.lit(self.intercept))
        clipped = F.least(
            F.greatest(log_odds, F.lit(-_LOG_ODDS_LIMIT)), F.lit(_LOG_ODDS_LIMIT)
        )
        return 1 / (1 + F.exp(-clipped))


def _standardize_feature(name: str, scales: Mapping[str, FeatureScale]) -> Column:
    standardized = scales[name].standardize(name)
    return F.least(F.greatest(standardized, F.lit(-_INPUT_LIMIT)), F.lit(_INPUT_LIMIT))


def fit_logistic(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    prior_strength: float = 10.0,
    rising: bool = False,
) -> LogisticModel:
    """Fit a ridge logistic regression to a 0/1 label, with non-negative weights if ``rising``.

    Identical examples are aggregated into weighted rows first, so discretized features are cheap
    to train on. The L2 penalty is worth ``prior_strength`` examples and weakens as the data grow.
    If the label or all features are constant, the model predicts the smoothed positive rate.
    """
    weighted_df = materialize(train_df.groupBy(label_col, *feature_cols).count())
    weight = F.col("count")
    count, scales = compute_feature_scales(
        weighted_df, [label_col, *feature_cols], weight
    )
    if scales.pop(label_col, None) is None or not scales:
        (positives,) = weighted_df.agg(
            total(weight, where=F.col(label_col) == 1)
        ).first()
        return LogisticModel(math.log((positives + 1) / (count - positives + 1)))

    estimator = LogisticRegression(
        labelCol=label_col,
        weightCol="count",
        regParam=prior_strength / count,
        standardization=False,
        tol=1e-5,
    )
    if rising:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(scales), [0.0] * len(scales))
        )
    vector = array_to_vector(
        F.array(*(_standardize_feature(name, scales) for name in scales))
    )
    model = estimator.fit(
        weighted_df.select(label_col, weight, vector.alias("features"))
    )
    coefficients = dict(zip(scales, map(repeatable, model.coefficients.toArray())))
    return LogisticModel(repeatable(model.intercept), coefficients, scales)
